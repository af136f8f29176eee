"""Compression of embeddings to short codes by product quantisation.

Every component becomes an integer and every vector is cut into equal parts.
Each part position has a codebook of entries; a vector's code names the entry
nearest to each of its parts. The codebooks are improved by Lloyd's rounds,
in whole numbers throughout, so results don't depend on how rows are dealt.

A round walks two trees at once: one over the parts of a batch of vectors and
one over the entries. Bounds on the distances between two nodes rule out most
combinations. A node for which one entry remains is assigned as a whole and
adds its cached sums; only leaves that stay uncertain compute distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewatch.llm.staging import staged

SCALE = 256
LEAF_ROWS = 16
LARGEST = float(1 << 16)
TILE = "vec_ids array<long>, labels array<{label}>, points binary, order binary"


@dataclass
class Tree:
    """Rows in the order of a balanced tree; node i of a level has the nodes 2i and 2i + 1 of the next."""

    rows: np.ndarray
    levels: int

    def edges(self, level: int) -> np.ndarray:
        """Where the nodes of a level begin, and the end of the last."""
        return np.arange((1 << level) + 1) * len(self.rows) >> level

    def boxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest components of the nodes of every level."""
        starts = self.edges(self.levels)[:-1]
        found = [(np.minimum.reduceat(self.rows, starts), np.maximum.reduceat(self.rows, starts))]
        for _ in range(self.levels):
            low, high = found[0]
            found.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
        return found


def levels_of(rows: int, leaf_rows: int) -> int:
    """How often ``rows`` are halved until a leaf has at most ``leaf_rows``."""
    return max(0, -(-rows // leaf_rows) - 1).bit_length()


def tree_order(rows: np.ndarray, levels: int) -> np.ndarray:
    """Positions of the rows in the order of a tree that halves each node along its widest component."""
    order = np.arange(len(rows))
    for level in range(levels):
        tree = Tree(rows[order], level)
        edges = tree.edges(level)
        low, high = (bound.astype(np.int64) for bound in (np.minimum.reduceat(tree.rows, edges[:-1]), np.maximum.reduceat(tree.rows, edges[:-1])))
        node = np.repeat(np.arange(len(low)), np.diff(edges))
        value = tree.rows[np.arange(len(rows)), (high - low).argmax(axis=1)[node]]
        order = order[np.lexsort((value, node))]
    return order


def assign(tree: Tree, entries: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The nearest of ``entries`` for all rows of ``tree``, ties to the first.

    Returns the nodes assigned as a whole (start, end, entry) and the other
    rows (position, entry).
    """
    order = tree_order(entries, depth := levels_of(len(entries), 1))
    choices = Tree(entries[order], depth)
    filled = np.diff(choices.edges(depth)) > 0
    mine, theirs = tree.boxes(), choices.boxes()
    a = b = np.zeros(1, dtype=np.int64)
    whole = []
    for level in range(max(tree.levels, depth) + 1):
        at, to = min(level, tree.levels), min(level, depth)
        (low, high), (least, most) = mine[at], theirs[to]
        apart = np.maximum(0, np.maximum(least[b] - high[a], low[a] - most[b]))
        across = np.maximum(most[b] - low[a], high[a] - least[b])
        near, far = (apart**2).sum(axis=1), (across**2).sum(axis=1)
        starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        reach = np.repeat(np.minimum.reduceat(far, starts), np.diff(np.r_[starts, len(a)]))
        able = near <= reach
        if to == depth:
            # The whole node may prefer one entry, the rival, to another: the difference of distances is greatest at a corner.
            best = np.zeros(len(low), dtype=np.int64)
            best[a[far == reach]] = b[far == reach]
            rival = least[best[a]]
            ahead = least[b] - rival
            corner = np.where(ahead > 0, high[a], low[a])
            able &= ((rival - least[b]) * (rival + least[b]) + 2 * corner * ahead).sum(axis=1) >= 0
        a, b = a[able], b[able]
        if to == depth:
            starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
            alone = np.diff(np.r_[starts, len(a)]) == 1
            edges, sure = tree.edges(at), starts[alone]
            whole.append(np.stack((edges[a[sure]], edges[a[sure] + 1], order[choices.edges(depth)[b[sure]]])))
            open_ = np.ones(len(a), dtype=bool)
            open_[sure] = False
            a, b = a[open_], b[open_]
        if not len(a):
            break
        if at < tree.levels:
            a, b = np.stack((2 * a, 2 * a + 1), axis=1).ravel(), np.repeat(b, 2)
        if to < depth:
            a, b = np.repeat(a, 2), np.stack((2 * b, 2 * b + 1), axis=1).ravel()
            if to + 1 == depth:
                a, b = a[filled[b]], b[filled[b]]
        by_node = np.argsort(a, kind="stable")
        a, b = a[by_node], b[by_node]
    starts, ends, entry = np.concatenate(whole, axis=1)
    if not len(a):
        return (starts, ends, entry), (np.zeros(0, dtype=np.int64),) * 2
    edges, entry_of = tree.edges(tree.levels), order[choices.edges(depth)[b]]
    sizes = np.diff(edges)
    place = np.minimum(edges[a][:, None] + np.arange(sizes.max()), edges[a + 1][:, None] - 1)
    distance = ((tree.rows[place] - entries[entry_of][:, None]) ** 2).sum(axis=2)
    heads = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    counts = np.diff(np.r_[heads, len(a)])
    nearest = np.repeat(np.minimum.reduceat(distance, heads), counts, axis=0)
    chosen = np.minimum.reduceat(np.where(distance == nearest, entry_of[:, None], len(entries)), heads)
    real = np.arange(sizes.max()) < sizes[a[heads]][:, None]
    return (starts, ends, entry), (place[heads][real], chosen[real])


def _tiles(parts: int, width: int, schema: pa.Schema) -> Callable:
    """Batches of vectors as trees over each of their parts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                x = np.floor(x * float(SCALE)).astype(np.int32)
                x = np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(n, parts, width)
                order = np.stack([tree_order(x[:, p], levels_of(n, LEAF_ROWS)) for p in range(parts)]).astype(np.int32)
                points = np.stack([x[order[p], p] for p in range(parts)])
                lists = [pa.ListArray.from_arrays([0, n], batch[c]) for c in ("vec_id", "label")]
                made = [*lists, pa.array([points.tobytes()]), pa.array([order.tobytes()])]
                yield pa.RecordBatch.from_arrays([column.cast(field.type) for column, field in zip(made, schema, strict=True)], schema=schema)

    return of


def _trees(points: bytes, parts: int, width: int) -> list[Tree]:
    x = np.frombuffer(points, dtype=np.int32).reshape(parts, -1, width).astype(np.int64)
    return [Tree(rows, levels_of(len(rows), LEAF_ROWS)) for rows in x]


def _sums(codebooks: np.ndarray) -> Callable:
    """Counts and sums of the parts assigned to each entry, once per task."""
    parts, entries, width = codebooks.shape

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for points in batch["points"]:
                for part, tree in enumerate(_trees(points.as_py(), parts, width)):
                    cached = np.vstack((np.zeros(width, dtype=np.int64), tree.rows.cumsum(axis=0)))
                    (start, end, entry), (place, chosen) = assign(tree, codebooks[part])
                    np.add.at(total[part], entry, np.column_stack((end - start, cached[end] - cached[start])))
                    np.add.at(total[part], chosen, np.column_stack((np.ones_like(place), tree.rows[place])))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], names=["slot", "total"])

    return of


def _codes(codebooks: np.ndarray, schema: pa.Schema) -> Callable:
    """The code and the squared error of every vector."""
    parts, _, width = codebooks.shape

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                order = np.frombuffer(batch["order"][n].as_py(), dtype=np.int32).reshape(parts, -1)
                code, error = np.zeros(order.shape[::-1], dtype=np.uint8), np.zeros(order.shape[1], dtype=np.int64)
                for part, tree in enumerate(_trees(batch["points"][n].as_py(), parts, width)):
                    (start, end, entry), (place, chosen) = assign(tree, codebooks[part])
                    found = np.zeros(len(tree.rows), dtype=np.int64)
                    by_start = np.argsort(start)
                    sure = np.ones(len(found), dtype=bool)
                    sure[place] = False
                    found[sure] = np.repeat(entry[by_start], (end - start)[by_start])
                    found[place] = chosen
                    code[order[part], part] = found
                    error[order[part]] += ((tree.rows - codebooks[part][found]) ** 2).sum(axis=1)
                rows = [batch["vec_ids"][n].values, batch["labels"][n].values, pa.array([c.tobytes() for c in code]), pa.array(error)]
                yield pa.RecordBatch.from_arrays([column.cast(field.type) for column, field in zip(rows, schema, strict=True)], schema=schema)

    return of


@dataclass
class VectorCodes:
    """Vectors of one length with the codebooks (parts x entries x components, in units of 1/256) that decode them."""

    length: int
    codebooks: np.ndarray
    rows: DataFrame

    def digest(self) -> str:
        """SHA-256 of all components of all entries in order, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()

    def decoded(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        chosen = self.codebooks[np.arange(len(code)), list(code)]
        return (chosen.ravel()[: self.length] + 0.5) / SCALE


def finite_vector(vector: Column) -> Column:
    """True for vectors whose components are all known and of a magnitude below 65,536."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x)), F.lit(False))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[VectorCodes]:
    """Codes for all vectors, with codebooks for each vector length.

    Takes ``vec_id, embedding, label``; other columns are ignored. Vectors that
    are null or hold null or non-finite components are left out, as are those
    with components of 65,536 or more, whose squares would not fit. A length
    that ``parts`` does not divide is filled up with zeros. The rows of each
    result are ``vec_id, label, code`` (one byte per part) and ``error`` (the
    squared distance to the decoded integers). Codebooks start from the
    vectors with the smallest vec_ids, of which at most 256 are taken; repeated
    rows count as separate vectors. An empty table gives an empty list.

    Each round sends one sum per entry and component from every task; no
    vector leaves its task after the trees are built.
    """
    label = vectors.schema["label"].dataType.simpleString()
    kept = vectors.where(finite_vector(F.col("embedding"))).select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    found = []
    for (length,) in kept.select(F.size("vector").alias("n")).distinct().orderBy("n").collect():
        own, width = kept.where(F.size("vector") == length), max(1, -(-length // parts))
        tile = vectors.sparkSession.createDataFrame([], TILE.format(label=label)).schema
        tiles = staged(own.mapInArrow(_tiles(parts, width, to_arrow_schema(tile)), tile), "vector-trees")
        first = [r[0] for r in own.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()]
        start = np.floor(np.array(first, dtype=np.float64).reshape(len(first), -1) * SCALE).astype(np.int64)
        start = np.pad(start, ((0, 0), (0, parts * width - start.shape[1])))
        codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
        for _ in range(rounds):
            sums = tiles.select("points").mapInArrow(_sums(codebooks), "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
            total = np.zeros((parts, len(first), width + 1), dtype=np.int64)
            for slot, value in sums:  # as many rows as the codebooks have components and counts
                total.ravel()[slot] = value
            used = total[..., 0] > 0
            codebooks[used] = total[used][:, 1:] // total[used][:, :1]
        coded = vectors.sparkSession.createDataFrame([], f"vec_id long, label {label}, code binary, error long").schema
        found.append(VectorCodes(length, codebooks, tiles.mapInArrow(_codes(codebooks, to_arrow_schema(coded)), coded)))
    return found

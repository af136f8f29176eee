"""Near-duplicate embeddings by tiled comparison along principal axes.

Vectors with equal labels are packed into tiles and every pair of tiles is
compared in full. Within a pair the unit vectors are turned onto their
principal axes, so a few leading dimensions carry most of each product. What
the remaining dimensions can still add is at most the product of the two
suffix norms; a comparison stops as soon as that can no longer reach the
threshold. Pairs that pass are confirmed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.components import connected_components, join_labels
from tablewatch.llm.staging import staged
from tablewatch.llm.tiles import tile_pairs
from tablewatch.llm.vectors import usable_vector

TILE_ROWS = 2048
STEP = 16
SLACK = 1e-9
BLOCK = 1 << 19
PAIRS = 1 << 15


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs ``i, j`` with cosine(x[i], y[j]) >= threshold, in double precision."""
    nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    ux, uy = x / nx[:, None], y / ny[:, None]
    axes = np.linalg.eigh(ux.T @ ux + uy.T @ uy)[1][:, ::-1]
    ux, uy = ux @ axes, uy @ axes
    steps = range(0, x.shape[1], STEP)
    rest = lambda u: {at: np.sqrt((u[:, at + STEP :] ** 2).sum(axis=1)) for at in steps}
    rx, ry = rest(ux), rest(uy)
    rows = max(1, BLOCK // len(y))
    for top in range(0, len(x), rows):
        part = ux[top : top + rows, :STEP] @ uy[:, :STEP].T
        hit = np.flatnonzero(part + np.outer(rx[0][top : top + rows], ry[0]) >= threshold - SLACK)
        for at in range(0, len(hit), PAIRS):
            i, j = np.divmod(hit[at : at + PAIRS], len(y))
            product = part[i, j]
            i += top
            for k in steps[1:]:
                product = product + np.einsum("ij,ij->i", ux[i, k : k + STEP], uy[j, k : k + STEP])
                able = product + rx[k][i] * ry[k][j] >= threshold - SLACK
                i, j, product = i[able], j[able], product[able]
            exact = np.einsum("ij,ij->i", x[i], y[j]) / (nx[i] * ny[j]) >= threshold
            yield i[exact], j[exact]


def _links(threshold: float):
    """Per tile pair and linked vector: its number of links and a vector that names its group."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, a, b in zip(batch.low, batch.high, batch.a, batch.b, strict=True):
                tiles = [a] if low == high else [a, b]
                ids = np.array([row["vec_id"] for tile in tiles for row in tile])
                x, y = (np.array([row["vector"] for row in tile], dtype=np.float64) for tile in (a, b))
                label, links, shift = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64), len(ids) - len(y)
                for i, j in similar_pairs(x, y, threshold):
                    other = i != j + shift
                    i, j = i[other], j[other] + shift
                    links += np.bincount(i, minlength=len(ids))
                    if low != high:
                        links += np.bincount(j, minlength=len(ids))
                    join_labels(label, i, j)
                some = np.flatnonzero(links)
                if len(some):
                    keys = np.array([row["key"] for tile in tiles for row in tile])[some]
                    once = some[np.unique(np.stack((ids[some], keys)), axis=1, return_index=True)[1]]  # copies have equal links
                    yield pd.DataFrame({"vec_id": ids[once], "key": keys[np.searchsorted(some, once)], "links": links[once], "peer": ids[label[once]]})

    return of


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Groups of embeddings with equal labels linked by cosine >= ``threshold``.

    Takes ``vec_id, embedding, label``; other columns are ignored. Returns one
    row per input row: ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable, itself included) and
    ``kept`` (whether the row is that one). Vectors that are null, zero, of
    another length or that hold null or non-finite components link with
    nothing, nor do rows whose label or vec_id is null; a null vec_id is its
    own component and is not kept. Repeated rows count as separate vectors in
    ``n_links``, linked with each other. An empty table gives an empty result.
    """
    usable = vectors.where(usable_vector(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    key = F.xxhash64("label", "embedding").alias("key")
    items = usable.select(
        F.struct("label", F.size("embedding").alias("length")).alias("band"),
        F.struct("vec_id", key, F.col("embedding").alias("vector")).alias("item"),
        F.xxhash64("vec_id").alias("deal"),
    )
    tiles_of = items.groupBy("band").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (
        items.join(tiles_of, "band")
        .groupBy("band", F.pmod("deal", "tiles").cast("int").alias("tile"), F.lit(0).alias("first"), (F.col("tiles") - 1).cast("int").alias("last"))
        .agg(F.collect_list("item").alias("content"))
    )
    links = staged(tile_pairs(tiles).mapInPandas(_links(threshold), "vec_id long, key long, links long, peer long"), "vector-links")
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("vec_id", "key").agg(F.sum("links").alias("n_links"))
    linked = counts.join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return vectors.select("vec_id", key).join(linked, ["vec_id", "key"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )

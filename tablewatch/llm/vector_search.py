"""Nearest-neighbour search through an inverted multi-index.

Each vector is cut into two halves and each half is quantised with its own
small codebook, so ``codes`` centroids a half give ``codes`` squared cells. A
query visits cells in the order of the summed distance of its halves to the
two centroids, taken from a heap, until they hold the wanted share of all
rows. The rows of those cells are then ranked by their true distance. Vectors
of different lengths have no distance, so each length has an index of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewatch.llm.staging import hashed_sample, staged
from tablewatch.llm.vectors import usable_vector

ROW_TILE = 4096
QUERY_TILE = 512
FOUND = "query_id long, key long, vec_id long, score double"


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``, up to rounding."""
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T


def fit_codebook(sample: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Centroids of ``sample`` by k-means from evenly spread starting rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(codes, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(sample, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(axis=0)
    return centres


def visited_cells(near: np.ndarray, far: np.ndarray, sizes: np.ndarray, wanted: int) -> dict[int, int]:
    """Cells in the order of ``near[i] + far[j]`` until they hold ``wanted`` rows.

    ``near`` and ``far`` are a query's distances to the centroids of either
    half. Returns, for each visited ``i``, the bit set of its visited ``j``.
    """
    first, second = np.argsort(near, kind="stable").tolist(), np.argsort(far, kind="stable").tolist()
    heap, cells, held = [(near[first[0]] + far[second[0]], 0, 0)], {}, 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        a, b = first[i], second[j]
        if sizes[a, b]:
            cells[a] = cells.get(a, 0) | 1 << b
            held += sizes[a, b]
        if j + 1 < len(second):
            heapq.heappush(heap, (near[a] + far[second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (near[first[i + 1]] + far[b], i + 1, 0))
    return cells


def _nearest(k: int):
    """Per tile of queries and tile of rows, each query's ``k`` nearest rows in the cells it visits."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, rows in zip(batch.queries, batch.rows, strict=True):
                code = np.array([r["code"] for r in rows], dtype=np.int64)
                by_cell = np.argsort(code, kind="stable")
                ids = np.array([r["vec_id"] for r in rows])[by_cell]
                x = np.array([r["vector"] for r in rows], dtype=np.float64)[by_cell]
                q = np.array([r["vector"] for r in queries], dtype=np.float64)
                cells, asked = np.array([r["cells"] for r in queries]), np.array([r["vec_id"] for r in queries])
                edges = np.flatnonzero(np.diff(code[by_cell], prepend=-1, append=-1))
                close = [_close_pairs(q, x[a:b], np.flatnonzero(cells >> code[by_cell[a]] & 1), k) + [[0], [a]] for a, b in pairwise(edges)]
                i, j = np.concatenate(close, axis=1)
                score = np.sqrt(((x[j] - q[i]) ** 2).sum(axis=1))
                order = np.lexsort((ids[j], ids[j] != asked[i], score, i))  # the query's own row comes first
                i, j, score = i[order], j[order], score[order]
                starts = np.flatnonzero(np.diff(i, prepend=-1))
                own = starts[(score[starts] == 0) & (ids[j[starts]] == asked[i[starts]])]
                i, j, score = np.delete(i, own), np.delete(j, own), np.delete(score, own)
                order = np.lexsort((ids[j], score, i))
                i, j, score = i[order], j[order], score[order]
                best = np.arange(len(i)) - np.searchsorted(i, i) < k
                i, j = i[best], j[best]
                key = np.array([r["key"] for r in queries])
                yield pd.DataFrame({"query_id": asked[i], "key": key[i], "vec_id": ids[j], "score": score[best]})

    return of


def _close_pairs(q: np.ndarray, x: np.ndarray, who: np.ndarray, k: int) -> np.ndarray:
    """Queries out of ``who`` and rows, as two rows of indexes: at least the ``k`` nearest and the query's own."""
    rough = _squares(q[who], x)
    if len(x) > k + 1 and len(who):  # leave room for rounding, so that ties are settled on exact distances
        limit = np.partition(rough, k, axis=1)[:, k] + 1e-9 * (1 + abs(rough).max(axis=1))
        i, j = np.nonzero(rough <= limit[:, None])
    else:
        i, j = np.indices(rough.shape).reshape(2, -1)
    return np.stack((who[i], j))


def _found_in_cells(rows: DataFrame, asked: DataFrame, length: int, total: int, k: int, share: float, codes: int, sample_rows: int) -> DataFrame:
    """Candidates for each of ``asked`` among the ``total`` rows, the nearest ``k`` of every tile; all vectors have ``length``."""
    sample = hashed_sample(rows, "vec_id", most=sample_rows, total=total, label="codebook-sample").select("vector").toArrow()
    sample = sample["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    half = length // 2
    left, right = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)

    @F.pandas_udf("part int, code int")
    def cell(column: pd.Series) -> pd.DataFrame:
        x = np.array(column.tolist(), dtype=np.float64).reshape(-1, length)
        return pd.DataFrame({"part": _squares(x[:, :half], left).argmin(axis=1), "code": _squares(x[:, half:], right).argmin(axis=1)})

    indexed = staged(rows.withColumn("cell", cell("vector")).select("vec_id", "vector", "cell.part", "cell.code"), "vector-index")
    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    for part, code, n in indexed.groupBy("part", "code").count().collect():  # at most one row per cell
        sizes[part, code] = n
    wanted = max(k + 1, int(np.ceil(share * total)))

    @F.pandas_udf("array<struct<part int, cells long>>")
    def visits(column: pd.Series) -> pd.Series:
        x = np.array(column.tolist(), dtype=np.float64).reshape(-1, length)
        near, far = _squares(x[:, :half], left), _squares(x[:, half:], right)
        return pd.Series([[{"part": a, "cells": b} for a, b in visited_cells(n, f, sizes, wanted).items()] for n, f in zip(near, far, strict=True)])

    tiles = F.element_at(F.array(*(F.lit(max(1, -(-int(n) // ROW_TILE))) for n in sizes.sum(axis=1))), F.col("part") + 1)
    row_tiles = indexed.groupBy("part", F.pmod(F.xxhash64("vec_id"), tiles).alias("tile")).agg(
        F.collect_list(F.struct("vec_id", "vector", "code")).alias("rows")
    )
    visiting = asked.select("*", F.explode(visits("vector")).alias("to")).select("vec_id", "key", "vector", "to.part", "to.cells")
    query_tiles = max(1, -(-asked.count() // QUERY_TILE))
    asked_tiles = visiting.groupBy("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_tiles)).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "key", "vector", "cells")).alias("queries")
    )
    asked_tiles = asked_tiles.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), (tiles - 1).cast("long"))))
    # Spark judges the queries by their size before each was copied to all cells it visits, and would gather them in the driver.
    pairs = asked_tiles.join(row_tiles.hint("merge"), ["part", "tile"])
    return pairs.select("queries", "rows").mapInPandas(_nearest(k), FOUND)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.65, codes: int = 32, sample_rows: int = 20_000
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both tables have ``vec_id, embedding``; other columns are ignored. Returns
    ``query_id, rank, vec_id, score``, nearest first and ties to the smaller
    vec_id. A query's own row, of equal vec_id and vector, is none of its
    neighbours. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without a vec_id. The neighbours of a
    query have its length. Repeated rows of ``vectors`` are separate
    neighbours, so a query that is stored twice finds its copy; repeated rows of
    ``queries`` are searched once. An empty table gives an empty result.

    ``share`` is the part of all rows of its length whose cells a query visits:
    vectors without cluster structure need a large one, clustered embeddings a
    small one. The codebooks (at most 63 codes) are fitted on ``sample_rows``
    rows of each length; every row is indexed.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.where(usable_vector(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").alias("vector"))
    rows, asked = usable(vectors), usable(queries).distinct().withColumn("key", F.xxhash64("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect()  # one row per length
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_length = lambda df, n: df.where(F.size("vector") == n)
    found = reduce(DataFrame.union, (_found_in_cells(of_length(rows, n), of_length(asked, n), n, total, k, share, codes, sample_rows) for n, total in lengths))
    order = Window.partitionBy("query_id", "key").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

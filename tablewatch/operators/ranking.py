"""Ranks within groups of any size, without sorting a group in one task.

A window function gathers each group in one task. Here all rows are dealt by
range over the cluster and each task sorts its own part. The rank of a row is
then its place in its part plus the rows that earlier parts hold of its group,
which are counted on a table of one row per part and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import quote
from tablewatch.session import scratch_path

# monotonically_increasing_id has the number of the part above these bits.
PART_BITS = 33


def distributed_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's position within its ``by`` group in the given order: 1, 2, 3, ...

    NULL keys form a group of their own. ``order`` should settle ties, or equal
    rows are ranked in any order. The sorted rows are written once under the
    checkpoint folder, so that a repeated task can't deal them anew.
    """
    spark, keys = df.sparkSession, [quote(c) for c in by]
    path = scratch_path(spark, "ranked-rows")
    dealt = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    dealt.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", PART_BITS))
    parts = placed.groupBy(*keys, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    shifts = parts.select(*renamed, F.col("_part").alias("_of"), (before - F.col("_first") + 1).alias("_shift"))
    match = F.col("_part") == F.col("_of")
    for i, k in enumerate(keys):
        match &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    rank = (F.col("_place") + F.col("_shift")).cast("int").alias(name)
    return placed.join(shifts, match).select(*[quote(c) for c in df.columns], rank)

"""Repeated rows and ranks against plain groupings and windows; all rows are made up."""

import random

from helpers import bag
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewatch.operators import quality, ranking, repeats

SCHEMA = "a long, b double, c string"


def rows(count):
    luck = random.Random(count)
    return [
        (luck.choice([None, 1, 2, 3]), luck.choice([None, float("nan"), 0.0, -0.0, 1.5]), luck.choice([None, "", "x", "y" * 50]))
        for _ in range(count)
    ] + [(n, n / 3, "once") for n in range(count)]


def test_repeated_rows_equal_a_grouping_of_all_columns(spark):
    df = spark.createDataFrame(rows(300), SCHEMA).repartition(5)
    plain = df.select(*repeats.cleaned_columns(df)).groupBy("a", "b", "c").agg(F.count("*").alias("copies")).where("copies > 1")
    assert bag(repeats.repeated_rows(df).collect()) == bag(plain.collect())
    surplus = plain.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert quality.duplicate_counts(df).first()[0] == surplus
    assert repeats.repeated_rows(df.limit(0)).count() == 0 and quality.duplicate_counts(df.limit(0)).first()[0] == 0


def test_a_full_filter_loses_no_repeats(spark):
    df = spark.createDataFrame(rows(300), SCHEMA)
    assert repeats.suspected_repeats(df, filter_bits=8).where("c = 'once'").count() == 300
    assert repeats.suspected_repeats(df).where("c = 'once'").count() == 0


def test_rows_that_occur_once_are_not_shuffled_whole(spark):
    plan = repeats.repeated_rows(spark.createDataFrame(rows(50), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ranks_equal_a_window(spark):
    luck = random.Random(1)
    data = [(luck.choice([None, 1, 1, 1, 1, 2, 3]), luck.randint(0, 9) / 2, str(n)) for n in range(3000)]
    df = spark.createDataFrame(data, SCHEMA).repartition(7)
    order = (F.col("b").desc(), F.col("c").asc())
    wanted = df.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(*order)))
    assert bag(ranking.distributed_rank(df, ("a",), order).collect()) == bag(wanted.collect())
    assert ranking.distributed_rank(df.limit(0), ("a",), order).count() == 0

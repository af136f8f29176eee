"""The table of current readings, kept from a feed of their versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import quote
from tablewatch.operators import sensors as SE
from tablewatch.sources import versioned

CURRENT = "current"


def range_bucket(width: int) -> Callable[[Column], Column]:
    """Bucket of an increasing integer key: ``key div width``."""
    return lambda c: F.floor(c / F.lit(int(width))).cast("bigint")


def merge_readings(
    spark: SparkSession, feed: DataFrame, current: str, key: str = "row_id", version_col: str = "updated_at",
    bucket_of: Callable[[Column], Column] = range_bucket(10_000_000),
) -> DataFrame:
    """Upsert rows of a change feed into the store ``current`` and return its table.

    The latest version of a key wins and NULL versions lose, so an older
    version leaves the stored one, and rows that come again change nothing.
    Only the buckets of keys that the feed touches are rewritten; keys that
    grow with time (as reading ids do) keep them few.
    """
    latest = lambda rows: SE.latest_versions(rows, key, version_col).select(*map(quote, feed.columns))
    change = versioned.Change(latest(feed), bucket_of(F.col(quote(key))), latest)
    return versioned.read(spark, versioned.merge(spark, current, {CURRENT: change}), CURRENT, feed.schema)


def current_readings(spark: SparkSession, current: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`merge_readings` keeps in the store ``current``."""
    return versioned.read(spark, versioned.newest(spark, current), CURRENT, schema)

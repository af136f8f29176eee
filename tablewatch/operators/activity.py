"""Hygiene operators for the activity log: redeliveries, late arrivals, rejects, checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import month_start, quote, reasons, seconds_between
from tablewatch.operators.quality import duplicate_counts, recent_rows

# The activity types the tracker emits, spelled exactly.
ACTIVITY_TYPES = (
    "view_product",
    "add_to_cart",
    "remove_from_cart",
    "purchase",
    "wishlist_add",
    "login",
    "logout",
    "search",
)


def _nulls_last(c: Column) -> list[Column]:
    """Sort key parts that order any value before NULL."""
    return [c.isNull(), c]


def dedupe_events(log: DataFrame, key: str = "event_id", arrival_col: str = "ingested_at") -> DataFrame:
    """One row per event id: the earliest arrival, ties broken by the other columns.

    The tie-break compares the remaining columns in table order, values before
    NULL and text by code point, so the result is deterministic and
    idempotent. ``min_by`` keeps it one partial aggregation per key.
    """
    others, row, order = delivery_order(log.columns, key, arrival_col)
    return log.groupBy(quote(key)).agg(F.min_by(row, order).alias("_r")).select(
        quote(key), *[F.col("_r")[c].alias(c) for c in others]
    )


def delivery_order(columns, key: str = "event_id", arrival_col: str = "ingested_at"):
    """The non-key columns, the row struct to keep, and the order whose minimum is the kept delivery."""
    others = [c for c in columns if c != key]
    rest = [c for c in others if c != arrival_col]
    order = F.struct(
        *_nulls_last(F.col(quote(arrival_col))),
        *[p for c in rest for p in _nulls_last(F.col(quote(c)))],
    )
    row = F.struct(*[F.col(quote(c)) for c in others])
    return others, row, order


def late_activity_events(
    log: DataFrame, max_delay: _dt.timedelta = _dt.timedelta(hours=24),
    event_col: str = "activity_timestamp", arrival_col: str = "ingested_at",
) -> DataFrame:
    """Events that arrived more than ``max_delay`` after they happened, or before."""
    delay_us = int(max_delay / _dt.timedelta(microseconds=1))
    diff = F.timestamp_diff("MICROSECOND", F.col(event_col), F.col(arrival_col))
    return log.where(F.col(event_col).isNotNull() & ((diff > F.lit(delay_us)) | (diff < 0))).select(
        "event_id", "user_id", event_col, arrival_col,
        seconds_between(F.col(event_col), F.col(arrival_col)).alias("delay_seconds"),
        month_start(F.col(event_col)).alias("year_month"),
    )


def activity_reject_reasons() -> Column:
    """Array of rejection reasons for one activity row, in a fixed order."""
    t = F.col("activity_type")
    return reasons(
        (F.col("activity_timestamp").isNull(), "missing_activity_timestamp"),
        (F.col("user_id").isNull(), "missing_user_id"),
        (t.isNull(), "missing_activity_type"),
        (t.isNotNull() & ~t.isin(*ACTIVITY_TYPES), "unknown_activity_type"),
        ((t == F.lit("view_product")) & F.col("product_id").isNull(), "view_without_product"),
        (F.col("ingested_at") < F.col("activity_timestamp"), "arrived_before_event"),
    )


def quarantine_bad_activity(log: DataFrame) -> DataFrame:
    """Every activity row with its ``reasons``; an empty array marks an accepted row."""
    return log.withColumn("reasons", activity_reject_reasons())


def activity_log_quality_suite(log: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """Anonymous-row and repeated-row checks over the last days of arrivals.

    An empty slice yields the single ``fetch_data`` error row, never a pass.
    """
    sl = recent_rows(log, "ingested_at", as_of, lookback_days)
    dups = duplicate_counts(sl).scalar()
    stats = sl.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_id").isNull()).alias("nulls"),
    ).select("n", "nulls", F.coalesce(dups, F.lit(0)).alias("dups"))

    def row(name: str, n: Column, template: str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.when(n > 0, F.lit("failed")).otherwise(F.lit("passed")).alias("status"),
            n.cast("bigint").alias("violations"),
            F.when(n > 0, F.format_string(template, n)).alias("message"),
        )

    error = F.struct(
        F.lit("fetch_data").alias("check_name"),
        F.lit("error").alias("status"),
        F.lit(None).cast("bigint").alias("violations"),
        F.lit("Failed to fetch data: the slice holds no rows").alias("message"),
    )
    rows = F.when(F.col("n") == 0, F.array(error)).otherwise(
        F.array(
            row("null_values", F.col("nulls"), "Found %d null values"),
            row("duplicate_rows", F.col("dups"), "Found %d duplicate rows"),
        )
    )
    return stats.select(F.inline(rows))

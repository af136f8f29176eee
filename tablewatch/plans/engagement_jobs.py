"""The monthly engagement job, whole and incremental.

The whole job reads the activity log with its declared schema, computes the
report and publishes it as a catalog table that switches atomically to the
new version.

The incremental job never rereads the whole log. It keeps three state tables
at the grain the report is built from: product activities per (month, user),
distinct (month, product, user) product views, and distinct (user, month)
pairs of the whole log. Each run reads only rows that arrived since the last
committed run (a pushed filter on ``ingested_at``), folds them into the state
and rebuilds the report from the state. Late events therefore correct any
earlier month, including a user's first month and so other months' retention.

The state is a versioned store cut by month: a run rewrites only the months its
rows belong to and publishes all three tables at once, together with the
arrival time up to which they count. An interrupted run publishes nothing, and
the next one starts again from the last version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import time_literal
from tablewatch.operators import engagement as EN
from tablewatch.sources import sinks, versioned

STATE = {
    "user_months": "year_month date, user_id bigint, total_activities bigint",
    "views": "year_month date, product_id bigint, user_id bigint",
    "cohort_months": "user_id bigint, year_month date",
}


def engagement_report_job(spark: SparkSession, log: DataFrame, path: str, table: str) -> DataFrame:
    """Compute the report over every stored row and publish it as ``table``."""
    sinks.publish_table(spark, EN.engagement_report(log), path, table)
    return spark.table(table)


def _delta_state(rows: DataFrame, ts_col: str, view_type: str) -> dict[str, DataFrame]:
    activity = EN.product_activity(rows, ts_col)
    return {
        "user_months": activity.groupBy("year_month", "user_id").agg(
            F.count(F.lit(1)).alias("total_activities")
        ),
        "views": activity.where(F.col("activity_type") == F.lit(view_type))
        .select("year_month", "product_id", "user_id")
        .distinct(),
        "cohort_months": EN.user_months_all(rows, ts_col),
    }


def _add_activities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year_month", "user_id").agg(F.sum("total_activities").cast("bigint").alias("total_activities"))


def update_engagement_report(
    spark: SparkSession,
    log: DataFrame,
    state_path: str,
    upto=None,
    view_type: str = EN.VIEW_TYPE,
    ts_col: str = "activity_timestamp",
    arrival_col: str = "ingested_at",
) -> DataFrame:
    """Fold rows that arrived since the last run (and before ``upto``) into the state.

    Returns the report rebuilt from the new state. A run that finds no new rows
    commits nothing and returns the report of the current state.
    """
    last = versioned.newest(spark, state_path)
    arrivals = log
    if last is not None:
        arrivals = arrivals.where(F.col(arrival_col) >= time_literal(last.note))
    if upto is not None:
        arrivals = arrivals.where(F.col(arrival_col) < time_literal(upto))
    newest = arrivals.agg(F.max(arrival_col)).first()[0]
    if newest is not None:
        bound = upto if upto is not None else newest + _dt.timedelta(microseconds=1)
        last = fold_rows(spark, arrivals, state_path, note=str(bound), view_type=view_type, ts_col=ts_col)
    return report_from_state(spark, last)


def fold_rows(
    spark: SparkSession,
    rows: DataFrame,
    state_path: str,
    run: int | None = None,
    note: str | None = None,
    view_type: str = EN.VIEW_TYPE,
    ts_col: str = "activity_timestamp",
) -> versioned.Version:
    """Merge ``rows`` into the newest state and publish it as version ``run`` (by default the next)."""
    month = F.date_format("year_month", "yyyy-MM")
    combine = {"user_months": _add_activities}
    changes = {
        name: versioned.Change(new, month, combine.get(name, DataFrame.distinct))
        for name, new in _delta_state(rows, ts_col, view_type).items()
    }
    return versioned.merge(spark, state_path, changes, run, note)


def report_from_state(spark: SparkSession, state: versioned.Version | None, k: int = 3) -> DataFrame:
    """The engagement report rebuilt from one version of the state."""
    table = {name: versioned.read(spark, state, name, ddl) for name, ddl in STATE.items()}
    views = table["views"].groupBy("year_month", "product_id").agg(F.count("user_id").alias("unique_views"))
    return EN.assemble_report(table["user_months"], views, table["cohort_months"], k)

"""Ready-made jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding ``activity_log.parquet``, ``sensor_readings.parquet``,
``sensors.parquet`` and ``check_rules.parquet``. Each job reads what it needs
with the declared schema and applies the library operators with the standard
parameters: a run date of 2025-01-01, a seven-day lookback, the null test on
``sensor_id``, the range test on ``temperature`` within [-50, 50] and the
z-score test on ``reading`` with threshold 3.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import time_literal
from tablewatch.operators import activity as ACT
from tablewatch.operators import alerts as AL
from tablewatch.operators import engagement as EN
from tablewatch.operators import quality as QU
from tablewatch.operators import sensors as SE
from tablewatch.operators import violations as VI
from tablewatch.plans.reading_jobs import current_readings, merge_readings
from tablewatch.session import configure
from tablewatch.sources import sinks
from tablewatch.sources.files import read_named, scan_activity_log as _scan_log, scan_table as _scan_table

AS_OF = _dt.date(2025, 1, 1)
CONFIG = QU.QualityConfig()


def _log(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return _scan_log(spark, base)


def _readings(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return _scan_table(spark, base)


def _slice(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return QU.recent_rows(_readings(spark, base), CONFIG.ts_col, as_of, CONFIG.lookback_days)


# Engagement ---------------------------------------------------------------

def scan_activity_log(spark: SparkSession, base: str) -> DataFrame:
    return _log(spark, base)


def product_activity(spark: SparkSession, base: str) -> DataFrame:
    return EN.product_activity(_log(spark, base))


def user_month_activity(spark: SparkSession, base: str) -> DataFrame:
    return EN.user_month_activity(EN.product_activity(_log(spark, base)))


def monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return EN.monthly_active_users(user_month_activity(spark, base))


def first_activity_month(spark: SparkSession, base: str) -> DataFrame:
    return EN.first_activity_month(_log(spark, base))


def returning_users(spark: SparkSession, base: str) -> DataFrame:
    return EN.returning_users(_log(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return EN.cohort_retention(EN.returning_users(_log(spark, base)))


def retention_rate(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    mau = EN.monthly_active_users(EN.user_month_activity(EN.product_activity(log)))
    return EN.retention_rate(mau, EN.cohort_retention(EN.returning_users(log)))


def avg_activities_per_user(spark: SparkSession, base: str) -> DataFrame:
    return EN.avg_activities_per_user(user_month_activity(spark, base))


def product_unique_views(spark: SparkSession, base: str) -> DataFrame:
    return EN.product_unique_views(EN.product_activity(_log(spark, base)))


def product_rank(spark: SparkSession, base: str) -> DataFrame:
    return EN.product_rank(product_unique_views(spark, base))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return EN.top_products(product_unique_views(spark, base), 3)


def top_product_arrays(spark: SparkSession, base: str) -> DataFrame:
    return EN.top_product_arrays(top_products(spark, base))


def engagement_report(spark: SparkSession, base: str) -> DataFrame:
    return EN.engagement_report(_log(spark, base))


def cohort_retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    return EN.cohort_retention_matrix(_log(spark, base))


def dedupe_activity_events(spark: SparkSession, base: str) -> DataFrame:
    return ACT.dedupe_events(_log(spark, base))


def late_activity_events(spark: SparkSession, base: str) -> DataFrame:
    return ACT.late_activity_events(_log(spark, base))


def quarantine_bad_activity(spark: SparkSession, base: str) -> DataFrame:
    return sinks.write_by_verdict(ACT.quarantine_bad_activity(_log(spark, base)), _out(spark, "judged-activity"))


def activity_log_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    return ACT.activity_log_quality_suite(_log(spark, base), AS_OF)


# Quality of the readings table -------------------------------------------

def scan_table(spark: SparkSession, base: str) -> DataFrame:
    return _readings(spark, base)


def recent_rows(spark: SparkSession, base: str) -> DataFrame:
    return _slice(spark, base)


def quality_profile(spark: SparkSession, base: str) -> DataFrame:
    return QU.quality_profile(_slice(spark, base), CONFIG)


def z_scores(spark: SparkSession, base: str) -> DataFrame:
    return QU.z_scores(_slice(spark, base), CONFIG.zscore_col)


def _single_check(spark: SparkSession, base: str, name: str) -> DataFrame:
    return QU.result_rows(QU.slice_statistics(_slice(spark, base), CONFIG), CONFIG, only=name)


def check_nulls(spark: SparkSession, base: str) -> DataFrame:
    return _single_check(spark, base, "null_values")


def check_outliers(spark: SparkSession, base: str) -> DataFrame:
    return _single_check(spark, base, "outliers_z_score")


def check_value_range(spark: SparkSession, base: str) -> DataFrame:
    return _single_check(spark, base, "value_range")


def check_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return _single_check(spark, base, "duplicate_rows")


def quality_suite(spark: SparkSession, base: str) -> DataFrame:
    return QU.quality_suite(_slice(spark, base), CONFIG)


def quality_suite_empty(spark: SparkSession, base: str) -> DataFrame:
    readings = _readings(spark, base)
    empty = QU.quality_suite(QU.recent_rows(readings, CONFIG.ts_col, _dt.date(2027, 1, 1)), CONFIG)
    inf_cfg = CONFIG.replace(zscore_col="pressure_kpa")
    infinite = QU.quality_suite(QU.recent_rows(readings, CONFIG.ts_col, AS_OF), inf_cfg)
    return empty.select(F.lit("empty").alias("run"), "*").unionByName(
        infinite.select(F.lit("infinite").alias("run"), "*")
    )


def custom_checks(spark: SparkSession, base: str) -> DataFrame:
    as_of_ts = time_literal(AS_OF)
    custom = {
        "negative_battery": F.col("battery_pct") < 0,
        "written_before_measured": F.col("updated_at") < F.col("measured_at"),
        "future_measurement": F.col("measured_at") > as_of_ts,
    }
    return QU.quality_suite(_slice(spark, base), CONFIG, custom=custom)


def quality_verdict(spark: SparkSession, base: str) -> DataFrame:
    return AL.quality_verdict(quality_suite(spark, base))


def check_alerts(spark: SparkSession, base: str) -> DataFrame:
    return AL.check_alerts(quality_suite(spark, base))


def summary_alert(spark: SparkSession, base: str) -> DataFrame:
    return AL.summary_alert(quality_verdict(spark, base))


def ticket_records(spark: SparkSession, base: str) -> DataFrame:
    return AL.ticket_records(quality_verdict(spark, base), "DQ")


def null_rows(spark: SparkSession, base: str) -> DataFrame:
    return VI.null_rows(_slice(spark, base))


def numeric_outliers(spark: SparkSession, base: str) -> DataFrame:
    return VI.numeric_outliers(_slice(spark, base), ("row_id",))


def out_of_range_rows(spark: SparkSession, base: str) -> DataFrame:
    return VI.out_of_range_rows(_slice(spark, base), ("row_id",), VI.SENSOR_LIMITS)


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return VI.duplicate_rows(_slice(spark, base))


def distinct_readings(spark: SparkSession, base: str) -> DataFrame:
    return VI.distinct_rows(_slice(spark, base))


def missing_intervals(spark: SparkSession, base: str) -> DataFrame:
    return VI.missing_intervals(
        spark, _readings(spark, base), "measured_at",
        _dt.datetime(2024, 10, 1), _dt.datetime(2025, 1, 1), _dt.timedelta(hours=1),
    )


def missing_intervals_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    return VI.missing_intervals_by_key(
        _readings(spark, base), read_named(spark, base, "sensors"), "sensor_id", "measured_at",
        "cadence_seconds", _dt.datetime(2024, 10, 1), _dt.datetime(2025, 1, 1),
    )


def quality_profile_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    cfg = CONFIG.replace(null_col="reading")
    return QU.quality_profile(_slice(spark, base), cfg, by=("sensor_id",))


def quality_suite_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    cfg = CONFIG.replace(null_col="reading")
    sl = _slice(spark, base).where(F.col("sensor_id").isNotNull())
    return QU.quality_suite(sl, cfg, by=("sensor_id",))


# Registry and timing ------------------------------------------------------

def unregistered_sensors(spark: SparkSession, base: str) -> DataFrame:
    return SE.unregistered_sensors(_readings(spark, base), read_named(spark, base, "sensors"))


def silent_sensors(spark: SparkSession, base: str) -> DataFrame:
    return SE.silent_sensors(_readings(spark, base), read_named(spark, base, "sensors"), AS_OF)


def readings_after_retirement(spark: SparkSession, base: str) -> DataFrame:
    return SE.readings_after_retirement(_readings(spark, base), read_named(spark, base, "sensors"))


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    return SE.late_readings(_readings(spark, base))


def quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    return sinks.write_by_verdict(SE.quarantine_bad_readings(_readings(spark, base)), _out(spark, "judged-readings"))


def merge_reading_updates(spark: SparkSession, base: str) -> DataFrame:
    return merge_readings(spark, _readings(spark, base), _out(spark, "current-readings"))


# Configured rules -----------------------------------------------------------

def validate_check_rules(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import rules as RU

    tables = {"sensor_readings": _readings(spark, base), "activity_log": _log(spark, base)}
    return RU.validate_check_rules(spark, read_named(spark, base, "check_rules"), tables)


def rule_driven_suite(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import rules as RU

    return RU.rule_driven_suite(
        spark, read_named(spark, base, "check_rules"), _slice(spark, base), "sensor_readings", AS_OF
    )


# Approximate statistics -----------------------------------------------------

def approx_monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import approx as AP

    return AP.approx_monthly_active_users(_log(spark, base))


def approx_product_unique_views(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import approx as AP

    return AP.approx_product_unique_views(_log(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import approx as AP

    return AP.approx_top_products(_log(spark, base))


def approx_reading_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import approx as AP

    return AP.approx_quantiles(_readings(spark, base), "sensor_id", "reading")


def sampled_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import approx as AP

    return AP.sampled_quality_profile(_slice(spark, base))


# Jobs with outputs --------------------------------------------------------------

def _out(spark: SparkSession, label: str) -> str:
    from tablewatch.session import scratch_path

    return scratch_path(spark, label)


def daily_quality_run(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import quality_jobs as QJ
    out = _out(spark, "daily-quality")
    QJ.daily_quality_run(
        _readings(spark, base), AS_OF, CONFIG, "DQ",
        metrics_path=f"{out}/metrics", results_path=f"{out}/results", outbox_path=f"{out}/outbox",
    )
    return sinks.read_by_run_date(spark, f"{out}/outbox").drop("run_date")


def quality_history(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import quality_jobs as QJ

    return QJ.backfill_history(spark, _readings(spark, base), _out(spark, "quality-history"), CONFIG)


def sink_metrics(spark: SparkSession, base: str) -> DataFrame:
    path = f"{_out(spark, 'metrics')}/metrics"
    readings = _readings(spark, base)
    for as_of in (_dt.date(2024, 12, 25), AS_OF, _dt.date(2024, 12, 25)):
        prof = QU.quality_profile(QU.recent_rows(readings, CONFIG.ts_col, as_of), CONFIG)
        sinks.write_metrics(prof, path, as_of)
    return sinks.read_by_run_date(spark, path).select(
        "run_date", "row_count", "null_count", "min_value", "max_value", "mean", "stddev", "duplicate_count"
    )


def sink_alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import quality_jobs as QJ
    path = f"{_out(spark, 'outbox')}/outbox"
    readings = _readings(spark, base)
    for as_of in (AS_OF, _dt.date(2024, 12, 25), _dt.date(2024, 12, 25)):
        QJ.daily_quality_run(readings, as_of, CONFIG, "DQ", outbox_path=path)
    return sinks.read_by_run_date(spark, path).select("run_date", "channel", "check_name", "payload")


def scaler_fit_score(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import quality_jobs as QJ

    readings = _readings(spark, base)
    path = f"{_out(spark, 'scaler')}/fitted"
    QJ.fit_scaler(readings, "reading", _dt.datetime(2024, 12, 18), _dt.datetime(2024, 12, 25)).write.parquet(path)
    fitted = spark.read.parquet(path)
    return QJ.score_with_scaler(
        readings, fitted, "reading", _dt.datetime(2024, 12, 25), _dt.datetime(2025, 1, 1)
    )


def engagement_report_job(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import engagement_jobs as EJ

    out = _out(spark, "engagement-report")
    table = "engagement_report_" + out.rsplit("-", 1)[-1][:12]
    return EJ.engagement_report_job(spark, _log(spark, base), f"{out}/report", table)


def engagement_report_incremental(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import engagement_jobs as EJ

    out = _out(spark, "engagement-incremental")
    log = _log(spark, base)
    EJ.update_engagement_report(spark, log, f"{out}/state", upto=_dt.datetime(2024, 12, 1))
    return EJ.update_engagement_report(spark, log, f"{out}/state")


# Streams ----------------------------------------------------------------------
#
# Each job streams a table's files with the available-now trigger, so it drains
# what has arrived and stops, then reads back what the stream wrote. Outputs
# and checkpoints live in a fresh folder under the checkpoint root.

SPAN_START = _dt.datetime(2024, 10, 1)
SPAN_END = _dt.datetime(2025, 1, 1)
# Readings of the span are written by then; later write times are clock faults.
WRITTEN_BY = SPAN_END + _dt.timedelta(days=7)


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    from tablewatch.sources.files import stream_named

    configure(spark)
    return stream_named(spark, base, name)


def _schema(name: str, *extra):
    """A copy of the declared schema of ``name`` with ``extra`` fields appended."""
    from pyspark.sql import types as T

    from tablewatch.sources.files import SCHEMAS

    return T.StructType(list(SCHEMAS[name].fields) + list(extra))


def stream_dedupe_activity_events(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-dedupe")
    ST.run_to_end(ST.stream_dedupe_events(_stream(spark, base, "activity_log"), f"{out}/events", f"{out}/checkpoint"))
    return ST.read_batches(spark, f"{out}/events", _schema("activity_log")).drop(ST.BATCH_COL)


def stream_null_rows(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import types as T

    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-null-rows")
    ST.run_to_end(ST.stream_null_rows(_stream(spark, base, "sensor_readings"), f"{out}/rows", f"{out}/checkpoint"))
    schema = _schema("sensor_readings", T.StructField("null_columns", T.ArrayType(T.StringType())))
    return spark.read.schema(schema).parquet(f"{out}/rows")


def stream_late_readings(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-late")
    ST.run_to_end(ST.stream_late_readings(_stream(spark, base, "sensor_readings"), f"{out}/rows", f"{out}/checkpoint"))
    batch = SE.late_readings(_readings(spark, base))
    return spark.read.schema(batch.schema).parquet(f"{out}/rows")


def stream_quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import types as T

    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-quarantine")
    ST.run_to_end(
        ST.stream_quarantine_readings(
            _stream(spark, base, "sensor_readings"), f"{out}/curated", f"{out}/quarantine", f"{out}/checkpoint"
        )
    )
    schema = _schema("sensor_readings")
    curated = ST.read_batches(spark, f"{out}/curated", schema).drop(ST.BATCH_COL).withColumn(
        "reasons", F.array().cast(T.ArrayType(T.StringType()))
    )
    quarantined = ST.read_batches(
        spark, f"{out}/quarantine", _schema("sensor_readings", T.StructField("reasons", T.ArrayType(T.StringType())))
    ).drop(ST.BATCH_COL)
    return curated.unionByName(quarantined)


def stream_merge_readings(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-merge")
    ST.run_to_end(ST.stream_merge_readings(_stream(spark, base, "sensor_readings"), f"{out}/current", f"{out}/checkpoint"))
    return current_readings(spark, f"{out}/current", _schema("sensor_readings"))


def stream_monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-mau")
    ST.run_to_end(ST.stream_monthly_active_users(_stream(spark, base, "activity_log"), out, f"{out}/checkpoint"))
    return ST.read_figures(spark, out)


def stream_product_unique_views(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-views")
    ST.run_to_end(ST.stream_product_unique_views(_stream(spark, base, "activity_log"), out, f"{out}/checkpoint"))
    return ST.read_figures(spark, out)


def stream_engagement_report(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-report")
    ST.run_to_end(ST.stream_engagement_report(_stream(spark, base, "activity_log"), out, f"{out}/checkpoint"))
    return ST.current_report(spark, out)


def stream_duplicates(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import types as T

    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-duplicates")
    readings = _stream(spark, base, "sensor_readings")
    ST.run_to_end(ST.stream_duplicates(readings, f"{out}/groups", f"{out}/checkpoint", not_after=WRITTEN_BY))
    ST.close_duplicates(spark, _readings(spark, base), f"{out}/groups", f"{out}/closing")
    schema = _schema("sensor_readings", T.StructField("copies", T.LongType()))
    return spark.read.schema(schema).parquet(f"{out}/groups").unionByName(
        spark.read.schema(schema).parquet(f"{out}/closing")
    )


def _quality_windows(spark: SparkSession, base: str) -> str:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-windows")
    readings = _stream(spark, base, "sensor_readings")
    ST.run_to_end(ST.stream_quality_windows(readings, out, f"{out}/checkpoint", CONFIG, not_after=WRITTEN_BY))
    ST.close_quality_windows(spark, _readings(spark, base), out, CONFIG)
    return out


def stream_quality_windows(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _quality_windows(spark, base)
    return ST.read_batches(spark, f"{out}/windows", ST.WINDOW_SCHEMA).drop(ST.BATCH_COL)


def stream_check_alerts(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _quality_windows(spark, base)
    return ST.read_batches(spark, f"{out}/outbox", ST.ALERT_SCHEMA).drop(ST.BATCH_COL)


def stream_missing_intervals(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.streaming import streams as ST

    out = _out(spark, "stream-gaps")
    ST.run_to_end(
        ST.stream_missing_intervals(
            _stream(spark, base, "sensor_readings"), out, f"{out}/checkpoint",
            "measured_at", "updated_at", SPAN_START, SPAN_END, not_after=WRITTEN_BY,
        )
    )
    ST.close_missing_intervals(spark, out, SPAN_START, SPAN_END)
    return ST.empty_intervals(spark, out, SPAN_START)


# Models -------------------------------------------------------------------------

def iterative_outlier_removal(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import models as MO

    return MO.iterative_outlier_removal(_slice(spark, base), CONFIG.zscore_col, "row_id", CONFIG.z_threshold)


def multivariate_reading_anomalies(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import models as MO

    return MO.multivariate_anomalies(_slice(spark, base))


def reading_clusters(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import models as MO

    return MO.reading_clusters(_readings(spark, base))


def return_propensity(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.operators import models as MO

    return MO.return_propensity(_log(spark, base))



# Health and drift ---------------------------------------------------------------

def sensor_daily_health(spark: SparkSession, base: str) -> DataFrame:
    return SE.sensor_daily_health(_readings(spark, base), read_named(spark, base, "sensors"))


def quality_drift(spark: SparkSession, base: str) -> DataFrame:
    from tablewatch.plans import quality_jobs as QJ

    return QJ.quality_drift(_readings(spark, base), CONFIG)

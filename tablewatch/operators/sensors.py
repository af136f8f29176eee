"""Operators that relate the readings table to the sensor registry and to time.

The registry is small (one row per device) and the readings are large, so
readings are aggregated to one row per sensor id before any join where the
question allows it. Joins are left to adaptive execution, which broadcasts the
registry from its measured size and splits a skewed sensor's partition when a
shuffle join is chosen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import (
    as_date,
    field_type,
    infinite,
    is_float,
    midnight_before,
    normalised_id,
    quote,
    reasons,
    seconds_between,
    time_literal,
)


def unregistered_sensors(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting sensor ids (exact spelling) absent from the registry, with volume and span."""
    per_id = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    )
    return per_id.join(registry.select("sensor_id"), "sensor_id", "left_anti")


def silent_sensors(
    readings: DataFrame, registry: DataFrame, as_of, lookback_days: int = 7,
    ts_col: str = "updated_at",
) -> DataFrame:
    """In-service registered sensors with no reading in the lookback slice.

    A reading belongs to a sensor when its id, trimmed and lower-cased, equals
    the registered id. ``last_updated_at`` is the latest reading before the
    slice, NULL when the sensor never reported.
    """
    dtype = field_type(readings, ts_col)
    cutoff = time_literal(midnight_before(as_of, lookback_days), dtype)
    as_of_ts = time_literal(as_date(as_of), dtype)
    ts = F.col(quote(ts_col))
    in_service = registry.where(
        (F.col("installed_at") < as_of_ts)
        & (F.col("retired_at").isNull() | (F.col("retired_at") > cutoff))
    ).select("sensor_id", "site", "kind")
    heard = readings.where(ts >= cutoff).select(normalised_id(F.col("sensor_id")).alias("sensor_id")).distinct()
    before = (
        readings.where(ts < cutoff)
        .groupBy(normalised_id(F.col("sensor_id")).alias("sensor_id"))
        .agg(F.max(ts).alias("last_updated_at"))
    )
    silent = in_service.join(heard, "sensor_id", "left_anti")
    return silent.join(before, "sensor_id", "left").select(
        "sensor_id", "site", "kind", "last_updated_at"
    )


def readings_after_retirement(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings measured after the registered retirement of the sensor they belong to."""
    retired = registry.where(F.col("retired_at").isNotNull()).select(
        F.col("sensor_id").alias("_reg"), "retired_at"
    )
    r = readings.where(F.col("measured_at").isNotNull()).select(
        "row_id", "measured_at", normalised_id(F.col("sensor_id")).alias("_norm")
    )
    return (
        r.join(retired, r["_norm"] == retired["_reg"])
        .where(F.col("measured_at") > F.col("retired_at"))
        .select("row_id", F.col("_reg").alias("sensor_id"), "measured_at", "retired_at")
    )


def late_readings(
    readings: DataFrame, max_delay: _dt.timedelta = _dt.timedelta(hours=1),
    event_col: str = "measured_at", write_col: str = "updated_at",
) -> DataFrame:
    """Rows written more than ``max_delay`` after they were measured."""
    delay_us = int(max_delay / _dt.timedelta(microseconds=1))
    diff = F.timestamp_diff("MICROSECOND", F.col(event_col), F.col(write_col))
    return readings.where(diff > F.lit(delay_us)).select(
        "row_id", "sensor_id", event_col, write_col,
        seconds_between(F.col(event_col), F.col(write_col)).alias("delay_seconds"),
    )


def reading_reject_reasons(readings: DataFrame, lower: float = -50.0, upper: float = 50.0):
    """Array of rejection reasons for one reading, in a fixed order; empty when accepted."""
    floats = [f.name for f in readings.schema.fields if is_float(f.dataType)]
    temp = F.nanvl(F.col("temperature"), F.lit(None).cast("double"))
    any_inf = F.lit(False)
    for c in floats:
        any_inf = any_inf | infinite(F.col(quote(c)))
    future = F.col("measured_at") > F.timestamp_add("HOUR", F.lit(1), F.col("updated_at"))
    return reasons(
        (F.col("sensor_id").isNull(), "missing_sensor_id"),
        (F.col("measured_at").isNull(), "missing_measured_at"),
        (F.col("updated_at").isNull(), "missing_updated_at"),
        (temp.isNotNull() & ((temp < F.lit(lower)) | (temp > F.lit(upper))), "temperature_out_of_range"),
        (any_inf, "infinite_value"),
        (future, "future_measurement"),
    )


def quarantine_bad_readings(readings: DataFrame) -> DataFrame:
    """Every reading with its ``reasons``; an empty array marks an accepted row."""
    return readings.withColumn("reasons", reading_reject_reasons(readings))


def latest_versions(feed: DataFrame, key: str = "row_id", version_col: str = "updated_at") -> DataFrame:
    """One row per key: the version with the greatest ``version_col`` (NULL loses).

    ``max_by`` over the whole row keeps this a single aggregation with
    map-side partial results, so a key with many versions never gathers them
    in one place. Ties are broken by the rest of the row, deterministically.
    """
    others = [c for c in feed.columns if c != key]
    order = F.struct(
        F.col(quote(version_col)).isNotNull(),
        F.col(quote(version_col)),
        *[F.col(quote(c)) for c in others if c != version_col],
    )
    row = F.struct(*[F.col(quote(c)) for c in others])
    return feed.groupBy(quote(key)).agg(F.max_by(row, order).alias("_r")).select(
        quote(key), *[F.col("_r")[c].alias(c) for c in others]
    )


def sensor_daily_health(
    readings: DataFrame, registry: DataFrame, ts_col: str = "measured_at",
    lower: float = -50.0, upper: float = 50.0,
) -> DataFrame:
    """Per reporting sensor and day: volume against its cadence, and its dirt.

    ``rows`` are the readings measured that day, ``expected`` the readings a
    full day holds at the registered cadence (NULL for unregistered sensors)
    and ``completeness`` their ratio. ``missing_values`` counts rows with a
    missing temperature or reading, ``out_of_range`` temperatures outside the
    inclusive limits and ``faults`` rows whose status reads ``fault``. Rows
    are reduced per sensor and day before the registry join, so the join sees
    one row per sensor-day.
    """
    ts = F.col(quote(ts_col))
    temp = F.nanvl(F.col("temperature"), F.lit(None).cast("double"))
    value = F.nanvl(F.col("reading"), F.lit(None).cast("double"))
    days = (
        readings.where(F.col("sensor_id").isNotNull() & ts.isNotNull())
        .groupBy("sensor_id", F.to_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(temp.isNull() | value.isNull()).alias("missing_values"),
            F.count_if((temp < F.lit(lower)) | (temp > F.lit(upper))).alias("out_of_range"),
            F.count_if(F.lower(F.trim(F.col("status"))) == F.lit("fault")).alias("faults"),
        )
    )
    reg = registry.select("sensor_id", "cadence_seconds")
    j = days.join(reg, "sensor_id", "left")
    expected = F.floor(F.lit(86400) / F.col("cadence_seconds")).cast("bigint")
    return j.select(
        "sensor_id", "day", "rows", expected.alias("expected"),
        (F.col("rows") / expected).cast("double").alias("completeness"),
        "missing_values", "out_of_range", "faults",
    )

"""Row-level listings behind the checks: which rows and values broke which rule.

The checks count; these operators list. Each keeps the work distributed: the
per-column moments enter as one scalar subquery, wide rows are turned into
(column, value) pairs only after filtering to the offending ones, and time
grids are generated with ``spark.range`` so a long, fine grid is spread over
tasks instead of being one in-memory array.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import (
    time_literal,
    clean,
    finite,
    field_type,
    is_float,
    is_numeric,
    missing,
    quote,
    reasons,
    time_literal,
)
from tablewatch.operators.quality import z_value
from tablewatch.operators.repeats import repeated_rows

SENSOR_LIMITS = {
    "temperature": (-50.0, 50.0),
    "humidity": (0.0, 100.0),
    "battery_pct": (0.0, 100.0),
}


def null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows holding any missing value, with ``null_columns`` naming them in column order."""
    names = list(cols) if cols is not None else df.columns
    pairs = [(missing(F.col(quote(n)), field_type(df, n)), n) for n in names]
    return df.withColumn("null_columns", reasons(*pairs)).where(F.size("null_columns") > 0)


def _pairs_rows(df: DataFrame, id_cols: Sequence[str], items: list[Column]) -> DataFrame:
    """Keep the candidate structs flagged ``_hit`` and turn each into an output row."""
    kept = F.filter(F.array(*items), lambda s: s["_hit"])
    return df.select(*[quote(c) for c in id_cols], F.inline(kept)).drop("_hit")


def numeric_outliers(
    df: DataFrame,
    id_cols: Sequence[str] = ("row_id",),
    cols: Sequence[str] | None = None,
    z_threshold: float = 3.0,
) -> DataFrame:
    """One row per (row, numeric column) whose population z-score exceeds the threshold.

    Moments per column skip NULL, NaN and infinities. All columns' moments come
    from a single aggregation read back as one scalar struct.
    """
    if cols is None:
        cols = [
            f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in id_cols
        ]
    vals = {c: F.col(quote(c)).cast("double") for c in cols}
    good = {c: F.when(finite(v), v) for c, v in vals.items()}
    moments = df.agg(
        F.struct(
            *[F.avg(g).alias(f"m{i}") for i, g in enumerate(good.values())],
            *[F.stddev_pop(g).alias(f"s{i}") for i, g in enumerate(good.values())],
        ).alias("m")
    ).scalar()
    items = []
    for i, (c, g) in enumerate(good.items()):
        z = z_value(g, F.col(f"_m.m{i}"), F.col(f"_m.s{i}"))
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                g.alias("value"),
                z.alias("z_score"),
                F.coalesce(F.abs(z) > F.lit(z_threshold), F.lit(False)).alias("_hit"),
            )
        )
    with_m = df.withColumn("_m", moments)
    return _pairs_rows(with_m, id_cols, items)


def out_of_range_rows(
    df: DataFrame,
    id_cols: Sequence[str] = ("row_id",),
    limits: Mapping[str, tuple[float, float]] = SENSOR_LIMITS,
) -> DataFrame:
    """One row per (row, limited column) whose non-missing value lies outside its limits."""
    items = []
    for c, (lo, hi) in limits.items():
        v = clean(F.col(quote(c)), field_type(df, c)).cast("double")
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                v.alias("value"),
                F.lit(float(lo)).alias("lower"),
                F.lit(float(hi)).alias("upper"),
                F.coalesce((v < F.lit(float(lo))) | (v > F.lit(float(hi))), F.lit(False)).alias("_hit"),
            )
        )
    return _pairs_rows(df, id_cols, items)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each group of whole-row copies with more than one member, NaN shown as NULL."""
    return repeated_rows(df)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The rows with whole-row copies collapsed (NaN equal to NULL), values kept.

    Float columns are grouped on their NaN-free form and reported through
    ``max``, which returns NaN for a group of NaNs and the value otherwise.
    """
    floats = [f.name for f in df.schema.fields if is_float(f.dataType)]
    keys = [
        clean(F.col(quote(f.name)), f.dataType).alias(f"_k_{f.name}") if f.name in floats
        else F.col(quote(f.name))
        for f in df.schema.fields
    ]
    grouped = df.groupBy(*keys).agg(*[F.max(quote(c)).alias(c) for c in floats])
    return grouped.select(*[quote(c) for c in df.columns])


def _step_micros(step: _dt.timedelta | int) -> int:
    if isinstance(step, _dt.timedelta):
        return int(step / _dt.timedelta(microseconds=1))
    return int(step) * 1_000_000


def _micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", time_literal(_dt.datetime(1970, 1, 1)), c)


def missing_intervals(
    spark: SparkSession,
    df: DataFrame,
    ts_col: str,
    start,
    end,
    step: _dt.timedelta | int = _dt.timedelta(hours=1),
) -> DataFrame:
    """Buckets ``[start + i*step, start + (i+1)*step)`` inside ``[start, end)`` holding no row.

    The grid comes from ``spark.range`` (partitioned, never one array) and is
    anti-joined with the distinct bucket numbers that hold rows.
    """
    dtype = field_type(df, ts_col)
    s_lit = time_literal(start, dtype)
    e_lit = time_literal(end, dtype)
    start_dt = start if isinstance(start, _dt.datetime) else _dt.datetime.fromisoformat(str(start))
    end_dt = end if isinstance(end, _dt.datetime) else _dt.datetime.fromisoformat(str(end))
    step_us = _step_micros(step)
    total_us = int((end_dt - start_dt) / _dt.timedelta(microseconds=1))
    n = total_us // step_us
    ts = F.col(quote(ts_col))
    seen = (
        df.where((ts >= s_lit) & (ts < e_lit))
        .select(F.floor(F.timestamp_diff("MICROSECOND", s_lit, ts) / F.lit(step_us)).cast("bigint").alias("id"))
        .distinct()
    )
    grid = spark.range(0, n)
    gaps = grid.join(seen, "id", "left_anti")
    begin = F.timestamp_add("MICROSECOND", F.col("id") * F.lit(step_us), s_lit)
    return gaps.select(
        begin.cast(dtype).alias("interval_start"),
        F.timestamp_add("MICROSECOND", F.lit(step_us), begin).cast(dtype).alias("interval_end"),
    )


def missing_intervals_by_key(
    df: DataFrame,
    registry: DataFrame,
    key: str,
    ts_col: str,
    cadence_col: str,
    start,
    end,
) -> DataFrame:
    """Per series, empty buckets of its own cadence between its first and last reading.

    Buckets are multiples of the cadence counted from 1970-01-01. Instead of
    building every series' full grid, each series' distinct occupied buckets
    are ordered and only the holes between neighbours are expanded, so the
    work is proportional to readings plus gaps. A series' distinct buckets are
    bounded by its time span over its cadence, not by data volume.
    """
    dtype = field_type(df, ts_col)
    ts = F.col(quote(ts_col))
    reg = registry.select(
        F.col(quote(key)).alias("_key"), F.col(quote(cadence_col)).cast("bigint").alias("_cad")
    ).where(F.col("_cad") > 0)
    rows = df.where((ts >= time_literal(start, dtype)) & (ts < time_literal(end, dtype))).select(
        F.col(quote(key)).alias("_key"), ts.alias("_ts")
    )
    joined = rows.join(reg, "_key")
    buckets = joined.select(
        "_key", "_cad",
        F.floor(_micros(F.col("_ts")) / (F.col("_cad") * F.lit(1_000_000))).cast("bigint").alias("_b"),
    ).distinct()
    w = Window.partitionBy("_key").orderBy("_b")
    holes = buckets.withColumn("_next", F.lead("_b").over(w)).where(F.col("_next") > F.col("_b") + 1)
    missing_b = holes.select(
        "_key", "_cad", F.explode(F.sequence(F.col("_b") + 1, F.col("_next") - 1)).alias("_m")
    )
    begin_us = F.col("_m") * F.col("_cad") * F.lit(1_000_000)
    epoch = time_literal(_dt.datetime(1970, 1, 1))
    begin = F.timestamp_add("MICROSECOND", begin_us, epoch)
    return missing_b.select(
        F.col("_key").alias(key),
        begin.cast(dtype).alias("interval_start"),
        F.timestamp_add("SECOND", F.col("_cad"), begin).cast(dtype).alias("interval_end"),
    )

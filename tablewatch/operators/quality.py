"""Quality statistics of a table slice and the four standard checks.

A run takes the rows updated since midnight ``lookback_days`` before the run
date and tests them for missing values in one column, population z-score
outliers in another, values outside inclusive limits in a third, and repeated
whole rows. Missing means NULL, or NaN in a float column: NaN is turned into
NULL before any aggregate, because Spark's ``avg``/``max`` would otherwise
return NaN and every comparison with it would misfire.

All statistics come from one aggregation per grouping; the outlier count needs
the final mean and deviation, so it is a second pass that reads them as a
scalar subquery (one value computed once, not a join). Repeated rows are found
from row hashes, so that rows which occur once never shuffle as a whole. With
``by`` keys every statistic is computed per group instead.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import (
    clean,
    field_type,
    infinite,
    is_float,
    midnight_before,
    missing,
    quote,
    time_literal,
)
from tablewatch.operators.repeats import repeated_rows

CHECK_NAMES = ("null_values", "outliers_z_score", "value_range", "duplicate_rows")
FETCH_CHECK = "fetch_data"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


@dataclasses.dataclass(frozen=True)
class QualityConfig:
    """Which columns the checks read and their limits.

    ``ts_col`` is the lookback column; ``null_col`` is tested for missing values,
    ``range_col`` against ``[lower, upper]`` and ``zscore_col`` for ``|z| > z_threshold``.
    """

    ts_col: str = "updated_at"
    null_col: str = "sensor_id"
    range_col: str = "temperature"
    lower: float = -50.0
    upper: float = 50.0
    zscore_col: str = "reading"
    z_threshold: float = 3.0
    lookback_days: int = 7

    def replace(self, **changes) -> "QualityConfig":
        return dataclasses.replace(self, **changes)


def _c(df: DataFrame, name: str) -> tuple[Column, T.DataType]:
    dtype = field_type(df, name)
    return F.col(quote(name)), dtype


def recent_rows(
    df: DataFrame, ts_col: str = "updated_at", as_of=None, lookback_days: int = 7
) -> DataFrame:
    """Rows with ``ts_col >= midnight(as_of) - lookback_days``; no upper bound.

    The cutoff is a literal of the column's own type, so the comparison reaches
    the Parquet reader as a pushed filter. NULL times drop out. Without
    ``as_of`` the session's current date is used.
    """
    col, dtype = _c(df, ts_col)
    if as_of is None:
        cutoff = F.date_sub(F.current_date(), lookback_days).cast(dtype)
    else:
        cutoff = time_literal(midnight_before(as_of, lookback_days), dtype)
    return df.where(col >= cutoff)


def window_rows(df: DataFrame, ts_col: str, start, end) -> DataFrame:
    """Rows with ``start <= ts_col < end`` (both datetimes or dates)."""
    col, dtype = _c(df, ts_col)
    return df.where((col >= time_literal(start, dtype)) & (col < time_literal(end, dtype)))


def duplicate_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows minus distinct rows (whole-row equality, NaN equal to NULL).

    With ``by`` keys there is one row per group that has repeated rows.
    """
    return repeated_rows(df, "_copies").groupBy(*[quote(b) for b in by]).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_count")
    )


def z_value(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd``; 0 when ``sd`` is 0, NULL when ``x`` is missing."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        sd == 0, F.lit(0.0)
    ).otherwise((x - mean) / sd)


def _moments(x: Column) -> list[Column]:
    return [
        F.avg(x).cast("double").alias("mean"),
        F.stddev_pop(x).cast("double").alias("stddev"),
    ]


def _join_by(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Null-safe equi-join of ``right`` (one row per group) onto ``left``."""
    if not by:
        raise ValueError("by must name at least one column")
    r = right.select(*[F.col(quote(b)).alias(f"_k{i}") for i, b in enumerate(by)],
                     *[F.col(quote(c)) for c in right.columns if c not in by])
    cond = None
    for i, b in enumerate(by):
        term = left[quote(b)].eqNullSafe(r[f"_k{i}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"_k{i}" for i in range(len(by))])


def z_scores(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row with ``z_score`` of ``col`` against its slice's (or group's) moments.

    Moments use the population deviation over non-missing values, repeats
    counted. Without groups they enter as one scalar subquery; with groups the
    small per-group table is joined on the keys.
    """
    c, dtype = _c(df, col)
    x = clean(c, dtype).cast("double")
    if not by:
        m = df.agg(F.struct(*_moments(x)).alias("m")).scalar()
        return df.withColumn("_m", m).select(
            *[F.col(quote(n)) for n in df.columns],
            z_value(x, F.col("_m.mean"), F.col("_m.stddev")).alias("z_score"),
        )
    moments = df.groupBy(*[quote(b) for b in by]).agg(*_moments(x))
    joined = _join_by(df, moments, by)
    return joined.select(
        *[F.col(quote(n)) for n in df.columns],
        z_value(x, F.col("mean"), F.col("stddev")).alias("z_score"),
    )


def slice_statistics(
    df: DataFrame,
    cfg: QualityConfig = QualityConfig(),
    by: Sequence[str] = (),
    custom: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``by`` group (one row overall without groups) of every statistic.

    Columns: ``row_count``, ``null_count``, ``min_value``, ``max_value``,
    ``mean``, ``stddev``, ``range_violations``, ``infinite_count``,
    ``outlier_count``, ``duplicate_count`` and one ``custom_<i>`` count per
    custom condition.
    """
    null_c, null_t = _c(df, cfg.null_col)
    rng_c, rng_t = _c(df, cfg.range_col)
    z_c, z_t = _c(df, cfg.zscore_col)
    r = clean(rng_c, rng_t).cast("double")
    x = clean(z_c, z_t).cast("double")
    outside = r.isNotNull() & ((r < F.lit(cfg.lower)) | (r > F.lit(cfg.upper)))
    extra = [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(f"custom_{i}")
        for i, cond in enumerate((custom or {}).values())
    ]
    keys = [quote(b) for b in by]
    base = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(missing(null_c, null_t)).alias("null_count"),
        F.min(r).alias("min_value"),
        F.max(r).alias("max_value"),
        *_moments(x),
        F.count_if(outside).alias("range_violations"),
        F.count_if(infinite(z_c) if is_float(z_t) else F.lit(False)).alias("infinite_count"),
        *extra,
    )
    over = F.abs(z_value(x, F.col("mean"), F.col("stddev"))) > F.lit(cfg.z_threshold)
    if not by:
        m = base.select(F.struct("mean", "stddev").alias("m")).scalar()
        outliers = (
            df.withColumn("_m", m)
            .agg(F.count_if(F.abs(z_value(x, F.col("_m.mean"), F.col("_m.stddev")))
                            > F.lit(cfg.z_threshold)).alias("n"))
            .scalar()
        )
        dups = duplicate_counts(df).scalar()
        return base.select(
            "*",
            outliers.cast("bigint").alias("outlier_count"),
            F.coalesce(dups, F.lit(0)).cast("bigint").alias("duplicate_count"),
        )
    with_m = _join_by(df, base.select(*keys, "mean", "stddev"), by)
    outliers = with_m.groupBy(*keys).agg(F.count_if(over).alias("outlier_count"))
    out = _join_by(base, outliers, by)
    return _join_by(out, duplicate_counts(df, by), by).withColumn(
        "duplicate_count", F.coalesce("duplicate_count", F.lit(0).cast("bigint"))
    )


def quality_profile(df: DataFrame, cfg: QualityConfig = QualityConfig(), by: Sequence[str] = ()) -> DataFrame:
    """The published statistics record: rows, missing, extremes, moments, surplus copies."""
    stats = slice_statistics(df, cfg, by)
    return stats.select(
        *[quote(b) for b in by],
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        "min_value",
        "max_value",
        "mean",
        "stddev",
        F.col("duplicate_count").cast("bigint").alias("duplicate_count"),
    )


def two_decimals(v: Column) -> Column:
    """The value rounded half away from zero to two places, printed with two decimals."""
    return F.format_string("%.2f", F.round(v, 2))


def _check_row(name: str, failed: Column, violations: Column, message: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("passed")).alias("status"),
        violations.cast("bigint").alias("violations"),
        F.when(failed, message).alias("message"),
    )


def _count_row(name: str, n: Column, template: str) -> Column:
    return _check_row(name, n > 0, n, F.format_string(template, n))


def result_rows(
    stats: DataFrame,
    cfg: QualityConfig = QualityConfig(),
    by: Sequence[str] = (),
    custom_names: Sequence[str] = (),
    only: str | None = None,
) -> DataFrame:
    """Turn each statistics row into check result rows, or into that of the check named ``only``.

    A group with no rows, or with an infinite value in the z-score column, is
    unusable: it yields a single ``fetch_data`` error row instead of any check,
    so an empty slice can never pass. With ``only``, an infinite value matters
    to the outlier check alone, and Spark computes that check's statistics only.
    """
    range_failed = F.coalesce(
        (F.col("min_value") < F.lit(cfg.lower)) | (F.col("max_value") > F.lit(cfg.upper)),
        F.lit(False),
    )
    named = {
        "null_values": _count_row("null_values", F.col("null_count"), "Found %d null values"),
        "outliers_z_score": _count_row("outliers_z_score", F.col("outlier_count"), "Found %d outliers"),
        "value_range": _check_row(
            "value_range",
            range_failed,
            F.col("range_violations"),
            F.concat(
                F.lit("Values out of range: min="), two_decimals(F.col("min_value")),
                F.lit(", max="), two_decimals(F.col("max_value")),
            ),
        ),
        "duplicate_rows": _count_row("duplicate_rows", F.col("duplicate_count"), "Found %d duplicate rows"),
    }
    checks = [named[only]] if only else [*named.values()]
    for i, name in enumerate(custom_names):
        n = F.col(f"custom_{i}")
        checks.append(
            _check_row(name, n > 0, n, F.format_string(f"Found %d rows violating {name}", n))
        )
    reason = F.when(F.col("row_count") == 0, F.lit("the slice holds no rows"))
    if only in (None, "outliers_z_score"):
        reason = reason.when(F.col("infinite_count") > 0, F.lit(f"infinite value in column {cfg.zscore_col}"))
    error = F.struct(
        F.lit(FETCH_CHECK).alias("check_name"),
        F.lit("error").alias("status"),
        F.lit(None).cast("bigint").alias("violations"),
        F.concat(F.lit("Failed to fetch data: "), reason).alias("message"),
    )
    rows = F.when(reason.isNotNull(), F.array(error)).otherwise(F.array(*checks))
    return stats.select(*[quote(b) for b in by], F.inline(rows))


def quality_suite(
    df: DataFrame,
    cfg: QualityConfig = QualityConfig(),
    by: Sequence[str] = (),
    custom: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run the four checks (plus any custom conditions) and return one row per check.

    ``custom`` maps a check name to a violation condition; a row violates only
    where the condition is true. Every check runs regardless of the others.
    """
    stats = slice_statistics(df, cfg, by, custom)
    return result_rows(stats, cfg, by, list((custom or {}).keys()))

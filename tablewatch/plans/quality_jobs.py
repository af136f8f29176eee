"""The daily quality job, its backfill and the fitted-scaler check.

The daily run slices the monitored table, runs the four checks, decides a
verdict and, when anything failed, produces alert rows. Its statistics,
results and alerts are written under the run date, so rerunning a date
replaces exactly that date's outputs.

The backfill computes every day's run in one job without copying each row
into its seven windows: rows are reduced to per-day partial statistics
(counts, extremes, mean and sum of squared deviations, surplus copies), which
merge exactly into any seven-day window. Only the outlier count needs the rows
again; each row is compared with the seven windows it belongs to in one pass,
and the hits are summed per day before being spread to run dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import as_date, clean, field_type, infinite, is_float, quote, time_literal
from tablewatch.operators import alerts as AL
from tablewatch.operators import quality as QU
from tablewatch.session import scratch_path
from tablewatch.sources import sinks, versioned

# Day records of at most this many days are sent to the tasks that hold the rows.
MAX_DAYS_SENT = 20_000
WINDOW_ROWS = "run_date date, window_rows bigint"
DAYS = "_day date, n bigint, nulls bigint, mn double, mx double, outside bigint, infs bigint, xn bigint, xmean double, xm2 double, dups bigint"
VALUES = "_day date, _x double, _n bigint"


def daily_quality_run(
    df: DataFrame,
    as_of,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    project_key: str = "DQ",
    metrics_path: str | None = None,
    results_path: str | None = None,
    outbox_path: str | None = None,
) -> DataFrame:
    """Run one day's checks and return its alert rows (none when the run passed).

    The run's statistics are computed once and stored as one row, from which
    the checks, the verdict and the alerts are derived. When paths are given,
    that row goes to ``metrics_path``, the check results and verdict to
    ``results_path`` and the alerts to ``outbox_path``, each under
    ``run_date = as_of``.
    """
    spark = df.sparkSession
    sl = QU.recent_rows(df, cfg.ts_col, as_of, cfg.lookback_days)
    path = metrics_path or scratch_path(spark, "run-statistics")
    sinks.write_metrics(QU.slice_statistics(sl, cfg), path, as_of)
    results = QU.result_rows(sinks.read_run_partition(spark, path, as_of), cfg)
    alerts = AL.run_alerts(results, project_key)
    if results_path:
        verdict = AL.quality_verdict(results)
        sinks.write_run_partition(results, f"{results_path.rstrip('/')}/checks", as_of)
        sinks.write_run_partition(verdict, f"{results_path.rstrip('/')}/verdict", as_of)
    if outbox_path:
        sinks.write_outbox(alerts, outbox_path, as_of)
    return alerts


def _day_statistics(sl: DataFrame, cfg: QU.QualityConfig, day: str) -> DataFrame:
    """Mergeable per-day statistics: count, missing, extremes, mean and M2, copies."""
    null_c, null_t = F.col(quote(cfg.null_col)), field_type(sl, cfg.null_col)
    r = clean(F.col(quote(cfg.range_col)), field_type(sl, cfg.range_col)).cast("double")
    z_t = field_type(sl, cfg.zscore_col)
    x = clean(F.col(quote(cfg.zscore_col)), z_t).cast("double")
    outside = r.isNotNull() & ((r < F.lit(cfg.lower)) | (r > F.lit(cfg.upper)))
    base = sl.groupBy(day).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(QU.missing(null_c, null_t)).alias("nulls"),
        F.min(r).alias("mn"),
        F.max(r).alias("mx"),
        F.count_if(outside).alias("outside"),
        F.count_if(infinite(F.col(quote(cfg.zscore_col))) if is_float(z_t) else F.lit(False)).alias("infs"),
        F.count(x).alias("xn"),
        F.avg(x).alias("xmean"),
        (F.var_pop(x) * F.count(x)).alias("xm2"),
    )
    dups = QU.duplicate_counts(sl, by=(day,)).withColumnRenamed("duplicate_count", "dups")
    return base.join(dups, day, "left").withColumn("dups", F.coalesce("dups", F.lit(0).cast("bigint")))


def quality_history(
    df: DataFrame,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    run_dates: Sequence[_dt.date] | None = None,
) -> DataFrame:
    """Every daily run's results over windows ``[d - lookback, d)``, one batch job.

    ``run_dates`` restricts the output (and the rows read) to those dates.
    Dates whose window holds no row produce nothing.
    """
    return QU.result_rows(history_statistics(df, cfg, run_dates), cfg, by=("run_date",))


def history_statistics(
    df: DataFrame,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    run_dates: Sequence[_dt.date] | None = None,
) -> DataFrame:
    """The statistics each daily run would compute, one row per ``run_date``."""
    k = cfg.lookback_days
    ts = F.col(quote(cfg.ts_col))
    sl = df.where(ts.isNotNull())
    if run_dates is not None:
        dates = sorted({as_date(d) for d in run_dates})
        if not dates:
            return _empty_history(df.sparkSession)
        lo = _dt.datetime.combine(dates[0] - _dt.timedelta(days=k), _dt.time())
        hi = _dt.datetime.combine(dates[-1], _dt.time())
        sl = QU.window_rows(sl, cfg.ts_col, lo, hi)
    near = run_dates is not None and (hi - lo).days <= MAX_DAYS_SENT
    sl = sl.withColumn("_day", F.to_date(ts))
    values = sl.select("_day", _value(sl, cfg).alias("_x"), F.lit(1).alias("_n"))
    return window_statistics(_day_statistics(sl, cfg, "_day"), values, cfg, dates if run_dates is not None else None, near)


def _value(df: DataFrame, cfg: QU.QualityConfig) -> Column:
    return clean(F.col(quote(cfg.zscore_col)), field_type(df, cfg.zscore_col)).cast("double")


def window_statistics(
    days: DataFrame, values: DataFrame, cfg: QU.QualityConfig, run_dates: Sequence[_dt.date] | None = None, near: bool = False
) -> DataFrame:
    """Statistics of every window of days, one row per ``run_date``.

    ``days`` has the mergeable statistics of each ``_day``; ``values`` has its
    z-score values ``_x``, each with the number ``_n`` of its rows. ``near``
    tells that few enough days are asked for to send their moments to the rows.
    """
    k = cfg.lookback_days
    # Each day feeds the runs of the next k midnights; day tables are small.
    spread = days.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_k")).withColumn(
        "run_date", F.date_add("_day", F.col("_k"))
    )
    windows = spread.groupBy("run_date").agg(
        F.sum("n").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.min("mn").alias("min_value"),
        F.max("mx").alias("max_value"),
        F.sum("outside").alias("range_violations"),
        F.sum("infs").alias("infinite_count"),
        F.sum("dups").alias("duplicate_count"),
        F.sum("xn").alias("_xn"),
        (F.sum(F.col("xmean") * F.col("xn")) / F.sum("xn")).alias("mean"),
        F.collect_list(F.struct("xn", "xmean", "xm2")).alias("_parts"),
    )
    windows = windows.withColumn(
        "stddev",
        F.sqrt(
            F.aggregate(
                "_parts",
                F.lit(0.0),
                lambda acc, p: acc
                + F.coalesce(p["xm2"], F.lit(0.0))
                + p["xn"] * F.pow(F.coalesce(p["xmean"], F.lit(0.0)) - F.col("mean"), 2),
            )
            / F.col("_xn")
        ),
    ).drop("_parts")
    if run_dates is not None:
        windows = windows.where(F.col("run_date").isin(*run_dates))
    # Outliers: compare each row with the k windows it belongs to.
    bounds = windows.select("run_date", "mean", "stddev")
    per_day = (
        spread.select("_day", "_k", "run_date")
        .join(bounds, "run_date", "left")
        .groupBy("_day")
        .agg(F.sort_array(F.collect_list(F.struct("_k", "mean", "stddev"))).alias("_w"))
    )
    if near:
        per_day = F.broadcast(per_day)  # a few hundred bytes a day; the rows stay where they are
    hits = F.transform(
        "_w",
        lambda w: F.when(
            F.coalesce(F.abs(QU.z_value(F.col("_x"), w["mean"], w["stddev"])) > F.lit(cfg.z_threshold), F.lit(False)),
            F.col("_n"),
        ).otherwise(F.lit(0)),
    )
    scored = values.join(per_day, "_day").select("_day", hits.alias("_hits"))
    # Only numbers are aggregated: to keep an array as well, Spark would sort all rows of a task with their arrays.
    outl = (
        scored.groupBy("_day")
        .agg(*[F.sum(F.col("_hits")[i]).alias(f"h{i}") for i in range(k)])
        .select(
            F.inline(
                F.array(*[F.struct(F.date_add("_day", i + 1).alias("run_date"), F.col(f"h{i}").alias("hits")) for i in range(k)])
            )
        )
        .groupBy("run_date")
        .agg(F.sum("hits").alias("outlier_count"))
    )
    return windows.join(outl, "run_date", "left").withColumn(
        "outlier_count", F.coalesce(F.col("outlier_count"), F.lit(0)).cast("bigint")
    )


def quality_drift(
    df: DataFrame,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    mean_shift: float = 1.0,
    null_share_rise: float = 0.05,
    volume_ratio: float = 0.5,
) -> DataFrame:
    """Compare each daily run's window with the week before it and flag drift.

    Run ``d`` covers ``[d - 7, d)`` and run ``d - 7`` the week before, so the
    two windows do not overlap. A run drifted when its mean moved by more than
    ``mean_shift`` of the earlier week's deviations, its missing-value share
    rose by more than ``null_share_rise``, or its row count fell below
    ``volume_ratio`` of (or rose above its inverse times) the earlier week's.
    The per-date statistics are one row per run date, so the self-join is small.
    """
    stats = history_statistics(df, cfg).select(
        "run_date", "row_count", "null_count", "mean", "stddev",
        (F.col("null_count") / F.col("row_count")).alias("null_share"),
    )
    prev = stats.select(
        F.date_add("run_date", cfg.lookback_days).alias("run_date"),
        F.col("run_date").alias("previous_run_date"),
        F.col("row_count").alias("previous_row_count"),
        F.col("null_share").alias("previous_null_share"),
        F.col("mean").alias("previous_mean"),
        F.col("stddev").alias("previous_stddev"),
    )
    j = stats.join(prev, "run_date", "inner")
    shift = F.when(
        F.col("previous_stddev") > 0,
        (F.col("mean") - F.col("previous_mean")) / F.col("previous_stddev"),
    )
    ratio = F.col("row_count") / F.col("previous_row_count")
    drifted = (
        F.coalesce(F.abs(F.col("mean_shift")) > F.lit(mean_shift), F.lit(False))
        | F.coalesce((F.col("null_share") - F.col("previous_null_share")) > F.lit(null_share_rise), F.lit(False))
        | (F.col("volume_ratio") < F.lit(volume_ratio))
        | (F.col("volume_ratio") > F.lit(1.0 / volume_ratio))
    )
    return j.select(
        "run_date", "previous_run_date", "row_count", "previous_row_count",
        "null_share", "previous_null_share", "mean", "previous_mean", "stddev", "previous_stddev",
        shift.alias("mean_shift"), ratio.alias("volume_ratio"),
    ).withColumn("drifted", drifted)


def _empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "run_date date, check_name string, status string, violations bigint, message string")


def backfill_history(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    start=None,
    end=None,
    resume: bool = True,
) -> DataFrame:
    """Write the history partitioned by ``run_date`` and return the stored table.

    With ``start``/``end`` only run dates in ``[start, end)`` are computed and
    replaced. With ``resume`` the dates are skipped whose window holds as many
    rows as when they were stored, so a restart after a stop completes the
    missing dates, and a run over a grown table also renews those whose window
    has grown. Rows within ``lookback_days`` of the last date of the calendar
    belong to no run.

    The statistics of every day are kept as well. A run over a grown table
    counts the rows of each day, reads only days whose count has changed and
    merges windows from the stored days. These and the row counts lie in the
    folders ``_days`` and ``_window_rows`` under ``path``, which readers of the
    history pass over.
    """
    ts = F.col(quote(cfg.ts_col))
    last_day = _dt.date.max - _dt.timedelta(days=cfg.lookback_days)
    dated = df.where(ts.isNotNull() & (ts < time_literal(last_day, field_type(df, cfg.ts_col))))
    per_day = dict(tuple(r) for r in dated.groupBy(F.to_date(ts)).count().collect())  # one row per day of data
    rows: dict[_dt.date, int] = {}
    for day, n in per_day.items():
        for k in range(1, cfg.lookback_days + 1):
            run_date = day + _dt.timedelta(days=k)
            rows[run_date] = rows.get(run_date, 0) + n
    if not rows:
        return _empty_history(spark)
    known = _stored_window_rows(spark, path)
    lo, hi = as_date(start) if start else min(rows), as_date(end) if end else max(rows) + _dt.timedelta(days=1)
    wanted = [d for d in sorted(rows) if lo <= d < hi]
    if resume and start is None and end is None:
        wanted = [d for d in wanted if known.get(d) != rows[d]]
    if wanted:
        due = set(wanted)
        needed = {d: n for d, n in per_day.items() if any(d + _dt.timedelta(days=k) in due for k in range(1, cfg.lookback_days + 1))}
        days, values = _kept_days(spark, dated, f"{path}/_days", needed, cfg)
        statistics = window_statistics(days, values, cfg, wanted, near=len(needed) <= MAX_DAYS_SENT)
        sinks.write_by_run_date(QU.result_rows(statistics, cfg, by=("run_date",)), path)
        counts = spark.createDataFrame([(d, rows[d]) for d in wanted], WINDOW_ROWS)
        counts.coalesce(1).write.mode("append").parquet(f"{path}/_window_rows")
    return sinks.read_by_run_date(spark, path)


def _kept_days(
    spark: SparkSession, df: DataFrame, path: str, needed: dict[_dt.date, int], cfg: QU.QualityConfig
) -> tuple[DataFrame, DataFrame]:
    """Statistics and values of the ``needed`` days, of which only those with another row count are read anew."""
    month = F.date_format("_day", "yyyy-MM")
    months = {f"{d:%Y-%m}" for d in needed}
    stored = versioned.newest(spark, path)
    counts = {r["_day"]: r["n"] for r in versioned.read(spark, stored, "days", DAYS, months).select("_day", "n").collect()}
    changed = [d for d, n in sorted(needed.items()) if counts.get(d) != n]
    if changed:
        ts, dtype = F.col(quote(cfg.ts_col)), field_type(df, cfg.ts_col)
        day_after = lambda d: time_literal(d + _dt.timedelta(days=1), dtype)
        spans = [(ts >= time_literal(a, dtype)) & (ts < day_after(b)) for a, b in _runs_of_days(changed)]
        fresh = df.where(reduce(Column.__or__, spans)).withColumn("_day", F.to_date(ts))
        others = ~F.col("_day").isin(*changed)
        days = _day_statistics(fresh, cfg, "_day")
        values = fresh.select("_day", _value(fresh, cfg).alias("_x")).where("_x is not null").groupBy("_day", "_x").agg(F.count(F.lit(1)).alias("_n"))
        touched = frozenset(f"{d:%Y-%m}" for d in changed)
        changes = {name: versioned.Change(rows, month, keep=others, parts=touched) for name, rows in (("days", days), ("values", values))}
        stored = versioned.merge(spark, path, changes)
    return tuple(
        versioned.read(spark, stored, name, schema, months).where(F.col("_day").isin(*needed)) for name, schema in (("days", DAYS), ("values", VALUES))
    )


def _runs_of_days(days: Sequence[_dt.date]) -> list[tuple[_dt.date, _dt.date]]:
    """First and last day of each unbroken run in ascending ``days``."""
    runs: list[tuple[_dt.date, _dt.date]] = []
    for day in days:
        if runs and day - runs[-1][1] == _dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def _stored_window_rows(spark: SparkSession, path: str) -> dict[_dt.date, int]:
    """Rows in the window of each stored run date when it was last computed (windows only grow)."""
    try:
        stored = spark.read.schema(WINDOW_ROWS).parquet(f"{path}/_window_rows")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # no output yet
    return {r[0]: r[1] for r in stored.groupBy("run_date").agg(F.max("window_rows")).collect()}


def fit_scaler(df: DataFrame, col: str, start, end, ts_col: str = "updated_at") -> DataFrame:
    """Mean and population deviation of ``col`` over finite values in ``[start, end)``.

    The one-row result is what gets saved and reused to score later windows.
    """
    from tablewatch.functions.columns import finite

    window = QU.window_rows(df, ts_col, start, end)
    v = F.col(quote(col)).cast("double")
    good = F.when(finite(v), v)
    return window.agg(
        F.avg(good).alias("mean"), F.stddev_pop(good).alias("stddev"), F.count(good).alias("n")
    )


def score_with_scaler(
    df: DataFrame, fitted: DataFrame, col: str, start, end, ts_col: str = "updated_at",
    z_threshold: float = 3.0, id_col: str = "row_id",
) -> DataFrame:
    """Rows of ``[start, end)`` whose z-score against the fitted values exceeds the threshold."""
    from tablewatch.functions.columns import finite

    m = fitted.where(F.col("n") > 0).select(F.struct("mean", "stddev").alias("m")).scalar()
    window = QU.window_rows(df, ts_col, start, end)
    v = F.col(quote(col)).cast("double")
    z = QU.z_value(F.when(finite(v), v), F.col("_m.mean"), F.col("_m.stddev"))
    return (
        window.withColumn("_m", m)
        .where(F.col("_m").isNotNull() & finite(v))
        .select(quote(id_col), v.alias(col), z.alias("z_score"))
        .where(F.abs(F.col("z_score")) > F.lit(z_threshold))
    )

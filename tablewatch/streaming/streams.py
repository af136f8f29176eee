"""Structured Streaming jobs over tables whose files arrive in a folder.

Sources are file streams: every new Parquet file in a table's folder is a
batch of arrivals, taken in arrival order. Each job below takes that streaming
DataFrame, an output folder and a checkpoint folder, and returns the started
``StreamingQuery``; the caller chooses the trigger (``availableNow`` drains
what is there and stops, a processing-time trigger runs continuously).

Exactly-once output comes from one of two mechanisms:

* the Parquet file sink, whose commit log in the output folder records which
  files each micro-batch wrote, so a replayed batch never adds rows twice;
* ``foreachBatch`` writers that write micro-batch ``N`` into the partition
  ``batch_id=N`` with dynamic partition overwrite. A batch replayed after a
  restart holds the same rows and replaces its own partition, nothing else.

State lives in Spark's state store under the checkpoint folder (keyed and
partitioned like a shuffle, so it spreads over executors) or in small
per-batch tables beside the output. Event-time operators that emit only final
results (windows, repeated-row groups) hold their newest groups open until the
watermark passes them; when a bounded input has fully arrived, the matching
``close_*`` function finalises exactly the groups the stream has not emitted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewatch.functions.columns import chat_payload, field_type, quote, time_literal
from tablewatch.operators import activity as ACT
from tablewatch.operators import engagement as EN
from tablewatch.operators import quality as QU
from tablewatch.operators import sensors as SE
from tablewatch.operators import violations as VI
from tablewatch.operators.repeats import cleaned_columns
from tablewatch.plans import engagement_jobs as EJ
from tablewatch.plans.reading_jobs import merge_readings, range_bucket
from tablewatch.sources import versioned

BATCH_COL = "batch_id"


# Sources, triggers and batch-partitioned outputs ------------------------------

def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with a declared schema.

    ``file_glob`` keeps only matching file names; ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def launch(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with ``trigger`` (default: drain the available input, then stop)."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only that partition."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed batch partitions of ``path``; empty with ``schema`` before the first."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


EVENT_TIME = "_event_time"


def with_event_time(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``_event_time``, ``ts_col`` as a zoned timestamp, for watermarks and windows.

    Watermarks need a zoned timestamp; with the session zone pinned to UTC the
    cast keeps the wall-clock value of a zoneless column.
    """
    return df.withColumn(EVENT_TIME, F.col(quote(ts_col)).cast("timestamp"))


def latest_credible(not_after: _dt.datetime | None) -> Column:
    """The latest time a row can truly bear: ``not_after``, or by default the time of its micro-batch."""
    return F.current_timestamp() if not_after is None else time_literal(not_after).cast("timestamp")


def with_credible_watermark(df: DataFrame, ts_col: str, delay: str, not_after: _dt.datetime | None) -> DataFrame:
    """Add the event time with a watermark that rows dated ahead (clock faults) do not advance.

    Only the first part of the union carries a watermark, and the whole takes
    it over. Rows dated ahead thus count in their own groups, which stay open
    until credible rows reach their time.
    """
    timed = with_event_time(df, ts_col)
    ahead = F.coalesce(F.col(EVENT_TIME) > latest_credible(not_after), F.lit(False))
    return timed.where(~ahead).withWatermark(EVENT_TIME, delay).union(timed.where(ahead))


# Stateless splits -----------------------------------------------------------

def stream_null_rows(
    stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving row with a missing value, naming the columns, to ``sink``."""
    writer = (
        VI.null_rows(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return launch(writer, trigger)


def stream_late_readings(
    stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
    max_delay: _dt.timedelta = _dt.timedelta(hours=1),
) -> StreamingQuery:
    """Append every arriving reading written more than ``max_delay`` after it was measured."""
    writer = (
        SE.late_readings(stream, max_delay)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return launch(writer, trigger)


def stream_quarantine_readings(
    stream: DataFrame, curated: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Route each arriving reading to ``curated`` or, with its reasons, to ``quarantine``.

    Both outputs of batch ``N`` are written as partition ``batch_id=N``; the
    judged batch is cached so the source files are read once per batch.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = SE.quarantine_bad_readings(batch).persist()
        try:
            ok = F.size("reasons") == 0
            write_batch(judged.where(ok).drop("reasons"), curated, batch_id)
            write_batch(judged.where(~ok), quarantine, batch_id)
        finally:
            judged.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return launch(writer, trigger)


# Deduplication --------------------------------------------------------------

def stream_dedupe_events(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "event_id",
    arrival_col: str = "ingested_at",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pass each event id on once: its earliest delivery, appended to ``sink`` by batch.

    A streaming aggregation per key keeps the earliest delivery (``min_by``
    with the batch deduplication's order: earliest ``arrival_col``, ties by the
    other columns with NULL last) together with the first and the last
    micro-batch time the key was seen; ``current_timestamp`` is fixed per
    micro-batch and restored on replay. In update mode a batch outputs the
    keys it touched, and only keys first seen in this batch (first time equal
    to last) are written, so a redelivery in a later batch emits nothing. The
    state stays in Spark's state store, partitioned by key across executors,
    and the whole operator runs in the JVM.
    """
    others, row, order = ACT.delivery_order(stream.columns, key, arrival_col)
    kept = (
        stream.withColumn("_seen_at", F.current_timestamp())
        .groupBy(quote(key))
        .agg(F.min_by(row, order).alias("_r"), F.min("_seen_at").alias("_first"), F.max("_seen_at").alias("_last"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("_first") == F.col("_last")).select(
            quote(key), *[F.col("_r")[c].alias(c) for c in others]
        )
        write_batch(fresh, sink, batch_id)

    writer = kept.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return launch(writer, trigger)


# Distinct counts kept current -----------------------------------------------

MAU_SCHEMA = T.StructType(
    [T.StructField("year_month", T.DateType()), T.StructField("mau", T.LongType())]
)
VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unique_views", T.LongType()),
    ]
)


def _first_seen_counts(
    stream: DataFrame,
    keys: Sequence[str],
    out: str,
    checkpoint: str,
    figure_schema: T.StructType,
    trigger: dict | None,
) -> StreamingQuery:
    """Count first-seen key tuples per group, batch by batch.

    ``dropDuplicates`` keeps every distinct tuple in the state store, so a
    tuple is passed on once across all batches and restarts. The figures of
    batch ``N`` are those of the previous batch plus the counts of the tuples
    first seen in ``N``, written as partition ``batch_id=N`` of
    ``out/figures``; a replayed batch rebuilds the same partition from the
    same earlier one. Each batch reads one earlier partition, so its cost is
    bounded by the number of groups, not by the number of batches so far. A
    batch that wrote no partition had no figures, so an absent partition
    reads as empty.
    """
    group = [k for k in keys if k != "user_id"]
    count_col = figure_schema.fieldNames()[-1]
    fresh = stream.dropDuplicates(list(keys))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy(*group).agg(F.count("user_id").alias(count_col))
        earlier = read_partition(spark, f"{out}/figures", batch_id - 1, figure_schema)
        current = earlier.unionByName(delta).groupBy(*group).agg(
            F.sum(count_col).cast("bigint").alias(count_col)
        )
        write_batch(current, f"{out}/figures", batch_id)

    writer = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    return launch(writer, trigger)


def stream_monthly_active_users(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Monthly active users kept in ``out/figures``; late events of any age still count."""
    pairs = EN.product_activity(stream).select("year_month", "user_id")
    return _first_seen_counts(pairs, ["year_month", "user_id"], out, checkpoint, MAU_SCHEMA, trigger)


def stream_product_unique_views(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    view_type: str = EN.VIEW_TYPE,
) -> StreamingQuery:
    """Distinct viewers per product and month kept in ``out/figures``."""
    views = (
        EN.product_activity(stream)
        .where(F.col("activity_type") == F.lit(view_type))
        .select("year_month", "product_id", "user_id")
    )
    return _first_seen_counts(
        views, ["year_month", "product_id", "user_id"], out, checkpoint, VIEWS_SCHEMA, trigger
    )


def read_figures(spark: SparkSession, out: str) -> DataFrame:
    """The current figures of a distinct-count stream: its newest batch partition."""
    figures = spark.read.parquet(f"{out}/figures")
    newest = figures.agg(F.max(BATCH_COL)).first()[0]
    return figures.where(F.col(BATCH_COL) == F.lit(newest)).drop(BATCH_COL)


# Engagement report ------------------------------------------------------------

def stream_engagement_report(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Fold each micro-batch into the engagement state and publish the refreshed report.

    Micro-batch ``N`` commits state run ``N + 1``; a replayed batch finds its
    run already committed and only republishes the report, so no row counts
    twice. The report of batch ``N`` goes to partition ``batch_id=N`` of
    ``out/report``; ``current_report`` reads the newest.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state, run = f"{out}/state", batch_id + 1
        last = versioned.newest(spark, state)
        if last is None or last.number < run:
            last = EJ.fold_rows(spark, batch, state, run)
        write_batch(EJ.report_from_state(spark, last), f"{out}/report", batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    return launch(writer, trigger)


def current_report(spark: SparkSession, out: str) -> DataFrame:
    """The engagement report of the newest committed micro-batch."""
    report = spark.read.parquet(f"{out}/report")
    newest = report.agg(F.max(BATCH_COL)).first()[0]
    return report.where(F.col(BATCH_COL) == F.lit(newest)).drop(BATCH_COL)


# Change feed ------------------------------------------------------------------

def stream_merge_readings(
    stream: DataFrame,
    current: str,
    checkpoint: str,
    key: str = "row_id",
    version_col: str = "updated_at",
    bucket_of: Callable[[Column], Column] = range_bucket(10_000_000),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply :func:`merge_readings` to each micro-batch of the change feed.

    Each batch is published as a whole or not at all, so a stop at any moment
    loses nothing, and a replayed batch changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_readings(batch.sparkSession, batch, current, key, version_col, bucket_of)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return launch(writer, trigger)


# Repeated rows ----------------------------------------------------------------

def stream_duplicates(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    ts_col: str = "updated_at",
    delay: str = "1 hour",
    not_after: _dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each group of whole-row copies (more than one member) once it is final.

    Copies share ``ts_col``, which is one of the grouped columns, so the
    watermark on it evicts a group's state once no copy can still arrive.
    Rows dated after ``not_after`` do not advance it.
    Groups whose time is NULL, and the newest groups at the end of a bounded
    input, are finalised by ``close_duplicates``.
    """
    cleaned = stream.select(*cleaned_columns(stream))
    groups = (
        with_credible_watermark(cleaned, ts_col, delay, not_after)
        .groupBy(*[quote(c) for c in stream.columns], EVENT_TIME)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop(EVENT_TIME)
    )
    writer = (
        groups.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return launch(writer, trigger)


def close_duplicates(
    spark: SparkSession, source: DataFrame, sink: str, closing: str, ts_col: str = "updated_at"
) -> None:
    """Write to ``closing`` the repeated-row groups the stream has not emitted.

    Every group with copies and a time up to the last emitted group's time is
    already in ``sink`` (groups are released in time order), so only rows
    later than that, or with a NULL time, are grouped here.
    """
    schema = T.StructType(list(source.schema.fields) + [T.StructField("copies", T.LongType())])
    emitted = spark.read.schema(schema).parquet(sink)
    last = emitted.agg(F.max(ts_col)).first()[0]
    ts = F.col(quote(ts_col))
    rest = source.where(ts.isNull() | (ts > time_literal(last, field_type(source, ts_col)))) if last else source
    VI.duplicate_rows(rest).write.mode("overwrite").parquet(closing)


# Sliding quality windows ------------------------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("nulls_passed", T.BooleanType()),
        T.StructField("range_passed", T.BooleanType()),
        T.StructField("outliers_passed", T.BooleanType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _windows(rows: DataFrame, cfg: QU.QualityConfig) -> DataFrame:
    """The day statistics of each sliding window, from rows with an event time.

    Rows are reduced to days first, and only the few day records are copied
    into the windows that hold them.
    """

    def no_nan(c: str) -> Column:
        return F.nanvl(F.col(quote(c)), F.lit(None).cast("double"))

    x = no_nan(cfg.zscore_col)
    days = rows.groupBy(F.window(F.col(EVENT_TIME), "1 day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(quote(cfg.null_col)).isNull()).alias("null_count"),
        F.min(no_nan(cfg.range_col)).alias("min_value"),
        F.max(no_nan(cfg.range_col)).alias("max_value"),
        F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("m2"),
        F.min(x).alias("zmin"), F.max(x).alias("zmax"),
    )
    day = F.struct(*[c for c in days.columns if c != "window"]).alias("day")
    timed = days.select(F.window_time("window").alias("day_time"), day)
    return timed.groupBy(F.window("day_time", f"{cfg.lookback_days} days", "1 day")).agg(F.collect_list("day").alias("days"))


def _merged_days(windows: DataFrame) -> DataFrame:
    """Statistics of each window from those of its days."""

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate("days", F.lit(0.0), lambda a, d: a + F.coalesce(value(d).cast("double"), F.lit(0.0)))

    each = lambda name: F.transform("days", lambda d: d[name])
    known = windows.withColumn("_n", total(lambda d: d["n"])).withColumn(
        "mean", F.when(F.col("_n") > 0, total(lambda d: d["mean"] * d["n"]) / F.col("_n"))
    )
    spread = total(lambda d: d["m2"] + d["n"] * F.pow(d["mean"] - F.col("mean"), 2))
    return known.select(
        "window", "mean",
        total(lambda d: d["row_count"]).cast("bigint").alias("row_count"),
        total(lambda d: d["null_count"]).cast("bigint").alias("null_count"),
        F.array_min(each("min_value")).alias("min_value"), F.array_max(each("max_value")).alias("max_value"),
        F.when(F.col("_n") > 0, F.sqrt(spread / F.col("_n"))).alias("stddev"),
        F.array_min(each("zmin")).alias("_zmin"), F.array_max(each("zmax")).alias("_zmax"),
    )


def _window_verdicts(windows: DataFrame, cfg: QU.QualityConfig) -> DataFrame:
    """Statistics and verdicts of each window from its days.

    A value deviates by more than ``k`` deviations exactly when the largest or
    the smallest value does, so the extremes decide the outlier verdict
    without a second pass over the rows.
    """
    k = F.lit(cfg.z_threshold) * F.col("stddev")
    # Equal values deviate by nothing, though their computed mean may differ in the last digit.
    varied = F.col("_zmax") > F.col("_zmin")
    outlier = varied & (((F.col("_zmax") - F.col("mean")) > k) | ((F.col("mean") - F.col("_zmin")) > k))
    out_of_range = (F.col("min_value") < F.lit(cfg.lower)) | (F.col("max_value") > F.lit(cfg.upper))
    return _merged_days(windows).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "row_count", "null_count", "min_value", "max_value", "mean", "stddev",
        (F.col("null_count") == 0).alias("nulls_passed"),
        (~F.coalesce(out_of_range, F.lit(False))).alias("range_passed"),
        (~F.coalesce(outlier, F.lit(False))).alias("outliers_passed"),
    )


def window_alerts(windows: DataFrame) -> DataFrame:
    """One chat alert row per window and failed verdict, dated by the window's end."""
    def text(name: str, message: Column) -> Column:
        return F.concat(F.lit(f"❌ Task {name} failed with error: "), message)

    items = F.array(
        F.struct(
            (~F.col("nulls_passed")).alias("_failed"),
            F.lit("null_values").alias("check_name"),
            text("null_values", F.format_string("Found %d null values", F.col("null_count"))).alias("t"),
        ),
        F.struct(
            (~F.col("range_passed")).alias("_failed"),
            F.lit("value_range").alias("check_name"),
            text(
                "value_range",
                F.concat(
                    F.lit("Values out of range: min="), QU.two_decimals(F.col("min_value")),
                    F.lit(", max="), QU.two_decimals(F.col("max_value")),
                ),
            ).alias("t"),
        ),
        F.struct(
            (~F.col("outliers_passed")).alias("_failed"),
            F.lit("outliers_z_score").alias("check_name"),
            text(
                "outliers_z_score",
                F.concat(
                    F.lit("Values beyond 3 deviations of mean "), QU.two_decimals(F.col("mean")),
                ),
            ).alias("t"),
        ),
    )
    failed = F.filter(items, lambda s: s["_failed"])
    return windows.select(
        F.to_date(F.col("window_end")).alias("run_date"), F.inline(failed)
    ).select(
        "run_date", "check_name", F.lit("chat").alias("channel"), chat_payload(F.col("t")).alias("payload")
    )


def stream_quality_windows(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    cfg: QU.QualityConfig = QU.QualityConfig(),
    delay: str = "1 hour",
    not_after: _dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Sliding ``[d - lookback, d)`` quality windows for each midnight ``d``, and their alerts.

    Two chained aggregations with a watermark on the lookback column reduce rows
    to days and days to windows. Each window is released once, when the
    watermark has passed its end (append mode). Each
    batch's released windows go to ``out/windows`` and their failed verdicts
    to ``out/outbox``, both as partition ``batch_id=N``, so a restart never
    writes an alert twice. Only the records of open days and windows are kept in
    state.
    Rows dated after ``not_after`` count in their windows but release none. A
    row that comes more than ``delay`` after its day has ended counts nowhere.
    """
    dated = stream.where(F.col(quote(cfg.ts_col)).isNotNull())
    stats = _windows(with_credible_watermark(dated, cfg.ts_col, delay, not_after), cfg)

    def emit(batch: DataFrame, batch_id: int) -> None:
        windows = _window_verdicts(batch, cfg).persist()
        try:
            write_batch(windows, f"{out}/windows", batch_id)
            write_batch(window_alerts(windows), f"{out}/outbox", batch_id)
        finally:
            windows.unpersist()

    writer = stats.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return launch(writer, trigger)


def close_quality_windows(
    spark: SparkSession, source: DataFrame, out: str, cfg: QU.QualityConfig = QU.QualityConfig()
) -> None:
    """Finalise the windows a drained stream still holds open, with their alerts.

    Windows are released in order of their start, so every window starting
    after the newest released one is still open; its rows all lie after that
    start, which the scan filter keeps. The result is written as the batch
    after the last one.
    """
    released = read_batches(spark, f"{out}/windows", WINDOW_SCHEMA)
    last = released.agg(F.max("window_start"), F.max(BATCH_COL)).first()
    ts = F.col(quote(cfg.ts_col))
    rows = source.where(ts.isNotNull())
    if last[0] is not None:
        rows = rows.where(ts > time_literal(last[0], field_type(source, cfg.ts_col)))
    windows = _window_verdicts(_windows(with_event_time(rows, cfg.ts_col), cfg), cfg)
    if last[0] is not None:
        windows = windows.where(F.col("window_start") > time_literal(last[0]))
    windows = windows.checkpoint()
    batch_id = (last[1] + 1) if last[1] is not None else 0
    write_batch(windows, f"{out}/windows", batch_id)
    write_batch(window_alerts(windows), f"{out}/outbox", batch_id)


# Empty intervals ------------------------------------------------------------

SEEN_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
HORIZON_SCHEMA = T.StructType(
    [T.StructField("high_water", T.TimestampNTZType()), T.StructField("horizon", T.LongType())]
)


def _bucket_grid(start: _dt.datetime, end: _dt.datetime, step: _dt.timedelta):
    n = int((end - start) / step)
    return n, int(step / _dt.timedelta(microseconds=1))


def stream_missing_intervals(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    event_col: str,
    write_col: str,
    start: _dt.datetime,
    end: _dt.datetime,
    step: _dt.timedelta = _dt.timedelta(hours=1),
    lateness: _dt.timedelta = _dt.timedelta(hours=72),
    not_after: _dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report buckets of ``[start, end)`` that stay empty, once no late row can fill them.

    Rows arrive in order of ``write_col`` and at most ``lateness`` after their
    ``event_col``. After each batch the horizon is the newest write time minus
    the lateness: buckets before it can no longer receive rows. Write times
    after ``not_after`` are clock faults and do not move it. Batch ``N``
    reads only what batch ``N - 1`` left: its horizon (``out/horizon``) and the
    filled buckets at or past it (``out/pending``). With its own filled
    buckets it writes the empty buckets between the two horizons
    (``out/empty``), the still-open filled buckets and its horizon, each as
    partition ``batch_id=N``, so a replayed batch rewrites the same partitions.
    ``close_missing_intervals`` reports the rest once a bounded input has
    fully arrived.
    """
    n, step_us = _bucket_grid(start, end, step)
    s_lit = time_literal(start)
    e_lit = time_literal(end)

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = F.col(quote(event_col))
        seen = batch.where((ev >= s_lit) & (ev < e_lit)).select(
            F.floor(F.timestamp_diff("MICROSECOND", s_lit, ev) / F.lit(step_us)).cast("bigint").alias("id")
        )
        written = F.col(quote(write_col))
        high = batch.where(written.cast("timestamp") <= latest_credible(not_after)).agg(F.max(written)).first()[0]
        prev = read_partition(spark, f"{out}/horizon", batch_id - 1, HORIZON_SCHEMA).first()
        lo = prev["horizon"] if prev is not None else 0
        newest = max([v for v in (high, prev["high_water"] if prev else None) if v is not None], default=None)
        hi = lo if newest is None else max(lo, min(n, int((newest - lateness - start) / step)))
        filled = (
            read_partition(spark, f"{out}/pending", batch_id - 1, SEEN_SCHEMA)
            .unionByName(seen)
            .where(F.col("id") >= lo)
            .distinct()
        )
        _advance_horizon(spark, out, batch_id, filled, lo, hi, newest)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return launch(writer, trigger)


def read_partition(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Partition ``batch_id`` of ``path``, read by its folder so no other batch is listed.

    Empty when that batch wrote no rows there.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(f"{path}/{BATCH_COL}={int(batch_id)}")
    except Exception as err:  # that batch wrote nothing here
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _advance_horizon(spark, out, batch_id, filled, lo, hi, newest) -> None:
    filled = filled.persist()
    try:
        empty = spark.range(lo, hi).join(filled.where(F.col("id") < hi), "id", "left_anti")
        write_batch(empty, f"{out}/empty", batch_id)
        write_batch(filled.where(F.col("id") >= hi), f"{out}/pending", batch_id)
    finally:
        filled.unpersist()
    write_batch(spark.createDataFrame([(newest, hi)], HORIZON_SCHEMA).coalesce(1), f"{out}/horizon", batch_id)


def close_missing_intervals(
    spark: SparkSession, out: str, start: _dt.datetime, end: _dt.datetime,
    step: _dt.timedelta = _dt.timedelta(hours=1),
) -> None:
    """Report the empty buckets past the last horizon once the input has fully arrived."""
    n, _ = _bucket_grid(start, end, step)
    last_id = read_batches(spark, f"{out}/horizon", HORIZON_SCHEMA).agg(F.max(BATCH_COL)).first()[0]
    last_id = -1 if last_id is None else last_id
    prev = read_partition(spark, f"{out}/horizon", last_id, HORIZON_SCHEMA).first()
    lo = prev["horizon"] if prev is not None else 0
    filled = read_partition(spark, f"{out}/pending", last_id, SEEN_SCHEMA)
    _advance_horizon(spark, out, last_id + 1, filled, lo, n, prev["high_water"] if prev else None)


def empty_intervals(spark: SparkSession, out: str, start: _dt.datetime, step: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """The empty buckets reported so far, as ``interval_start`` and ``interval_end``."""
    step_us = int(step / _dt.timedelta(microseconds=1))
    s_lit = time_literal(start)
    ids = read_batches(spark, f"{out}/empty", T.StructType([T.StructField("id", T.LongType())]))
    begin = F.timestamp_add("MICROSECOND", F.col("id") * F.lit(step_us), s_lit)
    return ids.select(
        begin.cast("timestamp_ntz").alias("interval_start"),
        F.timestamp_add("MICROSECOND", F.lit(step_us), begin).cast("timestamp_ntz").alias("interval_end"),
    )

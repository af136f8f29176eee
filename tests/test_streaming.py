"""Streams stopped and resumed over files that arrive in several parts equal the batch operators.

Each case writes a small table, built here with the dirt the jobs must handle,
as three files. The stream takes one file per trigger; it is stopped after the
first two files, resumed after the third arrives, and then run once more with
nothing new, which must change nothing. The final output must equal the batch
operator over all rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tablewatch.operators import activity as ACT
from tablewatch.operators import engagement as EN
from tablewatch.operators import quality as QU
from tablewatch.operators import sensors as SE
from tablewatch.operators import violations as VI
from tablewatch.plans.reading_jobs import current_readings
from tablewatch.session import configure
from tablewatch.sources.files import ACTIVITY_LOG_SCHEMA, SENSOR_READINGS_SCHEMA
from tablewatch.streaming import streams as ST

D = dt.datetime
NAN = float("nan")


def _activity_parts():
    """Three arrival files of a made-up activity log, in arrival order."""
    v = "view_product"
    first = [
        (1, D(2024, 1, 5, 10), 7, 100, v, D(2024, 1, 5, 10, 1), None),
        (1, D(2024, 1, 5, 10), 7, 100, v, D(2024, 1, 5, 10, 1), None),  # exact copy
        (2, D(2024, 1, 6, 9), 8, 100, v, D(2024, 1, 6, 9, 5), '{"a": 1'),
        (3, D(2024, 1, 7, 9), None, 101, v, D(2024, 1, 7, 9, 1), None),  # anonymous
        (4, D(2024, 1, 8, 9), 9, None, "search", D(2024, 1, 8, 9, 1), None),
        (5, None, 9, 102, v, D(2024, 1, 9, 9, 1), None),  # unknown month
    ]
    second = [
        (2, D(2024, 1, 6, 9), 8, 100, v, D(2024, 2, 1, 0, 0), None),  # redelivery
        (6, D(2024, 2, 3, 12), 7, 101, "View_Product", D(2024, 2, 3, 12, 1), None),
        (7, D(2024, 2, 4, 12), 8, 102, "purchase", D(2024, 2, 4, 12, 1), "ü" * 50),
        (8, D(2024, 2, 5, 12), 10, 100, v, D(2024, 2, 5, 12, 1), None),
    ]
    third = [
        (9, D(2024, 1, 30, 23), 10, 101, v, D(2024, 2, 3, 1, 0), None),  # four days late
        (8, D(2024, 2, 5, 12), 10, 100, v, D(2024, 2, 9, 0, 0), None),  # redelivery
        (10, D(2024, 3, 1, 8), 8, 100, v, D(2024, 3, 1, 8, 1), None),
        (11, D(2024, 3, 2, 8), None, 100, v, D(2024, 3, 2, 8, 1), None),
    ]
    return first, second, third


def _reading(row_id, sensor, measured, updated, temp=20.0, hum=40.0, reading=1.0, pressure=101.0,
             battery=90, status="ok", firmware="1.0", note=None):
    return (row_id, sensor, measured, updated, temp, hum, reading, pressure, battery, status, firmware, note)


def _reading_parts():
    """Three arrival files of a made-up readings feed, ordered by write time."""
    first, second, third = [], [], []
    rid = 0
    for day in range(1, 11):
        for hour in (0, 6, 12, 18):
            if day == 4 and hour in (6, 12):
                continue  # an outage
            rid += 1
            t = D(2024, 12, day, hour)
            part = first if day <= 4 else second if day <= 7 else third
            part.append(_reading(rid, "snr-001-00001", t, t + dt.timedelta(minutes=1), reading=1.0 + (rid % 5)))
    first.append(_reading(1000, None, D(2024, 12, 2, 1), D(2024, 12, 2, 1, 1), temp=NAN))
    first.append(_reading(1001, "snr-001-00002", D(2024, 12, 2, 2), D(2024, 12, 2, 2, 1), temp=-999.0))
    first += [_reading(1002, "snr-001-00002", D(2024, 12, 3, 2), D(2024, 12, 3, 2, 1), reading=NAN)] * 2
    second.append(_reading(1003, "SNR-001-00002 ", D(2024, 12, 5, 2), D(2024, 12, 5, 2, 1), pressure=math.inf))
    second.append(_reading(1001, "snr-001-00002", D(2024, 12, 2, 2), D(2024, 12, 6, 0), temp=21.0,
                           status="recalibrated"))
    second.append(_reading(1004, "snr-001-00003", D(2024, 12, 5, 3), None, reading=500.0))
    third.append(_reading(1005, "snr-001-00003", D(2024, 12, 7, 23), D(2024, 12, 8, 1), reading=400.0))
    third += [_reading(1006, "snr-001-00003", D(2024, 12, 9, 5), D(2024, 12, 9, 5, 1), note="x")] * 3
    return first, second, third


NOT_AFTER = D(2025, 1, 1)


def _reading_parts_with_clock_faults():
    """The same feed with rows dated a year ahead in its first arrival, two of them equal."""
    first, second, third = _reading_parts()
    ahead = [_reading(i, "snr-001-00004", D(2025, 12, d, 5), D(2025, 12, d, 5, 1)) for i, d in ((2000, 6), (2001, 7), (2001, 7))]
    return first + ahead, second, third


def _write_parts(spark, folder, schema, parts):
    paths = []
    for i, rows in enumerate(parts):
        path = os.path.join(folder, "in", f"part{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(part_path, inbox):
    """Move one written part's data file into the watched folder, as an arriving file."""
    for name in sorted(os.listdir(part_path)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(part_path, name), os.path.join(inbox, os.path.basename(part_path) + ".parquet"))


def _run_in_parts(spark, scratch, schema, parts, start_stream, close=None):
    """Feed the parts in three arrivals with a stop, a resume and an empty rerun."""
    configure(spark)
    paths = _write_parts(spark, scratch, schema, parts)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "out")
    cp = os.path.join(scratch, "checkpoint")

    def run():
        stream = ST.read_stream(spark, inbox, schema, max_files_per_trigger=1)
        ST.run_to_end(start_stream(stream, out, cp))

    _arrive(paths[0], inbox)
    _arrive(paths[1], inbox)
    run()
    _arrive(paths[2], inbox)
    run()
    run()
    whole = spark.read.schema(schema).parquet(inbox)
    if close is not None:
        close(whole, out)
    return whole, out


def _same(got, want):
    assert sorted(got.columns) == sorted(want.columns)
    cols = want.columns
    assert bag(got.select(*cols).collect()) == bag(want.collect())


def test_dedupe_stream_keeps_earliest_delivery_once(spark, scratch):
    log, out = _run_in_parts(
        spark, scratch, ACTIVITY_LOG_SCHEMA, _activity_parts(),
        lambda s, o, c: ST.stream_dedupe_events(s, f"{o}/events", c),
    )
    got = ST.read_batches(spark, f"{out}/events", ACTIVITY_LOG_SCHEMA).drop(ST.BATCH_COL)
    _same(got, ACT.dedupe_events(log))
    assert got.count() == got.select("event_id").distinct().count()


def test_monthly_active_users_stream_counts_late_rows(spark, scratch):
    log, out = _run_in_parts(
        spark, scratch, ACTIVITY_LOG_SCHEMA, _activity_parts(), ST.stream_monthly_active_users
    )
    want = EN.monthly_active_users(EN.user_month_activity(EN.product_activity(log)))
    _same(ST.read_figures(spark, out), want)


def test_unique_views_stream(spark, scratch):
    log, out = _run_in_parts(
        spark, scratch, ACTIVITY_LOG_SCHEMA, _activity_parts(), ST.stream_product_unique_views
    )
    _same(ST.read_figures(spark, out), EN.product_unique_views(EN.product_activity(log)))


def test_engagement_report_stream(spark, scratch):
    log, out = _run_in_parts(
        spark, scratch, ACTIVITY_LOG_SCHEMA, _activity_parts(), ST.stream_engagement_report
    )
    _same(ST.current_report(spark, out), EN.engagement_report(log))


def test_null_rows_stream(spark, scratch):
    rows, out = _run_in_parts(
        spark, scratch, SENSOR_READINGS_SCHEMA, _reading_parts(),
        lambda s, o, c: ST.stream_null_rows(s, f"{o}/rows", c),
    )
    _same(spark.read.parquet(f"{out}/rows"), VI.null_rows(rows))


def test_quarantine_stream_routes_each_row_once(spark, scratch):
    rows, out = _run_in_parts(
        spark, scratch, SENSOR_READINGS_SCHEMA, _reading_parts(),
        lambda s, o, c: ST.stream_quarantine_readings(s, f"{o}/curated", f"{o}/quarantine", c),
    )
    judged = SE.quarantine_bad_readings(rows)
    curated = ST.read_batches(spark, f"{out}/curated", SENSOR_READINGS_SCHEMA).drop(ST.BATCH_COL)
    quarantined = spark.read.parquet(f"{out}/quarantine").drop(ST.BATCH_COL)
    _same(curated, judged.where(F.size("reasons") == 0).drop("reasons"))
    _same(quarantined, judged.where(F.size("reasons") > 0))


def test_merge_stream_keeps_latest_version(spark, scratch):
    rows, out = _run_in_parts(
        spark, scratch, SENSOR_READINGS_SCHEMA, _reading_parts(),
        lambda s, o, c: ST.stream_merge_readings(s, f"{o}/current", c, bucket_of=ST.range_bucket(500)),
    )
    got = current_readings(spark, f"{out}/current", rows.schema)
    _same(got, SE.latest_versions(rows))
    recal = got.where(F.col("row_id") == 1001).first()
    assert recal["status"] == "recalibrated"


@pytest.mark.parametrize("make_parts, groups", [(_reading_parts, 2), (_reading_parts_with_clock_faults, 3)])
def test_duplicates_stream_with_closing(spark, scratch, make_parts, groups):
    schema = SENSOR_READINGS_SCHEMA

    def close(whole, out):
        ST.close_duplicates(spark, whole, f"{out}/groups", f"{out}/closing")

    rows, out = _run_in_parts(
        spark, scratch, schema, make_parts(),
        lambda s, o, c: ST.stream_duplicates(s, f"{o}/groups", c, not_after=NOT_AFTER), close,
    )
    got = spark.read.parquet(f"{out}/groups").unionByName(spark.read.parquet(f"{out}/closing"))
    _same(got, VI.duplicate_rows(rows))
    assert got.count() == groups


def _brute_windows(rows, cfg):
    """Windows from first principles: every midnight, the rows of the seven days before it."""
    data = [r for r in rows.collect() if r["updated_at"] is not None]
    days = sorted({r["updated_at"].replace(hour=0, minute=0, second=0, microsecond=0) for r in data})
    ends = sorted({d + dt.timedelta(days=k) for d in days for k in range(1, 8)})
    out = []

    def ok(x):
        return x is not None and not math.isnan(x)

    for end in ends:
        begin = end - dt.timedelta(days=cfg.lookback_days)
        w = [r for r in data if begin <= r["updated_at"] < end]
        if not w:
            continue
        temps = [r["temperature"] for r in w if ok(r["temperature"])]
        vals = [r["reading"] for r in w if ok(r["reading"])]
        mean = sum(vals) / len(vals) if vals else None
        sd = math.sqrt(sum((x - mean) ** 2 for x in vals) / len(vals)) if vals else None
        nulls = sum(1 for r in w if r["sensor_id"] is None)
        lo, hi = (min(temps), max(temps)) if temps else (None, None)
        out.append((
            begin, end, len(w), nulls, lo, hi, mean, sd, nulls == 0,
            not (temps and (lo < cfg.lower or hi > cfg.upper)),
            not any(abs(x - mean) > cfg.z_threshold * sd for x in vals),
        ))
    return out


@pytest.mark.parametrize("make_parts", [_reading_parts, _reading_parts_with_clock_faults])
def test_quality_windows_stream_matches_first_principles(spark, scratch, make_parts):
    cfg = QU.QualityConfig()

    def close(whole, out):
        released = ST.read_batches(spark, f"{out}/windows", ST.WINDOW_SCHEMA)
        assert 0 < released.count() and released.agg(F.max("window_end")).first()[0] <= D(2024, 12, 11)
        ST.close_quality_windows(spark, whole, out, cfg)

    rows, out = _run_in_parts(
        spark, scratch, SENSOR_READINGS_SCHEMA, make_parts(),
        lambda s, o, c: ST.stream_quality_windows(s, o, c, cfg, not_after=NOT_AFTER), close,
    )
    got = ST.read_batches(spark, f"{out}/windows", ST.WINDOW_SCHEMA).drop(ST.BATCH_COL)
    assert got.count() == got.select("window_start").distinct().count()
    assert bag(got.collect()) == bag(_brute_windows(rows, cfg))
    alerts = ST.read_batches(spark, f"{out}/outbox", ST.ALERT_SCHEMA).drop(ST.BATCH_COL)
    failed = sum(
        (not r["nulls_passed"]) + (not r["range_passed"]) + (not r["outliers_passed"]) for r in got.collect()
    )
    assert alerts.count() == failed > 0
    assert alerts.count() == alerts.select("run_date", "check_name").distinct().count()


@pytest.mark.parametrize("make_parts", [_reading_parts, _reading_parts_with_clock_faults])
def test_missing_intervals_stream_reports_only_final_gaps(spark, scratch, make_parts):
    start, end = D(2024, 12, 1), D(2024, 12, 11)
    step, late = dt.timedelta(hours=6), dt.timedelta(hours=30)

    def close(whole, out):
        ST.close_missing_intervals(spark, out, start, end, step)

    rows, out = _run_in_parts(
        spark, scratch, SENSOR_READINGS_SCHEMA, make_parts(),
        lambda s, o, c: ST.stream_missing_intervals(
            s, o, c, "measured_at", "updated_at", start, end, step, late, NOT_AFTER
        ),
        close,
    )
    got = ST.empty_intervals(spark, out, start, step)
    want = VI.missing_intervals(spark, rows, "measured_at", start, end, step)
    _same(got, want)
    assert got.count() == got.select("interval_start").distinct().count()


@pytest.mark.parametrize("n_parts", [1, 3])
def test_dedupe_stream_law_output_is_stable(spark, scratch, n_parts):
    parts = _activity_parts()
    if n_parts == 1:
        parts = ([r for p in parts for r in p], [], [])
    log, out = _run_in_parts(
        spark, scratch, ACTIVITY_LOG_SCHEMA, parts,
        lambda s, o, c: ST.stream_dedupe_events(s, f"{o}/events", c),
    )
    got = ST.read_batches(spark, f"{out}/events", ACTIVITY_LOG_SCHEMA).drop(ST.BATCH_COL)
    _same(ACT.dedupe_events(got), got)

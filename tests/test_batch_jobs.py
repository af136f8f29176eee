"""Batch jobs without reference SQL: brute-force versions, laws, round trips and error bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag, norm
from tablewatch.functions.columns import time_literal
from tablewatch.operators import activity as ACT
from tablewatch.operators import alerts as AL
from tablewatch.operators import approx as AP
from tablewatch.operators import quality as QU
from tablewatch.operators import rules as RU
from tablewatch.operators import sensors as SE
from tablewatch.operators import violations as VI
from tablewatch.plans import engagement_jobs as EJ
from tablewatch.plans import quality_jobs as QJ
from tablewatch.plans import tables
from tablewatch.sources import sinks
from tablewatch.sources.files import SchemaMismatch, scan_activity_log, scan_table

AS_OF = dt.date(2025, 1, 1)
FOLDERS = ["odd", "sf0.01"]


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(row):
    return tuple("NULL" if _missing(v) else norm(v) for v in row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_keeps_earliest_delivery(spark, folder):
    log = scan_activity_log(spark, data_dir(folder))
    rows = log.collect()
    cols = log.columns

    def order(r):
        parts = [(r["ingested_at"] is None, r["ingested_at"] or dt.datetime.min)]
        for c in cols:
            if c in ("event_id", "ingested_at"):
                continue
            v = r[c]
            parts.append((v is None, v if v is not None else 0 if c in ("user_id", "product_id") else ""))
        return [p for pair in parts for p in pair]

    want = {}
    for r in rows:
        k = r["event_id"]
        if k not in want or order(r) < order(want[k]):
            want[k] = r
    got = ACT.dedupe_events(log)
    assert bag(got.collect()) == bag(want.values())
    assert bag(ACT.dedupe_events(got).collect()) == bag(got.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_version_per_reading(spark, folder):
    readings = scan_table(spark, data_dir(folder))
    got = {r["row_id"]: r for r in SE.latest_versions(readings).collect()}
    newest = {}
    for r in readings.collect():
        t = r["updated_at"]
        k = r["row_id"]
        if k not in newest or (t is not None and (newest[k] is None or t > newest[k])):
            newest[k] = t
    assert set(got) == set(newest)
    assert all(got[k]["updated_at"] == newest[k] for k in got)
    stored = {_key(r) for r in readings.collect()}
    assert all(_key(r) in stored for r in got.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_readings_collapse_copies(spark, folder):
    sl = QU.recent_rows(scan_table(spark, data_dir(folder)), "updated_at", AS_OF)
    got = [_key(r) for r in VI.distinct_rows(sl).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {_key(r) for r in sl.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_equals_one_suite_per_day(spark, folder):
    readings = scan_table(spark, data_dir(folder))
    history = QJ.quality_history(readings).collect()
    dates = sorted({r["run_date"] for r in history})
    picks = [dates[0], dates[len(dates) // 2], dates[-1], dt.date(2024, 12, 15)]
    for d in picks:
        lo = dt.datetime.combine(d - dt.timedelta(days=7), dt.time())
        hi = dt.datetime.combine(d, dt.time())
        window = QU.window_rows(readings, "updated_at", lo, hi)
        want = QU.quality_suite(window).collect()
        got = [r for r in history if r["run_date"] == d]
        if not window.take(1):
            assert got == []
            continue
        assert bag([tuple(r)[1:] for r in got]) == bag([tuple(r) for r in want])


def test_backfill_resumes_and_reruns_in_place(spark, scratch):
    readings = scan_table(spark, data_dir("odd"))
    path = f"{scratch}/history"
    first = QJ.backfill_history(spark, readings, path, start=dt.date(2024, 12, 1), end=dt.date(2024, 12, 10))
    whole = QJ.backfill_history(spark, readings, path)
    again = QJ.backfill_history(spark, readings, path)
    assert first.select("run_date").distinct().count() == 9
    cols = QJ.quality_history(readings).columns
    assert bag(whole.select(*cols).collect()) == bag(again.select(*cols).collect())
    assert bag(whole.select(*cols).collect()) == bag(QJ.quality_history(readings).collect())


def test_backfill_renews_dates_whose_window_has_grown(spark, scratch):
    readings = scan_table(spark, data_dir("sf0.01"))
    path = f"{scratch}/history"
    QJ.backfill_history(spark, readings.where(F.col("updated_at") < "2024-12-20 07:00:00"), path)
    grown = QJ.backfill_history(spark, readings, path)
    fresh = QJ.quality_history(readings)
    assert bag(grown.select(*fresh.columns).collect()) == bag(fresh.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_single_checks_are_suite_rows(spark, folder):
    base = data_dir(folder)
    suite = {r["check_name"]: tuple(r) for r in tables.quality_suite(spark, base).collect()}
    for fn, name in [
        (tables.check_nulls, "null_values"), (tables.check_outliers, "outliers_z_score"),
        (tables.check_value_range, "value_range"), (tables.check_duplicates, "duplicate_rows"),
    ]:
        rows = [tuple(r) for r in fn(spark, base).collect()]
        assert len(rows) == 1 and (name not in suite or rows == [suite[name]])


def test_unusable_slices_report_an_error(spark):
    rows = tables.quality_suite_empty(spark, data_dir("sf0.01")).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run"], []).append(r)
    assert [r["status"] for r in by_run["empty"]] == ["error"]
    assert by_run["empty"][0]["message"].startswith("Failed to fetch data: ")
    assert all(r["status"] != "passed" or r["check_name"] != "fetch_data" for r in rows)


def test_custom_checks_count_their_rows(spark):
    sl = QU.recent_rows(scan_table(spark, data_dir("odd")), "updated_at", AS_OF)
    rows = sl.collect()
    suite = {r["check_name"]: r for r in tables.custom_checks(spark, data_dir("odd")).collect()}
    if "fetch_data" in suite:
        pytest.skip("the slice is unusable")
    n = sum(1 for r in rows if r["battery_pct"] is not None and r["battery_pct"] < 0)
    assert suite["negative_battery"]["violations"] == n
    assert suite["negative_battery"]["status"] == ("failed" if n else "passed")
    m = sum(
        1 for r in rows
        if r["updated_at"] is not None and r["measured_at"] is not None and r["updated_at"] < r["measured_at"]
    )
    assert suite["written_before_measured"]["violations"] == m


@pytest.mark.parametrize("folder", FOLDERS)
def test_alerts_follow_failed_checks(spark, folder):
    base = data_dir(folder)
    results = tables.quality_suite(spark, base).collect()
    failed = [r for r in results if r["status"] != "passed"]
    alerts = tables.check_alerts(spark, base).collect()
    assert sorted(a["check_name"] for a in alerts) == sorted(r["check_name"] for r in failed)
    assert all(a["payload"].startswith('{"text":"❌ Task ') for a in alerts)
    summary = tables.summary_alert(spark, base).collect()
    tickets = tables.ticket_records(spark, base).collect()
    assert len(summary) == len(tickets) == (1 if failed else 0)


def test_passing_run_gives_no_alerts(spark):
    rows = [(i, "s", dt.datetime(2024, 12, 30), dt.datetime(2024, 12, 30), 20.0, 40.0, float(i % 3), 101.0,
             90, "ok", "1", None) for i in range(20)]
    df = spark.createDataFrame(rows, scan_table(spark, data_dir("odd")).schema)
    results = QU.quality_suite(df)
    assert {r["status"] for r in results.collect()} == {"passed"}
    assert AL.check_alerts(results).count() == 0
    assert AL.summary_alert(AL.quality_verdict(results)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_sensor_profiles_match_filtered_profiles(spark, folder):
    base = data_dir(folder)
    by_sensor = {r["sensor_id"]: r for r in tables.quality_profile_by_sensor(spark, base).collect()}
    sl = QU.recent_rows(scan_table(spark, base), "updated_at", AS_OF)
    cfg = QU.QualityConfig(null_col="reading")
    for sensor in sorted(k for k in by_sensor if k is not None)[:3]:
        want = QU.quality_profile(sl.where(F.col("sensor_id") == sensor), cfg).first()
        got = by_sensor[sensor]
        for c in want.asDict():
            assert norm(got[c]) == norm(want[c]), (sensor, c)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_within_error(spark, folder):
    base = data_dir(folder)
    exact = {r["year_month"]: r["mau"] for r in tables.monthly_active_users(spark, base).collect()}
    approx = {r["year_month"]: r["mau_estimate"] for r in tables.approx_monthly_active_users(spark, base).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.03 * n
    views = {(r[0], r[1]): r[2] for r in tables.product_unique_views(spark, base).collect()}
    est = {(r[0], r[1]): r[2] for r in tables.approx_product_unique_views(spark, base).collect()}
    assert set(views) == set(est)
    assert all(abs(est[k] - v) <= 0.03 * v for k, v in views.items())
    listed = tables.approx_top_products(spark, base).collect()
    months = {month for month, _ in views if month is not None}
    assert {r["year_month"] for r in listed} == months
    for month in months:
        exact_views = sorted((n for (m, _), n in views.items() if m == month), reverse=True)
        own = [r for r in listed if r["year_month"] == month]
        assert len({r["product_id"] for r in own}) == len(own) == min(3, len(exact_views))
        for r in own:
            n = views[month, r["product_id"]]
            assert n >= 0.9 * exact_views[len(own) - 1] and abs(r["unique_views_estimate"] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_error(spark):
    readings = scan_table(spark, data_dir("sf0.01"))
    got = {r["sensor_id"]: r for r in AP.approx_quantiles(readings, "sensor_id", "reading").collect()}
    values = {}
    for r in readings.select("sensor_id", "reading").collect():
        v = r["reading"]
        if r["sensor_id"] is not None and v is not None and math.isfinite(v):
            values.setdefault(r["sensor_id"], []).append(v)
    for sensor, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sensor]["readings"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[sensor][name]
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            target = q * n
            assert below - 1 - n / 10_000 <= target <= upto + 1 + n / 10_000


def test_sampled_profile_estimates_the_slice(spark):
    sl = QU.recent_rows(scan_table(spark, data_dir("sf0.01")), "updated_at", AS_OF)
    n = sl.count()
    est = AP.sampled_quality_profile(sl, fraction=0.5, seed=3).first()
    assert abs(est["row_count_estimate"] - n) < 0.1 * n


def test_metrics_and_outbox_replace_their_own_date(spark, scratch):
    readings = scan_table(spark, data_dir("odd"))
    d1, d2 = dt.date(2024, 12, 25), AS_OF
    for d in (d1, d2, d1):
        QJ.daily_quality_run(readings, d, metrics_path=f"{scratch}/m", outbox_path=f"{scratch}/o")
    metrics = sinks.read_by_run_date(spark, f"{scratch}/m")
    assert sorted(r[0] for r in metrics.select("run_date").collect()) == [d1, d2]
    want = QU.quality_profile(QU.recent_rows(readings, "updated_at", d2)).first()
    got = metrics.where(F.col("run_date") == F.lit(d2)).first()
    for c in ("row_count", "null_count", "min_value", "max_value", "duplicate_count"):
        assert norm(got[c]) == norm(want[c])
    outbox = sinks.read_by_run_date(spark, f"{scratch}/o")
    one_run = QJ.daily_quality_run(readings, d2).collect()
    assert outbox.where(F.col("run_date") == F.lit(d2)).count() == len(one_run)


def test_outbox_cleared_by_passing_rerun(spark, scratch):
    schema = scan_table(spark, data_dir("odd")).schema
    bad = [(1, None, dt.datetime(2024, 12, 30), dt.datetime(2024, 12, 30), 20.0, 1.0, 1.0, 1.0, 1, "ok", "1", None)]
    good = [(2, "s", dt.datetime(2024, 12, 30), dt.datetime(2024, 12, 30), 20.0, 1.0, 1.0, 1.0, 1, "ok", "1", None)]
    path = f"{scratch}/outbox"
    QJ.daily_quality_run(spark.createDataFrame(bad, schema), AS_OF, outbox_path=path)
    assert sinks.read_by_run_date(spark, path).count() > 0
    QJ.daily_quality_run(spark.createDataFrame(good, schema), AS_OF, outbox_path=path)
    assert sinks.read_by_run_date(spark, path).count() == 0


def test_published_and_incremental_reports_equal_the_report(spark, scratch):
    log = scan_activity_log(spark, data_dir("odd"))
    want = bag(tables.engagement_report(spark, data_dir("odd")).collect())
    published = EJ.engagement_report_job(spark, log, f"{scratch}/report", "report_under_test")
    assert bag(published.collect()) == want
    mid = dt.datetime(2023, 9, 1)
    EJ.update_engagement_report(spark, log, f"{scratch}/state", upto=mid)
    final = EJ.update_engagement_report(spark, log, f"{scratch}/state")
    assert bag(final.collect()) == want
    again = EJ.update_engagement_report(spark, log, f"{scratch}/state")
    assert bag(again.collect()) == want


def test_scaler_scores_later_week_with_fitted_values(spark, scratch):
    readings = scan_table(spark, data_dir("sf0.01"))
    a, b, c = dt.datetime(2024, 12, 18), dt.datetime(2024, 12, 25), dt.datetime(2025, 1, 1)
    fitted = QJ.fit_scaler(readings, "reading", a, b).first()
    vals = [r["reading"] for r in readings.where(
        (F.col("updated_at") >= time_literal(a)) & (F.col("updated_at") < time_literal(b))
    ).select("reading").collect() if r["reading"] is not None and math.isfinite(r["reading"])]
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((x - mean) ** 2 for x in vals) / len(vals))
    assert math.isclose(fitted[0], mean, rel_tol=1e-9)
    assert math.isclose(fitted[1], sd, rel_tol=1e-9)
    scored = readings.where((F.col("updated_at") >= "2024-12-25") & (F.col("updated_at") < "2025-01-01")).select("row_id", "reading").collect()
    known = [(r[0], r[1], (r[1] - mean) / sd) for r in scored if r[1] is not None and math.isfinite(r[1])]
    assert bag(tables.scaler_fit_score(spark, data_dir("sf0.01")).collect()) == bag([r for r in known if abs(r[2]) > 3])


def test_a_table_with_another_schema_is_refused(spark, scratch):
    retyped = scan_table(spark, data_dir("sf0.01")).limit(5).withColumn("reading", F.col("reading").cast("string")).drop("note")
    retyped.write.parquet(f"{scratch}/sensor_readings.parquet")
    with pytest.raises(SchemaMismatch, match="column reading is string, declared double; missing column note"):
        scan_table(spark, scratch)


def test_rule_validation_lists_bad_rules(spark):
    readings = scan_table(spark, data_dir("odd"))
    rules = spark.createDataFrame(
        [
            (1, "sensor_readings", "temperature", "range", -50.0, 50.0, None, None, True, "high"),
            (2, "sensor_readings", "no_such_column", "not_null", None, None, None, None, True, "low"),
            (3, "no_such_table", "x", "not_null", None, None, None, None, True, "low"),
            (4, "sensor_readings", "humidity", "range", 100.0, 0.0, None, None, True, "low"),
        ],
        "rule_id bigint, table_name string, column_name string, check_kind string, lower_limit double, "
        "upper_limit double, z_threshold double, cadence_seconds int, enabled boolean, severity string",
    )
    problems = RU.validate_check_rules(spark, rules, {"sensor_readings": readings})
    flagged = {r["rule_id"] for r in problems.collect()}
    assert {2, 3, 4} <= flagged
    assert 1 not in flagged


@pytest.mark.parametrize("folder", FOLDERS)
def test_streamed_dedupe_and_merge_equal_batch(spark, folder):
    base = data_dir(folder)
    assert bag(tables.stream_dedupe_activity_events(spark, base).collect()) == bag(
        tables.dedupe_activity_events(spark, base).collect()
    )
    assert bag(tables.stream_merge_readings(spark, base).collect()) == bag(
        tables.merge_reading_updates(spark, base).collect()
    )


def test_scans_return_every_stored_row(spark):
    base = data_dir("odd")
    assert tables.scan_table(spark, base).count() == spark.read.parquet(f"{base}/sensor_readings.parquet").count()
    assert tables.scan_activity_log(spark, base).count() == spark.read.parquet(f"{base}/activity_log.parquet").count()


def test_drift_compares_non_overlapping_weeks(spark):
    readings = scan_table(spark, data_dir("sf0.01"))
    drift = QJ.quality_drift(readings).collect()
    assert drift
    for r in drift[:: max(1, len(drift) // 4)]:
        d = r["run_date"]
        assert r["previous_run_date"] == d - dt.timedelta(days=7)
        for when, prefix in ((d, ""), (d - dt.timedelta(days=7), "previous_")):
            lo = dt.datetime.combine(when - dt.timedelta(days=7), dt.time())
            hi = dt.datetime.combine(when, dt.time())
            prof = QU.quality_profile(QU.window_rows(readings, "updated_at", lo, hi)).first()
            assert r[f"{prefix}row_count"] == prof["row_count"]
            assert norm(r[f"{prefix}mean"]) == norm(prof["mean"])
        shift = None if not r["previous_stddev"] else (r["mean"] - r["previous_mean"]) / r["previous_stddev"]
        ratio = r["row_count"] / r["previous_row_count"]
        want = (
            (shift is not None and abs(shift) > 1.0)
            or (r["null_share"] - r["previous_null_share"]) > 0.05
            or ratio < 0.5 or ratio > 2.0
        )
        assert r["drifted"] == want


def test_outliers_are_counted_without_sorting_the_rows(spark):
    day = dt.date(2024, 5, 1)
    days = spark.createDataFrame([(day, 40, 0, 0.0, 90.0, 0, 0, 40, 2.25, 7897.5, 0)], QJ.DAYS)
    values = spark.createDataFrame([(day, 0.0, 39), (day, 90.0, 1)], QJ.VALUES)
    found = QJ.window_statistics(days, values, QU.QualityConfig())
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["run_date"]: r["outlier_count"] for r in found.collect()} == {day + dt.timedelta(days=n): 1 for n in range(1, 8)}

"""Stores that change part by part: stops, repeats and untouched parts; all rows are made up."""

import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F

from tablewatch.operators import engagement as EN
from tablewatch.plans import engagement_jobs, quality_jobs, reading_jobs
from tablewatch.sources import sinks, versioned
from tablewatch.sources.files import ACTIVITY_LOG_SCHEMA, SENSOR_READINGS_SCHEMA

SCHEMA = "row_id long, updated_at timestamp_ntz, status string"


def feed(spark, *rows):
    return spark.createDataFrame([(k, day and dt.datetime(2024, 1, day), status) for k, day, status in rows], SCHEMA)


def merge(spark, path, rows):
    return reading_jobs.merge_readings(spark, rows, path, bucket_of=reading_jobs.range_bucket(10))


def current(spark, path):
    return {r["row_id"]: r["status"] for r in reading_jobs.current_readings(spark, path, feed(spark).schema).collect()}


def test_latest_version_wins_and_untouched_parts_stay(spark, scratch):
    merge(spark, scratch, feed(spark, (1, 2, "a"), (1, 2, "a"), (2, None, "b"), (15, 1, "c"), (None, 1, "d")))
    before = versioned.newest(spark, scratch)
    merge(spark, scratch, feed(spark, (1, 1, "old"), (2, 1, "B"), (3, 1, "new")))
    after = versioned.newest(spark, scratch)
    assert current(spark, scratch) == {1: "a", 2: "B", 3: "new", 15: "c", None: "d"}
    changed = {part for (_, part), folder in after.folders.items() if before.folders.get(("current", part)) != folder}
    assert changed == {"0"} and after.number == before.number + 1


def test_a_stop_during_a_merge_loses_nothing(spark, scratch):
    merge(spark, scratch, feed(spark, (1, 1, "a"), (2, 1, "b")))
    rows = feed(spark, (1, 2, "A"), (3, 1, "c"))
    stops = lambda df: df.withColumn("status", F.when(F.col("row_id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("status")))
    with pytest.raises(Exception, match="stopped"):
        versioned.merge(spark, scratch, {"current": versioned.Change(rows, F.floor(F.col("row_id") / 10), stops)})
    assert current(spark, scratch) == {1: "a", 2: "b"}
    for _ in range(2):
        merge(spark, scratch, rows)
        assert current(spark, scratch) == {1: "A", 2: "b", 3: "c"}


def test_empty_merges_and_stores(spark, scratch):
    assert versioned.newest(spark, scratch) is None and current(spark, scratch) == {}
    merge(spark, scratch, feed(spark))
    assert versioned.newest(spark, scratch).number == 1 and current(spark, scratch) == {}


def test_judged_rows_land_in_one_of_two_tables(spark, scratch):
    judged = spark.createDataFrame([(1, []), (2, ["late"]), (3, []), (3, [])], "id long, reasons array<string>")
    assert bag(sinks.write_by_verdict(judged, scratch).collect()) == bag(judged.collect())
    assert spark.read.parquet(f"{scratch}/curated").columns == ["id"]
    assert [r["id"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [2]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_engagement_state_rewrites_only_the_months_of_new_rows(spark, scratch, zone):
    event = lambda n, month, user, arrived: (n, dt.datetime(2024, month, 1), user, 7, "view_product", dt.datetime(2024, arrived, 28), None)
    first = [event(1, 1, 1, 1), event(2, 1, 2, 1), event(3, 2, 1, 2)]
    log = lambda rows: spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        engagement_jobs.update_engagement_report(spark, log(first), scratch)
        before = versioned.newest(spark, scratch).folders
        whole = [*first, event(4, 2, 2, 3)]
        report = engagement_jobs.update_engagement_report(spark, log(whole), scratch)
        after = versioned.newest(spark, scratch).folders
        assert {part for key, folder in after.items() if before.get(key) != folder for part in key[1:]} == {"2024-02"}
        assert bag(report.collect()) == bag(EN.engagement_report(log(whole)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_backfill_reads_only_changed_days_and_skips_the_end_of_the_calendar(spark, scratch):
    reading = lambda n, day, value: (n, "s", None, day, 20.0, None, value, None, None, "ok", None, None)
    rows = [reading(n, dt.datetime(2024, 1, 1) + dt.timedelta(days=n % 20, hours=n % 24), float(n % 7)) for n in range(400)]
    table = lambda some: spark.createDataFrame(some, SENSOR_READINGS_SCHEMA)
    quality_jobs.backfill_history(spark, table([*rows, reading(900, dt.datetime(9999, 12, 31), 1.0)]), scratch)
    folders = versioned.newest(spark, f"{scratch}/_days").folders
    # Stored days are not read again: another value on a day with the same row count goes unseen, one more row doesn't.
    grown = [*rows, reading(901, dt.datetime(2024, 1, 3), 500.0), reading(902, dt.datetime(2024, 2, 3), 1.0)]
    seen = [reading(0, rows[0][3], 1e6), *grown[1:]]
    history = quality_jobs.backfill_history(spark, table(seen), scratch)
    wanted = quality_jobs.quality_history(table(grown))
    assert bag(history.select(*wanted.columns).collect()) == bag(wanted.collect())
    assert {part for (_, part), f in versioned.newest(spark, f"{scratch}/_days").folders.items() if folders.get(("days", part)) != f} >= {"2024-02"}

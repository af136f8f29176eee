"""Results worked out by hand; all rows are made up for the tests."""

import datetime as dt
import os

from conftest import data_dir
from pyspark.sql import functions as F

from tablewatch.operators import approx, engagement, quality
from tablewatch.sources.files import is_folder, table_path
from tablewatch.plans import tables

LOG = [
    ("2024-01-05", 1, 10, "view_product"), ("2024-01-06", 1, 10, "view_product"), ("2024-01-07", 1, 20, "view_product"),
    ("2024-01-10", 2, 10, "view_product"), ("2024-01-11", 2, 30, "view_product"), ("2024-01-15", 3, None, "login"),
    ("2024-01-20", None, 50, "view_product"), ("2024-01-31 23:59:59", 2, 40, "view_product"), ("2024-02-01", 1, 20, "purchase"),
    ("2024-02-10", 4, 20, "purchase"), ("2024-02-29", 3, None, "login"), ("2024-03-03", 2, 30, "view_product"),
    ("2024-04-02", 5, None, "login"), ("2024-05-02", 5, 10, "view_product"), (None, 6, 10, "view_product"),
]


def test_engagement_report(spark):
    log = spark.createDataFrame(LOG, "t string, user_id long, product_id long, activity_type string")
    log = log.withColumn("activity_timestamp", F.to_timestamp_ntz("t")).drop("t")
    rows = engagement.engagement_report(log).collect()
    month = lambda m: dt.date(2024, m, 1)
    got = [(str(r[0])[:10] if r[0] else None, r[1], round(r[2], 6), r[3] and round(r[3], 6), r[4], r[5]) for r in rows]
    assert got == [
        (str(month(1)), 2, 66.666667, 2.333333, [10, 20, 30], [2, 1, 1]), (str(month(2)), 2, 0.0, 1.0, None, None),
        (str(month(3)), 1, 0.0, 1.0, [30], [1]), (str(month(5)), 1, 0.0, 1.0, [10], [1]), (None, 1, 0.0, None, None, None),
    ]


def test_one_check_reports_whatever_the_slice_holds(spark):
    schema = "updated_at timestamp_ntz, sensor_id string, temperature double, reading double"
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), "a", 20.0, float("inf")), (dt.datetime(2024, 1, 1), None, 20.0, 1.0)], schema)
    status = lambda df, name: [tuple(r)[:3] for r in quality.result_rows(quality.slice_statistics(df), only=name).collect()]
    assert status(rows, "null_values") == [("null_values", "failed", 1)]
    assert status(rows, "value_range") == [("value_range", "passed", 0)]
    assert status(rows, "duplicate_rows") == [("duplicate_rows", "passed", 0)]
    assert status(rows, "outliers_z_score")[0][1] == "error"
    assert [r[1] for name in ("null_values", "duplicate_rows") for r in status(rows.limit(0), name)] == ["error", "error"]


def test_sampled_profile_of_an_empty_slice(spark):
    row = approx.sampled_quality_profile(spark.createDataFrame([], "sensor_id string, reading double")).first()
    assert row["row_count_estimate"] == 0 and row["null_rate"] is None


def test_streams_read_a_table_by_uri(spark, scratch):
    path = table_path(scratch, "sensor_readings")
    spark.read.parquet(table_path(data_dir("sf0.001"), "sensor_readings")).write.parquet(path)
    assert is_folder(spark, f"file://{path}") and os.path.isdir(path)
    assert tables.stream_null_rows(spark, f"file://{scratch}").count() == tables.stream_null_rows(spark, scratch).count() > 0

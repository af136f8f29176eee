"""Configured rules and suites by sensor against plain Python; readings are made up."""

import datetime as dt
import math
import statistics

import pytest

from tablewatch.operators import quality, rules

READINGS = "row_id long, sensor_id string, value double, level int, at timestamp_ntz"
RULES = "rule_id long, table_name string, column_name string, check_kind string, lower_limit double, upper_limit double, z_threshold double, cadence_seconds int, enabled boolean"
AS_OF = dt.date(2024, 1, 8)
NAN = float("nan")


@pytest.fixture(scope="module")
def readings():
    values = [1.0, 2.0, 1.5, None, NAN, 1.2, 99.0, 1.1, 1.3, 1.4, 1.6, 1.7, 1.8, 1.9]
    rows = [(n, "ab"[n % 2] if n != 3 else None, v, n, dt.datetime(2024, 1, 1 + n % 7)) for n, v in enumerate(values)]
    return rows + rows[:2]


def rule(number, column, kind, low=None, high=None, z=None, step=None, enabled=True, table="r"):
    return (number, table, column, kind, low, high, z, step, enabled)


def outliers(values, limit):
    known = [v for v in values if v is not None and not math.isnan(v)]
    mean, sd = statistics.fmean(known), statistics.pstdev(known)
    return sum(abs((v - mean) / sd) > limit for v in known) if sd else 0


def run(spark, rows, configured):
    df = spark.createDataFrame(rows, READINGS)
    return rules.rule_driven_suite(spark, spark.createDataFrame(configured, RULES), df, "r", AS_OF)


def test_every_kind_of_rule(spark, readings):
    configured = [
        rule(1, "value", "not_null"), rule(2, "value", "range", 1.0, 50.0), rule(3, "value", "zscore", z=3.0), rule(4, "level", "zscore", z=1.0),
        rule(5, None, "duplicates"), rule(6, "at", "gaps", step=86_400), rule(7, "VALUE", "range", 0.0, 1.0), rule(8, "value", "range", 9.0, 1.0),
        rule(9, "level", "not_null"), rule(10, "value", "not_null", enabled=False), rule(11, "value", "not_null", table="other"), rule(12, "at", "gaps", step=43_200),
    ]
    found = {r["rule_id"]: (r["status"], r["violations"]) for r in run(spark, readings, configured).collect()}
    assert found == {
        1: ("failed", 2), 2: ("failed", 1), 3: ("failed", outliers([r[2] for r in readings], 3.0)), 4: ("failed", outliers([r[3] for r in readings], 1.0)),
        5: ("failed", 2), 6: ("passed", 0), 7: ("error", None), 8: ("error", None), 9: ("passed", 0), 12: ("failed", 7),
    }


def test_infinite_values_and_empty_slices(spark, readings):
    configured = [rule(1, "value", "zscore", z=3.0), rule(2, "level", "zscore", z=3.0), rule(3, "value", "range", 0.0, 1e9)]
    status = lambda rows: [(r["status"], r["violations"]) for r in run(spark, rows, configured).orderBy("rule_id").collect()]
    assert status([*readings, (99, "a", float("inf"), 1, None)]) == [("error", None), ("passed", 0), ("failed", 1)]
    assert status([]) == [("passed", 0)] * 3
    assert run(spark, readings, [rule(1, "value", "not_null", table="other")]).count() == 0


def test_any_number_of_rules_takes_two_scans(spark, readings, scratch):
    spark.createDataFrame(readings, READINGS).write.parquet(f"{scratch}/r")
    configured = [rule(n, column, kind, 0.0, 1.0, 2.0) for n, (column, kind) in enumerate([("value", "zscore"), ("level", "zscore"), ("value", "range"), ("level", "not_null")] * 4)]
    table = spark.read.parquet(f"{scratch}/r")
    result = rules.rule_driven_suite(spark, spark.createDataFrame(configured, RULES), table, "r", AS_OF)
    assert result.count() == 16
    plan = result._jdf.queryExecution().optimizedPlan()
    # One scan here, and one in the subquery with the moments.
    assert plan.collectLeaves().size() == 1 and "scalar-subquery" in plan.toString()


def test_suite_by_sensor(spark, readings):
    config = quality.QualityConfig(null_col="value", range_col="value", lower=0.0, upper=50.0, zscore_col="value", z_threshold=2.0)
    known = [r for r in readings if r[1]]
    found = quality.quality_suite(spark.createDataFrame(known, READINGS), config, by=("sensor_id",)).collect()
    assert len(found) == 8
    for sensor in "ab":
        own = [r for r in known if r[1] == sensor]
        values = [r[2] for r in own]
        counts = {r["check_name"]: r["violations"] for r in found if r["sensor_id"] == sensor}
        assert counts == {
            "null_values": sum(v is None or math.isnan(v) for v in values), "outliers_z_score": outliers(values, 2.0),
            "value_range": sum(v is not None and v > 50 for v in values), "duplicate_rows": len(own) - len({r[0] for r in own}),
        }

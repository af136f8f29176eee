"""Shape of the physical plans: scans, pushed filters, pruned columns and partial aggregation."""

from __future__ import annotations

import re

from conftest import data_dir
from tablewatch.plans import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_engagement_report_reads_the_log_three_times_without_props(spark):
    plan = _plan(tables.engagement_report(spark, data_dir("sf0.01")))
    scans = _scans(plan)
    assert len(scans) == 3
    assert all("props" not in s.split("ReadSchema:")[-1] for s in scans)
    assert any("PushedFilters: [IsNotNull(product_id)" in s for s in scans)


def test_retention_matrix_reads_pairs_once(spark):
    assert len(_scans(_plan(tables.cohort_retention_matrix(spark, data_dir("sf0.01"))))) == 2


def test_slice_filter_reaches_the_scan(spark):
    plan = _plan(tables.quality_suite(spark, data_dir("sf0.01")))
    scans = _scans(plan)
    assert scans
    assert all("GreaterThanOrEqual(updated_at," in s for s in scans)
    narrow = [s for s in scans if "note" not in s.split("ReadSchema:")[-1]]
    assert narrow, "statistics scans read only the columns they use"


def test_dedupe_aggregates_before_the_shuffle(spark):
    plan = _plan(tables.dedupe_activity_events(spark, data_dir("sf0.01")))
    assert len(_scans(plan)) == 1
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("event_id")
    below = plan.split("Exchange hashpartitioning")[1]
    assert "partial_min_by" in below


def test_distinct_counts_shuffle_on_the_distinct_key_first(spark):
    plan = _plan(tables.product_unique_views(spark, data_dir("sf0.01")))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("user_id" in k for k in keys), "the first level groups by the distinct key as well"


def test_sketches_merge_partial_summaries(spark):
    plan = _plan(tables.approx_monthly_active_users(spark, data_dir("sf0.01")))
    assert "partial_approx_count_distinct" in plan

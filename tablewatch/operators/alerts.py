"""Verdicts of a quality run and the alert records it produces.

Alerts are rows, not HTTP calls: a chat message is ``{"text": ...}`` and a
tracker ticket is the nested ``fields`` record, both as compact JSON, so any
delivery service can drain them from an outbox table. Passing runs produce no
rows at all, to keep alert noise down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import chat_payload, quote, ticket_payload
from tablewatch.operators.quality import CHECK_NAMES

SUMMARY_TEXT = "❌ Some data quality checks failed. Check the logs for details."


def quality_verdict(
    results: DataFrame, expected: Sequence[str] = CHECK_NAMES, by: Sequence[str] = ()
) -> DataFrame:
    """Pass only if every expected check reported status exactly ``passed``.

    ``failed_checks`` lists, sorted and once each, the expected checks that
    failed, errored or never reported; it is empty when the run passed. A
    run's results hold a handful of rows, so the collected set is bounded by
    the number of checks.
    """
    passed_names = F.collect_set(
        F.when(F.col("status").eqNullSafe("passed"), F.col("check_name"))
    )
    wanted = F.array(*[F.lit(n) for n in expected])
    failed = F.array_sort(F.array_except(wanted, F.col("_ok")))
    return (
        results.groupBy(*[quote(b) for b in by])
        .agg(passed_names.alias("_ok"))
        .select(
            *[quote(b) for b in by],
            (F.size(failed) == 0).alias("passed"),
            failed.alias("failed_checks"),
        )
    )


def check_alerts(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One chat alert row per check whose status is not ``passed``."""
    text = F.concat(
        F.lit("❌ Task "),
        F.col("check_name"),
        F.lit(" failed with error: "),
        F.coalesce(F.col("message"), F.lit("")),
    )
    return results.where(~F.col("status").eqNullSafe("passed")).select(
        *[quote(b) for b in by],
        F.lit("chat").alias("channel"),
        F.col("check_name"),
        chat_payload(text).alias("payload"),
    )


def summary_alert(verdict: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary chat message for a failed run; nothing for a passing one."""
    return verdict.where(~F.col("passed")).select(
        *[quote(b) for b in by],
        F.lit("chat").alias("channel"),
        F.lit(None).cast("string").alias("check_name"),
        chat_payload(F.lit(SUMMARY_TEXT)).alias("payload"),
    )


def ticket_records(verdict: DataFrame, project_key: str = "DQ", by: Sequence[str] = ()) -> DataFrame:
    """One tracker ticket record for a failed run; nothing for a passing one."""
    return verdict.where(~F.col("passed")).select(
        *[quote(b) for b in by],
        F.lit("ticket").alias("channel"),
        F.lit(None).cast("string").alias("check_name"),
        ticket_payload(project_key, F.lit(SUMMARY_TEXT)).alias("payload"),
    )


def run_alerts(
    results: DataFrame, project_key: str = "DQ", expected: Sequence[str] = CHECK_NAMES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every alert of a run: per-check chat rows, then the summary and the ticket."""
    verdict = quality_verdict(results, expected, by)
    return (
        check_alerts(results, by)
        .unionByName(summary_alert(verdict, by))
        .unionByName(ticket_records(verdict, project_key, by))
    )

"""Configured quality rules: validation against table schemas, and rule-driven runs.

A rule names a table, a column and a check kind with its parameters. Rules
are configuration, a handful of rows, so a run reads them once and turns every
usable rule into aggregate expressions over the slice: all counts and moments
come from one pass and all z-score counts from a second one, however many
rules there are. Repeated rows and empty time buckets have their own
aggregations, read as scalars. Broken rules report
``error`` instead of stopping the run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import as_date, clean, infinite, is_float, is_numeric, missing, quote
from tablewatch.operators.quality import duplicate_counts, z_value
from tablewatch.operators.violations import missing_intervals

RESULT = "rule_id bigint, check_kind string, column_name string, status string, violations bigint"
KINDS = ("not_null", "range", "zscore", "duplicates", "gaps")


def _schema_rows(tables: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    return [
        (name, f.name, is_numeric(f.dataType))
        for name, df in tables.items()
        for f in df.schema.fields
    ]


def validate_check_rules(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (rule_id, problem) for every rule, enabled or not.

    Column names compare exactly (case matters). The schemas of the named
    tables become a small metadata relation that the rules are joined to.
    """
    cols = spark.createDataFrame(
        _schema_rows(tables), "table_name string, column_name string, numeric boolean"
    )
    known = spark.createDataFrame([(t,) for t in tables], "table_name string").withColumn("_known", F.lit(True))
    r = rules.join(F.broadcast(known), "table_name", "left").join(
        F.broadcast(cols.withColumn("_exists", F.lit(True))), ["table_name", "column_name"], "left"
    )
    kind = F.col("check_kind")
    problem = F.array_compact(
        F.array(
            F.when(F.col("_known").isNull(), F.lit("unknown_table")),
            F.when(F.col("_known") & F.col("column_name").isNotNull() & F.col("_exists").isNull(), F.lit("unknown_column")),
            F.when(F.col("column_name").isNull() & (kind != F.lit("duplicates")), F.lit("missing_column")),
            F.when(kind.isin("range", "zscore") & F.col("_exists") & ~F.col("numeric"), F.lit("wrong_type")),
            F.when(
                ((kind == "range") & (F.col("lower_limit").isNull() | F.col("upper_limit").isNull()))
                | ((kind == "zscore") & F.col("z_threshold").isNull())
                | ((kind == "gaps") & F.col("cadence_seconds").isNull()),
                F.lit("missing_parameter"),
            ),
            F.when(F.col("lower_limit") > F.col("upper_limit"), F.lit("inverted_limits")),
            F.when(~kind.isin(*KINDS), F.lit("unknown_kind")),
        )
    )
    return r.select("rule_id", F.explode(problem).alias("problem"))


def _usable(rule, df: DataFrame) -> bool:
    kind, col = rule["check_kind"], rule["column_name"]
    names = {f.name: f.dataType for f in df.schema.fields}
    if kind not in KINDS:
        return False
    if kind == "duplicates":
        return col is None
    if col is None or col not in names:
        return False
    if kind in ("range", "zscore") and not is_numeric(names[col]):
        return False
    if kind == "range":
        lo, hi = rule["lower_limit"], rule["upper_limit"]
        return lo is not None and hi is not None and lo <= hi
    if kind == "zscore":
        return rule["z_threshold"] is not None
    if kind == "gaps":
        return rule["cadence_seconds"] is not None and rule["cadence_seconds"] > 0
    return True


def _aggregates(rule, sl: DataFrame) -> tuple[list[Column], list[Column]]:
    """What a rule adds to the first pass over the slice, and to the second.

    ``v<id>`` counts violations and ``i<id>`` infinite values. The second pass
    sees the results of the first as the struct ``_s``.
    """
    rid, kind = rule["rule_id"], rule["check_kind"]
    if kind not in ("not_null", "range", "zscore"):
        return [], []
    c, dtype = F.col(quote(rule["column_name"])), sl.schema[rule["column_name"]].dataType
    x = clean(c, dtype).cast("double") if is_numeric(dtype) else None
    if kind == "not_null":
        return [F.count_if(missing(c, dtype)).alias(f"v{rid}")], []
    if kind == "range":
        outside = (x < F.lit(rule["lower_limit"])) | (x > F.lit(rule["upper_limit"]))
        return [F.count_if(outside).alias(f"v{rid}")], []
    endless = F.count_if(infinite(c) if is_float(dtype) else F.lit(False))
    score = F.abs(z_value(x, F.col(f"_s.m{rid}"), F.col(f"_s.s{rid}")))
    moments = [F.avg(x).alias(f"m{rid}"), F.stddev_pop(x).alias(f"s{rid}"), endless.alias(f"i{rid}")]
    return moments, [F.count_if(score > F.lit(rule["z_threshold"])).alias(f"v{rid}")]


def _measured(sl: DataFrame, usable: Sequence) -> DataFrame:
    """One row with the aggregates of all rules: two scans of the slice, or one without z-score rules."""
    both = [_aggregates(rule, sl) for rule in usable]
    first, second = ([c for found in both for c in found[n]] for n in (0, 1))
    if not first:
        return sl.sparkSession.range(1)
    if not second:
        return sl.agg(*first)
    # The second pass hands the results of the first on, so that nothing is computed again for them.
    stats = sl.agg(F.struct(*first).alias("s")).scalar()
    return sl.withColumn("_s", stats).agg(F.first("_s").alias("_s"), *second).select("_s.*", "*")


def rule_driven_suite(
    spark: SparkSession, rules: DataFrame, sl: DataFrame, table_name: str, as_of, lookback_days: int = 7
) -> DataFrame:
    """One result per enabled rule of ``table_name``: status and violations over the slice.

    Rules that can't run as configured report ``error``, and so do z-score
    rules on a column with infinite values.
    """
    chosen = rules.where(F.col("enabled") & (F.col("table_name") == F.lit(table_name))).orderBy("rule_id").collect()
    usable = [rule for rule in chosen if _usable(rule, sl)]
    measured = _measured(sl, usable)
    end = _dt.datetime.combine(as_date(as_of), _dt.time())

    def violations(rule) -> Column:
        if rule["check_kind"] == "duplicates":
            return duplicate_counts(sl).scalar()
        if rule["check_kind"] == "gaps":
            step = _dt.timedelta(seconds=int(rule["cadence_seconds"]))
            gaps = missing_intervals(spark, sl, rule["column_name"], end - _dt.timedelta(days=lookback_days), end, step)
            return gaps.agg(F.count(F.lit(1))).scalar()
        return F.col(f"v{rule['rule_id']}")

    def result(rule) -> Column:
        found, status = F.lit(None), F.lit("error")
        if rule in usable:
            found = F.coalesce(violations(rule), F.lit(0))  # no row at all violates nothing
            status = F.when(found > 0, "failed").otherwise("passed")
            if rule["check_kind"] == "zscore":
                endless = F.coalesce(F.col(f"i{rule['rule_id']}") > 0, F.lit(False))
                found, status = F.when(~endless, found), F.when(endless, "error").otherwise(status)
        return F.struct(
            F.lit(rule["rule_id"]).cast("bigint").alias("rule_id"),
            F.lit(rule["check_kind"]).alias("check_kind"),
            F.lit(rule["column_name"]).cast("string").alias("column_name"),
            status.alias("status"),
            found.cast("bigint").alias("violations"),
        )

    if not chosen:
        return spark.createDataFrame([], RESULT)
    return measured.select(F.inline(F.array(*map(result, chosen))))

"""Partitioned sinks and atomic publication of whole tables.

Run outputs are partitioned by ``run_date`` so a rerun of one date rewrites
that date only. Two flavours exist because Spark's dynamic partition overwrite
only replaces partitions that receive rows: statistics always have a row per
run, but an outbox must be emptied when a rerun passes, so it overwrites the
run's own partition folder explicitly.

A published table (the engagement report) is written to a fresh version
folder and only then pointed to by the catalog, so readers switch from one
complete version to the next and never see a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import as_date


def _partition_folder(path: str, run_date) -> str:
    return f"{path.rstrip('/')}/run_date={as_date(run_date).isoformat()}"


def write_by_run_date(df: DataFrame, path: str) -> None:
    """Write rows carrying a ``run_date`` column, replacing only the dates present.

    Uses dynamic partition overwrite, so dates without rows in ``df`` keep
    their earlier contents. Run outputs hold a few rows per date, so rows are
    first gathered by date and each date is written as one file instead of
    one small file per upstream partition.
    """
    (
        df.repartition("run_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def write_run_partition(df: DataFrame, path: str, run_date) -> None:
    """Replace the whole ``run_date`` partition with ``df``, even when ``df`` is empty."""
    cols = [c for c in df.columns if c != "run_date"]
    df.select(*cols).write.mode("overwrite").parquet(_partition_folder(path, run_date))


def read_by_run_date(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a run-date partitioned folder back, ``run_date`` as a date column."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{path.rstrip('/')}/run_date=*")
    return df.withColumn("run_date", F.col("run_date").cast("date"))


def read_run_partition(spark: SparkSession, path: str, run_date) -> DataFrame:
    """The rows stored under one ``run_date``, without that column."""
    return spark.read.parquet(_partition_folder(path, run_date))


def write_metrics(stats: DataFrame, path: str, run_date) -> None:
    """Publish one run's statistics under ``run_date``; a rerun replaces its own date."""
    rd = F.lit(as_date(run_date).isoformat()).cast("date")
    write_by_run_date(stats.withColumn("run_date", rd), path)


def write_outbox(alerts: DataFrame, path: str, run_date) -> None:
    """Replace the outbox rows of ``run_date``; a passing rerun leaves the date empty."""
    write_run_partition(alerts, path, run_date)


def write_by_verdict(judged: DataFrame, path: str) -> DataFrame:
    """Write judged rows to two tables under ``path`` and return both together.

    Rows with an empty array of ``reasons`` go to ``curated`` without that
    column, the others to ``quarantine`` with it. Every row
    lands in exactly one of them. Earlier contents are replaced.
    """
    spark, rejected = judged.sparkSession, F.size("reasons") > 0
    curated, quarantine = f"{path.rstrip('/')}/curated", f"{path.rstrip('/')}/quarantine"
    judged.where(~rejected).drop("reasons").write.mode("overwrite").parquet(curated)
    judged.where(rejected).write.mode("overwrite").parquet(quarantine)
    accepted = spark.read.schema(judged.drop("reasons").schema).parquet(curated)
    none = F.array().cast(judged.schema["reasons"].dataType).alias("reasons")
    return accepted.select("*", none).unionByName(spark.read.schema(judged.schema).parquet(quarantine))


def publish_table(spark: SparkSession, df: DataFrame, path: str, table: str) -> str:
    """Write ``df`` as a new version under ``path`` and point catalog ``table`` at it.

    The version folder is complete (Spark's commit protocol) before the
    catalog is touched, and the switch is one metadata update. Returns the
    version folder.
    """
    version = f"{path.rstrip('/')}/version={_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version

"""Declared schemas and schema-checked file scans.

Jobs read their inputs with a declared schema instead of an inferred one, so a
file that lost a column or changed a type fails the job at plan time rather than
feeding silently wrong data into the statistics. The check reads only the file
footers (Spark's schema discovery), never the data.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

ACTIVITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("activity_timestamp", TS),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("ingested_at", TS),
        T.StructField("props", T.StringType()),
    ]
)

SENSOR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("measured_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("reading", T.DoubleType()),
        T.StructField("pressure_kpa", T.DoubleType()),
        T.StructField("battery_pct", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SENSORS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("cadence_seconds", T.IntegerType()),
        T.StructField("installed_at", TS),
        T.StructField("retired_at", TS),
        T.StructField("owner_team", T.StringType()),
    ]
)

CHECK_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("lower_limit", T.DoubleType()),
        T.StructField("upper_limit", T.DoubleType()),
        T.StructField("z_threshold", T.DoubleType()),
        T.StructField("cadence_seconds", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("severity", T.StringType()),
    ]
)

SCHEMAS = {
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "check_rules": CHECK_RULES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored files do not carry a declared column with its declared type."""


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch listing every declared column that is missing or retyped."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet"
) -> DataFrame:
    """Scan ``path`` with ``schema`` after checking the files carry it.

    The footer schema is compared first; the scan itself then uses the declared
    schema, so the reader never infers and the columns come out in declared order.
    """
    found = spark.read.format(format).load(path).schema
    check_schema(found, schema)
    return spark.read.format(format).schema(schema).load(path)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables under ``base`` with its declared schema."""
    return read_declared(spark, table_path(base, name), SCHEMAS[name])


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The monitored table of sensor readings, every stored row, declared columns."""
    return read_named(spark, base, "sensor_readings")


def scan_activity_log(spark: SparkSession, base: str) -> DataFrame:
    """The activity log, every stored row including redeliveries, declared columns."""
    return read_named(spark, base, "activity_log")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names; fails if nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(place).isDirectory()


def stream_named(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` with its declared schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as the single file ``<name>.parquet`` is streamed from ``base``
    with a file-name filter, since file streams watch folders.
    """
    from tablewatch.streaming.streams import read_stream

    path = table_path(base, name)
    if is_folder(spark, path):
        return read_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
    return read_stream(
        spark, base.rstrip("/"), SCHEMAS[name], file_glob=f"{name}.parquet",
        max_files_per_trigger=max_files_per_trigger,
    )

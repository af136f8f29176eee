"""Read the lookback slice of a table held in an external SQL database.

The slice filter is applied in the database: it goes into the bounds query
and, as a DataFrame filter on the JDBC relation, into every partition's
``WHERE`` clause (Spark lists it under ``PushedFilters``). The read is split
into ``num_partitions`` ranges of an integer id column, so executors fetch in
parallel; the bounds come from one small ``MIN``/``MAX`` query over the slice.
A connection failure raises and fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import midnight_before, quote, time_literal


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    as_of,
    lookback_days: int = 7,
    ts_col: str = "updated_at",
    id_col: str = "row_id",
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``ts_col`` at or after midnight ``lookback_days`` before ``as_of``.

    Every stored copy is returned once, all columns, values unchanged; NULL
    times are excluded by the comparison itself.
    """
    props = dict(properties or {})
    since = midnight_before(as_of, lookback_days)
    literal = since.strftime("%Y-%m-%d %H:%M:%S")
    bounds = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option(
            "query",
            f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table} "
            f"WHERE {ts_col} >= TIMESTAMP '{literal}'",
        )
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", table)
    if bounds is not None and bounds[0] is not None:
        reader = (
            reader.option("partitionColumn", id_col)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(num_partitions))
        )
    rows = reader.load()
    return rows.where(F.col(quote(ts_col)) >= time_literal(since, rows.schema[ts_col].dataType))

"""Tables that change part by part and never show a half-made change.

A versioned store is a folder with one or more tables, each cut into parts
(months, ranges of ids). A merge reads the parts it touches, writes them anew
beside the old ones and then publishes a version: one small file that names
the folder of every part. Readers take the newest version. A job that is
stopped before that file exists has changed nothing, and its successor merges
the same rows again. One job at a time may merge into a store. Folders of
earlier versions are kept, so that running readers can finish.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.session import scratch_path

PART = "table_part"
NO_PART = "none"
ENTRIES = "name string, part string, folder string, note string"


@dataclasses.dataclass(frozen=True)
class Change:
    """New rows for one table: the part each belongs to, and how they join the stored ones.

    ``combine`` takes stored and new rows together and returns what the table
    shall hold; it must give the same result when rows come twice, unless the
    caller checks the version's number before it merges again. Stored rows that
    ``keep`` doesn't hold for are dropped. A caller that knows the ``parts`` of
    its rows saves a pass over them.
    """

    rows: DataFrame
    part: Column
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    keep: Column = dataclasses.field(default_factory=lambda: F.lit(True))
    parts: frozenset[str] | None = None


@dataclasses.dataclass(frozen=True)
class Version:
    """One published state of a store."""

    number: int
    note: str | None
    folders: dict[tuple[str, str], str]


def newest(spark: SparkSession, path: str) -> Version | None:
    """The latest published version of the store at ``path``; None before the first."""
    try:
        entries = spark.read.schema(f"{ENTRIES}, version long").option("basePath", f"{path}/versions").parquet(f"{path}/versions/version=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = entries.agg(F.max("version")).first()[0]
    if last is None:
        return None
    rows = entries.where(F.col("version") == last).collect()  # one row per part
    return Version(last, rows[0]["note"], {(r["name"], r["part"]): r["folder"] for r in rows if r["folder"]})


def read(spark: SparkSession, version: Version | None, name: str, schema: T.StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of table ``name`` in a version, or those of the given ``parts`` only."""
    wanted = None if parts is None else set(parts)
    folders = [f for (n, p), f in (version.folders if version else {}).items() if n == name and (wanted is None or p in wanted)]
    return spark.read.schema(schema).parquet(*sorted(folders)) if folders else spark.createDataFrame([], schema)


def merge(spark: SparkSession, path: str, changes: dict[str, Change], number: int | None = None, note: str | None = None) -> Version:
    """Merge new rows into the tables of the store at ``path`` and publish the result as one version.

    ``number`` defaults to the next free one. Only parts that receive rows are
    read and written. Rows whose part is NULL share a part of their own.
    """
    last = newest(spark, path)
    number = number if number is not None else last.number + 1 if last else 1
    folders = dict(last.folders) if last else {}
    attempt = f"{path}/data/{number:08d}-{uuid.uuid4().hex[:8]}"
    for name, change in changes.items():
        part, new, touched = F.coalesce(change.part.cast("string"), F.lit(NO_PART)), change.rows, change.parts
        if touched is None:
            staged = scratch_path(spark, "new-rows")
            new.write.parquet(staged)
            new = spark.read.schema(new.schema).parquet(staged)
            touched = [r[0] for r in new.select(part).distinct().collect()]  # at most one row per part
        if not touched:
            continue
        stored = read(spark, last, name, new.schema, touched).where(change.keep)
        merged = change.combine(stored.unionByName(new)).withColumn(PART, part)
        # Small parts are gathered in one file each, large ones are split over several tasks.
        merged.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(f"{attempt}/{name}")
        folders |= {(name, p): f"{attempt}/{name}/{PART}={p}" for p in touched}
    entries = [(n, p, folder, note) for (n, p), folder in folders.items()] or [(None, None, None, note)]
    spark.createDataFrame(entries, ENTRIES).coalesce(1).write.mode("append").parquet(f"{path}/versions/version={number}")
    return Version(number, note, folders)

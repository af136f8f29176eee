"""Run one catalogue job over a folder of tables and write its result as Parquet.

    python -m tablewatch JOB TABLES_FOLDER OUTPUT_FOLDER [--mode overwrite]
    spark-submit tablewatch/__main__.py JOB TABLES_FOLDER OUTPUT_FOLDER

``python -m tablewatch --list`` prints the job names. The session comes from
``SparkSession.builder``, so master, memory and ``spark.checkpoint.dir`` are
set the usual way (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    """Public catalogue functions by name."""
    from tablewatch.plans import tables

    return {
        name: fn
        for name, fn in inspect.getmembers(tables, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == tables.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the output")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables or not args.output:
        parser.error(f"give a job ({', '.join(sorted(known))}), a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"tablewatch-{args.job}").getOrCreate()
    known[args.job](spark, args.tables).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

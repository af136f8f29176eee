"""The command-line runner writes a catalogue job's result."""

from __future__ import annotations

import os

from conftest import data_dir
from helpers import bag
from tablewatch.__main__ import jobs, main
from tablewatch.plans import tables


def test_lists_the_catalogue(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "engagement_report" in names and "quality_suite" in names
    assert set(names) == set(jobs())


def test_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "report")
    assert main(["engagement_report", data_dir("odd"), out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(tables.engagement_report(spark, data_dir("odd")).collect())

"""Secret scan against plain pattern matching and held-out findings; all credentials are made up for the test."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import queries, secret_scan

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {"assign": (re.compile(ASSIGN, re.I | re.A), 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}


def plain_spans(text):
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (p, group, least)) in enumerate(BASE.items()) for m in p.finditer(text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


@pytest.fixture(scope="module")
def luck():
    return random.Random(11)


def token(luck, letters=string.ascii_letters + string.digits, size=32):
    return "".join(luck.choice(letters) for _ in range(size)) + "7a"


def documents(luck, count):
    prose = ["déjà vu", "the secret is", "token", "PASSWORD :", "api-key", "𝒳 ok", "\n", "key=", "passwd='x'", "ſecret=abcdefgh", "toKen=abcdefgh"]
    pieces = [
        lambda: f"password={token(luck, size=luck.randint(0, 9))}", lambda: f'Api_Key": "{token(luck)}"', lambda: "token=token:abcdefgh",
        lambda: "AKIA" + token(luck, string.ascii_uppercase + string.digits, luck.choice([10, 14, 15, 30])).upper(),
        lambda: token(luck, "0123456789abcdef", luck.choice([21, 22, 40])), lambda: f"user{luck.randint(0, 999)}.name@mail{luck.randint(0, 99)}.example.com",
        lambda: f"https://example.com/page/{luck.randint(0, 9999)}/index.html", lambda: f"2024-05-{luck.randint(10, 28)}T10:00:{luck.randint(10, 59)}",
        lambda: luck.choice(prose), lambda: luck.choice(prose),
    ]
    return [" ".join(luck.choice(pieces)() for _ in range(luck.randint(0, 12))) for _ in range(count)]


def test_query_finds_all_exact_formats(spark, luck, tmp_path):
    texts = [None, "", "a1" * 100_000, "token" + " " * 50_000, *documents(luck, 250)]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [(4, texts[4], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, base string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE] == [sum(s.startswith(kind) for s in spans) for kind in BASE]
        assert set(spans) <= set(row["spans"].split(",")) | {""}


def test_network_finds_unseen_secrets_and_leaves_addresses_alone(spark, luck):
    learn = [(f"{luck.choice(['bearer', 'use', 'auth'])} ", token(luck), " end", 1) for _ in range(150)]
    docs = [(n, text) for n, text in enumerate(documents(luck, 300))]
    unseen = [(1000 + n, f"use {token(luck)} now") for n in range(40)]
    harmless = [(2000 + n, f"write to first{n}.last{n}@mail{n}.example.com now") for n in range(40)]
    table = spark.createDataFrame(docs + unseen + harmless, "doc_id long, text string")
    labelled = spark.createDataFrame(learn, "before string, value string, after string, secret int")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_scan.find_secrets(table, labelled=labelled).where("doc_id >= 1000").collect()}
    assert sum(found[doc] == ["learnt"] for doc, _ in unseen) >= 36
    assert sum(bool(found[doc]) for doc, _ in harmless) <= 1


def test_without_labels_only_exact_formats_count(spark):
    docs = spark.createDataFrame([(1, f"{'x9Y' * 8} AKIA{'A1' * 9}")], "doc_id long, text string")
    found = secret_scan.find_secrets(docs)
    assert [s["kind"] for s in found.first()["spans"]] == ["access"] and secret_scan.find_secrets(docs.limit(0)).count() == 0


def labelled_findings(spark, luck, secrets, harmless):
    rows = [("use ", token(luck), " now", 1) for _ in range(secrets)]
    rows += [("see ", f"first{n}.last{n}@mail{n}.example.com", " now", 0) for n in range(harmless)]
    return spark.createDataFrame(rows, "before string, value string, after string, secret int")


def test_every_labelled_finding_counts(spark, luck):
    known = labelled_findings(spark, luck, 2100, 20).withColumn("hash", F.xxhash64("before", "value", "after")).cache()
    last = known.where("secret = 1").orderBy(F.desc("hash")).limit(60).agg(F.min("hash")).first()[0]
    every, fewer = secret_scan.fit_secrets(known), secret_scan.fit_secrets(known.where((F.col("secret") == 0) | (F.col("hash") < last)))
    assert not np.array_equal(every.parameters(), fewer.parameters())


def test_shards_agree_on_one_network(spark, luck):
    known = labelled_findings(spark, luck, 700, 90)
    model = secret_scan.fit_secrets(known, shard_rows=100)
    again = secret_scan.fit_secrets(known.repartition(5), shard_rows=100)
    assert np.array_equal(model.parameters(), again.parameters()) and model.threshold == again.threshold
    unseen = [secret_scan.encoded("use ", token(luck), " now") for _ in range(100)]
    harmless = [secret_scan.encoded("see ", f"a{n}.b{n}@mail{n}.example.com", " now") for n in range(100)]
    assert model.accepts(unseen).sum() >= 90 and model.accepts(harmless).sum() <= 2

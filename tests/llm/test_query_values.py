"""Registered corpus queries against short plain versions; all texts are made up and some are damaged on purpose."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tablewatch.llm import line_dedup, queries

SCHEMA = "doc_id long, text string, lang string, source string, key string, n long"
BLANK = " \t\n\v\f\r"
LINES = ["A line that many documents share.", "  a LINE that many documents share.\t", "Ünder twenty, almost", "ÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄ", "x" * 20, "x" * 19, "", " \x1c\x85 " + "y" * 20]
PERSONAL = ["mail jo.do@ex-a.mple.org,", "a@b.c@d.e", "+49 (30) 123-456 78", "+1 2", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1.2", "300.1.1.1", "1.2.3.4"]
LICENCE = ["MIT license", "mit\nLicense mit license", "the Apache License", "general public license", "GENERAL public", "licenseé", "mit-license"]


def texts(count):
    luck = random.Random(4)
    parts = [lambda: luck.choice(LINES), lambda: luck.choice(PERSONAL), lambda: luck.choice(LICENCE), lambda: " ".join(f"w{luck.randint(0, 30)}" for _ in range(luck.randint(0, 9)))]
    made = [luck.choice(["\n", "\n", " "]).join(luck.choice(parts)() for _ in range(luck.randint(0, 8))) for _ in range(count)]
    return [None, "", "\n\n", *made, *made[:9]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [(n, t, "en", [None, "a", "b", "c"][n % 4], "x", n) for n, t in enumerate(texts(230))]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(folder / "documents.parquet"))
    empty = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(str(empty / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(empty / "labels.parquet"))
    return str(folder), {r[0]: r[1] or "" for r in rows}, str(empty)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines(spark, corpus):
    folder, docs, _ = corpus
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x)
    key = lambda line: lower(line.strip(BLANK))
    holders = {}
    for doc, text in docs.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    wanted = {}
    for doc, text in docs.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        wanted[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:] for r in queries.documents_without_repeated_lines(spark, folder).collect()} == wanted


def test_lines_taken_in_ranges(spark, corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_BITS", 1 << 9)
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").unionByName(spark.range(300).select(
        (F.col("id") + 1000).alias("doc_id"), F.concat(F.lit("only once in the corpus "), "id").alias("text"), *(F.lit(None).alias(c) for c in ("lang", "source", "key", "n"))
    ))
    in_order = lambda df: sorted((r["doc_id"], *sorted(r["keys"])) for r in df.collect())
    assert in_order(line_dedup.repeated_lines(docs, 3, 20, most_bits=1 << 11)) == in_order(line_dedup.repeated_lines(docs, 3, 20))
    keys = docs.select("doc_id", "text").mapInPandas(line_dedup._keys(20), "doc_id long, key long, rest long")
    suspects = line_dedup.suspected_repeats(keys, keys.count(), most_bits=1 << 11)
    assert suspects.where("doc_id >= 1000").count() < 30


def luhn(digits):
    double = lambda d: 2 * d - 9 * (d > 4)
    return sum(double(int(d)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, corpus):
    folder, docs, _ = corpus
    count = lambda m: len(re.sub("[^0-9]", "", m))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    }
    found = queries.personal_data_spans(spark, folder).collect()
    assert len(found) == len(docs)
    for row in found:
        text = docs[row["doc_id"]]
        spans = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m[0]))
        assert row["base_sha256"] == sha(",".join(s for _, _, s in spans)), text
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[1] == n for s in spans) for n in range(4)]


def test_licences(spark, corpus):
    folder, docs, _ = corpus
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in queries.license_findings(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), docs[row["doc_id"]]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in places] or [None]
        labels = sorted({label for _, label in places})
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (len(words), len(places), min(starts), max(starts), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_mixture(spark, corpus):
    folder, docs, _ = corpus
    source = {doc: [None, "a", "b", "c"][doc % 4] for doc in docs}
    size = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc, text in docs.items()}
    sizes = {s: sum(size[d] for d in docs if source[d] == s) for s in set(source.values())}
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    left, full, target = 1.5 * sum(sizes.values()), set(), {}
    while True:
        open_ = {s: w for s, w in weight.items() if s not in full}
        share = (left - sum(2 * sizes[s] for s in full)) / sum(open_.values())
        over = {s for s, w in open_.items() if share * w > 2 * sizes[s]}
        if not over:
            target = {s: 2 * sizes[s] if s in full else share * weight[s] for s in weight}
            break
        full |= over
    rows = queries.source_mixture(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == size and all(r["taken"] <= 2 * r["size"] for r in rows)
    for s in target:
        own = [r for r in rows if source[r["doc_id"]] == s]
        assert {r["source_size"] for r in own} == {sizes[s]} and own[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=1.01)


def test_languages_and_fingerprints_cover_every_document(spark, corpus):
    folder, docs, _ = corpus
    languages = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert languages.keys() == docs.keys()
    for doc, row in languages.items():
        assert row["held_out"] == (zlib.crc32(str(doc).encode()) % 4 == 2)
        assert row["lang_pred"] == ("en" if any(c.isalpha() for c in docs[doc]) else "und")
    prints = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert prints.keys() == docs.keys() and prints[0]["fingerprint"] == "0" * 16
    assert all(prints[d]["component_id"] <= d and re.fullmatch("[0-9a-f]{16}", prints[d]["fingerprint"]) for d in docs)


def test_empty_tables(spark, corpus):
    names = ["license_findings", "document_quality", "documents_without_repeated_lines", "source_mixture", "document_languages", "personal_data_spans", "near_duplicate_documents", "secret_spans"]
    assert {name: getattr(queries, name)(spark, corpus[2]).count() for name in names} == dict.fromkeys(names, 0)

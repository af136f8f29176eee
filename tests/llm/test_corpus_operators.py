"""Corpus operators against plain versions of what they compute; all texts and vectors are made up."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from tablewatch.llm import bpe, language_id, license_scan, line_dedup, personal_data, quality_model, simhash, source_mix, vector_dedup, vector_search
from tablewatch.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_words string"
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (3, " \n\t ", "en", "a", "x"), (3, " \n\t ", "en", "a", "x"), (None, "word " * 30_000, "en", "b", None)]


@pytest.fixture(scope="module")
def random():
    return np.random.default_rng(5)


def operators(docs):
    model = language_id.fit_languages(docs)
    return {
        "simhash": simhash.near_duplicates(docs), "kept": simhash.keep_one_per_group(docs),
        "lines": line_dedup.without_repeated_lines(docs), "licences": docs.select(license_scan.license_scanner(docs)),
        "personal": personal_data.find_personal_data(docs), "languages": docs.select(model.predict(F.col("text"))),
        "statistics": docs.select(quality_model.statistics(F.col("text"))), "mix": source_mix.mixed_documents(docs),
    }


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    counts = {name: df.count() for name, df in operators(docs).items()}
    assert counts.pop("kept") == 2 and counts.pop("mix") > 0
    assert set(counts.values()) == {len(ODD)}
    assert {df.count() for df in operators(docs.limit(0)).values()} == {0}


def test_near_duplicates(spark, random):
    words = [f"w{n}" for n in range(400)]
    base = [random.choice(words, 120).tolist() for _ in range(12)]
    texts = [" ".join(b) for b in base] + [" ".join([*b[:-1], "X"]) for b in base]
    prints = [simhash.text_fingerprint(t, 4) for t in texts]
    shingles = lambda t: [" ".join(t.lower().split()[i : i + 4]) for i in range(len(t.split()) - 3)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles(texts[0])]
    assert prints[0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_links_do_not_depend_on_the_tiles(spark, random, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 100)
    base = random.integers(0, 1 << 63, 150)
    prints = sorted({int(p) ^ flip for p in base for flip in (0, 0b111, 0b1011 << 40)} | {0, -1, 7})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    group = {p: p for p in prints}
    near = {p: [q for q in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= 3] for p in prints}
    while group != (group := {p: min(group[q] for q in near[p]) for p in prints}):
        pass
    for rows in (7, None):
        found = connected_components(simhash.fingerprint_links(table, 3, rows)).collect()
        assert {p: p for p in prints} | {r["node"]: r["root"] for r in found} == group


def test_language_samples(spark):
    rows = [(n % 5000, f"text {n}", "en" if n % 5000 else "de") for n in range(6000)] + [(None, "x", "fr"), (3, "y", "es"), (3, "z", "es")]
    sample = language_id._sampled(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 300)
    smallest = spark.range(1, 5000).orderBy(F.xxhash64("id")).limit(300).collect()
    ids = [(r["lang"], r["doc_id"]) for r in sample.collect()]
    assert sorted(ids) == sorted([("de", 0), ("es", 3), *(("en", r[0]) for r in smallest)])


def test_vectors(spark, random):
    x = random.normal(size=(300, 16))
    x[200:] = x[:100] + random.normal(size=(100, 16)) * 0.05
    rows = [(n, v.tolist(), int(n % 2)) for n, v in enumerate(x)] + [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table, tile_rows=40).collect()}
    assert [found[n]["n_links"] for n in range(303)] == [*(links.sum(axis=1) - 1), 0, 0, 0]
    assert found[200]["component_id"] == 0 and not found[200]["kept"] and found[301]["kept"]
    near = vector_search.nearest_neighbours(table, table.where("vec_id < 20"), k=5, share=1.0, codes=8).collect()
    for q in range(20):
        distance = np.linalg.norm(x - x[q], axis=1)
        distance[q] = np.inf
        assert [r["vec_id"] for r in sorted(near, key=lambda r: r["rank"]) if r["query_id"] == q] == np.argsort(distance)[:5].tolist()


def test_neighbours_of_every_vector_length(spark, random):
    x = {n: random.normal(size=(rows, n)) for n, rows in ((1, 9), (5, 40), (16, 80))}
    rows = [(1000 * n + i, v.tolist()) for n, vectors in x.items() for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (7, [1.0, 2.0])], "vec_id long, embedding array<double>")
    near = vector_search.nearest_neighbours(table, table.where("vec_id % 1000 < 8"), k=5, share=1.0, codes=8).collect()
    found = {q: [r["vec_id"] for r in sorted(near, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in near}}
    order = lambda n, i: [1000 * n + int(j) for j in np.argsort(np.linalg.norm(x[n] - x[n][i], axis=1)) if j != i]
    assert found == {1000 * n + i: order(n, i)[:5] for n in x for i in range(8)}


def test_repeated_lines(spark):
    line = "A line that several documents share."
    rows = [(1, f"{line}\nown"), (2, f"  {line.upper()}\t\n{line}"), (3, f"x\n{line}"), (4, "short\nshort"), (5, "short")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in found} == {
        1: (2, 1, "own"), 2: (2, 2, ""), 3: (2, 0, f"x\n{line}"), 4: (2, 0, "short\nshort"), 5: (1, 0, "short"),
    }


def test_mix_reaches_targets(spark, random):
    rows = [(n, "w " * int(random.integers(0, 90)), f"s{n % 4}" if n % 9 else None) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, block_words=64, shard_slots=8)
    taken = mix.groupBy("doc.source", "target", "source_size").agg(F.sum("n_words").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 for r in taken)
    assert sum(r["target"] for r in taken) == pytest.approx(1.5 * sum(r["source_size"] for r in taken))
    assert mix.groupBy("row", "size").agg(F.sum("n_words").alias("n")).where("n > 2 * size").count() == 0
    place = spark.range(1000).select("id", source_mix.shuffled_index(F.col("id"), F.lit(1000), F.lit(3)).alias("at"))
    back = place.select("id", "at", source_mix.shuffled_index(F.col("at"), F.lit(1000), F.lit(3), back=True).alias("back"))
    assert back.where("id = back").select("at").distinct().count() == 1000


def test_mix_slices_hold_their_words(spark, random):
    texts = ["".join(f"w{n}-{i}" + str(random.choice([" ", "\n", "\t  "])) for i in range(random.integers(0, 300))) for n in range(60)] + ["  one two ", None]
    docs = spark.createDataFrame([(n, x, f"s{n % 3}") for n, x in enumerate(texts)], "doc_id long, text string, source string")
    slices = source_mix.mix_sources(docs, block_words=64, shard_slots=8).where("n_words > 0").select("doc.doc_id", "text", "size", "first_word", "n_words").collect()
    assert len({r["doc_id"] for r in slices if r["n_words"] < r["size"]}) > 20
    for r in slices:
        whole = texts[r["doc_id"]]
        words = re.findall(r"\S+\s*", whole)[r["first_word"] : r["first_word"] + r["n_words"]]
        assert r["text"] == (whole if r["n_words"] == r["size"] else "".join(words))


def test_encoding_matches_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ["It's ΑΣ déjà vu, 123!", "a" * 3000, "<|endoftext|> end", "", None, "the the\x85thethe 'twas"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.with_tokens(docs, bpe.read_vocabulary(path)).collect():
        wanted = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == wanted and row["decoded"] == library.decode(wanted, skip_special_tokens=False)


@pytest.mark.parametrize("missing", ["de", "en", "es", "fr"])
def test_texts_in_a_language_without_labels_go_and_others_stay(spark, missing):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).withColumn("written_in", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("lang") != missing, F.col("lang")))
    share = lambda df: {r[0]: r[1] for r in df.groupBy(F.col("written_in") == missing).count().collect()}
    kept, all_ = share(corpus_pipeline.known_language(spark, docs, "")), share(docs)
    assert kept.get(True, 0) <= 0.03 * all_[True]
    assert kept[False] >= 0.99 * all_[False]


def test_personal_data_and_licences(spark):
    text = "mail a.b@c.org or +1 (555) 010-9999; 4111 1111 1111 1111 at 10.0.0.256 and 10.0.0.1. MIT License, mit license"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    base = personal_data.find_personal_data(docs).first()["base"]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in base] == [
        ("email", "a.b@c.org"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
    ]
    found = docs.select(license_scan.license_scanner(docs).alias("x")).select("x.*").first()
    assert (found["n_base"], found["base_labels"], found["last_word"] - found["first_word"]) == (2, "mit", 2)


def test_models_on_held_out_rows(random):
    x = random.normal(size=(2000, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    forest = quality_model.fit_forest(x[:1500], y[:1500])
    assert ((forest.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9

"""Licence notices as they stand in file headers, and texts that only resemble them."""

import random

import pytest

from tablewatch.llm import license_scan

NOTICES = license_scan.known_notices()
LABELS = sorted({t.label for t in NOTICES})


def header(template, mark):
    """A passage in comment lines of nine words."""
    words = [w.decode() for w in template.words]
    return "\n".join(f"{mark} {' '.join(words[i : i + 9])}" for i in range(0, len(words), 9))


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", license_scan.license_scanner(docs).alias("found")).orderBy("doc_id").select("found.*").collect()
    return [(set(filter(None, r["labels"].split(","))), set(filter(None, r["base_labels"].split(","))), r) for r in rows]


def test_every_notice_is_found_under_its_own_label_only(spark):
    texts = ["import os\n" + "\n\n".join(header(t, "#") for t in NOTICES if t.label == label) + "\nprint()" for label in LABELS]
    for label, (labels, cited, row) in zip(LABELS, scanned(spark, texts), strict=True):
        assert labels == {label} | cited
        assert sum(p["label"] == label and p["share"] == 1 for p in row["places"]) >= sum(t.label == label for t in NOTICES)


def test_near_misses_are_rejected_by_their_key_phrases(spark):
    changed = []
    for template in NOTICES:
        at, key = template.keys[0]
        words = [w.decode() for w in template.words]
        words[at + len(key) // 2] = "otherwise"
        changed.append(" ".join(words))
    for template, (labels, cited, _) in zip(NOTICES, scanned(spark, changed), strict=True):
        assert template.label not in labels - cited


def test_places_equal_a_search_at_every_word(random_texts):
    templates = tuple(license_scan.passage(str(n), text) for n, text in enumerate(["{{a b}} c", "c {{b a}} {{a}}", "{{a a}}", "b b {{d}} a", "{{c}} a {{c d}}"]))
    index = license_scan.PositionalIndex(templates, {b"a": 9, b"b": 5, b"c": 5}, least_share=0.5)
    for text in random_texts:
        words = license_scan.text_words(text)
        at = lambda i: words[i] if 0 <= i < len(words) else None
        wanted = []
        for n, t in enumerate(templates):
            for start in range(-len(t.words), len(words)):
                share = sum(at(start + i) == w for i, w in enumerate(t.words)) / len(t.words)
                if share >= 0.5 and all(at(start + i + j) == w for i, key in t.keys for j, w in enumerate(key)):
                    wanted.append((n, start, share))
        assert list(index.places(words)) == wanted


@pytest.fixture
def random_texts():
    luck = random.Random(8)
    return ["", "d", *("".join(luck.choice(["a ", "b-", "c\n", "D "]) for _ in range(luck.randint(1, 40))) for _ in range(300))]

"""Vector compression against plain whole-number arithmetic; all vectors are made up."""

import hashlib

import numpy as np
import pytest

from tablewatch.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, order string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of ``(vec_id, vector)`` in the order of ids."""
    x = np.floor(np.array([v for _, v in rows], dtype=np.float64) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], axis=1)
    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for k in set(code[:, p]):
                own = x[code[:, p] == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    code = nearest()
    return code, ((x - books[np.arange(parts), code]) ** 2).sum(axis=(1, 2)), books


@pytest.mark.parametrize("entries, spread", [(1, 9), (5, 2), (13, 3), (64, 40), (64, 3)])
def test_tree_walk_finds_the_nearest_entries(entries, spread):
    random = np.random.default_rng(entries)
    x, choices = random.integers(-spread, spread, (700, 3)), random.integers(-spread, spread, (entries, 3))
    levels = vector_codes.levels_of(len(x), 16)
    tree = vector_codes.Tree(x[vector_codes.tree_order(x, levels)], levels)
    (starts, ends, whole), (places, single) = vector_codes.assign(tree, choices)
    found = np.full(len(x), -1)
    for a, b, k in zip(starts, ends, whole, strict=True):
        found[a:b] = k
    found[places] = single
    assert (ends - starts).sum() + len(places) == len(x)
    assert (found == ((tree.rows[:, None] - choices) ** 2).sum(axis=2).argmin(axis=1)).all()


@pytest.fixture
def table(spark, tmp_path):
    random = np.random.default_rng(3)
    x = np.round(random.normal(size=(400, 64)), 1).astype(np.float32)
    x[300:350] = x[0]
    rows = [(n, v.tolist(), [None, 1, 2][n % 3], "x") for n, v in enumerate(x)]
    odd = [(900, None, 1, "x"), (901, [float("nan")] * 64, 1, "x"), (902, [None] * 64, 1, "x"), (903, [float("inf")] * 64, None, "x")]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path), rows


def test_query_equals_plain_arithmetic(spark, table):
    folder, rows = table
    code, error, books = plain([r[:2] for r in rows], 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {label: int(sum(e for e, r in zip(error, rows, strict=True) if r[2] == label)) for label in (None, 1, 2)}
    found = {r[0]: tuple(r)[1:] for r in queries.coded_embeddings(spark, folder).collect()}
    assert found == {r[0]: (bytes(c.astype(np.uint8)).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, code, error, strict=True)}


def test_lengths_repeats_and_empty_tables(spark):
    rows = [(n % 4, [float(n)] * (5 if n % 2 else 32), None, "x") for n in range(12)] + [(7, [], 1, "x")]
    coded = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [(c.length, c.rows.count()) for c in coded] == [(0, 1), (5, 6), (32, 6)]
    assert {r["error"] for c in coded for r in c.rows.collect()} == {0}
    decoded = sorted(float(coded[2].decoded(r["code"]).mean()) for r in coded[2].rows.where("vec_id = 0").collect())
    assert np.allclose(decoded, [0, 4, 8], atol=1 / 256)
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)) == []

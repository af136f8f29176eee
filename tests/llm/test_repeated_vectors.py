"""Vector queries on repeated rows, ties and clusters against brute force; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import queries, vector_search
from tablewatch.llm.staging import hashed_sample

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    random = np.random.default_rng(9)
    x = np.round(random.normal(size=(700, 12)), 1).astype(np.float32)
    x[500:] = x[:200] + random.choice([0, 0.1], (200, 12)).astype(np.float32)
    rows = [(n, v.tolist(), n % 2, 0.5) for n, v in enumerate(x)]
    rows += [rows[0]] * 2 + [rows[100]] * 12 + [rows[7], rows[500]] + [(701, x[0].tolist(), 0, 0.5), (702, x[0].tolist(), None, 0.5)]
    odd = [(800, None, 1, 0.5), (900, [0.0] * 12, 1, 0.5), (1000, [float("nan")] * 12, 1, 0.5)]
    folder = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows + odd, SCHEMA).repartition(6).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder), rows, odd


def nearest(rows, query, k):
    """Nearest rows but one copy of the query, ties to the smaller id."""
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    others = np.delete(np.arange(len(ids)), np.flatnonzero(ids == query)[0])
    distance = np.linalg.norm(x - x[np.flatnonzero(ids == query)[0]], axis=1)
    return [(int(ids[i]), float(distance[i])) for i in others[np.lexsort((ids[others], distance[others]))][:k]]


def test_each_query_finds_ten_rows_once(spark, table):
    folder, rows, _ = table
    found = queries.nearest_embeddings(spark, folder).collect()
    asked = {r[0] for r in rows if r[0] % 100 == 0}
    assert {(r["query_id"], r["rank"]) for r in found} == {(q, n) for q in asked for n in range(1, 11)} and len(found) == 10 * len(asked)
    wanted = {q: nearest(rows, q, 10) for q in asked}
    hits = sum(len({(r["vec_id"], round(r["score"], 9)) for r in found if r["query_id"] == q} & {(i, round(s, 9)) for i, s in w}) for q, w in wanted.items())
    assert hits >= 0.9 * sum(len(set(w)) for w in wanted.values())


def test_search_of_all_cells_is_exact(spark, table):
    folder, rows, _ = table
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id < 40 or vec_id = 100"), k=5, share=1.0, codes=6).orderBy("query_id", "rank").collect()
    for q in [*range(40), 100]:
        assert [r["vec_id"] for r in found if r["query_id"] == q] == [i for i, _ in nearest(rows, q, 5)]


def test_links_count_every_other_row(spark, table):
    folder, rows, odd = table
    x, label = np.array([r[1] for r in rows], dtype=np.float64), np.array([-1 if r[2] is None else r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in rows])
    for _ in rows:
        least = np.minimum(group, np.where(linked, group, 10**6).min(axis=1))
        for i in set(group[group != least]):
            least[group == i] = min(least[group == i])
        if (least == group).all():
            break
        group = least
    wanted = sorted([(r[0], int(n), int(g)) for r, n, g in zip(rows, linked.sum(axis=1), group, strict=True)] + [(r[0], 0, r[0]) for r in odd])
    found = queries.near_duplicate_embeddings(spark, folder).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == wanted


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    for query in (queries.nearest_embeddings, queries.near_duplicate_embeddings, queries.coded_embeddings):
        assert query(spark, str(tmp_path)).count() == 0


def test_sample_for_the_codebooks_does_not_grow_with_the_table(spark):
    random = np.random.default_rng(4)
    rows = [(n, v.tolist()) for n, v in enumerate(random.normal(size=(8000, 64)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(16)
    conf = spark.sparkContext._jsc.sc().conf()
    usual, joins = conf.get("spark.driver.maxResultSize", "1g"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    conf.set("spark.driver.maxResultSize", "1m")  # all vectors take 4 MB
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id < 5"), k=3, codes=8, sample_rows=500).collect()
    finally:
        conf.set("spark.driver.maxResultSize", usual)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert len(found) == 15


def test_hashed_sample_is_the_same_on_repeated_keys(spark):
    keys = spark.range(3000).selectExpr("id", "id % 7 as other").union(spark.range(1).selectExpr("5L", "explode(sequence(1L, 900L))"))
    for rows, total in ((keys, 3900), (keys.where("id = 5"), 901)):
        wanted = rows.orderBy(F.xxhash64("id"), "id", "other").limit(100).collect()
        assert hashed_sample(rows, "id", "other", most=100, total=total, label="sample").collect() == wanted

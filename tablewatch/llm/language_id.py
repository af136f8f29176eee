"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams (one to three characters) with
TF-IDF weights and length one. The vectors of a language's sample are
clustered, and a text gets the language of the centroid with the largest
cosine.

A text is rejected if it lies further from the mean direction of that language
than the language's own texts do. The mean decides, not the centroid: a small
cluster may hold passages in a foreign language and would let that one in.
Short texts lie further off than long ones, so every size has its own limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewatch.llm.staging import staged

BUCKETS = 4096
UNKNOWN = "und"
SIZES = BUCKETS.bit_length()
LEAST_MEASURES = 20


def _letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter; none lie above the third plane."""
    letters = [ord(c.lower()[0]) if (c := chr(n)).isalpha() else 0 for n in range(0x40000)]
    return np.concatenate((np.array(letters, dtype=np.uint64), np.zeros(0x110000 - 0x40000, dtype=np.uint64)))


_TABLES: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    if not _TABLES:
        _TABLES["letters"] = _letter_table()
    return _TABLES["letters"]


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each n-gram bucket occurs in a text, or None for a text without letters.

    Other characters only part the words; runs of them count as one.
    """
    c = _letters()[np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)]
    if not c.any():
        return None
    c = np.concatenate((np.zeros(1, np.uint64), c, np.zeros(1, np.uint64)))
    c = c[np.concatenate(([True], (c[1:] != 0) | (c[:-1] != 0)))]
    two = c[:-1] * np.uint64(0x9E3779B1) + c[1:] * np.uint64(0x85EBCA77)
    three = two[:-1] * np.uint64(0xC2B2AE3D) + c[2:] * np.uint64(0x27D4EB2F)
    place = [(x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52) for x in (c[c != 0], two + np.uint64(1), three + np.uint64(2))]
    return np.bincount(np.concatenate(place).view(np.int64), minlength=BUCKETS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def gram_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one, with dampened counts."""
    return _unit(np.sqrt(counts) * idf).astype(np.float32)


def cluster_directions(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors by spherical k-means, from evenly spread starting rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        for j in np.unique(nearest):
            centres[j] = _unit(x[nearest == j].mean(axis=0))
    return centres


def size_class(counts: np.ndarray) -> int:
    """Size of a text by its number of different n-grams, in powers of two; repetition adds nothing."""
    return int(np.log2(np.count_nonzero(counts)).round())


def own_cosines(texts: list[str], vectors: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size classes and cosines of texts and of their beginnings, each to the mean direction of the other texts."""
    total = vectors.sum(axis=0)
    found = []
    for text, vector in zip(texts, vectors, strict=True):
        others = _unit(total - vector)
        for length in (*(n for n in (16, 32, 64, 128, 256, 512, 1024, 2048) if n < len(text)), len(text)):
            if (counts := gram_counts(text[:length])) is not None:
                found.append((size_class(counts), others @ gram_vector(counts, idf)))
    sizes, cosines = zip(*found, strict=True)
    return np.array(sizes), np.array(cosines)


def size_limits(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """For every size class a cosine that texts of the language hardly ever fall below.

    It is three quarters of what all but one in a hundred reach. Sizes with too
    few measures take theirs from the sizes around them; below the smallest
    measured size there is no limit.
    """
    known = np.flatnonzero(np.bincount(sizes, minlength=SIZES) >= LEAST_MEASURES)
    if not len(known):
        return np.zeros(SIZES)
    return np.interp(np.arange(SIZES), known, [0.75 * np.quantile(cosines[sizes == n], 0.01) for n in known], left=0)


@dataclass
class LanguageModel:
    """``centres[i]`` is a centroid of language ``languages[i]``.

    ``means[i]`` is the mean direction of that language and ``limits[i]`` the
    least cosine to it by size class.
    """

    idf: np.ndarray
    languages: list[str]
    centres: np.ndarray
    means: np.ndarray
    limits: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``.

        Texts that are null or have no letter are ``und`` with score 0 and
        rejected. Others get the nearest language and are rejected if they are
        too far from its mean direction for a text of their size.
        """

        @F.pandas_udf("lang string, score double, rejected boolean")
        def nearest(texts: pd.Series) -> pd.DataFrame:
            out = []
            for x in texts:
                counts = gram_counts(x)
                if counts is None or not self.languages:
                    out.append((UNKNOWN, 0.0, True))
                    continue
                vector = gram_vector(counts, self.idf)
                cosines = self.centres @ vector
                best = int(cosines.argmax())
                score = float(np.clip(cosines[best], 0, 1))
                out.append((self.languages[best], score, bool(self.means[best] @ vector < self.limits[best, size_class(counts)])))
            return pd.DataFrame(out, columns=["lang", "score", "rejected"])

        return nearest(text)


def _bucket_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of a task's texts each bucket occurs; bucket -1 counts the texts."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    texts = 0
    for batch in batches:
        for x in batch.iloc[:, 0]:
            if (counts := gram_counts(x)) is not None:
                total += counts > 0
                texts += 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate(([texts], total))})


def _sampled(known: DataFrame, rows: int) -> DataFrame:
    """``lang, doc_id, text`` of up to ``rows`` documents of each language, those with the smallest hashes of their doc_id.

    Of rows that share language and doc_id one counts. Hashes that are far too
    large for a language of its size go before the rest is put in order, so
    that no task orders a whole language.
    """
    ids = known.where(F.col("doc_id").isNotNull()).select("lang", "doc_id")
    # Both this table of one row per language and the chosen ids are written, so that Spark knows their size when it joins them.
    sizes = staged(ids.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("docs")), "language-sizes")
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    early = ids.join(sizes, "lang").where(place * F.col("docs") <= 2 * rows + 100).select("lang", "doc_id").distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = staged(early.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows).drop("n"), "language-sample-ids")
    return known.join(chosen, ["lang", "doc_id"], "left_semi").groupBy("lang", "doc_id").agg(F.min("text").alias("text"))


def fit_languages(
    docs: DataFrame, centroids: int = 4, sample_rows: int = 1000, least_cosine: float = 0.05
) -> LanguageModel:
    """A model of the languages named in ``docs(doc_id, text, lang)``; rows without one are passed over.

    Document frequencies cover all those rows. The centroids and limits come
    from at most ``sample_rows`` texts of each language; no limit is under
    ``least_cosine``. Without any labelled text the model knows no language and
    rejects everything.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = known.select("text").mapInPandas(_bucket_documents, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS + 1)
    for bucket, n in rows:  # one row per bucket
        counts[bucket] = n
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1

    sample = staged(_sampled(known, sample_rows), "language-sample")

    def learnt(group: pd.DataFrame) -> pd.DataFrame:
        counted = [(x, c) for x in group.sort_values("doc_id").text if (c := gram_counts(x)) is not None]
        found = []
        if counted:
            vectors = np.array([gram_vector(c, idf) for _, c in counted])
            limits = np.maximum(size_limits(*own_cosines([x for x, _ in counted], vectors, idf)), least_cosine)
            mean = _unit(vectors.sum(axis=0))
            found = [(group.lang.iloc[0], centre, mean, limits) for centre in cluster_directions(vectors, centroids)]
        return pd.DataFrame(found, columns=["lang", "centre", "mean", "limits"], dtype=object)

    fitted = sample.groupBy("lang").applyInPandas(learnt, "lang string, centre array<float>, mean array<float>, limits array<double>").orderBy("lang").collect()
    centres, means = (np.array([r[name] for r in fitted], dtype=np.float32) for name in ("centre", "mean"))
    return LanguageModel(idf, [r["lang"] for r in fitted], centres, means, np.array([r["limits"] for r in fitted]))

"""SimHash near-duplicate detection by exact comparison of fingerprint tiles.

A document's 64-bit fingerprint takes each bit from the majority of its
shingle hashes. Distinct fingerprints are sorted into tiles by the number of
their set bits. Two fingerprints within ``radius`` bits of each other differ
by at most ``radius`` in that number, so tile pairs further apart are skipped;
all others are compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.components import connected_components, join_labels
from tablewatch.llm.staging import staged
from tablewatch.llm.tiles import tile_pairs

SHINGLE_SEED = 42
# Tiles grow with the corpus, so that each is sent to few others, up to 8 MB of fingerprints.
LEAST_TILE, MOST_TILE = 1 << 14, 1 << 20
WANTED_TILES = 256
COMPARED_AT_ONCE = 1 << 19

_SHIFTS = np.arange(16, dtype=np.uint64)
_LANES = np.uint64(0x0001000100010001)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes`` (uint64)."""
    counts = np.zeros((16, 4), dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        block = hashes[at : at + 8192, None]
        # Four 16-bit lanes count bits k, k + 16, k + 32 and k + 48 at once.
        counts += ((block >> _SHIFTS) & _LANES).sum(axis=0).view(np.uint16).reshape(16, 4)
    bits = counts.T.ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: ASCII lower case, words between ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle_words + 1)
    stops = ends[min(shingle_words, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SHINGLE_SEED) for i, j in zip(starts[:last].tolist(), stops.tolist(), strict=True)]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprints of a text column, as signed 64-bit numbers; null texts give 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(x, shingle_words) for x in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return of(text)


def _linked(radius: int):
    """Per tile pair, a spanning forest of the fingerprints within ``radius`` bits."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, a, b in zip(batch.low, batch.high, batch.a, batch.b, strict=True):
                both = np.concatenate((a, b)) if low != high else np.asarray(a)
                x, y = np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64)
                label, shift = np.arange(len(both)), len(x) if low != high else 0
                step = max(1, COMPARED_AT_ONCE // len(y))
                for at in range(0, len(x), step):
                    near = np.bitwise_count(x[at : at + step, None] ^ y) <= radius
                    i, j = np.divmod(np.flatnonzero(near), len(y))
                    if len(i):
                        join_labels(label, i + at, j + shift)
                child = np.flatnonzero(label != np.arange(len(both)))
                if len(child):
                    yield pd.DataFrame({"a": both[child], "b": both[label[child]]})

    return of


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int | None = None) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints linked within ``radius`` bits.

    ``distinct`` has one row per fingerprint in column ``fingerprint``. The
    edges are a spanning forest of each tile pair's links, not all links.
    Tiles hold about ``tile_rows`` fingerprints, by default a number that
    follows from theirs.
    """
    ones = F.bit_count("fingerprint")
    # At most 65 counts reach the driver: one for each number of set bits.
    sizes = dict(distinct.groupBy(ones).count().collect())
    tile_rows = tile_rows or min(MOST_TILE, max(LEAST_TILE, sum(sizes.values()) // WANTED_TILES))
    parts = [-(-sizes.get(n, 0) // tile_rows) for n in range(65)]
    start = np.concatenate(([0], np.cumsum(parts))).tolist()
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), ones.cast("int") + 1)
    placed = distinct.select(
        "fingerprint",
        (of(start[:65]) + F.pmod(F.xxhash64("fingerprint"), of([max(1, n) for n in parts]))).cast("int").alias("tile"),
        of([start[max(0, n - radius)] for n in range(65)]).cast("int").alias("first"),
        of([start[min(64, n + radius) + 1] - 1 for n in range(65)]).cast("int").alias("last"),
    )
    tiles = placed.groupBy(F.lit(0).alias("band"), "tile", "first", "last").agg(F.collect_list("fingerprint").alias("content"))
    return tile_pairs(tiles).mapInPandas(_linked(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked within ``radius`` bits.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per
    input row: ``doc_id, fingerprint`` (signed 64-bit) and ``component_id``,
    the smallest doc_id reachable through links. Exact copies share a
    fingerprint and are compared once. Texts that are null or without words
    have fingerprint 0 and link like any other. Rows without a doc_id take
    part; a group made of such rows alone has a null component_id. An empty
    table gives an empty result.
    """
    return _grouped(docs, shingle_words, radius).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The result of :func:`near_duplicates` with ``root``, a fingerprint naming the group, and ``text_hash``."""
    printed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    prints = staged(printed, "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(groups, "root").select("fingerprint", "root", "component_id")
    return prints.join(classes, "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents with all but one of each near-duplicate group removed.

    The document with the smallest doc_id stays; rows without one stay only if
    the whole group has none. Repeated rows count as copies: one of them
    stays. All columns of ``docs`` are kept.
    """
    found = _grouped(docs, shingle_words, radius)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    # Rows that share a doc_id are told apart by their text.
    hashed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    one = hashed.join(kept, same, "left_semi").groupBy("doc.doc_id", "hash").agg(F.first("doc").alias("doc"))
    return one.select("doc.*")

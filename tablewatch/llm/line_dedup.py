"""Removal of lines that many documents share.

Every document's line keys are written once as 128-bit digests. Two Bloom
filters over them, one of keys seen once and one of keys seen again, are
filled in each task and merged: a key that two tasks saw once has been seen
twice. Only keys in the second filter can repeat, so only those are shuffled
to count their documents exactly and to choose the one that keeps the line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import staged

PAGES = 64
BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
COMMON_KEYS = 10_000


def line_key(line: bytes, min_chars: int) -> int | None:
    """First half of the digest of a line's key, or None for keys under ``min_chars`` code points."""
    digest = _digest(line, min_chars)
    return digest and int.from_bytes(digest[:8], "little", signed=True)


def _digest(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _keys(min_chars: int):
    """Each document's distinct line keys."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, digests = [], []
            for n, text in enumerate(batch.text):
                found = {_digest(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                rows += [n] * len(found)
                digests += found
            if not rows:
                continue
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            ids = batch.doc_id.astype("Int64").iloc[rows].reset_index(drop=True)
            yield pd.DataFrame({"doc_id": ids, "key": halves[:, 0], "rest": halves[:, 1]})

    return of


def _bits(filter_: np.ndarray, key: np.ndarray, rest: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places of each key in a filter: byte and bit. A filter's size is a power of two."""
    places = [half.view(np.uint64) & np.uint64(8 * len(filter_) - 1) for half in (key, rest)]
    return [((p >> np.uint64(3)).astype(np.int64), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8)) for p in places]


def in_filter(filter_: np.ndarray, key: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Which keys a Bloom filter may hold."""
    return np.logical_and.reduce([filter_[byte] & bit != 0 for byte, bit in _bits(filter_, key, rest)])


def add_seen(once: np.ndarray, again: np.ndarray, key: np.ndarray, rest: np.ndarray) -> None:
    """Enter keys into the filter of those seen once and, where they were in it, into that of those seen again."""
    _, first = np.unique(key, return_index=True)
    repeated = np.ones(len(key), dtype=bool)
    repeated[first] = False
    seen = repeated | in_filter(once, key, rest)
    for byte, bit in _bits(once, key, rest):
        np.bitwise_or.at(again, byte[seen], bit[seen])
        np.bitwise_or.at(once, byte, bit)


def _filled(bits: int):
    """The filters of one task's keys, cut into pages and compressed."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)
        for batch in batches:
            add_seen(once, again, batch["key"].to_numpy(), batch["rest"].to_numpy())
        size = bits // 8 // PAGES
        for page in range(PAGES):
            part = slice(page * size, (page + 1) * size)
            if once[part].any():
                yield pd.DataFrame({"page": [page], "once": [zlib.compress(once[part], 1)], "again": [zlib.compress(again[part], 1)]})

    return of


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One page of keys seen again from the pages of all tasks."""
    pages: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for page, *packed in zip(batch.page, batch.once, batch.again, strict=True):
            once, again = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in packed)
            held = pages.setdefault(page, [np.zeros_like(once), np.zeros_like(once)])
            held[1] |= again | held[0] & once
            held[0] |= once
    for page, (_, again) in pages.items():
        yield pd.DataFrame({"page": [page], "again": [zlib.compress(again, 1)]})


def suspected_repeats(keys: DataFrame, total: int, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``keys(doc_id, key, rest)`` whose key may stand in several rows.

    ``total`` is their number; the filter has 16 bits for each. Keys that need
    more than ``most_bits`` (128 MB) are taken in ranges, one filter after the
    other, so the share of single keys that pass stays small at every size.
    """
    wanted = max(LEAST_BITS, 1 << int(np.ceil(np.log2(max(1, total * BITS_PER_KEY)))))
    ranges = max(1, wanted // most_bits)
    # The filter uses the low bits of both halves, the range high ones.
    in_range = lambda n: F.pmod(F.shiftright("rest", 40), F.lit(ranges)) == n
    return reduce(DataFrame.union, (_suspects_of(keys.where(in_range(n)) if ranges > 1 else keys, wanted // ranges) for n in range(ranges)))


def _suspects_of(keys: DataFrame, bits: int) -> DataFrame:
    repeats = np.zeros(bits // 8, dtype=np.uint8)
    filled = keys.select("key", "rest").mapInPandas(_filled(bits), "page int, once binary, again binary")
    for page, again in filled.repartition("page").mapInPandas(_merged, "page int, again binary").toLocalIterator():
        size = bits // 8 // PAGES
        repeats[page * size : (page + 1) * size] = np.frombuffer(zlib.decompress(again), dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(repeats)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[in_filter(shared.value, batch["key"].to_numpy(), batch["rest"].to_numpy())]

    suspects = staged(keys.mapInPandas(kept, keys.schema), "suspected-lines")
    shared.destroy()
    return suspects


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int, most_bits: int = MOST_BITS) -> DataFrame:
    """For each document, the keys of the lines it loses: ``doc_id, keys``."""
    keys = staged(docs.select("doc_id", "text").mapInPandas(_keys(min_chars), "doc_id long, key long, rest long"), "line-keys")
    total = keys.count()
    suspects = suspected_repeats(keys, total, most_bits)
    repeated = suspects.groupBy("key", "rest").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    # Fewer than COMMON_KEYS keys can each have more than that share of all rows; they go to the rows, the rows of others to them.
    common = F.col("n") > total / COMMON_KEYS
    found = suspects.join(F.broadcast(repeated.where(common)), ["key", "rest"], "left")
    rest = found.where(F.col("n").isNull()).select(*keys.columns).join(repeated.where(~common), ["key", "rest"])
    lost = found.where(F.col("n").isNotNull()).unionByName(rest).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    A line's key is the line without ASCII white space at both ends and with
    A-Z in lower case. Keys of at least ``min_chars`` code points found in
    ``min_docs`` rows lose all their lines except those of the largest doc_id
    holding them; rows without a doc_id come before all others. Returns
    ``doc``, a struct of all columns of ``docs`` as they were, and ``n_lines``
    (before removal), ``n_dropped`` and ``kept_text``. A null or empty text is
    one empty line. Rows that share a doc_id count separately and lose the
    same lines. An empty table gives an empty result.
    """
    lost = staged(repeated_lines(docs, min_docs, min_chars), "lost-lines").withColumnRenamed("doc_id", "lost_id")

    @F.pandas_udf("n_lines long, n_dropped long, kept_text string")
    def cleaned(texts: pd.Series, lost_keys: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost_keys, strict=True):
            lines = (text or "").encode().split(b"\n")
            kept = lines
            if gone is not None and len(gone):
                gone = set(gone.tolist())
                kept = [line for line in lines if line_key(line, min_chars) not in gone]
            out.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept_text"])

    doc = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    # A broadcast would suit small tables only: the lost lines grow with the corpus.
    joined = doc.join(lost.hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("lost_id")), "left")
    return joined.select("doc", cleaned("doc.text", "keys").alias("lines")).select("doc", "lines.*")

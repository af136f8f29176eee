"""Byte-pair encoding and decoding with batched merge rounds.

The distinct words of a batch are laid end to end in one flat array of
symbols. Each round looks up all neighbouring pairs by binary search in the
sorted keys of the merge table and merges, in every word, the pair of lowest
rank. A text's ids are then gathered from those of its words.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NO_RANK = np.iinfo(np.int64).max
SLICE_ROWS = 1000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from code point 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Vocabulary:
    """A word-level byte-pair vocabulary read from a tokenizer file in JSON.

    The file must describe lower-cased NFC text, split by a pattern into words
    that end in a suffix symbol.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        ids, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, None, dtype=object)
        for token, n in [*ids.items(), *self.special.items()]:
            self.tokens[n] = token
        letters = byte_letters()
        self.symbols = np.array([[ids[c], ids[c + self.suffix]] for c in letters])
        pairs = np.array([(ids[a] * size + ids[b], ids[a + b]) for a, b in model["merges"]])
        order = np.argsort(pairs[:, 0])
        self.size, self.pairs, self.merged, self.ranks = size, pairs[order, 0], pairs[order, 1], order
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        """The words of a text, special tokens whole."""
        parts = self.specials.split(text) if self.specials else [text]
        found = []
        for n, part in enumerate(parts):
            if n % 2:
                found.append(part)
            elif part:
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.words.findall(plain.lower())
        return found

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` end to end, and where each word's ids end."""
        special = np.array([self.special.get(w, -1) for w in words], dtype=np.int64)
        data = [b"\0" if n >= 0 else w.encode() for w, n in zip(words, special, strict=True)]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        last = np.zeros(int(sizes.sum()), dtype=np.int64)
        last[np.cumsum(sizes) - 1] = 1
        symbol = self.symbols[np.frombuffer(b"".join(data), dtype=np.uint8), last]
        word = np.repeat(np.arange(len(words)), sizes)
        symbol[np.flatnonzero(special[word] >= 0)] = special[special >= 0]
        done = []
        while len(symbol):
            key = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            best = np.full(len(words), NO_RANK)
            np.minimum.at(best, word[:-1], rank)
            going = best[word] != NO_RANK
            done.append((word[~going], symbol[~going]))
            join = np.flatnonzero((rank == best[word[:-1]]) & (rank != NO_RANK))
            # In a run like "aaa" only every other pair can merge, from the left.
            run = np.concatenate(([0], np.flatnonzero(np.diff(join) != 1) + 1))
            join = join[(np.arange(len(join)) - np.repeat(run, np.diff(np.append(run, len(join))))) % 2 == 0] if len(join) else join
            symbol[join] = self.merged[at[join]]
            going[join + 1] = False
            symbol, word = symbol[going], word[going]
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, symbol)
        order = np.argsort(word, kind="stable")
        return symbol[order].astype(np.int32), np.cumsum(np.bincount(word, minlength=len(words)))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        used = [np.fromiter(map(numbers.__getitem__, self.split(x or "")), np.int64) for x in texts]
        if not numbers:
            return [np.zeros(0, dtype=np.int32) for _ in used]
        flat, ends = self.encode_words(list(numbers))
        starts = np.concatenate(([0], ends[:-1]))
        sizes = ends - starts
        out = []
        for words in used:
            size = sizes[words]
            first = np.cumsum(size) - size
            out.append(flat[np.repeat(starts[words] - first, size) + np.arange(size.sum())])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by blanks; ids outside the vocabulary are passed over."""
        ids = np.asarray(ids, dtype=np.int64)
        known = self.tokens[ids[(ids >= 0) & (ids < self.size)]]
        return " ".join(x for x in known.tolist() if x is not None)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a tokenizer file on the submitting machine; it travels with the job."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``ids``, the token ids of its text, and ``decoded``, their text.

    Null and empty texts have no ids and decode to an empty text. Repeated
    rows stay; other columns of ``docs`` are ignored.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[at : at + SLICE_ROWS]
                ids = vocabulary.encode(part["text"])
                yield part[list(keep)].assign(ids=ids, decoded=[vocabulary.decode(x) for x in ids])

    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.select(*keep, "text").mapInPandas(coded, schema)

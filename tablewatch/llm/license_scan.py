"""Licence detection through a positional index of rare words.

Licence notices are templates of words, one for each passage. A posting list
leads from a template's rarest word, rare by the document frequencies of the
whole corpus, to the template. Only templates reached from a word of the text
are tried: where the positions of their rare words agree on one place, the key
phrases must stand there word for word; the remaining words may differ and set
the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower case for A-Z, a blank for all other ASCII characters but digits and letters.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def text_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII digits and letters (in lower case) and of all non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    """A passage as ``words``; each of ``keys``, a first word and the words from there, must match exactly."""

    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]


def passage(label: str, text: str) -> Template:
    """A template from a text whose key phrases stand in double braces."""
    words: list[bytes] = []
    keys = []
    for n, part in enumerate(re.split(r"\{\{|\}\}", text)):
        if n % 2:
            keys.append((len(words), text_words(part)))
        words += text_words(part)
    return Template(label, words, keys)


def known_notices(folder: Path = Path(__file__).with_name("notices")) -> tuple[Template, ...]:
    """The passages of all notices in ``folder``: a file for each label, with empty lines between passages."""
    return tuple(passage(file.stem, text) for file in sorted(folder.glob("*.txt")) for text in file.read_text(encoding="utf-8").split("\n\n"))


# The names under which three licence families are cited: each place of one counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class PositionalIndex:
    """Templates by their rarest words, given the number of documents that hold each word.

    A place counts if at least ``least_share`` of the template's words stand
    there: the opening sentence of a passage is enough.
    """

    def __init__(self, templates: tuple[Template, ...], documents: dict[bytes, int], anchors: int = 2, least_share: float = 0.3):
        self.least_share, self.templates, self.rare = least_share, templates, []
        self.postings: dict[bytes, list[int]] = {}
        for n, template in enumerate(templates):
            # Only words of the key phrases are sure to stand at their place.
            sure = [(documents.get(word, 0), i, word) for at, key in template.keys for i, word in enumerate(key, at)]
            self.rare.append([(i, word) for _, i, word in sorted(sure)[:anchors]])
            for nth, (_, word) in enumerate(self.rare[n]):
                reached = self.postings.setdefault(word, [])
                if nth == 0:
                    reached.append(n)

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Template number, first word and share of equal words of every place found in ``words``."""
        held: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.postings:
                held.setdefault(word, []).append(i)
        for n in sorted(n for word in held for n in self.postings[word]):
            starts = set.intersection(*({i - at for i in held.get(word, ())} for at, word in self.rare[n]))
            template = self.templates[n].words
            for start in sorted(starts):
                # A negative start is a notice cut off at the head of the text: a key phrase may still stand.
                if any(start + at < 0 or words[start + at : start + at + len(key)] != key for at, key in self.templates[n].keys):
                    continue
                share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template)) / len(template)
                if share >= self.least_share:
                    yield n, start, share


def document_frequencies(text: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many rows of the one-column table ``text`` each of ``words`` stands."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for x in batch.iloc[:, 0]:
                total.update(words.intersection(text_words(x)))
        if total:
            yield pd.DataFrame({"word": [w.decode() for w in total], "n": list(total.values())})

    rows = text.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return {word.encode(): n for word, n in rows}


FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "places array<struct<label string, word long, share double>>"
)


def license_scanner(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Template, ...] | None = None) -> Column:
    """A column of licence findings for the ``text`` of ``docs``, indexed by the word frequencies of all its rows.

    The column is a struct: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` for all places of ``phrases`` (null where there is none);
    ``base_labels`` and ``labels`` (the latter with ``notices`` too; distinct,
    sorted, comma-joined, empty if none); ``score``, the largest share of a
    template's words found in place; and the ``places`` themselves. A null
    text is an empty one. Words are counted from 0; a notice of which only
    the tail stands in a text starts at word 0. Notices are those of
    :func:`known_notices` unless given. Texts of any length are searched whole,
    repeated rows each get their findings, other columns are ignored, and an
    empty table gives an empty result.
    """
    cited = tuple(passage(label, f"{{{{{phrase}}}}}") for phrase, label in phrases.items())
    templates = cited + (known_notices() if notices is None else notices)
    vocabulary = {word for t in templates for _, key in t.keys for word in key}
    index = PositionalIndex(templates, document_frequencies(docs.select("text"), vocabulary))
    labels, n_phrases = [t.label for t in templates], len(phrases)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for x in texts:
            words = text_words(x)
            found = list(index.places(words))
            base = [start for n, start, _ in found if n < n_phrases]
            out.append((
                len(words), len(base), min(base, default=None), max(base, default=None),
                ",".join(sorted({labels[n] for n, _, _ in found if n < n_phrases})),
                ",".join(sorted({labels[n] for n, _, _ in found})),
                max((share for _, _, share in found), default=0.0),
                [{"label": labels[n], "word": max(0, start), "share": share} for n, start, share in found],
            ))
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]
        frame = pd.DataFrame(out, columns=names)
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(F.col("text"))

"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics are taken from whole texts in one pass. Trees are grown on
quantile bins of a bounded number of labelled documents and flattened into
arrays, through which all rows of a batch descend one level at a time.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import hashed_sample

STATISTICS = (
    "log_bytes", "log_words", "word_length", "non_ascii", "upper", "lower", "digits", "blanks", "line_ends",
    "sentence_marks", "bars", "other_marks", "top_mark", "distinct_words", "top_word", "distinct_pairs", "distinct_lines", "marked_words",
)


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; shares of bytes, words or lines where not said otherwise."""
    data = (text or "").encode()
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, words = max(1, len(data)), data.split()
    n = max(1, len(words))
    of = lambda chars: int(count[list(chars)].sum()) / size
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    usual = count[list(b".,")].sum()
    other = np.concatenate((count[33:44], count[45:46], count[47:48], count[58:65], count[91:97], count[123:127]))
    codes: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    numbered = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    top = np.bincount(numbered).max() if words else 0
    pairs = len(np.unique(numbered[:-1] * len(codes) + numbered[1:])) / (n - 1) if n > 1 else 1.0
    lines = data.split(b"\n")
    marked = sum(w[-1:] in b"!#$%&*|" for w in codes) / max(1, len(codes))
    return [
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n, count[128:].sum() / size, count[65:91].sum() / size,
        count[97:123].sum() / size, count[48:58].sum() / size, of(b" \t"), of(b"\n"), usual / size, of(b"|"),
        (marks - usual) / size, other.max() / size, len(codes) / n, top / n, pairs, len(set(lines)) / len(lines), marked,
    ]


def statistics(text: Column) -> Column:
    """The values of :func:`text_statistics` for a text column."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_statistics(x), dtype=np.float64) for x in texts])

    return of(text)


@dataclass
class Forest:
    """Trees of equal depth in flat arrays; node i of a level leads to 2i and 2i + 1 of the next."""

    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray  # trees x inner nodes: go right if the value is above
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while node[:1].size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 64, least_weight: float = 1.0, ridge: float = 1.0
) -> Forest:
    """Boosted trees for the labels ``y`` (0 or 1), by histograms of gradients over quantile bins."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
    inner, flat = 2**depth - 1, np.arange(x.shape[1]) * bins
    rate1 = np.clip(y.mean(), 0.01, 0.99)
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(rate1 / (1 - rate1))))
    total = np.full(len(y), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            if len(own):
                place = (binned[own] + flat).ravel()
                g, w = (
                    np.bincount(place, np.repeat(v[own], x.shape[1]), minlength=x.shape[1] * bins).reshape(-1, bins).cumsum(axis=1)
                    for v in (gradient, weight)
                )
                value = lambda a, b: a**2 / (b + ridge)
                gain = value(g, w) + value(g[:, -1:] - g, w[:, -1:] - w) - value(g[:, -1:], w[:, -1:])
                gain[(w < least_weight) | (w[:, -1:] - w < least_weight)] = 0
                column, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[column, cut] > 1e-9:
                    forest.feature[t, at], forest.split[t, at] = column, edges[column][cut]
            node[own] = 2 * at + 1 + (x[own, forest.feature[t, at]] > forest.split[t, at])
        leaves = node - inner
        g, w = (np.bincount(leaves, v, minlength=inner + 1) for v in (gradient, weight))
        forest.leaf[t] = rate * g / (w + ridge)
        total += forest.leaf[t][leaves]
    return forest


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from; rows without an id do not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_quality(measured: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Forest:
    """Trees fitted on at most ``sample_rows`` rows of ``measured(doc_id, statistics)`` with a quality label.

    Without any labelled row, every document scores one half.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("mark"))
    chosen = hashed_sample(measured.join(marked, "doc_id"), "doc_id", "mark", most=sample_rows, total=marked.count(), label="marked-documents")
    rows = chosen.select("statistics", "mark").toPandas()
    if rows.empty:
        return Forest(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return fit_forest(np.array(rows.statistics.tolist()), rows.mark.to_numpy(dtype=np.float64))


def quality_score(forest: Forest, values: Column) -> Column:
    """Probability that a document with these statistics is marked as good."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        x = np.array(column.tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
        return pd.Series(forest.probability(x))

    return score(values)

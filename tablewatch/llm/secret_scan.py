"""Secrets in texts, found by exact formats and by a small character network.

Three kinds of secrets have exact patterns and are always reported. Any other
run of mixed characters is a candidate. A convolutional network reads each
candidate with the characters around it: every filter answers to short
sequences of character classes and passes on its strongest answer, so a value
of any length is read in whole. It learns from all labelled findings, which
are dealt to shards of bounded size; each shard trains the network by itself
and the results are averaged. One finding in three is set aside to turn the
answers into probabilities and to choose the threshold that still finds a
required share of the known secrets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import staged

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "learnt")
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_CHARS = {"assign": 6, "access": 20, "hex": 24}
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=.:@%~-]{16,}")
# Long mixed runs that are no secrets: addresses of people and pages, file names, dates and numbers.
HARMLESS = re.compile(
    r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+|(?:https?|ftp)://[^@]*|(?:[a-z]+:)?/?/?(?:[\w-]+[/.])+[A-Za-z]{2,5}|[\d.:/+T_Z-]+|[A-Z]?[a-z]+(?:[-_/.:][A-Za-z]?[a-z]*)*\d{0,4}", re.ASCII
)
AROUND = 24
WIDTH = 5
SLICE_CHARS = 1 << 18
STEPS, MOST_RAW = 64, 64  # answers are counted in steps of 1/64 from -64 to 64
FIXED_POINT = 1 << 32  # parameters are added up as whole numbers, so that the order doesn't matter
FOUND = "array<struct<start int, end int, kind string, before string, value string, after string, secret int>>"

# Classes of characters: digits, hexadecimal letters, other small letters, capitals and each common mark.
MARKS = " \n\"'=:@._-/+%~,;()<>{}[]"
CLASSES = np.full(128, 5, dtype=np.int64)
CLASSES[48:58], CLASSES[97:103], CLASSES[103:123], CLASSES[65:71], CLASSES[71:91] = 0, 1, 2, 3, 4
CLASSES[[ord(c) for c in MARKS]] = np.arange(6, 6 + len(MARKS))
OUTSIDE = 6 + len(MARKS) + 1  # classes from here on are those of the surroundings; the one before stands for other scripts
PADDING = 2 * OUTSIDE


@dataclass(frozen=True)
class Finding:
    """A place in a text: the whole match and the value in it."""

    start: int
    end: int
    kind: str
    value_start: int
    value_end: int

    def row(self, text: str) -> tuple:
        """The columns of ``FOUND``; ``secret`` is null where the format doesn't tell."""
        a, b = self.value_start, self.value_end
        harmless = self.kind == "learnt" and HARMLESS.fullmatch(text[a:b].strip(".:-"))
        secret = 1 if self.kind != "learnt" else 0 if harmless else None
        return self.start, self.end, self.kind, text[max(0, a - AROUND) : a], text[a:b], text[b : b + AROUND], secret


def findings(text: str) -> list[Finding]:
    """Secrets with an exact format, by start, and then the candidates outside them: other runs with digits and letters."""
    found = []
    for kind, pattern in PATTERNS.items():
        value = pattern.groups
        found += [Finding(*m.span(), kind, *m.span(value)) for m in pattern.finditer(text) if m.end(value) - m.start(value) >= LEAST_CHARS[kind]]
    found.sort(key=lambda s: s.start)
    n, known = 0, sorted((s.start, s.end) for s in found)
    for m in CANDIDATE.finditer(text):
        while n < len(known) and known[n][1] <= m.start():
            n += 1
        if (n == len(known) or known[n][0] >= m.end()) and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            found.append(Finding(*m.span(), "learnt", *m.span()))
    return found


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], OUTSIDE - 1)


def encoded(before: str, value: str, after: str) -> np.ndarray:
    """Character classes of a finding and its surroundings, with room for the filters to end."""
    padding = np.full(WIDTH - 1, PADDING)
    return np.concatenate((padding, _classes(before) + OUTSIDE, _classes(value), _classes(after) + OUTSIDE, padding))


@dataclass
class SecretModel:
    """Filters over character classes, a linear answer, its calibration and the threshold."""

    filters: np.ndarray  # place in the window x class x filter
    bias: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def strongest(self, findings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest answer of every filter to each finding, where it was given, and all characters."""
        chars = np.concatenate(findings)
        size = len(chars) - WIDTH + 1
        answer = self.bias + sum(self.filters[k][chars[k : k + size]] for k in range(WIDTH))
        starts = np.cumsum([0, *map(len, findings[:-1])])
        top = np.maximum.reduceat(answer, starts)
        # The first place with the strongest answer; windows that reach into the next finding see only padding of both.
        sizes = np.diff(np.r_[starts, size])
        hit = np.where(answer == np.repeat(top, sizes, axis=0), np.arange(size)[:, None], size)
        return top, np.minimum.reduceat(hit, starts), chars

    def raw(self, findings: list[np.ndarray]) -> np.ndarray:
        top, _, _ = self.strongest(findings)
        return np.maximum(top, 0) @ self.weights[:-1] + self.weights[-1]

    def answers(self, findings: list[np.ndarray]) -> np.ndarray:
        """The answer to each finding in whole steps."""
        raw = [self.raw(findings[a:b]) for a, b in _slices([len(x) for x in findings])]
        return np.rint(np.clip(np.concatenate([np.zeros(0), *raw]), -MOST_RAW, MOST_RAW) * STEPS).astype(np.int64)

    def accepts(self, findings: list[np.ndarray]) -> np.ndarray:
        """Whether the calibrated probability of each finding reaches the threshold."""
        return _sigmoid(self.scale * (self.answers(findings) / STEPS) + self.shift) >= self.threshold

    def parameters(self) -> np.ndarray:
        return np.concatenate((self.filters.ravel(), self.bias, self.weights))

    def with_parameters(self, values: np.ndarray) -> SecretModel:
        filters, bias, weights = np.split(values, np.cumsum([self.filters.size, self.bias.size]))
        return SecretModel(filters.reshape(self.filters.shape), bias, weights)


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of findings with about ``SLICE_CHARS`` characters, a longer one by itself."""
    at = total = 0
    for n, size in enumerate(sizes):
        if total and total + size > SLICE_CHARS:
            yield at, n
            at, total = n, 0
        total += size
    if total:
        yield at, len(sizes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _adam(values: list[np.ndarray], slopes: Callable[[], list[np.ndarray]], rounds: int, rate: float) -> None:
    """Follow the slopes of a loss downhill in place, by Adam's rule."""
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for n in range(1, rounds + 1):
        for value, slope, m, s in zip(values, slopes(), mean, square, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            value -= rate * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)


def new_network(filters: int = 12) -> SecretModel:
    """An untrained network, the same each time."""
    random = np.random.default_rng(0)
    model = SecretModel(random.normal(0, 0.3, (WIDTH, PADDING + 1, filters)), np.zeros(filters), random.normal(0, 0.3, filters + 1))
    model.filters[:, PADDING] = 0
    return model


def train(start: SecretModel, findings: list[np.ndarray], secret: np.ndarray, rounds: int, ridge: float = 1e-4) -> SecretModel:
    """The network ``start`` trained further on findings with labels 0 or 1, both classes weighing the same."""
    model = start.with_parameters(start.parameters())
    share = np.where(secret == 1, 0.5 / max(1, secret.sum()), 0.5 / max(1, (1 - secret).sum()))

    def slopes() -> list[np.ndarray]:
        top, place, chars = model.strongest(findings)
        hidden = np.maximum(top, 0)
        error = share * (_sigmoid(hidden @ model.weights[:-1] + model.weights[-1]) - secret)
        back = error[:, None] * model.weights[:-1] * (top > 0)
        slope = ridge * model.filters
        column = np.broadcast_to(np.arange(len(model.bias)), place.shape)
        for k in range(WIDTH):
            np.add.at(slope[k], (chars[place + k], column), back)
        slope[:, PADDING] = 0
        return [slope, back.sum(axis=0), np.r_[error @ hidden, error.sum()] + ridge * model.weights]

    _adam([model.filters, model.bias, model.weights], slopes, rounds, rate=0.05)
    return model


def calibrate(model: SecretModel, answers: np.ndarray, secrets: np.ndarray, others: np.ndarray, least_recall: float) -> None:
    """Fit probabilities to findings not trained on, and set the highest threshold that finds ``least_recall`` of the secrets.

    ``secrets`` and ``others`` are the numbers of findings with each of the ``answers``.
    """
    raw, n = answers / STEPS, secrets + others
    line = np.array([1.0, 0.0])
    wanted = secrets * (secrets.sum() + 1) / (secrets.sum() + 2) + others / (others.sum() + 2)

    def slopes() -> list[np.ndarray]:
        error = n * _sigmoid(line[0] * raw + line[1]) - wanted
        return [np.array([error @ raw, error.sum()]) / n.sum()]

    _adam([line], slopes, rounds=300, rate=0.05)
    model.scale, model.shift = map(float, line)
    known = _sigmoid(model.scale * raw + model.shift)
    order = np.argsort(known, kind="stable")
    missed = int((1 - least_recall) * secrets.sum())
    model.threshold = float(known[order][np.searchsorted(np.cumsum(secrets[order]), missed, side="right")])


def _found(texts: pd.Series) -> pd.Series:
    return pd.Series([[f.row(text) for f in findings(text)] for text in texts.fillna("")])


def _encoded_rows(rows: pd.DataFrame) -> list[np.ndarray]:
    return [encoded(*x) for x in zip(rows.before, rows.value, rows.after, strict=True)]


def _trained(shards: DataFrame, start: SecretModel, count: int, rounds: int) -> SecretModel:
    """The mean of the networks that the ``count`` shards make of ``start``."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["secret", "hash", "value", "before"])
        values = train(start, _encoded_rows(rows), rows.secret.to_numpy(), rounds).parameters()
        return pd.DataFrame({"place": np.arange(len(values)), "value": np.rint(values * FIXED_POINT).astype(np.int64)})

    sums = shards.groupBy("shard").applyInPandas(of, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    rows = sorted(sums.collect())  # one row per parameter
    return start.with_parameters(np.array([r["value"] for r in rows]) / FIXED_POINT / count)


def fit_secrets(found: DataFrame, least_recall: float = 0.98, shard_rows: int = 2048, rounds: int = 120) -> SecretModel | None:
    """A model from all different labelled findings ``before, value, after, secret`` (1 or 0; others are ignored).

    One in three of them serves for calibration. The others are dealt to shards
    with at most about ``shard_rows`` of either label; where one label is rarer,
    its findings go to several shards. Several shards agree on their mean
    three times. Without three findings of both labels there is no model.
    """
    labelled = found.select("secret", "before", "value", "after").where("secret in (0, 1)").distinct()
    labelled = staged(labelled.withColumn("hash", F.xxhash64("before", "value", "after")), "labelled-findings")
    sides = {r["secret"]: r for r in labelled.groupBy("secret").agg(F.count(F.lit(1)).alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")).collect()}
    if min((sides[side]["n"] if side in sides else 0) for side in (0, 1)) < 3:
        return None
    of_side = lambda values: F.when(F.col("secret") == 1, F.lit(values[1])).otherwise(F.lit(values[0]))
    low, high = (of_side([sides[side][edge] for side in (0, 1)]) for edge in ("low", "high"))
    aside = (F.col("hash") != high) & ((F.pmod("hash", F.lit(3)) == 0) | (F.col("hash") == low))  # some of both labels on either side

    groups = [1 << max(0, int(np.ceil(np.log2(sides[side]["n"] * 2 / 3 / shard_rows)))) for side in (0, 1)]
    count, group = max(groups), of_side(groups).cast("long")
    shard = F.explode(F.sequence(F.pmod(F.shiftright("hash", 8), group), F.lit(count - 1).cast("long"), group))
    shards = labelled.where(~aside).withColumn("shard", shard).repartition(count, "shard")
    model, meetings = new_network(), 1 if count == 1 else 3
    for _ in range(meetings):
        model = _trained(shards, model, count, rounds // meetings)

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"secret": rows.secret, "answer": model.answers(_encoded_rows(rows))})

    counted = labelled.where(aside).mapInPandas(answers, "secret int, answer long").groupBy("answer")
    steps = sorted(counted.agg(F.count_if(F.col("secret") == 1), F.count_if(F.col("secret") == 0)).collect())  # one row per step
    calibrate(model, *np.array(steps, dtype=np.int64).T, least_recall)
    return model


def find_secrets(docs: DataFrame, least_recall: float = 0.98, labelled: DataFrame | None = None) -> DataFrame:
    """Places of secrets in every text.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``base`` and ``spans``, arrays of ``start, rank, end,
    kind`` in that order. Places count code points from 0, ends are exclusive.
    ``base`` has the secrets with an exact format; ``spans`` also has the
    candidates that the network accepts, as kind ``learnt``. It learns from
    ``labelled`` findings (``before, value, after, secret``, see
    :func:`fit_secrets`) and from those of the texts whose format tells what
    they are: base kinds are secrets; addresses, paths, dates and numbered
    words are not. A null or empty text has no spans, texts are read in whole,
    repeated rows get equal results and an empty table gives an empty result.
    """
    found = staged(docs.select("doc_id", F.pandas_udf(_found, FOUND)("text").alias("found")), "secret-findings")
    known = found.select(F.explode("found").alias("x")).select("x.before", "x.value", "x.after", "x.secret")
    model = fit_secrets(known if labelled is None else known.union(labelled.select(known.columns)), least_recall)

    def accepted(lists: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series([[False] * len(x) for x in lists])
        verdict = model.accepts([encoded(f["before"], f["value"], f["after"]) for x in lists for f in x])
        return pd.Series(np.split(verdict, np.cumsum([len(x) for x in lists])[:-1]) if len(lists) else [])

    learnt = F.filter("found", lambda f: f["kind"] == "learnt")
    verdict = F.when(F.size(learnt) > 0, F.pandas_udf(accepted, "array<boolean>")(learnt))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    place = lambda f: F.struct(f["start"].alias("start"), rank(f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind"))
    base = F.transform(F.filter("found", lambda f: f["kind"] != "learnt"), place)
    more = F.transform(F.filter(F.arrays_zip(learnt.alias("f"), F.col("verdict").alias("yes")), lambda z: z["yes"]), lambda z: place(z["f"]))
    spans = F.array_sort(F.when(F.size(learnt) > 0, F.concat(base, more)).otherwise(base))
    return found.withColumn("verdict", verdict).select("doc_id", F.array_sort(base).alias("base"), spans.alias("spans"))

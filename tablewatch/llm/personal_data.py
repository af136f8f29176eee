"""Personal data in texts, in DataFrame operations alone.

Four kinds have exact patterns and are always reported. Other strings that
look like credentials are candidates. Labelers vote on every span: its form,
the words before it and lists of known parts. None of them is reliable by
itself, and nobody has marked the spans, so expectation-maximisation estimates
how far each labeler can be trusted from how they agree over the whole corpus.
The probabilities it gives train the final classifier of candidate spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import staged

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

# Quantifiers are possessive and matches start at the head of a run, so that long runs cost linear time;
# \G lets a match begin where the one before ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
}
# A text without this character has no match of the kind.
TRIGGERS = {"email": "@", "ip": ".", "phone": "+"}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SECRET_CUES = r"(?i)(?:token|secret|password|passwd|pwd|key|credential|bearer|auth)[\w-]*[\"']?\s*[:=]?\s*[\"']?$"
CONTACT_CUES = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|address|host|server|ip)\W*$"
# Heads of credentials that public services issue.
KNOWN_HEADS = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|eyJ)"
BEFORE_CHARS = 32

SPAN = "struct<start: int, end: int, value: string, before: string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = number.substr(-i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.when(count.between(12, 19), passes_luhn(digits(value))).otherwise(False),
        "phone": count.between(9, 15),
        "secret": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    }[kind]


def _spans(found: Column, gaps: Column) -> Column:
    """Matches with their places, from the matches and the texts between them."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.substring(x["gap"], -BEFORE_CHARS, BEFORE_CHARS)
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span.cast(SPAN))).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.greatest(F.size(found), F.lit(0))), lambda a, b: F.struct(a.alias("value"), b.alias("gap")))
    return F.aggregate(pairs, zero, step, lambda done: done["out"])


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with an array of valid spans for each of ``KINDS``; the text is dropped."""
    text = F.coalesce("text", F.lit(""))
    matched = ["doc_id"]
    for kind, pattern in PATTERNS.items():
        none = F.array().cast("array<string>")
        able = F.contains(text, F.lit(TRIGGERS[kind])) if kind in TRIGGERS else F.lit(True)
        found = F.when(able, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        matched += [text.alias("whole"), found.alias(f"{kind}_found")] if kind == KINDS[0] else [found.alias(f"{kind}_found")]
    parts = docs.select(*matched)
    for kind, pattern in PATTERNS.items():
        found = F.col(f"{kind}_found")
        gaps = F.when(F.size(found) > 0, F.split("whole", pattern, -1)).otherwise(F.array().cast("array<string>"))
        parts = parts.withColumn(f"{kind}_gaps", gaps)

    def valid(kind: str) -> Column:
        return F.filter(_spans(F.col(f"{kind}_found"), F.col(f"{kind}_gaps")), lambda s: _valid(kind, s["value"])).alias(kind)

    return parts.select("doc_id", *map(valid, KINDS))


def votes(kind: Column, span: Column) -> list[Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for none."""
    value, before = span["value"], span["before"]
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    secret = kind == "secret"
    mixed = value.rlike("^[0-9a-f]{32,}$") | value.rlike("^[0-9A-F]{32,}$") | value.rlike("^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[^-]{20,}$")
    cue = F.when(secret, before.rlike(SECRET_CUES)).otherwise(before.rlike(CONTACT_CUES))
    return [
        vote(~secret | mixed, secret & value.rlike("[-_/=+].*[-_/=+]")),  # form
        vote(cue, secret & ~cue),  # context
        vote(secret & value.rlike(KNOWN_HEADS), value.rlike("(?i)(?:https?|www|0{8}|1234567|x{6}|placeholder|sample)")),  # known parts
    ]


def traits(kind: Column, span: Column) -> list[Column]:
    """What the final classifier sees of a span: numbers from 0 to 1 with few distinct values."""
    size = F.length(span["value"])
    share = F.round(F.length(digits(span["value"])) / size * 4) / 4
    return [*(v == n for v in votes(kind, span) for n in (1, -1)), F.least(F.floor(size / 16), F.lit(4)) / 4, share, kind == "secret"]


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start trusts all of
    them equally; one count is added everywhere, so no labeler becomes certain.
    """
    belief = {p: 1 / (1 + exp(-1.5 * sum(p))) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        odds = dict.fromkeys(patterns, 0.0)
        for side, sign in ((1, 1), (0, -1)):
            weight = {p: n * (belief[p] if side else 1 - belief[p]) for p, n in patterns.items()}
            mass = sum(weight.values())
            for p in patterns:
                odds[p] += sign * log((mass + 1) / (total + 2))
                for i, v in enumerate(p):
                    odds[p] += sign * log((sum(w for q, w in weight.items() if q[i] == v) + 1) / (mass + 3))
        belief = {p: 1 / (1 + exp(-max(-30, min(30, odds[p])))) for p in patterns}
    return belief


def fit_logistic(rows: list[tuple[list[float], float, int]], rounds: int = 400, rate: float = 1.0, ridge: float = 1e-3) -> list[float]:
    """Weights (the last is the constant) for rows of traits, wanted probability and count."""
    width = len(rows[0][0]) + 1 if rows else 1
    weights, total = [0.0] * width, sum(n for _, _, n in rows) or 1
    for _ in range(rounds):
        slope = [ridge * w for w in weights]
        for x, wanted, n in rows:
            x = [*x, 1.0]
            error = 1 / (1 + exp(-sum(a * b for a, b in zip(weights, x, strict=True)))) - wanted
            for i, v in enumerate(x):
                slope[i] += error * v * n / total
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


@dataclass
class SpanClassifier:
    """A logistic model of spans; without any span to learn from it accepts no candidate."""

    weights: list[float]

    def probability(self, kind: Column, span: Column) -> Column:
        if len(self.weights) == 1:
            return F.lit(0.0)
        total = F.lit(self.weights[-1])
        for weight, trait in zip(self.weights, traits(kind, span), strict=False):
            total += F.lit(weight) * trait.cast("double")
        return 1 / (1 + F.exp(-total))


def fit_spans(spans: DataFrame) -> SpanClassifier:
    """A classifier trained on all spans of a corpus, as :func:`with_spans` gives them."""

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))

    each = spans.select(F.explode(F.concat(*map(tagged, KINDS))).alias("x")).select("x.*")
    kind, span = F.col("kind"), F.col("span")
    ballots = each.select(F.array(*votes(kind, span)).alias("votes"), F.array(*(t.cast("double") for t in traits(kind, span))).alias("traits"))
    # Votes and traits have few values, so their combinations are few whatever the size of the corpus.
    rows = [(tuple(v), list(t), n) for v, t, n in ballots.groupBy("votes", "traits").count().orderBy("votes", "traits").collect()]
    patterns: dict[tuple[int, ...], int] = {}
    for v, _, n in rows:
        patterns[v] = patterns.get(v, 0) + n
    belief = estimate_reliability(patterns)
    return SpanClassifier(fit_logistic([(t, belief[v], n) for v, t, n in rows]))


def find_personal_data(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Spans of personal data in every text.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``base`` and ``spans``, arrays of ``start, rank,
    end, kind`` in that order. Places count code points from 0, ends are
    exclusive. ``base`` has the e-mail addresses, IP addresses, card numbers
    and phone numbers; ``spans`` also has the secrets that the classifier
    accepts. A null text is an empty one and has no spans; an empty table
    gives an empty result.
    """
    spans = staged(with_spans(docs), "personal-spans")
    model = fit_spans(spans)

    def placed(kind: str, found: Column) -> Column:
        rank = KINDS.index(kind)
        return F.transform(
            found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    accepted = F.filter("secret", lambda s: model.probability(F.lit("secret"), s) >= least_probability)
    base = F.concat(*(placed(kind, F.col(kind)) for kind in BASE_KINDS))
    return spans.select("doc_id", F.array_sort(base).alias("base"), F.array_sort(F.concat(base, placed("secret", accepted))).alias("spans"))

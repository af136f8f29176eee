"""Cheapest repair of damaged conversations, with the edits that lead to it.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn. So a prefix of it can end in four
states only, and every turn is a small table of moves between them with their
costs. Forward and backward cost vectors over the four states meet in the
middle of a conversation; the best crossing splits it in two halves that are
repaired alone (Hirschberg's method), so only the vectors and the result are
held. Among equal costs the forward vector also knows which state was reached
by the alphabetically least edits.

A stretch of turns has such a table as well. Conversations are therefore cut
into blocks of bounded length: first their tables give the states in which the
best repair enters and leaves every block, then each block is repaired by
itself, wherever it lies in the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import staged

# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
FOLLOWING = (USER, USER, ASSISTANT, USER)
FAULTS = (None, "blank", "duplicate", "truncated")
COST = {"K": 0, "R": 2, "I": 2, "D": 3}
# Cost of the turns that complete a conversation ending in each state.
COMPLETION = {NOTHING: 0, SYSTEM: 4, USER: 2, ASSISTANT: 0}
BLOCK_BITS = 12
SHORT = 32
BLANKS = r"\x20\x09-\x0D"

Step = tuple[tuple[int, int, int, int], ...]  # state before, state after, cost, order of the edits among those from the same state
STEP = "array<struct<before int, after int, cost long, rank int>>"
STATES = "array<struct<start long, before int, after int, closing boolean>>"
EDITS = "array<array<struct<edit string, role string>>>"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@cache
def moves(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one turn for each pair of states before and after it.

    ``kind`` is four times the state its role leads to (0 for other roles)
    plus the index of its fault. Turns are inserted before the edited one; an
    insertion before a deletion is never the least of equally cheap edits.
    """
    role, fault = divmod(kind, 4)
    best = {(state, state): (COST["D"], "D") for state in range(4)}
    if FAULTS[fault] in ("blank", "duplicate"):
        return best
    for start in range(4):
        at = start
        for inserted in range(3):
            follower = FOLLOWING[at]
            able = [(follower, "R")] + [(role, "K")] * (role == follower or (role == SYSTEM and at == NOTHING))
            for end, edit in able:
                cost = inserted * COST["I"] + COST[edit] + (FAULTS[fault] == "truncated")
                found = (cost, "I" * inserted + edit)
                best[start, end] = min(best.get((start, end), found), found)
            at = follower
    return best


@cache
def turn_step(kind: int) -> Step:
    """The moves of one turn as a step."""
    least = sorted(moves(kind).items(), key=lambda x: x[1][1])
    return tuple((a, b, cost, order) for order, ((a, b), (cost, _)) in enumerate(least))


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Least cost of reaching each state from ``start``, and the rank of the least edits that do so."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for a, b, cost, order in step:
            if a in reached:
                new = (reached[a][0] + cost, reached[a][1], order)
                if b not in best or new < best[b]:
                    best[b] = new
        reached = {b: (best[b][0], rank) for rank, b in enumerate(sorted(best, key=lambda b: best[b][1:]))}
    return reached


def backward(steps: Sequence[Step], ends: dict[int, int]) -> dict[int, int]:
    """Least cost of reaching an end from each state; ``ends`` has the costs that follow the last step."""
    for step in reversed(steps):
        before: dict[int, int] = {}
        for a, b, cost, _ in step:
            if b in ends and cost + ends[b] < before.get(a, cost + ends[b] + 1):
                before[a] = cost + ends[b]
        ends = before
    return ends


def crossings(steps: Sequence[Step], start: int, ends: dict[int, int]) -> list[int]:
    """The state after every step of the cheapest way from ``start`` to an end, the least edits among equals."""
    middle = (len(steps) + 1) // 2
    ahead, behind = forward(steps[:middle], start), backward(steps[middle:], ends)
    state = min(ahead.keys() & behind.keys(), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    if len(steps) == 1:
        return [state]
    return crossings(steps[:middle], start, {state: 0}) + (crossings(steps[middle:], state, ends) if steps[middle:] else [])


def block_step(kinds: bytes) -> Step:
    """The moves of a stretch of turns as one step."""
    steps = [turn_step(kind) for kind in kinds]
    return tuple((a, b, cost, rank) for a in range(4) for b, (cost, rank) in forward(steps, a).items())


def block_edits(kinds: bytes, start: int, end: int, closing: bool) -> list[list[tuple[str, str | None]]]:
    """For every turn of a stretch its edits, each with the role it gives; ``closing`` adds the turns that complete the conversation."""
    edits, at = [], start
    for kind, state in zip(kinds, crossings([turn_step(kind) for kind in kinds], start, {end: 0}), strict=True):
        edits.append([])
        for edit in moves(kind)[at, state][1]:
            if edit in "IR":
                at = FOLLOWING[at]
            edits[-1].append((edit, ROLES[at] if edit in "IR" else None))
        at = state
    while closing and COMPLETION[at]:
        at = FOLLOWING[at]
        edits[-1].append(("I", ROLES[at]))
    return edits


def remembered(function: Callable, kinds: bytes, *rest) -> object:
    """The function's result, looked up for short stretches, which come in few patterns."""
    return (_looked_up if len(kinds) <= SHORT else lambda f, *args: f(*args))(function, kinds, *rest)


@lru_cache(1 << 14)
def _looked_up(function: Callable, *args) -> object:
    return function(*args)


def _block_table(kinds: pd.Series) -> pd.Series:
    return pd.Series([remembered(block_step, bytes(k.tolist())) for k in kinds])


def _block_states(blocks: pd.Series) -> pd.Series:
    """The states around every block of a conversation."""

    def of(found) -> list[tuple[int, int, int, bool]]:
        steps = [tuple((m["before"], m["after"], m["cost"], m["rank"]) for m in block["step"]) for block in found]
        after = crossings(steps, NOTHING, COMPLETION)
        return [(b["start"], x, y, n == len(found) - 1) for n, (b, x, y) in enumerate(zip(found, [NOTHING, *after], after, strict=False))]

    return pd.Series([of(found) for found in blocks])


def _edits(kinds: pd.Series, before: pd.Series, after: pd.Series, closing: pd.Series) -> pd.Series:
    rows = zip(kinds, before, after, closing, strict=True)
    return pd.Series([remembered(block_edits, bytes(k.tolist()), int(a), int(b), bool(c)) for k, a, b, c in rows])


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of conversations and turns, and what their text lacks."""
    text, row = F.col("text"), F.monotonically_increasing_id().alias("row")
    blank = ~F.coalesce(text.rlike(f"[^{BLANKS}]"), F.lit(False))
    # The row number parts equal rows, so that no partition has to take all copies of a turn.
    order = ["conv_id", "turn", "role", F.substring(text, 1, 64), F.xxhash64(text), "row"]
    dealt = turns.select("conv_id", "turn", "role", "text", row).repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(
        dealt.select(
            F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text", F.unhex(F.sha2(text, 256)).alias("digest"),
            blank.alias("blank"), (~blank & ~text.rlike(rf"[.!?][{BLANKS}]*\z")).alias("cut"),
        ),
        "ordered-turns",
    )


def repair_conversations(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The cheapest edits that give every conversation a regular sequence of turns.

    Takes ``conv_id, turn, role, text`` with integer ids; other columns are
    ignored. Turns count in the order of ``turn`` (nulls first), then role and
    text. A turn is at fault if it is blank, else if an earlier one has its
    role and text, else if its text lacks a closing ``.``, ``!`` or ``?``.
    Keeping a turn costs 0, giving it another role 2, deleting it 3, inserting
    an empty one 2; keeping a truncated text adds 1. Blank turns and
    duplicates must go.

    Returns one row per edit: ``conv_id, place, step`` (together their order),
    ``edit`` (K, R, D or I), ``turn``, ``role_before`` and ``fault`` of the
    given turn (null for an inserted one) and the repaired ``role`` and
    ``text`` (null if deleted). A null conv_id is a conversation of its own, a
    null role is no known role and a null text is blank. An empty table gives
    an empty result. No task holds more than ``2 ** block_bits`` turns of a
    conversation, but for one that holds a small table for each such block.
    """
    ordered = _in_order(turns)
    firsts = ordered.where(~F.col("blank")).groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(False).alias("again"))
    fault = F.when(F.col("blank"), 1).when(F.coalesce("again", F.lit(True)), 2).when(F.col("cut"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    leads = F.coalesce(F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT), F.lit(0))
    kinds = ordered.drop("text", "digest").join(firsts, "place", "left").select("conv_id", "place", (leads * 4 + fault).alias("kind"))
    blocks = (
        kinds.groupBy("conv_id", F.shiftright("place", block_bits).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "kind"))).alias("turns"))
        .select("conv_id", F.col("turns")[0]["place"].alias("start"), F.col("turns.place").alias("places"), F.col("turns.kind").alias("kinds"))
    )
    blocks = staged(blocks.withColumn("step", F.pandas_udf(_block_table, STEP)("kinds")), "turn-blocks")
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "step"))).alias("blocks"))
    states = whole.select(F.explode(F.pandas_udf(_block_states, STATES)("blocks")).alias("s")).select("s.*")
    edits = F.pandas_udf(_edits, EDITS)("kinds", "before", "after", "closing").alias("edits")
    by_turn = blocks.join(states, "start").select("places", "kinds", edits).select(F.explode(F.arrays_zip("places", "kinds", "edits")).alias("x"))
    each = by_turn.select(F.col("x.places").alias("place"), F.col("x.kinds").alias("kind"), F.posexplode("x.edits").alias("step", "x"))
    new, own = F.col("x.edit") == "I", F.col("x.edit") != "I"
    return each.join(ordered, "place").select(
        "conv_id", "place", "step", F.col("x.edit").alias("edit"), F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("role_before"),
        F.when(own, F.element_at(F.array(*map(F.lit, FAULTS)), F.col("kind") % 4 + 1)).alias("fault"),
        F.when(F.col("x.edit") == "K", F.col("role")).otherwise(F.col("x.role")).alias("role"),
        F.when(new, "").when(F.col("x.edit") != "D", F.col("text")).alias("text"),
    )


class _Report:
    """The figures of one conversation, gathered from its edits in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.edits, self.digest, self.lines = conv_id, [], hashlib.sha256(), 0
        self.cost = self.illegal = self.distinct_turns = 0
        self.faults = dict.fromkeys(FAULTS[1:], 0)
        self.first_turn = self.last_turn = self.last_initial = None

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.edits.append(edit)
        self.cost += COST[edit] + (row["fault"] == "truncated" and edit != "D")
        if edit != "D":
            line = f"{row['role'] or ''}:{row['text'] or ''}"
            self.digest.update(("\n" * (self.lines > 0) + line).encode())
            self.lines += 1
        if edit == "I":
            return
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = (row["role_before"] or " ")[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        turn = row["turn"]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest(),
        }


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in REPORT.split(", "))])
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current.conv_id:
                done += [current.row()] if current else []
                current = _Report(row["conv_id"])
            current.add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults found, cost, edits and a digest of the result.

    ``gaps`` counts the missing turn numbers between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, ``audit``
    has the edits in order and ``repaired_sha256`` is taken from the lines
    ``role:text``. Rows stream through in order, so a conversation is never
    held as a whole, only its edits are. An empty table gives an empty result.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(_reports, REPORT)

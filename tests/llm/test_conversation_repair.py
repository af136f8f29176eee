"""Conversation repair against an exhaustive search; all conversations are made up for the test."""

import hashlib
import random

from tablewatch.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns):
    """Cost and edits of the best repair, by following every edit of every turn."""
    best = {"": (0, "")}
    for (_, role, _), fault in zip(turns, faults(turns), strict=True):
        ways = []
        for at, (cost, edits) in best.items():
            ways.append((at, cost + 3, edits + "D"))
            for _ in range(3 if fault not in ("blank", "duplicate") else 0):
                extra = fault == "truncated"
                ways.append((NEXT[at], cost + 2 + extra, edits + "R"))
                if (role or " ")[0] == NEXT[at] or ((role or " ")[0], at) == ("s", ""):
                    ways.append((role[0], cost + extra, edits + "K"))
                at, cost, edits = NEXT[at], cost + 2, edits + "I"
        best = {}
        for at, cost, edits in ways:
            best[at] = min(best.get(at, (cost, edits)), (cost, edits))
    ends = {"": "", "a": "", "u": "I", "s": "II"}
    return min((cost + 2 * len(ends[at]), edits + ends[at]) for at, (cost, edits) in best.items())


def made_up(count, longest):
    luck = random.Random(7)
    texts = ["Hi.", "Why?", "no end", "", None, " \t", "So!\n", "ok. "]
    turns = []
    for conversation in [None, *range(count)]:
        number = 0
        for _ in range(luck.randint(1, longest)):
            number += luck.choice([0, 1, 1, 1, 3])
            role = luck.choice(["system", "user", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = luck.choice(texts) if luck.random() < 0.5 else f"Turn {luck.random()}."
            turns.append((conversation, luck.choice([number] * 9 + [None]), role, text, "x"))
            turns += turns[-1:] * luck.choice([0, 0, 0, 0, 2])
    return turns


def in_order(turns):
    key = lambda x: (x is not None, x)
    return sorted(turns, key=lambda t: (key(t[0]), *((x is not None, x) for x in t[1:3])))


def test_repairs_equal_an_exhaustive_search(spark):
    turns = made_up(60, 14) + [(1000, n, ("user", "assistant", "user")[n % 3], f"{n}.", "x") for n in range(300)]
    report = repair.repair_report(repair.repair_conversations(spark.createDataFrame(turns, SCHEMA), block_bits=3)).collect()
    assert {r["conv_id"] for r in report} == {t[0] for t in turns} and len(report) == 62
    for found in report:
        own = in_order([t[1:4] for t in turns if t[0] == found["conv_id"]])
        kinds = faults(own)
        assert (found["cost"], found["audit"]) == cheapest(own)
        assert [found[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [(role or " ")[0] for _, role, _ in own]
        assert found["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = {t[0] for t in own} - {None}
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns(spark):
    turns = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 4, "tool", "Yes", "x"), (1, 5, "user", "Bye.", "x")]
    repaired = repair.repair_conversations(spark.createDataFrame(turns, SCHEMA))
    rows = repaired.orderBy("place", "step").collect()
    assert [(r["edit"], r["fault"], r["role"], r["text"]) for r in rows] == [
        ("K", None, "system", "Be brief."), ("K", None, "user", "Hello?"), ("D", "duplicate", None, None),
        ("D", "truncated", None, None), ("R", None, "assistant", "Bye."),
    ]
    lines = "system:Be brief.\nuser:Hello?\nassistant:Bye."
    report = repair.repair_report(repaired).first()
    assert (report["gaps"], report["cost"], report["repaired_sha256"]) == (2, 8, hashlib.sha256(lines.encode()).hexdigest())


def test_empty_table(spark):
    empty = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and repair.repair_report(empty).count() == 0

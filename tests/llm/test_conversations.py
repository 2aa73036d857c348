"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from chainfold.llm.conversations import edits, last_state, leaves, repair_conversations, summarize_repairs

BLANKS = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns: list[tuple]) -> tuple:
    """Faults, illegal neighbours, least cost, first of the cheapest edits and the repaired turns."""
    seen, faults = set(), []
    for role, text in turns:
        solid = (text or "").rstrip(BLANKS)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        """Least (cost, edits) from turn `i` on, after a turn of the role `last`."""
        due = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            cost, rest = best(i, due, inserted + 1)
            ways.append((cost + 5, "I" + rest))
        if i < len(turns):
            cost, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + rest))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] == "truncated" else 0
                cost, rest = best(i + 1, due, 0)
                ways.append((cost + 1 + more, "R" + rest))
                role = (turns[i][0] or "-")[0]
                if role == due or (role == "s" and last == ""):
                    cost, rest = best(i + 1, role, 0)
                    ways.append((cost + more, "K" + rest))
        return min(ways, default=(10**9, ""))

    for i in reversed(range(len(turns) + 1)):  # from the end, so that the recursion stays flat
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    cost, audit = best(0, "", 0)
    left, last, rest = [], "", iter(turns)
    for edit in audit:
        due = "assistant" if last == "u" else "user"
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            left.append(f"{role if edit == 'K' else due}:{text}")
            last = left[-1][0]
    initials = [(r or "-")[0] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


def conversation(rnd: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [(rnd.choice(roles), rnd.choice(["Fine.", "Is it?", "cut", "and then", " \n", "", f"Number {rnd.random()}!"])) for _ in range(n)]


def check(spark, talks: dict[int, list[tuple]]) -> None:
    rows = [(i, at, *turn) for i, turns in talks.items() for at, turn in enumerate(turns)]
    found = summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(talks)
    for r in found:
        assert tuple(r[2:]) == expected([(role, text or "") for role, text in talks[r.conv_id]]), talks[r.conv_id]
        assert r.gaps == 0


def test_cheapest_edits_equal_a_search_over_all(spark):
    rnd = random.Random(11)
    check(spark, {i: conversation(rnd, rnd.choice([1, 2, 3, 4, 6, 9, 14])) for i in range(400)})


def test_a_conversation_in_many_partitions(spark):
    rnd = random.Random(12)
    check(spark, {0: conversation(rnd, 3), 1: conversation(rnd, 900), 2: conversation(rnd, 2)})


def test_long_runs_of_equal_turns():
    whole = edits("u" * 100_001 + "x" * 70_000)
    last = last_state(whole)
    steps = "".join(part.how[i][j] for part, i, j in leaves(whole, 0, last))
    assert len(steps) == 170_001 and whole.cost[0][last] == 50_000 + 2 + 140_000
    assert steps.startswith("DKR") and steps.endswith("D" * 70_000)


def test_gaps_nulls_and_empty_tables(spark):
    rows = [(1, None, "user", "Hello."), (1, 3, "assistant", "Yes."), (1, 7, "user", None), (None, None, None, "x"), (2, None, "user", None)]
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (3, 1, "KKD")
    assert (found[2].gaps, found[2].audit, found[None].audit) == (0, "D", "D")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_extra_columns_do_not_clash(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi.")], SCHEMA)
    rows = rows.withColumns({c: F.lit("other") for c in ("fault", "piece", "symbol", "first", "row", "h1")})
    assert [r.edit for r in repair_conversations(rows).orderBy("piece", "place").collect()] == ["K", "K"]

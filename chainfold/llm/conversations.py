"""Conversations brought back to a legal order of roles by the cheapest edits.

A legal conversation is empty, or holds pairs of user and assistant, after at most one system
turn. Every turn is kept (K), given the role that is due (R) or deleted (D), and turns may be
inserted (I). What a turn costs depends only on its role and fault, so equal turns in a row are
one run. A run is one matrix of least costs between the states of the role order; matrices
multiply with minimum and plus, and those of 1, 2, 4, ... equal turns are kept for reuse. They
remember by which state they go, from which the edits are read off afterwards.

Products of matrices can be grouped freely, so a conversation may lie in several partitions:
each gives one matrix for its part, and the driver joins the few that cross a boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.batches import map_rows
from chainfold.llm.lines import BLANKS
from chainfold.llm.url_lists import stored

#: Where a conversation stands: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The states that a role can follow, and the one it leads to.
FOLLOWS = {"s": ({START}, SYSTEM), "u": ({START, SYSTEM, ASSISTANT}, USER), "a": ({USER}, ASSISTANT)}
#: The state that a turn of the role that is due leads to.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Inserted turns that complete a conversation, by its last state.
ENDINGS = ("", "II", "I", "")
NEVER = 1 << 60


class Edits:
    """The cheapest edits of consecutive turns from any state to any other.

    `cost` and `rank` hold a row for each first state: the costs, and how the edits compare as
    strings (no edit sequence begins with another one from the same state, so this order still
    holds when more follows). `how` has the edits themselves, or the state between `parts`.
    """

    __slots__ = ("cost", "rank", "how", "parts")

    def __init__(self, cost: list, rank: list, how: list | None = None, parts: tuple = ()):
        self.cost, self.rank, self.how, self.parts = cost, rank, how, parts


def _ranked(keys: list) -> list[int]:
    """The place of each key in their order; None comes last."""
    order = sorted((k, j) for j, k in enumerate(keys) if k is not None)
    rank = [len(keys)] * len(keys)
    for place, (_, j) in enumerate(order):
        rank[j] = place
    return rank


def after(state: int, initial: str) -> int | None:
    """The state after a kept turn, None where its role is not allowed."""
    allowed, then = FOLLOWS.get(initial, ((), None))
    return then if state in allowed else None


def one_turn(symbol: str) -> Edits:
    """Edits of a single turn: `x` has to go; else its role's initial, upper case if truncated."""
    cost, rank, how = [], [], []
    for first in STATES:
        best: list = [None] * 4
        state, before = first, ""
        for _ in range(3):  # two inserted turns lead back to where they began
            ways = [("D", state)]
            if symbol != "x":
                ways += [("R", DUE[state]), ("K", after(state, symbol.lower()))]
            for edit, then in ways:
                if then is not None:
                    more = TRUNCATED_COST if symbol.isupper() and edit != "D" else 0
                    found = (COSTS["I"] * len(before) + COSTS[edit] + more, before + edit)
                    best[then] = min(found, best[then] or found)
            state, before = DUE[state], before + "I"
        cost.append([b[0] if b else NEVER for b in best])
        how.append([b[1] if b else None for b in best])
        rank.append(_ranked(how[-1]))
    return Edits(cost, rank, how)


def then(left: Edits, right: Edits) -> Edits:
    """Edits of the turns of `left` and then those of `right`."""
    cost, rank, how = [], [], []
    for costs, ranks in zip(left.cost, left.rank):
        best = [min((costs[m] + right.cost[m][j], ranks[m], m) for m in STATES) for j in STATES]
        cost.append([min(b[0], NEVER) for b in best])
        how.append([b[2] for b in best])
        rank.append(_ranked([(b[1], right.rank[b[2]][j]) if b[0] < NEVER else None for j, b in enumerate(best)]))
    return Edits(cost, rank, how, (left, right))


@lru_cache(maxsize=None)  # eight kinds of turns, each with as many powers as a length has bits
def power(symbol: str, k: int) -> Edits:
    """Edits of 2^k equal turns."""
    return then(power(symbol, k - 1), power(symbol, k - 1)) if k else one_turn(symbol)


def joined(items: list[Edits]) -> Edits:
    """All items in a row, in pairs, so that the parts are nested only a few levels deep."""
    while len(items) > 1:
        items = [then(*items[i : i + 2]) if i + 1 < len(items) else items[i] for i in range(0, len(items), 2)]
    return items[0]


@lru_cache(maxsize=20_000)
def short(symbols: str) -> Edits:
    """`edits` of a few turns; most conversations have the same few shapes."""
    return joined([power(s, k) for s, run in groupby(symbols) for k in _bits(len(list(run)))])


def edits(symbols: str) -> Edits:
    return short(symbols) if len(symbols) <= 64 else short.__wrapped__(symbols)


def _bits(n: int) -> list[int]:
    return [k for k in range(n.bit_length()) if n >> k & 1]


def leaves(whole: Edits, first: int, last: int) -> Iterator[tuple[Edits, int, int]]:
    """The undivided parts on the cheapest way between two states, each with its own two."""
    if not whole.parts:
        yield whole, first, last
        return
    middle = whole.how[first][last]
    yield from leaves(whole.parts[0], first, middle)
    yield from leaves(whole.parts[1], middle, last)


def last_state(whole: Edits) -> int:
    """Where the cheapest edits of a whole conversation end, before its ending is inserted."""
    return min(STATES, key=lambda j: (whole.cost[START][j] + COSTS["I"] * len(ENDINGS[j]), whole.rank[START][j]))


def across_partitions(ends: list) -> dict[tuple, tuple[int, int, str]]:
    """First and last state and the ending of each part, for conversations in several partitions.

    `ends` has `piece`, `conv_id`, `cost` and `rank` of the first and last conversation of every
    partition.
    """
    states = {}
    for conv_id, rows in groupby(sorted(ends, key=lambda r: r.piece), key=lambda r: r.conv_id):
        rows = list(rows)
        if len(rows) > 1:
            parts = [Edits(*([list(v[i : i + 4]) for i in range(0, 16, 4)] for v in (r.cost, r.rank))) for r in rows]
            whole = joined(parts)
            last = last_state(whole)
            for row, (_, i, j) in zip(rows, leaves(whole, START, last)):
                states[row.piece, conv_id] = i, j, ENDINGS[last] if row is rows[-1] else ""
    return states


def _ends(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The matrices of a partition's first and last conversation."""
    found = None
    for number, ((piece, conv_id), turns) in enumerate(groupby(rows, key=lambda r: r[:2])):
        symbols = "".join(r[2] for r in turns)
        found = piece, conv_id, symbols
        if not number:
            first = found
    if found:
        for piece, conv_id, symbols in [first] if found is first else [first, found]:
            whole = edits(symbols)
            yield piece, conv_id, sum(whole.cost, []), sum(whole.rank, [])


def _repaired(rows: Iterator[tuple], states: dict) -> Iterator[tuple]:
    """Every turn of a partition with its edit, and the inserted ones."""
    place = 0
    for (piece, conv_id), turns in groupby(rows, key=lambda r: r[:2]):
        turns = list(turns)
        whole = edits("".join(r[2] for r in turns))
        if (known := states.get((piece, conv_id))) is None:
            last = last_state(whole)
            known = START, last, ENDINGS[last]
        state, last, ending = known
        steps = "".join(part.how[i][j] for part, i, j in leaves(whole, state, last)) + ending
        rest = iter(turns)
        for edit in steps:
            place += 1
            due = DUE[state]
            if edit == "I":
                yield conv_id, piece, place, edit, None, None, None, ROLES[due], ""
                state = due
                continue
            _, _, _, turn, fault, role, text = next(rest)
            if edit == "K":
                state = after(state, (role or "-")[0])
            elif edit == "R":
                state = due
            yield conv_id, piece, place, edit, fault, turn, role, ROLES[due] if edit == "R" else role, text


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of `turns` (`conv_id`, `turn`, `role`, `text`) with its edit, and the inserted turns.

    Columns: `conv_id`, `piece` and `place` (their order is that of the conversation), `edit`
    (K, R, D or I), `fault`, `turn`, `old_role`, and `role` and `text` after the edit. The faults
    are `blank` (no text but blanks), `duplicate` (an earlier turn has the same role and text) and
    `truncated` (the text does not end in one of .!?), of which a turn has the first that applies;
    blank and duplicate turns are always deleted. Of equally cheap edits the string that sorts
    first is taken.

    Turns follow each other by `turn`, nulls first; rows of one turn keep the order in which they
    are read. A null text is blank, a null or unknown role can only be replaced or deleted, and
    rows without `conv_id` form one conversation. Other columns are not carried along.
    """
    spark = turns.sparkSession
    solid = F.rtrim("text", F.lit(BLANKS))
    rows = stored(
        turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row")).withColumns({
            "h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text"),
            "blank": F.coalesce(solid == "", F.lit(True)), "truncated": ~F.substring(solid, -1, 1).isin(".", "!", "?"),
        }), "turns",
    )
    same = ["conv_id", "h1", "h2"]
    at = F.struct("turn", "row")
    repeated = rows.groupBy(*same).agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = stored(repeated.withColumnsRenamed({c: f"_{c}" for c in same}), "repeated-turns")
    met = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left")
    fault = F.when(F.col("blank"), "blank").when(at > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    initial = F.when(F.substring("role", 1, 1).isin(*FOLLOWS), F.substring("role", 1, 1)).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(initial)).otherwise(initial)
    ordered = met.withColumn("fault", fault).select("conv_id", symbol.alias("symbol"), "turn", "row", "fault", "role", "text")
    order = "conv_id", "turn", "row"
    # a checkpoint keeps its partitions, which both passes below have to find alike
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    pieces = ordered.select(F.spark_partition_id().alias("piece"), "conv_id", "symbol", "turn", "fault", "role", "text")

    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    ends = map_rows(pieces.select("piece", "conv_id", "symbol"), _ends, f"piece int, conv_id {id_type}, cost array<long>, rank array<long>")
    states = across_partitions(ends.collect())  # two rows for each partition at most
    return map_rows(
        pieces, lambda part: _repaired(part, states),
        f"conv_id {id_type}, piece int, place long, edit string, fault string, turn {turn_type}, old_role string, role string, text string",
    )


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        cost = illegal = distinct = 0
        first = last = before = None
        audit, digest, between = [], hashlib.sha256(), b""
        for _, edit, fault, turn, old_role, role, text in turns:
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    faults[fault] += 1
                initial = (old_role or "-")[0]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                digest.update(between + f"{role or ''}:{text or ''}".encode())
                between = b"\n"
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`: missing turns, faults, edits and a digest.

    The digest covers the remaining turns as `role:text` lines. It needs a conversation's turns one
    after the other, so they pass through one task, which holds none but the current one.
    """
    turns = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    return map_rows(
        turns.select("conv_id", "edit", "fault", "turn", "old_role", "role", "text"), _summaries,
        f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string",
    )

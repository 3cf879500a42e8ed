"""Repairing the structure of conversations with the cheapest edits.

A conversation should be empty, or start with a system turn or none and go on
with pairs of a user's and an assistant's turn.  Blank and repeated turns must
go, truncated ones cost extra to keep, roles can be changed, turns deleted and
empty ones inserted.  :data:`COST` has the price of each edit.

The state of a conversation is one of four: nothing yet, or the role of the
last turn.  The cheapest edits are found by divide and conquer: cost vectors
over the four states, carried forward from the start and backward from the end,
meet in the middle; the best state there splits the conversation into two
smaller ones.  So the memory needed grows with the number of turns only, and no
table of all states is kept.  Of equally cheap repairs, the one whose audit
(the initials of all edits) comes first in ASCII order is taken.

A NULL role or text counts as empty.  Turns with equal numbers are ordered by
role and text.  A conversation's turns, without their texts, are put in order
in one task; texts are joined to the repaired turns afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainward.llm.tables import arrow_schema, joined_digests, map_batches
from chainward.session import materialize

#: Price of keeping, reroling or deleting a turn and of inserting one.
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 3
#: White space around texts.
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn that a user or assistant adds, and those that a kept turn leads to by its initial.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
INITIALS = ("s", "u", "a")
#: Turns to insert at the end of a conversation.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

#: Costs of reaching each state, and the order in which the audits that lead there sort.
Vector = tuple[tuple[float, ...], tuple[int, ...]]
#: A vector for each state that a stretch of the conversation is entered in.
Stretch = tuple[Vector, ...]


def _ranks(keys: Sequence) -> tuple[int, ...]:
    order = sorted(STATES, key=keys.__getitem__)
    return tuple(map(order.index, STATES))


@cache
def ways(initial: str, fault: int) -> tuple[dict[int, tuple[int, str]], ...]:
    """By state before a turn and state after it: the cheapest edits and their cost, ties to the first in ASCII order."""
    found: tuple[dict, ...] = ({}, {}, {}, {})
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for entered in STATES:
        state = entered
        for inserted in range(3):
            options = [(state, "D", COST["D"])]
            if fault in (SOUND, TRUNCATED):
                options.append((NEXT[state], "R", COST["R"] + extra))
                if (state, initial) in KEPT:
                    options.append((KEPT[state, initial], "K", COST["K"] + extra))
            for after, edit, cost in options:
                way = (cost + inserted * COST["I"], "I" * inserted + edit)
                found[entered][after] = min(way, found[entered].get(after, way))
            state = NEXT[state]
    return found


@cache
def stretch(initial: str, fault: int) -> Stretch:
    """A single turn as a stretch."""
    rows = [[w.get(s, (inf, "~")) for s in STATES] for w in ways(initial, fault)]
    return tuple((tuple(cost for cost, _ in row), _ranks([(audit, s) for s, (_, audit) in enumerate(row)])) for row in rows)


@lru_cache(1 << 16)
def _forward(costs: tuple[float, ...], order: tuple[int, ...], turn: Stretch) -> tuple[float, Vector]:
    # Audits up to a turn differ between states, and none is the beginning of another: their order decides.
    best = [min((costs[s] + turn[s][0][after], order[s], turn[s][1][after]) for s in STATES) for after in STATES]
    least = min(b[0] for b in best)
    return least, (tuple(b[0] - least for b in best), _ranks([(b[1], b[2], s) for s, b in enumerate(best)]))


@lru_cache(1 << 16)
def _backward(costs: tuple[float, ...], turn: Stretch) -> tuple[float, ...]:
    best = [min(cost + c for cost, c in zip(turn[s][0], costs, strict=True)) for s in STATES]
    return tuple(b - min(best) for b in best)


def forward(state: int, turns: Sequence[Stretch]) -> Vector:
    """Costs, less the lowest, of each state after ``turns`` that are entered in ``state``."""
    vector: Vector = (tuple(0 if s == state else inf for s in STATES), tuple(STATES))
    for turn in turns:
        _, vector = _forward(*vector, turn)
    return vector


def backward(turns: Sequence[Stretch], state: int) -> tuple[float, ...]:
    """Costs, less the lowest, of each state before ``turns`` that are left in ``state``."""
    costs: tuple[float, ...] = tuple(0 if s == state else inf for s in STATES)
    for turn in reversed(turns):
        costs = _backward(costs, turn)
    return costs


def crossings(turns: Sequence[Stretch], entered: int, left: int) -> Iterator[int]:
    """The state after each turn on the cheapest way between two states."""
    if len(turns) == 1:
        yield left
    elif turns:
        middle = len(turns) // 2
        (costs, order), rest = forward(entered, turns[:middle]), backward(turns[middle:], left)
        state = min(STATES, key=lambda s: (costs[s] + rest[s], order[s]))
        yield from crossings(turns[:middle], entered, state)
        yield from crossings(turns[middle:], state, left)


def edits(turns: Sequence[tuple[str, int]]) -> tuple[list[str], list[int]]:
    """The edits of each (role initial, fault), those after the last turn, and the state before each turn and at the end."""
    rows = [stretch(*t) for t in turns]
    costs, order = forward(START, rows)
    last = min(STATES, key=lambda s: (costs[s] + len(ENDING[s]) * COST["I"], order[s])) if turns else START
    states = [START, *crossings(rows, START, last)]
    return [ways(*t)[a][b][1] for t, (a, b) in zip(turns, pairwise(states), strict=True)] + [ENDING[last]], states


def repair(turns: Sequence[tuple[int | None, str, str, bool, bool]]) -> dict:
    """Faults, edits and repaired turns of a conversation, given as (turn, role, text's digest, blank, complete) in order.

    ``repaired`` has the role of each turn and the digest of its text (None: an inserted, empty one).
    """
    seen, rated = set(), []
    for _, role, text, blank, complete in turns:
        fault = BLANK if blank else DUPLICATE if (role, text) in seen else SOUND if complete else TRUNCATED
        seen.add((role, text))
        rated.append((role[:1] if role[:1] in INITIALS else "?", fault))
    numbers = {t[0] for t in turns} - {None}
    faults = [fault for _, fault in rated]
    made, states = edits(rated)
    repaired, cost = [], 0
    for i, (some, state) in enumerate(zip(made, states, strict=True)):
        for edit in some:
            cost += COST[edit] + (TRUNCATED_COST if edit in "KR" and faults[i] == TRUNCATED else 0)
            if edit == "K":
                repaired.append({"role": turns[i][1], "digest": turns[i][2]})
            elif edit != "D":
                state = NEXT[state]
                repaired.append({"role": ROLES[state], "digest": turns[i][2] if edit == "R" else None})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairwise(rated)),
        "cost": cost,
        "audit": "".join(made),
        "repaired": repaired,
    }


REPAIRS = arrow_schema(
    conv_id=pa.int64(),
    **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
    audit=pa.string(),
    repaired=pa.list_(pa.struct([("role", pa.string()), ("digest", pa.string())])),
)


def _with_digests(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits and the repaired turns without their texts."""
    trimmed = F.rtrim("text", F.lit(BLANKS))
    nth = F.rank().over(Window.partitionBy("conv_id", "turn", "role").orderBy("text"))
    turn = F.struct("turn", "role", "nth", "digest", (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("complete"))
    grouped = _with_digests(turns).withColumn("nth", nth).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([(t["turn"], t["role"], t["digest"], t["blank"], t["complete"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *(pa.array([f[c.name] for f in found], c.type) for c in list(REPAIRS)[1:])], schema=REPAIRS)

    return map_batches(grouped, run, REPAIRS)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text."""
    placed = found.select("conv_id", F.posexplode("repaired").alias("place", "_turn"))
    wanted = placed.select(F.col("conv_id").alias("_conv"), "place", "_turn.role", F.col("_turn.digest").alias("_digest"))
    texts = _with_digests(turns).select("conv_id", "digest", "text").distinct()
    same = F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_digest") == F.col("digest"))
    return wanted.join(texts, same, "left").select(F.col("_conv").alias("conv_id"), F.col("place").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and audit of its repair, and a digest of the repaired turns."""
    found = materialize(repairs(turns))
    lines = materialize(repaired_turns(turns, found).select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line")))
    digests = joined_digests(lines, "conv_id", "place", "line", "\n", "repaired_sha256").withColumnRenamed("conv_id", "_conv")
    both = found.drop("repaired").join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

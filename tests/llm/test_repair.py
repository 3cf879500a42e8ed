"""Repairs of conversations against a search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from chainward.llm import repair

FAULTS = (repair.SOUND, repair.TRUNCATED, repair.DUPLICATE, repair.BLANK)


def searched(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of the best repair, from all ways to edit turn by turn, with up to four inserted in a row."""

    @cache
    def best(at: int, roles: str, inserted: int) -> tuple[int, str] | None:
        """``roles``: the last initial so far, or nothing."""
        ways = [(0, "")] if at == len(turns) and roles in ("", "a") else []

        def go(cost: int, edit: str, then: tuple[int, str] | None) -> None:
            if then is not None:
                ways.append((cost + then[0], edit + then[1]))

        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        for new in set(follows) - {"s"} if inserted < 4 else ():
            go(3, "I", best(at, new, inserted + 1))
        if at < len(turns):
            initial, fault = turns[at]
            go(4, "D", best(at + 1, roles, 0))
            if fault < repair.DUPLICATE:
                extra = 3 * (fault == repair.TRUNCATED)
                if initial in follows and initial:
                    go(extra, "K", best(at + 1, initial, 0))
                for new in set(follows) - {"s"}:
                    go(3 + extra, "R", best(at + 1, new, 0))
        return min(ways, default=None)

    return best(0, "", 0)


def cost_of(turns: list[tuple[str, int]], made: list[str]) -> int:
    extra = sum(3 for (_, fault), some in zip(turns, made, strict=False) if fault == repair.TRUNCATED and some[-1] != "D")
    return extra + sum(repair.COST[e] for some in made for e in some)


def test_edits_equal_a_search_of_all_repairs():
    draw = random.Random(5)
    for _ in range(4000):
        turns = [(draw.choice("ssuuuaaa?"), draw.choice(FAULTS[:2] * 3 + FAULTS[2:])) for _ in range(draw.randint(0, 9))]
        made, _ = repair.edits(turns)
        assert (cost_of(turns, made), "".join(made)) == searched(turns), turns


def test_long_conversations_are_repaired_in_linear_space():
    turns = [("u" if i % 3 else "a", repair.SOUND) for i in range(60_000)]
    made, states = repair.edits(turns)
    assert len(made) == len(turns) + 1 and states[-1] in (repair.START, repair.ASSISTANT)


def test_repaired_turns_faults_and_odd_rows(spark):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 2, "user", "Hi."),
        (1, 2, "user", "Hi."),
        (1, 5, "user", "No answer?"),
        (1, 6, "assistant", " \t"),
        (2, 0, None, None),
        (3, 0, "assistant", "An answer without a question."),
        (3, 1, "user", "cut off in the mid"),
        (3, 2, "assistant", "So it was.\n"),
        (None, 1, "user", "Whose is this?"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, digest string")
    found = {r["conv_id"]: r for r in repair.repair_digests(turns).collect()}
    assert set(found) == {None, 1, 2, 3}
    one = found[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 0, 2, 11, "KKDRD"]
    assert one["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:No answer?").hexdigest()
    assert (found[2]["audit"], found[2]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())
    assert (found[3]["truncated"], found[3]["cost"]) == (1, searched([("a", 0), ("u", 1), ("a", 0)])[0])
    assert found[None]["audit"] == "KI"


def test_repaired_conversations_have_legal_roles(spark):
    draw = random.Random(7)
    rows = [(i // 9, i % 9, draw.choice(["system", "user", "assistant", "tool"]), draw.choice(["a.", "b?", "c", "", "d!"])) for i in range(900)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = repair.repaired_turns(turns, repair.repairs(turns)).collect()
    for conv in range(100):
        initials = "".join(r["role"][0] for r in sorted((r for r in kept if r["conv_id"] == conv), key=lambda r: r["place"]))
        assert re.fullmatch("(s?(ua)+)?", initials)
    assert repair.repair_digests(turns.limit(0)).count() == 0

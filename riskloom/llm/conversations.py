"""Conversation repair: the cheapest edits that make turns alternate between user and assistant."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
#: What an edit costs: keep a turn, give it another role, delete it, insert an empty one.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a turn that stays although its text breaks off.
TRUNCATED_COST = 5
#: Edits as digits of an audit, in the order of their letters. No edit is 0.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}
DIGIT_BITS = 3
#: From what has been said so far, where a turn with a role's initial leads: an
#: optional system turn, then pairs of user and assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
#: The role that a new or renamed turn takes.
ROLE_AFTER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL_PAIRS = {"su", "ua", "au"}


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by role initial and fault.

    The audit lists the edits' letters in order; of equally cheap ones the first in
    ASCII order counts. Each way to go on from a turn is one integer: the cost in its
    high digits, below it the audit in a fixed width, filled up with zeros. An edit
    adds its cost, moves the audit one digit on and puts its letter in front. So the
    least integer is the cheapest way with the least audit.
    """
    # A deletion costs less than an insertion, so cheap ways insert at most two turns for every five deleted, and two at the end.
    width = DIGIT_BITS * (len(turns) + 2 * len(turns) // 5 + 8)
    unit, top = 1 << width, width - DIGIT_BITS

    def edit(letter: str, more: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        cost, audit = rest >> width, rest & (unit - 1)
        return (cost + COSTS[letter] + more) * unit + (DIGITS[letter] << top) + (audit >> DIGIT_BITS)

    def least(*ways: int | None) -> int | None:
        return min((w for w in ways if w is not None), default=None)

    def with_insertions(ways: list[int | None]) -> list[int | None]:
        for _ in range(2):  # a third new turn in a row would only repeat the first
            ways = [least(way, edit("I", 0, ways[NEXT[state, ROLE_AFTER[state][0]]])) for state, way in enumerate(ways)]
        return ways

    ways = with_insertions([0 if state in COMPLETE else None for state in range(4)])
    for initial, fault in reversed(turns):
        more = TRUNCATED_COST if fault == "truncated" else 0
        before = []
        for state in range(4):
            deleted = edit("D", 0, ways[state])
            if fault in ("blank", "duplicate"):
                before.append(deleted)
                continue
            kept = edit("K", more, ways[NEXT[state, initial]]) if (state, initial) in NEXT else None
            before.append(least(deleted, kept, edit("R", more, ways[NEXT[state, ROLE_AFTER[state][0]]])))
        ways = with_insertions(before)
    best = ways[START]
    audit = (LETTERS.get(best >> shift & (1 << DIGIT_BITS) - 1, "") for shift in range(top, -1, -DIGIT_BITS))
    return best >> width, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """Turns of role and text after the edits of an audit."""
    left, out, state = iter(turns), [], START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        role = role if letter == "K" else ROLE_AFTER[state]
        state = NEXT[state, role[:1]]
        out.append({"role": role, "text": text})
    return out


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn of role and text: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        said = turn[1].rstrip(SPACE)
        out.append("blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ENDINGS else "truncated")
        seen.add(turn)
    return out


FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repair(conversation: list[tuple[int | None, str, str]]) -> dict:
    numbers = {n for n, _, _ in conversation if n is not None}
    turns = [(role, text) for _, role, text in conversation]
    faults = find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit),
    }


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, its faults, the cheapest repair and its result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault; ``illegal`` neighbours whose roles don't follow each
    other. ``audit`` lists the edits (keep, give another role, delete, insert), ``cost``
    is their price, ``repaired`` the resulting turns: an optional system turn, then
    pairs of user and assistant, or nothing.

    Turns are taken by number, those without one first, equal numbers by role and
    text. A null role or text counts as one blank; rows without a conversation id form
    one conversation. A repeated row is a duplicate turn. A task holds one
    conversation at a time, as its repaired turns are one row of the result.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    own = turns.select(
        turns[conv_col].alias("conv_id"), turns[turn_col].cast("long").alias("turn"),
        *[F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(name) for name, c in (("role", role_col), ("text", text_col))],
    )

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(ids: list, found: list[dict]) -> pa.RecordBatch:
            repaired = pa.array([f["repaired"] for f in found], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *(pa.array([f[c] for f in found], pa.int64()) for c in FOUND),
                 pa.array([f["audit"] for f in found], pa.string()), repaired],
                ["conv_id", *FOUND, "audit", "repaired"],
            )

        ids, found, held, current, id_type = [], [], [], None, None
        for rows in batches:
            id_type = rows.schema.field("conv_id").type
            for conversation, *turn in zip(*(c.to_pylist() for c in rows.columns)):
                if held and conversation != current:
                    ids.append(current), found.append(_repair(held))
                    held = []
                current = conversation
                held.append(tuple(turn))
            if ids:
                yield batch(ids, found)
                ids, found = [], []
        if held:
            yield batch([current], [_repair(held)])

    return own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        repair,
        f"conv_id {kind}, {', '.join(f'{c} long' for c in FOUND)}, audit string, repaired array<struct<role:string,text:string>>",
    )

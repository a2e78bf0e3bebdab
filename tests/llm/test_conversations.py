"""Conversation repair against all possible edits. All turns are made up for the tests."""

import itertools
import random
import re

from riskloom.llm.conversations import apply_edits, cheapest_edits, find_faults, repair_conversations


def best_by_trying(turns):
    """Least (cost, audit) over every way to edit up to four turns with up to two insertions a gap."""
    found = []

    def go(i, cost, audit, initials, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(i, cost + 5, audit + "I", initials + role, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, cost + 2, audit + "D", initials, 0)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                go(i + 1, cost + more, audit + "K", initials + initial, 0)
                for role in "ua":
                    go(i + 1, cost + 1 + more, audit + "R", initials + role, 0)

    go(0, 0, "", "", 0)
    return min(found)


def test_cheapest_edits_match_all_edits():
    kinds = [(i, f) for i in "sua " for f in ("", "truncated")] + [("u", "blank"), ("a", "duplicate")]
    for turns in itertools.chain([()], itertools.product(kinds, repeat=1), itertools.product(kinds, repeat=2)):
        assert cheapest_edits(turns) == best_by_trying(turns)
    rng = random.Random(3)
    for _ in range(15):
        turns = tuple(rng.choice(kinds) for _ in range(3))
        assert cheapest_edits(turns) == best_by_trying(turns)


def test_long_conversations_end_in_pairs():
    rng = random.Random(4)
    turns = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "no", f"{i}!", ""])) for i in range(3000)]
    cost, audit = cheapest_edits(tuple((r[:1], f) for (r, _), f in zip(turns, find_faults(turns))))
    roles = "".join(t["role"][0] for t in apply_edits(turns, audit))
    assert re.fullmatch("s?(ua)+", roles) and 0 < cost <= 2 * len(turns)


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "No \f"),
        (2, None, None, None), (2, None, "system", "Be kind."), (2, 3, "tool", "ok!"), (2, 4, "user", "Well."),
        (None, None, "user", "A."), (3, 1, "assistant", "B."), (3, 1, "user", "A" * 100_000 + "."),
    ]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    got = {r.conv_id: r for r in repair_conversations(df.repartition(3)).collect()}
    numbers = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert numbers == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 3, 4, "DKRR"), None: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "RR"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "ok!"), ("assistant", "Well.")]
    assert got[None].repaired == []
    assert repair_conversations(df.limit(0)).count() == 0

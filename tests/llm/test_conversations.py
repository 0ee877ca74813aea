"""Repair of conversations, against every possible way to edit them. Turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from txsieve.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def _all_edits(turns, cost=0, audit="", roles="", inserted=0):
    """Cost and letters of all edits that lead to a legal order, with at most two insertions in a place."""
    if not turns and LEGAL.fullmatch(roles):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from _all_edits(turns, cost + 3, audit + "I", roles + role, inserted + 1)
    if turns:
        (role, must_go, breaks_off), rest = turns[0], turns[1:]
        yield from _all_edits(rest, cost + 4, audit + "D", roles)
        if not must_go:
            extra = 3 * breaks_off
            yield from _all_edits(rest, cost + extra, audit + "K", roles + role)
            for other in "ua":
                yield from _all_edits(rest, cost + 3 + extra, audit + "R", roles + other)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    for _ in range(60):
        turns = [(rng.choice("suaux"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(4))]
        assert conversations.cheapest_edits(turns) == min(_all_edits(turns))


def test_faults_and_repaired_texts(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hello!", "x"),
        (2, 0, "user", "What is it?", "x"), (2, 0, "user", "What is it?", "x"), (2, 5, "assistant", "A map", "x"),
        (3, None, None, None, "x"),
        (4, 7, "assistant", "So. \n", "x"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, digest string")
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(frame, named).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hello?\nassistant:Hello!")),
        2: (4, 0, 1, 1, 1, 7, "KDK", sha("user:What is it?\nassistant:A map")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:So. \n")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_a_long_conversation_and_none(spark):
    turns = [(None, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(1, 3001)]
    frame = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    row = conversations.repair(frame).first()
    assert row.conv_id is None and row.cost == 0 and row.audit == "K" * 3000
    assert conversations.repair(frame.where("false")).isEmpty()

"""Finds faults in conversations and repairs their order of speakers at the least cost.

A conversation may open with a system turn; after it, user and assistant take turns, and
the assistant has the last word. Turns can be kept, given another role or deleted, and
empty ones inserted. The cheapest edits are a shortest path over (next turn, who spoke
last). A path's weight is one integer: its high digits are the cost, its low digits spell
the edits, one digit each from left to right, with zeros behind the end. So the least
integer is the least cost and, among equals, the edits that come first in the alphabet.

Turns travel to their conversation as a few numbers each; texts follow only to be put
together. A conversation is judged by one task, since each edit depends on all later
turns, and read turn by turn, so that no task holds its texts. The time for a conversation
grows with the square of its number of turns; 20,000 turns take a few seconds.

Turns are taken in the order of their numbers, NULL first; equal numbers by role, then by
a digest of the text. NULL texts and roles are read as one space. Repeated rows are
duplicates. Turns whose conversation is NULL form one conversation. Other columns are
left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of keeping a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Edits in the order of their letters: the digits 1 to 4. Zero stands behind the last one.
EDITS = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_BITS = 3

# Who spoke last: nobody, the system, a user, an assistant. And who may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {(_START, "s"): _SYSTEM} | {
    (last, role): now for role, now, lasts in (("u", _USER, (_START, _SYSTEM, _ASSISTANT)), ("a", _ASSISTANT, (_USER,)))
    for last in lasts
}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns``: (first letter of the role, must go, breaks off)."""
    # No cheapest path inserts more than once before a turn, or twice at the end.
    width = _BITS * (2 * len(turns) + 2)

    def step(cost: int, edit: int, rest: int) -> int:
        """The weight of ``edit`` followed by the edits of ``rest``, whose letters move one place on."""
        total, letters = rest >> width, rest & ((1 << width) - 1)
        return (total + cost) << width | edit << (width - _BITS) | letters >> _BITS

    never = 1 << (width + 64 + len(turns).bit_length())
    closing = step(INSERT, _INSERT, 0)
    # Weights from here to the end, by who spoke last.
    least = [0, step(INSERT, _INSERT, closing), closing, 0]
    for role, must_go, breaks_off in reversed(turns):
        extra = TRUNCATED if breaks_off else 0
        here = []
        for last in range(4):
            ways = [step(DELETE, _DELETE, least[last])]
            if not must_go:
                ways.append(step(REROLE + extra, _REROLE, least[_NEXT[last]]))
                kept = _FOLLOWS.get((last, role))
                ways.append(never if kept is None else step(extra, _KEEP, least[kept]))
            here.append(min(ways))
        # An insertion leads to another speaker before the same turn; two lead back and never pay.
        least = [min(here[last], step(INSERT, _INSERT, here[_NEXT[last]])) for last in range(4)]
    best = least[_START]
    digits = ((best >> place) & (2**_BITS - 1) for place in range(width - _BITS, -1, -_BITS))
    return best >> width, "".join(EDITS[d - 1] for d in digits if d)


class Repair:
    """The lines of a repaired conversation, from its turns in order and the letters of its edits."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last = audit, 0, _START

    def inserted(self) -> Iterator[str]:
        """The empty turns inserted at this place."""
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            self.last = _NEXT[self.last]
            yield _NAMES[self.last] + ":"

    def turn(self, role: str, text: str) -> Iterator[str]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.last = _FOLLOWS[self.last, role[:1]]
            yield f"{role}:{text}"
        elif edit == "R":
            self.last = _NEXT[self.last]
            yield f"{_NAMES[self.last]}:{text}"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_LEGAL = {"su", "ua", "au"}


def _judge(turns: Iterator[tuple]) -> tuple:
    """The counts and edits of one conversation; ``turns`` are (turn, role, digest, blank, breaks off)."""
    seen, numbers, facts = set(), [None, None, 0], []
    counts = dict.fromkeys(_COUNTS, 0)
    before = None
    for turn, role, digest, blank, breaks_off in turns:
        if role is None:  # stands for a conversation that may have no turns
            continue
        if turn is not None and turn != numbers[1]:
            numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
        repeated = (role, digest) in seen
        seen.add((role, digest))
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if breaks_off else None
        if fault:
            counts[fault] += 1
        if before is not None and before + role[:1] not in _LEGAL:
            counts["illegal"] += 1
        before = role[:1]
        facts.append((before, blank or repeated, fault == "truncated"))
    if numbers[2]:
        counts["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
    counts["cost"], audit = cheapest_edits(facts)
    return *counts.values(), audit


def _spoken(text: Column) -> Column:
    """The last character of a text that isn't ASCII white space; '' if there's none."""
    return F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Conversations of ``conversations`` (conv_id) that have no turns are reported too.
    Returns per conversation the missing turn numbers (gaps); turns without text (blank),
    said before by the same role (duplicate) or that don't end a sentence (truncated),
    each counted for its first fault; neighbours whose roles can't follow each other
    (illegal); the cost and letters of the repair (audit); and a digest of the result.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    last = _spoken(F.col("text"))
    facts = turns.select(
        "conv_id", "turn", "role", "digest", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open")
    )
    if conversations is not None:
        facts = facts.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *[(n, pa.int64()) for n in _COUNTS], ("audit", pa.string())])
        every = _rows(chain([first], batches))
        yield from _batches(((key, *_judge(r[1:] for r in rows)) for key, rows in groupby(every, lambda r: r[0])), schema)

    judged = facts.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        judge, f"conv_id {id_type}, {counts}, audit string"
    )

    # The verdict comes first in its conversation, then the turns with their texts.
    both = judged.withColumn("place", F.lit(0)).unionByName(
        turns.withColumn("place", F.lit(1)), allowMissingColumns=True
    ).select("conv_id", "place", "turn", "role", "digest", "text", *_COUNTS, "audit")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([
            first.schema.field(0), *[(n, pa.int64()) for n in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())
        ])
        every = _rows(chain([first], batches))
        yield from _batches((_rebuilt(key, rows) for key, rows in groupby(every, lambda r: r[0])), schema)

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place", *order[1:]).mapInArrow(
        rebuild, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string"
    )


def _rebuilt(key, rows: Iterator[tuple]) -> tuple:
    verdict = next(rows)[6:]
    repaired, digest, separator = Repair(verdict[-1]), hashlib.sha256(), b""

    def add(lines: Iterator[str]) -> None:
        nonlocal separator
        for line in lines:
            digest.update(separator + line.encode("utf-8"))
            separator = b"\n"

    for row in rows:
        add(repaired.turn(row[3], row[5]))
    add(repaired.inserted())
    return key, *verdict, digest.hexdigest()

"""Packing of documents into training sequences of a fixed length, as a cutting-stock problem.

Each document's tokens, closed by an end mark, are cut into blocks of the sequence
length. A whole block is a sequence of its own; the shorter last blocks are packed:

1. Their lengths, rounded down to whole units, are counted in a histogram. A linear
   program over patterns (sets of lengths that fill a sequence exactly) finds how often
   to use each pattern, by column generation: a knapsack over the current prices of the
   lengths finds the next pattern worth adding.
2. Blocks are ranked within their length, and the rounded numbers of patterns are dealt
   out to the ranks. As lengths were rounded down, a sequence is always full; what sticks
   out at its end is cut off.
3. These ends, and the blocks that no pattern took, are laid end to end and cut at every
   sequence length. What is left at the very end is cut into powers of two.

So nothing is padded. Only histograms, patterns and totals reach the session.

Null texts are empty; an empty text is one end mark. Rows with equal ids or texts are
packed one by one, and an empty table gives no pieces. Texts of any length are encoded
whole. Columns other than the id and the text are left out.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txsieve.llm.common import stored, table

LENGTH = 2048
END = 1
#: Tokens in a unit of length. The program has one row for each unit of a sequence.
UNIT = 16
#: Rows that are ranked or summed up by one task at a time.
GROUP_ROWS = 50_000
TOKEN_BYTES = 4


# --- token ids ----------------------------------------------------------------------

# How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on are too long for the faster library.
_LONG_RUN = 10_000


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteEncoder:
    """Token ids of a byte-level BPE file, as little-endian unsigned 32-bit integers.

    The vocabulary of such a file lists tokens in the order of their merges, which is all
    that tiktoken needs; it gives the same ids as tokenizers in a third of the time.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Tokenizer.from_str(description)
        self.whole.no_truncation()
        self.whole.no_padding()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if len(text) >= _LONG_RUN and re.search(r"\s{%d}" % _LONG_RUN, text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode(text, allowed_special="all"), "<u4")


def token_blocks(docs: DataFrame, path: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """(doc_id, doc_tokens, start, ids): each document's ids in blocks of at most ``length``."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(description.value)
        for batch in batches:
            ids, starts, totals, blocks = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = np.append(encoder.encode(text), np.array([end], "<u4")).astype("<u4")
                for start in range(0, len(tokens), length):
                    ids.append(doc_id)
                    totals.append(len(tokens))
                    starts.append(start)
                    blocks.append(tokens[start:start + length].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(totals, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(blocks, pa.binary())],
                ["doc_id", "doc_tokens", "start", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, doc_tokens long, start long, ids binary")


# --- patterns -----------------------------------------------------------------------

@dataclass(frozen=True)
class Pattern:
    """A set of lengths that fills a sequence exactly, and how many sequences are filled so."""

    lengths: dict[int, int]
    sequences: int


def _cheapest_filling(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The cheapest set of lengths that adds up to ``capacity``: its price, and how many of each length."""
    cost = np.full(capacity + 1, np.inf)
    cost[0] = 0.0
    chosen = np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        usable = np.searchsorted(lengths, size, side="right")
        if usable:
            total = prices[:usable] + cost[size - lengths[:usable]]
            chosen[size] = best = int(total.argmin())
            cost[size] = total[best]
    counts = np.zeros(len(lengths))
    size = capacity if np.isfinite(cost[capacity]) else 0
    while size:
        counts[chosen[size]] += 1
        size -= lengths[chosen[size]]
    return cost[capacity], counts


def cutting_plan(histogram: dict[int, int], capacity: int, rounds_per_length: int = 20) -> list[Pattern]:
    """Patterns that fill as many sequences of ``capacity`` as the counted lengths allow.

    The program is solved by the simplex method, starting from no pattern at all, and a
    new pattern enters as long as its lengths cost less than the sequence it fills. The
    result is then rounded down. Stopping after ``rounds_per_length`` rounds for each
    length keeps a plan that can be carried out, only with fewer sequences.
    """
    lengths = np.array(sorted(n for n, count in histogram.items() if count > 0 and 0 < n <= capacity), int)
    if not len(lengths):
        return []
    available = np.array([histogram[n] for n in lengths], float)
    size = len(lengths)
    inverse, level, gain = np.eye(size), available.copy(), np.zeros(size)
    basis: list[np.ndarray | None] = [None] * size  # None: a length's unused rest
    for _ in range(rounds_per_length * size):
        prices = gain @ inverse
        cost, column = _cheapest_filling(prices, lengths, capacity)
        worth, pattern = 1.0 - cost, column
        if -prices.min() > max(worth, 1e-9):
            worth, column, pattern = -prices.min(), np.eye(size)[prices.argmin()], None
        if not worth > 1e-9:
            break
        step = inverse @ column
        limits = np.where(step > 1e-9, level / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(limits.argmin())
        if not np.isfinite(limits[leaving]):
            break
        level = np.maximum(level - limits[leaving] * step, 0)
        level[leaving] = limits[leaving]
        inverse[leaving] /= step[leaving]
        others = np.arange(size) != leaving
        inverse[others] -= np.outer(step[others], inverse[leaving])
        basis[leaving], gain[leaving] = pattern, float(pattern is not None)

    # Round down in whole numbers; then each pattern takes what the others left.
    left = np.array([histogram[n] for n in lengths], object)
    used = [(p.astype(int), int(x + 1e-6)) for p, x in zip(basis, level) if p is not None]
    plan = []
    for rest in (False, True):
        for number, (pattern, times) in enumerate(used):
            fits = min(int(have) // int(need) for have, need in zip(left, pattern) if need)
            times = fits if rest else min(times, fits)
            left -= pattern.astype(object) * times
            if times:
                plan.append(Pattern({int(n): int(k) for n, k in zip(lengths, pattern) if k}, times))
    return plan


# --- packing ------------------------------------------------------------------------

def _groups(rows: int) -> int:
    return rows // GROUP_ROWS + 1


def _running(df: DataFrame, groups: int, keys: list[str], order: list[str], size, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``size`` over all earlier rows with equal ``keys``.

    Rows are summed up in groups that a hash deals out, and the groups' totals once more,
    so a key that most rows share is no larger task than others.
    """
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups))).withColumn("_size", size)
    totals = dealt.groupBy(*keys, "_group").agg(F.sum("_size").alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_group")) - F.col("_total")
    within = F.sum("_size").over(
        Window.partitionBy(*keys, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_size")
    offsets = totals.select(*keys, "_group", before.alias("_before"))
    return (
        dealt.withColumn("_within", within).join(offsets, [*keys, "_group"])
        .withColumn(out, F.col("_before") + F.col("_within")).drop("_group", "_size", "_before", "_within")
    )


def _seats(rests: DataFrame, length: int, unit: int) -> tuple[DataFrame, int]:
    """(row, size, sequence) for the last blocks, by the patterns; ``sequence`` is NULL for those left over.

    Also returns the number of sequences.
    """
    spark = rests.sparkSession
    binned = rests.withColumn("units", F.floor(F.col("size") / unit).cast("int"))
    histogram = {r["units"]: r["count"] for r in binned.groupBy("units").count().collect()}
    places, sequences, taken = [], 0, dict.fromkeys(histogram, 0)
    for pattern in cutting_plan(histogram, length // unit):
        for units, each in pattern.lengths.items():
            first = taken[units]
            taken[units] += each * pattern.sequences
            places.append((units, first, taken[units], each, sequences))
        sequences += pattern.sequences
    ranked = _running(binned, _groups(sum(histogram.values())), ["units"], ["row"], F.lit(1), "rank")
    # At most one row for each length of each pattern.
    patterns = spark.createDataFrame(places, "units int, first long, last long, each int, sequence_from long")
    in_place = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    seat = F.col("sequence_from") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))
    joined = ranked.alias("r").join(
        F.broadcast(patterns).alias("p"), (F.col("r.units") == F.col("p.units")) & in_place, "left"
    )
    return joined.select("row", "size", seat.alias("sequence")), sequences


def _laid_end_to_end(scraps: DataFrame, length: int, first_sequence: int) -> tuple[DataFrame, int]:
    """Scraps (row, skip, size) laid end to end and cut at each ``length``; and the number of sequences.

    The last, shorter stretch is cut into powers of two, the largest first.
    """
    rows, total = scraps.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    whole = total // length * length
    cuts, at = [], whole
    for power in (1 << b for b in reversed(range(length.bit_length()))):
        if total - at >= power:
            cuts.append(at)
            at += power
    laid = _running(scraps, _groups(rows), [], ["row", "skip"], F.col("size"), "at")
    end = F.col("at") + F.col("size")
    next_cut = (F.floor(F.col("at") / length) + 1) * length
    inner = F.array_sort(F.array_distinct(F.filter(
        F.array(next_cut, *[F.lit(c).cast("long") for c in cuts]), lambda c: (c > F.col("at")) & (c < end)
    )))
    pieces = laid.withColumn("_from", F.concat(F.array("at"), inner)).withColumn("_to", F.concat(inner, F.array(end)))
    pieces = pieces.select("row", "skip", "at", F.inline(F.arrays_zip("_from", "_to")))
    start = F.col("_from")
    in_tail = start >= whole
    tail_start = F.greatest(F.lit(whole), F.lit(whole), *[F.when(start >= c, c) for c in cuts])
    tail_number = sum((F.when(start >= c, 1).otherwise(0) for c in cuts[1:]), F.lit(0))
    number = F.when(in_tail, F.lit(whole // length) + tail_number).otherwise(F.floor(start / length))
    first = F.when(in_tail, tail_start).otherwise(F.floor(start / length) * length)
    return pieces.select(
        "row",
        (F.col("skip") + start - F.col("at")).alias("skip"),
        (F.col("_to") - start).alias("size"),
        (number + first_sequence).cast("long").alias("sequence_id"),
        (start - first).cast("long").alias("offset"),
    ), whole // length + len(cuts)


def pack(docs: DataFrame, path: str | None = None, length: int = LENGTH, unit: int = UNIT, end: int = END) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text) that together fill sequences of ``length``, a power of two.

    Returns (doc_id, doc_tokens, start, ids, sequence_id, offset): the piece holds ``ids``,
    which begin ``start`` ids into the document and ``offset`` ids into the sequence.
    """
    # Sequences take pieces whole by their row, so the blocks are stored before they're used.
    blocks = stored(token_blocks(docs, path, length, end).withColumn("row", F.monotonically_increasing_id()), "token-blocks")
    size = (F.length("ids") / TOKEN_BYTES).cast("long")
    seats, sequences = _seats(blocks.where(size < length).select("row", size.alias("size")), length, unit)
    seats = stored(seats, "packing-seats")
    before = Window.partitionBy("sequence").orderBy(F.col("size").desc(), "row").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.sum("size").over(before) - F.col("size")
    kept = F.greatest(F.lit(0), F.least(F.col("size"), length - F.col("offset"))).cast("long")
    seated = stored(
        seats.where(F.col("sequence").isNotNull()).withColumn("offset", offset).withColumn("kept", kept), "packing-order"
    )
    over = seated.where("kept < size").select("row", F.col("kept").alias("skip"), (F.col("size") - F.col("kept")).alias("size"))
    unused = seats.where(F.col("sequence").isNull()).select("row", F.lit(0).cast("long").alias("skip"), "size")
    scraps, more = _laid_end_to_end(over.unionByName(unused), length, sequences)
    pieces = scraps.unionByName(seated.where("kept > 0").select(
        "row", F.lit(0).cast("long").alias("skip"), F.col("kept").alias("size"),
        F.col("sequence").cast("long").alias("sequence_id"), "offset",
    ))
    ids = F.expr(f"substring(ids, cast(skip * {TOKEN_BYTES} + 1 as int), cast(size * {TOKEN_BYTES} as int))")
    cut = blocks.where(size < length).join(pieces, "row").select(
        "doc_id", "doc_tokens", (F.col("start") + F.col("skip")).alias("start"), ids.alias("ids"), "sequence_id", "offset"
    )
    alone = blocks.where(size == length).select(
        "doc_id", "doc_tokens", "start", "ids",
        (F.col("row") + sequences + more).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    return cut.unionByName(alone)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the packed documents, with the checksum of its ids."""
    return pack(table(spark, root, "documents")).select(
        "doc_id",
        "start",
        (F.length("ids") / TOKEN_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

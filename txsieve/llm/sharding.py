"""Placement of rows on shards through a permutation-filled lookup table.

Each shard orders the slots of a prime-sized table by its own permutation, and the
shards take turns claiming the next free slot they prefer. The filled table gives
every shard an even share of slots, and when a shard is added or removed few other
slots change hands, so few rows move. A row's slot is a hash of its key modulo the
table size; the table has as many rows as slots whatever the input's size, so it is
broadcast and placing a row needs no shuffle.

Rows with equal keys share a shard. A key with a large share of the rows should
therefore be spread by naming more columns in ``keys``; the document job places by
id and text. A null key is a key like any other. Columns of the input that are not
asked for do not appear in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import table

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot; ``slots`` is prime and well above the shard count."""
    if not _is_prime(slots) or not 0 < len(shards) <= slots:
        raise ValueError("slots must be prime and at least the number of shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % slots
        skip = int.from_bytes(digest[8:16], "big") % max(1, slots - 1) + 1
        order.append([offset, skip])
    owner = [-1] * slots
    free = slots
    while free:
        for shard, turn in enumerate(order):
            while owner[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            owner[turn[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owner = fill_slots(shards, slots)
    names = F.array(*[F.lit(name) for name in shards])
    owners = F.split(F.lit(",".join(map(str, owner))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "n")).select(
        "slot", F.get(names, F.col("n").cast("int")).alias("shard")
    )


def place(
    rows: DataFrame, shards: Sequence[str], keys: Sequence[str], keep: Sequence[str] = (), slots: int = SLOTS
) -> DataFrame:
    """``keep`` columns of every row with its ``slot`` and ``shard``."""
    hashed = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(slots)).cast("int")
    placed = rows.select(F.struct(*keep).alias("kept"), hashed.alias("slot"))
    owners = F.broadcast(lookup_table(rows.sparkSession, shards, slots))
    return placed.join(owners, "slot").select("kept.*", "slot", "shard")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard; Spark splits the rows of a large shard over several tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)


def document_shards(spark: SparkSession, root: str, n_shards: int = 64) -> DataFrame:
    """The shard of every document, with its length in characters."""
    docs = table(spark, root, "documents")
    sized = docs.select("doc_id", "text", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    shards = [f"shard-{n:05d}" for n in range(n_shards)]
    return place(sized, shards, ["doc_id", "text"], ["doc_id", "n_chars"])

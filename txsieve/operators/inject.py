"""Seeded defect injection with exact counts, for test data at any scale.

Rows carry a dense ``row_no`` from 0 to m - 1. A seed fixes a permutation of the
row numbers, ``(row_no * p + c) mod m`` with ``gcd(p, m) = 1``, and the chosen
rows are those whose permuted position falls below a threshold; excluded row
numbers are skipped by raising the threshold past them. Choosing is a filter on
each row: no global sort, no shuffle, and exactly k rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsieve.session import checkpoint_dir

# A review the word-list scorer labels 'negative' (negative words only).
STRONG_NEGATIVE_REVIEW = "Awful, it broke after a day and is unusable."

_LONG_LIMIT = 1 << 62


def number_rows(df: DataFrame, column: str = "row_no") -> DataFrame:
    """Add a dense bigint numbering from 0, in partition order.

    The frame is checkpointed first so its partitions are fixed; per-partition
    counts (one row per partition) give each partition its offset, and rows add
    their position inside the partition. Only the small offsets table is
    broadcast; its size is the partition count.
    """
    checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint()
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return joined.select(*df.columns, (F.col("_offset") + local).cast("bigint").alias(column))


def permutation(m: int, seed: int) -> tuple[int, int]:
    """Multiplier p (coprime with m, and p * m fits in a long) and offset c for a seed."""
    rng = random.Random(seed)
    if m <= 1:
        return 1, 0
    bound = max(2, min(m, _LONG_LIMIT // m))
    while True:
        p = rng.randrange(1, bound)
        if math.gcd(p, m) == 1:
            return p, rng.randrange(m)


def chosen_rows(row_no: Column, m: int, k: int, seed: int, exclude: Iterable[int] = ()) -> Column:
    """True on exactly k rows, none excluded, fixed by the seed."""
    p, c = permutation(m, seed)
    excluded = sorted({int(r) for r in exclude if 0 <= int(r) < m})
    if k > m - len(excluded):
        raise ValueError(f"cannot choose {k} rows from {m - len(excluded)} eligible rows")
    threshold = k
    for position in sorted((r * p + c) % m for r in excluded):
        if position < threshold:
            threshold += 1
    pos = F.pmod(row_no * F.lit(p) + F.lit(c), F.lit(m))
    cond = pos < F.lit(threshold)
    if excluded:
        cond = cond & ~row_no.isin(excluded)
    return cond


def _count(df: DataFrame) -> int:
    return df.count()


def inject_duplicates(df: DataFrame, k: int, seed: int, exclude: Iterable[int] = (), row_no: str = "row_no") -> DataFrame:
    """All rows plus one exact copy of each of k chosen rows."""
    chosen = chosen_rows(F.col(row_no), _count(df), k, seed, exclude)
    return df.unionByName(df.where(chosen))


def inject_null_ids(df: DataFrame, k: int, seed: int, exclude: Iterable[int] = (), row_no: str = "row_no") -> DataFrame:
    chosen = chosen_rows(F.col(row_no), _count(df), k, seed, exclude)
    return df.withColumn("transaction_id", F.when(chosen, F.lit(None).cast("string")).otherwise(F.col("transaction_id")))


def inject_negative_amounts(df: DataFrame, k: int, seed: int, exclude: Iterable[int] = (), row_no: str = "row_no") -> DataFrame:
    chosen = chosen_rows(F.col(row_no), _count(df), k, seed, exclude)
    amount = F.col("transaction_amount")
    return df.withColumn("transaction_amount", F.when(chosen, -amount).otherwise(amount))


def inject_future_dates(
    df: DataFrame, k: int, seed: int, as_of: date, exclude: Iterable[int] = (), row_no: str = "row_no"
) -> DataFrame:
    """Move k chosen rows to as_of plus 1 to 365 days (offset from a hash of seed and row)."""
    chosen = chosen_rows(F.col(row_no), _count(df), k, seed, exclude)
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col(row_no)), F.lit(365)) + 1).cast("int")
    moved = F.date_add(F.lit(as_of), offset)
    return df.withColumn("transaction_date", F.when(chosen, moved).otherwise(F.col("transaction_date")))


def inject_rating_mismatch(df: DataFrame, k: int, seed: int, exclude: Iterable[int] = (), row_no: str = "row_no") -> DataFrame:
    """Give k chosen rows five stars and a strongly negative review."""
    chosen = chosen_rows(F.col(row_no), _count(df), k, seed, exclude)
    return df.withColumns(
        {
            "star_rating": F.when(chosen, F.lit(5)).otherwise(F.col("star_rating")),
            "customer_review": F.when(chosen, F.lit(STRONG_NEGATIVE_REVIEW)).otherwise(F.col("customer_review")),
        }
    )

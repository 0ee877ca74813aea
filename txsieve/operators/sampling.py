"""Seeded sampling without replacement: up to k rows per group, copies counted.

Every row (each copy separately) conceptually gets an independent uniform key, and
a group's sample is its k smallest keys: a uniformly random k-subset. Keys come
from a hash of (seed, row content, copy number), so the sample does not depend on
partitioning or row order.

Copies are collapsed first (one hash aggregate with map-side combining), and a
set of n identical copies contributes only its min(n, k) smallest keys, drawn
exactly as order statistics of n uniforms:

    log(1 - U_(j)) = sum over i <= j of log(1 - u_i) / (n - i)

The k smallest keys per group are then chosen with a ranking window whose limit
Spark applies on each task before the exchange, so a hot group ships at most k
rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _uniform(seed: int, index: Column, cols: list[str]) -> Column:
    """A uniform in (0, 1) from a 64-bit hash; 53 bits keep it exact in a double."""
    h = F.xxhash64(F.lit(seed), index, *[F.col(c) for c in cols])
    return ((h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def sample_per_group(df: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows of each group of n rows, drawn without replacement."""
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    m = F.least(n, F.lit(k))
    idx = F.sequence(F.lit(0), (m - 1).cast("int"))
    terms = F.transform(
        idx, lambda i: F.log1p(-_uniform(seed, i, cols)) / (n - i).cast("double")
    )
    # Running sums of the terms: log(1 - U_(j)) for j = 0 .. m-1 (m <= k, so k^2 work at most).
    running = F.transform(
        terms,
        lambda t, j: F.aggregate(F.slice(terms, F.lit(1), j + 1), F.lit(0.0), lambda a, b: a + b),
    )
    keyed = groups.select(*cols, F.explode(running).alias("_log_survival"))
    # Smaller U is a larger log(1 - U); rank keys by U ascending.
    order = Window.partitionBy(group).orderBy(F.col("_log_survival").desc(), *[F.col(c) for c in cols])
    ranked = keyed.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= k).select(*cols)

"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

HyperLogLog++ and the quantile summary behind ``percentile_approx`` are mergeable
aggregation buffers: each task builds a fixed-size sketch per group and only the
sketches cross the exchange, so memory per group is bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, key: str, value: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``key`` (HLL++, relative SD ``rsd``)."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct")
    )


def quantiles_per_group(
    df: DataFrame, key: str, value: str, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per non-NULL ``key``.

    Each returned quantile is a value of the group, with rank error at most
    rows / ``accuracy``.
    """
    rows = df.where(F.col(key).isNotNull())
    qs = F.percentile_approx(F.col(value).cast("double"), list(probabilities), accuracy)
    out = rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), qs.alias("_q"))
    return out.select(
        key, "rows", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))]
    )


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with their share.

    Counts are exact: one aggregate with map-side partial counts (a hot key costs
    one partial row per task), and the total row count is a scalar subquery, so
    nothing is collected to the driver. Exact shares meet any error bound.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(phi) * total).select(
        key, (F.col("_n") / total).cast("double").alias("est_share")
    )

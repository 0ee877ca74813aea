"""Iterative three-sigma trimming per group, run to a fixpoint.

Values are first collapsed to (group, value, multiplicity), which is far smaller
than the rows and keeps copies exact. Each round joins the kept values with the
per-group statistics (one row per group) and runs one aggregate; groups that stop
changing are set aside, and the kept values are checkpointed to the shared
checkpoint folder so lineage stays one round deep.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.session import checkpoint_dir


def _moments(kept: Column, n: Column, x: Column, shift: Column):
    """Aggregates for count, and sums of (x - shift) and its square, over kept values."""
    d = x - shift
    return (
        F.sum(F.when(kept, n).otherwise(0)).alias("_k"),
        F.sum(F.when(kept, n * d).otherwise(0.0)).alias("_s1"),
        F.sum(F.when(kept, n * d * d).otherwise(0.0)).alias("_s2"),
    )


def _stats_from_moments(shift: Column) -> list[Column]:
    """Mean and population sd from sums taken around ``shift``, which is close to
    the mean, so the one-pass formula does not lose precision to cancellation."""
    k, s1, s2 = F.col("_k"), F.col("_s1"), F.col("_s2")
    mean = shift + s1 / k
    var = F.greatest(s2 / k - F.pow(s1 / k, 2), F.lit(0.0))
    return [k.alias("_kept"), mean.alias("_mean"), F.sqrt(var).alias("_sd")]


_RESULT_FIELDS = "rows bigint, kept_rows bigint, rounds int, mean double, stddev double, lower double, upper double"


def _fixpoint_in_task(k: float, group: str):
    """The rounds for one group's (value, multiplicity) pairs, held in one task."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["_x"].to_numpy(dtype="float64")
        n = pdf["_n"].to_numpy(dtype="float64")
        rows = int(n.sum())
        rounds = 0
        while True:
            total = n.sum()
            mean = float((n * x).sum() / total)
            sd = float(np.sqrt((n * (x - mean) ** 2).sum() / total))
            keep = np.abs(x - mean) <= k * sd
            if keep.all():
                break
            x, n = x[keep], n[keep]
            rounds += 1
        return pd.DataFrame(
            {
                group: [pdf[group].iloc[0]],
                "rows": [rows],
                "kept_rows": [int(total)],
                "rounds": [rounds],
                "mean": [mean],
                "stddev": [sd],
                "lower": [mean - k * sd],
                "upper": [mean + k * sd],
            }
        )

    return run


def trim_to_fixpoint(
    df: DataFrame,
    group: str,
    value: str,
    k: float = 3.0,
    max_rounds: int = 1000,
    in_task_limit: int = 2_000_000,
) -> DataFrame:
    """Per non-NULL group: starting rows, kept rows, rounds that dropped values, and
    the mean, population standard deviation and mean -/+ k sd of the final round.

    Each round drops values whose distance from the mean is strictly more than
    k standard deviations; it stops after a round that drops nothing.

    Groups with at most ``in_task_limit`` distinct values (a size checked before
    any group is shipped) run all their rounds inside one task with NumPy; larger
    groups run the distributed rounds, so no group is held whole beyond the bound.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    x = F.col(value).cast("double")
    values = (
        df.where(F.col(group).isNotNull() & x.isNotNull())
        .groupBy(group, x.alias("_x"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    sizes = values.groupBy(group).agg(F.count(F.lit(1)).alias("_distinct"))
    small_groups = sizes.where(F.col("_distinct") <= in_task_limit).select(group)
    large_groups = sizes.where(F.col("_distinct") > in_task_limit).select(group)
    group_type = values.schema[group].dataType.simpleString()
    small = (
        values.join(small_groups, group, "left_semi")
        .groupBy(group)
        .applyInPandas(_fixpoint_in_task(k, group), f"{group} {group_type}, {_RESULT_FIELDS}")
    )
    large_values = values.join(large_groups, group, "left_semi")
    if large_groups.isEmpty():
        return small
    return small.unionByName(_distributed_fixpoint(large_values, group, k, max_rounds))


def _distributed_fixpoint(values: DataFrame, group: str, k: float, max_rounds: int) -> DataFrame:
    """The rounds as Spark jobs: one join and one aggregate per round, checkpointed."""
    values = values.checkpoint()
    n, xv = F.col("_n"), F.col("_x")
    first = values.groupBy(group).agg(
        F.sum(n).cast("bigint").alias("rows"), (F.sum(n * xv) / F.sum(n)).alias("_shift")
    ).checkpoint()
    starting = first.select(group, "rows")
    stats = (
        values.join(first.select(group, "_shift"), group)
        .groupBy(group, "_shift")
        .agg(*_moments(F.lit(True), n, xv, F.col("_shift")))
        .select(group, *_stats_from_moments(F.col("_shift")))
    )

    finished: list[DataFrame] = []
    active = values
    for round_no in range(max_rounds):
        flagged = active.join(stats, group).withColumn(
            "_drop", F.abs(xv - F.col("_mean")) > F.lit(k) * F.col("_sd")
        )
        outcome = (
            flagged.groupBy(group, "_kept", "_mean", "_sd")
            .agg(
                F.sum(F.when(F.col("_drop"), n).otherwise(0)).alias("_dropped"),
                *_moments(~F.col("_drop"), n, xv, F.col("_mean")),
            )
            .checkpoint()
        )
        finished.append(
            outcome.where(F.col("_dropped") == 0).select(
                group, "_kept", "_mean", "_sd", F.lit(round_no).alias("rounds")
            )
        )
        changing = outcome.where(F.col("_dropped") > 0)
        if changing.isEmpty():
            break
        stats = changing.select(group, *_stats_from_moments(F.col("_mean")))
        active = (
            flagged.where(~F.col("_drop"))
            .join(changing.select(group), group, "left_semi")
            .select(group, "_x", "_n")
            .checkpoint()
        )
    else:
        raise RuntimeError(f"no fixpoint after {max_rounds} rounds")

    result = reduce(DataFrame.unionByName, finished)
    sd = F.col("_sd")
    return starting.join(result, group).select(
        group,
        "rows",
        F.col("_kept").cast("bigint").alias("kept_rows"),
        F.col("rounds").cast("int").alias("rounds"),
        F.col("_mean").alias("mean"),
        sd.alias("stddev"),
        (F.col("_mean") - F.lit(k) * sd).alias("lower"),
        (F.col("_mean") + F.lit(k) * sd).alias("upper"),
    )

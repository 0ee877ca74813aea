"""Data-quality metrics: failures per rule, duplicate surplus, pairs of rules.

All rule counts come from one aggregate over one scan, however many rules there
are. The duplicate surplus needs one hash aggregate on all columns; partial
aggregation keeps a hot group of copies from landing on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.functions.rules import Rule
from txsieve.schema import DUPLICATES_METRIC

_N = "_copies"


def unpivot_metrics(wide: DataFrame, names: list[str], ids: list[str] | None = None) -> DataFrame:
    """Turn one column per metric into (rule_name, failed_record_count) rows."""
    ids = ids or []
    return wide.unpivot(ids, names, "rule_name", "failed_record_count").select(
        *ids, "rule_name", F.col("failed_record_count").cast("bigint").alias("failed_record_count")
    )


def count_if(cond: Column, weight: Column | None = None) -> Column:
    value = F.lit(1) if weight is None else weight
    return F.coalesce(F.sum(F.when(cond, value).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def rule_failure_counts(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per rule: input rows (copies counted) that violate it; 0 when none."""
    wide = df.agg(*[count_if(r.violation).alias(r.name) for r in rules])
    return unpivot_metrics(wide, [r.name for r in rules])


def copy_groups(df: DataFrame) -> DataFrame:
    """One row per set of identical rows (NULL equals NULL), with its size in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_N))


def duplicate_surplus(df: DataFrame) -> DataFrame:
    """The ``duplicate_rows_removed`` row: the sum over copy groups of (size - 1)."""
    wide = copy_groups(df).agg(
        F.coalesce(F.sum(F.col(_N) - 1), F.lit(0)).cast("bigint").alias(DUPLICATES_METRIC)
    )
    return unpivot_metrics(wide, [DUPLICATES_METRIC])


def quality_metrics(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rule failure counts plus the duplicate surplus, from one scan and one shuffle.

    The rows are grouped on all columns first; since every rule is a function of
    the row, a group violates a rule exactly when each of its copies does, so the
    counts are sums of group sizes.
    """
    return quality_metrics_from_groups(copy_groups(df), rules)


def quality_metrics_from_groups(groups: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``quality_metrics`` over the output of ``copy_groups``."""
    n = F.col(_N)
    wide = groups.agg(
        *[count_if(r.violation, n).alias(r.name) for r in rules],
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias(DUPLICATES_METRIC),
    )
    return unpivot_metrics(wide, [r.name for r in rules] + [DUPLICATES_METRIC])


def metrics_per_load(df: DataFrame, rules: tuple[Rule, ...], load_col: str) -> DataFrame:
    """Rule counts and duplicate surplus computed within each load.

    A load is the set of rows sharing ``load_col``. Copy groups nest inside loads
    because the load column is one of the compared columns.
    """
    return metrics_per_load_from_groups(copy_groups(df), rules, load_col)


def metrics_per_load_from_groups(groups: DataFrame, rules: tuple[Rule, ...], load_col: str) -> DataFrame:
    """``metrics_per_load`` over the output of ``copy_groups``."""
    n = F.col(_N)
    wide = groups.groupBy(F.col(load_col).alias("load_ts")).agg(
        *[count_if(r.violation, n).alias(r.name) for r in rules],
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias(DUPLICATES_METRIC),
        F.sum(n).cast("bigint").alias("load_rows"),
    )
    names = [r.name for r in rules] + [DUPLICATES_METRIC]
    return unpivot_metrics(wide, names, ids=["load_ts", "load_rows"]).select(
        "load_ts", "rule_name", "failed_record_count", "load_rows"
    )


def rule_pairs(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows violating both rules of each ordered pair (a, b) with a at or before b."""
    pairs = [(a, b) for i, a in enumerate(rules) for b in rules[i:]]
    cols = [count_if(a.violation & b.violation).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    wide = df.agg(*cols)
    entries = [
        F.struct(
            F.lit(a.name).alias("rule_a"),
            F.lit(b.name).alias("rule_b"),
            F.col(f"p{i}").alias("violating_rows"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*entries)))

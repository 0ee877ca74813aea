"""Split rows into quarantine and clean, and remove exact duplicates.

Quarantine is a filter and needs no shuffle. Deduplication is one hash aggregate
on all columns: Spark combines identical rows map-side before the exchange, so a
group of copies holding a large share of the input costs one row per task in the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsieve.functions.rules import Rule, any_violation, failure_reason
from txsieve.schema import REASON


def annotate(df: DataFrame, rules: tuple[Rule, ...], out: str = REASON) -> DataFrame:
    """Every row, with the ordered, '; '-joined names of the rules it violates."""
    return df.withColumn(out, failure_reason(rules))


def quarantine(df: DataFrame, rules: tuple[Rule, ...], out: str = REASON) -> DataFrame:
    """Rows that violate any rule, copies kept, with their reason text."""
    return df.where(any_violation(rules)).withColumn(out, failure_reason(rules))


def valid_rows(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows that violate no rule, copies kept."""
    return df.where(~any_violation(rules))


def dedup(df: DataFrame, ignore: Sequence[str] = (), keep_min: Sequence[str] = ()) -> DataFrame:
    """One row per set of rows equal in every column (NULL equals NULL).

    Columns in ``ignore`` take no part in the comparison; the kept row carries
    their smallest value (for example the earliest load time). Column order is kept.
    """
    ignored = list(ignore) + [c for c in keep_min if c not in ignore]
    if not ignored:
        return df.dropDuplicates()
    keys = [c for c in df.columns if c not in ignored]
    out = df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in ignored])
    return out.select(*df.columns)


def clean(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Distinct rows that violate no rule, with the input's columns."""
    return dedup(valid_rows(df, rules))


def split(df: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for ``df`` under ``rules``."""
    return clean(df, rules), quarantine(df, rules)

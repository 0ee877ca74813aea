"""Gold reports and other grouped summaries of validated rows.

Each report is one hash aggregate with partial aggregation before the exchange,
so skewed keys (a guest customer, a popular day) cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsieve.functions.rules import Rule, any_violation
from txsieve.schema import REASON

MONEY_SUM = "decimal(20,2)"


def _revenue_aggs():
    return (
        F.sum("transaction_amount").cast(MONEY_SUM).alias("total_revenue"),
        F.count("transaction_id").cast("bigint").alias("transaction_count"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per transaction date (NULL is a group): sum of amounts and count of non-NULL ids."""
    return silver.groupBy("transaction_date").agg(*_revenue_aggs())


def daily_revenue_by_category(silver: DataFrame) -> DataFrame:
    """Per (date, category) pair, categories taken as stored."""
    return silver.groupBy("transaction_date", "product_category").agg(*_revenue_aggs())


def by_reason(quarantined: DataFrame, reason: str = REASON) -> DataFrame:
    """Quarantined rows per full reason text (per combination of violated rules)."""
    return quarantined.groupBy(reason).agg(
        F.count(F.lit(1)).cast("bigint").alias("quarantined_record_count")
    )


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue; ties go to the smaller id.

    The ranking sees one row per customer, after the aggregate; Spark plans the
    top-k as a bounded sort per task followed by a merge of k rows per task.
    """
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_revenue_aggs())
    )
    top = per_customer.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        ).cast("int"),
    )
    return ranked.select("rank", "customer_id", "total_revenue", "transaction_count")


def rating_sentiment_crosstab(scored: DataFrame, label: str) -> DataFrame:
    """Rows per (star_rating, label) pair; NULL is a value of its own."""
    return scored.groupBy("star_rating", label).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def utc_date(ts: F.Column, time_zone: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    if time_zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, time_zone))


def quarantine_rate_by_day(
    scored: DataFrame, rules: tuple[Rule, ...], load_col: str, time_zone: str
) -> DataFrame:
    """Share of rows loaded each UTC day that violate at least one rule."""
    bad = any_violation(rules)
    out = scored.groupBy(utc_date(F.col(load_col), time_zone).alias("load_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loaded_rows"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("quarantined_rows"),
    )
    return out.withColumn(
        "quarantine_share", F.col("quarantined_rows").cast("double") / F.col("loaded_rows")
    )


def late_arrival_by_load(df: DataFrame, load_col: str, time_zone: str, max_lag_days: int = 7) -> DataFrame:
    """Per load: rows, rows whose lag exceeds ``max_lag_days``, and the largest lag.

    The lag is the UTC load date minus the transaction date; NULL dates have none.
    """
    lag = F.datediff(utc_date(F.col(load_col), time_zone), F.col("transaction_date"))
    return df.groupBy(F.col(load_col).alias("load_ts")).agg(
        F.count(F.lit(1)).cast("bigint").alias("load_rows"),
        F.sum(F.when(lag > max_lag_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag"),
    )

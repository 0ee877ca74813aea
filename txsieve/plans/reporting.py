"""Report jobs over validated rows: revenue, reasons, rankings and rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules
from txsieve.operators import reports, validate
from txsieve.plans.common import FLAG_COLUMNS, REASON_SQL, SCORED_FLAGGED_SQL, bronze, clean_scored, scored_bronze
from txsieve.schema import BRONZE_TS, SENTIMENT
from txsieve.session import DEFAULT_AS_OF, session_time_zone

_SILVER_SQL = SCORED_FLAGGED_SQL + f""", silver AS (
  SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad
)
"""


def _silver(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    return clean_scored(spark, root, as_of)


def daily_revenue(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and id count per transaction date over valid, deduplicated rows."""
    return reports.daily_revenue(_silver(spark, root, as_of))


DAILY_REVENUE_SQL = _SILVER_SQL + """SELECT transaction_date,
  CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(count(transaction_id) AS BIGINT) AS transaction_count
FROM silver GROUP BY transaction_date"""


def daily_revenue_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and id count per (date, category as stored) over valid, deduplicated rows."""
    return reports.daily_revenue_by_category(_silver(spark, root, as_of))


DAILY_REVENUE_BY_CATEGORY_SQL = _SILVER_SQL + """SELECT transaction_date, product_category,
  CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(count(transaction_id) AS BIGINT) AS transaction_count
FROM silver GROUP BY transaction_date, product_category"""


def quarantine_by_reason(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined rows per full reason text."""
    df = scored_bronze(spark, root)
    return reports.by_reason(validate.quarantine(df, active_rules(df, as_of)))


QUARANTINE_BY_REASON_SQL = SCORED_FLAGGED_SQL + f"""SELECT {REASON_SQL} AS dq_failure_reason,
  CAST(count(*) AS BIGINT) AS quarantined_record_count
FROM flagged WHERE _bad GROUP BY 1"""


def top_customers_by_revenue(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k customers with the highest validated revenue."""
    return reports.top_customers(_silver(spark, root, as_of), k)


TOP_CUSTOMERS_BY_REVENUE_SQL = _SILVER_SQL + """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id ASC) AS INTEGER) AS rank,
  customer_id, total_revenue, transaction_count
FROM (SELECT customer_id, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_revenue,
        CAST(count(transaction_id) AS BIGINT) AS transaction_count
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
QUALIFY rank <= 10"""


def rating_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (star rating, word-list label) pair, copies counted."""
    return reports.rating_sentiment_crosstab(scored_bronze(spark, root), SENTIMENT)


RATING_SENTIMENT_CROSSTAB_SQL = SCORED_FLAGGED_SQL + """SELECT star_rating, customer_review_sentiment,
  CAST(count(*) AS BIGINT) AS row_count
FROM scored GROUP BY ALL"""


def quarantine_rate_by_day(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each UTC load day's rows that violate at least one rule."""
    df = scored_bronze(spark, root)
    return reports.quarantine_rate_by_day(df, active_rules(df, as_of), BRONZE_TS, session_time_zone(spark))


QUARANTINE_RATE_BY_DAY_SQL = SCORED_FLAGGED_SQL + """SELECT CAST(timezone('UTC', _bronze_insert_ts) AS DATE) AS load_date,
  CAST(count(*) AS BIGINT) AS loaded_rows, CAST(count_if(_bad) AS BIGINT) AS quarantined_rows,
  count_if(_bad) / count(*) AS quarantine_share
FROM flagged GROUP BY 1"""


def late_arrival_by_load(spark: SparkSession, root: str, max_lag_days: int = 7) -> DataFrame:
    """Per load: rows, rows that arrived more than ``max_lag_days`` late, and the largest lag."""
    return reports.late_arrival_by_load(bronze(spark, root), BRONZE_TS, session_time_zone(spark), max_lag_days)


LATE_ARRIVAL_BY_LOAD_SQL = """SELECT _bronze_insert_ts AS load_ts, CAST(count(*) AS BIGINT) AS load_rows,
  CAST(count_if(coalesce(lag > 7, false)) AS BIGINT) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT *, CAST(timezone('UTC', _bronze_insert_ts) AS DATE) - transaction_date AS lag FROM bronze_txn)
GROUP BY 1"""


def customer_cohort_retention(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many of each month's new customers buy in later months, and what they spend.

    Sales are summed per customer and month first, so the search for a customer's first
    month sees at most one row a month, however much an account buys.
    """
    sales = _silver(spark, root, as_of).where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
    monthly = sales.groupBy("customer_id", F.trunc("transaction_date", "month").alias("_month")).agg(
        F.sum("transaction_amount").alias("_amount")
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    months = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_amount").cast(reports.MONEY_SUM).alias("revenue")
    )
    first = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return active.select(
        "cohort_month", "months_since", first.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers", "revenue",
    )


CUSTOMER_COHORT_RETENTION_SQL = _SILVER_SQL + """, sales AS (
  SELECT *, min(date_trunc('month', transaction_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM silver WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM sales GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, date_trunc('month', transaction_date)) AS INTEGER) AS months_since,
  CAST(any_value(n) AS BIGINT) AS cohort_customers, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
  CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS revenue
FROM sales JOIN cohorts USING (cohort) GROUP BY 1, 2"""

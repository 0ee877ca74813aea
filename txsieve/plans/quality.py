"""Data-quality measurement jobs: metrics tables, accounting checks and profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from txsieve.functions.rules import active_rules, any_violation
from txsieve.functions.sentiment import with_sentiment
from txsieve.operators import metrics, reports, validate
from txsieve.plans.common import (
    FLAG_COLUMNS,
    REASON_SQL,
    SCORED_FLAGGED_SQL,
    bronze,
    clean_scored,
    flags_sql,
    scored_bronze,
)
from txsieve.schema import BRONZE_TS
from txsieve.session import DEFAULT_AS_OF

_COPIES = "_copies"


def rule_failure_counts(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows of scored bronze violating each active rule, copies counted."""
    df = scored_bronze(spark, root)
    return metrics.rule_failure_counts(df, active_rules(df, as_of))


_RULE_COUNTS_SELECT = """SELECT 'transaction_id_not_null' AS rule_name, CAST(count_if(_r1) AS BIGINT) AS failed_record_count FROM flagged
UNION ALL SELECT 'transaction_amount_positive', CAST(count_if(_r2) AS BIGINT) FROM flagged
UNION ALL SELECT 'transaction_date_not_future', CAST(count_if(_r3) AS BIGINT) FROM flagged
UNION ALL SELECT 'SEMANTIC_RATING_MISMATCH', CAST(count_if(_r4) AS BIGINT) FROM flagged"""

RULE_FAILURE_COUNTS_SQL = SCORED_FLAGGED_SQL + _RULE_COUNTS_SELECT


def duplicate_surplus(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate_rows_removed metric over bronze as stored."""
    return metrics.duplicate_surplus(bronze(spark, root))


_SURPLUS_SELECT = """SELECT 'duplicate_rows_removed' AS rule_name,
  CAST((SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS BIGINT)
    AS failed_record_count"""

DUPLICATE_SURPLUS_SQL = _SURPLUS_SELECT.format(source="bronze_txn")


def dq_metrics(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Failure count per active rule plus the duplicate surplus, over scored bronze.

    Copies are grouped on the bronze columns first and each distinct row is
    scored once after the shuffle; the label is a function of the row, so the
    groups are the same as when grouping the scored rows.
    """
    groups = with_sentiment(metrics.copy_groups(bronze(spark, root)))
    return metrics.quality_metrics_from_groups(groups, active_rules(groups, as_of))


DQ_METRICS_SQL = (
    SCORED_FLAGGED_SQL
    + _RULE_COUNTS_SELECT
    + "\nUNION ALL "
    + _SURPLUS_SELECT.format(source=f"(SELECT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged)")
)


def dq_metrics_null_scorer(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """dq_metrics when no scorer is available: the label column exists but is NULL."""
    df = with_sentiment(bronze(spark, root), scorer=None)
    return metrics.quality_metrics(df, active_rules(df, as_of))


DQ_METRICS_NULL_SCORER_SQL = (
    "WITH scored AS (SELECT *, CAST(NULL AS VARCHAR) AS customer_review_sentiment FROM bronze_txn),\n"
    + flags_sql()
    + "\n"
    + _RULE_COUNTS_SELECT
    + "\nUNION ALL "
    + _SURPLUS_SELECT.format(source=f"(SELECT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged)")
)


def dq_metrics_per_load(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rule counts and duplicate surplus within each bronze load.

    Copies are grouped on the bronze columns and each distinct row is labelled
    once after the shuffle, as in ``dq_metrics``.
    """
    groups = with_sentiment(metrics.copy_groups(bronze(spark, root)))
    return metrics.metrics_per_load_from_groups(groups, active_rules(groups, as_of), BRONZE_TS)


DQ_METRICS_PER_LOAD_SQL = SCORED_FLAGGED_SQL + f""", per_load AS (
  SELECT _bronze_insert_ts AS load_ts, CAST(count(*) AS BIGINT) AS load_rows,
    CAST(count_if(_r1) AS BIGINT) AS m1, CAST(count_if(_r2) AS BIGINT) AS m2,
    CAST(count_if(_r3) AS BIGINT) AS m3, CAST(count_if(_r4) AS BIGINT) AS m4
  FROM flagged GROUP BY 1
), distinct_rows AS (
  SELECT _bronze_insert_ts AS load_ts, count(*) AS d
  FROM (SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged) GROUP BY 1
), m AS (
  SELECT p.*, CAST(p.load_rows - d.d AS BIGINT) AS m5 FROM per_load p JOIN distinct_rows d USING (load_ts)
)
SELECT load_ts, 'transaction_id_not_null' AS rule_name, m1 AS failed_record_count, load_rows FROM m
UNION ALL SELECT load_ts, 'transaction_amount_positive', m2, load_rows FROM m
UNION ALL SELECT load_ts, 'transaction_date_not_future', m3, load_rows FROM m
UNION ALL SELECT load_ts, 'SEMANTIC_RATING_MISMATCH', m4, load_rows FROM m
UNION ALL SELECT load_ts, 'duplicate_rows_removed', m5, load_rows FROM m"""


def rule_cooccurrence(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows violating each pair of active rules together (a at or before b)."""
    df = scored_bronze(spark, root)
    return metrics.rule_pairs(df, active_rules(df, as_of))


RULE_COOCCURRENCE_SQL = SCORED_FLAGGED_SQL + """SELECT 'transaction_id_not_null' AS rule_a, 'transaction_id_not_null' AS rule_b, CAST(count_if(_r1 AND _r1) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_id_not_null' AS rule_a, 'transaction_amount_positive' AS rule_b, CAST(count_if(_r1 AND _r2) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_id_not_null' AS rule_a, 'transaction_date_not_future' AS rule_b, CAST(count_if(_r1 AND _r3) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_id_not_null' AS rule_a, 'SEMANTIC_RATING_MISMATCH' AS rule_b, CAST(count_if(_r1 AND _r4) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_amount_positive' AS rule_a, 'transaction_amount_positive' AS rule_b, CAST(count_if(_r2 AND _r2) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_amount_positive' AS rule_a, 'transaction_date_not_future' AS rule_b, CAST(count_if(_r2 AND _r3) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_amount_positive' AS rule_a, 'SEMANTIC_RATING_MISMATCH' AS rule_b, CAST(count_if(_r2 AND _r4) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_date_not_future' AS rule_a, 'transaction_date_not_future' AS rule_b, CAST(count_if(_r3 AND _r3) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'transaction_date_not_future' AS rule_a, 'SEMANTIC_RATING_MISMATCH' AS rule_b, CAST(count_if(_r3 AND _r4) AS BIGINT) AS violating_rows FROM flagged
UNION ALL SELECT 'SEMANTIC_RATING_MISMATCH' AS rule_a, 'SEMANTIC_RATING_MISMATCH' AS rule_b, CAST(count_if(_r4 AND _r4) AS BIGINT) AS violating_rows FROM flagged"""


def _row_accounting(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """Per copy group of bronze: its size and whether it is valid.

    One shuffle on the bronze columns; each distinct row is scored once, after it.
    """
    groups = with_sentiment(metrics.copy_groups(bronze(spark, root)))
    return groups.withColumn("_valid", ~any_violation(active_rules(groups, as_of)))


def duplicates_really_removed(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Valid rows, distinct valid rows, and the copies deduplication removes."""
    groups = _row_accounting(spark, root, as_of)
    valid = F.col("_valid")
    out = groups.agg(
        F.coalesce(F.sum(F.when(valid, F.col(_COPIES))), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("silver_rows"),
    )
    return out.withColumn("copies_removed", F.col("valid_rows") - F.col("silver_rows"))


DUPLICATES_REALLY_REMOVED_SQL = SCORED_FLAGGED_SQL + """SELECT valid_rows, silver_rows, valid_rows - silver_rows AS copies_removed
FROM (SELECT CAST(count(*) AS BIGINT) AS valid_rows FROM flagged WHERE NOT _bad),
     (SELECT CAST(count(*) AS BIGINT) AS silver_rows
      FROM (SELECT DISTINCT * EXCLUDE (_r1, _r2, _r3, _r4, _bad) FROM flagged WHERE NOT _bad))"""


def input_accounting_check(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Input rows = silver + quarantine + removed copies of valid rows, from one aggregation."""
    groups = _row_accounting(spark, root, as_of)
    valid, n = F.col("_valid"), F.col(_COPIES)
    out = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("silver_rows"),
        F.coalesce(F.sum(F.when(~valid, n)), F.lit(0)).cast("bigint").alias("quarantine_rows"),
        F.coalesce(F.sum(F.when(valid, n - 1)), F.lit(0)).cast("bigint").alias("copies_removed"),
    )
    return out.withColumn(
        "balanced",
        F.col("input_rows")
        == F.col("silver_rows") + F.col("quarantine_rows") + F.col("copies_removed"),
    )


INPUT_ACCOUNTING_CHECK_SQL = SCORED_FLAGGED_SQL + """SELECT input_rows, silver_rows, quarantine_rows,
  valid_rows - silver_rows AS copies_removed,
  input_rows = silver_rows + quarantine_rows + (valid_rows - silver_rows) AS balanced
FROM (SELECT CAST(count(*) AS BIGINT) AS input_rows, CAST(count_if(_bad) AS BIGINT) AS quarantine_rows,
             CAST(count_if(NOT _bad) AS BIGINT) AS valid_rows FROM flagged),
     (SELECT CAST(count(*) AS BIGINT) AS silver_rows
      FROM (SELECT DISTINCT * EXCLUDE (_r1, _r2, _r3, _r4, _bad) FROM flagged WHERE NOT _bad))"""


def revenue_reconciliation_check(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Reports against their sources: daily revenue vs silver, reasons vs quarantine.

    The report totals are aggregated from the report frames themselves; the other
    side is attached as scalar subqueries, so no frames are cross-joined.
    """
    df = scored_bronze(spark, root)
    rules = active_rules(df, as_of)
    silver = clean_scored(spark, root, as_of)
    quarantined = validate.quarantine(df, rules)
    daily = reports.daily_revenue(silver)
    reasons = reports.by_reason(quarantined)
    silver_revenue = silver.agg(F.sum("transaction_amount").cast("decimal(20,2)")).scalar()
    silver_ids = silver.agg(F.count("transaction_id")).scalar()
    reason_total = reasons.agg(F.sum("quarantined_record_count")).scalar()
    quarantine_rows = quarantined.agg(F.count(F.lit(1))).scalar()
    out = daily.agg(
        F.sum("total_revenue").cast("decimal(20,2)").alias("report_revenue"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("report_count"),
    ).select(
        "report_revenue",
        silver_revenue.alias("silver_revenue"),
        "report_count",
        F.coalesce(silver_ids, F.lit(0)).cast("bigint").alias("silver_ids"),
        F.coalesce(reason_total, F.lit(0)).cast("bigint").alias("reason_total"),
        F.coalesce(quarantine_rows, F.lit(0)).cast("bigint").alias("quarantine_rows"),
    )
    return out.withColumn(
        "matches",
        F.col("report_revenue").eqNullSafe(F.col("silver_revenue"))
        & (F.col("report_count") == F.col("silver_ids"))
        & (F.col("reason_total") == F.col("quarantine_rows")),
    )


REVENUE_RECONCILIATION_CHECK_SQL = SCORED_FLAGGED_SQL + f""", silver AS (
  SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad
), daily AS (
  SELECT transaction_date, sum(transaction_amount) AS total_revenue, count(transaction_id) AS transaction_count
  FROM silver GROUP BY transaction_date
), reasons AS (
  SELECT {REASON_SQL} AS reason, count(*) AS n FROM flagged WHERE _bad GROUP BY 1
), t AS (
  SELECT
    (SELECT CAST(sum(total_revenue) AS DECIMAL(20,2)) FROM daily) AS report_revenue,
    (SELECT CAST(sum(transaction_amount) AS DECIMAL(20,2)) FROM silver) AS silver_revenue,
    (SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT) FROM daily) AS report_count,
    (SELECT CAST(count(transaction_id) AS BIGINT) FROM silver) AS silver_ids,
    (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM reasons) AS reason_total,
    (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE _bad) AS quarantine_rows
)
SELECT *, report_revenue IS NOT DISTINCT FROM silver_revenue AND report_count = silver_ids
  AND reason_total = quarantine_rows AS matches
FROM t"""


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze column: rows, NULLs, blank strings (strings only) and distinct values.

    Each row is unpivoted into (column, value) pairs, and the pairs are counted
    with partial aggregation, so the exchange carries at most one row per distinct
    value per task; a second, small aggregate folds the counts per column.
    """
    df = bronze(spark, root)
    fields = df.schema.fields
    entries = []
    for f in fields:
        # The text of a time can be the same for two times, when clocks are set back.
        is_time = isinstance(f.dataType, TimestampType)
        value = (F.unix_micros(f.name) if is_time else F.col(f.name)).cast("string")
        is_string = isinstance(f.dataType, StringType)
        blank = (F.length(F.trim(F.col(f.name))) == 0) if is_string else F.lit(None).cast("boolean")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                value.alias("value"),
                F.lit(is_string).alias("is_string"),
                blank.alias("blank"),
            )
        )
    pairs = df.select(F.inline(F.array(*entries)))
    counted = pairs.groupBy("column_name", "value", "is_string", "blank").agg(
        F.count(F.lit(1)).alias("n")
    )
    n = F.col("n")
    out = counted.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).cast("bigint").alias("null_count"),
        F.when(
            F.max("is_string"),
            F.coalesce(F.sum(F.when(F.col("blank"), n)), F.lit(0)),
        ).cast("bigint").alias("blank_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    return out


def _profile_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_string in columns:
        blank = (
            f"CAST(count_if(length(trim({name})) = 0) AS BIGINT)" if is_string else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS null_count, {blank} AS blank_count, "
            f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_count FROM bronze_txn"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql(
    [
        ("transaction_id", True), ("customer_id", True), ("product_category", True),
        ("transaction_amount", False), ("transaction_date", False), ("payment_method", True),
        ("customer_review", True), ("star_rating", False), ("_bronze_insert_ts", False),
        ("promo_code", True),
    ]
)


def conflicting_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids seen with two or more different value sets over the eight record fields."""
    df = bronze(spark, root).where(F.col("transaction_id").isNotNull())
    fields = df.columns[:8]
    variants = df.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(BRONZE_TS).alias("first_load"),
        F.max(BRONZE_TS).alias("last_load"),
    )
    per_id = variants.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("variant_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return per_id.where(F.col("variant_count") >= 2)


CONFLICTING_TRANSACTION_IDS_SQL = """SELECT transaction_id, CAST(sum(n) AS BIGINT) AS row_count,
  CAST(count(*) AS BIGINT) AS variant_count, min(first_load) AS first_load, max(last_load) AS last_load
FROM (SELECT transaction_id, customer_id, product_category, transaction_amount, transaction_date,
             payment_method, customer_review, star_rating, count(*) AS n,
             min(_bronze_insert_ts) AS first_load, max(_bronze_insert_ts) AS last_load
      FROM bronze_txn WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id HAVING count(*) >= 2"""


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category and payment-method values that differ from their usual spelling.

    Values are grouped by their trimmed, lower-cased form; within a group the most
    frequent stored value (ties to the larger text) is the usual spelling. Each
    other stored value is listed with its row count. Two small aggregates with
    partial aggregation; no value list is collected to the driver.
    """
    df = bronze(spark, root)
    pairs = df.select(
        F.inline(
            F.array(
                F.struct(F.lit("product_category").alias("column_name"), F.col("product_category").alias("value")),
                F.struct(F.lit("payment_method").alias("column_name"), F.col("payment_method").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull())
    counted = (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_key", F.lower(F.trim(F.col("value"))))
    )
    usual = counted.groupBy("column_name", "_key").agg(
        F.max(F.struct("row_count", "value")).getField("value").alias("usual_value")
    )
    out = counted.join(usual, ["column_name", "_key"])
    return out.where(F.col("value") != F.col("usual_value")).select(
        "column_name", "value", "usual_value", F.col("row_count").cast("bigint").alias("row_count")
    )


SPELLING_VARIANTS_SQL = """WITH pairs AS (
  SELECT 'product_category' AS column_name, product_category AS value FROM bronze_txn WHERE product_category IS NOT NULL
  UNION ALL SELECT 'payment_method', payment_method FROM bronze_txn WHERE payment_method IS NOT NULL
), counted AS (
  SELECT column_name, value, count(*) AS row_count FROM pairs GROUP BY ALL
), ranked AS (
  SELECT *, first_value(value) OVER (PARTITION BY column_name, lower(trim(value)) ORDER BY row_count DESC, value DESC) AS usual_value
  FROM counted
)
SELECT column_name, value, usual_value, CAST(row_count AS BIGINT) AS row_count FROM ranked WHERE value <> usual_value"""


def quarantine_by_rule_and_month(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows violating each active rule per transaction month (NULL dates form a month
    of their own), copies counted, to see whether a defect is growing or fading.

    One aggregate per month with a conditional count per rule, then an unpivot.
    """
    df = scored_bronze(spark, root)
    rules = active_rules(df, as_of)
    month = F.date_trunc("month", F.col("transaction_date")).cast("date").alias("month")
    wide = df.groupBy(month).agg(*[metrics.count_if(r.violation).alias(r.name) for r in rules])
    long = wide.unpivot(["month"], [r.name for r in rules], "rule_name", "violating_rows")
    return long.select("month", "rule_name", F.col("violating_rows").cast("bigint").alias("violating_rows"))


QUARANTINE_BY_RULE_AND_MONTH_SQL = SCORED_FLAGGED_SQL + """, m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    count_if(_r1) AS a, count_if(_r2) AS b, count_if(_r3) AS c, count_if(_r4) AS d
  FROM flagged GROUP BY 1
)
SELECT month, 'transaction_id_not_null' AS rule_name, CAST(a AS BIGINT) AS violating_rows FROM m
UNION ALL SELECT month, 'transaction_amount_positive', CAST(b AS BIGINT) FROM m
UNION ALL SELECT month, 'transaction_date_not_future', CAST(c AS BIGINT) FROM m
UNION ALL SELECT month, 'SEMANTIC_RATING_MISMATCH', CAST(d AS BIGINT) FROM m"""


def rule_failures_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows and rule violations per product category as stored (NULL is a category),
    copies counted, to see which feeds carry which defects.

    One aggregate per category with a conditional count per rule, then an unpivot.
    """
    df = scored_bronze(spark, root)
    rules = active_rules(df, as_of)
    wide = df.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[metrics.count_if(r.violation).alias(r.name) for r in rules],
    )
    long = wide.unpivot(["product_category", "_rows"], [r.name for r in rules], "rule_name", "violating_rows")
    return long.select(
        "product_category",
        F.col("_rows").alias("category_rows"),
        "rule_name",
        F.col("violating_rows").cast("bigint").alias("violating_rows"),
    )


RULE_FAILURES_BY_CATEGORY_SQL = SCORED_FLAGGED_SQL + """, c AS (
  SELECT product_category, CAST(count(*) AS BIGINT) AS n,
    count_if(_r1) AS a, count_if(_r2) AS b, count_if(_r3) AS c3, count_if(_r4) AS d
  FROM flagged GROUP BY 1
)
SELECT product_category, n AS category_rows, 'transaction_id_not_null' AS rule_name, CAST(a AS BIGINT) AS violating_rows FROM c
UNION ALL SELECT product_category, n, 'transaction_amount_positive', CAST(b AS BIGINT) FROM c
UNION ALL SELECT product_category, n, 'transaction_date_not_future', CAST(c3 AS BIGINT) FROM c
UNION ALL SELECT product_category, n, 'SEMANTIC_RATING_MISMATCH', CAST(d AS BIGINT) FROM c"""

"""Jobs that trace defects to where they come from: landing files and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules, failure_reason
from txsieve.functions.sentiment import with_sentiment
from txsieve.plans.common import REASON_SQL, SCORED_FLAGGED_SQL, flags_sql, read_table, scored_bronze, scored_sql
from txsieve.plans.loading import records_sql
from txsieve.schema import REASON, TRANSACTION_COLUMNS
from txsieve.session import DEFAULT_AS_OF
from txsieve.sources import landing


def landing_file_outcome(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What became of each delivered file's records: silver, copy, quarantine or rejected.

    Takes the landing files and the resent ones as one load into an empty bronze.
    """
    lines = read_table(spark, root, "landing_csv").unionByName(read_table(spark, root, "resent_csv"))
    return file_outcomes(lines, as_of)


def file_outcomes(lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Records per file, outcome and failure reason; the counts of a file sum to its records.

    Of equal valid records the one in the file with the first name is kept, the others are
    copies. Only that choice compares whole records. Copies are what's left of a file's
    valid records, so records are never joined with each other.
    """
    scored = with_sentiment(landing.parse_records(lines))
    is_record = F.col("line_no") > 1
    judged = scored.withColumn(REASON, failure_reason(active_rules(scored, as_of)))
    bad = is_record & F.col("_malformed")
    # One small row per file, kind of line and reason: everything but the copies.
    counts = judged.groupBy(
        "file_name", F.when(is_record & ~F.col("_malformed"), F.col(REASON)).alias(REASON)
    ).agg(F.sum(is_record.cast("bigint")).alias("_records"), F.sum(bad.cast("bigint")).alias("_malformed"))
    files = counts.groupBy("file_name").agg(
        F.sum("_records").alias("_records"),
        (F.sum("_malformed") > 0).alias("_refused"),
        F.coalesce(F.sum(F.when(F.col(REASON) == "", F.col("_records"))), F.lit(0)).alias("_valid"),
    )
    refused = files.where("_refused").select("file_name")
    valid = judged.where(is_record & ~F.col("_malformed") & (F.col(REASON) == ""))
    kept = (
        valid.join(refused, "file_name", "left_anti")
        .groupBy(*TRANSACTION_COLUMNS).agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("_silver"))
    )
    silver = F.coalesce("_silver", F.lit(0))
    per_file = files.join(kept, "file_name", "left").select(
        "file_name",
        F.when(F.col("_refused"), 0).otherwise(silver).alias("silver"),
        F.when(F.col("_refused"), 0).otherwise(F.col("_valid") - silver).alias("copy"),
        F.when(F.col("_refused"), F.col("_records")).otherwise(0).alias("rejected"),
    )
    fixed = per_file.unpivot("file_name", ["silver", "copy", "rejected"], "outcome", "record_count").select(
        "file_name", "outcome", F.lit("").alias(REASON), F.col("record_count").cast("bigint").alias("record_count")
    )
    quarantined = counts.where(F.col(REASON) != "").join(refused, "file_name", "left_anti").select(
        "file_name", F.lit("quarantine").alias("outcome"), REASON, F.col("_records").cast("bigint").alias("record_count")
    )
    return fixed.unionByName(quarantined)


LANDING_FILE_OUTCOME_SQL = f"""WITH delivered AS (SELECT * FROM landing_csv UNION ALL BY NAME SELECT * FROM resent_csv),
{records_sql('delivered')},
files AS (
  SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS records,
    count(*) FILTER (WHERE line_no > 1 AND bad) > 0 AS refused
  FROM checked GROUP BY file_name
),
loaded AS (
  SELECT file_name, t[1] AS transaction_id, t[2] AS customer_id, t[3] AS product_category,
    TRY_CAST(t[4] AS DECIMAL(10,2)) AS transaction_amount,
    CAST(TRY_STRPTIME(t[5], '%Y-%m-%d') AS DATE) AS transaction_date,
    t[6] AS payment_method, t[7] AS customer_review, TRY_CAST(t[8] AS INTEGER) AS star_rating
  FROM checked WHERE line_no > 1 AND file_name IN (SELECT file_name FROM files WHERE NOT refused)
),
{scored_sql('loaded')},
{flags_sql()},
outcomes AS (
  SELECT file_name, CASE WHEN _bad THEN 'quarantine'
      WHEN row_number() OVER (PARTITION BY _bad, {', '.join(TRANSACTION_COLUMNS)} ORDER BY file_name) = 1
      THEN 'silver' ELSE 'copy' END AS outcome,
    CASE WHEN _bad THEN {REASON_SQL} ELSE '' END AS dq_failure_reason
  FROM flagged
  UNION ALL SELECT c.file_name, 'rejected', '' FROM checked c JOIN files f USING (file_name)
  WHERE f.refused AND c.line_no > 1
),
counted AS (SELECT file_name, outcome, dq_failure_reason, CAST(count(*) AS BIGINT) AS record_count FROM outcomes GROUP BY ALL)
SELECT * FROM counted
UNION ALL SELECT file_name, outcome, '', CAST(0 AS BIGINT)
FROM files CROSS JOIN (VALUES ('silver'), ('copy'), ('rejected')) AS o(outcome)
WHERE (file_name, outcome) NOT IN (SELECT (file_name, outcome) FROM counted)"""


def customer_quality_profile(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: rows, quarantined share and the most frequent failure reason.

    Rows are first counted per customer and reason, so an account with a large share of
    all rows costs a few partial rows a task. Of equally frequent reasons the first in
    code-point order counts.
    """
    scored = scored_bronze(spark, root)
    reasons = scored.groupBy("customer_id", failure_reason(active_rules(scored, as_of)).alias("_reason")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    failed = F.col("_reason") != ""
    per_customer = reasons.groupBy("customer_id").agg(
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(failed, F.col("_rows"))), F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.min(F.when(failed, F.struct((-F.col("_rows")).alias("n"), F.col("_reason").alias("reason")))).alias("_top"),
    )
    return per_customer.select(
        "customer_id",
        "total_rows",
        "quarantined_rows",
        (F.col("quarantined_rows").cast("double") / F.col("total_rows")).alias("quarantined_share"),
        F.col("_top.reason").alias("top_reason"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_reason_rows"),
    )


CUSTOMER_QUALITY_PROFILE_SQL = SCORED_FLAGGED_SQL + f""", reasons AS (
  SELECT customer_id, CASE WHEN _bad THEN {REASON_SQL} END AS reason, count(*) AS n FROM flagged GROUP BY ALL
), top AS (
  SELECT customer_id, reason, n FROM reasons WHERE reason IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, reason) = 1
), totals AS (
  SELECT customer_id, count(*) AS total_rows, count_if(_bad) AS quarantined_rows FROM flagged GROUP BY customer_id
)
SELECT c.customer_id, CAST(total_rows AS BIGINT) AS total_rows, CAST(quarantined_rows AS BIGINT) AS quarantined_rows,
  quarantined_rows / total_rows AS quarantined_share, reason AS top_reason, CAST(coalesce(n, 0) AS BIGINT) AS top_reason_rows
FROM totals c LEFT JOIN top t ON t.customer_id IS NOT DISTINCT FROM c.customer_id"""

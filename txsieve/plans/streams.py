"""Streaming jobs run over the stored tables until every file is processed.

Each job streams the table under ``root`` into fresh tables in the shared
checkpoint folder and returns the final result, read back. Re-running a job on
the same checkpoint and output folders resumes where it stopped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txsieve.plans.common import SCORED_FLAGGED_SQL, FLAG_COLUMNS
from txsieve.plans.quality import DQ_METRICS_SQL
from txsieve.plans.reporting import QUARANTINE_BY_REASON_SQL
from txsieve.plans.validation import CLEAN_ROWS_SQL
from txsieve.session import DEFAULT_AS_OF, fresh_dir, table_path
from txsieve.sources import tables
from txsieve.streaming import jobs


def bronze_stream_silver(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Silver rows emitted by streaming bronze loads (quarantine is written alongside)."""
    work = fresh_dir(spark, "stream-silver")
    jobs.stream_silver(
        spark, table_path(root, "bronze_txn"), f"{work}/silver", f"{work}/quarantine", f"{work}/_checkpoints", as_of
    )
    return spark.read.parquet(f"{work}/silver")


BRONZE_STREAM_SILVER_SQL = CLEAN_ROWS_SQL


def stream_dq_metrics(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """dq_metrics kept up to date over streamed bronze loads; the final table."""
    work = fresh_dir(spark, "stream-metrics")
    jobs.stream_metrics(spark, table_path(root, "bronze_txn"), f"{work}/dq_metrics", f"{work}/_checkpoint", as_of)
    return tables.read_table(spark, f"{work}/dq_metrics")


STREAM_DQ_METRICS_SQL = DQ_METRICS_SQL


def stream_quarantine_by_reason(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine-by-reason counts kept up to date over streamed loads; the final table."""
    work = fresh_dir(spark, "stream-reasons")
    jobs.stream_reason_counts(spark, table_path(root, "bronze_txn"), f"{work}/by_reason", f"{work}/_checkpoint", as_of)
    return tables.read_table(spark, f"{work}/by_reason")


STREAM_QUARANTINE_BY_REASON_SQL = QUARANTINE_BY_REASON_SQL


def stream_load_quality_alerts(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, threshold: float = 0.10
) -> DataFrame:
    """One alert per arriving load whose quarantined share is above ``threshold``."""
    work = fresh_dir(spark, "stream-alerts")
    jobs.stream_load_alerts(spark, table_path(root, "bronze_txn"), f"{work}/load_counts", f"{work}/_checkpoint", as_of)
    return jobs.load_alerts(spark, f"{work}/load_counts", threshold)


STREAM_LOAD_QUALITY_ALERTS_SQL = SCORED_FLAGGED_SQL + """SELECT load_ts, load_rows, quarantined_rows, share
FROM (SELECT _bronze_insert_ts AS load_ts, CAST(count(*) AS BIGINT) AS load_rows,
        CAST(count_if(_bad) AS BIGINT) AS quarantined_rows, count_if(_bad) / count(*) AS share
      FROM flagged GROUP BY 1)
WHERE share > 0.10"""


def stream_daily_revenue_watermark(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, delay_days: int = 7
) -> DataFrame:
    """Daily revenue over streamed loads, with late rows dropped behind the watermark."""
    work = fresh_dir(spark, "stream-revenue")
    jobs.stream_watermarked_revenue(
        spark, table_path(root, "bronze_txn"), f"{work}/partials", f"{work}/_checkpoint", as_of, delay_days
    )
    return jobs.watermarked_revenue_result(spark, f"{work}/partials")


STREAM_DAILY_REVENUE_WATERMARK_SQL = SCORED_FLAGGED_SQL + f""", valid AS (
  SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad
), loads AS (
  SELECT _bronze_insert_ts AS load_ts,
    max(max(transaction_date)) OVER (ORDER BY _bronze_insert_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM valid GROUP BY 1
), judged AS (
  SELECT v.*, v.transaction_date IS NULL OR coalesce(v.transaction_date < l.prior_max - 7, false) AS late
  FROM valid v JOIN loads l ON v._bronze_insert_ts = l.load_ts
)
SELECT transaction_date,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE NOT late), 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(count(transaction_id) FILTER (WHERE NOT late) AS BIGINT) AS transaction_count,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_dropped
FROM judged WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""


def landing_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows appended by streaming the landing files; rejected files are recorded."""
    work = fresh_dir(spark, "stream-landing")
    jobs.stream_landing_ingest(
        spark, table_path(root, "landing_csv"), f"{work}/bronze", f"{work}/rejected", f"{work}/_checkpoint"
    )
    return spark.read.parquet(f"{work}/bronze").drop("batch")

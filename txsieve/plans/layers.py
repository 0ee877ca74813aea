"""Layer jobs over the stored bronze table: silver promotion, gold reports and
incremental silver. Each run writes its tables under a fresh folder in the shared
checkpoint location and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.plans.common import FLAG_COLUMNS, SCORED_FLAGGED_SQL, bronze
from txsieve.plans.stages import Layout, build_gold, merge_new_loads, promote
from txsieve.schema import BRONZE_TS
from txsieve.session import DEFAULT_AS_OF, DEFAULT_RUN_TS, fresh_dir
from txsieve.sources import tables

DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
DEFAULT_RUN_TS2 = datetime(2026, 1, 1, 12, 0, 0, tzinfo=timezone.utc)


def silver_promote(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Promote all of bronze: writes silver, quarantine and dq_metrics; returns silver."""
    layout = Layout(fresh_dir(spark, "silver-promote"))
    promote(bronze(spark, root), layout, as_of, run_ts)
    return tables.read_table(spark, layout.silver)


SILVER_PROMOTE_SQL = SCORED_FLAGGED_SQL + f"""SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}),
  TIMESTAMPTZ '{DEFAULT_RUN_TS.isoformat()}' AS _silver_processed_ts
FROM flagged WHERE NOT _bad"""


def gold_reports(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Promote bronze, then replace both reports; returns the daily revenue report."""
    layout = Layout(fresh_dir(spark, "gold-reports"))
    promote(bronze(spark, root), layout, as_of, run_ts)
    build_gold(spark, layout)
    return tables.read_table(spark, layout.daily_revenue)


GOLD_REPORTS_SQL = SCORED_FLAGGED_SQL + f""", silver AS (
  SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad
)
SELECT transaction_date, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(count(transaction_id) AS BIGINT) AS transaction_count
FROM silver GROUP BY transaction_date"""


def silver_incremental_merge(
    spark: SparkSession,
    root: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    as_of: date = DEFAULT_AS_OF,
    run_ts1: datetime = DEFAULT_RUN_TS,
    run_ts2: datetime = DEFAULT_RUN_TS2,
) -> DataFrame:
    """Silver from the loads before ``cutoff``, then the later loads merged in; returns silver."""
    layout = Layout(fresh_dir(spark, "silver-merge"))
    rows = bronze(spark, root)
    before = F.col(BRONZE_TS) < F.lit(cutoff)
    promote(rows.where(before), layout, as_of, run_ts1)
    merge_new_loads(rows.where(~before), layout, as_of, run_ts=run_ts2)
    return tables.read_table(spark, layout.silver)


SILVER_INCREMENTAL_MERGE_SQL = SCORED_FLAGGED_SQL + f"""SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}),
  CASE WHEN _bronze_insert_ts < TIMESTAMPTZ '{DEFAULT_CUTOFF.isoformat()}'
       THEN TIMESTAMPTZ '{DEFAULT_RUN_TS.isoformat()}'
       ELSE TIMESTAMPTZ '{DEFAULT_RUN_TS2.isoformat()}' END AS _silver_processed_ts
FROM flagged WHERE NOT _bad"""

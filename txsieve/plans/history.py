"""Jobs that follow transactions through time: when loads reached silver, how published
revenue was restated, which version of a transaction is current, and which quarantined
rows a later load put right.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules
from txsieve.functions.sentiment import with_sentiment
from txsieve.operators import validate
from txsieve.operators.asof import next_at_or_after
from txsieve.operators.reports import MONEY_SUM
from txsieve.plans.common import FLAG_COLUMNS, REASON_SQL, SCORED_FLAGGED_SQL, bronze, clean_scored, read_table
from txsieve.schema import BRONZE_TS, TRANSACTION_COLUMNS
from txsieve.session import DEFAULT_AS_OF


def successful_runs(spark: SparkSession, root: str) -> DataFrame:
    """Start times of the silver runs whose status is exactly 'succeeded', each once."""
    runs = read_table(spark, root, "silver_runs")
    return runs.where(F.col("status") == "succeeded").select("run_ts").distinct()


_RUNS_SQL = "runs AS (SELECT DISTINCT run_ts FROM silver_runs WHERE status = 'succeeded')"


# --- loads and runs -----------------------------------------------------------------

def silver_freshness_by_load(spark: SparkSession, root: str) -> DataFrame:
    """How long each bronze load waited for the silver run that promoted it.

    A run reads what bronze holds when it starts, so the first successful run that
    starts at or after the load promotes it, whichever run finishes first. Loads that no
    run has followed have NULL in both columns.
    """
    loads = bronze(spark, root).select(F.col(BRONZE_TS).alias("load_ts"))
    promoted = next_at_or_after(loads, successful_runs(spark, root), "promoted_ts")
    waited = F.unix_micros("promoted_ts") - F.unix_micros("load_ts")
    return promoted.withColumn("delay_seconds", F.floor(waited / 1_000_000).cast("bigint"))


SILVER_FRESHNESS_BY_LOAD_SQL = f"""WITH {_RUNS_SQL},
promoted AS (
  SELECT load_ts, (SELECT min(run_ts) FROM runs WHERE run_ts >= load_ts) AS promoted_ts
  FROM (SELECT DISTINCT _bronze_insert_ts AS load_ts FROM bronze_txn)
)
SELECT load_ts, promoted_ts,
  CAST((epoch_us(promoted_ts) - epoch_us(load_ts)) // 1000000 AS BIGINT) AS delay_seconds
FROM promoted"""


def daily_revenue_restatement(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How each day's published revenue changed as later silver runs took in more loads.

    Every distinct valid row belongs to the first run that saw it. The revenue that each
    run added to a date is all that's needed: its first report is what its first run
    added, its last one the sum, and since valid amounts are positive, each further run
    that added something restated it. So one pass gives the reports of all runs.
    """
    per_load = clean_scored(spark, root, as_of).groupBy(BRONZE_TS, "transaction_date").agg(
        F.sum("transaction_amount").alias("_amount")
    )
    loads = bronze(spark, root).select(BRONZE_TS)
    seen = next_at_or_after(loads, successful_runs(spark, root), "run_ts").where(F.col("run_ts").isNotNull())
    added = per_load.join(seen, BRONZE_TS).groupBy("transaction_date", "run_ts").agg(
        F.sum("_amount").cast(MONEY_SUM).alias("_added")
    )
    return added.groupBy("transaction_date").agg(
        F.min("run_ts").alias("first_run_ts"),
        F.min_by("_added", "run_ts").alias("first_revenue"),
        F.sum("_added").cast(MONEY_SUM).alias("final_revenue"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("restatements"),
    )


# States each run's whole report, then compares neighbouring ones.
DAILY_REVENUE_RESTATEMENT_SQL = SCORED_FLAGGED_SQL + f""", {_RUNS_SQL},
silver AS (SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad),
per_load AS (
  SELECT transaction_date, _bronze_insert_ts AS load_ts, sum(transaction_amount) AS amount FROM silver GROUP BY ALL
),
reports AS (
  SELECT transaction_date, run_ts, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
  FROM per_load JOIN runs ON load_ts <= run_ts GROUP BY ALL
),
changes AS (
  SELECT *, revenue <> lag(revenue) OVER (PARTITION BY transaction_date ORDER BY run_ts) AS restated FROM reports
)
SELECT transaction_date, min(run_ts) AS first_run_ts, arg_min(revenue, run_ts) AS first_revenue,
  arg_max(revenue, run_ts) AS final_revenue, CAST(count_if(coalesce(restated, false)) AS BIGINT) AS restatements
FROM changes GROUP BY transaction_date"""


# --- versions of a transaction ------------------------------------------------------

def names_transaction(transaction_id: Column) -> Column:
    """True for an id that is neither NULL, empty nor all spaces: it can tell a transaction."""
    return F.coalesce(F.length(F.trim(transaction_id)) > 0, F.lit(False))


def silver_current_version(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The transactions as last corrected: per id, the valid version that was loaded latest.

    Rows with equal record fields are one version, as old as its earliest load. Versions
    that share the latest time all stay, and so do all versions under a blank id. The
    latest time per id comes from an aggregate that is joined back, so that an id with
    many versions costs one partial row a task, and its rows can be split.
    """
    rows = bronze(spark, root)
    scored = with_sentiment(rows)
    valid = validate.valid_rows(scored, active_rules(scored, as_of))
    versions = valid.groupBy(*TRANSACTION_COLUMNS).agg(F.min(BRONZE_TS).alias("version_ts"))
    named = names_transaction(F.col("transaction_id"))
    latest = versions.where(named).groupBy("transaction_id").agg(F.max("version_ts").alias("version_ts"))
    current = versions.where(named).join(latest, ["transaction_id", "version_ts"], "left_semi")
    return current.unionByName(versions.where(~named)).select(*TRANSACTION_COLUMNS, "version_ts")


SILVER_CURRENT_VERSION_SQL = SCORED_FLAGGED_SQL + f""", versions AS (
  SELECT {', '.join(TRANSACTION_COLUMNS)}, min(_bronze_insert_ts) AS version_ts
  FROM flagged WHERE NOT _bad GROUP BY ALL
)
SELECT * FROM versions
QUALIFY trim(transaction_id, ' ') = '' OR version_ts = max(version_ts) OVER (PARTITION BY transaction_id)"""


def quarantine_resolution(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined rows, with the time of the next load that held a valid row of the same id.

    ``resolved_ts`` is NULL for open cases. Blank ids tell no transaction: their rows are
    always open and take no part in the search. The search sees one row per id and load,
    so no task gathers the copies of an id.
    """
    scored = with_sentiment(bronze(spark, root))
    rules = active_rules(scored, as_of)
    quarantined = validate.quarantine(scored, rules)
    return resolutions(quarantined, validate.valid_rows(scored, rules))


def resolutions(quarantined: DataFrame, valid: DataFrame) -> DataFrame:
    """``quarantined`` with ``resolved_ts`` looked up in the load times of ``valid`` rows."""
    named = names_transaction(F.col("transaction_id"))
    key = ["transaction_id", BRONZE_TS]
    seen = quarantined.where(named).select(*key, F.lit(False).alias("_valid")).unionByName(
        valid.where(named).select(*key, F.lit(True).alias("_valid"))
    )
    # Latest first, so that the frame grows by a row and is never summed up anew.
    later = (
        Window.partitionBy("transaction_id").orderBy(F.col(BRONZE_TS).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    times = seen.groupBy(*key).agg(F.max("_valid").alias("_valid"), F.max(~F.col("_valid")).alias("_open"))
    next_valid = times.withColumn("resolved_ts", F.min(F.when(F.col("_valid"), F.col(BRONZE_TS))).over(later))
    solved = next_valid.where(F.col("_open") & F.col("resolved_ts").isNotNull()).select(*key, "resolved_ts")
    blank = quarantined.where(~named).withColumn("resolved_ts", F.lit(None).cast("timestamp"))
    columns = [*quarantined.columns, "resolved_ts"]
    return quarantined.where(named).join(solved, key, "left").select(*columns).unionByName(blank)


QUARANTINE_RESOLUTION_SQL = SCORED_FLAGGED_SQL + f"""SELECT * EXCLUDE ({FLAG_COLUMNS}),
  {REASON_SQL} AS dq_failure_reason,
  CASE WHEN trim(q.transaction_id, ' ') <> '' THEN (
    SELECT min(c._bronze_insert_ts) FROM flagged c
    WHERE NOT c._bad AND c.transaction_id = q.transaction_id AND c._bronze_insert_ts > q._bronze_insert_ts
  ) END AS resolved_ts
FROM flagged q WHERE _bad"""

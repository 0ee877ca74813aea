"""Jobs that watch the deliveries of transactions and mend faulty ones: loads of an
unusual size, rows loaded twice, refused files and files delivered again.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.operators.inject import number_rows
from txsieve.operators.reports import MONEY_SUM
from txsieve.plans.common import FLAG_COLUMNS, SCORED_FLAGGED_SQL, bronze, clean_scored, read_table
from txsieve.plans.loading import LOADABLE_RECORDS_SQL, records_sql
from txsieve.plans.stages import Layout, ingest, run_name
from txsieve.schema import BRONZE_TS, TRANSACTION_COLUMNS
from txsieve.session import DEFAULT_AS_OF, DEFAULT_RUN_TS, fresh_dir
from txsieve.sources import landing, tables

FIRST_RUN_TS = datetime(2026, 1, 2, tzinfo=timezone.utc)
SECOND_RUN_TS = datetime(2026, 1, 3, tzinfo=timezone.utc)

# Loads that one task compares with those before them.
LOADS_PER_TASK = 50_000


# --- loads --------------------------------------------------------------------------

def load_volume_check(spark: SparkSession, root: str, window: int = 28, factor: float = 2) -> DataFrame:
    """Each load's size and timing against the ``window`` loads before it.

    A load is suspicious when it holds less than the median of those loads divided by
    ``factor``, or more than it times ``factor``. The first load has nothing to compare with.
    """
    loads = bronze(spark, root).groupBy(F.col(BRONZE_TS).alias("load_ts")).agg(F.count(F.lit(1)).alias("load_rows"))
    return volume_check(loads, window, factor)


def volume_check(loads: DataFrame, window: int = 28, factor: float = 2, per_task: int = LOADS_PER_TASK) -> DataFrame:
    """``load_volume_check`` over a table of loads (load_ts, load_rows).

    Loads are numbered in time and cut into stretches, each with the last ``window`` loads
    of the stretch before it, so no task has to hold the whole history.
    """
    length = max(window, per_task)
    numbered = number_rows(loads.orderBy("load_ts"), "_no").withColumn("_own", F.floor(F.col("_no") / length))
    is_context = F.col("_no") % length >= length - max(window, 1)
    stretches = F.when(is_context, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))
    dealt = numbered.withColumn("_stretch", F.explode(stretches))
    in_time = Window.partitionBy("_stretch").orderBy("load_ts")
    expected = F.percentile("load_rows", F.lit(0.5)).over(in_time.rowsBetween(-window, -1))
    gap = F.unix_micros("load_ts") - F.unix_micros(F.lag("load_ts").over(in_time))
    compared = dealt.withColumn("expected_rows", expected).withColumn(
        "gap_seconds", F.floor(gap / 1_000_000).cast("bigint")
    ).where("_stretch = _own")
    few = F.col("load_rows") < F.col("expected_rows") / factor
    many = F.col("load_rows") > F.col("expected_rows") * factor
    return compared.select(
        "load_ts", "load_rows", "expected_rows", "gap_seconds", F.coalesce(few | many, F.lit(False)).alias("suspicious")
    )


LOAD_VOLUME_CHECK_SQL = """WITH loads AS (
  SELECT _bronze_insert_ts AS load_ts, CAST(count(*) AS BIGINT) AS load_rows FROM bronze_txn GROUP BY ALL
), compared AS (
  SELECT load_ts, load_rows,
    median(load_rows) OVER (ORDER BY load_ts ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS expected_rows,
    CAST((epoch_us(load_ts) - epoch_us(lag(load_ts) OVER (ORDER BY load_ts))) // 1000000 AS BIGINT) AS gap_seconds
  FROM loads
)
SELECT *, coalesce(load_rows < expected_rows / 2 OR load_rows > expected_rows * 2, false) AS suspicious FROM compared"""


def reloaded_load_report(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loads that brought in valid rows of an earlier load again, per load they came from first.

    Rows are equal when their eight record fields are. Spark first counts them per load,
    so the search for the first load sees a record once for each load that holds it.
    """
    per_load = clean_scored(spark, root, as_of).groupBy(*TRANSACTION_COLUMNS, BRONZE_TS).agg(F.count(F.lit(1)).alias("_rows"))
    origin = F.min(BRONZE_TS).over(Window.partitionBy(*TRANSACTION_COLUMNS))
    by_origin = per_load.withColumn("origin_ts", origin).groupBy(F.col(BRONZE_TS).alias("load_ts"), "origin_ts").agg(
        F.sum("_rows").cast("bigint").alias("repeated_rows"),
        F.sum(F.col("_rows") * F.col("transaction_amount")).cast(MONEY_SUM).alias("repeated_revenue"),
    )
    sized = by_origin.withColumn("load_rows", F.sum("repeated_rows").over(Window.partitionBy("load_ts")))
    # The first load of any record has a row of its own, with itself as the origin.
    origins = sized.where("load_ts = origin_ts").select("origin_ts", F.col("load_rows").alias("origin_rows"))
    return sized.where("load_ts > origin_ts").join(origins, "origin_ts").select(
        "load_ts", "origin_ts", "repeated_rows", "repeated_revenue", "load_rows", "origin_rows"
    )


RELOADED_LOAD_REPORT_SQL = SCORED_FLAGGED_SQL + f""", clean AS (
  SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad
), traced AS (
  SELECT _bronze_insert_ts AS load_ts, transaction_amount,
    min(_bronze_insert_ts) OVER (PARTITION BY {', '.join(TRANSACTION_COLUMNS)}) AS origin_ts
  FROM clean
), sizes AS (SELECT load_ts, CAST(count(*) AS BIGINT) AS n FROM traced GROUP BY load_ts)
SELECT t.load_ts, origin_ts, CAST(count(*) AS BIGINT) AS repeated_rows,
  CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS repeated_revenue, any_value(l.n) AS load_rows, any_value(o.n) AS origin_rows
FROM traced t JOIN sizes l ON l.load_ts = t.load_ts JOIN sizes o ON o.load_ts = origin_ts
WHERE t.load_ts > origin_ts GROUP BY t.load_ts, origin_ts"""


# --- files --------------------------------------------------------------------------

def salvage(lines: DataFrame, bronze_path: str, set_aside_path: str, run_ts: datetime) -> None:
    """Append the well-formed records of refused files to bronze; store the malformed ones with their cause.

    Accepted files are left alone. Both writes carry the name of the run, so a run that was
    stopped between them, or is started again, adds nothing twice.
    """
    parsed = landing.parse_records(lines.where(F.col("line_no") > 1), cause="cause")
    refused = parsed.where("_malformed").select("file_name").distinct()
    sound = parsed.where(~F.col("_malformed")).join(refused, "file_name", "left_semi")
    name = f"{run_name(run_ts)}-salvage"
    tables.append_once(landing.stamp(sound.select(*TRANSACTION_COLUMNS), run_ts), bronze_path, name)
    tables.append_once(parsed.where("_malformed").select("file_name", "line_no", "line", "cause"), set_aside_path, name)


def refused_file_salvage(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load what is sound in refused landing files; returns the malformed records that were set aside."""
    layout = Layout(fresh_dir(spark, "salvage"))
    set_aside = layout.path("malformed_records")
    salvage(read_table(spark, root, "landing_csv"), layout.bronze, set_aside, run_ts)
    return tables.read_table(spark, set_aside)


REFUSED_FILE_SALVAGE_SQL = rf"""WITH {records_sql()}
SELECT file_name, line_no, line,
  CASE WHEN strpos(line, chr(10)) > 0 OR strpos(line, chr(13)) > 0 THEN 'line_break'
       WHEN NOT wf OR len(t) <> 8 THEN 'field_count'
       WHEN t[4] IS NOT NULL AND (NOT regexp_full_match(t[4], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                                  OR TRY_CAST(t[4] AS DECIMAL(10,2)) IS NULL) THEN 'amount'
       WHEN t[5] IS NOT NULL AND (NOT regexp_full_match(t[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                  OR TRY_STRPTIME(t[5], '%Y-%m-%d') IS NULL) THEN 'date'
       ELSE 'rating' END AS cause
FROM checked WHERE line_no > 1 AND bad"""


def merge_resent(lines: DataFrame, bronze_path: str, run_ts: datetime) -> None:
    """Append the records of accepted resent files that bronze doesn't hold yet, each once.

    Whether bronze holds a record is told by one aggregate over both, so that copies meet
    as partial rows and a record with very many of them never fills a task.
    """
    spark = lines.sparkSession
    stored = tables.read_table(spark, bronze_path).select(*TRANSACTION_COLUMNS, F.lit(True).alias("_stored"))
    sent = landing.loadable_records(lines).select(*TRANSACTION_COLUMNS, F.lit(False).alias("_stored"))
    new = stored.unionByName(sent).groupBy(*TRANSACTION_COLUMNS).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored"))
    tables.append_once(landing.stamp(new.select(*TRANSACTION_COLUMNS), run_ts), bronze_path, f"{run_name(run_ts)}-resent")


def resent_file_merge(
    spark: SparkSession, root: str, run_ts1: datetime = FIRST_RUN_TS, run_ts2: datetime = SECOND_RUN_TS
) -> DataFrame:
    """Load the landing files, then merge in the files that were delivered again; returns bronze."""
    layout = Layout(fresh_dir(spark, "resent-merge"))
    ingest(read_table(spark, root, "landing_csv"), layout.bronze, run_ts1)
    merge_resent(read_table(spark, root, "resent_csv"), layout.bronze, run_ts2)
    return tables.read_table(spark, layout.bronze).select(*TRANSACTION_COLUMNS, BRONZE_TS)


RESENT_FILE_MERGE_SQL = f"""WITH first_load AS ({LOADABLE_RECORDS_SQL}),
resent AS ({LOADABLE_RECORDS_SQL.replace('landing_csv', 'resent_csv')})
SELECT *, TIMESTAMPTZ '{FIRST_RUN_TS.isoformat()}' AS _bronze_insert_ts FROM first_load
UNION ALL SELECT *, TIMESTAMPTZ '{SECOND_RUN_TS.isoformat()}' FROM (SELECT * FROM resent EXCEPT SELECT * FROM first_load)"""

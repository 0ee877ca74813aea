"""The three pipeline stages, the end-to-end run, its summary, incremental silver and
taking loads back.

Layout of a pipeline root (each a Parquet table directory)::

    <root>/bronze  <root>/silver  <root>/quarantine  <root>/dq_metrics
    <root>/gold/daily_revenue  <root>/gold/quarantine_metrics

Silver reads bronze once: rows are grouped on the bronze columns (one shuffle, with
map-side combining of copies) and each distinct row is labelled and judged once after
it. The judged groups are stored, and silver, quarantine and the metrics are made from
that table.

A run is known by its ``run_ts``. Loads and merges are stored under it, so a run that
was stopped can be started again with the same time and adds nothing twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.rules import Rule, active_rules, failure_reason
from txsieve.functions.sentiment import Scorer, lexicon_scorer, with_sentiment
from txsieve.operators import metrics, reports
from txsieve.schema import BRONZE_TS, DUPLICATES_METRIC, METRICS_TS, REASON, SILVER_TS
from txsieve.session import DEFAULT_AS_OF, DEFAULT_RUN_TS, fresh_dir
from txsieve.sources import landing, tables

_COPIES = "_copies"


@dataclass(frozen=True)
class Layout:
    """Paths of the pipeline tables under one root."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def dq_metrics(self) -> str:
        return self.path("dq_metrics")

    @property
    def daily_revenue(self) -> str:
        return self.path("gold/daily_revenue")

    @property
    def quarantine_metrics(self) -> str:
        return self.path("gold/quarantine_metrics")

    @property
    def state(self) -> str:
        """Rows, distinct rows and rule failures per load, from which the metrics are summed."""
        return self.path("_silver_state")


class BronzeNotEmpty(RuntimeError):
    """Raised when a run would load into a bronze table that already holds data."""


# --- bronze -------------------------------------------------------------------------

def run_name(run_ts: datetime) -> str:
    """The name under which a run stores its rows: its time in UTC."""
    moment = run_ts.astimezone(timezone.utc) if run_ts.tzinfo else run_ts
    return moment.strftime("%Y%m%dT%H%M%S.%fZ")


def ingest(landing_lines: DataFrame, bronze_path: str, run_ts: datetime) -> DataFrame:
    """Append the loadable records of the landing files to bronze, stamped ``run_ts``.

    Files with a malformed record contribute nothing. Starting the same run again, after
    a stop or a success, leaves its records in bronze once. Returns the appended rows,
    read back from bronze.
    """
    spark = landing_lines.sparkSession
    batch = landing.bronze_batch(landing_lines, run_ts)
    tables.append_once(batch, bronze_path, run_name(run_ts))
    return spark.read.parquet(tables.batch_folder(bronze_path, run_name(run_ts))).select(*batch.columns)


# --- silver -------------------------------------------------------------------------

# Copies of one row that a task writes out at most when groups of copies are expanded.
COPIES_PER_TASK = 100_000


def judged_groups(bronze_df: DataFrame, as_of: date, scorer: Scorer | None) -> tuple[DataFrame, tuple[Rule, ...], str]:
    """The distinct rows of bronze with copies, label and failure reason, stored; their rules; their folder.

    The label is a function of the row, so each distinct row is scored once, after the
    shuffle that gathers its copies. The caller removes the folder.
    """
    spark = bronze_df.sparkSession
    groups = with_sentiment(metrics.copy_groups(bronze_df), scorer)
    rules = active_rules(groups, as_of)
    folder = fresh_dir(spark, "copy-groups")
    groups.withColumn(REASON, failure_reason(rules)).write.parquet(folder)
    return spark.read.parquet(folder), rules, folder


def expand_copies(groups: DataFrame, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row as often as its ``_copies`` says.

    Groups of more than ``per_task`` copies are cut into parts, which are dealt out
    over the tasks before they are expanded.
    """
    spark = groups.sparkSession
    n = F.col(_COPIES)
    columns = [c for c in groups.columns if c != _COPIES]
    few = groups.where(n <= per_task)
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(per_task).cast("bigint")))
    parts = groups.where(n > per_task).withColumn("_start", start)
    parts = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_start")
    parts = parts.withColumn(_COPIES, F.least(F.lit(per_task).cast("bigint"), n - F.col("_start")))
    once_each = F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("_copy")
    return few.select(*columns, once_each).unionByName(parts.select(*columns, once_each)).drop("_copy")


def _quarantined(groups: DataFrame) -> DataFrame:
    return expand_copies(groups.where(F.col(REASON) != ""))


def _silver(groups: DataFrame) -> DataFrame:
    return groups.where(F.col(REASON) == "").drop(_COPIES, REASON)


def _load_counts(groups: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per load: rows, distinct rows, and rows that break each rule."""
    n = F.col(_COPIES)
    return groups.groupBy(BRONZE_TS).agg(
        F.sum(n).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        *[metrics.count_if(r.violation, n).alias(r.name) for r in rules],
    )


def _write_metrics(spark: SparkSession, layout: Layout, run_ts: datetime) -> None:
    """Replace dq_metrics by the sums of the counts per load."""
    state = tables.read_table(spark, layout.state)
    names = [c for c in state.columns if c not in (BRONZE_TS, "total_rows", "distinct_rows")]
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in [*names, "total_rows", "distinct_rows"]}
    wide = state.agg(
        *[total[c].alias(c) for c in names],
        (total["total_rows"] - total["distinct_rows"]).alias(DUPLICATES_METRIC),
    )
    dq = metrics.unpivot_metrics(wide, [*names, DUPLICATES_METRIC])
    tables.overwrite_enforcing_schema(stamped(dq, METRICS_TS, run_ts), layout.dq_metrics)


def stamped(df: DataFrame, column: str, run_ts: datetime) -> DataFrame:
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def promote(
    bronze_df: DataFrame,
    layout: Layout,
    as_of: date = DEFAULT_AS_OF,
    run_ts: datetime = DEFAULT_RUN_TS,
    scorer: Scorer | None = lexicon_scorer,
) -> None:
    """Score, validate and write quarantine, dq_metrics and silver from all of bronze.

    Each table is replaced through a staged overwrite: it holds either its old or
    its new contents, never a partial write, and rerunning with the same
    parameters after a stop reaches the same tables.
    """
    spark = bronze_df.sparkSession
    groups, rules, folder = judged_groups(bronze_df, as_of, scorer)
    tables.overwrite(_quarantined(groups), layout.quarantine)
    tables.overwrite(stamped(_silver(groups), SILVER_TS, run_ts), layout.silver)
    tables.overwrite(_load_counts(groups, rules), layout.state)
    _write_metrics(spark, layout, run_ts)
    tables.remove_own(spark, folder)


# --- gold ---------------------------------------------------------------------------

def build_gold(spark: SparkSession, layout: Layout) -> None:
    """Replace the daily revenue and quarantine-by-reason reports."""
    silver = tables.read_table(spark, layout.silver)
    quarantined = tables.read_table(spark, layout.quarantine)
    tables.overwrite(reports.daily_revenue(silver), layout.daily_revenue)
    tables.overwrite(reports.by_reason(quarantined), layout.quarantine_metrics)


# --- end to end ---------------------------------------------------------------------

def full_run(
    landing_lines: DataFrame,
    layout: Layout,
    full_refresh: bool = False,
    as_of: date = DEFAULT_AS_OF,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Load, validate and report; returns the daily revenue report as written.

    Refuses to load into a bronze that holds data unless ``full_refresh``, in
    which case bronze is replaced by this load. The landing input is only read.
    """
    spark = landing_lines.sparkSession
    tables.recover(spark, layout.bronze)
    has_data = tables.exists(spark, layout.bronze) and not tables.read_table(spark, layout.bronze).isEmpty()
    if has_data and not full_refresh:
        raise BronzeNotEmpty(f"{layout.bronze} already holds data; ask for a full refresh to reload it")
    batch = landing.bronze_batch(landing_lines, run_ts)
    if has_data:
        tables.overwrite(batch, layout.bronze)
    else:
        tables.append_once(batch, layout.bronze, run_name(run_ts))
    promote(tables.read_table(spark, layout.bronze), layout, as_of, run_ts)
    build_gold(spark, layout)
    return tables.read_table(spark, layout.daily_revenue)


def append_and_run(
    landing_lines: DataFrame,
    layout: Layout,
    as_of: date = DEFAULT_AS_OF,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> None:
    """One regular run: append the landing files to bronze, then silver and gold."""
    spark = landing_lines.sparkSession
    ingest(landing_lines, layout.bronze, run_ts)
    promote(tables.read_table(spark, layout.bronze), layout, as_of, run_ts)
    build_gold(spark, layout)


def run_summary_of(spark: SparkSession, layout: Layout, run_ts: datetime) -> DataFrame:
    """Seven counts of what a run wrote, each read from the written tables.

    ``copies_removed`` are the copies of valid rows that silver left out: all rows less
    the quarantined and the kept ones. Each count is a scalar subquery over one table, so the summary is a single
    lazily planned frame of (metric, value) rows.
    """
    def count_of(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    bronze_rows = tables.read_table(spark, layout.bronze)
    silver = tables.read_table(spark, layout.silver)
    dq = tables.read_table(spark, layout.dq_metrics)
    surplus = dq.where(F.col("rule_name") == DUPLICATES_METRIC).agg(F.max("failed_record_count")).scalar()
    quarantined = tables.read_table(spark, layout.quarantine)
    all_rows = tables.read_table(spark, layout.state).agg(F.coalesce(F.sum("total_rows"), F.lit(0))).scalar()
    wide = bronze_rows.where(F.col(BRONZE_TS) == F.lit(run_ts)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_appended")
    ).select(
        "rows_appended",
        count_of(silver).cast("bigint").alias("clean_rows"),
        count_of(quarantined).cast("bigint").alias("quarantined_rows"),
        surplus.cast("bigint").alias("duplicate_rows_removed"),
        (all_rows - count_of(quarantined) - count_of(silver)).cast("bigint").alias("copies_removed"),
        count_of(tables.read_table(spark, layout.daily_revenue)).cast("bigint").alias("daily_revenue_rows"),
        count_of(tables.read_table(spark, layout.quarantine_metrics)).cast("bigint").alias("quarantine_metrics_rows"),
    )
    return wide.unpivot([], list(wide.columns), "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value")
    )


# --- incremental silver -------------------------------------------------------------

def _could_match(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows that could equal a new row: those within the new rows' load-time range.

    Identical rows share their load time, so nothing outside the range can match.
    The bounds are two literals, so Parquet skips row groups by their min/max
    statistics and the anti-joins read only the recent part of large tables.
    """
    if BRONZE_TS not in stored.columns:
        return stored
    low, high, nulls = new_rows.agg(
        F.min(BRONZE_TS), F.max(BRONZE_TS), F.count(F.when(F.col(BRONZE_TS).isNull(), 1))
    ).first()
    ts = F.col(BRONZE_TS)
    if low is None:
        in_range = F.lit(False)
    else:
        # A day of margin absorbs any local-time round trip of the two bounds.
        margin = F.expr("INTERVAL 1 DAY")
        in_range = ts.between(F.lit(low) - margin, F.lit(high) + margin)
    if nulls:
        in_range = in_range | ts.isNull()
    return stored.where(in_range)


def merge_new_loads(
    new_bronze: DataFrame,
    layout: Layout,
    as_of: date = DEFAULT_AS_OF,
    *,
    run_ts: datetime,
    scorer: Scorer | None = lexicon_scorer,
) -> None:
    """Merge bronze rows loaded after the last silver run into silver, quarantine and dq_metrics.

    Only the new rows are scored and grouped. A new valid row enters silver unless
    an identical row is already there (all columns but the processing time, NULL
    equal to NULL), found by a null-safe anti-join that Spark plans as an equi-join.
    New invalid rows are appended to quarantine. The new loads' counts join those of
    earlier ones, from which the metrics are summed. Files of earlier runs are never
    rewritten.

    Everything is stored under ``run_ts``. A merge that was stopped is finished by
    starting it again with the same time; each new merge needs a time of its own.
    """
    spark = new_bronze.sparkSession
    run = run_name(run_ts)
    groups, rules, folder = judged_groups(new_bronze, as_of, scorer)
    cols = [c for c in groups.columns if c not in (_COPIES, REASON)]

    def not_in(df: DataFrame, path: str) -> DataFrame:
        existing = _could_match(tables.read_table(spark, path).select(*cols), new_bronze)
        return df.select(*cols).join(existing, [df[c].eqNullSafe(existing[c]) for c in cols], "left_anti")

    if not tables.exists(spark, tables.batch_folder(layout.silver, run)):
        additions = not_in(_silver(groups), layout.silver)
        tables.append_once(stamped(additions, SILVER_TS, run_ts), layout.silver, run)
    # The counts compare quarantine with the new rows, so they come before those are in it.
    if not tables.exists(spark, tables.batch_folder(layout.state, run)):
        added = spark.read.parquet(tables.batch_folder(layout.silver, run)).select(BRONZE_TS)
        new_invalid = not_in(groups.where(F.col(REASON) != ""), layout.quarantine).select(BRONZE_TS)
        distinct = added.unionByName(new_invalid).groupBy(BRONZE_TS).agg(F.count(F.lit(1)).alias("distinct_rows"))
        counts = _load_counts(groups, rules).drop("distinct_rows").unionByName(distinct, allowMissingColumns=True)
        tables.append_once(counts, layout.state, run)
    tables.append_once(_quarantined(groups), layout.quarantine, run)
    _write_metrics(spark, layout, run_ts)
    tables.remove_own(spark, folder)


# --- taking loads back --------------------------------------------------------------

def roll_back(spark: SparkSession, layout: Layout, from_ts: datetime, to_ts: datetime, run_ts: datetime) -> bool:
    """Take the loads from ``from_ts`` up to, not including, ``to_ts`` out of every table.

    Equal rows share their load time, so no other load's row in silver or quarantine
    depends on the removed ones: both are filtered, not validated anew. The metrics are
    summed from the counts of the other loads, and revenue is recomputed for the dates
    that the removed rows bear. Returns False, and writes nothing, when bronze has no
    such load.

    Bronze is cut last: until then the removed rows can still be found there, so a
    rollback that was stopped is finished by running it again. Each table is replaced by
    a filtered copy, one pass over its files without a shuffle.
    """
    faulty = F.coalesce((F.col(BRONZE_TS) >= F.lit(from_ts)) & (F.col(BRONZE_TS) < F.lit(to_ts)), F.lit(False))
    removed = tables.read_table(spark, layout.bronze).where(faulty)
    if removed.isEmpty():
        return False
    for path in (layout.silver, layout.quarantine, layout.state):
        tables.overwrite(tables.read_table(spark, path).where(~faulty), path)
    _write_metrics(spark, layout, run_ts)

    dates = removed.select(F.col("transaction_date").alias("_date")).distinct()

    def on_dates(df: DataFrame, how: str) -> DataFrame:
        return df.join(dates, df["transaction_date"].eqNullSafe(dates["_date"]), how)

    silver = tables.read_table(spark, layout.silver)
    untouched = on_dates(tables.read_table(spark, layout.daily_revenue), "left_anti")
    tables.overwrite(untouched.unionByName(reports.daily_revenue(on_dates(silver, "left_semi"))), layout.daily_revenue)
    tables.overwrite(reports.by_reason(tables.read_table(spark, layout.quarantine)), layout.quarantine_metrics)
    tables.overwrite(tables.read_table(spark, layout.bronze).where(~faulty), layout.bronze)
    return True

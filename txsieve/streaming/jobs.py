"""Structured Streaming versions of the bronze-to-silver work.

Bronze grows by whole loads (rows sharing one ``_bronze_insert_ts``, appended
as one commit), and each stream picks up new files as they arrive. Every job keeps
its progress in a checkpoint folder, so it can be stopped and restarted any number
of times without re-processing or skipping a load:

* silver and quarantine use the file sink, which commits each micro-batch once;
  deduplication is Spark's stateful ``dropDuplicates`` on all columns, with an
  event-time watermark on the load time so state for past loads is evicted;
* running metrics and reason counts are streaming aggregations whose state lives
  in the state store; every micro-batch replaces the result table (staged);
* per-load counts and watermarked revenue write one output folder per micro-batch
  id, overwritten if the batch is replayed, which makes them idempotent.

Results do not depend on how loads are grouped into micro-batches: a batch may
carry several loads, and per-load logic orders them by load time inside the batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules, any_violation, failure_reason
from txsieve.functions.sentiment import lexicon_scorer, with_sentiment
from txsieve.operators.metrics import unpivot_metrics
from txsieve.schema import BRONZE_TS, DUPLICATES_METRIC, REASON
from txsieve.session import DEFAULT_AS_OF, DEFAULT_RUN_TS
from txsieve.sources import landing, tables


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a directory as is, a single file as an
    exact-match glob (the source lists a directory or a glob, not a file)."""
    fs, p = tables.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the columns of everything stored now
    (merged by name, so batches written before a column was added do not hide it)."""
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path(spark, path))


def _run(query) -> None:
    query.awaitTermination()


# Loads arrive in load-time order; a load may trail the newest one by at most this
# much. Identical rows share their load time, so a copy can only arrive within its
# own load, and deduplication state older than the horizon can be dropped.
DEFAULT_DEDUP_HORIZON = "1 day"


def _dedup_within_loads(stream: DataFrame, horizon: str) -> DataFrame:
    """Exact deduplication on all columns with state bounded by the load-time horizon."""
    return stream.withWatermark(BRONZE_TS, horizon).dropDuplicates()


def _scored(stream: DataFrame, as_of: date):
    scored = with_sentiment(stream, lexicon_scorer)
    return scored, active_rules(scored, as_of)


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id}"


def _read_batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch")


# --- silver and quarantine ----------------------------------------------------------

def stream_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    dedup_horizon: str = DEFAULT_DEDUP_HORIZON,
) -> None:
    """Promote bronze loads as they arrive until no new files are left.

    Valid rows go to silver unless an identical row was emitted before (stateful
    dedup on all columns, state kept for ``dedup_horizon`` of load time); invalid
    rows go to quarantine with their reason.
    """
    scored, rules = _scored(read_stream(spark, bronze_path, max_files_per_trigger), as_of)
    bad = any_violation(rules)
    silver = _dedup_within_loads(scored.where(~bad), dedup_horizon)
    quarantined = scored.where(bad).withColumn(REASON, failure_reason(rules))
    q1 = (
        silver.writeStream.format("parquet").option("path", silver_path)
        .option("checkpointLocation", f"{checkpoint}/silver").trigger(availableNow=True).start()
    )
    q2 = (
        quarantined.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start()
    )
    _run(q1)
    _run(q2)


# --- running metrics ----------------------------------------------------------------

def stream_metrics(
    spark: SparkSession,
    bronze_path: str,
    metrics_path: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    dedup_horizon: str = DEFAULT_DEDUP_HORIZON,
) -> None:
    """Keep dq_metrics over all rows seen so far, replacing the table after every batch.

    One streaming aggregate sums each rule's violations and the row count; a
    deduplicated branch of the same stream counts distinct rows, so the duplicate
    surplus (rows - distinct rows) includes copies across loads.
    """
    scored, rules = _scored(read_stream(spark, bronze_path, max_files_per_trigger), as_of)
    names = [r.name for r in rules]
    flags = [F.when(r.violation, 1).otherwise(0).alias(f"_r{i}") for i, r in enumerate(rules)]
    zeros = [F.lit(0).alias(f"_r{i}") for i in range(len(rules))]
    every_row = scored.select(*flags, F.lit(1).alias("_row"), F.lit(0).alias("_distinct"))
    distinct_rows = _dedup_within_loads(scored, dedup_horizon).select(*zeros, F.lit(0).alias("_row"), F.lit(1).alias("_distinct"))
    totals = every_row.unionByName(distinct_rows).agg(
        *[F.sum(f"_r{i}").cast("bigint").alias(name) for i, name in enumerate(names)],
        F.sum("_row").cast("bigint").alias("_rows"),
        F.sum("_distinct").cast("bigint").alias("_distinct"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        wide = batch.withColumn(DUPLICATES_METRIC, F.col("_rows") - F.col("_distinct"))
        tables.overwrite(unpivot_metrics(wide, names + [DUPLICATES_METRIC]), metrics_path)

    q = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)


def stream_reason_counts(
    spark: SparkSession,
    bronze_path: str,
    out_path: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep quarantined-row counts per reason, replacing the table after every batch."""
    scored, rules = _scored(read_stream(spark, bronze_path, max_files_per_trigger), as_of)
    counts = (
        scored.where(any_violation(rules))
        .groupBy(failure_reason(rules).alias(REASON))
        .agg(F.count(F.lit(1)).cast("bigint").alias("quarantined_record_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite(batch, out_path)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)


# --- per-load jobs ------------------------------------------------------------------

def _per_batch(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Run ``handle`` on every micro-batch and store its result under the batch id.

    The batch is kept while it is handled, so that its rows are scored, and its
    deduplication state read, once, however often ``handle`` uses it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            handle(kept, batch_id).write.mode("overwrite").parquet(_batch_folder(out, batch_id))
        finally:
            kept.unpersist()

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def stream_load_alerts(
    spark: SparkSession,
    bronze_path: str,
    out: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count each arriving load's rows and quarantined rows, batch by batch.

    Each micro-batch stores per-load partial counts under its batch id; a load
    split over several batches adds up in ``load_alerts``, which applies the
    threshold.
    """
    scored, rules = _scored(read_stream(spark, bronze_path, max_files_per_trigger), as_of)
    flagged = scored.select(F.col(BRONZE_TS).alias("load_ts"), any_violation(rules).alias("_bad"))

    def counts(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("load_ts").agg(
            F.count(F.lit(1)).cast("bigint").alias("load_rows"),
            F.sum(F.when(F.col("_bad"), 1).otherwise(0)).cast("bigint").alias("quarantined_rows"),
        )

    _per_batch(spark, flagged, out, checkpoint, counts)


def load_alerts(spark: SparkSession, out: str, threshold: float = 0.10) -> DataFrame:
    """Loads whose quarantined share is strictly above ``threshold``."""
    per_load = _read_batches(spark, out).groupBy("load_ts").agg(
        F.sum("load_rows").cast("bigint").alias("load_rows"),
        F.sum("quarantined_rows").cast("bigint").alias("quarantined_rows"),
    )
    share = F.col("quarantined_rows").cast("double") / F.col("load_rows")
    return per_load.withColumn("share", share).where(F.col("share") > F.lit(threshold))


def stream_watermarked_revenue(
    spark: SparkSession,
    bronze_path: str,
    out: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    delay_days: int = 7,
    max_files_per_trigger: int | None = None,
    dedup_horizon: str = DEFAULT_DEDUP_HORIZON,
) -> None:
    """Daily revenue over streamed loads, dropping rows behind an event-time watermark.

    A load's watermark is the latest transaction date of the valid rows of all
    earlier loads minus ``delay_days`` (none for the first load). Valid rows are
    deduplicated across loads by the state store; a kept row has a date on or
    after its load's watermark. Each batch stores per-date partial sums and the
    running latest date, so a batch reads only the newest earlier batch's folder.
    """
    scored, rules = _scored(read_stream(spark, bronze_path, max_files_per_trigger), as_of)
    valid = _dedup_within_loads(scored.where(~any_violation(rules)), dedup_horizon)
    rows = valid.select(BRONZE_TS, "transaction_date", "transaction_amount", "transaction_id")

    def partials(batch: DataFrame, batch_id: int) -> DataFrame:
        earlier_max = _latest_running_max(spark, out, batch_id)
        loads = batch.groupBy(BRONZE_TS).agg(F.max("transaction_date").alias("_load_max"))
        prior = F.max("_load_max").over(Window.orderBy(BRONZE_TS).rowsBetween(Window.unboundedPreceding, -1))
        base = F.lit(earlier_max).cast("date")
        marks = loads.select(BRONZE_TS, F.date_sub(F.greatest(prior, base), delay_days).alias("_watermark"))
        judged = batch.join(marks, BRONZE_TS).withColumn(
            "_late",
            F.col("transaction_date").isNull()
            | F.coalesce(F.col("transaction_date") < F.col("_watermark"), F.lit(False)),
        )
        kept = ~F.col("_late")
        per_date = judged.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
            F.sum(F.when(kept, F.col("transaction_amount"))).cast("decimal(20,2)").alias("total_revenue"),
            F.count(F.when(kept, F.col("transaction_id"))).cast("bigint").alias("transaction_count"),
            F.count(F.when(~kept, F.lit(1))).cast("bigint").alias("late_dropped"),
        )
        # The running latest date after this batch, so the next batch reads one folder only.
        batch_max = loads.agg(F.max("_load_max")).first()[0]
        running = max((d for d in (earlier_max, batch_max) if d is not None), default=None)
        return per_date.withColumn("_running_max", F.lit(running).cast("date"))

    _per_batch(spark, rows, out, checkpoint, partials)


def _latest_running_max(spark: SparkSession, out: str, batch_id: int):
    """The running latest date stored by the newest batch before ``batch_id``, if any."""
    if not tables.exists(spark, out):
        return None
    fs, root = tables.filesystem(spark, out)
    earlier = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and int(name.split("=", 1)[1]) < batch_id:
            earlier.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    if not earlier:
        return None
    latest = max(earlier)[1]
    return spark.read.parquet(latest).agg(F.max("_running_max")).first()[0]


def watermarked_revenue_result(spark: SparkSession, out: str) -> DataFrame:
    """Final per-date totals from the per-batch partial sums."""
    parts = _read_batches(spark, out).drop("_running_max")
    return parts.groupBy("transaction_date").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("late_dropped").cast("bigint").alias("late_dropped"),
    )


# --- landing files ------------------------------------------------------------------

def stream_landing_ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_out: str,
    rejected_out: str,
    checkpoint: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest landing files as they arrive: each file once, all or nothing.

    Each micro-batch holds whole files (a file's lines are committed together).
    Files with a malformed record are recorded as rejected; the others are
    appended with one load time per file, ``run_ts`` plus the batch id in hours plus the
    file's rank in the batch in microseconds, of which an hour has 3.6 billion.
    """
    lines = read_stream(spark, landing_path, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            ingest(kept, batch_id)
        finally:
            kept.unpersist()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        report = landing.file_report(batch)
        report.where(~F.col("accepted")).write.mode("overwrite").parquet(_batch_folder(rejected_out, batch_id))
        ranks = report.select(
            "file_name", F.row_number().over(Window.orderBy("file_name")).alias("_rank")
        )
        accepted = landing.loadable_records(batch).join(ranks, "file_name")
        base = F.lit(run_ts).cast("timestamp") + F.make_dt_interval(hours=F.lit(batch_id))
        stamped = accepted.withColumn(
            BRONZE_TS, base + F.make_dt_interval(secs=(F.col("_rank") / 1_000_000).cast("decimal(18,6)"))
        )
        stamped.select(*landing.TRANSACTION_COLUMNS, BRONZE_TS).write.mode("overwrite").parquet(
            _batch_folder(bronze_out, batch_id)
        )

    q = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)

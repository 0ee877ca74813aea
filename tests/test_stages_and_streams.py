"""Whole stage runs, incremental merges and streams that stop and restart."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules
from txsieve.operators import metrics
from txsieve.plans import common, quality, reporting, validation
from txsieve.plans.stages import BronzeNotEmpty, Layout, build_gold, full_run, merge_new_loads, promote, run_summary_of
from txsieve.sources import tables
from txsieve.streaming import jobs

RUN_TS = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_promote_writes_three_consistent_tables(spark, small_root, scratch):
    layout = Layout(scratch)
    promote(common.bronze(spark, small_root), layout, run_ts=RUN_TS)
    silver = tables.read_table(spark, layout.silver)
    quarantined = tables.read_table(spark, layout.quarantine)
    bronze = common.bronze(spark, small_root)
    assert silver.select(F.countDistinct("_silver_processed_ts")).first()[0] == 1
    assert _rows(silver.drop("_silver_processed_ts")) == _rows(validation.clean_rows(spark, small_root))
    assert quarantined.count() == validation.quarantine_rows(spark, small_root).count()
    got = {r.rule_name: r.failed_record_count for r in tables.read_table(spark, layout.dq_metrics).collect()}
    want = {r.rule_name: r.failed_record_count for r in quality.dq_metrics(spark, small_root).collect()}
    assert got == want
    # Every input row is in silver, in quarantine, or a removed copy of a valid row.
    check = quality.input_accounting_check(spark, small_root).first()
    assert check.balanced and check.input_rows == bronze.count()
    # A second run with the same parameters gives the same tables.
    first = _rows(silver)
    promote(bronze, layout, run_ts=RUN_TS)
    assert _rows(tables.read_table(spark, layout.silver)) == first


def test_gold_reports_sum_to_their_sources(spark, small_root, scratch):
    layout = Layout(scratch)
    promote(common.bronze(spark, small_root), layout, run_ts=RUN_TS)
    build_gold(spark, layout)
    daily = tables.read_table(spark, layout.daily_revenue)
    silver = tables.read_table(spark, layout.silver)
    assert daily.agg(F.sum("total_revenue")).first()[0] == silver.agg(F.sum("transaction_amount")).first()[0]
    by_reason = tables.read_table(spark, layout.quarantine_metrics)
    assert by_reason.agg(F.sum("quarantined_record_count")).first()[0] == tables.read_table(spark, layout.quarantine).count()
    assert quality.revenue_reconciliation_check(spark, small_root).first().matches


def test_full_run_refuses_a_loaded_bronze_unless_refreshing(spark, small_root, scratch):
    layout = Layout(scratch)
    lines = common.read_table(spark, small_root, "landing_csv")
    tables.append(common.bronze(spark, small_root), layout.bronze)
    with pytest.raises(BronzeNotEmpty):
        full_run(lines, layout)
    assert tables.read_table(spark, layout.bronze).count() == common.bronze(spark, small_root).count()
    daily = full_run(lines, layout, full_refresh=True, run_ts=RUN_TS)
    bronze_now = tables.read_table(spark, layout.bronze)
    assert bronze_now.select(F.countDistinct("_bronze_insert_ts")).first()[0] == 1
    assert daily.count() > 0
    summary = {r.metric: r.value for r in run_summary_of(spark, layout, RUN_TS).collect()}
    assert summary["rows_appended"] == bronze_now.count()
    assert summary["clean_rows"] == tables.read_table(spark, layout.silver).count()


def test_incremental_merge_matches_a_full_run(spark, small_root, scratch):
    bronze = common.bronze(spark, small_root)
    cutoff = datetime(2025, 1, 1, tzinfo=timezone.utc)
    before = F.col("_bronze_insert_ts") < F.lit(cutoff)
    merged, full = Layout(os.path.join(scratch, "m")), Layout(os.path.join(scratch, "f"))
    promote(bronze.where(before), merged, run_ts=RUN_TS)
    merge_new_loads(bronze.where(~before), merged, run_ts=RUN_TS)
    # Started again, the same run adds nothing.
    merge_new_loads(bronze.where(~before), merged, run_ts=RUN_TS)
    promote(bronze, full, run_ts=RUN_TS)
    for name in ("silver", "quarantine", "dq_metrics"):
        a = tables.read_table(spark, getattr(merged, name))
        b = tables.read_table(spark, getattr(full, name))
        assert _rows(a) == _rows(b), name


def _split_by_load(spark, root, out, parts):
    """Write bronze as ``parts`` files, each holding whole loads, in load order."""
    bronze = common.bronze(spark, root)
    loads = sorted(r[0] for r in bronze.select("_bronze_insert_ts").distinct().collect())
    bounds = [loads[(len(loads) * i) // parts] for i in range(parts)] + [None]
    files = []
    for i in range(parts):
        cond = F.col("_bronze_insert_ts") >= F.lit(bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("_bronze_insert_ts") < F.lit(bounds[i + 1]))
        part = os.path.join(out, f"part-{i}")
        bronze.where(cond).coalesce(1).write.parquet(part)
        files.append(part)
    return files


_ARRIVAL = [1_700_000_000]


def _stage(spark, src, dst):
    """Copy the files of one written part into the streamed folder, as a new load arrives.

    Each copy gets a later modification time than the previous one: the file source
    takes files in arrival order, and loads must arrive in load order.
    """
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            target = os.path.join(dst, f"{os.path.basename(src)}-{name}")
            shutil.copyfile(os.path.join(src, name), target)
            _ARRIVAL[0] += 10
            os.utime(target, (_ARRIVAL[0], _ARRIVAL[0]))


def test_streamed_metrics_and_silver_survive_restarts(spark, small_root, scratch):
    parts = _split_by_load(spark, small_root, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "bronze")
    _stage(spark, parts[0], source)
    out = os.path.join(scratch, "out")
    for i in range(3):
        if i:
            _stage(spark, parts[i], source)
        jobs.stream_metrics(spark, source, f"{out}/dq", f"{out}/ck-metrics", max_files_per_trigger=1)
        jobs.stream_silver(spark, source, f"{out}/silver", f"{out}/quarantine", f"{out}/ck-silver", max_files_per_trigger=1)
        jobs.stream_reason_counts(spark, source, f"{out}/reasons", f"{out}/ck-reasons", max_files_per_trigger=1)
    got = {r.rule_name: r.failed_record_count for r in tables.read_table(spark, f"{out}/dq").collect()}
    want = {r.rule_name: r.failed_record_count for r in quality.dq_metrics(spark, small_root).collect()}
    assert got == want
    assert _rows(spark.read.parquet(f"{out}/silver")) == _rows(validation.clean_rows(spark, small_root))
    assert spark.read.parquet(f"{out}/quarantine").count() == validation.quarantine_rows(spark, small_root).count()
    assert _rows(tables.read_table(spark, f"{out}/reasons")) == _rows(reporting.quarantine_by_reason(spark, small_root))


def test_watermark_and_alerts_do_not_depend_on_batching(spark, small_root, scratch):
    parts = _split_by_load(spark, small_root, os.path.join(scratch, "parts"), 4)
    source = os.path.join(scratch, "bronze")
    for p in parts:
        _stage(spark, p, source)
    one = os.path.join(scratch, "one")
    many = os.path.join(scratch, "many")
    jobs.stream_watermarked_revenue(spark, source, f"{one}/rev", f"{one}/ck")
    jobs.stream_watermarked_revenue(spark, source, f"{many}/rev", f"{many}/ck", max_files_per_trigger=1)
    assert _rows(jobs.watermarked_revenue_result(spark, f"{one}/rev")) == _rows(
        jobs.watermarked_revenue_result(spark, f"{many}/rev")
    )
    jobs.stream_load_alerts(spark, source, f"{one}/alerts", f"{one}/ck-a")
    jobs.stream_load_alerts(spark, source, f"{many}/alerts", f"{many}/ck-a", max_files_per_trigger=1)
    alerts = _rows(jobs.load_alerts(spark, f"{one}/alerts"))
    assert alerts and alerts == _rows(jobs.load_alerts(spark, f"{many}/alerts"))


def test_rule_counts_come_from_one_scan(spark, small_root):
    df = common.scored_bronze(spark, small_root)
    plan = metrics.quality_metrics(df, active_rules(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rule_filters_reach_the_scan(spark, small_root):
    plan = validation.rule_id_not_null(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(transaction_id)]" in plan


def test_promote_of_an_empty_bronze_reports_zeros(spark, small_root, scratch):
    layout = Layout(scratch)
    promote(common.bronze(spark, small_root).where(F.lit(False)), layout, run_ts=RUN_TS)
    assert tables.read_table(spark, layout.silver).count() == 0
    counts = {r.rule_name: r.failed_record_count for r in tables.read_table(spark, layout.dq_metrics).collect()}
    assert len(counts) == 5 and set(counts.values()) == {0}


def test_landing_stream_ingests_each_file_once_across_restarts(spark, small_root, scratch):
    from txsieve.sources import landing

    lines = common.read_table(spark, small_root, "landing_csv")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    groups = [names[i::3] for i in range(3)]
    source = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    for i, group in enumerate(groups):
        part = os.path.join(scratch, f"lines-{i}")
        lines.where(F.col("file_name").isin(group)).coalesce(1).write.parquet(part)
        _stage(spark, part, source)
        jobs.stream_landing_ingest(spark, source, f"{out}/bronze", f"{out}/rejected", f"{out}/ck", max_files_per_trigger=1)
    # A restart with nothing new appends nothing.
    jobs.stream_landing_ingest(spark, source, f"{out}/bronze", f"{out}/rejected", f"{out}/ck")
    got = spark.read.parquet(f"{out}/bronze").drop("batch", "_bronze_insert_ts")
    want = landing.loadable_records(lines).select(*got.columns)
    assert _rows(got) == _rows(want)
    rejected = {r.file_name for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {r.file_name for r in landing.file_report(lines).where(~F.col("accepted")).collect()}

"""Jobs that follow transactions over loads and runs, against plain Python on small tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txsieve.plans import common, history, tracing, validation
from txsieve.plans.stages import Layout, build_gold, expand_copies, ingest, merge_new_loads, promote, roll_back
from txsieve.schema import BRONZE_TABLE_SCHEMA, LANDING_LINES_SCHEMA, SILVER_RUNS_SCHEMA
from txsieve.sources import landing, tables

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
RUN_TS = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)
AS_OF = date(2026, 1, 1)


def _at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _bronze_rows(seed: int, n: int = 300) -> list[tuple]:
    """Rows with few distinct values, so that ids, copies, corrections and ties meet often."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice([None, "", "  ", " A", "A", "B", "C", "D", "E", "F", "G"]),
            rng.choice(["guest", "guest", "x", "y", None, ""]),
            "Home",
            rng.choice([None, Decimal("-1.00"), Decimal("5.00"), Decimal("7.50"), Decimal("0.00")]),
            rng.choice([None, date(2025, 3, 1), date(2025, 3, 2), date(2027, 1, 1)]),
            "Card",
            rng.choice([None, "awful", "great", " "]),
            rng.choice([5, 1, None]),
            _at(rng.choice([0, 5, 5.5, 30, 31, 80, 200])),
            rng.choice([None, None, "P"]),
        ))
    return rows + rows[:40]


def _tables(spark, root, rows, runs=()):
    spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA).write.parquet(os.path.join(root, "bronze_txn.parquet"))
    if runs:
        spark.createDataFrame(list(runs), SILVER_RUNS_SCHEMA).write.parquet(os.path.join(root, "silver_runs.parquet"))


def _reason(row) -> str:
    names = []
    if row[0] is None:
        names.append("transaction_id_not_null")
    if row[3] is None or row[3] <= 0:
        names.append("transaction_amount_positive")
    if row[4] is not None and row[4] > AS_OF:
        names.append("transaction_date_not_future")
    if row[6] == "awful" and row[7] == 5:
        names.append("SEMANTIC_RATING_MISMATCH")
    return "; ".join(names)


def _utc(value):
    """Collected timestamps come in local time without a zone."""
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _bag(df) -> Counter:
    return Counter(tuple(_utc(v) for v in r) for r in df.collect())


RUNS = [
    (_at(5), None, "succeeded"),
    (_at(5), None, "succeeded"),
    (_at(6), None, "failed"),
    (_at(29), _at(40), "succeeded"),
    (_at(40), _at(41), "succeeded"),
    (_at(90), None, None),
    (_at(150), _at(151), "succeeded"),
    (_at(150.5), _at(151), "Succeeded"),
]
SUCCEEDED = sorted({r[0] for r in RUNS if r[2] == "succeeded"})


def test_freshness_finds_the_first_run_at_or_after_each_load(spark, scratch):
    rows = _bronze_rows(1)
    _tables(spark, scratch, rows, RUNS)
    want = Counter()
    for load in {r[8] for r in rows}:
        run = next((t for t in SUCCEEDED if t >= load), None)
        want[(load, run, None if run is None else int((run - load).total_seconds()))] += 1
    assert _bag(history.silver_freshness_by_load(spark, scratch)) == want


def test_restatements_match_the_report_of_every_run(spark, scratch):
    rows = _bronze_rows(2)
    _tables(spark, scratch, rows, RUNS)
    silver = {r for r in rows if not _reason(r)}
    reports = []
    for run in SUCCEEDED:
        report = defaultdict(Decimal)
        for r in silver:
            if r[8] <= run:
                report[r[4]] += r[3]
        reports.append(report)
    want = Counter()
    for day in set().union(*reports):
        seen = [(run, rep[day]) for run, rep in zip(SUCCEEDED, reports) if day in rep]
        changed = sum(a[1] != b[1] for a, b in zip(seen, seen[1:]))
        want[(day, seen[0][0], seen[0][1], seen[-1][1], changed)] += 1
    assert _bag(history.daily_revenue_restatement(spark, scratch)) == want


def test_current_versions_and_resolutions(spark, scratch):
    rows = _bronze_rows(3)
    _tables(spark, scratch, rows)
    first_seen = {}
    for r in rows:
        if not _reason(r):
            first_seen[r[:8]] = min(first_seen.get(r[:8], r[8]), r[8])
    latest = defaultdict(lambda: START)
    for version, ts in first_seen.items():
        latest[version[0]] = max(latest[version[0]], ts)
    want = Counter(
        (*version, ts) for version, ts in first_seen.items() if not version[0].strip(" ") or ts == latest[version[0]]
    )
    assert _bag(history.silver_current_version(spark, scratch)) == want

    valid_times = defaultdict(set)
    for r in rows:
        if not _reason(r) and r[0].strip(" "):
            valid_times[r[0]].add(r[8])
    resolved = Counter(
        (r[0], r[8], _reason(r), min((t for t in valid_times[r[0]] if t > r[8]), default=None))
        for r in rows if _reason(r)
    )
    got = history.quarantine_resolution(spark, scratch)
    assert got.columns == [*validation.quarantine_rows(spark, scratch).columns, "resolved_ts"]
    assert _bag(got.select("transaction_id", "_bronze_insert_ts", "dq_failure_reason", "resolved_ts")) == resolved


def test_customer_profile_breaks_ties_by_reason_text(spark, scratch):
    rows = _bronze_rows(4, 120)
    _tables(spark, scratch, rows)
    want = Counter()
    for customer in {r[1] for r in rows}:
        reasons = [_reason(r) for r in rows if r[1] == customer]
        failed = Counter(x for x in reasons if x)
        top, n = min(failed.items(), key=lambda kv: (-kv[1], kv[0]), default=(None, 0))
        want[(customer, len(reasons), failed.total(), failed.total() / len(reasons), top, n)] += 1
    assert _bag(tracing.customer_quality_profile(spark, scratch)) == want


def test_file_outcomes_add_up_and_copies_belong_to_later_files(spark):
    good = "T1,C,Home,5.00,2025-03-01,Card,,5"
    other = "T2,C,Home,6.00,2025-03-01,Card,,5"
    no_id = ",C,Home,5.00,2025-03-01,Card,,5"
    files = {
        "b": [good, good, other, no_id, no_id],
        "a": [good],
        "c": [other, "T3,C,Home,zz,2025-03-01,Card,,5"],
        "empty": [],
    }
    lines = [
        (name, i, line) for name, body in files.items() for i, line in enumerate([landing.EXPECTED_HEADER, *body], 1)
    ]
    got = _bag(tracing.file_outcomes(spark.createDataFrame(lines, LANDING_LINES_SCHEMA)))
    assert got == Counter([
        ("a", "silver", "", 1), ("a", "copy", "", 0), ("a", "rejected", "", 0),
        ("b", "silver", "", 1), ("b", "copy", "", 2), ("b", "rejected", "", 0),
        ("b", "quarantine", "transaction_id_not_null", 2),
        ("c", "silver", "", 0), ("c", "copy", "", 0), ("c", "rejected", "", 2),
        ("empty", "silver", "", 0), ("empty", "copy", "", 0), ("empty", "rejected", "", 0),
    ])


LAYERS = ("bronze", "silver", "quarantine", "dq_metrics", "daily_revenue", "quarantine_metrics")


def _contents(spark, layout) -> dict:
    audit = ("_silver_processed_ts", "_dq_logged_ts")
    return {name: _bag(tables.read_table(spark, getattr(layout, name)).drop(*audit)) for name in LAYERS}


def test_rolled_back_layers_equal_a_rebuild(spark, scratch):
    rows = spark.createDataFrame(_bronze_rows(5), BRONZE_TABLE_SCHEMA)
    cut, rebuilt = Layout(os.path.join(scratch, "cut")), Layout(os.path.join(scratch, "rebuilt"))
    start, end = _at(5), _at(31)
    gone = (F.col("_bronze_insert_ts") >= F.lit(start)) & (F.col("_bronze_insert_ts") < F.lit(end))
    for layout, part in ((cut, rows), (rebuilt, rows.where(~gone))):
        tables.append(part, layout.bronze)
        promote(part, layout, run_ts=RUN_TS)
        build_gold(spark, layout)
    whole_bronze = tables.read_table(spark, cut.bronze).where(gone).collect()
    assert roll_back(spark, cut, start, end, RUN_TS)
    assert _contents(spark, cut) == _contents(spark, rebuilt)
    # Neither a second rollback nor one over an interval without loads changes anything.
    assert not roll_back(spark, cut, start, end, RUN_TS)
    assert not roll_back(spark, cut, _at(1000), _at(2000), RUN_TS)
    # As if the first rollback had stopped before it cut bronze: running it again finishes it.
    tables.append(spark.createDataFrame(whole_bronze, BRONZE_TABLE_SCHEMA), cut.bronze)
    assert roll_back(spark, cut, start, end, RUN_TS)
    assert _contents(spark, cut) == _contents(spark, rebuilt)


def test_a_merge_stopped_between_its_writes_is_finished_by_a_restart(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(_bronze_rows(6), BRONZE_TABLE_SCHEMA)
    early = F.col("_bronze_insert_ts") < F.lit(_at(31))
    later = RUN_TS + timedelta(hours=1)
    full = Layout(os.path.join(scratch, "full"))
    promote(rows, full, run_ts=RUN_TS)
    names = ("silver", "quarantine", "dq_metrics")
    want = {n: _bag(tables.read_table(spark, getattr(full, n)).drop("_silver_processed_ts", "_dq_logged_ts")) for n in names}
    append_once = tables.append_once
    for writes in range(3):
        layout = Layout(os.path.join(scratch, f"stopped-{writes}"))
        promote(rows.where(early), layout, run_ts=RUN_TS)
        left = [writes]

        def stopping(df, path, batch):
            if not left[0]:
                raise InterruptedError("stopped")
            left[0] -= 1
            return append_once(df, path, batch)

        monkeypatch.setattr(tables, "append_once", stopping)
        with pytest.raises(InterruptedError):
            merge_new_loads(rows.where(~early), layout, run_ts=later)
        monkeypatch.setattr(tables, "append_once", append_once)
        merge_new_loads(rows.where(~early), layout, run_ts=later)
        got = {n: _bag(tables.read_table(spark, getattr(layout, n)).drop("_silver_processed_ts", "_dq_logged_ts")) for n in names}
        assert got == want


def test_a_load_started_twice_is_in_bronze_once(spark, scratch):
    body = ["T1,C,Home,5.00,2025-03-01,Card,,5"] * 2
    lines = [("f", i, line) for i, line in enumerate([landing.EXPECTED_HEADER, *body], 1)]
    frame = spark.createDataFrame(lines, LANDING_LINES_SCHEMA)
    path = os.path.join(scratch, "bronze")
    for run in (RUN_TS, RUN_TS, RUN_TS + timedelta(hours=1)):
        assert ingest(frame, path, run).count() == 2
    assert tables.read_table(spark, path).count() == 4


def test_each_distinct_row_is_scored_once(spark, scratch):
    rows = _bronze_rows(7)
    scored = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def label(text):
        scored.add(1)
        return "negative" if text == "awful" else "neutral"

    promote(spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA), Layout(scratch), run_ts=RUN_TS, scorer=label)
    assert scored.value == len(set(rows))
    assert tables.read_table(spark, Layout(scratch).quarantine).count() == sum(bool(_reason(r)) for r in rows)


def test_large_groups_of_copies_are_expanded_in_parts(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 10), ("c", 11), ("d", 25)], "k string, _copies bigint")
    assert _bag(expand_copies(groups, per_task=10)) == Counter({("a",): 1, ("b",): 10, ("c",): 11, ("d",): 25})


def test_jobs_follow_the_stored_columns(spark, scratch):
    rows = spark.createDataFrame(_bronze_rows(8, 50), BRONZE_TABLE_SCHEMA).withColumn("channel", F.lit("web"))
    rows = rows.unionByName(rows.withColumn("channel", F.lit("app")))
    rows.write.parquet(os.path.join(scratch, "bronze_txn.parquet"))
    labelled = spark.createDataFrame([], "transaction_id string, transaction_amount decimal(10,2), transaction_date date")
    labelled.write.parquet(os.path.join(scratch, "scored_txn.parquet"))
    # Rows that differ in a column added later are different rows.
    assert validation.exact_dedup(spark, scratch).count() == rows.distinct().count()
    rules = Counter(r.frame for r in validation.adaptive_rule_set(spark, scratch).collect())
    assert rules == {"bronze": 3, "bronze_scored": 4, "scored": 3}

    narrow = os.path.join(scratch, "narrow")
    rows.drop("transaction_amount").write.parquet(os.path.join(narrow, "bronze_txn.parquet"))
    with pytest.raises(ValueError, match="transaction_amount_positive needs column 'transaction_amount'"):
        validation.clean_rows(spark, narrow)
    wrong = os.path.join(scratch, "wrong")
    rows.withColumn("star_rating", F.lit("5")).write.parquet(os.path.join(wrong, "bronze_txn.parquet"))
    with pytest.raises(common.TableMismatch, match="star_rating"):
        common.bronze(spark, wrong)

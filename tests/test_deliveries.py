"""Checks and repairs of deliveries against plain Python on small tables.

All loads and records are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from txsieve.plans.deliveries import merge_resent, salvage, volume_check
from txsieve.plans.stages import ingest
from txsieve.schema import BRONZE_TS, LANDING_LINES_SCHEMA
from txsieve.sources import landing, tables

FIRST = datetime(2025, 5, 1, tzinfo=timezone.utc)
SECOND = datetime(2025, 5, 2, tzinfo=timezone.utc)
THIRD = datetime(2025, 5, 3, tzinfo=timezone.utc)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, n, line) for name, records in files.items() for n, line in enumerate([landing.EXPECTED_HEADER, *records], 1)]
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


def _ids(spark, path: str) -> Counter:
    return Counter((r.transaction_id, r.day) for r in tables.read_table(spark, path).selectExpr("transaction_id", f"day({BRONZE_TS}) AS day").collect())


@pytest.mark.parametrize("per_task", [1, 5, 1000])
def test_loads_are_compared_across_stretches(spark, per_task):
    rng = random.Random(4)
    times = sorted(FIRST + timedelta(seconds=rng.randrange(10**6), microseconds=rng.randrange(10**6)) for _ in range(40))
    sizes = [rng.choice([10, 12, 15, 4, 40]) for _ in times]
    loads = spark.createDataFrame(list(zip(times, sizes)), "load_ts timestamp, load_rows long").repartition(3)
    got = sorted((tuple(r) for r in volume_check(loads, window=4, factor=2, per_task=per_task).collect()), key=lambda r: r[0])
    assert len(got) == 40 and got[0][2:] == (None, None, False)
    for k in range(1, 40):
        expected = median(sizes[max(0, k - 4) : k])
        gap = (times[k] - times[k - 1]) // timedelta(seconds=1)
        assert got[k][1:] == (sizes[k], expected, gap, sizes[k] < expected / 2 or sizes[k] > expected * 2)


def test_salvage_loads_each_sound_record_of_refused_files_once(spark, scratch):
    good = "{},ann,Toys,5.00,2025-04-01,Card,,4"
    lines = _lines(spark, {
        "sound.csv": [good.format("S1")],
        "faulty.csv": [
            good.format("F1"), good.format("F1"), "F2,ann", 'F3,"ann,Toys,5.00,2025-04-01,Card,,4', "F4,ann,Toys,much,2025-02-30,Card,,4",
            "F5,ann,Toys,5.00,2025-02-30,Card,,x", "F6,ann,Toys,5.00,2025-04-01,Card,,x", "F7,a\nnn,Toys,5.00,2025-04-01,Card,,4",
        ],
    })
    bronze, aside = f"{scratch}/bronze", f"{scratch}/aside"
    for _ in range(2):
        salvage(lines, bronze, aside, FIRST)
        assert _ids(spark, bronze) == {("F1", 1): 2}
        causes = {r.line_no: r.cause for r in tables.read_table(spark, aside).collect()}
        assert causes == {4: "field_count", 5: "field_count", 6: "amount", 7: "date", 8: "rating", 9: "line_break"}


def test_resent_records_are_loaded_only_if_new(spark, scratch):
    record = "{},{},Toys,5.00,2025-04-01,Card,,4"
    bronze = f"{scratch}/bronze"
    ingest(_lines(spark, {"a": [record.format("A", "ann")] * 2, "b": [record.format("B", ""), "broken"]}), bronze, FIRST)
    again = _lines(spark, {
        "a2": [record.format("A", "ann"), record.format("A", "Ann"), record.format("B", "")],
        "b2": [record.format("B", "")] * 3,
        "c2": [record.format("C", "cho"), "broken"],
    })
    for run_ts in (SECOND, SECOND, THIRD):
        merge_resent(again, bronze, run_ts)
        assert _ids(spark, bronze) == {("A", 1): 2, ("A", 2): 1, ("B", 2): 1}

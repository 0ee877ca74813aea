"""Anonymous ids for inactive customers, on transactions made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from txsieve.plans import privacy
from txsieve.plans.privacy import anonymise_inactive
from txsieve.plans.stages import Layout, build_gold, promote
from txsieve.schema import BRONZE_SCHEMA, SILVER_TS
from txsieve.sources import tables

SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)
OLD, NEW = datetime(2025, 6, 30, 23, 59, tzinfo=timezone.utc), SINCE
NAMES = ("bronze", "silver", "quarantine", "dq_metrics", "gold/daily_revenue", "gold/quarantine_metrics")


def _row(txn, customer, loaded, amount="5.00"):
    return (txn, customer, "Toys", Decimal(amount), date(2025, 3, 1), "card", None, 4, loaded)


ROWS = [
    _row("t1", "gone", OLD), _row("t1", "gone", OLD), _row("t2", "gone", OLD, "-1.00"), _row("t3", "gone ", OLD),
    _row("t4", "back", OLD), _row("t5", "back", NEW), _row("t6", None, OLD), _row("t7", "ANON-7", OLD), _row(None, "bad", OLD),
]


@pytest.fixture()
def layout(spark, scratch):
    layout = Layout(scratch + "/layers")
    tables.append(spark.createDataFrame(ROWS, BRONZE_SCHEMA), layout.bronze)
    promote(tables.read_table(spark, layout.bronze), layout)
    build_gold(spark, layout)
    return layout


def _contents(spark, layout):
    return {n: Counter(map(tuple, tables.read_table(spark, layout.path(n)).drop(SILVER_TS).collect())) for n in NAMES}


def _renamed(rows, new_ids):
    return Counter({tuple(new_ids.get(v, v) if n == 1 else v for n, v in enumerate(row)): k for row, k in rows.items()})


def _new_ids(spark, layout):
    by_txn = {r.transaction_id: r.customer_id for r in tables.read_table(spark, layout.bronze).collect()}
    return {"gone": by_txn["t1"], "gone ": by_txn["t3"], "bad": by_txn[None]}


def test_inactive_customers_get_one_new_id_in_all_layers(spark, layout):
    before = _contents(spark, layout)
    assert anonymise_inactive(spark, layout, SINCE)
    after, new_ids = _contents(spark, layout), _new_ids(spark, layout)
    assert len(set(new_ids.values())) == 3 and all(v.startswith("ANON-") for v in new_ids.values())
    for name in NAMES[:3]:
        assert after[name] == _renamed(before[name], new_ids)
    assert [after[n] for n in NAMES[3:]] == [before[n] for n in NAMES[3:]]
    # A second run changes nothing, and silver built anew is the changed silver.
    assert not anonymise_inactive(spark, layout, SINCE)
    promote(tables.read_table(spark, layout.bronze), layout)
    assert _contents(spark, layout) == after


def test_a_run_stopped_between_tables_is_completed_by_the_next(spark, layout, monkeypatch):
    before, swap, swapped = _contents(spark, layout), tables._swap_in, []

    def stop_after_one(*args):
        if swapped:
            raise KeyboardInterrupt
        swapped.append(swap(*args))

    monkeypatch.setattr(tables, "_swap_in", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        anonymise_inactive(spark, layout, SINCE)
    monkeypatch.undo()
    assert not anonymise_inactive(spark, layout, SINCE)
    after, new_ids = _contents(spark, layout), _new_ids(spark, layout)
    for name in NAMES[:3]:
        assert after[name] == _renamed(before[name], new_ids)


def test_tables_are_never_sorted_to_meet_many_inactive_ids(spark, layout, monkeypatch):
    before, plans, overwrite = _contents(spark, layout), [], tables.overwrite_together
    monkeypatch.setattr(privacy, "BROADCAST_IDS", 0)
    monkeypatch.setattr(tables, "overwrite_together", lambda changed, root: (
        plans.extend(df._jdf.queryExecution().sparkPlan().toString() for df in changed.values()), overwrite(changed, root)))
    assert anonymise_inactive(spark, layout, SINCE)
    assert len(plans) == 3 and all("ShuffledHashJoin" in plan for plan in plans)
    after, new_ids = _contents(spark, layout), _new_ids(spark, layout)
    for name in NAMES[:3]:
        assert after[name] == _renamed(before[name], new_ids)

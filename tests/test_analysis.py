"""Sketches, trimming, sampling and injection, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules
from txsieve.functions.sentiment import with_sentiment
from txsieve.operators import approx, inject, outliers, sampling
from txsieve.plans import analysis, common, validation

AS_OF = date(2026, 1, 1)


def test_distinct_estimates_are_within_ten_percent(spark, mid_root):
    got = {r.transaction_date: r.approx_customers for r in analysis.approx_distinct_customers_per_day(spark, mid_root).collect()}
    exact = (
        common.bronze(spark, mid_root)
        .where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("transaction_date")
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.transaction_date] - r.n) <= 0.1 * r.n


def test_quantiles_have_bounded_rank_error(spark, small_root):
    got = {r.product_category: r for r in analysis.approx_amount_quantiles_by_category(spark, small_root).collect()}
    clean = validation.clean_rows(spark, small_root).where(F.col("product_category").isNotNull())
    values = {}
    for r in clean.select("product_category", F.col("transaction_amount").cast("double").alias("x")).collect():
        values.setdefault(r.product_category, []).append(r.x)
    assert set(got) == set(values)
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[cat].rows == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters_are_exact(spark, small_root):
    bronze = common.bronze(spark, small_root)
    n = bronze.count()
    got = {r.customer_id: r.est_share for r in approx.heavy_hitters(bronze, "customer_id", 0.01).collect()}
    counts = Counter(r.customer_id for r in bronze.select("customer_id").collect() if r.customer_id is not None)
    want = {c: k / n for c, k in counts.items() if k >= 0.01 * n}
    assert got.keys() == want.keys()
    assert all(abs(got[c] - want[c]) < 1e-12 for c in got)


def _numpy_fixpoint(xs):
    xs = np.asarray(xs, dtype=float)
    rounds = 0
    while True:
        m, sd = xs.mean(), xs.std()
        keep = np.abs(xs - m) <= 3 * sd
        if keep.all():
            return len(xs), rounds, m, sd
        xs, rounds = xs[keep], rounds + 1


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_trimming_matches_numpy_in_both_paths(spark, limit):
    # Made-up amounts with a few far outliers, and a group of equal values.
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.normal(100, 10, 300)] + [("a", 5000.0), ("a", -4000.0), ("a", 900.0)]
    rows += [("b", 1.0)] * 5 + [(None, 3.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in outliers.trim_to_fixpoint(df, "g", "x", in_task_limit=limit).collect()}
    assert set(got) == {"a", "b"}
    for g in ("a", "b"):
        xs = [x for k, x in rows if k == g and x is not None]
        kept, rounds, m, sd = _numpy_fixpoint(xs)
        r = got[g]
        assert (r.rows, r.kept_rows, r.rounds) == (len(xs), kept, rounds)
        assert abs(r.mean - m) < 1e-9 and abs(r.stddev - sd) < 1e-9
        assert abs(r.lower - (m - 3 * sd)) < 1e-9 and abs(r.upper - (m + 3 * sd)) < 1e-9


def test_sample_sizes_membership_and_partition_independence(spark, small_root):
    scored = with_sentiment(common.bronze(spark, small_root))
    from txsieve.operators.validate import quarantine

    q = quarantine(scored, active_rules(scored, AS_OF))
    k = 7
    one = sampling.sample_per_group(q, "dq_failure_reason", k, seed=3)
    other = sampling.sample_per_group(q.repartition(5), "dq_failure_reason", k, seed=3)
    rows_one = Counter(tuple(r) for r in one.collect())
    assert rows_one == Counter(tuple(r) for r in other.collect())
    population = Counter(tuple(r) for r in q.collect())
    sizes = Counter(r.dq_failure_reason for r in q.collect())
    got_sizes = Counter(row[-1] for row in rows_one.elements())
    assert got_sizes == {reason: min(k, n) for reason, n in sizes.items()}
    for row, times in rows_one.items():
        assert times <= population[row]
    assert Counter(tuple(r) for r in sampling.sample_per_group(q, "dq_failure_reason", k, seed=4).collect()) != rows_one


def test_sampling_copies_is_uniform(spark):
    # One group: 30 copies of one row and 10 distinct rows; each of the 40 rows is
    # equally likely, so about 3/4 of draws of size 1 hit the copied row.
    rows = [("g", "copy")] * 30 + [("g", f"r{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v string")
    hits = 0
    for seed in range(80):
        hits += sampling.sample_per_group(df, "g", 1, seed).first().v == "copy"
    assert 45 <= hits <= 75


def test_injections_are_exact_and_skip_excluded_rows(spark, small_root):
    numbered = analysis.numbered_clean_rows(spark, small_root)
    n = numbered.count()
    assert sorted(r.row_no for r in numbered.collect()) == list(range(n))
    exclude = list(range(0, n, 3))
    chosen = numbered.where(inject.chosen_rows(F.col("row_no"), n, 25, 11, exclude)).collect()
    assert len(chosen) == 25 and not {r.row_no for r in chosen} & set(exclude)

    nulls = inject.inject_null_ids(numbered, 25, 11, exclude)
    assert nulls.where(F.col("transaction_id").isNull()).count() == 25
    neg = inject.inject_negative_amounts(numbered, 25, 11, exclude)
    assert neg.where(F.col("transaction_amount") <= 0).count() == 25
    fut = inject.inject_future_dates(numbered, 25, 11, AS_OF, exclude)
    moved = fut.where(F.col("transaction_date") > F.lit(AS_OF)).collect()
    assert len(moved) == 25 and all((r.transaction_date - AS_OF).days <= 365 for r in moved)
    dup = inject.inject_duplicates(numbered, 25, 11, exclude)
    assert dup.count() == n + 25 and dup.dropDuplicates().count() == n
    mism = with_sentiment(inject.inject_rating_mismatch(numbered, 25, 11, exclude))
    rule = active_rules(mism, AS_OF)[-1]
    assert mism.where(rule.violation).count() == 25

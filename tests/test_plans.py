"""Plan shapes of the default jobs: JVM-only expressions and the expected shuffles."""

from __future__ import annotations

import pytest

from txsieve.plans import quality, reporting, validation

JOBS = [
    validation.review_sentiment, validation.failure_reason, validation.quarantine_rows,
    validation.clean_rows, validation.exact_dedup, quality.dq_metrics, quality.rule_failure_counts,
    quality.column_null_profile, quality.conflicting_transaction_ids, reporting.daily_revenue,
    reporting.quarantine_by_reason, reporting.top_customers_by_revenue,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_default_jobs(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_clean_rows_shuffle_once_and_label_after_it(spark, small_root):
    plan = _plan(validation.clean_rows(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 1
    # The label is computed above the exchange, once per distinct row.
    assert plan.index("customer_review_sentiment") < plan.index("Exchange hashpartitioning")


def test_top_customers_use_a_bounded_sort(spark, small_root):
    plan = _plan(reporting.top_customers_by_revenue(spark, small_root))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def test_quarantine_needs_no_shuffle(spark, small_root):
    assert "Exchange" not in _plan(validation.quarantine_rows(spark, small_root))

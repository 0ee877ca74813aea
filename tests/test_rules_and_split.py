"""Rules, reasons, the clean/quarantine split and dedup on small frames built here."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from txsieve.functions.rules import active_rules
from txsieve.functions.sentiment import with_sentiment
from txsieve.operators import metrics, validate

BASE = (
    "transaction_id string, customer_id string, product_category string, "
    "transaction_amount decimal(10,2), transaction_date date, payment_method string"
)
LABELLED = BASE + ", customer_review string, star_rating int, customer_review_sentiment string"
AS_OF = date(2026, 1, 1)


def _base_rows(spark):
    # Transactions made up for the tests: a pair of copies, a row without id, a free one.
    kettle = ("K-77", "ann", "Kitchen", Decimal("31.90"), date(2024, 6, 2), "Voucher")
    rows = [
        ("L-12", "ben", "Garden", Decimal("0.00"), date(2024, 6, 9), "Invoice"),
        kettle,
        (None, "cho", "Toys", Decimal("8.25"), date(2024, 5, 30), "Cash"),
        kettle,
    ]
    return spark.createDataFrame(rows, BASE)


def test_split_keeps_one_clean_copy_and_quarantines_with_reasons(spark):
    df = _base_rows(spark)
    clean, quarantined = validate.split(df, active_rules(df, AS_OF))
    assert clean.count() == 1
    reasons = sorted(r.dq_failure_reason for r in quarantined.collect())
    assert reasons == ["transaction_amount_positive", "transaction_id_not_null"]


def test_future_date_is_quarantined_and_the_day_itself_passes(spark):
    rows = [
        ("T1", "C", "Home", Decimal("5.00"), AS_OF + timedelta(days=1), "Card"),
        ("T2", "C", "Home", Decimal("5.00"), AS_OF, "Card"),
        ("T3", "C", "Home", Decimal("5.00"), None, "Card"),
        ("T4", "C", "Home", Decimal("5.00"), date(9999, 12, 31), "Card"),
    ]
    df = spark.createDataFrame(rows, BASE)
    clean, quarantined = validate.split(df, active_rules(df, AS_OF))
    assert sorted(r.transaction_id for r in clean.collect()) == ["T2", "T3"]
    assert {r.dq_failure_reason for r in quarantined.collect()} == {"transaction_date_not_future"}


def test_metrics_without_label_column_have_four_rows(spark):
    df = _base_rows(spark)
    got = {r.rule_name: r.failed_record_count for r in metrics.quality_metrics(df, active_rules(df, AS_OF)).collect()}
    assert got == {
        "transaction_id_not_null": 1,
        "transaction_amount_positive": 1,
        "transaction_date_not_future": 0,
        "duplicate_rows_removed": 1,
    }


def test_rating_mismatch_uses_supplied_labels_and_orders_reasons(spark):
    # Reviews and labels made up for the tests; only the exact label with five stars conflicts.
    cases = [
        ("praise", "lovely colour", 5, "positive", Decimal("12.10")),
        ("conflict", "arrived broken", 5, "negative", Decimal("3.40")),
        (None, "never again", 5, "negative", Decimal("-0.01")),
        ("upper", "arrived broken", 5, "NEGATIVE", Decimal("3.40")),
        ("padded", "arrived broken", 5, "negative ", Decimal("3.40")),
        ("one-star", "arrived broken", 1, "negative", Decimal("3.40")),
        ("unrated", "arrived broken", None, "negative", Decimal("3.40")),
        ("unlabelled", "arrived broken", 5, None, Decimal("3.40")),
    ]
    rows = [(key, "dee", "Books", amount, date(2024, 8, 1), "Cash", text, stars, label)
            for key, text, stars, label, amount in cases]
    df = spark.createDataFrame(rows, LABELLED)
    rules = active_rules(df, AS_OF)
    clean, quarantined = validate.split(df, rules)
    assert {r.transaction_id for r in clean.collect()} == {"praise", "upper", "padded", "one-star", "unrated", "unlabelled"}
    assert {r.transaction_id: r.dq_failure_reason for r in quarantined.collect()} == {
        "conflict": "SEMANTIC_RATING_MISMATCH",
        None: "transaction_id_not_null; transaction_amount_positive; SEMANTIC_RATING_MISMATCH",
    }
    counts = {r.rule_name: r.failed_record_count for r in metrics.rule_failure_counts(df, rules).collect()}
    assert list(counts.values()) == [1, 1, 0, 2]


def test_rule_set_adapts_to_columns_and_names_a_missing_column(spark):
    base = _base_rows(spark)
    assert [r.name for r in active_rules(base, AS_OF)] == [
        "transaction_id_not_null", "transaction_amount_positive", "transaction_date_not_future",
    ]
    labelled = base.withColumn("star_rating", F.lit(5)).withColumn("customer_review_sentiment", F.lit("x"))
    assert active_rules(labelled, AS_OF)[-1].name == "SEMANTIC_RATING_MISMATCH"
    # Names match case-sensitively, so a differently cased column does not switch the rule on.
    other_case = base.withColumn("Star_Rating", F.lit(5)).withColumn("customer_review_sentiment", F.lit("x"))
    assert len(active_rules(other_case, AS_OF)) == 3
    with pytest.raises(ValueError, match="transaction_amount"):
        active_rules(base.drop("transaction_amount"), AS_OF)


def test_every_row_is_valid_or_quarantined_never_lost_to_null(spark):
    rows = [
        (None, None, None, None, None, None),
        ("", None, None, Decimal("0.00"), None, None),
        (" TXN", None, None, Decimal("0.01"), None, None),
    ]
    df = spark.createDataFrame(rows, BASE)
    rules = active_rules(df, AS_OF)
    clean, quarantined = validate.split(df, rules)
    assert clean.count() + quarantined.count() == 3
    assert [r.transaction_id for r in clean.collect()] == [" TXN"]
    ids = {r.transaction_id: r.dq_failure_reason for r in quarantined.collect()}
    # An empty-string id is an id; only the zero amount fails that row.
    assert ids[""] == "transaction_amount_positive"


def test_dedup_treats_nulls_as_equal_and_is_idempotent(spark):
    rows = [(None, "a"), (None, "a"), ("x", None), ("x", None), ("x", "a")]
    df = spark.createDataFrame(rows, "k string, v string")
    once = validate.dedup(df)
    assert once.count() == 3
    assertDataFrameEqual(validate.dedup(once), once)


def test_dedup_ignoring_a_column_keeps_its_smallest_value(spark):
    rows = [("a", 3), ("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "k string, ts int")
    got = sorted(tuple(r) for r in validate.dedup(df, ignore=["ts"]).collect())
    assert got == [("a", 1), ("b", 2)]


def test_duplicate_surplus_counts_invalid_copies_and_is_zero_on_empty(spark):
    df = _base_rows(spark).unionByName(_base_rows(spark).where(F.col("transaction_id").isNull()))
    surplus = metrics.duplicate_surplus(df).collect()[0]
    assert surplus.failed_record_count == 2
    empty = metrics.duplicate_surplus(df.where(F.lit(False))).collect()[0]
    assert empty.failed_record_count == 0


def test_sentiment_never_changes_which_rows_are_distinct(spark):
    rows = [("T", "C", "Home", Decimal("1.00"), date(2025, 1, 1), "Card", "Awful and slow", 5, None)] * 2
    df = spark.createDataFrame(rows, LABELLED).drop("customer_review_sentiment")
    scored = with_sentiment(df)
    clean = validate.clean(scored, active_rules(scored, AS_OF))
    assert clean.count() == 0  # a negative review with 5 stars is a mismatch

"""The word-list scorer and review presence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txsieve.functions.sentiment import review_present, with_sentiment

# Review texts made up for the tests.
CASES = [
    ("Excellent, I love it.", "positive"),
    ("Awful item, it broke within a week.", "negative"),
    ("Good value, poor packaging.", "mixed"),
    ("It does the job.", "neutral"),
    ("broken goods", "neutral"),  # whole words only
    ("GREAT", "positive"),  # case does not matter
    ("slow-delivery", "negative"),  # split at every non a-z character
    ("n/a", "neutral"),
    ("\t", "neutral"),  # a tab is a present review
    ("   ", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,label", CASES)
def test_lexicon_labels(spark, text, label):
    df = spark.createDataFrame([(text,)], "customer_review string")
    got = with_sentiment(df).collect()[0].customer_review_sentiment
    assert got == label


def test_presence_trims_only_spaces(spark):
    rows = [(None,), ("",), ("   ",), ("\t",), (" ",), ("n/a",)]
    df = spark.createDataFrame(rows, "r string")
    got = [r.p for r in df.select(review_present(F.col("r")).alias("p")).collect()]
    assert got == [False, False, False, True, True, True]


def test_existing_label_is_replaced_and_frames_without_text_are_unchanged(spark):
    df = spark.createDataFrame([("I love it", "negative")], "customer_review string, customer_review_sentiment string")
    assert with_sentiment(df).collect()[0].customer_review_sentiment == "positive"
    other = spark.createDataFrame([(1,)], "x int")
    assert with_sentiment(other).columns == ["x"]


def test_null_scorer_gives_the_column_with_nulls(spark):
    df = spark.createDataFrame([("I love it",)], "customer_review string")
    out = with_sentiment(df, scorer=None)
    assert out.columns[-1] == "customer_review_sentiment"
    assert out.collect()[0].customer_review_sentiment is None


def test_a_session_function_can_score(spark):
    from txsieve.functions.sentiment import sql_function_scorer

    # A stand-in model registered for the test: labels by text length.
    spark.udf.register("length_label", lambda t: "long" if t and len(t) > 5 else "short", "string")
    df = spark.createDataFrame([("wonderful",), ("ok",), ("  ",)], "customer_review string")
    got = [r.customer_review_sentiment for r in with_sentiment(df, sql_function_scorer("length_label")).collect()]
    assert got == ["long", "short", None]

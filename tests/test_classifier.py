"""The review classifier: its report on labels that are missing, and its accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from txsieve.functions.sentiment import review_present
from txsieve.operators import classifier
from txsieve.plans import analysis, common


def test_report_has_nulls_where_a_label_is_never_seen(spark):
    # Reviews made up for the test; none is neutral or mixed.
    words = {"positive": ["great", "lovely"], "negative": ["awful", "broken"]}
    rows = [(f"{w} {i}", label) for label, ws in words.items() for w in ws for i in range(60)]
    frame = spark.createDataFrame(rows, "text string, label string")
    training = classifier.training_rows(frame, "text", "label", seed=1)
    report = {r.label: r for r in classifier.holdout_report(classifier.train(training), training).collect()}
    assert report["mixed"].support == 0 and report["mixed"].precision is None and report["mixed"].recall is None
    assert report["positive"].support + report["negative"].support == report["overall"].support > 0
    assert report["overall"].precision > 0.9


def test_trained_classifier_is_at_least_as_good_as_the_word_list(spark, mid_root):
    report = {r.label: r for r in analysis.sentiment_classifier_train(spark, mid_root, seed=7).collect()}
    rows = classifier.training_rows(common.scored_export(spark, mid_root), "customer_review", "customer_review_sentiment", 7)
    assert report["overall"].precision >= classifier.lexicon_holdout_accuracy(rows).first().accuracy


def test_every_bronze_row_is_labelled_alike_for_equal_reviews(spark, small_root):
    scored = analysis.sentiment_model_scoring(spark, small_root)
    bronze = common.bronze(spark, small_root)
    assert scored.drop("customer_review_sentiment").exceptAll(bronze).isEmpty() and scored.count() == bronze.count()
    label = F.col("customer_review_sentiment")
    assert scored.where(label.isNull() == review_present(F.col("customer_review"))).isEmpty()
    per_text = scored.where(label.isNotNull()).groupBy("customer_review").agg(F.countDistinct(label).alias("n"))
    assert per_text.where("n > 1").isEmpty()

"""Analysis jobs: sketches, outlier bounds, review samples and seeded defect injection."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules
from pyspark.ml import PipelineModel

from txsieve.operators import approx, classifier, inject, outliers, sampling, validate
from txsieve.plans.common import bronze, clean_scored, scored_bronze, scored_export
from txsieve.schema import REASON, SENTIMENT, TRANSACTION_COLUMNS
from txsieve.session import DEFAULT_AS_OF, checkpoint_dir, fresh_dir

DEFAULT_SEED = 42


def _clean(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return clean_scored(spark, root, as_of)


def approx_distinct_customers_per_day(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per transaction day, over all bronze rows."""
    out = approx.distinct_per_group(bronze(spark, root), "transaction_date", "customer_id", rsd)
    return out.withColumnRenamed("approx_distinct", "approx_customers")


def approx_amount_quantiles_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, p90 and p99 of validated amounts per product category."""
    out = approx.quantiles_per_group(_clean(spark, root, as_of), "product_category", "transaction_amount")
    return out.select("product_category", "rows", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_heavy_customers(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Customers holding at least ``phi`` of all bronze rows, with their share."""
    return approx.heavy_hitters(bronze(spark, root), "customer_id", phi)


APPROX_HEAVY_CUSTOMERS_SQL = """SELECT customer_id, count(*) / (SELECT count(*) FROM bronze_txn) AS est_share
FROM bronze_txn WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_txn)"""


def amount_outlier_fixpoint(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per-category amount bounds from three-sigma trimming repeated until nothing changes."""
    return outliers.trim_to_fixpoint(_clean(spark, root, as_of), "product_category", "transaction_amount")


def quarantine_sample_per_reason(
    spark: SparkSession, root: str, k: int = 20, seed: int = DEFAULT_SEED, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """A seeded sample of up to k quarantined rows per failure reason, for manual review."""
    df = scored_bronze(spark, root)
    quarantined = validate.quarantine(df, active_rules(df, as_of))
    return sampling.sample_per_group(quarantined, REASON, k, seed)


def numbered_clean_rows(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The eight record fields of the clean rows, numbered densely by ``row_no``."""
    return inject.number_rows(_clean(spark, root, as_of).select(*TRANSACTION_COLUMNS))


def inject_duplicates(
    spark: SparkSession, root: str, k: int = 100, seed: int = DEFAULT_SEED, exclude: Iterable[int] = ()
) -> DataFrame:
    """Clean rows plus one exact copy of each of k seeded rows."""
    return inject.inject_duplicates(numbered_clean_rows(spark, root), k, seed, exclude)


def inject_null_ids(
    spark: SparkSession, root: str, k: int = 100, seed: int = DEFAULT_SEED, exclude: Iterable[int] = ()
) -> DataFrame:
    """Clean rows with the id blanked (a real NULL) in exactly k seeded rows."""
    return inject.inject_null_ids(numbered_clean_rows(spark, root), k, seed, exclude)


def inject_negative_amounts(
    spark: SparkSession, root: str, k: int = 200, seed: int = DEFAULT_SEED, exclude: Iterable[int] = ()
) -> DataFrame:
    """Clean rows with the amount negated in exactly k seeded rows."""
    return inject.inject_negative_amounts(numbered_clean_rows(spark, root), k, seed, exclude)


def inject_future_dates(
    spark: SparkSession,
    root: str,
    k: int = 100,
    seed: int = DEFAULT_SEED,
    exclude: Iterable[int] = (),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Clean rows with exactly k seeded rows moved 1 to 365 days after ``as_of``."""
    return inject.inject_future_dates(numbered_clean_rows(spark, root), k, seed, as_of, exclude)


def inject_rating_mismatch(
    spark: SparkSession, root: str, k: int = 100, seed: int = DEFAULT_SEED, exclude: Iterable[int] = ()
) -> DataFrame:
    """Clean rows with exactly k seeded rows given five stars and a strongly negative review."""
    return inject.inject_rating_mismatch(numbered_clean_rows(spark, root), k, seed, exclude)


def _trained(spark: SparkSession, root: str, seed: int):
    checkpoint_dir(spark)
    rows = classifier.training_rows(scored_export(spark, root), "customer_review", SENTIMENT, seed).checkpoint()
    return rows, classifier.train(rows)


def sentiment_classifier_train(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the review classifier on the export's hosted labels; holdout quality per label.

    The fitted model is saved under the shared checkpoint folder for scoring.
    """
    rows, model = _trained(spark, root, seed)
    model.write().save(fresh_dir(spark, "sentiment-model"))
    return classifier.holdout_report(model, rows)


def sentiment_model_scoring(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, model_path: str | None = None
) -> DataFrame:
    """Every bronze row with the trained classifier's label (NULL for absent reviews).

    ``model_path`` names a model saved by ``sentiment_classifier_train``; without
    one, the model is trained here the same way.
    """
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = _trained(spark, root, seed)[1]
    return classifier.predict(model, bronze(spark, root), "customer_review", SENTIMENT)

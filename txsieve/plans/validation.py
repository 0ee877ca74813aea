"""Validation jobs over the bronze layer: rules, reasons, the clean/quarantine split
and deduplication. Each job reads whole tables under ``root``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.rules import active_rules, any_violation
from txsieve.functions.sentiment import review_present, with_sentiment
from txsieve.operators import validate
from txsieve.plans.common import (
    FLAG_COLUMNS,
    REASON_SQL,
    SCORED_FLAGGED_SQL,
    bronze,
    clean_scored,
    flags_sql,
    scored_bronze,
    scored_export,
    scored_sql,
)
from txsieve.schema import (
    RULE_AMOUNT_POSITIVE,
    RULE_DATE_NOT_FUTURE,
    RULE_ID_NOT_NULL,
    RULE_RATING_MISMATCH,
)
from txsieve.session import DEFAULT_AS_OF


def _rule(df: DataFrame, name: str, as_of: date):
    return next(r for r in active_rules(df, as_of) if r.name == name)


# --- presence and sentiment -------------------------------------------------------

def review_presence(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with ``review_present``: the review is worth scoring."""
    return bronze(spark, root).withColumn("review_present", review_present(F.col("customer_review")))


REVIEW_PRESENCE_SQL = """SELECT *, coalesce(length(trim(customer_review)) > 0, false) AS review_present
FROM bronze_txn"""


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows labelled by the default word-list scorer."""
    return scored_bronze(spark, root)


REVIEW_SENTIMENT_SQL = f"WITH {scored_sql()}\nSELECT * FROM scored"


# --- single rules -----------------------------------------------------------------

def rule_id_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose transaction id is missing."""
    df = bronze(spark, root)
    return df.where(_rule(df, RULE_ID_NOT_NULL, DEFAULT_AS_OF).violation)


RULE_ID_NOT_NULL_SQL = "SELECT * FROM bronze_txn WHERE transaction_id IS NULL"


def rule_amount_positive(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose amount is missing, zero or negative."""
    df = bronze(spark, root)
    return df.where(_rule(df, RULE_AMOUNT_POSITIVE, DEFAULT_AS_OF).violation)


RULE_AMOUNT_POSITIVE_SQL = (
    "SELECT * FROM bronze_txn WHERE NOT coalesce(transaction_amount > 0, false)"
)


def rule_date_not_future(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bronze rows dated after the validation day."""
    df = bronze(spark, root)
    return df.where(_rule(df, RULE_DATE_NOT_FUTURE, as_of).violation)


RULE_DATE_NOT_FUTURE_SQL = "SELECT * FROM bronze_txn WHERE transaction_date > DATE '2026-01-01'"


def rule_rating_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Export rows whose supplied label is exactly 'negative' with 5 stars."""
    df = scored_export(spark, root)
    return df.where(_rule(df, RULE_RATING_MISMATCH, DEFAULT_AS_OF).violation)


RULE_RATING_MISMATCH_SQL = """SELECT * FROM scored_txn
WHERE customer_review_sentiment = 'negative' AND star_rating = 5"""


def adaptive_rule_set(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The active rules, in order, for bronze as stored, bronze scored, and the export.

    Choosing rules is planning work on column names; the output lists the choice
    as (frame, position, rule_name) rows.
    """
    frames = {
        "bronze": bronze(spark, root),
        "bronze_scored": scored_bronze(spark, root),
        "scored": scored_export(spark, root),
    }
    rows = [
        (frame, position, rule.name)
        for frame, df in frames.items()
        for position, rule in enumerate(active_rules(df, as_of), start=1)
    ]
    return spark.createDataFrame(rows, "frame string, position int, rule_name string")


ADAPTIVE_RULE_SET_SQL = """SELECT * FROM (VALUES
  ('bronze', 1, 'transaction_id_not_null'), ('bronze', 2, 'transaction_amount_positive'),
  ('bronze', 3, 'transaction_date_not_future'),
  ('bronze_scored', 1, 'transaction_id_not_null'), ('bronze_scored', 2, 'transaction_amount_positive'),
  ('bronze_scored', 3, 'transaction_date_not_future'), ('bronze_scored', 4, 'SEMANTIC_RATING_MISMATCH'),
  ('scored', 1, 'transaction_id_not_null'), ('scored', 2, 'transaction_amount_positive'),
  ('scored', 3, 'transaction_date_not_future'), ('scored', 4, 'SEMANTIC_RATING_MISMATCH')
) AS t(frame, position, rule_name)"""


# --- reasons and the split ----------------------------------------------------------

def failure_reason(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every scored bronze row with the ordered names of the rules it violates."""
    df = scored_bronze(spark, root)
    return validate.annotate(df, active_rules(df, as_of))


FAILURE_REASON_SQL = SCORED_FLAGGED_SQL + f"""SELECT * EXCLUDE ({FLAG_COLUMNS}),
  {REASON_SQL} AS dq_failure_reason
FROM flagged"""


def quarantine_rows(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Scored bronze rows that violate any rule, copies kept, with their reason."""
    df = scored_bronze(spark, root)
    return validate.quarantine(df, active_rules(df, as_of))


QUARANTINE_ROWS_SQL = SCORED_FLAGGED_SQL + f"""SELECT * EXCLUDE ({FLAG_COLUMNS}),
  {REASON_SQL} AS dq_failure_reason
FROM flagged WHERE _bad"""


def clean_rows(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct scored bronze rows that violate no rule."""
    return clean_scored(spark, root, as_of)


CLEAN_ROWS_SQL = SCORED_FLAGGED_SQL + f"SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad"


def labelled_rule_split(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct valid rows of the export, judged with its supplied labels (no rescoring)."""
    df = scored_export(spark, root)
    return validate.clean(df, active_rules(df, as_of))


def labelled_quarantine(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The quarantine side of ``labelled_rule_split``."""
    df = scored_export(spark, root)
    return validate.quarantine(df, active_rules(df, as_of))


LABELLED_RULE_SPLIT_SQL = f"WITH {flags_sql('scored_txn')}\n" + (
    f"SELECT DISTINCT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged WHERE NOT _bad"
)

LABELLED_QUARANTINE_SQL = f"WITH {flags_sql('scored_txn')}\n" + (
    f"SELECT * EXCLUDE ({FLAG_COLUMNS}), {REASON_SQL} AS dq_failure_reason FROM flagged WHERE _bad"
)


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with exact copies removed (all columns, NULL equals NULL)."""
    return validate.dedup(bronze(spark, root))


EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM bronze_txn"


def dedup_ignore_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bronze deduplicated without the load time, keeping the earliest load time."""
    return validate.dedup(bronze(spark, root), ignore=["_bronze_insert_ts"])


DEDUP_IGNORE_AUDIT_SQL = """SELECT transaction_id, customer_id, product_category, transaction_amount,
  transaction_date, payment_method, customer_review, star_rating,
  min(_bronze_insert_ts) AS _bronze_insert_ts, promo_code
FROM bronze_txn
GROUP BY ALL"""


def quarantine_release_on_later_date(
    spark: SparkSession,
    root: str,
    as_of1: date = DEFAULT_AS_OF,
    as_of2: date = date(2026, 7, 1),
) -> DataFrame:
    """Distinct rows clean at ``as_of2`` but not at ``as_of1``.

    Such a row's only violation at ``as_of1`` is the future date, and its date is
    not after ``as_of2``; the job selects exactly those in one filtered scan and
    one deduplication, instead of computing both clean sets and a difference.
    """
    rows = bronze(spark, root)
    df = with_sentiment(rows)
    later = active_rules(df, as_of2)
    earlier = {r.name: r for r in active_rules(df, as_of1)}
    still_valid = ~any_violation(later)
    was_future = earlier[RULE_DATE_NOT_FUTURE].violation
    # Deduplicate on the bronze columns and label each distinct row once afterwards.
    released = df.where(still_valid & was_future).select(*rows.columns)
    return with_sentiment(validate.dedup(released))


QUARANTINE_RELEASE_ON_LATER_DATE_SQL = f"""WITH {scored_sql()},
{flags_sql('scored', date(2026, 7, 1), name='flagged_later')},
{flags_sql('scored', name='flagged_earlier')}
SELECT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged_later WHERE NOT _bad
EXCEPT
SELECT * EXCLUDE ({FLAG_COLUMNS}) FROM flagged_earlier WHERE NOT _bad"""

"""Jobs that hold the word-list sentiment scorer against the hosted model's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, WORD_SPLIT, review_present, with_sentiment
from txsieve.operators.metrics import count_if
from txsieve.plans.common import scored_export, scored_sql
from txsieve.schema import SENTIMENT

LABELS = ("positive", "negative", "neutral", "mixed")


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Rows per pair of hosted and local label, and how many break the rating rule by either.

    Hosted labels are compared without outer spaces and case, but the rule takes them as stored.
    """
    rows = with_sentiment(scored_export(spark, root), out="local_label")
    five_stars = F.coalesce(F.col("star_rating") == 5, F.lit(False))
    return rows.groupBy(F.lower(F.trim(SENTIMENT)).alias("hosted_label"), "local_label").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_if(five_stars & F.col(SENTIMENT).eqNullSafe("negative")).alias("hosted_violations"),
        count_if(five_stars & F.col("local_label").eqNullSafe("negative")).alias("local_violations"),
    )


SCORER_AGREEMENT_SQL = f"""WITH export AS (SELECT * RENAME (customer_review_sentiment AS hosted) FROM scored_txn),
{scored_sql('export')}
SELECT lower(trim(hosted, ' ')) AS hosted_label, customer_review_sentiment AS local_label, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (hosted = 'negative' AND star_rating = 5) AS BIGINT) AS hosted_violations,
  CAST(count(*) FILTER (customer_review_sentiment = 'negative' AND star_rating = 5) AS BIGINT) AS local_violations
FROM scored GROUP BY ALL"""


def sentiment_word_candidates(spark: SparkSession, root: str) -> DataFrame:
    """How often each word of a review goes with a negative or positive hosted label.

    Equal rows count once, and so does a word within a review. ``listed`` tells the words
    that the local scorer already knows.
    """
    label = F.lower(F.trim(SENTIMENT))
    rows = scored_export(spark, root).distinct().where(review_present(F.col("customer_review")) & label.isin(*LABELS))
    words = F.array_distinct(F.split(F.lower("customer_review"), WORD_SPLIT))
    word = F.col("word")
    return rows.select(label.alias("_label"), F.explode(words).alias("word")).where(word != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg((F.col("_label") == "negative").cast("int")).alias("negative_share"),
        F.avg((F.col("_label") == "positive").cast("int")).alias("positive_share"),
    ).withColumn("listed", F.when(word.isin(*NEGATIVE_WORDS), "negative").when(word.isin(*POSITIVE_WORDS), "positive"))


SENTIMENT_WORD_CANDIDATES_SQL = f"""WITH labelled AS (
  SELECT lower(trim(customer_review_sentiment, ' ')) AS label,
    unnest(list_distinct(regexp_split_to_array(lower(customer_review), '[^a-z]+'))) AS word
  FROM (SELECT DISTINCT * FROM scored_txn)
  WHERE trim(customer_review, ' ') <> '' AND lower(trim(customer_review_sentiment, ' ')) IN {LABELS}
)
SELECT word, CAST(count(*) AS BIGINT) AS review_rows, count_if(label = 'negative') / count(*) AS negative_share,
  count_if(label = 'positive') / count(*) AS positive_share,
  CASE WHEN word IN {NEGATIVE_WORDS} THEN 'negative' WHEN word IN {POSITIVE_WORDS} THEN 'positive' END AS listed
FROM labelled WHERE word <> '' GROUP BY word"""

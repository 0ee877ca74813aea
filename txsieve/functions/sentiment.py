"""Review presence and sentiment labels as Spark column expressions.

The default scorer looks for listed words entirely inside the JVM (``rlike``), so
scoring stays in whole-stage code generation and never ships rows to Python. Any ``Column -> Column`` function can replace it,
for example a trained model applied through a pandas UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.schema import SENTIMENT

# Default word lists of the lexicon scorer: whole, lower-case words.
NEGATIVE_WORDS = ("awful", "terrible", "broke", "unusable", "disappointing", "poor", "problems", "slow")
POSITIVE_WORDS = ("excellent", "fantastic", "great", "good", "happy", "best", "perfectly", "love")

# Separator of words: every character outside a to z, after lower-casing.
WORD_SPLIT = "[^a-z]+"

Scorer = Callable[[Column], Column]


def review_present(text: Column) -> Column:
    """True when the text is not NULL and not empty after trimming spaces (U+0020 only)."""
    return F.coalesce(F.length(F.trim(text)) > 0, F.lit(False))


def _has_word(lowered: Column, words: tuple[str, ...]) -> Column:
    """Whether one of ``words`` stands in the text between characters outside a to z."""
    possible = [w for w in words if re.fullmatch("[a-z]+", w)]
    if not possible:
        return F.lit(False)
    return F.coalesce(lowered.rlike(f"(?<![a-z])(?:{'|'.join(possible)})(?![a-z])"), F.lit(False))


def lexicon_scorer(
    text: Column,
    negative: tuple[str, ...] = NEGATIVE_WORDS,
    positive: tuple[str, ...] = POSITIVE_WORDS,
) -> Column:
    """Label text 'mixed', 'negative', 'positive' or 'neutral' by whole-word hits.

    Each list is looked for once per text, without splitting it into words.
    """
    neg, pos = (_has_word(F.lower(text), words) for words in (negative, positive))
    return (
        F.when(neg, F.when(pos, F.lit("mixed")).otherwise(F.lit("negative")))
        .when(pos, F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )


def sql_function_scorer(function_name: str) -> Scorer:
    """A scorer that calls a SQL function of the session by name.

    This is how a platform's hosted sentiment function, or a model registered as a
    UDF, plugs into ``with_sentiment`` and the stages. The function is called only
    inside the presence guard, but Spark may still evaluate it on absent reviews,
    so it must accept NULL and blank text.
    """

    def score(text: Column) -> Column:
        return F.call_function(function_name, text)

    return score


def null_scorer(text: Column) -> Column:
    """The scorer used when no model is available: every label is NULL."""
    return F.lit(None).cast("string")


def with_sentiment(
    df: DataFrame,
    scorer: Scorer | None = lexicon_scorer,
    text: str = "customer_review",
    out: str = SENTIMENT,
) -> DataFrame:
    """Add (or replace) the sentiment column; absent reviews get NULL.

    A frame without the text column is returned unchanged. ``scorer=None`` gives
    the column with NULL on every row.
    """
    if text not in df.columns:
        return df
    score = (scorer or null_scorer)(F.col(text))
    label = F.when(review_present(F.col(text)), score).otherwise(F.lit(None).cast("string"))
    return df.withColumn(out, label)

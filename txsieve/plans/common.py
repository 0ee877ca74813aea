"""Inputs shared by the table jobs, and the SQL fragments their reference queries share.

A table root holds one Parquet table per name (``<root>/<name>.parquet``). The SQL
fragments restate the scorer and the rules in DuckDB's dialect; tests compare each
job with its reference query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txsieve.functions.rules import active_rules, any_violation
from txsieve.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, Scorer, lexicon_scorer, with_sentiment
from txsieve.operators.validate import dedup
from txsieve.schema import LINE_TABLES, TABLE_SCHEMAS
from txsieve.session import DEFAULT_AS_OF, table_path


class TableMismatch(ValueError):
    """A stored table whose columns don't fit what the jobs expect of it."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root`` with all the columns stored in any of its files.

    Columns that the jobs know come first, in their declared order, and must have the
    declared types; others follow, so a column added to the feed later takes part in
    everything that compares or keeps whole rows. A known column that no file holds
    is left out: rules that need it name it in their error. Tables of lines can't do
    without any of their columns.
    """
    df = spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    stored = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name in stored and stored[f.name] != f.dataType:
            raise TableMismatch(f"column {f.name} of {name} is {stored[f.name].simpleString()}, not {f.dataType.simpleString()}")
        if f.name not in stored and name in LINE_TABLES:
            raise TableMismatch(f"table {name} lacks the column {f.name}")
    known = [f.name for f in declared.fields if f.name in stored]
    return df.select(*known, *[c for c in df.columns if c not in known])


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze layer as stored."""
    return read_table(spark, root, "bronze_txn")


def scored_bronze(spark: SparkSession, root: str, scorer: Scorer | None = lexicon_scorer) -> DataFrame:
    """Bronze with ``customer_review_sentiment`` from ``scorer`` (the word list by default)."""
    return with_sentiment(bronze(spark, root), scorer)


def clean_scored(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, scorer: Scorer | None = lexicon_scorer) -> DataFrame:
    """Distinct valid rows of scored bronze, scoring each distinct row once.

    The sentiment label is a function of the row, so deduplicating on the bronze
    columns and labelling afterwards gives the same rows as labelling first. The
    label is then computed after the shuffle, once per distinct row, and is not
    shuffled; before the shuffle it is only evaluated inside the validity filter,
    for the rows whose rating makes the mismatch rule possible.
    """
    rows = bronze(spark, root)
    scored = with_sentiment(rows, scorer)
    valid = scored.where(~any_violation(active_rules(scored, as_of))).select(*rows.columns)
    return with_sentiment(dedup(valid), scorer)


def scored_export(spark: SparkSession, root: str) -> DataFrame:
    """The export whose sentiment label came from a hosted model."""
    return read_table(spark, root, "scored_txn")


def _sql_list(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def scored_sql(source: str = "bronze_txn") -> str:
    """CTE ``scored``: ``source`` plus the word-list sentiment label."""
    neg, pos = _sql_list(NEGATIVE_WORDS), _sql_list(POSITIVE_WORDS)
    return f"""scored AS (
  SELECT * EXCLUDE (_w),
    CASE WHEN customer_review IS NULL OR length(trim(customer_review)) = 0 THEN NULL
         WHEN list_has_any(_w, {neg}) AND list_has_any(_w, {pos}) THEN 'mixed'
         WHEN list_has_any(_w, {neg}) THEN 'negative'
         WHEN list_has_any(_w, {pos}) THEN 'positive'
         ELSE 'neutral' END AS customer_review_sentiment
  FROM (SELECT *, regexp_split_to_array(lower(customer_review), '[^a-z]+') AS _w FROM {source})
)"""


def flags_sql(
    source: str = "scored", as_of: date = DEFAULT_AS_OF, mismatch: bool = True, name: str = "flagged"
) -> str:
    """CTE ``name``: ``source`` plus one boolean per rule (_r1.._r4) and ``_bad``."""
    r4 = (
        "coalesce(customer_review_sentiment = 'negative' AND star_rating = 5, false)"
        if mismatch
        else "false"
    )
    return f"""{name} AS (
  SELECT *, _r1 OR _r2 OR _r3 OR _r4 AS _bad FROM (
    SELECT *,
      transaction_id IS NULL AS _r1,
      NOT coalesce(transaction_amount > 0, false) AS _r2,
      coalesce(transaction_date > DATE '{as_of.isoformat()}', false) AS _r3,
      {r4} AS _r4
    FROM {source})
)"""


REASON_SQL = """concat_ws('; ',
      CASE WHEN _r1 THEN 'transaction_id_not_null' END,
      CASE WHEN _r2 THEN 'transaction_amount_positive' END,
      CASE WHEN _r3 THEN 'transaction_date_not_future' END,
      CASE WHEN _r4 THEN 'SEMANTIC_RATING_MISMATCH' END)"""

FLAG_COLUMNS = "_r1, _r2, _r3, _r4, _bad"

# Bronze scored with the word list, then flagged at the default validation day.
SCORED_FLAGGED_SQL = f"WITH {scored_sql()},\n{flags_sql()}\n"

"""Landing CSV files held as lines, parsed and validated with Spark expressions.

Landing data arrives as files of CSV lines. Here a file is a set of rows
``(file_name, line_no, line)``; line 1 is the header and every later line is one
record. Records are split into fields, unquoted and type-checked with built-in
regex and ``try_*`` expressions, so parsing runs in the JVM inside whole-stage code
generation and scales with the number of lines, however they are partitioned.

Field rules: fields are comma-separated and may be double-quoted; inside quotes a
doubled quote stands for one quote. An empty field, quoted or not, is NULL; any
other text is kept exactly. A record is malformed when it is not well-formed CSV,
has other than eight fields, holds a line break, or has an amount that is not a
decimal fitting decimal(10,2), a date that is not a valid yyyy-MM-dd date, or a
rating that is not an integer.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.schema import BRONZE_TS, TRANSACTION_COLUMNS

# The header line that names the eight record fields in order.
EXPECTED_HEADER = ",".join(TRANSACTION_COLUMNS)

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a quote), or empty.
# Possessive runs make the matcher step over whole stretches of text instead of
# recursing once per character, so long quoted reviews cannot exhaust the stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
_WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# Each field with the comma before it; lines are matched with a comma prepended, so
# no match is empty and the matcher never skips a separator.
_FIELDS = rf",({_FIELD})"

_AMOUNT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INTEGER = r"^[+-]?[0-9]+$"


def _unquote(field: Column) -> Column:
    """Field text without its quotes (a doubled quote inside becomes one); NULL when empty."""
    inner = F.when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)
    return F.when(F.length(inner) == 0, F.lit(None).cast("string")).otherwise(inner)


def parse_records(lines: DataFrame, line: str = "line", cause: str | None = None) -> DataFrame:
    """Add the eight typed transaction fields and ``_malformed`` to each record line.

    ``_malformed`` is true or false, never NULL. Typed values of a malformed
    record are meaningless and must not be used. A column named by ``cause`` tells the
    first thing wrong with a record: 'line_break', 'field_count' (also when its quotes
    leave no fields to count), 'amount', 'date' or 'rating'; it is NULL for a sound one.
    """
    raw = F.col(line)
    well_formed = raw.rlike(_WELL_FORMED) & ~raw.contains("\n") & ~raw.contains("\r")
    fields = F.when(well_formed, F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(_FIELDS), 1))
    staged = lines.withColumn("_text", F.transform(fields, _unquote))
    t = F.col("_text")  # fields are read with get(), which gives NULL past the end
    amount = F.expr("try_cast(get(_text, 3) AS DECIMAL(10,2))")
    day = F.expr("try_to_date(get(_text, 4), 'yyyy-MM-dd')")
    rating = F.expr("try_cast(get(_text, 7) AS INT)")
    bad_amount = F.get(t, 3).isNotNull() & (~F.get(t, 3).rlike(_AMOUNT) | amount.isNull())
    bad_date = F.get(t, 4).isNotNull() & (~F.get(t, 4).rlike(_DATE) | day.isNull())
    bad_rating = F.get(t, 7).isNotNull() & (~F.get(t, 7).rlike(_INTEGER) | rating.isNull())
    malformed = (
        t.isNull()
        | (F.size(t) != len(TRANSACTION_COLUMNS))
        | F.coalesce(bad_amount | bad_date | bad_rating, F.lit(False))
    )
    typed = [
        F.get(t, 0).alias("transaction_id"),
        F.get(t, 1).alias("customer_id"),
        F.get(t, 2).alias("product_category"),
        amount.alias("transaction_amount"),
        day.alias("transaction_date"),
        F.get(t, 5).alias("payment_method"),
        F.get(t, 6).alias("customer_review"),
        rating.alias("star_rating"),
    ]
    if cause is not None:
        first_fault = (
            F.when(raw.contains("\n") | raw.contains("\r"), "line_break")
            .when(t.isNull() | (F.size(t) != len(TRANSACTION_COLUMNS)), "field_count")
            .when(bad_amount, "amount").when(bad_date, "date").when(bad_rating, "rating")
        )
        typed.append(first_fault.alias(cause))
    return staged.select(*lines.columns, *typed, malformed.alias("_malformed"))


def records(landing: DataFrame) -> DataFrame:
    """Record lines (every line after the header) with parsed values and ``_malformed``."""
    return parse_records(landing.where(F.col("line_no") > 1))


def file_report(landing: DataFrame) -> DataFrame:
    """Per file: records, malformed records, first bad line, accepted, header_ok.

    One aggregate on file_name with partial aggregation before the exchange, so
    a file with a large share of all lines costs one partial row per task.
    """
    parsed = parse_records(landing.select("file_name", "line_no", "line"))
    is_record = F.col("line_no") > 1
    bad = is_record & F.col("_malformed")
    return parsed.groupBy("file_name").agg(
        F.count(F.when(is_record, F.lit(1))).cast("bigint").alias("records"),
        F.count(F.when(bad, F.lit(1))).cast("bigint").alias("malformed"),
        F.min(F.when(bad, F.col("line_no"))).cast("bigint").alias("first_bad_line"),
        (F.count(F.when(bad, F.lit(1))) == 0).alias("accepted"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(EXPECTED_HEADER))),
            F.lit(False),
        ).alias("header_ok"),
    )


def select_files(landing: DataFrame, files: Iterable[str] | None) -> DataFrame:
    if files is None:
        return landing
    return landing.where(F.col("file_name").isin(list(files)))


def strict_scan(landing: DataFrame, files: Iterable[str] | None = None) -> DataFrame:
    """Read the chosen files as one load; any malformed record fails the whole scan.

    The check is a filter that raises on a malformed record. Filters are never
    pruned, so even a bare ``count()`` parses and validates every field.
    """
    parsed = records(select_files(landing, files))
    guard = F.when(
        F.col("_malformed"),
        F.raise_error(F.concat(F.lit("malformed CSV record in "), F.col("file_name"), F.lit(" line "),
                               F.col("line_no").cast("string"))),
    ).isNull()
    return parsed.where(guard).select(*TRANSACTION_COLUMNS)


def loadable_records(landing: DataFrame) -> DataFrame:
    """Records of the files that hold no malformed record; rejected files give nothing.

    Files with a malformed record are found by one aggregate and removed with an
    anti-join; adaptive execution broadcasts the (usually short) list of rejected
    files, or splits a skewed file's partition when it cannot.
    """
    parsed = records(landing)
    rejected = parsed.where(F.col("_malformed")).select("file_name").distinct()
    return parsed.join(rejected, "file_name", "left_anti")


def stamp(df: DataFrame, run_ts: datetime, column: str = BRONZE_TS) -> DataFrame:
    """Add an audit timestamp equal to ``run_ts`` on every row.

    The value is a literal fixed when the plan is built, so every task and every
    recomputation of the rows sees the same timestamp.
    """
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def bronze_batch(landing: DataFrame, run_ts: datetime) -> DataFrame:
    """The bronze rows one ingest of ``landing`` appends: accepted records, stamped."""
    return stamp(loadable_records(landing).select(*TRANSACTION_COLUMNS), run_ts)

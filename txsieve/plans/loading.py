"""Loading jobs: landing files to records, file reports, CSV export and audit stamps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txsieve.plans.common import bronze, read_table
from txsieve.schema import BRONZE_TS, TRANSACTION_COLUMNS
from txsieve.session import DEFAULT_RUN_TS, fresh_dir
from txsieve.sources import landing, tables


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_csv")


def csv_strict_scan(spark: SparkSession, root: str, files: Iterable[str] | None = None) -> DataFrame:
    """The chosen landing files read as one load; fails on any malformed record.

    Without ``files`` the load takes every file that ``malformed_file_report`` accepts.
    """
    lines = landing_lines(spark, root)
    if files is None:
        return landing.loadable_records(lines).select(*TRANSACTION_COLUMNS)
    return landing.strict_scan(lines, files)


def malformed_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: records, malformed records, first bad line, accepted, header_ok."""
    return landing.file_report(landing_lines(spark, root))


# DuckDB restatement of the record checks, used as the reference for the file report.
_FIELD_SQL = r'"(?:[^"]|"")*"|[^,"][^,]*|'


def records_sql(source: str = "landing_csv") -> str:
    """CTE ``checked``: the lines of ``source`` with their fields ``t`` and whether they are ``bad``."""
    return rf"""recs AS (
  SELECT file_name, line_no, line,
    regexp_full_match(line, '(?:{_FIELD_SQL})(?:,(?:{_FIELD_SQL}))*') AND strpos(line, chr(10)) = 0
      AND strpos(line, chr(13)) = 0 AS wf,
    list_transform(regexp_extract_all(',' || line, ',({_FIELD_SQL})', 1),
      lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS t
  FROM {source}
), checked AS (
  SELECT *, NOT wf OR len(t) <> 8
    OR (t[4] IS NOT NULL AND (NOT regexp_full_match(t[4], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                              OR TRY_CAST(t[4] AS DECIMAL(10,2)) IS NULL))
    OR (t[5] IS NOT NULL AND (NOT regexp_full_match(t[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              OR TRY_STRPTIME(t[5], '%Y-%m-%d') IS NULL))
    OR (t[8] IS NOT NULL AND (NOT regexp_full_match(t[8], '[+-]?[0-9]+') OR TRY_CAST(t[8] AS INTEGER) IS NULL))
    AS bad
  FROM recs
)"""


_RECORDS_SQL = records_sql()

MALFORMED_FILE_REPORT_SQL = f"""WITH {_RECORDS_SQL}
SELECT file_name,
  CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE line_no > 1 AND bad) AS BIGINT) AS malformed,
  CAST(min(line_no) FILTER (WHERE line_no > 1 AND bad) AS BIGINT) AS first_bad_line,
  count(*) FILTER (WHERE line_no > 1 AND bad) = 0 AS accepted,
  coalesce(bool_or(line_no = 1 AND line = '{landing.EXPECTED_HEADER}'), false) AS header_ok
FROM checked GROUP BY file_name"""


# Typed records of the files without a malformed record, as one load would append them.
LOADABLE_RECORDS_SQL = f"""WITH {_RECORDS_SQL},
accepted_files AS (
  SELECT file_name FROM checked GROUP BY file_name
  HAVING count(*) FILTER (WHERE line_no > 1 AND bad) = 0
)
SELECT t[1] AS transaction_id, t[2] AS customer_id, t[3] AS product_category,
  TRY_CAST(t[4] AS DECIMAL(10,2)) AS transaction_amount,
  CAST(TRY_STRPTIME(t[5], '%Y-%m-%d') AS DATE) AS transaction_date,
  t[6] AS payment_method, t[7] AS customer_review, TRY_CAST(t[8] AS INTEGER) AS star_rating
FROM checked WHERE line_no > 1 AND file_name IN (SELECT file_name FROM accepted_files)"""


CSV_STRICT_SCAN_SQL = LOADABLE_RECORDS_SQL


def csv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Bronze records written as UTF-8 CSV with headers, then read back strictly."""
    path = fresh_dir(spark, "csv-export")
    tables.write_csv(bronze(spark, root).select(*TRANSACTION_COLUMNS), path)
    return tables.read_csv_strict(spark, path)


CSV_EXPORT_ROUND_TRIP_SQL = """SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
  nullif(product_category, '') AS product_category, transaction_amount, transaction_date,
  nullif(payment_method, '') AS payment_method, nullif(customer_review, '') AS customer_review, star_rating
FROM bronze_txn"""


def audit_stamp(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, column: str = BRONZE_TS) -> DataFrame:
    """The eight record fields of bronze with one audit timestamp for the whole write."""
    return landing.stamp(bronze(spark, root).select(*TRANSACTION_COLUMNS), run_ts, column)


AUDIT_STAMP_SQL = f"""SELECT transaction_id, customer_id, product_category, transaction_amount, transaction_date,
  payment_method, customer_review, star_rating, TIMESTAMPTZ '{DEFAULT_RUN_TS.isoformat()}' AS _bronze_insert_ts
FROM bronze_txn"""

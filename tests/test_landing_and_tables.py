"""Landing CSV parsing, strict loads, and the append/overwrite guarantees of stored tables."""

from __future__ import annotations

import csv
import io
import os
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txsieve.sources import landing, tables

HEADER = landing.EXPECTED_HEADER


def _lines(spark, records, file_name="incoming/a.csv", header=HEADER):
    rows = [(file_name, 1, header)] + [(file_name, i + 2, line) for i, line in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# Records below are made up for the tests, many of them deliberately malformed.
GOOD = "T1,C1,Home,12.50,2025-01-05,Card,Nice one,4"


@pytest.mark.parametrize(
    "line,malformed",
    [
        (GOOD, False),
        ('T1,C1,Home,12.50,2025-01-05,Card,"say ""hi"", ok",4', False),
        ('T1,C1,Home,12.50,2025-01-05,Card,"",4', False),
        ("T1,C1,Home,,,Card,,", False),
        ("T1,C1,Home,zz,2025-01-05,Card,x,4", True),
        ("T1,C1,Home,EUR 20,2025-01-05,Card,x,4", True),
        ("T1,C1,Home,123456789.00,2025-01-05,Card,x,4", True),
        ("T1,C1,Home,12.50,2025-1-5,Card,x,4", True),
        ("T1,C1,Home,12.50,31/12/2025,Card,x,4", True),
        ("T1,C1,Home,12.50,2025-02-30,Card,x,4", True),
        ("T1,C1,Home,12.50,2025-01-05,Card,x,five", True),
        ("T1,C1,Home,12.50,2025-01-05,Card,x,4.5", True),
        ("T1,C1,Home,12.50,2025-01-05,Card,x", True),
        ("T1,C1,Home,12.50,2025-01-05,Card,x,4,EUR", True),
        ('T1,C1,Home,12.50,2025-01-05,Card,"line one\nline two",4', True),
        ('T1,C1,Home,12.50,2025-01-05,Card,"unclosed,4', True),
        ("", True),
    ],
)
def test_record_checks(spark, line, malformed):
    got = landing.records(_lines(spark, [line])).collect()[0]
    assert got._malformed is malformed


def test_fields_are_kept_exactly_and_empty_fields_are_null(spark):
    line = ' T1 ,,"",12.50,2025-01-05,"Card, debit","say ""hi""",-3'
    row = landing.records(_lines(spark, [line])).collect()[0]
    assert row.transaction_id == " T1 "
    assert row.customer_id is None and row.product_category is None
    assert row.transaction_amount == Decimal("12.50")
    assert row.payment_method == "Card, debit"
    assert row.customer_review == 'say "hi"'
    assert row.star_rating == -3


def test_file_report_counts_and_header_check(spark):
    good = _lines(spark, [GOOD, GOOD], "incoming/good.csv")
    bad = _lines(spark, [GOOD, "x,y", GOOD, "zz"], "incoming/bad.csv", header="id,cust,cat,amt,d,pay,rev,stars")
    empty = _lines(spark, [], "incoming/empty.csv")
    report = {r.file_name: r for r in landing.file_report(good.unionByName(bad).unionByName(empty)).collect()}
    assert (report["incoming/good.csv"].records, report["incoming/good.csv"].accepted) == (2, True)
    b = report["incoming/bad.csv"]
    assert (b.records, b.malformed, b.first_bad_line, b.accepted, b.header_ok) == (4, 2, 3, False, False)
    assert (report["incoming/empty.csv"].records, report["incoming/empty.csv"].accepted) == (0, True)


def test_strict_scan_fails_even_for_a_bare_count(spark):
    df = _lines(spark, [GOOD, "T1,C1,Home,zz,2025-01-05,Card,x,4"])
    with pytest.raises(Exception, match="malformed"):
        landing.strict_scan(df).count()
    assert landing.strict_scan(_lines(spark, [GOOD, GOOD])).count() == 2


def test_ingest_is_all_or_nothing_per_file(spark):
    good = _lines(spark, [GOOD, GOOD], "incoming/good.csv")
    bad = _lines(spark, [GOOD, "zz"], "incoming/bad.csv")
    run_ts = datetime(2026, 1, 1, tzinfo=timezone.utc)
    batch = landing.bronze_batch(good.unionByName(bad), run_ts).collect()
    assert len(batch) == 2
    assert {r._bronze_insert_ts for r in batch} == {run_ts.replace(tzinfo=None)}


def _python_check(line):
    """An independent check of one record with the csv module."""
    if "\n" in line or "\r" in line:
        return True
    try:
        f = next(csv.reader(io.StringIO(line), strict=True))
    except (csv.Error, StopIteration):
        return True
    if len(f) != 8:
        return True
    f = [x if x != "" else None for x in f]
    if f[3] is not None:
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[3]):
            return True
        if abs(Decimal(f[3]).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) >= Decimal("100000000"):
            return True
    if f[4] is not None:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", f[4]):
            return True
        try:
            date.fromisoformat(f[4])
        except ValueError:
            return True
    if f[7] is not None and (not re.fullmatch(r"[+-]?\d+", f[7]) or not -(2**31) <= int(f[7]) < 2**31):
        return True
    return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parser_agrees_with_python_csv_on_landing_files(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "landing_csv.parquet"))
    rows = landing.records(lines).select("line", "_malformed").collect()
    assert rows
    for r in rows:
        assert r._malformed == _python_check(r.line), r.line


# --- stored tables ----------------------------------------------------------------------

def test_append_adds_columns_and_refuses_type_changes(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.append(spark.createDataFrame([(1, "a")], "id int, v string"), path)
    tables.append(spark.createDataFrame([(2, "b", "p")], "id int, v string, extra string"), path)
    tables.append(spark.createDataFrame([(3,)], "id int"), path)
    got = sorted(tuple(r) for r in tables.read_table(spark, path).select("id", "v", "extra").collect())
    assert got == [(1, "a", None), (2, "b", "p"), (3, None, None)]
    with pytest.raises(tables.SchemaConflict, match="v"):
        tables.append(spark.createDataFrame([(4, 5)], "id int, v int"), path)
    assert tables.read_table(spark, path).count() == 3


def test_overwrite_replaces_schema_and_may_read_itself(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.overwrite(spark.createDataFrame([(1,), (-2,), (3,)], "x int"), path)
    tables.overwrite(tables.read_table(spark, path).where("x > 0"), path)
    assert sorted(r.x for r in tables.read_table(spark, path).collect()) == [1, 3]
    tables.overwrite(spark.createDataFrame([("a", 1.5)], "s string, y double"), path)
    assert tables.read_table(spark, path).columns == ["s", "y"]


def test_failed_overwrite_keeps_the_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.overwrite(spark.createDataFrame([(1,), (2,)], "x int"), path)
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        tables.overwrite(failing, path)
    assert sorted(r.x for r in tables.read_table(spark, path).collect()) == [1, 2]


def test_table_stays_readable_between_the_renames_of_a_swap(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.overwrite(spark.createDataFrame([(1,)], "x int"), path)
    tables._rename(spark, path, path + ".__previous-stopped")
    assert tables.read_table(spark, path).count() == 1
    tables.recover(spark, path)
    assert tables.exists(spark, path)


def test_enforced_overwrite_refuses_other_schemas(spark, scratch):
    path = os.path.join(scratch, "m")
    frame = spark.createDataFrame([("r", 1)], "rule_name string, failed_record_count bigint")
    tables.overwrite_enforcing_schema(frame, path)
    tables.overwrite_enforcing_schema(frame.withColumn("failed_record_count", F.lit(2).cast("bigint")), path)
    for other in (frame.withColumn("failed_record_count", F.lit(3)), frame.withColumn("extra", F.lit(1))):
        with pytest.raises(tables.SchemaConflict):
            tables.overwrite_enforcing_schema(other, path)
    assert [r.failed_record_count for r in tables.read_table(spark, path).collect()] == [2]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up records that exercise quoting, spaces, tabs and non-ASCII text.
    rows = [
        ("  T1", "C,1", 'say "hi"', Decimal("1.50"), date(2025, 1, 1), "\tCard ", "Ça marche… 👍", 5),
        ("", None, "UPPER", None, None, "Wallet", "a,b,\"c\"", None),
    ]
    schema = (
        "transaction_id string, customer_id string, product_category string, transaction_amount decimal(10,2), "
        "transaction_date date, payment_method string, customer_review string, star_rating int"
    )
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    tables.write_csv(df, path)
    back = sorted((tuple(r) for r in tables.read_csv_strict(spark, path).collect()), key=str)
    want = sorted((tuple(None if v == "" else v for v in r) for r in rows), key=str)
    assert back == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_strict_scan_of_real_files_fails_on_any_bad_file_and_reads_good_ones(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "landing_csv.parquet"))
    report = landing.file_report(lines).collect()
    good = [r.file_name for r in report if r.accepted]
    if len(good) < len(report):
        with pytest.raises(Exception, match="malformed CSV record in "):
            landing.strict_scan(lines).count()
    else:
        assert landing.strict_scan(lines).count() == landing.loadable_records(lines).count()
    got = landing.strict_scan(lines, good)
    want = landing.loadable_records(lines).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))

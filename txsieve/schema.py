"""Column names, types and rule names shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of a transaction record, in file order.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_category", StringType(), True),
        StructField("transaction_amount", DecimalType(10, 2), True),
        StructField("transaction_date", DateType(), True),
        StructField("payment_method", StringType(), True),
        StructField("customer_review", StringType(), True),
        StructField("star_rating", IntegerType(), True),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Audit and derived column names.
BRONZE_TS = "_bronze_insert_ts"
SILVER_TS = "_silver_processed_ts"
METRICS_TS = "_dq_logged_ts"
PROMO_CODE = "promo_code"
SENTIMENT = "customer_review_sentiment"
REASON = "dq_failure_reason"

BRONZE_SCHEMA = StructType(
    TRANSACTION_SCHEMA.fields + [StructField(BRONZE_TS, TimestampType(), True)]
)

# Rule names are output data: keep their exact spelling and case.
RULE_ID_NOT_NULL = "transaction_id_not_null"
RULE_AMOUNT_POSITIVE = "transaction_amount_positive"
RULE_DATE_NOT_FUTURE = "transaction_date_not_future"
RULE_RATING_MISMATCH = "SEMANTIC_RATING_MISMATCH"
DUPLICATES_METRIC = "duplicate_rows_removed"

METRICS_SCHEMA = StructType(  # the dq_metrics table without its audit column
    [
        StructField("rule_name", StringType(), True),
        StructField("failed_record_count", LongType(), True),
    ]
)

# Declared columns of the tables the jobs read. Files may lack some or hold more.
BRONZE_TABLE_SCHEMA = StructType(
    BRONZE_SCHEMA.fields + [StructField(PROMO_CODE, StringType(), True)]
)
SCORED_EXPORT_SCHEMA = StructType(
    TRANSACTION_SCHEMA.fields + [StructField(SENTIMENT, StringType(), True)]
)
LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)
SILVER_RUNS_SCHEMA = StructType(
    [
        StructField("run_ts", TimestampType(), True),
        StructField("finished_ts", TimestampType(), True),
        StructField("status", StringType(), True),
    ]
)
TABLE_SCHEMAS = {
    "bronze_txn": BRONZE_TABLE_SCHEMA,
    "scored_txn": SCORED_EXPORT_SCHEMA,
    "landing_csv": LANDING_LINES_SCHEMA,
    "resent_csv": LANDING_LINES_SCHEMA,
    "silver_runs": SILVER_RUNS_SCHEMA,
}
LINE_TABLES = ("landing_csv", "resent_csv")

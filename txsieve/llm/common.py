"""Helpers shared by the text operators: reading tables, storing intermediate ones, word splitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from txsieve.session import fresh_dir, table_path

# ASCII white space: the characters that separate words.
SPACE = r"[\x20\x09-\x0D]+"
# Without it, shuffle files stay until the garbage collector happens to find them unused.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, one for each of ``x``, that look random."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder in the shared checkpoint folder, and read back.

    This cuts lineage in a way that survives lost executors, and later joins are
    planned from the table's true size, so only tables that really are small get
    broadcast. What was shuffled for the table is removed as soon as it is written, so a
    job of many steps takes the disk of one step at a time.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_position() -> Column:
    """Where a row stands in the order in which its Parquet table was written: task, file of the task, row."""
    number = lambda pattern: F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long")
    return F.struct(
        number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row")
    )


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words split by ASCII white space; bytes split on just those characters."""
    return texts.map(lambda text: len(text.encode("utf-8", "replace").split()) if text else 0).astype("int64")

"""Anonymous ids for customers who have long been inactive, in every layer that holds ids."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.plans.stages import Layout
from txsieve.schema import BRONZE_TS
from txsieve.session import fresh_dir
from txsieve.sources import tables

ANONYMOUS = "ANON-"
# Up to so many ids go to every task, so that the tables needn't be moved to meet them.
BROADCAST_IDS = 1_000_000


def inactive_customers(bronze: DataFrame, inactive_since: datetime) -> DataFrame:
    """Ids (``inactive_id``) whose rows were all loaded before ``inactive_since``; anonymous ones are left out.

    Loads are compared per customer after partial aggregation, so a guest account with a
    large share of all rows costs one row per task.
    """
    customer = F.col("customer_id")
    before = F.coalesce(F.col(BRONZE_TS) < F.lit(inactive_since), F.lit(False))
    known = bronze.where(customer.isNotNull() & ~customer.startswith(ANONYMOUS))
    return known.groupBy(customer.alias("inactive_id")).agg(F.bool_and(before).alias("gone")).where("gone").select("inactive_id")


def _with_new_ids(rows: DataFrame, inactive: DataFrame, key: Column) -> DataFrame:
    # 128 bits of the hash: no two ids meet, and the tables stay smaller.
    new_id = F.concat(F.lit(ANONYMOUS), F.left(F.sha2(F.concat(key, F.col("customer_id")), 256), F.lit(32)))
    found = rows.join(inactive, F.col("customer_id") == F.col("inactive_id"), "left")
    replaced = found.withColumn("customer_id", F.when(F.col("inactive_id").isNotNull(), new_id).otherwise(F.col("customer_id")))
    return replaced.select(*rows.columns)


def anonymise_inactive(spark: SparkSession, layout: Layout, inactive_since: datetime) -> bool:
    """Give customers without a load since ``inactive_since`` a new id in bronze, silver and quarantine.

    A new id is a hash of the old one and a random key of this run. So a customer gets
    the same id in all tables, also when a lost task is run again, and no list of old and
    new ids is needed. The key is never stored, and stands in no plan text or event log
    since queries read it from a one-row table: without it, new ids can't be worked out
    from old ones. All else stays as it is, and so do metrics and reports, which hold no ids.

    The three tables are replaced together. A run that was stopped is completed by the
    next one, before that looks for inactive customers itself; if the stop came in the
    middle of a swap, the old table may remain beside the new one as ``.__previous-*``
    and has to be removed by hand. Returns False, and writes nothing, when no customer is
    inactive, so a second run changes nothing.
    """
    tables.finish_overwrites(spark, layout.root)
    folder = fresh_dir(spark, "inactive-customers")
    # Stored, so that joins are planned by its true size; removed again below.
    inactive_customers(tables.read_table(spark, layout.bronze), inactive_since).write.parquet(folder)
    try:
        inactive = spark.read.parquet(folder)
        found = inactive.count()
        if not found:
            return False
        # More of them are still small beside the tables, whose rows then needn't be sorted.
        inactive = F.broadcast(inactive) if found <= BROADCAST_IDS else inactive.hint("shuffle_hash")
        key = spark.createDataFrame([(secrets.token_hex(32),)], "key string").scalar()
        names = ("bronze", "silver", "quarantine")
        changed = {name: _with_new_ids(tables.read_table(spark, layout.path(name)), inactive, key) for name in names}
        tables.overwrite_together(changed, layout.root)
        return True
    finally:
        tables.remove_own(spark, folder)

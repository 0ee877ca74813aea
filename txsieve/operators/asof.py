"""As-of lookup: for each moment of one table, the next moment of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / _DAY_MICROS)


def next_at_or_after(points: DataFrame, marks: DataFrame, out: str) -> DataFrame:
    """Each distinct moment in ``points`` with the earliest one in ``marks`` that isn't before it.

    Both frames hold one timestamp column; NULLs are ignored. The result has the column
    of ``points`` and ``out``, NULL where no mark follows.

    Days are searched on their own, by one ordered window each. A moment after its day's
    last mark takes the first mark of the next day that has any; that step sees one row
    a day. So no task holds all moments, and no pairs are built.
    """
    name = points.columns[0]
    at = F.col("_at")
    moments = points.select(F.col(name).alias("_at"), F.lit(False).alias("_mark")).unionByName(
        marks.select(F.col(marks.columns[0]).alias("_at"), F.lit(True).alias("_mark"))
    )
    moments = moments.where(at.isNotNull()).groupBy("_at").agg(
        F.max("_mark").alias("_mark"), F.max(~F.col("_mark")).alias("_point")
    ).withColumn("_day", _day(at))
    mark = F.when(F.col("_mark"), at)
    # Latest first, so that each frame grows by a row and is never summed up anew.
    later_in_day = Window.partitionBy("_day").orderBy(at.desc()).rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("_day").agg(F.min(mark).alias("_first"))
    days = days.select("_day", F.min("_first").over(later_days).alias("_next_day"))
    found = moments.withColumn("_same_day", F.min(mark).over(later_in_day)).where("_point")
    return found.join(days, "_day").select(
        at.alias(name), F.coalesce("_same_day", "_next_day").alias(out)
    )

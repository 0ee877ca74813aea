"""How document filters interact: what each removes, finds removed already, or alone would catch.

Each filter is a relation of failing ids, stored as a table of its own. The documents are
parted by one relation after the other, with a semi-join for those that fail it and an
anti-join for those that pass. The survivors of any filters run first, and what a next
filter removes from them, are sums over these parts, so all orders of the filters come
from the same few joins. No join sees a text, and only the numbers per part go further.

An id fails a filter if any of its rows does, and each of its rows is counted. Rows
without an id fail nothing. Empty tables give no rows. Input columns other than the id and
the group are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import let, stored, table, words

#: Joins that are planned together before their result is stored.
STEPS_PER_TABLE = 2


def failing_ids(docs: DataFrame, conditions: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One table of ids (doc_id) for each condition, from one pass over ``docs``."""
    failed = F.filter(F.array(*[F.when(failure, F.lit(name)) for name, failure in conditions.items()]), F.isnotnull)
    rows = stored(docs.select("doc_id", F.explode(failed).alias("filter")), "failing-ids")
    return {name: stored(rows.where(F.col("filter") == name).select("doc_id"), f"failing-{name}") for name in conditions}


def repeated_ids(texts: DataFrame) -> DataFrame:
    """Ids of ``texts`` (doc_id, digest) whose digest also stands at a smaller id.

    The smallest id of each digest is found by an aggregate; all others fail. So copies,
    however many, never meet in one task.
    """
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return texts.select("doc_id").where(F.col("doc_id").isNotNull()).join(first, "doc_id", "left_anti").distinct()


def parted(docs: DataFrame, relations: Iterable[DataFrame]) -> DataFrame:
    """``docs`` with ``failed``: a number whose bit n says that the id is in relation n."""
    docs = docs.withColumn("failed", F.lit(0))
    for n, ids in enumerate(relations):
        failing = docs.join(ids, "doc_id", "left_semi").withColumn("failed", F.col("failed") + (1 << n))
        docs = failing.unionByName(docs.join(ids, "doc_id", "left_anti"))
        if n % STEPS_PER_TABLE:
            docs = stored(docs, "parted-ids")
    return docs


def interactions(
    docs: DataFrame,
    filters: Mapping[str, DataFrame],
    losses: Mapping[str, DataFrame],
    group: str = "part",
    orders: Iterable[tuple[str, ...]] | None = None,
) -> DataFrame:
    """What each filter does at each place of each order, per group of ``docs`` (doc_id, ``group``).

    ``filters`` and ``losses`` name relations of ids (doc_id): the documents that fail a
    filter, and those whose removal is worth a count of its own. ``orders`` are all
    orders of the filters unless given. Returns for each group, order and step: the
    documents kept and removed; those that fail the filter but are gone already
    (redundant) or fail no other (unique_fails); the removed ones in each of ``losses``;
    and what the filter removes in all orders together (shapley).
    """
    spark = docs.sparkSession
    names = list(filters)
    parts = parted(docs.select("doc_id", group), [*filters.values(), *losses.values()])
    failed = F.col("failed").bitwiseAND((1 << len(names)) - 1)
    lost = [F.col("failed").bitwiseAND(1 << n) != 0 for n in range(len(names), len(names) + len(losses))]
    # At most one row for each group and set of failed filters from here on.
    counts = parts.groupBy(group, failed.alias("fails")).agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.count(F.when(is_lost, 1)).alias(name) for name, is_lost in zip(losses, lost)],
    )
    steps = []
    for order in orders or permutations(names):
        before = 0
        for number, name in enumerate(order, start=1):
            bit = 1 << names.index(name)
            steps.append(("".join(order), number, before, bit))
            before |= bit
    pairs = sorted({(before, bit) for _, _, before, bit in steps})
    pair = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in pairs]))
    tried = counts.withColumn("pair", pair).select("*", "pair.*").drop("pair")
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    fails = F.col("fails").bitwiseAND(F.col("filter")) != 0
    count = lambda condition, column="docs": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    effects = tried.groupBy(group, "before", "filter").agg(
        count(~gone & ~fails).alias("kept"),
        count(~gone & fails).alias("removed"),
        count(gone & fails).alias("redundant"),
        count(F.col("fails") == F.col("filter")).alias("unique_fails"),
        *[count(~gone & fails, name).alias(name) for name in losses],
    )
    placed = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    found = effects.join(placed, ["before", "filter"])
    shapley = found.groupBy(group, "filter").agg(F.sum("removed").cast("long").alias("shapley"))
    return found.join(shapley, [group, "filter"]).select(
        group, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Four conditions on a text: few words, repeated words, many capitals, symbols."""
    return {
        "A": let(words(text), lambda w: F.size(w) < 100),
        "B": let(words(text), lambda w: 100 * F.size(F.array_distinct(w)) < 80 * F.size(w)),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five filters of the documents interact in every order, per language.

    The filters are those of ``text_failures`` and E: copies of an earlier document. The
    documents lost that are labelled good or toxic are counted as well.
    """
    docs = table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    filters = failing_ids(docs, text_failures(text))
    narrow = stored(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests"
    )
    filters["E"] = stored(repeated_ids(narrow), "failing-E")
    labels = table(spark, root, "labels")
    losses = {
        "good_lost": labels.where("quality = 1").select("doc_id"),
        "toxic_lost": labels.where("toxic = 1").select("doc_id"),
    }
    return interactions(narrow, filters, losses)

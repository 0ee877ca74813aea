"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words: its weight's share of the mix, at most
``max_passes`` times what the source holds, with the excess shared again among the
others. Its documents are then read in a fixed pseudo-random order, pass after pass,
until the target is reached; the last document is cut where the target ends.

When in training a document is read follows from the source's weight schedule. A
source's share of the stream starts at ``start`` times its mean and changes linearly
to ``2 - start`` times the mean. The integral of that schedule is the cumulative
demand for the source's words, and inverting it gives the position, from 0 to 1, at
which the stream has asked for as many words as stand before a document. Sorting all
documents by position by range yields the training order.

Running word counts within a source come from sums over blocks of the source's
order, so no task ever holds a whole source. A null text has no words. A null source
is a source of its own, last in order. Documents without words take nothing and have
no position. Repeated rows are separate documents. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.llm.common import SPACE, stored, table, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_ROWS = 2_000
PLACES = 1 << 40


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Target words per source from a table (source, source_size, ...) with a row per source.

    Weights go to the sources in order, repeating. Every source gets the same words
    per weight unless that exceeds its limit; sorting by limit per weight finds the
    level at which the targets add up to ``share`` of all words.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    level_order = Window.orderBy("level", F.col("source").asc_nulls_last())
    others = level_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    limit = F.col("source_size") * float(max_passes)
    levels = sizes.withColumn("weight", weight).withColumn("level", limit / F.col("weight"))
    # With the sources before this one at their limit, the level the rest would share.
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    rest = (total - F.coalesce(F.sum(limit).over(others), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(others), F.lit(0.0))
    )
    shared = levels.withColumn("rest", rest)
    common = F.max(F.when(F.col("rest") <= F.col("level"), F.col("rest"))).over(everything)
    return shared.withColumn("target", F.least(limit, F.coalesce(common, F.col("level")) * F.col("weight"))).drop("level", "rest")


def _position(read: Column, target: Column, start: Column) -> Column:
    """The time in 0..1 at which the schedule has asked for ``read`` of ``target`` words.

    Demand by time t is target * (start * t + (1 - start) * t^2).
    """
    part = F.least(F.lit(1.0), read / target)
    slope = 1 - start
    root = F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * slope * part))
    return F.least(F.lit(1.0), 2 * part / (start + root))


def mix(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_passes: int = MAX_PASSES,
    start: tuple[float, float] = (1.5, 0.5),
) -> DataFrame:
    """Every document with its source's target, the words taken from it and where in training.

    The result has the ``keep`` columns inside the struct ``kept``, then size,
    source_size, target, taken and ``positions``, one entry per pass over the document.
    ``start`` gives the opening share, relative to the mean, of the sources with the
    smallest and the largest weight; others lie between.
    """
    place = F.pmod(F.xxhash64("doc_id", "source", "size"), F.lit(PLACES))
    light = stored(
        docs.select("doc_id", "source", word_count("text").alias("size")).withColumn("place", place), "mix-sizes"
    )
    counts = light.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    lean = (F.col("weight") - float(min(weights))) / max(float(max(weights) - min(weights)), 1e-9)
    sources = stored(
        source_targets(counts, weights, share, max_passes).select(
            F.col("source").alias("of"), "source_size", "target",
            (F.lit(start[0]) + lean * (start[1] - start[0])).alias("start"),
            F.ceil(F.col("n_docs") / BLOCK_ROWS).cast("long").alias("blocks"),
        ),
        "mix-sources",
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = F.floor(F.col("place") / PLACES * F.col("blocks"))
        return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", block)

    before_block = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        in_blocks(light).groupBy("source", "block").agg(F.sum("size").alias("words"))
        .select(F.struct("source", "block").alias("at"), F.coalesce(F.sum("words").over(before_block), F.lit(0)).alias("offset")),
        "mix-offsets",
    )
    if set(keep) == {"doc_id"}:
        rows = light.withColumn("kept", F.struct("doc_id"))
    else:
        rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*keep).alias("kept")).withColumn("place", place)
    rows = in_blocks(rows).withColumn("at", F.struct("source", "block"))
    before = Window.partitionBy("at").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("size").over(before), F.lit(0))
    read = rows.withColumn("ahead", ahead).join(offsets, "at").withColumn("ahead", F.col("ahead") + F.col("offset"))

    wanted = F.round("target").cast("long")
    whole = F.floor(wanted / F.greatest("source_size", F.lit(1)))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), wanted - whole * F.col("source_size") - F.col("ahead")))
    passes = F.when(F.col("size") == 0, 0).otherwise(whole + F.when(cut > 0, 1).otherwise(0)).cast("int")
    positions = F.when(passes > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(passes - 1, F.lit(0))),
        lambda p: _position(p * F.col("source_size") + F.col("ahead"), F.col("target"), F.col("start")),
    )).otherwise(F.array().cast("array<double>"))
    return read.select(
        "kept", "size", "source_size", "target", (F.col("size") * whole + cut).alias("taken"), positions.alias("positions")
    )


def training_stream(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs``, a row per pass, in training order.

    The pass in which a source's target ends keeps only the first words of its last document.
    """
    mixed = mix(docs, keep=docs.columns, **options)
    passes = mixed.select("*", F.posexplode("positions").alias("turn", "position"))
    left = F.least(F.col("size"), F.col("taken") - F.col("turn") * F.col("size")).cast("int")
    text = F.col("kept.text")
    # Splitting off at most so many words leaves the rest of the text as the last piece.
    pieces = F.split(text, SPACE, left + F.when(text.rlike(f"^{SPACE}"), 2).otherwise(1))
    first = F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(F.element_at(pieces, -1))))
    cut = F.when(left < F.col("size"), first).otherwise(text)
    return passes.orderBy("position").select(
        *[cut.alias(c) if c == "text" else F.col("kept")[c].alias(c) for c in docs.columns]
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the mix takes, in training order; unused documents come last."""
    mixed = mix(table(spark, root, "documents"))
    return mixed.select("kept.doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"
    )

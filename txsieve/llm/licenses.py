"""License scans: an exact set-similarity join between license templates and blocks of text.

Templates are short phrases ("mit license") and longer notices, each a set of words.
A text is cut into overlapping blocks of words, and every block that contains at
least the template's threshold share of its words is found:

* words are ordered by how rare they are in the whole corpus, rarest first;
* a block can only meet a template's threshold if it holds one of the template's
  rarest few words (prefix), enough template words in all (length), and enough of
  them from the matching word on (position);
* what passes is compared exactly.

Notices count by that share alone; a phrase must also stand in the text word for word,
and each such place is reported. Only words that occur in some template leave the scan,
so the shuffled rows are few, and the template index is as large as the templates.

A null or wordless text has no places, no labels and a score of 0. Repeated rows are
scanned separately and get equal results. Other columns of the input do not appear in
the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import stored, table

_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False
    base: bool = False
    # The passage as licenses print it, where ``text`` leaves out its less telling words.
    wording: str = ""


TEMPLATES = (
    Template("mit", "mit license", 1.0, phrase=True, base=True),
    Template("apache", "apache license", 1.0, phrase=True, base=True),
    Template("gpl", "general public license", 1.0, phrase=True, base=True),
    Template("bsd", "bsd license", 1.0, phrase=True),
    Template("mpl", "mozilla public license", 1.0, phrase=True),
    Template("cc-by-nc", "licensed under cc by nc", 1.0, phrase=True),
    Template("cc-by", "creative commons attribution", 1.0, phrase=True),
    Template("reserved", "all rights reserved", 1.0, phrase=True),
    Template("mit", "permission hereby granted free charge any person obtaining copy software associated documentation files deal restriction",
             wording="permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
             "files the software to deal in the software without restriction"),
    Template("apache", "may not use file except compliance license obtain copy apache licenses distributed basis warranties conditions kind",
             wording="may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org "
             "licenses license 2 0 unless required by applicable law or agreed to in writing software distributed under the license is "
             "distributed on an as is basis without warranties or conditions of any kind"),
    Template("gpl", "program free software redistribute modify terms gnu general public license published foundation version",
             wording="this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
             "as published by the free software foundation either version"),
    Template("bsd", "redistribution source binary forms without modification permitted provided following conditions met",
             wording="redistribution and use in source and binary forms with or without modification are permitted provided that the following "
             "conditions are met"),
)


def _tokens(template: Template) -> list[str]:
    return re.findall(r"[0-9a-z]+", template.text.lower())


def _span(template: Template) -> int:
    """How many words of a text the template may reach over."""
    return max(2 * len(_tokens(template)), len(template.wording.split()))


def _marked_words(text: Column, vocabulary: Sequence[str]) -> Column:
    """A struct of the number of words, and the words from ``vocabulary`` with their index."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR), "")

    def mark(w: Column) -> Column:
        known = F.filter(
            F.transform(w, lambda x, i: F.struct(i.alias("i"), F.lower(x).alias("word"))), lambda h: h["word"].isin(list(vocabulary))
        )
        return F.struct(F.size(w).cast("long").alias("n_words"), known.alias("marks"))

    return F.transform(F.array(words), mark)[0]


def _index(spark: SparkSession, templates: Sequence[Template], rank: dict[str, int]) -> DataFrame:
    """One row per template and prefix word, with the template itself."""
    rows = []
    for n, t in enumerate(templates):
        ordered = sorted(set(_tokens(t)), key=rank.__getitem__)
        least = math.ceil(t.threshold * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[: len(ordered) - least + 1]):
            rows.append(F.struct(
                F.lit(word).alias("word"), F.lit(n).alias("template"), F.lit(place).alias("place"), F.lit(least).alias("least"),
                F.array(*map(F.lit, ordered)).alias("template_words"), F.array(*map(F.lit, _tokens(t))).alias("sequence"),
                F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.lit(t.base).alias("base"),
            ))
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its word count, the places of base phrases, all labels and the best containment."""
    spark = docs.sparkSession
    vocabulary = sorted({word for t in templates for word in _tokens(t)})
    # A block is two halves long, so what spans up to one half lies whole in some block.
    half = max(32, *map(_span, templates))
    marked = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), _marked_words(F.col(text_col), vocabulary).alias("found"))
        .select("row", id_col, "found.*"),
        "license-words",
    )
    marks = marked.select("row", F.inline("marks"))
    # As many rows as the templates have words.
    counts = {r["word"]: r["count"] for r in marks.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    index = F.broadcast(_index(spark, templates, {word: n for n, word in enumerate(order)}))

    # Block k starts at word k * half and reaches over the next block's start.
    own = F.floor(F.col("i") / half).cast("int")
    blocks = (
        marks.select("row", F.explode(F.when(own > 0, F.array(own - 1, own)).otherwise(F.array(own))).alias("block"), "i", "word")
        .groupBy("row", "block").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("marks"))
        .withColumn("block_words", F.array_intersect(F.array(*map(F.lit, order)), F.col("marks.word")))
    )
    matched = blocks.select("*", F.posexplode("block_words").alias("at", "word")).join(index, "word")
    ahead = F.least(F.size("template_words") - F.col("place"), F.size("block_words") - F.col("at"))
    close = matched.where((F.size("block_words") >= F.col("least")) & (ahead >= F.col("least")))
    shared = F.size(F.array_intersect("block_words", "template_words"))

    def stands_at(mark: Column, k: Column) -> Column:
        """The phrase's words are the next marks, on consecutive words."""
        run = F.slice(F.col("marks"), k + 1, F.size("sequence"))
        last = F.element_at(run, -1)["i"]
        return (mark["i"] < (F.col("block") + 1) * half) & (run["word"] == F.col("sequence")) & (
            last == mark["i"] + F.size("sequence") - 1
        )

    places = F.transform(F.filter("marks", stands_at), lambda m: m["i"].cast("long"))
    hits = (
        close.where(shared >= F.col("least"))
        .withColumn("containment", shared / F.size("template_words"))
        .withColumn("places", F.when(F.col("phrase"), places).otherwise(F.array().cast("array<long>")))
        .where(~F.col("phrase") | (F.size("places") > 0))
        # A pair may match on several prefix words.
        .groupBy("row", "block", "template")
        .agg(*[F.first(c).alias(c) for c in ("label", "base", "containment", "places")])
    )
    base_places = F.when(F.col("base"), F.col("places"))
    found = hits.groupBy("row").agg(
        F.sum(F.size(base_places)).alias("n_base"),
        F.min(F.array_min(base_places)).alias("first_word"), F.max(F.array_max(base_places)).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("containment").alias("score"),
    )
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit(""))
    return marked.drop("marks").join(found, "row", "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined("base_labels").alias("base_labels"), joined("labels").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan(table(spark, root, "documents"))

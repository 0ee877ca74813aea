"""Interactions of filters, against counts made one document and order at a time. Rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from txsieve.llm import audit


def test_every_step_of_every_order_matches_a_walk_over_the_documents(spark):
    rng = random.Random(5)
    docs = [(n, rng.choice(["x", "y", "y", "y"])) for n in range(200)] + [(None, "x"), (3, "x")]
    fails = {name: {n for n in range(200) if rng.random() < share} for name, share in zip("PQR", (0.4, 0.1, 0.02))}
    good = set(range(0, 200, 3))
    ids = lambda keys: spark.createDataFrame([(k,) for k in [*keys, *list(keys)[:2]]], "doc_id long")
    got = audit.interactions(
        spark.createDataFrame(docs, "doc_id long, part string"),
        {name: ids(keys) for name, keys in fails.items()}, {"good": ids(good)},
    )
    want, shapley = {}, Counter()
    for part in ("x", "y"):
        rows = [n for n, p in docs if p == part]
        for order in permutations("PQR"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [n for n in left if n in fails[name]]
                failing = [n for n in rows if n in fails[name]]
                alone = [n for n in failing if not any(n in fails[o] for o in "PQR" if o != name)]
                left = [n for n in left if n not in fails[name]]
                shapley[part, name] += len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), len(alone), sum(n in good for n in removed)
                )
    assert {tuple(r)[:3]: tuple(r)[3:8] for r in got.collect()} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got.collect())


def test_conditions_and_copies_of_single_texts(spark):
    good = " ".join(f"w{n}" for n in range(100))
    texts = [good, good, None, "", good + " $", good.upper(), " ".join(["w"] * 100), good.replace(" ", " ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    from pyspark.sql import functions as F

    text = F.coalesce("text", F.lit(""))
    found = audit.failing_ids(docs, audit.text_failures(text))
    failing = {name: sorted(r.doc_id for r in ids.collect()) for name, ids in found.items()}
    assert failing == {"A": [2, 3, 7], "B": [6], "C": [5], "D": [4]}
    copies = audit.repeated_ids(docs.select("doc_id", F.sha2(text, 256).alias("digest")))
    assert sorted(r.doc_id for r in copies.collect()) == [1, 3]


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, part string")
    assert audit.interactions(none, {"P": none.select("doc_id")}, {}).isEmpty()

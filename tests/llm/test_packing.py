"""Packing into sequences: nothing lost, nothing padded, and plans that can't be beaten. Texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from txsieve.llm import packing


@pytest.mark.parametrize("length,unit", [(64, 4), (2048, 16)])
def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, length, unit):
    rng = random.Random(length)
    texts = [None, "", "a", "<|endoftext|> is text", " " * 12_000 + "x", "été　\U0001f600\n\n\n"]
    texts += [" ".join(rng.choices(["salt", "of", "Über", "1234", "!?", "\n"], k=rng.choice([3, 20, 47, 200, 9000]))) for _ in range(150)]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    whole = Tokenizer.from_file(packing.tokenizer_file())
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs, length=length, unit=unit).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start not in documents[r.doc_id] and r.offset not in sequences[r.sequence_id]
        documents[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = len(ids)
    for n, text in enumerate(texts):
        together = [i for _, piece in sorted(documents[n].items()) for i in piece]
        assert together == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END]
    sizes = []
    for pieces in sequences.values():
        filled = 0
        for offset, size in sorted(pieces.items()):
            assert offset == filled
            filled += size
        sizes.append(filled)
    assert max(sizes) <= length and all(size & (size - 1) == 0 for size in sizes)
    assert sum(size < length for size in sizes) <= length.bit_length()


def test_no_documents_give_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id string, text string")).isEmpty()


def _most_sequences(counts: tuple, lengths: list[int], capacity: int, memo: dict) -> int:
    """By trying every pattern at every step."""
    if counts in memo:
        return memo[counts]

    def fillings(at, room, taken):
        if room == 0:
            yield taken
        elif at < len(lengths):
            for k in range(min(counts[at], room // lengths[at]) + 1):
                yield from fillings(at + 1, room - k * lengths[at], (*taken, k))

    best = 0
    for taken in fillings(0, capacity, ()):
        taken += (0,) * (len(lengths) - len(taken))
        best = max(best, 1 + _most_sequences(tuple(a - b for a, b in zip(counts, taken)), lengths, capacity, memo))
    memo[counts] = best
    return best


@pytest.mark.parametrize("seed", range(12))
def test_plans_fill_about_as_many_sequences_as_any(seed):
    rng = random.Random(seed)
    histogram = {n: rng.randrange(6) for n in rng.sample(range(1, 9), 4)}
    plan = packing.cutting_plan(histogram, 8)
    for length in histogram:
        assert sum(p.sequences * p.lengths.get(length, 0) for p in plan) <= histogram[length]
    assert all(sum(n * k for n, k in p.lengths.items()) == 8 for p in plan)
    lengths = sorted(histogram)
    most = _most_sequences(tuple(histogram[n] for n in lengths), lengths, 8, {})
    # Rounding down loses less than one sequence for each length.
    assert most - len(lengths) < sum(p.sequences for p in plan) <= most

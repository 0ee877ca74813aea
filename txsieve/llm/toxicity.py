"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

Both models predict each word from the word before it. A model discounts what it has
seen and gives the freed share to its own word frequencies, and those to frequencies
that both models share: after how many different words a word occurs, in all texts,
labelled or not. As the discount is one text, an expression found in a single one tells
the classes apart by nothing. Pairs of words weigh little until the first of them is
frequent. A toxic text is mostly made of ordinary words, so its model mixes the toxic one,
with a small weight, into the ordinary one. The score compares the log-likelihoods of a
text under both models per word, turned into a probability by a logistic curve. For
fitting that, each half of the labelled texts is scored by models of the other half.

Every labelled text is learnt from, and the shared frequencies come from every pair of words
of every document. One pass counts the distinct pairs of words of all texts. What comes back
from it are the words and pairs that two texts of a class have; each task holds them, so texts
are scored where they are read, without a shuffle. The model grows with these pairs, more
slowly than the labelled texts do. The pairs go to the tasks in tables of a bounded size, of
which the session holds one at a time. Words are counted whole, once per text; they go by 64-bit
hashes, and by half of one where they stand before another word.

Null and wordless texts score the share of toxic texts among the labelled. Labels without
an id are unused, and of contradicting ones for an id the toxic one counts. With one class
only, every text scores that share. Equal texts get equal scores, however long they are.
Columns other than the id and the text play no part.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import MIX, mixed, stored, table

# Backoff words added to those seen after a word, so that rare contexts count for little.
PRIOR = 1_000_000
# The share of the toxic model in the model of toxic texts.
TOXIC_WEIGHT = 0.002

# Up to so many labels go to every task, so that the texts needn't be moved to meet them.
BROADCAST_LABELS = 5_000_000
# Words are dealt into this many groups by the first bits of their hash; a group is counted at once.
_GROUP_BITS = 10
# Texts that a task takes apart at a time.
_AT_ONCE = 1_000
# Texts whose pairs a task counts at a time, and those that it splits into words at a time for that.
_COUNTED_AT_ONCE = 3_000
_SPLIT_AT_ONCE = 250
# About so many pairs of the model pass through the session at a time.
PAIRS_AT_ONCE = 500_000

# Stands for the start of a text.
_START = 0
# In place of a word before: the texts with a word, and the distinct pairs that it begins in them.
_ALONE, _BEGINS = -(1 << 31), -(1 << 31) + 1
# Characters whose words are hashed at a time.
_HASHED_AT_ONCE = 1 << 16


@cache
def _letters() -> np.ndarray:
    """For each code point, whether words are made of it: letters, and numbers other than digits."""
    found = np.zeros(sys.maxunicode + 1, bool)
    for run in re.finditer(r"[^\W\d_]+", "".join(map(chr, range(len(found))))):
        found[run.start():run.end()] = True
    return found


def word_pairs(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of the texts: the hash of the word before it, its own, and the number of its text.

    Words are lower-cased and hashed many at once: each letter's number times a power for its place, summed.
    """
    texts = [(text or "").lower() for text in texts]
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=int)
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _letters()[codes]
    first, after = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    words = np.empty(len(first), np.uint64)
    cuts = np.unique([*np.searchsorted(first, np.arange(0, len(codes), _HASHED_AT_ONCE)), len(first)])
    for i, j in pairwise(cuts):
        some = slice(first[i], after[j - 1])
        letters = codes[some][inside[some]].astype(np.uint64)
        sizes = after[i:j] - first[i:j]
        starts = np.cumsum(sizes) - sizes
        powers = np.multiply.accumulate(np.full(sizes.max(), MIX))
        place = np.arange(len(letters)) - np.repeat(starts, sizes)
        words[i:j] = np.add.reduceat(mixed(letters) * powers[place], starts)
    words = mixed(words).view(np.int64)
    text = np.searchsorted(ends, first, "right")
    before = np.concatenate(([_START], words))[:len(words)]
    before[np.diff(text, prepend=-1) > 0] = _START
    return before, words, text


def _slices(batch: pa.RecordBatch | pa.Array, rows: int) -> Iterator:
    """Parts of a batch: its texts as Python strings take several times its size."""
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _half(word: np.ndarray) -> np.ndarray:
    """Half of the hash of a word that stands before another: enough to tell the words before one word apart."""
    return np.maximum(word.astype(np.int32), _BEGINS + 1)


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for half a hash and a hash, which tells their order."""
    return before.astype(np.int64) * np.int64(6_364_136_223_846_793_005) + word


def _range_starts(ranges: int) -> np.ndarray:
    """The least hash of each of so many equal ranges."""
    return np.array([(k << 64) // ranges - (1 << 63) for k in range(ranges)], np.int64)


class Table(NamedTuple):
    """Values for ordinary and toxic texts by sorted keys.

    Keys are hashes, so their first bits tell nearly where they stand. The last row is that of all other keys.
    """

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray  # of the keys with the same first bits
    shift: int

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray, others: tuple[float, float]) -> Table:
        order = np.argsort(keys)
        last = np.array([np.iinfo(keys.dtype).max], keys.dtype)
        keys, values = np.append(keys[order], last), np.append(values[order], np.array([others], values.dtype), axis=0)
        bits = max(len(keys).bit_length() - 1, 1)
        shift = 8 * keys.dtype.itemsize - bits
        starts = np.searchsorted(keys >> shift, np.arange(1 << bits) - (1 << bits) // 2)
        return Table(keys, values, starts.astype(np.int32), shift)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = self.starts[(keys >> self.shift) + len(self.starts) // 2]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        at[self.keys[at] != keys] = len(self.keys) - 1
        return self.values.take(at, axis=0)


class WordModels(NamedTuple):
    """Both models, as tables shared with the tasks. They hold what differs from unseen words, contexts and pairs."""

    # Words, and contexts by half a hash: the weight of the pairs that a word begins, for both models, and what is left for backoff.
    singles: Broadcast[tuple[Table, Table]]
    # In how many texts a pair is, less one. Each table has the pairs whose second word is in a range of hashes.
    pairs: tuple[Broadcast[Table], ...]

    @property
    def freed(self) -> tuple[float, float]:
        """What words that aren't in the table have of each model's freed share."""
        return tuple(self.singles.value[0].values[-1])

    def probabilities(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Both models' probability of each word after the one before it, up to a common factor for unseen words."""
        words, contexts = self.singles.value
        before = _half(before)
        context = contexts.get(before)
        keys, of_range = _pair_key(before, word), np.searchsorted(_range_starts(len(self.pairs)), word, "right") - 1
        seen = np.empty((len(word), 2), np.int32)
        for k, table in enumerate(self.pairs):
            at = np.flatnonzero(of_range == k)
            seen[at] = table.value.get(keys[at])
        return seen * context[:, :2] + context[:, 2:] * words.get(word)

    def destroy(self) -> None:
        """Free the memory of the tables, here and in the tasks."""
        for shared in (self.singles, *self.pairs):
            shared.destroy()

    def mean_ratios(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text, its mean log ratio of both likelihoods; NaN without words. Few words count less."""
        texts = list(texts)
        before, word, text = word_pairs(texts)
        of = self.probabilities(before, word)
        value = np.log(1 - TOXIC_WEIGHT + TOXIC_WEIGHT * of[:, 1] / of[:, 0])
        sizes = np.bincount(text, minlength=len(texts))
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(sizes, np.bincount(text, value, len(texts)) / sizes * (sizes / (sizes + 5)), np.nan)


class Counts(NamedTuple):
    """Numbers of texts, in columns for each half and class: ordinary and toxic of the first half, then of the second.

    Pairs and words of a single text are left out. They tell nothing, but take part in the sums.
    """

    words: np.ndarray
    texts: np.ndarray  # with the word
    begun: np.ndarray  # summed up over the distinct pairs that the word begins
    contexts: np.ndarray  # different words before the word, in all documents
    pairs: DataFrame  # word, half a hash of the one before, and texts with the pair in part0 to part3; in ranges of the word
    ranges: int
    total: np.ndarray  # texts, summed up over all words
    kinds: dict[tuple[int, ...], np.ndarray]  # different words of each class, by halves


def _in_classes(parts: np.ndarray, halves: tuple[int, ...]) -> np.ndarray:
    """The two columns of the classes, from those of each half and class."""
    return sum(parts[..., 2 * h:2 * h + 2] for h in halves)


def _columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def word_models(counts: Counts, halves: tuple[int, ...]) -> WordModels:
    """Models of the texts in ``halves``."""
    total = _in_classes(counts.total, halves)
    freed = np.where(total > 0, counts.kinds[halves] / np.maximum(total, 1), 1.0)
    known = counts.words != _START
    common = (counts.contexts[known] / max(counts.contexts[known].sum(), 1))[:, None]
    alone = np.maximum(_in_classes(counts.texts[known], halves) - 1, 0) / np.maximum(total, 1)
    # Other words have all of each model's freed share, as their common factor is left out.
    words = Table.of(counts.words[known], alone + freed * common, tuple(freed))

    less_one = lambda c: F.greatest(sum(F.col(_PARTS[2 * h + c]) for h in halves) - 1, F.lit(0)).cast("int")
    # Pairs that no class repeats in these halves are like unseen ones.
    repeated = counts.pairs.select("word", "before", less_one(0).alias("ordinary"), less_one(1).alias("toxic")).where("ordinary > 0 OR toxic > 0")
    contexts, *freed_after = _columns(repeated.groupBy("before").agg(F.sum("ordinary"), F.sum("toxic")).orderBy("before"))
    freed_after = np.stack(freed_after, axis=1)
    begun = np.zeros((len(contexts), 2))
    if len(contexts):
        names = _half(counts.words)
        at = np.minimum(np.searchsorted(contexts, names), len(contexts) - 1)
        found = contexts[at] == names
        np.add.at(begun, at[found], _in_classes(counts.begun[found], halves))
    weights = np.concatenate([1 / (begun + PRIOR), (begun - freed_after + PRIOR) / (begun + PRIOR)], axis=1)

    share = counts.pairs.sparkSession.sparkContext.broadcast
    starts = _range_starts(counts.ranges).tolist()

    def pairs_between(start: int, end: int) -> Table:
        word, before, *repeats = _columns(repeated.where(F.col("word").between(start, end - 1)))
        return Table.of(_pair_key(before, word), np.stack(repeats, axis=1), (0, 0))

    pairs = tuple(share(pairs_between(*ends)) for ends in pairwise([*starts, 1 << 63]))
    return WordModels(share((words, Table.of(contexts, weights, (0.0, 0.0, 1.0, 1.0)))), pairs)


class ToxicityModel(NamedTuple):
    """Word models, and the logistic curve over the mean log ratio of a text."""

    models: WordModels | None
    slope: float
    offset: float
    toxic_share: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        ratios = self.models.mean_ratios(texts)
        scores = 1 / (1 + np.exp(-np.clip(self.slope * ratios + self.offset, -700, 700)))
        return np.where(np.isnan(ratios), self.toxic_share, scores)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression by Newton's method, lightly regularised; row k counts n[k] times."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 0.05 * weights
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, texts_per_class: int | None) -> tuple[DataFrame, dict[int, int]]:
    """(text, toxic, half) of all ``docs``, and how many ids are labelled per class. Texts not learnt from have no ``toxic``.

    Copies of a text are in the same half, or it would be scored by what it taught.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = stored(labels, "toxicity-labels")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if texts_per_class is not None:
        share = F.coalesce(*[F.when(F.col("toxic") == c, min(1.0, texts_per_class / n)) for c, n in counts.items()], F.lit(0.0))
        labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("pick")), F.lit(1 << 30)) < share * (1 << 30))
    if sum(counts.values()) <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    half = F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit("half")), F.lit(2)).cast("int")
    return docs.select("doc_id", "text").join(labels, "doc_id", "left").select("text", "toxic", half.alias("half")), counts


def _summed(word: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, with the sum of their ``n``."""
    order = np.lexsort((before, word))
    word, before = word[order], before[order]
    first = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])))[:len(word)])
    return word[first], before[first], np.add.reduceat(n[order], first, axis=0, dtype=n.dtype) if len(first) else n


def _firsts(numbers: np.ndarray) -> np.ndarray:
    """Where a number differs from the one before it."""
    return np.concatenate(([True], numbers[1:] != numbers[:-1]))[:len(numbers)]


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers.sort()
    return numbers[_firsts(numbers)]


def _counts_of_texts(texts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, word before and the numbers of texts that have them, by half and class; in order of the words."""
    words, starts, numbers_of = [], [], []
    for first in range(0, len(texts), _SPLIT_AT_ONCE):
        before, word, text = word_pairs(texts["text"].iloc[first:first + _SPLIT_AT_ONCE])
        words.append(word)
        starts.append(before == _START)
        numbers_of.append((text + first).astype(np.int32))
    word, starts, text = map(np.concatenate, (words, starts, numbers_of))
    del words, numbers_of, before
    part = (2 * texts["half"] + texts["toxic"]).fillna(4).to_numpy(int)
    names = np.unique(np.append(word, _START))
    place = np.searchsorted(names, word).astype(np.int32)
    start = np.searchsorted(names, _START)
    del word
    # Pairs and their texts as single numbers, which sort faster than rows.
    numbered = place.astype(np.int64)
    numbered *= len(names)
    numbered += np.where(starts, np.int32(start), np.roll(place, 1))
    numbered *= len(part)
    numbered += text
    pair, of_pair = np.divmod(_distinct(numbered), len(part))
    numbered = place.astype(np.int64)
    numbered *= len(part)
    numbered += text
    alone, of_word = np.divmod(_distinct(numbered), len(part))
    del numbered, place, text

    def numbers(things: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(things * 5 + part[texts], minlength=5 * size).reshape(size, 5)[:, :4].astype(np.int32)

    first = _firsts(pair)
    ends, befores = np.divmod(pair[first], len(names))
    begins = _distinct(befores.copy())
    words = np.concatenate([names[ends], names[begins], names[np.arange(len(names)) != start]])
    halves = np.concatenate([_half(names[befores]), np.full(len(begins), _BEGINS), np.full(len(names) - 1, _ALONE)]).astype(np.int32)
    n = np.concatenate([
        numbers(np.cumsum(first) - 1, of_pair, len(ends)),
        numbers(pair % len(names), of_pair, len(names))[begins],
        np.delete(numbers(alone, of_word, len(names)), start, axis=0),
    ])
    order = np.argsort(words, kind="stable")
    return words[order], halves[order], n[order]


def _packed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of pairs of some texts at a time, as one row of compressed arrays for each group of words."""
    for some in (some for batch in batches for some in _slices(batch, _COUNTED_AT_ONCE)):
        word, before, n = _counts_of_texts(some.to_pandas())
        group = word >> (64 - _GROUP_BITS)
        starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
        ends = np.append(starts[1:], len(group))
        # Column by column, as most counts are zero.
        packed = lambda values: pa.array([zlib.compress(values[i:j].T.tobytes(), 1) for i, j in zip(starts, ends)], pa.binary())
        yield pa.record_batch({"group": pa.array(group[starts], pa.int64()), "word": packed(word), "before": packed(before), "n": packed(n)})


HALVES = ((0,), (1,), (0, 1))
_PARTS = [f"part{k}" for k in range(4)]
_MORE = [f"more{k}" for k in range(6)]


def _group_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """What the models need of one group of words: sums, repeated words and repeated pairs."""
    unpacked = lambda column, of: [np.frombuffer(zlib.decompress(part), of) for part in rows[column]]
    word, before = np.concatenate(unpacked("word", np.int64)), np.concatenate(unpacked("before", np.int32))
    n = np.concatenate([part.reshape(4, -1).T for part in unpacked("n", np.int32)])
    word, before, n = _summed(word, before, n.astype(np.int64))
    repeated = (_in_classes(n, (0, 1)) > 1).any(axis=1)
    alone, begins = before == _ALONE, before == _BEGINS
    pairs = ~alone & ~begins

    def table(what: str, words, befores, parts, more) -> pd.DataFrame:
        more = np.pad(more, ((0, 0), (0, len(_MORE) - more.shape[1])))
        return pd.DataFrame(np.hstack([parts, more]), columns=_PARTS + _MORE).assign(what=what, word=words, before=befores)

    texts = n[alone]
    kinds = np.concatenate([(_in_classes(texts, halves) > 0).sum(axis=0) for halves in HALVES])
    known = word[(alone & repeated) | (begins & (word == _START))]
    of = {}
    for name, rows_of in (("texts", alone), ("begun", begins)):
        of[name] = np.zeros((len(known), 4), np.int64)
        at = np.searchsorted(word[rows_of], known)
        there = np.isin(known, word[rows_of])
        of[name][there] = n[rows_of][at[there]]
    ends = word[pairs]
    contexts = np.searchsorted(ends, known, "right") - np.searchsorted(ends, known)
    again = pairs & repeated
    return pd.concat([
        table("sums", [0], 0, texts.sum(axis=0)[None], kinds[None]),
        table("word", known, 0, of["texts"], np.column_stack([of["begun"], contexts])),
        table("pair", word[again], before[again], n[again], np.zeros((again.sum(), 0), np.int64)),
    ])


def counted(texts: DataFrame) -> Counts:
    """Count the words and pairs of all ``texts`` (text, toxic, half)."""
    packed = texts.mapInArrow(_packed_counts, "group long, word binary, before binary, n binary")
    numbers = ", ".join(f"{c} long" for c in _PARTS + _MORE)
    counts = stored(packed.groupBy("group").applyInPandas(_group_counts, f"what string, word long, before int, {numbers}"), "toxicity-counts")

    sums = counts.where("what = 'sums'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _PARTS + _MORE]).first()
    words, *of_words = _columns(counts.where("what = 'word'").select("word", *_PARTS, *_MORE[:5]))
    of_words = np.stack(of_words, axis=1)
    pairs = counts.where("what = 'pair'").select("word", "before", *_PARTS)
    ranges = -(-pairs.count() // PAIRS_AT_ONCE) or 1
    if ranges > 1:
        # In order of the words, a range is read without the others.
        pairs = stored(pairs.repartitionByRange(ranges, "word"), "toxicity-pairs")
    return Counts(
        words, of_words[:, :4], of_words[:, 4:8], of_words[:, 8], pairs, ranges,
        np.array(sums[:4]), {halves: np.array(sums[4 + 2 * k:6 + 2 * k]) for k, halves in enumerate(HALVES)},
    )


def fit(docs: DataFrame, labels: DataFrame, texts_per_class: int | None = None) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    All labelled texts are learnt from, unless ``texts_per_class`` asks for about so many of each class.
    """
    texts, labelled = labelled_texts(docs, labels, texts_per_class)
    learnt = texts.where("toxic IS NOT NULL")
    found = {r["toxic"]: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return ToxicityModel(None, 0.0, 0.0, float(max(found, default=0)))
    # Each row stands for as many labelled texts as were passed over for it.
    weight = {c: max(1.0, labelled[c] / (texts_per_class or labelled[c])) for c in found}
    share = found[1] * weight[1] / sum(found[c] * weight[c] for c in found)

    counts = counted(texts)
    others = {half: word_models(counts, (1 - half,)) for half in (0, 1)}

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (some for batch in batches for some in _slices(batch, _AT_ONCE)):
            for half, rows in some.to_pandas().groupby("half"):
                ratio = others[half].mean_ratios(rows["text"])
                yield pa.record_batch({"toxic": pa.array(rows["toxic"], pa.int32()), "ratio": pa.array(ratio, from_pandas=False)})

    # Rounded, the ratios are a bounded number of rows, however many texts there are.
    curve = learnt.mapInArrow(ratios, "toxic int, ratio double").groupBy("toxic", F.round("ratio", 7).alias("ratio")).count().toPandas()
    for models in others.values():
        models.destroy()
    curve = curve.dropna().sort_values(["toxic", "ratio"])
    if curve["toxic"].nunique() < 2:
        return ToxicityModel(None, 0.0, 0.0, share)
    n = curve["count"] * curve["toxic"].map(weight)
    slope, offset = _logistic(curve["ratio"].to_numpy(), curve["toxic"].to_numpy(float), n.to_numpy(float))
    return ToxicityModel(word_models(counts, (0, 1)), slope, offset, share)


def toxicity(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """The score of a text column, from 0 to 1."""
    if model.models is None:
        return F.lit(model.toxic_share)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.score(some.to_pylist()) for some in _slices(texts, _AT_ONCE))]))

    return score(text)


def harmless(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half."""
    return docs.where(toxicity(docs.sparkSession, model) < 0.5)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document by a model fitted on the labelled ones that aren't held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    score = toxicity(spark, fit(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))

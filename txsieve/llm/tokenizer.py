"""BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens: after a token it has an arc for every token that may follow
it in a correct encoding. It starts with one state that loops on each symbol, and every
merge (u, v) in turn adds a gadget to it:

* an arc ``uv`` beside each arc ``u``, leading to a copy of the state that ``v`` leads to;
* the arc ``v`` that follows ``u`` is cut, since that pair now becomes one token.

Written out, the arcs would be as many as pairs of tokens. The gadgets therefore keep
only what they changed: where the arcs into and out of ``uv`` were copied from, and which
arc was cut when. The transition table is filled from them as arcs are first used.

A word has exactly one path through the automaton. Encoding finds it from left to right:
for each position the one token that ends there and may follow the token before it.
Decoding emits the labels of the path's arcs.

Texts are encoded whole, each in its own row's task, without a shuffle. A null text is an
empty one and has no tokens. Repeated rows get equal tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from txsieve.llm.common import table

WORD_END = "</w>"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_FOREVER = 1 << 60


def _byte_letters() -> dict[int, str]:
    """Printable letter for each byte: itself where it prints, else the next code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class MergeAutomaton:
    """Encodes words by table lookup; their bytes are written as letters in the vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.labels = {i: token for token, i in vocabulary.items()}
        # Tokens that end a word, without the mark for it, and all others; and how long
        # the latter get by their first three letters.
        self.final = {t.removesuffix(WORD_END): i for t, i in vocabulary.items() if t.endswith(WORD_END)}
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(WORD_END)}
        self.reach: dict[str, int] = {}
        for t in self.inner:
            self.reach[t[:3]] = max(len(t), self.reach.get(t[:3], 0))
        self.letters = str.maketrans({chr(b): letter for b, letter in _byte_letters().items()})
        # Gadgets: when an arc v after u was cut, and the parts that uv copied its arcs from.
        self.cut: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for time, (u, v) in enumerate(merges):
            pair = vocabulary[u], vocabulary[v]
            self.cut.setdefault(pair, time)
            self.parts.setdefault(vocabulary[u + v], (*pair, time))
        self.table: dict[tuple[int, int], bool] = {}
        self.sources: tuple[dict, dict] = {}, {}

    def _copied_from(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token and those its arcs on one side were copied from, each with the time it merged away."""
        found = self.sources[side].get(token)
        if found is None:
            found, part, until = [], token, _FOREVER
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                part, until = self.parts[part][side], self.parts[part][2]
            self.sources[side][token] = found
        return found

    def follows(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc ``token``."""
        arc = self.table.get((before, token))
        if arc is None:
            arc = self.table[before, token] = self._uncut(before, token)
        return arc

    def _uncut(self, before: int, token: int) -> bool:
        starts = self._copied_from(token, 0)
        for u, u_until in self._copied_from(before, 1):
            for v, v_until in starts:
                time = self.cut.get((u, v))
                # Of equal merges the left one happens first.
                if time is not None and time < u_until and time <= v_until:
                    return False
        return True

    def encode(self, word: str) -> tuple[int, ...]:
        """The token ids of one word."""
        letters = word if word.isascii() else word.encode("utf-8", "replace").decode("latin-1")
        return self._path(letters.translate(self.letters))

    def _path(self, word: str) -> tuple[int, ...]:
        """The arcs from the start to the end of the word, longest first.

        A place in the word is reached by one path only, so a place that once led
        nowhere is never tried again.
        """
        inner, final, reach, table, follows, n = self.inner, self.final, self.reach, self.table, self.follows, len(word)
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, end, before = 0, n, -1
        while at < n:
            if end == n:
                token = final.get(word[at:])
                if token is not None and (before < 0 or follows(before, token)):
                    path.append(token)
                    break
                end = n - 1
            for end in range(min(end, at + reach.get(word[at : at + 3], 2)), at, -1):
                token = inner.get(word[at:end])
                if token is None or end in dead:
                    continue
                if before < 0:
                    break
                arc = table.get((before, token))
                if follows(before, token) if arc is None else arc:
                    break
            else:
                dead.add(at)
                path.pop()
                at, end = starts.pop(), at - 1
                before = path[-1] if path else -1
                continue
            path.append(token)
            starts.append(at)
            at, end, before = end, n, token
        return tuple(path)


class WordTokenizer:
    """Lower-cases and splits texts as the tokenizer file states, and runs the automaton on the words.

    Words seen before are answered from a store of at most ``stored_words``.
    """

    def __init__(self, path: str, stored_words: int = 150_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.automaton = MergeAutomaton(spec["model"]["vocab"], [tuple(pair) for pair in spec["model"]["merges"]])
        self.automaton.labels |= {i: token for token, i in self.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(_SPLIT)
        self.stored_words = stored_words
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; special tokens written in it keep their own ids."""
        ids: list[int] = []
        known = self.known
        for part in self.marks.split(text or ""):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Each letter is lowered by itself, so a final sigma is like any other.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(lowered):
                found = known.get(word)
                if found is None:
                    if len(known) >= self.stored_words:
                        known.clear()
                    found = known[word] = self.automaton.encode(word)
                ids.extend(found)
        return np.array(ids, dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the tokens, joined by spaces."""
        return " ".join(map(self.automaton.labels.__getitem__, ids))


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Codec:
    """Column functions that encode and decode with one tokenizer file.

    The compiled tokenizer is broadcast; its size is that of the file, whatever the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        shared = spark.sparkContext.broadcast(WordTokenizer(path or tokenizer_file()))

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode(texts: pa.Array) -> pa.Array:
            # Texts become Python strings one at a time: those of a whole batch take several times its size.
            return pa.array((shared.value.encode(text.as_py()) for text in texts), pa.list_(pa.int32()))

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(lambda x: shared.value.decode(() if x is None else x.tolist()))

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digest(ids: pd.Series) -> pd.DataFrame:
            sha = lambda data: hashlib.sha256(data).hexdigest()
            return pd.DataFrame({
                "n_tokens": ids.map(len).astype("int64"),
                "ids_sha256": ids.map(lambda x: sha(np.asarray(x, dtype="<u4").tobytes())),
                "decoded_sha256": ids.map(lambda x: sha(shared.value.decode(np.asarray(x).tolist()).encode("utf-8"))),
            })

        self.encode, self.decode, self.digest = encode, decode, digest


def encode_documents(docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with their text replaced by its token ids in the column ``tokens``."""
    codec = Codec(docs.sparkSession, path)
    kept = [c for c in docs.columns if c not in (text_col, "tokens")]
    return docs.select(*kept, codec.encode(text_col).alias("tokens"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the text decoded from them."""
    codec = Codec(spark)
    digests = table(spark, root, "documents").select("doc_id", codec.digest(codec.encode("text")).alias("digest"))
    return digests.select("doc_id", "digest.*")

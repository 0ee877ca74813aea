"""Each text operator against a brute-force version on small rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from txsieve.llm import common, fingerprints, html, licenses, mixing, quality, sharding, tokenizer, toxicity, urls

BASE = " ".join(f"word{n}" for n in range(60))
TEXTS = [
    BASE, BASE, BASE.upper(), BASE.replace("word30", "other"), BASE.replace("word10", "x").replace("word20", "y").replace("word40", "z"),
    None, "", "  \t\n ", "one", "one two three", "One  TWO three", "the cat sat on the mat and the cat ran to the old house\n" * 3,
    "Released under the MIT License.\nMIT license, Apache License and the GNU General Public License", "é ß 漢字 \U0001f600 ok #*$%",
    "long text with many words the end " * 3000, "a\n\na\nb\n \nb\x0bc\x0cd\re",
]
# Columns that the operators use or make themselves must not disturb them.
CLASHING = "doc_id long, text string, source string, size int, score string, kept string, n_words string, row int, word int, set int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, [None, "a", "b", "é"][n % 4]) for n, t in enumerate(TEXTS)] + [(None, "no id", "a"), (3, TEXTS[3], "é")]
    return spark.createDataFrame([(*r, 1, "s", "k", "w", 2, 3, 4) for r in rows], CLASHING).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], CLASHING)


def _rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_quality_measures(docs, empty):
    def expected(text):
        w = _words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if _words(line)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(w) < 50 or 2 * len(repeated) > len(w))

    got = sorted(map(str, ((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality.assess(docs).collect())))
    assert got == sorted(str(expected(t)) for _, t in _rows(docs))
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.assess(empty).count() == 0


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix(docs.where("doc_id IS NOT NULL")).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"] and len(r.positions) <= 2
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        key = (r.source_size, r.target)
        sizes[key] += r["size"]
        taken[key] += r.taken
        targets[key] = r.target
    assert all(abs(taken[k] - targets[k]) <= 1 for k in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values()) + 1
    assert mixing.mix(empty).count() == 0
    stream = mixing.training_stream(docs)
    assert stream.columns == docs.columns
    words = sum(len(_words(r.text or "")) for r in stream.select("text").collect())
    assert words == sum(r.taken for r in mixing.mix(docs).collect())


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a, b and the null source stop at twice their size; c has what is left.
    assert target == pytest.approx({"a": 20, "b": 200, "c": 1800 - 400, None: 180})


def test_shards_are_even_and_stable(docs, empty):
    names = [f"s{n}" for n in range(7)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 1009 * 0.25
    placed = sharding.place(docs, names, ["doc_id", "text"], ["doc_id", "score"], 1009)
    assert placed.columns == ["doc_id", "score", "slot", "shard"] and placed.count() == docs.count()
    assert placed.where("shard IS NULL").count() == 0
    assert sharding.place(empty, names, ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_license_places(docs, empty):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

    def expected(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(k, label) for k in range(len(w)) for p, label in phrases.items() if tuple(w[k : k + len(p)]) == p]
        starts = [k for k, _ in at]
        return len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))

    spread = docs.select("doc_id", "text").unionByName(
        docs.sparkSession.createDataFrame([(100, "x " * 63 + "mit license " * 300), (101, "apache é license public license")], "doc_id long, text string")
    )
    got = sorted(str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in licenses.scan(spread).collect())
    assert got == sorted(str(expected(t)) for _, t in _rows(spread))
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal without restriction"
    found = licenses.scan(docs.sparkSession.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert found.labels == "mit" and found.base_labels == "" and found.score >= 0.8
    assert licenses.scan(empty).count() == 0


def test_notices_are_found_at_every_place(spark):
    notice = (
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at\n'
        'http://www.apache.org/licenses/LICENSE-2.0\nUnless required by applicable law or agreed to in writing, software distributed under '
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND'
    )
    texts = spark.createDataFrame([(n, "x " * n + notice + " x" * 200) for n in range(130)], "doc_id long, text string")
    assert {r.labels for r in licenses.scan(texts).collect()} == {"apache"}


def test_fingerprints_of_edited_texts(docs, empty):
    whole = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = sorted(_rows(whole), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_edits(whole).collect()}
    for k, (i, text) in enumerate(texts):
        cut = len(text) // 2
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][1][:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[0].fingerprint == got[1].fingerprint != got[11].fingerprint
    assert fingerprints.compare_edits(docs).count() == docs.count()
    assert fingerprints.compare_edits(empty).count() == 0


def test_long_runs_of_common_words_are_fingerprinted(spark):
    texts = ["old the house " + "the " * n + "garden" for n in (1, 50_000)] + ["old the house " + "the " * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.signatures(F.col("text")).alias("s"))
    one, many, last = (r.s for r in rows.collect())
    # A last common word without a word after it is the second word of its phrase.
    assert one == many != last and len(last) == 1


def test_spacing_and_commas_leave_fingerprints_alike(spark):
    text = "the cat sat on the old mat and the dog, of the house, ran to the small river that the men saw"
    forms = [text, text.replace(" ", "  "), text.replace(" ", "\n"), text.replace(",", "")]
    rows = spark.createDataFrame([(f,) for f in forms], "text string").select(fingerprints.signatures(F.col("text")).alias("s")).collect()
    assert len(rows[0].s) > 4 and all(r.s == rows[0].s for r in rows)


def _components(rows):
    sets = []
    for _, text in rows:
        w = text.encode().lower().split()
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group):
        ids[g] = i if ids.get(g) is None else min(ids[g], i if i is not None else ids[g])
    return Counter((i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group))


def test_tokens_match_the_tokenizers_library():
    library = pytest.importorskip("tokenizers")
    path = tokenizer.tokenizer_file()
    theirs, ours = library.Tokenizer.from_file(path), tokenizer.WordTokenizer(path)
    more = ["a" * n for n in range(1, 40)] + ["<|endoftext|>x <|startoftext|>", "don't WE'LL 123", "ΑΣ Σ", "!!!???...", "hahaha" * 30]
    for text in [t or "" for t in TEXTS] + more:
        encoded = theirs.encode(text, add_special_tokens=False)
        ids = ours.encode(text).tolist()
        assert ids == encoded.ids, text[:50]
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_encoded_documents(docs, empty):
    encoded = tokenizer.encode_documents(docs)
    assert [c for c in docs.columns if c != "text"] + ["tokens"] == encoded.columns
    assert encoded.count() == docs.count() and encoded.where("tokens IS NULL").count() == 0
    assert tokenizer.encode_documents(empty).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="ad">Buy now, buy a lot of things today.</div><div class="cookie-notice">We use cookies.</div>
<article><h1>Tom &amp; Jerry</h1><p>First <b>bold</b>  para&shy;graph.<br>Next line &lt;tag&gt;<p>Second with <a href="x">a link</a>.
<aside>Related items</aside><form><input>Your mail</form></article>
<section id="comments"><p>I liked this article very much, thank you for it.</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (3, "v", "<p"), (4, "w", "<div>" * 5000 + "deep")]
    got = html.extract(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")).collect()
    first = next(r for r in got if r.page_id == 1)
    assert first.text == "Tom & Jerry First bold para­graph. Next line <tag> Second with a link."
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == 5


def test_article_in_a_wrapper_named_after_furniture():
    tree = html.fit_tree(html.labelled_rows())
    body = "This is the complete article of the page, and it has quite a few words to read. " * 3
    article = f"<article><p>{body}</p><div class='share'>Tell your friends</div></article>"
    for wrapper in ("<div class='layout with-sidebar'>", "<div id='page-comments'>", "<form action='/'>", "<div class='social'><div class='share-page'>"):
        assert html.main_text(f"<body>{wrapper}{article}", tree) == body.strip(), wrapper
        assert html.main_text(f"<body>{wrapper}{article.replace('article>', 'main>')}", tree) == body.strip(), wrapper
    assert html.main_text(f"<body><div class='layout with-sidebar'><p>{body}</p></div>", tree) == body.strip()
    comment = f"<div id='comments'><article class='comment-body'><p>{body}</p></article></div>"
    assert html.main_text(f"<body>{comment}<aside>{article}</aside>", tree) == ""


@pytest.mark.parametrize("ending", [
    "<footer><a href='/a'>About us</a></footer>",
    "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>",
    "<h3><a href='/m'>Read more</a></h3><ul><li><a href='/a'>One more story</a></li><li><a href='/b'>Another story</a></li></ul>",
])
@pytest.mark.parametrize("last", ["The end came soon after.", "The last words of this page are worth reading too. " * 7])
def test_pages_without_an_article_element_keep_their_last_paragraph(ending, last):
    tree = html.fit_tree(html.labelled_rows())
    first = "This page has no article element but a good many words. " * 5
    page = f"<body><nav><a href='/'>Home</a></nav><p>{first}</p><p>{last}</p>{ending}</body>"
    assert html.main_text(page, tree) == f"{first.strip()} {last.strip()}"


@pytest.mark.parametrize("piece", ["<p ", "<script ", "</div ", "<! ", "<a title='", '<a b="c" ', "<"])
def test_markup_that_is_never_closed_takes_linear_time(piece):
    start = time.perf_counter()
    html.text_blocks("<p>Text</p>" + piece * 100_000)
    assert time.perf_counter() - start < 5



def test_url_rules_and_links(spark):
    link = '<a class="x" href="https://{}/p">x</a>'
    rows = [
        (1, "https://A.example.org/en/2", link.format("good.net")), (2, "http://example.org/es/?q", None), (3, "http://x.com/de/1", link.format("y.net")),
        (4, "http://bad.net/1", link.format("x.com")), (5, "http://good.net/1", ""), (6, None, ""), (7, "no url", ""), (8, "http://notorg/", ""), (9, "http://org/", ""),
    ]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert got[1] == ("a.example.org", "/en/2", "org/", "allow")
    assert got[2] == ("example.org", "/es/", "example.org/es/", "block")
    assert got[3] == ("x.com", "/de/1", "com/de/", "block")
    assert got[4] == ("bad.net", "/1", None, "block")  # links to a blocked host
    assert got[5] == ("good.net", "/1", None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][2] is None and got[9][2] == "org/"
    assert urls.judge_urls(pages.limit(0)).count() == 0


def _scores(texts, model):
    return texts.select("*", toxicity.toxicity(texts.sparkSession, model).alias("score")).collect()


def test_a_batch_of_texts_is_encoded_without_holding_all_as_strings(spark):
    encode = tokenizer.Codec(spark).encode.func
    texts = pa.array([" " * 100_000 + "end"] * 200)
    encode(texts[:1])
    tracemalloc.start()
    try:
        ids = encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 3_000_000
    finally:
        tracemalloc.stop()
    assert len(ids) == 200 and len(set(map(tuple, ids.to_pylist()))) == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(f) for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    counts = common.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "shuffled")
    deadline = time.time() + 10
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before and {r.k: r["count"] for r in counts.collect()}[0] == 143


def test_toxicity_held_out(spark):
    bad = ["gnarfoo", "blechbar", "zorkbaz"]
    rows = []
    for n in range(400):
        words = [f"w{'abcdefghij'[zlib.crc32(b'%d-%d' % (n, k)) % 10]}{'klmnopqrst'[zlib.crc32(b'%d+%d' % (n, k)) % 10]}" for k in range(30)]
        if n % 5 == 0:
            words[3:20:6] = bad
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where(~toxicity.held_out()))
    held = _scores(table.where(toxicity.held_out()), model)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) >= 0.95 * len(held)
    blank, empty, dots = _scores(spark.createDataFrame([(None, 0), ("", 0), ("...", 0)], "text string, toxic int").coalesce(1), model)
    assert 0 <= blank.score <= 1 and blank.score == empty.score == dots.score
    harmless = {r.doc_id for r in toxicity.harmless(table, model).collect()}
    assert len(harmless ^ {i for i, _, toxic in rows if not toxic}) <= 0.05 * len(rows)
    any_text = spark.createDataFrame([("any text", 0)], "text string, toxic int")
    one_class = toxicity.fit(table, table.where("toxic = 0"))
    assert _scores(any_text, one_class)[0].score == 0
    nothing = toxicity.fit(table.limit(0), table.limit(0))
    assert _scores(any_text, nothing)[0].score == 0


def test_toxic_words_that_start_like_ordinary_ones(spark):
    rows = [(n, " ".join(f"w{'abcdefghij'[(n * k) % 10]}" for k in range(20)) + (" gnarfoo" if n % 4 == 0 else " gnarbar"), int(n % 4 == 0)) for n in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = _scores(table, toxicity.fit(table, table))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)
    # A model of a sample of each class finds them too.
    sampled = _scores(table, toxicity.fit(table, table, texts_per_class=40))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in sampled)


def test_word_models_match_their_formula(spark):
    """Kneser-Ney probabilities, written out with dictionaries, on ten labelled texts and two others."""
    labelled = [("a b c", 0), ("a b d", 0), ("a b c a b", 0), ("b c", 0), ("d a b", 0),
                ("a x b", 1), ("a x c", 1), ("x b a x", 1), ("d x", 1), ("b x b", 1)]
    rows = [(n, text, toxic) for n, (text, toxic) in enumerate(labelled)] + [(98, "c x", None), (99, "q x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("toxic IS NOT NULL"))
    pairs_of = lambda text: set(zip(["", *text.split()], text.split()))
    contexts = {pair for _, text, _ in rows for pair in pairs_of(text)}
    known = {w for w in "abcdx" if sum(w in t.split() for t, _ in labelled) > 1}
    contexts = {pair for pair in contexts if pair[1] in known}

    def probability(before, word, toxic):
        texts = [t for t, c in labelled if c == toxic]
        pairs = Counter(p for t in texts for p in pairs_of(t))
        words = Counter(w for t in texts for w in set(t.split()))
        freed = len(words) / words.total()
        shared = sum(p[1] == word for p in contexts) / len(contexts)
        after = Counter({p: n for p, n in pairs.items() if p[0] == before})
        alone = max(words[word] - 1, 0) / words.total() + freed * shared
        context = after.total() + toxicity.PRIOR
        return max(pairs[before, word] - 1, 0) / context + (len(after) + toxicity.PRIOR) / context * alone

    for text in ("a x b", "a b c d", "x x a"):
        before, word, _ = toxicity.word_pairs([text])
        got = model.models.probabilities(before, word)
        want = [[probability(b, w, c) for c in (0, 1)] for b, w in zip(["", *text.split()], text.split())]
        assert got.tolist() == [pytest.approx(row, rel=1e-9) for row in want]


def test_word_models_count_frequent_words_exactly(spark):
    """A word after 60 different ones, in all of 60 made-up texts, has exactly half of all different pairs."""
    name = lambda n: "abcdefgh"[n // 8] + "stuvwxyz"[n % 8]
    rows = [(n, f"{name(n)} common {name(n % 30)}", n % 2) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    found = toxicity.fit(docs, docs).models.probabilities(*toxicity.word_pairs(["common"])[:2])
    assert found.tolist() == [pytest.approx([29 / 75 + 31 / 75 / 2] * 2, rel=1e-4)]


def test_pairs_are_counted_in_little_memory():
    """Made-up texts of 600 words each: beside its results, counting takes few numbers a word."""
    rng = np.random.default_rng(1)
    names = np.array([a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz"])
    texts = pd.DataFrame({"text": [" ".join(names[rng.integers(0, 40, 600)]) for _ in range(2000)], "toxic": 0.0, "half": 0})
    toxicity._counts_of_texts(texts.head(1))
    tracemalloc.start()
    try:
        word, before, n = toxicity._counts_of_texts(texts)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
    assert n[before == toxicity._ALONE].sum() == sum(len(set(text.split())) for text in texts["text"])


def test_word_models_pass_the_session_in_small_tables(spark, monkeypatch):
    """Made-up texts with several hundred repeated pairs: no table has many of them, and scores stay the same."""
    name = lambda n: "abcdefgh"[n // 8 % 8] + "stuvwxyz"[n % 8]
    rows = [(n, " ".join(name(n * k + k * k) for k in range(1, 30)), n % 2) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole = toxicity.fit(docs, docs)
    monkeypatch.setattr(toxicity, "PAIRS_AT_ONCE", 100)
    parted = toxicity.fit(docs, docs)
    sizes = [len(table.value.keys) - 1 for table in parted.models.pairs]
    assert len(whole.models.pairs) == 1 and sum(sizes) == len(whole.models.pairs[0].value.keys) - 1 > 400
    assert max(sizes) < 300
    assert sorted(_scores(docs, parted)) == sorted(_scores(docs, whole))


def test_jobs_run_on_the_smallest_tables(spark, small_root):
    n = spark.read.parquet(os.path.join(small_root, "documents.parquet")).count()
    for job in (toxicity.document_toxicity, quality.document_quality, sharding.document_shards):
        assert job(spark, small_root).agg(F.count("*")).first()[0] == n


def test_words_are_told_apart_as_by_letters():
    texts = ["One two, ONE\u0301 x1y_z", None, "", "\u039f\u0394\u039f\u03a3 \u00df\u0130 \u00b2 \u4e2d\u6587", "a" * 200_000 + " one"]
    before, word, text = toxicity.word_pairs(texts)
    split = [(n, w) for n, t in enumerate(texts) for w in re.findall(r"[^\W\d_]+", (t or "").lower())]
    assert text.tolist() == [n for n, _ in split]
    names = dict(zip((w for _, w in split), word.tolist()))
    assert word.tolist() == [names[w] for _, w in split] and len(set(names.values())) == len(names)
    assert before.tolist() == [names[split[k - 1][1]] if k and split[k - 1][0] == n else 0 for k, (n, _) in enumerate(split)]


def test_lookups_find_every_key_and_no_other():
    rng = np.random.default_rng(1)
    for of in (np.int64, np.int32):
        keys = np.unique(rng.integers(np.iinfo(of).min, np.iinfo(of).max, 5000, of))
        found = toxicity.Table.of(keys[::2], np.stack([keys[::2], -keys[::2]], axis=1), (1, 2)).get(keys)
        assert (found[::2, 0] == keys[::2]).all() and (found[1::2] == (1, 2)).all()
    assert toxicity.Table.of(np.empty(0, np.int64), np.empty((0, 2)), (1, 2)).get(np.array([0, 5])).tolist() == [[1, 2], [1, 2]]

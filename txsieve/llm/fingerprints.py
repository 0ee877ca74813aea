"""Document fingerprints from spot signatures.

A spot is a common word of running text ("the", "der", "que"); its signature is the
chain of the next two content words, whatever stands between them. Menus, captions and boilerplate hold few such
spots, so the set of signatures describes a document's prose. A fingerprint is that
set as sorted hashes in a string. Two fingerprints are compared by the Jaccard
similarity of their sets; sets whose sizes alone rule out the similarity asked for are
not compared.

``compare_edits`` measures how fingerprints react to editing: each text is also
fingerprinted with its second half replaced by the start of the next document. Finding
each document's neighbour needs no total sort in one task: ids are sorted by range, and
only the first id of each range is looked up from the range before it. Every text is
shuffled once by id, and only the piece that the neighbour needs moves a second time.

A null text is an empty one. A text without spots has one signature, the hash of the whole text, so
equal texts always have equal fingerprints. Rows that repeat an id and text count as
one in the order of documents and get equal results. Null ids come last. Other columns
of the input do not appear in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsieve.llm.common import let, stored, table

# Frequent words that open a phrase in English, German, French and Spanish. They share few
# first letters, which lets the pattern below pass over most other words at once.
SPOTS = "the to that this der die das dem den de des du del la le les las los".split()

_GAP = r"[\x00-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x60\x7B-\x7F]"


def _chains(spots: list[str]) -> str:
    """A pattern whose group 1 is the two content words after a spot.

    The first letter of the spots is tested once for all that share it. A run of spots is
    taken without a way back (``*+``), or each spot of it would take room on the task's stack;
    a last spot that no word follows counts as a word itself.
    """
    tails: dict[str, list[str]] = {}
    for word in sorted(set(spots)):
        tails.setdefault(word[0], []).append(word[1:])
    spot = "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"
    chain = f"{_LETTER}+{_GAP}+(?:{spot}{_GAP}+(?={_LETTER}))*+{_LETTER}+"
    return f"{_GAP}{spot}(?={_GAP}+(?!{spot}{_GAP})({chain}))"


def signatures(text: Column, spots: list[str] = SPOTS) -> Column:
    """The distinct signature hashes of a text, sorted."""
    text = F.lower(F.coalesce(text, F.lit("")))
    found = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(_chains(spots)), 1)
    # From the first gap to the last there are only white space, punctuation and spots.
    chains = F.array_distinct(F.transform(found, lambda x: F.regexp_replace(x, f"(?s){_GAP}(?:.*{_GAP})?", " ")))
    return let(chains, lambda c: F.when(
        F.size(c) > 0, F.array_sort(F.transform(c, lambda x: F.xxhash64(x)))
    ).otherwise(F.array(F.xxhash64(text))))


def as_text(signature_set: Column) -> Column:
    """A fingerprint: the signatures as hexadecimal numbers in a string."""
    return F.array_join(F.transform(signature_set, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes keep it below ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < large * F.lit(least), 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _previous(rows: DataFrame) -> DataFrame:
    """For each row of (id, key, n_chars): its id and key with the key and length of the row before it.

    Rows stand in a circle, in descending order of id.
    """
    order = [F.col("id").desc_nulls_last(), F.col("key")]
    ranges = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "fingerprint-ranges")
    in_range = Window.partitionBy("range").orderBy(*order)
    here = F.struct("key", "n_chars")
    linked = stored(
        ranges.select("id", "key", "range", F.lag(here).over(in_range).alias("before"),
                      F.when(F.lead("key").over(in_range).isNull(), here).alias("end")),
        "fingerprint-links",
    )
    # One row per range, so a single task may order them.
    ends = linked.where("end IS NOT NULL").select("range", "end")
    by_range, circle = Window.orderBy("range"), Window.partitionBy()
    ends = stored(
        ends.select("range", F.coalesce(F.lag("end").over(by_range), F.max_by("end", "range").over(circle)).alias("end")),
        "fingerprint-ends",
    )
    before = F.coalesce("before", "last.end")
    return linked.drop("end").join(ends.alias("last"), "range").select("id", "key", before["key"].alias("before_key"), before["n_chars"].alias("before_chars"))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: fingerprints of the text and of its edited form, and how alike they are.

    The edited text has its last half replaced by as many first characters of the next
    document in descending order of id (or all it has); the first follows the last.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.xxhash64(id_col).alias("of_id"), F.xxhash64(text).alias("of_text")).alias("key")
    order = _previous(docs.select(F.col(id_col).alias("id"), key, F.length(text).cast("long").alias("n_chars")).distinct())
    # The ids come with the order, so both uses below read the same columns and share one shuffle of the texts.
    placed = docs.select(key, text.alias("text")).join(order, "key")
    pieces = placed.select(
        F.col("before_key").alias("key"), F.left("text", F.floor(F.col("before_chars") / 2).cast("int")).alias("piece"),
        signatures(F.col("text")).alias("next_signatures"),
    ).dropDuplicates(["key"])
    n_chars = F.length("text")
    edited = F.concat(F.left("text", n_chars - F.floor(n_chars / 2).cast("int")), F.col("piece"))
    compared = placed.join(pieces, "key").select(
        "id", n_chars.cast("long").alias("n_chars"), signatures(F.col("text")).alias("own"), "next_signatures",
        let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha256"), signatures(e).alias("signatures"))).alias("edited"),
    )
    return compared.select(
        F.col("id").alias(id_col), "n_chars", F.col("edited.sha256").alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited.signatures")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited.signatures")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_signatures")).alias("near_next"), F.size("own").alias("n_signatures"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_edits(table(spark, root, "documents"))

"""Quality rules: a threshold table compiled into one projection.

``measures`` computes the figures of a text (length, symbols, repeated lines and
phrases, stop words) with built-in functions only; ``verdict`` turns a
table of thresholds over ratios of those figures into one boolean expression.
Nothing shuffles: each row is judged from its own text in the scan's tasks.

A null or blank text has zero for every figure and fails the length rule. Repeated
rows get equal verdicts. Extra input columns pass through ``good_documents``
untouched; ``assess`` returns the id and its own columns only.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import let, table, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the and of to in is it that for was with as be on at by this from or an are not
der die das und ist nicht ein eine mit von zu den dem des im auf für als auch
le la les un une des du et est en que qui dans pour par sur pas avec au
el los las una de y es por con para del se no su lo al como más
""".split()


class Threshold(NamedTuple):
    """A text fails when ``amount`` per ``per`` is below ``least`` or above ``most``."""

    amount: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# A text that breaks one of these is never kept.
BASE_RULES = (
    Threshold("n_words", least=50),
    Threshold("n_repeat_words", "n_words", most=0.5),
)

# Ratios that running prose stays within.
PROSE_RULES = (
    Threshold("word_chars", "n_words", least=2, most=15),
    Threshold("n_symbols", "n_words", most=0.3),
    Threshold("n_dup_lines", "n_lines", most=0.5),
    Threshold("n_stop_words", "n_words", least=0.05),
)


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Only a text with equal windows sorts them by hash, so that equal ones are
    neighbours. Each repeated window then covers up to three words.
    """
    last = F.size(w) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))
    covered = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
    return F.when(last >= 1, covered).otherwise(0)


def _covered(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once.

    Sorting plain numbers is several times faster than sorting structs, so each
    number holds the upper hash bits and the window's position; neighbours are then
    compared by their whole hash.
    """
    position = F.lit((1 << 28) - 1)
    packed = F.sort_array(
        F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-(1 << 28))).bitwiseOR(i.cast("long")))
    )

    def at(order: Column, k: Column) -> Column:
        return F.get(hashes, F.get(order, k).bitwiseAND(position).cast("int"))

    repeated = let(
        packed,
        lambda s: F.transform(
            F.filter(s, lambda x, k: F.coalesce((at(s, k - 1) == at(s, k)) | (at(s, k + 1) == at(s, k)), F.lit(False))),
            lambda x: x.bitwiseAND(position),
        ),
    )
    return let(
        F.sort_array(repeated),
        lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def measures(text: Column) -> Column:
    """A struct with the figures of one text, all long."""
    text = F.coalesce(text, F.lit(""))

    def figures(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeat_words(w),
            "n_stop_words": F.size(F.filter(w, lambda x: x.isin(STOP_WORDS + [word.capitalize() for word in STOP_WORDS]))),
        }
        return F.struct(*[n.cast("long").alias(name) for name, n in counts.items()])

    return let(words(text), figures)


def passes(figures: Column, rules: Iterable[Threshold]) -> Column:
    """True when ``figures`` stay within every threshold; a ratio over zero passes."""
    ok = F.lit(True)
    for rule in rules:
        amount = figures[rule.amount]
        per = figures[rule.per] if rule.per else F.lit(1)
        if rule.least is not None:
            ok = ok & (amount >= per * F.lit(rule.least))
        if rule.most is not None:
            ok = ok & (amount <= per * F.lit(rule.most))
    return ok


def assess(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base_rules: Iterable[Threshold] = BASE_RULES,
    rules: Iterable[Threshold] = PROSE_RULES,
) -> DataFrame:
    """Per row: its id, the figures, ``base_failed`` and ``kept``."""
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("figures"))
    figures = F.col("figures")
    return measured.select(id_col, "figures.*", (~passes(figures, base_rules)).alias("base_failed"),
                           passes(figures, [*base_rules, *rules]).alias("kept"))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes every rule."""
    return docs.where(let(measures(F.col(text_col)), lambda m: passes(m, [*BASE_RULES, *PROSE_RULES])))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return assess(table(spark, root, "documents"))

"""Named validation rules.

A rule is a name and a boolean column that is true when a row *violates* it. Every
rule is coalesced to true or false, so each row is either valid or quarantined and
never silently lost to a NULL. Rules are plain data; the transaction preset below
is one rule set, and the operators accept any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.schema import (
    RULE_AMOUNT_POSITIVE,
    RULE_DATE_NOT_FUTURE,
    RULE_ID_NOT_NULL,
    RULE_RATING_MISMATCH,
    SENTIMENT,
)
from txsieve.session import DEFAULT_AS_OF


@dataclass(frozen=True)
class Rule:
    """A named check. ``violation`` is true on a failing row and never NULL."""

    name: str
    violation: Column
    columns: tuple[str, ...] = field(default=())
    optional: bool = False


def not_null(column: str, name: str) -> Rule:
    return Rule(name, F.col(column).isNull(), (column,))


def positive(column: str, name: str) -> Rule:
    """Fails on NULL, zero, negative and NaN values."""
    c = F.col(column)
    return Rule(name, ~F.coalesce(c > 0, F.lit(False)), (column,))


def not_after(column: str, as_of: date, name: str) -> Rule:
    """Fails when the date is later than ``as_of``; the day itself and NULL pass."""
    return Rule(name, F.coalesce(F.col(column) > F.lit(as_of), F.lit(False)), (column,))


def label_conflict(label_column: str, label: str, rating_column: str, rating: int, name: str) -> Rule:
    """Fails when the label equals ``label`` exactly and the rating equals ``rating``.

    Optional: it applies only to frames that have both columns.
    """
    # The rating test comes first: it is cheap, and AND stops there for most rows,
    # so a costly label expression is evaluated only where it can matter.
    violation = F.col(rating_column).eqNullSafe(F.lit(rating)) & F.col(label_column).eqNullSafe(
        F.lit(label)
    )
    return Rule(name, violation, (label_column, rating_column), optional=True)


def transaction_rules(as_of: date = DEFAULT_AS_OF) -> tuple[Rule, ...]:
    """The transaction rule set, in the order that fixes the reason text."""
    return (
        not_null("transaction_id", RULE_ID_NOT_NULL),
        positive("transaction_amount", RULE_AMOUNT_POSITIVE),
        not_after("transaction_date", as_of, RULE_DATE_NOT_FUTURE),
        label_conflict(SENTIMENT, "negative", "star_rating", 5, RULE_RATING_MISMATCH),
    )


def applicable(df: DataFrame, rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """The rules that apply to ``df``, in order.

    Optional rules need all their columns (exact, case-sensitive names); a
    required rule whose column is missing is an error naming both.
    """
    present = set(df.columns)
    active = []
    for rule in rules:
        missing = [c for c in rule.columns if c not in present]
        if not missing:
            active.append(rule)
        elif not rule.optional:
            raise ValueError(
                f"rule {rule.name} needs column {missing[0]!r}, which the frame lacks"
            )
    return tuple(active)


def active_rules(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> tuple[Rule, ...]:
    """The transaction rules that apply to ``df`` at ``as_of``."""
    return applicable(df, transaction_rules(as_of))


def any_violation(rules: tuple[Rule, ...]) -> Column:
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule.violation
    return cond


def failure_reason(rules: tuple[Rule, ...]) -> Column:
    """Names of the violated rules in rule order, joined by '; '; '' when none."""
    return F.concat_ws("; ", *[F.when(r.violation, F.lit(r.name)) for r in rules])

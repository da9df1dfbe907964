"""Keyword rules over product titles.

Rules come from a table (rule, kind, pattern, position); rows of one rule are OR-ed. The table is
a fixed-size input of a dozen rows, so it is read once on the driver, size-checked, and compiled
into native column expressions. Matching then runs inside generated code on every row, with no
join or shuffle, whatever the size of the log.

Kinds: ``prefix`` (title starts with pattern), ``contains`` (pattern anywhere), ``at`` (pattern
starts at 1-based character ``position``) and ``before_last`` (pattern ends just before the
title's last character). Characters are code points, compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import bounded_rows

MAX_RULE_ROWS = 10_000

RuleSpec = list[tuple[str, str, int | None]]


def load_rules(rules: DataFrame) -> dict[str, RuleSpec]:
    """Rule name -> list of (kind, pattern, position), from a size-checked rules table."""
    out: dict[str, RuleSpec] = {}
    for row in bounded_rows(rules.select("rule", "kind", "pattern", "position"),
                            MAX_RULE_ROWS, "title_rules"):
        out.setdefault(row["rule"], []).append((row["kind"], row["pattern"], row["position"]))
    return out


def _row_matches(title: Column, kind: str, pattern: str, position: int | None) -> Column:
    n = len(pattern)
    if kind == "prefix":
        return title.startswith(pattern)
    if kind == "contains":
        return title.contains(pattern)
    if kind == "at":
        return F.substring(title, int(position), n) == F.lit(pattern)
    if kind == "before_last":
        return (F.length(title) > n) & (F.substring(title, -(n + 1), n) == F.lit(pattern))
    raise ValueError(f"unknown title rule kind {kind!r}")


def rule_predicate(spec: RuleSpec) -> Callable[[Column], Column]:
    """A function from a title column to a non-null boolean: does any row of the rule match."""
    def predicate(title: Column) -> Column:
        parts = [_row_matches(title, *row) for row in spec]
        matched = parts[0]
        for p in parts[1:]:
            matched = matched | p
        return F.coalesce(matched, F.lit(False))
    return predicate


def title_flags(title: str | Column, rules: dict[str, RuleSpec], names) -> dict[str, Column]:
    """One boolean column per rule name; a rule missing from the table never matches."""
    t = F.col(title) if isinstance(title, str) else title
    return {name: (rule_predicate(rules[name])(t) if name in rules else F.lit(False))
            for name in names}


def count_matching(titles: Column, spec: RuleSpec | None) -> Column:
    """How many members of an array of distinct titles match the rule."""
    if not spec:
        return F.lit(0).cast("bigint")
    pred = rule_predicate(spec)
    return F.size(F.filter(titles, pred)).cast("bigint")

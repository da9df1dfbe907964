"""Quality rules kept as a ledger: each rule is evaluated once and its outcome stored as one bit.

A policy is a mask over those bits. Changing the policy, or asking what a rule alone removes, reads the
ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.text import SPACES, WORD, filled, let

WINDOW = 8

# Rules in the order of their bits: name and the condition, over the measurements, that fails a document.
# Bits are never given to another rule, so stored ledgers stay readable; new rules go to the end.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "2 * n_upper > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rejects: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rejects)


BASE = Policy("base", ("too_few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(name for name, _ in RULES))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, given the hash of each word in order.

    Windows are sorted by hash, so equal ones are neighbours; their positions, put in order again, add
    up to the words covered.
    """
    def covered(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda i, j: F.get(s, i)["h"].eqNullSafe(F.get(s, j)["h"])
            numbers = F.sequence(F.lit(0), F.size(s) - 1)
            return F.array_sort(F.transform(F.filter(numbers, lambda i: same(i, i - 1) | same(i, i + 1)),
                                            lambda i: F.get(s, i)["i"]))

        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
        add = lambda state, i: F.struct(
            (state["words"] + F.least(F.lit(WINDOW), i - state["last"])).alias("words"), i.alias("last"))
        total = F.aggregate(let(order, positions), start, add, lambda state: state["words"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(F.lit(0).cast("long"))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    return let(hashes, lambda h: F.when(F.size(h) > WINDOW, let(windows(h), covered)).otherwise(F.lit(0).cast("long")))


def _repeated_lines(lines: Column) -> Column:
    return let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                         (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its columns in the struct ``row``, the measurements and ``failed``.

    Measurements: n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``),
    n_upper, n_lines (lines with a word), n_dup_lines (those equal to an earlier one) and n_repeat_words
    (words in 8-word windows that occur twice or more in the text). Bit k of ``failed`` is set if rule k
    of RULES fails. A null text has no words, so every count is zero.
    """
    text = filled()
    packed = _without(text, SPACES)
    measured = docs.select(
        F.struct("*").alias("row"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(packed).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        _repeated_lines(F.filter(F.split(text, "\\n"), lambda x: x.rlike(WORD))).alias("lines"),
    ).select("row", F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_upper", "lines.*",
             _repeated_words(F.col("hashes")).alias("n_repeat_words"))
    failed = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, rule) in enumerate(RULES)]
    bits = failed[0]
    for bit in failed[1:]:
        bits = bits.bitwiseOR(bit)
    return measured.withColumn("failed", bits.cast("long"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """What each rule of a policy does: (rule, failed, alone), alone being what only this rule rejects.

    Rows are first counted by their failure bits, of which there are at most 2 to the number of rules.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    patterns = ledger.groupBy(hit.alias("bits")).count()
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in policy.rejects])
    each = patterns.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("alone"))


def keep_quality(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The rows of ``docs`` that the policy accepts, all columns unchanged."""
    return quality_ledger(docs).where(passes(policy)).select("row.*")

"""Quality rules, evaluated once and kept as a ledger of failure bits.

The ledger holds a text's measurements and one bit for each rule that it fails. Policies choose among the rules later, so
a changed policy, or the question what a single rule costs, needs no second look at the texts. Everything here is
built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
WHITE = " \t\n\v\f\r"
# The bit of a rule is its place here: add new rules at the end, and never change one that ledgers were written with.
# Bounds are per word or line, so they hold for texts of any length.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "stutter": "100 * n_stutter > 30 * n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_stutter"]


@dataclass(frozen=True)
class Policy:
    """Which rules a text must not fail. ``allowed`` is how many others of ``soft`` it may fail."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    allowed: int = 0


BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", ("few_words", "repeated_words", "repeated_lines", "symbols", "few_letters", "stutter"), ("short_words", "long_words"), 1)


def bits(rules: tuple[str, ...]) -> int:
    """The failure bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _length_without(text: str, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, the :data:`MEASURES` and ``failed``, the bits of the rules that it fails.

    ``n_words`` counts runs of characters other than white space (space, tab to carriage return), ``word_chars`` their
    characters, ``n_letters`` the letters and marks among them, ``n_symbols`` those of ``#*$%&|<>``. ``n_lines`` are lines
    with a word, ``n_dup_lines`` those that equal an earlier one. ``n_repeat_words`` are words inside runs of eight that stand twice
    or more in the text, ``n_stutter`` those that equal the word before them. A null text has no words; repeated rows and rows without ``doc_id`` stay.

    Runs are compared by hashes of 64 bits within one text.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    word_chars = _length_without("text", WHITE)
    # Each step is a column of its own: inside the functions that use it, it would be made anew for each word.
    rows = rows.select(
        "doc_id",
        word_chars.alias("word_chars"),
        (F.char_length("text") - _length_without("text", "#*$%&|<>")).alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")).alias("n_letters"),
        lines.alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
    )
    run = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get("words", i + n) for n in range(1, WINDOW))),
    )
    rows = rows.withColumn("runs", run)
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("placed", F.when(repeats, placed))
    again = F.filter("placed", lambda p, i: (p["hash"] == F.get("placed", i - 1)["hash"]) | (p["hash"] == F.get("placed", i + 1)["hash"]))
    rows = rows.withColumn("starts", F.sort_array(F.transform(again, lambda p: p["at"])))
    # A run covers its words up to where the next repeated one starts.
    covered = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    measured = rows.select(
        "doc_id",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_letters",
        F.size(F.filter("words", lambda h, i: h == F.get("words", i - 1))).alias("n_stutter"),
    )
    measured = measured.select("doc_id", *(F.col(c).cast("long") for c in MEASURES))
    failed = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(failed[1:], failed[0]).cast("long"))


def fails(failed: Column | str, policy: Policy) -> Column:
    """Whether a text with these failure bits is rejected by a policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    soft = F.bit_count(failed.bitwiseAND(F.lit(bits(policy.soft)))) > policy.allowed
    return (failed.bitwiseAND(F.lit(bits(policy.hard))) != 0) | soft


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``version``, documents that ``n_failed`` it, and ``n_saved``, those that the
    policy would keep without it.

    Documents are first counted by their failure bits, so what is left to do doesn't grow with them.
    """
    counts = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit")) for r in (*policy.hard, *policy.soft)]
    each = counts.select("failed", "n", F.inline(F.array(*rules)))
    without = F.col("failed").bitwiseAND(F.bitwise_not("bit"))
    has = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.lit(policy.version).alias("version"),
        F.sum(F.when(has, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(fails("failed", policy) & ~fails(without, policy), F.col("n")).otherwise(0)).alias("n_saved"),
    )

"""Quality rules: a ledger of measurements and failure bits, judged by versioned policies.

``quality_ledger`` measures every document once and evaluates every rule once; a document
that fails the rule with number ``k`` has bit ``k`` set in ``failed``.  A policy is a
version name and a set of rules: applying it, changing it or asking what a rule costs
(``rule_ablations``) are bitwise operations on the stored ledger and never read the texts
again.

A word is a run of characters other than blanks and line breaks.  A null or empty text
has no words, fails the rule for short texts and passes the others.  Everything is
expressed in built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import read_documents

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """``fails`` gets the measurements by name; a rule's place in ``RULES`` is its bit."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


# New rules go to the end, so that stored ledgers keep their meaning.
RULES = (
    Rule("short", lambda m: m("n_words") < 50),
    Rule("repetitive", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("long_words", lambda m: m("word_chars") > 15 * m("n_words")),
    Rule("shouting", lambda m: 2 * m("n_capitals") > m("word_chars")),
)
POLICIES = {
    "base": ("short", "repetitive"),
    "2025-1": ("short", "repetitive", "symbols", "repeated_lines", "long_words", "shouting"),
}
CURRENT_POLICY = "2025-1"


def rule_mask(names: tuple[str, ...]) -> int:
    known = [rule.name for rule in RULES]
    return sum(1 << known.index(name) for name in names)


def count_of(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice.

    Windows are compared by hash.  Most texts repeat none and stop after the distinct
    count; the others sort their windows, so that equal ones are neighbours.
    """
    def of_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(rows: Column) -> Column:
            last = F.size(rows) - 1
            repeated = F.filter(rows, lambda row, at: (
                F.when(at > 0, rows[F.greatest(at - 1, F.lit(0))]["h"] == row["h"]).otherwise(False)
                | F.when(at < last, rows[F.least(at + 1, last)]["h"] == row["h"]).otherwise(False)))
            covered = F.flatten(F.transform(repeated, lambda row: F.sequence(
                row["i"], row["i"] + REPEAT_WINDOW - 1)))
            return F.size(F.array_distinct(covered))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bound(placed, of_sorted))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) > REPEAT_WINDOW, bound(windows, of_windows)).otherwise(0)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the failed rules."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(BLANKS))
    with_words = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.when(inner == "", F.array().cast("array<string>"))
        .otherwise(F.split(inner, f"[{BLANKS}]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"))
    measured = with_words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        count_of(F.col("text"), r"\p{Lu}").alias("n_capitals"))
    bits = [F.when(rule.fails(F.col), 1 << k).otherwise(0) for k, rule in enumerate(RULES)]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def rule_ablations(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule of the
    policy rejects, which dropping the rule would bring back."""
    counts = []
    for version, names in POLICIES.items():
        within = F.col("failed").bitwiseAND(F.lit(rule_mask(names)))
        for name in names:
            bit = F.lit(rule_mask((name,)))
            counts.append(F.struct(
                F.lit(version).alias("policy"), F.lit(name).alias("rule"),
                F.count_if(within.bitwiseAND(bit) != 0).alias("n_failed"),
                F.count_if(within == bit).alias("n_only_this")))
    return ledger.agg(F.array(*counts).alias("found")).select(F.inline("found"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements and whether the current policy keeps it."""
    ledger = quality_ledger(read_documents(spark, tables_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        passes(F.col("failed"), CURRENT_POLICY).alias("kept"), "failed")

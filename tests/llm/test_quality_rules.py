"""The quality ledger against a plain computation, and its policies."""

import re
from collections import Counter

from wayline.llm.quality_rules import (
    POLICIES, document_quality, passes, quality_ledger, rule_ablations, rule_mask,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_stored_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_quality(spark, folder).collect()
    assert len(found) == len(texts)
    assert [r for r in found if tuple(r)[1:7] != plain_measures(texts[r.doc_id])] == []


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "a a a a a", "x\n\nx\n x", "é é #é"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, failed int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in quality_ledger(docs).collect()}
    assert found == {k: plain_measures(t)[:5] for k, t in enumerate(texts)}


def test_policies_and_ablations_read_the_ledger_only(spark):
    short, repetitive = rule_mask(("short",)), rule_mask(("repetitive",))
    ledger = spark.createDataFrame([(1, short), (2, short | repetitive), (3, 0), (4, short)], "doc_id long, failed long")
    assert [r.doc_id for r in ledger.where(passes(ledger.failed, "base")).collect()] == [3]
    found = {(r.policy, r.rule): (r.n_failed, r.n_only_this) for r in rule_ablations(ledger).collect()}
    assert found["base", "short"] == (3, 2) and found["base", "repetitive"] == (1, 0)
    assert len(found) == sum(map(len, POLICIES.values()))

"""Benchmark search against a plain comparison of all windows."""

import re

from wayline.llm.decontamination import find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def words(text):
    return tuple(WORD.findall((text or "").translate(LOWER)))


def plain_search(text, items, window=10):
    hit, found, own = set(), set(), words(text)
    for item, other in items:
        theirs = words(other)
        length = min(window, len(theirs))
        runs = {theirs[k:k + length] for k in range(len(theirs) - length + 1)} if length else set()
        for k in range(len(own) - length + 1):
            if own[k:k + length] in runs:
                hit |= set(range(k, k + length))
                found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def compare(docs, benchmark, **options):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    expected = sorted((r.doc_id, *plain_search(r.text, items)) for r in docs.collect())
    found = sorted((r.doc_id, r.n_words, sum(r.hit_ends) - sum(r.hit_starts), r["items"])
                   for r in find_benchmark_words(docs, benchmark, **options).collect())
    assert found == expected
    return found


def test_small_rows(spark):
    passage = "One two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame(
        [(1, passage), (2, "Äb c"), (3, "single"), (4, None), (5, " ... "), (1, passage), (None, "no id here")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"start {passage.upper()}, end"), (2, "two three four five six seven eight nine ten eleven"),
         (3, "two three four five six seven eight nine ten"), (4, "Äb-c äb c"), (5, "a single SINGLE"),
         (6, None), (7, ""), (8, "no id here"), (8, "no id here"), (9, "x " * 50_000 + passage)],
        "doc_id long, text string")
    found = compare(docs, benchmark)
    assert found[0] == (1, 14, 12, ["1"])
    assert compare(docs, benchmark, part_chars=20) == found


def test_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    compare(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
            spark.read.parquet(f"{folder}/benchmark.parquet"))


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_words(docs, nothing).first()["items"] == []

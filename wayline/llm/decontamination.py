"""Benchmark decontamination: Wu-Manber search for runs of benchmark words.

Every benchmark text is cut into windows of ten consecutive words; a shorter text is one
window.  A document word is hit if it lies inside an occurrence of any window.

Words are compared with A-Z in lower case; a word is a run of letters, digits and
non-ASCII characters.  The search works on whole words instead of characters: a table
says for each pair of neighbouring words how far the next window can end at the
earliest, so most words are skipped.  Pairs that end a window select its bucket, and the
direct comparison of all words confirms the occurrence.

The windows are broadcast in parts of bounded size.  A larger benchmark gives more parts,
which the documents pass one after another without a shuffle.

A null or empty text has no words and no hits.  Benchmark texts without words are
ignored.  Repeated documents are judged row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import keep_rows, map_rows, read_documents, type_of
from wayline.sources.tables import read_table

WINDOW = 10
PART_CHARS = 8_000_000  # benchmark text whose windows are broadcast at a time
# Lower-cases A-Z, keeps a-z, 0-9 and bytes of non-ASCII characters, blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class WordPatterns:
    """Wu-Manber tables for patterns of one length in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: str | None) -> None:
        last = self.length - self.block
        for at in range(last + 1):
            block = pattern[at:at + self.block]
            self.shifts[block] = min(last - at, self.shifts.get(block, last + 1))
        self.buckets[pattern[last:]][pattern].add(item)

    def freeze(self) -> WordPatterns:
        self.buckets = {block: dict(found) for block, found in self.buckets.items()}
        return self

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of every occurrence, in order, with the items it comes from."""
        last, shifts, size = self.length - self.block, self.shifts, self.block
        blocks = list(zip(*(words[i:] for i in range(size)), strict=False))
        at, end, far = last, len(blocks), last + 1
        while at < end:
            block = blocks[at]
            step = shifts.get(block, far)
            if not step:
                start = at - last
                items = self.buckets[block].get(tuple(words[start:start + self.length]))
                if items:
                    yield start, items
                step = 1
            at += step


def compile_patterns(texts: list[tuple[str | None, str | None]],
                     window: int = WINDOW) -> list[WordPatterns]:
    """Tables for the windows of (item, text) rows, one per pattern length."""
    found: dict[int, WordPatterns] = {}
    for item, text in texts:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if length:
            patterns = found.setdefault(length, WordPatterns(length))
            for at in range(len(words) - length + 1):
                patterns.add(words[at:at + length], item)
    return [found[length].freeze() for length in sorted(found)]


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def benchmark_parts(benchmark: DataFrame, item_col: str, text_col: str,
                    part_chars: int) -> list[list[tuple]]:
    """The (item, text) rows of the benchmark in parts of about ``part_chars``."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"),
                            F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // part_chars
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return [[tuple(r) for r in rows.where(part == k).collect()] for k in range(parts)]


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    window: int = WINDOW,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Per document row: ``doc_id, n_words``, the hit words as ranges ``hit_starts`` and
    ``hit_ends`` (word positions, end exclusive) and the ``items`` with an occurrence."""
    spark = docs.sparkSession
    state = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("starts"),
        F.array().cast("array<int>").alias("ends"), F.array().cast("array<string>").alias("items"))
    doc_id = f"doc_id {type_of(state, 'doc_id')}"
    parts = benchmark_parts(benchmark, item_col, benchmark_text_col, part_chars)
    for k, part in enumerate(parts):
        shared = spark.sparkContext.broadcast(compile_patterns(part, window))

        def search(source, shared=shared, last=k == len(parts) - 1):
            for doc, text, _, starts, ends, items in source:
                words, ranges, found = words_of(text), [*zip(starts, ends, strict=True)], set(items)
                for patterns in shared.value:
                    for start, sources in patterns.search(words):
                        ranges.append((start, start + patterns.length))
                        found |= sources
                ranges = merge_ranges(ranges)
                yield (doc, None if last else text, len(words), [a for a, _ in ranges],
                       [b for _, b in ranges], sorted(x for x in found if x is not None))

        state = map_rows(state, search, f"{doc_id}, text string, n_words long, starts array<int>,"
                                        " ends array<int>, items array<string>")
    return state.select("doc_id", "n_words", F.col("starts").alias("hit_starts"),
                        F.col("ends").alias("hit_ends"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", benchmark_text_col: str = "text",
                      window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """The documents without any occurrence of a benchmark window, with all their columns."""
    for part in benchmark_parts(benchmark, item_col, benchmark_text_col, part_chars):
        shared = docs.sparkSession.sparkContext.broadcast(compile_patterns(part, window))

        def clean(texts, shared=shared):
            for words in map(words_of, texts):
                yield not any(True for patterns in shared.value for _ in patterns.search(words))

        docs = keep_rows(docs, text_col, clean)
    return docs


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document come from benchmark texts, and from how many."""
    found = find_benchmark_words(read_documents(spark, tables_dir),
                                 read_table(spark, tables_dir, "benchmark"))
    total = F.aggregate("hit_ends", F.lit(0).cast("long"), lambda a, x: a + x) - F.aggregate(
        "hit_starts", F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id", "n_words", total.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_ends") > 0).alias("contaminated"))

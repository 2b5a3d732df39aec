"""Importance resampling: draw the documents that look most like a target corpus.

Texts are bags of hashed words.  For every hash bucket, the gain tells how much more often
it occurs in the target texts than in the corpus.  A document's weight is the mean gain of
its words.  Gumbel noise, derived from a seed and the document's id, turns weights into
scores whose highest values are a weighted sample without replacement.

1. Every task counts buckets in one array; the sums, one number per bucket, make the gains.
2. Every document is scored by looking its words up in the array of gains.
3. The draw needs the score at which it ends.  Every partition proposes the median of its
   remaining keys, and the median of these, weighted by how many keys each partition still
   has, becomes the next pivot.  Each step discards a guaranteed fraction of the keys, and
   only two rows per partition reach the driver.
4. The winners are sorted and numbered.

Weights and scores follow from all texts, so equal tables give equal draws.  A document
without words, or without text, has weight 0.  Equal scores are drawn by the smaller id,
missing ids last; repeated rows are drawn row by row.  Without any document of
``min_words`` words nothing is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.decontamination import words_of
from wayline.llm.texts import map_rows, read_documents, slices
from wayline.operators.ids import block_offsets, written_copy
from wayline.sources.tables import read_table

BUCKETS = 10_000
NGRAM_WORDS = 1
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
NO_ID = (1 << 63) - 1
LAST_KEYS = 4096  # the search ends on the driver when this few keys are left
KEY = ["loss", "id_key", "row"]  # ascending: best score, smallest id, first row


def features(text: str | None, size: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every run of 1 to ``size`` words."""
    words = words_of(text)
    runs = [b" ".join(words[k:k + n]) if n > 1 else words[k]
            for n in range(1, size + 1) for k in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(rows: DataFrame, size: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(source):
        total = np.zeros(buckets, np.int64)
        for (text,) in source:
            total += np.bincount(features(text, size, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield from zip(used.tolist(), total[used].tolist(), strict=True)

    sums = map_rows(rows, count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row per bucket
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in both texts."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        floor(1000 * log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of Gumbel noise that belongs to an id."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((draw + 0.5) / 2**32)))


# --- selection -----------------------------------------------------------------------

def weighted_median(keys: list[tuple], weights: list[int]) -> tuple:
    """The first key at which half of the weight is reached."""
    order = sorted(zip(keys, weights, strict=True))
    reached, half = 0, sum(weights) / 2
    for key, weight in order:
        reached += weight
        if reached >= half:
            return key
    raise ValueError("no keys")


def split_keys(keys: DataFrame, pivot: tuple | None) -> list[tuple[bool, int, tuple]]:
    """Per partition and side of ``pivot`` (above it or not): how many keys there are, and a
    key in their middle.

    The middle key is the median of the medians of batches, so tasks hold one batch at a
    time; at least a quarter of the partition's keys lie on either side of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
        for batch in batches:
            for part in slices(batch, 10_000):
                a, b, c = (column.to_numpy() for column in part.columns)
                x, y, z = pivot or (np.iinfo(np.int64).max,) * 3
                above = (a > x) | ((a == x) & ((b > y) | ((b == y) & (c > z))))
                for side, chosen in ((False, ~above), (True, above)):
                    order = np.lexsort((c[chosen], b[chosen], a[chosen]))
                    if len(order):
                        middle = order[(len(order) - 1) // 2]
                        sides[side][0].append(tuple(int(v[chosen][middle]) for v in (a, b, c)))
                        sides[side][1].append(len(order))
        rows = [(side, sum(sizes), *weighted_median(medians, sizes))
                for side, (medians, sizes) in sides.items() if medians]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values) for values in zip(*rows, strict=True)], ["above", "n", *KEY])

    found = keys.select(*KEY).mapInArrow(run, "above boolean, n long, loss long, id_key long, row long")
    return [(r.above, r.n, (r.loss, r.id_key, r.row)) for r in found.collect()]


def not_above(pivot: tuple) -> Column:
    return F.struct(*KEY) <= F.struct(*(F.lit(value).cast("long") for value in pivot))


def cutoff_key(keys: DataFrame, wanted: int) -> tuple:
    """The key that ``wanted`` keys don't exceed.  Keys are unique, so a pivot is never the
    largest key left and every step discards some."""
    found, above = split_keys(keys, None), False
    stored = remaining = sum(n for _, n, _ in found)
    while remaining > LAST_KEYS:
        pivot = weighted_median([key for _, _, key in found], [n for _, n, _ in found])
        found = split_keys(keys, pivot)
        below = sum(n for side, n, _ in found if not side)
        above = below < wanted
        wanted -= below if above else 0
        keys = keys.where(~not_above(pivot) if above else not_above(pivot))
        found = [part for part in found if part[0] == above]
        remaining = sum(n for _, n, _ in found)
        if remaining < stored // 8:  # later steps then read only what is left
            keys, stored = written_copy(keys, "remaining-keys"), remaining
    return sorted(map(tuple, keys.collect()))[wanted - 1]


# --- the whole job -------------------------------------------------------------------

def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
             size: int = NGRAM_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` numbers the drawn rows from 1 by falling score and is NULL for the others.  The
    draw takes ``percent`` of the rows with at least ``min_words`` words.  Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(rows.select("text"), size, buckets),
        bucket_counts(target.select(F.col(target_text_col).alias("text")), size, buckets)))

    def score(source):
        for doc_id, text in source:
            n_words, found = features(text, size, buckets)
            weight = int(gains.value[found].sum()) // len(found) if len(found) else 0
            yield doc_id, len(found), weight, weight + noise(doc_id, seed), n_words >= min_words

    scored = map_rows(rows, score, "doc_id long, n_features long, weight long, score long, fits boolean")
    # Written once: the draw reads the keys again and again, and row numbers must stay.
    scored = written_copy(scored.select(
        "*", (-F.col("score")).alias("loss"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id_key"),
        F.monotonically_increasing_id().alias("row")), "scores")
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    keys = scored.where("fits").select(*KEY)
    wanted = percent * keys.count() // 100
    if not wanted:
        return scored.select(*result, undrawn)
    drawn = F.col("fits") & not_above(cutoff_key(keys, wanted))
    winners = block_offsets(scored.where(drawn).withColumn("n", F.lit(1)), [*KEY, *result])
    return scored.where(~drawn).select(*result, undrawn).unionByName(
        winners.select(*result, (F.col("block_offset") + 1).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents that is drawn for its likeness to the benchmark texts."""
    return resample(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))

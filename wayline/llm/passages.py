"""Removes every passage of 200 bytes or more that also stands somewhere else.

A byte goes if any 200-byte string that covers it starts at least twice in the corpus, in
the same document or another one.  Texts are judged as UTF-8 bytes on the input, not on
what is left, and matches never cross documents.

A suffix array of the whole corpus would shuffle many times its size.  Equal strings are
therefore brought together first, by a mark that follows from their content alone: the
smallest hash among their 32-byte substrings.

1. Neighbouring 200-byte strings mostly share their mark.  Each such run travels as a few
   numbers: its mark and a hash of all its bytes.  Runs that repeat within a document
   travel once, so a text that goes round in circles doesn't crowd one mark.
2. A run whose mark occurs nowhere else holds no repeated string.  A run whose bytes occur
   again is repeated as a whole.  Only the others, around the edges of repeated passages,
   send their bytes.
3. Tasks sort the suffixes of the runs that share a mark with a difference cover and
   compare neighbours, which tells exactly which 200-byte strings are repeated.  For a mark
   shared by very many runs, narrower pieces are grouped by more of their bytes, so that
   no task gets them all.

A null text is empty.  Texts under 200 bytes lose nothing.  Repeated rows count as repeated
text: both lose what they share.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.near_duplicates import BASE, POWERS, mixed
from wayline.llm.suffixes import repeated_starts
from wayline.llm.texts import map_rows, read_documents, type_of
from wayline.operators.ids import written_copy

LENGTH = 200
MARK = 32
POSITION = np.uint64((1 << 20) - 1)
SLICE = 1 << 19  # starts looked at together, so that positions fit into POSITION
RUNS_TOGETHER = 1000  # runs with one mark that may go to one task at full width
SORTED_TOGETHER = 600_000  # bytes whose suffixes are sorted at a time


class Hashes:
    """Hashes of any substrings of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = POWERS.upto(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)])

    def of(self, starts, ends) -> np.ndarray:
        found = mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])
        return mixed(found * np.uint64(BASE) + (ends - starts).astype(np.uint64))


def runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """First and last start of every run, the place of its mark, mark and hash.

    Runs end at the edges of slices, which only makes them unequal to uncut ones.
    """
    parts = []
    for at in range(0, max(1, len(data) - length + 1), SLICE):
        first, last, place, mark, whole = runs_of_slice(data[at:at + SLICE + length - 1], length)
        parts.append((first + at, last + at, place + at, mark, whole))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def runs_of_slice(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The smallest hash marks a string, the last one of equals; its position rides in the
    low bits."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),) * 2
    hashes = Hashes(data)
    at = np.arange(len(data) - MARK + 1)
    marks = hashes.of(at, at + MARK)
    least = (marks & ~POSITION) | (POSITION - (at.astype(np.uint64) & POSITION))
    width, span = length - MARK + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [n]]) - 1
    low = (POSITION - (least[first] & POSITION)).astype(np.int64)
    place = first + ((low - first) & int(POSITION))
    return (first, last, place, marks[place].view(np.int64),
            hashes.of(first, last + length).view(np.int64))


def pieces(data: np.ndarray, run: tuple, length: int):
    """A run cut into pieces with the key of the bytes that all their strings share.

    With more runs of one mark the pieces get narrower, down to single strings.
    """
    first, last, place, n_runs = run
    width = max(1, (length - MARK + 1) // (1 + n_runs // RUNS_TOGETHER))
    for part in range((place - last) // width, (place - first) // width + 1):
        shared = data[place - part * width:place - (part + 1) * width + 1 + length].tobytes()
        start = max(first, place - (part + 1) * width + 1)
        end = min(last, place - part * width)
        key = hashlib.blake2b(shared, digest_size=8, salt=part.to_bytes(2, "little")).digest()
        yield int.from_bytes(key, "little", signed=True), start, data[start:end + length].tobytes()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_edges(rows: DataFrame, length: int) -> DataFrame:
    """Repeated passages among the pieces ``key, doc, start, bytes, known``: ``doc, start,
    end``.  Pieces with ``known`` are repeated anyway and only serve as partners."""
    def search(source):
        texts: dict[tuple[int, bytes], int] = {}
        waiting: dict[int, tuple[int, int]] = {}  # unequal runs by the number of their text
        size = 0

        def sort_suffixes():
            found = repeated_starts([text for _, text in texts], length) if texts else []
            for number, (doc, start) in waiting.items():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], found[number].view(np.int8), [0]])))
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                    yield doc, start + a, start + b - 1 + length

        for key, group in groupby(source, lambda row: row[0]):
            for _, doc, start, text, known in group:
                number = texts.get((key, text))
                if number is None:
                    number = texts[key, text] = len(texts)
                    size += len(text)
                    if not known:
                        waiting[number] = doc, start
                    continue
                # The same piece again: all of its strings are repeated, there and here.
                if not known:
                    yield doc, start, start + len(text)
                if number in waiting:
                    doc, start = waiting.pop(number)
                    yield doc, start, start + len(text)
            if size > SORTED_TOGETHER:
                yield from sort_suffixes()
                texts, waiting, size = {}, {}, 0
        yield from sort_suffixes()

    return map_rows(rows, search, "doc long, start int, end int", batch_rows=5000)


def repeated_passages(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, starts, ends``: byte ranges of repeated passages of the ``doc, text`` rows."""
    def describe(source):
        for doc, text in source:
            data = np.frombuffer((text or "").encode(), np.uint8)
            found = runs(data, length)
            _, one, number, copies = np.unique(
                found[4], return_index=True, return_inverse=True, return_counts=True)
            again = copies[number] > 1
            for start, end in merged(list(zip(found[0][again].tolist(), (found[1][again] + length).tolist(),
                                              strict=True))):
                # Settled within the document: a mark of its own spreads these rows.
                yield doc, start, end - length, start, doc ^ start, doc ^ start, 2
            for row in zip(*(part[one].tolist() for part in found), np.minimum(copies, 2).tolist(), strict=True):
                yield doc, *row

    by_mark, by_bytes = Window.partitionBy("mark"), Window.partitionBy("mark", "hash")
    found = map_rows(rows, describe, "doc long, first int, last int, place int, mark long, hash long, copies int",
                     batch_rows=20_000).repartition("mark")
    found = (
        found.withColumn("n_runs", F.sum("copies").over(by_mark)).where("n_runs > 1")
        .withColumn("n_equal", F.sum("copies").over(by_bytes))
        .withColumn("copy", F.row_number().over(by_bytes.orderBy("doc", "first"))))
    found = written_copy(found, "runs")
    whole = found.where("n_equal > 1").select(
        "doc", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # One of each set of equal runs stands for all as a partner of the unequal ones.
    edges = found.where("n_equal < n_runs and copy = 1").groupBy("doc").agg(F.collect_list(
        F.struct("first", "last", "place", "n_runs", (F.col("n_equal") > 1).alias("known"))).alias("runs"))

    def cut(source):
        for doc, text, runs_of_doc in source:
            data = np.frombuffer((text or "").encode(), np.uint8)
            for r in runs_of_doc:
                for key, start, piece in pieces(data, (r["first"], r["last"], r["place"], r["n_runs"]), length):
                    yield key, doc, start, piece, r["known"]

    # Texts meet their ranges by id at every size; neither table has a size bound.
    sent = map_rows(rows.join(edges.hint("merge"), "doc"), cut,
                    "key long, doc long, start int, bytes binary, known boolean")
    at_edges = find_edges(sent.repartition("key").sortWithinPartitions("key"), length)
    return whole.unionByName(at_edges).groupBy("doc").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept, starts, ends``: the bytes that remain of every document and
    the maximal removed ranges (bytes, end exclusive)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = rows.withColumn("doc", F.xxhash64("doc_id", "text"))
    found = written_copy(repeated_passages(keyed.select("doc", "text"), length), "passages")

    def remove(source):
        for doc_id, text, starts, ends in source:
            data = (text or "").encode()
            spans = merged(list(zip(starts or [], ends or [], strict=True)))
            edges = [0, *(at for span in spans for at in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield doc_id, len(data), kept, [a for a, _ in spans], [b for _, b in spans]

    joined = keyed.join(found.hint("merge"), "doc", "left").select("doc_id", "text", "starts", "ends")
    return map_rows(joined, remove, f"doc_id {type_of(rows, 'doc_id')}, n_bytes long, kept binary, "
                                    "starts array<int>, ends array<int>")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what remains."""
    found = remove_repeated_passages(read_documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

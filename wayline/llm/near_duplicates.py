"""N-gram Jaccard join: groups of documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their sets of three-word shingles is at
least 0.9.  The join finds, for every set, the sets that share at least T shingles with it
(T-occurrence), in these steps:

1. Every document becomes a set of shingle hashes; equal sets count as one from here on.
   Of each set only the shingles with the lowest hashes, about a fifth, are exchanged.
   Linked sets must share a known number of those, so a set whose shingles occur nowhere
   else drops out.
2. The rarest of a remaining set's exchanged shingles connect it to possible partners.
   Connected sets form a block; a block with many shingles is cut into slices, and every
   pair of slices becomes a task of bounded size.
3. Inside a task, sets are first linked to representatives, which settles large groups of
   copies in time proportional to their members.  For the sets outside the largest group
   found, DivideSkip answers a T-occurrence query against an inverted index: it merges the
   short lists, keeps candidates that can still reach T, and looks these up in the long
   lists by binary search.  Sets already known to be connected aren't compared again.

No step drops a possible link: the counts in 1 and 2 are bounds that every linked pair
meets.  Documents without words have an empty set and link with nothing.  Shorter texts
than three words have one shingle.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.texts import map_rows, read_documents, type_of
from wayline.operators.components import connected_components
from wayline.operators.ids import written_copy

SHINGLE_WORDS = 3
SIMILAR = 90  # per cent
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANK = bytes(b in (9, 10, 11, 12, 13, 32) for b in range(256))
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_SHINGLES = 2_000_000


# --- shingles ------------------------------------------------------------------------

class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = 1 << (size - 1).bit_length()
            steps = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            for step in steps:
                step[0] = 1
            self.up, self.down = (np.cumprod(step, dtype=np.uint64) for step in steps)
        return self.up, self.down


POWERS = Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case."""
    # A blank on either side gives every word an edge in front and behind.
    data = f" {text or ''} ".encode().translate(LOWER)
    blank = np.frombuffer(data.translate(BLANK), bool)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = POWERS.upto(len(data))
    sums = np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)
    words = mixed((sums[ends] - sums[starts]) * down[starts + 1])
    size = min(size, len(words))
    runs = mixed(words[:len(words) - size + 1])
    for k in range(1, size):
        runs = mixed(runs * np.uint64(BASE) + words[k:len(words) - size + 1 + k])
    # For arrays as short as these, sorting takes a fraction of the time of np.unique.
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def misses(n, similar: int):
    """How many members a set of ``n`` may have outside a linked set."""
    return n * (100 - similar) // 100


# --- search inside a block -----------------------------------------------------------

class Groups:
    """Union-find over the sets of a task."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return int(k)

    def join(self, a: int, b: int) -> bool:
        """Whether the two were in different groups until now."""
        low, high = sorted((self.root(a), self.root(b)))
        self.parent[high] = low
        return low != high


def t_occurrence(query: np.ndarray, index: tuple, need: int, open_sets) -> tuple[np.ndarray, np.ndarray]:
    """DivideSkip: the indexed sets that share at least ``need`` members with ``query``, and
    how many they share.

    ``index`` holds the start of each member's list, and all lists as one sorted array of
    (member, set) numbers; ``query`` holds the numbers of an indexed set's members.  With the L
    longest lists set aside, an answer occurs at least ``need - L`` times in the others.  The
    long lists are searched a few at first, since most candidates then can't reach ``need`` any more.
    """
    starts, entries, n_sets = index
    at = query[np.argsort(starts[query + 1] - starts[query], kind="stable")]
    short, long = np.split(at, [len(at) - need + 1])
    merged = np.concatenate([entries[starts[k]:starts[k + 1]] for k in short]) % n_sets
    found, counts = np.unique(merged, return_counts=True)
    able, step = (counts + len(long) >= need) & open_sets(found), 16
    found, counts = found[able], counts[able]
    while len(long) and len(found):
        part, long = np.split(long, [min(step, 1 + 1_000_000 // len(found))])
        probes = part[:, None] * n_sets + found[None, :]
        place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
        counts = counts + (entries[place] == probes).sum(axis=0)
        able, step = counts + len(long) >= need, 2 * step
        found, counts = found[able], counts[able]
    return found, counts


def link_to_representatives(numbers: np.ndarray, sizes: np.ndarray, similar: int,
                            groups: Groups) -> list[tuple[int, int]]:
    """Links of sets to sets that they are similar to.

    One pass over the members of all sets left finds those similar to a representative;
    other sets of its group follow as representatives, then a set of another group.  It ends
    when passes find few, so they cost a bounded multiple of the members, however large a
    group of copies is.  ``numbers`` holds the members of all sets, one after another.
    """
    ends = np.cumsum(sizes)
    owners, all_numbers, seen = np.repeat(np.arange(len(sizes)), sizes), numbers, int(numbers.max()) + 1
    left, links, group = np.arange(len(sizes)), [], []
    while len(left):
        fresh = not group
        first = int(left[0]) if fresh else group.pop()
        mine = np.zeros(seen, bool)
        mine[all_numbers[ends[first] - sizes[first]:ends[first]]] = True
        shared = np.bincount(owners[mine[numbers]], minlength=len(sizes))[left]
        near = 100 * shared >= similar * (sizes[first] + sizes[left] - shared)
        found, few = left[near].tolist(), near.sum() * 16 < len(left)
        links.extend((first, k) for k in found if groups.join(first, k))
        if few and fresh:
            break
        group = [] if few else group + found[1:]
        left = left[~near]
        still = np.isin(owners, left)
        numbers, owners = numbers[still], owners[still]
    return links


def block_links(sets: list[np.ndarray], sides: np.ndarray, similar: int) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets in a task, at most one fewer than its sets.

    With two sides, the search covers links between the sides.  Sets of the largest group
    found so far needn't be searched for: a link to another group has an end in that one.
    """
    sizes, n_sets = np.array([len(s) for s in sets]), len(sets)
    owners = np.repeat(np.arange(n_sets), sizes)
    members, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    groups, two = Groups(n_sets), len(set(sides.tolist())) > 1
    links = link_to_representatives(numbers, sizes, similar, groups)
    roots = np.array([groups.root(k) for k in range(n_sets)])
    queries = np.flatnonzero(roots != np.bincount(roots).argmax())
    if not len(queries):
        return links
    entries = np.sort(numbers * n_sets + owners)
    starts, ends = np.searchsorted(entries, np.arange(len(members) + 1) * n_sets), np.cumsum(sizes)
    for k in queries.tolist():
        query = numbers[ends[k] - sizes[k]:ends[k]]

        def open_sets(found, k=k):
            fit = sides[found] != sides[k] if two else found != k
            fit &= (sizes[found] * 100 >= similar * sizes[k]) & (sizes[k] * 100 >= similar * sizes[found])
            mine = groups.root(k)
            return fit & np.array([f and groups.root(j) != mine for f, j in zip(fit, found, strict=True)], bool)

        need = int(sizes[k] - misses(sizes[k], similar))
        found, shared = t_occurrence(query, (starts, entries, n_sets), need, open_sets)
        for other in found[100 * shared >= similar * (sizes[k] + sizes[found] - shared)]:
            if groups.join(k, other):
                links.append((k, int(other)))
    return links


# --- the distributed join ------------------------------------------------------------

def possible_partners(sets: DataFrame, similar: int) -> DataFrame:
    """``a, b``: links between set ids that put all similar sets into one component.

    A set of n exchanges ``2 * misses(n) + 1`` shingles.  A linked set has at least
    ``1 + misses(misses-smallest partner)`` of them among its own, so the rarest others,
    plus one, must hold a shared shingle on both sides.
    """
    least_shared = 1 + F.floor(F.floor(F.col("n") * similar / 100) * (100 - similar) / 100)
    exchanged = sets.select("set_id", F.explode("lowest").alias("shingle")).repartition("shingle")
    exchanged = exchanged.dropDuplicates(["shingle", "set_id"])
    known = exchanged.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    sizes = sets.select("set_id", "n", F.size("lowest").alias("n_lowest")).dropDuplicates(["set_id"])
    by_set = Window.partitionBy("set_id")
    rare = (
        known.join(sizes, "set_id")
        .withColumn("n_known", F.count("*").over(by_set))
        .withColumn("place", F.row_number().over(by_set.orderBy("df", "shingle")))
        .where((F.col("n_known") >= least_shared) &
               # Shingles that occur nowhere else come first in the order of rarity.
               (F.col("place") + F.col("n_lowest") - F.col("n_known")
                <= F.col("n_lowest") - least_shared + 1)))
    smallest = F.min("set_id").over(Window.partitionBy("shingle"))
    return rare.select("shingle", "set_id").select(smallest.alias("a"), F.col("set_id").alias("b")).where(
        "a != b").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; the component is the smallest
    id that can be reached over links."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = type_of(rows, "doc_id")

    def describe(source):
        for doc_id, text in source:
            found = shingles(text, size)
            key = int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield (doc_id, key, len(found),
                   found[:2 * misses(len(found), similar) + 1].view(np.int64))

    sets = written_copy(map_rows(
        rows, describe, f"doc_id {id_type}, set_id long, n long, lowest array<long>"), "sets")
    full = sets.where("n > 0")
    first_doc = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    blocks = connected_components(possible_partners(full, similar)).select(
        F.col("node").alias("set_id"), F.col("component").alias("block"))
    members = written_copy(blocks.join(first_doc, "set_id"), "blocks")
    slices = members.groupBy("block").agg(
        F.ceil(F.sum("n") / SLICE_SHINGLES).cast("int").alias("slices"))
    placed = members.join(slices, "block").withColumn(
        "slice", F.pmod(F.hash("set_id"), F.col("slices")).cast("int"))
    # A set takes part in every pair of slices that its own slice belongs to.
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "doc_id", "set_id", F.xxhash64("block", F.least("slice", "other"), F.greatest("slice", "other"))
        .alias("task"), (F.col("slice") > F.col("other")).cast("int").alias("side"))
    # Texts meet their tasks by id at every size; the list of tasks has no size bound.
    with_text = rows.join(tasks.groupBy("doc_id").agg(
        F.collect_list(F.struct("set_id", "task", "side")).alias("tasks")).hint("merge"), "doc_id")

    def cut(source):
        for text, tasks in source:
            members = shingles(text, size).tobytes()
            yield from ((t["task"], t["side"], t["set_id"], members) for t in tasks)

    def link(source):
        for _, group in groupby(source, lambda row: row[0]):
            group = list(group)
            found = block_links([np.frombuffer(row[3], np.uint64) for row in group],
                                np.array([row[1] for row in group]), similar)
            yield from ((group[a][2], group[b][2]) for a, b in found)

    queries = map_rows(with_text.select("text", "tasks"), cut,
                       "task long, side int, set_id long, members binary", batch_rows=200)
    links = map_rows(queries.repartition("task").sortWithinPartitions("task"), link, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = first_doc.join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(smallest, "component").select("set_id", "component_id")
    return sets.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_documents(spark, tables_dir))

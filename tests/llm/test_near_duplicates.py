"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from wayline.llm import near_duplicates
from wayline.llm.near_duplicates import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def plain_groups(rows):
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        parent[doc_id] = doc_id

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(s), root(k)) for k, s in sets.items()}


def edited_copies():
    draw = random.Random(5)
    base, rows = [f"w{k}" for k in range(150)], []
    for k in range(250):
        words = list(base if k % 4 else base[:draw.randint(1, 40)])
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(["x", "y", str(draw.random())])
        rows.append((k, " ".join(words)))
    return rows + [(1000, None), (1001, ""), (1002, "a"), (1003, "A"), (1004, " \n"), (1005, "a b"), (1006, "b a")]


@pytest.mark.parametrize("slice_shingles", [2_000_000, 3000])
def test_edited_copies(spark, monkeypatch, slice_shingles):
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", slice_shingles)
    rows = edited_copies()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == plain_groups(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 2 + [(2, "a b c d")], "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_groups(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert similar_groups(docs.limit(0)).collect() == []


def test_partners_are_found_in_one_pass(spark):
    sets = spark.createDataFrame(
        [(1, 20, [1, 2, 3, 4, 5]), (1, 20, [1, 2, 3, 4, 5]), (2, 20, [1, 2, 3, 4, 9]), (3, 20, [2, 3, 4, 5, 8]),
         (4, 20, [11, 12, 13, 14, 15]), (5, 1, [21]), (6, 1, [22])], "set_id long, n long, lowest array<long>")
    found = near_duplicates.possible_partners(sets, 90)
    assert found._jdf.queryExecution().executedPlan().toString().count("Generate explode") == 1
    assert {(r.a, r.b) for r in found.collect()} == {(1, 2), (1, 3)}


def random_sets(draw, n):
    base = np.arange(40, dtype=np.uint64)
    for _ in range(n):
        kept = base[:draw.choice([12, 25, 40])].copy()
        kept[:draw.randint(0, 3)] += np.uint64(1000 * draw.randint(1, 3))
        yield np.unique(kept)


@pytest.mark.parametrize("two_sides", [False, True])
def test_links_in_a_task_connect_all_similar_sets(two_sides):
    draw = random.Random(9)
    for _ in range(60):
        sets = list(random_sets(draw, draw.randint(2, 40)))
        sides = np.array([draw.randint(0, 1) if two_sides else 0 for _ in sets])
        groups = near_duplicates.Groups(len(sets))
        for a, b in near_duplicates.block_links(sets, sides, 90):
            shared = len(np.intersect1d(sets[a], sets[b]))
            assert 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared)
            groups.join(a, b)
        for a, b in combinations(range(len(sets)), 2):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if len(set(sides.tolist())) == 1 or sides[a] != sides[b]:
                if 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                    assert groups.root(a) == groups.root(b)


def test_hopeless_candidates_are_dropped_early(monkeypatch):
    """Every set shares members with all others, but only about a quarter."""
    draw, probed, search = np.random.default_rng(4), [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, b: probed.append(np.size(b)) or search(a, b))
    sets = [np.sort(draw.choice(4000, 1000, replace=False)).astype(np.uint64) for _ in range(200)]
    assert near_duplicates.block_links(sets, np.zeros(200, int), 90) == []
    assert sum(probed) < 200 * 200 * 100  # of 1000 members in each


def test_few_sets_of_a_large_group_are_searched_for(monkeypatch):
    draw, searched = np.random.default_rng(4), []
    search = near_duplicates.t_occurrence
    monkeypatch.setattr(near_duplicates, "t_occurrence", lambda *args: searched.append(1) or search(*args))
    base = np.arange(1000)
    sets = [np.unique(np.where(draw.random(1000) < 0.02, draw.integers(1 << 40, size=1000), base)).astype(np.uint64)
            for _ in range(2000)]
    assert len(near_duplicates.block_links(sets, np.zeros(2000, int), 90)) > 1900
    assert len(searched) < 50

"""The Merkle manifest against a plain version that builds all trees in memory."""

import random
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from wayline.llm import manifest
from wayline.llm.manifest import FIELDS, dataset_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, leaf int"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = ["-" if row[name] is None else str(row[name]) for name in FIELDS]
    return joined("-" if row[name] is None else f"{len(v.encode())}:{v}" for name, v in zip(FIELDS, values))


def climb(nodes):
    """Root of a list of digests, and per digest its siblings by level as (before, after)."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for owner in owners[at + k]:
                    paths[owner].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(joined(run))
            above_owners.append([o for part in owners[at:at + 3] for o in part])
        nodes, owners = above, above_owners
    return nodes[0], paths


def plain_manifest(rows):
    def key(row):
        return (b"" if row["source"] is None else b"=" + row["source"].encode(),
                -1 if row["doc_id"] is None else row["doc_id"], leaf(row))

    rows = sorted(rows, key=key)
    sources = [list(group) for _, group in groupby(rows, lambda row: key(row)[0])]
    trees = [climb([leaf(row) for row in group]) for group in sources]
    root, tops = climb([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), top in zip(sources, trees, tops):
        for row, path in zip(group, paths):
            path = path + top
            tampered = row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 2 == 0
            folded = leaf({**row, "text": row["text"] and row["text"].replace("\n", "")} if tampered else row)
            for before, after in path:
                folded = joined([before, folded, after])
            found.append((row["doc_id"], leaf(row), subroot, root, joined(a + b for a, b in path), folded, folded == root))
    return sorted(found, key=repr)


def corpus(sizes):
    draw = random.Random(11)
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            text = draw.choice([None, "", "a\nb", "no break", "é\n\n", f"text {draw.random()}"])
            rows.append(dict(doc_id=len(rows) * 7 % 1009, text=text, lang=draw.choice([None, "en"]), source=source,
                             n_chars=None if text is None else len(text), leaf=1))
    return rows


@pytest.mark.parametrize("levels, sizes", [
    (1, {"hot": 100, None: 1, "": 2, "é": 9, "z": 10, "a": 28}),
    (1, {f"s{k}": 1 + k % 4 for k in range(31)}),
    (2, {"only": 83}),
    (6, {"hot": 60, "b": 3}),
])
def test_equals_the_plain_version(spark, scratch, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = corpus(sizes)
    # Repeated rows, and rows without an id.
    rows += [rows[0]] * 3 + [{**rows[1], "doc_id": None}] * 2
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    spark.createDataFrame([tuple(row[n] for n in names) for row in rows], COLUMNS).write.parquet(
        f"{scratch}/documents.parquet")
    found = dataset_manifest(spark, scratch)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_manifest(rows)


def test_single_row_and_empty_table(spark, scratch):
    one = spark.createDataFrame([(5, "a", None, "s", 1, 1)], COLUMNS)
    one.write.parquet(f"{scratch}/one/documents.parquet")
    one.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    row = dataset_manifest(spark, f"{scratch}/one").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha256(b"").hexdigest()
    assert dataset_manifest(spark, f"{scratch}/none").collect() == []

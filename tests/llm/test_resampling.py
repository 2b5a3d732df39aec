"""Importance resampling against a plain version that holds all texts in memory."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from wayline.llm import resampling
from wayline.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def plain_resample(rows, target, percent=10, min_words=20):
    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in WORD.findall((text or "").translate(LOWER))]

    corpus = Counter(b for _, text in rows for b in buckets(text))
    wanted = Counter(b for text in target for b in buckets(text))
    total, target_total = sum(corpus.values()), sum(wanted.values())
    found = []
    for doc_id, text in rows:
        mine = buckets(text)
        gains = [floor(1000 * log((wanted[b] + 1) * (total + 10_000) / ((corpus[b] + 1) * (target_total + 10_000))))
                 for b in mine]
        weight = floor(sum(gains) / len(gains)) if gains else 0
        draw = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(mine), weight, weight + floor(-1000 * log(-log((draw + 0.5) / 4294967296))), None])
    fit = sorted((r for r in found if r[1] >= min_words),
                 key=lambda r: (-r[3], float("inf") if r[0] is None else r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, found), key=repr)


def texts(n):
    draw = random.Random(7)
    words = [f"W{k}" for k in range(300)] + ["é", "x-y", "1,5"]
    return [(k, " ".join(draw.choices(words[k % 7 * 20:], k=draw.randint(0, 60)))) for k in range(n)]


@pytest.mark.parametrize("percent", [0, 10, 100])
def test_equals_the_plain_version(spark, monkeypatch, percent):
    monkeypatch.setattr(resampling, "LAST_KEYS", 1)
    rows = texts(700) + [(1001, None), (1002, ""), (1003, "\n ,"), (None, "word " * 30)]
    target = [text for _, text in texts(40)[::7]] + [None]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_resample(rows, target, percent)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same words here " * 10)] * 20 + [(2, "other")], "doc_id long, text string")
    found = resample(docs, docs.limit(0)).collect()
    assert len(found) == 21 and sorted(r.rank for r in found if r.rank) == [1, 2]
    assert {r.score for r in found if r.doc_id == 1} == {r.score for r in found if r.rank}
    assert resample(docs.limit(0), docs).collect() == []

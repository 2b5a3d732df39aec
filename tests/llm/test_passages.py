"""Repeated passages and suffix sorting against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from wayline.llm import passages
from wayline.llm.passages import remove_repeated_passages, runs
from wayline.llm.suffixes import repeated_starts, suffix_array


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for _ in range(1000):
        text = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 40))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_repeated_starts():
    draw = random.Random(2)
    for _ in range(300):
        length = draw.randint(1, 5)
        strings = [bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(draw.randint(1, 5))]
        counts = Counter(s[k:k + length] for s in strings for k in range(len(s) - length + 1))
        assert [m.tolist() for m in repeated_starts(strings, length)] == [
            [counts[s[k:k + length]] > 1 for k in range(len(s) - length + 1)] for s in strings]


def plain_removal(rows, length=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        out.append((doc_id, len(text), spans, np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()))
    return sorted(out)


def test_mark_does_not_depend_on_the_place_in_a_text():
    draw = random.Random(4)
    passage, places = bytes(draw.choices(b"abcdefgh", k=50)) * 4, set()
    for before in [10, (1 << 19) - 100, (1 << 20) - 100, (1 << 20) + 7]:
        text = bytes(draw.choices(b"klmnopqrst", k=before)) + passage + bytes(draw.choices(b"uvwxyz", k=300))
        _, last, place, mark, _ = runs(np.frombuffer(text, np.uint8))
        run = np.searchsorted(last, before)
        places.add((int(place[run]) - before, int(mark[run])))
    assert len(places) == 1


@pytest.mark.parametrize("runs_together", [1000, 5])
def test_documents_of_shared_paragraphs(spark, monkeypatch, runs_together):
    monkeypatch.setattr(passages, "RUNS_TOGETHER", runs_together)
    draw, letters = random.Random(7), "abcdefghij klmno é"
    shared = ["".join(draw.choices(letters, k=draw.randint(30, 700))) for _ in range(15)] + ["x" * 500, "ab" * 300]
    rows = [(900, None), (901, ""), (902, "same row " * 30), (902, "same row " * 30)]
    for k in range(150):
        text = "".join(draw.choice(shared) if draw.random() < 0.7 else "".join(draw.choices(letters, k=99))
                       for _ in range(draw.randint(0, 4)))
        at = draw.randrange(len(text) + 1)
        rows.append((k, text if draw.random() < 0.5 else f"{text[:at]}Z{text[at + 1:]}"))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, doc string").repartition(5)
    found = sorted((r.doc_id, r.n_bytes, len(r.starts), bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    assert found == plain_removal(rows)
    assert remove_repeated_passages(docs.limit(0)).collect() == []

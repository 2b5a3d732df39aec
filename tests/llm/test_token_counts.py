"""Token counts must equal the tokenizer library's count of the whole text."""

import os
import random

import pytest

from wayline.llm import token_counts
from wayline.llm.token_counts import TokenCounter, count_tokens, read_tokenizer, single_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
# Parts of invented texts: blanks of all kinds, contractions, joined and unassigned characters.
PARTS = ["a", " ", "\n", "\r", "\t", "é", "é", "<|endoftext|>", "<|endof", "don't", "I'LL", "\x1c", "\xa0", " ",
         "123", "½", "-", "!?", " the", "  ", " " * 40, "x" * 150, "日本語", "🙂", "࢏", "՘", "\x00", "'s", "�"]


def library(text):
    return len(read_tokenizer(PATH).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("slice_chars", [1 << 18, 7])
def test_counts_equal_the_library(monkeypatch, slice_chars):
    monkeypatch.setattr(token_counts, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(token_counts, "KNOWN_PIECES", 20)
    tokenizer = read_tokenizer(PATH)
    counter = TokenCounter(tokenizer, single_tokens(tokenizer))
    draw = random.Random(3)
    for _ in range(2000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 60)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_plain_words_go_straight_to_the_merges():
    tokenizer = read_tokenizer(PATH)
    counter = TokenCounter(tokenizer, single_tokens(tokenizer))
    text = " Inventedly wordish,  isn't it?\n\n\tÜnbekanntes 12345 \n x "
    counter.tokenizer = None
    assert counter.count(text) == library(text)


def test_nearly_all_of_the_vocabulary_is_single():
    tokenizer = read_tokenizer(PATH)
    single = single_tokens(tokenizer)
    assert len(single) > 49_000 and {"the", " the", "\n"} <= single
    assert all(len(tokenizer.encode(s, add_special_tokens=False)) == 1 for s in sorted(single)[::500])


def test_odd_rows(spark):
    texts = [None, "", " ", "word", "word", "some words " * 300, "many words " * 60_000, "x" * 40_000]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, PATH).collect()), key=repr)
    rows = [(k // 2, t) for k, t in enumerate(texts)] + [(None, "no id")]
    assert found == sorted(((k, len((t or "").encode()), library(t), library(t) > 512) for k, t in rows), key=repr)
    assert count_tokens(docs.limit(0), PATH).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

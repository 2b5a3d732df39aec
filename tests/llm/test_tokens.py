"""Chunked encoding must equal the tokenizer library's encoding of the whole text."""

import os
import random

import numpy as np
import pytest

from wayline.llm import tokens
from wayline.llm.tokens import decode_documents, encode_documents, encode_text, vocabulary_path, word_tokens

PARTS = ["a", " ", "\n", "é", "́", "<|startoftext|>", "don't", "\x1c", "\xa0", "ΑΣ", "123", "-", "İ", "\t",
         " the", " ", " " * 40, "x" * 50]


def library(text):
    return np.array(word_tokens(vocabulary_path()).tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_joins_are_exact_wherever_texts_are_cut(monkeypatch):
    monkeypatch.setattr(tokens, "CUT_MASK", np.uint32(0x1F << 21))
    draw = random.Random(2)
    for _ in range(500):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 200)))
        assert encode_text(text, word_tokens(vocabulary_path()), {}) == library(text)


def test_shared_chunks_and_odd_rows(spark):
    draw = random.Random(5)
    shared = " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(3000))
    texts = [None, "", " ", "word", f"first {shared} end", f"other start {shared}!", shared, shared, "x" * 40_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = decode_documents(encode_documents(docs, vocabulary_path()), vocabulary_path()).collect()
    tokenizer = word_tokens(vocabulary_path()).tokenizer
    for row in found:
        ids = library(texts[row.doc_id] or "")
        assert bytes(row.ids) == ids
        assert row.decoded == tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
    assert len(found) == len(texts)
    one_pass = encode_documents(docs, vocabulary_path(), with_decoded=True).collect()
    assert sorted(map(tuple, one_pass)) == sorted(map(tuple, found))
    assert encode_documents(docs.limit(0), vocabulary_path(), with_decoded=True).collect() == []


def test_plain_words_go_straight_to_the_merges(monkeypatch):
    text = "Invented WORDS, aren't they? Ünd ΟΔΟΣ 123 J̌a"
    expected, words = library(text), word_tokens(vocabulary_path())
    words.clear()
    monkeypatch.setattr(words, "tokenizer", None)
    assert words.encode(text.encode()) == expected


def test_words_with_any_character_equal_the_library():
    words = word_tokens(vocabulary_path())
    words.clear()
    signs = [chr(k) for k in [*range(1, 0x600), *range(0x600, 0xD800, 37), *range(0xE000, 0x20000, 97)]]
    for word in [f"A{sign}b{sign}" for sign in signs] + ["<|ENDOFTEXT|>", "x<|endoftext|>Y", "'S's", "!'s"]:
        assert words.encode(word.encode()) == library(word), repr(word)


def test_tokenizers_that_keep_blanks_are_refused():
    with pytest.raises(ValueError, match="white space"):
        word_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Token counts of whole texts without building their tokens.

Most words of a text are tokens of the vocabulary as they stand.  Which vocabulary strings
encode alone as exactly one token is proved once, by encoding each of them; the set is
broadcast and is never larger than the vocabulary.  A text is split at its blanks, and each
word's count is remembered.  Only new words are split further, into the pieces that the
tokenizer would merge separately: pieces in the set count as one, and only the rest goes
through the tokenizer's merges.

This holds for byte-level BPE files that split texts by the usual pattern and have no
normaliser; others are refused.  Special strings inside a text count as the library treats
them by default, as one token each; none are added.  A null or empty text has no bytes and
no tokens, repeated rows are counted row by row, and other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice
from unicodedata import category

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayline.llm.texts import map_rows, read_documents, type_of
from wayline.llm.tokens import ByteLetters

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# How byte-level BPE splits a text: English contractions, then words, numbers and other
# signs with the blank before them, then white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE_CHARS = 1 << 18  # characters that are split at a time
# White space behind a visible character always begins a piece of its own.
PIECE_START = re.compile(r"(?<=\S)[ \n]")
# White space other than one blank between two words, with the word behind it.
WIDE_SPACE = regex.compile(r"((?:\s{2,}|[^\S ])\S*)")
KNOWN_PIECES = 200_000  # words, and merged pieces, whose token counts a task remembers at a time
LONG_PIECE = 100


def read_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, if its counts can be taken piece by piece."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split = parts["pre_tokenizer"] or {}
    options = ("single_word", "lstrip", "rstrip")
    if (parts["normalizer"] or parts["post_processor"] or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split.get("use_regex", True)
            or any(token[option] for token in parts["added_tokens"] for option in options)):
        raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token.

    Tokens that are no complete text, such as parts of a character, don't come back as
    themselves and drop out.
    """
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = tokenizer.decode_batch([[k] for k in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for k, s, tokens in zip(ids, strings, found, strict=True) if tokens.ids == [k])


def text_slices(text: str) -> Iterator[str]:
    """``text`` in slices that start where a piece starts."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = PIECE_START.search(text, start + SLICE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class KnownCounts:
    """Token counts of strings, taken by ``count`` when first seen."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self.count = count
        self.known: dict[str, int] = {}

    def of(self, strings: list[str]) -> list[int]:
        new = set(strings).difference(self.known)
        if new:
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
                new = set(strings)
            listed = list(new)
            self.known.update(zip(listed, self.count(listed), strict=True))
        counts = list(map(self.known.__getitem__, strings))
        for string in new:
            if len(string) > LONG_PIECE:
                del self.known[string]
        return counts


class TokenCounter:
    """Counts tokens, given the strings that are known to be one token."""

    def __init__(self, tokenizer: Tokenizer, single: frozenset[str]):
        self.tokenizer, self.single = tokenizer, single
        self.model, self.letters = tokenizer.model, ByteLetters()
        self.merged = KnownCounts(self.merge)
        self.words = KnownCounts(lambda words: self.parts([" " + word for word in words]))
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def merge(self, pieces: list[str]) -> list[int]:
        return [len(self.model.tokenize(piece.translate(self.letters))) for piece in pieces]

    def library(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def parts(self, parts: list[str]) -> list[int]:
        """Tokens of each part of a text, if no piece crosses the ends of a part."""
        # Libraries disagree on the kind of characters that Unicode hasn't assigned.
        text = "".join(parts)
        if not text.isascii() and any(category(c) == "Cn" for c in set(text)):
            return self.library(parts)
        split = [PIECE.findall(part) for part in parts]
        rest = [[piece for piece in pieces if piece not in self.single] for pieces in split]
        merged = iter(self.merged.of([piece for pieces in rest for piece in pieces]))
        return [len(pieces) - len(left) + sum(islice(merged, len(left)))
                for pieces, left in zip(split, rest, strict=True)]

    def plain(self, text: str) -> int:
        """Tokens of a slice without special strings."""
        spaced = WIDE_SPACE.split(text)
        others, words = spaced[1::2], []
        for part in spaced[::2]:
            first, *behind_blank = part.split(" ")
            if first:
                others.append(first)
            words += behind_blank
        return sum(self.words.of(words)) + sum(self.parts(others))

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.plain(s) for part in parts if part for s in text_slices(part))


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``path`` names a tokenizer file that every executor can read; ``over_limit`` is true for
    more than ``limit`` tokens.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    single = docs.sparkSession.sparkContext.broadcast(single_tokens(read_tokenizer(path)))

    def count(source):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        counter = TokenCounter(read_tokenizer(path), single.value)
        for doc_id, text in source:
            text = text or ""
            yield doc_id, len(text.encode()), counter.count(text)

    counted = map_rows(rows, count, f"doc_id {type_of(rows, 'doc_id')}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed the context of a model."""
    return count_tokens(read_documents(spark, tables_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

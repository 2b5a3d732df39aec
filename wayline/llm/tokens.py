"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash cuts every text where its last bytes hash to a fixed pattern, so equal
passages are cut alike wherever they stand.  Chunks that occur again and again are encoded
once, and all tasks share the result; the store of shared chunks has a bounded size and
takes those that save most.  Everything else is encoded where it occurs.

A cut can split a word.  A chunk's encoding therefore covers only the words that lie wholly
inside it, and the text at a join is encoded anew, together with its neighbouring words:
if their tokens come out as before, the join is right; if not, the window grows until they
do.  The result equals the library's encoding of the whole text.

This relies on a vocabulary that drops white space, so that no token crosses it; other
tokenizers are refused.  Special tokens are neither added nor skipped.  A null or empty
text has no tokens.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import blake2b
from unicodedata import normalize, ucd_3_2_0

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wayline.llm.texts import map_rows, read_documents, type_of

VOCABULARY = "word_bpe_49k.json"
WINDOW_DOUBLINGS = 5  # the rolling hash covers 2**5 bytes
CUT_MASK = np.uint32(0x7FF << 21)  # a cut every 2048 bytes on average
MAX_CHUNK = 1 << 14
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES_AND_LINES = regex.compile(rf"{WORD_PIECES}|\n")
# What a tokenizer file does before its merges, if new words can be split here and go straight to them.
PLAIN_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": WORD_PIECES}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None,
}
KNOWN_WORDS = 200_000  # words whose tokens a Python worker remembers at a time


def cuts(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``, its length included."""
    rolling = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    factor, span = np.uint32(0x9E3779B1), 1
    for _ in range(WINDOW_DOUBLINGS):
        if len(rolling) <= span:
            break
        longer = rolling.copy()
        longer[span:] += rolling[:-span] * factor
        rolling, factor, span = longer, np.uint32(int(factor) ** 2 & 0xFFFFFFFF), span * 2
    found, last = [], 0
    for cut in [*(np.flatnonzero((rolling & CUT_MASK) == 0) + 1).tolist(), len(data)]:
        found.extend(range(last + MAX_CHUNK, cut, MAX_CHUNK))
        if cut > last:
            found.append(cut)
        last = cut
    return found


def first_blank(data: bytes, start: int, end: int) -> int:
    return min((at for at in (data.find(b" ", start, end), data.find(b"\n", start, end)) if at >= 0),
               default=-1)


def whole_words(data: bytes) -> list[tuple[int, int]]:
    """Per chunk, the range between its first and its last blank or line break."""
    found, start = [], 0
    for end in cuts(data):
        first = first_blank(data, start, end)
        last = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
        if 0 <= first < last:
            found.append((first, last))
        start = end
    return found


def chunk_key(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


class ByteLetters(dict):
    """For ``str.translate``: the letters that byte-level BPE writes for a character's bytes."""

    def __init__(self):
        super().__init__()
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.byte_level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def has_plain_steps(path: str) -> bool:
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    return (all(parts[name] == step for name, step in PLAIN_STEPS.items())
            and not any(token["normalized"] for token in parts["added_tokens"]))


class WordTokens(dict):
    """Token ids of single words as little-endian bytes, encoded when first seen."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, ByteLetters()
        self.plain = has_plain_steps(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        if self.library(" a \n b ") != self.library("a") + self.library("b"):
            raise ValueError(f"{path}: tokens must not depend on white space")

    def library(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, words: bytes) -> bytes:
        split = words.split()
        new = [word for word in set(split) if word not in self]
        if new:
            if len(self) > KNOWN_WORDS:
                self.clear()
                new = list(set(split))
            self.learn(new)
        return b"".join(map(self.__getitem__, split))

    def learn(self, words: list[bytes]) -> None:
        """Encodes new words.  Their pieces are remembered as words of their own."""
        text = b"\n".join([*words, b""]).decode()
        if not self.plain or self.special.search(text) or not self.settled(text):
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            self.update(zip(words, (np.array(e.ids, "<u4").tobytes() for e in encoded), strict=True))
            return
        # The library lowers each character by itself; Python has another sigma for ends of words.
        lower = normalize("NFC", text).replace("Σ", "σ").lower()
        left, tokens = iter(words), b""
        for piece in PIECES_AND_LINES.findall(lower):
            if piece == "\n":
                self[next(left)], tokens = tokens, b""
                continue
            key = piece.encode()
            known = self.get(key)
            if known is None:
                ids = [token.id for token in self.model.tokenize(piece.translate(self.letters))]
                known = self[key] = struct.pack(f"<{len(ids)}I", *ids)
            tokens += known

    @staticmethod
    def settled(text: str) -> bool:
        """Whether all characters have been in Unicode for so long that all libraries agree on them."""
        return text.isascii() or all(ucd_3_2_0.category(c) != "Cn" for c in set(text))

    def join(self, before: bytes, middle: bytes, after: bytes) -> tuple[int, bytes, int]:
        """Tokens at a join between the words ``before`` and ``after``.

        Returns the tokens and how many bytes of tokens to take back from either side:
        none, if the neighbouring words keep theirs.
        """
        left, right = before.split(), after.split()
        reach = 1
        while True:
            outer_left, outer_right = left[-reach:], right[:reach]
            head, tail = self.encode(b" ".join(outer_left)), self.encode(b" ".join(outer_right))
            window = self.library(b" ".join([*outer_left, middle, *outer_right]).decode())
            if window.startswith(head) and window.endswith(tail) and len(window) >= len(head + tail):
                return 0, window[len(head):len(window) - len(tail)], 0
            if reach >= max(len(left), len(right)):
                return len(head), window, len(tail)
            reach *= 4


# One tokenizer per Python worker and vocabulary: workers serve many tasks.
_word_tokens: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    if path not in _word_tokens:
        _word_tokens[path] = WordTokens(path)
    return _word_tokens[path]


@contextmanager
def task_words(path: str) -> Iterator[WordTokens]:
    """Word tokens for one task.  They are forgotten when it ends, since idle workers stay."""
    words = word_tokens(path)
    try:
        yield words
    finally:
        words.clear()


def encode_text(text: str | None, words: WordTokens, shared: dict[bytes, bytes]) -> bytes:
    """Token ids of a whole text as little-endian unsigned 32-bit integers."""
    data = (text or "").encode()
    ranges = whole_words(data)
    if not ranges:
        return words.encode(data)
    out = deque([words.encode(data[:ranges[0][0]])])
    for k, (start, end) in enumerate(ranges):
        body = data[start:end]
        known = shared.get(chunk_key(body)) if shared else None
        tokens = words.encode(body) if known is None else known
        if k:
            before = ranges[k - 1]
            middle = data[before[1]:start].strip()
            if middle:
                back, joined, ahead = words.join(data[max(before[0], before[1] - 200):before[1]]
                                                 .partition(b" ")[2], middle, body[:200].rpartition(b" ")[0])
                out[-1] = out[-1][:len(out[-1]) - back]
                out.append(joined)
                tokens = tokens[ahead:]
        out.append(tokens)
    out.append(words.encode(data[ranges[-1][1]:]))
    return b"".join(out)


def shared_chunks(rows: DataFrame, path: str, max_chunks: int) -> dict[bytes, bytes]:
    """Encodings of the chunks that save most when encoded once: at most ``max_chunks`` of
    those that occur more than once, by repeated bytes."""
    def keys(source):
        for _, text in source:
            data = (text or "").encode()
            yield from ((chunk_key(data[a:b]), b - a) for a, b in whole_words(data))

    counts = map_rows(rows, keys, "key binary, size int", batch_rows=20_000).groupBy("key").agg(
        F.count("*").alias("n"), F.max("size").alias("size")).where("n > 1")
    best = counts.orderBy(F.desc(F.col("size") * (F.col("n") - 1)), "key").limit(max_chunks)
    wanted = rows.sparkSession.sparkContext.broadcast({bytes(r["key"]) for r in best.collect()})
    if not wanted.value:
        return {}

    def texts(source):
        left = set(wanted.value)
        for _, text in source:
            data = (text or "").encode()
            for a, b in whole_words(data):
                key = chunk_key(data[a:b])
                if key in left:
                    left.discard(key)
                    yield key, data[a:b]

    def encode(source):
        with task_words(path) as words:
            yield from ((key, words.encode(body)) for key, body in source)

    once = map_rows(rows, texts, "key binary, body binary").groupBy("key").agg(F.min("body").alias("body"))
    return {bytes(r["key"]): bytes(r["ids"])
            for r in map_rows(once, encode, "key binary, ids binary").collect()}


def decoder(tokenizer: Tokenizer) -> Callable[[bytes], str]:
    """Turns token ids, as little-endian bytes, into the text that the tokenizer gives back."""
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    pieces = np.array([tokenizer.id_to_token(k) or "" for k in range(size)], object)

    def decode(ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        # Without a decoder of its own, a vocabulary's pieces are joined by blanks.
        return (" ".join(pieces[tokens].tolist()) if tokenizer.decoder is None
                else tokenizer.decode(tokens.tolist(), skip_special_tokens=False))

    return decode


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                     max_chunks: int = 8192, with_decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the tokens of every whole text, as little-endian unsigned 32-bit
    integers.  ``path`` names a tokenizer file that every executor can read.

    ``with_decoded`` adds ``decoded``, the text that the tokens give back, in the same pass.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(shared_chunks(rows, path, max_chunks))

    def encode(source):
        with task_words(path) as words:
            decode = decoder(words.tokenizer) if with_decoded else None
            for doc_id, text in source:
                ids = encode_text(text, words, shared.value)
                yield (doc_id, ids, decode(ids)) if decode else (doc_id, ids)

    return map_rows(rows, encode, f"doc_id {type_of(rows, 'doc_id')}, ids binary"
                                  f"{', decoded string' if with_decoded else ''}", batch_rows=200)


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Adds ``decoded``, the text that the tokenizer gives back for ``ids``."""
    def decode(source):
        text_of = decoder(word_tokens(path).tokenizer)
        yield from ((doc_id, ids, text_of(ids)) for doc_id, ids in source)

    return map_rows(encoded.select("doc_id", "ids"), decode,
                    f"doc_id {type_of(encoded, 'doc_id')}, ids binary, decoded string", batch_rows=200)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Every document's tokens with their number and digests of the ids and of the text
    that they decode to."""
    encoded = encode_documents(docs, path, with_decoded=True)
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_documents(spark, tables_dir), vocabulary_path()).drop("ids")

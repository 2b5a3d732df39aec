"""Toxicity: a linear-chain conditional random field tags words, its marginals add up.

Only whole documents are labelled, so the tagger's training labels are derived: a word of
a toxic document counts as toxic if the word or its beginning occurs in clearly more
toxic than clean documents.  The field has two states, clean and toxic; a word's weight
comes from the word itself and its first four letters, and the transitions let
neighbouring words support each other.  Texts are worked on in chains of ``CHAIN`` words
side by side; what a chain says about its neighbours is carried over, so every text is
tagged as one whole chain.  Only fitting takes the chains for texts of their own.

Forward-backward gives every word its probability of being toxic.  Their sum over
all suspicious words, the expected number of toxic words, is turned into the document's score by a logistic curve
fitted on the same labelled documents.  One insult quoted in a long clean text therefore
weighs less than several.

Fitting uses a bounded sample of labelled documents (``docs_per_label``) and runs in
numpy; scoring covers every word of every document in Spark tasks.  A null or empty text
gets the score of a text without toxic words.  Without toxic or without clean labelled
documents, every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import id_remainder, map_rows, read_documents, type_of
from wayline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 128
WEIGHT_BITS = 18
KNOWN_WORDS = 200_000  # words whose weight a task remembers at a time
SPAN_PROBABILITY = 0.5
BACKGROUND = 0.1
TOXIC_SCORE = 0.7


@dataclass
class ToxicityModel:
    """``weights`` by hashed feature; ``moves[i, j]`` from state i to j (1 is toxic);
    ``curve`` holds offset and slope of the document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << WEIGHT_BITS, np.float32))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: tuple[float, float] = (-np.inf, 0.0)


def features_of(word: str) -> tuple[str, str]:
    word = word.lower()
    return word, "^" + word[:4]


def feature_slots(word: str) -> list[int]:
    """Weight slots of a word's features and of the one that all words share."""
    return [crc32(name.encode()) % (1 << WEIGHT_BITS) for name in (*features_of(word), "")]


class WordWeights(dict):
    """Weight of each word for the toxic state, computed when a word is first seen."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        weight = self[word] = float(self.weights[feature_slots(word)].sum())
        return weight


def chains(lengths: list[int]) -> np.ndarray:
    """Where each word of a batch of texts goes in a (chain, position) grid, flattened."""
    places, row = [], 0
    for length in lengths:
        places.append(np.arange(length) + row * CHAIN)
        row += -(-length // CHAIN)
    return np.concatenate(places) if places else np.zeros(0, np.int64)


def messages(weights: np.ndarray, moves: np.ndarray, enter: np.ndarray | float = 0.0,
             leave: np.ndarray | float = 0.0, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of the toxic state on a (position, chain) grid.

    With two states only the odds matter, so one number per word and direction is kept.
    ``enter`` and ``leave`` are the odds that reach a chain from the words before and behind it.
    Where ``used`` is false, a chain has ended.
    """
    forward, backward = np.empty_like(weights), np.zeros_like(weights)
    forward[0], backward[-1] = weights[0] + enter, leave
    for t in range(1, len(weights)):
        before = forward[t - 1]
        forward[t] = weights[t] + np.logaddexp(before + moves[1, 1], moves[0, 1]) - np.logaddexp(
            before + moves[1, 0], moves[0, 0])
    for t in range(len(weights) - 2, -1, -1):
        after = weights[t + 1] + backward[t + 1]
        backward[t] = np.logaddexp(after + moves[1, 1], moves[1, 0]) - np.logaddexp(
            after + moves[0, 1], moves[0, 0])
        if used is not None:
            backward[t] *= used[t + 1]
    return forward, backward


def odds_between_chains(weights: np.ndarray, moves: np.ndarray, used: np.ndarray,
                        n_chains: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The odds that enter and leave each chain, for texts of ``n_chains`` chains each.

    A chain is summed up first: ``total[i, j]`` is the log weight of all taggings that begin
    with state i and end with j.  Carrying these from chain to chain gives the same odds as one
    chain over the whole text.
    """
    total = np.full((2, 2, weights.shape[1]), -np.inf)
    total[0, 0], total[1, 1] = 0.0, weights[0]
    step = moves[:, None, :, None]
    for t in range(1, len(weights)):
        longer = np.logaddexp(total[:, 0, None] + step[0], total[:, 1, None] + step[1])
        longer[:, 1] += weights[t]
        total = np.where(used[t], longer, total)
    enter, leave, first = np.zeros(weights.shape[1]), np.zeros(weights.shape[1]), 0
    for n in n_chains:
        here = np.zeros(2)
        for k in range(first, first + n - 1):
            end = np.logaddexp(here[0] + total[0, :, k], here[1] + total[1, :, k])
            here = np.logaddexp(end[0] + moves[0], end[1] + moves[1])
            here = here - here[0]
            enter[k + 1] = here[1]
        here = np.zeros(2)
        for k in range(first + n - 1, first, -1):
            start = np.logaddexp(total[:, 0, k] + here[0], total[:, 1, k] + here[1])
            here = np.logaddexp(moves[:, 0] + start[0], moves[:, 1] + start[1])
            here = here - here[0]
            leave[k - 1] = here[1]
        first += n
    return enter, leave


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def toxic_probabilities(texts: list[list[str]], model: ToxicityModel,
                        weights: WordWeights) -> list[np.ndarray]:
    """Probability of being toxic for every word of every text."""
    lengths = [len(words) for words in texts]
    places = chains(lengths)
    if not len(places):
        return [np.zeros(0) for _ in texts]
    grid = np.zeros((places[-1] // CHAIN + 1) * CHAIN, np.float32)
    grid[places] = np.fromiter((weights[w] for words in texts for w in words), np.float32, len(places))
    used = np.zeros(len(grid), bool)
    used[places] = True
    grid, used = (np.ascontiguousarray(part.reshape(-1, CHAIN).T) for part in (grid, used))
    odds = odds_between_chains(grid, model.moves, used, [-(-n // CHAIN) for n in lengths])
    forward, backward = messages(grid, model.moves, *odds, used)
    found = sigmoid(forward + backward).T.reshape(-1)[places]
    return np.split(found, np.cumsum(lengths)[:-1])


# --- fitting -------------------------------------------------------------------------

def telling_features(texts: list[list[str]], toxic: np.ndarray, ratio: float = 15.0) -> set[str]:
    """Words and beginnings found in at least ``ratio`` times as large a share of the toxic
    documents as of the clean ones, and in more than a few of them."""
    counts = {0: Counter(), 1: Counter()}
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label)].update({name for word in set(words) for name in features_of(word)})
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    least = max(3, 0.02 * n_toxic)
    return {name for name, n in counts[1].items()
            if n >= least and n / n_toxic > ratio * (counts[0][name] + 0.5) / n_clean}


def fit_field(texts: list[list[str]], labels: list[np.ndarray], steps: int = 40,
              rate: float = 0.5, decay: float = 1e-6) -> ToxicityModel:
    """Maximum likelihood by gradient ascent with per-weight step sizes (Adagrad).

    Padding behind a chain's last word has weight 0 and takes no part in the gradient.
    """
    model = ToxicityModel()
    places = chains([len(words) for words in texts])
    size = (places[-1] // CHAIN + 1) * CHAIN
    known = {word: feature_slots(word) for words in texts for word in words}
    slots = np.array([known[word] for words in texts for word in words])
    truth, used = np.zeros(size), np.zeros(size, bool)
    truth[places], used[places] = np.concatenate(labels), True
    truth, used = truth.reshape(-1, CHAIN).T, used.reshape(-1, CHAIN).T
    pairs = used[1:]
    seen = np.array([[(((truth[:-1] == i) & (truth[1:] == j)) & pairs).sum() for j in (0, 1)]
                     for i in (0, 1)])
    weights = model.weights.astype(np.float64)
    steepness, move_steepness = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        grid = np.zeros(size)
        grid[places] = weights[slots].sum(axis=1)
        grid = np.ascontiguousarray(grid.reshape(-1, CHAIN).T)
        forward, backward = messages(grid, model.moves)
        missing = (truth - sigmoid(forward + backward)).T.reshape(-1)[places]
        slope = sum(np.bincount(slots[:, k], missing, len(weights)) for k in range(slots.shape[1]))
        slope -= decay * len(places) * weights
        steepness += slope ** 2
        weights += rate * slope / np.sqrt(steepness)
        joint = np.stack([np.stack([i * forward[:-1] + model.moves[i, j] + j * (grid + backward)[1:]
                                    for j in (0, 1)]) for i in (0, 1)])
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        move_slope = seen - (joint / joint.sum(axis=(0, 1)) * pairs).sum(axis=(2, 3))
        move_steepness += move_slope ** 2
        model.moves = model.moves + rate * move_slope / np.sqrt(move_steepness)
    model.weights = weights.astype(np.float32)
    return model


def amount(probabilities: np.ndarray) -> float:
    """Expected number of toxic words, on a scale where the first few count most.  Words
    that are almost surely clean are left out: in a long text they would add up."""
    return float(np.log(probabilities[probabilities > BACKGROUND].sum() + 0.1))


def fit_curve(amounts: np.ndarray, toxic: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, slightly regularised."""
    x, at = np.stack([np.ones(len(amounts)), amounts]), np.zeros(2)
    for _ in range(steps):
        p = sigmoid(at @ x)
        slope = x @ (toxic - p) - 0.01 * at
        at = at + np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", label_col: str = "toxic",
                       docs_per_label: int = 1000) -> ToxicityModel:
    """Fit on about ``docs_per_label`` documents of either label, chosen by a hash of their
    id; equal texts are used once.

    The sample is drawn from the labels, which are small, and its ids are broadcast: only
    the sampled documents' texts leave their tasks.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    spread = 1_000_000
    share = F.when(F.col("toxic") == 1, spread * docs_per_label // sizes[1] + 1).otherwise(
        spread * docs_per_label // sizes[0] + 1)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(spread)) < share)
    texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = sorted({(r["text"], r["toxic"]) for r in
                     texts_of.join(F.broadcast(chosen), "id").select("text", "toxic").toLocalIterator()})
    texts = [WORD.findall(text) for text, _ in sample]
    toxic = np.array([label == 1 for _, label in sample])
    if toxic.all() or not toxic.any() or not any(texts):
        return ToxicityModel()
    telling = telling_features(texts, toxic)
    model = fit_field(texts, [
        np.array([label and not telling.isdisjoint(features_of(w)) for w in words], bool)
        for words, label in zip(texts, toxic, strict=True)])
    found = toxic_probabilities(texts, model, WordWeights(model.weights))
    model.curve = fit_curve(np.array([amount(p) for p in found]), toxic)
    return model


# --- scoring -------------------------------------------------------------------------

def toxic_spans(text: str, probabilities: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of the words that are toxic more likely than not."""
    if not (probabilities > SPAN_PROBABILITY).any():
        return []
    return [word.span() for word, p in zip(WORD.finditer(text), probabilities, strict=True)
            if p > SPAN_PROBABILITY]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text", batch_words: int = 200_000) -> DataFrame:
    """``doc_id, score`` and the toxic words as ``span_starts`` and ``span_ends``
    (characters, end exclusive)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(source):
        model = shared.value
        weights = WordWeights(model.weights)
        offset, slope = model.curve

        def scored(held):
            found = toxic_probabilities([words for _, _, words in held], model, weights)
            for (doc_id, text, _), p in zip(held, found, strict=True):
                spans = toxic_spans(text, p)
                yield (doc_id, float(sigmoid(offset + slope * amount(p))),
                       [a for a, _ in spans], [b for _, b in spans])

        held, size = [], 0
        for doc_id, text in source:
            held.append((doc_id, text or "", WORD.findall(text or "")))
            size += len(held[-1][2]) + CHAIN
            if size >= batch_words:
                yield from scored(held)
                held, size = [], 0
        if held:
            yield from scored(held)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(rows, score, f"doc_id {type_of(rows, 'doc_id')}, score double, "
                                 "span_starts array<int>, span_ends array<int>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document.  A third of the documents, told by a hash of their
    ids, is held out from fitting so that the scores can be evaluated on it."""
    docs = read_documents(spark, tables_dir)
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "span_starts", "span_ends")

"""Toxicity scores: held-out accuracy, exact chain marginals, odd rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from wayline.llm.toxicity import (
    CHAIN, ToxicityModel, WordWeights, document_toxicity, fit_toxicity_model, messages, score_toxicity,
    sigmoid, toxic_probabilities,
)


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(4)
    weights, moves = rng.normal(size=(6, 1)), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(6)
    for tags in itertools.product((0, 1), repeat=6):
        chance = np.exp(sum(w * t for w, t in zip(weights[:, 0], tags, strict=True))
                        + sum(moves[a, b] for a, b in itertools.pairwise(tags)))
        total, toxic = total + chance, toxic + chance * np.array(tags)
    forward, backward = messages(weights, moves)
    assert np.allclose(sigmoid(forward + backward)[:, 0], toxic / total)


def test_long_texts_are_one_chain():
    rng, model = np.random.default_rng(8), ToxicityModel(moves=np.array([[1.5, -2.0], [-1.0, 2.5]]))
    weights = {f"w{k}": float(rng.normal(scale=2)) for k in range(50)}
    texts = [[f"w{k}" for k in rng.integers(50, size=n)] for n in (5 * CHAIN + 7, 0, 1, CHAIN, 2 * CHAIN, CHAIN + 1, 40)]
    for words, found in zip(texts, toxic_probabilities(texts, model, weights), strict=True):
        if words:
            forward, backward = messages(np.array([[weights[w]] for w in words]), model.moves)
            assert np.allclose(sigmoid(forward + backward)[:, 0], found, atol=1e-5)
        assert len(found) == len(words)


def test_held_out_documents_are_ranked_by_their_label(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("toxic is not null")
    rows = document_toxicity(spark, f"{data_root}/sf0.01").where("held_out").join(
        labels, "doc_id").select("toxic", "score").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    wins = np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean])
    assert wins >= 0.85


def test_odd_texts_and_spans(spark):
    # Made-up insults that mark the toxic documents.
    docs = spark.createDataFrame(
        [(k, f"w{k} some words {'grumpf blargh grumpf' if k % 2 else 'fine and well'} end", "x")
         for k in range(60)], "doc_id long, text string, score string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), "score")
    model = fit_toxicity_model(docs, labels)
    odd = spark.createDataFrame(
        [(1, "a Grumpf, blargh! grumpf"), (2, None), (3, ""), (4, "fine " * 3 * CHAIN), (5, "!?"), (5, "!?")],
        "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(odd, model).collect()}
    text = "a Grumpf, blargh! grumpf"
    spans = {text[a:b] for a, b in zip(found[1].span_starts, found[1].span_ends, strict=True)}
    assert spans >= {"Grumpf", "blargh", "grumpf"}
    assert found[1].score > 0.7 > 0.3 > found[2].score == found[3].score == found[5].score
    assert found[4].score < 0.3


def test_without_labels_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first().score < 1e-9
    assert score_toxicity(docs.limit(0), model).collect() == []
    assert toxic_probabilities([[], []], ToxicityModel(), WordWeights(ToxicityModel().weights))[1].size == 0

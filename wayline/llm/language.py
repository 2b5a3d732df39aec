"""Language identification: multinomial naive Bayes over hashed character n-grams.

Fitting counts the character 1- to 3-grams of a bounded sample of labelled documents in
Spark tasks and turns the counts into one table of log-probabilities, a row per hash
bucket and a column per language.  The table's size is fixed by the number of buckets
and languages, so it is broadcast; every task then scores whole documents by adding up
the rows of their n-grams.

A text that is null or has no letter gets the language ``und`` (undetermined) and score
0.  Ties go to the language that sorts first.  Without labelled documents every text is
``und``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import id_remainder, keep_rows, map_rows, read_documents, type_of

UNDETERMINED = "und"
BUCKET_BITS = 16
# Characters hashed at a time, so that a very long text needs no more memory than others.
SLICE = 1 << 18


@dataclass
class LanguageModel:
    """``log_probs`` has a row per n-gram bucket and a column per entry of ``languages``."""

    languages: list[str]
    log_probs: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all 1-, 2- and 3-grams of the lower-cased text, slice by slice."""
    text = f" {text.lower()} "
    shift = np.uint32(32 - BUCKET_BITS)
    for at in range(0, len(text), SLICE):
        part = text[at:at + SLICE + 2]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
        pairs = (codes[:-1] * np.uint32(0x85EBCA6B)) ^ codes[1:]
        triples = (pairs[:-1] * np.uint32(0xC2B2AE35)) ^ codes[2:]
        # The two characters beyond the slice belong to the next one.
        last = at + SLICE >= len(text)
        yield codes[:None if last else SLICE] >> shift
        yield (pairs[:None if last else SLICE] * np.uint32(0x27D4EB2F)) >> shift
        yield (triples[:None if last else SLICE] * np.uint32(0x165667B1)) >> shift


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 2000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit on about ``docs_per_language`` documents of each language (all, if it has
    fewer), chosen by a hash of their text.  The bound keeps fitting cheap; it doesn't
    touch which documents are scored."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    spread = 1_000_000
    share = F.create_map(*(F.lit(x) for lang in languages for x in (
        lang, min(spread, docs_per_language * spread // sizes[lang] + 1))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(spread)) < share[F.col("lang")])

    def count(source):
        totals: dict[str, np.ndarray] = {}
        for lang, text in source:
            total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for buckets in ngram_buckets(text):
                total += np.bincount(buckets, minlength=len(total))
        yield from ((lang, total.tobytes()) for lang, total in totals.items())

    # A few tasks over the bounded sample return one fixed-size row per language each.
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    for row in map_rows(sample.repartition(8), count, "lang string, counts binary").collect():
        counts[:, languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    counts += smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict_language(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language and its posterior probability under equal priors."""
    if not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0
    total = np.zeros(len(model.languages))
    for buckets in ngram_buckets(text):
        total += model.log_probs[buckets].sum(axis=0, dtype=np.float64)
    odds = np.exp(total - total.max())
    best = int(total.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; other columns aren't read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(source):
        model = shared.value
        for doc_id, text in source:
            yield doc_id, *predict_language(text, model)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(rows, score, f"doc_id {type_of(rows, 'doc_id')}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    languages: Collection[str] | None = None) -> DataFrame:
    """The documents whose predicted language is one of ``languages`` (all that the model
    knows, if not given), with all their columns.

    A model without languages can't tell texts apart: every text with a letter stays.
    """
    if unknown := set(languages or ()) - set(model.languages):
        raise ValueError(f"no labelled documents to learn these languages from: {sorted(unknown)}")
    wanted = frozenset(model.languages if languages is None else languages) - {UNDETERMINED}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(texts):
        model = shared.value
        for text in texts:
            yield predict_language(text, model)[0] in wanted if model.languages else has_letter(text)

    return keep_rows(docs, text_col, keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents, told by a hash
    of their ids, is held out from fitting so that accuracy can be measured on it."""
    docs = read_documents(spark, tables_dir)
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")

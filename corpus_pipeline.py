"""From raw documents to tokens: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written and
read again as the next one's ``docs``.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import decontamination, language, near_duplicates, personal_data, tokens
from wayline.llm.texts import free_name, read_documents
from wayline.operators.ids import written_copy
from wayline.sources.tables import read_table

# Languages of the corpus, as in the column ``lang``; None takes all that occur there.
LANGUAGES: frozenset[str] | None = None


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose text is in one of ``LANGUAGES``."""
    return language.keep_identified(docs, language.fit_language_model(docs), languages=LANGUAGES)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies: texts that
    share 80 per cent of their runs of five words.

    Ids may repeat or be missing, so id and text together tell documents apart.  Of rows
    with equal id and text one stays; a document without id gives way to one with an id.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_duplicates.similar_groups(keyed, key, size=5, similar=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.dropDuplicates([key]).join(
        first.distinct().hint("merge"), key, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    spans = free_name(docs, "spans")
    marked = docs.withColumn(spans, personal_data.personal_spans(F.col("text")))
    clean = marked.withColumn("text", personal_data.redacted(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of every remaining document, with digests for later checks."""
    return tokens.token_digests(docs, tokens.vocabulary_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of the corpus below ``tables_dir``, after all stages."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, tables_dir), name)
    return docs

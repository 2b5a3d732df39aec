"""Language identification: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from wayline.llm.language import (
    document_languages, fit_language_model, identify_languages, predict_language,
)


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_odd_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"),
         (3, None, "en", "x"), (4, "", "de", "x"), (5, "123 !?", None, "x"), (None, "the the", None, "x"),
         (2, "der Hund und die Katze", "de", "x")],
        "doc_id long, text string, lang string, lang_pred string")
    model = fit_language_model(docs)
    found = [tuple(r)[:2] for r in identify_languages(docs, model).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en")], key=str)


def test_very_long_text_is_scored_in_slices(spark):
    docs = spark.createDataFrame([("the cat " * 50, "en"), ("die Katze " * 50, "de")], "text string, lang string")
    model = fit_language_model(docs)
    assert predict_language("die Katze " * 60_000, model) == ("de", 1.0)


def test_without_labelled_documents_everything_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(empty)
    assert predict_language("some text", model) == ("und", 0.0)
    assert identify_languages(empty, model).collect() == []

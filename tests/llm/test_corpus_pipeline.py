"""The corpus pipeline on small rows: every stage works on what the one before it kept."""

import pytest

import corpus_pipeline
from wayline.operators.ids import written_copy

# Invented sentences; the address is made up.
LONG = " ".join(f"the word{k} and" for k in range(60))
PASSAGE = "one two three four five six seven eight nine ten eleven"


def test_stages(spark, scratch):
    rows = [(1, LONG, "en", "s"), (2, LONG, "en", "s"), (3, "12 34 --", "en", "s"), (4, None, None, None),
            (5, f"so {PASSAGE} it goes", "en", "s"), (6, "please write to ann@mail.example.com today", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "cast(length(text) as long) as n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        new = written_copy(stage(spark, docs, scratch), name)
        if name != "bpe_encoding":
            assert new.columns == docs.columns
            docs = new
        kept.append(sorted(r.doc_id for r in new.collect()))
    assert kept == [[1, 2, 5, 6], [1, 5, 6], [1, 6], [1, 6], [1, 6]]
    redacted = docs.where("doc_id = 6").first()
    assert redacted.text == "please write to [EMAIL] today" and redacted.n_chars == len(redacted.text)
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [1, 6]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_near_copies_are_told_by_runs_of_five_words(spark, scratch):
    words = [f"w{k}" for k in range(50)]
    edited = [*words[:25], "other", *words[26:]]  # 41 of 51 runs of five are shared, 45 of 51 runs of three
    further = [*words[:15], "other", *words[16:30], "more", *words[31:]]
    docs = documents(spark, [(k, " ".join(text), "en") for k, text in enumerate([words, edited, further])])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_repeated_and_missing_ids(spark, scratch):
    one, two, three, four, five = (" ".join(f"{name}{k}" for k in range(20)) for name in "abcde")
    rows = [(1, one), (1, one), (2, one), (None, two), (None, three), (None, three), (None, four), (8, four),
            (9, two + " end"), (5, five), (5, "quite another text"), (6, five)]
    docs = documents(spark, [(*row, "en") for row in rows])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, one), (None, three), (8, four), (9, two + " end"), (5, five), (5, "quite another text")], key=str)


def test_unlabelled_texts_pass_the_language_stage(spark, scratch):
    docs = documents(spark, [(1, "some text", None), (2, "12 --", None), (3, None, None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert [r.doc_id for r in kept.collect()] == [1]


def test_language_stage_keeps_the_wanted_languages(spark, scratch, monkeypatch):
    docs = documents(spark, [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"),
                             (3, "die Katze", None), (4, "the dog and the cat", None)])
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", frozenset({"en"}))
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", frozenset({"en", "xx"}))
    with pytest.raises(ValueError, match="xx"):
        corpus_pipeline.keep_known_languages(spark, docs, scratch)

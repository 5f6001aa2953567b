"""The stages of the corpus pipeline on small made-up rows: NULL ids, repeated rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

TEXT = "the quick brown fox number {} jumps over the lazy dog near the river bank"
ROWS = [
    (1, TEXT.format("one"), "en", "web"),
    (1, TEXT.format("one"), "en", "web"),
    (2, TEXT.format("one"), "en", "web"),
    (2, TEXT.format("one"), "en", "web"),
    (2, "a text of its own under an id that another row has", "en", "web"),
    (None, "a text that came without any id but is fine", None, None),
    (None, None, None, None),
    (3, "", "en", "books"),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame(ROWS, schema).selectExpr("*", "7 as repeats", "'x' as copy", "true as kept", "1 as rows")


def kept_by(stage, docs) -> list[tuple]:
    result = stage(docs.sparkSession, docs, "")
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_texts_without_letters_go(docs):
    expected = [(i, text) for i, text, *_ in ROWS if text and i is not None]
    assert kept_by(corpus_pipeline.keep_known_languages, docs.where("doc_id is not null")) == sorted(expected, key=str)


def test_missing_languages_are_filled_in(spark):
    """Made-up words in two sound patterns; some documents have no label."""
    patterns = {"aa": ("lo", "mi", "na"), "bb": ("krz", "szt", "wy")}
    rnd = random.Random(4)
    rows = [(i, " ".join("".join(rnd.choices(patterns[lang], k=3)) for _ in range(20)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    given = [(i, text, None if i % 5 > 2 else lang) for i, text, lang in rows]
    docs = spark.createDataFrame([*given, (90, "12 3", "aa"), (91, None, None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, found.collect())) == rows


def test_stages_take_empty_tables_and_very_long_texts(spark):
    schema = "doc_id long, text string, lang string, source string"
    texts = [(1, "lo mi " * 100_000, "aa", "s"), (2, "na lo mi", "aa", "s")]
    for rows in ([], texts):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert sorted(r.doc_id for r in stage(spark, docs, "").select("doc_id").distinct().collect()) == [i for i, *_ in rows]
        assert (corpus_pipeline.pack_sequences(spark, docs, "").count() > 0) == bool(rows)


def test_one_row_of_equal_texts_stays(docs):
    assert kept_by(corpus_pipeline.keep_distinct_texts, docs) == sorted(
        {(2, ROWS[0][1]), (2, ROWS[4][1]), (None, ROWS[5][1]), (3, "")}, key=str
    )


def test_near_duplicates_keep_documents_without_an_id(docs):
    assert (None, ROWS[5][1]) in kept_by(corpus_pipeline.keep_one_of_near_duplicates, docs)


def test_near_duplicates_share_four_fifths_of_their_shingles(docs):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen"
    pair = docs.sparkSession.createDataFrame([(1, f"{words} fourteen"), (2, f"{words} edited")], "doc_id long, text string")
    assert kept_by(corpus_pipeline.keep_one_of_near_duplicates, pair) == [(1, f"{words} fourteen")]  # 9 of 11 in common


def test_mixing_repeats_whole_rows(docs):
    assert {row for row in kept_by(corpus_pipeline.mix_to_weights, docs)} <= {(i, text) for i, text, *_ in ROWS}


def test_packing_takes_every_row(docs):
    assert corpus_pipeline.pack_sequences(docs.sparkSession, docs, "").count() == len(ROWS)

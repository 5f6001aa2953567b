"""Recurring lines: several templates in one leaf, and passages over several lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.llm.line_templates import drop_recurring_lines

SYLLABLES = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "ul", "an")]


def words(rnd: random.Random, count: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES, k=3)) for _ in range(count))


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_families_of_one_leaf_are_found_side_by_side(spark):
    """Made-up notices with one name each; one document repeats a line of the same length and beginning."""
    rnd = random.Random(1)
    names = [words(rnd, 1) for _ in range(16)]
    notices = [f"this is the {words(rnd, 4)} {{}} {words(rnd, 3)}" for _ in range(3)]
    texts = ["\n".join([words(rnd, 12), *(notice.format(names[i]) for notice in notices)]) for i in range(8)]
    texts.append("\n".join([f"this is the {words(rnd, 8)}"] * 20))
    texts += [f"this is the {words(rnd, 8)}" for _ in range(30)]
    texts += [None, "", texts[-1] + " " + "more " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.withColumns({"line": F.lit("x"), "leaf": F.lit(1), "template": F.lit(None).cast("int")})
    found = by_id(drop_recurring_lines(docs))
    for i, text in enumerate(texts):
        assert found[i].text == (text.split("\n")[0] if 0 < i < 8 else text)


def test_a_passage_of_short_lines_stays_in_one_document(spark):
    rnd = random.Random(2)
    passage = [words(rnd, 12) for _ in range(5)]
    few = [words(rnd, 12) for _ in range(4)]
    texts = ["\n".join([words(rnd, 10), *passage]), "\n".join([words(rnd, 10), *few]), "\n".join([*passage, words(rnd, 10)]), "\n".join([*few, words(rnd, 10)])]
    found = by_id(drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].n_dropped for i in range(4)] == [0, 0, 5, 0]  # 60 words in common, and 48
    assert found[2].text == texts[2].split("\n")[-1]
    repeated = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[0])], "doc_id long, text string")
    assert drop_recurring_lines(repeated).count() == 3

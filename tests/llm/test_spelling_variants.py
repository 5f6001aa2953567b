"""Spelling variants against all pairs of the same made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_variants_match_all_pairs(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdé", k=rnd.randrange(5, 8))) for _ in range(150)]
    words += [word[:i] + letter + word[i + 1 :] for word in words[:60] for i, letter in ((0, "z"), (3, ""))] + ["àààààà", "ààààà"]
    texts = [" ".join(rnd.choices(words, [1 + i % 40 for i in range(len(words))], k=60)) for _ in range(80)]
    texts += [None, "", "one 2 three", texts[0], "Ab" * 40_000, "ZABCD, zabcd; zabcd'", "ààààà " * 9 + "àààààà " * 3 + "ÀÀÀÀÀÀ " * 3, "kkkkaa " * 3 + "kkkkab " * 7 + "kkkkbb " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"word": F.lit(1), "n": F.lit("x"), "key": F.lit(0)})
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs.repartition(3)).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert (found["kkkkaa"][0], found["kkkkaa"][1]) == ("kkkkab", "kkkkbb")


def test_no_words_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "12")], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0

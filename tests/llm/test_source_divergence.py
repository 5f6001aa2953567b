"""Differences between sources against a plain count of the same made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import source_divergence as module
from fleetlens.llm.packed_terms import GAPS, TermCounter
from fleetlens.llm.source_divergence import source_divergence
from fleetlens.llm.text_block import TextBlock

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
# Made-up terms of one to forty bytes, some beyond ASCII.
TERMS = ["a", "Éa", "seven77", "exactly", "eightish", "ninebytes", "sixteenletterswo", "seventeenletterss", "é" * 20, "😀b", "x" * 300]


def rows() -> list[tuple]:
    rnd = random.Random(1)
    found = []
    for i in range(300):
        lang, source = rnd.choice(["aa", "bb", None]), rnd.choice(["s1", "s2", "é", "", None])
        weights = [1 + (k * (i % 5)) % 7 for k in range(len(TERMS))]
        found.append((i, " ".join(rnd.choices([*TERMS, TERMS[0].upper()], [*weights, 1], k=rnd.randrange(0, 30))), lang, source))
    # A language without any kept term, a source without terms, a repeated row and a very long text.
    found += [(900, "once", "cc", "s1"), (901, None, "cc", "s2"), (902, "", "aa", "empty"), found[0], (903, "a " * 50_000, "aa", "s1")]
    return found


def expected(docs: list[tuple], least: int) -> list[tuple]:
    counts, in_lang, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        in_lang[lang or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, whole in in_lang.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(own: Counter, kept=kept) -> dict:
            total = sum(own[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (own[term] + 5) // total for term in kept}

        by_source = {s: shares(own) for (of, s), own in counts.items() if of == lang}
        for source, own in by_source.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s) for s, other in by_source.items() if s != source]
            terms = [(shares(whole)[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > shares(whole)[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [128, 2])
def test_divergence_matches_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(module, "SOURCE_BLOCK", block)
    monkeypatch.setattr(module, "SHARES", 8)  # several parts per language
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, source string").repartition(3)
    docs = docs.withColumns({"term": F.lit(1), "number": F.lit("x"), "rank": F.lit(None).cast("int")})
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(rows(), 30)


def test_empty_table_gives_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_packed_terms_are_counted_by_group():
    texts = ["ab Ab x", "x " + "y" * 16, "y" * 17 + " ab", "ab"]
    data = [text.encode() for text in texts]
    block = TextBlock(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), lower=True, gaps=GAPS)
    counter = TermCounter()
    counter.add(block, np.array([0, 1, 0, 70_000]))
    found = {(g, t): (n, d) for groups, terms, *counts in counter.flush() for g, t, n, d in zip(groups, terms.to_pylist(), *counts, strict=True)}
    assert found == {
        (0, "ab"): (3, 2), (0, "x"): (1, 1), (1, "x"): (1, 1), (1, "y" * 16): (1, 1), (0, "y" * 17): (1, 1), (70_000, "ab"): (1, 1)
    }

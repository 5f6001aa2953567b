"""The byte model against a plain one that holds all contexts of the same made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import language_model
from fleetlens.llm.language_model import DEPTH, HashTable, score_texts


def plain_model(texts: list[str]):
    """A function that gives the chances of all bytes after a context."""
    counts: dict[bytes, Counter] = defaultdict(Counter)
    for text in texts:
        data = bytes(DEPTH) + text.lower().encode() + b"\0"
        for i in range(DEPTH, len(data)):
            for level in range(DEPTH + 1):
                counts[data[i - level : i]][data[i]] += 1

    def chances(context: bytes) -> list[float]:
        lower = chances(context[1:]) if context else [1 / 256] * 256
        own = counts.get(context)
        if not own:
            return lower
        total, left = sum(own.values()) + len(own), sum(p for b, p in enumerate(lower) if b not in own)
        return [own[b] / total if b in own else len(own) / total * p / left for b, p in enumerate(lower)]

    return chances


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_scores_match_a_plain_model(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "MAX_COMMON_SEQUENCES", common)
    rnd = random.Random(1)
    texts = ["".join(rnd.choices("abé ", [5, 3, 1, 2], k=rnd.randrange(0, 40))) for _ in range(60)] + ["", None, "zebra x", "Ab" * 600, "aab b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    chances = plain_model([text or "" for i, text in enumerate(texts) if i % 3])
    assert math.isclose(sum(chances(b"ab ab")), 1) and math.isclose(sum(chances(b"")), 1)
    found = {r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    for i, text in enumerate(texts):
        data = bytes(DEPTH) + (text or "").lower().encode() + b"\0"
        plain = sum(math.log10(chances(data[k - DEPTH : k])[data[k]]) for k in range(DEPTH, len(data)))
        assert math.isclose(found[i], plain, rel_tol=1e-5)


def test_without_training_texts_all_bytes_are_alike(spark):
    docs = spark.createDataFrame([(1, "abc de"), (1, "abc de"), (2, None)], "doc_id long, text string")
    found = score_texts(docs, docs.where("doc_id > 9")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert all(math.isclose(r.score, -(6 if r.doc_id == 1 else 0) * math.log10(256) - math.log10(256)) for r in found)


def test_hash_table_finds_each_key():
    rnd = np.random.default_rng(2)
    keys = np.unique(rnd.integers(0, 1 << 48, 5000))
    table = HashTable(keys[::2], np.arange(len(keys[::2]), dtype=np.float32))
    values, found = table.find(keys)
    assert (found == (np.arange(len(keys)) % 2 == 0)).all() and (values[found] == np.arange(found.sum())).all()

"""Near duplicates among short texts that share one phrase."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import near_duplicates as near
from fleetlens.llm.text_block import keyed

PHRASE = "all rights reserved by the owner of this page and its many partners"


def short_texts(count: int) -> list[str]:
    """Made-up texts: the phrase and ten words of their own."""
    rnd = random.Random(5)
    return [f"{PHRASE} " + " ".join(f"w{rnd.randrange(10**9)}" for _ in range(10)) for _ in range(count)]


def registers(texts: list[str]) -> np.ndarray:
    sets = near.shingle_sets(pa.array(texts, pa.large_string()))
    keys = [keyed(np.full(len(own), i), own << np.uint64(12)) for i, own in enumerate(sets)]
    return near.registers_of(np.concatenate(keys), len(texts))


def test_a_common_phrase_does_not_fill_bands():
    """With a band per shingle, all texts would meet in some band."""
    bands = registers(short_texts(2000)).reshape(-1, near.BANDS, near.BAND_REGISTERS)
    largest = [np.unique(bands[:, i], axis=0, return_counts=True)[1].max() for i in range(near.BANDS)]
    assert max(largest) < 200


def test_sketches_estimate_the_similarity_of_short_texts():
    words = [f"w{i}" for i in range(24)]
    for length in (8, 12, 20):
        ours, theirs = registers([" ".join(words[:length]), " ".join(words[: length + 1])])
        true = (length - 4) / (length - 3)
        assert abs(near.estimate(ours[None], theirs[None])[0] - true) < 0.15


def test_split_bands_lose_no_link(spark, monkeypatch):
    """Bands with more than two members far from the centre are split; every near pair is still found."""
    monkeypatch.setattr(near, "SPLIT_FROM", 2)
    monkeypatch.setattr(near, "BLOCK", 8)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 200)
    texts = short_texts(150)
    texts += [f"{text} more" for text in texts[:50]]  # 18 shingles of 19 in common
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - 150 if i >= 150 else i for i in range(200)}


@pytest.mark.parametrize("split_from", [0, near.SPLIT_FROM])
def test_splitting_a_band_does_not_change_the_links(spark, monkeypatch, split_from):
    """Two near copies that meet in a single band, whose centre is far from both, are linked either way."""
    rnd = random.Random(39)  # made-up words, for which the sketches share one whole band of all
    words = [f"w{rnd.randrange(10**6)}" for _ in range(300)]
    copy = ["other" if i in range(25, 290, 50) else word for i, word in enumerate(words)]
    quotes = " ".join(" ".join(words[i : i + 5]) for i in (289, 279, 16, 260, 140))  # what fills that band
    texts = [" ".join(words), " ".join(copy), quotes, f"{quotes} more"]
    bands = registers(texts).reshape(-1, near.BANDS, near.BAND_REGISTERS)
    assert (bands[0] == bands[1]).all(axis=1).sum() == 1
    assert (bands[0] == bands[2]).all(axis=1).sum() == 1
    monkeypatch.setattr(near, "SPLIT_FROM", split_from)
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}

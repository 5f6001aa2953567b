"""Near vectors against all pairs of the same made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import near_vectors as module
from fleetlens.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows() -> list[tuple]:
    rnd = np.random.default_rng(3)
    found = [(i, rnd.standard_normal(24).tolist(), i % 3) for i in range(120)]
    # A large group around one vector and small ones around others, near the limit; equal vectors too.
    for i in range(120, 420):
        base = np.array(found[0 if i % 4 else i % 50][1])
        found.append((i, (base + 0.125 * rnd.standard_normal(24)).tolist(), 0 if i % 4 else (i % 50) % 3))
    found += [(i, found[130][1], found[130][2]) for i in range(420, 430)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [3e38] * 24, [1e-40] * 24, [1.0], [2.0], [1.0, 1.0]]
    found += [(500 + i, vector, 0) for i, vector in enumerate(odd)]
    return [*found, (600, found[0][1], None), (601, found[0][1], None), (602, [2 * x for x in found[0][1]], 0)]


def expected(vectors: list[tuple]) -> dict:
    units = {}
    for i, vector, label in vectors:
        values = np.array([np.nan if x is None else x for x in vector or []], np.float32).astype(float)
        if label is not None and len(values) and np.isfinite(values).all() and values.any():
            units[i] = (label, len(values)), values / np.linalg.norm(values)
    near = {i: [j for j in units if j != i and units[i][0] == units[j][0] and units[i][1] @ units[j][1] >= 0.98] for i in units}
    component = {i: i for i, _, _ in vectors}
    changed = True
    while changed:
        least = {i: min([c, *(component[j] for j in near.get(i, []))]) for i, c in component.items()}
        changed, component = least != component, least
    return {i: (len(near.get(i, [])), c, c == i) for i, c in component.items()}


@pytest.mark.parametrize("block", [1024, 16])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    vectors = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    vectors = vectors.withColumns({"id": F.lit("x"), "filter": F.lit(1), "copies": F.lit(None).cast("int")})
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(vectors).collect()}
    assert found == expected(rows())
    assert found[0][0] > 50


def test_repeated_ids_and_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    found = near_vectors(spark.createDataFrame([(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1)], SCHEMA)).collect()
    assert sorted(r.n_links for r in found) == [0, 1, 1]

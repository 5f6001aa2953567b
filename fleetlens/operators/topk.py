"""Top-k with a deterministic total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy().limit()`` plans as a take-ordered operator: every partition keeps only its own
    best ``k`` rows and a single small merge picks the result, so nothing is fully sorted.
    """
    return df.orderBy(*order).limit(k)

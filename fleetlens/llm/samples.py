"""Bounded samples of labelled rows, chosen by a hash of their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_label(df: DataFrame, label: str, id_col: str, rows: int, weight: str | None = None) -> DataFrame:
    """About ``rows`` rows of each value of ``label`` (all, where there are fewer), the same in each run.

    One pass counts the rows of each value; a second keeps those whose hash falls below the share.
    A column named ``weight``, if given, restores the values' proportions: it is the inverse of the
    share, in units of the smallest such inverse.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect() if r[label] is not None}
    shares = {value: min(1.0, rows / count) for value, count in counts.items()}

    def by_label(numbers: dict, other: float) -> Column:
        column: Column = F.lit(other)
        for value, number in numbers.items():
            column = F.when(F.col(label) == F.lit(value), F.lit(number)).otherwise(column)
        return column

    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 20)) / float(1 << 20)
    sample = df.where(place < by_label(shares, 0.0))
    if weight is None:
        return sample
    largest = max(shares.values(), default=1.0)
    return sample.withColumn(weight, by_label({value: largest / part for value, part in shares.items()}, 1.0))

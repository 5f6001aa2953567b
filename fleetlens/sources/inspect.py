"""Load checks over the fleet tables: row counts, a preview and a profile of the event feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``table_name, row_count`` row per table, counting every stored row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_preview(df: DataFrame, order_by: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def table_profile(
    df: DataFrame,
    distinct_counts: Mapping[str, str],
    labels: tuple[str, str] | None = None,
) -> DataFrame:
    """One row: ``row_count``, ``column_count``, a distinct count per named column and,
    optionally, the sorted distinct non-NULL values of one categorical column.

    ``distinct_counts`` maps output names to columns. Everything comes from one pass; the value
    list is a set merged map-side, so it is meant for small vocabularies such as labels.
    """
    aggregates = [
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_distinct(col).alias(name) for name, col in distinct_counts.items()],
    ]
    out = [F.col("row_count"), F.lit(len(df.columns)).alias("column_count"), *[F.col(n) for n in distinct_counts]]
    if labels:
        name, col = labels
        aggregates.append(F.sort_array(F.collect_set(col)).alias(name))
        out.append(F.col(name))
    return df.agg(*aggregates).select(*out)


def feed_profile(geo: DataFrame) -> DataFrame:
    """Size, distinct drivers and trucks, and the sorted distinct event labels of the feed."""
    return table_profile(
        geo, {"distinct_drivers": "driverid", "distinct_trucks": "truckid"}, ("event_labels", "event")
    )

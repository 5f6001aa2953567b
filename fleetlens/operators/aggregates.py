"""Scalars over whole frames, and frames computed once for several uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from fleetlens.sources.locations import staged


def global_scalar(df: DataFrame, agg: Column) -> Column:
    """A one-row aggregate of ``df`` as a scalar column usable in another frame's expressions.

    This plans as an uncorrelated scalar subquery: computed once, then read as a constant, with
    no join and no data movement of the outer frame.
    """
    return df.select(agg).scalar()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small frame that several actions reuse once, as a table in the shared folder."""
    return staged(df, "materialized")

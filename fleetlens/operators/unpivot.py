"""Wide-to-long reshaping of the monthly history in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.months import month_pairs


def unpivot_month_pairs(
    wide: DataFrame, keep: Sequence[str] = ("driverid", "truckid", "model")
) -> DataFrame:
    """One row per input row and month column pair: ``keep``, ``year_month``, ``miles``, ``gas``.

    Month pairs are discovered from the column names. The reshape is one ``stack`` generator,
    which runs inside whole-stage code generation, so the wide table is scanned once whatever
    the number of months; zero and NULL cells are kept.
    """
    pairs = month_pairs(wide.columns)
    if not pairs:
        return wide.select(
            *keep,
            F.lit(None).cast("string").alias("year_month"),
            F.lit(None).cast("int").alias("miles"),
            F.lit(None).cast("int").alias("gas"),
        ).limit(0)
    cells = []
    for year_month, miles, gas in pairs:
        cells += [F.lit(year_month), F.col(miles).cast("int"), F.col(gas).cast("int")]
    return wide.select(*keep, F.stack(F.lit(len(pairs)), *cells).alias("year_month", "miles", "gas"))

"""The telematics feed, counted once for several reports.

Reports sum the columns that ``observations`` adds, so they work alike on the feed itself, where each
row stands for one observation, and on the much smaller table of ``feed_counts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.locations import staged

GROUP = ("driverid", "city", "state", "event", "event_ind", "idling_ind")
#: Marks, in a column's metadata, a table whose rows stand for several observations each.
COUNTED = "counted_observations"


def observations(feed: DataFrame) -> DataFrame:
    """Each row with the number of observations that it stands for and the sums over them.

    Sums are added for the columns that the feed has, so a report needs only those that it uses.
    """
    if is_counted(feed):
        return feed
    seq = F.col("event_seq")
    derived = {"observations": F.lit(1).cast("long")}
    if "velocity" in feed.columns:
        derived["speed_sum"] = F.col("velocity").cast("long")
        derived["speeds"] = F.col("velocity").isNotNull().cast("long")
    for name in ("latitude", "longitude"):
        if name in feed.columns and "event_seq" in feed.columns:
            derived[f"{name}_seq"] = F.when(F.col(name).isNotNull(), seq)
    return feed.withColumns(derived)


def _counts() -> list[Column]:
    return [
        F.sum("observations").alias("observations", metadata={COUNTED: True}),
        *[F.sum(name).alias(name) for name in ("speed_sum", "speeds")],
        F.max("event_seq").alias("event_seq"),
        *[F.max_by(name, f"{name}_seq").alias(name) for name in ("latitude", "longitude")],
        *[F.max(f"{name}_seq").alias(f"{name}_seq") for name in ("latitude", "longitude")],
    ]


def feed_counts(feed: DataFrame) -> DataFrame:
    """One row per driver, place, label and indicators, with counts, speed sums and latest positions."""
    return observations(feed).groupBy(*GROUP).agg(*_counts())


def feed_and_speed_counts(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table of ``feed_counts``, and observations per label, risk indicator and speed, from one scan."""
    speeds = ["event", "event_ind", "velocity"]
    sets = observations(feed).groupingSets([[F.col(name) for name in names] for names in (GROUP, speeds)], *GROUP, "velocity")
    both = staged(sets.agg(F.grouping("velocity").alias("without_speed"), *_counts()), "feed_counts")
    return both.where("without_speed = 1").drop("without_speed", "velocity"), both.where("without_speed = 0").select(*speeds, "observations")


def is_counted(feed: DataFrame) -> bool:
    return any(field.metadata.get(COUNTED) for field in feed.schema)


def mean_speed() -> Column:
    return F.try_divide(F.sum("speed_sum"), F.sum("speeds"))


def count_of(indicator: str) -> Column:
    """The sum of a 0/1 indicator over observations."""
    return F.sum(F.col(indicator) * F.col("observations"))

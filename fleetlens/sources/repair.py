"""Repair of misspelt keys in the event feed against the values that the fleet tables list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import materialize
from fleetlens.sources.locations import staged


def spellings(values: DataFrame, listed: DataFrame) -> DataFrame:
    """(value, spelling, known) of each distinct value that is misspelt or not listed.

    Both inputs have one text column. Outer spaces go; a value that is then not listed takes the
    spelling of the only listed value with the same lower-case form, if there is just one.
    """
    listed = listed.toDF("listed").dropna().distinct()
    by_form = listed.groupBy(F.lower("listed").alias("form")).agg(F.min("listed").alias("only"), F.count("*").alias("n"))
    trimmed = F.trim("value")
    found = (
        values.toDF("value")
        .dropna()
        .distinct()
        .join(listed, trimmed == F.col("listed"), "left")
        .join(by_form.where("n = 1"), F.lower(trimmed) == F.col("form"), "left")
    )
    spelling = F.coalesce("listed", "only", trimmed)
    known = F.coalesce("listed", "only").isNotNull()
    return found.select("value", spelling.alias("spelling"), known.alias("known")).where(
        "not known or value <> spelling"
    )


def repair_feed_keys(geo: DataFrame, listed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The feed with repaired keys, and the rows without a known driver as they came; each once.

    ``listed`` has the listed values for each column to repair, ``driverid`` among them. Only the
    few misspelt or unlisted values are joined to the feed, whatever the size of the listing tables.
    One read of the feed finds the values of all columns; each of the two results takes one more.
    """
    pairs = F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value")) for name in listed))
    used = staged(geo.select(F.inline(pairs)).distinct(), "feed_keys")
    repairs = {
        name: materialize(spellings(used.where(F.col("name") == name).select("value"), values))
        for name, values in listed.items()
    }
    repaired = geo.dropDuplicates(["event_seq"])
    for name, found in repairs.items():
        found = found.toDF("_value", "_spelling", "_known")
        repaired = repaired.join(found, F.col(name) == F.col("_value"), "left")
        if name == "driverid":
            repaired = repaired.where("driverid is not null and coalesce(_known, true)")
        repaired = repaired.withColumn(name, F.coalesce("_spelling", name)).select(geo.columns)
    unknown = repairs["driverid"].where("not known").select(F.col("value").alias("_unknown"))
    strangers = geo.join(unknown, F.col("driverid") == F.col("_unknown"), "left").where("driverid is null or _unknown is not null")
    return repaired, strangers.select(geo.columns).dropDuplicates(["event_seq"])

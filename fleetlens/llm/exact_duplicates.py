"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole.

One pass counts texts by length and by a hash of their first characters. Only texts whose group
holds more than one can have a copy, so only these are hashed in full in a second pass. No text is
ever shuffled: what moves are ids and hashes, and groups are counted before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bit_filter import mark_members
from fleetlens.sources.locations import staged

#: Characters that the second level of the refinement looks at.
PREFIX = 64


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_columns: Sequence[str] = ()
) -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the group's size, and whether it stays.

    Of equal texts the row with the largest id stays. A NULL text counts as empty. Rows that repeat
    an id with the same text are counted as members and share their decision. An empty table gives
    an empty result. Of other columns, only ``keep_columns`` are returned.
    """
    columns = ["doc_id", *keep_columns]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        *keep_columns,
        text.alias("text"),
        F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX)).alias("short_hash"),
    )
    repeated = rows.groupBy("short_hash").count().where("count > 1")
    marked = mark_members(rows, F.col("short_hash"), repeated, F.col("short_hash"), "survives")
    full_hash = F.when(F.col("survives"), F.unhex(F.sha2(F.col("text"), 256)))
    hashed = staged(marked.select(*columns, full_hash.alias("full_hash")), "exact_duplicates")

    alone = hashed.where("full_hash is null").select(
        *columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    survivors = hashed.where("full_hash is not null")
    groups = survivors.groupBy("full_hash").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Read as a table, so that the join can split a group that holds much of all rows.
    groups = staged(groups, "exact_groups")
    together = survivors.join(groups, "full_hash").select(*columns, "keep_id", "group_size")
    return alone.unionByName(together).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))

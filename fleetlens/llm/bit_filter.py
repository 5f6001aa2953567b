"""A fixed-size set of hash values that is small enough to broadcast at any scale.

The set is a bit table of ``2 ** bits`` bits, built by a distributed aggregation and broadcast as
at most ``2 ** bits / 32768`` rows of 4 KB. A value that was put in is always found; others are
found with a chance that grows as the table fills, so it may only save work, never decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 ** 26 bits: 8 MB.
BITS = 26
_ROW_BITS = 32768


def mark_members(df: DataFrame, value: Column, members: DataFrame, member: Column, name: str) -> DataFrame:
    """``df`` with the boolean column ``name``: false only if ``value`` is not among the members."""
    place = F.pmod(member, F.lit(1 << BITS))
    table = (
        members.select(F.floor(place / _ROW_BITS).cast("int").alias("_row"), (place % _ROW_BITS).alias("_bit"))
        .groupBy("_row")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    own = F.pmod(value, F.lit(1 << BITS))
    placed = df.withColumns({"_row": F.floor(own / _ROW_BITS).cast("int"), "_bit": (own % _ROW_BITS).cast("int")})
    byte = F.conv(F.hex(F.substr("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), F.col("_bit") % 8)) % 2
    found = placed.join(F.broadcast(table), "_row", "left")
    return found.withColumn(name, F.coalesce(bit == 1, F.lit(False))).drop("_row", "_bit", "_bits")

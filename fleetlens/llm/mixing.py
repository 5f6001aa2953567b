"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the corpus by its weight, but may repeat its documents only a few
times. Sources that would need more are clamped at that limit and their excess is shared out anew by
weight until no source is above its limit. A source is then taken in whole repetitions, plus a
seeded choice of documents for the fractional one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import count_words
from fleetlens.sources.locations import staged

#: Slices that each source's documents are dealt into by hash; the fractional repetition takes whole ones.
SLICES = 4096
FILL_ROUNDS = 3


def source_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight); the targets' sum is the sizes' sum.

    Weights of zero or NULL get no share. Each step is one small aggregation, and each clamps at
    least one more source.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = cap <= weight * level
        sums = sources.agg(
            F.sum(F.when(full, cap)).alias("fixed"),
            F.sum(F.when(~full, weight)).alias("weights"),
            F.count(F.when(full & (weight > 0), 1)).alias("clamped"),
        ).first()
        if sums.clamped == clamped or not sums.weights:
            break
        clamped, level = sums.clamped, (total - (sums.fixed or 0)) / sums.weights
    return sources.withColumn("target", F.least(cap, weight * level))


def _fill(slices: DataFrame) -> DataFrame:
    """Add ``once_more``: which slices of each source together come near ``wanted`` from below.

    Slices are taken in hash order while they fit; further rounds take later ones that fit into what
    is left. A source has at most SLICES rows here.
    """
    whole = Window.partitionBy("source")
    running = whole.orderBy("slice")
    slices = slices.withColumns({"once_more": F.lit(False), "gap": F.col("wanted")})
    for _ in range(FILL_ROUNDS):
        fits = ~F.col("once_more") & (F.col("slice_size") <= F.col("gap"))
        so_far = F.sum(F.when(fits, F.col("slice_size")).otherwise(0)).over(running)
        slices = slices.withColumn("once_more", F.col("once_more") | (fits & (so_far <= F.col("gap"))))
        taken = F.sum(F.when(F.col("once_more"), F.col("slice_size")).otherwise(0)).over(whole)
        slices = slices.withColumn("gap", F.col("wanted") - taken)
    return slices


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, repeats, taken.

    ``weights`` has one row (source, weight) per source, NULL being a source of its own; sources
    without a row get no share. ``size`` is the number of words, ``repeats`` how often the mix holds
    the document, and ``taken`` the words that it contributes. Reruns give the same mix.
    """
    slice_of = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SLICES))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        slice_of.alias("slice"),
    )
    rows = staged(rows, "mix_sizes")
    slices = staged(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix_slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    named = weights.select(F.col("source").alias("weighted"), "weight")
    sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted")
    targets = source_targets(staged(sizes, "mix_sources"), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate"))

    slices = slices.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    repeats = F.floor("rate") + F.col("once_more").cast("int")
    slices = _fill(slices.withColumn("wanted", wanted)).select(
        "_source", F.col("slice").alias("_slice"), "source_size", "target", repeats.cast("long").alias("repeats")
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    return rows.join(slices, same).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
    )

"""How the sources of each language differ in the terms that they use.

Terms are counted per language and source, packed as numbers (see ``packed_terms``). A language keeps the
terms that enough of its documents have. Each source then has a smoothed share for every kept term, and
two reports compare shares: a source with each other one of its language, over all terms, and with the
language as a whole, for the terms that it uses more. Shares are whole numbers of a billionth, and all
sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.packed_terms import GAPS, TermCounter
from fleetlens.llm.text_block import text_blocks
from fleetlens.sources.locations import staged

#: Terms sorted at once in a task.
HELD_TERMS = 1 << 22
#: Sources compared with each other at once, and shares per comparison, about.
SOURCE_BLOCK, SHARES = 128, 1 << 18
GROUP = ["lang", "source"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, over parts of the partition."""
    numbers: dict[tuple[str, str], int] = {}
    counter = TermCounter()

    def flush() -> Iterator[pa.RecordBatch]:
        names = [pa.array([key[k] for key in numbers], pa.string()) for k in (0, 1)]
        for group, terms, count, documents in counter.flush():
            own = pa.array(group)
            columns = [*(name.take(own) for name in names), terms, pa.array(count), pa.array(documents)]
            yield pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "n", "documents"])

    for batch in batches:
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        groups = np.array([numbers.setdefault(key, len(numbers)) for key in keys], np.int64)
        for rows, block in text_blocks(batch.column("text"), lower=True, gaps=GAPS):
            counter.add(block, groups[rows])
            if counter.held >= HELD_TERMS:
                yield from flush()
    yield from flush()


def _share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """One more than the smoothed share of ``count`` in whole billionths; decimals keep it exact."""
    wide = "decimal(20,0)"
    above = (count + smoothing).cast(wide) * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = (total + smoothing * terms).cast(wide)
    # The remainder goes first, so that the division has no fraction to round.
    return F.when(terms > 0, ((above - above % below) / below).cast("long") + 1)


def _distances(group: pa.Table) -> pa.Table:
    """Sums of differences in share between the sources of two blocks, over the terms of one part."""
    number, share, block, first_block, second_block = (
        group.column(name).to_numpy() for name in ("number", "share", "block", "first_block", "second_block")
    )
    terms = group.column("term").combine_chunks().dictionary_encode()
    used = terms.is_valid().to_numpy(zero_copy_only=False)
    sources, row, at = np.unique(number, return_index=True, return_inverse=True)
    unused = np.zeros(len(sources), np.int64)
    unused[at[~used]] = share[~used]
    table = np.repeat(unused[None, :], len(terms.dictionary), axis=0)
    table[terms.indices.drop_null().to_numpy(), at[used]] = share[used]
    first, second = (np.flatnonzero(block[row] == b[0]) for b in (first_block, second_block))
    value = np.concatenate([np.abs(table[:, second] - table[:, [one]]).sum(axis=0) for one in first])
    ours, theirs = np.repeat(sources[first], len(second)), np.tile(sources[second], len(first))
    if first_block[0] != second_block[0]:
        ours, theirs, value = np.append(ours, theirs), np.append(theirs, ours), np.append(value, value)
    lang = group.column("lang").combine_chunks().take(pa.array(np.zeros(len(value), np.int64)))
    return pa.table([lang, *map(pa.array, (ours, theirs, value))], ["lang", "number", "other_number", "value"])


def source_divergence(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """One row per finding: lang, source, part, item, value and rank.

    Part ``pair`` compares each source with each other source of its language, the ``item``: ``value``
    sums the differences of their shares over all kept terms. Part ``term`` lists up to ``top_terms``
    kept terms that a source uses more than its language does, with the difference. Ranks go by value,
    then by item, from 1 in each source and part. A term is a run of ASCII letters and characters
    beyond ASCII, without regard to the case of A to Z; a language keeps those that ``min_documents``
    of its rows have. NULL text, language and source count as empty, and repeated rows count each time.
    A source without terms has even shares. Without kept terms all pairs differ by 0. An empty table
    gives an empty result. A task holds one text at a time, however long.
    """
    rows = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", *GROUP)))
    schema = "lang string, source string, term string, n long, documents long"
    counts = staged(rows.mapInArrow(_count, schema), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    kept = staged(kept.where(F.col("documents") >= min_documents).select("lang", "term", "lang_n"), "kept_terms")
    counts = counts.join(kept, ["lang", "term"]).groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.max("lang_n").alias("lang_n"))
    counts = staged(counts, "kept_counts")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = rows.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    # One row per source: its place in the language, and its share of a term that it never uses.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    unused = _share(F.lit(0), F.col("total"), F.col("terms"), smoothing)
    groups = staged(groups.withColumns({"number": place.cast("long"), "unused": unused}), "source_totals")

    own = _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)
    shares = counts.join(groups, GROUP).withColumn("share", own)
    more = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    terms = shares.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _pairs(groups, shares).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    return terms.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each two sources of a language.

    The terms are dealt into parts and the sources into blocks. Each task compares two blocks over one
    part, for which each source also sends the share of the terms that it doesn't use.
    """
    block = F.floor(F.col("number") / SOURCE_BLOCK)
    wide = F.least(F.count(F.lit(1)), F.lit(SOURCE_BLOCK))
    sizes = groups.groupBy("lang").agg(
        F.max(block).alias("last_block"), F.greatest(F.ceil(F.max("terms") * wide / SHARES), F.lit(1)).alias("parts")
    )
    columns = ["lang", "number", "last_block", "part", "term", "share"]
    unused = groups.join(sizes, "lang").withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)),
            "term": F.lit(None).cast("string"),
            "share": F.coalesce("unused", F.lit(0)),
        }
    )
    used = shares.join(sizes, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    dealt = unused.select(columns).unionByName(used.select(columns))
    dealt = dealt.withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
    first, second = F.least(block, "other_block"), F.greatest(block, "other_block")
    dealt = dealt.withColumns({"block": block, "first_block": first, "second_block": second}).drop("last_block", "other_block")
    schema = "lang string, number long, other_number long, value long"
    found = dealt.groupBy("lang", "part", "first_block", "second_block").applyInArrow(_distances, schema)
    found = found.where("number <> other_number").groupBy("lang", "number", "other_number").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("number").alias("other_number"), F.col("source").alias("item"))
    return found.join(groups.select(*GROUP, "number"), ["lang", "number"]).join(others, ["lang", "other_number"])

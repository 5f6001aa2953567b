"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A document is the set of its five-word shingles. Its sketch deals the shingles' hashes into registers
and keeps each register's smallest hash in two bytes: the count of leading zeros and a few bits after
them. A register without shingles borrows another's, so that a band of a short text stands for several
shingles, too, and one common phrase does not fill it. Documents that share a whole band are candidates.

So that a group of copies never turns into all its pairs, each band's members are compared with one of
them, the one that shares most bands with others; only members that are not close enough to it are
compared with the rest, in blocks, those far from it by their sketches first. Where very many are far
from it, only those that share a rare register are compared, which finds the same ones: two sketches that
are close cannot differ in all of their rarest registers. Every link is confirmed on the full sets before
documents are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.bit_filter import mark_members
from fleetlens.llm.components import connected_components
from fleetlens.llm.text_block import keyed, mix, text_blocks, text_of
from fleetlens.sources.locations import staged

SHINGLE_WORDS = 5
#: Two documents with similarity 0.85 miss each other in all bands with a chance of 2e-7.
BANDS, BAND_REGISTERS = 26, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Bits kept after the leading one of a register's smallest hash.
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Documents whose sketches show less are not compared on their full sets. Two with similarity 0.8
#: show less with a chance under 1e-6.
LEAST_ESTIMATE = 0.6
#: Sketches that show as much differ in fewer registers than this.
DIFFERING = REGISTERS - int(REGISTERS * LEAST_ESTIMATE)
#: Documents per side of a block of comparisons, and shingles in all of them, about.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: With more members far from its centre, a band is split by rare registers: that makes up to DIFFERING rows
#: per member, and comparing in blocks makes one per member and block. Both find the same.
SPLIT_FROM = BANDS * BLOCK

_HASH = np.uint64((1 << 52) - 1)


#: Where each register looks for a hash to borrow: all registers, in an order of its own.
_LENDERS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def _compress(hashes: np.ndarray) -> np.ndarray:
    """The leading zeros of 32-bit hashes and the bits after them, in two bytes."""
    # A float's exponent counts the leading zeros of the hash, and its mantissa follows.
    bits = (hashes + np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def registers_of(keys: np.ndarray, texts: int) -> np.ndarray:
    """One row of registers per text, from its distinct shingles; all EMPTY without shingles."""
    hashes = mix(keys & _HASH)
    register = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(texts * REGISTERS, none)
    # The low half decides, and the high half comes along to tell shingles apart when lent.
    swapped = (hashes << np.uint64(32)) | (hashes >> np.uint64(32))
    np.minimum.at(least, text_of(keys) * REGISTERS + register.astype(np.int64), swapped)
    least = least.reshape(texts, REGISTERS)
    empty = least == none
    registers = np.where(empty, np.uint16(EMPTY), _compress(least >> np.uint64(32)))
    text, place = np.nonzero(empty & ~empty.all(axis=1)[:, None])
    for lender in _LENDERS.T:
        if not len(text):
            break
        lent = least[text, lender[place]]
        found = lent != none
        own = mix(lent[found] + place[found].astype(np.uint64))  # else all of a short text's registers were equal
        registers[text[found], place[found]] = _compress(own >> np.uint64(32))
        text, place = text[~found], place[~found]
    return registers


def estimate(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sketches, corrected for registers that agree by chance."""
    used = ((ours != EMPTY) | (theirs != EMPTY)).sum(axis=1)
    equal = ((ours == theirs) & (ours != EMPTY)).sum(axis=1)
    chance = 0.7 / (1 << MANTISSA_BITS)
    return np.maximum(equal / np.maximum(used, 1) - chance, 0) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in text_blocks(batch.column("text"), lower=True):
            text, _, windows = block.windows(SHINGLE_WORDS)
            keys = np.unique(keyed(text, windows))
            sizes = np.bincount(text_of(keys), minlength=block.texts)
            sums = np.concatenate([[0], np.cumsum(mix((keys & _HASH) + np.uint64(1)))]).astype(np.uint64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[rows],
                    pa.array(sizes, pa.int64()),
                    pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)),
                    pa.array([row.tobytes() for row in registers_of(keys, block.texts)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "registers"],
            )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        registers = _matrix(batch.column("registers")).reshape(-1, BANDS, BAND_REGISTERS)
        filled = (registers != EMPTY).any(axis=2)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), filled.shape).copy()
        for k in range(BAND_REGISTERS):
            band = mix(band * np.uint64(1 << 16) + registers[:, :, k])
        row = np.nonzero(filled)[0]
        ids = batch.column("id").take(pa.array(row))
        yield pa.RecordBatch.from_arrays([ids, pa.array(band[filled].view(np.int64))], ["id", "band"])


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = estimate(_matrix(batch.column("centre_registers")), _matrix(batch.column("registers")))
        yield batch.select(["centre", "id"]).append_column("close", pa.array(similarity >= LEAST_ESTIMATE))


def _own_registers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each register in which a member differs from its band's centre, and how many these are."""
    for batch in batches:
        for begin in range(0, len(batch), BLOCK):
            part = batch.slice(begin, BLOCK)
            registers = _matrix(part.column("registers"))
            differs = registers != _matrix(part.column("centre_registers"))
            row, place = np.nonzero(differs)
            members = part.select(["band", "centre", "id", "close", "asks", "sketch"]).take(pa.array(row))
            second = (place + 1 << 16) + registers[row, place]
            members = members.append_column("second", pa.array(second, pa.int64()))
            yield members.append_column("own", pa.array(differs.sum(axis=1)[row], pa.int64()))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets: list[np.ndarray] = []
    for _, block in text_blocks(texts, lower=True):
        text, _, windows = block.windows(SHINGLE_WORDS)
        keys = np.unique(keyed(text, windows))
        sets += np.split(keys & _HASH, np.cumsum(np.bincount(text_of(keys), minlength=block.texts))[:-1])
    return sets


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for ours, theirs in zip(
                shingle_sets(batch.column("centre_text")), shingle_sets(batch.column("text")), strict=True
            ):
                common = len(np.intersect1d(ours, theirs, assume_unique=True))
                linked.append(100 * common >= percent * (len(ours) + len(theirs) - common))
            yield batch.select(["centre", "id"]).append_column("linked", pa.array(linked, pa.bool_()))

    return run


def find_links(ids: list, sets: list[np.ndarray], groups: np.ndarray, asking: np.ndarray, percent: int) -> list[tuple]:
    """Links that join the groups of the asking members with others', at most one per join.

    ``groups`` numbers the members' groups so far. An index from shingle to members gives each asking
    member its common shingles with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    links = []
    for one in np.flatnonzero(asking):
        begin, end = (np.searchsorted(shingles, sets[one], side) for side in ("left", "right"))
        many = end - begin
        places = np.arange(many.sum()) + np.repeat(begin - np.cumsum(many) + many, many)
        common = np.bincount(owner[places], minlength=len(sets))
        close = 100 * common >= percent * (sizes + sizes[one] - common)
        for other in np.flatnonzero(close & (groups != groups[one])):
            if groups[other] != groups[one]:
                links.append((ids[one], ids[other]))
                groups[groups == groups[other]] = groups[one]
    return links


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents whose shingle sets have at least ``percent`` per cent of their union in common are
    linked; ``component_id`` is the smallest id that links reach, and that document is kept. Words
    compare without regard to the case of A to Z. A document of fewer than five words is one shingle;
    one without words (also NULL) is linked with nothing. Rows that repeat an id stay together.
    ``percent`` should be 80 or more, for which the bands are laid out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, n_shingles long, set_key long, registers binary"
    sketches = staged(docs.mapInArrow(_sketches, schema), "sketches")

    # Documents with equal sets are one node of the graph.
    nodes = sketches.where("n_shingles > 0").groupBy("n_shingles", "set_key")
    nodes = staged(nodes.agg(F.min("doc_id").alias("id"), F.any_value("registers").alias("registers")), "nodes")
    bands = nodes.select("id", "registers").mapInArrow(_bands, "id long, band long")
    crowded = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowded = staged(crowded, "crowded_bands")  # as a table, the join can split a hot band
    members = staged(bands.join(crowded, "band"), "band_members")
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    centres = members.join(company, "id").groupBy("band").agg(
        F.max_by("id", F.struct("company", -F.col("id"))).alias("centre")
    )
    centred = members.join(staged(centres, "band_centres"), "band").where("id <> centre").select("band", "centre", "id")
    centred = staged(centred, "centred_members")
    sketched = nodes.select("id", "registers")
    of_centres = sketched.toDF("centre", "centre_registers")
    pairs = centred.select("centre", "id").distinct().join(sketched, "id").join(of_centres, "centre")
    pairs = staged(pairs.mapInArrow(_compare_sketches, "centre long, id long, close boolean"), "pairs")
    far = staged(_far_from_centre(centred, pairs, sketched), "far_members")
    pairs = pairs.where("close").select("centre", "id")

    involved = pairs.select("id").union(pairs.select("centre")).union(far.select("id")).distinct()
    asked = mark_members(docs, F.xxhash64("doc_id"), involved, F.xxhash64("id"), "asked").where("asked")
    texts = staged(asked.select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]), "texts")
    both = pairs.join(texts, "id").join(texts.toDF("centre", "centre_text"), "centre")
    pairs = staged(both.mapInArrow(_confirm(percent), "centre long, id long, linked boolean"), "confirmed")

    unlinked = far.withColumn("linked", F.lit(False))
    sized = pairs.unionByName(unlinked).join(nodes.select("id", "n_shingles"), "id")
    off_centre = _links_off_centre(sized, texts, percent)
    links = pairs.where("linked").select("centre", "id").union(off_centre)
    components = connected_components(links)
    named = nodes.join(components, "id", "left").select(
        "n_shingles", "set_key", F.coalesce("component", "id").alias("component")
    )
    return sketches.join(named, ["n_shingles", "set_key"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _in_blocks(members: DataFrame, groups: list[str], shingles: Column) -> DataFrame:
    """The members of each group of which some ask (column ``asks``) and all answer, dealt into blocks.

    Each pair of an ask_block and an answer_block holds one block of askers and one of answerers, so
    that one task compares them. ``shingles`` is how many of them a member brings along. Groups in
    which nobody could answer go.
    """

    def blocks(chosen: Column) -> Column:
        by_shingles = F.ceil(F.sum(F.when(chosen, shingles)) / BLOCK_SHINGLES)
        return F.greatest(F.ceil(F.count(F.when(chosen, 1)) / BLOCK), by_shingles, F.lit(1))

    sizes = members.groupBy(*groups).agg(
        F.max("asks").alias("any"),
        F.count(F.lit(1)).alias("answerers"),
        blocks(F.col("asks")).alias("ask_blocks"),
        blocks(F.lit(True)).alias("answer_blocks"),
    )
    sizes = sizes.where("any and answerers > 1").drop("any", "answerers")
    members = members.join(staged(sizes, "block_counts"), groups)  # as a table, the join can split a hot group
    own = F.abs(F.xxhash64("id") % 1_000_003)
    every = {side: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}_blocks") - 1)) for side in ("ask", "answer")}
    asking = members.where("asks").withColumn("ask_block", own % F.col("ask_blocks")).withColumn("answer_block", every["answer"])
    answering = members.withColumn("asks", F.lit(False)).withColumn("ask_block", every["ask"])
    answering = answering.withColumn("answer_block", own % F.col("answer_blocks"))
    others = [name for name in members.columns if name not in ("asks", "ask_blocks", "answer_blocks")]
    dealt = asking.unionByName(answering).groupBy("ask_block", "answer_block", *others)
    return dealt.agg(F.max("asks").alias("asks"))


def _split_by_rare_registers(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """The members with a row for each of their rare registers, in the column ``second``.

    Registers equal to the centre's are the most common ones, and then those that most members hold.
    Each member leaves out its most common registers until fewer are left out than two close sketches
    share. So these also share one that neither leaves out, and no pair is lost.
    """
    of_centres = sketched.toDF("centre", "centre_registers")
    both = members.join(sketched, "id").join(of_centres, "centre")
    both = both.withColumn("sketch", F.xxhash64("registers", "centre_registers"))  # rows may repeat an id
    schema = "band long, centre long, id long, close boolean, asks boolean, sketch long, second long, own long"
    own = staged(both.mapInArrow(_own_registers, schema), "own_registers")
    holders = own.groupBy("band", "second").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = own.join(staged(holders, "register_holders"), ["band", "second"])
    common_first = Window.partitionBy("band", "id", "sketch").orderBy(F.desc("holders"), F.desc("second"))
    ranked = shared.withColumn("place", F.row_number().over(common_first))
    return ranked.where(F.col("place") > F.col("own") - DIFFERING).select(*members.columns, "second")


def _close_to_first(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """(band, id) of the members close to the first one of a group that shares a register, and these first ones.

    So a large group of near copies is found without comparing all its pairs.
    """
    firsts = staged(members.groupBy("band", "second").agg(F.min("id").alias("first")), "first_members")
    pairs = members.join(firsts, ["band", "second"]).where("id <> first")
    pairs = staged(pairs.select("band", F.col("first").alias("centre"), "id").distinct(), "first_pairs")
    of_firsts = sketched.toDF("centre", "centre_registers")
    both = pairs.select("centre", "id").distinct().join(sketched, "id").join(of_firsts, "centre")
    close = both.mapInArrow(_compare_sketches, "centre long, id long, close boolean").where("close").drop("close")
    found = staged(pairs.join(close, ["centre", "id"]), "close_to_first")
    return found.select("band", "id").union(found.select("band", "centre")).distinct()


def _far_from_centre(centred: DataFrame, pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """(centre, id) of the members far from their band's centre whose sketch is close to another member's."""
    members = centred.join(pairs, ["centre", "id"]).withColumn("asks", ~F.col("close"))
    askers = staged(members.groupBy("band").agg(F.count(F.when(F.col("asks"), 1)).alias("askers")), "band_askers")
    split = F.col("askers") > SPLIT_FROM
    asking = members.join(askers.where(~split), "band").drop("askers").withColumn("second", F.lit(0).cast("long"))
    settled = None
    if not askers.where(split).isEmpty():
        many = members.join(askers.where(split), "band").drop("askers")
        many = staged(_split_by_rare_registers(many, sketched), "rare_registers")
        found = _close_to_first(many, sketched).withColumn("found", F.lit(True))
        many = many.join(found, ["band", "id"], "left").withColumn("found", F.col("found").isNotNull())
        settled = many.where("asks and found").select("centre", "id")
        asking = asking.unionByName(many.withColumn("asks", F.col("asks") & ~F.col("found")).drop("found"))

    def compare(group: pa.Table) -> pa.Table:
        registers = _matrix(group.column("registers").combine_chunks())
        close = np.zeros(len(registers), bool)
        for one in np.flatnonzero(group.column("asks").to_numpy()):
            near = estimate(registers[one], registers) >= LEAST_ESTIMATE
            near[one] = False
            close[one] = near.any()
        return group.select(["centre", "id"]).filter(pa.array(close))

    groups = ["band", "second"]
    rows = _in_blocks(asking, groups, F.lit(0)).join(sketched, "id")
    far = rows.groupBy(*groups, "ask_block", "answer_block").applyInArrow(compare, "centre long, id long")
    return (far if settled is None else far.union(settled)).distinct()


def _links_off_centre(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the members of a centre of which one at least is not linked to the centre."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        groups = np.where(group["linked"], 0, np.arange(1, len(group) + 1))
        sets = shingle_sets(pa.array(group["text"], pa.large_string()))
        links = find_links(group["id"].tolist(), sets, groups, group["asks"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["centre", "id"], dtype="int64")

    rows = _in_blocks(pairs.withColumn("asks", ~F.col("linked")), ["centre"], F.col("n_shingles")).join(texts, "id")
    return rows.groupBy("centre", "ask_block", "answer_block").applyInPandas(compare, "centre long, id long")

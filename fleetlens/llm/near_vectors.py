"""Near-duplicate embeddings: vectors at a small angle, found through shared filters.

Each distinct vector passes some filters (see ``cap_filters``). Only vectors that share one are compared,
by cosine in double precision. A pair can share several filters and counts in the first one only.
A filter that very many vectors pass is dealt into blocks, so that no task gathers all of them, and
what leaves a task is a number of links per vector and enough links to join them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.cap_filters import product_codes
from fleetlens.llm.components import connected_components
from fleetlens.llm.text_block import mix
from fleetlens.sources.locations import staged

#: Vectors per block of a crowded filter.
BLOCK = 1024
_UNIT = ["filter", "low", "high"]


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length that occurs, and their vectors scaled to length one in double precision."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow then
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filters(vectors: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kind").to_numpy().view(np.uint64)
            owner, names = [], []
            for rows, units in unit_vectors(batch.column("vector")):
                for number, code in enumerate(product_codes(units.shape[1], vectors)):
                    row, name = code.passed(units)
                    owner.append(rows[row])
                    names.append(mix(mix(name.astype(np.uint64) + np.uint64(number << 60)) ^ kinds[rows[row]]))
            owner, names = np.concatenate(owner), np.concatenate(names).view(np.int64)
            order = np.lexsort([names, owner])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(names[order]))
            yield batch.append_column("filters", lists)

    return run


def _sharing_none_before(group: pa.Table, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Whether each pair of rows has no filter in common before the one that it was dealt by."""
    lists = group.column("filters").combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    names = lists.flatten().to_numpy()
    before = names < group.column("filter").to_numpy()[owner]
    owner, names = owner[before], names[before]
    _, place, count = np.unique(names, return_inverse=True, return_counts=True)
    common = count[place] > 1
    _, place = np.unique(place[common], return_inverse=True)
    bits = np.zeros((len(lists), int(place.max(initial=-1)) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner[common], place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    return np.concatenate(
        [~(bits[ours[i : i + BLOCK]] & bits[theirs[i : i + BLOCK]]).any(axis=1) for i in range(0, len(ours), BLOCK)]
        or [np.zeros(0, bool)]
    )


def _joined(rows: int, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The first row that links reach from each row."""
    first = np.arange(rows)
    while True:
        before = first.copy()
        least = np.minimum(first[ours], first[theirs])
        np.minimum.at(first, ours, least)
        np.minimum.at(first, theirs, least)
        first = first[first]
        if (first == before).all():
            return first


def compare(group: pa.Table, least: float) -> pa.RecordBatch:
    """(id, other, links) of some whole units: links found per vector, and one that it is joined to."""
    unit, kind, block, low, high = (group.column(c).to_numpy() for c in ("unit", "kind", "block", "low", "high"))
    ours, theirs = [], []
    for rows, units in unit_vectors(group.column("vector").combine_chunks()):
        near = units @ units.T >= least
        near &= (unit[rows][:, None] == unit[rows]) & (kind[rows][:, None] == kind[rows])
        near &= (block[rows][:, None] != block[rows]) | (low == high)[rows]
        a, b = np.nonzero(np.triu(near, 1))
        ours.append(rows[a])
        theirs.append(rows[b])
    ours, theirs = np.concatenate(ours), np.concatenate(theirs)
    counted = _sharing_none_before(group, ours, theirs)
    ours, theirs = ours[counted], theirs[counted]
    copies, ids = group.column("copies").to_numpy(), group.column("id").to_numpy()
    links = np.bincount(ours, copies[theirs], len(ids)) + np.bincount(theirs, copies[ours], len(ids))
    some = np.flatnonzero(links)
    columns = [ids[some], ids[_joined(len(ids), ours, theirs)][some], links[some].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "links"])


def _links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare sorted rows, some whole units at a time; a unit may go on in the next batch."""
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held.column(name).to_numpy() for name in _UNIT])
            new = np.concatenate([[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])[: held.num_rows]
            numbered = held.append_column("unit", pa.array(np.cumsum(new)))
            ends = np.flatnonzero(new)
            begin, whole = 0, int(ends[-1]) if len(ends) else 0
            while begin < whole:
                # As many units as fit into a block, and one at least.
                last = np.searchsorted(ends, begin + BLOCK, "right") - 1
                end = int(ends[max(last, np.searchsorted(ends, begin, "right"))])
                yield compare(numbered.slice(begin, end - begin), least)
                begin = end
            held = held.slice(whole)
        if held is not None and held.num_rows:
            yield compare(held.append_column("unit", pa.array(np.zeros(held.num_rows, np.int64))), least)

    return run


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors of the same label and length are linked if their cosine is ``least_cosine`` or more;
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id that links reach, and that
    vector is kept. Equal vectors are linked with each other. A vector is linked with nothing if it or
    its label is NULL, if it is empty or zero, or if it holds NULL, NaN or an infinite number. Rows that
    repeat an id each get a row and count as vectors of their own. Ids are whole numbers. Of the links
    at cosine 0.98, about one in 10,000 is missed, of closer ones fewer; ``least_cosine`` should not be
    much lower.
    """
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        vector.alias("vector"),
        F.when(F.col(label_col).isNotNull(), F.xxhash64(F.col(label_col), F.size(vector))).alias("kind"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("kind").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors are one node; 128 bits tell them apart.
    keys = [F.when(usable, F.xxhash64("vector", F.lit(part))).alias(f"key_{part}") for part in (1, 2)]
    rows = staged(rows.select("*", *keys), "vectors")
    key = ["kind", "key_1", "key_2"]
    nodes = rows.where("key_1 is not null").groupBy(*key)
    nodes = nodes.agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    # Numbers that are written once stay the same when a task runs again.
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    filtered = nodes.select(F.col("node").alias("id"), "kind", "copies", "vector")
    schema = f"id long, kind long, copies long, vector {dict(rows.dtypes)['vector']}, filters array<long>"
    filtered = staged(filtered.mapInArrow(_filters(nodes.count()), schema), "filtered_vectors")

    members = filtered.select("id", F.explode("filters").alias("filter"))
    crowded = members.groupBy("filter").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowded = crowded.select("filter", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    crowded = staged(crowded, "crowded_filters")  # as a table, the join can split a hot filter
    dealt = members.join(crowded, "filter").withColumn("block", F.pmod(F.xxhash64("id", "filter"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("id", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    units = dealt.join(filtered, "id").repartition(*_UNIT).sortWithinPartitions(*_UNIT)
    found = staged(units.mapInArrow(_links(least_cosine), "id long, other long, links long"), "vector_links")

    components = connected_components(found.select("id", "other")).toDF("node", "component")
    links = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    linked = nodes.drop("vector").join(links, "node").join(components, "node", "left")
    linked = staged(linked.withColumn("component", F.coalesce("component", "node")), "linked_vectors")
    first = staged(linked.groupBy("component").agg(F.min("id").alias("first")), "first_vectors")
    named = linked.join(first, "component").select(*key, "links", "first")
    named = nodes.select(*key, "id", "copies").join(named, key, "left").select(
        *key,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("first", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(staged(named, "named_vectors"), key, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )

"""Packing documents into fixed-size sequences by conflict-constrained best fit.

Documents are dealt at random into shards of bounded size; only their sizes and keys move, never
their texts. Within a shard, open sequences are kept in order of their free space, and each carries
two bit sets: the places its sources have taken and the groups of duplicates it holds. A document
goes to the fullest sequence that has room and no conflict: the search starts at the smallest
sufficient space and goes on to the next larger one until a compatible sequence is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import count_words

Placement = tuple[int, int, int]


def best_fit(
    items: Iterable[tuple[int, object, object]], capacity: int, per_source: int
) -> Iterator[Placement]:
    """(sequence, position, offset) of each (size, source, duplicate group), in the order given.

    A sequence holds at most ``per_source`` items of one source and one of each duplicate group.
    Larger items should come first. No item may be larger than ``capacity``.
    """
    items = list(items)
    sources: dict[object, int] = {}
    copies = Counter(group for _, _, group in items)
    groups = {group: i for i, group in enumerate(g for g, n in copies.items() if n > 1)}
    spaces: list[tuple[int, int]] = []
    taken: list[int] = []
    held: list[int] = []
    filled: list[int] = []
    for size, source, group in items:
        places = ((1 << per_source) - 1) << (per_source * sources.setdefault(source, len(sources)))
        own = 1 << groups[group] if group in groups else 0
        at = bisect_left(spaces, (size, -1))
        while at < len(spaces) and (held[spaces[at][1]] & own or taken[spaces[at][1]] & places == places):
            at += 1
        if at < len(spaces):
            space, sequence = spaces.pop(at)
        else:
            space, sequence = capacity, len(taken)
            taken.append(0)
            held.append(0)
            filled.append(0)
        free = places & ~taken[sequence]
        taken[sequence] |= free & -free
        held[sequence] |= own
        yield sequence, filled[sequence], capacity - space
        filled[sequence] += 1
        insort(spaces, (space - size, sequence))


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    per_source: int = 16,
    shard_documents: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Where each document's words go: doc_id, first_word, n_words, sequence_id, position, offset.

    A document longer than ``capacity`` words fills sequences of its own; its last words are packed
    with others. Equal texts are one duplicate group and never share a sequence, nor do more than
    ``per_source`` pieces of one source. Repeated rows are packed as often as they come. Documents
    without words (also NULL) get one row with no sequence. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        count_words(text).alias("size"),
        F.col(source_col).cast("string").alias("source"),
        F.xxhash64(text).alias("duplicates"),
    )
    shards = max(1, -(-docs.count() // shard_documents))
    sizes = sizes.withColumn("shard", F.pmod(F.hash("doc_id", "duplicates"), F.lit(shards)))

    def pack(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        full = shard["size"] // capacity
        whole = shard.loc[shard.index.repeat(full)]
        whole_first = whole.groupby(level=0, sort=False).cumcount() * capacity
        rest = shard.assign(first_word=full * capacity, n_words=shard["size"] % capacity)
        empty = rest[rest["size"] == 0].assign(sequence=None, position=None, offset=None)
        rest = rest[rest["n_words"] > 0].sort_values(["n_words", "doc_id"], ascending=[False, True], kind="stable")
        items = zip(rest["n_words"].tolist(), rest["source"].tolist(), rest["duplicates"].tolist(), strict=True)
        places = list(best_fit(items, capacity, per_source))
        rest = rest.assign(**{c: [p[i] for p in places] for i, c in enumerate(("sequence", "position", "offset"))})
        opened = 1 + max((p[0] for p in places), default=-1)
        whole = whole.assign(
            first_word=whole_first, n_words=capacity, sequence=range(opened, opened + len(whole)), position=0, offset=0
        )
        packed = pd.concat([part for part in (whole, rest, empty) if len(part)])
        prefix = f"{key[0]}-"
        named = packed["sequence"].map(lambda n: None if pd.isna(n) else prefix + str(int(n)))
        columns = ["doc_id", "first_word", "n_words", "sequence_id", "position", "offset"]
        packed = packed.assign(sequence_id=named)[columns]
        return packed.astype({"position": "Int64", "offset": "Int64"})

    schema = f"doc_id {dict(sizes.dtypes)['doc_id']}, first_word long, n_words long, sequence_id string, position long, offset long"
    return sizes.groupBy("shard").applyInPandas(pack, schema)

"""Scoring texts with a byte model by partial matching, and with word frequencies.

Both models count all training documents. The byte model predicts each byte from the longest context
of up to five bytes in which it has seen it. Each longer context leaves the byte to the next shorter one, with an escape
probability, and excludes the bytes that it could have named itself.

What a byte costs depends on it and the five bytes before it only. So the trie of contexts stays a table
over the cluster, of any size, and is joined for the sequences that occur. The most frequent sequences
and words are looked up in fixed-size tables that each task holds; only the others need the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text_block import TextBlock, text_blocks
from fleetlens.sources.locations import staged

#: Bytes of context.
DEPTH = 5
#: Sequences and words that each task can look up by itself, at most. All others are joined.
MAX_COMMON_SEQUENCES = 1 << 20
MAX_COMMON_WORDS = 1 << 19
#: Stands for the end of a text among the words.
END = 0
_FLUSH = 1 << 22


def _sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it as one number, and its text; one zero ends each text.

    Zeros stand before a text, too.
    """
    lengths = np.diff(block.offsets)
    text = np.repeat(np.arange(block.texts), lengths + 1)
    ends = np.cumsum(lengths + 1)
    data = np.zeros(len(text), np.uint64)
    data[np.arange(len(block.data)) + np.repeat(np.arange(block.texts), lengths)] = block.data
    since = np.arange(len(text)) - np.repeat(ends - lengths - 1, lengths + 1)
    sequence = data.copy()
    for back in range(1, DEPTH + 1):
        sequence[back:] |= np.where(since[back:] >= back, data[: len(data) - back], np.uint64(0)) << np.uint64(8 * back)
    return sequence, text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte sequences of DEPTH + 1, summed over parts of the partition."""
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def flush(least: int) -> Iterator[pa.RecordBatch]:
        for is_word, parts in held.items():
            if sum(map(len, parts)) > least:
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                parts.clear()
                kind = pa.array(np.full(len(keys), is_word))
                yield pa.RecordBatch.from_arrays(
                    [kind, pa.array(keys.view(np.int64)), pa.array(counts)], ["is_word", "key", "n"]
                )

    for batch in batches:
        for _, block in text_blocks(batch.column("text"), lower=True):
            held[True] += [block.word_fingerprints(), np.full(block.texts, END, np.uint64)]
            held[False].append(_sequences(block)[0])
            yield from flush(_FLUSH)
    yield from flush(0)


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``limit``, cut between two sizes of ``n``."""
    size = F.floor(F.log2("n") * 8)
    least = total = None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        total = (total or 0) + row["count"]
        if total > limit:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)


def _context(level: Column) -> Column:
    """The last ``level`` bytes before a sequence's last one, under a leading 1 that marks their number."""
    top = F.call_function("shiftleft", F.lit(1).cast("long"), (8 * level).cast("int"))
    return F.shiftright("key", 8).bitwiseAND(top - 1) + top


class HashTable:
    """Values by key, found with a few array look-ups for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(int(2 * len(keys)).bit_length(), 4)
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.float32)
        slot, left = self._first(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = keys[free]  # of several, the last one stays
            self.values[slot[free]] = values[free]
            placed = self.keys[slot[left]] == keys[left]
            self.values[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, and whether it has one."""
        slot = self._first(keys)
        at = self.keys[slot]
        left = np.flatnonzero((at != keys) & (at != -1))
        while len(left):
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            at[left] = self.keys[slot[left]]
            left = left[(at[left] != keys[left]) & (at[left] != -1)]
        found = at == keys
        return np.where(found, self.values[slot], np.float32(0)), found


def context_trie(sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of all contexts of up to DEPTH bytes in the counted sequences (key, n).

    Returns (context, level, symbol, n, chance) of each byte that a context has seen, and (context,
    escape), the log10 factor for leaving the context: its escape probability, over what the next
    shorter one gives to bytes that this one has not seen.
    """
    levels = sequences.select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level"))
    symbol = F.col("key").bitwiseAND(255).alias("symbol")
    seen = levels.groupBy(_context(F.col("level")).alias("context"), "level", symbol).agg(F.sum("n").alias("n"))
    seen = staged(seen, "context_counts")
    totals = seen.groupBy("context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    seen = seen.join(totals, "context").withColumn("chance", F.col("n") / (F.col("total") + F.col("kinds")))
    seen = staged(seen, "context_chances")
    top = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * (F.col("level") - 1))
    shorter = F.when(F.col("level") > 0, F.col("context").bitwiseAND(top - 1) + top)
    lower = seen.select(F.col("context").alias("shorter"), "symbol", F.col("chance").alias("lower"))
    both = seen.withColumn("shorter", shorter).join(lower, ["shorter", "symbol"], "left")
    left = 1 - F.sum(F.coalesce("lower", F.lit(1 / 256)))  # below all contexts, each byte is as likely
    escapes = both.groupBy("context").agg(
        F.log10(F.max("kinds") / (F.max("total") + F.max("kinds")) / F.greatest(left, F.lit(1e-12))).alias("escape")
    )
    return seen.select("context", "level", "symbol", "n", "chance"), staged(escapes, "escapes")


def _whole_sequences(seen: DataFrame) -> DataFrame:
    """(key, n, chance) of the sequences whose last byte the longest context has seen."""
    context = F.call_function("shiftleft", F.col("context") - (1 << 8 * DEPTH), F.lit(8))
    return seen.where(F.col("level") == DEPTH).select(context.bitwiseOR(F.col("symbol")).alias("key"), "n", "chance")


def _costs(keys: DataFrame, seen: DataFrame, escapes: DataFrame) -> DataFrame:
    """(key, cost): the log10 probability of each sequence's last byte after the others."""
    symbol = F.col("key").bitwiseAND(255).alias("symbol")
    asked = staged(keys.distinct().join(_whole_sequences(seen).drop("n"), "key", "left"), "asked_sequences")
    # Only what the longest context has not seen goes down the trie.
    levels = asked.where("chance is null").select("key").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
    levels = levels.select("key", "level", _context(F.col("level")).alias("context"), symbol)
    levels = levels.join(seen.select("context", "symbol", "chance"), ["context", "symbol"], "left").join(escapes, "context", "left")
    # A byte that a context has seen is known to all shorter ones, too.
    unseen = levels.groupBy("key").agg(
        (
            F.coalesce(F.log10(F.max_by("chance", F.when(F.col("chance").isNotNull(), F.col("level")))), F.lit(-np.log10(256)))
            + F.coalesce(F.sum(F.when(F.col("chance").isNull(), F.col("escape"))), F.lit(0.0))
        ).alias("cost")
    )
    return asked.where("chance is not null").select("key", F.log10("chance").alias("cost")).unionByName(unseen)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words, without regard to the case of A to Z, and one end per text. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over them, with a token's count c, all N and the V distinct tokens of
    the training texts; ``score`` is the byte model's log10 probability. NULL counts as empty text.
    Repeated rows each get a row. Without training texts no token is known and each byte has the
    probability 1/256. Words are told apart by 64-bit fingerprints. A text is scored whole, however long.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    counts = training.select(text).mapInArrow(_count, "is_word boolean, key long, n long")
    counts = staged(counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "corpus_counts")
    words = counts.where("is_word").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = _most_frequent(words, MAX_COMMON_WORDS).toArrow().sort_by("key")
    common_keys, common_counts = (common.column(c).to_numpy() for c in ("key", "n"))

    seen, escapes = context_trie(counts.where("not is_word").select("key", "n"))
    frequent = _most_frequent(_whole_sequences(seen), MAX_COMMON_SEQUENCES)
    frequent = frequent.select("key", F.log10("chance").cast("float").alias("cost")).toArrow()
    costs = HashTable(*(frequent.column(c).to_numpy() for c in ("key", "cost")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(common_counts + 1.0), 0)
        keys = np.append(common_keys, np.iinfo(np.int64).max)
        for batch in batches:
            for rows, block in text_blocks(batch.column("text"), lower=True):
                words = np.append(block.word_fingerprints().view(np.int64), np.zeros(block.texts, np.int64))
                owner = np.append(block.word_texts(), np.arange(block.texts))
                at = np.searchsorted(keys[:-1], words)
                known = keys[at] == words
                rare = ~known & (words != END)
                sequence, text = _sequences(block)
                cost, found = costs.find(sequence.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row")[rows],
                        batch.column("doc_id")[rows],
                        pa.array(block.n_words + 1),
                        pa.array(np.bincount(owner[known], minlength=block.texts)),
                        pa.array(np.bincount(owner[known], logs[at[known]], block.texts).astype(float)),
                        pa.array(np.bincount(text, cost, block.texts).astype(float)),
                        _lists(owner[rare], words[rare], block.texts),
                        _lists(text[~found], sequence[~found].view(np.int64), block.texts),
                    ],
                    ["row", "doc_id", "n_tokens", "common", "common_log", "common_cost", "rare", "rare_sequences"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text)
    schema = (
        f"row long, doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, common long, common_log double,"
        " common_cost double, rare array<long>, rare_sequences array<long>"
    )
    scored = staged(rows.mapInArrow(score, schema), "scored_texts")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log"))
    sequences = scored.select("row", F.explode("rare_sequences").alias("key"))
    sequences = sequences.groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
    further = staged(_costs(sequences.select("key"), seen, escapes), "sequence_costs")
    further = sequences.join(further, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("further_cost"))
    known_log = F.col("common_log") + F.coalesce("found_log", F.lit(0))
    return scored.join(rare, "row", "left").join(further, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (known_log - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("common_cost") + F.coalesce("further_cost", F.lit(0.0))).alias("score"),
    )


def _lists(owner: np.ndarray, values: np.ndarray, texts: int) -> pa.ListArray:
    """The values of each text; they come in the order of their texts."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

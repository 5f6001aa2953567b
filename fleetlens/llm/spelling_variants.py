"""Grouping spelling variants: words that differ in one letter, found over a reduced alphabet.

Letters are mapped to a few symbols. A word's neighbourhood, all strings that one edit of its reduced
form gives, is then small enough to write out. Words whose reduced form lies in it are compared on
their original letters. A word's usual form is its most frequent neighbour, if that is much more
frequent, and following usual forms leads to the root of a family of variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bit_filter import mark_members
from fleetlens.llm.text_block import mix
from fleetlens.sources.locations import staged

#: Runs of the letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_BASE = 0x9E3779B97F4A7C15


def lower_ascii(column: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """(word, n) of the words with at least ``min_letters`` letters that come ``min_count`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.char_length("word") >= min_letters).select(lower_ascii(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def reduced_keys(words: pa.Array, symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of each word's reduced form and, if asked, of its neighbours.

    Neighbours are the strings with one symbol replaced or dropped, each once. Strings with a symbol
    more are left out: there, this word is a neighbour of the longer one.
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    sizes = np.fromiter(map(len, words.to_pylist()), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    rows, keys = [], []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        reduced = (letters[starts[own][:, None] + np.arange(size)].astype(np.uint64) * np.uint64(37)) % np.uint64(symbols)
        powers = np.array([pow(_BASE, int(k), 1 << 64) for k in range(size + 1)], np.uint64)
        by_symbol = np.arange(1, symbols + 1, dtype=np.uint64)[:, None] * powers
        terms = by_symbol[reduced, np.arange(size)]
        whole = terms.sum(axis=1, dtype=np.uint64)
        found = [(np.arange(len(own)), whole, size)]
        if neighbours:
            before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
            after = (whole[:, None] - before - terms) * np.uint64(pow(_BASE, -1, 1 << 64))
            for place in range(size):
                for symbol in range(symbols):
                    other = np.flatnonzero(reduced[:, place] != symbol)
                    found.append((other, whole[other] - terms[other, place] + by_symbol[symbol, place], size))
                # Dropping any one of some equal symbols in a row gives the same string.
                first = np.flatnonzero(reduced[:, place] != reduced[:, place - 1]) if place else np.arange(len(own))
                found.append((first, before[first, place] + after[first, place], size - 1))
        for row, key, length in found:
            rows.append(own[row])
            keys.append(mix(key + np.uint64(length)))
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2048):
                part = batch.slice(begin, 2048)
                row, key = reduced_keys(part.column("word"), symbols, neighbours)
                part = part.take(pa.array(row))
                yield part.append_column("key", pa.array(key.view(np.int64)))

    return words.mapInArrow(run, "word string, n long, key long")


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, near, near_n) of all ordered pairs of words that one inserted, dropped or replaced letter parts."""
    reduced = staged(_keyed(words, symbols, neighbours=False), "reduced_words")
    around = mark_members(_keyed(words, symbols, neighbours=True), F.col("key"), reduced, F.col("key"), "met").where("met")
    both = around.drop("met").join(reduced.toDF("near", "near_n", "key"), "key").where("word <> near")
    pairs = both.where(F.levenshtein("word", "near", 1) == 1).drop("key")
    # Of two words of one length each meets the other; of others only the longer one meets the shorter.
    forth = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    back = F.when(F.char_length("word") > F.char_length("near"), back)
    return pairs.select(F.explode(F.array_compact(F.array(forth, back))).alias("side")).select("side.*")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of letters (ASCII and U+00C0 to U+00FF) without regard to the case of A to Z, with at
    least ``min_letters`` letters and ``min_count`` occurrences. Words are near if one inserted, dropped
    or replaced letter parts them. ``form`` is the near word with most occurrences (of equal ones the
    first in code-point order) if it has ``ratio`` times the word's own or more, else NULL, and ``root``
    is the last word that forms lead to from this one. NULL texts have no words; repeated rows count
    each time; a text of any length is read whole. A table without words gives an empty result.
    """
    words = staged(word_counts(docs, text_col, min_letters, min_count), "word_counts")
    # So many symbols that the reduced forms of seven letters tell most words apart.
    symbols = max(4, round(words.count() ** (1 / 6)))
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near"),
        F.max("near_n").alias("near_n"),
    )
    usual = F.col("near_n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    found = staged(found, "usual_forms")
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form. Each round doubles the steps that a row has gone."""
    links = staged(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.toDF("root", "further")
        further = F.coalesce("further", "root").alias("root")
        moved = links.join(onward, "root", "left").select("word", further, F.col("further").isNotNull().alias("moved"))
        moved = staged(moved, "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links

"""Language identification by cross-parsing.

For each language, a suffix automaton recognises every substring of some labelled text. A document is
cut into phrases, each the longest match from where the last one ended. The more its language is that
of the labelled text, the longer the matches and the fewer the phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import automaton
from fleetlens.llm.samples import sample_by_label
from fleetlens.llm.text_block import BLOCK_BYTES, byte_arrays

UNDETERMINED = "und"
#: Labelled text per language: so many passages of so many characters from as many documents.
PASSAGES, PASSAGE_CHARS = 80, 200


def letters(text: Column) -> Column:
    """Lower-case words of letters, with one space between them; empty for NULL."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows exactly the substrings of ``text``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        current = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = current
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                target = copy
            link[current] = target
        last = current
    return following


class CrossParser:
    """Counts the phrases of texts against one labelled text."""

    def __init__(self, text: bytes, codes: np.ndarray):
        symbols = int(codes.max()) + 1
        moves = suffix_automaton(text)
        state = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        symbol = codes[np.array([s for m in moves for s in m], np.int64)]
        known = np.zeros((len(moves), symbols), bool)
        known[state, symbol] = True
        # Where a match cannot go on, a phrase ends and the next one begins with this symbol. A symbol
        # that the labelled text lacks is a phrase of its own.
        table = np.zeros((len(moves), symbols), np.int32)
        table[state, symbol] = np.array([t for m in moves for t in m.values()], np.int32) * symbols
        self.following = np.where(known, table, table[0]).ravel()
        ended = (~known).astype(np.uint8) + ~known[0]
        ended[0] = ~known[0]
        self.ended = ended.ravel()
        self.phrase_bits = float(np.log2(max(len(text), 2)))

    def phrases(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pieces = -(-np.diff(offsets) // automaton.PIECE)
        return automaton.run(self.following, self.ended, symbols, offsets) + pieces


def fit_parsers(labelled: DataFrame, lang_col: str, id_col: str, text_col: str) -> tuple[list[str], np.ndarray, list[CrossParser]]:
    """A parser per language, from a bounded sample of passages of the labelled rows."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = sample_by_label(rows.select(lang_col, id_col, text_col), lang_col, id_col, PASSAGES)
    text = letters(F.col(text_col))
    start = 1 + F.pmod(F.xxhash64(id_col), F.greatest(F.lit(1), F.length(text) - PASSAGE_CHARS))
    passages: dict[str, list[str]] = {}
    for lang, passage in rows.select(lang_col, F.substr(text, start.cast("int"), F.lit(PASSAGE_CHARS))).orderBy(id_col).collect():
        passages.setdefault(lang, []).append(passage)
    texts = {lang: " ".join(found[: 2 * PASSAGES]).encode() for lang, found in sorted(passages.items())}
    codes = np.zeros(256, np.int32)
    seen = sorted(set(b"".join(texts.values())))
    codes[seen] = np.arange(1, len(seen) + 1)
    return list(texts), codes, [CrossParser(text, codes) for text in texts.values()]


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    with_row: bool = False,
) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, learned from ``labelled``.

    ``with_row`` adds the document's own row as column ``row``, which saves a join.

    The language whose text takes the fewest phrases, weighted by the bits that point to a phrase,
    wins; ties go to the first in alphabetical order. ``score`` (0 to 1) tells how far ahead it is of
    the others. A text that is NULL or has no letters is ``und`` with score 0, as are all texts when
    nothing is labelled. Repeated rows each get a row, and an empty table gives an empty result.
    """
    languages, codes, parsers = fit_parsers(labelled, lang_col, id_col, text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = byte_arrays(batch.column("text"))
            begin = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + 4 * BLOCK_BYTES, "right")) - 1)
                own = offsets[begin : end + 1] - offsets[begin]
                symbols = codes[data[offsets[begin] : offsets[end]]]
                costs = np.array([p.phrases(symbols, own) * p.phrase_bits for p in parsers]).reshape(-1, end - begin)
                best = np.full(end - begin, len(languages))
                score = np.zeros(end - begin)
                if languages:
                    filled = np.diff(own) > 0
                    best = np.where(filled, costs.argmin(axis=0), best)
                    behind = (costs - costs.min(axis=0)) / parsers[0].phrase_bits
                    score = np.where(filled, 1 / np.exp(-behind).sum(axis=0), 0)
                ids = batch.column("doc_id").slice(begin, end - begin)
                columns = [ids, pa.array(names[best], pa.string()), pa.array(score)]
                columns += [batch.column("row").slice(begin, end - begin)] if with_row else []
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                begin = end

    own_row = [F.struct(*[docs[name] for name in docs.columns]).alias("row")] if with_row else []
    rows = docs.select(F.col(id_col).alias("doc_id"), letters(F.col(text_col)).alias("text"), *own_row)
    schema = T.StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    if with_row:
        schema.add(rows.schema["row"])
    return rows.mapInArrow(predict, schema)

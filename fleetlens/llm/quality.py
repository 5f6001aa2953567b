"""Quality rules learned as a decision list.

Sequential covering learns one rule at a time from labelled documents: a rule grows by the threshold
that best separates the bad documents it covers from the good ones, is pruned against rows held back
for that, and the documents it covers are set aside before the next rule. The list stays readable and
is applied as one conditional expression in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.samples import sample_by_label
from fleetlens.llm.text_block import keyed, text_blocks
from fleetlens.sources.locations import staged

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_digits", "n_capitals", "n_stops")
#: Labelled rows of each class that the rules are learned from, at most about.
SAMPLE_ROWS = 10_000
MAX_RULES, MAX_CONDITIONS, MIN_COVERED, MIN_PRECISION = 8, 3, 12, 0.95


def _marks(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters)] = True
    return marks


_MARKED = {
    "n_symbols": _marks(SYMBOLS),
    "n_digits": _marks(b"0123456789"),
    "n_capitals": _marks(bytes(range(65, 91))),
    "n_stops": _marks(b".!?"),
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it comes more than once, and whether it came before."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order], again[order] = same[1:] | same[:-1], same[:-1]
    return often, again


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in text_blocks(batch.column("text")):
            first_bytes = (block.data & 0xC0) != 0x80
            counts = {name: block.count_bytes(marks[block.data]) for name, marks in _MARKED.items()}
            counts["n_words"] = block.n_words
            counts["word_chars"] = block.count_bytes(block.inside & first_bytes)

            # Lines with a word: from a text's start or a line break to the next.
            breaks = np.flatnonzero(block.data == 10)
            start = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
            end = np.sort(np.concatenate([breaks, block.offsets[1:]]))
            filled = np.searchsorted(block.start, end) > np.searchsorted(block.start, start)
            start, end = start[filled], end[filled]
            line_text = np.searchsorted(block.offsets, start, side="right") - 1
            _, again = _repeats(keyed(line_text, block.fingerprints(start, end)))
            counts["n_dup_lines"] = np.bincount(line_text[again], minlength=block.texts)

            text, first, windows = block.windows(WINDOW_WORDS)
            often, _ = _repeats(keyed(text, windows))
            edges = np.zeros(len(block.start) + WINDOW_WORDS + 1, np.int64)
            np.add.at(edges, first[often], 1)
            np.add.at(edges, first[often] + WINDOW_WORDS, -1)
            covered = np.cumsum(edges)[: len(block.start)] > 0
            counts["n_repeat_words"] = np.bincount(block.word_texts()[covered], minlength=block.texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS]
            )


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and COUNTS, all taken over the whole text; NULL counts as empty.

    ``word_chars`` counts characters in words, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` words in five-word windows that the text holds at least twice.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(_measure, f"doc_id {dict(rows.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in COUNTS))


def traits() -> dict[str, Column]:
    """What the rules may test: the text's length and shares that do not depend on it."""
    words, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "digit_share": F.col("n_digits") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "stops_per_word": F.col("n_stops") / words,
    }


@dataclass(frozen=True)
class Condition:
    trait: int
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, self.trait]
        return column > self.threshold if self.above else column <= self.threshold


def _covered(rule: list[Condition], values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), bool)


def _precision(rule: list[Condition], values: np.ndarray, bad: np.ndarray, worth: np.ndarray) -> float:
    covered = _covered(rule, values)
    return (worth[covered & bad].sum() + 1) / (worth[covered].sum() + 2)


def _grow(values: np.ndarray, bad: np.ndarray, worth: np.ndarray) -> list[Condition]:
    def bad_share(rows: np.ndarray) -> float:
        return worth[rows & bad].sum() / worth[rows].sum()

    rule: list[Condition] = []
    inside = np.ones(len(values), bool)
    while len(rule) < MAX_CONDITIONS and not bad[inside].all():
        before, best = np.log2(bad_share(inside)), (0.0, None)
        for trait in range(values.shape[1]):
            seen = np.unique(np.quantile(values[inside, trait], np.linspace(0, 1, 65), method="lower"))
            for threshold in (seen[1:] + seen[:-1]) / 2:
                for above in (True, False):
                    condition = Condition(trait, above, float(threshold))
                    held = inside & condition.holds(values)
                    found = bad[held].sum()
                    if found >= MIN_COVERED:
                        best = max(best, (found * (np.log2(bad_share(held)) - before), condition), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: np.ndarray, bad: np.ndarray, worth: np.ndarray) -> list[list[Condition]]:
    """Rules that reject documents, in the order found; none if nothing separates the classes well.

    Each row counts as ``worth`` rows, so that a sample with more of one class gives true precisions.
    """
    held_back = np.arange(len(values)) % 3 == 0
    rules: list[list[Condition]] = []
    left = np.ones(len(values), bool)
    while len(rules) < MAX_RULES and bad[left & ~held_back].sum() >= MIN_COVERED:
        grown, check = ((values[rows], bad[rows], worth[rows]) for rows in (left & ~held_back, left & held_back))
        rule = _grow(*grown)
        while len(rule) > 1 and _precision(rule[:-1], *check) >= _precision(rule, *check):
            rule = rule[:-1]
        if not rule or _precision(rule, values[left], bad[left], worth[left]) < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, values)
    return rules


def as_expression(rules: list[list[Condition]]) -> Column:
    """The decision list as a column: false where a rule rejects the document, true otherwise."""
    columns = list(traits().values())
    verdict = F
    for rule in rules:
        tests = [columns[c.trait] > c.threshold if c.above else columns[c.trait] <= c.threshold for c in rule]
        together = tests[0]
        for test in tests[1:]:
            together &= test
        verdict = verdict.when(together, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """One row per document: doc_id, COUNTS, base_failed and kept.

    Documents of fewer than 10 words, or with more than a fifth of their words in repeated windows,
    fail the base rules. The others are kept unless a rule learned from ``labels`` (0 is bad) rejects
    them; without labels all are kept. Repeated rows each get a row.
    """
    measured = staged(measure_texts(docs, id_col, text_col), "text_counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    sample = sample_by_label(known, "label", "doc_id", SAMPLE_ROWS, weight="worth")
    rows = measured.where(~failed).join(sample, "doc_id")
    rows = rows.select("doc_id", "label", "worth", *(c.alias(n) for n, c in traits().items()))
    learned = rows.orderBy("doc_id").toPandas()
    values, worth = learned[list(traits())].to_numpy(float), learned["worth"].to_numpy(float)
    rules = learn_rules(values, learned["label"].to_numpy() == 0, worth)
    return measured.select("*", failed.alias("base_failed"), (~failed & as_expression(rules)).alias("kept"))

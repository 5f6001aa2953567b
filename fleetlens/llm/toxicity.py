"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: offences, which are word beginnings that labelled toxic texts have and others
lack, and a few listed words for threats, targets, negation and reported speech. A clause's symbols go
through a chain of weighted transducers, composed into one machine, in which each reads what the one
before it wrote: the first lowers the weight of hostile words that are only reported, the next of those
that are denied, and the last joins what is left into an insult, a slight or a threat. An insult aimed
at someone weighs more than the same one denied or reported, and that more than an offensive word alone.
A document's score adds up its clauses' weights by kind, with factors learned from the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.samples import sample_by_label
from fleetlens.llm.text_block import TextBlock, mix, text_blocks
from fleetlens.sources.locations import staged

#: Words of each idea in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy beat shoot burn töten schlagen tuer frapper matar golpear",
    "target": "you your yourself du dich dein ihr tu toi vous votre tú usted ustedes",
    "negation": "not never no isn't nicht kein nie pas jamais nunca jamás",
    "report": "said says wrote quoted sagte schrieb dit écrit dijo escribió",
}
#: Words that hardly any other text has, and those that some have.
OFFENCE, SLIGHT = "offence", "slight"
SYMBOLS = (OFFENCE, SLIGHT, *WORDS)
#: Symbols that only shape what a clause says about others.
ROLES = [SYMBOLS.index(symbol) for symbol in ("target", "negation", "report")]
#: Read after a clause's last word.
END = "end"
#: Lengths of the word beginnings that may be offences, in bytes; a shorter word counts as a whole.
BEGINNINGS = range(3, 10)
#: Labelled documents of each class to learn from, at most about. They bound the number of offences, too.
SAMPLE_ROWS = 4000
#: Documents that agree in one of so many minimum hashes count as copies in the sample.
MIN_HASHES = 4
#: The share of toxic ones among the documents that have an offence or a slight, and how sure that is:
#: chance gives less than one such word among 2 ** EVIDENCE_BITS.
OFFENCE_PRECISION, SLIGHT_PRECISION, EVIDENCE_BITS = 0.95, 0.6, 24

_GAPS = np.ones(256, bool)
_GAPS[[39, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CLAUSE_ENDS = np.zeros(256, bool)
_CLAUSE_ENDS[list(b".!?;:\n")] = True

#: What a clause can be, and how much an aimed, a denied and a reported one weigh beside an offensive
#: word alone.
KINDS = ("offensive", "slighting", "threatening")
AIMED, DENIED, REPORTED = 4.0, 0.5, 0.5

#: A weighted transducer: from (state, symbol) to (next state, symbol written or None, weight). Where it
#: names no step, it stays and writes what it read, with weight 1. Each begins in state 0.
Transducer = dict[tuple[int, str], tuple[int, str | None, float]]


def weaken_after(trigger: str, weight: float) -> Transducer:
    """Takes out ``trigger``; a clause whose first hostile word comes after it gets ``weight``."""
    steps: Transducer = {(state, trigger): (max(state, 1), None, 1.0) for state in range(3)}
    for word in (OFFENCE, SLIGHT, "threat"):
        steps |= {(0, word): (2, word, 1.0), (1, word): (2, word, weight)}
    return steps


def join_clause() -> Transducer:
    """Remembers which symbols a clause has, and writes its kind at the end."""
    bits = {OFFENCE: 1, SLIGHT: 2, "threat": 4, "target": 8}
    steps: Transducer = {}
    for seen in range(16):
        steps |= {(seen, symbol): (seen | bit, None, 1.0) for symbol, bit in bits.items()}
        has = {symbol: bool(seen & bit) for symbol, bit in bits.items()}
        aimed = AIMED if has["target"] else 1.0
        if has[OFFENCE]:
            steps[seen, END] = 0, "offensive", aimed
        elif has["threat"] and has["target"]:
            steps[seen, END] = 0, "threatening", aimed
        else:
            steps[seen, END] = 0, "slighting" if has[SLIGHT] else None, aimed
    return steps


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what ``second`` makes of what ``first`` writes."""
    numbers, steps = {(0, 0): 0}, {}
    todo = [(0, 0)]
    while todo:
        pair = todo.pop()
        for symbol in (*SYMBOLS, END):
            ours, passed, weight = first.get((pair[0], symbol), (pair[0], symbol, 1.0))
            theirs, written = pair[1], None
            if passed is not None:
                theirs, written, factor = second.get((theirs, passed), (theirs, passed, 1.0))
                weight *= factor
            following = ours, theirs
            if following not in numbers:
                numbers[following] = len(numbers)
                todo.append(following)
            steps[numbers[pair], symbol] = numbers[following], written, weight
    return steps


GRAMMAR = compose(compose(weaken_after("report", REPORTED), weaken_after("negation", DENIED)), join_clause())


def read_clause(symbols: list[str]) -> tuple[str | None, float]:
    """The kind of a clause with these symbols, if it has one, and its weight."""
    state, kind, total = 0, None, 1.0
    for symbol in (*symbols, END):
        state, kind, weight = GRAMMAR[state, symbol]
        total *= weight
    return kind, total


def _beginnings(block: TextBlock) -> Iterator[np.ndarray]:
    for length in BEGINNINGS:
        yield block.fingerprints(block.start, np.minimum(block.start + length, block.end)).view(np.int64)


def _in_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest of each text's shingles under MIN_HASHES hash functions."""
    for batch in batches:
        least = [np.zeros(0, np.int64)] * MIN_HASHES
        for rows, block in text_blocks(batch.column("text"), lower=True):
            text, _, windows = block.windows(5)
            for i in range(MIN_HASHES):
                own = mix(np.arange(block.texts, dtype=np.uint64))  # texts without words have no copies
                hashes = mix(windows + np.uint64(i + 1))
                filled, starts = np.unique(text, return_index=True)
                if len(filled):
                    own[filled] = np.minimum.reduceat(hashes, starts)
                least[i] = np.append(least[i], own.view(np.int64))
        for i, column in enumerate(least):
            batch = batch.append_column(f"least_{i}", pa.array(column))
        yield batch


def _without_copies(rows: DataFrame) -> DataFrame:
    """Drop rows whose text is probably a near copy of another's, so that copies don't count as evidence."""
    names = [f"least_{i}" for i in range(MIN_HASHES)]
    types = [f"{name} {kind}" for name, kind in rows.dtypes] + [f"{name} long" for name in names]
    hashed = staged(rows.mapInArrow(_least_shingles, ", ".join(types)), "toxic_sample_hashes")
    for name in names:
        first = hashed.groupBy(name).agg(F.min("doc_id").alias("first"))
        hashed = hashed.join(first, name).where(F.col("doc_id") == F.col("first")).drop("first")
    return hashed.select(rows.columns)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word beginning is, block by block."""
    for batch in batches:
        labels = batch.column("toxic").to_numpy(zero_copy_only=False)
        for rows, block in text_blocks(batch.column("text"), lower=True, gaps=_GAPS):
            text, toxic = block.word_texts(), labels[rows]
            found = [np.unique(np.stack([text, keys]), axis=1) for keys in _beginnings(block)]
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            keys, place = np.unique(pairs[1], return_inverse=True)
            bad = np.bincount(place, toxic[pairs[0]], minlength=len(keys)).astype(np.int64)
            count = np.bincount(place, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bad), pa.array(count)], ["key", "bad", "n"])


def _clauses(offences: np.ndarray, slights: np.ndarray):
    listed = {}
    for symbol, words in WORDS.items():
        for word in words.split():
            data = np.frombuffer(word.encode(), np.uint8)
            key = TextBlock(data, np.array([0, len(data)]), gaps=np.zeros(256, bool)).word_fingerprints()
            listed[int(key.view(np.int64)[0])] = SYMBOLS.index(symbol)
    listed_keys = np.array(sorted(listed))
    listed_symbols = np.array([listed[k] for k in sorted(listed)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text"), lower=True, gaps=_GAPS):
                meant = np.full(len(block.start), -1)
                words = block.word_fingerprints().view(np.int64)
                named = _in_sorted(words, listed_keys)
                meant[named] = listed_symbols[np.searchsorted(listed_keys, words[named])]
                symbol = meant.copy()
                beginnings = list(_beginnings(block))
                for members, name in ((slights, SLIGHT), (offences, OFFENCE)):
                    for keys in beginnings:
                        symbol[_in_sorted(keys, members)] = SYMBOLS.index(name)
                role = np.isin(meant, ROLES)  # "you" stays a target, whatever the labels say
                symbol[role] = meant[role]
                # Clauses end at stops and with their text.
                text = block.word_texts()
                clause = np.cumsum(_CLAUSE_ENDS[block.data])[block.start] + text if len(text) else text
                at = np.flatnonzero(symbol >= 0)
                counts = np.zeros((block.texts, len(KINDS)))
                for part in np.split(at, np.flatnonzero(np.diff(clause[at])) + 1) if len(at) else []:
                    if len(part) > 1 or symbol[part[0]] <= 1:
                        kind, weight = read_clause([SYMBOLS[s] for s in symbol[part]])
                        if kind:
                            counts[text[part[0]], KINDS.index(kind)] += weight
                columns = [pa.array(counts[:, i]) for i in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *columns], ["doc_id", *KINDS])

    return read


def fit_weights(counts: np.ndarray, toxic: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Logistic weights of an offset and the logarithms of the counts, by Newton's method.

    Each row counts as ``worth`` rows.
    """
    inputs = np.hstack([np.ones((len(counts), 1)), np.log1p(counts)])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (worth * (toxic - chance)) - 0.1 * weights
        curve = (inputs * (worth * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the summed weight of its clauses of each of KINDS, and score (0 to 1).

    ``labels`` has the columns ``id_col`` and ``toxic`` (1 or 0) of the documents to learn from.
    NULL counts as empty text. Without labelled documents each score is 0.5. Repeated rows each get
    a row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col("toxic").cast("double").alias("toxic")).where("toxic in (0, 1)")
    sample = sample_by_label(known, "toxic", "doc_id", SAMPLE_ROWS, weight="worth")
    # A few thousand ids, so the texts stay where they are read.
    labelled = staged(rows.join(F.broadcast(sample), "doc_id"), "toxic_sample")
    labelled = staged(_without_copies(labelled), "toxic_sample")
    found = labelled.select("text", "toxic").mapInArrow(_candidates, "key long, bad long, n long")
    found = found.groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    toxic, everything, toxic_worth, clean_worth = labelled.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)),
        F.count(F.lit(1)),
        *(F.coalesce(F.max(F.when(F.col("toxic") == label, F.col("worth"))), F.lit(1.0)) for label in (1, 0)),
    ).first()
    least = EVIDENCE_BITS / math.log2((everything + 1) / (toxic + 0.5))
    # The sample may hold more of one class than the labels do; precision is that among all labels.
    bad_worth = toxic_worth * F.col("bad")
    found = found.withColumn("precision", bad_worth / (bad_worth + clean_worth * (F.col("n") - F.col("bad"))))
    found = found.where((F.col("bad") >= least) & (F.col("precision") >= SLIGHT_PRECISION))
    found = found.toPandas().sort_values("key")
    sure = found["precision"] >= OFFENCE_PRECISION
    read = _clauses(*(found["key"][chosen].to_numpy(np.int64) for chosen in (sure, ~sure)))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, " + ", ".join(f"{kind} double" for kind in KINDS)
    learned = labelled.select("doc_id", "text").mapInArrow(read, schema).join(F.broadcast(sample), "doc_id").toPandas()
    toxic, worth = (learned[name].to_numpy(float) for name in ("toxic", "worth"))
    weights = fit_weights(learned[list(KINDS)].to_numpy(float), toxic, worth).tolist()
    total = F.lit(weights[0])
    for weight, kind in zip(weights[1:], KINDS, strict=True):
        total += weight * F.log1p(kind)
    return rows.mapInArrow(read, schema).withColumn("score", 1 / (1 + F.exp(-total)))

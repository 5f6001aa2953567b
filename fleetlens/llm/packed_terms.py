"""Counting terms as packed numbers.

A term of up to eight bytes is one 64-bit number and one of up to sixteen is two, with the first byte on
top, so that numbers sort as the terms do. They are sorted digit by digit and counted as runs. Longer
terms are rare; those of each length are sorted as byte strings. No Python code runs per term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlens.llm.text_block import TextBlock

#: Bytes between terms: all of ASCII but letters.
GAPS = np.ones(256, bool)
GAPS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_WORD = 8


def _radix_order(numbers: list[np.ndarray]) -> np.ndarray:
    """The order of rows by the first array, then the next, and so on; equal rows keep their order."""
    order = np.arange(len(numbers[0]))
    for column in reversed(numbers):
        most = int(column.max(initial=0))
        for shift in range(0, max(most.bit_length(), 1), 16):
            digit = ((column >> column.dtype.type(shift)) & column.dtype.type(0xFFFF)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]  # counts and deals 16-bit numbers
    return order


def _packed(padded: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` bytes from each ``start`` as numbers, filled up with zeros; none beyond eight."""
    words = np.ndarray(len(padded) - _WORD, ">u8", padded, strides=(1,))[start].astype(np.uint64)
    unused = (8 * (_WORD - np.clip(size, 0, _WORD))).astype(np.uint64)
    return np.where(size > 0, (words >> (unused & np.uint64(63))) << (unused & np.uint64(63)), np.uint64(0))


class TermCounter:
    """Counts how often terms come and in how many documents, per group of documents."""

    def __init__(self):
        self.parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        self.held = self.documents = 0

    def add(self, block: TextBlock, groups: np.ndarray) -> None:
        """Take the terms of the block's texts; ``groups`` numbers each text's group."""
        size, owner = block.end - block.start, block.word_texts()
        padded = np.append(block.data, np.zeros(2 * _WORD + 1, np.uint8))
        for kind in np.unique(np.where(size <= 2 * _WORD, -(-size // _WORD), size)):
            # 1 and 2 are numbers of packed words, larger kinds are lengths.
            own = (size > _WORD * (kind - 1)) & (size <= _WORD * kind) if kind <= 2 else size == kind
            at = block.start[own]
            if kind <= 2:
                terms = [_packed(padded, at + _WORD * k, size[own] - _WORD * k) for k in range(kind)]
            else:
                terms = [block.data[at[:, None] + np.arange(kind)].view(f"S{kind}").ravel()]
            document = owner[own]
            self.parts.setdefault(int(kind), []).append((*terms, groups[document].astype(np.uint32), document + self.documents))
        self.held += len(size)
        self.documents += block.texts

    def flush(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """(groups, terms, occurrences, documents) of all held terms; then start anew."""
        for kind, parts in self.parts.items():
            *terms, group, document = (np.concatenate(column) for column in zip(*parts, strict=True))
            if kind <= 2:
                order = _radix_order([*terms, group])
            else:
                order = _radix_order([group])
                order = order[np.argsort(terms[0][order], kind="stable")]
            *terms, group, document = (column[order] for column in (*terms, group, document))
            new = np.ones(len(group), bool)
            new[1:] = np.any([column[1:] != column[:-1] for column in (*terms, group)], axis=0)
            starts = np.flatnonzero(new)
            new[1:] |= document[1:] != document[:-1]
            if kind <= 2:
                names = np.stack([t[starts] for t in terms], axis=1).astype(">u8").view(f"S{_WORD * kind}").ravel()
            else:
                names = terms[0][starts]
            texts = pa.array(names, pa.binary()).cast(pa.string())
            yield group[starts], texts, np.diff(np.append(starts, len(group))), np.add.reduceat(new.astype(np.int64), starts)
        self.parts, self.held, self.documents = {}, 0, 0

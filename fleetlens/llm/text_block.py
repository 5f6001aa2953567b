"""Words, lines and fingerprints of many UTF-8 texts at once, as NumPy arrays.

The Arrow-batched operators of this package share this view of a batch: it keeps the texts as one
byte array and finds all word boundaries and fingerprints with whole-array steps, so no Python code
runs per word. Words are maximal runs of bytes other than ASCII white space. Fingerprints are
64-bit polynomial hashes; two different words or windows share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes, which bounds a task's memory. A longer
#: text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Texts per block at most, so that a text's number fits beside a 52-bit fingerprint.
BLOCK_TEXTS = 1 << 12

#: The bytes between words.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1B54A32D192ED03)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= length:
            size = max(length + 1, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


class TextBlock:
    """Some texts, one after the other in ``data``; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = WHITE):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.texts = len(offsets) - 1
        white = gaps[self.data]
        inside = ~white
        filled = offsets[1:] > offsets[:-1]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= white[:-1]
        ends[:-1] &= white[1:]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[first], ends[last] = inside[first], inside[last]
        self.inside = inside
        #: Byte positions of each word, and the words of text i as first_word[i]:first_word[i + 1].
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.start, offsets)
        self.n_words = np.diff(self.first_word)
        self._sums: np.ndarray | None = None

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte ranges ``start:end``."""
        up, down = _Powers.of(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))

    def word_fingerprints(self) -> np.ndarray:
        return self.fingerprints(self.start, self.end)

    def word_texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(self.texts), self.n_words)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, first word and fingerprint of each window of ``width`` words.

        A text with fewer words, but at least one, has one window: all its words.
        """
        count = np.where(self.n_words > 0, np.maximum(self.n_words - width + 1, 1), 0)
        text = np.repeat(np.arange(self.texts), count)
        first = self.first_word[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        size = np.minimum(self.n_words, width)[text]
        words = np.append(self.word_fingerprints(), np.zeros(width, np.uint64))
        total, factor = size.astype(np.uint64), np.uint64(1)
        for k in range(width):
            with np.errstate(over="ignore"):
                factor = factor * _STEP
            total += np.where(k < size, words[first + k] * factor, np.uint64(0))
        return text, first, mix(total)

    def count_bytes(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def keyed(text: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """A text's number within its block and 52 bits of a fingerprint, as one sortable value."""
    return (text.astype(np.uint64) << np.uint64(52)) | (fingerprints >> np.uint64(12))


def text_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(52)).astype(np.int64)


def byte_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string or binary column without NULLs."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def text_blocks(column: pa.Array, lower: bool = False, gaps: np.ndarray = WHITE) -> Iterator[tuple[slice, TextBlock]]:
    """The texts of a column block by block, each with the rows that it covers."""
    if not len(column):
        return
    data, offsets = byte_arrays(column)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), begin + BLOCK_TEXTS, len(column))
        own = offsets[begin : end + 1]
        yield slice(begin, end), TextBlock(data[own[0] : own[-1]], own - own[0], lower, gaps)
        begin = end

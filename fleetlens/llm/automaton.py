"""Running a finite-state machine with a dense table over many texts at once.

All texts advance together, one symbol per step, so each step is a handful of NumPy gathers over
thousands of positions. Texts are cut into pieces of bounded length to keep the steps wide; a piece
can start a few symbols early to reach the state that the machine would have had there.
"""

from __future__ import annotations

import numpy as np

#: Symbols per piece.
PIECE = 512


def run(
    following: np.ndarray, values: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, lead: int = 0
) -> np.ndarray:
    """Sum of the machine's outputs over each text.

    ``following`` and ``values`` hold, at ``state * alphabet + symbol``, the next state already
    multiplied by the alphabet's size, and the output. ``symbols`` holds the texts one after the
    other; state 0 starts each text. ``lead`` is the number of symbols after which the state no
    longer depends on where a piece began; with 0, each piece starts in state 0.
    """
    lengths = np.diff(offsets)
    pieces = -(-lengths // PIECE)
    text = np.repeat(np.arange(len(lengths)), pieces)
    begin = offsets[:-1][text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(PIECE, offsets[1:][text] - begin)
    order = np.argsort(-size, kind="stable")
    text, begin, size = text[order], begin[order], size[order]
    state = np.zeros(len(text), following.dtype)
    for back in range(lead, 0, -1):
        inside = begin - back >= offsets[:-1][text]
        at = state + symbols[np.maximum(begin - back, 0)]
        state = np.where(inside, following[at], state)
    total = np.zeros(len(text))
    active = np.searchsorted(-size, -np.arange(PIECE), side="left")
    for step in range(int(size[0]) if len(size) else 0):
        n = active[step]
        at = state[:n] + symbols[begin[:n] + step]
        total[:n] += values[at]
        state[:n] = following[at]
    return np.bincount(text, weights=total, minlength=len(lengths))

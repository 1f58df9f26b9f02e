"""Hashes of the words of a text, computed for whole texts at once with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; letters A-Z count as lower case where asked for.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240229))
_SPAN = 1 << 16
#: A random 64-bit number per byte value and per position in a word.
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _RNG.integers(1, 1 << 63, _SPAN, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of the whole text, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if lower:
        data = _LOWER[data]
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0] : ends[-1]]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return mixed(np.add.reduceat(_BYTES[data] * _PLACES[place & (_SPAN - 1)], starts))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` words; with fewer words, one for the whole sequence."""
    if not len(words):
        return words
    size, short = min(size, len(words)), len(words) < size
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64) + np.uint64(size if short else 0)
    for k in range(size):
        total += words[k : k + n] * _PLACES[k]
    return mixed(total)

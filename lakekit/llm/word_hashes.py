"""Hashes of the words of many texts at once, computed with numpy on the bytes of an Arrow column.

Words are runs of bytes other than the space and \\t \\n \\v \\f \\r, with A-Z in lower case.  Equal words have
equal 64-bit hashes in every process; the chance that two different words share one is about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end of the last; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, separates: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where the words of each text start, with their end.

    ``separates`` tells for each byte whether it stands between words.
    """
    data, texts = text_bytes(column)
    inside = ~separates[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = texts[:-1][texts[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(begins[at])  # word starts, counted in bytes of words
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    sizes = np.diff(np.append(begins, len(at)))
    power = np.full(int(sizes.max()), _STEP)
    power[0] = 1
    power = np.cumprod(power)
    place = np.arange(len(at)) - np.repeat(begins, sizes)
    hashes = mix(np.add.reduceat(_VALUE[data[at]] * power[place], begins))
    return hashes, np.searchsorted(at[begins], texts)

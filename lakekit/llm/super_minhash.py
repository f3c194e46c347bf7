"""SuperMinHash signatures of many sets at once.

Every element draws the places of a signature in a random order of its own, and the n-th place drawn
gets a value between n and n + 1; a place keeps its smallest value.  Ranks of one element are thus all
different, which lowers the variance against independent hashes, and a set is done as soon as all
places are filled, since later ranks only bring larger values.
"""

from __future__ import annotations

import numpy as np

from lakekit.llm.word_hashes import mix

PLACES = 128
_FRACTION_BITS = 24
_GAMMA = 0x9E3779B97F4A7C15


def signatures(elements: np.ndarray, starts: np.ndarray, places: int = PLACES) -> np.ndarray:
    """One row of ``places`` 32-bit values for each set; an empty set has the largest value everywhere.

    elements: 64-bit hashes, those of each set distinct; starts: where each set starts, with the end.
    """
    sets = len(starts) - 1
    found = np.full(sets * places, 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(sets), np.diff(starts))
    order = None
    for rank in range(places):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((rank + 1) * _GAMMA & 0xFFFFFFFFFFFFFFFF))
        value = (draw >> np.uint64(64 - _FRACTION_BITS)).astype(np.uint32) | np.uint32(rank << _FRACTION_BITS)
        drawn = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = drawn
        else:
            rows = np.arange(len(elements))
            place = order[rows, drawn]
            order[rows, drawn] = order[:, rank]
        np.minimum.at(found, owner * places + place, value)
        unfilled = (found.reshape(sets, places) == 0xFFFFFFFF).any(axis=1)
        going = unfilled[owner]
        elements, owner = elements[going], owner[going]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), drawn[going]] = 0
        else:
            order = order[going]
    return found.reshape(sets, places)

"""Anchors: places of a text chosen by its content alone.

Any two equal stretches of ``SPAN`` bytes hold an anchor at the same distance
from their start, so comparing what surrounds equal anchors finds every
repeat. About one byte in 75 is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from statline.llm.buffers import mix, powers

SPAN = 200
GRAM = 50
WIDTH = SPAN - GRAM + 1


def _slide(values: np.ndarray, pick) -> np.ndarray:
    """Smallest or largest value of each run of ``WIDTH`` values."""
    reach = 1
    while 2 * reach <= WIDTH:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = WIDTH - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in texts ``[start, end)`` of a buffer, their text's
    position and the hash of the ``GRAM`` bytes that begin there."""
    none = np.zeros(0, np.int64)
    if len(buffer) < SPAN:
        return none, none, none.astype(np.uint64)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((buffer + np.uint64(1)) * powers(len(buffer)), out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(len(buffer) - GRAM + 1, inverse=True))
    least = _slide(grams, np.minimum)
    whole = np.zeros(len(buffer) + 1, np.int64)  # stretches that lie within one text
    long = ends - starts >= SPAN
    np.add.at(whole, starts[long], 1)
    np.add.at(whole, ends[long] - SPAN + 1, -1)
    least[np.cumsum(whole)[: len(least)] == 0] = 0
    pad = np.zeros(WIDTH - 1, np.uint64)
    places = np.flatnonzero((_slide(np.concatenate([pad, least, pad]), np.maximum) == grams) & (grams > 0))
    return places, np.searchsorted(starts, places, side="right") - 1, grams[places]


def span_digests(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Two independent rolling hashes of each span."""
    for shift in (0, 1):
        sums = np.zeros(len(buffer) + 1, np.uint64)
        values = buffer.astype(np.uint64)
        if shift:
            values = mix(values + np.uint64(257))
        np.cumsum((values + np.uint64(1)) * powers(len(buffer)), out=sums[1:])
        yield mix((sums[ends] - sums[starts]) * powers(len(buffer), inverse=True)[starts] + (ends - starts).astype(np.uint64))

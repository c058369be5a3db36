"""Vectorised helpers over many texts laid out in one byte buffer.

The Python side of the text operators never loops over characters or words.
A task joins the texts of an Arrow batch into buffers of bounded size and runs
numpy over each buffer; a text longer than the bound gets a buffer of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Bytes per buffer: small enough that its 8-byte arrays stay near the CPU cache.
BUFFER_BYTES = 1 << 19

# Base of the rolling hash modulo 2**64; odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)

SPACE_BYTES = b" \t\n\r\x0b\x0c"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACE_BYTES)] = True


def chunks(parts: Iterator, rows: int = 500) -> Iterator:
    """Slices of Arrow arrays or batches, so that few texts are Python objects at a time."""
    for part in parts:
        for at in range(0, len(part), rows):
            yield part.slice(at, rows)


def buffers(texts: list[bytes], limit: int = BUFFER_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, buffer, starts)`` for runs of texts.

    ``buffer`` holds a space, then texts ``first`` to ``last - 1``, each
    followed by a space; ``starts`` has where each text begins. An empty text
    still owns its trailing space, so no row is ever an empty segment.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < limit):
            size += len(texts[last]) + 1
            last += 1
        lengths = np.fromiter((len(t) + 1 for t in texts[first:last]), np.int64, last - first)
        starts = np.cumsum(lengths) - lengths + 1
        yield first, last, np.frombuffer(b" " + b" ".join(texts[first:last]) + b" ", np.uint8), starts
        first = last


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of the rolling base (or of its inverse) modulo 2**64."""
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    if size > 4 * BUFFER_BYTES:
        return _powers.__wrapped__(size, base)
    return _powers(4 * BUFFER_BYTES, base)[:size]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread a rolling hash over all 64 bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= MIXER
    return hashes ^ (hashes >> np.uint64(29))


def word_spans(buffer: np.ndarray, is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of word bytes; the buffer begins and ends with a space."""
    edges = np.flatnonzero(np.diff(is_space[buffer])) + 1
    return edges[::2], edges[1::2]


def _unspaced() -> np.ndarray:
    """The first two bytes of the characters of scripts written without spaces between words."""
    table = np.zeros(1 << 16, bool)
    for first, last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
        table[first : last + 1] = True  # Thai and Lao, Burmese, Khmer, kana and ideographs
    return table


UNSPACED = _unspaced()


def word_units(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_space: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, with each character of a script without spaces as a unit of its own.

    Returns where the units start and end, and which of them are such characters.
    """
    high = np.flatnonzero(buffer >= 0xE0)
    high = high[UNSPACED[(buffer[high].astype(np.uint16) << np.uint16(8)) | buffer[np.minimum(high + 1, len(buffer) - 1)]]]
    if not len(high):
        return starts, ends, np.zeros(len(starts), bool)
    after = np.minimum(high + 3 + (buffer[high] >= 0xF0), len(buffer) - 1)
    cuts = np.union1d(high, after)
    cuts = cuts[~(is_space[buffer[cuts]] | is_space[buffer[cuts - 1]])]  # those within a word
    starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts)
    return starts, ends, np.isin(starts, high)


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling hash of each span: equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((buffer + np.uint64(1)) * powers(len(buffer)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(buffer), inverse=True)[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values

"""Words and word shingles of many texts at once, as arrays.

The functions take an Arrow string column and work on its UTF-8 bytes with
numpy, so no Python object is made per word.  A word is a run of bytes that a
256-entry table marks as word bytes; both word rules used here (white-space
separated words, and letters and digits) split only at ASCII characters, so
the byte rule equals the character rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes when ASCII white space separates words.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes when only letters, digits and characters beyond ASCII count.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

#: A fixed random number for every byte at each of the first 64 places of a word (tabulation hashing).
_PLACES = 64
_TABLE = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, (_PLACES, 256), dtype=np.uint64).ravel()
#: Odd factors that tell the words of a shingle apart.
_FACTORS = np.random.Generator(np.random.PCG64(21)).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once; only a single longer text makes a larger array.
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(column) + column.offset + 1)[column.offset:]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Yield (first text, last text + 1) so that each block holds about ``block_bytes`` bytes of whole texts."""
    _, bounds = utf8(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = max(first + 1, min(last, len(column)))
        yield first, last
        first = last


def word_hashes(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and the n + 1 word offsets of the texts."""
    data, bounds = utf8(column)
    data = LOWER[data]
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    first[starts] = inside[starts]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.flatnonzero(inside)
    count = np.diff(np.append(np.searchsorted(at, begin), len(at)))
    place = at - np.repeat(begin, count)
    spread = _TABLE[(place % _PLACES) * 256 + data[at]]
    if count.max() > _PLACES:
        spread *= (place // _PLACES * 2 + 1).astype(np.uint64)
    hashes = mix(np.add.reduceat(spread, np.cumsum(count) - count) + count.astype(np.uint64))
    return hashes, np.searchsorted(begin, bounds)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of every text, ascending.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    windows = max(len(hashes) - width + 1, 0)
    total = np.zeros(windows, np.uint64)
    for k in range(width):
        total += hashes[k:k + windows] * _FACTORS[k % 64]
    total = mix(total)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            one = np.sort(total[start:end - width + 1])
            sets.append(one[np.append(True, one[1:] != one[:-1])])
        elif end > start:
            few = hashes[start:end] * _FACTORS[:end - start]
            sets.append(mix(few.sum(keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

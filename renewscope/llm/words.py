"""Words and word shingles of text columns as 64-bit hashes, in numpy.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from renewscope.llm.batches import runs

BLOCK = 1 << 18
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
STEP = 0xD1342543DE82EF95  # an odd multiplier; products wrap at 64 bits


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, STEP, dtype=np.uint64), dtype=np.uint64)


LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
LETTER[65:91] = LETTER[97:123]


def word_hashes(texts: pa.Array, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the first word of each text (and the end), and each word's start byte; null counts as empty.

    The fourth array has the byte at which each text starts, and the end.  ``space``
    tells which bytes part words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = offsets[:-1][offsets[:-1] < len(data)]
    begins[opening] = inside[opening]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, offsets
    lengths = np.diff(starts, append=len(data))
    factors, hashes = powers(int(lengths.max())), np.empty(len(starts), np.uint64)
    for first, stop in runs(lengths, BLOCK):  # a block at a time, as this takes some 30 bytes for each byte of text
        start, end = starts[first], starts[stop - 1] + lengths[stop - 1]
        place = np.arange(start, end) - np.repeat(starts[first:stop], lengths[first:stop])
        values = np.where(inside[start:end], LETTER[data[start:end]], np.uint64(0)) * factors[place]
        hashes[first:stop] = np.add.reduceat(values, starts[first:stop] - start)
    return mixed(hashes), np.searchsorted(starts, offsets), starts, offsets


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of all words as one run, if there are fewer."""
    if not len(words):
        return words
    span = min(width, len(words))
    factors = powers(span)
    total = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for i in range(span):
        total += words[i:len(words) - span + 1 + i] * factors[i]
    return mixed(total)

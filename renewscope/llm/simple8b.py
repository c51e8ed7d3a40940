"""Word-aligned packing of unsigned integers (Simple-8b), in numpy.

The top four bits of a 64-bit word select how many values it holds and how wide
each is.  A value of 60 bits or more follows its escape word as it is.  Values
are packed in blocks; the offset of each block's first word lets all blocks be
packed, and decoded, side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values in a word and bits of each, by selector; 15 is the escape.
LAYOUT = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
COUNTS = np.array([n for n, _ in LAYOUT] + [0, 1])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``values``, and the offset of each block's first word."""
    n_blocks = -(-len(values) // BLOCK)
    width = BLOCK + 60  # zeros behind each block fill its last word
    padded = np.zeros((n_blocks, width), dtype=np.uint64)
    for b in range(0, len(values), BLOCK):
        part = values[b:b + BLOCK]
        padded[b // BLOCK, :len(part)] = part
    flat = padded.ravel()
    selector = np.full(len(flat), ESCAPE, dtype=np.int8)
    # Bits of the widest of the next `reach` values; a double may round a value up, never down.
    most, reach = np.frexp(flat.astype(np.float64))[1].astype(np.uint8), 1
    for s in reversed(range(len(LAYOUT))):
        n, bits = LAYOUT[s]
        while reach < n:
            step = min(reach, n - reach)
            most = np.concatenate([np.maximum(most[:-step], most[step:]), most[-step:]])
            reach += step
        selector[most <= bits] = s
    at = np.arange(n_blocks) * width
    ends = at + np.minimum(BLOCK, len(values) - np.arange(n_blocks) * BLOCK)
    block, places = np.arange(n_blocks), []
    while len(at):
        places.append((block, at))
        at = at + COUNTS[selector[at]]
        more = at < ends
        block, at, ends = block[more], at[more], ends[more]
    if not places:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    start = np.sort(np.concatenate([p for _, p in places]))
    chosen = selector[start]
    slots = 1 + (chosen == ESCAPE)
    first = np.cumsum(slots) - slots
    words = np.zeros(slots.sum(), dtype=np.uint64)
    for s, (n, bits) in enumerate(LAYOUT):
        which = np.flatnonzero(chosen == s)
        word = np.full(len(which), s << 60, dtype=np.uint64)
        for i in range(n):
            word |= flat[start[which] + i] << np.uint64(i * bits)
        words[first[which]] = word
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[first[escaped]] = np.uint64(ESCAPE << 60)
    words[first[escaped] + 1] = flat[start[escaped]]
    return words, first[np.searchsorted(start, np.arange(n_blocks) * width)]


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` put into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    for i in np.flatnonzero(selector == ESCAPE):  # the word behind an escape is a value, whatever its top bits say
        if selector[i] == ESCAPE:
            selector[i + 1] = 14
    held = COUNTS[selector]
    before = np.concatenate([[0], np.cumsum(held)])
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    at = before[:-1] - before[offsets][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    values = np.zeros(n, dtype=np.uint64)
    for s, (count, bits) in enumerate(LAYOUT):
        which = np.flatnonzero(selector == s)
        for i in range(count):
            inside = which[at[which] + i < end[which]]
            values[at[inside] + i] = (words[inside] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selector == ESCAPE)
    values[at[escaped]] = words[escaped + 1]
    return values

"""Byte-pair merges for many pieces at once, in numpy.

The symbols of all pieces lie in one flat array.  Each round finds every
neighbouring pair's rank by binary search over the sorted pair keys, takes the
lowest rank of each piece and merges all its occurrences.  A piece leaves the
array when no pair of it has a rank.
"""

from __future__ import annotations

import json

import numpy as np

NONE = np.iinfo(np.int32).max


def byte_chars() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class Merges:
    """The merge table of a byte-level BPE tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.vocab = vocab
        self.inner = np.array([vocab[c] for c in byte_chars()], dtype=np.int32)
        self.final = np.array([vocab[c + suffix] for c in byte_chars()], dtype=np.int32)
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, NONE where the table has no such pair."""
        keys = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and the number of ids of each piece."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        counts = np.zeros(len(pieces), dtype=np.int64)
        piece = np.flatnonzero(sizes)
        length = sizes[piece]
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        if not len(data):
            return np.zeros(0, dtype=np.int32), counts
        ends = np.cumsum(length)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        ranks = np.full(len(symbols), NONE, dtype=np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[ends - 1] = NONE
        finished = []
        while len(piece):
            starts = np.cumsum(length) - length
            best = np.minimum.reduceat(ranks, starts)
            done = best == NONE
            if done.any():
                out = np.repeat(done, length)
                counts[piece[done]] = length[done]
                finished.append((piece[done], symbols[out]))
                symbols, ranks = symbols[~out], ranks[~out]
                piece, length, best = piece[~done], length[~done], best[~done]
                if not len(piece):
                    break
                starts = np.cumsum(length) - length
            take = ranks == np.repeat(best, length)
            if (take[1:] & take[:-1]).any():  # a run of one symbol merges from its left, in twos
                at = np.arange(len(take))
                fresh = take.copy()
                fresh[1:] &= ~take[:-1]
                take &= (at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0
            symbols[take] = self.merged[ranks[take]]
            keep = np.ones(len(take), dtype=bool)
            keep[1:] = ~take[:-1]
            changed = take[keep]
            changed[:-1] |= changed[1:]
            changed = np.flatnonzero(changed)
            length = length - np.add.reduceat(take, starts, dtype=np.int64)
            symbols, ranks = symbols[keep], ranks[keep]
            ranks[changed] = self.rank(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[np.cumsum(length) - 1] = NONE
        ids = np.empty(counts.sum(), dtype=np.int32)
        first = np.cumsum(counts) - counts
        for which, found in finished:
            ids[spans(first[which], counts[which])] = found
        return ids, counts


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions ``start .. start + count - 1`` of each span, one after the other."""
    shift = starts - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts)

"""Token counts of document texts without encoding most of them.

Many vocabulary strings, as a piece of their own, encode as one token.  Which
ones is proved once, on the driver, by running the merges over the vocabulary.
Pieces that equal such a string count as one; only the others are merged.

A text is cut at its spaces and each distinct word is counted once a batch,
together with the space before it.  Texts with runs of white space, where a
space doesn't simply open a word, are split as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from renewscope.llm.batches import slices
from renewscope.llm.merges import Merges, byte_chars
from renewscope.llm.pieces import Splitter


def whole_tokens(tokenizer_json: str) -> frozenset[bytes]:
    """The vocabulary strings that encode as a single token when they stand alone."""
    merges = Merges(tokenizer_json)
    byte_of = {c: b for b, c in enumerate(byte_chars())}
    strings = [bytes(map(byte_of.__getitem__, t)) for t in merges.vocab if all(c in byte_of for c in t)]
    _, counts = merges.encode(strings)
    return frozenset(s for s, n in zip(strings, counts) if n == 1)


class Counter:
    """Counts the tokens of strings by a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str, whole: frozenset[bytes]):
        self.merges, self.splitter, self.whole = Merges(tokenizer_json), Splitter(tokenizer_json), whole

    def count(self, strings: list[str]) -> np.ndarray:
        totals = np.zeros(len(strings), dtype=np.int64)
        rest: dict[bytes, int] = {}  # the number of each distinct piece to merge
        which: list[int] = []
        owner: list[int] = []
        whole, split = self.whole, self.splitter.split
        for i, string in enumerate(strings):
            n = 0
            for piece in split(string):
                if isinstance(piece, int) or piece in whole:
                    n += 1
                else:
                    which.append(rest.setdefault(piece, len(rest)))
                    owner.append(i)
            totals[i] = n
        _, counts = self.merges.encode(list(rest))
        return totals + np.bincount(np.array(owner, dtype=np.int64), counts[np.array(which, dtype=np.int64)], len(strings)).astype(np.int64)

    def column(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        word, strings = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        odd = np.array([not s or s[0].isspace() or s[-1].isspace() for s in strings], dtype=bool)
        spaced = np.zeros(len(strings), dtype=np.int64)
        spaced[~odd] = self.count([" " + s for s, o in zip(strings, odd) if not o])
        total = np.concatenate([[0], np.cumsum(spaced[word])])
        opening = word[bounds[:-1]]
        distinct, which = np.unique(opening, return_inverse=True)
        counts = np.diff(total[bounds]) - spaced[opening] + self.count([strings[i] for i in distinct])[which]
        mixed = np.flatnonzero(np.add.reduceat(odd[word], bounds[:-1], dtype=np.int64))
        counts[mixed] = self.count(texts.take(pa.array(mixed)).to_pylist())
        return counts


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``key``, n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    Null and empty texts have no bytes and no tokens.  Every input row gives one row.
    """
    slim = docs.select(key, text)
    whole = whole_tokens(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(tokenizer_json, whole)
        for batch in slices(batches, text):
            size = pc.fill_null(pc.binary_length(batch.column(text)), 0).cast(pa.int64())
            tokens = pa.array(counter.column(batch.column(text)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(key), size, tokens, pc.greater(tokens, limit)], ["key", "n_bytes", "n_tokens", "over_limit"])

    kind = slim.schema[key].dataType.simpleString()
    counted = slim.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("key", key)

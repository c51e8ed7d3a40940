"""Text columns of Arrow batches: bounded slices, distinct words, ids per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from renewscope.llm.merges import spans

SLICE_BYTES = 24 << 20
GATHER_BYTES = 4 << 20


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it, in whatever case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for start, stop in runs(size, limit):
            yield batch.slice(start, stop - start)


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to ``limit`` at most, or of one item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


class Encoded:
    """Token ids of a text column: each distinct word is encoded once.

    ``encode`` takes distinct words, free of ASCII white space, and returns their
    ids in one array and the number of ids of each.  A tokenizer qualifies if it
    drops white space and lets no token span it.
    """

    def __init__(self, texts: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        self.word = coded.indices.to_numpy(zero_copy_only=False)
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        self.bounds = np.concatenate([[0], np.cumsum(per_text)])
        self.ids, self.counts = encode(coded.dictionary.to_pylist())
        self.starts = np.cumsum(self.counts) - self.counts
        total = np.concatenate([[0], np.cumsum(self.counts[self.word])])
        self.lengths = np.diff(total[self.bounds])

    def groups(self, limit: int = GATHER_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts: the first one's position, all their ids, and the bounds of each text's ids."""
        for start, stop in runs(self.lengths * 4, limit):
            word = self.word[self.bounds[start]:self.bounds[stop]]
            ids = self.ids[spans(self.starts[word], self.counts[word])]
            yield start, ids, np.concatenate([[0], np.cumsum(self.lengths[start:stop])])

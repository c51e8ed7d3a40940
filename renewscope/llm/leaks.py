"""Finds passages of benchmark items in documents, whole or slightly edited.

A passage leaks when some run of a document's words can be turned into an item's
with edits of a fifth of its words at most; items of few words must occur unchanged.
Words are runs of letters and digits in lower case, so punctuation and case make no
difference.  In scripts without spaces each character is a word.

1. An item is cut into one more piece than it may have edits, so one piece at
   least is found unchanged.  It places an item-sized window in the document.
2. Window and item are embedded by a CGK walk: a random walk that repeats some
   words maps edit distance to Hamming distance.  Hash tables over sampled
   places of several walks keep the pairs that agree in one table at least.
3. The edit distance of the pairs that are left is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewscope.llm.batches import slices
from renewscope.llm.merges import spans
from renewscope.llm.words import mixed, shingles, word_hashes

SLICE_BYTES = 2 << 20
BLOCK_ITEMS = 20_000  # items searched for in one pass over the documents
LEAST_WORDS = 8  # shorter items, once edited, can't be told from ordinary prose; they are searched for as they are
WALKS, TABLES, SAMPLED = 4, 12, 2  # walks, hash tables of each, places compared in each table
OTHER_MARKS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
PARTS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each text and the end."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    wide = pc.invert(pc.string_is_ascii(texts))
    if pc.any(wide).as_py():
        parted = pc.replace_substring_regex(texts.filter(wide), OTHER_MARKS, " ")
        texts = pc.replace_with_mask(texts, wide, pc.replace_substring_regex(parted, UNSPACED, r" \1 "))
    return word_hashes(texts, PARTS)[:2]


def embedded(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
    """The sampled places of one CGK walk over each window of ``words``: rows of TABLES * SAMPLED words."""
    steps = 3 * int(sizes.max())
    chosen = np.random.default_rng(walk).random(TABLES * SAMPLED)
    at, out = np.zeros(len(starts), np.int64), np.zeros((len(starts), steps), np.uint64)
    for step in range(steps):
        inside = at < sizes
        word = words[starts[inside] + at[inside]]
        out[inside, step] = word
        at[inside] += (mixed(word + np.uint64(walk * 65_536 + step + 1)) & np.uint64(1)).astype(np.int64)
    # Most walks end after two steps a word; sampling behind that would compare padding.
    places = (chosen * 2 * sizes[:, None]).astype(np.int64)
    return np.take_along_axis(out, places, axis=1)


def edits(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits that turn some run of ``region`` into ``item``."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item):
        after = np.append(i + 1, np.minimum(row[1:] + 1, row[:-1] + (region != word)))
        row = np.minimum.accumulate(after - places) + places
    return int(row.min())


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, bounds = hashed(pa.array(texts, pa.string()))
        sizes = np.diff(bounds)
        kept = np.flatnonzero(sizes)
        self.ids, self.words, self.starts, self.sizes = [ids[i] for i in kept], words, bounds[:-1][kept], sizes[kept]
        self.allowed = np.where(self.sizes < LEAST_WORDS, 0, self.sizes // 5)
        self.pieces = {}  # by width: sorted hashes, the item of each, its place in the item
        width = self.sizes // (self.allowed + 1)
        for w in np.unique(width):
            found = []
            for i in np.flatnonzero(width == w):
                run = shingles(words[self.starts[i]:self.starts[i] + self.sizes[i]], w)
                places = np.arange(self.allowed[i] + 1) * w
                found += zip(run[places].tolist(), [i] * len(places), places.tolist())
            keys = np.array([f[0] for f in found], np.uint64)
            order = np.argsort(keys)
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.pieces[int(w)] = maybe, keys[order], np.array([f[1] for f in found])[order], np.array([f[2] for f in found])[order]
        if len(kept):
            self.embedded = [embedded(words, self.starts, self.sizes, k) for k in range(WALKS)]

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a piece of an item occurs: the item, and where the item would start."""
        out = [np.zeros((2, 0), np.int64)]
        for width, (maybe, keys, items, places) in self.pieces.items():
            if len(words) < width:
                continue
            run = shingles(words, width)
            at = np.flatnonzero(maybe[run >> np.uint64(44)])
            low, high = (np.searchsorted(keys, run[at], side=s) for s in ("left", "right"))
            hit = spans(low, high - low)
            out.append(np.stack([items[hit], np.repeat(at, high - low) - places[hit]]))
        return np.unique(np.concatenate(out, axis=1), axis=1)

    def leaks(self, words: np.ndarray, bounds: np.ndarray, together: int = 4096) -> dict[tuple[int, int], int]:
        """Fewest edits by (text, item), for the pairs that leak."""
        best: dict[tuple[int, int], int] = {}
        items, starts = self.windows(words)
        for a in range(0, len(items), together):
            item, start = items[a:a + together], starts[a:a + together]
            # The piece lies in its text; the window may reach over the text's ends.
            text = np.searchsorted(bounds, np.maximum(start + self.sizes[item] // 2, 0), side="right") - 1
            text = np.minimum(text, len(bounds) - 2)
            first = np.clip(start, 0, len(words) - 1)
            size = np.minimum(self.sizes[item], len(words) - first)
            near = np.zeros(len(item), bool)
            for walk in range(WALKS):
                same = embedded(words, first, np.maximum(size, 1), walk) == self.embedded[walk][item]
                near |= same.reshape(len(item), TABLES, SAMPLED).all(axis=2).any(axis=1)
            for i, s, t in zip(item[near].tolist(), start[near].tolist(), text[near].tolist()):
                allowed = self.allowed[i]
                region = words[max(bounds[t], s - allowed):max(0, min(bounds[t + 1], s + self.sizes[i] + allowed))]
                if best.get((t, i)) != 0 and (n := edits(self.words[self.starts[i]:self.starts[i] + self.sizes[i]], region)) <= allowed:
                    best[t, i] = min(n, best.get((t, i), n))
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Leaked items by document: ``key``, ``item``, n_words (of the item) and n_edits.

    The benchmark is sent to the tasks in blocks of some BLOCK_ITEMS items, each
    searched for in its own pass.  Null texts and items without words leak nothing.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    schema = f"key {slim.schema['key'].dataType.simpleString()}, item {wanted.schema['item'].dataType.simpleString()}, n_words long, n_edits long"
    blocks = max(1, -(-wanted.count() // BLOCK_ITEMS))

    def search(rows: list) -> DataFrame:
        ids, texts = [r.item for r in rows], [r.text for r in rows]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts)
            for batch in slices(batches, "text", SLICE_BYTES):
                found = items.leaks(*hashed(batch.column("text"))) if items.ids else {}
                which = pa.array([t for t, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(which), pa.array([items.ids[i] for _, i in found], out_type), pa.array([items.sizes[i] for _, i in found], pa.int64()), pa.array(list(found.values()), pa.int64())],
                    ["key", "item", "n_words", "n_edits"])

        return slim.mapInArrow(run, schema)

    out_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[wanted.schema["item"].dataType.simpleString()]
    found = search(wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == 0).collect())
    for block in range(1, blocks):
        found = found.union(search(wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()))
    return found.withColumnsRenamed({"key": key, "item": item})

"""Joins documents whose sets of word shingles have a high Jaccard similarity.

Exact: no link between different texts is missed.  Equal sets are one set from
the start.  For the others:

1. A set of a given size class differs from any similar set in a bounded number
   of shingles, so when the hash space is cut into more parts than that, some
   parts are equal in both.  Sets that share such a part meet in a run.  A set whose
   similar sets share several parts with it leaves out its most common ones, one fewer
   than they share: the rarest shared part is always left, while texts that only have
   a passage in common hardly meet.
2. Each set is compared with the lowest set of its runs.  Groups of copies then hang
   together without comparing all their pairs.
3. Runs that still hold several groups are searched by signature trees.  Nodes
   hold the OR of their sets' bitmaps and their size range; two nodes are
   descended together only if they hold different groups and their largest possible
   overlap reaches the threshold.  Pairs that remain are compared exactly.  Small
   runs with the same lowest set are searched as one, since most of their sets are the
   same.  A large run is dealt into blocks, and each pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewscope.llm.batches import slices
from renewscope.llm.components import components, extended
from renewscope.llm.merges import spans
from renewscope.llm.words import mixed, shingles, word_hashes
from renewscope.session import stored

SLICE_BYTES = 2 << 20
LEAST_BITS = 4096  # few shingles of a text of ordinary length share one
LEAF = 16
BLOCK_BYTES = 8 << 20  # of bitmaps and run lists; a search holds two blocks
PAIRS = 1 << 16  # looked up at a time
SMALL_RUN = 256  # sets; larger runs share few of them, and joining those would add more pairs than it saves bitmaps
COMMON = 1 << 14  # sets; runs of more count as equally common
GROWTH = 1.6  # of the size classes; more than 1 / similarity


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar when ``whole * shared >= part * union``; shingles have ``width`` words."""

    part: int = 85
    whole: int = 100
    width: int = 4

    def parts(self, size: int) -> list[tuple[int, int, int]]:
        """(class, number of parts, parts that may differ) under which a set of ``size`` is filed."""
        out, low, c = [], 1, 0
        while low <= size:
            high = max(low + 1, int(low * GROWTH) + 1)  # the class holds sizes from low up to high - 1
            if size < high or self.part * size <= self.whole * (high - 1):
                differ = (self.whole - self.part) * (high - 1) // self.part
                if differ:  # otherwise only equal sets are similar
                    out.append((c, differ + 1 + differ // 16 + 2, differ))
            low, c = high, c + 1
        return out


def filed(found: np.ndarray, similarity: Similarity) -> list[tuple[int, np.ndarray]]:
    """The keys of the parts of one sorted set of shingles, by size class, each with the number of them it can spare.

    A part empty in both sets says nothing.  Only a set with so many empty parts
    that all equal parts could be empty files those too, and can spare none.  Any
    other shares at least one part more with every similar set than it can spare.
    """
    keys, spread = [], mixed(found)
    for size_class, parts, differ in similarity.parts(len(found)):
        differ = min(differ, (similarity.whole - similarity.part) * len(found) // similarity.part)
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        key = np.add.reduceat(spread, starts)
        part = part[starts]
        spare = len(part) - differ - 1
        if spare < 0:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
            key, part = np.concatenate([key, np.zeros(len(empty), np.uint64)]), np.concatenate([part, empty])
        keys.append((max(0, spare), mixed(key + mixed(part * np.uint64(256) + np.uint64(size_class)))))
    return keys


def bitmap(found: np.ndarray) -> bytes:
    """A bit for each shingle, among two to four times as many or ``LEAST_BITS``; their number is a power of two."""
    size = max(LEAST_BITS, 1 << (2 * len(found) - 1).bit_length())
    bits = np.zeros(size, dtype=bool)
    bits[found % np.uint64(size)] = True
    return np.packbits(bits).tobytes()


def folded(bitmaps: list[bytes], size: int) -> np.ndarray:
    """The bitmaps as rows of ``size`` bytes; bits of larger ones fall together."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, size // 8)) for b in bitmaps])


def describe(docs: DataFrame, similarity: Similarity, key: str, text: str) -> DataFrame:
    """One row per document: key, text_key, n_shingles, set_id, bitmap and part keys.

    Documents with equal sets share their set_id.  Only the first of them in a task
    has a bitmap and part keys.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    kind = slim.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", SLICE_BYTES):
            words, bounds, _, _ = word_hashes(batch.column("text"))
            sizes, ids, bitmaps, parts = [], [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                found = np.unique(shingles(words[a:b], similarity.width))
                set_id = int(mixed(mixed(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])
                sizes.append(len(found))
                ids.append(set_id)
                if set_id in seen or not len(found):
                    bitmaps.append(None)
                    parts.append(None)
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(set_id)
                bitmaps.append(bitmap(found))
                parts.append([{"spare": spare, "runs": keys.view(np.int64)} for spare, keys in filed(found, similarity)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bitmaps, pa.binary()), pa.array(parts, pa.list_(pa.struct({"spare": pa.int64(), "runs": pa.list_(pa.int64())})))],
                ["key", "text_key", "n_shingles", "set_id", "bitmap", "parts"])

    return slim.mapInArrow(run, f"key {kind}, text_key long, n_shingles long, set_id long, bitmap binary, parts array<struct<spare: long, runs: array<long>>>")


def common(filed_sets: DataFrame) -> DataFrame:
    """``filed_sets(run, set_id, spare)`` of runs of several sets, with the number ``n`` of these, COMMON at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.zeros((3, 0), np.int64), None  # the last run so far, and the last one that reached COMMON
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.hstack([held, [batch.column(c).to_numpy() for c in ("run", "set_id", "spare")]])
            if not rows.shape[1]:
                continue
            rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
            first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            counts = np.diff(first, append=rows.shape[1])
            n = np.minimum(counts, COMMON)
            if rows[0, 0] == large:
                n[0] = COMMON
            held = rows[:, :0]
            if n[-1] == COMMON:
                large = rows[0, -1]
            elif batch is not None:
                held, rows, counts, n = rows[:, first[-1]:], rows[:, :first[-1]], counts[:-1], n[:-1]
            n = np.repeat(n, counts)
            yield pa.RecordBatch.from_arrays([pa.array(x[n > 1]) for x in (*rows, n)], ["run", "set_id", "spare", "n"])

    return filed_sets.repartition("run").sortWithinPartitions("run", "set_id").mapInArrow(run, "run long, set_id long, spare long, n long")


def rare(described: DataFrame) -> DataFrame:
    """Sets by their parts (run, set_id), each without as many of its most common parts as it can spare."""
    filed_sets = described.select("set_id", F.explode("parts").alias("part")).select(F.explode("part.runs").alias("run"), "set_id", F.col("part.spare").alias("spare"))
    # Should both size classes of a set spare equally many, they spare those together, which loses nothing.
    place = F.row_number().over(Window.partitionBy("set_id", "spare").orderBy(F.desc("n"), "run"))
    return common(filed_sets).withColumn("place", place).where("place > spare").select("run", "set_id")


def met(filed_sets: DataFrame) -> DataFrame:
    """``filed_sets(run, set_id)`` that meet: (run, low, other), with the lowest set of each run and every other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, low = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, sets = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("run", "set_id"))
            first = np.flatnonzero(np.diff(runs, prepend=runs[0] - 1 if runs[0] > -2**63 else 1))
            lows = sets[first].copy()
            if runs[0] == last:
                lows[0] = low
            lowest = np.repeat(lows, np.diff(first, append=len(runs)))
            last, low = runs[-1], lows[-1]
            other = sets != lowest
            other[1:] &= (sets[1:] != sets[:-1]) | (runs[1:] != runs[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (runs, lowest, sets)], ["run", "low", "other"])

    return filed_sets.repartition("run").sortWithinPartitions("run", "set_id").mapInArrow(run, "run long, low long, other long")


def possible(pairs: DataFrame, bitmaps: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs(u, v)`` whose largest possible overlap reaches the threshold, by their bitmaps.

    It spares sending whole sets for pairs that only share a passage.
    """
    of = [bitmaps.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("bitmap").alias(f"bits_{c}")) for c in ("u", "v")]
    p, q = similarity.part, similarity.whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [batch.column(f"bits_{c}").to_pylist() for c in ("u", "v")]
            sizes = np.array([batch.column(f"size_{c}").to_numpy() for c in ("u", "v")])
            keep = q * sizes.min(axis=0) >= p * sizes.max(axis=0)
            width = np.array([min(len(a), len(b)) for a, b in zip(*bits)], np.int64)
            for w in np.unique(width[keep]):
                rows = np.flatnonzero(keep & (width == w))
                u, v = (folded([b[i] for i in rows], int(w)) for b in bits)
                excess = [n[rows] - np.bitwise_count(b).sum(axis=1) for n, b in zip(sizes, (u, v))]
                overlap = np.bitwise_count(u & v).sum(axis=1) + np.minimum(*excess)
                keep[rows] = (p + q) * overlap >= p * sizes[:, rows].sum(axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(of[1], "v").join(of[0], "u").mapInArrow(run, "u long, v long")


def similar(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs(u, v)`` whose sets (set_id, shingles) are similar."""
    of = [sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("u", "v")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("of_u"), batch.column("of_v")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                shared = int((b[at] == a).sum())
                keep.append(similarity.whole * shared >= similarity.part * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(of[1], "v").join(of[0], "u").mapInArrow(run, "u long, v long")


def sets_of(docs: DataFrame, wanted: DataFrame, similarity: Similarity, text: str) -> DataFrame:
    """Shingle sets (set_id, shingles) of the texts in ``wanted(text_key, set_id)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words, bounds, _, _ = word_hashes(batch.column("text"))
            found = [np.unique(shingles(words[a:b], similarity.width)).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.binary())], ["set_id", "shingles"])

    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).join(wanted, "text_key")
    return texts.select("set_id", "text").mapInArrow(run, "set_id long, shingles binary").dropDuplicates(["set_id"])


class Tree:
    """Sets halved down to leaves; each node has the OR of its bitmaps, and its group if it holds only one.

    Neighbours should be alike in group and size.  Without ``groups`` each set is one of its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray | None = None):
        self.bits, self.sizes = bits, sizes
        self.groups = np.arange(len(sizes)) if groups is None else groups
        self.excess = sizes - np.bitwise_count(bits).sum(axis=1)  # shingles that share a bit
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple:
        """OR of the bitmaps, smallest and largest size, most shared bits, and only group or None of sets a to b - 1."""
        if (a, b) not in self.nodes:
            if b - a <= LEAF:
                sizes, group = self.sizes[a:b], self.groups[a]
                own = np.bitwise_or.reduce(self.bits[a:b]), sizes.min(), sizes.max(), self.excess[a:b].max(), group if (self.groups[a:b] == group).all() else None
            else:
                x, y = self.node(a, (a + b) // 2), self.node((a + b) // 2, b)
                own = x[0] | y[0], min(x[1], y[1]), max(x[2], y[2]), max(x[3], y[3]), x[4] if x[4] == y[4] else None
            self.nodes[a, b] = own
        return self.nodes[a, b]

    def pairs(self, similarity: Similarity, parted: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of different groups whose largest possible overlap reaches the threshold.

        With ``parted``, only pairs of a set before that position and one from there on.
        """
        p, q = similarity.part, similarity.whole
        todo = [((0, parted), (parted, len(self.sizes)))] if parted else [((0, len(self.sizes)),) * 2]
        while todo:
            x, y = todo.pop()
            (bits, low, high, more, group), (other, other_low, other_high, other_more, other_group) = self.node(*x), self.node(*y)
            if group is not None and group == other_group:
                continue
            if q * high < p * other_low or q * other_high < p * low:
                continue
            overlap = int(np.bitwise_count(bits & other).sum()) + min(more, other_more)
            if (p + q) * overlap < p * (low + other_low):
                continue
            if x[1] - x[0] <= LEAF and y[1] - y[0] <= LEAF:
                a, b = (g.ravel() for g in np.meshgrid(np.arange(*x), np.arange(*y), indexing="ij"))
                apart = (a < b) & (self.groups[a] != self.groups[b])
                a, b = a[apart], b[apart]
                overlap = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1) + np.minimum(self.excess[a], self.excess[b])
                keep = (p + q) * overlap >= p * (self.sizes[a] + self.sizes[b])
                yield a[keep], b[keep]
                continue
            halves = [[(n[0], sum(n) // 2), (sum(n) // 2, n[1])] if n[1] - n[0] > LEAF else [n] for n in (x, y)]
            todo += [(i, j) for i in halves[0] for j in halves[1] if i <= j]


class Earlier:
    """Tells which pairs of a run's members also meet in an earlier run."""

    def __init__(self, runs: pa.Array):
        self.counts = runs.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        known, self.codes = np.unique(runs.flatten().to_numpy(), return_inverse=True)
        self.width = len(known)
        self.filed = np.sort(np.repeat(np.arange(len(runs)), self.counts) * self.width + self.codes)

    def met(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), dtype=bool)
        if self.width:
            pair = np.repeat(np.arange(len(a)), self.counts[a])
            wanted = b[pair] * self.width + self.codes[spans(self.starts[a], self.counts[a])]
            at = np.minimum(np.searchsorted(self.filed, wanted), len(self.filed) - 1)
            out[pair[self.filed[at] == wanted]] = True
        return out


def dealt(members: DataFrame) -> DataFrame:
    """``members`` of runs with their block, once for each pair of blocks (left, right) that it has to be searched in.

    A group of more than BLOCK_BYTES has blocks of its own, which need not meet each
    other; the other groups of its run share the blocks before them.
    """
    size = F.sum(F.lit(LEAST_BITS // 8) + 4 * F.col("n_shingles"))
    groups = members.groupBy("run", "low").agg(size.alias("size"))
    shares = groups.groupBy("run", F.when(F.col("size") > BLOCK_BYTES, F.col("low")).alias("owner")).agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("n"))
    of_run = Window.partitionBy("run")
    shares = shares.withColumns({"total": F.sum("n").over(of_run), "end": F.sum("n").over(of_run.orderBy(F.asc_nulls_first("owner")))}).where("total > 1")
    # Only runs of several blocks are listed, so both tables are small.
    split = shares.groupBy("run").agg(F.max("total").alias("total"), F.max(F.when(F.col("owner").isNull(), F.col("n"))).alias("shared"))
    owned = shares.where("owner IS NOT NULL").select("run", F.col("owner").alias("low"), (F.col("end") - F.col("n")).alias("first"), "end")
    placed = members.join(F.broadcast(split), "run", "left").join(F.broadcast(owned), ["run", "low"], "left")
    placed = placed.withColumn("block", F.expr("coalesce(first, 0) + pmod(xxhash64(set_id), coalesce(end - first, shared, 1))"))
    placed = placed.withColumn("other", F.explode(F.expr("filter(sequence(0, coalesce(total, 1) - 1), b -> first IS NULL OR b < first OR b >= end)")))
    return placed.select(*members.columns, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def searched(runs: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs (u, v) of different groups that the signature trees leave, each from the first run it shares.

    ``runs`` has run, set_id, low (its group so far), n_shingles, block, left and
    right, bitmap and the set's earlier runs.
    """
    def search(members: pa.Table) -> pa.Table:
        sets, groups, sizes, block = (members.column(c).to_numpy() for c in ("set_id", "low", "n_shingles", "block"))
        _, code = np.unique(groups, return_inverse=True)
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, code, sizes)
        order = np.lexsort((sets, sizes, groups, least[code], block))
        sets, groups, sizes, block = sets[order], groups[order], sizes[order], block[order]
        parted = int(np.searchsorted(block, members.column("right")[0].as_py()))
        if members.column("left")[0] != members.column("right")[0] and parted in (0, len(sets)):
            return pa.table({"u": sets[:0], "v": sets[:0]})  # one of the two blocks is empty
        members = members.select(["bitmap", "earlier"]).take(order)
        bitmaps = members.column("bitmap").to_pylist()
        bits = folded(bitmaps, min(map(len, bitmaps)))
        earlier = Earlier(members.column("earlier").combine_chunks())
        found = list(Tree(bits, sizes, groups).pairs(similarity, parted))
        a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        new = np.concatenate([~earlier.met(a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)] or [np.zeros(0, bool)])
        u, v = sets[a[new]], sets[b[new]]
        return pa.table({"u": np.minimum(u, v), "v": np.maximum(u, v)})

    return runs.groupBy("run", "left", "right").applyInArrow(search, "u long, v long")


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs(u, v)`` that lie in different groups."""
    label = [groups.select(F.col("u").alias(c), F.col("low").alias(f"of_{c}")) for c in ("u", "v")]
    found = pairs.join(label[0], "u", "left").join(label[1], "v", "left")
    return found.where(F.coalesce("of_u", "u") != F.coalesce("of_v", "v")).select("u", "v")


def open_runs(runs: DataFrame, groups: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Members of runs of three sets or more that hold several groups, as ``searched`` takes them.

    Runs of two are settled by comparing their sets.  Small runs with the same lowest set
    count as one, named after it, so that a set's bitmap is sent once for all of them.
    Of runs with the same members one is taken.
    """
    large = runs.groupBy("run").count().where(F.col("count") >= SMALL_RUN).select("run", F.col("run").alias("large"))
    joined = runs.join(large, "run", "left").select(F.coalesce("large", "low").alias("run"), F.explode(F.array("low", "other")).alias("set_id"))
    members = joined.distinct()
    members = members.join(groups.withColumnRenamed("u", "set_id"), "set_id", "left").withColumn("low", F.coalesce("low", "set_id"))
    found = members.groupBy("run").agg(F.min("low").alias("a"), F.max("low").alias("b"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    wanted = found.where("a <> b AND n > 2").groupBy("n", "members").agg(F.min("run").alias("run")).select("run")
    members = stored(members.join(wanted, "run").join(bitmaps.select("set_id", "n_shingles"), "set_id"), "open")
    sets = members.groupBy("set_id").agg(F.collect_list("run").alias("runs")).join(bitmaps.select("set_id", "bitmap"), "set_id")
    return dealt(members).join(sets, "set_id").withColumn("earlier", F.expr("filter(runs, r -> r < run)")).drop("runs")


def near_groups(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by chains of similar texts: ``key``, n_shingles and component_id.

    component_id is the lowest key that a document reaches by links, its own
    included.  Null, empty and blank texts have no shingles and no links.  Every
    input row gives one row; rows without a key are grouped like others, but only
    keys can be a component_id.
    """
    described = stored(describe(docs, similarity, key, text), "sets")
    runs = stored(met(rare(described)), "runs")
    bitmaps = described.where("parts IS NOT NULL").select("set_id", "n_shingles", "bitmap").dropDuplicates(["set_id"])
    pairs = stored(possible(runs.select(F.col("low").alias("u"), F.col("other").alias("v")).distinct(), bitmaps, similarity), "pairs")
    texts = described.where("parts IS NOT NULL").groupBy("set_id").agg(F.min("text_key").alias("text_key"))

    def linked(candidates: DataFrame) -> DataFrame:
        candidates = stored(candidates, "candidates")
        involved = candidates.select("u").union(candidates.select("v")).distinct().withColumnRenamed("u", "set_id")
        shingled = sets_of(docs, stored(texts.join(involved, "set_id"), "involved"), similarity, text)
        return stored(similar(candidates, stored(shingled, "shingles"), similarity), "links")

    # Each set with the lowest one it meets, then with the lowest of its other runs, if they are still apart.
    first = pairs.groupBy("v").agg(F.min("u").alias("u")).select("u", "v")
    groups = stored(components(linked(first)), "groups")
    second = apart(pairs, groups).join(first, ["u", "v"], "left_anti")
    groups = extended(groups, linked(second))
    rest = searched(open_runs(runs, groups, bitmaps), similarity).join(pairs, ["u", "v"], "left_anti")
    groups = extended(groups, linked(rest))

    own = F.coalesce("low", "set_id")
    labelled = described.drop("bitmap", "parts").join(groups.withColumnRenamed("u", "set_id"), "set_id", "left").withColumn("group", own)
    lowest = labelled.where("n_shingles > 0").groupBy("group").agg(F.min("key").alias("lowest"))
    return labelled.join(lowest, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("key")).alias("component_id"))

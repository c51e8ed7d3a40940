"""Aligns the tokens that two tokenizers make of the same text.

Both cover the same bytes, so their tokens meet wherever two of them end at the
same byte.  Each stretch of text is halved at such a shared end near its middle,
and the halves again, until no shared end is left inside: that is a group.  The
last tokens of a group are linked.

Neither tokenizer joins a word to the space behind it, so a single space between
two words is a shared end in any case.  Texts are cut there first, and each
distinct piece of a batch is encoded and aligned once, all of them side by side.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from renewscope.llm.batches import runs, slices
from renewscope.llm.merges import byte_chars, spans
from renewscope.session import stored

PART = 2 << 20  # characters of a text, and bytes of a batch, that are aligned at once
ENCODED = 5_000  # pieces that the libraries encode at once
LOOKED_UP = 4 << 20  # bytes of links that are looked up at once
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def parts(text: str) -> Iterator[str]:
    """The text in parts of about PART characters, cut between words."""
    start = 0
    while cut := BETWEEN_WORDS.search(text, start + PART):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def shared_ends(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b``, two rising arrays of token ends, of every end that they share.

    ``last_a`` and ``last_b`` hold the places of some shared ends, the very last one
    among them.  The stretches between these are halved side by side: each looks for
    a shared end, from its middle outwards, and goes on with both halves.
    """
    found = [(last_a, last_b)]
    i, stop, j, end = np.append(0, last_a[:-1] + 1), last_a, np.append(0, last_b[:-1] + 1), last_b
    step = np.zeros_like(i)
    while True:
        left = (step < stop - i) & (j < end)  # the others hold no shared end before their last
        i, stop, j, end, step = i[left], stop[left], j[left], end[left], step[left]
        if not len(i):
            break
        at = (i + stop) // 2 + np.where(step % 2, -(step + 1) // 2, step // 2)
        place = np.searchsorted(b, a[at])
        hit = b[place] == a[at]
        at, place = at[hit], place[hit]
        found.append((at, place))
        i, stop, j, end = (np.concatenate(halves) for halves in ((i[~hit], i[hit], at + 1), (stop[~hit], at, stop[hit]), (j[~hit], j[hit], place + 1), (end[~hit], place, end[hit])))
        step = np.concatenate([step[~hit] + 1, np.zeros(2 * len(at), step.dtype)])
    return tuple(np.sort(np.concatenate(places)) for places in zip(*found))


class Pieces:
    """What is known of a list of aligned pieces.

    ``counts`` has the tokens by A and by B and the groups of each piece, ``exact``
    tells whether both cover it byte for byte; the others have no groups.  ``links``
    holds all links in order, ``written`` each piece's groups, closed by a semicolon.
    """

    def __init__(self, counts: np.ndarray, exact: np.ndarray, links: np.ndarray, written: pa.Array):
        self.counts, self.exact, self.links, self.written = counts, exact, links, written


class Aligner:
    """Aligns pieces of text between a byte-level tokenizer file (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_chars())}
        names_a = {i: token for token, i in self.a.get_vocab().items()}
        names_b = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any("\u2581" in name.lstrip("\u2581") for name in names_b):
            raise ValueError("the model has pieces that span words")
        if (max(names_a) + 1) * len(names_b) > 1 << 31:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        self.bytes_a = pa.array([bytes(map(byte_of.__getitem__, names_a.get(i, ""))) for i in range(max(names_a) + 1)], pa.binary())
        self.bytes_b = pa.array([bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names_b)], pa.binary())
        self.size = max(len(self.bytes_a), len(names_b))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.size)], pa.binary())

    def align(self, pieces: list[str]) -> Pieces:
        (a, count_a), (b, count_b) = self.encode(pieces)
        covered_a, covered_b = joined(self.bytes_a, a, count_a), joined(self.bytes_b, b, count_b)
        exact = pc.and_(pc.equal(covered_a, covered_b), pc.equal(covered_a, pa.array([b" " + p.encode() for p in pieces], pa.binary()))).to_numpy(zero_copy_only=False)
        a, b = a[np.repeat(exact, count_a)], b[np.repeat(exact, count_b)]
        kept_a, kept_b = np.where(exact, count_a, 0), np.where(exact, count_b, 0)
        if not len(a):
            nothing = np.zeros(len(pieces), np.int64)
            return Pieces(np.stack([count_a, count_b, nothing], 1), exact, a, pa.array([b""] * len(pieces), pa.binary()))
        ends_a, ends_b = (np.cumsum(pc.binary_length(t.take(pa.array(ids))).to_numpy()) for t, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        last_a, last_b = shared_ends(ends_a, ends_b, np.cumsum(kept_a)[exact] - 1, np.cumsum(kept_b)[exact] - 1)
        total = np.concatenate([[0], np.cumsum(np.bincount(last_a, minlength=len(a)))])
        groups = np.diff(total[np.concatenate([[0], np.cumsum(kept_a)])])
        # Written down, the tokens of A and B take turns, group by group.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        token = np.empty(len(a) + len(b), np.int64)
        close_a, close_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        close_a[last_a], close_b[last_b] = self.size, 2 * self.size
        token[np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = a + close_a
        token[np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = b + close_b
        return Pieces(np.stack([count_a, count_b, groups], 1), exact, a[last_a] * len(self.bytes_b) + b[last_b], joined(self.written, token, kept_a + kept_b))

    def encode(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By A and by B: the ids of all pieces, and how many each has."""
        ids, counts = ([], []), ([], [])
        for start in range(0, len(pieces), ENCODED):
            part = pieces[start:start + ENCODED]
            by_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False)]
            for side, found in enumerate((by_a, self.b.encode(part, num_threads=1))):
                counts[side].append(np.fromiter(map(len, found), np.int64, len(found)))
                ids[side].append(np.fromiter(chain.from_iterable(found), np.int64, counts[side][-1].sum()))
        return [(np.concatenate(i), np.concatenate(c)) for i, c in zip(ids, counts)]


def joined(table: pa.Array, which: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The strings ``table[which]``, joined into one for each of ``counts``."""
    strings = table.take(pa.array(which))
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(counts)])] if len(which) else np.zeros(len(counts) + 1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.copy()), strings.buffers()[2] or pa.py_buffer(b"")])


COLUMNS = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"


def align_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, model: bytes, text: str) -> Iterator[pa.RecordBatch]:
    """The batches with the columns COLUMNS in place of ``text``."""
    aligner = Aligner(tokenizer_json, model)
    for batch in slices(batches, text, PART):
        kept = [c for c in batch.schema.names if c != text]
        texts = [list(parts(t or "")) for t in batch.column(text).to_pylist()]
        sums, digests, links = np.zeros((len(texts), 3), np.int64), [hashlib.sha256() for _ in texts], []
        good = np.array([t != [""] for t in texts])
        for k in range(max(map(len, texts))):  # only a long text, alone in its batch, has several parts
            number: dict[str, int] = {}
            own = [np.array([number.setdefault(p, len(number)) for p in BETWEEN_WORDS.split(t[k])] if t[k] else [], np.int64) for t in texts]
            if not number:
                continue
            found, piece = aligner.align(list(number)), np.concatenate(own)
            bounds = np.concatenate([[0], np.cumsum([len(o) for o in own])])
            sums += np.diff(np.concatenate([[[0, 0, 0]], np.cumsum(found.counts[piece], axis=0)])[bounds], axis=0)
            good &= np.diff(np.concatenate([[0], np.cumsum(~found.exact[piece])])[bounds]) == 0
            groups = found.counts[:, 2]
            links.append(found.links[spans((np.cumsum(groups) - groups)[piece], groups[piece])])
            written = joined(found.written, piece, np.diff(bounds))
            for digest, own_groups in zip(digests, written):
                whole = own_groups.as_buffer()
                if whole.size:
                    digest.update((b";" if k else b"") + memoryview(whole)[:-1])
        column = np.concatenate(links or [np.zeros(0, np.int64)])[np.repeat(good, sums[:, 2])]
        sums[~good] = 0
        column = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums[:, 2])]), pa.int32()), pa.array(column, pa.int32()))
        written = pa.array([d.hexdigest() if g else "" for d, g in zip(digests, good)], pa.string())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums.T.copy()), written, column], [*kept, *(c.split()[0] for c in COLUMNS.split(", "))])


def aligned(docs: DataFrame, tokenizer_json: str, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the columns COLUMNS.

    A link is the number of its A token times the size of B's vocabulary, plus that of
    its B token.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(lambda batches: align_batches(batches, tokenizer_json, model, text), f"{fields}, {COLUMNS}")


def with_counts(rows: DataFrame, size_b: int, most: int) -> DataFrame:
    """For ``rows(row_no, links)``: n_best and count_sum of each row.

    The ``most`` frequent links are looked up in a table that every task holds; that
    covers nearly all.  The rest, each rare, meet their counts in a join.
    """
    counted = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    highest = F.max("times").over(Window.partitionBy(F.col("link") % size_b))
    counted = stored(counted.withColumn("best", F.col("times") == highest), "links")
    common = counted.orderBy(F.desc("times"), "link").limit(most).toPandas().sort_values("link")
    link, times, best = (common[c].to_numpy() for c in ("link", "times", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = 4 * whole.column("links").value_lengths().to_numpy(zero_copy_only=False)
            for batch in (whole.slice(start, stop - start) for start, stop in runs(sizes, LOOKED_UP)):
                own = batch.column("links")
                found = own.flatten().to_numpy()
                row = np.repeat(np.arange(len(own)), np.asarray(own.value_lengths()))
                place = np.minimum(np.searchsorted(link, found), max(0, len(link) - 1))
                known = link[place] == found if len(link) else np.zeros(len(found), bool)
                count = lambda values: pa.array(np.bincount(row[known], values[place[known]], len(own)).astype(np.int64))
                left = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(own)))])
                yield pa.RecordBatch.from_arrays([batch.column("row_no"), count(best), count(times), pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(found[~known]))],
                                                 ["row_no", "n_best", "count_sum", "rest"])

    looked_up = stored(rows.select("row_no", "links").mapInArrow(look_up, "row_no long, n_best long, count_sum long, rest array<int>"), "looked-up")
    rare = looked_up.select("row_no", F.explode("rest").alias("link")).join(counted, "link").groupBy("row_no").agg(F.count_if("best").alias("more_best"), F.sum("times").alias("more"))
    return looked_up.join(rare, "row_no", "left").select("row_no", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def alignment(docs: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text", most: int = 500_000) -> DataFrame:
    """How the tokens of A and B match in each document, and in how far as elsewhere in the corpus.

    Columns: ``key``; n_a, n_b, n_groups and n_links; n_best, the links that are their
    B token's most frequent ones in the corpus; count_sum, how often the links occur
    in the corpus; groups_sha256, a digest of the groups.  A text that is null, empty or
    not covered byte for byte by both has no tokens.  Repeated rows count each time.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(aligned(rows, tokenizer_json, model), "aligned")
    counts = with_counts(rows, len(SentencePieceProcessor(model_proto=model)), most)
    out = rows.select("row_no", "key", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups_sha256").join(counts, "row_no")
    return out.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

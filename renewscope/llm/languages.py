"""Tells the language of texts by logistic regression on character n-grams.

A text's features are its runs of one to three characters, weighted by TF-IDF:
how large a part of the text's n-grams they are, and how few documents have them.
The regression is sparse (elastic net) and learns by following the regularised
leader, on several shards of a labelled sample at once; their states are averaged
after each pass.  A temperature, fitted on rows kept back from that, turns its
output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.llm.batches import slices
from renewscope.session import stored

UNKNOWN = "und"
BUCKETS = 1 << 16  # n-grams are told apart by a hash of 16 bits
PART = 1 << 20  # characters of a text that are looked at at once
SHARDS = 8
PASSES = 4
STEP, SMOOTH, L1, L2 = 2.0, 0.01, 1e-4, 1e-4  # learning rate, its smoothing, and the two penalties
TEMPERATURES = np.geomspace(0.02, 20, 200)


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, in parts.

    Case doesn't count, and whatever lies between two words counts as one boundary.
    """
    for start in range(0, len(text), PART):
        codes = np.frombuffer(text[start:start + PART].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate([[0], np.where(letters()[codes], codes, 0), [0]]).astype(np.uint32)
        codes = codes[np.concatenate([[True], (codes[1:] | codes[:-1]) > 0])]
        if len(codes) < 2:
            continue
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
        three = ((two[:-1] ^ (two[:-1] >> np.uint32(15))) + codes[2:]) * np.uint32(0xC2B2AE35)
        yield np.concatenate([one[codes > 0], two, three]) >> np.uint32(16)


def held_out(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def rarity(texts: DataFrame) -> np.ndarray:
    """The IDF of each bucket over all rows of ``texts(text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, "text", PART):
            for text in batch.column("text").to_pylist():
                seen = np.zeros(BUCKETS, bool)
                for part in grams(text or ""):
                    seen[part] = True
                docs += seen
                total += 1
        found = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *found], pa.int64()), pa.array([total, *docs[found]], pa.int64())], ["bucket", "docs"])

    rows = texts.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(BUCKETS + 1)
    docs[rows["bucket"].to_numpy()] = rows["docs"]  # the total comes last
    return np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text, and how often each occurs."""
    counts = np.zeros(BUCKETS, np.int64)
    for part in grams(text):
        counts += np.bincount(part, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def probabilities(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Leader:
    """The state of the regression: ``z`` and ``n`` for each bucket and language."""

    def __init__(self, z: np.ndarray, n: np.ndarray):
        self.z, self.n = z, n

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((SMOOTH + np.sqrt(n)) / STEP + L2))

    def learn(self, found: np.ndarray, values: np.ndarray, label: int) -> None:
        own = self.weights(found)
        error = probabilities(values @ own)
        error[label] -= 1
        slope = values[:, None] * error
        grown = self.n[found] + slope ** 2
        self.z[found] += slope - (np.sqrt(grown) - np.sqrt(self.n[found])) / STEP * own
        self.n[found] = grown


def labelled_sample(docs: DataFrame, key: str, text: str, lang: str, per_language: int, seed: int) -> DataFrame:
    """(lang, draw, found, times) of some ``per_language`` documents of each language; copies of a text count once.

    ``found`` and ``times`` are the n-gram counts, ``draw`` is an even hash of the text.
    The rows lie in SHARDS files, in random order.
    """
    known = docs.where(~held_out(key) & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.withColumn("draw", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)))
    sizes = known.groupBy("lang").agg((per_language * 1_000_000 / F.count("*")).alias("most"))
    taken = known.join(F.broadcast(sizes), "lang").where("draw < most")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            rows = [counted(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), *(pa.array(c, pa.list_(pa.int32())) for c in zip(*rows))], ["lang", "draw", "found", "times"])

    described = taken.mapInArrow(describe, "lang string, draw long, found array<int>, times array<int>").where(F.size("found") > 0)
    alike = described.groupBy("draw", "lang", "found", "times").count().drop("count")
    return stored(alike.repartition(SHARDS, "draw").sortWithinPartitions("draw", "lang"), "languages")


class Detector:
    """A fitted detector: ``weights`` hold a row for each bucket and a column for each of ``languages``."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights.astype(np.float32)

    def detect(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without letters."""
        total, size = np.zeros(len(self.languages)), 0
        for part in grams(text or ""):
            total += self.weights[part].sum(axis=0, dtype=np.float64)
            size += len(part)
        if not size or not self.languages:
            return UNKNOWN, 0.0
        chances = probabilities(total / size)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 4000, seed: int = 7) -> Detector:
    """Fit on a sample of some ``per_language`` documents of each language, without the held-out fold.

    The IDF comes from all documents that may be learnt from.  The languages, and with
    them the state that the driver averages, are those of the column ``lang``.
    """
    sample = labelled_sample(docs, key, text, lang, per_language, seed)
    names = [r.lang for r in sample.select("lang").distinct().orderBy("lang").collect()]
    if not names:
        return Detector([], np.zeros((BUCKETS, 0)))
    idf = rarity(docs.where(~held_out(key) & F.col(lang).isNotNull()).select(F.col(text).alias("text")))
    growing, rest = sample.where("draw % 5 > 0"), sample.where("draw % 5 = 0")
    if growing.isEmpty() or rest.isEmpty():
        growing = rest = sample
    state = Leader(*np.zeros((2, BUCKETS, len(names))))
    for _ in range(PASSES):
        state = one_pass(growing, names, idf, state)
    weights = state.weights()
    return Detector(names, weights * idf[:, None] / temperature(rest, names, idf, weights))


def examples(batch: pa.RecordBatch, names: list[str], idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The buckets, their TF-IDF and the language's number of each row."""
    for lang, found, times in zip(*(batch.column(c) for c in ("lang", "found", "times"))):
        found, times = found.values.to_numpy(), times.values.to_numpy()
        yield found, times * idf[found] / times.sum(), names.index(lang.as_py())


def one_pass(rows: DataFrame, names: list[str], idf: np.ndarray, state: Leader) -> Leader:
    """Every partition of ``rows`` learns from ``state`` on; returns the average of their states."""
    z, n = state.z, state.n

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = Leader(z.copy(), n.copy()), 0
        for batch in batches:
            for found, values, label in examples(batch, names, idf):
                own.learn(found, values, label)
            size += batch.num_rows
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([own.z.tobytes()]), pa.array([own.n.tobytes()])], ["z", "n"])

    shards = rows.coalesce(SHARDS).mapInArrow(learn, "z binary, n binary").collect()
    return Leader(*(sum(np.frombuffer(s[name]) for s in shards).reshape(z.shape) / len(shards) for name in ("z", "n")))


def temperature(rows: DataFrame, names: list[str], idf: np.ndarray, weights: np.ndarray) -> float:
    """The temperature under which ``rows`` are likeliest, counting one more error than seen, so that no score is certain."""
    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, wrong = np.zeros((2, len(TEMPERATURES)))
            for found, values, label in examples(batch, names, idf):
                chance = probabilities(values @ weights[found] / TEMPERATURES[:, None])[:, label]
                right += np.log(np.maximum(chance, 1e-12))
                wrong += np.log(np.maximum(1 - chance, 1e-12))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(right))), pa.array(right), pa.array(wrong), pa.array([batch.num_rows] * len(right))], ["place", "right", "wrong", "docs"])

    sums = rows.mapInArrow(likelihoods, "place long, right double, wrong double, docs long").groupBy("place").agg(*[F.sum(c).alias(c) for c in ("right", "wrong", "docs")])
    likelihood = F.col("right") + F.col("wrong") / (F.col("docs") + 1)
    return float(TEMPERATURES[sums.orderBy(likelihood.desc(), "place").first().place])


def languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 4000) -> DataFrame:
    """One row per document: ``key``, held_out, lang_pred and score (its probability).

    ``lang`` is only learnt from, never read for a prediction.  Texts that are null or
    have no letter get UNKNOWN with a score of 0, as do all texts if no document has a
    language.  Repeated rows get equal results.
    """
    detector = fit(docs, key, text, lang, per_language)
    slim = docs.select(F.col(key).alias("key"), held_out(key).alias("held_out"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            names, scores = zip(*map(detector.detect, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores)], ["key", "held_out", "lang_pred", "score"])

    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("key", key)

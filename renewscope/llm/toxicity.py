"""Scores the toxicity of texts with gradient-boosted trees over a few dense features.

The features are rates and counts of abusive words, of their masked spellings and
of such words near a second person, of capitals, exclamation and question marks
and symbols.  Beside the abusive words listed here, the scorer learns those that
mark toxic documents in the labelled sample, in whatever language.  Isotonic
regression, fitted on rows that the trees haven't seen, turns the trees' output
into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.llm.batches import slices, unused
from renewscope.llm.words import word_hashes
from renewscope.session import stored

# Abusive words in English, German, French and Spanish.
ABUSE = """
    idiot idiots idiotic stupid moron morons moronic loser losers scum trash garbage pathetic disgusting worthless clown clowns
    dumb dumbass imbecile fool fools jerk creep coward freak filth vermin pig bastard bitch asshole bullshit shit fuck fucking hate
    idioten dumm dummkopf versager abschaum arschloch ekelhaft wertlos
    imbécile crétin connard débile ordure minable dégoûtant salaud merde
    idiota imbécil estúpido basura escoria patético asqueroso inútil perdedor mierda cabrón
""".split()
# What stands for a letter in a masked word.
MASKS = {"a": "a@4*", "e": "e3*", "i": "i1!*", "o": "o0*", "s": "s$5", "u": "u*", "t": "t7"}
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi ton ta vous votre tú ti usted vosotros eres".split()
FEATURES = ["abuse", "abuse_rate", "kinds", "masked", "near_person", "capitals", "marks", "symbols", "learnt", "learnt_rate", "learnt_kinds"]
NEAR = 40  # characters between an abusive word and a second person

WORDS = r"(?:^|[^\pL\d])(?:" + "|".join(map(re.escape, ABUSE)) + r")(?:$|[^\pL\d])"
MASKED = r"(?:^|[^\pL\d])(?:" + "|".join("".join(f"[{re.escape(MASKS[c])}]" if c in MASKS else c for c in w) for w in ABUSE if len(w) > 3 and w.isascii()) + r")(?:$|[^\pL\d])"
FIND = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, ABUSE)) + r")(?!\w)")
PERSON = re.compile(r"(?<!\w)(?:" + "|".join(SECOND_PERSON) + r")(?!\w)")

KIND = np.zeros(256, np.uint8)  # 1 letter or digit, 2 capital, 3 exclamation or question mark, 4 other symbol
KIND[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 1
KIND[65:91] = 2
KIND[[33, 63]] = 3
KIND[[ord(c) for c in "#$%&*@^~_+=<>|\\"]] = 4
# For the learnt words: all ASCII characters but letters and digits part words.
PARTS_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def learnt_counts(lower: pa.Array, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each text are in ``learnt`` (sorted hashes), and how many different ones."""
    words, bounds, _, _ = word_hashes(lower, PARTS_WORDS)
    if not len(learnt) or not len(words):
        return (np.zeros(len(lower), np.int64),) * 2
    place = np.minimum(np.searchsorted(learnt, words), len(learnt) - 1)
    hits = np.flatnonzero(learnt[place] == words)
    text = np.searchsorted(bounds, hits, side="right") - 1
    kinds = np.unique(text * len(learnt) + place[hits]) // len(learnt)
    return np.bincount(text, minlength=len(lower)), np.bincount(kinds, minlength=len(lower))


def measured(texts: pa.Array, learnt: np.ndarray) -> np.ndarray:
    """A row of FEATURES for each text; null and empty texts have zeros."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lower = pc.utf8_lower(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = np.maximum(np.diff(offsets), 1)
    if offsets[-1] > offsets[0]:
        kind = KIND[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
        for column, wanted in ((5, 2), (6, 3), (7, 4)):
            out[:, column] = np.diff(np.searchsorted(np.flatnonzero(kind == wanted), offsets - offsets[0])) / size
    suspect = np.flatnonzero(pc.match_substring_regex(lower, MASKED).to_numpy(zero_copy_only=False) | pc.match_substring_regex(lower, WORDS).to_numpy(zero_copy_only=False))
    for i, text in zip(suspect, lower.take(pa.array(suspect)).to_pylist()):
        plain = list(FIND.finditer(text))
        masked = pc.count_substring_regex(pa.array([FIND.sub(" ", text)]), MASKED)[0].as_py()
        near = sum(bool(PERSON.search(text, max(0, m.start() - NEAR), m.end() + NEAR)) for m in plain)
        hits = len(plain) + masked
        out[i, :5] = hits, 1000 * hits / size[i], len({m[0] for m in plain}), masked, near
    out[:, 8], out[:, 10] = learnt_counts(lower, learnt)
    out[:, 9] = 1000 * out[:, 8] / size
    return out


def with_features(docs: DataFrame, learnt: np.ndarray, text: str = "text", features: str = "features") -> DataFrame:
    """``docs`` with the array column ``features`` (replaced if it exists)."""
    kept = docs.drop(features)
    schema = kept.withColumn(features, F.array(F.lit(0.0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 4 << 20):
            found = measured(batch.column(text), learnt)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, features])

    return kept.mapInArrow(run, schema)


def held_out(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no scorer learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_rows: int, seed: int) -> DataFrame:
    """Documents to learn from: (key, label), some ``most_rows`` by hash of the key, copies of a text once.

    Rows of the held-out fold and rows without a 0/1 label are left out.
    """
    known = labels.where(~held_out(key) & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).distinct()
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    taken = known.where(chance < most_rows / max(1, known.count()))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key")).join(F.broadcast(taken), "key")
    return stored(texts.groupBy("text_key", "label").agg(F.min("key").alias("key")).select("key", "label"), "labelled")


def telling_words(texts: DataFrame, share: float, least: int = 3, most: int = 20_000) -> np.ndarray:
    """Sorted hashes of the words that mark toxic documents in ``texts(text, label)``.

    Such a word occurs in ``least`` toxic documents or more, mostly in toxic ones, and
    so often that chance would hardly do it for any word, given the ``share`` of toxic
    documents (Chernoff's bound).  The ``most`` telling ones are taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            words, bounds, _, _ = word_hashes(pc.utf8_lower(pc.fill_null(batch.column("text"), "")), PARTS_WORDS)
            own = [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            toxic = np.repeat(batch.column("label").to_numpy(), [len(w) for w in own])
            found, at = np.unique(np.concatenate(own), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, toxic, len(found))), pa.array(np.bincount(at, minlength=len(found)))], ["word", "toxic", "docs"])

    counted = texts.select("text", "label").mapInArrow(run, "word long, toxic double, docs long")
    counted = stored(counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(F.col("docs") >= least), "words")
    part = F.col("toxic") / F.col("docs")
    clean = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    evidence = F.col("docs") * (part * F.log(part / share) + clean)
    telling = counted.where((F.col("toxic") >= least) & (part >= max(0.5, share))).withColumn("evidence", evidence)
    rows = telling.where(F.col("evidence") > float(np.log(max(1, counted.count())))).orderBy(F.desc("evidence"), "word").limit(most).collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


class Scorer:
    """A fitted scorer; ``share`` stands in where the labels hold only one class, or none."""

    def __init__(self, learnt: np.ndarray | None = None, trees=None, calibration=None, share: float = 0.0):
        self.learnt, self.trees, self.calibration, self.share = learnt, trees, calibration, share

    def score(self, docs: DataFrame, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
        """``docs`` with ``score``, the probability that a text is toxic (replaced if it exists)."""
        kept = [c for c in docs.columns if c != score and (keep_text or c != text)]
        if self.trees is None:
            return docs.select(*kept).withColumn(score, F.lit(self.share))
        features = unused(docs, "features")
        described = with_features(docs, self.learnt, text, features)
        vectors = described.select(F.struct(*kept).alias("row_kept"), array_to_vector(features).alias("vector"))
        raw = self.trees.transform(vectors).select("row_kept", vector_to_array("probability")[1].alias("margin"))
        return self.calibration.transform(raw).select("row_kept.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated"))).alias(score))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_rows: int = 50_000, seed: int = 7) -> Scorer:
    """Fit on a sample of the labelled documents, some ``most_rows`` at most, without the held-out fold.

    Four fifths grow the trees, the rest calibrates.  Rows with equal features count
    once, and a leaf holds a hundredth of the rows at least, so that no group of
    copies is learned by heart.
    """
    sample = labelled_sample(docs, labels, key, text, label, most_rows, seed)
    rows, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == rows:
        return Scorer(share=float(bool(toxic)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    learnt = telling_words(texts, toxic / rows)
    described = with_features(texts, learnt).select("features", "label").distinct()
    # The trees read the sample many times; it is small, and stored for that.
    described = stored(described.select(array_to_vector("features").alias("vector"), "label", (F.pmod(F.xxhash64("features"), F.lit(5)) == 0).alias("calibrates")), "described").coalesce(4)
    growing, rest = described.where("NOT calibrates"), described.where("calibrates")
    if growing.select("label").distinct().count() < 2 or rest.isEmpty():
        growing = rest = described
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=max(1, growing.count() // 100), seed=seed).fit(growing)
    margins = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(margins)
    return Scorer(learnt, trees, calibration)


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, held_out, score (0 to 1) and predicted (1 from a score of 0.5)."""
    scored = fit(docs, labels, key, text).score(docs.select(key, text), text, keep_text=False)
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that are probably toxic; its columns stay."""
    score = unused(docs, "score")
    return fit(docs, labels, key, text).score(docs, text, score).where(F.col(score) < 0.5).select(*docs.columns)

"""Byte-pair encoding of document texts, and decoding, with a public tokenizer file.

Texts are split into words, each distinct word of a batch is merged once (see
``merges``), and the ids are put together per document.  A null text counts as
empty and has no ids.  Rows keep to themselves: repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewscope.llm.batches import Encoded, slices
from renewscope.llm.merges import Merges, byte_chars, spans
from renewscope.llm.pieces import Splitter


class WordEncoder:
    """Encodes distinct words by the merge table of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.merges, self.splitter = Merges(tokenizer_json), Splitter(tokenizer_json)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number: dict[bytes | int, int] = {}  # of each distinct piece or special token
        which: list[int] = []
        per_word = np.empty(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            found = self.splitter.split(word)
            which += [number.setdefault(piece, len(number)) for piece in found]
            per_word[i] = len(found)
        special = [(i, piece) for piece, i in number.items() if isinstance(piece, int)]
        ids, counts = self.merges.encode([b"." if isinstance(piece, int) else piece for piece in number])
        starts = np.cumsum(counts) - counts
        for i, token in special:
            ids[starts[i]] = token
        place = np.array(which, dtype=np.int64)
        total = np.concatenate([[0], np.cumsum(counts[place])])
        bounds = np.concatenate([[0], np.cumsum(per_word)])
        return ids[spans(starts[place], counts[place])], np.diff(total[bounds])


class Decoder:
    """Turns ids back into text as the tokenizer file's decoder does.

    Without a decoder the tokens are joined with spaces; a byte-level one joins
    their bytes and replaces what isn't UTF-8.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.joins_bytes = bool(spec["decoder"])
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = [names.get(i, "") for i in range(max(names) + 1)]
        if self.joins_bytes:
            byte_of = {c: b for b, c in enumerate(byte_chars())}
            added = {t["content"] for t in spec["added_tokens"]}
            tokens = [t.encode() if t in added else bytes(map(byte_of.__getitem__, t)) for t in tokens]
        else:
            tokens = [t.encode() for t in tokens]
        self.tokens = pa.array(tokens, pa.binary())

    def __call__(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The text, in UTF-8, of each run of ids between two bounds."""
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.tokens.take(pa.array(ids)))
        texts = pc.binary_join(lists, b"" if self.joins_bytes else b" ").to_pylist()
        return [t.decode("utf-8", "replace").encode() for t in texts] if self.joins_bytes else texts


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``ids`` (replaced if it exists)."""
    kept = docs.drop(ids)
    schema = kept.withColumn(ids, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in slices(batches, text):
            for start, flat, bounds in Encoded(batch.column(text), encoder).groups():
                part = batch.slice(start, len(bounds) - 1)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the array column ``ids`` in ``text``; null ids give an empty text."""
    kept = docs.drop(text)
    schema = kept.withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer_json)
        for batch in batches:
            column = batch.column(ids)
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))])
            out = decoder(column.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary()).cast(pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Columns: ``key``, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).  The ids
    stay in the Python worker, so only the digests return to the JVM.
    """
    slim = docs.select(key, text)
    kind = slim.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = WordEncoder(tokenizer_json), Decoder(tokenizer_json)
        for batch in slices(batches, text):
            encoded = Encoded(batch.column(text), encoder)
            of_ids, of_text = [], []
            for _, flat, bounds in encoded.groups():
                raw = memoryview(flat.astype("<u4").tobytes())
                of_ids += [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
                of_text += [hashlib.sha256(t).hexdigest() for t in decoder(flat, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(encoded.lengths, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return slim.mapInArrow(run, f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")

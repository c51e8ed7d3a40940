"""Encoding equals the tokenizer library's, and decoding returns what it returns."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from renewscope.llm import bpe

FILES = [Path(os.environ["TOKENIZER_DIR"]) / n for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]
WORD = FILES[0]

# Texts made up for the test: odd spaces, special token strings, several scripts, long runs.
TEXTS = [None, "", " ", "a", "Hello,  World!\n\tIt's 42's", "aaaaaaaaaaaaa" * 50, "x<|endoftext|>y <|startoftext|>",
         "ΑΣ ΟΔΟΣ İstanbul ﬁne é ́x", "日本語 テスト 🙂🙂‍♀️", "a b c\x1cd\x85e", "é" * 3000, "0123456789 " * 99]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_round_trip_equals_library(spark):
    library = Tokenizer.from_file(str(WORD))
    got = {r.doc_id: r for r in bpe.round_trip(rows(spark, TEXTS), WORD.read_text()).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encode_and_decode_columns(spark):
    library = Tokenizer.from_file(str(WORD))
    coded = bpe.encode(rows(spark, TEXTS), WORD.read_text())
    for r in bpe.decode(coded, WORD.read_text()).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.ids) == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert bpe.round_trip(rows(spark, TEXTS).limit(0), WORD.read_text()).count() == 0


@pytest.mark.parametrize("file", FILES, ids=lambda f: f.stem)
def test_words_equal_library(file):
    library, encoder = Tokenizer.from_file(str(file)), bpe.WordEncoder(file.read_text())

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
    def check(words):
        ids, counts = encoder(words)
        wanted = [library.encode(w, add_special_tokens=False).ids for w in words]
        assert counts.tolist() == [len(w) for w in wanted]
        assert ids.tolist() == [i for w in wanted for i in w]

    check()

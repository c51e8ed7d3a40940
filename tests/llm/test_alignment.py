"""Token alignment against a plain version that encodes whole texts with the libraries."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from renewscope.llm import alignment
from renewscope.llm.merges import byte_chars
from tests.llm.test_bpe import FILES, TEXTS

A = FILES[1].read_text()
MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
LIBRARY_A, LIBRARY_B = Tokenizer.from_str(A), SentencePieceProcessor(model_proto=MODEL)
LIBRARY_A.encode_special_tokens = True
NAMES = {i: t for t, i in LIBRARY_A.get_vocab().items()}
BYTE = {c: b for b, c in enumerate(byte_chars())}


def whole(text):
    """(ids by A, ids by B, groups) of a text encoded as a whole."""
    a, b = LIBRARY_A.encode(" " + text, add_special_tokens=False).ids if text else [], LIBRARY_B.encode(text or "")
    parts_a = [bytes(BYTE[c] for c in NAMES[i]) for i in a]
    parts_b = [bytes([int(LIBRARY_B.id_to_piece(i)[3:5], 16)]) if LIBRARY_B.is_byte(i) else LIBRARY_B.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return [], [], []
    found, i, j = [([], [])], 0, 0
    ends_a, ends_b = [sum(map(len, parts_a[:k + 1])) for k in range(len(a))], [sum(map(len, parts_b[:k + 1])) for k in range(len(b))]
    for end in sorted({*ends_a, *ends_b}):
        if end in ends_a:
            found[-1][0].append(a[i])
            i += 1
        if end in ends_b:
            found[-1][1].append(b[j])
            j += 1
        if end in ends_a and end in ends_b:
            found.append(([], []))
    return a, b, found[:-1]


ODD = [" lead", "trail ", "a  b", "tab\t next", "line \n\n line", "a <|endoftext|> <s> b", "it's  'll", "▁ x", "<0x41>", "\x00 a", "  b c", "x" * 40, "word " * 30, "日本語の 文章 です", "ﬁ é é", "a\x1c b", "a \x85 b"]


@pytest.mark.parametrize("most", [0, 5, 500_000])
def test_against_whole_texts(spark, most):
    texts = [None, ""] + [t for t in TEXTS if t] + ODD + ODD[:3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1), (3, "a b", 1)], "doc_id long, text string, links int").repartition(3)
    wanted = [whole(t) for t in texts + ["a b", "a b"]]
    links = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in wanted]
    count = Counter(link for own in links for link in own)
    top = {b: max(n for link, n in count.items() if link[1] == b) for _, b in count}
    expected = []
    for i, (a, b, groups), own in zip([*range(len(texts)), None, 3], wanted, links, strict=True):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected.append((i, len(a), len(b), len(groups), len(own), sum(count[x] == top[x[1]] for x in own), sum(count[x] for x in own), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    got = alignment.alignment(docs, A, MODEL, most=most)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert alignment.alignment(spark.createDataFrame([], "doc_id long, text string"), A, MODEL).count() == 0


def test_pieces_equal_whole_texts(monkeypatch):
    monkeypatch.setattr(alignment, "PART", 7)
    aligner = alignment.Aligner(A, MODEL)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from("  \n\t'sab1.,"), st.characters(codec="utf-8", exclude_characters="▁")), min_size=1, max_size=40))
    def check(text):
        found = aligner.align([p for part in alignment.parts(text) for p in alignment.BETWEEN_WORDS.split(part)])
        a, b, groups = whole(text)
        assert found.exact.all() == bool(groups)
        if groups:
            assert b"".join(found.written.to_pylist()).decode() == "".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) + ";" for x, y in groups)
            assert found.counts.sum(axis=0).tolist() == [len(a), len(b), len(groups)]

    check()


def test_long_texts_in_parts(spark, monkeypatch):
    text = "some words, 日本語の and\n others " * 40
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    wanted = alignment.alignment(docs, A, MODEL).first()
    batch = docs.select("text").toArrow().to_batches()
    monkeypatch.setattr(alignment, "PART", 50)
    one = alignment.align_batches(iter(batch), A, MODEL, "text")
    assert next(one).column("groups_sha256")[0].as_py() == wanted.groups_sha256

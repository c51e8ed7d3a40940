"""Token counts and packed id files against the tokenizer library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from renewscope.llm import id_files, simple8b, token_counts
from tests.llm.test_bpe import FILES, TEXTS, rows

WORD, BYTE = FILES


def test_counts_equal_library(spark):
    texts = TEXTS + [" lead", "trail ", "a  b", "tab\t next", "line \n\n line", "a <|endoftext|> b", "it's  'll"]
    library = Tokenizer.from_file(str(BYTE))
    for r in token_counts.token_counts(rows(spark, texts), BYTE.read_text(), 5).collect():
        n = len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 5, len((texts[r.doc_id] or "").encode())), texts[r.doc_id]


def test_counts_equal_library_on_any_text():
    import pyarrow as pa
    library = Tokenizer.from_file(str(BYTE))
    counter = token_counts.Counter(BYTE.read_text(), token_counts.whole_tokens(BYTE.read_text()))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sa1.  "), st.characters(codec="utf-8")), max_size=20), min_size=1, max_size=6))
    def check(texts):
        assert counter.column(pa.array(texts)).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]

    check()


def test_id_files(spark, tmp_path):
    library = Tokenizer.from_file(str(WORD))
    docs = rows(spark, TEXTS).repartition(5)
    id_files.write_ids(docs, WORD.read_text(), 2, str(tmp_path / "ids"))
    got = id_files.digests(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    ids = {r.key: list(r.ids) for r in id_files.read_ids(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for r, text in zip(got, TEXTS, strict=True):
        wanted = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert ids[r.doc_id] == wanted
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(wanted), zlib.crc32(np.array(wanted, "<u4").tobytes()))
        start += len(wanted)


def test_id_files_of_an_empty_table(spark, tmp_path):
    id_files.write_ids(rows(spark, TEXTS).limit(0), WORD.read_text(), 2, str(tmp_path / "none"))
    assert id_files.digests(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 300, 49408, 1 << 40, (1 << 64) - 1])
def test_packing_round_trip(n, top):
    values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64, endpoint=True)
    values[::3] = 0
    words, offsets = simple8b.pack(values)
    assert (simple8b.unpack(words, offsets, n) == values).all()

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.bpe import WORD_TOKENIZER, PrefixBpe, document_tokens, encoded_documents, read_tokenizer


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def bpe():
    return PrefixBpe(read_tokenizer(WORD_TOKENIZER))


def check(library, bpe, text):
    want = library.encode(text, add_special_tokens=False).ids
    ids, decoded = bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n ",
        "Hello world!! aaaa aaaaaaa",
        "<|endoftext|> a<|startoftext|>b",
        "Σας ΟΔΟΣ İstanbul Straße naïve é 漢字",
        "don't we'll 3.14 '' \x1ca\x85b​c\te",
        "a" * 5000 + "!" * 77,
    ],
)
def test_equals_the_library(library, bpe, text):
    check(library, bpe, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abeinorst' !<|>\n12é") | st.characters(codec="utf-8"), max_size=60))
def test_random_texts_equal_the_library(library, bpe, text):
    check(library, bpe, text)


def test_odd_rows(spark):
    schema = "doc_id long, text string, tokens int, ids string"
    rows = [(1, None, 1, None), (1, None, 1, None), (None, "a b", None, "x")]
    js = read_tokenizer(WORD_TOKENIZER)
    got = encoded_documents(spark.createDataFrame(rows, schema), js).collect()
    assert sorted(len(r.tokens.ids) for r in got) == [0, 0, 8]
    assert encoded_documents(spark.createDataFrame([], schema), js).count() == 0


def test_documents_table(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_tokens(spark, sf0001).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()

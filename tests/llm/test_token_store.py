import re
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import tessera
from tessera.llm.bpe import read_tokenizer
from tessera.llm import token_store
from tessera.llm.token_store import BYTE_TOKENIZER, TextEncoder, document_store, read_dictionary, read_document, read_tokens, write_tokens

JSON = read_tokenizer(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_str(JSON)
ENCODER = TextEncoder(JSON)


def ids_of(text):
    return np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "The", " ", "\n", "  ", "'s", ".", "12", "é", "\t", "<|endoftext|>", "\x1f", "　", "word", "\r\n"]) | st.text(max_size=3), max_size=25).map("".join))
def test_pieces_encode_like_the_whole_text(text):
    assert ENCODER.encode(text) == ids_of(text)


def test_texts_encoded_together_stay_apart():
    texts = ["", "One two", " \n", "two  three\n", "\tone\x1c two", "<|endoftext|>\nx", "é " * 60_000, "\n\nlast", "two\u2028"]
    assert list(ENCODER.encode_all(texts)) == [ids_of(t) for t in texts]


def test_kinds_of_characters_are_those_of_the_tokenizer():
    every = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    for kind in (token_store._LETTERS, token_store._SIGNS, "0-9"):
        run = "".join(c for c in every if re.fullmatch(f"[{kind}]", c))
        assert len(LIBRARY.pre_tokenizer.pre_tokenize_str(" " + run)) == 1
        assert len(LIBRARY.pre_tokenizer.pre_tokenize_str(f"a{run}1" if kind == token_store._SIGNS else f"!{run}!")) == 3


@pytest.mark.parametrize("space", [c for c in map(chr, range(0x10000)) if c.isspace() or c in "\u180e\u200b\ufeff"])
def test_white_space_encodes_like_the_whole_text(space):
    text = f"{space}One{space}two {space}three{space} four{space}{space}{space}five\n{space}six{space}\n"
    assert ENCODER.encode(text) == ids_of(text)


def test_a_word_is_encoded_once_whatever_stands_around_it(monkeypatch):
    texts = ["One two, one\n\ntwo; (two)\t two", "\n\n  one two!\n", " two: one-two/two"]
    encoder, asked = TextEncoder(JSON), []
    encode_lines = encoder.encode_lines
    monkeypatch.setattr(encoder, "encode_lines", lambda lines, *more: asked.extend(lines) or encode_lines(lines, *more))
    assert [encoder.encode(t) for t in texts] == [ids_of(t) for t in texts]
    words = [w for w in asked if w.strip(" ").isalpha()]
    assert sorted(words) == [" one", " two", "One", "two"]


def test_long_texts_are_encoded_in_parts():
    encoder = TextEncoder(JSON, together=50)
    texts = ["It's a text of some length, 12 words\n\nor  more <|endoftext|> than that. " * 9, "short", "nospace" * 20, "a b " * 40]
    assert len(list(encoder.parts(texts[0]))) > 5
    assert list(encoder.encode_all(texts)) == [ids_of(t) for t in texts]


def test_round_trip(spark, out_dir):
    # Rows made up for the test: null and repeated ids, null, empty and long texts.
    rows = [(i, f"text number {i} of the store", 1) for i in range(300)] + [(None, "no id", 1), (5, None, 1), (5, "", 1), (7, "long " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_tokens(docs, f"{out_dir}/store", JSON)
    got = sorted(read_tokens(spark, f"{out_dir}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == sorted((str(i), ids_of(t) + bytes(4)) for i, t, _ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert sorted(map(len, read_document(spark, f"{out_dir}/store", 5)))[:2] == [4, 4]
    assert read_document(spark, f"{out_dir}/store", 12) == [ids_of(rows[12][1]) + bytes(4)]
    assert read_dictionary(spark, f"{out_dir}/store").content
    spark.createDataFrame([(bytearray(),)], "content binary").write.mode("overwrite").parquet(f"{out_dir}/store/dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_document(spark, f"{out_dir}/store", 12)


LATER_READER = """
import sys
from pyspark.sql import SparkSession
from tessera.llm.token_store import read_document, read_tokens
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "1").getOrCreate()
print(read_document(spark, sys.argv[1], 12)[0].hex(), read_tokens(spark, sys.argv[1]).count())
"""


def test_a_later_process_reads_the_store_from_its_path(spark, out_dir):
    docs = spark.createDataFrame([(i, f"text number {i} of the store") for i in range(300)], "doc_id long, text string")
    write_tokens(docs, f"{out_dir}/kept", JSON)
    assert read_dictionary(spark, f"{out_dir}/kept").content
    root = str(Path(tessera.__file__).parents[1])
    found = subprocess.run([sys.executable, "-c", LATER_READER, f"{out_dir}/kept"], cwd=root, capture_output=True, text=True, check=True, timeout=300)
    assert found.stdout.split() == [(ids_of("text number 12 of the store") + bytes(4)).hex(), "300"]


def test_empty_table(spark, out_dir):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{out_dir}/none", JSON)
    assert read_tokens(spark, f"{out_dir}/none").count() == 0


def test_documents_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    start = 0
    for r in sorted(document_store(spark, sf0001).collect(), key=lambda r: r.doc_id):
        ids = ids_of(texts[r.doc_id]) + bytes(4)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens

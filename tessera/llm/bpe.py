"""Byte-pair encoding by dynamic programming over the prefixes of a word.

The byte-pair encoding of a prefix ends in one certain token. A token that ends at
a place is that one if it stays apart from the last token of the prefix before it,
that is, if the merges would not join anything across their boundary. So one pass
over a word, trying the vocabulary tokens that end at each place, finds the last
token of every prefix, and following the tokens back from the end gives the ids.
No merge is ever carried out, and a word of any length takes time in proportion.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.columns import packed
from tessera.llm.memo import PieceMemo, last_used
from tessera.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
_NEVER = 1 << 60


class PrefixBpe:
    """Encoder and decoder for a tokenizer file whose model is BPE with an end-of-word suffix.

    Normalising and splitting into words follow the file; white space only separates words.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalise, self.split_words = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary = tokenizer.get_vocab()
        self.token_of = np.full(max(self.vocabulary.values()) + 1, "", object)
        self.token_of[list(self.vocabulary.values())] = list(self.vocabulary)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        # For each token: the tokens it merges with on its right, and the ranks of these merges.
        self.merges: dict[int, dict[int, int]] = {}
        # For each merged token: its two parts and the rank of the merge.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b = self.vocabulary[left], self.vocabulary[right]
            self.merges.setdefault(a, {})[b] = rank
            self.parts.setdefault(self.vocabulary[left + right], (a, b, rank))
        # The automaton finds every vocabulary token that is a suffix of each prefix.
        self.suffixes = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            if token not in special:
                key = self.marked(token.removesuffix(self.suffix)) if token.endswith(self.suffix) else token
                self.suffixes.add_word(key, (len(key), i))
        self.suffixes.make_automaton()
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.apart: dict[tuple[int, int], bool] = {}
        self.words = PieceMemo(lambda words: (self.packed(self.encode_word(word)) for word in words), 4_500_000)
        self.pieces = PieceMemo(self.encode_pieces, 4_500_000)

    @staticmethod
    def marked(word: str) -> str:
        """The word with its last character replaced by one that only ends words."""
        return word[:-1] + chr(ord(word[-1]) + 0x10000)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that touch the right (1) or left (0) edge while ``token`` is built up,
        each with the rank of the merge that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            found = self.edges[side][token] = [(token, _NEVER)]
            while token in self.parts:
                *halves, rank = self.parts[token]
                token = halves[side]
                found.append((token, rank))
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins anything across the boundary of two neighbouring tokens.

        A merge of two touching parts happens if its turn comes before the merges that use
        them up; of merges with the same rank, the leftmost comes first.
        """
        known = self.apart.get((left, right))
        if known is None:
            known = not self.joined(self.edge(left, 1), self.edge(right, 0))
            if len(self.apart) > 300_000:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def joined(self, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> bool:
        """Whether a merge joins two of the tokens that touch a boundary in time."""
        for x, x_ends in left:
            if merges := self.merges.get(x):
                for y, y_ends in right:
                    rank = merges.get(y)
                    if rank is not None and rank < x_ends and rank <= y_ends:
                        return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the byte-level alphabet."""
        word = self.marked(word)
        last: list[tuple[int, int] | None] = [(0, -1)] + [None] * len(word)  # length and id of each prefix's last token
        for end, (length, token) in self.suffixes.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if length == end + 1 or self.stay_apart(before[1], token):
                    last[end + 1] = (length, token)
        ids, at = [], len(word)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of pieces between spaces, which may hold several words and special tokens."""
        split: list[list[str | int]] = []
        for piece in pieces:
            found: list[str | int] = []
            for i, part in enumerate(self.special.split(piece) if self.special else [piece]):
                if i % 2:
                    found.append(self.vocabulary[part])
                elif part:
                    found += [word for word, _ in self.split_words(self.normalise(part))]
            split.append(found)
        known = self.words.look_up([x for found in split for x in found if isinstance(x, str)])
        for found in split:
            parts = [known[x] if isinstance(x, str) else self.packed([x]) for x in found]
            # a piece that is one word shares what is remembered for the word
            yield parts[0] if len(parts) == 1 else b"".join(parts)

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as little-endian unsigned 32-bit integers, and the text they decode to:
        the tokens, separated by spaces."""
        ids = b"".join(self.pieces.results(text.replace("\n", " ").split(" ")))
        return ids, " ".join(self.token_of[np.frombuffer(ids, "<u4")].tolist())


def encode_bpe(text: Column, tokenizer_json: str) -> Column:
    """Struct column of ``ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` (string).

    ``tokenizer_json`` is the content of a tokenizer file. A null text encodes as an empty one.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = last_used(PrefixBpe, tokenizer_json).encode
        ids, decoded = zip(*(encode(t.as_py() or "") for t in texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encoded(text)


def encoded_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each document as ``doc`` (the input row as a struct) with ``tokens`` as by `encode_bpe`.

    Repeated rows are all encoded; an empty table gives no rows.
    """
    return packed(docs).withColumn("tokens", encode_bpe(F.col("doc.text"), tokenizer_json))


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file in ``tokenizer_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, with digests of the ids and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, read_tokenizer(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc.doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

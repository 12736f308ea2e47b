"""Token ids of documents on disk, compressed one by one with a shared dictionary.

Short documents compress badly on their own. Here all share a zstandard dictionary
trained on the id arrays of some of them, and each document is still a frame of its
own: a reader decompresses just the one it wants.

A store is a folder that any later process can read from its path alone. It holds two
Parquet tables: ``dictionary``, one row with the ``content`` of the dictionary, and
``blocks``, in ascending ``doc_id`` order. A block holds the frames of many documents in
one binary column, the offsets of the frames, and the hash of the dictionary they need,
so a frame is never read with a wrong one:

``part, block`` order of the block; ``doc_ids`` array<long>; ``n_tokens`` array<long>;
``offsets`` array<long>, one more than documents; ``frames`` binary; ``dictionary`` string
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tessera.llm.bpe import read_tokenizer
from tessera.llm.memo import PieceMemo, last_used
from tessera.session import run_dir
from tessera.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
_BLOCK_BYTES = 4_000_000
_KIND = pa.schema(
    {"part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64()), "frames": pa.binary(), "dictionary": pa.string()}
)
_COLUMNS = "part int, block int, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary, dictionary string"


# White space as the tokenizer file sees it, and characters that are surely letters or signs to it.
_BREAKS = "\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = f"{_BREAKS} \n"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯぁ-ゖァ-ヺ一-龥가-힣"
_SIGNS = r"!-&(-/:-@\[-`{-~"
_MARK = "\x1f"


def _byte_characters() -> str:
    """The character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


def _joined(texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Cut each text at its marks, encode each distinct piece once, and join the results of each text."""
    cut = pc.split_pattern(texts, _MARK)
    pieces = cut.flatten().dictionary_encode()
    return pc.binary_join(pa.ListArray.from_arrays(cut.offsets, encode_distinct(pieces.dictionary).take(pieces.indices)), b"")


class TextEncoder:
    """Ids of texts by the tokenizers library, which sees each distinct word once.

    A byte-level tokenizer always starts a new token at a space before a word, after all but
    the last of several white spaces, and between letters or digits and signs. Texts are cut
    there. Texts with a special token are encoded whole.
    """

    _SEVERAL = f"[{_BREAKS}]|[ \n]{{2}}"
    _PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
    _LINE = re.compile(r" ?\S+")
    _ONE_KIND = re.compile(f" ?(?:[{_LETTERS}]+|[0-9]+|[{_SIGNS}]+)")
    _BETWEEN_WORDS = re.compile("[A-Za-z](?= [A-Za-z])")
    _BYTES = _byte_characters()

    def __init__(self, tokenizer_json: str, together: int = 4_000_000):
        self.together = together
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.uncut = [_MARK, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        # The same model for words of one kind of character, already written as the vocabulary writes them.
        self.model_only = Tokenizer.from_str(tokenizer_json)
        self.model_only.no_truncation()
        self.model_only.no_padding()
        self.model_only.pre_tokenizer = CharDelimiterSplit(self._BYTES[10])
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = PieceMemo(self.encode_words, 6_000_000)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_lines(self, lines: list[str], one_kind: bool) -> Iterator[bytes]:
        """Encode many words as lines of one text. The bytes that tokens stand for tell where each word ends."""
        for k in range(0, len(lines), 100):
            raw = "\n".join([*lines[k : k + 100], ""]).encode()
            text = codecs.charmap_decode(raw, "strict", self._BYTES)[0] if one_kind else raw.decode()
            (found,) = (self.model_only if one_kind else self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ids = ids[ids != self.line_break]
            breaks = np.nonzero(np.frombuffer(raw, np.uint8) == 10)[0]
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), breaks - np.arange(len(breaks))) + 1
            places, content = [0, *(4 * ends).tolist()], ids.tobytes()
            yield from (content[a:b] for a, b in pairwise(places))

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        of_one_kind = [w for w in words if self._ONE_KIND.fullmatch(w)]
        known = dict(zip(of_one_kind, self.encode_lines(of_one_kind, True), strict=True))
        lines = [w for w in words if w not in known and self._LINE.fullmatch(w)]
        known.update(zip(lines, self.encode_lines(lines, False), strict=True))
        return (known[w] if w in known else self.encode_whole(w) for w in words)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        for left, right in ((f"{_LETTERS}0-9", _SIGNS), (_SIGNS, f"{_LETTERS}0-9")):
            pieces = pc.replace_substring_regex(pieces, f"([{left}])([{right}])", rf"\1{_MARK}\2")
        return _joined(pieces, lambda words: pa.array(self.words.results(words.to_numpy(zero_copy_only=False).tolist()), pa.binary()))

    def encode_together(self, texts: list[str]) -> list[bytes]:
        whole = {i: self.encode_whole(t) for i, t in enumerate(texts) if any(u in t for u in self.uncut)}
        several = pc.match_substring_regex(pa.array(texts, pa.string()), self._SEVERAL).to_pylist()
        marked = [
            "" if i in whole else _MARK.join(self._PIECE.findall(t)) if more else t.replace(" ", f"{_MARK} ").replace("\n", f"{_MARK}\n{_MARK}")
            for i, (t, more) in enumerate(zip(texts, several, strict=True))
        ]
        found = _joined(pa.array(marked, pa.string()), self.encode_pieces).to_pylist()
        return [whole.get(i, ids) for i, ids in enumerate(found)]

    def parts(self, text: str) -> Iterator[str]:
        """A long text in parts that end between two words, so that memory does not grow with it."""
        start = 0
        while len(text) - start > self.together and (place := self._BETWEEN_WORDS.search(text, start + self.together)):
            yield text[start : place.end()]
            start = place.end()
        yield text[start:]

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. Short texts are looked up together."""
        some: list[str] = []
        size = 0
        for text in texts:
            if len(text) > self.together:
                yield from self.encode_together(some)
                yield b"".join(self.encode_together([part])[0] for part in self.parts(text))
                some, size = [], 0
                continue
            some.append(text)
            size += len(text)
            if size > self.together:
                yield from self.encode_together(some)
                some, size = [], 0
        yield from self.encode_together(some)

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


@dataclass(frozen=True)
class Dictionary:
    """A zstandard dictionary; empty where there was too little to train on."""

    content: bytes

    @property
    def name(self) -> str:
        return hashlib.sha256(self.content).hexdigest()

    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return zstandard.ZstdCompressionDict(self.content) if self.content else None


def train_dictionary(docs: DataFrame, tokenizer_json: str, end: bytes, max_documents: int = 2000, max_bytes: int = 4096, size: int = 64_000) -> Dictionary:
    """Train on at most ``max_documents`` short documents of up to ``max_bytes``, chosen by a hash."""
    among = max(1, docs.count() // max_documents)
    chosen = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(among)) == 0) & F.octet_length("text").between(1, max_bytes)
    texts = docs.where(chosen).select("text").limit(max_documents).collect()
    encoder = TextEncoder(tokenizer_json)
    try:
        return Dictionary(zstandard.train_dictionary(size, [ids + end for ids in encoder.encode_all(r["text"] for r in texts)]).as_bytes())
    except zstandard.ZstdError:  # fewer or smaller samples than training needs
        return Dictionary(b"")


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id, text``), append ``end_id`` to each, and write the store to ``path``.

    Null texts are empty documents. Null ids come first; repeated rows are all stored.
    """
    end = end_id.to_bytes(4, "little")
    dictionary = train_dictionary(docs, tokenizer_json, end)
    docs.sparkSession.createDataFrame([(bytearray(dictionary.content),)], "content binary").write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = last_used(TextEncoder, tokenizer_json)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary.shared())
        part, block = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def finished() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = {"part": part, "block": block, "doc_ids": list(ids), "n_tokens": list(counts), "offsets": offsets, "frames": b"".join(frames), "dictionary": dictionary.name}
            for held in (ids, counts, frames):
                held.clear()
            return pa.RecordBatch.from_pylist([row], _KIND)

        held = 0
        for batch in batches:
            encoded = encoder.encode_all(text.as_py() or "" for text in batch.column(1))
            for doc_id, text_ids in zip(batch.column(0), encoded, strict=True):
                tokens = text_ids + end
                ids.append(doc_id.as_py())
                counts.append(len(tokens) // 4)
                frames.append(compressor.compress(tokens))
                held += len(frames[-1])
                if held > _BLOCK_BYTES:
                    yield finished()
                    block, held = block + 1, 0
        if ids:
            yield finished()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    in_order.mapInArrow(blocks, _COLUMNS).write.parquet(f"{path}/blocks")


def read_dictionary(spark: SparkSession, path: str) -> Dictionary:
    """The dictionary of a store."""
    return Dictionary(bytes(spark.read.schema("content binary").parquet(f"{path}/dictionary").first()["content"]))


def block_starts(store: DataFrame) -> DataFrame:
    """``part, block, start``: the number of ids before each block. One small row for each block is sorted."""
    sizes = store.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("all"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    return sizes.withColumn("inside", F.coalesce(F.sum("n").over(before), F.lit(0))).join(parts, "part").select("part", "block", (F.col("before") + F.col("inside")).alias("start"))


def _open(dictionary: Dictionary, name: str) -> zstandard.ZstdDecompressor:
    if name != dictionary.name:
        raise ValueError(f"the store was written with dictionary {name}, not {dictionary.name}")
    return zstandard.ZstdDecompressor(dict_data=dictionary.shared())


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[bytes]:
    """Ids of every document with this id. Only their frames are sent and decompressed."""
    dictionary = read_dictionary(spark, path)
    place = F.explode(F.filter(F.transform("doc_ids", lambda x, i: F.when(x == doc_id, i)), lambda i: i.isNotNull()))
    found = spark.read.schema(_COLUMNS).parquet(f"{path}/blocks").select("*", place.alias("i"))
    start, end = F.get("offsets", F.col("i")), F.get("offsets", F.col("i") + 1)
    frames = found.select("dictionary", F.substring("frames", (start + 1).cast("int"), (end - start).cast("int")).alias("frame"))
    return [_open(dictionary, r["dictionary"]).decompress(r["frame"]) for r in frames.collect()]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store in any order: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids of all documents before it.
    """
    dictionary = read_dictionary(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader, at, frames = _open(dictionary, row["dictionary"]), row["offsets"], row["frames"]
                starts = row["start"] + np.cumsum([0, *row["n_tokens"]])
                for k in range(0, len(row["doc_ids"]), 256):
                    some = range(k, min(k + 256, len(row["doc_ids"])))
                    ids = [reader.decompress(frames[at[i] : at[i + 1]]) for i in some]
                    columns = [pa.array([row["doc_ids"][i] for i in some], pa.int64()), pa.array(starts[some.start : some.stop], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    store = spark.read.schema(_COLUMNS).parquet(f"{path}/blocks")
    placed = store.join(block_starts(store), ["part", "block"]).select("doc_ids", "n_tokens", "offsets", "frames", "dictionary", "start")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_store(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of the ``documents`` table and read them back: place, length and checksum of each document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    path = run_dir(spark, "token_store")
    write_tokens(docs, path, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Byte-level BPE encoding and decoding of whole text columns with the `tokenizers` library.

A byte-level vocabulary spells each byte as one printable character.  Encoding
keeps, for each token, the character it starts in, even where a token starts
inside a character of several bytes.  Decoding turns the spelling back into
bytes, so that characters split between tokens come out whole.

Texts are cut before single spaces, where the vocabulary's own split pattern
always has a boundary, and each distinct chunk is encoded once and remembered.
A text where white space stands beside such a space is encoded in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from playframe.llm.buffers import blocks, text_buffer

REMEMBERED_CHUNKS = 250_000


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: the given one, or the byte-level one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._model, self._letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._model.encode_special_tokens = True
        # A space and letters are one match of the split pattern, so it need not be searched.
        self._letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._stops = dict(zip(",.", self._encode([",", "."])))
        # Two generations: what the current one asks for again outlives the older one.
        self._known: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str], model=None) -> list[bytes]:
        found = (model or self._model).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, chunks: set[str]) -> None:
        if len(self._known) > REMEMBERED_CHUNKS:
            self._older, self._known = self._known, {}
        new = chunks.difference(self._known)
        seen = {x for x in new if x in self._older}
        self._known.update((x, self._older[x]) for x in seen)
        new -= seen
        # Letters and a stop after them are separate matches: both are encoded apart.
        stopped = [x for x in new if x[-1:] in (",", ".") and x[:-1].isalpha()]
        new.difference_update(stopped)
        new.update(x for x in (x[:-1] for x in stopped) if x not in self._known)
        words = [x for x in new if x.isalpha()]
        plain = [x for x in new if x and not x.isalpha() and not x[0].isspace()]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(words, self._encode([f" {x}" for x in words], self._letters)))
        self._known.update(zip(plain, self._encode([f" {x}" for x in plain])))
        self._known.update((x, self._known[x[:-1]] + self._stops[x[-1]]) for x in stopped)

    def encode(self, texts: list[str]) -> list[bytes]:
        heads, tails = [], []
        for text in texts:
            head, *tail = text.split(" ")
            heads.append(head)
            tails.append(tail)
        self._learn(set().union(*tails))
        out = []
        for text, head, tail in zip(texts, self._encode(heads), tails):
            try:
                out.append(head + b"".join(map(self._known.__getitem__, tail)))
            except TypeError:  # None: white space stands beside a cut
                out += self._encode([text])
        return out


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this worker process, with what it remembers."""
    return ChunkEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id, from the reversed byte alphabet."""
    from tokenizers import Tokenizer

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    alphabet = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        table[k] = bytes(alphabet[c] for c in token)
    return table


#: How a byte-level vocabulary splits texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000


class RankEncoder:
    """The same token ids as `ChunkEncoder` from the tiktoken library, which merges bytes by the ids themselves.

    Fits vocabularies whose ids follow the order of their merges.  Its pattern
    search can't pass very long stretches of white space; texts with such a
    stretch are left to the tokenizers library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        special = {t.content for t in Tokenizer.from_file(path).get_added_tokens_decoder().values() if t.special}
        ranks = {b: k for k, b in enumerate(token_bytes(path)) if b and b.decode(errors="replace") not in special}
        self._path = path
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._stretch = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [chunk_encoder(self._path).encode([x])[0] if len(x) > LONG_SPACE and self._stretch.search(x)
                else array("I", self._encode(x)).tobytes() for x in texts]


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """The encoder of this worker process."""
    return RankEncoder(path)


def small_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(text))
        for first, last in blocks(bounds, limit):
            yield batch.slice(first, last - first)


def character_starts(text: str, ids: np.ndarray, table: list[bytes]) -> np.ndarray:
    """For each token, the index of the character that holds its first byte."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    sizes = np.fromiter((len(table[k]) for k in ids), dtype=np.int64, count=len(ids))
    return character[np.cumsum(sizes) - sizes]


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None,
                 offsets: bool = False) -> DataFrame:
    """Columns key, `token_ids` (array of int) and, if asked for, `token_chars` (start character of each token).

    A null text is encoded as the empty text, which has no tokens.  Strings of
    special tokens in a text are ordinary text.  Rows that share a key are
    encoded one by one, rows with a null key too; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = tokenizer_file(path)
        encoder = chunk_encoder(source)
        for part in small_slices(batches, "text"):
            texts = [x or "" for x in part.column("text").to_pylist()]
            rows = encoder.encode(texts)
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            ids = np.frombuffer(b"".join(rows), dtype="<u4").astype(np.int32)
            columns = {"key": part.column("key"), "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}
            if offsets:
                table = token_bytes(source)
                columns["token_chars"] = pa.array(
                    [character_starts(t, ids[a:b], table) for t, a, b in zip(texts, ends[:-1], ends[1:])],
                    pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, token_ids array<int>" + ", token_chars array<int>" * offsets
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("key", key))


def decode_tokens(tokens: DataFrame, ids: str = "token_ids", path: str | None = None) -> DataFrame:
    """The rows of `tokens` with `decoded` (binary), the bytes that the ids stand for.

    Bytes, not text: a list of ids may start or end inside a character.  Null
    or empty lists give no bytes; null ids in a list are passed over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_file(path))
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = [b"".join(map(table.__getitem__, (k for k in row if k is not None) if None in row else row))
                        for row in (x or () for x in part.column(ids).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    kept = tokens.drop("decoded")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, a digest of its ids and a digest of the bytes decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return decode_tokens(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

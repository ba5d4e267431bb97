"""Encodes texts with a byte-level BPE vocabulary, and decodes the token ids.

The vocabulary is a file of base64 tokens and ranks.  A sentencepiece model is
written directly from it: each byte becomes one character, a token's score is
its negative rank, and the text is not normalised.  Merging then follows the
ranks, as byte-level BPE asks.  A text is cut by a split pattern first, and
each match is encoded on its own.

Null texts are empty and have no tokens; any text decodes to its own bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.text import pieces

#: The split pattern of the vocabulary: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Character of each byte: 256 letters that no normalisation touches.
LETTERS = {b: 0x100 + b for b in range(256)}
#: Matches kept with their ids in a Python worker, and the longest one kept.
KEPT, KEPT_CHARS = 1_000_000, 64


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a vocabulary file by rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return sorted(ranks, key=ranks.__getitem__)


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(LETTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a varint, a 32-bit float or a block of bytes."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def build_model(vocabulary: list[bytes]) -> bytes:
    """The sentencepiece model of a vocabulary; ids are ranks, and the one
    after them, which no text gets, stands for unknown characters."""
    entries = [_field(1, _letters(t).encode()) + _field(2, float(-rank)) for rank, t in enumerate(vocabulary)]
    entries.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(entries)) + _field(40, len(vocabulary))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no start, end or padding token
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, e) for e in entries) + _field(2, trainer) + _field(3, normalizer)


class Codec(dict):
    """Ids of the matches seen so far, as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        back = {letter: b for b, letter in LETTERS.items()}
        self.tokens = [self.model.id_to_piece(i).translate(back).encode("latin-1")
                       for i in range(self.model.get_piece_size() - 1)]
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        ids = np.array(self.model.encode(_letters(match.encode())), "<u4").tobytes()
        if len(match) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text as little-endian 32-bit integers."""
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in pieces(batches, "text"):
            ids = [own.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for."""
    model = encoded.sparkSession.sparkContext.broadcast(build_model(read_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in pieces(batches, "ids"):
            texts = [own.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of what they decode to."""
    return decode(encode(docs, vocabulary), vocabulary).selectExpr(
        "doc_id", "cast(octet_length(ids) div 4 as long) as n_tokens",
        "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes all documents with the vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)

"""Byte-level BPE through a SentencePiece model built straight from a rank file.

A rank file lists each token's bytes with its merge rank. Every byte is mapped to one printable
character, so the tokens become ordinary pieces; with score = -rank and identity normalisation the
SentencePiece BPE encoder merges in rank order. Texts are first cut into pre-tokens by the
vocabulary's split pattern. Decoding maps ids back to bytes.

A null text counts as empty and has no tokens. Texts are encoded whole, repeated rows each on their
own; other columns are ignored.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm.common import pick, text_or_empty

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that stand for themselves as characters; the others are numbered from 256 upwards.
_PLAIN = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
BYTE_TO_CHAR = {b: chr(b) for b in _PLAIN}
BYTE_TO_CHAR |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in BYTE_TO_CHAR)}

CACHED_PRE_TOKENS = 300_000
PART_ROWS = 1000  # rows encoded or decoded at a time


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64 rank`` lines; ranks must be 0, 1, 2, ..."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a small non-negative integer or a float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    bpe, unknown = 2, 2
    pieces = [
        _field(1, "".join(map(BYTE_TO_CHAR.get, token)).encode()) + _field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder(dict):
    """Pre-token -> its ids as little-endian int32 bytes, filled on first use."""

    def __init__(self, tokens: tuple[bytes, ...], model: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall

    def __missing__(self, pre_token: str) -> bytes:
        raw = pre_token.encode()
        # A pre-token that is a token itself needs no merges.
        ids = [self.whole[raw]] if raw in self.whole else self.model.encode("".join(map(BYTE_TO_CHAR.get, raw)))
        found = np.asarray(ids, "<i4").tobytes()
        if len(self) < CACHED_PRE_TOKENS:  # frequent pre-tokens come early
            self[pre_token] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(1)
def worker_encoder(run: str, tokens: tuple[bytes, ...], model: bytes) -> Encoder:
    """The encoder of this Python worker, which keeps its pre-tokens through all tasks of one run."""
    return Encoder(tokens, model)


def _decoded(ids: pa.ListArray, tokens: Sequence[bytes]) -> pa.Array:
    """The bytes that each row's ids stand for."""
    return pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) for row in ids], pa.binary())


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """The token ids of every document: ``id``, ``ids`` (array of int). No shuffle.

    With ``decode``, the ids are turned back as well, into ``decoded`` (binary), by the same workers.
    """
    spark = docs.sparkSession
    tokens, run = read_ranks(rank_file), uuid.uuid4().hex
    shared = spark.sparkContext.broadcast((tuple(tokens), build_model(tokens)))
    source = pick(docs, id=id_col, text=text_col).select("id", text_or_empty().alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(run, *shared.value)
        for batch in batches:
            for start in range(0, len(batch), PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = {"id": part.column(0), "ids": listed} | ({"decoded": _decoded(listed, shared.value[0])} if decode else {})
                yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(encode, f"id {dict(source.dtypes)['id']}, ids array<int>" + ", decoded binary" * decode)


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    tokens = read_ranks(rank_file)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kinds = dict(encoded.dtypes)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(part.column("ids"), shared.value)], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, ", ".join(f"`{c}` {kinds[c]}" for c in encoded.columns) + ", decoded binary")


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count, digest of the ids joined by commas, and digest of the decoded bytes, per document."""
    return encode_documents(docs, rank_file, id_col, text_col, decode=True).select(
        F.col("id").alias(id_col),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

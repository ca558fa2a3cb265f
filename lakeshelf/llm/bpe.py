"""Byte-level BPE encoding and decoding through a SentencePiece model.

The model is serialised straight from a rank file; nothing is trained.  Each
token's bytes are written as printable characters, one for each byte, and a
token's score is its negative rank, so the best-scored merge is the one of
lowest rank.  Texts are split by the vocabulary's pattern and every piece is
encoded on its own, as the vocabulary expects.  Decoding maps pieces back to
bytes and is exact for any text.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lakeshelf.llm.common import limit_batches

#: How the vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers.
REMEMBERED = 1 << 17
#: Pieces of one text that are encoded together.
STRETCH = 1 << 16


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line) in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    wire = 2 if isinstance(value, bytes) else 0
    return _varint(number << 3 | wire) + (_varint(len(value)) + value if wire else _varint(value))


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def serialise_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose ids are the tokens' ranks."""
    letters = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, "".join(letters[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = (_field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
               + _field(41, -1) + _field(42, -1) + _field(43, -1))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, identity)


class PieceIds:
    """Token ids of pieces of text, remembered up to a bound."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.processor.unk_id()
        # No text holds the byte 255, so it can part pieces; no token holds a line feed, so no merge crosses it.
        self.letters = dict(enumerate([*byte_characters()[:255], "\n"]))
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces in one call."""
        joined = b"\xff".join([p.encode() for p in pieces]).decode("latin-1").translate(self.letters)
        ids = np.array(self.processor.encode(joined), dtype=np.int32)
        ends = [*(4 * np.flatnonzero(ids == self.unknown)).tolist(), 4 * len(ids)]
        packed, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends, strict=True):
            self.known[piece] = packed[start:end]
            start = end + 4

    def encode(self, text: str, split: regex.Pattern) -> bytes:
        """The text's ids as packed 32-bit numbers; what is remembered stays bounded for any text."""
        out, pieces = [], split.findall(text)
        for at in range(0, len(pieces), STRETCH):
            stretch = pieces[at:at + STRETCH]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            if missing := [p for p in set(stretch) if p not in self.known]:
                self.learn(missing)
            out.append(b"".join(map(self.known.__getitem__, stretch)))
        return b"".join(out)


@lru_cache(maxsize=2)
def _piece_ids(model: bytes) -> PieceIds:
    return PieceIds(model)


@lru_cache(maxsize=2)
def _token_bytes(model: bytes) -> np.ndarray:
    """Bytes of every token, from the model's own pieces."""
    processor, values = sentencepiece.SentencePieceProcessor(model_proto=model), {c: b for b, c in enumerate(byte_characters())}
    tokens = [bytes(values[c] for c in processor.id_to_piece(i)) for i in range(processor.get_piece_size() - 1)]
    return np.array(tokens, dtype=object)


class ByteBPE:
    """Encoder and decoder for one vocabulary, a rank file of base64 tokens."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        limit_batches(spark)
        self.model = spark.sparkContext.broadcast(serialise_model(read_ranks(rank_file)))
        self.pattern = pattern

    def encode(self, docs: DataFrame, text_col: str) -> DataFrame:
        """``docs`` with each text replaced by its token ids, without special tokens.

        A NULL text counts as empty.  Whole texts are read, however long.
        """
        model, pattern = self.model, self.pattern
        at = docs.columns.index(text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, split = _piece_ids(model.value), regex.compile(pattern)
            for batch in batches:
                packed = [ids.encode(text.as_py() or "", split) for text in batch.column(at)]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [lists if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

        schema = StructType([StructField(f.name, ArrayType(IntegerType())) if i == at else f
                             for i, f in enumerate(docs.schema)])
        return docs.mapInArrow(run, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; empty for NULL."""
        model = self.model

        @F.arrow_udf("binary")
        def run(lists: pa.Array) -> pa.Array:
            token = _token_bytes(model.value)
            return pa.array([b"".join(token[x.values.to_numpy()]) if x.is_valid else b"" for x in lists], pa.binary())
        return run(ids)

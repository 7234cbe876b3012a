"""Byte-level BPE tokenisation using a SentencePiece model generated from a rank file.

Both algorithms merge the best-ranked adjacent pair, breaking ties leftmost first. SentencePiece
therefore produces the ids that the rank file defines, provided that each byte maps to one
character, each token maps to a piece scored by its negated rank, and normalisation is disabled.
"""

import base64
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from barwright.llm.arrays import Ragged, slice_batches_by_bytes, lengths_to_offsets
from barwright.llm.plumbing import WorkerLocal, select_texts
from barwright.llm.word_cache import BLOCK_BYTES, BYTE_LEVEL_PATTERN, WordCache

# Byte b maps to the character U+0100 + b. SentencePiece treats none of these as special.
_FIRST_CHARACTER = 0x100
_ID = np.dtype("<u4")


def read_ranks(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with a base64 token and its rank on each line."""
    rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in rows}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must count from 0 without gaps")
    if len({token for token in tokens.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} must have a token for every byte")
    return [tokens[rank] for rank in range(len(tokens))]


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialised SentencePiece BPE model in which piece `i` represents `tokens[i]`."""
    # Field numbers and enum values come from SentencePiece's ModelProto message.
    pieces = [
        _encode_protobuf_field(1, piece.encode())
        + _encode_protobuf_field(2, -float(rank))
        for rank, piece in enumerate(_to_pieces(pa.array(tokens, pa.binary())))
    ]
    unk_piece = (
        _encode_protobuf_field(1, b"<unk>")
        + _encode_protobuf_field(2, 0.0)
        + _encode_protobuf_field(3, 2)
    )
    trainer_spec = (
        _encode_protobuf_field(3, 2)
        + _encode_protobuf_field(4, len(tokens) + 1)
        + _encode_protobuf_field(40, len(tokens))
    )
    disabled_control_ids = (
        _encode_protobuf_field(41, -1)
        + _encode_protobuf_field(42, -1)
        + _encode_protobuf_field(43, -1)
    )
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    vocabulary = b"".join(
        _encode_protobuf_field(1, piece) for piece in [*pieces, unk_piece]
    )
    return (
        vocabulary
        + _encode_protobuf_field(2, trainer_spec + disabled_control_ids)
        + _encode_protobuf_field(3, normalizer_spec)
    )


class ByteBpe:
    """Encodes and decodes columns with a model from `build_sentencepiece_model`."""

    def __init__(self, model: bytes, pattern: str = BYTE_LEVEL_PATTERN):
        self._model = SentencePieceProcessor(model_proto=model)
        # This regex engine has the same Unicode letter and number classes as the engines that
        # rank files are normally used with.
        self._split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        self._whole = {piece: [token_id] for token_id, piece in enumerate(pieces)}
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        token_bytes = (code_points - _FIRST_CHARACTER).astype(np.uint8)
        self._bytes = Ragged(token_bytes, lengths_to_offsets(list(map(len, pieces))))
        self._cache = (
            WordCache(self._encode, _ID) if pattern == BYTE_LEVEL_PATTERN else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode(texts.fill_null(""))
        )

    def decode(self, ids: Ragged) -> Ragged:
        if len(ids.values) and ids.values.max() >= len(self._bytes):
            raise ValueError(f"{ids.values.max()} is not an id of this vocabulary")
        return self._bytes.take(ids.values).merged(ids.offsets)

    def _encode(self, texts: pa.Array) -> Ragged:
        matches = [
            [match for match, _ in self._split(text)] for text in texts.to_pylist()
        ]
        pre_tokens = _to_pieces(pa.array(chain.from_iterable(matches), pa.string()))
        bpe_ids = self._model.encode(pre_tokens, num_threads=1) if pre_tokens else []
        # A pre-token in the vocabulary maps to one id, even if no sequence of merges produces it.
        ids = Ragged.of_lists(list(map(self._whole.get, pre_tokens, bpe_ids)), _ID)
        return ids.merged(lengths_to_offsets(list(map(len, matches))))


def encode(
    docs_df: DataFrame,
    ranks_path: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenise each row, returning `doc_id`, `n_tokens` and `ids` as little-endian uint32 values.

    Each match of `pattern` is encoded separately, and there are no special tokens. With
    `decode_again`, the round-tripped bytes are added as `decoded`. Null or empty text produces no
    ids, and long text is not truncated. Rows are encoded independently, even if they share a
    `doc_id`, and empty input returns no rows.
    """
    codec = _create_worker_codec(docs_df.sparkSession, ranks_path, pattern)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
            ids = codec.get().encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths,
                "ids": ids.binary(),
            }
            if decode_again:
                columns["decoded"] = codec.get().decode(ids).binary()
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return select_texts(docs_df).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. Null ids decode to empty bytes.

    The result is binary because a slice of ids may end inside a multi-byte character. An
    out-of-vocabulary id fails the job.
    """
    codec = _create_worker_codec(
        encoded_df.sparkSession, ranks_path, BYTE_LEVEL_PATTERN
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "ids", BLOCK_BYTES):
            decoded = codec.get().decode(Ragged.of_binary(batch["ids"], _ID))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decoded.binary()}
            )

    ids_df = encoded_df.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _create_worker_codec(
    spark: SparkSession, ranks_path: str, pattern: str
) -> WorkerLocal:
    model = build_sentencepiece_model(read_ranks(ranks_path))
    return WorkerLocal(spark, lambda: ByteBpe(model, pattern))


def _to_pieces(column: pa.Array) -> list[str]:
    """Convert each value to a piece string with one character per byte."""
    raw_bytes = Ragged.of_binary(column)
    # Each mapped character takes two bytes in UTF-8, so the offsets double.
    characters = (
        (raw_bytes.values.astype("<u2") + _FIRST_CHARACTER)
        .tobytes()
        .decode("utf-16-le")
    )
    mapped = Ragged(np.frombuffer(characters.encode(), np.uint8), raw_bytes.offsets * 2)
    return mapped.binary(pa.string()).to_pylist()


def _encode_protobuf_field(number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value % 2**64)


def _encode_varint(value: int) -> bytes:
    *leading, last = [
        value >> shift & 0x7F for shift in range(0, value.bit_length() or 1, 7)
    ]
    return bytes([*(digit | 0x80 for digit in leading), last])

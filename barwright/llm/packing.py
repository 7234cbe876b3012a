"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to four dimensions. Documents are sorted along
a Hilbert curve through that space, concatenated and split at sequence boundaries, so only the
final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    Ragged,
    slice_batches_by_bytes,
    lengths_to_offsets,
    split_row_ranges,
)
from barwright.llm.plumbing import stored, select_texts
from barwright.llm.tokenizer import SharedTokenizer
from barwright.llm.word_cache import BLOCK_BYTES
from barwright.session import materialize

_FEATURE_BITS = 10
_DIMENSIONS = 4
_AXIS_BITS = 15
_DOCS_AT_ONCE = 512
_PIECE = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_along_curve(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per document piece, with its position in the document and in its sequence.

    `start` and `length` locate the piece within the document's `doc_tokens` token ids, which
    include `end_id`. `sequence_id` and `offset` locate it in the output; both are zero-based and
    leave no gaps. `ids` holds little-endian unsigned 32-bit integers, and `curve_key` is the
    document's Hilbert key.

    A null or empty text is encoded as just `end_id`, and a long text spans as many sequences as
    needed. Ties on the key are broken by `doc_id`. Every row is packed, including rows with a null
    or duplicate id. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    tokenizer.check_id(end_id)
    dtype = tokenizer.dtype

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
            ids = tokenizer.encode(block["text"]).each_ending_in(end_id)
            columns = [block["doc_id"], curve_keys(ids), ids.lengths, ids.binary()]
            yield pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_bytes(batches, "ids", BLOCK_BYTES):
            yield _split_into_pieces(
                block, Ragged.of_binary(block["ids"], dtype), sequence_length
            )

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    encoded = select_texts(docs).mapInArrow(encode_batches, schema)
    encoded = stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded"
    )
    return encoded.join(_compute_token_offsets(encoded), "row").mapInArrow(
        split_documents, _PIECE
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` before padding, and `doc_ids`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    aggregations = (sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding_hex = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)
    ids_hex = F.array_join(F.transform("pieces", lambda piece: F.hex(piece["ids"])), "")
    ids = F.unhex(F.concat(ids_hex, padding_hex)).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(*aggregations)
    return sequences.select(
        "sequence_id", ids, n_tokens, F.col("pieces.doc_id").alias("doc_ids")
    )


def curve_keys(ids: Ragged) -> np.ndarray:
    """Compute the Hilbert key of each document. Documents must not be empty."""
    num_features = 2**_FEATURE_BITS
    projection = np.random.RandomState(0).choice(
        [-1.0, 1.0], (num_features, _DIMENSIONS)
    )
    points = np.empty((len(ids), _DIMENSIONS))
    for start, end in split_row_ranges(np.arange(len(ids) + 1), _DOCS_AT_ONCE):
        chunk = ids.take(np.arange(start, end))
        hashed = (
            chunk.values.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        )
        counts = np.bincount(
            chunk.row_numbers() * num_features + hashed, None, len(chunk) * num_features
        )
        # Round to integers so that sums are exact and a key does not depend on the rest of the batch.
        vectors = np.rint(16 * np.sqrt(counts)).reshape(len(chunk), num_features)
        points[start:end] = (
            vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
    cells = (0.5 + 0.5 * np.tanh(0.8 * points)) * (2**_AXIS_BITS - 1)
    return hilbert_keys(cells.astype(np.int64), _AXIS_BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of `cells` using Skilling's method (2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the Gray code: each output bit is the parity of all input bits so far.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each `row`'s global token offset in curve order, without sorting the token ids."""
    sort_cols = ("curve_key", "doc_id", "row")
    partitioned = encoded.select(*sort_cols, "doc_tokens").repartitionByRange(
        *sort_cols
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    def sum_preceding_tokens(window):
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("doc_tokens").over(preceding), F.lit(0))

    # One row per shuffle partition, which keeps the unpartitioned window and the broadcast small.
    partition_totals = partitioned.groupBy("range").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    partition_offsets = partition_totals.select(
        "range", sum_preceding_tokens(Window.orderBy("range")).alias("base")
    )
    position = F.col("base") + sum_preceding_tokens(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    return partitioned.join(F.broadcast(partition_offsets), "range").select(
        "row", position.alias("position")
    )


def _split_into_pieces(
    block: pa.RecordBatch, ids: Ragged, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = block["position"].to_numpy()
    doc_ends = doc_starts + ids.lengths
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    sequence_ids = (
        doc_starts[doc_indices] // sequence_length
        + np.arange(len(doc_indices))
        - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": block["curve_key"].take(doc_indices),
            "ids": Ragged(
                ids.values.astype("<u4"), lengths_to_offsets(piece_lengths)
            ).binary(),
        }
    )

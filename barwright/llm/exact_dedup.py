"""Exact deduplication that shuffles only the texts likely to have a duplicate.

Each partition counts its fingerprints in quotient filters, one per fingerprint range. The filters
for each range are merged, and a text whose fingerprint occurs once is unique. The remaining
candidates are compared byte by byte, so hash collisions cannot affect the result.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, slice_batches_by_bytes
from barwright.llm.plumbing import get_shuffle_partitions, sieve, stored, select_texts
from barwright.llm.quotient_filter import CountingQuotientFilter
from barwright.session import materialize

_FINGERPRINTS_PER_FILTER = 2_000_000
_BLOCK_BYTES = 8 * 1024**2

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def exact_copies(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are duplicates if they match after ASCII lowercasing, and each group keeps its largest id.
    Null text is treated as empty. Every row counts towards `group_size`, and all rows whose id
    equals their group's `keep_id` are `kept`. A null id is kept only if its group has no non-null
    id. Texts are compared in full regardless of length, and empty input returns no rows.

    Lowering `fingerprint_bits` shrinks the filters but sends more unique texts to the full
    comparison. It never changes the result.
    """
    if not 8 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 8 to 60")
    texts = select_texts(docs)
    hash_prefix = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    digests = _hash_lowercased_texts(texts, with_text=False)
    digests = digests.withColumn(
        "fingerprint", F.shiftright(hash_prefix, 60 - fingerprint_bits)
    )
    digests = stored(digests, "digests")

    duplicate_fingerprints = _find_duplicate_fingerprints(
        digests.select("fingerprint"), fingerprint_bits
    )
    candidates = digests.join(duplicate_fingerprints, "fingerprint", "left_semi")
    candidates = materialize(
        candidates.select(F.col("doc_id").alias("suspect")).distinct()
    )
    is_candidate = F.col("doc_id").eqNullSafe(F.col("suspect"))
    unique_docs = digests.join(candidates, is_candidate, "left_anti").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        "text_sha256",
    )
    candidate_texts = sieve(texts, F.col("doc_id"), candidates).join(
        candidates, is_candidate, "left_semi"
    )
    result = _group_by_exact_text(candidate_texts).unionByName(unique_docs)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return result.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _hash_lowercased_texts(texts: DataFrame, with_text: bool) -> DataFrame:
    """Return `doc_id` and the lowercased text's SHA-256, plus that text as `folded` if requested."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_bytes(batches, "text", _BLOCK_BYTES):
            lowercased = Ragged.of_binary(pc.ascii_lower(block["text"]))
            digests = [hashlib.sha256(text).hexdigest() for text in lowercased]
            columns = {"doc_id": block["doc_id"], "text_sha256": digests}
            yield pa.record_batch(
                {**columns, "folded": lowercased.binary()} if with_text else columns
            )

    schema = "doc_id long, text_sha256 string" + (
        ", folded binary" if with_text else ""
    )
    return texts.mapInArrow(hash_batches, schema)


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once."""
    num_ranges = fingerprints.count() // _FINGERPRINTS_PER_FILTER + 1
    num_ranges = max(num_ranges, get_shuffle_partitions(fingerprints.sparkSession))
    # The high bits identify the range, so each filter only needs to store the low bits.
    low_bits = max(1, bits - (num_ranges - 1).bit_length())

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _collect_sorted_fingerprints(batches):
            range_ids, range_starts = np.unique(values >> low_bits, return_index=True)
            chunks = np.split(values & (1 << low_bits) - 1, range_starts[1:])
            filters = [
                CountingQuotientFilter.of(chunk, low_bits).to_bytes()
                for chunk in chunks
            ]
            yield pa.record_batch({"range": range_ids, "filter": filters})

    def find_range_duplicates(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, group["filter"].to_pylist())
        values, counts = CountingQuotientFilter.merge(filters).items()
        return pa.table(
            {"fingerprint": key[0].as_py() << low_bits | values[counts > 1]}
        )

    filters = fingerprints.mapInArrow(build_filters, "range long, filter binary")
    return filters.groupBy("range").applyInArrow(
        find_range_duplicates, "fingerprint long"
    )


def _collect_sorted_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints as sorted arrays, chunked to bound memory use."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        num_buffered += batch.num_rows
        if num_buffered >= _FINGERPRINTS_PER_FILTER:
            yield np.sort(np.concatenate(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.sort(np.concatenate(buffer))


def _group_by_exact_text(texts: DataFrame) -> DataFrame:
    """Group by the full lowercased text and add `keep_id` and `group_size` to each row.

    Partial aggregation reduces a skewed group to one row per task before the shuffle. Its rows are
    then joined to the materialized aggregate, which lets Spark split them across many tasks.
    """
    group_keys = ["text_sha256", "folded"]
    hashed_texts = materialize(_hash_lowercased_texts(texts, with_text=True))
    aggregates = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return hashed_texts.join(
        materialize(hashed_texts.groupBy(*group_keys).agg(*aggregates)), group_keys
    ).drop("folded")

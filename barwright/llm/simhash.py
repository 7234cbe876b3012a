"""Near-duplicate clustering with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

If fingerprints within Hamming distance k are split into k + m blocks, at least m blocks match.
Fingerprints are therefore bucketed on every combination of m blocks, and compared only within
a bucket. Oversized buckets are split recursively on the remaining bits.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, split_row_ranges
from barwright.llm.plumbing import make_batched_text_udf, select_texts
from barwright.operators.components import connected_components
from barwright.session import materialize

_ALL_BITS = 2**64 - 1
# Three of five blocks give a 38-bit bucket key, enough to distinguish billions of documents.
_FIRST_BLOCKS_SHARED = 3
_BLOCK_BYTES = 1024**2
_SHINGLES_AT_ONCE = 2**16
_MEMBERS_AT_ONCE = 2**16


def simhash_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Null texts and texts without words
    have fingerprint 0. Rows that share an id are treated as one document with several fingerprints.
    Null ids still connect documents, but `component_id` is null only if the component has no other
    id. Texts are never truncated, and empty input returns no rows.

    `bucket_limit` is the maximum number of fingerprints compared within one bucket. It does not
    affect the result.
    """
    if not 0 <= max_distance <= 8 or bucket_limit < 2:
        raise ValueError(
            "max_distance must be from 0 to 8, and bucket_limit at least 2"
        )
    texts = select_texts(docs)
    fingerprint_col = simhash(F.col("text"), shingle_words).alias("fingerprint")
    rows = materialize(texts.select("doc_id", fingerprint_col))
    distinct_df = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )

    edges = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, bucket_limit
    )
    roots = connected_components(edges.union(_find_shared_id_edges(rows)))
    roots = roots.withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    members = materialize(
        distinct_df.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    assignments = members.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return rows.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint from the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is
    `shingle_words` space-joined words (or all words, if fewer), hashed with XXH64 using seed 42.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        fingerprints = [_fingerprint(text or b"", shingle_words) for text in raw_texts]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return make_batched_text_udf(compute_fingerprints, "long", _BLOCK_BYTES)(text)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return `left`, `right` edges spanning each near-duplicate cluster of distinct fingerprints."""
    bucket_keys = ["mask", "key"]
    pending = fingerprints.withColumn("mask", F.lit(0))
    masks = [0]
    shared_blocks = _FIRST_BLOCKS_SHARED
    bucket_dfs = []
    while masks:
        members = _split_buckets(pending, masks, max_distance, shared_blocks)
        bucket_sizes = members.groupBy(*bucket_keys).count()
        is_splittable = F.bit_count("mask") < 64 - max_distance
        oversized = materialize(
            bucket_sizes.filter((F.col("count") > bucket_limit) & is_splittable)
        )
        # Safe to collect: masks are block combinations, so their count is bounded for any input.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(
                members.join(oversized, bucket_keys, "left_semi").drop("key").distinct()
            )
            members = members.join(oversized, bucket_keys, "left_anti")
            shared_blocks = 1
        bucket_dfs.append(
            members.groupBy(*bucket_keys).agg(F.collect_set("fingerprint").alias("all"))
        )

    def compare_within_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["all"].offsets.to_numpy()
            for start, end in split_row_ranges(offsets, _MEMBERS_AT_ONCE):
                values = batch["all"][start:end].flatten().to_numpy()
                buckets = Ragged(values, offsets[start : end + 1] - offsets[start])
                yield pa.record_batch(
                    _find_spanning_edges(buckets, max_distance), ["left", "right"]
                )

    candidate_buckets = (
        reduce(DataFrame.union, bucket_dfs).filter(F.size("all") > 1).select("all")
    )
    return candidate_buckets.mapInArrow(compare_within_buckets, "left long, right long")


def _split_buckets(
    rows: DataFrame, masks: list[int], distance: int, shared_blocks: int
) -> DataFrame:
    """Explode each row over all ways to extend its `mask` by `shared_blocks` unmasked blocks."""
    map_entries = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        blocks = [
            sum(free_bits[start :: distance + shared_blocks])
            for start in range(distance + shared_blocks)
        ]
        child_masks = [
            mask % 2**64 + sum(combo) for combo in combinations(blocks, shared_blocks)
        ]
        map_entries += [
            _signed_long_literal(mask),
            F.array(*map(_signed_long_literal, child_masks)),
        ]
    child_masks_col = F.create_map(*map_entries)[F.col("mask").cast("long")]
    rows = rows.select("fingerprint", F.explode(child_masks_col).alias("mask"))
    return rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63 & _ALL_BITS) - 2**63).cast("long")


def _find_spanning_edges(buckets: Ragged, max_distance: int) -> list[np.ndarray]:
    """Compare pairs within `buckets` and link each fingerprint to the smallest in its component."""
    fingerprints, node_ids = np.unique(buckets.values, return_inverse=True)
    values = buckets.values.view(np.uint64)
    bucket_ends = np.repeat(buckets.offsets[1:], buckets.lengths)
    roots = np.arange(len(fingerprints))
    active = np.arange(len(values))
    for gap in range(1, buckets.lengths.max()):
        active = active[active + gap < bucket_ends[active]]
        matches = active[
            np.bitwise_count(values[active] ^ values[active + gap]) <= max_distance
        ]
        roots = _union_find(roots, node_ids[matches], node_ids[matches + gap])
    is_non_root = roots != np.arange(len(roots))
    return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run a vectorized union-find, using the smallest node of each set as its root."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_shared_id_edges(rows: DataFrame) -> DataFrame:
    """Return edges between the fingerprints of rows that share a `doc_id`."""
    bounds = rows.groupBy("doc_id").agg(
        *(agg_fn("fingerprint") for agg_fn in (F.min, F.max))
    )
    bounds = bounds.toDF("doc_id", "least", "greatest").filter(
        F.col("least") < F.col("greatest")
    )
    return rows.join(bounds, "doc_id").select("fingerprint", "least")

"""Exact substring deduplication across a corpus, using prefix doubling.

A window of words can repeat only if both of its halves do. The first level finds the short windows
that repeat, and each later level combines only those into windows of twice the length, following
Karp, Miller and Rosenberg (1972). A candidate is pruned once it is found to be unique, or accepted
when it reaches the target length; iteration stops when no candidates remain. Longer passages need
no extra levels, since they are runs of accepted windows.

Only the first level reads text. Later levels compare the 64-bit fingerprints of a window's halves.
Windows are shuffled in compressed packets, from document blocks to key buckets and back. When
there are so many buckets that packets would be tiny, they go through an intermediate relay stage.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, lengths_to_offsets, split_row_ranges
from barwright.llm.plumbing import (
    Scratch,
    store_and_release_shuffles,
    get_shuffle_partitions,
    sieve,
    sieved_out,
    select_texts,
)

_WORD = r"[^\x20\x09-\x0D]+"
_PACKET = "bucket int, block long, size long, windows binary"
# Each window is a matrix column. The rows hold the document row ID, start position and key.
_ROW, _START, _KEY = 0, 1, 2
# Bytes per word, including its space. Prose averages more, and no text takes fewer than two.
_BYTES_PER_WORD = 5
# Below this many windows per packet, encoding and transfer cost more than a second shuffle.
_PACKET_WINDOWS = 128
# Maximum task count. Above it, each task processes several buckets or blocks sequentially.
_MOST_TASKS = 2**16


def dedup_substrings(
    docs: DataFrame,
    window: int = 35,
    first_length: int = 9,
    task_windows: int = 1_000_000,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `spans` and `text`.

    A word is removed if it lies in a run of `window` words that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including the first. Text is split on ASCII
    whitespace, and the remaining words are joined by a single space. Each removed span has a
    zero-based `start` and an exclusive `end`, measured in words.

    Null text has no words. Each row is a separate document regardless of its ID, so identical rows
    count as duplicates of each other. Text is never truncated, and empty input returns no rows.
    `first_length` is the window length at the first level, and `task_windows` is the approximate
    number of windows a task holds at once. Neither affects the result.
    """
    if min(window, first_length, task_windows) < 1:
        raise ValueError("window, first_length and task_windows must be positive")
    texts = store_and_release_shuffles(
        select_texts(docs).withColumn("row", F.monotonically_increasing_id()), "texts"
    )
    with Scratch(docs.sparkSession) as levels:
        repeated = _find_repeated_windows(
            texts, window, min(first_length, window), task_windows, levels
        )
        spans = _covered_spans(repeated, window)
    # Avoid shuffling the text of documents that are known to have no duplicate spans.
    maybe_affected, unaffected = (
        filter_fn(texts, F.col("row"), spans[["row"]])
        for filter_fn in (sieve, sieved_out)
    )
    rows = maybe_affected.join(spans, "row", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    rows = rows.select(
        "doc_id",
        _words(F.col("text")).alias("words"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    rows = rows.withColumn("kept", _words_outside_spans(F.col("words"), F.col("spans")))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.size("words") - F.size("kept")).cast("long").alias("n_removed"),
        "spans",
        F.array_join("kept", " ").alias("text"),
    )


class _Route(NamedTuple):
    """Shuffle plan: blocks partition windows into `buckets`, and relays split each into `parts`."""

    buckets: int
    parts: int

    @classmethod
    def of(cls, windows: float, task_windows: int, min_tasks: int) -> "_Route":
        """Balance both stages' fan-out so packets shrink only with the square root of corpus size."""
        required_tasks = math.ceil(windows / task_windows)
        parts = (
            math.ceil(math.sqrt(required_tasks))
            if required_tasks * _PACKET_WINDOWS > task_windows
            else 1
        )
        return cls(math.ceil(max(required_tasks, min_tasks) / parts), parts)

    @property
    def tasks(self) -> int:
        return min(self.buckets * self.parts, _MOST_TASKS)


def _find_repeated_windows(
    texts: DataFrame, window: int, length: int, task_windows: int, levels: Scratch
) -> DataFrame:
    """Return packets of repeated `window`-word windows, doubling up from `length` words."""

    def plan_route(windows: float) -> _Route:
        return _Route.of(
            windows, task_windows, get_shuffle_partitions(texts.sparkSession)
        )

    route = plan_route(_collect_sum(texts, F.octet_length("text")) / _BYTES_PER_WORD)
    candidates = _generate_initial_candidates(
        texts, length, route.buckets, task_windows
    )
    while True:
        repeated = levels.table(
            _filter_repeated_candidates(candidates, route), f"repeated-{length}"
        )
        if length == window or not (
            num_repeated := _collect_sum(repeated, F.col("size"))
        ):
            return repeated
        # At the last level the halves may overlap.
        step = min(length, window - length)
        route = plan_route(num_repeated)
        candidates = _extended(repeated, step, route)
        length = length + step


def _generate_initial_candidates(
    texts: DataFrame, length: int, num_buckets: int, words_per_block: int
) -> DataFrame:
    """Generate all windows of `length` words. A block's ID is the row ID of its first document."""

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = batch["hashes"].value_lengths().to_numpy()
            for start, end in split_row_ranges(
                lengths_to_offsets(word_counts), words_per_block
            ):
                hashes = batch["hashes"][start:end].flatten().to_numpy().view(np.uint64)
                rows = batch["row"][start:end].to_numpy()
                windows = _build_windows(
                    Ragged(hashes, lengths_to_offsets(word_counts[start:end])),
                    rows,
                    length,
                )
                yield from _partition_windows(
                    windows, int(rows[0]), num_buckets
                ).to_batches()

    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    return texts.select("row", hashes.alias("hashes")).mapInArrow(
        partition_batches, _PACKET
    )


def _build_windows(words: Ragged, rows: np.ndarray, length: int) -> np.ndarray:
    count = max(len(words.values) - length + 1, 0)
    fingerprints = _combine_hashes(
        [words.values[shift : shift + count] for shift in range(length)]
    )
    doc_index = words.row_numbers()[:count]
    start = np.arange(count) - words.offsets[doc_index]
    in_bounds = start + length <= words.lengths[doc_index]
    return np.stack(
        [
            field[in_bounds].view(np.uint64)
            for field in (rows[doc_index], start, fingerprints)
        ]
    )


def _extended(repeated: DataFrame, step: int, route: _Route) -> DataFrame:
    """Return the windows that are `step` words longer and whose sub-windows all repeat."""

    def extend_windows(packets: pa.Table) -> pa.Table:
        row, start, fingerprint = _sort_and_deduplicate_windows(packets)
        is_contiguous = (row[step:] == row[:-step]) & (
            start[step:] == start[:-step] + step
        )
        left = np.flatnonzero(is_contiguous)
        windows = np.stack(
            [row[left], start[left], fingerprint[left], fingerprint[left + step]]
        )
        return _partition_windows(windows, packets["block"][0].as_py(), route.buckets)

    # Packets are small but expensive to process, so Spark must not coalesce these partitions.
    return (
        repeated.repartition(route.tasks, "block")
        .groupBy("block")
        .applyInArrow(extend_windows, _PACKET)
    )


def _partition_windows(
    windows: np.ndarray, block: int, num_buckets: int, bucket_range: range | None = None
) -> pa.Table:
    """Partition a block's windows into packets, sending each key to its hash bucket only once.

    Windows that repeat within the block are detected as duplicates in any bucket they share. They
    all go to a bucket derived from the block ID, which avoids skew by spreading the copies of a
    common passage over all buckets. A relay passes `bucket_range` to restrict the output to the
    sub-buckets of the bucket it serves.
    """
    is_representative, is_repeated = _find_unique_and_repeated(windows[_KEY:])
    key_buckets = _assign_buckets(
        _key_fingerprints(windows[_KEY:, is_representative]), num_buckets
    )
    block_bucket = _assign_buckets(
        _combine_hashes([np.array([block], np.uint64)]), num_buckets
    )
    bucket_ids = np.concatenate([key_buckets, block_bucket.repeat(is_repeated.sum())])
    if bucket_range is not None:
        bucket_ids = bucket_range.start + bucket_ids % len(bucket_range)
    window_indices = np.concatenate(
        [np.flatnonzero(is_representative), np.flatnonzero(is_repeated)]
    )
    return _encode_packets(
        (target, block, windows[:, window_indices[indices]])
        for target, indices in _group_indices_by_target(bucket_ids)
    )


def _group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct target with the indices at which it occurs."""
    order = np.argsort(targets, kind="stable")
    distinct, counts = np.unique(targets[order], return_counts=True)
    return zip(
        distinct.tolist(),
        (order[start:end] for start, end in pairwise(lengths_to_offsets(counts))),
    )


def _filter_repeated_candidates(candidates: DataFrame, route: _Route) -> DataFrame:
    """Keep candidates whose key occurs more than once, replacing each key with its fingerprint."""

    def filter_bucket(packets: pa.Table) -> pa.Table:
        windows = _decode_packets(packets)
        _, is_repeated = _find_unique_and_repeated(windows[_KEY:])
        offsets = lengths_to_offsets(is_repeated)[
            lengths_to_offsets(packets["size"].to_numpy())
        ]
        fingerprinted = np.vstack(
            [
                windows[:_KEY, is_repeated],
                _key_fingerprints(windows[_KEY:, is_repeated]),
            ]
        )
        bucket = packets["bucket"][0].as_py()
        blocks = packets["block"].to_pylist()
        block_ranges = zip(blocks, pairwise(offsets))
        return _encode_packets(
            (bucket, block, fingerprinted[:, start:end])
            for block, (start, end) in block_ranges
            if start < end
        )

    def filter_by_bucket(packets_df: DataFrame) -> DataFrame:
        grouped = packets_df.repartitionById(route.tasks, "bucket").groupBy("bucket")
        return grouped.applyInArrow(filter_bucket, _PACKET)

    if route.parts == 1:
        return filter_by_bucket(candidates)
    return _route_replies_to_blocks(
        filter_by_bucket(_relayed_on(candidates, route)), route
    )


def _relayed_on(candidates: DataFrame, route: _Route) -> DataFrame:
    """Merge several blocks' packets for one bucket and repartition them under a relay's block ID.

    In transit, the upper 32 bits of a window's start hold its document's offset in the source block.
    """

    def forward_packets(packets: pa.Table) -> pa.Table:
        windows = _decode_packets(packets)
        block = (
            packets["block"]
            .to_numpy()
            .repeat(packets["size"].to_numpy())
            .view(np.uint64)
        )
        windows[_START] |= (windows[_ROW] - block) << 32
        first_bucket = packets["bucket"][0].as_py() * route.parts
        relay = packets["relay"][0].as_py()
        bucket_range = range(first_bucket, first_bucket + route.parts)
        return _partition_windows(
            windows, relay, route.buckets * route.parts, bucket_range
        )

    relay = F.col("bucket") * route.parts + F.pmod(
        F.xxhash64("block"), F.lit(route.parts)
    )
    relays = candidates.withColumn("relay", relay).repartition(route.tasks, "relay")
    return relays.groupBy("relay").applyInArrow(forward_packets, _PACKET)


def _route_replies_to_blocks(replies: DataFrame, route: _Route) -> DataFrame:
    """Regroup each relay's replies into packets for the windows' source blocks."""

    def restore_source_blocks(packets: pa.Table) -> pa.Table:
        windows = _decode_packets(packets)
        bucket = packets["block"][0].as_py() // route.parts
        blocks = _group_indices_by_target(windows[_ROW] - (windows[_START] >> 32))
        windows[_START] &= 2**32 - 1
        return _encode_packets(
            (bucket, block, windows[:, indices]) for block, indices in blocks
        )

    relays = replies.repartition(route.tasks, "block")
    return relays.groupBy("block").applyInArrow(restore_source_blocks, _PACKET)


def _covered_spans(repeated: DataFrame, window: int) -> DataFrame:
    """Merge the repeated windows of each `row` into the maximal word `spans` they cover."""

    def merge_intervals(packets: pa.Table) -> pa.Table:
        row, start, _ = _sort_and_deduplicate_windows(packets).view(np.int64)
        is_boundary = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + window)
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return pa.table(
            {
                "row": row[is_first],
                "start": start[is_first],
                "end": start[is_last] + window,
            }
        )

    spans = repeated.groupBy("block").applyInArrow(
        merge_intervals, "row long, start long, end long"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return store_and_release_shuffles(
        spans.groupBy("row").agg(sorted_spans.alias("spans")), "repeated-spans"
    )


def _find_unique_and_repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative window per key, and all windows with a duplicate key."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    sorted_keys = keys[:, order]
    adjacent_matches = np.flatnonzero(
        (sorted_keys[:, 1:] == sorted_keys[:, :-1]).all(axis=0)
    )
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[adjacent_matches + 1]] = True
    is_representative = ~is_repeated
    is_repeated[order[adjacent_matches]] = True
    return is_representative, is_repeated


def _key_fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[0] if len(keys) == 1 else _combine_hashes(keys)


def _combine_hashes(parts) -> np.ndarray:
    """Combine arrays of hashes element-wise into 64-bit hashes, using SplitMix64's constants."""
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined += part
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            combined ^= combined >> shift
            combined *= factor
        combined ^= combined >> 31
    return combined


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket hashes by their high bits, so a packet's hashes share a prefix and compress better."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.min_scalar_type(num_buckets))


def _encode_packets(parts: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Encode one row per (bucket, block, matrix), grouping bytes by significance for compression."""
    rows = []
    for bucket, block, windows in parts:
        window_bytes = (
            np.ascontiguousarray(windows).view(np.uint8).reshape(len(windows), -1, 8)
        )
        compressed = pa.compress(
            window_bytes.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True
        )
        rows.append(
            (bucket, block, windows.shape[1], bytes([len(windows)]) + compressed)
        )
    field_types = {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "size": pa.int64(),
        "windows": pa.binary(),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(field_types)))


def _decode_packets(packets: pa.Table) -> np.ndarray:
    offsets = lengths_to_offsets(packets["size"].to_numpy())
    num_fields = packets["windows"][0].as_buffer()[0]
    window_bytes = np.empty((num_fields, offsets[-1], 8), np.uint8)
    for payload, (start, end) in zip(packets["windows"], pairwise(offsets.tolist())):
        byte_planes = pa.decompress(
            payload.as_buffer()[1:], num_fields * 8 * (end - start), "zstd"
        )
        window_bytes[:, start:end] = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(num_fields, 8, -1)
            .swapaxes(1, 2)
        )
    return window_bytes.view(np.uint64)[:, :, 0]


def _sort_and_deduplicate_windows(packets: pa.Table) -> np.ndarray:
    """Sort a block's windows by document and start, deduplicating those returned by two buckets."""
    windows = _decode_packets(packets)
    windows = windows[:, np.lexsort((windows[_START], windows[_ROW]))]
    return windows[
        :, np.append(True, (windows[:_KEY, 1:] != windows[:_KEY, :-1]).any(axis=0))
    ]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _words_outside_spans(words: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.size(words).cast("long"))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
    )


def _collect_sum(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0

"""Tests that prefix-doubling dedup matches brute-force window counting. Texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import queries, substring_dedup
from barwright.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
)


def reference_substring_dedup(rows, window: int) -> Counter:
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]

    def sliding_windows(words):
        return (
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    counts = Counter(
        ngram for _, words in tokenized for ngram in sliding_windows(words)
    )
    results = Counter()
    for doc_id, words in tokenized:
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(sliding_windows(words)):
            duplicate_mask[start : start + window] |= counts[ngram] > 1
        deduped_text = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, len(words), int(duplicate_mask.sum()), deduped_text] += 1
    return results


def run_substring_dedup(spark, rows, *dedup_args) -> Counter:
    result_df = dedup_substrings(documents(spark, rows), *dedup_args)
    return Counter(map(tuple, result_df.drop("spans").collect()))


@pytest.mark.parametrize(
    ("window", "first_length", "task_windows"),
    [(35, 9, 10**6), (11, 1, 4_000), (4, 9, 4_000)],
)
def test_removes_all_and_only_duplicate_windows(
    spark, window, first_length, task_windows
):
    rng = random.Random(window)
    passage = generate_text(rng, 120).split()
    texts = [generate_text(rng, rng.randint(1, 200), "a b") for _ in range(40)]
    for size in (window - 1, window, window + 1, 100):
        shared = generate_text(rng, size)
        texts += [
            shared,
            f"{generate_text(rng, 30)} one\n{shared}\ttwo {generate_text(rng, 5)}",
        ]
    texts += [replace_words(" ".join(passage), rng.randrange(120)) for _ in range(10)]
    rows = (
        make_edge_case_rows()
        + list(enumerate(texts, 1_000))
        + [(7, generate_text(rng, 50))] * 2
    )
    assert run_substring_dedup(
        spark, rows, window, first_length, task_windows
    ) == reference_substring_dedup(rows, window)


def test_keeps_unique_window_whose_subwindows_are_all_duplicated(spark):
    words = [f"w{i}" for i in range(35)]
    word_lists = [words, words[:34], words[1:], words[:20], words[20:]]
    result_df = dedup_substrings(
        documents(spark, enumerate(map(" ".join, word_lists)), partitions=1)
    )
    assert [row.n_removed for row in result_df.collect()] == [0] * 5


def test_merges_adjacent_spans(spark):
    rows = [(1, "a b c d e f x g h i"), (2, "a b c"), (3, "d e f"), (4, "y g h i")]
    result_rows = (
        dedup_substrings(documents(spark, rows), 3, 2).orderBy("doc_id").collect()
    )
    spans = [[tuple(span) for span in row.spans] for row in result_rows]
    assert spans == [[(0, 6), (7, 10)], [(0, 3)], [(0, 3)], [(1, 4)]]


def test_doubling_stops_early_when_no_candidates_remain(spark, monkeypatch):
    steps = []
    original_extend = substring_dedup._extended
    monkeypatch.setattr(
        substring_dedup,
        "_extended",
        lambda *args: steps.append(args[1]) or original_extend(*args),
    )
    rows = [(doc_id, f"a b c own{doc_id} d") for doc_id in range(3)]
    assert run_substring_dedup(spark, rows, 64, 2) == reference_substring_dedup(
        rows, 64
    )
    assert steps == [2]


def test_hot_window_is_sent_once_per_block_to_limit_bucket_skew():
    windows = np.stack([np.zeros(500), np.arange(500), np.full(500, 7)]).astype(
        np.uint64
    )
    bucket_sizes = Counter()
    for block in range(200):
        packets = substring_dedup._partition_windows(windows, block, 20)
        for bucket, size in zip(
            packets["bucket"].to_pylist(), packets["size"].to_pylist()
        ):
            bucket_sizes[bucket] += size
    assert max(bucket_sizes.values()) < 3 * bucket_sizes.total() / 20


def test_multi_stage_shuffle_neither_drops_nor_adds_windows(spark, monkeypatch):
    routes = []
    original_relay = substring_dedup._relayed_on
    monkeypatch.setattr(substring_dedup, "_MOST_TASKS", 5)
    monkeypatch.setattr(
        substring_dedup,
        "_relayed_on",
        lambda *args: routes.append(args[1]) or original_relay(*args),
    )
    rng = random.Random(8)
    hot_passage = generate_text(rng, 40)
    paired_passages = [generate_text(rng, rng.randint(33, 37)) for _ in range(40)] * 2
    texts = [
        f"{generate_text(rng, 50)} {passage} {generate_text(rng, 9)}"
        for passage in [hot_passage] * 50 + paired_passages
    ]
    rng.shuffle(texts)
    rows = list(
        enumerate([*texts, None, "", "la " * 2_000, f"{hot_passage} {hot_passage}"])
    )
    assert run_substring_dedup(spark, rows, 35, 9, 300) == reference_substring_dedup(
        rows, 35
    )
    assert len(routes) == 3 and min(routes[0]) > 5


@pytest.mark.parametrize("text_bytes", [0, 1e9, 3e10, 1e11, 1e12, 1e14])
def test_packet_and_task_sizes_stay_within_limits_as_corpus_grows(text_bytes):
    n_windows, task_windows = text_bytes / 5, 10**6
    route = substring_dedup._Route.of(n_windows, task_windows, 8)
    assert route.buckets * route.parts * task_windows >= n_windows
    assert task_windows / max(route) >= 128 and route.tasks >= 8


def test_query_digests_match_reference_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in reference_substring_dedup(rows, 35).elements()
    ]
    actual = queries.deduplicated_passages(spark, sample_dir).drop("spans").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert 0 < sum(row.n_removed > 0 for row in actual) < len(actual)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()

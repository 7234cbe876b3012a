"""Tests that encoding, token files and packing match the reference tokenizer libraries."""

import base64
import hashlib
import itertools
import json
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from barwright.llm import byte_bpe, packing, queries, token_files, word_cache
from barwright.llm.tokenizer import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    *" \n\t'.,!1aZsé×İΣ\u0301\u00a0\u2003\u0085\x1c日",
    "  ",
    "'ll",
    " the",
    " Über",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def load_tiktoken_encoding(
    name: str, pattern: str = word_cache.BYTE_LEVEL_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        token: rank
        for rank, token in enumerate(byte_bpe.read_ranks(tokenizer_path(name)))
    }
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_cache_matches_full_text_encoding(name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    reference.encode_special_tokens = True
    encoder = TextEncoder(reference.to_str(), np.dtype("<u2"))

    @settings(max_examples=150, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    check()


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    encoder = TextEncoder(Path(tokenizer_path(BYTES)).read_text(), np.dtype("<u2"))
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(12)]
    actual = [encoder.encode(pa.array([text])).values.tolist() for text in texts]
    assert actual == reference_token_ids(BYTES, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    ids = TextEncoder(json.dumps(config), np.dtype("<u2")).encode(
        pa.array(["one, two", None])
    )
    assert [row.tolist() for row in ids] == [reference.encode("one, two").ids, []]


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_sentencepiece_model_matches_tiktoken_and_round_trips(name):
    reference = load_tiktoken_encoding(name)
    codec = byte_bpe.ByteBpe(
        byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(tokenizer_path(name)))
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert [row.tolist() for row in ids] == list(
            map(reference.encode_ordinary, texts)
        )
        assert [row.tobytes().decode() for row in codec.decode(ids)] == texts

    check()


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    reference = load_tiktoken_encoding(RANKS)
    codec = byte_bpe.ByteBpe(
        byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(tokenizer_path(RANKS)))
    )
    # The contraction is a separate regex match only when it follows a letter or a number.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 4_096]) for start in range(0, len(probes), 4_096)
    ]
    for text, ids in zip(texts, codec.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text), hex(ord(text[0]))


@pytest.mark.parametrize("pattern", [word_cache.BYTE_LEVEL_PATTERN, r"\S+\s*|\s+"])
def test_byte_bpe_round_trips_edge_case_rows(spark, pattern):
    reference = load_tiktoken_encoding(RANKS, pattern)
    path = tokenizer_path(RANKS)
    encoded_df = byte_bpe.encode(documents(spark, make_edge_case_rows()), path, pattern)
    actual = [
        (row.doc_id, row.n_tokens, unpack_token_ids(row.ids))
        for row in encoded_df.collect()
    ]
    expected = [
        (i, reference.encode_ordinary(text or "")) for i, text in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((i, len(ids), ids) for i, ids in expected), key=repr
    )
    decoded = [
        (row.doc_id, row.decoded.decode())
        for row in byte_bpe.decode(encoded_df, path).collect()
    ]
    assert sorted(decoded, key=repr) == sorted(
        ((i, t or "") for i, t in make_edge_case_rows()), key=repr
    )


def test_read_ranks_rejects_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))


def test_token_files_preserve_document_order(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(
            documents(spark, make_edge_case_rows()),
            output_dir,
            tokenizer_path(BYTES),
            2,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Simulate an orphaned file left by a failed task.
    (tmp_path / "with space" / "part-000000-lost.tokens").write_bytes(b"\x01\x02")

    rows = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(r.n_tokens for r in rows),
    ][:-1]
    expected = [
        [*ids, 2]
        for ids in reference_token_ids(
            BYTES, (text for _, text in make_edge_case_rows())
        )
    ]
    assert sorted(unpack_token_ids(row.ids) for row in rows) == sorted(expected)

    parts = spark.read.parquet(f"{output_dir}/parts").orderBy("part").collect()
    raw_tokens = b"".join(
        Path(output_dir, f"{part.name}.tokens").read_bytes() for part in parts
    )
    assert len(parts) > 1
    assert np.frombuffer(raw_tokens, "<u2").tolist() == [
        i for row in rows for i in unpack_token_ids(row.ids)
    ]
    first_part = token_files.TokenPart.open(
        output_dir, parts[0].name, parts[0].token_bytes
    )
    assert isinstance(first_part.tokens, np.memmap) and first_part[0].tolist() == [2]


def test_part_files_roll_over_at_size_limit_and_support_remote_range_reads(
    spark, tmp_path
):
    rng = random.Random(3)
    output_dir = tmp_path / "tokens"
    texts = [generate_text(rng, 100) for _ in range(200)]
    docs = documents(spark, enumerate(texts))
    token_files.write_token_files(
        docs, str(output_dir), tokenizer_path(BYTES), 2, part_bytes=4_000
    )
    parts = spark.read.parquet(f"{output_dir}/parts").orderBy("part").collect()
    assert (
        len(parts) > 10
        and max(file.stat().st_size for file in output_dir.glob("*.tokens")) < 8_000
    )

    expected = [[*ids, 2] for ids in reference_token_ids(BYTES, texts)]
    rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("doc_id").collect()
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(map(len, expected)),
    ][:-1]
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    remote_parts = [
        token_files.TokenPart.open_in(remote_fs, "tokens", part.name, 2)
        for part in parts
    ]
    assert all(
        isinstance(part.tokens, token_files.RemoteArray) for part in remote_parts
    )
    assert [
        part[i].tolist() for part in remote_parts for i in range(len(part))
    ] == expected


def test_curve_keys_match_reference_projection_of_token_counts(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(0, 300)) for _ in range(40)]
    signs = np.random.RandomState(0).choice([-1, 1], (1_024, 4)).tolist()
    cells = []
    for ids in reference_token_ids(WORDS, texts):
        counts = Counter(token * 0x9E3779B1 % 2**32 // 2**22 for token in [*ids, 2])
        weights = {
            feature: round(16 * math.sqrt(count)) for feature, count in counts.items()
        }
        sums = (
            sum(signs[f][axis] * weight for f, weight in weights.items())
            for axis in range(4)
        )
        point = [total / math.hypot(*weights.values()) for total in sums]
        cells.append(
            [int((1 + math.tanh(0.8 * value)) / 2 * 32_767) for value in point]
        )
    keys = packing.hilbert_keys(np.array(cells), 15).tolist()
    first_chunks_df = queries.pack_documents(documents(spark, enumerate(texts))).filter(
        "start = 0"
    )
    packed = (
        first_chunks_df.orderBy("sequence_id", "offset")
        .select("curve_key", "doc_id")
        .collect()
    )
    assert list(map(tuple, packed)) == sorted(zip(keys, range(len(texts))))


@pytest.mark.parametrize("length", [7, 4096])
def test_packing_places_every_token_once_without_gaps(spark, length):
    rows = [row for row in make_edge_case_rows() if row[0] not in (500, 600)]
    chunks_df = packing.pack_along_curve(
        documents(spark, rows), tokenizer_path(WORDS), 2, length
    )
    expected = dict(
        zip(dict(rows), reference_token_ids(WORDS, dict(rows).values()), strict=True)
    )
    reassembled = defaultdict(list)
    position = 0
    keys = []
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        assert (chunk.sequence_id, chunk.offset) == divmod(position, length)
        assert chunk.offset + chunk.length <= length and chunk.start == len(
            reassembled[chunk.doc_id]
        )
        assert chunk.doc_tokens == len(expected[chunk.doc_id]) + 1
        reassembled[chunk.doc_id] += unpack_token_ids(chunk.ids)
        position += chunk.length
        keys.append(chunk.curve_key)
    assert reassembled == {doc_id: [*ids, 2] for doc_id, ids in expected.items()}
    assert keys == sorted(keys)


@pytest.mark.parametrize(("words", "sizes"), [(2, [8, 4]), (3, [8, 8]), (4, [8, 8, 4])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, words, sizes):
    # Duplicate rows and a null doc_id; each has one token per word plus the EOS token.
    docs = documents(spark, [(1, "a " * words)] * 3 + [(None, "a " * words)])
    chunks_df = packing.pack_along_curve(docs, tokenizer_path(WORDS), 2, 8)
    sequences = (
        packing.assemble_sequences(chunks_df, 9, 8).orderBy("sequence_id").collect()
    )
    assert [len(unpack_token_ids(row.ids)) for row in sequences] == sizes
    assert sum(row.n_tokens for row in sequences) == 4 * (words + 1)


def test_last_sequence_is_padded_to_full_length(spark):
    chunks_df = packing.pack_along_curve(
        documents(spark, [(1, "a a")]), tokenizer_path(WORDS), 2, 8
    )
    (sequence,) = packing.assemble_sequences(chunks_df, 9, 8).collect()
    assert (unpack_token_ids(sequence.ids)[2:], sequence.doc_ids) == (
        [2, 9, 9, 9, 9, 9],
        [1],
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(2)
    topics = ["ka lo mi ne", "su tar vel or", "bru zin qua dez"]
    rows = [(i, generate_text(rng, 300, topics[i % 3])) for i in range(90)]
    first_chunks_df = queries.pack_documents(documents(spark, rows)).filter("start = 0")
    topic_order = [
        row.doc_id % 3
        for row in first_chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a == b for a, b in itertools.pairwise(topic_order)) >= 0.8 * len(
        topic_order
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(empty_df, output_dir, tokenizer_path(BYTES), 2)
    assert token_files.read_token_files(spark, output_dir).isEmpty()
    assert byte_bpe.encode(empty_df, tokenizer_path(RANKS)).isEmpty()
    assert queries.pack_documents(empty_df).isEmpty()


def test_query_digests_match_reference_token_ids(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = [
        np.array(row, "<u4").tobytes()
        for row in reference_token_ids(BYTES, EDGE_CASE_TEXTS)
    ]
    digest_rows = (
        queries.token_file_digests(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.ids_crc32 for row in digest_rows] == [
        zlib.crc32(row + b"\x02\0\0\0") for row in ids
    ]
    round_trip_rows = (
        queries.byte_bpe_round_trip(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.ids_sha256 for row in round_trip_rows] == [
        hashlib.sha256(row).hexdigest() for row in ids
    ]
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [row.decoded_sha256 for row in round_trip_rows] == [
        hashlib.sha256(t).hexdigest() for t in texts
    ]

"""Test that results do not depend on how operators split large Arrow batches into blocks."""

import random

import pytest

from barwright.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    packing,
    queries,
    simhash,
    token_files,
)
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(0, 40), "É ka lö mi") or None for _ in range(150)
    ] * 2
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(output_dir / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) AS quality", "0 AS toxic")
    labels.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "module", "limits"),
    [
        (queries.byte_bpe_round_trip, byte_bpe, ["BLOCK_BYTES"]),
        (queries.token_file_digests, token_files, ["BLOCK_BYTES", "_TOKENS_PER_BATCH"]),
        (queries.packed_pieces, packing, ["BLOCK_BYTES"]),
        (queries.quality_scores, lm_scoring, ["BLOCK_BYTES", "_TOKENS_AT_ONCE"]),
        (
            queries.exact_copies,
            exact_dedup,
            ["_BLOCK_BYTES", "_FINGERPRINTS_PER_FILTER"],
        ),
        (
            queries.near_copies,
            simhash,
            ["_BLOCK_BYTES", "_SHINGLES_AT_ONCE", "_MEMBERS_AT_ONCE"],
        ),
        (
            queries.predicted_languages,
            language_id,
            ["_BLOCK_BYTES", "_POSITIONS_AT_ONCE"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "").rpartition(".")[2],
)
def test_results_are_independent_of_block_size(
    spark, corpus_dir, monkeypatch, query, module, limits
):
    expected = to_tuples(query(spark, corpus_dir))
    for name in limits:
        monkeypatch.setattr(module, name, 400 if name.endswith("BYTES") else 17)
    assert_same_rows(query(spark, corpus_dir), expected)

"""Tests that retrying partially completed tasks does not change results. Failures are injected."""

import random

import pytest
from pyspark import TaskContext

from barwright.llm import (
    exact_dedup,
    line_dedup,
    lm_scoring,
    packing,
    simhash,
    token_files,
)
from barwright.llm.source_divergence import audit_sources
from barwright.llm.substring_dedup import dedup_substrings
from barwright.llm.tokenizer import SharedTokenizer
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    tokenizer_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
OPERATORS = {
    "exact": exact_dedup.exact_copies,
    "lines": line_dedup.dedup_lines,
    "passages": dedup_substrings,
    "sources": lambda docs: audit_sources(
        docs.selectExpr("text", "'' lang", "doc_id % 3 source")
    ),
    "simhash": simhash.simhash_classes,
    "packing": lambda docs: packing.pack_along_curve(
        docs, tokenizer_path(TOKENIZER_FILE), 2, 64
    ),
    "scores": lambda docs: lm_scoring.cross_entropy_difference(
        docs, docs.filter("doc_id < 9"), tokenizer_path(TOKENIZER_FILE)
    ),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str]]:
    rng = random.Random(7)
    texts = [f"{generate_text(rng, 40)}\n{generate_text(rng, 20)}" for _ in range(30)]
    return list(enumerate(texts + texts[:10] + [text + "!" for text in texts[5:15]]))


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_after_read_failure_does_not_change_results(
    spark, tmp_path, rows, name
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise OSError("lost")

    docs = documents(spark, rows, partitions=2).select("doc_id", "text")
    retried_rows = OPERATORS[name](
        docs.mapInArrow(fail_first_attempt, docs.schema)
    ).collect()
    assert (tmp_path / "died").exists()
    assert sorted(retried_rows) == sorted(OPERATORS[name](docs).collect())


def test_partially_written_token_files_are_ignored(spark, tmp_path, monkeypatch, rows):
    class FlakyTokenizer(SharedTokenizer):
        blocks = 0

        def encode(self, texts):
            self.blocks += 1
            if self.blocks > 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            return super().encode(texts)

    monkeypatch.setattr(token_files, "SharedTokenizer", FlakyTokenizer)
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 1000)
    docs = documents(spark, rows)
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        docs, str(output_dir), tokenizer_path(TOKENIZER_FILE), 2
    )
    assert (
        len(list(output_dir.glob("*.tokens")))
        > spark.read.parquet(f"{output_dir}/parts").count()
    )

    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER_FILE, (t for _, t in rows)), strict=True
    ):
        expected.append(
            (doc_id, start, b"".join(i.to_bytes(4, "little") for i in [*ids, 2]))
        )
        start += len(ids) + 1
    actual = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert [(row.doc_id, row.start, row.ids) for row in actual] == expected

"""Tests that source divergences match a naive reference at any block size. Texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from barwright.llm import queries
from barwright.llm.source_divergence import SOURCE_DIVERGENCES_SQL, audit_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

DOCUMENT_DDL = "text string, lang string, source string"


def reference_divergence(rows, min_documents: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(term_counts: Counter, vocab: list) -> dict:
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    results = []
    for lang, source_counts in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall_dist = smoothed_distribution(
            sum(source_counts.values(), Counter()), vocab
        )
        source_dists = {
            source: smoothed_distribution(term_counts, vocab)
            for source, term_counts in source_counts.items()
        }
        for source, p in source_dists.items():
            pairs = [
                (
                    -sum(term_divergence(p[term], q[term]) for term in vocab),
                    other_source.encode(),
                )
                for other_source, q in source_dists.items()
                if other_source != source
            ]
            terms = [
                (-term_divergence(p[term], overall_dist[term]), term)
                for term in vocab
                if source_counts[source][term] and p[term] > overall_dist[term]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                results += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return results


@pytest.mark.parametrize(("block_groups", "block_terms"), [(128, 8_192), (3, 25)])
def test_divergences_match_reference_for_any_block_size(
    spark, block_groups, block_terms
):
    rng = random.Random(12)
    sources = ["hot"] * 6 + ["a", "B", "é", "\U0001f600", "\uffee", "", None]
    rows = [
        (
            generate_text(rng, rng.randint(0, 40), "Ka lo É é x1 _z"),
            lang,
            rng.choice(sources),
        )
        for lang in ["en"] * 150 + [None] * 30 + [""] * 10
    ]
    rows += [(text, "en", "odd") for text in EDGE_CASE_TEXTS] + [(None, "en", "silent")]
    rows += [
        ("same words twice", "en", source)
        for source in ("one", "two")
        for _ in range(3)
    ]
    rows += [("too rare", "la", "a"), ("to keep", "la", "b")] + [
        ("alone", "eo", "a")
    ] * 3
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_DDL)
    ).repartition(3)
    result_df = audit_sources(
        docs, 3, block_groups=block_groups, block_terms=block_terms
    )
    assert_same_rows(result_df, reference_divergence(rows, 3))


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.register(
        "documents", queries.read_table(spark, sample_dir, "documents").toArrow()
    )
    expected = conn.sql(SOURCE_DIVERGENCES_SQL).to_arrow_table()
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(queries.source_divergences(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], DOCUMENT_DDL)).isEmpty()

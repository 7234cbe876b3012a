"""Tests for language identification, language-model scoring and nearest-neighbour search."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import language_id, lm_scoring, neighbours, queries
from barwright.llm.hnsw import Graph
from barwright.llm.language_id import CharacterModel, Letters, fit_identifier
from barwright.llm.neighbours import build_index, search
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import physical_plan

# Synthetic languages, each defined by its syllables.
LANGUAGES = {"aa": "ka lo mi ne su tar", "bb": "bru zin qua dez ö", "cc": "да ни мо ка"}
TOKENIZER_FILE = "byte_bpe_50k.json"


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def predict_languages(spark, identifier, texts):
    docs = documents(spark, enumerate(texts))
    predictions_df = docs.select(
        "doc_id", identifier.predict(spark, F.col("text")).alias("found")
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def reference_kneser_ney(texts: list[str], order: int):
    """Fit a Kneser-Ney model on `texts` and return a function giving per-character loss in bits."""

    def extract_ngrams(text: str) -> list[str]:
        padded = " " * (order - 1) + "".join(
            w + " " for w in re.findall(r"[^\W\d]+", text.lower())
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        mass = max(ngram_counts[ngram] - discount, 0) + discount * len(
            context_counts
        ) * probability(ngram[1:])
        return mass / sum(context_counts) if context_counts else probability(ngram[1:])

    return lambda text: [
        -math.log2(probability(ngram)) for ngram in extract_ngrams(text)
    ]


def test_character_model_matches_interpolated_kneser_ney():
    texts = ["Abracadabra, a cab!", "bad bar 12 barb"]
    model = CharacterModel.fit(Letters.of(texts, 3))
    (text_loss,), (digits_loss,) = Letters.of(["A crab, Zed", "42"], 3).total_losses(
        [model]
    )
    expected = sum(reference_kneser_ney(texts, 3)("A crab, Zed"))
    assert (text_loss, digits_loss) == (pytest.approx(expected, rel=1e-5), 0)


def test_language_query_matches_reference_without_training_on_held_out_rows(
    spark, tmp_path
):
    rng = random.Random(2)
    similar_langs = {"aa": "ka lo mi", "bb": "ka lo ne", "cc": "lo mi ne"}
    held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in range(-5, 55)}
    # With only three texts per language, none is reserved for calibration.
    labels = dict(zip((n for n in held_out if not held_out[n]), [*similar_langs] * 3))
    texts = {
        n: generate_text(rng, 2, rng.choice([*similar_langs.values()]))
        for n in held_out
    }
    texts |= {
        n: generate_text(rng, 30, similar_langs[lang]) for n, lang in labels.items()
    }
    rows = [
        (n, text, "misleading" if held_out[n] else labels.get(n))
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    train_texts = {
        lang: [texts[n] for n in labels if labels[n] == lang] for lang in similar_langs
    }
    models = {
        lang: reference_kneser_ney(lang_texts, 4)
        for lang, lang_texts in train_texts.items()
    }
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == held_out
    for row in predictions:
        likelihoods = {
            lang: 2 ** -sum(model(texts[row.doc_id])) for lang, model in models.items()
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            likelihoods[row.lang_pred] / sum(likelihoods.values()), rel=1e-4
        )


def test_identifier_fits_languages_with_only_very_long_texts(spark):
    rng = random.Random(3)
    rows = [
        (lang, "1 " * 900 + generate_text(rng, 2_000, syllables))
        for lang, syllables in LANGUAGES.items()
    ]
    identifier = fit_identifier(make_labelled_df(spark, rows), sample_characters=8_000)
    predictions = predict_languages(
        spark,
        identifier,
        [generate_text(rng, 20, syllables) for syllables in LANGUAGES.values()],
    )
    assert [pred.lang_pred for pred in predictions] == list(LANGUAGES)


def test_duplicates_do_not_shrink_training_sample(spark):
    rng = random.Random(4)
    rows = [("aa", generate_text(rng, 20)) for _ in range(600)]
    baseline, with_duplicates = (
        sorted(
            language_id._sample_per_language(
                make_labelled_df(spark, input_rows), 100_000
            ).collect()
        )
        for input_rows in (rows, rows + rows[:1] * 60_000)
    )
    assert baseline == with_duplicates and 200 < len(baseline) < 300


def test_identifier_accepts_known_languages_and_rejects_unknown(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(3, 200), syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(150)
    ]
    rows += [(None, "no label"), ("dd", None), ("dd", "123"), *[rows[0]] * 200]
    identifier = fit_identifier(
        make_labelled_df(spark, rows), sample_characters=150_000
    )
    assert identifier.languages == tuple(LANGUAGES)

    test_rows = [
        (lang, generate_text(rng, n, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in (4, 40, 40_000)
    ]
    known_preds = predict_languages(spark, identifier, [text for _, text in test_rows])
    assert [(pred.lang_pred, pred.rejected) for pred in known_preds] == [
        (lang, False) for lang, _ in test_rows
    ]
    assert all(0.99 < pred.score <= 1 for pred in known_preds)
    unknown_preds = predict_languages(
        spark, identifier, ["This is quite another language.", "日本語のテキスト"]
    )
    assert all(pred.rejected and pred.lang_pred in LANGUAGES for pred in unknown_preds)
    no_letter_preds = predict_languages(spark, identifier, [None, "", " 12 ?! \u0301"])
    assert list(map(tuple, no_letter_preds)) == [("und", 0.0, None, True)] * 3


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    tied_identifier = fit_identifier(
        make_labelled_df(spark, [("zz", "same words"), ("aa", "same words")])
    )
    (result,) = predict_languages(spark, tied_identifier, ["some words"])
    assert (result.lang_pred, result.score, result.rejected) == ("aa", 0.5, False)
    assert predict_languages(spark, tied_identifier, []) == []
    result = predict_languages(
        spark, fit_identifier(make_labelled_df(spark, [])), ["words", None]
    )
    assert [(pred.lang_pred, pred.rejected) for pred in result] == [
        ("und", False),
        ("und", True),
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.15 < len(held_out) / len(rows) < 0.35
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def reference_entropy(train_ids: list[list[int]], order: int):
    padded_sequences = [(-1,) * (order - 1) + tuple(ids) for ids in train_ids]
    counts = Counter(
        padded[end - size : end]
        for padded in padded_sequences
        for end in range(order, len(padded) + 1)
        for size in range(1, order + 1)
    )
    context_totals = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / 50_257
        backoff_prob = probability(ngram[1:])
        context = ngram[:-1]
        mass = (
            max(counts[ngram] - 0.75, 0)
            + 0.75 * distinct_successors[context] * backoff_prob
        )
        return (
            mass / context_totals[context] if context_totals[context] else backoff_prob
        )

    def entropy(ids: list[int]) -> float | None:
        padded = (-1,) * (order - 1) + tuple(ids)
        losses = [
            -math.log2(probability(padded[i : i + order])) for i in range(len(ids))
        ]
        return sum(losses) / len(losses) if losses else None

    return entropy


@pytest.mark.parametrize(("order", "targets"), [(1, 5), (2, 0), (3, 5)])
def test_cross_entropies_match_reference(spark, monkeypatch, order, targets):
    monkeypatch.setattr(lm_scoring, "_BLOCK_TOKENS", 300)
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (1000 + i, generate_text(rng, 50)) for i in range(20)
    ]
    target_rows = [(None, generate_text(rng, 80, "ka lo bru")) for _ in range(targets)]
    scored_df = lm_scoring.cross_entropy_difference(
        documents(spark, rows),
        documents(spark, target_rows),
        tokenizer_path(TOKENIZER_FILE),
        order,
    )
    ids, target_ids = (
        reference_token_ids(TOKENIZER_FILE, (t for _, t in corpus))
        for corpus in (rows, target_rows)
    )
    models = [reference_entropy(corpus_ids, order) for corpus_ids in (target_ids, ids)]
    expected = [
        (row[0], len(token_ids), *(m(token_ids) for m in models))
        for row, token_ids in zip(rows, ids, strict=True)
    ]

    def sort_rows(results):
        return sorted(results, key=lambda row: (str(row[0]), round(row[3] or 0, 3)))

    for actual_row, expected_row in zip(
        sort_rows(scored_df.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:4] == (
            pytest.approx(expected_row[2:], rel=1e-5)
            if expected_row[1]
            else (None, None)
        )
        assert actual_row.score == (
            actual_row[2] - actual_row[3] if actual_row.n_tokens else None
        )


def test_texts_similar_to_target_score_lower(spark):
    rng = random.Random(3)
    path = tokenizer_path(TOKENIZER_FILE)
    rows = [
        (i, generate_text(rng, 100, LANGUAGES["aa" if i < 10 else "bb"]))
        for i in range(40)
    ]
    target_df = documents(spark, [(0, generate_text(rng, 2000, LANGUAGES["aa"]))])
    scored_df = lm_scoring.cross_entropy_difference(
        documents(spark, rows), target_df, path
    )
    assert {row.doc_id for row in scored_df.orderBy("score").take(10)} == set(range(10))
    assert lm_scoring.cross_entropy_difference(
        documents(spark, []), target_df, path
    ).isEmpty()


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, sample_dir
):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.withColumn(
        "taught", (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0)
    )
    target_df = docs.join(labels_df.filter("taught"), "doc_id", "left_semi")
    scored_df = lm_scoring.cross_entropy_difference(
        docs, target_df, tokenizer_path(TOKENIZER_FILE)
    )
    rows = scored_df.join(labels_df.filter("NOT taught"), "doc_id").dropna().collect()
    good_scores, bad_scores = (
        np.array([row.score for row in rows if row.quality == q]) for q in (1, 0)
    )
    assert (
        min(len(good_scores), len(bad_scores)) >= 10
        and (good_scores[:, None] < bad_scores).mean() > 0.8
    )


def test_hnsw_builds_layers_and_reaches_every_cluster():
    rng = np.random.default_rng(4)
    points = 50 * rng.normal(size=(40, 8))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 8)
    )
    graph = Graph.build(points, 8, 40)
    assert graph.layer_sizes.tolist() == [3000, 375, 46, 5]
    assert graph.layer(0).shape == (3000, 16) and graph.layer(2).max() < 46
    nodes, distances = graph.search(points, 16)
    assert (
        nodes[np.arange(3000), distances.argmin(axis=1)] == np.arange(3000)
    ).mean() > 0.98


@pytest.mark.parametrize("size", [1, 2, 5, 17, 400])
def test_hnsw_links_are_unique_stay_within_layer_and_reach_every_node(size):
    graph = Graph.build(np.random.default_rng(size).normal(size=(size, 3)), 4, 20)
    for level, layer_size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.layer(level)):
            adjacent = links[links >= 0].tolist()
            assert len(set(adjacent)) == len(adjacent) and set(adjacent) <= set(
                range(layer_size)
            ) - {node}
    (nodes,), (distances,) = graph.search(np.zeros((1, 3)), size + 1)
    assert sorted(nodes) == list(range(-1, size)) and distances.tolist() == sorted(
        distances
    )


def test_hnsw_comparisons_per_insert_grow_sublinearly(monkeypatch):
    original_distances = Graph._distances
    comparisons_per_insert = Counter()

    def counting_distances(graph, queries, query, node):
        comparisons_per_insert[len(graph.vectors)] += len(node) / len(graph.vectors)
        return original_distances(graph, queries, query, node)

    monkeypatch.setattr(Graph, "_distances", counting_distances)
    for size in (1000, 8000):
        Graph.build(np.random.default_rng(6).normal(size=(size, 6)), 8, 20)
    assert 0 < comparisons_per_insert[8000] < 2 * comparisons_per_insert[1000]


@pytest.mark.parametrize(
    "scale, shift, value_bytes",
    [(1, 0, 4), (2.0**100, 0, 8), (2.0**-100, 0, 8), (2.0**-40, 1, 8)],
)
def test_hnsw_uses_float32_only_when_lossless(scale, shift, value_bytes):
    points = (
        np.random.default_rng(8).normal(size=(600, 6)).astype(np.float32).astype(float)
    )
    points = points * scale + shift
    graph = Graph.build(points[:500], 8, 40)
    nodes, distances = graph.search(points[500:], 40)
    exact_distances = ((points[500:, None] - points[:500]) ** 2).sum(axis=2)
    assert graph.vectors.itemsize == value_bytes
    assert (nodes[:, 0] == exact_distances.argmin(axis=1)).all()
    assert distances == pytest.approx(
        np.take_along_axis(exact_distances, nodes, 1), rel=1e-12, abs=0
    )


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6000, 64)).astype(np.float32)
    points[1:2000] = points[0]
    vectors_df = embeddings(spark, list(enumerate(points.tolist())))
    query_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(vectors_df, shard_bytes=2500 * 64 * 8)
    rows = search(index, query_df).orderBy("query_id", "rank").collect()
    hits = 0
    for start in range(0, len(rows), 10):
        top_k, query_id = rows[start : start + 10], rows[start].query_id
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            distances[[r.vec_id for r in top_k]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert len(rows) == 1200 and hits >= 0.97 * len(rows)


def test_each_shard_is_built_and_searched_in_its_own_partition(spark):
    vectors_df = embeddings(
        spark, list(enumerate(np.random.default_rng(7).random((140, 4)).tolist()))
    )
    index = build_index(vectors_df, shard_bytes=20 * 4 * 8)
    shard_partitions = index.select("shard", F.spark_partition_id()).collect()
    assert sorted(map(tuple, shard_partitions)) == [
        (shard, shard) for shard in range(7)
    ]
    plan = physical_plan(search(index, vectors_df))
    # Only the queries are replicated; the index is shuffled once, to one partition per shard.
    assert (
        plan.count("shufflepartitionidpassthrough")
        == plan.count("Generate explode")
        == 1
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (7, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = embeddings(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_bytes=48),
        vectors_df.filter("vec_id >= 8 OR vec_id = 5"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (5, 1, 7, 0.0),
        (5, 2, 2, 1.0),
        (5, 3, 3, 1.0),
    ]
    assert search(build_index(embeddings(spark, [])), vectors_df).isEmpty()
    assert search(build_index(vectors_df), embeddings(spark, [])).isEmpty()

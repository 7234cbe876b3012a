"""Test exact, SimHash and line deduplication against brute-force references."""

import hashlib
import itertools
import random
import re
import string
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.edit_distance import (
    bounded_edit_distance,
    bigram_sketch,
    passes_sketch_filter,
)
from barwright.llm.exact_dedup import EXACT_COPIES_SQL, exact_copies
from barwright.llm.line_dedup import dedup_lines, similar_lines
from barwright.llm.quotient_filter import CountingQuotientFilter
from barwright.llm.simhash import find_near_duplicate_edges, simhash_classes
from barwright.operators.components import connected_components
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    replace_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def reference_connected_components(nodes, has_edge) -> dict:
    roots = {node: node for node in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if has_edge(a, b) and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 4, 9, 40, 60]))
def test_quotient_filter_merge_preserves_counts(data, bits):
    value_counts = st.lists(
        st.tuples(st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 700]))
    )
    partitions = [
        np.array([value for value, count in partition for _ in range(count)], np.int64)
        for partition in data.draw(st.lists(value_counts, min_size=1, max_size=4))
    ]
    serialized = (
        CountingQuotientFilter.of(partition, bits).to_bytes()
        for partition in partitions
    )
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    )
    expected = sorted(Counter(np.concatenate(partitions).tolist()).items())
    assert list(zip(*merged.items(), strict=True)) == expected


@pytest.mark.parametrize("bits", [8, 48])
def test_exact_dedup_is_unaffected_by_fingerprint_collisions(spark, bits):
    rows = make_edge_case_rows() + [
        (1000 + i, f"Text {i % 400}" if i % 3 else "HOT é") for i in range(900)
    ]
    rows += [(2000, "hot É"), (None, "hot é")]
    normalized = [
        (doc_id, (text or "").translate(ASCII_LOWERCASE_TABLE)) for doc_id, text in rows
    ]
    expected = []
    for doc_id, text in normalized:
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        canonical_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    actual = exact_copies(documents(spark, rows), bits).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_exact_dedup_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    actual = queries.exact_copies(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(EXACT_COPIES_SQL).fetchall()
    )


def test_simhash_matches_bitwise_majority_of_spark_xxhash64(spark, tmp_path):
    rng = random.Random(3)
    texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(rng, n).title() for n in (2, 3, 4, 50)
    ]
    shingles = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingles.append(
            [
                " ".join(words[i : i + 3])
                for i in range(max(len(words) - 2, bool(words)))
            ]
        )
    shingles_df = spark.createDataFrame(
        [(s,) for s in set(itertools.chain(*shingles))], "s string"
    )
    hashes = dict(shingles_df.select("s", F.xxhash64("s")).collect())
    expected = [
        sum(
            (2 * sum(hashes[s] >> bit & 1 for s in doc_shingles) > len(doc_shingles))
            << bit
            for bit in range(64)
        )
        for doc_shingles in shingles
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.near_copies(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.fingerprint for row in actual] == [
        f"{value:016x}" for value in expected
    ]
    expected_roots = reference_connected_components(
        range(len(texts)), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 2
    )
    assert [row.component_id for row in actual] == list(expected_roots.values())


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1024), (2, 1024), (2, 40), (3, 100)]
)
def test_simhash_blocking_preserves_components_with_skewed_buckets_and_chains(
    spark, distance, bucket_limit
):
    rng = random.Random(4)
    centre, values = rng.getrandbits(64), {rng.getrandbits(64) for _ in range(50)}
    values |= {
        centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(400)
    }
    values |= {(1 << bits) - 1 for bits in range(0, 65, 2)}
    signed_values = sorted(value - 2**64 * (value >> 63) for value in values)
    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(df, distance, bucket_limit)
        ).collect()
    )
    expected = reference_connected_components(
        signed_values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert {value: roots.get(value, value) for value in signed_values} == expected


def test_simhash_clusters_near_duplicates_with_null_and_duplicate_ids(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 6000)
    other_text = generate_text(rng, 6000)
    rows = [
        (3, long_text),
        (1, long_text + " end"),
        (2, other_text),
        (None, long_text),
        (None, "alone"),
        (9, None),
    ]
    rows += [
        (8, ""),
        (7, "first text"),
        (7, "second text"),
        (6, "second text"),
        (2, other_text),
    ]
    actual = (
        simhash_classes(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [
        (3, 1),
        (1, 1),
        (2, 2),
        (None, 1),
        (None, None),
        (9, 8),
        (8, 8),
        (7, 6),
        (7, 6),
    ]
    assert Counter(map(tuple, actual)) == Counter([*expected, (6, 6), (2, 2)])


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_bounded_edit_distance_is_exact_up_to_limit(spark, limit):
    rng, pairs = random.Random(limit), []
    while len(pairs) < 1500:
        text = "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 8, 20, 90])))
        pair = sorted(
            [text, apply_random_edits(rng, text, rng.randint(0, limit + 3))],
            key=len,
            reverse=True,
        )
        if len(pair[0]) - len(pair[1]) <= limit:
            pairs.append(pair)
    a, b = F.col("a"), F.col("b")
    sketch_filter = passes_sketch_filter(bigram_sketch(a), bigram_sketch(b), limit)
    df = spark.createDataFrame(pairs, "a string, b string")
    result = df.select(a, b, bounded_edit_distance(a, b, limit), sketch_filter)
    for *pair, distance, passes_filter in result.collect():
        assert min(distance, limit + 1) == min(levenshtein(*pair), limit + 1), pair
        assert passes_filter or distance > limit


@pytest.mark.parametrize(
    ("max_edits", "bucket_limit"), [(1, 512), (2, 512), (2, 12), (3, 512)]
)
def test_segment_join_finds_all_pairs_within_max_edits(spark, max_edits, bucket_limit):
    rng = random.Random(6)
    # Cover lengths on both sides of segment-width boundaries, and a template with a varying suffix.
    bases = [
        "".join(rng.choices("abc ", k=n)) + "."
        for n in (1, 2, 5, 11, 47, 53, 54, 95, 96, 107)
    ]
    lines = {
        apply_random_edits(rng, base, rng.randint(0, 3))
        for base in bases
        for _ in range(22)
    }
    lines = sorted(
        line
        for line in lines | {f"Page number {n}" for n in range(95, 135)}
        if line.strip()
    )
    lines_df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    pairs = lines_df.toDF("i", "a").join(
        lines_df.toDF("j", "b"), F.col("i") > F.col("j")
    )
    expected = pairs.select("a", "b", F.levenshtein("a", "b").alias("edits"))
    expected = expected.where(F.col("edits") <= max_edits)
    actual = similar_lines(
        documents(spark, enumerate(lines)), max_edits, 1, bucket_limit
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        map(tuple, expected.collect())
    )


@pytest.mark.parametrize(("max_edits", "percent"), [(2, 5), (0, 30), (9, 5)])
def test_similar_lines_finds_all_pairs_within_length_scaled_limit(
    spark, max_edits, percent
):
    rng, lines = random.Random(8), set()
    # Generate lines with edit counts near the limit, on both sides of length-class boundaries.
    for length in (4, 21, 57, 60, 79, 118, 160, 237, 321, 480, 950):
        base, limit = "".join(rng.choices("abcdé ", k=length)), length * percent // 100
        lines |= {
            base,
            *(
                apply_random_edits(rng, base, rng.randint(1, limit + 3))
                for _ in range(8)
            ),
        }
        for edits in (limit, limit + 1):
            lines |= {base[edits:], base[: length - edits], "\ufeff" * edits + base}
            # Worst case: one edit per consecutive segment leaves the fewest segments intact.
            for direction in (1, -1):
                width = length // (limit + 1)
                segments = [
                    base[::direction][start : start + width]
                    for start in range(0, length, width)
                ]
                for replacement in ("", "x", "xa"):
                    edited = [
                        segment[0] + replacement + segment[2:]
                        for segment in segments[:edits]
                    ]
                    lines.add("".join(edited + segments[edits:])[::direction])
    lines = sorted(line for line in lines if line.strip())
    lines_df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    limit = F.greatest(
        F.greatest(F.length("a"), F.length("b")) * percent / 100, F.lit(max_edits)
    )
    pairs = lines_df.toDF("i", "a").join(
        lines_df.toDF("j", "b"), F.col("i") > F.col("j")
    )
    pairs = pairs.where(F.abs(F.length("a") - F.length("b")) <= limit)
    expected = pairs.select("a", "b", F.levenshtein("a", "b").alias("edits"))
    expected = expected.where(F.col("edits") <= limit)
    actual = similar_lines(
        documents(spark, enumerate(lines)), max_edits, 1, edit_percent=percent
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        map(tuple, expected.collect())
    )


def test_line_dedup_query_removes_paragraphs_with_replaced_words(spark, tmp_path):
    rng = random.Random(9)
    paragraph = generate_text(rng, 57)
    long_text = generate_text(rng, 3000)
    other_text = generate_text(rng, 57)
    # The generated text contains no "x", so each "x" in a near duplicate costs one edit.
    near_duplicates = [replace_words(paragraph, 20), replace_words(paragraph, 3, 50)]
    near_duplicates.append(replace_words(long_text, *range(0, 3000, 100)))
    rewritten = replace_words(paragraph, *range(0, 57, 6))
    texts = [
        f"{paragraph}\n{long_text}",
        *(f"{duplicate}\nown {n}" for n, duplicate in enumerate(near_duplicates)),
    ]
    texts += [other_text, rewritten]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().toString())
    rows = sorted(result.collect())
    assert [row.text for row in rows] == [
        texts[0],
        "own 0",
        "own 1",
        "own 2",
        other_text,
        rewritten,
    ]
    for row, duplicate in zip(rows[1:3], near_duplicates):
        assert row.removed[0][:4] == (0, 0, 0, levenshtein(duplicate, paragraph))


def test_line_dedup_removes_only_later_duplicates(spark):
    notice = "Subscribe to our newsletter today."
    long_text = generate_text(random.Random(7), 12_000)
    rows = [
        (1, f"First own line of a document.\n\n{notice}\nYes.\n{notice}"),
        (2, "Subscribe to our new letter today!\n \nYes!\nYes.\n\nOwn line."),
        (3, "Subscribe to our new letter today!!!"),
        (4, "Subscribe to your newsletters now."),
        (5, None),
        (6, ""),
        (7, long_text),
        (8, f"{long_text[:9]}é{long_text[9:-9]}{long_text[-8:]}\nkept"),
        (9, f"{notice}\nrepeated row"),
        (9, f"{notice}\nrepeated row"),
        (None, "Yes!"),
    ]
    result = dedup_lines(documents(spark, rows)).collect()
    actual = (
        (r.doc_id, r.text, r.n_lines, tuple(map(tuple, r.removed))) for r in result
    )
    assert Counter(actual) == Counter(
        [
            (
                1,
                f"First own line of a document.\n\n{notice}\nYes.",
                5,
                ((4, 1, 2, 0, 0),),
            ),
            (
                2,
                " \n\nOwn line.",
                6,
                ((0, 1, 2, 2, 1), (2, None, 0, 0, 0), (3, 1, 3, 0, 0)),
            ),
            (3, "", 1, ((0, 2, 0, 2, 1),)),
            (4, rows[3][1], 1, ()),
            (5, None, 0, ()),
            (6, "", 0, ()),
            (7, long_text, 1, ()),
            (8, "kept", 2, ((0, 7, 0, 2, 1),)),
            *[(9, "repeated row", 2, ((0, 1, 2, 0, 0),))] * 2,
            (None, "Yes!", 1, ()),
        ]
    )


def test_line_dedup_plan_has_no_python_udfs(spark):
    docs = spark.range(4).select(
        F.col("id").alias("doc_id"), F.lit("a line " * 9).alias("text")
    )
    for result in (dedup_lines(docs), similar_lines(docs)):
        assert not re.search(
            "Python|Pandas|Arrow", result._jdf.queryExecution().toString()
        )


@pytest.mark.parametrize("operator", [exact_copies, simhash_classes, dedup_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()

"""Test that long-line matching equals brute force at far lower cost. All texts are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from barwright.llm import edit_distance, line_families, long_lines
from barwright.llm.edit_distance import (
    bounded_edit_distance,
    select_frequent_chars,
    passes_count_filter,
    char_counts,
)
from barwright.llm.line_dedup import dedup_lines, remove_duplicate_lines
from barwright.llm.plumbing import Scratch
from tests.llm.corpus import documents, apply_random_edits, generate_text


@pytest.fixture
def sizes(monkeypatch) -> dict[str, int]:
    """Count the shared-key rows and candidate line-block pairs generated during a test."""
    row_counts = {"shared_keys": 0, "_meetings": 0}
    for module, name in ((long_lines, "shared_keys"), (line_families, "_meetings")):

        def counting_wrapper(*args, name=name, original=getattr(module, name)):
            df = original(*args)
            row_counts[name] += df.count()
            return df

        monkeypatch.setattr(module, name, counting_wrapper)
    return row_counts


def test_edit_distance_is_exact_for_single_and_multi_word_bands(spark):
    rng, rows = random.Random(1), []
    for limit in (0, 3, 26, 60, 61, 62, 63, 64, 123, 124, 300):
        for _ in range(25):
            alphabet = rng.choice(["ab", "abcdé\ufeff\U0001f600 "])
            text = "".join(rng.choices(alphabet, k=2 * limit + 90))
            edited = apply_random_edits(
                rng, text, rng.choice([1, limit // 2, limit, 3 * limit // 2, 2 * limit])
            )
            shifted = text[limit // 2 :] + "z" * (
                limit - limit // 2 + rng.randint(0, 1)
            )
            rows += [
                (*sorted([text, variant], key=len)[::-1], limit)
                for variant in (edited, shifted)
            ]
    a, b, limit = map(F.col, ("a", "b", "limit"))
    distances = bounded_edit_distance(a, b, limit), F.least(
        F.levenshtein(a, b), limit + 1
    )
    pairs = spark.createDataFrame(rows, "a string, b string, limit int")
    results = pairs.select(limit, *distances).collect()
    assert all(actual == expected for _, actual, expected in results)
    assert {expected - limit for limit, _, expected in results if limit > 64} >= {0, 1}


def test_deduplicated_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "DEFAULT_WAVE_KEYS", 3_000)
    monkeypatch.setattr(line_families, "_FIRST_BLOCK_LINES", 1)
    monkeypatch.setattr(line_families, "_BLOCK_LINES", 3)
    monkeypatch.setattr(line_families, "_GROWTH", 5)
    rng = random.Random(2)
    bases = [generate_text(rng, num_words) for num_words in (2, 5, 11, 14, 30, 70, 260)]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 2 + len(base) // 16))
        for base in bases
        for _ in range(40)
    ]
    rng.shuffle(lines)

    lines_df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    lengths = F.length("a"), F.length("b")
    limit = F.greatest(F.floor(F.greatest(*lengths) / 20), F.lit(2))
    limit = F.when(F.least(*lengths) >= 20, limit).otherwise(0)
    pairs = lines_df.toDF("i", "a").join(
        lines_df.toDF("j", "b"), F.col("i") > F.col("j")
    )
    is_similar = (F.abs(lengths[0] - lengths[1]) <= limit) & (
        F.levenshtein("a", "b") <= limit
    )
    removed_ids = {
        row.i for row in pairs.filter(is_similar).select("i").distinct().collect()
    }
    assert 100 < len(removed_ids) < len(lines) - 30

    starts = range(0, len(lines), 4)
    docs = documents(
        spark, [(start, "\n".join(lines[start : start + 4])) for start in starts]
    )
    expected = {
        start: "\n".join(
            lines[i] for i in range(start, start + 4) if i not in removed_ids
        )
        for start in starts
    }
    assert (
        dict(dedup_lines(docs, edit_percent=5).select("doc_id", "text").collect())
        == expected
    )


def test_removed_lines_report_link_count_and_earliest_match(spark, monkeypatch):
    monkeypatch.setattr(line_families, "_FIRST_BLOCK_LINES", 2)
    monkeypatch.setattr(line_families, "_BLOCK_LINES", 4)
    rng = random.Random(4)
    dense_base = generate_text(rng, 50)
    sparse_base = generate_text(rng, 30)
    template = generate_text(rng, 30)[:114]
    lines = [apply_random_edits(rng, dense_base, rng.randint(0, 5)) for _ in range(40)]
    lines += [
        apply_random_edits(rng, sparse_base, rng.randint(0, 12)) for _ in range(40)
    ]
    numbers = (rng.randrange(10 ** rng.choice([5, 6, 6, 7])) for _ in range(40))
    lines += [f"{template[:50]}{number}{template[50:]}" for number in numbers]
    lines += [
        apply_random_edits(rng, template[:60], rng.randint(0, 3)) for _ in range(30)
    ]
    lines = sorted(set(lines))
    rng.shuffle(lines)

    lines_df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    pairs = lines_df.toDF("i", "a").join(
        lines_df.toDF("j", "b"), F.col("i") > F.col("j")
    )
    limit = F.greatest(F.floor(F.greatest(F.length("a"), F.length("b")) / 20), F.lit(2))
    pairs = pairs.withColumn("edits", F.levenshtein("a", "b")).filter(
        F.col("edits") <= limit
    )
    expected = (
        pairs.groupBy("i")
        .agg(F.min("j"), F.min_by("edits", "j"), F.count("*"))
        .collect()
    )
    assert max(links for *_, links in expected) > 30

    docs = documents(spark, enumerate(lines))
    actual = dedup_lines(docs, edit_percent=5).select("doc_id", F.inline("removed"))
    actual = actual.select("doc_id", "like_doc_id", "edits", "links").collect()
    assert sorted(map(tuple, actual)) == sorted(map(tuple, expected))
    without_links = remove_duplicate_lines(docs, edit_percent=5, with_links=False)
    removed_ids = without_links.filter("n_removed > 0").select("row.doc_id").collect()
    assert "removed" not in without_links.columns and sorted(removed_ids) == sorted(
        (row.i,) for row in expected
    )


def test_templated_lines_generate_one_candidate_pair_per_line(spark, sizes):
    template = generate_text(random.Random(3), 30)[:114]
    rows = [
        (doc_id, f"{template[:50]}{doc_id:06d}{template[50:]}")
        for doc_id in range(20_000)
    ]
    result = dedup_lines(documents(spark, rows), edit_percent=5)
    assert [row.doc_id for row in result.filter("n_removed = 0").collect()] == [0]
    assert sizes["_meetings"] == len(rows) - 1 and sizes["shared_keys"] <= 14 * len(
        rows
    )
    assert (
        result.filter(F.get("removed.links", 0) == F.col("doc_id")).count()
        == len(rows) - 1
    )


def test_long_repeated_character_runs_generate_few_shared_keys(spark, sizes):
    rows = [(1, "=" * 1_000_000), (2, "=" * 999_000), (3, "-" * 1_000_000)]
    result = dedup_lines(documents(spark, rows), edit_percent=5).orderBy("doc_id")
    assert [row.edits for row in result.select("removed.edits").collect()] == [
        [],
        [1_000],
        [],
    ]
    assert sizes["shared_keys"] < 400


def test_length_class_over_filter_capacity_stores_few_probes_and_finds_all_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lines, "DEFAULT_WAVE_KEYS", 700)
    probe_counts, original_table = [], Scratch.table

    def counting_wrapper(scratch, rows, name, **options):
        table = original_table(scratch, rows, name, **options)
        probe_counts.append(table.count() if name == "probes" else 0)
        return table

    monkeypatch.setattr(Scratch, "table", counting_wrapper)
    rng = random.Random(5)
    lines = ["".join(rng.choices(string.ascii_lowercase, k=64)) for _ in range(680)]
    # Delete a character from three of each copy's four segments, so only one segment can match.
    for i, line in enumerate(lines[:16]):
        deleted_positions = {7, 22, 41, 56} - {(7, 22, 41, 56)[i % 4]}
        lines.append(
            "".join(
                char for pos, char in enumerate(line) if pos not in deleted_positions
            )
        )
    result = dedup_lines(documents(spark, enumerate(lines)), edit_percent=5).filter(
        "n_removed > 0"
    )
    matched_ids = dict(result.select("doc_id", "removed.like_doc_id").collect())
    assert matched_ids == {680 + i: [i] for i in range(16)}
    assert sum(probe_counts) < 150


def test_count_filter_has_no_false_negatives(spark):
    rng = random.Random(6)
    alphabet = "ab é\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=length)) for length in range(0, 700, 2)]
    rows = [(text, apply_random_edits(rng, text, rng.randint(0, 9))) for text in texts]
    rows += [("a" * length, "a" * (length - 1) + "é") for length in range(1, 140)]
    counts = [
        char_counts(F.col(name), select_frequent_chars([alphabet])) for name in "ab"
    ]
    length_diff = F.length("a") - F.length("b")
    edits = F.levenshtein("a", "b")
    pairs = spark.createDataFrame(rows, "a string, b string")
    results = pairs.select(
        *(passes_count_filter(*counts, length_diff, k) for k in (edits, edits - 1))
    ).collect()
    assert all(passes_at_distance for passes_at_distance, _ in results)
    assert not any(
        passes_below_distance for _, passes_below_distance in results[len(texts) :]
    )


def test_shared_prefix_alone_generates_few_candidate_pairs(spark, sizes):
    rng = random.Random(7)
    prefix = "As was said at the start of the meeting, "
    lines = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=160)) for _ in range(300)
    ]
    lines.append(apply_random_edits(rng, lines[0], 10))
    result = dedup_lines(documents(spark, enumerate(lines)), edit_percent=5)
    assert [row.doc_id for row in result.filter("n_removed > 0").collect()] == [300]
    assert sizes["_meetings"] < 10


def test_char_counts_are_packed_one_byte_each(spark):
    rng = random.Random(8)
    alphabet = string.ascii_lowercase + " é\U0001f600"
    chars = select_frequent_chars([alphabet[::-1]])
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 1, 19, 500, 9_000)
    ]
    lines_df = spark.createDataFrame(
        [(text,) for text in (*texts, "y" * 64)], "line string"
    )
    for line, packed_words in lines_df.select(
        "line", char_counts(F.col("line"), chars)
    ).collect():
        actual = b"".join(
            word.to_bytes(8, "little", signed=True) for word in packed_words
        )
        assert list(actual) == [line.count(char) % 64 for char in chars]


def test_count_filter_uses_circular_distance_modulo_64(spark):
    rng = random.Random(9)
    chars = string.ascii_lowercase[:24]
    rows = []
    for _ in range(200):
        a, b = ([rng.randrange(140) for _ in chars] for _ in "ab")
        distance = sum(min((x - y) % 64, (y - x) % 64) for x, y in zip(a, b))
        rows.append(
            (*("".join(map(str.__mul__, chars, counts)) for counts in (a, b)), distance)
        )
    counts = [char_counts(F.col(name), chars) for name in "ab"]
    filters = (
        passes_count_filter(*counts, F.lit(0), (F.col("apart") - offset) / 2)
        for offset in (0, 1)
    )
    results = (
        spark.createDataFrame(rows, "a string, b string, apart int")
        .select(*filters)
        .collect()
    )
    assert set(map(tuple, results)) == {(True, False)}


def test_edit_distance_is_exact_for_scattered_edits_in_repetitive_text(spark):
    rng, rows = random.Random(10), []
    for limit in (5, 12, 40, 61, 62, 90, 122, 123, 124, 150):
        for _ in range(30):
            vocabulary = generate_text(rng, rng.choice([1, 3, 200])).split()
            words = rng.choices(vocabulary, k=3 * limit)
            edited_words = list(words)
            for _ in range(rng.randint(1, limit // 3)):
                pos = rng.randrange(len(edited_words))
                edited_words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=rng.randint(0, 1)
                )
            rows.append(
                (*sorted(map(" ".join, (words, edited_words)), key=len)[::-1], limit)
            )
    a, b, limit, edits = map(F.col, ("a", "b", "limit", "edits"))
    pairs = spark.createDataFrame(rows, "a string, b string, given int")
    pairs = pairs.withColumn("edits", F.levenshtein(a, b))
    limits = F.array("given", edits, F.greatest(edits - 1, F.lit(0)))
    pairs = pairs.withColumn("limit", F.explode(limits))
    results = pairs.select(
        bounded_edit_distance(a, b, limit), F.least(edits, limit + 1)
    ).collect()
    assert all(actual == expected for actual, expected in results)


def test_striped_algorithm_runs_only_for_possible_matches_needing_wide_bands(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_distance, "_in_stripes", lambda *_: F.lit(-1))
    rng = random.Random(11)
    text, unrelated = (
        "".join(rng.choices(string.ascii_lowercase, k=4_000)) for _ in "ab"
    )

    def substitute_chars(num_edits: int) -> str:
        positions = set(rng.sample(range(len(text)), num_edits))
        return "".join(
            "#" if pos in positions else char for pos, char in enumerate(text)
        )

    rows = [
        (text, other)
        for other in (substitute_chars(100), unrelated, substitute_chars(180))
    ]
    distance = bounded_edit_distance(F.col("a"), F.col("b"), 200)
    actual = (
        spark.createDataFrame(rows, "a string, b string").select(distance).collect()
    )
    assert [edits for (edits,) in actual] == [100, 201, -1]

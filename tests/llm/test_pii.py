"""Tests for PII span detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.llm import pii, queries
from tests.llm.corpus import documents, make_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@._+- (é019", "a@b.c", "1.2.", "256", "4111111111111111", "0000000"]
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo dot doe(AT)mail.example.org"),
    ("email", "jo at example dot co dot uk"),
    ("email", "jo at gmail.com"),
    ("email", "jo @ example.com"),
    ("email", "j\u043e\uff20ex\u0430mple\u2024com"),
    ("email", "jo@exam\u200bple.com"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "10[.]0[.]0[.]7"),
    ("card", "four triple one 1111 1111 one-one-one-one"),
    ("card", "４１１１\u20131111\u20131111\u2013111\U0001d7cf"),
    ("phone", "plus one four one five, five five five, zero one two three"),
    ("phone", "+44 20 7946 \u0660\u0660\u0660\u0660"),
]
PII_FREE_TEXTS = [
    "Look at the dot on the map, then meet at noon.",
    "It is available at example.com, one or two days later.",
    "Version 1.2.3, 300.1.1.1, +12 345 and 4111 1111 1111 1112.",
    "Обычный текст, café",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        checks = {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }
        return checks.get(kind, True)

    spans = (
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_unobfuscated_spans_match_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in pii.find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


def test_obfuscated_spans_map_to_original_offsets(spark):
    texts = [
        f"\U0001f600 Two \u200bitems: {value}; that is all"
        for _, value in OBFUSCATED_PII
    ] + PII_FREE_TEXTS
    rows = (
        pii.find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [
            (span.kind, text[span.start : span.end])
            for span in row.spans
            if span.disguised
        ]
        for row, text in zip(rows, texts, strict=True)
    ]
    assert actual == [[example] for example in OBFUSCATED_PII] + [[]] * len(
        PII_FREE_TEXTS
    )
    assert not any(row.spans for row in rows[len(OBFUSCATED_PII) :])


def test_detects_obfuscated_pii_without_other_cues(spark):
    dot_variants = ["[.]", "(.)", "{.}", "<.>", " [ . ] ", "[dot]", "_dot_", " dot "]
    pii_values = [f"jo at example{dot}com" for dot in dot_variants] + [
        value for _, value in OBFUSCATED_PII
    ]
    texts = [f"write to {value}" for value in pii_values]
    docs = documents(spark, enumerate(texts))
    rows = pii.find_personal_data(docs).orderBy("doc_id").collect()
    assert [list(map(tuple, row.spans)) for row in rows] == [
        pii.find_spans(text) for text in texts
    ]
    redacted = (
        docs.select("doc_id", pii.redact_personal_data(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    kinds = ["email"] * len(dot_variants) + [kind for kind, _ in OBFUSCATED_PII]
    assert [row[1] for row in redacted] == [
        f"write to <{kind.upper()}>" for kind in kinds
    ]


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1.", "+1 ", " ", "one ", " at a dot b", "\u200b"]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    pii.find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "é jo dot doe@example.com, 10.0.0.1 and +1 (415) 555-0123.",
        None,
        "",
        *PII_FREE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts)).select(
        "doc_id", pii.redact_personal_data(F.col("text"))
    )
    expected = ["é <EMAIL>, <IP> and <PHONE>.", *texts[1:]]
    assert [row[1] for row in docs.orderBy("doc_id").collect()] == expected


def test_adjacent_numbers_are_detected_as_separate_spans():
    numbers = [
        "+1 (415) 555-0123",
        "4111111111111111",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "12",
    ]
    text = " ".join(numbers)
    assert [text[span.start : span.end] for span in pii.find_spans(text)] == numbers[:4]


def test_results_stay_aligned_with_rows_when_batch_is_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(pii, "_BLOCK_BYTES", 300)
    texts = [f"{'é' * n} jo@example.com" if n % 3 else "é" * n for n in range(90)]
    docs = documents(spark, enumerate(texts), partitions=1)
    rows = pii.find_personal_data(docs).orderBy("doc_id").collect()
    assert [[span.start for span in row.spans] for row in rows] == [
        [n + 1] if n % 3 else [] for n in range(90)
    ]
    redacted = (
        docs.select("doc_id", pii.redact_personal_data(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] for row in redacted] == [
        t.replace("jo@example.com", "<EMAIL>") for t in texts
    ]


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    rows = pii.find_personal_data(documents(spark, make_edge_case_rows())).collect()
    assert [row.spans for row in rows] == [[]] * len(make_edge_case_rows())
    assert pii.find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id] or "")
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert set(serialised.split(",")) - {""} <= set(row.spans.split(","))
        assert len(re.findall("[^,]+", row.spans)) == len(spans) + row.n_disguised
        assert row.spans == serialised or re.search(
            "[0-9] [0-9].{13}", texts[row.doc_id], re.DOTALL
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("jo AT example DOT xyz", ["email"]),
        ("jo  at  example  dot  com", ["email"]),
        ("plus four four two oh seven nine four six oh oh one oh", ["phone"]),
        ("Look at this dot com", []),
        ("STARE AT ONE DOT FOREVER", []),
        ("Oh, oh dear", []),
    ],
)
def test_matches_spelled_out_pii_in_full_and_ignores_ordinary_phrases(text, kinds):
    assert [span[:3] for span in pii.find_spans(text)] == [
        (kind, 0, len(text)) for kind in kinds
    ]

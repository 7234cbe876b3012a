"""Detect plain and obfuscated PII: e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on a normalised copy. Transducers build that copy
by replacing homoglyphs, spelled-out digits and words for "@" and ".", and by separating adjacent
numbers that would otherwise match as one. Each transducer records its edits, so a span in the
normalised text maps back to the exact source characters.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.plumbing import make_batched_text_udf, select_texts

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek homoglyphs, each followed by its Latin equivalent.
_LOOK_ALIKES = (
    "аa еe іi јj кk оo рp сc ѕs уy хx ԁd һh АA ВB ЕE ІI ЈJ КK МM НH ОO РP СC ЅS ТT ХX "
    "αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX"
)
_DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
# After a bare "at", a domain must end in one of these TLDs, unless it uses an uppercase "DOT".
# Its dot must also be obfuscated, unless the host is one of these mail providers.
_ENDINGS = "com|org|net|edu|gov|info|biz|io|co|uk|de|fr|es|eu|ca|au|ch|nl|ru"
_MAIL_HOSTS = "gmail|googlemail|hotmail|outlook|yahoo|icloud|protonmail|gmx"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
# The look-behind starts a match only at a number's first digit, which keeps the search linear.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A complete card number or IP address, plus any spaces that could join it to an adjacent number.
_WHOLE_NUMBER = re.compile(
    r"( ?)(?<![0-9.+-])"
    r"([0-9]{14,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    r"(?![.-]?[0-9])( ?)"
)

_DIGIT = "|".join(_DIGIT_WORDS)
_BRACKETED = r"(?: ?[\[({{<] ?(?:{0}) ?[\])}}>] ?|_{1}_)"
_AT = _BRACKETED.format("at|@", "at")
_DOT = rf"(?:{_BRACKETED.format('dot|[.]', 'dot')}| {{1,3}}dot {{1,3}})"
# After "at", these words indicate ordinary prose rather than a hostname.
_DETERMINERS = (
    "the|an?|this|that|these|those|my|your|his|her|its|our|their|some|any|each|every"
)
_LABEL = r"[a-z0-9-]{1,63}"
_MORE_LABELS = rf"(?:(?:{_DOT}|\.){_LABEL}){{0,4}}"
_FLAGS = re.ASCII | re.IGNORECASE
# Prefilter: a text that does not match this has no findings, before or after normalisation.
_WORTH_A_LOOK = (
    rf"(?i)[0-9@]|[^\x00-\x7f\xc0-\xff]|\b(?:{_DIGIT}|dot|{_MAIL_HOSTS})\b|{_AT}|{_DOT}"
)

_SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
_BLOCK_BYTES = 8 * 1024**2


class Span(NamedTuple):
    """A PII finding, with code point offsets into the source text. `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each row, sorted by start and then by `KINDS` order.

    A span is `disguised` if it is detected only in the normalised text. Spans may overlap, and a
    null or empty text has none. Runtime is linear in the text length. Rows are processed
    independently regardless of `doc_id`, and empty input returns no rows.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_spans(text) if text else [] for text in _prefilter_texts(texts)
        ]
        return pa.array(spans_per_text, pa.list_(_SPAN_TYPE))

    spans = make_batched_text_udf(detect_batch, _SPANS, _BLOCK_BYTES)(F.col("text"))
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(text: Column) -> Column:
    """Replace each PII finding in `text` with a tag such as `<EMAIL>`. Nulls are preserved.

    Overlapping findings are merged and take the tag of the first.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [_redact(text) if text else None for text in _prefilter_texts(texts)]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return make_batched_text_udf(redact_batch, "string", _BLOCK_BYTES)(text)


def find_spans(text: str) -> list[Span]:
    disguised_by_span = {span: False for span in _detect(text)}
    normalised, rewrites = text, []
    for transducer in _TRANSDUCERS:
        rewrites.append(transducer(normalised))
        normalised = rewrites[-1].text
    if normalised != text:
        for kind, start, end in _detect(normalised):
            for rewrite in reversed(rewrites):
                start = rewrite.source_of(start)[0]
                end = rewrite.source_of(end - 1)[1]
            disguised_by_span.setdefault((kind, start, end), True)
    spans = (Span(*span, disguised) for span, disguised in disguised_by_span.items())
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    # Avoid `pc.if_else`, which returns the wrong bytes for a slice of a string array.
    candidate_mask = pc.match_substring_regex(texts, _WORTH_A_LOOK).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    ]


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    cursor = 0
    for match in _DOMAIN.finditer(text):
        # Scanning backwards from the @ is linear; searching forwards from every letter is not.
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_PART))
        is_address = start < match.start() and len(match[0]) > 1
        cursor = match.end() if is_address else match.start() + 1
        if is_address:
            yield "email", start, match.end()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


class _Rewrite(NamedTuple):
    """A transducer's output text and its edits, each as an output span followed by an input span."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at `position`."""
        num_prior_edits = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


def _make_regex_transducer(
    pattern: str, replace: Callable[[re.Match], str]
) -> Callable[[str], _Rewrite]:
    compiled = re.compile(pattern, _FLAGS)

    def transduce(text: str) -> _Rewrite:
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for match in compiled.finditer(text):
            replacement = replace(match)
            start = write_pos + match.start() - read_pos
            parts += [text[read_pos : match.start()], replacement]
            read_pos = match.end()
            write_pos = start + len(replacement)
            edits.append((start, write_pos, *match.span()))
        return _Rewrite("".join([*parts, text[read_pos:]]), edits)

    return transduce


def _normalize_homoglyphs(text: str) -> _Rewrite:
    """Replace homoglyphs one-to-one with their ASCII equivalents, preserving offsets."""
    if text.isascii():
        return _Rewrite(text, [])
    table = {
        ord(char): replacement
        for char in set(text)
        if (replacement := _normalize_char(char)) != char
    }
    return _Rewrite(text.translate(table) if table else text, [])


def _separate_numbers(text: str) -> _Rewrite:
    """Replace the spaces around complete numbers with newlines, preserving offsets."""
    separated = _WHOLE_NUMBER.sub(
        lambda m: "\n" * len(m[1]) + m[2] + "\n" * len(m[3]), text
    )
    return _Rewrite(separated, [])


def _normalize_char(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    normalised = unicodedata.normalize("NFKC", character)
    if len(normalised) == 1 and normalised.isascii():
        return normalised
    index = _LOOK_ALIKES.find(character)
    return _LOOK_ALIKES[index + 1] if index >= 0 else character


def _parse_spelled_digit(match: re.Match) -> str:
    repeat_count = {None: 1, "double": 2, "triple": 3}[
        match["times"] and match["times"].lower()
    ]
    return str(_DIGIT_WORDS.index(match["digit"].lower())) * repeat_count


_SPELLED = r"(?:(?:double|triple) )?"
_BEFORE_OH = [*_DIGIT_WORDS, "oh", "double", "triple"]
_AFTER_DIGIT = "|".join(rf"(?<=\b{word}[ -]oh)" for word in _BEFORE_OH)
_TRANSDUCERS = (
    # Strip soft hyphens, zero-width and directional marks, and the byte order mark.
    _make_regex_transducer(
        "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+", lambda match: ""
    ),
    _normalize_homoglyphs,
    _make_regex_transducer(
        rf"\boh\b(?:{_AFTER_DIGIT}|(?=[ -](?:{_DIGIT}|oh)\b))", lambda match: "zero"
    ),
    _make_regex_transducer(
        rf"\b(?:(?P<times>double|triple) )?(?P<digit>{_DIGIT})\b"
        rf"(?:,?[ -](?={_SPELLED}(?:{_DIGIT})\b))?",
        _parse_spelled_digit,
    ),
    _make_regex_transducer(r"\bplus ?(?=[0-9])", lambda match: "+"),
    _make_regex_transducer(
        rf"{_AT}"
        rf"| {{1,3}}at {{1,3}}(?!(?:{_DETERMINERS}) )"
        rf"(?={_LABEL}{_MORE_LABELS}(?:{_DOT}(?:{_ENDINGS})\b|(?-i: DOT [a-z]{{2}}))"
        rf"|(?:{_MAIL_HOSTS})\.(?:{_ENDINGS})\b)"
        rf"| @ (?={_LABEL}{_MORE_LABELS}(?:{_DOT}|\.)(?:{_ENDINGS})\b)",
        lambda match: "@",
    ),
    _make_regex_transducer(_DOT, lambda match: "."),
    _separate_numbers,
)

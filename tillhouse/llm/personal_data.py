"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again after deobfuscation. Matches in the deobfuscated
text are mapped back to source offsets. No shuffle is needed, and a vectorised prefilter skips texts
that cannot contain a match.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import unique_column_name, sanitized_text
from tillhouse.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_plain": pa.bool_(),
        }
    )
)
MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NOT_A_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A code point range [`start`, `end`). `is_plain` means the raw text matches its kind's pattern."""

    kind: str
    start: int
    end: int
    is_plain: bool


def _is_ip_address(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    number = NOT_A_DIGIT.sub("", written)
    if not 16 <= len(number) <= 19:
        return False
    doubled_digit_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled_digit_sum + sum(map(int, number[::-2]))) % 10 == 0


def _is_phone(written: str) -> bool:
    return 8 <= len(NOT_A_DIGIT.sub("", written)) <= 15


NUMBER_DETECTORS = (
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
# The greedy patterns above can consume an adjacent number and then fail validation. These
# fixed-format patterns avoid that.
COMMON_FORMAT_DETECTORS = (
    ("card", re.compile(r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"), _is_card),
    (
        "phone",
        re.compile(r"\+[0-9]{1,3} \(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}\b"),
        _is_phone,
    ),
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `spans`, with spans in `PII_KINDS` order and then by position.

    Spans may overlap. Null or empty text has no spans. Text is never truncated, duplicate rows and
    null ids are preserved, and other columns are ignored.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(texts, find_spans, otherwise=[]), SPANS_TYPE
        )

    return documents.select("doc_id", detect_spans(sanitized_text()).alias("spans"))


def mask_personal_data(
    documents: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, merging overlaps.

    For modified texts, `length_column` is updated to the new length. All rows and all other values
    are preserved, including null texts.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(texts, _mask_text, otherwise=None), pa.string()
        )

    masked_column = unique_column_name(documents, "masked")
    updates = {"text": coalesce(masked_column, "text")}
    if length_column:
        updates[length_column] = coalesce(length(masked_column), length_column)
    return (
        documents.withColumn(masked_column, mask_texts(sanitized_text()))
        .withColumns(updates)
        .drop(masked_column)
    )


def find_spans(text: str, may_be_disguised: bool = True) -> list[Span]:
    """Return the PII spans in `text`, sorted by kind and then by position."""
    plain_matches = set(_detect(text))
    extra_matches = set(_detect_numbers(text, COMMON_FORMAT_DETECTORS))
    if may_be_disguised and (normalised := NormalisedText(text)).text != text:
        normalised_matches = (
            *_detect(normalised.text),
            *_detect_numbers(normalised.text, COMMON_FORMAT_DETECTORS),
        )
        extra_matches |= {
            (kind, *normalised.source_span(start, end))
            for kind, start, end in normalised_matches
        }

    spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for kind, start, end in sorted(
        plain_matches | extra_matches, key=lambda span: (span[1], -span[2])
    ):
        is_plain = (kind, start, end) in plain_matches
        if is_plain or end > max_end_by_kind[kind]:
            spans.append(Span(kind, start, end, is_plain))
            max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _map_candidate_texts(
    texts: pa.Array, func: Callable[[str, bool], Any], otherwise: Any
) -> list:
    pii_hints = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    obfuscation_hints = pc.match_substring_regex(
        texts, OBFUSCATION_HINT_PATTERN
    ).to_pylist()
    return [
        (
            func(texts[i].as_py(), has_obfuscation_hint)
            if has_pii_hint or has_obfuscation_hint
            else otherwise
        )
        for i, (has_pii_hint, has_obfuscation_hint) in enumerate(
            zip(pii_hints, obfuscation_hints)
        )
    ]


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    # Scanning backwards from the @ is linear, whereas a regex would retry at each letter of a word.
    last_email_end = last_domain_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        lower_bound = max(last_email_end, last_domain_start)
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        last_domain_start = domain.start()
        if start < domain.start():
            last_email_end = domain.end()
            yield "email", start, last_email_end
    yield from _detect_numbers(text, NUMBER_DETECTORS)


def _detect_numbers(text: str, detectors: tuple) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _mask_text(text: str, may_be_disguised: bool) -> str | None:
    """Return the masked text, or None if there is nothing to mask.

    Masking a span can expose an adjacent match, so detection repeats until none remain.
    """
    masked_text = None
    while spans := find_spans(text, may_be_disguised):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = masked_text = "".join(parts) + text[cursor:]
    return masked_text

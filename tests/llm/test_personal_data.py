"""Test PII detection against reference regexes and on obfuscated input.

All addresses and numbers are synthetic or reserved for documentation.
"""

import re
from hashlib import sha256

import pyarrow.compute as pc
import pytest

from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    load_sample_rows,
    write_documents,
)
from tillhouse.llm.deobfuscation import OBFUSCATION_HINT_PATTERN
from tillhouse.llm.personal_data import PII_KINDS, find_spans, mask_personal_data
from tillhouse.llm.queries import personal_data_spans

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"a@@..+- _(é🏬",
    "b.c",
    "1.",
    "0025.",
    "256",
    "+49 ",
    "4111",
    "4111111111111111",
]
OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo dot doe at example dot co dot uk"),
    ("email", "JO(AT)EXAMPLE(DOT)ORG"),
    ("email", "jo.doe at example.org"),
    ("email", "jo @ example . org"),
    ("email", "ana arroba example punto org"),
    ("email", "j\u043e\u200be＠\u0435xample。org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111\u20131111\u20131111\u2013111one"),
    ("card", "four" + " one" * 15),
    ("phone", "plus one two zero two five five five zero one four two"),
    ("phone", "+49 drei null 5550 eins-vier-zwei"),
]
NON_PII_TEXTS = [
    "Look at the dot com years. It is available at example.org, at noon.",
    "One or two of the six, plus three. Un jour, dos veces, version 2.0 at last.",
    "Позвоните в 12 часов: 3.14, 1999-2004, 1.2.3.",
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    luhn = sum(
        2 * digit - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in zip(PII_KINDS, PATTERNS)
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_plain_spans_match_reference_regexes(spark, tmp_path, data_root):
    texts = [
        *generate_random_texts(1, FRAGMENTS, 1500),
        *(text for _, text in OBFUSCATED_PII),
        "a@b.c_d@e.f@g.h",
    ]
    rows = make_edge_case_rows(*texts) + load_sample_rows(data_root)
    expected = []
    for doc_id, text in rows:
        spans = plain_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_KINDS)
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
    actual = personal_data_spans(spark, write_documents(tmp_path, rows)).collect()
    text_by_id = dict(rows)
    assert_same_multiset((row[:-1] for row in actual), expected)
    assert all(
        set(plain_spans(text_by_id[row.doc_id])) <= set(row.spans.split(","))
        for row in actual
    )


@pytest.mark.parametrize("kind, disguised", OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    text = f"🏬 Steps one two [dot] th\u200bree: reach me at {disguised}, or not."
    spans = [span for span in find_spans(text) if not span.is_plain]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        (kind, disguised)
    ]
    assert pc.match_substring_regex(disguised, OBFUSCATION_HINT_PATTERN).as_py()


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


def test_obfuscation_prefilter_misses_no_spans():
    fragments = [
        "jo",
        "ex.org",
        " at ",
        " dot ",
        "one",
        "six ",
        "plus ",
        "1.",
        "555 ",
        *"+ @",
    ]
    lines = "\n".join(generate_random_texts(2, fragments * 2 + ["\n"] * 9, 3000)).split(
        "\n"
    )
    for line, has_hint in zip(
        lines, pc.match_substring_regex(lines, OBFUSCATION_HINT_PATTERN).to_pylist()
    ):
        assert has_hint or find_spans(line) == find_spans(line, may_be_disguised=False)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "a at ", "a dot ", "one ", "+1 ", "a.", " "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    assert find_spans(unit * 100_000) == []


def test_masking_changes_only_pii(spark, tmp_path):
    raw_to_masked = {
        "Mail jo@example.org or jo [at] example.org.": "Mail [EMAIL] or [EMAIL].",
        "192.0.2.1 4111111111111111 4111111111111111": "[IP] [CARD] [CARD]",
        "+1 (202) 555-0142 192.168.100.200": "[PHONE] [IP]",
        "+12025550142@example.org": "[EMAIL]",
    }
    docs_df = create_documents_df(
        spark, tmp_path, make_edge_case_rows(*raw_to_masked, *NON_PII_TEXTS)
    )
    expected_df = create_documents_df(
        spark,
        tmp_path / "masked",
        make_edge_case_rows(*raw_to_masked.values(), *NON_PII_TEXTS),
    )
    assert_same_multiset(
        mask_personal_data(docs_df, "n_chars").collect(), expected_df.collect()
    )

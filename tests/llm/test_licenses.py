"""Test license detection against a brute-force signature scan. All notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    load_sample_rows,
    write_documents,
)
from tillhouse.llm.license_signatures import SIGNATURES, Signature
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_signatures

COMMON_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License v3. All rights reserved.": [
        "all-rights-reserved",
        "gpl-3.0",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "either GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2.0"],
    "a car with an MIT license plate": [],
    "This photo is not in the public domain.": [],
    "submit license, émit license, mit licenses": [],
}
FRAGMENTS = [
    *(
        "MIT ",
        "License ",
        "mit-license\n",
        "Apache_",
        "General Public License, ",
        "lesser ",
    ),
    *(
        "GNU ",
        "version 2.0 ",
        "v3 ",
        "CC BY ",
        "NC ",
        "plate ",
        "licensed under ",
        "é",
        "not ",
    ),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_row(doc_id, text):
    words = split_words(text)
    normalized, matches = " ".join(words), []
    for priority, signature in enumerate(SIGNATURES):
        for match in re.finditer(f" ({signature.pattern})(?= )", f" {normalized} "):
            start = normalized.count(" ", 0, match.start())
            matches.append((priority, set(range(start, start + match[0].count(" ")))))
    maximal_matches = [
        (priority, span)
        for priority, span in matches
        if not any(span < other for _, other in matches)
    ]
    selected_signatures = [
        SIGNATURES[priority]
        for priority, span in maximal_matches
        if SIGNATURES[priority].label
        and not any(p < priority and span & other for p, other in maximal_matches)
    ]
    base_matches = [
        (start, label)
        for name, label in COMMON_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    return (
        *(
            doc_id,
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(base_labels)),
        ",".join(
            sorted(base_labels | {signature.label for signature in selected_signatures})
        ),
        max((signature.confidence for signature in selected_signatures), default=0.0),
    )


def test_prefiltered_scan_matches_brute_force(spark, tmp_path, data_root):
    rows = make_edge_case_rows(
        *NOTICES, *generate_random_texts(1, FRAGMENTS)
    ) + load_sample_rows(data_root)
    result_df = license_signatures(spark, write_documents(tmp_path, rows))
    assert_same_multiset(result_df.collect(), (expected_row(*row) for row in rows))


def test_most_specific_signature_determines_label(spark, tmp_path, capsys):
    texts = [*NOTICES, "GNU General Public License v3. " * 10_000]
    result_df = scan_licenses(
        create_documents_df(spark, tmp_path, list(enumerate(texts)))
    )
    labels = [
        row.labels for row in sorted(result_df.select("doc_id", "labels").collect())
    ]
    assert labels == [*NOTICES.values(), ["gpl-3.0"]]
    result_df.explain()
    assert not re.search("Exchange|EvalPython", capsys.readouterr().out)


@pytest.mark.parametrize("order, label", [(1, "first"), (-1, "second")])
def test_overlapping_signatures_are_resolved_by_priority(spark, tmp_path, order, label):
    signatures = [
        Signature("first", "b", "a b", 0.5),
        Signature("second", "b", "b c", 0.5),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, tmp_path, [(1, "a b c")]), signatures[::order]
    )
    assert result_df.first().labels == [label]


def test_every_signature_match_contains_its_keyword():
    @settings(
        max_examples=10,
        deadline=None,
        database=None,
        suppress_health_check=[*HealthCheck],
    )
    @given(st.data())
    def check_keywords(signatures, data):
        for signature in signatures:
            match = data.draw(st.from_regex(signature.pattern, fullmatch=True))
            assert signature.keyword in match.split(" ")

    assert len(SIGNATURES) > 300
    for start in range(0, len(SIGNATURES), 20):
        check_keywords(SIGNATURES[start : start + 20])

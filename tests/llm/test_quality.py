"""Test quality metrics against a pure Python reference, and policies against labelled data."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    generate_clean_text,
    load_sample_rows,
    write_documents,
)
from tillhouse.llm import quality
from tillhouse.llm.quality import RULE_BITS, LEGACY_STANDARD, MINIMAL, STANDARD, STRICT
from tillhouse.llm.queries import quality_ledger, read_table
from tillhouse.llm.text_measures import measure

CLEAN_TEXT = generate_clean_text(Random(1), 200)
WORDS = CLEAN_TEXT.split()
# Each text is constructed to fail the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:30]),
    "repeated_lines": "\nMenu\n".join(WORDS),
    "many_symbols": "# ".join(WORDS),
    "few_letters": " 12 ".join(WORDS),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "many_exclamations": "! ".join(WORDS),
    "one_word_dominates": " buy ".join(WORDS),
    "odd_word_length": " ".join(word * 9 for word in WORDS),
    "garbled": CLEAN_TEXT.replace("é", "\ufffd"),
    "mostly_bullets": "\n- ".join(WORDS),
    "many_ellipses": CLEAN_TEXT.replace(".\n", "...\n"),
    "short": " ".join(WORDS[:49]),
    "very_long": generate_clean_text(Random(2), 100_001),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "many_repeated_lines": "\nHome\n".join(WORDS),
}


def expected_metrics(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    n_repeat_words = len({start + offset for start in starts for offset in range(5)})
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark, tmp_path, data_root):
    repetitive_texts = generate_random_texts(
        1, ["a ", "b ", "a\n", "a b a ", "\n", " #", "\r\n"]
    )
    rows = make_edge_case_rows(
        *generate_random_texts(2), *repetitive_texts, "a b c d e", "a b c d e"
    ) + load_sample_rows(data_root)
    actual = quality_ledger(spark, write_documents(tmp_path, rows)).collect()
    assert_same_multiset(
        (row[:7] for row in actual),
        ((doc_id, *expected_metrics(text)) for doc_id, text in rows),
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_consecutive_duplicate_words_are_not_counted_across_documents():
    texts = [
        "",
        "a",
        "a a\na",
        "",
        "a b",
        *generate_random_texts(3, ["a ", "b ", "\n"]),
    ]
    expected = [sum(a == b for a, b in pairwise(text.split())) for text in texts]
    assert measure(pa.array(texts)).field("n_stuttered_words").to_pylist() == expected


def test_standard_policy_matches_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = quality_ledger(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    rate_by_label = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(pass_rate)
        .collect()
    )
    assert rate_by_label[1] > 0.999 and rate_by_label[0] < 0.005


def test_failure_bits_policies_and_ablations_are_consistent(spark, tmp_path):
    docs_df = create_documents_df(
        spark, tmp_path, list(enumerate([*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT]))
    )
    ledger_df = quality.write_ledger(docs_df, str(tmp_path / "ledger"))
    bitmasks = [row.failure_bits for row in sorted(ledger_df.collect())]
    failures = [
        {rule for rule, bit in RULE_BITS.items() if mask & bit} for mask in bitmasks
    ]
    assert list(FAILING_TEXT_BY_RULE) == list(RULE_BITS) and not failures[-1]
    assert all(
        rule in failed_rules
        for rule, failed_rules in zip(FAILING_TEXT_BY_RULE, failures)
    )

    def count_passing(rules):
        return sum(not failed_rules & rules for failed_rules in failures)

    expected = [
        (
            *(
                policy.version,
                rule,
                rule in rules,
                len(failures) - count_passing({rule}),
                count_passing(rules),
            ),
            count_passing(rules - {rule}) - count_passing(rules | {rule}),
        )
        for policy in (MINIMAL, STANDARD, STRICT)
        for rules in [set(policy.rules)]
        for rule in RULE_BITS
    ]
    ablations_df = quality.compute_ablations(
        ledger_df, [MINIMAL, STANDARD, STRICT]
    ).drop("decided_words")
    assert_same_multiset(ablations_df.collect(), expected)

    passing_df = docs_df.join(
        ledger_df.filter(quality.is_kept(STANDARD)), "doc_id", "left_semi"
    )
    assert_same_multiset(
        quality.filter_by_policy(docs_df).collect(), passing_df.collect()
    )


def test_policy_versions_can_be_compared_from_one_ledger(spark, tmp_path):
    text_with_boilerplate = f"About us\n{' '.join(WORDS)}\nAbout us"
    docs_df = create_documents_df(
        spark,
        tmp_path,
        [(1, text_with_boilerplate), (2, FAILING_TEXT_BY_RULE["stuttering"])],
    )
    ledger_df = quality.write_ledger(docs_df, str(tmp_path / "ledger"))
    result_df = ledger_df.select(
        "doc_id", *map(quality.is_kept, (LEGACY_STANDARD, STANDARD))
    )
    assert_same_multiset(result_df.collect(), [(1, False, True), (2, True, False)])


def test_rejects_policy_with_unevaluated_or_unknown_rules(spark):
    old_ledger_df = spark.sql(
        f"SELECT 0L AS failure_bits, {MINIMAL.mask}L AS evaluated_bits"
    )
    assert old_ledger_df.select(quality.is_kept(MINIMAL)).first()[0]
    with pytest.raises(SparkRuntimeException, match=STANDARD.version):
        old_ledger_df.select(quality.is_kept(STANDARD)).first()
    with pytest.raises(ValueError, match="misspelt"):
        quality.QualityPolicy("v9", ("misspelt",))

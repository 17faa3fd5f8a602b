"""Finding license statements with ordered signature rules, using built-in functions only.

A text is reduced to its words. Only the signatures whose keyword is among them are tried, so most
texts meet no signature's regular expression at all. Everything happens within the text's own row.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    greatest,
    lit,
    regexp,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tillhouse.llm.columns import let, sanitized_text
from tillhouse.llm.license_signatures import SIGNATURES, Signature

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """For each row its `doc_id`, `n_words`, `detections`, `labels` and `score`.

    A detection covers the words from `start` up to `end`, counted from 0. Its `rule` is the index
    of its signature, whose `label` and `confidence` it has. It is `suppressed` if it lies within a
    longer detection or, among those that do not, if it overlaps one of an earlier rule. `labels`
    holds the labels of the others, sorted, and `score` their highest confidence, or 0.

    A null text is empty and has no detections. Texts of any length are scanned whole, repeated
    rows and null ids each get their row, and other columns are ignored.
    """
    lowered = translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    words = documents.select(
        "doc_id", regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")
    )
    scanned = words.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        let(_matches_by_rule(col("words"), signatures), _resolve_overlaps).alias(
            "detections"
        ),
    )
    standing = F.filter(
        "detections", lambda found: ~found.suppressed & found.label.isNotNull()
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct(standing.label)),
            "score": coalesce(array_max(standing.confidence), lit(0.0)),
        }
    )


def _matches_by_rule(words: Column, signatures: Sequence[Signature]) -> Column:
    """One array of detections for each signature that matches."""
    rules = _rule_table(signatures)

    def matches(keywords: Column, text: Column) -> Column:
        matching = F.filter(
            rules,
            lambda rule: array_contains(keywords, rule.keyword)
            & regexp(text, rule.pattern),
        )
        return transform(matching, lambda rule: _find_rule_matches(text, rule))

    def if_any(keywords: Column) -> Column:
        found = let(array_join(words, " "), lambda text: matches(keywords, text))
        return when(size(keywords) > 0, found).otherwise(array())

    return let(array_intersect(words, array_distinct(rules.keyword)), if_any)


def _rule_table(signatures: Sequence[Signature]) -> Column:
    """The signatures as one constant, with patterns that match whole words only."""

    def quoted(text: str | None) -> str:
        return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"

    rows = (
        f"struct({index}, {quoted(label)}, {quoted(keyword)}, "
        f"{quoted(f'(?<![^ ])(?:{pattern})(?![^ ])')}, {confidence}D)"
        for index, (label, keyword, pattern, confidence) in enumerate(signatures)
    )
    fields = "rule int, label string, keyword string, pattern string, confidence double"
    return expr(f"array({', '.join(rows)})").cast(f"array<struct<{fields}>>")


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """A rule's detections. Its matches are put in brackets, which no word can hold."""

    def positions(marked: Column, bracket: str) -> Column:
        return array_compact(
            transform(marked, lambda w, at: when(w.contains(bracket), at))
        )

    def detection(first: Column, last: Column) -> Column:
        described = (rule[name].alias(name) for name in ("rule", "label", "confidence"))
        span = (first.alias("start"), (last + 1).alias("end"))
        return struct(*span, *described, lit(False).alias("suppressed"))

    return let(
        split(regexp_replace(text, rule.pattern, lit("<$0>")), " "),
        lambda marked: zip_with(
            positions(marked, "<"), positions(marked, ">"), detection
        ),
    )


def _resolve_overlaps(matches_by_rule: Column) -> Column:
    """All detections by position, with those marked that lose by containment, then by priority."""

    def contains(other: Column, this: Column) -> Column:
        is_longer = other.end - other.start > this.end - this.start
        return (other.start <= this.start) & (this.end <= other.end) & is_longer

    def outranks(other: Column, this: Column) -> Column:
        return (
            (other.start < this.end)
            & (this.start < other.end)
            & (other.rule < this.rule)
        )

    def suppress(detections: Column, reach: Column, beats) -> Column:
        def judge(ordered: Column, this: Column, index: Column) -> Column:
            nearby = F.slice(
                ordered, greatest(index - reach, lit(0)) + 1, 2 * reach + 1
            )
            loses = exists(nearby, lambda other: ~other.suppressed & beats(other, this))
            return this.withField("suppressed", this.suppressed | loses)

        return let(
            detections,
            lambda ordered: transform(
                ordered, lambda this, index: judge(ordered, this, index)
            ),
        )

    found = flatten(matches_by_rule)
    # At most one match per rule starts at a word, so overlapping detections stand this close in
    # the sorted array. That keeps the work linear in a text with very many statements.
    longest = array_max(transform(found, lambda this: this.end - this.start))
    return let(
        coalesce(longest, lit(0)) * size(matches_by_rule),
        lambda reach: suppress(
            suppress(sort_array(found), reach, contains), reach, outranks
        ),
    )

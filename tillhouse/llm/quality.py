"""Filter documents by quality using a ledger of rule failures.

Metrics are computed once per text, and each rule maps to one failure bit. A policy is a bitmask, so
evaluating another policy or running a rule ablation reads only the small ledger, not the texts.
Several thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tillhouse.llm.columns import unique_column_name, sanitized_text
from tillhouse.llm.text_measures import MEASURES, measure

# Failure predicates over the text metrics `m`. A rule's position determines its bit, and persisted
# ledgers depend on that: append new rules, and never change or remove existing ones.
RULES = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letter_words < 60 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capital_words > 50 * m.n_words,
    "many_exclamations": lambda m: 100 * m.n_exclaimed_words > 25 * m.n_words,
    "one_word_dominates": lambda m: (m.n_top_word >= 10)
    & (100 * m.n_top_word > 30 * m.n_words),
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "garbled": lambda m: 100 * m.n_garbled_words > 5 * m.n_words,
    "mostly_bullets": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "many_ellipses": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "short": lambda m: m.n_words < 50,
    "very_long": lambda m: m.n_words > 100_000,
    "stuttering": lambda m: 100 * m.n_stuttered_words > 40 * m.n_words,
    "many_repeated_lines": lambda m: (m.n_dup_lines > 1)
    & (100 * m.n_dup_lines > 30 * m.n_lines),
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules, all of which a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown_rules := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown_rules)}")

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[name] for name in self.rules})

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = QualityPolicy("v1-minimal", ("too_few_words", "repeated_passages"))
LEGACY_STANDARD = QualityPolicy(
    "v2-standard",
    (
        *MINIMAL.rules,
        "repeated_lines",
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "many_exclamations",
        "one_word_dominates",
        "odd_word_length",
        "garbled",
    ),
)
# Allow one duplicate line, such as a header repeated as the footer, even in a text with few lines.
STANDARD = QualityPolicy(
    "v4-standard",
    (
        *(rule for rule in LEGACY_STANDARD.rules if rule != "repeated_lines"),
        "many_repeated_lines",
        "stuttering",
    ),
)
STRICT = QualityPolicy(
    "v5-strict",
    (*STANDARD.rules, "mostly_bullets", "many_ellipses", "short", "very_long"),
)


def write_ledger(documents: DataFrame, output_dir: str) -> DataFrame:
    """Evaluate every rule on every row, write the ledger to a new directory and return it.

    Each ledger row has `doc_id`, all `MEASURES`, `failure_bits` and `evaluated_bits`. Null or empty
    text has all-zero metrics and therefore fails `too_few_words`. Text is never truncated,
    duplicate rows and null ids are preserved, and other columns are ignored.
    """
    metrics_df = documents.select("doc_id", _compute_metrics().alias("measured"))
    ledger = metrics_df.select(
        "doc_id",
        "measured.*",
        _failure_bits(col("measured")).alias("failure_bits"),
        lit(sum(RULE_BITS.values())).cast("bigint").alias("evaluated_bits"),
    )
    ledger.write.parquet(output_dir)
    return documents.sparkSession.read.schema(ledger.schema).parquet(output_dir)


def is_kept(policy: QualityPolicy) -> Column:
    """Return whether a ledger row passes the policy. Fails if the row predates one of its rules."""
    is_evaluated = col("evaluated_bits").bitwiseAND(policy.mask) == policy.mask
    missing_rule_error = raise_error(
        f"the ledger lacks a rule of the policy {policy.version}"
    )
    return when(is_evaluated, policy.keeps(col("failure_bits"))).otherwise(
        missing_rule_error
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline, with no shuffle."""
    metrics_column = unique_column_name(documents, "measured")
    metrics_df = documents.withColumn(metrics_column, _compute_metrics())
    return metrics_df.filter(policy.keeps(_failure_bits(col(metrics_column)))).drop(
        metrics_column
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Compute the impact of each rule under each policy. An empty ledger yields no rows.

    `failing` counts documents that fail the rule, and `kept` those that pass the policy. `decided`
    counts documents that fail this rule but no other rule in the policy, and `decided_words` is
    their word count. If the rule is `in_policy`, removing it would restore those documents;
    otherwise, adding it would filter them out.
    """
    ablation_cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            expr(f"failure_bits & {bit} != 0").alias("fails"),
            expr(f"failure_bits & {policy.mask | bit} = {bit}").alias("decides"),
            is_kept(policy).alias("is_kept"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]

    def sum_if(value_column: str, condition_column: str) -> Column:
        return F.sum(when(col(condition_column), col(value_column)).otherwise(0))

    return (
        ledger.groupBy("failure_bits", "evaluated_bits")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", inline(array(*ablation_cases)))
        .groupBy("policy", "rule", "in_policy")
        .agg(
            sum_if("documents", "fails").alias("failing"),
            sum_if("documents", "is_kept").alias("kept"),
            sum_if("documents", "decides").alias("decided"),
            sum_if("words", "decides").alias("decided_words"),
        )
    )


def _compute_metrics() -> Column:
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    return arrow_udf(measure, schema)(sanitized_text())


def _failure_bits(metrics: Column) -> Column:
    return sum(
        predicate(metrics).cast("bigint") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )

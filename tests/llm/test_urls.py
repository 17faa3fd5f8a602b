"""Test URL verdicts against brute-force rule matching. All hosts are synthetic."""

import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, expr

from tests.llm.corpus import assert_same_multiset, write_table
from tillhouse.llm.bloom_cascade import build_cascade
from tillhouse.llm.queries import URL_RULES, read_table, url_cascade
from tillhouse.llm.urls import MAX_CASCADE_BYTES, apply_url_rules

HOSTS = [
    *(
        "org",
        "Example.ORG",
        "a.b.example.org",
        "notexample.org",
        "example.org.",
        "example.org:80",
    ),
    *("É.com", "u@x.com", "", "free-bets.example.com", "alphabets.example.com"),
    "a." * 3000 + "org",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/12?x=/",
    "/fr/#a",
    "/de/\n",
    "?u=://a.org/",
    "#/es/",
]
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    *(f"x://{h}{p}" for h, p in product(HOSTS, PATHS)),
]
PAGES = [
    *enumerate(URLS),
    (7, URLS[7]),
    (None, "http://example.org/es/" + "x" * 100_000),
]


def expected_verdicts(rules, blocked_domains):
    for page_id, url in PAGES:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        is_blocked = any(
            f".{host}".endswith(f".{domain}") for domain in blocked_domains
        )
        *_, verdict, rule = max(
            matching_rules, default=("block" if is_blocked else "allow", None)
        )
        yield page_id, host, path, rule, verdict


def write_pages(directory, rows):
    return write_table(
        directory, "pages", {"page_id": pa.int64(), "url": pa.string()}, rows
    )


def test_verdicts_match_brute_force(spark, tmp_path, capsys):
    verdicts_df = url_cascade(spark, write_pages(tmp_path, PAGES))
    expected = expected_verdicts(URL_RULES, ["free-bets.example.com"])
    assert_same_multiset((row[:5] for row in verdicts_df.collect()), expected)
    verdicts_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("limit", [MAX_CASCADE_BYTES, 0], ids=["cascade", "joins"])
def test_breaks_ties_and_ignores_invalid_rules(large_spark, tmp_path, limit):
    rules = [
        *[("org", "/es/", "allow"), ("org", "/es/", "block")] * 2,
        ("b.example.org", "/", "allow"),
        ("example.org", "/en", "block"),
        ("com", "", "block"),
    ]
    invalid_rules = [(None, "/", "block"), ("or", "g/", "block"), ("org", "/", None)]
    verdicts_df = apply_url_rules(
        read_table(large_spark, write_pages(tmp_path, PAGES), "pages"),
        large_spark.createDataFrame(
            rules + invalid_rules, "host string, path string, verdict string"
        ),
        large_spark.sql("VALUES 'EXAMPLE.org', NULL AS domains (host)"),
        cascade_bytes=limit,
    )
    assert_same_multiset(
        (row[:5] for row in verdicts_df.collect()),
        expected_verdicts(rules, ["example.org"]),
    )


def test_bloom_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "'key ' || id AS key")
    cascade = build_cascade(
        universe_df.filter("id % 20 = 0"), universe_df, MAX_CASCADE_BYTES
    )
    is_misclassified = cascade.are_listed(array("key"))[0] != expr("id % 20 = 0")
    assert universe_df.filter(is_misclassified).count() == 0
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 10_000

"""Filter URLs by host/path rules and a domain blocklist without joining the pages.

Each URL generates one candidate key per entry shape (number of host labels and path prefix length).
The keys of all pages form the universe of a Bloom filter cascade, which provides an exact
membership test for those keys using only a few bytes per entry.
"""

import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.bloom_cascade import build_cascade
from tillhouse.operators.joins import join_lookup

MAX_CASCADE_BYTES = 256 << 20
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
SHAPE_SCHEMA = "struct<is_rule boolean, verdict string, labels int, path_chars int>"

# Keywords that flag gambling, adult, pharmaceutical, advertising or spam hosts.
BLOCKLIST_KEYWORDS = (
    *("bets", "betting", "casino", "casinos", "gambling", "jackpot", "poker"),
    *("adult", "escort", "escorts", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    *,
    cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, matched `rule`, `verdict` and `blocked_domain` per row.

    A rule (`host`, `path`, `verdict`: allow or block) matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match wins, with ties broken by the longer host
    and then in favour of block. A URL with no matching rule is blocked if it belongs to one of
    `blocked_domains` (`host`), and allowed otherwise.

    A URL that is null or lacks `://` gets an empty host and path. Duplicate rows and null IDs are
    preserved. Extra columns and entries without a host or a valid verdict are ignored. If the
    cascade would exceed `cascade_bytes`, falls back to a join that gives the same result.
    """
    domains = blocked_domains.selectExpr("host", "'' AS path", "'block' AS verdict")
    entries = _prepare_entries(rules, is_rule=True).unionByName(
        _prepare_entries(domains, is_rule=False)
    )
    # Safe to collect: the number of shapes is bounded by the maximum label count and path length.
    shapes = sorted(entries.select("shape.*").distinct().collect())
    entry_keys = entries.select(_candidate_entry(col("shape")).key.alias("key"))

    parsed_urls = pages.select("page_id", *_extract_host_and_path())
    with_candidates = parsed_urls.withColumn("candidates", _candidate_entries(shapes))
    universe = with_candidates.select(explode("candidates.key").alias("key"))
    if cascade := build_cascade(entry_keys, universe, cascade_bytes):
        probed = with_candidates.withColumn(
            "listed", cascade.are_listed(col("candidates.key"))
        )
        matches = expr("filter(candidates, (candidate, index) -> listed[index])")
        with_best_match = probed.withColumn("best", array_max(matches))
    else:
        with_best_match = _match_rules_by_join(parsed_urls, entry_keys, shapes)
    best_match = col("best")
    return with_best_match.select(
        "page_id",
        "host",
        "path",
        when(best_match.is_rule, best_match.entry).alias("rule"),
        coalesce(best_match.verdict, lit("allow")).alias("verdict"),
        when(~best_match.is_rule, best_match.entry).alias("blocked_domain"),
    )


def find_hosts_by_keyword(
    pages: DataFrame, keywords: Iterable[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Return each distinct `host` that contains a keyword delimited by dots or hyphens."""
    pattern = rf"(?<![^.-])(?:{'|'.join(map(re.escape, keywords)) or '(?!)'})[0-9]*[.-]"
    hosts = pages.select(*_extract_host_and_path()).select("host")
    return hosts.filter(col("host").rlike(pattern)).distinct()


def _extract_host_and_path() -> list[Column]:
    url = coalesce(col("url"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _prepare_entries(rules: DataFrame, is_rule: bool) -> DataFrame:
    """Return normalized `host`, `path` and `shape`, dropping entries that cannot match any URL."""
    label_count = size(split("host", r"\."))
    shape = struct(lit(is_rule), "verdict", label_count, length("path")).cast(
        SHAPE_SCHEMA
    )
    return (
        rules.withColumns(
            {"host": _ascii_lower(col("host")), "path": coalesce("path", lit(""))}
        )
        .filter(
            "verdict IN ('allow', 'block') AND host != '' AND NOT contains(host, '/')"
        )
        .filter("path = '' OR startswith(path, '/')")
        .select("host", "path", shape.alias("shape"))
    )


def _candidate_entries(shapes: Sequence[Row]) -> Column:
    """Build an array of candidate entries for a row's `host` and `path`, one per shape."""
    shape_array = expr(
        f"array({', '.join(f'struct{tuple(shape)}' for shape in shapes)})"
    )
    return transform(shape_array.cast(f"array<{SHAPE_SCHEMA}>"), _candidate_entry)


def _candidate_entry(shape: Column) -> Column:
    """Build an entry struct with its lookup `key`. The leading fields define match precedence."""
    host = call_function("substring_index", col("host"), lit("."), -shape.labels)
    entry = concat(host, left("path", shape.path_chars))
    entry_type = when(shape.is_rule, shape.verdict).otherwise("domain")
    return struct(
        shape.is_rule.alias("is_rule"),
        length(entry).alias("length"),
        length(host).alias("host_length"),
        shape.verdict.alias("verdict"),
        entry.alias("entry"),
        concat_ws(" ", entry_type, entry).alias("key"),
    )


def _match_rules_by_join(
    parsed_urls: DataFrame, entry_keys: DataFrame, shapes: Sequence[Row]
) -> DataFrame:
    url_cols = ["host", "path"]
    distinct_urls = parsed_urls.select(*url_cols).distinct()
    candidates = distinct_urls.withColumn(
        "best", explode(_candidate_entries(shapes))
    ).select("*", "best.key")
    matches = join_lookup(
        candidates, entry_keys.distinct(), ["key"], spread_by=url_cols, how="inner"
    )
    best_matches = matches.groupBy(*url_cols).agg(F.max("best").alias("best"))
    return join_lookup(parsed_urls, best_matches, url_cols, spread_by=["page_id"])

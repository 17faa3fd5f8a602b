"""Compare the keys of large tables without shuffling full rows.

Only keys, or their 64-bit fingerprints, are shuffled. Candidate keys are added to a Bloom filter of
bounded size, which is broadcast. The filter has no false negatives, and its matches are compared
exactly, so false positives from a saturated filter affect performance but never correctness.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat,
    expr,
    lit,
    unhex,
    when,
    xxhash64,
)

from tillhouse.session import is_broadcastable
from tillhouse.sources.scratch import write_scratch_table

# Maximum number of rows in a Bloom filter. Each is a 64-bit word, in which a key sets four bits.
BLOOM_FILTER_WORDS = 2**19
# Sample one in this many keys up front to choose the cheaper of two exact strategies.
PROBE_SAMPLE_INTERVAL = 256

_WORD = f"pmod(_fingerprint, {BLOOM_FILTER_WORDS})"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((_fingerprint >> {shift}) & 63))" for shift in (32, 38, 44, 50)
)


class PrefilterResult(NamedTuple):
    """Rows split by prefilter outcome. Rows with the same key always get the same outcome.

    Attributes:
        unsure: Candidate rows that still need an exact comparison.
        stored: The stored keys that may match those candidates.
        new: Rows whose key is neither stored nor duplicated, or None if not split out.
        known: Rows whose key is already stored, or None if not split out.
    """

    unsure: DataFrame
    stored: DataFrame
    new: DataFrame | None = None
    known: DataFrame | None = None


def prefilter_rows(
    rows: DataFrame, stored_df: DataFrame, key: str, mostly_stored: bool | None = None
) -> PrefilterResult:
    """Split out rows that are definitely new or, if most are stored, definitely already stored.

    `key` must be a string column. `rows` is evaluated several times and must be deterministic.
    Passing the `mostly_stored` hint saves a scan of both sides. A wrong hint leaves more rows in
    `unsure`, but never misclassifies any.
    """
    keys_df = rows.select(key)
    stored_df = stored_df.select(key)
    if is_broadcastable(rows):
        return PrefilterResult(rows, stored_df)
    if mostly_stored is None:
        mostly_stored = _are_mostly_stored(keys_df, stored_df, key)
    if mostly_stored:
        packed_key = pack_hash(key).alias(key)
        new_keys_df = (
            keys_df.select(packed_key)
            .distinct()
            .join(stored_df.select(packed_key), key, "left_anti")
        )
        result_field = "known"
        fingerprints_df = new_keys_df.select(fingerprint([key]))
        probe_key = [pack_hash(key)]
    else:
        result_field = "new"
        fingerprints_df = find_duplicate_fingerprints(keys_df.union(stored_df), [key])
        probe_key = [key]
    bloom_filter = write_scratch_table(build_bloom_filter(fingerprints_df), "sieve")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, bloom_filter, probe_key)
    return PrefilterResult(
        candidates_df,
        split_by_bloom_filter(stored_df, bloom_filter, probe_key)[0],
        **{result_field: unmatched_df},
    )


def fingerprint(key: Sequence[Column | str]) -> Column:
    """Hash `key` into a 64-bit `_fingerprint` column. Collisions are possible but very rare."""
    return xxhash64(*key).alias("_fingerprint")


def find_duplicate_fingerprints(
    rows: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Return each `_fingerprint` that occurs in more than one row."""
    return rows.groupBy(fingerprint(key)).count().filter("count > 1").drop("count")


def build_bloom_filter(fingerprints_df: DataFrame) -> DataFrame:
    """Build a Bloom filter that matches the keys with the given fingerprints."""
    grouped_by_word = fingerprints_df.groupBy(expr(_WORD).alias("_word"))
    return grouped_by_word.agg(expr(f"bit_or({_BLOOM_MASK_SQL})").alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into Bloom filter matches and non-matches, without shuffling either."""
    probed_df = rows.select("*", fingerprint(key)).join(
        broadcast(bloom_filter), expr(f"{_WORD} = _word"), "left"
    )
    is_match = expr(f"_bits IS NOT NULL AND (_bits | {_BLOOM_MASK_SQL}) = _bits")
    matched_df = probed_df.filter(is_match)
    unmatched_df = probed_df.filter(~is_match)
    return matched_df.select(rows.columns), unmatched_df.select(rows.columns)


def pack_hash(name: str) -> Column:
    """Losslessly encode a string column as binary: 16 bytes for a lowercase hex MD5, else more."""
    text = col(name)
    padded = concat(text.cast("binary"), lit(bytes(17)))
    return when(text.rlike(r"\A[0-9a-f]{32}\z"), unhex(text)).otherwise(padded)


def _are_mostly_stored(keys_df: DataFrame, stored_df: DataFrame, key: str) -> bool:
    combined_df = keys_df.select(key, lit(1).alias("side")).union(
        stored_df.select(key, lit(2))
    )
    sample_df = combined_df.filter(F.hash(key) % PROBE_SAMPLE_INTERVAL == 0)
    membership_df = sample_df.groupBy(key).agg(bit_or("side").alias("sides"))
    return membership_df.selectExpr(
        "count_if(sides = 3) > count_if(sides = 1)"
    ).first()[0]

"""Join helpers that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frequent import find_frequent_values
from tillhouse.session import is_broadcastable, get_shuffle_partitions

# A key is hot if it has at least this share of the rows, so there are at most 500 hot keys.
# Milder skew is left to adaptive query execution (AQE).
HOT_KEY_MIN_SHARE = 0.002
SALT_BUCKETS_PER_PARTITION = 4


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table of any size that has one row per join key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise hot keys
    are salted with a hash of the `spread_by` columns, and their lookup rows are replicated to each
    salt bucket. Pass `typical_rows` to detect hot keys from representative data instead, e.g. when
    `rows` is a stream or is expensive to compute.
    """
    key_hash = _hash_join_key(rows, lookup_df, on)
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    salt_counts = _compute_hot_key_salt_counts(
        rows if typical_rows is None else typical_rows, key_hash
    )
    if not salt_counts:
        return rows.join(lookup_df, list(on), how)
    salt_count_map = expr(
        f"map({', '.join(f'{k}L, {count}L' for k, count in salt_counts.items())})"
    )
    salt_count = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    salted_df = rows.withColumn("_lane", pmod(xxhash64(*spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def absent_from(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`, reading only its key columns."""
    return rows.join(stored.select(*key), list(key), "left_anti")


def add_exists_flag(
    rows: DataFrame, stored: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `stored`.

    This is a single exact join, so duplicate keys in `stored` produce duplicate output rows.
    """
    stored_keys_df = stored.select(key, lit(True).alias(flag_col))
    return rows.join(stored_keys_df, key, "left").fillna(False, [flag_col])


def _hash_join_key(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> Column:
    """Hash the join key. Types must match, as equal values of different types hash differently."""
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched_cols := [
        name for name in key if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"the two sides of a join differ in the type of {', '.join(mismatched_cols)}"
        )
    return xxhash64(*key)


def _compute_hot_key_salt_counts(rows: DataFrame, key: Column) -> dict[int, int]:
    """Map the hash of each key that would overload a partition to its number of salt buckets."""
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    hot_keys_df = find_frequent_values(
        rows.select(key.alias("key")), ["key"], HOT_KEY_MIN_SHARE
    )
    salt_counts = {
        row.value: math.ceil(total_buckets * row.rows / row.all_rows)
        for row in hot_keys_df.collect()
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}

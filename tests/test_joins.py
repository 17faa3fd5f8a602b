"""Tests that skew-resistant joins return the same results as plain joins."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_same_rows
from tillhouse.operators.frequent import find_frequent_values
from tillhouse.operators.joins import absent_from, join_lookup, add_exists_flag


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END")
    return spark.range(num_rows).withColumn("key", key)


def names(spark):
    return spark.range(1, 400, 2).selectExpr("id AS key", "'name ' || id AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("count", [6000, 0])
def test_lookup_join_matches_plain_join(large_spark, how, count):
    skewed_df = make_skewed_df(large_spark, count)
    lookup_df = names(large_spark)
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_hot_keys_are_spread_across_partitions(large_spark):
    joined_df = join_lookup(
        make_skewed_df(large_spark), names(large_spark), ["key"], spread_by=["id"]
    )
    rows = joined_df.select("key", "name", spark_partition_id().alias("task")).collect()
    for hot_key in (7, None):
        assert len({row.task for row in rows if row.key == hot_key}) > 1


def test_rejects_mismatched_join_key_types(spark):
    lookup_df = names(spark).withColumn("key", col("key").cast("int"))
    with pytest.raises(TypeError, match="key"):
        join_lookup(make_skewed_df(spark), lookup_df, ["key"], spread_by=["id"])


def test_exists_flag_is_added_to_every_row(large_spark):
    existing_df = large_spark.range(0, 30, 3)
    flagged_df = add_exists_flag(large_spark.range(4), existing_df, "id", "is_known")
    assert_same_rows(
        flagged_df.collect(), [(0, True), (1, False), (2, False), (3, True)]
    )


@pytest.mark.parametrize("count", [0, 20, 20_000])
def test_anti_join_is_exact_below_and_above_broadcast_threshold(large_spark, count):
    unmatched_df = absent_from(
        large_spark.range(count), large_spark.range(0, 50_000, 2), ["id"]
    )
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(1, count, 2))


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 75 = 1 THEN -2 ELSE id END")
    df = spark.range(300_000).select(value.alias("key"))
    counts = {
        row.value: row.rows for row in find_frequent_values(df, ["key"], 0.01).collect()
    }
    assert counts == pytest.approx({-1: 100_000, -2: 4000}, abs=300)

"""Tests that distributed row numbers and running totals match those of a single sorted list."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows
from tests.rows import index_by_key
from tillhouse.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    assign_unique_ids,
)


def test_rows_are_numbered_in_utf8_byte_order(large_spark):
    rng = Random(1)
    alphabet = "aB é\N{FULLWIDTH LATIN CAPITAL LETTER A}\N{DEPARTMENT STORE}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(900)}
    df = large_spark.createDataFrame([(text,) for text in texts], "text string")
    text_by_number = index_by_key(
        add_row_numbers(df, "number", ["text"]), "number", "text"
    )
    assert text_by_number == dict(enumerate(sorted(texts, key=str.encode), 1))


@pytest.mark.parametrize("condition", ["false", "id > 990", "id < 300 OR id % 50 = 0"])
def test_unique_ids_are_bounded_and_stable(spark, condition):
    df = spark.range(0, 1000, 1, 7).filter(condition)
    numbered_df, upper_bound = assign_unique_ids(df, "number")
    assigned_ids = index_by_key(numbered_df, "number", "id")
    assert len(assigned_ids) == df.count()
    assert all(1 <= assigned_id <= upper_bound for assigned_id in assigned_ids)
    assert assigned_ids == index_by_key(numbered_df.repartition(3), "number", "id")


def test_running_totals_handle_skewed_groups(large_spark):
    rng = Random(2)
    groups = [None, *["huge"] * 30, *"abcdefghijklmnop"]
    rows = [(rng.choice(groups), key, rng.randint(-5, 20)) for key in range(1500)]
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[2], row[1]))
    expected = []
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        sums = list(accumulate(value for _, _, value in group_rows))
        expected += [
            (*row, rank + 1, sums[rank], sums[-1])
            for rank, row in enumerate(group_rows)
        ]

    df = large_spark.createDataFrame(rows, "name string, key long, value long")
    totals_df = add_running_totals(df, "value", [-col("value"), "key"], within=["name"])
    actual = totals_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows((row[:-1] for row in actual), expected)
    assert len({row.task for row in actual if row.name == "huge"}) > 1


def test_running_totals_shuffle_once_into_balanced_partitions(large_spark, capsys):
    df = large_spark.range(80_000).selectExpr(
        "id", "cast(id % 977 AS decimal(24,4)) AS value"
    )
    totals_df = add_running_totals(df, "value", [-col("value"), "id"])
    totals_df.explain()
    probe_side_plan, _, _ = capsys.readouterr().out.partition("BroadcastExchange")
    assert probe_side_plan.count("Exchange") == 1 and "from_json" not in probe_side_plan
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
        .collect()
    )
    assert (
        len(partition_stats) == 4
        and max(count for _, count, _ in partition_stats) < 28_000
    )
    assert max(rank for _, _, rank in partition_stats) == 80_000

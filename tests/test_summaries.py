"""Refreshing like-for-like flags: only what changed is written, and nothing is missed."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import LATER, NOW, index_by_key, make_fact, populate_warehouse
from tillhouse import Warehouse
from tillhouse.operators.like_for_like import (
    compare_year,
    recompute_flags,
    compute_store_flags,
)
from tillhouse.plans.summaries import refresh_like_for_like
from tillhouse.sources.scratch import write_scratch_table
from tillhouse.tables import FACTS, LIKE_FOR_LIKE


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_late_sales_rewrite_only_affected_store_months(request, tmp_path, session):
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path / "warehouse"))
    days = ["2023-03-05", "2023-04-05", "2024-03-05", "2024-04-05"]
    populate_warehouse(
        warehouse,
        {FACTS: [make_fact(day, store_key=key) for day in days for key in range(100)]},
    )
    assert warehouse.apply(refresh_like_for_like, NOW) == 200

    late_sales = {1: "2024-03-06", 2: "2023-04-06", 3: "2024-05-01", 100: "2024-03-01"}
    no_op_sales = {4: "2022-03-06", 5: "2023-05-01"}
    sales = [
        make_fact(day, store_key=key) for key, day in (late_sales | no_op_sales).items()
    ]
    populate_warehouse(warehouse, {FACTS: sales})
    assert warehouse.apply(refresh_like_for_like, LATER) == len(late_sales)

    flags_df = warehouse.read(LIKE_FOR_LIKE)
    assert index_by_key(flags_df.filter("NOT is_lfl"), "store_key", "month") == {
        1: 3,
        2: 4,
        3: 5,
        100: 3,
    }
    expected_df = compute_store_flags(compare_year(warehouse.read(FACTS), 2024))
    assert_same_rows(
        flags_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert warehouse.apply(refresh_like_for_like, LATER) == 0


def test_small_store_month_set_is_broadcast_to_filter_facts_before_shuffle(
    spark, warehouse, capsys
):
    populate_warehouse(
        warehouse, {FACTS: [make_fact(store_key=key) for key in range(100)]}
    )
    store_months_df = spark.sql("SELECT 3 AS month, 7L AS store_key")
    recompute_flags(
        warehouse.read(FACTS), 2024, write_scratch_table(store_months_df, "keys")
    ).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "BroadcastHashJoin" in before_shuffle and "Join" not in after_shuffle

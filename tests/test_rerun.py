"""Tests for reruns on large tables and comparison of the resulting table versions."""

from unittest.mock import patch

import pytest

from tests.rows import (
    LATER,
    NOW,
    index_by_key,
    make_fact,
    populate_warehouse,
    create_df,
    make_product,
    staged,
    make_store,
    write_file,
)
from tillhouse import Warehouse
from tillhouse.plans import drills
from tillhouse.plans.summaries import load_daily, refresh_daily
from tillhouse.plans.upsert import find_last_keys, get_last_key
from tillhouse.tables import DAILY, FACTS, PRODUCTS, STORES


def test_full_refresh_leaves_no_superseded_rows_to_filter_on_read(
    spark, warehouse, capsys
):
    populate_warehouse(
        warehouse, {FACTS: [make_fact(store_key=1), make_fact(store_key=2)]}
    )
    warehouse.apply(refresh_daily, NOW)
    warehouse.apply(load_daily, create_df(spark, FACTS, [make_fact(store_key=3)]), NOW)
    assert warehouse.apply(refresh_daily, LATER, from_scratch=True) == 2
    daily_df = warehouse.read(DAILY)
    assert index_by_key(daily_df, "store_key", "calculated_at") == {
        1: LATER,
        2: LATER,
        3: NOW,
    }
    daily_df.explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_checksum_comparison_detects_all_differences(
    request, tmp_path, capsys, session
):
    common_rows = [make_store(key) for key in (9, 9, *range(10, 300))] + [
        make_store(8) | {"store_key": None}
    ]
    before = [
        make_store(1),
        make_store(2),
        make_store(3),
        make_store(4) | {"store_name": None, "store_location": "a"},
    ]
    after = [
        make_store(1) | {"updated_at": NOW},
        make_store(2, "moved"),
        make_store(4) | {"store_name": "a", "store_location": None},
        make_store(5),
        make_store(6),
    ]
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path / "warehouse"))
    old_version = warehouse.draft()
    new_version = warehouse.draft()
    old_version.adopt(
        STORES, [write_file(tmp_path / "first", STORES, common_rows + before)]
    )
    new_version.adopt(
        STORES, [write_file(tmp_path / "second", STORES, after + common_rows)]
    )
    comparison_df = drills.compare_versions(STORES, old_version, new_version)
    assert comparison_df.collect() == [(STORES.name, 299, 300, 7)]
    comparison_df.explain()
    assert ("LeftAnti" in capsys.readouterr().out) == (session == "large_spark")


@pytest.mark.parametrize(
    "before, after, expected",
    [
        ([], [], (50, 50, 0)),
        ([], [70], (50, 51, 1)),
        ([70], [], (51, 50, 1)),
        ([7], [7], (53, 53, 0)),
        ([None], [None], (51, 51, 2)),
    ],
    ids=["equal", "added", "lost", "repeated", "null"],
)
@patch.object(drills, "COMPARED_BUCKETS", 4)
def test_tables_are_rescanned_only_if_checksums_are_inconclusive(
    large_spark, tmp_path, before, after, expected
):
    def make_version(name, extra_keys):
        draft = Warehouse(large_spark, str(tmp_path / "warehouse")).draft()
        stores = [
            make_store(1) | {"store_key": key} for key in (*range(50), *extra_keys)
        ]
        draft.adopt(STORES, [write_file(tmp_path / name, STORES, stores)])
        return draft

    comparison_df = drills.compare_versions(
        STORES, make_version("first", before), make_version("second", after)
    )
    assert comparison_df.collect() == [(STORES.name, *expected)]
    assert bool(comparison_df.inputFiles()) == bool(before or after)


def test_fact_table_is_read_once_for_all_max_surrogate_keys(warehouse, tmp_path):
    rows_by_table = {
        STORES: [make_store(3)],
        PRODUCTS: [make_product(80)],
        FACTS: [
            make_fact(sales_key=-5, store_key=70),
            make_fact(sales_key=None, product_key=None),
        ],
    }
    draft = warehouse.draft()
    for table, rows in rows_by_table.items():
        draft.adopt(table, [write_file(tmp_path / table.name, table, rows)])
    with patch.object(draft, "read", wraps=draft.read) as read_spy:
        find_last_keys(draft, *rows_by_table)
        assert [get_last_key(draft, table) for table in rows_by_table] == [70, 80, 0]
    assert [call.args[0] for call in read_spy.call_args_list].count(FACTS) == 1

"""Test that table writes are atomic and modify only the affected data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import index_by_key, make_fact, create_df, make_store, write_file
from tillhouse import Warehouse
from tillhouse.errors import ConcurrentModificationError, FailedCheck
from tillhouse.plans.maintenance import rewrite_by_month
from tillhouse.plans.upsert import insert_absent, upsert
from tillhouse.session import side_by_side
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import (
    scratch_folder,
    get_checkpoint_dir,
    temporary_scratch,
)
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import FACTS, PRODUCT_ISSUES, STORES

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
TWO_MONTH_FACTS = [
    make_fact("2024-03-05", sales_key=1),
    make_fact("2024-04-05", sales_key=2),
]


def quantities_by_key(df) -> dict:
    return index_by_key(df, "sales_key", "quantity")


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(FACTS).schema.simpleString() == FACTS.schema.simpleString()
    assert warehouse.read(FACTS).count() == 0


def test_changes_become_visible_atomically_on_publish(spark, warehouse):
    snapshot = warehouse.draft()
    draft = warehouse.draft()
    draft.append(FACTS, create_df(spark, FACTS, TWO_MONTH_FACTS))
    draft.append(STORES, create_df(spark, STORES, [make_store(1)]))
    assert (draft.read(FACTS).count(), warehouse.read(FACTS).count()) == (2, 0)
    warehouse.publish(draft)
    assert [
        read_table(spark, warehouse.root, table).count() for table in (FACTS, STORES)
    ] == [2, 1]
    assert snapshot.read(FACTS).count() == 0


def test_null_in_required_column_aborts_transaction(spark, warehouse):
    def append_with_null_price(draft):
        draft.append(STORES, create_df(spark, STORES, [make_store(1)]))
        draft.append(
            FACTS, create_df(spark, FACTS, [make_fact(), make_fact(price=None)])
        )

    with pytest.raises(FailedCheck, match="price"):
        warehouse.apply(append_with_null_price)
    assert warehouse.read(STORES).count() == warehouse.read(FACTS).count() == 0
    assert len(warehouse.unused_folders(STORES)) == 1


def test_upsert_writes_only_changes_and_compaction_drops_superseded_rows(
    large_spark, tmp_path
):
    warehouse = Warehouse(large_spark, str(tmp_path))
    warehouse.apply(upsert, FACTS, create_df(large_spark, FACTS, TWO_MONTH_FACTS))
    warehouse.apply(rewrite_by_month, FACTS)
    march_path, april_path = warehouse.draft().paths(FACTS)
    changes = [
        make_fact("2024-04-05", sales_key=2, quantity=5),
        make_fact("2024-04-06", sales_key=3),
    ]
    warehouse.apply(upsert, FACTS, create_df(large_spark, FACTS, changes))
    *existing_paths, new_path = warehouse.draft().paths(FACTS)
    assert (
        existing_paths == [march_path, april_path]
        and large_spark.read.parquet(new_path).count() == 2
    )
    assert quantities_by_key(warehouse.read(FACTS)) == {1: 1, 2: 5, 3: 1}

    warehouse.apply(rewrite_by_month, FACTS, [APRIL])
    parquet_df = large_spark.read.parquet(*warehouse.draft().paths(FACTS))
    assert quantities_by_key(parquet_df) == {1: 1, 2: 5, 3: 1}
    assert march_path in warehouse.draft().paths(FACTS)
    assert {april_path, new_path} < set(warehouse.unused_folders(FACTS))
    assert all(
        "2024-04-01" in file for file in warehouse.read(FACTS, [APRIL]).inputFiles()
    )


def test_upsert_rejects_duplicate_keys_and_leaves_table_unchanged(spark, warehouse):
    for expected in ({}, {1: "first"}):
        with pytest.raises(FailedCheck, match="repeats a key"):
            warehouse.apply(
                upsert,
                STORES,
                create_df(spark, STORES, [make_store(1, "a"), make_store(1, "b")]),
            )
        assert (
            index_by_key(warehouse.read(STORES), "store_key", "store_location")
            == expected
        )
        warehouse.apply(
            upsert, STORES, create_df(spark, STORES, [make_store(1, "first")])
        )


def test_rejects_file_system_without_atomic_rename(warehouse):
    warehouse.root = "s3a://made-up-bucket/warehouse"
    with pytest.raises(FailedCheck, match="atomic folder rename"):
        warehouse.apply(Draft.create, FACTS)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_append_writes_all_months_to_one_directory_at_any_size(
    request, tmp_path, session
):
    warehouse = Warehouse(spark := request.getfixturevalue(session), str(tmp_path))
    warehouse.apply(Draft.append, FACTS, create_df(spark, FACTS, TWO_MONTH_FACTS))
    paths = warehouse.draft().paths(FACTS)
    assert len(warehouse.draft().paths(FACTS)) == 1
    assert warehouse.draft().months(FACTS) == [MARCH, APRIL]
    assert quantities_by_key(warehouse.read(FACTS, [APRIL])) == {2: 1}
    assert warehouse.read(FACTS, [date(2024, 5, 1)]).inputFiles() == []
    warehouse.apply(Draft.overwrite, FACTS, create_df(spark, FACTS, []), [APRIL])
    assert quantities_by_key(warehouse.read(FACTS)) == {1: 1}
    assert warehouse.draft().paths(FACTS) == paths


def test_upsert_uses_null_safe_key_equality(spark, warehouse):
    for count in (1, 2):
        issue = {"source_product_id": "A", "issue": "no_category", "staged_rows": count}
        warehouse.apply(
            upsert, PRODUCT_ISSUES, create_df(spark, PRODUCT_ISSUES, [issue])
        )
    assert index_by_key(
        warehouse.read(PRODUCT_ISSUES), "source_product_id", "staged_rows"
    ) == {"A": 2}


def test_insert_absent_preserves_existing_rows(spark, warehouse):
    for stores in (
        [make_store(1, "old")],
        [make_store(1, "new"), make_store(2, "new")],
    ):
        assert (
            warehouse.apply(insert_absent, STORES, create_df(spark, STORES, stores))
            == 1
        )
    assert index_by_key(warehouse.read(STORES), "store_key", "store_location") == {
        1: "old",
        2: "new",
    }


def test_external_files_are_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    path = write_file(tmp_path / "export.parquet", FACTS, TWO_MONTH_FACTS)
    original_bytes = Path(path).read_bytes()
    warehouse.apply(Draft.adopt, FACTS, [path])
    warehouse.apply(Draft.adopt, FACTS, [path, path])
    assert warehouse.draft().months(FACTS) == [MARCH, APRIL]
    assert quantities_by_key(warehouse.read(FACTS, [APRIL])) == {2: 1}
    warehouse.apply(
        upsert, FACTS, create_df(spark, FACTS, [TWO_MONTH_FACTS[1] | {"quantity": 5}])
    )
    assert quantities_by_key(warehouse.read(FACTS)) == {1: 1, 2: 5}
    assert Path(path).read_bytes() == original_bytes


def test_upsert_handles_calendar_boundary_dates(large_spark, tmp_path):
    warehouse = Warehouse(large_spark, str(tmp_path))
    days = [date.min, date(1582, 10, 10), date.max]
    for quantity in (1, 2):
        facts = [make_fact(day, sales_key=day.year, quantity=quantity) for day in days]
        warehouse.apply(upsert, FACTS, create_df(large_spark, FACTS, facts))
    assert index_by_key(
        warehouse.read(FACTS), "sales_date", "quantity"
    ) == dict.fromkeys(days, 2)


def test_publish_conflicts_only_when_accessed_table_changed(spark, warehouse):
    conflicting_draft = warehouse.draft()
    unrelated_draft = warehouse.draft()
    conflicting_draft.set_mark(
        FACTS, "stores seen", conflicting_draft.read(STORES).count()
    )
    unrelated_draft.set_mark(PRODUCT_ISSUES, "note", 1)
    warehouse.apply(Draft.append, STORES, create_df(spark, STORES, [make_store(1)]))
    warehouse.publish(unrelated_draft)
    with pytest.raises(ConcurrentModificationError, match=STORES.name):
        warehouse.publish(conflicting_draft)
    assert warehouse.read(STORES).count() == 1


def test_concurrent_writers_do_not_lose_updates(spark, warehouse):
    def increment_counter(draft):
        draft.set_mark(FACTS, "count", draft.mark(FACTS, "count", 0) + 1)

    writers = [
        partial(Warehouse(spark, warehouse.root).apply, increment_counter)
        for _ in range(12)
    ]
    side_by_side(spark, *writers)
    assert warehouse.draft().mark(FACTS, "count") == 12


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")


def test_temporary_scratch_removes_only_directories_created_in_scope(spark):
    create_scratch_dir = partial(scratch_folder, spark, "test")
    existing_dir = create_scratch_dir()
    with temporary_scratch(spark), ThreadPoolExecutor() as other_run_pool:
        scoped_dirs = [create_scratch_dir(), *side_by_side(spark, create_scratch_dir)]
        other_run_dir = other_run_pool.submit(create_scratch_dir).result()
    exists = HadoopFileSystem(spark, existing_dir).exists
    assert exists(existing_dir) and exists(other_run_dir)
    assert not any(map(exists, scoped_dirs))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

"""Test the daily job's incremental loading, quarantine handling and failure recovery."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.odd_data import generate_edge_case_tables
from tests.rows import (
    BEFORE,
    LATER,
    NOW,
    index_by_key,
    csv_text,
    make_fact,
    populate_warehouse,
    create_df,
    make_record,
    staged,
    make_store,
    write_file,
    write_folder,
)
from tillhouse import refresh, run_daily
from tillhouse.errors import FailedCheck
from tillhouse.operators.quality import enforce_checks
from tillhouse.plans import drills
from tillhouse.plans.daily_run import run_audited
from tillhouse.plans.staging import Delivery
from tillhouse.queries import runs
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import (
    DAILY,
    FACTS,
    FILE_LOADS,
    LIKE_FOR_LIKE,
    LOADED_TABLES,
    PRODUCTS,
    QUARANTINE,
    RAW_RECORDS,
    STAGING,
    STORES,
    WAREHOUSE_TABLES,
)


def make_delivery(spark, *records) -> Delivery:
    return Delivery.of_records(create_df(spark, RAW_RECORDS, records))


def test_consecutive_runs_load_inbox_incrementally(spark, warehouse, tmp_path):
    def land_and_refresh(now, **files):
        (inbox := tmp_path / "inbox").mkdir(exist_ok=True)
        for name, records in files.items():
            (inbox / name).write_bytes(csv_text(records).encode())
        return refresh(spark, str(inbox), warehouse.root, now)

    valid_batch = [make_record(), make_record(transaction_date="4/5/2024 9:07")]
    # The second record is intentionally invalid.
    invalid_batch = [make_record(customer_id="2"), make_record(price="free")]
    first_run = land_and_refresh(NOW, good=valid_batch, bad=invalid_batch)
    assert (first_run.processed, first_run.invalid, first_run.new_facts) == (4, 1, 2)
    assert index_by_key(warehouse.read(QUARANTINE), "source_file_name", "price") == {
        "bad": "free"
    }
    first_run_facts = warehouse.read(FACTS).collect()

    late_batch = [
        make_record(quantity="3"),
        make_record(customer_id="3"),
        make_record(transaction_date="3/9/2023 9:07"),
    ]
    second_run = land_and_refresh(LATER, again=valid_batch, late=late_batch)
    assert (
        second_run.processed,
        second_run.new_facts,
        second_run.groups_refreshed,
    ) == (5, 3, 2)
    assert index_by_key(
        warehouse.read(FILE_LOADS), "file_name", "inserted", "skipped", "reason"
    ) == {
        "good": (2, 0, None),
        "bad": (0, 0, "record 2: price malformed"),
        "again": (0, 2, None),
        "late": (3, 0, None),
    }
    assert set(first_run_facts) < set(warehouse.read(FACTS).collect())
    assert len(index_by_key(warehouse.read(FACTS), "sales_key", "row_hash")) == 5

    measures = ("total_transactions", "unique_customers", "calculated_at")
    measures_by_date = index_by_key(warehouse.read(DAILY), "sales_date", *measures)
    assert {str(day): values for day, values in measures_by_date.items()} == {
        "2023-03-09": (1, 1, LATER),
        "2024-03-05": (3, 2, LATER),
        "2024-04-05": (1, 1, NOW),
    }
    lfl_flags = index_by_key(
        warehouse.read(LIKE_FOR_LIKE), "month", "is_lfl", "calculated_at"
    )
    assert lfl_flags == {3: (True, LATER), 4: (False, NOW)}
    assert land_and_refresh(datetime(2025, 1, 3)).processed == 0


@pytest.mark.parametrize("table", [STAGING, FACTS, DAILY], ids=lambda table: table.name)
def test_next_run_recovers_from_interrupted_run(spark, warehouse, table):
    delivery = make_delivery(spark, make_record(), make_record(product_id="B"))
    with pytest.raises(drills.SimulatedInterruption):
        run_daily(drills.FaultInjectingWarehouse(warehouse, table), NOW, delivery)
    assert warehouse.unused_folders(table) and warehouse.read(table).isEmpty()
    existing_keys = index_by_key(
        warehouse.read(PRODUCTS), "source_product_code", "product_key"
    )

    run_daily(warehouse, LATER, delivery)
    products_df = warehouse.read(PRODUCTS)
    assert [
        warehouse.read(output_table).count() for output_table in WAREHOUSE_TABLES
    ] == [2, 1, 2, 2, 2, 1]
    assert (
        existing_keys.items()
        <= index_by_key(products_df, "source_product_code", "product_key").items()
    )
    assert index_by_key(products_df, "source_product_id", "abc_amount") == {
        "A": "A",
        "B": "C",
    }


def test_audited_refresh_reports_all_failed_checks(spark, warehouse, tmp_path):
    duplicate_fact = make_fact(store_key=70, price=None)
    warehouse.apply(
        Draft.adopt,
        FACTS,
        [write_file(tmp_path / "facts", FACTS, [duplicate_fact, duplicate_fact])],
    )
    (inbox := tmp_path / "inbox").mkdir()
    with pytest.raises(FailedCheck) as exc_info:
        refresh(spark, str(inbox), warehouse.root, NOW, audited=True)
    for rule in (
        "has its required",
        "unique sales_key",
        "unique row_hash",
        "product_key in",
    ):
        assert f"fact_sales {rule}" in str(exc_info.value)
    assert not warehouse.draft().exists(DAILY)


def test_audited_run_publishes_nothing_on_foreign_key_violation(spark, warehouse):
    populate_warehouse(warehouse, {FACTS: [make_fact(store_key=70)]})
    with pytest.raises(FailedCheck, match="store_key in dim_store"):
        run_audited(warehouse, NOW, make_delivery(spark, make_record()))
    assert index_by_key(warehouse.read(FACTS), "store_key", "loaded_at") == {70: BEFORE}
    assert not warehouse.draft().exists(STAGING)


def test_snapshot_diff_detects_inserts_deletes_and_updates(spark, warehouse):
    populate_warehouse(
        warehouse,
        {STORES: [make_store(1, "a"), make_store(2, "b"), make_store(3, "c")]},
    )
    base_draft = warehouse.draft()
    updated_draft = warehouse.draft()
    stores = [
        make_store(1, "a") | {"updated_at": NOW},
        make_store(2, "moved"),
        make_store(4, "d"),
        make_store(5, "e"),
    ]
    updated_draft.overwrite(STORES, create_df(spark, STORES, stores))
    diff_df = drills.compare_versions(STORES, base_draft, updated_draft)
    assert diff_df.collect() == [(STORES.name, 3, 4, 4)]


def test_concurrent_runs_deduplicate_shared_sale_and_store(spark, warehouse):
    def make_store_delivery(*locations):
        # The last record is intentionally invalid.
        return make_delivery(
            spark,
            *(make_record(store_location=location) for location in locations),
            make_record(price=""),
        )

    deliveries = {
        NOW: make_store_delivery("", "Both", "Both"),
        LATER: make_store_delivery("Both", "Ré\nUnion"),
    }
    enforce_checks(drills.run_concurrently(warehouse, deliveries))
    joined_df = warehouse.read(FACTS).join(warehouse.read(STORES), "store_key", "full")
    assert index_by_key(joined_df, "store_location", "quantity") == {
        "": 2,
        "Both": 2,
        "Ré\nUnion": 2,
    }
    assert warehouse.read(QUARANTINE).count() == 2


def test_concurrent_runs_on_sample_data_pass_audit(spark, data_root):
    report_df = runs.warehouse_overlapping_runs(spark, str(data_root / "sf0.001"))
    checks = index_by_key(report_df, "check_name", "row_count", "violations")
    assert "delivered sales are settled" in checks
    assert all(
        row_count > 0 and violations == 0 for row_count, violations in checks.values()
    )


def test_catalogue_lists_existing_and_created_tables(spark, tmp_path):
    input_tables = generate_edge_case_tables()
    expected = [
        (
            table.name,
            name,
            data_type.simpleString(),
            len(input_tables.get(table, [])),
            table not in input_tables,
        )
        for table in WAREHOUSE_TABLES
        for name, data_type in table.columns.items()
    ]
    data_dir = write_folder(
        tmp_path, {table: input_tables[table] for table in LOADED_TABLES}
    )
    assert_same_rows(runs.warehouse_schema_init(spark, data_dir).collect(), expected)

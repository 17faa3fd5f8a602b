"""Test that backfill optimizations take effect without changing the nightly results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tests.rows import (
    LATER,
    NOW,
    index_by_key,
    make_fact,
    populate_warehouse,
    create_df,
    make_product,
    make_record,
)
from tillhouse.plans import drills
from tillhouse.plans.backfill import backfill
from tillhouse.plans.summaries import get_daily_totals, refresh_classes, refresh_daily
from tillhouse.tables import DAILY, FACTS, PRODUCTS, RAW_RECORDS, STAGING


def test_new_daily_groups_require_no_join_on_read(warehouse, capsys):
    for key in (1, 2):
        populate_warehouse(warehouse, {FACTS: [make_fact(store_key=key)]})
        warehouse.apply(refresh_daily, NOW)
    warehouse.read(DAILY).explain()
    assert "Join" not in capsys.readouterr().out

    populate_warehouse(
        warehouse, {FACTS: [make_fact(store_key=2), make_fact(store_key=3)]}
    )
    assert warehouse.apply(refresh_daily, LATER) == 2
    assert index_by_key(warehouse.read(DAILY), "store_key", "total_transactions") == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_next_batch_is_prewritten_but_not_visible_until_its_run_starts(
    spark, warehouse
):
    sales = [
        make_record(received_at=datetime(2024, 12, day), customer_id=str(day))
        for day in (1, 2)
    ]
    records_df = create_df(spark, RAW_RECORDS, sales)
    with pytest.raises(drills.SimulatedInterruption):
        backfill(drills.FaultInjectingWarehouse(warehouse, FACTS), records_df)
    assert len(warehouse.unused_folders(STAGING)) == 1
    assert index_by_key(warehouse.read(STAGING), "customer_id", "loaded_at") == {
        1: datetime(2024, 12, 2)
    }

    run_log_df = backfill(warehouse, records_df)
    assert index_by_key(run_log_df, "total_transactions", "processed", "new_facts") == {
        1: (1, 1),
        2: (1, 1),
    }


def test_daily_totals_are_computed_once_for_abc_classes_and_run_log(warehouse):
    assert get_daily_totals(warehouse.draft()).collect() == [(0, 0)]
    sales = [make_fact(total_amount="0.0001"), make_fact(product_key=9)]
    populate_warehouse(warehouse, {PRODUCTS: [make_product(1)], FACTS: sales})
    warehouse.apply(refresh_daily, NOW)
    warehouse.apply(refresh_classes, NOW)
    totals_df = get_daily_totals(warehouse.draft())
    assert totals_df.collect() == [(Decimal("10.0001"), 2)]
    assert not totals_df.inputFiles()

    populate_warehouse(warehouse, {FACTS: [make_fact(total_amount=-20)]})
    warehouse.apply(refresh_daily, LATER)
    assert get_daily_totals(warehouse.draft()).collect() == [(Decimal("-9.9999"), 3)]

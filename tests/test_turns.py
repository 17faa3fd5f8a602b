"""Test that concurrent runs are serialized by the warehouse lock and stay correct without it."""

import os
import time
from contextlib import nullcontext

from tests.rows import LATER, NOW, create_df, make_record
from tillhouse import Warehouse
from tillhouse.operators.quality import enforce_checks
from tillhouse.plans.drills import run_concurrently
from tillhouse.plans.staging import Delivery
from tillhouse.session import side_by_side
from tillhouse.sources import turns
from tillhouse.tables import FACTS, RAW_RECORDS, STAGING


def deliveries_with_a_shared_sale(spark):
    return {
        run_time: Delivery.of_records(
            create_df(
                spark,
                RAW_RECORDS,
                [make_record(), make_record(customer_id=customer_id)],
            )
        )
        for run_time, customer_id in ((NOW, "1"), (LATER, "2"))
    }


def test_concurrent_runs_leave_no_orphaned_sales_files(spark, warehouse):
    run_concurrently(warehouse, deliveries_with_a_shared_sale(spark))
    assert warehouse.read(FACTS).count() == 3
    assert warehouse.unused_folders(STAGING) == warehouse.unused_folders(FACTS) == []


def test_concurrent_runs_without_lock_load_each_sale_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "turn", lambda self: nullcontext())
    enforce_checks(run_concurrently(warehouse, deliveries_with_a_shared_sale(spark)))
    assert warehouse.read(FACTS).count() == 3


def test_lock_is_exclusive_across_warehouse_instances(spark, warehouse):
    events = []

    def hold_lock():
        with Warehouse(spark, warehouse.root).turn():
            events.append("begin")
            time.sleep(0.3)
            events.append("end")

    side_by_side(spark, hold_lock, hold_lock, hold_lock)
    assert events == ["begin", "end"] * 3


def test_expired_lock_ticket_is_skipped_but_not_deleted(warehouse, tmp_path):
    (expired_ticket := tmp_path / "warehouse" / "_turns" / "0000000001-dead").mkdir(
        parents=True
    )
    os.utime(expired_ticket, (0, time.time() - turns.EXPIRY_SECONDS - 1))
    with warehouse.turn():
        assert len(list(expired_ticket.parent.iterdir())) == 2
    assert list(expired_ticket.parent.iterdir()) == [expired_ticket]

"""Backfill multiple days of deliveries with one incremental run per date."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.errors import ConcurrentModificationError
from tillhouse.operators.records import is_invalid, parse_records
from tillhouse.plans.daily_run import RunReport, run_daily
from tillhouse.plans.staging import Delivery, stage
from tillhouse.plans.summaries import get_daily_totals
from tillhouse.session import side_by_side
from tillhouse.sources.scratch import write_scratch_table, temporary_scratch
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import BIGINT, DATE, REVENUE, Table

COUNT_COLUMNS = (
    "processed",
    "new_facts",
    "new_stores",
    "new_products",
    "groups_refreshed",
)

BACKFILL_RUNS = Table(
    "backfill_runs",
    {
        "run_date": DATE,
        **dict.fromkeys(COUNT_COLUMNS, BIGINT),
        "total_revenue": REVENUE,
        "total_transactions": BIGINT,
    },
    key=("run_date",),
)


def backfill(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Run the daily job once per `received_at` date, oldest first, and return the run log.

    Dates already in the log are skipped, so an interrupted backfill can be resumed. While one date
    is processed, the next date's delivery is staged concurrently. It is published only when its
    own run starts, so each run sees the same data as it would if run sequentially.
    """
    with temporary_scratch(warehouse.spark):
        deliveries, staged_draft = _get_pending_deliveries(warehouse, raw_df), None
        for run_date, next_date in pairwise([*deliveries, None]):
            if not _try_to_publish(warehouse, staged_draft):
                warehouse.apply(
                    stage, deliveries[run_date], _get_next_midnight(run_date)
                )
            _, staged_draft = side_by_side(
                warehouse.spark,
                partial(_finish_daily_run, warehouse, run_date, deliveries[run_date]),
                partial(_prestage_delivery, warehouse, deliveries, next_date),
            )
    return warehouse.read(BACKFILL_RUNS)


def _get_next_midnight(run_date: date) -> datetime:
    return datetime.combine(run_date + timedelta(days=1), time.min)


def _prestage_delivery(
    warehouse: Warehouse, nights: dict[date, Delivery], run_date: date | None
) -> Draft | None:
    """Stage the delivery for `run_date` in an unpublished draft. Return None if there is no date."""
    if run_date is None:
        return None
    draft = warehouse.draft()
    with temporary_scratch(warehouse.spark):
        stage(draft, nights[run_date], _get_next_midnight(run_date))
    return draft


def _try_to_publish(warehouse: Warehouse, draft: Draft | None) -> bool:
    if draft is not None:
        with suppress(ConcurrentModificationError):
            warehouse.publish(draft)
            return True
    return False


def _finish_daily_run(warehouse: Warehouse, run_date: date, delivery: Delivery) -> None:
    report = run_daily(warehouse, _get_next_midnight(run_date))
    warehouse.apply(_log_run, run_date, replace(report, processed=delivery.processed))


def _get_pending_deliveries(
    warehouse: Warehouse, raw_df: DataFrame
) -> dict[date, Delivery]:
    # Parse once and partition by date so that each run reads only its own records.
    parsed_df = parse_records(raw_df).withColumn(
        "run_date", col("received_at").cast(DATE)
    )
    partitioned_df = write_scratch_table(parsed_df, "backfill", folder_per="run_date")
    pending_dates_df = (
        partitioned_df.groupBy("run_date")
        .agg(count("*"), count_if(is_invalid()))
        .join(warehouse.read(BACKFILL_RUNS), "run_date", "left_anti")
    )
    return {
        run_date: Delivery(
            partitioned_df.filter(col("run_date") == run_date),
            processed_count,
            invalid_count,
        )
        for run_date, processed_count, invalid_count in sorted(
            pending_dates_df.collect()
        )
    }


def _log_run(draft: Draft, run_date: date, report: RunReport) -> None:
    log_entry_df = get_daily_totals(draft).select(
        lit(run_date).alias("run_date"),
        *(lit(getattr(report, name)).alias(name) for name in COUNT_COLUMNS),
        "total_revenue",
        "total_transactions",
    )
    draft.append(BACKFILL_RUNS, log_entry_df)

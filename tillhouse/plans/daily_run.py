"""The daily job: a delivery to staging, dimensions, facts, aggregate, like-for-like and classes."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import FailedCheck
from tillhouse.operators.quality import enforce_checks
from tillhouse.plans import summaries
from tillhouse.plans.catalogue import audit, create_tables
from tillhouse.plans.dimensions import upsert_dimensions
from tillhouse.plans.facts import load_new_facts
from tillhouse.plans.staging import Delivery, find_new_files, stage
from tillhouse.plans.upsert import find_last_keys
from tillhouse.session import side_by_side
from tillhouse.sources.scratch import checkpoint, temporary_scratch
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import FACTS, PRODUCTS, STORES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Row counts for a single run."""

    processed: int
    invalid: int
    staged: int
    new_stores: int
    new_products: int
    new_facts: int
    incomplete: int
    unmatched: int
    groups_refreshed: int


class AuditFailedError(FailedCheck):
    """Raised when a run fails its audit. `draft` holds the unpublished tables."""

    def __init__(self, message: str, draft: Draft):
        super().__init__(message)
        self.draft = draft


def refresh(
    spark: SparkSession,
    inbox: str,
    warehouse_folder: str,
    now: datetime,
    audited: bool = False,
) -> RunReport:
    """Run the daily job on new CSV files in `inbox`, rejecting any file with an invalid record.

    An `audited` run publishes only if all tables satisfy their declared constraints.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run_job = run_audited if audited else run_daily
    with temporary_scratch(spark):
        return run_job(
            warehouse,
            now,
            Delivery.of_csv_files(find_new_files(warehouse.draft(), inbox)),
        )


def run_daily(
    warehouse: Warehouse,
    now: datetime,
    delivery: Delivery | None = None,
    from_scratch: bool = False,
) -> RunReport:
    """Run the daily job, publishing after each step.

    The job is safe to rerun, restart after a crash or run concurrently: each step reads the
    published state and adds only what is missing. Concurrent runs are serialised step by step.
    With `from_scratch`, the steps ignore their watermarks and reprocess all stored rows.
    """
    with temporary_scratch(spark := warehouse.spark):
        return _run_steps(
            spark, warehouse.apply, now, delivery, from_scratch, warehouse.turn
        )


def run_audited(
    warehouse: Warehouse,
    now: datetime,
    delivery: Delivery | None = None,
    on_audit: Callable[[DataFrame], None] | None = None,
) -> RunReport:
    """Run the daily job and publish all tables atomically, only if they pass the audit.

    `on_audit` is called with the materialised audit report, whether or not the audit passes.
    """

    def run_and_audit(draft: Draft) -> RunReport:
        report = _run_steps(
            draft.spark, lambda step, *args: step(draft, *args), now, delivery
        )
        checks_df = checkpoint(audit(draft).coalesce(1))
        if on_audit:
            on_audit(checks_df)
        try:
            enforce_checks(checks_df)
        except FailedCheck as error:
            raise AuditFailedError(str(error), draft) from None
        return report

    with temporary_scratch(warehouse.spark), warehouse.turn():
        return warehouse.apply(run_and_audit)


def _run_steps(
    spark: SparkSession,
    apply_step: Callable[..., Any],
    now: datetime,
    delivery: Delivery | None,
    from_scratch: bool = False,
    acquire_lock: Callable[[], AbstractContextManager] = nullcontext,
) -> RunReport:
    with acquire_lock():
        apply_step(create_tables)
        staged_count = apply_step(stage, delivery, now).inserted if delivery else 0
    # Hold the lock across the dimension and fact loads so that no sale is staged between them.
    with acquire_lock():
        apply_step(find_last_keys, STORES, PRODUCTS, FACTS)
        store_result, product_result = apply_step(upsert_dimensions, now)
        fact_result = apply_step(load_new_facts, now, from_scratch)

    def aggregate_and_classify() -> int:
        group_count = apply_step(summaries.refresh_daily, now, from_scratch)
        apply_step(summaries.refresh_classes, now, from_scratch)
        return group_count

    with acquire_lock():
        groups_refreshed, _ = side_by_side(
            spark,
            aggregate_and_classify,
            lambda: apply_step(summaries.refresh_like_for_like, now, from_scratch),
        )
    report = RunReport(
        processed=delivery.processed if delivery else 0,
        invalid=delivery.invalid if delivery else 0,
        staged=staged_count,
        new_stores=store_result.added,
        new_products=product_result.added,
        new_facts=fact_result.loaded,
        incomplete=fact_result.incomplete,
        unmatched=fact_result.unmatched,
        groups_refreshed=groups_refreshed,
    )
    log.info("run of %s: %s", now, report)
    return report

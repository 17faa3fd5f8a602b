"""Test the daily job's idempotency, crash recovery, concurrency and auditing on real data."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    every,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.errors import FailedCheck
from tillhouse.functions.conditions import all_not_null
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.quality import (
    union_reports,
    create_counts_report,
    check_referential_integrity,
)
from tillhouse.operators.sieve import (
    fingerprint,
    pack_hash,
    find_duplicate_fingerprints,
)
from tillhouse.plans.catalogue import audit, check_key_integrity
from tillhouse.plans.daily_run import AuditFailedError, run_audited, run_daily
from tillhouse.plans.facts import settled_hashes
from tillhouse.plans.staging import Delivery
from tillhouse.session import is_broadcastable, side_by_side
from tillhouse.sources.scratch import write_scratch_table_with_metrics
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import FACTS, STAGING, WAREHOUSE_TABLES, Table

RUN_TIMESTAMP_COLUMNS = ("updated_at", "calculated_at")
COMPARED_BUCKETS = 4096


def check_idempotency(
    warehouse: Warehouse, now: datetime, delivery: Delivery
) -> DataFrame:
    """Run the job, rerun it as of the next day ignoring all watermarks, and compare the tables."""
    run_daily(warehouse, now, delivery)
    first = warehouse.draft()
    run_daily(warehouse, now + timedelta(days=1), delivery, from_scratch=True)
    second = warehouse.draft()
    comparisons = (
        partial(compare_versions, table, first, second) for table in WAREHOUSE_TABLES
    )
    return union_reports(side_by_side(warehouse.spark, *comparisons))


def compare_versions(table: Table, first: Draft, second: Draft) -> DataFrame:
    """Count a table's rows in two snapshots and the rows inserted, deleted or updated between them.

    Run timestamps are ignored. Large tables are first compared by a checksum per hash bucket of
    keys. Only mismatched buckets are shuffled and compared row by row. If all buckets match, the
    table is not rescanned.
    """
    columns = [name for name in table.columns if name not in RUN_TIMESTAMP_COLUMNS]
    before, after = first.read(table).select(columns), second.read(table).select(
        columns
    )
    unchanged_count = 0
    if not (is_broadcastable(before) and is_broadcastable(after)):
        matching_buckets_df, metrics = write_scratch_table_with_metrics(
            _find_matching_buckets(before, after, table.key),
            "buckets",
            buckets=count("*"),
            unchanged=sum_or_zero("rows"),
        )
        unchanged_count = metrics["unchanged"]
        if metrics["buckets"] == COMPARED_BUCKETS:
            report_df = create_counts_report(
                first.spark,
                rows_first=unchanged_count,
                rows_second=unchanged_count,
                changed_rows=0,
            )
            return report_df.select(lit(table.name).alias("table_name"), "*")
        join_condition = pmod(fingerprint(table.key), COMPARED_BUCKETS) == col("bucket")
        before, after = (
            df.join(broadcast(matching_buckets_df), join_condition, "anti")
            for df in (before, after)
        )
    before = before.select(*table.key, struct(*columns).alias("first"))
    after = after.select(*table.key, struct(*columns).alias("second"))
    return before.join(after, list(table.key), "full").agg(
        lit(table.name).alias("table_name"),
        (count("first") + unchanged_count).alias("rows_first"),
        (count("second") + unchanged_count).alias("rows_second"),
        count_if(~col("first").eqNullSafe(col("second"))).alias("changed_rows"),
    )


def _find_matching_buckets(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the buckets with matching row counts and checksums and no null or duplicate keys."""
    bucket = pmod("_fingerprint", COMPARED_BUCKETS).alias("bucket")
    # xxhash64 skips nulls, so include a null indicator for each column.
    digest = xxhash64(*before.columns, *map(isnull, before.columns)).alias("digest")

    def compute_checksums(df: DataFrame) -> DataFrame:
        hashed_df = df.select(
            fingerprint(key), digest, all_not_null(key).alias("has_key")
        )
        return hashed_df.groupBy(bucket).agg(
            count("*").alias("rows"),
            # Sum the high and low 32 bits separately to avoid overflow.
            expr("sum(digest >> 32)").alias("high"),
            expr("sum(digest & 4294967295)").alias("low"),
            every("has_key").alias("has_keys"),
        )

    first_checksums_df = compute_checksums(before)
    second_checksums_df = compute_checksums(after)
    duplicate_buckets_df = (
        find_duplicate_fingerprints(before, key).select(bucket).distinct()
    )
    matching_df = (
        first_checksums_df.join(second_checksums_df, first_checksums_df.columns)
        .filter("has_keys")
        .join(duplicate_buckets_df, "bucket", "anti")
    )
    return matching_df.select("bucket", "rows")


class SimulatedInterruption(Exception):
    """Raised to simulate a crash during a run."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after a table's new files are written, before they are published."""

    def __init__(self, warehouse: Warehouse, table: Table):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table

    def publish(self, draft: Draft) -> None:
        if self._table.name in draft.changes and (
            draft.version(self._table) > self.draft().version(self._table)
        ):
            raise SimulatedInterruption(self._table.name)
        super().publish(draft)


def interrupt_and_restart(
    warehouse: Warehouse, now: datetime, table: Table = FACTS
) -> None:
    """Interrupt the load of `table`, check that no unpublished rows are visible, and rerun."""
    count_before = warehouse.read(table).count()
    with suppress(SimulatedInterruption):
        run_daily(FaultInjectingWarehouse(warehouse, table), now)
    if warehouse.read(table).count() != count_before:
        raise FailedCheck(f"readers saw unpublished rows of {table.name}")
    run_daily(Warehouse(warehouse.spark, warehouse.root), now)


def run_concurrently(
    warehouse: Warehouse, deliveries: Mapping[datetime, Delivery]
) -> DataFrame:
    """Run the job concurrently for each delivery, then audit and check that no sale was lost."""
    runs = (
        partial(run_daily, warehouse, now, delivery)
        for now, delivery in deliveries.items()
    )
    side_by_side(warehouse.spark, *runs)

    snapshot = warehouse.draft()
    checks_df = audit(snapshot)
    packed_columns = {"row_hash": pack_hash("row_hash")}
    sales_df = union_reports(
        delivery.sales() for delivery in deliveries.values()
    ).withColumns(packed_columns)
    processed_df = settled_hashes(snapshot).withColumns(packed_columns)
    completeness_df = check_referential_integrity(
        sales_df,
        "delivered sales are settled",
        "row_hash",
        processed_df,
        "total_amount",
    )
    completeness_df = completeness_df.withColumnRenamed("orphan_rows", "violations")
    return checks_df.unionByName(completeness_df.select(*checks_df.columns))


def try_audited_run(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Run the audited job; report key integrity, publish status and stored row count per table."""
    audit_reports: list[DataFrame] = []
    try:
        run_audited(warehouse, now, on_audit=audit_reports.append)
        audited_draft, is_published = warehouse.draft(), True
    except AuditFailedError as error:
        audited_draft, is_published = error.draft, False
    # A retried run is audited more than once, so use the last report.
    checks = audit_reports[-1].collect()

    def build_table_report(table: Table) -> DataFrame:
        stored_count = warehouse.read(table).agg(count("*")).scalar()
        status_columns = {"published": lit(is_published), "stored_rows": stored_count}
        return check_key_integrity(audited_draft, table, checks).withColumns(
            status_columns
        )

    return union_reports(
        build_table_report(table) for table in WAREHOUSE_TABLES if table is not STAGING
    )

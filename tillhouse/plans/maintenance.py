"""Table maintenance: compact monthly partitions, purge staging and roll back bad batches."""

from collections.abc import Collection
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.errors import FailedCheck
from tillhouse.functions.dates import at
from tillhouse.functions.measures import revenue
from tillhouse.operators.joins import add_exists_flag
from tillhouse.plans import summaries
from tillhouse.plans.facts import settled_hashes
from tillhouse.plans.upsert import get_last_key, record_last_key
from tillhouse.session import side_by_side
from tillhouse.sources.parquet import partition_month
from tillhouse.sources.scratch import checkpoint_with_metrics
from tillhouse.sources.warehouse import Draft, Months
from tillhouse.tables import (
    DAILY,
    FACTS,
    LIKE_FOR_LIKE,
    PRODUCTS,
    STAGING,
    UNMATCHED_SALES,
    Table,
)


def rewrite_by_month(draft: Draft, table: Table, months: Months = None) -> None:
    """Rewrite a table, or the given months, partitioned by month, and verify the copy.

    This partitions an adopted table, compacts the files from nightly loads and drops superseded
    rows. The next daily run does not treat the rewritten rows as new.
    """
    source_df = draft.read(table, months)
    expected, _ = side_by_side(
        draft.spark,
        lambda: fingerprint(source_df),
        lambda: draft.overwrite(table, source_df, months, are_new=False, by_month=True),
    )
    if (actual := fingerprint(draft.read(table, months))) != expected:
        raise FailedCheck(
            f"the copy of {table.name} has {actual}, its source {expected}"
        )


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, in one scan without shuffling the rows."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20,0)")
    return rows.agg(count("*").alias("rows"), F.sum(row_hash).alias("checksum")).first()


def purge_staging(draft: Draft, before: datetime) -> DataFrame:
    """Delete sales staged earlier than `before` that are already stored downstream.

    Every run scans all of staging for the dimensions, so it should retain only recent weeks. A sale
    is purged only if it is in the fact table or was recorded as incomplete. For each batch with
    expired sales, returns the `purged` and `held_back` counts and the amount held back.
    """
    staged_df = draft.read(STAGING)
    is_expired = coalesce(col("loaded_at") < at(before), lit(False))
    flagged_df = add_exists_flag(
        staged_df.filter(is_expired), settled_hashes(draft), "row_hash", "is_safe"
    )
    expired_df, metrics = checkpoint_with_metrics(
        flagged_df.dropDuplicates(["row_hash"]), purged=count_if("is_safe")
    )
    is_retained = ~col("is_safe")
    if metrics["purged"]:
        retained_df = staged_df.filter(~is_expired).unionByName(
            expired_df.filter(is_retained).drop("is_safe")
        )
        draft.overwrite(STAGING, retained_df, are_new=False)
    return expired_df.groupBy("batch_id").agg(
        count_if("is_safe").alias("purged"),
        count_if(is_retained).alias("held_back"),
        revenue(when(is_retained, col("total_amount"))).alias("held_amount"),
    )


def roll_back_batch(draft: Draft, batch_id: str, now: datetime) -> DataFrame:
    """Delete a batch's facts and recompute the data derived from them.

    Only the affected month partitions are rewritten. The batch is also deleted from staging so
    that a later run does not reload it. Returns the removed and remaining totals per daily group.
    """
    in_batch = col("batch_id") == batch_id
    removed_df, metrics = checkpoint_with_metrics(
        draft.read(FACTS)
        .filter(in_batch)
        .groupBy(*DAILY.key)
        .agg(
            count("*").alias("removed_transactions"), revenue().alias("removed_revenue")
        ),
        months=collect_set(partition_month(DAILY)),
    )
    for table in (STAGING, UNMATCHED_SALES):
        if not draft.read(table).filter(in_batch).isEmpty():
            draft.overwrite(table, draft.read(table).filter(~in_batch), are_new=False)
    if months := metrics["months"]:
        record_last_key(draft, FACTS, get_last_key(draft, FACTS))
        draft.overwrite(
            FACTS, draft.read(FACTS, months).filter(~in_batch), months, are_new=False
        )
        summaries.refresh_daily_groups(draft, removed_df, now)
        if not draft.is_empty(LIKE_FOR_LIKE):
            _repair_like_for_like(draft, months, now)
        if not draft.is_empty(PRODUCTS):
            summaries.refresh_classes(draft, now)

    measures = ["total_transactions", "total_revenue", "unique_customers"]
    action = (
        when(isnull("total_transactions"), "deleted")
        .otherwise("updated")
        .alias("action")
    )
    return (
        removed_df.join(draft.read(DAILY, months), list(DAILY.key), "left")
        .select(
            *DAILY.key, action, "removed_transactions", "removed_revenue", *measures
        )
        .fillna(0, measures)
    )


def _repair_like_for_like(
    draft: Draft, months: Collection[date], now: datetime
) -> None:
    affected_months = {
        (month.year + year_offset, month.month)
        for month in months
        for year_offset in (0, 1)
    }
    stale_months = [
        month
        for month in draft.months(LIKE_FOR_LIKE)
        if (month.year, month.month) in affected_months
    ]
    for year, months_in_year in groupby(stale_months, key=lambda month: month.year):
        summaries.rebuild_like_for_like(
            draft, year, [month.month for month in months_in_year], now
        )
    summaries.refresh_like_for_like(draft, now)

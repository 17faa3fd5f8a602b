"""Stateful streaming aggregations whose results are upserted into tables as they change.

State holds one small row per product, store-month, file-hour or state-hour, regardless of sales
volume. It is stored in RocksDB and never evicted, so late-arriving rows are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.conditions import all_not_null
from tillhouse.functions.dates import hour_start
from tillhouse.functions.measures import revenue
from tillhouse.operators.abc import classify_products, aggregate_product_totals
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.like_for_like import compare_all_years, compute_store_flags
from tillhouse.operators.records import is_invalid, parse_records
from tillhouse.plans.upsert import upsert
from tillhouse.reports.attributes import FACT_KEY, get_store_states
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.feed import Feed, publish_batches
from tillhouse.tables import (
    BIGINT,
    BOOLEAN,
    FACTS,
    LIKE_FOR_LIKE,
    RAW_RECORDS,
    REVENUE,
    SALE_FIELDS,
    STORES,
    TEXT,
    TIME,
    Table,
)

LIVE_CLASSES = Table(
    "live_product_classes",
    {
        "product_key": BIGINT,
        "revenue": REVENUE,
        "transactions": BIGINT,
        "abc_amount": TEXT,
        "abc_quantity": TEXT,
    },
    key=("product_key",),
)

LIVE_FLAGS = Table(
    "live_lfl_store",
    {
        name: data_type
        for name, data_type in LIKE_FOR_LIKE.columns.items()
        if name != "calculated_at"
    },
    key=LIKE_FOR_LIKE.key,
    dated_by=LIKE_FOR_LIKE.dated_by,
)

FILE_QUALITY = Table(
    "live_file_quality",
    {
        "source_file_name": TEXT,
        "hour_start": TIME,
        "records": BIGINT,
        "invalid": BIGINT,
        "missing": BIGINT,
        "alert": BOOLEAN,
    },
    key=("source_file_name", "hour_start"),
    dated_by="cast(hour_start as date)",
)

STATE_REVENUE = Table(
    "live_state_revenue",
    {
        "window_start": TIME,
        "state": TEXT,
        "transactions": BIGINT,
        "units": BIGINT,
        "revenue": REVENUE,
    },
    key=("window_start", "state"),
    dated_by="cast(window_start as date)",
)

LIVE_TABLES = (LIVE_CLASSES, LIVE_FLAGS, FILE_QUALITY, STATE_REVENUE)


def track_classes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `LIVE_CLASSES`, reclassifying all products since one can shift another's rank."""

    def reclassify_products(draft: Draft, updates_df: DataFrame) -> None:
        existing_df = draft.read(LIVE_CLASSES).select(*updates_df.columns)
        # Transaction counts only increase, so the row with the highest count is the latest.
        latest_df = (
            existing_df.unionByName(updates_df)
            .groupBy("product_key")
            .agg(
                max_by("revenue", "transactions").alias("revenue"),
                F.max("transactions").alias("transactions"),
            )
        )
        draft.overwrite(LIVE_CLASSES, classify_products(latest_df))

    totals_df = aggregate_product_totals(feed.stream(warehouse.spark, FACTS)).drop(
        "units"
    )
    return publish_batches(
        totals_df, feed, warehouse, LIVE_CLASSES, reclassify_products
    )


def track_like_for_like(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `LIVE_FLAGS` for all years. A late sale also updates the following year."""
    flags_df = compute_store_flags(
        compare_all_years(feed.stream(warehouse.spark, FACTS))
    )
    return _start_upsert_stream(flags_df, feed, warehouse, LIVE_FLAGS)


def get_latest_lfl_flags(warehouse: Warehouse) -> DataFrame:
    """Return the `LIVE_FLAGS` rows for the latest year."""
    snapshot = warehouse.draft()
    months = snapshot.months(LIVE_FLAGS)
    return snapshot.read(
        LIVE_FLAGS, [month for month in months if month.year == months[-1].year]
    )


def track_file_quality(
    warehouse: Warehouse, feed: Feed, alert_pct: int = 5
) -> StreamingQuery:
    """Maintain `FILE_QUALITY`, setting `alert` if over `alert_pct`% of records are invalid."""
    has_missing_field = is_invalid() & ~all_not_null(
        f"raw.{field.name}" for field in SALE_FIELDS
    )
    counts_df = (
        parse_records(feed.stream(warehouse.spark, RAW_RECORDS))
        .groupBy("source_file_name", hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(is_invalid()).alias("invalid"),
            count_if(has_missing_field).alias("missing"),
        )
        .withColumn("alert", col("invalid") * 100 > col("records") * alert_pct)
    )
    return _start_upsert_stream(counts_df, feed, warehouse, FILE_QUALITY)


def track_state_revenue(
    warehouse: Warehouse, feed: Feed, length: str = "2 hours", slide: str = "1 hour"
) -> StreamingQuery:
    """Maintain `STATE_REVENUE` over sliding windows, using the `STORES` snapshot at startup."""
    enriched_df = join_lookup(
        feed.stream(warehouse.spark, FACTS),
        get_store_states(warehouse.read(STORES)),
        ["store_key"],
        spread_by=FACT_KEY,
        typical_rows=feed.so_far(warehouse.spark, FACTS),
    )
    totals_df = (
        enriched_df.groupBy(window("transaction_date", length, slide), "state")
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    return _start_upsert_stream(totals_df, feed, warehouse, STATE_REVENUE)


def _start_upsert_stream(
    stream_df: DataFrame, feed: Feed, warehouse: Warehouse, table: Table
) -> StreamingQuery:
    return publish_batches(
        stream_df,
        feed,
        warehouse,
        table,
        lambda draft, updates_df: upsert(draft, table, updates_df),
    )

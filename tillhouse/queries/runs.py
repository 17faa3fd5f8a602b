"""End-to-end runs of the daily job: regular, initial load, rerun, restart, concurrent, backfill."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, year

from tillhouse.operators.abc import aggregate_product_totals_from_daily
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quality import union_reports
from tillhouse.plans import drills
from tillhouse.plans.backfill import backfill
from tillhouse.plans.catalogue import create_tables, describe_tables
from tillhouse.plans.daily_run import refresh, run_audited
from tillhouse.plans.night_account import refresh_with_report
from tillhouse.queries.inputs import (
    RUN_TIME,
    load_csv_delivery,
    create_csv_inbox,
    load_record_delivery,
    create_scratch_warehouse,
)
from tillhouse.session import side_by_side
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.landing import land_files
from tillhouse.sources.scratch import scratch_folder
from tillhouse.tables import (
    CSV_FILES,
    DAILY,
    DATE,
    FACTS,
    LIKE_FOR_LIKE,
    LOADED_TABLES,
    PRODUCTS,
    RAW_RECORDS,
    STORES,
)


def warehouse_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on the CSV deliveries and return each product's totals and ABC classes."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    refresh(spark, create_csv_inbox(spark, folder), warehouse.root, RUN_TIME)
    return (
        warehouse.read(PRODUCTS)
        .join(
            aggregate_product_totals_from_daily(warehouse.read(DAILY)),
            "product_key",
            "left",
        )
        .select(
            "source_product_code",
            "product_key",
            coalesce("revenue", lit(0)).alias("total_revenue"),
            coalesce("transactions", lit(0)).alias("total_transactions"),
            "abc_amount",
            "abc_quantity",
        )
    )


def warehouse_second_night(spark: SparkSession, folder: str) -> DataFrame:
    """Run two nightly loads from one inbox, landing the last day's files before the second."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    files = read_table(spark, folder, CSV_FILES)
    inbox = scratch_folder(spark, "inbox")
    received_date = col("received_at").cast(DATE)
    (max_date,) = files.agg(F.max(received_date)).first()
    reports = []
    for run_index, date_filter in enumerate(
        [received_date < lit(max_date), received_date == lit(max_date)]
    ):
        land_files(files.filter(date_filter), inbox)
        report = refresh_with_report(
            warehouse, inbox, RUN_TIME + timedelta(days=run_index)
        )
        reports.append(report.select(lit(run_index + 1).alias("night"), "*"))
    return union_reports(reports)


def warehouse_first_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and audit all six tables from raw records; return the aggregate by natural keys."""
    warehouse = create_scratch_warehouse(spark, folder)
    run_audited(warehouse, RUN_TIME, load_record_delivery(spark, folder))
    stores = warehouse.read(STORES).select("store_key", "store_location", "store_name")
    products = warehouse.read(PRODUCTS).select("product_key", "source_product_code")
    daily = join_lookup(
        warehouse.read(DAILY), products, ["product_key"], spread_by=DAILY.key
    )
    measures = (
        name for name in DAILY.columns if name not in (*DAILY.key, "calculated_at")
    )
    return join_lookup(daily, stores, ["store_key"], spread_by=DAILY.key).select(
        "sales_date", "store_location", "source_product_code", "store_name", *measures
    )


def warehouse_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job twice on the raw records and count the rows changed by the second run."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    return drills.check_idempotency(
        warehouse, RUN_TIME, load_record_delivery(spark, folder)
    )


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run in the fact load and resume it; return the like-for-like table by location."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    drills.interrupt_and_restart(warehouse, RUN_TIME)
    snapshot = warehouse.draft()
    transaction_counts = (
        snapshot.read(FACTS, snapshot.months(LIKE_FOR_LIKE))
        .withColumns({"year": year("sales_date"), "month": month("sales_date")})
        .groupBy(*LIKE_FOR_LIKE.key)
        .agg(count("*").alias("transactions"))
    )
    lfl_columns = ("is_lfl", "current_store_days", "previous_store_days")
    return (
        snapshot.read(LIKE_FOR_LIKE)
        .join(transaction_counts, list(LIKE_FOR_LIKE.key))
        .join(snapshot.read(STORES), "store_key")
        .select("year", "month", "store_location", *lfl_columns, "transactions")
    )


def warehouse_overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files and the raw records in two concurrent runs and audit the result."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    scheduled_delivery, manual_delivery = side_by_side(
        spark,
        lambda: load_csv_delivery(spark, folder),
        lambda: load_record_delivery(spark, folder),
    )
    manual_run_time = RUN_TIME + timedelta(minutes=1)
    return drills.run_concurrently(
        warehouse, {RUN_TIME: scheduled_delivery, manual_run_time: manual_delivery}
    )


def warehouse_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty warehouse from the raw records in daily batches and return the run log."""
    return backfill(
        create_scratch_warehouse(spark, folder), read_table(spark, folder, RAW_RECORDS)
    )


def warehouse_schema_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables, repeat the step to show it is idempotent, and return the catalogue."""
    warehouse = create_scratch_warehouse(spark, folder, *LOADED_TABLES)
    created_tables = warehouse.apply(create_tables) + warehouse.apply(create_tables)
    catalogue = describe_tables(warehouse.draft())
    return catalogue.withColumn("created", col("table_name").isin(created_tables))

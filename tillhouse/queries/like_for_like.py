"""The like-for-like table and the reports that follow from its rule."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from tillhouse.functions.dates import at, loaded_after
from tillhouse.models.duplicate_stores import cluster_duplicate_stores
from tillhouse.plans.summaries import load_like_for_like
from tillhouse.queries.inputs import (
    EARLIER_RUN_TIME,
    RUN_TIME,
    create_scratch_warehouse,
)
from tillhouse.reports import like_for_like as reports
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.tables import FACTS, INT, LIKE_FOR_LIKE, STORES

EARLIER_RUN_TIMES = (datetime(2023, 12, 15), EARLIER_RUN_TIME)


def lfl_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the like-for-like flag of each store and month of the latest year."""
    warehouse = create_scratch_warehouse(spark, folder, FACTS)
    warehouse.apply(load_like_for_like, warehouse.read(FACTS), RUN_TIME)
    return warehouse.read(LIKE_FOR_LIKE)


def lfl_year_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert LFL flags in three runs across a year boundary.

    `run_no` identifies the run that last wrote each row.
    """
    warehouse = create_scratch_warehouse(spark, folder, FACTS)
    facts = warehouse.read(FACTS)
    for run_time in EARLIER_RUN_TIMES:
        warehouse.apply(
            load_like_for_like, facts.filter(~loaded_after(run_time)), run_time
        )
    warehouse.apply(load_like_for_like, facts, RUN_TIME)
    run_times = array(*map(at, (*EARLIER_RUN_TIMES, RUN_TIME)))
    run_no = array_position(run_times, col("calculated_at")).cast(INT)
    return (
        warehouse.read(LIKE_FOR_LIKE).withColumn("run_no", run_no).drop("calculated_at")
    )


def lfl_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return store LFL flags with the corresponding state-level flag and selling day counts."""
    return reports.get_state_lfl_flags(*read_tables(spark, folder, FACTS, STORES))


def lfl_merged_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LFL flags, treating spelling variants of an address as a single store."""
    facts, stores = read_tables(spark, folder, FACTS, STORES)
    return reports.get_cluster_lfl_flags(facts, cluster_duplicate_stores(stores))


def lfl_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """The flags of all years, with each store's streak of like-for-like months."""
    return reports.get_store_lfl_history(read_table(spark, folder, FACTS))


def lfl_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth of like-for-like stores, by month and state."""
    return reports.growth_by_state(*read_tables(spark, folder, FACTS, STORES))


def lfl_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's YoY revenue change by comparable, changed, new and lost stores."""
    return reports.revenue_bridge(read_table(spark, folder, FACTS))


def lfl_growth_by_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth of like-for-like stores, by month and product class."""
    return reports.growth_by_class(read_table(spark, folder, FACTS))

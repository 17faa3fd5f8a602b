"""Helpers that load query inputs and create scratch warehouses from a data folder."""

from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.plans.catalogue import adopt_tables
from tillhouse.plans.staging import Delivery
from tillhouse.sources.csv_deliveries import list_files
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.landing import land_files
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CSV_FILES, RAW_RECORDS, Table

# Scratch runs use fixed timestamps so that their results are reproducible.
RUN_TIME = datetime(2025, 1, 1)
EARLIER_RUN_TIME = datetime(2024, 7, 1)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables, read in place from the folder."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.apply(adopt_tables, folder, tables)
    return warehouse


def create_csv_inbox(spark: SparkSession, folder: str) -> str:
    """Write the folder's archived CSV deliveries as files in a new inbox and return its path."""
    inbox = scratch_folder(spark, "inbox")
    land_files(read_table(spark, folder, CSV_FILES), inbox)
    return inbox


def load_csv_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Write the folder's CSV files to a new inbox and load them as a `Delivery`."""
    return Delivery.of_csv_files(list_files(spark, create_csv_inbox(spark, folder)))


def load_record_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Load the folder's raw records as a `Delivery`."""
    return Delivery.of_records(read_table(spark, folder, RAW_RECORDS))

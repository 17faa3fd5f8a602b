"""Queries that read, parse and stage deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.naming import batch_id
from tillhouse.operators.records import parse_records, filter_valid_sales
from tillhouse.plans.staging import quarantine, stage
from tillhouse.queries.inputs import (
    RUN_TIME,
    load_csv_delivery,
    create_csv_inbox,
    load_record_delivery,
    create_scratch_warehouse,
)
from tillhouse.sources.csv_deliveries import list_files, read_records
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import (
    FILE_LOADS,
    QUARANTINE,
    RAW_RECORDS,
    SALE_COLUMNS,
    STAGING,
    UNDECODABLE,
)


def csv_read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw CSV records by header name, regardless of column order and quoting."""
    files = list_files(spark, create_csv_inbox(spark, folder))
    records = read_records(files).drop("record_no", "received_at", UNDECODABLE)
    return records.withColumnRenamed("source_file_name", "file_name")


def raw_parse_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid raw records, trimmed and cast, with a batch ID derived from `received_at`."""
    sales = filter_valid_sales(parse_records(read_table(spark, folder, RAW_RECORDS)))
    batch_id_col = batch_id(col("received_at")).alias("batch_id")
    return sales.select(*RAW_RECORDS.key, *SALE_COLUMNS, batch_id_col)


def raw_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid raw record's row hash, used to deduplicate across deliveries."""
    sales = filter_valid_sales(parse_records(read_table(spark, folder, RAW_RECORDS)))
    return sales.select(*RAW_RECORDS.key, "row_hash")


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw records and return each with its first invalid field."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.apply(quarantine, load_record_delivery(spark, folder), RUN_TIME)
    error_columns = ("field_name", "raw_value", "reason", "faulty_fields")
    return warehouse.read(QUARANTINE).select(*RAW_RECORDS.key, *error_columns)


def staging_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Stage new raw sales and return each with its first source record and occurrence count."""
    warehouse = create_scratch_warehouse(spark, folder, STAGING)
    load_result = warehouse.apply(stage, load_record_delivery(spark, folder), RUN_TIME)
    return load_result.sources.select(
        "row_hash", *RAW_RECORDS.key, "transaction_date", "total_amount", "copies"
    )


def staging_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV deliveries, all-or-nothing per file, and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, folder, STAGING)
    return warehouse.apply(stage, load_csv_delivery(spark, folder), RUN_TIME).rows


def csv_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV deliveries and return the load audit record for each file."""
    warehouse = create_scratch_warehouse(spark, folder, STAGING)
    warehouse.apply(stage, load_csv_delivery(spark, folder), RUN_TIME)
    return warehouse.read(FILE_LOADS).drop("batch_id", "received_at", "reason")

"""Read tables from a warehouse or an export directory with one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.parquet import read_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table


def get_export_path(data_dir: str, table: Table) -> str:
    """Return the table's Parquet path in an export directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the warehouse at `data_dir`, falling back to its Parquet export."""
    snapshot = Warehouse(spark, data_dir).draft()
    if snapshot.exists(table):
        return snapshot.read(table)
    return read_files(spark, table, [get_export_path(data_dir, table)])


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in argument order."""
    return [read_table(spark, data_dir, table) for table in tables]

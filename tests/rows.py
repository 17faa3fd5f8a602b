"""Helpers for building small test tables. All customers, addresses and sales are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import SALE_FIELDS, Table

NOW = datetime(2025, 1, 1)
LATER = datetime(2025, 1, 2)
BEFORE = datetime(2024, 12, 20, 2)
ADDRESS = "1 Main St, Springfield, IL 62701"
HEADERS = [field.header for field in SALE_FIELDS]

_id_counter = count(1)


def make_fact(event_time: str | datetime = "2024-03-05 09:07", **overrides) -> dict:
    event_time = datetime.fromisoformat(str(event_time))
    row_id = next(_id_counter)
    return {
        "sales_key": row_id,
        "row_hash": f"hash {row_id}",
        "customer_id": 1,
        "product_key": 1,
        "store_key": 1,
        "transaction_date": event_time,
        "sales_date": event_time.date(),
        "payment_method": "Cash",
        "quantity": 1,
        "price": 10,
        "discount_applied_pct": 0,
        "total_amount": 10,
        "batch_id": "batch_1",
        "loaded_at": BEFORE,
    } | overrides


def staged(event_time: str | datetime = "2024-03-05 09:07", **overrides) -> dict:
    natural_keys = {
        "source_product_id": "A",
        "product_category": "Books",
        "store_location": ADDRESS,
    }
    return (
        make_fact(event_time, **natural_keys, source_file_name="sales.csv") | overrides
    )


def make_record(**overrides) -> dict:
    return {
        "source_file_name": "sales.csv",
        "record_no": next(_id_counter),
        "received_at": BEFORE,
        "customer_id": "1001",
        "product_id": "A",
        "quantity": "2",
        "price": "10.50",
        "transaction_date": "3/5/2024 9:07",
        "payment_method": "Cash",
        "store_location": ADDRESS,
        "product_category": "Books",
        "discount_applied_pct": "5.0",
        "total_amount": "19.95",
    } | overrides


def make_store(key: int, location: str = ADDRESS) -> dict:
    return {
        "store_key": key,
        "store_name": f"Store {key % 7:03}",
        "store_location": location,
        "created_at": BEFORE,
        "updated_at": BEFORE,
    }


def make_product(
    key: int, source_id: str = "A", category: str = "Books", **overrides
) -> dict:
    return {
        "product_key": key,
        "source_product_id": source_id,
        "source_product_code": f"{source_id}-{category}",
        "product_category": category,
        "product_name": f"{category} {source_id}",
        "created_at": BEFORE,
        "updated_at": BEFORE,
    } | overrides


def csv_text(
    records: Iterable[dict], headers: Sequence[str] = HEADERS, **dialect
) -> str:
    """Serialize records as CSV text, using a placeholder for headers that are not sale fields."""
    header_to_column = {field.header: field.name for field in SALE_FIELDS}
    buffer = io.StringIO()
    csv_rows = (
        [row.get(header_to_column.get(header), "a, b") for header in headers]
        for row in records
    )
    csv.writer(buffer, **dialect).writerows([headers, *csv_rows])
    return buffer.getvalue()


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def populate_warehouse(
    warehouse: Warehouse, tables: Mapping[Table, Iterable[dict]]
) -> None:
    for table, rows in tables.items():
        warehouse.apply(Draft.append, table, create_df(warehouse.spark, table, rows))


def write_file(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_folder(directory: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    for table, rows in tables.items():
        write_file(directory / f"{table.name}.parquet", table, rows)
    return str(directory)


def index_by_key(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its column value or tuple of values. Keys must be unique."""
    rows = df.select(key_column, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    decimal_columns = [
        name
        for name, data_type in table.columns.items()
        if isinstance(data_type, DecimalType)
    ]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))

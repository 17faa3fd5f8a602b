"""The columns, keys and storage layout of the deliveries and the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()
BINARY = BinaryType()
PRICE = DecimalType(12, 4)
DISCOUNT = DecimalType(8, 4)
AMOUNT = DecimalType(14, 4)
# Totals are wider than single sales. So is the weighted discount: returns can nearly cancel
# the revenue that it is divided by.
REVENUE = DecimalType(24, 4)
WEIGHTED_DISCOUNT = DecimalType(18, 4)
PERCENTAGE = DecimalType(20, 2)

# For files of sales. Half their bytes are hashes in hex, which the default codec cannot shorten.
SALES_CODEC = "zstd"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's declaration.

    Attributes:
        columns: Names and types, in order.
        key: The columns that identify a row.
        required: Columns that must not be null.
        unique: Further columns in which no value may repeat.
        foreign_keys: Columns that refer to the column of the same name in another table.
        dated_by: SQL for a row's date. If given, the table is read and replaced by month.
        sorted_by: The order within a dated table's files, which lets filters skip Parquet pages.
        codec: How the files are compressed, if not as the session says.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    codec: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, kind) for name, kind in self.columns.items()]
        )

    @property
    def type_names(self) -> dict[str, str]:
        return {name: kind.simpleString() for name, kind in self.columns.items()}


@dataclass(frozen=True)
class SaleField:
    """One field of a delivered sale: its CSV header, its name, its staging column and type."""

    header: str
    name: str
    column: str
    kind: DataType


# The delivery format. Fields are checked and fingerprinted in this order.
SALE_FIELDS = (
    SaleField("CustomerID", "customer_id", "customer_id", BIGINT),
    SaleField("ProductID", "product_id", "source_product_id", TEXT),
    SaleField("Quantity", "quantity", "quantity", INT),
    SaleField("Price", "price", "price", PRICE),
    SaleField("TransactionDate", "transaction_date", "transaction_date", TIME),
    SaleField("PaymentMethod", "payment_method", "payment_method", TEXT),
    SaleField("StoreLocation", "store_location", "store_location", TEXT),
    SaleField("ProductCategory", "product_category", "product_category", TEXT),
    SaleField(
        "DiscountApplied(%)", "discount_applied_pct", "discount_applied_pct", DISCOUNT
    ),
    SaleField("TotalAmount", "total_amount", "total_amount", AMOUNT),
)
SALE_COLUMNS = {sale_field.column: sale_field.kind for sale_field in SALE_FIELDS}

# What tells delivered files apart: one that is delivered anew under a known name is another.
FILE_KEY_COLUMNS = ("source_file_name", "received_at")
# The mark of a record, and the status of its file, if its bytes are not UTF-8.
UNDECODABLE = "undecodable"

# A staged sale is complete, and can become a fact, if none of these is null.
REQUIRED_FACT_COLUMNS = (
    "customer_id",
    "source_product_id",
    "quantity",
    "price",
    "transaction_date",
    "store_location",
    "product_category",
    "total_amount",
)

CSV_FILES = Table(
    "csv_files",
    {"file_name": TEXT, "received_at": TIME, "csv_text": TEXT},
    key=("file_name",),
    required=("file_name", "received_at", "csv_text"),
)

RAW_RECORDS = Table(
    "raw_transactions",
    {
        "source_file_name": TEXT,
        "record_no": BIGINT,
        "received_at": TIME,
        **{sale_field.name: TEXT for sale_field in SALE_FIELDS},
    },
    key=("source_file_name", "record_no"),
    required=("source_file_name", "record_no", "received_at"),
)

STAGING = Table(
    "stg_sales",
    {
        "row_hash": TEXT,
        **SALE_COLUMNS,
        "batch_id": TEXT,
        "loaded_at": TIME,
        "source_file_name": TEXT,
    },
    key=("row_hash",),
    required=("row_hash", "batch_id"),
    codec=SALES_CODEC,
)

STORES = Table(
    "dim_store",
    {
        "store_key": BIGINT,
        "store_name": TEXT,
        "store_location": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("store_key",),
    required=("store_key", "store_name", "store_location"),
    unique=("store_location",),
)

PRODUCTS = Table(
    "dim_product",
    {
        "product_key": BIGINT,
        "source_product_id": TEXT,
        "source_product_code": TEXT,
        "product_category": TEXT,
        "product_name": TEXT,
        "abc_quantity": TEXT,
        "abc_amount": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("product_key",),
    required=(
        "product_key",
        "source_product_id",
        "source_product_code",
        "product_category",
        "product_name",
    ),
    unique=("source_product_code",),
)

FACTS = Table(
    "fact_sales",
    {
        "sales_key": BIGINT,
        "row_hash": TEXT,
        "customer_id": BIGINT,
        "product_key": BIGINT,
        "store_key": BIGINT,
        "transaction_date": TIME,
        "sales_date": DATE,
        "payment_method": TEXT,
        "quantity": INT,
        "price": PRICE,
        "discount_applied_pct": DISCOUNT,
        "total_amount": AMOUNT,
        "batch_id": TEXT,
        "loaded_at": TIME,
    },
    key=("sales_key",),
    required=(
        "sales_key",
        "row_hash",
        "customer_id",
        "product_key",
        "store_key",
        "transaction_date",
        "sales_date",
        "quantity",
        "price",
        "total_amount",
        "batch_id",
    ),
    unique=("row_hash",),
    foreign_keys={"store_key": STORES, "product_key": PRODUCTS},
    dated_by="sales_date",
    sorted_by=("sales_date", "store_key", "product_key"),
    codec=SALES_CODEC,
)

DAILY = Table(
    "agg_sales_daily_store_product",
    {
        "sales_date": DATE,
        "store_key": BIGINT,
        "product_key": BIGINT,
        "total_revenue": REVENUE,
        "total_quantity": BIGINT,
        "total_transactions": BIGINT,
        "unique_customers": BIGINT,
        "weighted_discount_pct": WEIGHTED_DISCOUNT,
        "calculated_at": TIME,
    },
    key=("sales_date", "store_key", "product_key"),
    required=(
        "sales_date",
        "store_key",
        "product_key",
        "total_revenue",
        "total_quantity",
        "total_transactions",
        "unique_customers",
    ),
    foreign_keys={"store_key": STORES, "product_key": PRODUCTS},
    dated_by="sales_date",
    sorted_by=("sales_date", "store_key", "product_key"),
)

LIKE_FOR_LIKE = Table(
    "dim_lfl_store",
    {
        "year": INT,
        "month": INT,
        "store_key": BIGINT,
        "is_lfl": BOOLEAN,
        "current_store_days": INT,
        "previous_store_days": INT,
        "calculated_at": TIME,
    },
    key=("year", "month", "store_key"),
    required=("year", "month", "store_key", "is_lfl"),
    foreign_keys={"store_key": STORES},
    dated_by="make_date(year, month, 1)",
    sorted_by=("store_key",),
)

# The other two warehouse tables can be derived from these.
LOADED_TABLES = (STAGING, STORES, PRODUCTS, FACTS)
WAREHOUSE_TABLES = (*LOADED_TABLES, DAILY, LIKE_FOR_LIKE)

# The tables below account for what the loads did not take, and why.

QUARANTINE = Table(
    "quarantined_records",
    {
        **RAW_RECORDS.columns,
        "field_name": TEXT,
        "raw_value": TEXT,
        "reason": TEXT,
        "faulty_fields": INT,
        "batch_id": TEXT,
    },
    key=("source_file_name", "received_at", "record_no"),
    required=("field_name", "reason"),
)

FILE_LOADS = Table(
    "file_loads",
    {
        "batch_id": TEXT,
        "file_name": TEXT,
        "received_at": TIME,
        "status": TEXT,
        "processed": BIGINT,
        "invalid": BIGINT,
        "inserted": BIGINT,
        "skipped": BIGINT,
        "reason": TEXT,
    },
    key=("file_name", "received_at"),
)

PRODUCT_ISSUES = Table(
    "product_issues",
    {
        "source_product_id": TEXT,
        "product_category": TEXT,
        "issue": TEXT,
        "staged_rows": BIGINT,
    },
    key=("source_product_id", "product_category"),
)

INCOMPLETE_SALES = Table(
    "incomplete_sales", {**STAGING.columns, "reason": TEXT}, STAGING.key
)

UNMATCHED_SALES = Table(
    "unmatched_sales",
    {**STAGING.columns, "reason": TEXT, "waited_for": TEXT},
    STAGING.key,
)

# The locations of stores that were merged into another, each with that store's key.
STORE_ALIASES = Table(
    "store_aliases",
    {"store_location": TEXT, "store_key": BIGINT},
    key=("store_location",),
)

ACCOUNTING_TABLES = (
    QUARANTINE,
    FILE_LOADS,
    PRODUCT_ISSUES,
    INCOMPLETE_SALES,
    UNMATCHED_SALES,
    STORE_ALIASES,
)

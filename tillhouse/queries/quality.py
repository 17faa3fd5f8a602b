"""Data quality reports. Those with a `strict` mode can fail a run by raising `FailedCheck`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tillhouse.functions.naming import product_code
from tillhouse.operators import quality
from tillhouse.operators.dimensions import (
    find_code_collisions,
    get_staged_product_pairs,
)
from tillhouse.reports.loads import batch_freshness, aggregation_stats
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.tables import (
    CSV_FILES,
    FACTS,
    LOADED_TABLES,
    REQUIRED_FACT_COLUMNS,
    PRODUCTS,
    RAW_RECORDS,
    STAGING,
    STORES,
)


def dq_not_null(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report nulls and empty strings per column. Required fact columns also apply to staging."""
    report = quality.union_reports(
        quality.check_nulls(
            read_table(spark, folder, table),
            table.name,
            table.required + (REQUIRED_FACT_COLUMNS if table is STAGING else ()),
        )
        for table in LOADED_TABLES
    )
    if strict:
        quality.enforce_checks(report)
    return report


def dq_unique_keys(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report duplicates in declared keys (enforced by `strict`) and in columns assumed unique."""

    def check_key(table, key_name, *key_columns) -> DataFrame:
        return quality.check_uniqueness(
            read_table(spark, folder, table), f"{table.name}.{key_name}", key_columns
        )

    declared_key_report = quality.union_reports(
        check_key(table, column, column)
        for table in LOADED_TABLES
        for column in table.key + table.unique
    )
    if strict:
        quality.enforce_checks(declared_key_report)
    assumed_key_reports = (
        # Compare files by hash to avoid shuffling their full contents.
        check_key(CSV_FILES, "csv_text", sha2("csv_text", 256)),
        check_key(STORES, "store_name", "store_name"),
        check_key(RAW_RECORDS, "record", *RAW_RECORDS.key),
    )
    return quality.union_reports((declared_key_report, *assumed_key_reports))


def dq_foreign_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report fact and staging rows with no matching store or product, and their total amount."""
    staged, stores, products, facts = read_tables(spark, folder, *LOADED_TABLES)
    staged = staged.withColumn("source_product_code", product_code())
    checks = (
        (facts, "fact_store", "store_key", stores),
        (facts, "fact_product", "product_key", products),
        (staged, "staged_store", "store_location", stores),
        (staged, "staged_product", "source_product_code", products),
    )
    report = quality.union_reports(
        quality.check_referential_integrity(*check, "total_amount") for check in checks
    )
    if strict:
        quality.enforce_checks(report)
    return report


def dq_type_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Report values that would overflow their declared type or lose decimal places when cast."""
    records, products = read_tables(spark, folder, RAW_RECORDS, PRODUCTS)
    return quality.check_numeric_widths(records).unionByName(
        quality.check_class_widths(products)
    )


def dq_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Report out-of-range quantities, prices, discounts, totals and dates per staged batch."""
    return quality.check_value_ranges(read_table(spark, folder, STAGING))


def dq_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales that were loaded more than once with different row hashes."""
    return quality.find_near_duplicates(read_table(spark, folder, FACTS))


def dq_product_code_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct (product ID, category) pairs that collide on the same product code."""
    staged, products = read_tables(spark, folder, STAGING, PRODUCTS)
    return find_code_collisions(get_staged_product_pairs(staged), products)


def reconcile_staging_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging with the fact table row by row and aggregate the results per batch."""
    return quality.reconcile(*read_tables(spark, folder, STAGING, FACTS))


def dq_table_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether sales are dense enough for useful daily aggregates and store comparisons."""
    return aggregation_stats(read_table(spark, folder, FACTS))


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's size, ingestion lag and time since the previous batch."""
    return batch_freshness(read_table(spark, folder, FACTS))

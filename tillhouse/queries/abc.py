"""ABC classification updates and related reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.summaries import refresh_daily, update_classes
from tillhouse.queries.inputs import RUN_TIME, create_scratch_warehouse
from tillhouse.reports import abc as reports
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.tables import FACTS, PRODUCTS


def abc_class_update(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products from the stored daily aggregate and update those whose classes changed."""
    warehouse = create_scratch_warehouse(spark, folder, FACTS, PRODUCTS)
    warehouse.apply(refresh_daily, RUN_TIME)
    return warehouse.apply(update_classes, RUN_TIME).select(
        "product_key",
        "source_product_code",
        "abc_amount",
        "abc_quantity",
        "updated_at",
        "changed",
    )


def abc_cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product Pareto curves by revenue and by transaction count."""
    return reports.compute_cumulative_shares(read_table(spark, folder, FACTS))


def abc_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by units sold and flag differences from their transaction-based class."""
    return reports.compare_unit_and_transaction_classes(
        read_table(spark, folder, FACTS)
    )


def abc_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category by the nine combinations of revenue and transaction class."""
    return reports.build_class_matrix(*read_tables(spark, folder, FACTS, PRODUCTS))


def abc_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products within each store and include the chain-wide class for comparison."""
    return reports.classify_products_per_store(read_table(spark, folder, FACTS))


def abc_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer an ABC class by revenue."""
    return reports.classify_customers(read_table(spark, folder, FACTS))


def abc_class_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's revenue class history as validity intervals."""
    return reports.build_class_history(read_table(spark, folder, FACTS))


def abc_xyz(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by revenue (ABC) and monthly demand variability (XYZ)."""
    return reports.classify_abc_xyz(read_table(spark, folder, FACTS))

"""Sales, store, customer and basket reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import create_scratch_warehouse
from tillhouse.reports import baskets, customers, sales, stores
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import FACTS, PRODUCTS, STORES


def sales_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized table of all sales for reporting tools, partitioned by month."""
    warehouse = create_scratch_warehouse(spark, folder)
    wide_sales = sales.build_wide_sales(
        *read_tables(spark, folder, FACTS, STORES, PRODUCTS)
    )
    warehouse.apply(Draft.overwrite, sales.WIDE_SALES, wide_sales, by_month=True)
    return warehouse.read(sales.WIDE_SALES)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the daily sales measures by month, state and category, with subtotals."""
    return sales.rollup(*read_tables(spark, folder, FACTS, STORES, PRODUCTS))


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly transactions, revenue and shares by payment method."""
    return sales.payment_mix(read_table(spark, folder, FACTS))


def discount_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and markdown cost by category and discount band."""
    return sales.discount_bands(*read_tables(spark, folder, FACTS, PRODUCTS))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products by revenue for each store and year."""
    return stores.top_products(*read_tables(spark, folder, FACTS, PRODUCTS))


def store_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, rolling and year-to-date revenue for each store."""
    return stores.rolling_revenue(read_table(spark, folder, FACTS))


def store_selling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales gaps of a week or more, which indicate store closures or feed outages."""
    return stores.find_sales_gaps(read_table(spark, folder, FACTS))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue for customer cohorts, grouped by month of first purchase."""
    return customers.compute_cohort_retention(read_table(spark, folder, FACTS))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(read_table(spark, folder, FACTS))


def product_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for product pairs that co-occur in at least three baskets."""
    return baskets.compute_pair_lift(read_table(spark, folder, FACTS))

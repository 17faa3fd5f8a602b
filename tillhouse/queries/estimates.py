"""Approximate reports for cases where an exact result does not justify the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.upsert import upsert
from tillhouse.queries.inputs import create_scratch_warehouse
from tillhouse.reports import estimates
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.tables import FACTS, PRODUCTS


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct customers per store and chain-wide."""
    return estimates.estimate_monthly_customers(read_table(spark, folder, FACTS))


def approx_rolling_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per product and month, then estimate rolling 12-month distinct customers."""
    warehouse = create_scratch_warehouse(spark, folder)
    sketches = estimates.build_customer_sketches(
        read_table(spark, folder, FACTS), "product_key"
    )
    warehouse.apply(upsert, estimates.CUSTOMER_SKETCHES, sketches)
    return estimates.estimate_trailing_year_customers(
        warehouse.read(estimates.CUSTOMER_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and year."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, folder, FACTS, PRODUCTS)
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: stores, products and customers with at least 1% of the fact rows."""
    return estimates.find_heavy_hitters(read_table(spark, folder, FACTS))


def approx_abc_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to customers using estimated revenue cutoffs."""
    return estimates.classify_customers_by_cutoff(read_table(spark, folder, FACTS))

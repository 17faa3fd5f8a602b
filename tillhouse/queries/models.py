"""Iterative and machine learning analyses. Predictions use past cutoff dates for backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import prices, sales_index, segments
from tillhouse.models.demand import weekly_forecast
from tillhouse.models.duplicate_stores import cluster_duplicate_stores
from tillhouse.models.recommendations import recommend
from tillhouse.models.returning_customers import return_probabilities
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.tables import FACTS, PRODUCTS, STORES

FORECAST_CUTOFF_DATE = date(2024, 9, 30)
RETURN_PREDICTION_CUTOFF_DATE = date(2024, 9, 1)
RECOMMENDATION_CUTOFF_DATE = date(2024, 6, 1)


def store_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate stores by fuzzy matching their addresses."""
    return cluster_duplicate_stores(read_table(spark, folder, STORES))


def same_store_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monthly sales index adjusted for store openings and closures."""
    return sales_index.fit_same_store_index(read_table(spark, folder, FACTS))


def price_outlier_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely price entry errors using iterative sigma clipping."""
    return prices.find_price_outliers(read_table(spark, folder, FACTS))


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the extra units per sale for each percentage point of discount, by category."""
    return prices.fit_discount_response(*read_tables(spark, folder, FACTS, PRODUCTS))


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each active store's weekly transactions eight weeks ahead, alongside actuals."""
    return weekly_forecast(read_table(spark, folder, FACTS), FORECAST_CUTOFF_DATE)


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into four segments by category mix."""
    return segments.segment_stores(*read_tables(spark, folder, FACTS, PRODUCTS))


def customer_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's 90-day repurchase probability, alongside the actual outcome."""
    return return_probabilities(
        read_table(spark, folder, FACTS), RETURN_PREDICTION_CUTOFF_DATE
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten previously unpurchased products per customer and flag those bought later."""
    return recommend(read_table(spark, folder, FACTS), RECOMMENDATION_CUTOFF_DATE)

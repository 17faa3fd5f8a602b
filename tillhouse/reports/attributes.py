"""Dimension lookups that enrich rows with the store's state or the product's category.

Rows with no matching dimension key are kept, with a null attribute.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.naming import extract_state
from tillhouse.operators.joins import join_lookup

FACT_KEY = ("sales_key",)


def get_store_states(stores: DataFrame) -> DataFrame:
    """Return a lookup from `store_key` to `state`."""
    return stores.select("store_key", extract_state("store_location").alias("state"))


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return a lookup from `product_key` to `product_category`."""
    return products.select("product_key", "product_category")


def add_state(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `state` to the facts, which may be heavily skewed on `store_key`."""
    return join_lookup(
        facts, get_store_states(stores), ["store_key"], spread_by=FACT_KEY
    )


def add_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_category` to the facts, which may be heavily skewed on `product_key`."""
    return join_lookup(
        facts, get_product_categories(products), ["product_key"], spread_by=FACT_KEY
    )

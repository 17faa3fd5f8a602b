"""Upsert staged locations and products into the dimensions, keeping surrogate keys stable."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillhouse.functions.dates import at
from tillhouse.functions.naming import product_code, product_name, store_name
from tillhouse.operators.ordering import add_row_numbers

PRODUCT_NATURAL_KEY = ("source_product_id", "product_category")


def merge_stores(
    stores_df: DataFrame, staged_df: DataFrame, last_key: int, now: datetime
) -> DataFrame:
    """Return the store dimension rows to insert or update for the staged locations.

    Existing locations only get a new `updated_at`. A new location is named after its rank among
    all staged locations, in byte order, and gets the surrogate key `last_key + rank`.
    """
    locations_df = staged_df.select("store_location").dropna().distinct()
    ranked_df = add_row_numbers(locations_df, "rank", order=["store_location"])
    rank = col("rank")
    is_new = col("store_key").isNull()
    return stores_df.join(ranked_df, "store_location", "right").select(
        "store_location",
        coalesce("store_key", rank + last_key).alias("store_key"),
        coalesce("store_name", store_name(rank)).alias("store_name"),
        when(is_new, at(now)).otherwise(col("created_at")).alias("created_at"),
        at(now).alias("updated_at"),
    )


def get_staged_product_pairs(staged_df: DataFrame) -> DataFrame:
    """Return the distinct (product ID, category) pairs with their code and `staged_rows` count."""
    return (
        staged_df.groupBy(*PRODUCT_NATURAL_KEY)
        .agg(count("*").alias("staged_rows"))
        .withColumn("source_product_code", product_code())
    )


def merge_products(
    products_df: DataFrame, pairs_df: DataFrame, last_key: int, now: datetime
) -> DataFrame:
    """Upsert the output of `get_staged_product_pairs` and return the full product dimension.

    Existing codes only get a new `updated_at`. New codes get surrogate keys after `last_key` in
    byte order. If several pairs share a new code, the one with the lowest ID supplies the
    product's attributes.
    """
    code_col = "source_product_code"
    codes_df = (
        pairs_df.dropna(subset=code_col)
        .groupBy(code_col)
        .agg(F.min(struct(*PRODUCT_NATURAL_KEY)).alias("pair"))
    )
    updated_at = when(col("pair").isNull(), col("updated_at")).otherwise(at(now))
    existing_df = products_df.join(codes_df, code_col, "left").withColumn(
        "updated_at", updated_at
    )
    new_codes_df = add_row_numbers(
        codes_df.join(products_df, code_col, "left_anti"), "number", order=[code_col]
    )
    inserts_df = new_codes_df.select(
        code_col, "pair.*", (col("number") + last_key).alias("product_key")
    )
    inserts_df = inserts_df.withColumns(
        {"product_name": product_name(), "created_at": at(now), "updated_at": at(now)}
    )
    return existing_df.drop("pair").unionByName(inserts_df, allowMissingColumns=True)


def find_code_collisions(pairs_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return staged or existing pairs whose product codes collide, e.g. (A-B, C) and (A, B-C)."""
    staged_df = pairs_df.select(
        *PRODUCT_NATURAL_KEY, "staged_rows", lit(False).alias("in_dimension")
    )
    existing_df = products_df.select(
        *PRODUCT_NATURAL_KEY,
        lit(0).alias("staged_rows"),
        lit(True).alias("in_dimension"),
    )
    # A code has at most one pair per hyphen, so the window partitions are tiny.
    code_window = Window.partitionBy("source_product_code")
    return (
        staged_df.unionByName(existing_df)
        .dropna(subset=PRODUCT_NATURAL_KEY)
        .groupBy(*PRODUCT_NATURAL_KEY, product_code().alias("source_product_code"))
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.max("in_dimension").alias("in_dimension"),
        )
        .withColumn("pair_count", count("*").over(code_window))
        .filter(col("pair_count") > 1)
        .select(
            *PRODUCT_NATURAL_KEY,
            "source_product_code",
            "pair_count",
            "staged_rows",
            "in_dimension",
        )
    )


def find_product_issues(pairs_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return pairs with an incomplete natural key or a code collision, labeled by issue."""
    incomplete_df = pairs_df.filter(col("source_product_code").isNull()).select(
        *PRODUCT_NATURAL_KEY,
        when(col("product_category").isNull(), "no_category")
        .otherwise("no_id")
        .alias("issue"),
        "staged_rows",
    )
    collisions_df = find_code_collisions(pairs_df, products_df).withColumn(
        "issue", lit("shared_code")
    )
    return incomplete_df.unionByName(collisions_df.select(*incomplete_df.columns))

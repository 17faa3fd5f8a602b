"""Recommend products that a customer has not purchased yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import add_running_totals
from tillhouse.sources.scratch import checkpoint

# Weight of the chain-wide prior in each store's ranking, as a pseudo-count of sales.
CHAIN_WEIGHT = 300
PURCHASE_KEYS = ["customer_id", "product_key"]


def recommend(facts: DataFrame, cut_off: date, count: int = 10) -> DataFrame:
    """Recommend the best sellers at each customer's primary store, excluding past purchases.

    The primary store is where the customer made the most purchases. Store rankings are shrunk
    towards the chain-wide ranking, so they cover every product and are more stable for small
    stores. A customer who has bought n products needs only the top n + `count` candidates, which
    keeps the cost proportional to the number of purchases.

    Training uses only facts before `cut_off`. `hit` indicates whether the product was bought later.
    """
    is_before_cut_off = col("sales_date") < cut_off
    purchase_counts = checkpoint(
        facts.filter(is_before_cut_off).groupBy("store_key", *PURCHASE_KEYS).count()
    )
    past_purchases = purchase_counts.select(*PURCHASE_KEYS).distinct()
    customers = checkpoint(
        _find_primary_stores(purchase_counts).join(
            past_purchases.groupBy("customer_id").agg(
                (F.count("*") + count).alias("depth")
            ),
            "customer_id",
        )
    )
    candidates = join_lookup(
        _explode_positions(customers),
        _rank_store_products(purchase_counts, customers),
        ["store_key", "position"],
        spread_by=["customer_id"],
        how="inner",
    )
    future_purchases = (
        facts.filter(~is_before_cut_off)
        .select(*PURCHASE_KEYS)
        .distinct()
        .withColumn("hit", lit(True))
    )
    list_rank = row_number().over(Window.partitionBy("customer_id").orderBy("position"))
    return (
        candidates.join(past_purchases, PURCHASE_KEYS, "left_anti")
        .join(future_purchases, PURCHASE_KEYS, "left")
        .select("customer_id", list_rank.alias("list_rank"), "product_key", "hit")
        .filter(col("list_rank") <= count)
        .fillna(False, ["hit"])
    )


def _find_primary_stores(purchase_counts: DataFrame) -> DataFrame:
    sort_key = struct(-col("sales"), "store_key")
    return (
        purchase_counts.groupBy("customer_id", "store_key")
        .agg(F.sum("count").alias("sales"))
        .groupBy("customer_id")
        .agg(min_by("store_key", sort_key).alias("store_key"))
    )


def _rank_store_products(purchase_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each store's products (`position`), covering the maximum `depth` its customers need.

    A product the store never sold can rank within that depth only if it also does so chain-wide.
    """
    chain_sales = purchase_counts.groupBy("product_key").agg(
        F.sum("count").alias("sales")
    )
    chain_ranking = checkpoint(
        add_running_totals(chain_sales, "sales", [-col("sales"), "product_key"]).select(
            "product_key",
            col("rank").alias("position"),
            (CHAIN_WEIGHT * col("sales") / col("grand_total")).alias("prior"),
        )
    )
    depths = customers.groupBy("store_key").agg(F.max("depth").alias("depth"))
    chain_candidates = join_lookup(
        _explode_positions(depths),
        chain_ranking,
        ["position"],
        spread_by=["store_key"],
        how="inner",
    )
    candidates = (
        purchase_counts.unionByName(
            chain_candidates.select("store_key", "product_key"),
            allowMissingColumns=True,
        )
        .groupBy("store_key", "product_key")
        .agg(sum_or_zero("count").alias("sales"))
    )
    scored = join_lookup(
        candidates,
        chain_ranking.drop("position"),
        ["product_key"],
        spread_by=["store_key"],
    )
    sort_keys = [-(col("sales") + col("prior")), "product_key"]
    ranked = add_running_totals(scored, "sales", sort_keys, within=["store_key"])
    return ranked.select("store_key", col("rank").alias("position"), "product_key")


def _explode_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("position", explode(sequence(lit(1), "depth"))).drop("depth")

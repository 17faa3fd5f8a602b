"""Market basket analysis: products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    write_scratch_table,
)

BASKET_KEYS = ["customer_id", "store_key", "sales_date"]
PRODUCTS_PER_SALT_BUCKET = 128
MASK_BITS = 62


def compute_pair_lift(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return confidence and lift for product pairs that co-occur in at least `min_baskets` baskets.

    A basket is one customer's purchases in one store on one day. All baskets are counted, without
    collecting any into a single task or letting large ones dominate the runtime:

    - Products in fewer than `min_baskets` baskets cannot qualify and are pruned before pairing.
    - The `min_baskets - 1` largest baskets are never expanded into pairs. A qualifying pair must
      also occur in another basket, so their contribution is recovered from its products' bitmasks.
    - Other large baskets are salted to distribute the self-join across tasks. Pairs are
      aggregated map-side, so only counts are shuffled.
    """
    purchases = (
        facts.filter(col("quantity") > 0).select(*BASKET_KEYS, "product_key").distinct()
    )
    items = write_scratch_table(purchases, "basket-items")
    baskets, metrics = checkpoint_with_metrics(
        items.groupBy(*BASKET_KEYS).agg(count("*").alias("size")), count=count("*")
    )
    items = _flag_largest_baskets(items, baskets, min(min_baskets - 1, MASK_BITS))
    frequent_products = checkpoint(
        items.groupBy("product_key")
        .agg(count("*").alias("baskets"), bit_or("flag").alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    pairs = _count_pairs(items.filter(col("flag") == 0), baskets, frequent_products)
    for side in "ab":
        product_stats = frequent_products.toDF(
            f"product_{side}", f"baskets_{side}", f"mask_{side}"
        )
        pairs = pairs.join(product_stats, f"product_{side}")

    support_count = col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    confidence = safe_divide(support_count, col("baskets_a"))
    return pairs.filter(support_count >= min_baskets).select(
        "product_a",
        "product_b",
        support_count.alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * metrics["count"] / col("baskets_b")).alias("lift"),
    )


def _flag_largest_baskets(
    items: DataFrame, baskets: DataFrame, top_n: int
) -> DataFrame:
    """Add a `flag` column with a unique bit set for each of the `top_n` largest baskets, else 0."""
    flag = lit(0).cast("bigint")
    for bit, basket in enumerate(
        baskets.orderBy(desc("size"), *BASKET_KEYS).take(top_n)
    ):
        key = struct(*(lit(basket[name]).alias(name) for name in BASKET_KEYS))
        flag = when(struct(*BASKET_KEYS) == key, 1 << bit).otherwise(flag)
    return items.withColumn("flag", flag)


def _count_pairs(
    items: DataFrame, baskets: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    """Count the baskets in `items` that contain each pair of `frequent_products`."""
    frequent_keys = frequent_products.select("product_key")
    multi_item_baskets = baskets.filter(col("size") > 1)
    items = join_lookup(
        items, frequent_keys, ["product_key"], spread_by=BASKET_KEYS, how="left_semi"
    )
    items = checkpoint(
        join_lookup(
            items,
            multi_item_baskets,
            BASKET_KEYS,
            spread_by=["product_key"],
            how="inner",
        )
    )
    product_key = col("product_key")
    num_buckets = ceil(col("size") / PRODUCTS_PER_SALT_BUCKET)
    salt = pmod(xxhash64(product_key), num_buckets)
    all_salts = sequence(lit(0), num_buckets - 1)
    salted_items = items.select(
        *BASKET_KEYS, salt.alias("lane"), product_key.alias("product_a")
    )
    replicated_items = items.select(
        *BASKET_KEYS, explode(all_salts).alias("lane"), product_key.alias("product_b")
    )
    return (
        salted_items.hint("shuffle_hash")
        .join(replicated_items, [*BASKET_KEYS, "lane"])
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .count()
    )

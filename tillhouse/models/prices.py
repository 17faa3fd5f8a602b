"""Detect price entry errors and estimate the effect of discounts on quantity sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    when,
)

from tillhouse.functions.dates import sales_year
from tillhouse.operators.joins import join_lookup
from tillhouse.reports.attributes import FACT_KEY, add_category
from tillhouse.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    write_scratch_table,
)
from tillhouse.tables import PRICE, REVENUE

GROUP_KEYS = ["product_key", "year"]
# Prevents floating-point error from flagging a price that is exactly on the threshold.
TIE_MARGIN = 1 + 1e-12


def find_price_outliers(
    facts: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Find price outliers within each product and year using iterative sigma clipping.

    Each iteration removes prices more than `num_stddevs` sample standard deviations from the mean
    of the remaining prices, so a large outlier cannot mask a smaller one. Iterations run on counts
    per distinct price, and groups with no new outliers are excluded from later iterations.
    """
    sales = facts.select("sales_key", "product_key", sales_year(), "price")
    price_counts = checkpoint(sales.groupBy(*GROUP_KEYS, "price").count())
    outliers = None
    for iteration in range(1, max_iterations + 1):
        distance = F.abs((col("price") - col("anchor")).cast("double") - col("offset"))
        flagged, metrics = checkpoint_with_metrics(
            join_lookup(
                price_counts,
                _compute_price_stats(price_counts),
                GROUP_KEYS,
                spread_by=["price"],
                how="inner",
            ).withColumn(
                "is_out", distance > num_stddevs * TIE_MARGIN * col("deviation")
            ),
            out=count_if("is_out"),
        )
        new_outliers = flagged.filter("is_out").select(
            *GROUP_KEYS,
            "price",
            lit(iteration).alias("round_no"),
            (col("anchor") + col("offset")).alias("mean_price"),
        )
        outliers = (
            new_outliers if outliers is None else outliers.unionByName(new_outliers)
        )
        if not metrics["out"]:
            break
        inliers = flagged.filter(~col("is_out"))
        changed_groups = new_outliers.select(*GROUP_KEYS).distinct()
        inliers = join_lookup(
            inliers, changed_groups, GROUP_KEYS, spread_by=["price"], how="left_semi"
        )
        price_counts = inliers.select(*price_counts.columns)
    outliers = write_scratch_table(outliers, "outliers")
    return join_lookup(
        sales, outliers, [*GROUP_KEYS, "price"], spread_by=FACT_KEY, how="inner"
    ).select("sales_key", "product_key", "price", "round_no", "mean_price")


def _compute_price_stats(price_counts: DataFrame) -> DataFrame:
    """Compute the mean (`anchor + offset`) and standard `deviation` of groups whose prices vary.

    Sums use exact decimals and are centred before casting to double. This avoids catastrophic
    cancellation and makes the result independent of row order.
    """
    count = col("count").cast("decimal(12,0)")
    price = col("price")
    sums = (
        price_counts.groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("prices"),
            F.sum("count").alias("count"),
            F.sum(count * price).cast(REVENUE).alias("sum"),
            F.sum(count * (price * price)).alias("squares"),
        )
        .filter(col("prices") > 1)
        .withColumn("anchor", (col("sum") / count).cast(PRICE))
    )
    anchor = col("anchor")
    remainder = (col("sum") - count * anchor).cast(PRICE)
    decimal_type = "decimal(36,8)"
    anchor_squares = (anchor * col("sum")).cast(decimal_type) + anchor * remainder
    centred_squares = col("squares").cast(decimal_type) - anchor_squares
    offset = remainder.cast("double") / col("count")
    variance = (centred_squares.cast("double") - offset * remainder) / (
        col("count") - 1
    )
    return sums.select(
        *GROUP_KEYS, anchor, offset.alias("offset"), sqrt(variance).alias("deviation")
    )


def fit_discount_response(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a linear regression of units per sale on discount percentage for each category.

    Excludes returns, free items and sales with a null or out-of-range discount.
    """
    quantity = col("quantity")
    discount = col("discount_applied_pct")
    sales = facts.filter((quantity > 0) & (discount >= 0) & (discount < 100))
    discount_varies = F.min(discount) < F.max(discount)
    quantity_is_constant = F.min(quantity) == F.max(quantity)
    intercept = regr_intercept(quantity, discount)
    estimates = {
        "intercept": when(quantity_is_constant, F.min(quantity)).otherwise(intercept),
        "slope": when(quantity_is_constant, 0).otherwise(
            regr_slope(quantity, discount)
        ),
        "r_squared": when(~quantity_is_constant, regr_r2(quantity, discount)),
    }
    return (
        add_category(sales, products)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("observations"),
            *(
                when(discount_varies, estimate).alias(name)
                for name, estimate in estimates.items()
            ),
        )
    )

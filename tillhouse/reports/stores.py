"""Per-store reports. Facts are pre-aggregated to keep window partitions small for busy stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    first,
    isnotnull,
    lead,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from tillhouse.functions.dates import sales_year
from tillhouse.functions.measures import revenue, safe_divide
from tillhouse.operators.joins import join_lookup
from tillhouse.tables import DATE, REVENUE

TRAILING_DAYS = (7, 28)
DAYS_IN_52_WEEKS = 364


def top_products(facts: DataFrame, products: DataFrame, count: int = 3) -> DataFrame:
    """Return the top products by revenue per store and year, with their share of store revenue.

    The store total is ranked as an extra row ahead of its products. Lower-ranked rows are then not
    needed to compute shares, so each task can apply the top-N limit before the shuffle.
    """
    store_year_key = ["store_key", "year"]
    rank_window = Window.partitionBy(*store_year_key).orderBy(
        isnotnull("product_key"), desc("revenue"), "product_key"
    )
    top_ranked = (
        facts.select("*", sales_year())
        .groupingSets(
            [store_year_key, [*store_year_key, "product_key"]],
            *store_year_key,
            "product_key",
        )
        .agg(revenue().alias("revenue"), F.sum("quantity").alias("units"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count + 1)
        .withColumn("revenue_rank", col("place") - 1)
        .withColumn("of_store", first("revenue").over(rank_window))
        .filter(col("revenue_rank") > 0)
    )
    product_names = products.select("product_key", "product_name")
    revenue_share = when(
        col("of_store") > 0, safe_divide(col("revenue"), col("of_store"))
    )
    return join_lookup(
        top_ranked,
        product_names,
        ["product_key"],
        spread_by=store_year_key,
        typical_rows=facts,
    ).select(
        *store_year_key,
        "revenue_rank",
        "product_key",
        "product_name",
        "revenue",
        "units",
        revenue_share.alias("revenue_share"),
    )


def rolling_revenue(facts: DataFrame) -> DataFrame:
    """Compute daily, trailing and year-to-date revenue per store, plus revenue 52 weeks earlier."""
    store_window = Window.partitionBy("store_key").orderBy("day")
    frames = {
        f"revenue_{days}d": store_window.rangeBetween(1 - days, 0)
        for days in TRAILING_DAYS
    }
    frames["revenue_ytd"] = Window.partitionBy("store_key", year("sales_date")).orderBy(
        "day"
    )
    frames["revenue_364d_ago"] = store_window.rangeBetween(
        -DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS
    )
    return (
        facts.groupBy("store_key", "sales_date")
        .agg(revenue().alias("revenue"))
        .withColumn("day", unix_date("sales_date"))
        .withColumns(
            {name: F.sum("revenue").over(frames[name]).cast(REVENUE) for name in frames}
        )
        .drop("day")
    )


def find_sales_gaps(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` consecutive days without sales after a store's first sale.

    A gap that extends to the latest sales date across all stores is flagged as `ongoing`.
    """
    max_sales_date = lit(facts.agg(F.max("sales_date")).first()[0]).cast(DATE)
    next_sale = lead("sales_date").over(
        Window.partitionBy("store_key").orderBy("sales_date")
    )
    gap_end = coalesce(date_sub("next_sale", 1), max_sales_date)
    return (
        facts.select("store_key", "sales_date")
        .distinct()
        .withColumn("next_sale", next_sale)
        .select(
            "store_key",
            date_add("sales_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "sales_date").alias("gap_days"),
            col("next_sale").isNull().alias("ongoing"),
        )
        .filter(col("gap_days") >= min_days)
    )

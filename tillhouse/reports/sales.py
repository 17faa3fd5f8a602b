"""Sales by month, state, category, payment method and discount, plus a denormalized table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    month,
    nullif,
    when,
    year,
)

from tillhouse.functions.dates import sales_month
from tillhouse.functions.measures import revenue, sales_measures, safe_divide
from tillhouse.functions.naming import extract_state
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.like_for_like import compare_all_years, is_like_for_like
from tillhouse.reports.attributes import (
    FACT_KEY,
    get_product_categories,
    add_category,
    add_state,
)
from tillhouse.tables import AMOUNT, BIGINT, BOOLEAN, DATE, INT, TEXT, Table

# Inclusive upper bound of each discount band, in percent.
DISCOUNT_BANDS = {"none": 0, "low": 10, "medium": 20, "high": 100}
LIST_REVENUE_TYPE = "decimal(32,4)"

WIDE_SALES = Table(
    "sales_wide",
    {
        "sales_key": BIGINT,
        "sales_date": DATE,
        "customer_id": BIGINT,
        "store_name": TEXT,
        "state": TEXT,
        "product_name": TEXT,
        "product_category": TEXT,
        "quantity": INT,
        "total_amount": AMOUNT,
        "is_lfl": BOOLEAN,
    },
    key=("sales_key",),
    required=("sales_key", "is_lfl"),
    dated_by="sales_date",
    sorted_by=("sales_date",),
)


def build_wide_sales(
    facts: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Every fact once, with its store, its product and its store month's like-for-like flag."""
    store_month_key = ["store_key", "year", "month"]
    lfl_months = compare_all_years(facts).filter(is_like_for_like())
    state = extract_state("store_location").alias("state")
    lookups = (
        (
            lfl_months.select(*store_month_key, lit(True).alias("is_lfl")),
            store_month_key,
        ),
        (stores.select("store_key", "store_name", state), ["store_key"]),
        (
            products.select("product_key", "product_name", "product_category"),
            ["product_key"],
        ),
    )
    facts_with_month = facts.withColumns(
        {"year": year("sales_date"), "month": month("sales_date")}
    )
    sales = facts_with_month
    for lookup, join_key in lookups:
        sales = join_lookup(
            sales, lookup, join_key, spread_by=FACT_KEY, typical_rows=facts_with_month
        )
    return sales.select(*WIDE_SALES.columns).fillna(False, ["is_lfl"])


def rollup(facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up the daily sales measures by month, state and category, with subtotals.

    `depth` is the number of dimensions a row is grouped by. It distinguishes a subtotal from a
    group whose state or category is null.
    """
    levels = ("sales_month", "state", "product_category")
    enriched = add_category(add_state(facts, stores), products).select(
        "*", sales_month()
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals = enriched.rollup(*levels).agg(depth, *sales_measures())
    return totals.select("depth", *totals.drop("depth").columns)


def payment_mix(facts: DataFrame) -> DataFrame:
    """Compute monthly sales and shares per payment method, treating empty methods as null."""

    def compute_monthly_share(measure: str) -> Column:
        return safe_divide(
            col(measure), F.sum(measure).over(Window.partitionBy("sales_month"))
        )

    method = nullif("payment_method", lit("")).alias("payment_method")
    return (
        facts.groupBy(sales_month(), method)
        .agg(
            count("*").alias("transactions"),
            revenue().alias("revenue"),
            count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("transaction_share", compute_monthly_share("transactions"))
        .withColumn("revenue_share", compute_monthly_share("revenue"))
    )


def discount_bands(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute list-price revenue, actual revenue and markdown per category and discount band."""
    discount = col("discount_applied_pct")
    band = coalesce(
        when(discount.isNull(), "unknown"),
        *(
            when(discount.between(0, max_pct), name)
            for name, max_pct in DISCOUNT_BANDS.items()
        ),
        lit("invalid"),
    )
    return (
        facts.groupBy("product_key", band.alias("discount_band"))
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("price")).alias("list_revenue"),
            revenue().alias("revenue"),
        )
        .join(get_product_categories(products), "product_key", "left")
        .groupBy("product_category", "discount_band")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("units").alias("units"),
            F.sum("list_revenue").cast(LIST_REVENUE_TYPE).alias("list_revenue"),
            revenue("revenue").alias("revenue"),
        )
        .withColumn(
            "markdown", (col("list_revenue") - col("revenue")).cast(LIST_REVENUE_TYPE)
        )
    )

"""ABC analysis reports: Pareto curves and classification by store, customer and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import revenue, safe_divide
from tillhouse.operators import abc
from tillhouse.operators.joins import join_lookup
from tillhouse.reports.attributes import get_product_categories
from tillhouse.sources.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.tables import BIGINT, REVENUE

# Maximum coefficient of variation of monthly demand for each class. Higher values are class Z.
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}


def compute_cumulative_shares(facts: DataFrame) -> DataFrame:
    """Return each product's rank, running total and cumulative share by revenue and transactions."""
    measures = {"revenue": ("amount", REVENUE), "transactions": ("transaction", BIGINT)}
    curves = abc.compute_pareto_curves(
        abc.aggregate_product_totals(facts), "product_key", list(measures)
    )
    columns = []
    for measure, (prefix, data_type) in measures.items():
        curve_point = col(measure)
        columns += [
            curve_point["value"].cast(data_type).alias(measure),
            curve_point["rank"].alias(f"{prefix}_rank"),
            curve_point["running_total"].cast(data_type).alias(f"running_{measure}"),
            curve_point["cumulative_pct"].alias(f"{prefix}_pct"),
        ]
    return curves.select("product_key", *columns)


def compare_unit_and_transaction_classes(facts: DataFrame) -> DataFrame:
    """Compare each product's ABC class by units sold with its class by transaction count."""
    curves = abc.compute_pareto_curves(
        abc.aggregate_product_totals(facts), "product_key", ["units", "transactions"]
    )
    return curves.select(
        "product_key",
        col("units.value").cast(BIGINT).alias("units"),
        col("transactions.value").cast(BIGINT).alias("transactions"),
        col("units.cumulative_pct").alias("units_pct"),
        col("units.abc_class").alias("abc_units"),
        col("transactions.abc_class").alias("abc_transactions"),
    ).withColumn("differs", col("abc_units") != col("abc_transactions"))


def build_class_matrix(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product counts and sales by category, revenue class and transaction class."""
    category_revenue = F.sum("revenue").over(Window.partitionBy("product_category"))
    return (
        abc.classify_products(abc.aggregate_product_totals(facts))
        .join(get_product_categories(products), "product_key", "left")
        .groupBy("product_category", "abc_amount", "abc_quantity")
        .agg(
            count("*").alias("products"),
            revenue("revenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
        )
        .withColumn("revenue_share", safe_divide(col("revenue"), category_revenue))
    )


def classify_products_per_store(facts: DataFrame) -> DataFrame:
    """Return each product's ABC revenue class per store, along with its chain-wide class."""
    store_product_revenue = checkpoint(
        facts.groupBy("store_key", "product_key").agg(revenue().alias("revenue"))
    )
    chain_classes = abc.classify_by_revenue(
        store_product_revenue, "revenue"
    ).withColumnRenamed("abc_amount", "chain_class")
    classified = join_lookup(
        store_product_revenue, chain_classes, ["product_key"], spread_by=["store_key"]
    )
    return abc.compute_pareto_curve(
        classified, "product_key", "revenue", within=["store_key"]
    ).select(
        "store_key",
        "product_key",
        "revenue",
        "cumulative_pct",
        col("abc_class").alias("store_class"),
        "chain_class",
    )


def aggregate_customer_revenue(facts: DataFrame) -> DataFrame:
    """Return total `revenue` per customer."""
    return facts.groupBy("customer_id").agg(revenue().alias("revenue"))


def classify_customers(facts: DataFrame) -> DataFrame:
    """Return each customer's rank, cumulative share and ABC class by revenue."""
    return abc.compute_pareto_curve(
        aggregate_customer_revenue(facts), "customer_id", "revenue"
    ).select(
        "customer_id",
        "revenue",
        col("rank").alias("revenue_rank"),
        "cumulative_pct",
        col("abc_class").alias("abc_amount"),
    )


def build_class_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product ABC classes, evaluated monthly on revenue to date."""
    monthly, month_range = _aggregate_product_months(facts)
    product_window = Window.partitionBy("product_key").orderBy("month")
    forward_fill_end = coalesce(
        lead("month").over(product_window) - 1, lit(month_range.stop - 1)
    )
    cumulative_revenue = monthly.select(
        "product_key",
        F.sum("revenue").over(product_window).cast(REVENUE).alias("revenue"),
        sequence("month", forward_fill_end).alias("months"),
    ).select("product_key", "revenue", explode("months").alias("month"))
    return (
        abc.compute_pareto_curve(
            cumulative_revenue, "product_key", "revenue", within=["month"]
        )
        .withColumn("previous_class", lag("abc_class").over(product_window))
        .filter(~col("abc_class").eqNullSafe(col("previous_class")))
        .select(
            "product_key",
            month_start(col("month")).alias("valid_from"),
            lead(month_start(col("month"))).over(product_window).alias("valid_to"),
            col("abc_class").alias("abc_amount"),
            "previous_class",
        )
    )


def classify_abc_xyz(facts: DataFrame) -> DataFrame:
    """Classify products by revenue (ABC) and coefficient of variation of monthly units (XYZ).

    Months without sales count as zero. They do not affect the sums, so no gap filling is needed.
    """
    monthly, month_range = _aggregate_product_months(facts)
    units = col("units").cast("decimal(16,0)")
    totals = monthly.groupBy("product_key").agg(
        revenue("revenue").alias("revenue"),
        F.sum(units).alias("units"),
        F.sum(units * units).alias("squares"),
    )
    scaled_stddev = sqrt(
        len(month_range) * col("squares") - col("units") * col("units")
    )
    variation = when(col("units") > 0, scaled_stddev / col("units"))
    rounded_variation = F.round(variation, 6)
    class_exprs = (
        when(rounded_variation <= threshold, name)
        for name, threshold in XYZ_THRESHOLDS.items()
    )
    return abc.compute_pareto_curve(totals, "product_key", "revenue").select(
        "product_key",
        col("abc_class").alias("abc_amount"),
        safe_divide(col("units"), lit(len(month_range))).alias("mean_units"),
        variation.alias("variation"),
        coalesce(*class_exprs, lit("Z")).alias("xyz_class"),
    )


def _aggregate_product_months(facts: DataFrame) -> tuple[DataFrame, range]:
    """Return revenue and units per product and month number, and the range of months covered."""
    monthly, metrics = checkpoint_with_metrics(
        facts.groupBy("product_key", month_number("sales_date").alias("month")).agg(
            revenue().alias("revenue"), F.sum("quantity").alias("units")
        ),
        first=coalesce(F.min("month"), lit(0)),
        last=coalesce(F.max("month"), lit(0)),
    )
    return monthly, range(metrics["first"], metrics["last"] + 1)

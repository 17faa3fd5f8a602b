"""ABC classification: class A covers the first 50% of a total, B the next 20% and C the rest."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillhouse.functions.dates import at
from tillhouse.functions.measures import percentage, revenue
from tillhouse.operators.ordering import add_running_totals
from tillhouse.tables import REVENUE

# Maximum cumulative percentage (inclusive) for each class. Anything higher is class C.
CLASS_THRESHOLDS = {"A": 50, "B": 70}
DEFAULT_CLASS = "C"


def abc_class(cumulative_pct: Column) -> Column:
    """Map a cumulative percentage (including the current item) to its class. Null maps to C."""
    classes = (
        when(cumulative_pct <= threshold, name)
        for name, threshold in CLASS_THRESHOLDS.items()
    )
    return coalesce(*classes, lit(DEFAULT_CLASS))


def get_pareto_order(measure: str, key: str) -> list[Column]:
    """Return the Pareto sort order: `measure` descending, then `key` ascending to break ties."""
    return [-col(measure), col(key)]


def add_abc_classes(ranked: DataFrame) -> DataFrame:
    """Add `cumulative_pct` and `abc_class` to rows that have running and grand totals."""
    cumulative_pct = percentage(col("running_total"), col("grand_total"))
    return ranked.withColumn("cumulative_pct", cumulative_pct).withColumn(
        "abc_class", abc_class(col("cumulative_pct"))
    )


def compute_pareto_curve(
    totals: DataFrame, key: str, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank items at any scale, adding `rank`, `running_total`, `cumulative_pct` and `abc_class`."""
    return add_abc_classes(
        add_running_totals(totals, measure, get_pareto_order(measure, key), within)
    )


def compute_pareto_curves(
    totals: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Rank items by several measures in one pass.

    Returns `key` and one struct column named after each measure, containing its `value` and the
    columns added by `compute_pareto_curve`.
    """
    values = [col(measure).cast(REVENUE).alias(measure) for measure in measures]
    unpivoted = totals.unpivot(key, values, "measure", "value")
    curve_point = struct(
        "value", "rank", "running_total", "cumulative_pct", "abc_class"
    )
    return (
        compute_pareto_curve(unpivoted, key, "value", within=["measure"])
        .groupBy(key)
        .agg(
            *(
                F.max(when(col("measure") == name, curve_point)).alias(name)
                for name in measures
            )
        )
    )


def aggregate_product_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts into `revenue`, `transactions` and `units` per product."""
    return facts.groupBy("product_key").agg(
        revenue().alias("revenue"),
        count("*").alias("transactions"),
        F.sum("quantity").alias("units"),
    )


def aggregate_product_totals_from_daily(daily: DataFrame) -> DataFrame:
    """Compute the same totals as `aggregate_product_totals` from the daily aggregate."""
    return daily.groupBy("product_key").agg(
        revenue("total_revenue").alias("revenue"),
        F.sum("total_transactions").alias("transactions"),
        F.sum("total_quantity").alias("units"),
    )


def classify_products(
    totals: DataFrame, quantity_col: str = "transactions"
) -> DataFrame:
    """Classify products by revenue (`abc_amount`) and by transactions or units (`abc_quantity`)."""
    return compute_pareto_curves(
        totals, "product_key", ["revenue", quantity_col]
    ).select(
        "product_key",
        col("revenue.value").alias("revenue"),
        col(f"{quantity_col}.value").cast("bigint").alias(quantity_col),
        col("revenue.abc_class").alias("abc_amount"),
        col(f"{quantity_col}.abc_class").alias("abc_quantity"),
    )


def classify_by_revenue(
    sales: DataFrame, amount_col: str = "total_amount"
) -> DataFrame:
    """Compute `abc_amount` for each product from facts or pre-aggregated subtotals."""
    totals = sales.groupBy("product_key").agg(revenue(amount_col).alias("revenue"))
    curve = compute_pareto_curve(totals, "product_key", "revenue")
    return curve.select("product_key", col("abc_class").alias("abc_amount"))


def apply_classes(products: DataFrame, classes: DataFrame, now: datetime) -> DataFrame:
    """Update the product dimension's ABC classes. Only rows flagged as `changed` are modified."""
    class_cols = ("abc_amount", "abc_quantity")
    new_classes = classes.select("product_key", struct(*class_cols).alias("fresh"))
    has_changed = col("fresh").isNotNull() & ~col("fresh").eqNullSafe(
        struct(*class_cols)
    )
    new_values = {name: col("fresh")[name] for name in class_cols} | {
        "updated_at": at(now)
    }
    return (
        products.join(new_classes, "product_key", "left")
        .withColumn("changed", has_changed)
        .withColumns(
            {
                name: when(col("changed"), value).otherwise(col(name))
                for name, value in new_values.items()
            }
        )
        .drop("fresh")
    )

"""Monthly same-store sales index, unaffected by store openings and closures."""

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import revenue
from tillhouse.sources.scratch import checkpoint, checkpoint_with_metrics

DEFAULT_ITERATIONS = 10


def fit_same_store_index(
    facts: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Fit revenue = store level x month index using iterative proportional fitting.

    The index is normalized to a mean of 100 and uses only store-months with positive revenue.
    Stores with the same active months share a divisor, so they are pre-aggregated. Each iteration
    is then one small aggregation that passes a single value per calendar month to the next.
    """
    store_months, metrics = checkpoint_with_metrics(
        facts.groupBy("store_key", month_number("sales_date").alias("month"))
        .agg(revenue().alias("revenue"))
        .filter(col("revenue") > 0),
        first=coalesce(F.min("month"), lit(0)),
    )
    store_months = store_months.withColumn("slot", col("month") - metrics["first"])
    monthly_totals = checkpoint(
        store_months.groupBy("month", "slot").agg(
            count("*").alias("stores"), revenue("revenue").alias("revenue")
        )
    )
    store_groups = checkpoint(
        store_months.groupBy("store_key")
        .agg(
            sort_array(collect_list("slot")).alias("slots"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("slots")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )

    month_revenue = {row.slot: float(row.revenue) for row in monthly_totals.collect()}
    index = dict.fromkeys(month_revenue, 1.0)
    for _ in range(iterations):
        levels = dict(_sum_store_levels(store_groups, index).collect())
        index = {slot: month_revenue[slot] / levels[slot] for slot in levels}
    mean_index = fmean(index.values() or [1.0])
    return monthly_totals.select(
        month_start(col("month")).alias("sales_month"),
        "stores",
        "revenue",
        (100 * _build_index_array(index)[col("slot")] / mean_index).alias(
            "sales_index"
        ),
    )


def _sum_store_levels(store_groups: DataFrame, index: dict[int, float]) -> DataFrame:
    """Sum the levels of the stores that were active in each month."""
    divisor = aggregate(
        "slots", lit(0.0), lambda acc, slot: acc + _build_index_array(index)[slot]
    )
    return (
        store_groups.withColumn("level", col("revenue") / divisor)
        .select(explode("slots").alias("slot"), "level")
        .groupBy("slot")
        .sum("level")
    )


def _build_index_array(index: dict[int, float]) -> Column:
    values = (index.get(slot, 0.0) for slot in range(max(index, default=0) + 1))
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")

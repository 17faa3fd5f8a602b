"""Sales measures. Monetary values use decimals, and ratios used for classification are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    try_divide,
    try_mod,
    when,
)

from tillhouse.tables import BIGINT, PERCENTAGE, REVENUE, WEIGHTED_DISCOUNT


def revenue(amount: Column | str = "total_amount") -> Column:
    """Sum `amount` over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(REVENUE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum `column` over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide decimals, rounding half away from zero to four places. Division by zero returns null.

    Spark rounds high-precision decimal division to six places, and double rounding can cross an
    ABC class boundary. To avoid this, subtract the remainder from the numerator first so that the
    quotient is exact at five decimal places.
    """
    scaled = numerator * 10**5
    return F.round(
        try_divide(scaled - try_mod(scaled, denominator), denominator * 10**5), 4
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, exact to two decimals, or null if `total` is 0."""
    return (rounded_ratio(part.cast(REVENUE), total.cast(REVENUE)) * 100).cast(
        PERCENTAGE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is not positive."""
    return when(previous > 0, safe_divide((current - previous) * 100, previous))


def weighted_discount() -> Column:
    """Return a group's revenue-weighted average discount, or 0 if revenue is not positive.

    Null discounts count as zero, but the average is null if every discount is null.
    """
    total_revenue = F.sum("total_amount")
    weighted_sum = F.sum(col("discount_applied_pct") * col("total_amount"))
    # High-precision decimal division is slow, so skip it for single-row groups.
    single_sale_discount = when(count("*") == 1, F.max("discount_applied_pct"))
    weighted_avg = single_sale_discount.otherwise(
        rounded_ratio(weighted_sum, total_revenue)
    )
    return when(total_revenue > 0, weighted_avg).otherwise(0).cast(WEIGHTED_DISCOUNT)


def sales_measures(small_groups: bool = False) -> list[Column]:
    """Return the daily table's five aggregate expressions, usable with any grouping of facts.

    With `small_groups`, count distinct customers using `collect_set` to avoid an extra shuffle.
    """
    unique_customers = count_distinct("customer_id")
    if small_groups:
        unique_customers = size(collect_set("customer_id")).cast(BIGINT)
    return [
        revenue().alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        count("*").alias("total_transactions"),
        unique_customers.alias("unique_customers"),
        weighted_discount().alias("weighted_discount_pct"),
    ]

"""Identify like-for-like stores: those with as many selling days in a month as a year earlier.

A month's selling days are stored as a bitmask, one bit per day. Bitmasks merge with bitwise OR, so
counting distinct days needs a single pre-aggregated shuffle, rolls up from stores to states, and
fits in streaming state.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_date,
    month,
    when,
)

from tillhouse.functions.dates import day_bit
from tillhouse.functions.measures import revenue
from tillhouse.session import is_broadcastable


def get_latest_year(facts_df: DataFrame) -> int:
    """Return the latest year with a sale.

    With no facts, any year gives the same empty results, so the fallback is arbitrary.
    """
    return facts_df.agg(F.year(F.max("sales_date"))).first()[0] or date.max.year


def compare_year(
    facts_df: DataFrame, year: int, by: Sequence[str] = ("store_key",)
) -> DataFrame:
    """Compare each month of `year` with the same month of the previous year.

    Returns one row per `year`, `month` and group with sales in either period, with the day
    bitmasks `current_days` and `previous_days`, plus `current_revenue` and `previous_revenue`.
    """
    start_date, end_date = (
        make_date(*map(lit, ymd)) for ymd in ((year - 1, 1, 1), (year, 12, 31))
    )
    both_years_df = facts_df.filter(col("sales_date").between(start_date, end_date))
    return _aggregate_comparison(both_years_df.withColumn("year", lit(year)), by)


def compare_all_years(
    facts_df: DataFrame, by: Sequence[str] = ("store_key",)
) -> DataFrame:
    """Compute `compare_year` for all years at once. Also supports streaming input.

    Each sale is counted twice: as current in its own year and as previous in the next.
    """
    sales_year = F.year("sales_date")
    return _aggregate_comparison(
        facts_df.withColumn("year", explode(array(sales_year, sales_year + 1))), by
    )


def _aggregate_comparison(facts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_current = F.year("sales_date") == col("year")
    measures = []
    for period, in_period in (("current", is_current), ("previous", ~is_current)):
        measures.append(
            bit_or(when(in_period, day_bit()).otherwise(0)).alias(f"{period}_days")
        )
        measures.append(
            revenue(when(in_period, col("total_amount"))).alias(f"{period}_revenue")
        )
    return facts_df.groupBy("year", month("sales_date").alias("month"), *by).agg(
        *measures
    )


def is_like_for_like(
    current_days: Column | str = "current_days",
    previous_days: Column | str = "previous_days",
) -> Column:
    """Check whether two bitmasks have the same nonzero day count, regardless of which days."""
    current_count = bit_count(current_days)
    return coalesce(
        (current_count > 0) & (current_count == bit_count(previous_days)), lit(False)
    )


def compute_store_flags(comparison_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Rows of the like-for-like table: the compared store months that have current sales."""
    return comparison_df.filter(col("current_days") != 0).select(
        "year",
        "month",
        "store_key",
        is_like_for_like().alias("is_lfl"),
        bit_count("current_days").alias("current_store_days"),
        bit_count("previous_days").alias("previous_store_days"),
        *extra_cols,
    )


def recompute_flags(
    facts_df: DataFrame, year: int, store_months_df: DataFrame
) -> DataFrame:
    """Recompute the flags for `year`, limited to the given (`month`, `store_key`) pairs.

    A small set of pairs is broadcast to filter the facts during the scan. A large set is joined
    after aggregation, where there are no hot keys.
    """
    join_keys = ["month", "store_key"]
    if not is_broadcastable(store_months_df):
        return compute_store_flags(compare_year(facts_df, year)).join(
            store_months_df, join_keys, "left_semi"
        )
    with_month_df = facts_df.withColumn("month", month("sales_date"))
    return compute_store_flags(
        compare_year(
            with_month_df.join(broadcast(store_months_df), join_keys, "left_semi"), year
        )
    )

"""Reports built on the like-for-like rule: by state, over time, and as revenue growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    when,
)

from tillhouse.functions.measures import growth_pct, revenue
from tillhouse.operators.abc import classify_by_revenue
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.like_for_like import (
    compare_all_years,
    compare_year,
    is_like_for_like,
    get_latest_year,
    compute_store_flags,
)
from tillhouse.reports.attributes import FACT_KEY, get_store_states
from tillhouse.sources.scratch import checkpoint
from tillhouse.tables import REVENUE

PERIODS = ("current", "previous")
REVENUE_COLUMNS = ("current_revenue", "previous_revenue")


def get_state_lfl_flags(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the latest year's store LFL flags alongside the same comparison at state level.

    A state's sales days are the union of its stores' sales days. Stores without a state get null
    state day counts.
    """
    comparison = compare_year(facts, get_latest_year(facts))
    with_state = checkpoint(
        comparison.join(get_store_states(stores), "store_key", "left").drop(
            *REVENUE_COLUMNS
        )
    )
    day_masks = {period: bit_or(f"{period}_days") for period in PERIODS}
    state_columns = {
        "is_lfl_by_state": is_like_for_like(*day_masks.values()),
        **{f"{period}_state_days": bit_count(day_masks[period]) for period in PERIODS},
    }
    state_flags = with_state.groupBy("month", "state").agg(
        *(column.alias(name) for name, column in state_columns.items())
    )
    store_flags = compute_store_flags(with_state, "state")
    # Safe to broadcast: 12 months of two-letter state codes is at most 12 * (26 * 26 + 1) rows.
    return (
        store_flags.join(broadcast(state_flags), ["month", "state"], "left")
        .select(*store_flags.columns, *state_columns)
        .fillna(False, ["is_lfl_by_state"])
    )


def get_cluster_lfl_flags(facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the latest year's LFL flags, treating each `cluster_key` as a single store.

    `spellings` counts the cluster's stores with sales in that month of either year, and
    `was_lfl` indicates whether any of them is like-for-like on its own.
    """
    canonical_store_key = coalesce("cluster_key", "store_key").alias("store_key")
    merged = (
        compare_year(facts, get_latest_year(facts))
        .join(clusters, "store_key", "left")
        .groupBy("year", "month", canonical_store_key)
        .agg(
            *(bit_or(f"{period}_days").alias(f"{period}_days") for period in PERIODS),
            count("*").alias("spellings"),
            F.max(is_like_for_like()).alias("was_lfl"),
        )
    )
    return compute_store_flags(merged, "spellings", "was_lfl")


def get_store_lfl_history(facts: DataFrame) -> DataFrame:
    """The flags of every year, with `lfl_streak`: the like-for-like months in a row so far."""
    month_index = col("year") * 12 + col("month")
    store_window = Window.partitionBy("store_key").orderBy("year", "month")
    continues_streak = (
        lag(when(col("is_lfl"), month_index))
        .over(store_window)
        .eqNullSafe(month_index - 1)
    )
    streak = month_index - F.max("restart").over(store_window) + 1
    return (
        compute_store_flags(compare_all_years(facts))
        .withColumn("restart", when(~continues_streak, month_index))
        .withColumn("lfl_streak", when(col("is_lfl"), streak).otherwise(0))
        .drop("restart")
    )


def growth_by_state(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Year-over-year revenue of like-for-like stores only, per month and state."""
    return (
        compare_year(facts, get_latest_year(facts))
        .filter(is_like_for_like())
        .join(get_store_states(stores), "store_key", "left")
        .groupBy("year", "month", "state")
        .agg(count("*").alias("lfl_stores"), *_revenue_aggregates())
        .withColumn("growth_pct", _yoy_growth_pct())
    )


def revenue_bridge(facts: DataFrame) -> DataFrame:
    """Split monthly year-over-year revenue change by comparable, changed, new and lost stores."""
    status = (
        when(col("previous_days") == 0, "new")
        .when(col("current_days") == 0, "lost")
        .when(is_like_for_like(), "comparable")
        .otherwise("days_changed")
    )
    change = col("current_revenue") - col("previous_revenue")
    has_sales = F.max(col("store_status") != "lost").over(Window.partitionBy("month"))
    return (
        compare_year(facts, get_latest_year(facts))
        .groupBy("year", "month", status.alias("store_status"))
        .agg(count("*").alias("stores"), *_revenue_aggregates())
        .withColumn("month_has_sales", has_sales)
        .filter("month_has_sales")
        .drop("month_has_sales")
        .withColumn("revenue_change", change.cast(REVENUE))
    )


def growth_by_class(facts: DataFrame) -> DataFrame:
    """Year-over-year revenue of like-for-like stores, per month and revenue class of product."""
    classified = join_lookup(
        facts, classify_by_revenue(facts), ["product_key"], spread_by=FACT_KEY
    )
    store_month_window = Window.partitionBy("store_key", "month")
    store_day_masks = (
        bit_or(f"{period}_days").over(store_month_window) for period in PERIODS
    )
    return (
        compare_year(classified, get_latest_year(facts), by=["store_key", "abc_amount"])
        .withColumn("is_lfl", is_like_for_like(*store_day_masks))
        .filter("is_lfl")
        .groupBy("year", "month", "abc_amount")
        .agg(*_revenue_aggregates())
        .withColumn("growth_pct", _yoy_growth_pct())
    )


def _revenue_aggregates() -> list[Column]:
    return [
        revenue(f"{period}_revenue").alias(f"{period}_revenue") for period in PERIODS
    ]


def _yoy_growth_pct() -> Column:
    return growth_pct(col("current_revenue"), col("previous_revenue"))

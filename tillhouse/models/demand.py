"""Forecast weekly transactions per store as the store's level times chain-wide seasonality."""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
)

from tillhouse.sources.scratch import checkpoint_with_metrics

WEEKS_PER_YEAR = 52
# A store is active if it had sales in at least 6 of the last 26 weeks.
RECENT_WEEKS = 26
ACTIVE_WEEKS = 6
HALF_LIFE_WEEKS = 8
# Seasonal factors use chain-wide sales from one year earlier, plus or minus this many weeks.
SEASONAL_WINDOW_RADIUS = 2
# Added to chain-wide weekly counts so that noise in a small chain is not mistaken for seasonality.
SEASONAL_DAMPING = 50
# The median minimizes absolute error. Subtract this from a Poisson mean to approximate its median.
MEAN_TO_MEDIAN = 1 / 3


def weekly_forecast(facts: DataFrame, first_week: date, weeks: int = 8) -> DataFrame:
    """Return `forecast` and `actual` counts per active store for `weeks` weeks from `first_week`.

    A store's level is its deseasonalized, exponentially weighted mean over the last year, or since
    its first sale if that is later. Weeks without sales count as zero, so the forecast for a closed
    store decays. The model is fitted only on weeks before `first_week`.
    """
    week = col("week")
    weekly_counts, metrics = checkpoint_with_metrics(
        facts.groupBy(
            "store_key",
            floor(datediff("sales_date", lit(first_week)) / 7).alias("week"),
        ).count(),
        first=coalesce(F.min(week), lit(0)),
    )
    seasonal_factors = _compute_seasonal_factors(weekly_counts, metrics["first"], weeks)
    weights = {
        offset: 0.5 ** (-offset / HALF_LIFE_WEEKS)
        for offset in range(-WEEKS_PER_YEAR, 0)
    }
    exposure_since = {
        start: sum(
            weights[offset] * seasonal_factors[offset] for offset in range(start, 0)
        )
        for start in weights
    }
    weighted_sum = F.sum(col("count") * _build_week_map(weights)[week])
    level = (
        weighted_sum
        / _build_week_map(exposure_since)[greatest(F.min(week), lit(-WEEKS_PER_YEAR))]
    )
    forecast = greatest(
        col("level") * _build_week_map(seasonal_factors)[week] - MEAN_TO_MEDIAN,
        lit(0.0),
    )
    return (
        weekly_counts.filter(week < 0)
        .groupBy("store_key")
        .agg(
            level.alias("level"), count_if(week >= -RECENT_WEEKS).alias("active_weeks")
        )
        .filter(col("active_weeks") >= ACTIVE_WEEKS)
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .join(
            weekly_counts.filter(week.between(0, weeks - 1)),
            ["store_key", "week"],
            "left",
        )
        .select(
            "store_key",
            date_add(lit(first_week), week * 7).alias("week_start"),
            F.round(forecast, 6).alias("forecast"),
            coalesce("count", lit(0)).alias("actual"),
        )
    )


def _compute_seasonal_factors(
    weekly_counts: DataFrame, min_week: int, weeks: int
) -> dict[int, float]:
    """Return weekly seasonal factors from a year ago to `weeks` ahead; gaps get the mean factor."""
    # Skip the earliest week, which is likely to be incomplete.
    history_weeks = range(
        max(min_week + 1, -2 * WEEKS_PER_YEAR - SEASONAL_WINDOW_RADIUS), 0
    )
    recent_counts = weekly_counts.filter(col("week").between(history_weeks.start, -1))
    chain_totals = dict(recent_counts.groupBy("week").sum("count").collect())
    factors = {}
    for week in range(-WEEKS_PER_YEAR, weeks):
        window = (
            offset
            for offset in history_weeks
            if abs(week - WEEKS_PER_YEAR - offset) <= SEASONAL_WINDOW_RADIUS
        )
        if sales := [chain_totals.get(offset, 0) for offset in window]:
            factors[week] = fmean(sales) + SEASONAL_DAMPING
    return (
        dict.fromkeys(range(-WEEKS_PER_YEAR, weeks), fmean(factors.values() or [1.0]))
        | factors
    )


def _build_week_map(values: dict[int, float]) -> Column:
    return expr(
        f"map({', '.join(f'{week}L, {value!r}D' for week, value in values.items())})"
    )

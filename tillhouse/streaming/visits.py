"""Sessionize streaming sales into customer visits.

Spark's session windows require a watermark, which would drop late sales. Instead, the visits table
serves as the state: each batch is merged with overlapping or adjacent visits, so a late sale can
extend a visit or merge two.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    floor,
    hour,
    minute,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import revenue
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.feed import Feed, publish_batches
from tillhouse.tables import BIGINT, DATE, FACTS, REVENUE, TIME, Table

SESSION_GAP_MINUTES = 30
SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
SESSION_KEY = ("customer_id", "store_key")
MAX_VISIT_DAYS_KEY = "longest_visit_days"

VISITS = Table(
    "customer_visits",
    {
        "customer_id": BIGINT,
        "store_key": BIGINT,
        "visit_start": TIME,
        "visit_end": TIME,
        "transactions": BIGINT,
        "revenue": REVENUE,
    },
    key=(*SESSION_KEY, "visit_start"),
    dated_by="cast(visit_start as date)",
)


def track_visits(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `VISITS`. An inactivity gap of more than 30 minutes starts a new visit."""
    return publish_batches(
        feed.stream(warehouse.spark, FACTS), feed, warehouse, VISITS, add_visits
    )


def add_visits(draft: Draft, facts: DataFrame) -> None:
    """Merge new facts into `VISITS`, rewriting only overlapping or adjacent visits."""
    intervals_df, batch_metrics = checkpoint_with_metrics(
        _aggregate_to_intervals(facts), days=collect_set(expr(VISITS.dated_by))
    )
    max_visit_days = draft.mark(VISITS, MAX_VISIT_DAYS_KEY, 0)
    existing_df = draft.read(
        VISITS,
        _get_candidate_months(
            draft.months(VISITS), batch_metrics["days"], max_visit_days
        ),
    )
    adjacent_df = checkpoint(_find_adjacent_visits(existing_df, intervals_df))
    visits_df, observation = observe_metrics(
        _merge_intervals(intervals_df.unionByName(adjacent_df)),
        longest=F.max(datediff("visit_end", "visit_start")),
    )
    draft.delete(VISITS, adjacent_df)
    draft.append(VISITS, visits_df)
    draft.set_mark(
        VISITS, MAX_VISIT_DAYS_KEY, max(max_visit_days, observation.get["longest"] or 0)
    )


def _aggregate_to_intervals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts into 30-minute buckets, which are too short to span two visits.

    This limits even the most active customer to 48 rows per store and day.
    """
    event_time = col("transaction_date")
    bucket = floor((hour(event_time) * 60 + minute(event_time)) / SESSION_GAP_MINUTES)
    return (
        facts.groupBy(
            *SESSION_KEY, event_time.cast(DATE).alias("day"), bucket.alias("slot")
        )
        .agg(
            F.min(event_time).alias("visit_start"),
            F.max(event_time).alias("visit_end"),
            count("*").alias("transactions"),
            revenue().alias("revenue"),
        )
        .select(*VISITS.columns)
    )


def _get_candidate_months(
    months: list[date], days: list[date], max_visit_days: int
) -> list[date]:
    """Return the possible start months of visits that overlap or are adjacent to any of `days`."""
    return [
        month
        for month in months
        if any(-1 <= (day - month).days <= 31 + max_visit_days for day in days)
    ]


def _find_adjacent_visits(existing_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return existing visits within `SESSION_GAP` of the batch's time range per session key."""
    start = col("visit_start")
    end = col("visit_end")
    bounds_df = intervals_df.groupBy(*SESSION_KEY).agg(
        (F.min(start) - SESSION_GAP).alias("earliest"),
        (F.max(end) + SESSION_GAP).alias("latest"),
    )
    return (
        join_lookup(
            existing_df, bounds_df, SESSION_KEY, spread_by=["visit_start"], how="inner"
        )
        .filter((end >= col("earliest")) & (start <= col("latest")))
        .select(*VISITS.columns)
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*SESSION_KEY).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "follows_pause", col("visit_start") > max_previous_end + SESSION_GAP
        )
        .withColumn("visit", count_if("follows_pause").over(window))
        .groupBy(*SESSION_KEY, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("transactions").alias("transactions"),
            revenue("revenue").alias("revenue"),
        )
        .drop("visit")
    )

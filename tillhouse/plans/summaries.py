"""Keeping the daily aggregate, the like-for-like table and the ABC classes up with the facts.

Each table notes the version of its source that it covers. So a refresh does only what is
outstanding, whether that comes from the last load or from several that a crash left unfinished.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, lit

from tillhouse.functions.dates import at
from tillhouse.functions.measures import revenue, sum_or_zero
from tillhouse.operators import abc
from tillhouse.operators.daily import daily_aggregate, recompute_groups
from tillhouse.operators.joins import absent_from
from tillhouse.operators.like_for_like import (
    compare_year,
    get_latest_year,
    recompute_flags,
    compute_store_flags,
)
from tillhouse.operators.quality import create_counts_report
from tillhouse.sources.parquet import partition_month
from tillhouse.sources.scratch import (
    checkpoint_with_metrics,
    write_scratch_table,
    write_scratch_table_with_metrics,
)
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import DAILY, FACTS, LIKE_FOR_LIKE, PRODUCTS, REVENUE, Table

# Watermark key for the daily aggregate's version and the grand totals used for the ABC shares.
TOTALS_WATERMARK = "classed_totals"


def load_daily(draft: Draft, facts: DataFrame, now: datetime) -> int:
    """Aggregate only the given facts, upsert the result and return the number of groups."""
    return draft.replace(DAILY, _add_calculated_at(daily_aggregate(facts), now))


def reload_daily(draft: Draft, now: datetime) -> int:
    """Run `load_daily` on all stored facts, leaving no superseded rows for readers to skip."""
    previous_df = draft.read(DAILY)
    was_empty = draft.is_empty(DAILY)
    if not was_empty:
        draft.overwrite(DAILY, previous_df.limit(0))
    group_count = load_daily(draft, draft.read(FACTS), now)
    if not was_empty:
        missing_keys_df = absent_from(
            previous_df.select(*DAILY.key), draft.read(DAILY), DAILY.key
        )
        retained_keys_df = write_scratch_table(missing_keys_df, "groups")
        draft.append(
            DAILY, previous_df.join(retained_keys_df, list(DAILY.key), "left_semi")
        )
    return group_count


def refresh_daily_groups(
    draft: Draft,
    changed_facts_df: DataFrame,
    now: datetime,
    covers_the_rest: bool = False,
) -> int:
    """Recompute the affected groups from all stored facts and return the number of groups.

    Only those groups are written, and groups with no remaining facts are deleted. Only existing
    groups are marked as superseded, so new groups do not add a join for later readers.

    Set `covers_the_rest` if the changed facts are stored and the aggregate already covers all other
    facts. New groups are then computed from the changed facts alone, without scanning the history.
    """
    months_expr = collect_set(partition_month(DAILY))
    groups_df, metrics = write_scratch_table_with_metrics(
        changed_facts_df.select(*DAILY.key).distinct(),
        "groups",
        count=count("*"),
        months=months_expr,
    )
    if not metrics["count"]:
        return 0
    existing_keys_df = draft.read(DAILY, metrics["months"]).select(*DAILY.key)
    stale_keys_df = existing_keys_df.join(groups_df, list(DAILY.key), "left_semi")
    if covers_the_rest:
        stale_keys_df, stale_metrics = write_scratch_table_with_metrics(
            stale_keys_df, "groups", months=months_expr
        )
        daily_df = absent_from(
            daily_aggregate(changed_facts_df), stale_keys_df, DAILY.key
        )
        if stale_metrics["months"]:
            daily_df = daily_df.unionByName(
                recompute_groups(
                    draft.read(FACTS, stale_metrics["months"]), stale_keys_df
                )
            )
    else:
        daily_df = recompute_groups(draft.read(FACTS, metrics["months"]), groups_df)
    draft.exchange(DAILY, stale_keys_df, _add_calculated_at(daily_df, now))
    return metrics["count"]


def refresh_daily(draft: Draft, now: datetime, from_scratch: bool = False) -> int:
    """Recompute the groups with new facts since the last refresh and return their count."""
    watermark = _advance_watermark(draft, DAILY, FACTS, from_scratch)
    if watermark is None:
        return 0
    if watermark == 0:
        return reload_daily(draft, now)
    return refresh_daily_groups(
        draft, draft.read(FACTS, since=watermark), now, covers_the_rest=True
    )


def load_like_for_like(draft: Draft, facts: DataFrame, now: datetime) -> int:
    """Upsert the flags for the latest year in `facts`, leaving other years unchanged."""
    flags_df = compute_store_flags(compare_year(facts, get_latest_year(facts)))
    return draft.replace(LIKE_FOR_LIKE, _add_calculated_at(flags_df, now))


def rebuild_like_for_like(
    draft: Draft, year: int, months: Collection[int], now: datetime
) -> int:
    """Overwrite the given months of `year`, reading only those months of it and the prior year."""
    facts_df = draft.read(FACTS, _get_comparison_months(year, months))
    flags_df = _add_calculated_at(
        compute_store_flags(compare_year(facts_df, year)), now
    )
    return draft.overwrite(
        LIKE_FOR_LIKE, flags_df, [date(year, month, 1) for month in months]
    )


def refresh_like_for_like(
    draft: Draft, now: datetime, from_scratch: bool = False
) -> int:
    """Incrementally refresh the latest year's flags and return the number of rows written.

    Only store-months with new facts in that year or the prior year are rewritten. When the latest
    year changes, the whole year is recomputed.
    """
    watermark = _advance_watermark(draft, LIKE_FOR_LIKE, FACTS, from_scratch)
    if watermark is None or not (all_months := draft.months(FACTS)):
        return 0
    year = all_months[-1].year
    # A year that becomes the latest again after a rollback may have unprocessed facts in any month.
    is_same_year = watermark and draft.mark(LIKE_FOR_LIKE, "year") == year
    draft.set_mark(LIKE_FOR_LIKE, "year", year)
    affected_months = (
        draft.months(FACTS, since=watermark) if is_same_year else all_months
    )
    if not (
        months := {month.month for month in affected_months if month.year >= year - 1}
    ):
        return 0
    if not is_same_year:
        return rebuild_like_for_like(draft, year, months, now)

    comparison_months = _get_comparison_months(year, months)
    new_facts_df = draft.read(FACTS, comparison_months, since=watermark)
    store_months_df = write_scratch_table(
        new_facts_df.select(
            F.month("sales_date").alias("month"), "store_key"
        ).distinct(),
        "store-months",
    )
    flags_df = recompute_flags(
        draft.read(FACTS, comparison_months), year, store_months_df
    )
    return draft.replace(LIKE_FOR_LIKE, _add_calculated_at(flags_df, now))


def update_classes(
    draft: Draft,
    now: datetime,
    quantity: str = "transactions",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Update ABC classes from the daily aggregate and return the products with a `changed` flag.

    Pass `totals` to reuse per-product totals already computed from that aggregate.
    """
    totals = (
        abc.aggregate_product_totals_from_daily(draft.read(DAILY))
        if totals is None
        else totals
    )
    classes_df = abc.classify_products(totals, quantity)
    products_df, metrics = checkpoint_with_metrics(
        abc.apply_classes(draft.read(PRODUCTS), classes_df, now),
        changed=count_if("changed"),
    )
    if metrics["changed"]:
        draft.overwrite(PRODUCTS, products_df)
    return products_df


def refresh_classes(draft: Draft, now: datetime, from_scratch: bool = False) -> None:
    """Update the ABC classes if the daily aggregate has changed since they were computed."""
    if _advance_watermark(draft, PRODUCTS, DAILY, from_scratch) is None:
        return
    # Materialise the totals so that ranking is planned for their size, not the daily aggregate's.
    totals, grand_totals = write_scratch_table_with_metrics(
        abc.aggregate_product_totals_from_daily(draft.read(DAILY)),
        "products",
        revenue=revenue("revenue").cast("string"),
        transactions=sum_or_zero("transactions"),
    )
    draft.set_mark(
        PRODUCTS, TOTALS_WATERMARK, {"version": draft.version(DAILY), **grand_totals}
    )
    update_classes(draft, now, totals=totals)


def get_daily_totals(draft: Draft) -> DataFrame:
    """Return one row with the daily aggregate's `total_revenue` and `total_transactions`.

    Reuses the totals cached by `refresh_classes` unless the aggregate has changed since.
    """
    cached_totals = draft.mark(PRODUCTS, TOTALS_WATERMARK)
    if cached_totals and cached_totals["version"] == draft.version(DAILY):
        return create_counts_report(
            draft.spark, total_transactions=cached_totals["transactions"]
        ).select(
            lit(cached_totals["revenue"]).cast(REVENUE).alias("total_revenue"),
            "total_transactions",
        )
    return draft.read(DAILY).agg(
        revenue("total_revenue").alias("total_revenue"),
        sum_or_zero("total_transactions").alias("total_transactions"),
    )


def _get_comparison_months(year: int, months: Collection[int]) -> list[date]:
    years = range(max(year - 1, date.min.year), year + 1)
    return [
        date(comparison_year, month, 1) for comparison_year in years for month in months
    ]


def _add_calculated_at(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumn("calculated_at", at(now))


def _advance_watermark(
    draft: Draft, table: Table, source: Table, from_scratch: bool
) -> int | None:
    """Advance the table's watermark for `source`; return the old value, or None if up to date."""
    watermark = 0 if from_scratch else draft.mark(table, source.name, 0)
    if watermark == draft.version(source):
        return None
    draft.set_mark(table, source.name, draft.version(source))
    return watermark

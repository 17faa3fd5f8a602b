"""Upsert the store and product dimensions from staged sales."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.operators import dimensions
from tillhouse.operators.joins import absent_from
from tillhouse.plans.upsert import get_last_key, record_last_key
from tillhouse.session import side_by_side
from tillhouse.sources.scratch import checkpoint, observe_metrics
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import (
    PRODUCT_ISSUES,
    PRODUCTS,
    STAGING,
    STORE_ALIASES,
    STORES,
    Table,
)


@dataclass(frozen=True)
class DimensionLoadResult:
    """The number of rows an upsert inserted. Their surrogate keys are greater than `keys_above`."""

    added: int
    keys_above: int


def upsert_dimensions(
    draft: Draft, now: datetime, staged: DataFrame | None = None
) -> list[DimensionLoadResult]:
    """Upsert stores and products from `staged`, which defaults to the whole staging table."""
    return side_by_side(
        draft.spark,
        lambda: upsert_stores(draft, now, staged),
        lambda: upsert_products(draft, now, staged),
    )


def upsert_stores(
    draft: Draft, now: datetime, staged: DataFrame | None = None
) -> DimensionLoadResult:
    """Insert new locations and update the timestamp of existing ones, skipping merged locations."""
    staged = draft.read(STAGING) if staged is None else staged
    if not draft.is_empty(STORE_ALIASES):
        locations_df = staged.select(*STORE_ALIASES.key).distinct()
        staged = absent_from(locations_df, draft.read(STORE_ALIASES), STORE_ALIASES.key)
    last_key = get_last_key(draft, STORES)
    merged_df = dimensions.merge_stores(draft.read(STORES), staged, last_key, now)
    return _write_dimension(draft, STORES, merged_df, last_key, draft.replace)


def upsert_products(
    draft: Draft, now: datetime, staged: DataFrame | None = None
) -> DimensionLoadResult:
    """Insert new product codes and update the timestamp of existing ones.

    Product pairs that are incomplete or share a code are upserted into `PRODUCT_ISSUES`.
    """
    pairs_df = checkpoint(
        dimensions.get_staged_product_pairs(
            draft.read(STAGING) if staged is None else staged
        )
    )
    products_df = draft.read(PRODUCTS)

    def write_products() -> DimensionLoadResult:
        last_key = get_last_key(draft, PRODUCTS)
        merged_df = dimensions.merge_products(products_df, pairs_df, last_key, now)
        # Rebalance so that each run's new products do not stay in a separate small file.
        return _write_dimension(
            draft, PRODUCTS, merged_df.hint("rebalance"), last_key, draft.overwrite
        )

    def write_issues() -> int:
        return draft.replace(
            PRODUCT_ISSUES, dimensions.find_product_issues(pairs_df, products_df)
        )

    return side_by_side(draft.spark, write_products, write_issues)[0]


def _write_dimension(
    draft: Draft,
    table: Table,
    merged_df: DataFrame,
    last_key: int,
    write: Callable[..., int],
) -> DimensionLoadResult:
    key = col(*table.key)
    merged_df, metrics = observe_metrics(
        merged_df, added=count_if(key > last_key), highest=F.max(key)
    )
    write(table, merged_df)
    record_last_key(draft, table, max(last_key, metrics.get["highest"] or 0))
    return DimensionLoadResult(metrics.get["added"], last_key)

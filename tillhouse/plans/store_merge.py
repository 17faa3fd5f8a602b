"""Merge duplicate stores across the warehouse, writing only the rows that change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.errors import FailedCheck
from tillhouse.functions.dates import at
from tillhouse.operators.joins import absent_from, join_lookup
from tillhouse.operators.like_for_like import compare_all_years, compute_store_flags
from tillhouse.plans.summaries import refresh_daily_groups
from tillhouse.plans.upsert import get_last_key, record_last_key
from tillhouse.sources.scratch import write_scratch_table
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import FACTS, LIKE_FOR_LIKE, STORE_ALIASES, STORES, Table


def merge_duplicate_stores(
    draft: Draft, clusters_df: DataFrame, now: datetime
) -> DataFrame:
    """Merge each `store_key` into its target store, `cluster_key`, and return the remapped facts.

    Merged stores are deleted from the dimension and both summary tables, and later loads map their
    locations to the target key. Stores that no longer exist are skipped, so the merge is idempotent.
    Raises `FailedCheck` if a store has several targets, or a target is missing or itself merged.
    """
    stores_df = draft.read(STORES)
    previous_version = draft.version(FACTS)
    mapping_df = (
        clusters_df.filter("store_key != cluster_key")
        .select("store_key", "cluster_key")
        .distinct()
    )
    mapping_df = write_scratch_table(
        mapping_df.join(stores_df, "store_key", "left_semi"), "merges"
    )
    if mapping_df.isEmpty():
        return draft.read(FACTS, since=previous_version)
    targets_df = mapping_df.select(col("cluster_key").alias("store_key")).distinct()
    invalid_targets_df = absent_from(
        targets_df, absent_from(stores_df, mapping_df, STORES.key), STORES.key
    )
    ambiguous_df = (
        mapping_df.groupBy("store_key").count().filter("count > 1").select("store_key")
    )
    if invalid_store := invalid_targets_df.union(ambiguous_df).first():
        raise FailedCheck(f"store {invalid_store.store_key} cannot be merged as asked")

    def read_for_stores(table: Table, lookup_df: DataFrame) -> DataFrame:
        return join_lookup(
            draft.read(table), lookup_df, STORES.key, spread_by=table.key, how="inner"
        )

    record_last_key(draft, STORES, get_last_key(draft, STORES))
    locations_df = read_for_stores(STORES, mapping_df).unionByName(
        read_for_stores(STORE_ALIASES, mapping_df), True
    )
    aliases_df = locations_df.groupBy("store_location").agg(
        F.min("cluster_key").alias("store_key")
    )
    draft.replace(STORE_ALIASES, aliases_df)
    draft.delete(STORES, mapping_df)

    affected_facts_df = read_for_stores(FACTS, mapping_df)
    draft.replace(FACTS, affected_facts_df.withColumn("store_key", col("cluster_key")))
    remapped_facts_df = draft.read(FACTS, since=previous_version)
    refresh_daily_groups(
        draft, remapped_facts_df.union(affected_facts_df.select(*FACTS.columns)), now
    )

    years = sorted({month.year for month in draft.months(LIKE_FOR_LIKE)})
    flags_df = compute_store_flags(
        compare_all_years(read_for_stores(FACTS, targets_df))
    )
    flags_df = flags_df.filter(col("year").isin(years)).withColumn(
        "calculated_at", at(now)
    )
    draft.delete(LIKE_FOR_LIKE, read_for_stores(LIKE_FOR_LIKE, mapping_df))
    draft.replace(LIKE_FOR_LIKE, flags_df)
    return remapped_facts_df

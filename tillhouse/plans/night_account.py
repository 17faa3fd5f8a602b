"""Report on a nightly run: files read, rows added and current summary table totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.measures import revenue, sum_or_zero
from tillhouse.plans.daily_run import refresh
from tillhouse.sources.csv_deliveries import list_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BIGINT, DAILY, FILE_LOADS, LIKE_FOR_LIKE


def refresh_with_report(warehouse: Warehouse, inbox: str, now: datetime) -> DataFrame:
    """Run the daily job on the inbox's new files and return a single-row run report.

    The metrics come from snapshots taken before and after the run, so no other run may overlap.
    """
    before = warehouse.draft()
    file_count = list_files(warehouse.spark, inbox).count()
    report = refresh(warehouse.spark, inbox, warehouse.root, now)
    after = warehouse.draft()

    file_loads_df = after.read(FILE_LOADS, since=before.version(FILE_LOADS))
    written_daily_df = after.read(DAILY, since=before.version(DAILY))
    previous_daily_df = before.read(
        DAILY, after.months(DAILY, since=before.version(DAILY))
    )
    months = after.months(LIKE_FOR_LIKE)
    flags_df = after.read(
        LIKE_FOR_LIKE, [month for month in months if month.year == months[-1].year]
    )
    totals_df = after.read(DAILY).agg(
        count("*").alias("total_groups"),
        revenue("total_revenue").alias("total_revenue"),
        sum_or_zero("unique_customers").alias("group_customers"),
    )
    return totals_df.select(
        (file_count - _build_count_subquery(file_loads_df)).alias("files_skipped"),
        _build_count_subquery(file_loads_df).alias("files_read"),
        _build_count_subquery(file_loads_df.filter(col("status") != "loaded")).alias(
            "files_rejected"
        ),
        lit(report.staged).cast(BIGINT).alias("staged"),
        lit(report.new_facts).cast(BIGINT).alias("new_facts"),
        _build_count_subquery(
            previous_daily_df.join(written_daily_df, list(DAILY.key), "left_semi")
        ).alias("groups_updated"),
        "*",
        flags_df.agg(sum_or_zero("current_store_days")).scalar().alias("selling_days"),
        _build_count_subquery(flags_df.filter("is_lfl")).alias("lfl_rows"),
    )


def _build_count_subquery(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()

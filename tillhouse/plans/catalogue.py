"""Create, describe and audit the warehouse tables, and register them as SQL views."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    grouping,
    lit,
    when,
)

from tillhouse.errors import FailedCheck
from tillhouse.functions.conditions import all_not_null
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators import quality
from tillhouse.operators.joins import join_lookup
from tillhouse.session import side_by_side
from tillhouse.sources.data_folder import get_export_path
from tillhouse.sources.scratch import checkpoint_with_metrics
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import BIGINT, DAILY, FACTS, WAREHOUSE_TABLES, Table


def create_tables(draft: Draft) -> list[str]:
    """Create any missing warehouse tables as empty tables and return their names."""
    return [table.name for table in WAREHOUSE_TABLES if draft.create(table)]


def adopt_tables(draft: Draft, folder: str, tables: Iterable[Table]) -> None:
    """Initialise missing tables from the files in a data folder, without copying the files."""
    source = Warehouse(draft.spark, folder).draft()
    for table in tables:
        if source.exists(table):
            draft.adopt_from(table, source)
        else:
            draft.adopt(table, [get_export_path(folder, table)])


def check_types(draft: Draft, tables: Iterable[Table]) -> None:
    """Raise `FailedCheck` if a declared column is missing or stored with a different type."""
    for table in tables:
        if mismatches := table.type_names.items() - draft.stored_types(table).items():
            raise FailedCheck(
                f"{table.name} lacks {', '.join(map(' '.join, sorted(mismatches)))}"
            )


def create_views(draft: Draft, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
    """Register each table in the snapshot as a temporary view of the same name."""
    for table in tables:
        draft.read(table).createOrReplaceTempView(table.name)


def describe_tables(
    draft: Draft, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per table and column, with the stored type and the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        column_types = create_map(*map(lit, chain(*draft.stored_types(table).items())))
        count_df = draft.read(table).agg(count("*").alias("row_count"))
        return count_df.select(
            lit(table.name).alias("table_name"),
            explode(column_types).alias("column_name", "data_type"),
            "row_count",
        )

    return quality.union_reports(map(describe_table, tables))


def audit(draft: Draft) -> DataFrame:
    """Report `violations`, with one row per constraint and one for daily totals reconciliation."""
    reconciliation_df = quality.reconcile_daily_totals(
        draft.read(FACTS), draft.read(DAILY)
    )
    totals_report_df = reconciliation_df.agg(
        lit(f"{DAILY.name} adds up to {FACTS.name}").alias("check_name"),
        count("*").alias("row_count"),
        count_if(~col("passed")).alias("violations"),
    )
    reports = side_by_side(
        draft.spark,
        *(partial(_check_constraints, draft, table) for table in WAREHOUSE_TABLES),
    )
    return quality.union_reports([totals_report_df, *reports]).withColumn(
        "passed", col("violations") == 0
    )


def check_key_integrity(draft: Draft, table: Table, checks: Iterable[Row]) -> DataFrame:
    """Return one row with the table's `checked_rows`, `surplus_rows` and `orphan_rows`.

    Surplus rows duplicate a natural key. Orphan rows have no match in at least one dimension.
    `checks` holds the draft's `audit` results. The table is rescanned only if the orphan count
    cannot be derived from them: when a row may violate several foreign keys or have a null key.
    """
    checks_by_name = {check.check_name: check for check in checks}
    foreign_keys = table.foreign_keys
    orphan_counts = [
        checks_by_name[_format_foreign_key_rule(table, key)].violations
        for key in foreign_keys
    ]
    keys_not_null = (
        set(foreign_keys) <= set(table.required)
        and checks_by_name[_format_not_null_rule(table)].passed
    )
    if not foreign_keys or (keys_not_null and sum(map(bool, orphan_counts)) <= 1):
        orphan_count_df = quality.create_counts_report(
            draft.spark, orphan_rows=sum(orphan_counts)
        )
    else:
        orphan_count_df = _count_orphans(draft, table)
    uniqueness_check = checks_by_name[
        _format_unique_rule(table, table.unique or table.key)
    ]
    return orphan_count_df.select(
        lit(table.name).alias("table_name"),
        lit(uniqueness_check.row_count).cast(BIGINT).alias("checked_rows"),
        lit(uniqueness_check.violations).cast(BIGINT).alias("surplus_rows"),
        "orphan_rows",
    )


def _check_constraints(draft: Draft, table: Table) -> DataFrame:
    """Count the `violations` of the table's not-null, unique and foreign key constraints."""
    df = draft.read(table)
    counts, counts_by_key = _count_rows_and_nulls(df, table)
    null_report_df = quality.create_counts_report(
        draft.spark, row_count=counts["size"], violations=counts["lacking"]
    )
    reports = [
        null_report_df.withColumn("check_name", lit(_format_not_null_rule(table)))
    ]
    for key in (table.key, *((column,) for column in table.unique)):
        report_df = quality.check_uniqueness(
            df, _format_unique_rule(table, key), key, counts["size"]
        )
        reports.append(report_df.withColumnRenamed("surplus_rows", "violations"))
    for key, parent in table.foreign_keys.items():
        check_name = _format_foreign_key_rule(table, key)
        parent_df = draft.read(parent)
        report_df = quality.check_referential_integrity(
            counts_by_key[key], check_name, key, parent_df, lit(0), "size"
        )
        reports.append(report_df.withColumnRenamed("orphan_rows", "violations"))
    return quality.union_reports(
        report.select("check_name", "row_count", "violations") for report in reports
    )


def _count_rows_and_nulls(
    df: DataFrame, table: Table
) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """Count all rows (`size`) and rows with a null in a required column (`lacking`) in one scan.

    Returns the table-level counts and, for each foreign key, the counts grouped by that key.
    """
    count_exprs = [
        count("*").alias("size"),
        count_if(~all_not_null(table.required)).alias("lacking"),
    ]
    if not (foreign_keys := list(table.foreign_keys)):
        return df.agg(*count_exprs).first().asDict(), {}
    grouping_key = coalesce(
        *(when(grouping(key) == 0, key) for key in foreign_keys)
    ).alias("by")
    # Each grouping set covers the whole table, so summing the first gives the table-level counts.
    is_first_key = col("by") == foreign_keys[0]
    subtotals_df, table_counts = checkpoint_with_metrics(
        df.groupingSets([[key] for key in foreign_keys], *foreign_keys).agg(
            grouping_key, *count_exprs
        ),
        size=sum_or_zero(when(is_first_key, col("size"))),
        lacking=sum_or_zero(when(is_first_key, col("lacking"))),
    )
    return table_counts, {
        key: subtotals_df.filter(col("by") == key) for key in foreign_keys
    }


def _count_orphans(draft: Draft, table: Table) -> DataFrame:
    foreign_keys = list(table.foreign_keys)
    key_counts_df = draft.read(table).groupBy(*foreign_keys).count()
    for key, parent in table.foreign_keys.items():
        parent_keys_df = (
            draft.read(parent).select(key, lit(True).alias(f"has_{key}")).distinct()
        )
        key_counts_df = join_lookup(
            key_counts_df, parent_keys_df, [key], spread_by=foreign_keys
        )
    orphans_df = key_counts_df.filter(
        ~all_not_null(f"has_{key}" for key in foreign_keys)
    )
    return orphans_df.agg(sum_or_zero("count").alias("orphan_rows"))


def _format_not_null_rule(table: Table) -> str:
    return f"{table.name} has its required values"


def _format_unique_rule(table: Table, key: Sequence[str]) -> str:
    return f"{table.name} unique {'+'.join(key)}"


def _format_foreign_key_rule(table: Table, key: str) -> str:
    return f"{table.name} {key} in {table.foreign_keys[key].name}"

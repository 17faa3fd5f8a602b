"""Read and write Parquet using a table's declared schema and layout."""

from calendar import monthrange
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, lit
from pyspark.sql.types import StructType

from tillhouse.errors import FailedCheck
from tillhouse.sources.scratch import observe_metrics
from tillhouse.tables import Table

# Spark omits partition columns from data files, so no table may have a column with this name.
MONTH_PARTITION_COLUMN = "for_month"


def partition_month(table: Table) -> Column:
    """Return the month partition expression for a table with `dated_by` set."""
    return F.expr(f"trunc({table.dated_by}, 'month')")


def in_months(table: Table, months: Collection[date]) -> Column:
    """Build a filter for the given months, using date ranges for Parquet predicate pushdown."""
    date_ranges: list[list[date]] = []
    for start in sorted(set(months)):
        end = start.replace(day=monthrange(start.year, start.month)[1])
        if date_ranges and (start - date_ranges[-1][1]).days == 1:
            date_ranges[-1][1] = end
        else:
            date_ranges.append([start, end])
    predicates = [
        F.expr(table.dated_by).between(start, end) for start, end in date_ranges
    ]
    return reduce(or_, predicates, lit(False))


def read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read files or folders with the table's schema. The result is empty if `paths` is empty."""
    if not paths:
        return create_empty_df(spark, table.schema)
    return spark.read.schema(table.schema).parquet(*paths)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (
        f"NULL::{field.dataType.simpleString()} AS `{field.name}`" for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def validate_and_write(
    table: Table, df: DataFrame, folder: str, by_month: bool
) -> tuple[int, list[str]]:
    """Write to a new folder, optionally partitioned by month; return the row count and months.

    Raises `FailedCheck` after the write if a required column or `dated_by` contains nulls.
    """
    df = df.selectExpr(
        *(
            f"`{name}`::{data_type} AS `{name}`"
            for name, data_type in table.type_names.items()
        )
    )
    if by_month:
        # Rebalance so that small months produce one file and large months are split across tasks.
        df = df.withColumn(MONTH_PARTITION_COLUMN, partition_month(table)).hint(
            "rebalance", MONTH_PARTITION_COLUMN
        )
        df = df.sortWithinPartitions(MONTH_PARTITION_COLUMN, *table.sorted_by)
    elif table.dated_by:
        df = df.sortWithinPartitions(F.expr(table.dated_by))
    required_exprs = (
        [*table.required, table.dated_by] if table.dated_by else table.required
    )
    months = collect_set(partition_month(table)) if table.dated_by else array()
    df, observation = observe_metrics(
        df,
        counts=F.expr(
            f"array({', '.join(f'count({expr})' for expr in ('*', *required_exprs))})"
        ),
        months=months.cast("array<string>"),
    )
    partition_column = MONTH_PARTITION_COLUMN if by_month else None
    df.write.parquet(folder, partitionBy=partition_column, compression=table.codec)
    row_count, *non_null_counts = observation.get["counts"]
    if null_columns := {
        expr
        for expr, count in zip(required_exprs, non_null_counts)
        if count < row_count
    }:
        raise FailedCheck(
            f"{table.name} would hold nulls in {', '.join(sorted(null_columns))}"
        )
    return row_count, sorted(observation.get["months"])

"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

# This many counters keeps the estimation error below 0.1% of the total row count.
SKETCH_COUNTERS = 3000
MERGE_TASKS = 256


def assign_merge_task() -> Column:
    """Return a grouping column that distributes per-partition sketches across merge tasks."""
    return (spark_partition_id() % MERGE_TASKS).alias("_task")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values in each column whose estimated share of rows is at least `min_share`.

    All `columns` must have the same type. Returns `column`, `value`, the estimated count `rows`
    and the exact total `all_rows`, with at most about `1 / min_share` values per column. Each
    input partition builds a frequent-items sketch, and the sketches are merged in two stages so
    that no single task merges them all.
    """

    def build_exprs(template: str) -> list:
        return [
            expr(template.format(f"`{name}`", SKETCH_COUNTERS)).alias(name)
            for name in columns
        ]

    return (
        df.groupBy(assign_merge_task())
        .agg(
            count("*").alias("all_rows"),
            *build_exprs("approx_top_k_accumulate({}, {})"),
        )
        # Merging zero sketches is an error, so group by a constant: empty input yields no groups.
        .groupBy(lit(True))
        .agg(
            F.sum("all_rows").alias("all_rows"),
            *build_exprs("approx_top_k_combine({}, {})"),
        )
        .select("all_rows", *build_exprs("approx_top_k_estimate({}, {})"))
        .unpivot("all_rows", list(columns), "column", "estimates")
        .select("column", inline("estimates").alias("value", "rows"), "all_rows")
        .filter(col("rows") >= min_share * col("all_rows"))
    )

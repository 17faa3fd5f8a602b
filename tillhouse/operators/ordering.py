"""Compute globally ordered row numbers and running totals without a single-partition sort.

Rows are range-partitioned and sorted, and each range is numbered or summed independently, then
offset by the totals of the preceding ranges. Range boundaries come from a sample, so either the
boundaries or the ranges are materialized first: resampling after an executor is lost could move
rows between ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tillhouse.session import is_broadcastable, get_shuffle_partitions
from tillhouse.sources.scratch import (
    checkpoint_with_metrics,
    write_scratch_table_with_metrics,
)

# Number of low bits `monotonically_increasing_id` uses for a row's position within its partition.
POSITION_BITS = 33
SAMPLES_PER_RANGE = 100


def assign_unique_ids(
    df: DataFrame, id_col: str, codec: str | None = None
) -> tuple[DataFrame, int]:
    """Add a unique positive ID in `id_col`, and return the result with an upper bound on the IDs.

    The IDs are unordered and may have gaps, so no shuffle is needed. They are materialized before
    use, so a task retry cannot assign the same ID twice.
    """
    materialized_df, metrics = write_scratch_table_with_metrics(
        _add_partition_positions(df),
        "numbered",
        codec,
        ranges=F.max("_range") + 1,
        longest=F.max("_position") + 1,
    )
    num_partitions = metrics["ranges"] or 0
    max_partition_rows = metrics["longest"] or 0
    unique_id = col("_position") * num_partitions + col("_range") + 1
    return (
        materialized_df.select(*df.columns, unique_id.alias(id_col)),
        num_partitions * max_partition_rows,
    )


def add_row_numbers(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add consecutive 1-based row numbers in `output_col`. `order` must have no ties."""
    partitioned_df, num_ranges = _checkpoint_positions(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )
    range_sizes = (
        dict(partitioned_df.groupBy("_range").count().collect())
        if num_ranges > 1
        else {}
    )
    range_starts = accumulate(
        (range_sizes.get(index, 0) for index in range(num_ranges)), initial=1
    )
    range_start = expr(
        f"array({', '.join(f'{start}L' for start in range_starts)})[_range]"
    )
    return partitioned_df.select(
        *df.columns, (range_start + col("_position")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    value_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `rank` and the `running_total` and `grand_total` of `value_col` to groups of any size.

    The rows are shuffled once. `order` is sorted ascending and must have no ties within a group;
    negate a numeric column to sort descending. `value_col` must not contain nulls.
    """
    num_ranges = 1 if is_broadcastable(df) else get_shuffle_partitions(df.sparkSession)
    grouped_df, group_cols = (
        (df, within) if within else (df.withColumn("_all", lit(0)), ["_all"])
    )
    with_range_df = _assign_ranges(grouped_df, struct(*group_cols, *order), num_ranges)
    with_range_df = with_range_df.withColumn("_group", struct(*group_cols))
    partition_cols = ["_group", "_range"]
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    window_exprs = {
        "rank": row_number().over(window).cast("bigint"),
        "running_total": F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "grand_total": F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    totals_df = with_range_df.repartitionById(num_ranges, "_range").withColumns(
        window_exprs
    )
    if num_ranges > 1:
        column_types = dict(totals_df.dtypes)
        # Only groups that cross a range boundary have offsets, so there are at most two per range.
        offsets_df = broadcast(_compute_range_offsets(with_range_df, value_col))
        totals_df = totals_df.join(offsets_df, partition_cols, "left").withColumns(
            {
                name: (col(name) + coalesce(f"_{name}", lit(0))).cast(
                    column_types[name]
                )
                for name in window_exprs
            }
        )
    return totals_df.select(*df.columns, *window_exprs)


def _assign_ranges(df: DataFrame, sort_key: Column, num_ranges: int) -> DataFrame:
    """Add `_range`, placing each key in one of `num_ranges` similar-sized ranges by binary search."""
    if num_ranges == 1:
        return df.withColumn("_range", lit(0))
    checkpointed_df, metrics = checkpoint_with_metrics(df, count=count("*") + 1)
    keyed_df = checkpointed_df.withColumn("_key", sort_key)
    sample_df = keyed_df.sample(
        min(SAMPLES_PER_RANGE * num_ranges / metrics["count"], 1.0), seed=0
    )
    nth_bound_sql = f"get(keys, int(size(keys) * n / {num_ranges}))"
    bounds_sql = f"transform(sequence(1L, {num_ranges - 1}), n -> {nth_bound_sql})"
    sorted_keys_df = sample_df.agg(sort_array(collect_list("_key")).alias("keys"))
    (bounds_json,) = sorted_keys_df.select(to_json(expr(bounds_sql))).first()
    bounds = sort_array(
        from_json(lit(bounds_json), sorted_keys_df.schema["keys"].dataType)
    )

    def advance_search(index: Column, step: Column) -> Column:
        is_at_or_above_bound = get(bounds, index + step - 1) <= col("_key")
        return when(is_at_or_above_bound, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(math.ceil(math.log2(num_ranges))))]
    return keyed_df.withColumn(
        "_range", aggregate(lit(steps), lit(0), advance_search)
    ).drop("_key")


def _compute_range_offsets(with_range_df: DataFrame, value_col: str) -> DataFrame:
    """Compute per-range offsets to the rank and totals for groups that span multiple ranges."""
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy("_range")
    row_count = col("_rows")
    range_total = col("_sum")
    return (
        with_range_df.groupBy("_group", "_range")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .withColumns(
            {
                "_rank": F.sum(row_count).over(cumulative_window) - row_count,
                "_running_total": F.sum(range_total).over(cumulative_window)
                - range_total,
                "_grand_total": F.sum(range_total).over(group_window) - range_total,
                "_pieces": count("*").over(group_window),
            }
        )
        .filter(col("_pieces") > 1)
    )


def _checkpoint_positions(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the output of `_add_partition_positions` and return it with the range count."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        _add_partition_positions(partitioned_df), ranges=F.max("_range") + 1
    )
    return checkpointed_df, metrics["ranges"] or 0


def _add_partition_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition ID (`_range`) and index within it (`_position`), both 0-based."""
    position = monotonically_increasing_id() % 2**POSITION_BITS
    return df.withColumns({"_range": spark_partition_id(), "_position": position})

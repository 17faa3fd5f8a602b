"""Load monitoring reports: batch freshness and how well the data fits the table design."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    when,
)

from tillhouse.functions.dates import day_bit, sales_month
from tillhouse.functions.measures import revenue, safe_divide, sum_or_zero
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.tables import DAILY

# A nightly load contains the previous day's sales.
EXPECTED_LAG_DAYS = 1


def batch_freshness(facts: DataFrame) -> DataFrame:
    """Report each batch's size, ingestion lag in days, and days since the previous batch.

    The median is exact. It is computed from row counts per lag, which has low cardinality even in
    very large batches.
    """
    row_count, lag = col("rows"), col("lag")
    batch_window = Window.partitionBy("batch_id")
    lag_histogram = (
        facts.dropna(subset="loaded_at")
        .groupBy("batch_id", datediff("loaded_at", "sales_date").alias("lag"))
        .agg(
            count("*").alias("rows"),
            revenue().alias("revenue"),
            F.max("loaded_at").alias("loaded_at"),
            F.max("sales_date").alias("sales_date"),
        )
        .withColumn(
            "past_half",
            2 * F.sum(row_count).over(batch_window.orderBy(lag))
            - F.sum(row_count).over(batch_window),
        )
    )
    median_low = F.min(when(col("past_half") >= 0, lag))
    median_high = F.min(when(col("past_half") > 0, lag))
    batches = lag_histogram.groupBy("batch_id").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(row_count).alias("transactions"),
        F.max("sales_date").alias("newest_sale"),
        sum_or_zero(when(lag > EXPECTED_LAG_DAYS, row_count)).alias("late_rows"),
        revenue(when(lag > EXPECTED_LAG_DAYS, col("revenue"))).alias("late_revenue"),
        ((median_low + median_high) / 2).alias("median_lag"),
        F.max(lag).alias("max_lag"),
    )
    numbered = add_row_numbers(batches, "number", order=["last_loaded_at", "batch_id"])
    previous_batches = numbered.select(
        (col("number") + 1).alias("number"),
        col("last_loaded_at").alias("previous_load"),
    )
    return numbered.join(previous_batches, "number", "left").select(
        *batches.columns,
        datediff("last_loaded_at", "previous_load").alias("days_since_previous"),
    )


def aggregation_stats(facts: DataFrame) -> DataFrame:
    """Report the daily aggregate's row reduction ratio and store recurrence per month.

    If a source assigns a unique location to nearly every sale, the aggregate is as large as the
    fact table and no store can be like-for-like. `one_day_stores` counts stores with only one sales
    day in their entire history.
    """
    lifetime_days = F.sum("days").over(Window.partitionBy("store_key"))
    return (
        facts.groupBy(*DAILY.key)
        .count()
        .groupBy("store_key", sales_month())
        .agg(
            F.sum("count").alias("transactions"),
            count("*").alias("daily_rows"),
            count_if(col("count") == 1).alias("one_sale_rows"),
            bit_count(bit_or(day_bit())).alias("days"),
        )
        .withColumn("days_ever", lifetime_days)
        .groupBy("sales_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("transactions", "daily_rows", "one_sale_rows")
            ),
            count("*").alias("stores"),
            count_if(col("days_ever") == 1).alias("one_day_stores"),
        )
        .withColumn(
            "facts_per_row", safe_divide(col("transactions"), col("daily_rows"))
        )
    )

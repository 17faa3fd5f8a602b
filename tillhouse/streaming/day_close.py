"""Daily closing totals, tracked separately from the late-arriving sales that restate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_add, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import revenue
from tillhouse.session import side_by_side
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.feed import Feed, publish_batches
from tillhouse.tables import BIGINT, DATE, FACTS, REVENUE, TIME, Table

SUM_COLUMNS = {
    "closed_transactions": BIGINT,
    "closed_revenue": REVENUE,
    "late_transactions": BIGINT,
    "late_revenue": REVENUE,
}
DAY_CLOSE = Table(
    "day_close",
    {"sales_date": DATE, **SUM_COLUMNS, "last_restated_at": TIME},
    key=("sales_date",),
)
LATE_FACTS = Table("late_sales", FACTS.columns, FACTS.key)


def close_days(warehouse: Warehouse, feed: Feed, days_open: int = 3) -> StreamingQuery:
    """Start a stream that atomically updates `DAY_CLOSE` and appends late facts to `LATE_FACTS`.

    A day closes at midnight, `days_open` days after it starts. Facts loaded at or after that
    cutoff are late, so the result does not depend on arrival order in the stream.
    """
    close_date = date_add("sales_date", days_open)
    is_late = coalesce(col("loaded_at").cast(DATE) >= close_date, lit(False))

    def update_daily_totals(draft: Draft, facts: DataFrame) -> None:
        batch_totals_df = facts.groupBy("sales_date").agg(
            count_if(~is_late).alias("closed_transactions"),
            revenue(when(~is_late, col("total_amount"))).alias("closed_revenue"),
            count_if(is_late).alias("late_transactions"),
            revenue(when(is_late, col("total_amount"))).alias("late_revenue"),
            F.max(when(is_late, col("loaded_at"))).alias("last_restated_at"),
        )
        daily_totals_df = (
            draft.read(DAY_CLOSE)
            .unionByName(batch_totals_df)
            .groupBy("sales_date")
            .agg(
                *(F.sum(name).alias(name) for name in SUM_COLUMNS),
                F.max("last_restated_at").alias("last_restated_at"),
            )
        )
        side_by_side(
            draft.spark,
            lambda: draft.overwrite(DAY_CLOSE, daily_totals_df),
            lambda: draft.append(LATE_FACTS, facts.filter(is_late)),
        )

    return publish_batches(
        feed.stream(warehouse.spark, FACTS),
        feed,
        warehouse,
        DAY_CLOSE,
        update_daily_totals,
    )

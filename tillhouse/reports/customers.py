"""Customer cohort retention and RFM (recency, frequency, monetary) scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    expr,
    lit,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import revenue, safe_divide
from tillhouse.operators.ordering import add_running_totals
from tillhouse.sources.scratch import checkpoint_with_metrics
from tillhouse.tables import INT, REVENUE

MAX_SCORE = 5


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by first-purchase month and cohort age."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        facts.groupBy("customer_id", month_number("sales_date").alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), revenue("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            month_start(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            "revenue",
            safe_divide(col("active_customers"), col("cohort_size")).alias("retention"),
        )
    )


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Assign RFM quintile scores (1-5) based on the share of customers ranked strictly lower.

    Exact score thresholds are computed from the distinct values and applied as literals. This
    avoids sorting or joining customers on a heavily skewed value.
    """
    customers, metrics = checkpoint_with_metrics(
        facts.groupBy("customer_id").agg(
            unix_date(F.max("sales_date")).alias("last_day"),
            count_distinct("sales_date").cast(INT).alias("shopping_days"),
            revenue().alias("revenue"),
        ),
        today=F.max("last_day"),
    )
    score_measures = {
        "recency_score": "last_day",
        "frequency_score": "shopping_days",
        "monetary_score": "revenue",
    }
    thresholds = _compute_score_thresholds(
        customers, list(score_measures.values())
    ).collect()

    def compute_score(measure: str):
        candidate_scores = (
            when(col(measure) >= threshold.value, threshold.score)
            for threshold in thresholds
            if threshold.measure == measure
        )
        return array_max(array(lit(1), *candidate_scores))

    return customers.select(
        "customer_id",
        (lit(metrics["today"]).cast(INT) - col("last_day")).alias("recency_days"),
        "shopping_days",
        "revenue",
        *(
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ),
    )


def _compute_score_thresholds(customers: DataFrame, measures: list[str]) -> DataFrame:
    """Return each score's minimum value, at most five rows per measure. Higher is better."""
    values = [col(measure).cast(REVENUE).alias(measure) for measure in measures]
    unpivoted = customers.unpivot([], values, "measure", "value")
    histogram = unpivoted.groupBy("measure", "value").count()
    score = expr(f"1 + {MAX_SCORE} * (running_total - count) div grand_total")
    return (
        add_running_totals(histogram, "count", order=["value"], within=["measure"])
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("value"))
    )

"""Predict which customers will make a repeat purchase."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.sources.scratch import checkpoint, checkpoint_with_metrics

REG_PARAM = 0.002
# Round coefficients so that floating-point summation order does not affect the results.
DECIMALS = 4


def return_probabilities(
    facts: DataFrame, cut_off: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's probability of buying within `horizon_days` of `cut_off`.

    Only customers seen before `cut_off` are scored. A logistic regression is trained with the
    cut-off shifted back by `horizon_days`, where labels are already known. Facts from `cut_off`
    onwards are used only to populate `returned`, the actual outcome.
    """
    days_ago = col("ago")
    purchase_days = facts.select(
        "customer_id", datediff(lit(cut_off), "sales_date").alias("ago")
    )
    customers = checkpoint(
        purchase_days.distinct()
        .groupBy("customer_id")
        .agg(
            _aggregate_history(days_ago, horizon_days).alias("now"),
            _aggregate_history(
                when(days_ago > 0, days_ago - horizon_days), horizon_days
            ).alias("earlier"),
        )
        .filter(isnotnull("now"))
    )
    log_odds = _fit_log_odds(customers.filter(isnotnull("earlier")).select("earlier.*"))
    return customers.select("customer_id", "now.*").select(
        "customer_id", (1 / (1 + exp(-log_odds))).alias("probability"), "returned"
    )


def _aggregate_history(days_ago: Column, horizon_days: int) -> Column:
    """Aggregate a customer's purchase days into a struct of `features` and the `returned` label.

    The result is null for customers with no purchases before the cut-off.
    """
    past_days = when(days_ago > 0, days_ago)
    recency = F.min(past_days)
    tenure = F.max(past_days)
    frequency = count(past_days)
    missed_visits = recency * frequency / (tenure - recency + horizon_days)
    recent_counts = (
        count_if(past_days <= lookback_days) for lookback_days in (90, 365)
    )
    features = array(
        *map(log1p, (recency, tenure, frequency, missed_visits, *recent_counts))
    )
    returned = F.max(days_ago.between(1 - horizon_days, 0))
    return when(
        frequency > 0, struct(features.alias("features"), returned.alias("returned"))
    )


def _fit_log_odds(histories: DataFrame) -> Column:
    """Fit the model and return the repeat-purchase log-odds as an expression over `features`."""
    training, metrics = checkpoint_with_metrics(
        histories.select(
            array_to_vector(col("features")).alias("features"),
            col("returned").cast("double").alias("label"),
        ),
        returned=count_if(col("label") == 1),
        lost=count_if(col("label") == 0),
    )
    if not (metrics["returned"] and metrics["lost"]):
        return lit(math.log((metrics["returned"] + 1) / (metrics["lost"] + 1)))
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-5).fit(training)
    terms = (
        col("features")[index] * round(weight, DECIMALS)
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(round(model.intercept, DECIMALS)))

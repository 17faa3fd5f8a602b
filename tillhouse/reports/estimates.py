"""Approximate reports that use bounded-size sketches where exact results need a large shuffle."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    log1p,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_number, sales_month, sales_year
from tillhouse.operators.abc import CLASS_THRESHOLDS, DEFAULT_CLASS
from tillhouse.operators.frequent import find_frequent_values, assign_merge_task
from tillhouse.reports.abc import aggregate_customer_revenue
from tillhouse.reports.attributes import add_category
from tillhouse.sources.scratch import checkpoint_with_metrics
from tillhouse.tables import BIGINT, BINARY, DATE, FACTS, Table

# 2**13 registers give a standard error of about 1.1% in at most 4 KB. Small groups use far less.
HLL_LG_CONFIG_K = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size uses about 200 KB, with a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Scale factor that converts amounts to integers for sketching, without rounding.
STEPS_PER_UNIT = 10_000
HISTOGRAM_BINS = 2048

CUSTOMER_SKETCHES = Table(
    "product_month_customers",
    {
        "product_key": BIGINT,
        "sales_month": DATE,
        "transactions": BIGINT,
        "customers": BINARY,
    },
    key=("product_key", "sales_month"),
    dated_by="sales_month",
    sorted_by=("product_key",),
)


def build_customer_sketches(facts: DataFrame, key: str) -> DataFrame:
    """Count transactions and build a HyperLogLog sketch of customers per `key` and month."""
    return facts.groupBy(key, sales_month()).agg(
        count("*").alias("transactions"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
    )


def estimate_monthly_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month. Chain-wide rows have a null `store_key`.

    Chain sketches are merged from the store sketches, so both share one scan and one large shuffle.
    """
    store_sketches = build_customer_sketches(facts, "store_key")
    chain_sketches = store_sketches.groupBy("sales_month").agg(
        F.sum("transactions").alias("transactions"),
        hll_union_agg("customers").alias("customers"),
    )
    return store_sketches.unionByName(chain_sketches, allowMissingColumns=True).select(
        "sales_month",
        "store_key",
        "transactions",
        _estimate_cardinality("customers").alias("approx_customers"),
    )


def estimate_trailing_year_customers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 12-month distinct customers per product using only `CUSTOMER_SKETCHES`."""
    product_window = Window.partitionBy("product_key").orderBy(
        month_number("sales_month")
    )
    trailing_window = product_window.rangeBetween(-11, 0)
    return (
        sketches.select(
            "product_key",
            "sales_month",
            F.sum("transactions").over(trailing_window).alias("transactions_12m"),
            hll_union_agg("customers").over(trailing_window).alias("all"),
        )
        .withColumn("approx_customers_12m", _estimate_cardinality("all"))
        .drop("all")
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. A union, even with itself,
    # makes the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def estimate_amount_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and year.

    Sketches are built per input partition and merged in two stages so that no single task merges
    them all. KLL sketches are non-deterministic, so a rerun may return slightly different amounts.
    """
    scaled_amount = (col("total_amount") * STEPS_PER_UNIT).cast(BIGINT)
    group_cols = ("product_category", "year")

    def get_quantile(quantile: float) -> Column:
        scaled_value = kll_sketch_get_quantile_bigint("amounts", lit(quantile))
        return (scaled_value.cast("decimal(20,0)") / STEPS_PER_UNIT).cast(
            FACTS.columns["total_amount"]
        )

    return (
        add_category(facts, products)
        .select("product_category", sales_year(), scaled_amount.alias("steps"))
        .groupBy(*group_cols, assign_merge_task())
        .agg(kll_sketch_agg_bigint("steps", QUANTILE_SKETCH_SIZE).alias("amounts"))
        .groupBy(*group_cols)
        .agg(kll_merge_agg_bigint("amounts", QUANTILE_SKETCH_SIZE).alias("amounts"))
        .select(
            *group_cols,
            kll_sketch_get_n_bigint("amounts").alias("transactions"),
            *(
                get_quantile(quantile).alias(name)
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def find_heavy_hitters(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the stores, products and customers that account for at least `min_share` of fact rows.

    The threshold is lowered by 25% so that underestimated counts do not cause false negatives.
    """
    keys = ["store_key", "product_key", "customer_id"]
    return find_frequent_values(facts, keys, 0.75 * min_share).toDF(
        "key_name", "key_value", "approx_transactions", "all_transactions"
    )


def classify_customers_by_cutoff(
    facts: DataFrame, tolerance_pct: Decimal = Decimal("0.5")
) -> DataFrame:
    """Assign every customer an ABC class using revenue cutoffs, avoiding a global sort.

    Only customers whose exact cumulative share is within `tolerance_pct` percentage points of a
    class threshold may be assigned the adjacent class.
    """
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    customers, metrics = checkpoint_with_metrics(
        aggregate_customer_revenue(facts),
        all=F.sum("revenue"),
        low=F.min(positive_revenue),
        high=F.max(positive_revenue),
    )
    class_exprs = []
    if (metrics["all"] or 0) > 0:
        bins = _build_histogram(customers, metrics["low"], metrics["high"], Decimal(0))
        one_pct = metrics["all"] / 100
        for name, threshold in CLASS_THRESHOLDS.items():
            is_above_cutoff = _build_cutoff_condition(
                customers, bins, threshold * one_pct, tolerance_pct * one_pct
            )
            class_exprs.append(when(is_above_cutoff, name))
    return customers.withColumn(
        "abc_amount", coalesce(*class_exprs, lit(DEFAULT_CLASS))
    )


@dataclass(frozen=True)
class _HistogramBin:
    """A bin of customers with revenue between `low` and `high`.

    `above` is the cumulative revenue of all higher bins; `through` also includes this bin.
    """

    low: Decimal
    high: Decimal
    above: Decimal
    through: Decimal


def _build_cutoff_condition(
    customers: DataFrame, bins: list[_HistogramBin], target: Decimal, tolerance: Decimal
) -> Column:
    """Build a predicate for the top customers whose cumulative revenue is at most `target`.

    The bin where the running total crosses the target is subdivided until the shortfall is within
    `tolerance` or the bin contains a single distinct value.
    """
    while True:
        cutoff_bin = next(bin_ for bin_ in bins if bin_.through > target)
        if cutoff_bin.low == cutoff_bin.high or target - cutoff_bin.above <= tolerance:
            return col("revenue") > cutoff_bin.high
        bins = _build_histogram(
            customers, cutoff_bin.low, cutoff_bin.high, cutoff_bin.above
        )


def _build_histogram(
    customers: DataFrame, low: Decimal, high: Decimal, revenue_above: Decimal
) -> list[_HistogramBin]:
    """Build up to `HISTOGRAM_BINS + 1` log-scale bins over a revenue range, in descending order."""
    position = try_divide(log1p(col("revenue") - low), log1p(lit(high - low)))
    bin_stats = (
        customers.filter(col("revenue").between(low, high))
        .groupBy(floor(position * HISTOGRAM_BINS).alias("bin"))
        .agg(F.min("revenue"), F.max("revenue"), F.sum("revenue"))
        .drop("bin")
    )
    bins = []
    for bin_min, bin_max, bin_total in sorted(bin_stats.collect(), reverse=True):
        bins.append(
            _HistogramBin(bin_min, bin_max, revenue_above, revenue_above + bin_total)
        )
        revenue_above += bin_total
    return bins

"""Segment stores by product category mix."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.reports.attributes import FACT_KEY
from tillhouse.session import side_by_side
from tillhouse.sources.scratch import checkpoint

SEEDS = (1, 2, 3)


def segment_stores(
    facts: DataFrame, products: DataFrame, segments: int = 4, min_transactions: int = 50
) -> DataFrame:
    """Cluster stores with k-means on their share of transactions per category.

    Returns the `segment` and `distance` to its centroid for each store with at least
    `min_transactions` sales of known products. Fits one model per seed and keeps the best.
    """
    mixes = checkpoint(_compute_category_shares(facts, products, min_transactions))
    mix = vector_to_array(col("features"))
    centroid = vector_to_array(col("centre"))
    distinct_mixes = sorted(
        shares for (shares,) in mixes.select(mix).distinct().take(segments + 1)
    )
    if len(distinct_mixes) > segments:
        models = side_by_side(
            mixes.sparkSession,
            *(partial(_fit_kmeans, mixes, segments, seed) for seed in SEEDS)
        )
        assignments = min(models, key=_get_model_sort_key).transform(mixes)
    else:
        mix_index = (
            array_position(lit(distinct_mixes).cast("array<array<double>>"), mix) - 1
        )
        assignments = mixes.withColumn("segment", mix_index.cast("int"))

    centroids = assignments.groupBy("segment").agg(
        Summarizer.mean(col("features")).alias("centre")
    )
    squared_diffs = zip_with(mix, centroid, lambda a, b: (a - b) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "store_key", "transactions", "segment", distance.alias("distance")
    )


def _compute_category_shares(
    facts: DataFrame, products: DataFrame, min_transactions: int
) -> DataFrame:
    category_key = ["product_category"]
    product_key = ["product_key"]
    category_indices = add_row_numbers(
        products.select(*category_key).distinct(), "axis", order=category_key
    )
    indexed_products = join_lookup(
        products, category_indices, category_key, spread_by=product_key
    ).select(*product_key, "axis")
    sales = join_lookup(
        facts, indexed_products, product_key, spread_by=FACT_KEY
    ).dropna(subset="axis")
    mix = transform(
        sequence(lit(1), lit(category_indices.count())),
        lambda index: coalesce(col("counts")[index], lit(0)) / col("transactions"),
    )
    return (
        sales.groupBy("store_key", "axis")
        .count()
        .groupBy("store_key")
        .agg(
            F.sum("count").alias("transactions"),
            map_from_entries(collect_list(struct("axis", "count"))).alias("counts"),
        )
        .filter(col("transactions") >= min_transactions)
        .select("store_key", "transactions", array_to_vector(mix).alias("features"))
    )


def _fit_kmeans(mixes: DataFrame, segments: int, seed: int) -> KMeansModel:
    params = {"initSteps": 3, "maxIter": 100, "tol": 0.0, "predictionCol": "segment"}
    return KMeans(k=segments, seed=seed, **params).fit(mixes)


def _get_model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Return a key that sorts by most non-empty clusters, then lowest sum of squared distances."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )

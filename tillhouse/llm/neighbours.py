"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors are sorted along several Hilbert curves by range partitioning. On each curve, a query is
compared with a window of rows around its key. The top candidates from all windows are then merged
and ranked by exact score. The required window size depends on the data, so it is calibrated: a
sample of the queries is searched by brute force, and the windows are sized to cover their true
neighbours. Each additional curve narrows the windows but shuffles all vectors again, so curves are
searched only if the savings justify that cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import group_by_parent_index
from tillhouse.llm.columns import is_sampled, let
from tillhouse.llm.hilbert import HilbertCurves, fit_curves
from tillhouse.operators.ordering import add_running_totals
from tillhouse.sources.scratch import write_scratch_table_with_metrics

FIT_SAMPLE_ROWS = 2048
CALIBRATION_QUERIES = 256
MIN_CURVES = 3
# Prefer fewer curves as long as their comparison count is within this factor of the minimum.
SEARCH_COST_TOLERANCE = 1.25
BLOCK_ROWS = 4096
QUERY_BATCH_SIZE = 128
# Well above the relative error of a double-precision matrix product.
ROUNDING_TOLERANCE = 1e-10
POINT_KEY = ["vec_id", "digest", "is_query"]
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


class VectorBatch(NamedTuple):
    """A batch of vectors within a task: their ids and a matrix with one vector per row."""

    ids: np.ndarray
    matrix: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    curves: int = 8,
    recall: float = 0.96,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query's own id is
    excluded, and a query with fewer than `k` candidates returns all of them.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Shorter vectors are zero-padded, and duplicate rows count once.

    Every vector is indexed. Sampling is used only to centre the curves (about `FIT_SAMPLE_ROWS`
    vectors) and to size the windows (so that about `CALIBRATION_QUERIES` queries achieve the target
    `recall`). Both inputs are scanned several times and never materialised, so persist them first
    if they are expensive to compute.
    """
    points = _prepare_points(vectors, queries)
    is_query = col("is_query")
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    approx_vector_count, approx_query_count, size, max_norm = points.agg(
        approx_count_distinct(when(~is_query, col("digest"))),
        approx_count_distinct(when(is_query, col("digest"))),
        F.max(F.size("embedding")),
        F.max(when(~is_query, norm)),
    ).first()
    if not approx_vector_count or not approx_query_count:
        return points.sparkSession.createDataFrame([], RESULT_SCHEMA)

    sample = _collect_sample(
        points.filter(~is_query), FIT_SAMPLE_ROWS / approx_vector_count
    )
    fitted_curves = fit_curves(
        _to_vector_batch(sample, size).matrix, max_norm, curves, seed
    )
    positions, counts = write_scratch_table_with_metrics(
        _compute_curve_positions(points, fitted_curves, size),
        "curves",
        vectors=count_if(~is_query),
        queries=count_if(is_query),
    )
    query_sample = _collect_sample(
        points.filter(is_query), CALIBRATION_QUERIES / counts["queries"]
    )
    ground_truth = _exact_neighbours(points.filter(~is_query), query_sample, size, k)
    radii = np.maximum(
        _required_window_radii(ground_truth, positions, curves, recall), k
    )
    n_search_curves = _choose_curve_count(radii)
    radius = int(radii[n_search_curves - 1])

    positions = positions.withColumn(
        "positions", F.slice("positions", 1, n_search_curves)
    )
    index = points.dropDuplicates(POINT_KEY).join(positions, POINT_KEY)
    return _merge_top_k(
        _search_windows(index, counts["vectors"], radius, block_rows, size, k), k
    )


def _prepare_points(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union the valid rows of both inputs, keeping `embedding`. Only duplicates share a `POINT_KEY`."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )

    def select_valid_rows(rows: DataFrame, is_query: bool) -> DataFrame:
        query_flag = lit(is_query).alias("is_query")
        return rows.filter(is_valid).select(
            col("vec_id").cast("bigint"), "embedding", query_flag
        )

    points = select_valid_rows(vectors, is_query=False).unionByName(
        select_valid_rows(queries, is_query=True)
    )
    return points.withColumn("digest", xxhash64("vec_id", "embedding"))


def _collect_sample(points: DataFrame, fraction: float) -> pa.RecordBatch:
    sampled_df = points.filter(is_sampled(col("digest"), fraction)).distinct()
    sort_keys = [(name, "ascending") for name in POINT_KEY]
    return sampled_df.toArrow().sort_by(sort_keys).combine_chunks().to_batches()[0]


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, size: int
) -> DataFrame:
    """Compute `positions` per `POINT_KEY`: the number of preceding indexed vectors on each curve.

    A query sorts before vectors with the same curve key, so among many identical vectors its window
    covers those with the smallest ids.
    """

    @arrow_udf("array<bigint>")
    def compute_keys(embeddings: pa.Array, query_flags: pa.Array) -> pa.Array:
        keys = curves.keys(
            _to_padded_matrix(embeddings, size),
            query_flags.to_numpy(zero_copy_only=False),
        )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    weight = (~col("is_query")).cast("int").alias("weight")
    keyed_df = (
        points.select(*POINT_KEY, compute_keys("embedding", "is_query").alias("keys"))
        .dropDuplicates(POINT_KEY)
        .select("vec_id", "digest", weight, posexplode("keys").alias("curve", "key"))
    )
    sort_keys = ["key", "weight", "vec_id", "digest"]
    curve_position = struct(
        "curve", (col("running_total") - col("weight")).alias("position")
    )
    return (
        add_running_totals(keyed_df, "weight", sort_keys, within=["curve"])
        .withColumn("is_query", col("weight") == 0)
        .groupBy(*POINT_KEY)
        .agg(sort_array(collect_list(curve_position))["position"].alias("positions"))
    )


def _exact_neighbours(
    rows: DataFrame, query_sample: pa.RecordBatch, size: int, k: int
) -> DataFrame:
    """Find each sampled query's top `k` by brute force, as (`query`, `digest`) pairs of digests."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _to_vector_batch(query_sample, size)
        for batch in batches:
            deduplicated = batch.take(np.unique(batch["digest"], return_index=True)[1])
            query_idx, row_idx, scores = _find_top_k(
                queries, _to_vector_batch(deduplicated, size), k
            )
            neighbours = {
                name: deduplicated[name].take(row_idx) for name in ("vec_id", "digest")
            }
            yield pa.record_batch(
                {
                    "query": query_sample["digest"].take(query_idx),
                    **neighbours,
                    "score": scores,
                }
            )

    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return (
        rows.mapInArrow(
            search_batches, "query bigint, vec_id bigint, digest bigint, score double"
        )
        .withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= k)
        .dropDuplicates(["query", "rank"])
        .select("query", "digest")
    )


def _required_window_radii(
    ground_truth: DataFrame, positions: DataFrame, n_curves: int, recall: float
) -> np.ndarray:
    """Return the window radius needed to achieve `recall` using the first 1, 2, ... curves.

    The query sample size bounds the number of pairs, and thus the data broadcast and collected.
    """
    pairs = ground_truth.toArrow()
    if not len(pairs):
        return np.zeros(n_curves, np.int64)
    digests = pa.table({"digest": np.union1d(pairs["query"], pairs["digest"])})
    digests_df = broadcast(positions.sparkSession.createDataFrame(digests))
    position_rows = positions.join(digests_df, "digest", "left_semi").collect()
    positions_by_key = {
        (point.digest, point.is_query): point.positions for point in position_rows
    }
    query_positions = np.array(
        [positions_by_key[digest, True] for digest in pairs["query"].to_pylist()]
    )
    offsets = (
        np.array(
            [positions_by_key[digest, False] for digest in pairs["digest"].to_pylist()]
        )
        - query_positions
    )
    min_radii = np.minimum.accumulate(np.maximum(offsets + 1, -offsets), axis=1)
    return np.quantile(min_radii, recall, axis=0, method="higher")


def _choose_curve_count(radii: np.ndarray) -> int:
    """Return the smallest curve count whose search cost is within tolerance of the minimum."""
    min_curves = min(MIN_CURVES, len(radii))
    costs = {
        n_curves: n_curves * radii[n_curves - 1]
        for n_curves in range(min_curves, len(radii) + 1)
    }
    return min(
        n_curves
        for n_curves in costs
        if costs[n_curves] <= SEARCH_COST_TOLERANCE * min(costs.values())
    )


def _search_windows(
    index: DataFrame, n_rows: int, reach: int, block_rows: int, size: int, k: int
) -> DataFrame:
    """Return the top `k` candidates as `best` for each query and curve block its window overlaps."""
    window_size = min(2 * reach, n_rows)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, queries in _iter_blocks_with_queries(batches):
            candidates = _to_vector_batch(block, size)
            positions = block["first"].to_numpy()
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                query_batch = queries[start : start + QUERY_BATCH_SIZE]
                window_starts = query_batch["first"].to_numpy()[:, None]
                in_window = (window_starts <= positions) & (
                    positions < window_starts + window_size
                )
                query_idx, row_idx, scores = _find_top_k(
                    _to_vector_batch(query_batch, size), candidates, k, in_window
                )
                neighbours = pa.record_batch(
                    {"cost": -scores, "vec_id": candidates.ids[row_idx]}
                )
                top_k = group_by_parent_index(
                    query_idx, neighbours.to_struct_array(), len(query_batch)
                )
                yield query_batch.select(["vec_id", "block"]).append_column(
                    "best", top_k
                )

    position = col("position")
    is_query = col("is_query")
    # Clamp the start so that windows near either end of a curve keep their full size.
    window_start = least(greatest(position - reach, lit(0)), lit(n_rows - window_size))
    blocks_expr = f"sequence(first div {block_rows}, last div {block_rows})"
    return (
        index.select("*", posexplode("positions").alias("curve", "position"))
        .withColumn("first", when(is_query, window_start).otherwise(position))
        .withColumn(
            "last", when(is_query, col("first") + window_size - 1).otherwise(position)
        )
        .withColumn("block", explode(expr(blocks_expr)))
        .withColumn("block", col("block") * F.size("positions") + col("curve"))
        .select("block", "is_query", "first", "vec_id", "embedding")
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(
            search_blocks,
            "vec_id bigint, block bigint, best array<struct<cost double, vec_id bigint>>",
        )
        .withColumnRenamed("vec_id", "query_id")
    )


def _iter_blocks_with_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield (block, queries), buffering one block at a time and streaming the queries sorted after it."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_keys = 2 * batch["block"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            group = batch[start:stop]
            if group_keys[start] % 2:
                yield pa.concat_batches(buffered), group
            else:
                buffered = [
                    *(
                        rows
                        for rows in buffered
                        if rows["block"][0] == group["block"][0]
                    ),
                    group,
                ]


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists in two stages, so wide windows do not create large groups."""

    def take_distinct_top_k(ordered: Column) -> Column:
        deduplicated = F.filter(
            ordered, lambda row, i: ~row.eqNullSafe(get(ordered, i - 1))
        )
        return F.slice(deduplicated, 1, k)

    top_k = let(sort_array(flatten("lists")), take_distinct_top_k)
    for group_keys in (["query_id", expr("block div 1024")], ["query_id"]):
        candidates_df = candidates_df.groupBy(*group_keys).agg(
            collect_list("best").alias("lists")
        )
        candidates_df = candidates_df.select("query_id", top_k.alias("best"))
    return candidates_df.select(
        "query_id", posexplode("best").alias("index", "row")
    ).selectExpr("query_id", "index + 1 AS rank", "row.vec_id", "0 - row.cost AS score")


def _find_top_k(
    queries: VectorBatch,
    rows: VectorBatch,
    k: int,
    candidate_mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top `k` matches.

    A matrix product may round identical vectors differently, so it is used only to shortlist
    candidates. Their scores are then recomputed by summing in component order.
    """
    candidate_mask = candidate_mask & (queries.ids[:, None] != rows.ids)
    approx_scores = np.where(candidate_mask, queries.matrix @ rows.matrix.T, -np.inf)
    kth = max(len(rows.ids) - k, 0)
    tolerance = (
        ROUNDING_TOLERANCE
        * np.abs(queries.matrix).sum(axis=1)
        * np.abs(rows.matrix).max()
    )
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(
        candidate_mask & ~(approx_scores < thresholds[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(queries.matrix.T, rows.matrix.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    top_k_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return query_idx[top_k_idx], row_idx[top_k_idx], scores[top_k_idx]


def _to_vector_batch(batch: pa.RecordBatch, size: int) -> VectorBatch:
    return VectorBatch(
        batch["vec_id"].to_numpy(), _to_padded_matrix(batch["embedding"], size)
    )


def _to_padded_matrix(embeddings: pa.ListArray, size: int) -> np.ndarray:
    """Convert embeddings to matrix rows, zero-padded to `size` columns."""
    matrix = np.zeros((len(embeddings), size))
    matrix[np.arange(size) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix

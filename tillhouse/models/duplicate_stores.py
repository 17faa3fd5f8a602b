"""Find duplicate stores by fuzzy address matching: same postal code, edit distance at most two.

Addresses are never compared pairwise, so this scales to postal codes with many stores. Instead,
each address generates blocking keys, and two addresses match if and only if they share a key.

Two strings are within edit distance two if and only if both can be written `head x middle y tail`
with the same head, middle and tail, where x and y are each zero or one character. The head can
always be their longest common prefix, so it ends at a branch point where addresses in the postal
code diverge. The same holds for the tail in reverse. An address has only a few branch points,
regardless of its length.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract,
    reverse,
    right,
    sequence,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import checkpoint

POSTAL_CODE_PATTERN = r"([0-9]{5})\z"
MAX_EDIT_DISTANCE = 2


def cluster_duplicate_stores(stores: DataFrame) -> DataFrame:
    """Return each store with the minimum key and the size of its cluster of transitive matches."""
    components = connected_components(find_match_edges(stores)).toDF(
        "store_key", "cluster_key"
    )
    cluster_sizes = components.groupBy("cluster_key").agg(
        count("*").alias("cluster_size")
    )
    clustered = join_lookup(
        components, cluster_sizes, ["cluster_key"], spread_by=["store_key"]
    )
    return stores.join(clustered, "store_key", "left").select(
        "store_key",
        coalesce("cluster_key", "store_key").alias("cluster_key"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_match_edges(stores: DataFrame) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect matching stores, without listing every pair."""
    blocking_keys = checkpoint(
        _generate_blocking_keys(_add_branch_points(_select_candidate_addresses(stores)))
    )
    shared_keys = (
        blocking_keys.groupBy("pattern")
        .agg(F.min("store_key").alias("b"), F.max("store_key").alias("highest"))
        .filter(col("b") < col("highest"))
        .drop("highest")
    )
    edges = join_lookup(
        blocking_keys, shared_keys, ["pattern"], spread_by=["store_key"], how="inner"
    )
    return edges.select(col("store_key").alias("a"), "b")


def _select_candidate_addresses(stores: DataFrame) -> DataFrame:
    """Return lowercased addresses that share a postal code with another of similar length."""
    addresses = stores.select(
        "store_key",
        regexp_extract("store_location", POSTAL_CODE_PATTERN, 1).alias("postal_code"),
        translate(
            "store_location", string.ascii_uppercase, string.ascii_lowercase
        ).alias("text"),
        length("store_location").alias("length"),
    ).filter(col("postal_code") != "")
    similar_lengths = explode(
        sequence(col("length") - MAX_EDIT_DISTANCE, col("length") + MAX_EDIT_DISTANCE)
    )
    block_cols = ["postal_code", "length"]
    shared_blocks = (
        addresses.withColumn("length", similar_lengths)
        .groupBy(*block_cols)
        .count()
        .filter("count > 1")
    )
    return checkpoint(
        join_lookup(
            addresses,
            shared_blocks.select(*block_cols),
            block_cols,
            spread_by=["store_key"],
            how="left_semi",
        )
    )


def _add_branch_points(addresses: DataFrame) -> DataFrame:
    """Add `heads` and `tails`: the prefix and suffix lengths at which other addresses diverge."""
    # Hash collisions are harmless: they can only add extra branch points.
    transitions = (
        _repartition_addresses(addresses)
        .select("*", posexplode(array("text", reverse("text"))).alias("end", "read"))
        .select("*", explode(sequence(lit(0), "length")).alias("depth"))
        .select(
            "store_key",
            "end",
            "depth",
            xxhash64("postal_code", "end", left("read", "depth")).alias("prefix"),
            xxhash64(substring("read", col("depth") + 1, 1)).alias("next"),
        )
    )
    prefixes = transitions.groupBy("prefix").agg(
        (F.min("next") < F.max("next")).alias("forks")
    )
    branching_prefixes = prefixes.filter("forks").select("prefix")
    branch_points = join_lookup(
        transitions,
        branching_prefixes,
        ["prefix"],
        spread_by=["store_key"],
        how="left_semi",
    )
    branch_depths = branch_points.groupBy("store_key").agg(
        collect_list(when(col("end") == 0, col("depth"))).alias("heads"),
        collect_list(when(col("end") == 1, col("depth"))).alias("tails"),
    )
    default_depths = array(lit(0))
    return addresses.join(branch_depths, "store_key", "left").withColumns(
        {name: coalesce(name, default_depths) for name in ("heads", "tails")}
    )


def _generate_blocking_keys(addresses: DataFrame) -> DataFrame:
    """Return `store_key` and a digest of each `head x middle y tail` split of the address."""
    head, tail, x, y = map(col, ("head", "tail", "x", "y"))
    remaining_length = col("length") - head
    # When two addresses differ only by insertions, the tail starts at the head, not a branch point.
    tails = array_union(
        "tails",
        sequence(
            greatest(remaining_length - MAX_EDIT_DISTANCE, lit(0)), remaining_length
        ),
    )
    middle_length = remaining_length - tail - x - y
    parts = (
        left("text", head),
        substring("text", head + x + 1, middle_length),
        right("text", tail),
    )
    digest = unhex(md5(concat_ws("|", "postal_code", head, tail, concat(*parts))))
    return (
        _repartition_addresses(addresses)
        .withColumn("head", explode("heads"))
        .withColumn("tail", explode(tails))
        .withColumn("x", explode(lit([0, 1])))
        .withColumn("y", explode(lit([0, 1])))
        .filter(middle_length >= 0)
        .select("store_key", digest.alias("pattern"))
    )


def _repartition_addresses(addresses: DataFrame) -> DataFrame:
    """Repartition addresses for full parallelism.

    Spark sizes tasks by their input, but each address explodes into many rows.
    """
    return addresses.repartition(
        get_shuffle_partitions(addresses.sparkSession), "store_key"
    )

"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Exact duplicates share a fingerprint and are processed once. The upper tree levels partition the
distinct fingerprints into shards that overlap at their boundaries, and the lower levels find close
pairs within each shard. A shard emits at most one edge per fingerprint, regardless of pair count.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import is_sampled, unique_column_name, sanitized_text
from tillhouse.llm.vantage_trees import (
    partition_into_leaves,
    find_component_roots,
    get_tree_metrics,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import (
    write_scratch_table,
    write_scratch_table_with_metrics,
)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
TREES = 2
SHARD_KEY = ("tree", "shard")
MIN_SHARD_LIMIT = 1 << 10
MAX_SHARD_LIMIT = 1 << 20
# An oversized shard is processed in hash buckets (`lane`) of about this many rows and split by a
# tree fitted on about GUIDE_ROWS sampled fingerprints. The sample only affects shard balance.
LANE_ROWS = 1 << 17
GUIDE_ROWS = 1 << 13
MIN_SAMPLE_ROWS = 16


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    The component id is the smallest id reachable through fingerprints within Hamming distance
    `max_bits`. Text that is null or has no words gets fingerprint 0, which is matched like any
    other. Texts are never truncated, duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    members = _compute_fingerprints(documents, col("doc_id"), shingle_words)
    components = _find_component_representatives(members, max_bits)
    return join_lookup(
        members, components, ["fingerprint"], spread_by=["member"]
    ).selectExpr("member AS doc_id", "fingerprint", "first_member AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate component, unchanged.

    Null ids sort last, and only one copy of a duplicate row is kept. Each task deduplicates locally
    before the texts are shuffled, which happens once.
    """

    # A struct join key would be cast, preventing the join from reusing the preceding shuffle.
    def to_join_key(member: Column) -> Column:
        return concat_ws(" ", member.text_hash, member.doc_id)

    doc_id = col("doc_id")
    key_col = unique_column_name(documents, "member")
    member = struct(
        doc_id.isNull().alias("last"), doc_id, xxhash64("text").alias("text_hash")
    )
    components = _find_component_representatives(
        _compute_fingerprints(documents, member, shingle_words), max_bits
    )
    keys_to_keep = components.select(
        to_join_key(col("first_member")).alias(key_col)
    ).distinct()
    return (
        documents.withColumn(key_col, to_join_key(member))
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute SimHash as the strict bitwise majority of XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def hash_words(words: list[bytes]) -> bytes:
        size = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[start:] for start in range(size))))
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        fingerprints = b"".join(hash_words(text.as_py().split()) for text in lowercased)
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, shard_rows: int, num_trees: int = TREES
) -> DataFrame:
    """Return edges (`a`, `b`) giving distinct `fingerprint`s the same components as all close pairs."""

    def find_shard_edges(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        members = np.unique(_fingerprints_as_uint64(shard))
        roots = find_component_roots(
            members, get_tree_metrics(key[0].as_py(), num_trees, max_bits), max_bits
        )
        endpoints = np.stack([members, roots])[:, members != roots].view(np.int64)
        return pa.table({"a": endpoints[0].copy(), "b": endpoints[1].copy()})

    # Use a fixed partition count: shards are far more expensive to process than their size suggests.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    shards = _assign_shards(fingerprints, max_bits, shard_rows, num_trees).repartition(
        num_partitions, *SHARD_KEY
    )
    return shards.groupBy(*SHARD_KEY).applyInArrow(
        find_shard_edges, "a bigint, b bigint"
    )


def _compute_fingerprints(
    documents: DataFrame, member: Column, shingle_words: int
) -> DataFrame:
    """Materialize each row's `member` value and text `fingerprint` in a scratch table."""
    hash_col = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    return write_scratch_table(
        documents.select(member.alias("member"), hash_col), "fingerprints"
    )


def _find_component_representatives(members: DataFrame, max_bits: int) -> DataFrame:
    """Map each distinct `fingerprint` to `first_member`, the smallest member of its component."""
    distinct, stats = write_scratch_table_with_metrics(
        members.groupBy("fingerprint").agg(F.min("member").alias("member")),
        "distinct",
        count=count("*"),
    )
    rows_per_partition = (
        TREES * stats["count"] // get_shuffle_partitions(members.sparkSession)
    )
    shard_rows = min(max(rows_per_partition, MIN_SHARD_LIMIT), MAX_SHARD_LIMIT)

    components = connected_components(
        find_spanning_edges(distinct, max_bits, shard_rows)
    )
    connected = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    connected = write_scratch_table(connected, "linked")
    representatives = connected.groupBy("component").agg(
        F.min("member").alias("first_member")
    )
    assigned = join_lookup(
        connected, representatives, ["component"], spread_by=["fingerprint"]
    )
    mapping = distinct.join(
        assigned.select("fingerprint", "first_member"), "fingerprint", "left"
    )
    return mapping.selectExpr(
        "fingerprint", "coalesce(first_member, member) AS first_member"
    )


def _assign_shards(
    fingerprints: DataFrame, max_bits: int, shard_rows: int, num_trees: int
) -> DataFrame:
    """Assign each `fingerprint` to every `shard` it belongs to in each `tree`.

    Shards are split until they have at most `shard_rows` rows. Only a shard too dense to split can
    exceed the limit, and the number of fingerprints within a few bits of each other bounds its size.
    """
    members = fingerprints.selectExpr(
        f"explode(sequence(0, {num_trees - 1})) AS tree",
        "0L AS shard",
        "fingerprint",
        "false AS dense",
    )
    finished = []
    while True:
        sizes = (
            members.filter("NOT dense")
            .groupBy(*SHARD_KEY)
            .agg(count("*").alias("rows"))
        )
        oversized = sizes.filter(col("rows") > shard_rows)
        large_shards, stats = write_scratch_table_with_metrics(
            oversized, "large-shards", count=count("*")
        )
        if not stats["count"]:
            parts = (
                part.select(*SHARD_KEY, "fingerprint") for part in (*finished, members)
            )
            return reduce(DataFrame.union, parts)
        with_sizes = join_lookup(
            members, large_shards, SHARD_KEY, spread_by=["fingerprint"]
        )
        finished.append(with_sizes.filter(isnull("rows")))
        subshards = _split(
            with_sizes.filter(isnotnull("rows")), max_bits, shard_rows, num_trees
        )
        members = write_scratch_table(subshards, "shards")


def _split(
    members: DataFrame, max_bits: int, shard_rows: int, num_trees: int
) -> DataFrame:
    """Split oversized shards by descending several tree levels. `rows` holds each shard's size."""

    def assign_leaves(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        tree, shard, row_count, _ = (value.as_py() for value in key)
        fingerprints = _fingerprints_as_uint64(bucket)
        is_sample = bucket["is_guide"].to_numpy()
        sample = np.sort(fingerprints[is_sample])
        # Target half the limit to allow for sampling error.
        leaf_rows = max(
            len(sample) * shard_rows / row_count / 2, min(MIN_SAMPLE_ROWS, shard_rows)
        )
        metrics = get_tree_metrics(tree, num_trees, max_bits)
        leaves = list(
            partition_into_leaves(fingerprints[~is_sample], sample, leaf_rows, metrics)
        )
        leaf_ids = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
        return pa.table(
            {
                "tree": np.full(len(leaf_ids), tree, np.int32),
                "shard": np.full(len(leaf_ids), shard),
                "leaf": leaf_ids,
                "fingerprint": np.concatenate(leaves).view(np.int64),
                "dense": np.full(len(leaf_ids), len(leaves) == 1),
            }
        )

    num_buckets = ceil(col("rows") / LANE_ROWS)
    bucket_id = pmod(xxhash64("fingerprint"), num_buckets)
    samples = members.filter(
        is_sampled(struct(*SHARD_KEY, "fingerprint"), GUIDE_ROWS / col("rows"))
    )
    all_bucket_ids = explode(sequence(lit(0), num_buckets - 1))
    bucket_key = (*SHARD_KEY, "rows", "lane")
    return (
        members.withColumns({"lane": bucket_id, "is_guide": lit(False)})
        .unionByName(
            samples.withColumns({"lane": all_bucket_ids, "is_guide": lit(True)})
        )
        .groupBy(*bucket_key)
        .applyInArrow(
            assign_leaves,
            "tree int, shard long, leaf long, fingerprint long, dense boolean",
        )
        .select(
            "tree", xxhash64("shard", "leaf").alias("shard"), "fingerprint", "dense"
        )
    )


def _fingerprints_as_uint64(rows: pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)

"""Bloom filter cascade for exact membership tests over a known universe of keys.

Larisch et al., "CRLite" (2017). The first level holds the listed keys, the second holds the first
level's false positives from the universe, the third holds the listed keys that are false positives
of the second, and so on until none remain. A key is listed if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    col,
    count,
    lit,
    struct,
    transform,
    xxhash64,
)

from tillhouse.sources.scratch import write_scratch_table_with_metrics

# Caps each level's false positive rate at 1 / 2 ** MIN_PROBES.
MIN_PROBES = 6
MAX_LEVELS = 64


class BloomLevel(NamedTuple):
    """One Bloom filter: its cascade depth, probes per key, and bit array as 64-bit words."""

    depth: int
    probes: int
    words: np.ndarray


class BloomCascade:
    """A Bloom filter cascade whose levels are broadcast to the executors."""

    def __init__(self, spark: SparkSession, levels: Sequence[BloomLevel]):
        self.levels = levels
        self._shared = spark.sparkContext.broadcast([tuple(level) for level in levels])

    def are_listed(self, keys: Column) -> Column:
        """Return a membership flag for each key in an array. Keys must belong to the universe."""
        broadcast_levels = self._shared

        @arrow_udf("array<boolean>")
        def probe(digests: pa.Array) -> pa.Array:
            flat = digests.flatten()
            high, low = _split_hashes(flat)
            candidates = np.arange(len(flat))
            is_listed = np.zeros(len(flat), bool)
            for depth, num_probes, words in broadcast_levels.value:
                for i in range(num_probes):
                    word_index, bit_mask = _probe_position(
                        high[candidates], low[candidates], depth, i, len(words)
                    )
                    candidates = candidates[words[word_index] & bit_mask != 0]
                is_listed[candidates] ^= True
            offsets = digests.offsets.to_numpy()
            return pa.ListArray.from_arrays(offsets - offsets[0], is_listed)

        return probe(transform(keys, _hash_key))


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade | None:
    """Build a cascade from the inputs' `key` columns, or return None if it exceeds `max_bytes`.

    `universe` may contain duplicates. It is scanned twice, and only keys that pass the first level
    are shuffled. The cascade takes a few bytes per listed key and grows logarithmically with the
    size of the universe.
    """
    spark = listed.sparkSession
    included, num_included = _materialize_and_count(listed.select("key").distinct())
    excluded = universe.select("key")
    num_excluded = excluded.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomLevel] = []
    while num_included:
        if len(levels) == MAX_LEVELS:
            raise RuntimeError("two different keys have the same 128-bit digest")
        num_probes = max(
            math.ceil(math.log2(1 + num_excluded / num_included)), MIN_PROBES
        )
        num_words = math.ceil(num_included * num_probes / math.log(2) / 64)
        if (max_bytes := max_bytes - 8 * num_words) < 0:
            return None
        levels.append(_build_level(included, len(levels), num_probes, num_words))
        false_positives = excluded.filter(
            BloomCascade(spark, levels[-1:]).are_listed(array("key"))[0]
        )
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        excluded, num_excluded = included, num_included
        included, num_included = _materialize_and_count(false_positives)
    return BloomCascade(spark, levels)


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    keys, metrics = write_scratch_table_with_metrics(keys, "level", count=count("*"))
    return keys, metrics["count"]


def _build_level(
    keys: DataFrame, depth: int, num_probes: int, num_words: int
) -> BloomLevel:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.uint64)
        for batch in batches:
            for i in range(num_probes):
                np.bitwise_or.at(
                    words,
                    *_probe_position(
                        *_split_hashes(batch["digest"]), depth, i, num_words
                    ),
                )
        nonzero = np.flatnonzero(words)
        yield pa.record_batch({"index": nonzero, "bits": words[nonzero].view(np.int64)})

    merged_words = (
        keys.select(_hash_key(col("key")).alias("digest"))
        .mapInArrow(set_bits, "index bigint, bits bigint")
        .groupBy("index")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged_words["index"].to_numpy()] = merged_words["bits"].to_numpy()
    return BloomLevel(depth, num_probes, words.view(np.uint64))


def _hash_key(key: Column) -> Column:
    return struct(
        xxhash64(lit(1), key).alias("high"), xxhash64(lit(2), key).alias("low")
    )


def _split_hashes(digests: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in digests.flatten()]


def _probe_position(
    high: np.ndarray, low: np.ndarray, depth: int, probe_index: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a probe's word index and bit mask. Mixing keeps all levels' probes independent."""
    mixed = high + np.uint64(64 * depth + probe_index) * low
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> 31) * np.uint64(multiplier)
    return (mixed >> 6) % num_words, np.uint64(1) << (mixed >> 58)

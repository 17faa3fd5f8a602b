"""Test that Bloom prefiltering lets most rows skip the shuffle without misclassifying any."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from tests.compare import assert_same_rows
from tests.rows import staged
from tillhouse.operators import sieve


def with_hash_key(df):
    return df.withColumn("key", when(col("id") != 1, md5(col("id").cast("string"))))


@pytest.mark.parametrize(
    "words", [sieve.BLOOM_FILTER_WORDS, 4], ids=["roomy", "crowded"]
)
@pytest.mark.parametrize("first_stored, certain", [(2900, "new"), (100, "known")])
def test_prefilter_leaves_only_unresolved_rows_to_compare(
    large_spark, monkeypatch, words, first_stored, certain
):
    monkeypatch.setattr(sieve, "_WORD", f"pmod(_fingerprint, {words})")
    incoming_df = with_hash_key(large_spark.range(3000).union(large_spark.range(2)))
    result = sieve.prefilter_rows(
        incoming_df, with_hash_key(large_spark.range(first_stored, 5000)), "key"
    )
    resolved, unresolved, existing = (
        df.collect() for df in (getattr(result, certain), result.unsure, result.stored)
    )
    assert_same_rows(resolved + unresolved, incoming_df.collect())
    resolvable_ids = (
        range(2, first_stored) if certain == "new" else range(first_stored, 3000)
    )
    assert {row.id for row in resolved} <= set(resolvable_ids)
    assert (len(resolved) == len(resolvable_ids)) == (words == sieve.BLOOM_FILTER_WORDS)
    assert {row.key for row in unresolved if row.id >= first_stored} <= {
        row.key for row in existing
    }


def test_pack_hash_preserves_key_uniqueness(spark):
    keys = ["61" * 16, "a" * 16, "ab" * 16, "AB" * 16, "ab" * 16 + "\n", "", "\0", None]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    packed = [row[0] for row in df.select(F.hex(sieve.pack_hash("key"))).collect()]
    assert len(set(packed)) == len(keys)
    assert (packed[0], packed[-1]) == (keys[0], None)

"""Corpus preprocessing pipeline: quality filtering, deduplication, PII masking and packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet and read back, so losing an executor recomputes at most one stage. See the
operators' docstrings for how nulls, duplicate rows and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.personal_data import mask_personal_data
from tillhouse.llm.quality import filter_by_policy
from tillhouse.llm.queries import packed_pieces, read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import write_scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    return filter_by_policy(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and update `n_chars` if the column is present."""
    return mask_personal_data(docs, "n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return packed_pieces(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs

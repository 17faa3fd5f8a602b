"""Token counting without materializing token ids.

A pre-token yields the same pieces in any context, so pieces are counted once per distinct pre-token
in the corpus. The counts are then joined to each document's pre-token frequencies and summed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Chunks, group_by_parent_index, split_batches
from tillhouse.llm.columns import sanitized_text
from tillhouse.llm.tokenizing import BATCH_BYTES, ChunkTokenizer, broadcast_tokenizer
from tillhouse.llm.vocabulary import build_frequency_filter
from tillhouse.sources.scratch import write_scratch_table

BROADCAST_BYTES = 32 << 20
# Per-row overhead of a broadcast hash table, excluding the text.
ROW_BYTES = 64
DOCUMENT_KEY = ("doc_id", "text_hash", "n_bytes")


def count_tokens(
    documents: DataFrame, tokenizer_file: str, *, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens`, as counted by `tokenizers`.

    Frequent pre-tokens, up to `broadcast_bytes`, use a broadcast join, so only the rare ones are
    shuffled. The texts are read twice and never materialized or shuffled.

    Null or empty text has zero bytes and tokens. Texts are never truncated, duplicate rows and
    null ids are preserved, and other columns are ignored.
    """
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    vocabulary = write_scratch_table(
        _count_pieces_per_pre_token(texts, tokenizer_json), "pre-tokens"
    )
    entry_bytes = octet_length("pre_token") + ROW_BYTES
    is_frequent, _ = build_frequency_filter(vocabulary, entry_bytes, broadcast_bytes)
    frequent_vocab = vocabulary.filter(is_frequent).select("pre_token", "pieces")
    rare_vocab = vocabulary.filter(~is_frequent).select(
        "pre_token", expr("0L AS lane"), "pieces"
    )

    token_count = F.sum(col("frequency") * coalesce("pieces", lit(1)))
    unmatched_pre_token = when(isnull("pieces"), col("pre_token")).alias("pre_token")
    return (
        _pre_token_frequencies(texts, tokenizer_json)
        .join(broadcast(frequent_vocab), "pre_token", "left")
        .groupBy(*DOCUMENT_KEY, unmatched_pre_token)
        .agg(token_count.alias("frequency"), count_if("is_first").alias("copies"))
        # Each document's matched subtotal has a null pre-token. Salt these rows to avoid join skew.
        .withColumn(
            "lane", when(isnull("pre_token"), xxhash64(*DOCUMENT_KEY)).otherwise(0)
        )
        .join(rare_vocab, ["pre_token", "lane"], "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(token_count.alias("tokens"), F.sum("copies").alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_bytes", expr("coalesce(tokens, 0) div copies AS n_tokens"))
    )


def _count_pieces_per_pre_token(
    texts: DataFrame, tokenizer_json: Broadcast
) -> DataFrame:
    """Return each distinct `pre_token` in the corpus with its `occurrences` and `pieces` count."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks, pre_tokens in _pre_tokenize_batches(batches, tokenizer_json):
            chunk_counts = np.bincount(chunks.codes)[pre_tokens.owners()]
            counts = np.bincount(pre_tokens.codes, chunk_counts).astype(np.int64)
            yield pa.record_batch(
                {"pre_token": pre_tokens.distinct, "occurrences": counts}
            )

    @arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(ChunkTokenizer(tokenizer_json.value).piece_counts, batches)

    return (
        texts.select("text")
        .mapInArrow(count_occurrences, "pre_token string, occurrences bigint")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _pre_token_frequencies(texts: DataFrame, tokenizer_json: Broadcast) -> DataFrame:
    """Return each document's `frequency` per `pre_token` (or nulls), marking one row `is_first`."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunks, pre_tokens in _pre_tokenize_batches(batches, tokenizer_json):
            codes_by_chunk = pa.ListArray.from_arrays(
                pre_tokens.offsets, pre_tokens.codes
            )
            for row_slice, part in chunks.parts():
                codes = part.joined(codes_by_chunk)
                keys = (
                    codes.value_parent_indices().to_numpy() << 32
                    | codes.values.to_numpy()
                )
                keys, counts = np.unique(keys, return_counts=True)
                entries = pa.StructArray.from_arrays(
                    [pre_tokens.distinct.take(keys & 0xFFFFFFFF), counts],
                    ["pre_token", "frequency"],
                )
                counts_by_row = group_by_parent_index(keys >> 32, entries, len(codes))
                yield batch[row_slice].select(DOCUMENT_KEY).append_column(
                    "counted", counts_by_row
                )

    # Duplicate rows are aggregated together and exploded again later. Salting by partition id
    # limits each group to one input partition, however many duplicates the table has.
    salted_hash = xxhash64("text", spark_partition_id())
    keyed = texts.withColumns(
        {"text_hash": salted_hash, "n_bytes": octet_length("text").cast("bigint")}
    )
    counts_col = (
        lit(None)
        .cast("array<struct<pre_token string, frequency bigint>>")
        .alias("counted")
    )
    return (
        keyed.mapInArrow(
            count_pre_tokens, keyed.select(*DOCUMENT_KEY, counts_col).schema
        )
        .select(*DOCUMENT_KEY, posexplode_outer("counted").alias("position", "entry"))
        .select(*DOCUMENT_KEY, "entry.*", expr("coalesce(position, 0) = 0 AS is_first"))
    )


def _pre_tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Chunks, Chunks]]:
    """Yield each batch with its text chunks and the pre-tokens of its distinct chunks."""
    tokenizer = ChunkTokenizer(tokenizer_json.value)
    for batch in split_batches(batches, BATCH_BYTES):
        chunks = tokenizer.cut(batch["text"])
        yield batch, chunks, tokenizer.pre_tokens(chunks.distinct)

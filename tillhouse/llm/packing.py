"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the context window. Packing is planned from the histogram of
piece lengths using the minimum bin slack heuristic, and each piece is assigned a slot by its rank
in that histogram. Token ids are stored as bytes, encoded as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.batches import split_batches
from tillhouse.llm.bin_slack import plan_packing_patterns
from tillhouse.llm.columns import unique_column_name, sanitized_text
from tillhouse.llm.tokenizing import BATCH_BYTES, ChunkTokenizer, broadcast_tokenizer
from tillhouse.operators.ordering import add_row_numbers, assign_unique_ids

ID_BYTES = 4
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "copies",
    "windows",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the ids into full windows plus a remainder.

    Each piece has `doc_id`, `start` (its offset in the document), `length`, `doc_tokens` and `ids`.
    Null or empty text yields only `end_id`. Text is never truncated, duplicate rows and null ids
    produce their own pieces, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(tokenizer_broadcast.value)
        for batch in split_batches(batches, BATCH_BYTES):
            chunks = tokenizer.cut(batch["text"])
            ids_by_chunk = tokenizer.ids(chunks.distinct)
            for rows, part in chunks.parts():
                yield _split_into_pieces(
                    batch["doc_id"][rows], part.joined(ids_by_chunk), capacity, end_id
                )

    texts_df = documents.select("doc_id", sanitized_text().alias("text"))
    numeric_fields = "start bigint, length bigint, doc_tokens bigint"
    return texts_df.mapInArrow(
        tokenize_batches,
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, {numeric_fields}, ids binary",
    )


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence, both zero-based and without gaps.

    All other columns are preserved. Equal-length pieces are assigned in `doc_id` and `start` order,
    regardless of their number or partitioning. The driver collects only one count per length.
    """
    join_key = unique_column_name(pieces, "piece")
    keyed_df, _ = assign_unique_ids(pieces.drop("sequence_id", "offset"), join_key)
    length_counts = dict(keyed_df.groupBy("length").agg(count("*")).collect())
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )
    sort_keys = ["length", "doc_id", "start", join_key]
    assignments_df = (
        add_row_numbers(keyed_df.select(*sort_keys), "rank", sort_keys)
        .join(broadcast(slots_df), "length")
        .withColumn("index", col("rank") - col("first_rank"))
        .filter("index >= 0 AND index < copies * windows")
        .selectExpr(
            join_key,
            "first_sequence + index % windows AS sequence_id",
            "first_offset + index div windows * length AS offset",
        )
    )
    # Assignment rows are narrow, and a shuffle hash join avoids sorting pieces with their token ids.
    return keyed_df.join(assignments_df.hint("shuffle_hash"), join_key).drop(join_key)


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and piece `lengths` for attention masks.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.length").alias("lengths"),
            when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    terminated_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4"
    )
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
    byte_offsets = (ID_BYTES * np.append(0, np.cumsum(lengths))).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(terminated_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length in each packing pattern to its piece ranks. `capacity` bounds the table size."""
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(lengths, accumulate(map(length_counts.get, lengths), initial=1))
    )
    slots, sequence_id = [], 0
    for pattern in plan_packing_patterns(length_counts, capacity):
        offset = 0
        for length, copies in pattern.copies.items():
            slot = (
                length,
                next_rank[length],
                copies,
                pattern.windows,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(SLOT_COLUMNS, slot)))
            next_rank[length] += copies * pattern.windows
            offset += copies * length
        sequence_id += pattern.windows
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(SLOT_COLUMNS, pa.int64()))
    )

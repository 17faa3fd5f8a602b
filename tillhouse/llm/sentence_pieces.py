"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at boundaries that no piece can span. Each distinct word in the corpus is
segmented once using the lattice, and a document's ids are the concatenation of its words' ids.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import Chunks, chunk_texts, split_batches
from tillhouse.llm.columns import sanitized_text
from tillhouse.llm.lattice import segment_words
from tillhouse.llm.piece_model import WORD_MARK, PieceModel
from tillhouse.llm.vocabulary import build_frequency_filter
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import assign_unique_ids
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import write_scratch_table

BROADCAST_BYTES = 128 << 20
BATCH_BYTES = 12 << 20
# Each word expands to dozens of lattice edges, which a task should be able to sort in memory.
WORDS_PER_TASK = 25_000
IDS_TYPE = pa.list_(pa.int32())

WordSplitter = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, Chunks]]
]


def encode(
    documents: DataFrame, model: PieceModel, *, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, token `ids` and `round_trip` (whether they decode to its text).

    Segmented words are broadcast, most frequent first, up to `broadcast_bytes`. Any remaining words
    are joined to their documents, which shuffles the texts once.

    No BOS or EOS id is added, so null or empty text has no ids. Texts and words are never
    truncated, duplicate rows and null ids are preserved, and other columns are ignored.
    Ties between unigram paths are broken in favour of the longer final piece.
    """
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    splitter = _make_word_splitter(model)
    decoder = _make_decoder(model)
    lexicon = _build_lexicon(texts, model, splitter)
    id_bytes, token_id_type = (
        (2, "smallint") if len(model.spellings) <= 1 << 15 else (4, "int")
    )
    lexicon = lexicon.withColumn("ids", col("ids").cast(f"array<{token_id_type}>"))
    entry_bytes = octet_length("word") + id_bytes * size("ids") + 8
    is_frequent, fits_in_broadcast = build_frequency_filter(
        lexicon, entry_bytes, broadcast_bytes
    )
    frequent_words = lexicon.filter(is_frequent).select("word", "ids").toArrow()
    frequent_words = documents.sparkSession.sparkContext.broadcast(frequent_words)
    if not fits_in_broadcast:
        texts = _with_rare_words(
            texts, lexicon.filter(~is_frequent), frequent_words, splitter
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in splitter(batches):
            lexicon_batches = frequent_words.value.to_batches()
            if not fits_in_broadcast:
                lexicon_batches.append(
                    pa.RecordBatch.from_struct_array(batch["rare"].flatten())
                )
            ids_by_word = _lookup_token_ids(words.distinct, lexicon_batches)
            for row_slice, part in words.parts():
                ids = part.joined(ids_by_word)
                rows = batch[row_slice]
                matches = pc.equal(decoder(ids), rows["text"].cast(pa.binary()))
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": ids, "round_trip": matches}
                )

    id_type = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(
        encode_batches, f"doc_id {id_type}, ids array<int>, round_trip boolean"
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    An encode/decode round trip preserves the text, except that U+2581 becomes a space.
    """
    return make_valid_utf8(
        arrow_udf(_make_decoder(model), "binary")(ids).cast("string")
    )


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    vocab_size = len(model.spellings)
    bytes_by_id = pa.array([*model.spellings, b"", *model.openings])
    is_nonempty = np.array([*map(bool, model.spellings), False])

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(vocab_size).to_numpy()
        ids = np.where((ids < 0) | (ids > vocab_size), vocab_size, ids)
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        nonempty_indices = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size + 1
        pieces = pa.ListArray.from_arrays(
            offsets, bytes_by_id.take(ids), mask=id_lists.is_null()
        )
        return pc.binary_join(pieces, b"")

    return to_bytes


def _make_word_splitter(model: PieceModel) -> WordSplitter:
    """Return a function that yields small batches, each paired with its texts split into words."""
    word_starts = model.word_starts()
    prefix = model.prefix

    def split_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
        for batch in split_batches(batches, BATCH_BYTES):
            texts = pc.replace_substring(
                batch["text"].cast(pa.string()), WORD_MARK, " "
            )
            prefixes = pc.if_else(pc.equal(texts, ""), "", prefix)
            prefixed = pc.binary_join_element_wise(prefixes, texts, "")
            yield batch, chunk_texts(
                prefixed, lambda data, _: word_starts[np.roll(data, 1), data]
            )

    return split_words


def _build_lexicon(
    texts: DataFrame, model: PieceModel, splitter: WordSplitter
) -> DataFrame:
    """Return each distinct `word` in the corpus with its `occurrences` and token `ids`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in splitter(batches):
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.codes)}
            )

    vocabulary, max_words = assign_unique_ids(
        texts.select("text")
        .mapInArrow(count_words, "word string, occurrences bigint")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences")),
        "word_id",
    )
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), max_words // WORDS_PER_TASK
    )
    partitioned = vocabulary.repartition(num_partitions, "word_id")
    segmented = segment_words(partitioned, model).join(
        partitioned.hint("shuffle_hash"), "word_id"
    )
    return write_scratch_table(segmented.drop("word_id"), "lexicon")


def _with_rare_words(
    texts: DataFrame,
    rare_words: DataFrame,
    frequent_words: Broadcast,
    splitter: WordSplitter,
) -> DataFrame:
    """Add a `rare` column with the `word` and `ids` of each text's non-broadcast words."""

    def find_missing_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in splitter(batches):
            is_missing = _lookup_token_ids(
                words.distinct, frequent_words.value.to_batches()
            ).is_null()
            is_rare = is_missing.to_numpy(zero_copy_only=False)[words.codes]
            keys = np.unique(words.owners()[is_rare] << 32 | words.codes[is_rare])
            columns = [
                batch["text_hash"].take(keys >> 32),
                words.distinct.take(keys & 0xFFFFFFFF),
            ]
            yield pa.record_batch(columns, ["text_hash", "word"])

    # Hash collisions are harmless: colliding texts share a word set and just get unused entries.
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    rare_words_by_text = (
        hashed.select("text_hash", "text")
        .mapInArrow(find_missing_words, "text_hash bigint, word string")
        .join(rare_words, "word")
        .groupBy("text_hash")
        .agg(collect_set(struct("word", "ids")).alias("rare"))
    )
    return join_lookup(hashed, rare_words_by_text, ["text_hash"], spread_by=["doc_id"])


def _lookup_token_ids(words: pa.Array, lexicon: list[pa.RecordBatch]) -> pa.ListArray:
    """Return each distinct word's `ids`, or null. The hash table is built on `words` only."""
    lexicon_words = pa.chunked_array([batch["word"] for batch in lexicon], words.type)
    word_indices = pc.index_in(lexicon_words, words).fill_null(-1).to_numpy()
    is_match = word_indices >= 0
    masks = np.split(
        is_match, np.cumsum([len(batch) for batch in lexicon], dtype=np.int64)
    )
    matched_ids = [
        batch["ids"].filter(mask).cast(IDS_TYPE) for batch, mask in zip(lexicon, masks)
    ]
    ids = pa.chunked_array(matched_ids, IDS_TYPE).combine_chunks()
    positions = np.full(len(words), -1)
    positions[word_indices[is_match]] = np.arange(len(ids))
    return ids.take(pa.array(positions, mask=positions < 0))

"""Test token counts and chunked token IDs against full-text encoding with `tokenizers`."""

from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    load_sample_rows,
)
from tillhouse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import ChunkTokenizer, broadcast_tokenizer, tokenizer_path


def reference_token_counts(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        yield doc_id, len(text.encode()), len(
            tokenizer.encode(text, add_special_tokens=False)
        )


def test_token_counts_match_reference_tokenizer(spark, tmp_path, data_root):
    rows = make_edge_case_rows(
        *generate_random_texts(1), "a " * 2048, "a " * 2049, "x" * 20_000
    ) + load_sample_rows(data_root)
    create_documents_df(spark, tmp_path, rows)
    expected = (
        (*row, row[2] > 2048)
        for row in reference_token_counts(COUNTING_TOKENIZER, rows)
    )
    assert_same_multiset(token_counts(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize(
    "name, limit", [(COUNTING_TOKENIZER, 0), (PACKING_TOKENIZER, 20_000)]
)
def test_pre_tokens_over_broadcast_limit_fall_back_to_join(
    large_spark, tmp_path, name, limit
):
    rows = make_edge_case_rows(*generate_random_texts(2))
    documents_df = create_documents_df(large_spark, tmp_path, rows)
    counts_df = count_tokens(documents_df, tokenizer_path(name), broadcast_bytes=limit)
    assert_same_multiset(counts_df.collect(), reference_token_counts(name, rows))


def test_preserves_duplicate_rows_within_and_across_partitions(large_spark, tmp_path):
    rows = (
        [(1, "the same words again")] * 500
        + [(None, None)] * 500
        + [(1, "other words")]
    )
    documents_df = create_documents_df(large_spark, tmp_path, rows).repartition(7)
    counts_df = count_tokens(
        documents_df, tokenizer_path(COUNTING_TOKENIZER), broadcast_bytes=0
    )
    assert_same_multiset(
        counts_df.collect(), reference_token_counts(COUNTING_TOKENIZER, rows)
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_chunking_preserves_token_ids(name):
    tokenizer = ChunkTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    texts = generate_random_texts(3, count=5000)
    chunks = tokenizer.cut(pa.array(["left out", *texts])[1:])
    encodings = tokenizer.library.encode_batch(texts, add_special_tokens=False)
    assert chunks.joined(tokenizer.ids(chunks.distinct)).to_pylist() == [
        encoding.ids for encoding in encodings
    ]


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        broadcast_tokenizer(spark, path)

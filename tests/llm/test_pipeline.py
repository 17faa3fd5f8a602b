"""Test the pipeline end to end, and every query on empty tables. All PII is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_clean_text,
    write_documents,
    write_table,
)
from tillhouse.llm import queries
from tillhouse.llm.tokenizing import tokenizer_path

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
LEADING_COLUMNS = {
    corpus_pipeline.run: f"{PIECES_SCHEMA}, ids binary",
    queries.quality_ledger: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.license_signatures: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    ),
    queries.minimum_slack_packing: PIECES_SCHEMA,
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    queries.hilbert_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.sentencepiece_lattice: "doc_id bigint, n_tokens bigint, ids array<int>",
    queries.url_cascade: "page_id bigint, host string, path string, rule string, verdict string",
}


def test_packs_only_filtered_deduplicated_and_masked_text(spark, tmp_path):
    rng = Random(1)
    clean_text = generate_clean_text(rng, 80)
    dup_text = generate_clean_text(rng, 900)
    long_text = generate_clean_text(rng, 3000)
    rows = [
        (1, f"{clean_text}Write to jo [at] example [dot] org."),
        # If deduplication ran first, it would keep only this copy, which fails the quality filter.
        (2, "".join(char.upper() if char.isascii() else char for char in dup_text)),
        *[
            (3, dup_text),
            (3, dup_text),
            (4, dup_text),
            (5, f"{dup_text} again"),
            (None, dup_text),
        ],
        *[(6, long_text), (7, None), (8, ""), (9, "too short")],
    ]
    ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, write_documents(tmp_path, rows)).collect()
    ):
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {1: f"{clean_text}Write to [EMAIL].", 3: dup_text, 6: long_text}


def test_deduplication_preaggregates_and_shuffles_text_once(
    large_spark, tmp_path, capsys
):
    docs_df = create_documents_df(large_spark, tmp_path, make_edge_case_rows())
    corpus_pipeline.remove_near_duplicates(
        large_spark, docs_df, str(tmp_path)
    ).explain()
    # explain() prints the final operator first; the first FileScan reads the documents.
    downstream_plan, _, scan = capsys.readouterr().out.partition("FileScan")
    assert "text#" in scan.partition("]")[0]
    assert downstream_plan.count("Exchange") == 1
    assert downstream_plan.index("Exchange") < downstream_plan.index("partial_first")


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_deduplication_keeps_one_unchanged_row_per_cluster(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    docs_df = create_documents_df(spark, tmp_path, make_edge_case_rows())
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, docs_df, str(tmp_path)
    )
    expected = {
        row for row in docs_df.collect() if row.doc_id == 0 or (row.text or "").strip()
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_multiset(deduplicated_df.collect(), expected)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    embeddings_schema = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    write_table(tmp_path, "embeddings", embeddings_schema, [])
    write_table(tmp_path, "pages", {"page_id": pa.int64(), "url": pa.string()}, [])
    result_df = query(spark, write_documents(tmp_path, []))
    assert result_df.collect() == []
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])

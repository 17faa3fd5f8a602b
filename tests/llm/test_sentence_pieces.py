"""Test the lattice tokenizer against the SentencePiece library and by round trip."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    load_sample_rows,
    write_documents,
)
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.queries import PIECE_MODEL, sentencepiece_lattice
from tillhouse.llm.sentence_pieces import decode, encode
from tillhouse.llm.tokenizing import tokenizer_path

REPETITIVE_TEXTS = [
    unit * count
    for unit in (" ", "a", "=", "ab", "é")
    for count in (2, 3, 7, 17, 33, 50)
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture
def proto():
    return ModelProto.FromString(Path(tokenizer_path(PIECE_MODEL)).read_bytes())


def test_bpe_ids_match_sentencepiece_and_round_trip(
    spark, tmp_path, data_root, library
):
    pieces = [
        library.id_to_piece(piece_id).replace("▁", "")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *generate_random_texts(1),
        *generate_random_texts(2, pieces),
        *REPETITIVE_TEXTS,
        "a ▁b▁",
        "ha" * 10_000,
    ]
    rows = make_edge_case_rows(*texts) + load_sample_rows(data_root)[:40]
    encoded = [
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    actual = sentencepiece_lattice(spark, write_documents(tmp_path, rows)).collect()
    assert_same_multiset(
        actual,
        ((doc_id, len(ids), ids, round_trips) for doc_id, ids, round_trips in encoded),
    )


def test_unigram_ids_match_sentencepiece_when_words_exceed_broadcast_limit(
    large_spark, tmp_path, proto
):
    # Synthetic scores that sum without rounding error and avoid ties between different pieces.
    rng = Random(1)
    for piece in proto.pieces[259:]:
        piece.score = -rng.randint(2**12, 2**16) / 2**12
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = SentencePieceProcessor(model_file=str(path))

    rows = [
        *enumerate(
            [
                *generate_random_texts(3),
                *REPETITIVE_TEXTS,
                *EDGE_CASE_TEXTS,
                *["the same words"] * 90,
            ]
        )
    ]
    docs_df = create_documents_df(large_spark, tmp_path, rows + rows[:5])
    result_df = encode(docs_df, PieceModel(str(path)), broadcast_bytes=500).select(
        "doc_id", "ids"
    )
    expected = (
        (doc_id, unigram.encode(text or "")) for doc_id, text in rows + rows[:5]
    )
    assert_same_multiset(result_df.collect(), expected)


def test_decode_handles_special_and_invalid_ids(spark, library):
    valid_id_lists = [
        [],
        [1, *library.encode(" two  words"), 2],
        [0, 300],
        [3 + 0xFF, 300],
    ]
    id_lists = [*valid_id_lists, None, [None, -1, 300, 32_000]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    actual = ids_df.select(
        decode(col("ids"), PieceModel(tokenizer_path(PIECE_MODEL)))
    ).collect()
    assert [text for (text,) in actual] == [
        *map(library.decode, valid_id_lists),
        None,
        "om",
    ]


def test_rejects_model_without_byte_fallback(tmp_path, proto):
    proto.trainer_spec.byte_fallback = False
    (path := tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel(str(path))

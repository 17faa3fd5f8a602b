"""Test that sequence packing preserves every document's token ids and needs little padding."""

import zlib
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_same_multiset,
    create_documents_df,
    generate_random_texts,
    make_edge_case_rows,
    load_sample_rows,
)
from tillhouse.llm.bin_slack import find_min_slack_subset, plan_packing_patterns
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from tillhouse.llm.queries import (
    PACKING_TOKENIZER,
    minimum_slack_packing,
    packed_pieces,
)
from tillhouse.llm.tokenizing import tokenizer_path


def test_min_slack_subset_is_optimal():
    rng = Random(1)
    for _ in range(300):
        counts = {length: rng.randint(0, 4) for length in rng.sample(range(1, 30), 4)}
        capacity, choices = rng.randint(0, 90), (
            range(count + 1) for count in counts.values()
        )
        subset_sums = (
            sum(map(int.__mul__, counts, copies)) for copies in product(*choices)
        )
        subset = find_min_slack_subset(counts, capacity)
        assert subset <= Counter(counts)
        assert sum(subset.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_packing_plan_uses_every_item_exactly_once_at_scale():
    rng = Random(2)
    counts = {
        length: rng.randint(0, 10**12 // (length + 200)) for length in range(1, 513)
    }
    packed_counts, n_bins = Counter(), 0
    for pattern in plan_packing_patterns(counts, 512):
        assert sum(length * copies for length, copies in pattern.copies.items()) <= 512
        packed_counts.update(
            {
                length: copies * pattern.windows
                for length, copies in pattern.copies.items()
            }
        )
        n_bins += pattern.windows
    assert packed_counts == Counter(counts)
    assert (
        sum(length * count for length, count in counts.items()) > 0.995 * 512 * n_bins
    )
    with pytest.raises(ValueError):
        list(plan_packing_patterns({513: 1}, 512))


def test_packed_ids_match_reference_tokenizer(large_spark, tmp_path, data_root):
    rows = make_edge_case_rows(
        *generate_random_texts(1), " a" * 2047, " a" * 2048
    ) + load_sample_rows(data_root)
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            data = ids[start : start + 2048].tobytes()
            expected.append(
                (doc_id, start, len(data) // 4, zlib.crc32(data), len(ids), data)
            )

    packed_df = packed_pieces(
        create_documents_df(large_spark, tmp_path, rows), with_ids=True
    )
    sequences = dict(
        assemble_sequences(packed_df, 2048, 0).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            *chunk[:5],
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed_df.collect()
    ]
    assert_same_multiset(actual, expected)


def test_sequences_are_contiguous_and_nearly_full(spark, data_root):
    seq_lengths = defaultdict(int)
    for chunk in (
        minimum_slack_packing(spark, str(data_root / "sf0.01")).sort("offset").collect()
    ):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 2048
    )
    assert sum(seq_lengths.values()) > 0.99 * 2048 * len(seq_lengths)


def test_pads_only_non_power_of_two_lengths(spark, tmp_path):
    docs_df = create_documents_df(spark, tmp_path, [(1, " a" * 7), (2, " a" * 6)])
    chunks_df = tokenize_and_split(
        docs_df, tokenizer_path(PACKING_TOKENIZER), capacity=10, end_id=1
    )
    sequences = assemble_sequences(
        assign_to_sequences(chunks_df, 10), 10, pad_id=9
    ).collect()
    trailing_ids = {
        row.n_tokens: np.frombuffer(row.ids, "<u4")[6:].tolist() for row in sequences
    }
    assert trailing_ids == {8: [257, 1], 7: [1, 9, 9, 9]}

"""Test approximate nearest-neighbour search against brute force."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_same_multiset, write_table
from tillhouse.llm import neighbours
from tillhouse.llm.hilbert import hilbert_keys
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.queries import hilbert_neighbours, read_table

TYPES = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def ranked_by_brute_force(rows):
    """Yield each query id with the scores of all its candidates, nearest first."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.float32([vector for _, vector in rows])
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (matrix.astype(float) * matrix[query_idx]).cumsum(axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        order = order[order != query_idx]
        yield ids[query_idx], dict(zip(ids[order].tolist(), scores[order].tolist()))


def validate_and_compute_recall(actual, rows):
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(actual):
        rows_by_query[row.query_id].append(row)
    for query_id, scores in ranked_by_brute_force(rows):
        query_rows = rows_by_query.pop(query_id)
        ids = {row.vec_id for row in query_rows}
        assert [row.rank for row in query_rows] == list(range(1, 21))
        assert [row[2:] for row in query_rows] == [
            entry for entry in scores.items() if entry[0] in ids
        ]
        hits.append(len(ids & set(list(scores)[:20])))
    assert not rows_by_query
    return np.mean(hits) / 20


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table(spark, data_dir, "embeddings").select(*TYPES).collect()
    assert (
        validate_and_compute_recall(hilbert_neighbours(spark, data_dir).collect(), rows)
        >= 0.95
    )


def test_clustered_and_duplicate_vectors_use_narrow_search_windows(
    large_spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 24))[rng.integers(60, size=6000)]
    matrix = (matrix + rng.normal(0, 0.05, matrix.shape)) * rng.uniform(
        0.9, 1, (6000, 1)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    radii = []
    original_search = neighbours._search_windows

    def search_spy(index, n_rows, radius, *args):
        radii.append(radius)
        return original_search(index, n_rows, radius, *args)

    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    # Most queries are held out from the calibration.
    monkeypatch.setattr(neighbours, "CALIBRATION_QUERIES", 100)
    vectors_df = read_table(
        large_spark, write_table(tmp_path, "vectors", TYPES, rows), "vectors"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=100
    )
    assert validate_and_compute_recall(result_df.collect(), rows) >= 0.9
    assert 8 * 2 * radii[0] < len(rows) / 4


def test_duplicate_rows_do_not_affect_windows_or_results(large_spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(1500, 8)).tolist()))
    duplicated_rows = rows * 4 + rows[:1] * 3000
    baseline_df, result_df = (
        hilbert_neighbours(
            large_spark, write_table(tmp_path / name, "embeddings", TYPES, input_rows)
        )
        for name, input_rows in (("once", rows), ("often", duplicated_rows))
    )
    actual = result_df.collect()
    assert validate_and_compute_recall(actual, rows) >= 0.95
    assert_same_multiset(actual, baseline_df.collect())


@pytest.mark.parametrize(
    "reaches, expected",
    [
        ([4800, 3300, 2400, 1750, 1350], 3),
        ([4000, 900, 200, 30, 28], 4),
        ([4000, 900], 2),
    ],
)
def test_adds_curve_only_if_it_reduces_comparisons(reaches, expected):
    assert neighbours._choose_curve_count(np.array(reaches)) == expected


def test_query_without_candidates_returns_no_rows(spark, tmp_path):
    data_dir = write_table(tmp_path, "embeddings", TYPES, [(0, [1, 2])])
    assert hilbert_neighbours(spark, data_dir).collect() == []


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [1, 0]),
        (-20, [-1, 0.5]),
        (1, [2, 2]),
        (2, [2, 2]),
        (3, [0, -1e30]),
        (4, [3, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_rows[:-1],
        (4, [3]),
        *valid_rows[:3],
        (None, [1, 1]),
        *zip(range(20, 999, 20), invalid_vectors),
    ]
    expected = [
        (query_id, rank, *entry)
        for query_id, scores in ranked_by_brute_force(valid_rows)
        for rank, entry in enumerate(scores.items(), 1)
    ]
    result_df = hilbert_neighbours(
        spark, write_table(tmp_path, "embeddings", TYPES, rows)
    )
    assert_same_multiset(result_df.collect(), expected)

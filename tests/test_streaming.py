"""Test that streaming jobs commit each micro-batch exactly once and handle late-arriving rows."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.rows import (
    index_by_key,
    make_fact,
    create_df,
    make_record,
    staged,
    write_file,
)
from tillhouse import Warehouse
from tillhouse.cli import STREAMS, TABLES
from tillhouse.session import get_shuffle_partitions
from tillhouse.streaming import day_close, live_tables, visits
from tillhouse.streaming.feed import Feed
from tillhouse.tables import FACTS, RAW_RECORDS, STAGING


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "progress"), files_per_batch=1)


@pytest.fixture
def arrive(feed):
    file_ids = count()
    return lambda table, *rows: write_file(
        Path(feed.folder, str(next(file_ids))), table, rows
    )


class CrashingWarehouse(Warehouse):
    """A warehouse that fails after publishing, before Spark commits the batch to its checkpoint."""

    def publish(self, draft):
        super().publish(draft)
        raise OSError("made-up crash")


@pytest.mark.parametrize(
    "job, source, table, column",
    [
        (
            live_tables.track_like_for_like,
            FACTS,
            live_tables.LIVE_FLAGS,
            "current_store_days",
        ),
        (
            live_tables.track_file_quality,
            RAW_RECORDS,
            live_tables.FILE_QUALITY,
            "records",
        ),
    ],
    ids=["like-for-like", "file quality"],
)
def test_rocksdb_state_recovers_after_crash(
    warehouse, feed, arrive, job, source, table, column
):
    rows = [
        make_fact(f"2024-03-0{day}") if source is FACTS else make_record()
        for day in (1, 2, 3)
    ]
    arrive(source, *rows[:2])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(CrashingWarehouse(warehouse.spark, warehouse.root), feed).awaitTermination()
    arrive(source, rows[2])
    original_conf = warehouse.spark.conf.getAll
    (query := job(warehouse, feed)).awaitTermination()
    assert warehouse.read(table).select(column).collect() == [(3,)]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert warehouse.spark.conf.getAll == original_conf


@pytest.mark.parametrize("job, table", [(visits.track_visits, visits.VISITS)])
def test_late_sale_writes_only_affected_rows(warehouse, feed, arrive, job, table):
    arrive(FACTS, *(make_fact(store_key=key) for key in range(300)))
    job(warehouse, feed).awaitTermination()
    existing_paths = set(warehouse.draft().paths(table))
    arrive(FACTS, make_fact("2024-03-05 09:00", store_key=7))
    job(warehouse, feed).awaitTermination()
    new_paths = set(warehouse.draft().paths(table)) - existing_paths
    assert 1 <= warehouse.spark.read.parquet(*new_paths).count() <= 2
    assert warehouse.read(table).count() == 300


@pytest.mark.parametrize("name", STREAMS)
def test_empty_file_leaves_tables_unchanged(large_spark, tmp_path, feed, arrive, name):
    warehouse = Warehouse(large_spark, str(tmp_path / "warehouse"))
    arrive(
        {"staging": RAW_RECORDS, "file-quality": RAW_RECORDS, "facts": STAGING}.get(
            name, FACTS
        )
    )
    STREAMS[name](warehouse, feed).awaitTermination()
    assert all(map(warehouse.draft().is_empty, TABLES))


def test_late_sale_updates_following_year_lfl_flag(warehouse, feed, arrive):
    for day, is_lfl in [
        ("2024-03-05", False),
        ("2023-03-09", True),
        ("2023-03-10", False),
    ]:
        arrive(FACTS, make_fact(day), make_fact("2024-03-05"))
        live_tables.track_like_for_like(warehouse, feed).awaitTermination()
        assert index_by_key(
            live_tables.get_latest_lfl_flags(warehouse), "year", "is_lfl"
        ) == {2024: is_lfl}


def test_state_store_can_use_fewer_partitions_than_session(
    spark, warehouse, feed, arrive
):
    session_partitions = get_shuffle_partitions(spark)
    arrive(FACTS, make_fact())
    live_tables.track_like_for_like(
        warehouse, replace(feed, state_partitions=2)
    ).awaitTermination()
    assert (
        len(list(Path(feed.checkpoint).glob("state/0/[0-9]*")))
        == 2
        < session_partitions
    )
    assert get_shuffle_partitions(spark) == session_partitions


def test_sales_day_closes_at_midnight_three_days_later(warehouse, feed, arrive):
    cutoff = datetime(2024, 3, 8)
    arrive(
        FACTS,
        *(
            make_fact(loaded_at=load_time)
            for load_time in (None, cutoff - timedelta(0, 1), cutoff)
        ),
    )
    day_close.close_days(warehouse, feed).awaitTermination()
    assert warehouse.read(day_close.DAY_CLOSE).first()[1:] == (2, 20, 1, 10, cutoff)
    assert warehouse.read(day_close.LATE_FACTS).select("loaded_at").collect() == [
        (cutoff,)
    ]


def test_visit_sessionization_is_independent_of_arrival_order(spark, warehouse):
    rng = Random(4)
    event_time = datetime(2024, 1, 29, 12)
    expected = []
    sales = []
    # The first visit lasts for days and crosses into February.
    for gap_minutes in [31, *[30] * 200, *rng.choices([0, 1, 29, 30, 31, 90], k=100)]:
        event_time += timedelta(minutes=gap_minutes)
        start, _, transactions = (
            (event_time, event_time, 0) if gap_minutes > 30 else expected.pop()
        )
        expected.append((start, event_time, transactions + 1))
        sales.append(make_fact(event_time))
    shuffled_sales = rng.sample(sales[190:], len(sales) - 190)
    for batch in (sales[:190], shuffled_sales[::2], shuffled_sales[1::2]):
        warehouse.apply(visits.add_visits, create_df(spark, FACTS, batch))
    actual_df = warehouse.read(visits.VISITS).select(
        "visit_start", "visit_end", "transactions"
    )
    assert_same_rows(actual_df.collect(), expected)

"""Test the CSV reader against Python's csv module using synthetic edge-case files."""

import csv
import io
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.rows import HEADERS, NOW, index_by_key, csv_text, create_df, make_record
from tillhouse.plans.staging import Delivery, stage
from tillhouse.sources.csv_deliveries import BLOCK_BYTES, list_files, read_records
from tillhouse.sources.landing import land_files
from tillhouse.tables import (
    CSV_FILES,
    FILE_KEY_COLUMNS,
    FILE_LOADS,
    STAGING,
    UNDECODABLE,
)

CSV_FRAGMENTS = [
    "a",
    "1",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\r",
    "\\",
    "é",
    "\U0001f3ec",
    "\0",
]


def generate_edge_case_csv(rng: Random) -> str:
    header = rng.sample(
        [*HEADERS, "Note", "customerid", "Two\nlines"], rng.randint(8, 13)
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.randint(0, 25)):
        num_fields = rng.choice([len(header)] * 4 + [0, 1, 3, 15])
        lengths = rng.choices([0, 1, 3, 60], [5, 5, 5, 1], k=num_fields)
        writer.writerow(
            "".join(rng.choices(CSV_FRAGMENTS, k=length)) for length in lengths
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)])


def parse_with_python(file_name: str, text: str) -> list[tuple]:
    rows = csv.DictReader(io.StringIO(text, newline=""))
    return [
        (file_name, record_no, *map(row.get, HEADERS))
        for record_no, row in enumerate(rows, 1)
    ]


def parse_with_spark(spark, inbox, **options) -> list:
    records_df = read_records(list_files(spark, str(inbox)), **options)
    return records_df.drop("received_at", UNDECODABLE).collect()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000, 61, 7])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, block_bytes):
    rng = Random(block_bytes)
    file_contents = {
        f"day {file_index} 100%+.csv": generate_edge_case_csv(rng)
        for file_index in range(12)
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        row
        for name, text in file_contents.items()
        for row in parse_with_python(name, text)
    ]
    assert_same_rows(
        parse_with_spark(spark, tmp_path, block_bytes=block_bytes), expected
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000, 61, 7])
def test_malformed_quoting_parses_consistently_across_block_sizes(
    spark, tmp_path, block_bytes
):
    rng, expected = Random(block_bytes), []
    for file_index in range(40):
        body = rng.choices(
            [*CSV_FRAGMENTS, ",", ',"', '",'], k=rng.choice([5, 50, 900])
        )
        text = ",".join(HEADERS) + "\n" + "".join(body)
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += parse_with_python(f"{file_index}.csv", text)
    assert_same_rows(
        parse_with_spark(spark, tmp_path, block_bytes=block_bytes), expected
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 61])
def test_loads_decodable_files_and_reports_invalid_utf8(
    spark, warehouse, tmp_path, block_bytes
):
    (inbox := tmp_path / "inbox").joinpath("north").mkdir(parents=True)
    records = [
        make_record(store_location=street) for street in ("Weg", "Mühlweg", "Mählweg")
    ]
    for name, data in {
        "latin1.csv": csv_text(records).encode("latin-1"),
        "header.csv": csv_text(records[:1], [*HEADERS, "Größe"]).encode("latin-1"),
        "cr.csv": csv_text(
            [make_record(store_location="A\rB"), make_record()], lineterminator="\r"
        ).encode(),
        "north/cr.csv": csv_text(records[1:]).encode(),
    }.items():
        (inbox / name).write_bytes(data)
    files_df = list_files(spark, str(inbox))
    delivery = Delivery.of_records(
        read_records(files_df, block_bytes), files_df.select(*FILE_KEY_COLUMNS)
    )
    warehouse.apply(stage, delivery, NOW)
    assert index_by_key(
        warehouse.read(FILE_LOADS), "file_name", "status", "processed", "reason"
    ) == {
        "latin1.csv": ("undecodable", None, "record 2: not UTF-8"),
        "header.csv": ("undecodable", None, "record 0: not UTF-8"),
        "cr.csv": ("loaded", 2, None),
        "north/cr.csv": ("loaded", 2, None),
    }
    staged_by_location = index_by_key(
        warehouse.read(STAGING), "store_location", "quantity"
    )
    assert staged_by_location.keys() == {
        "A\rB",
        make_record()["store_location"],
        "Mühlweg",
        "Mählweg",
    }


def test_unmatched_quote_does_not_force_large_file_into_one_partition(spark, tmp_path):
    text = csv_text([make_record(store_location="North")] * 4000).replace(
        ",A,", ',TV 32" wide,', 1
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    records_df = read_records(list_files(spark, str(tmp_path)), block_bytes=8000)
    partition_counts = [
        count for _, count in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 4000 and max(partition_counts) < 1400


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = csv_text(
        [make_record(store_location="1 Main St\nSpringfield, IL 62701")] * 4000
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    records_df = read_records(list_files(spark, str(tmp_path)), block_bytes=8000)
    partition_counts = records_df.groupBy(spark_partition_id()).count().collect()
    assert sum(count for _, count in partition_counts) == 4000
    assert max(count for _, count in partition_counts) < 1400


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 50])
def test_strips_byte_order_mark_from_header(spark, tmp_path, block_bytes):
    text = csv_text([make_record(), make_record(price="1")], quoting=csv.QUOTE_ALL)
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    records = parse_with_spark(spark, tmp_path, block_bytes=block_bytes)
    assert_same_rows(records, parse_with_python("a.csv", text))


def test_parses_long_values_and_quotes_in_unquoted_fields(spark, tmp_path):
    text = (
        csv_text([make_record(store_location='a "long",\nroad ' * 8000)])
        + '1,12" pizza,2\n3,B,4\n'
    )
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert_same_rows(
        parse_with_spark(spark, tmp_path), parse_with_python("a.csv", text)
    )


def test_empty_inbox_returns_no_records(spark, tmp_path):
    assert parse_with_spark(spark, tmp_path) == []


def test_landing_preserves_file_names_and_timestamps(spark, tmp_path):
    file_names = [
        "plain.csv",
        "_hidden",
        ".dot",
        "a/b:c*[d].csv",
        "é %41+.gz",
        "x~y.landed",
        "",
    ]
    file_names += ["я" * 300, "я" * 301, "x" * 9000, "@" + "0" * 64]
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123400)
    archive_rows = [
        {
            "file_name": name,
            "received_at": dst_gap_time,
            "csv_text": csv_text([make_record()]),
        }
        for name in file_names
    ]
    for _ in range(2):
        assert land_files(
            create_df(spark, CSV_FILES, archive_rows), str(tmp_path)
        ) == len(file_names)
    expected = [(name, dst_gap_time) for name in file_names]
    files_df = list_files(spark, str(tmp_path))
    for df in (files_df, read_records(files_df)):
        assert_same_rows(
            df.select("source_file_name", "received_at").collect(), expected
        )

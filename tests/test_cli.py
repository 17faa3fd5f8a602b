"""Test the CLI end to end, from CSV ingestion to reporting."""

import json
import re
from pathlib import Path

import pytest

from tests.rows import (
    index_by_key,
    csv_text,
    make_fact,
    populate_warehouse,
    make_record,
    write_file,
    write_folder,
)
from tillhouse import cli
from tillhouse.plans.backfill import BACKFILL_RUNS
from tillhouse.streaming.day_close import DAY_CLOSE
from tillhouse.tables import FACTS, LOADED_TABLES, RAW_RECORDS, STAGING


@pytest.fixture
def tillhouse(spark, warehouse, capsys):
    def run_cli(command, *arguments, status=0) -> str:
        args = cli.build_parser().parse_args(
            [command, warehouse.root, *map(str, arguments)]
        )
        assert cli.run(spark, args) == status
        return capsys.readouterr().out

    return run_cli


def test_load_query_and_maintenance_commands(spark, tillhouse, warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "sales.csv").write_bytes(
        csv_text([make_record(), make_record(product_id="B")]).encode()
    )
    assert (
        json.loads(tillhouse("refresh", inbox, "--now", "2025-01-01"))["new_facts"] == 2
    )
    assert "Store 001" in tillhouse(
        "sql", "FROM fact_sales JOIN dim_store USING (store_key)"
    )
    tillhouse("query", "abc_cumulative_share", "--out", tmp_path / "shares")
    shares_df = spark.read.parquet(str(tmp_path / "shares"))
    assert index_by_key(shares_df, "product_key", "amount_pct") == {1: 50, 2: 100}

    tillhouse("purge", "--before", "2025-02-01")
    assert warehouse.read(STAGING).isEmpty()
    (original_dir,) = warehouse.draft().paths(FACTS)
    tillhouse("compact", "--month", "2024-03")
    assert original_dir in tillhouse("unused").split()
    tillhouse("rollback", "batch_20250101_000000")
    assert warehouse.read(FACTS).isEmpty()


def test_init_adopts_exported_tables(tillhouse, warehouse, tmp_path):
    export_dir = write_folder(
        tmp_path / "export", dict.fromkeys(LOADED_TABLES, []) | {FACTS: [make_fact()]}
    )
    assert len(json.loads(tillhouse("init", "--adopt", export_dir))["created"]) == 2
    assert warehouse.read(FACTS).count() == 1


def test_init_rejects_export_with_schema_mismatch(tillhouse, warehouse, tmp_path):
    export_dir = write_folder(tmp_path, dict.fromkeys(LOADED_TABLES, []))
    write_file(tmp_path / f"{FACTS.name}.parquet", STAGING, [])
    tillhouse("init", "--adopt", export_dir, status=1)
    assert not warehouse.draft().exists(FACTS)


def test_failed_audit_returns_nonzero_exit_status(tillhouse, warehouse):
    populate_warehouse(warehouse, {FACTS: [make_fact()]})
    assert "fact_sales store_key in dim_store" in tillhouse("audit", status=1)


def test_audit_fails_for_missing_warehouse(tillhouse):
    assert tillhouse("audit", status=1) == ""


def test_backfill_skips_completed_runs(tillhouse, warehouse, tmp_path):
    records_path = write_file(
        tmp_path / "records.parquet", RAW_RECORDS, [make_record()]
    )
    for _ in range(2):
        tillhouse("backfill", records_path)
    assert index_by_key(warehouse.read(BACKFILL_RUNS), "processed", "new_facts") == {
        1: 1
    }


def test_stream_processes_available_files(tillhouse, warehouse, tmp_path):
    write_file(tmp_path / "feed" / "facts.parquet", FACTS, [make_fact()])
    tillhouse("stream", "day-close", tmp_path / "feed", tmp_path / "progress")
    assert warehouse.read(DAY_CLOSE).count() == 1


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", text)) == sorted(cli.QUERIES)

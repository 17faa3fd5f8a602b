"""Load, maintain and query a store-sales warehouse."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import FailedCheck
from tillhouse.operators.quality import enforce_checks
from tillhouse.plans import catalogue, maintenance
from tillhouse.plans.backfill import BACKFILL_RUNS, backfill
from tillhouse.plans.daily_run import refresh
from tillhouse.queries import (
    abc,
    deliveries,
    estimates,
    like_for_like,
    loads,
    models,
    quality,
    runs,
    sales,
    streams,
)
from tillhouse.session import build_session
from tillhouse.sources.parquet import read_files
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming import live_tables
from tillhouse.streaming.day_close import DAY_CLOSE, LATE_FACTS, close_days
from tillhouse.streaming.feed import Feed
from tillhouse.streaming.loads import aggregate_facts, load_staged_sales, stage_records
from tillhouse.streaming.visits import VISITS, track_visits
from tillhouse.tables import (
    ACCOUNTING_TABLES,
    FACTS,
    LOADED_TABLES,
    RAW_RECORDS,
    WAREHOUSE_TABLES,
)

MODULES = (
    runs,
    deliveries,
    loads,
    like_for_like,
    abc,
    quality,
    sales,
    streams,
    estimates,
    models,
)
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "staging": stage_records,
    "facts": load_staged_sales,
    "daily": aggregate_facts,
    "like-for-like": live_tables.track_like_for_like,
    "classes": live_tables.track_classes,
    "file-quality": live_tables.track_file_quality,
    "state-revenue": live_tables.track_state_revenue,
    "visits": track_visits,
    "day-close": close_days,
}

TABLES = (
    *WAREHOUSE_TABLES,
    *ACCOUNTING_TABLES,
    *live_tables.LIVE_TABLES,
    BACKFILL_RUNS,
    DAY_CLOSE,
    LATE_FACTS,
    VISITS,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data failed a check."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return run(build_session(args.cores), args)


def run(spark: SparkSession, args: Arguments) -> int:
    """Run a parsed command in a session and return its exit status."""
    try:
        args.command(spark, args)
    except FailedCheck as failure:
        print(f"failed check: {failure}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of a cluster"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, folder: str = "warehouse") -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.add_argument(folder)
        subparser.set_defaults(command=command)
        return subparser

    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    add(_init).add_argument(
        "--adopt", metavar="FOLDER", help="start from these exported tables"
    )
    daily = add(_refresh)
    daily.add_argument("inbox", help="a folder of CSV files")
    daily.add_argument("--now", default=datetime.now(), help="the run time", **time)
    daily.add_argument(
        "--audit", action="store_true", help="publish only if all keys hold"
    )
    add(_backfill).add_argument("records", help="Parquet files of raw records")
    add(_audit)
    add(_compact).add_argument(
        "--month", type=_month, action="append", help="as in 2024-03"
    )
    add(_purge).add_argument("--before", required=True, **time)
    rollback = add(_rollback)
    rollback.add_argument("batch_id")
    rollback.add_argument("--now", default=datetime.now(), help="the run time", **time)
    add(_unused)
    stream = add(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("feed", help="a folder in which Parquet files arrive")
    stream.add_argument("checkpoint", help="a shared folder for the stream's progress")
    stream.add_argument("--every", help="keep running, as in '5 minutes'")
    sql, query = add(_sql), add(_query, "folder")
    sql.add_argument("statement")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    for command in (sql, query):
        command.add_argument(
            "--out", help="write the whole result to this new Parquet folder"
        )
    return parser


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the missing tables."""

    def create(draft: Draft) -> list[str]:
        if args.adopt:
            catalogue.adopt_tables(draft, args.adopt, LOADED_TABLES)
            catalogue.check_types(draft, LOADED_TABLES)
        return catalogue.create_tables(draft)

    print(json.dumps({"created": Warehouse(spark, args.warehouse).apply(create)}))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job on the new files of an inbox, and print its counts."""
    print(
        json.dumps(
            asdict(refresh(spark, args.inbox, args.warehouse, args.now, args.audit))
        )
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job once for each night on which records were received."""
    backfill(
        Warehouse(spark, args.warehouse), read_files(spark, RAW_RECORDS, [args.records])
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check all keys, and that the daily aggregate adds up to the facts."""
    report = checkpoint(catalogue.audit(_open_existing_warehouse(spark, args).draft()))
    report.show(report.count(), truncate=False)
    enforce_checks(report)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge each table's files and drop superseded rows, in all months or in some."""
    warehouse = _open_existing_warehouse(spark, args)
    for table in TABLES:
        if not warehouse.draft().is_empty(table) and (table.dated_by or not args.month):
            warehouse.apply(maintenance.rewrite_by_month, table, args.month)


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Drop old, loaded sales from staging."""
    _open_existing_warehouse(spark, args).apply(
        maintenance.purge_staging, args.before
    ).show()


def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Take a batch out of the facts and repair what was derived from it."""
    _open_existing_warehouse(spark, args).apply(
        maintenance.roll_back_batch, args.batch_id, args.now
    ).show()


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that no table uses any more. Nothing is deleted."""
    warehouse = _open_existing_warehouse(spark, args)
    for table in TABLES:
        for folder in warehouse.unused_folders(table):
            print(folder)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, by default until it has taken all that has arrived."""
    feed = Feed(args.feed, args.checkpoint, args.every)
    STREAMS[args.job](Warehouse(spark, args.warehouse), feed).awaitTermination()


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the warehouse tables."""
    catalogue.create_views(_open_existing_warehouse(spark, args).draft(), TABLES)
    _write_or_show(spark.sql(args.statement), args.out)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named report or trial job over a warehouse or exported tables, changing neither."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args.out)


def _open_existing_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """The named warehouse. A mistyped path must not pass for one with empty tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists():
        raise FailedCheck(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=False)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")

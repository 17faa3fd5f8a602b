"""Parquet tables with atomic commits: write the data first, then publish a manifest.

Spark writes every change to a new folder; committed folders are immutable. A small versioned
manifest lists the folders that make up each table::

    fact_sales/<write id>/part-*.parquet
    fact_sales/<write id>/for_month=2024-03-01/part-*.parquet
    _manifests/0000000007/manifest.json

A load writes one folder regardless of size; compaction writes one per month. Upserts and deletes
are merge-on-read: only the changes are written, and readers filter out superseded rows until the
next compaction. Readers use the latest manifest, so they never see a partial write. A commit is a
single folder rename, which must be atomic.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any, NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit

from tillhouse.errors import ConcurrentModificationError, FailedCheck
from tillhouse.session import side_by_side
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.parquet import (
    MONTH_PARTITION_COLUMN,
    in_months,
    partition_month,
    read_files,
    validate_and_write,
)
from tillhouse.sources.turns import turn
from tillhouse.tables import BIGINT, Table

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 20
# File system schemes that support atomic folder renames.
ATOMIC_SCHEMES = (
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
)
# Records the table version at which each row was written.
WRITE_VERSION_COLUMN = "_written"

Result = TypeVar("Result")
Months = Collection[date] | None


class Part(NamedTuple):
    """A data folder, the months it covers, and the table version of its latest row.

    If `is_trimmed` is set, the folder also contains other months that have since been overwritten.
    """

    path: str
    months: list[str]
    version: int
    is_trimmed: bool = False

    def only(self, months: Months) -> "Part":
        """Return this part restricted to the given months."""
        if months is None:
            return self
        overlap = sorted(set(self.months) & set(map(str, months)))
        return self._replace(
            months=overlap, is_trimmed=self.is_trimmed or overlap != self.months
        )

    def without(self, months: Collection[date]) -> "Part":
        return self.only(set(map(date.fromisoformat, self.months)) - set(months))


@dataclass(frozen=True)
class TableManifest:
    """The manifest entry for one table.

    `marks` holds metadata committed with the table's data. `superseding` lists the folders whose
    keys invalidate older rows with the same key.
    """

    columns: dict[str, str]
    version: int = 0
    parts: tuple[Part, ...] = ()
    marks: dict[str, Any] = field(default_factory=dict)
    superseding: tuple[Part, ...] = ()


class Draft:
    """A transaction: a snapshot of the warehouse plus uncommitted changes."""

    def __init__(
        self, spark: SparkSession, root: str, published: dict[str, TableManifest]
    ):
        self.spark = spark
        self.changes: dict[str, TableManifest] = {}
        self._root = root
        self._published = published
        self._consulted: set[str] = set()

    def exists(self, table: Table) -> bool:
        self._consulted.add(table.name)
        return table.name in self.changes or table.name in self._published

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not self._contents(table).parts

    def version(self, table: Table) -> int:
        """Return the table version, which increases whenever its files change."""
        return self._contents(table).version

    def mark(self, table: Table, name: str, default: Any = None) -> Any:
        return self._contents(table).marks.get(name, default)

    def paths(self, table: Table) -> list[str]:
        """Return the paths the table references. After compaction they read as plain Parquet."""
        manifest = self._contents(table)
        return list(
            dict.fromkeys(self._paths([*manifest.parts, *manifest.superseding]))
        )

    def stored_types(self, table: Table) -> dict[str, str]:
        """Return column types from the table's files, or from its manifest if it has no files."""
        if not (parts := self._contents(table).parts):
            return self._contents(table).columns
        return dict(
            self.spark.read.parquet(*self._paths(parts))
            .drop(WRITE_VERSION_COLUMN)
            .dtypes
        )

    def read(self, table: Table, months: Months = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to `months` or rows written after version `since`."""
        manifest = self._contents(table)
        parts = _filter_to_months(
            (part for part in manifest.parts if part.version > since), months
        )
        min_version = min((part.version for part in parts), default=manifest.version)
        superseding = _filter_to_months(
            (part for part in manifest.superseding if part.version > min_version),
            months,
        )
        rows = self._scan(table, parts).alias("stored")
        if superseding:
            keys = (
                self._scan(table, superseding)
                .select(*table.key, WRITE_VERSION_COLUMN)
                .alias("newer")
            )
            key_conditions = [
                expr(f"stored.`{name}` <=> newer.`{name}`") for name in table.key
            ]
            is_older = expr(
                f"stored.{WRITE_VERSION_COLUMN} < newer.{WRITE_VERSION_COLUMN}"
            )
            rows = rows.join(keys, [*key_conditions, is_older], "left_anti")
        return rows.select(*table.columns)

    def months(self, table: Table, since: int = 0) -> list[date]:
        """Return the months with rows written after version `since`, in ascending order."""
        parts = (part for part in self._contents(table).parts if part.version > since)
        return sorted(
            {date.fromisoformat(month) for part in parts for month in part.months}
        )

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        is_missing = not self.exists(table)
        if is_missing:
            self.changes[table.name] = TableManifest(table.type_names)
        return is_missing

    def adopt(self, table: Table, paths: Iterable[str]) -> None:
        """Register existing Parquet files as a new table without copying or modifying them."""
        if self.create(table):
            uris, months = [
                HadoopFileSystem(self.spark, path).uri(path) for path in paths
            ], []
            if table.dated_by:
                months_expr = collect_set(partition_month(table)).cast("array<string>")
                months = sorted(
                    read_files(self.spark, table, uris).agg(months_expr).first()[0]
                )
            self._change(table, [Part(uri, months, 1) for uri in uris])

    def adopt_from(self, table: Table, source: "Draft") -> None:
        """Clone a table from another warehouse, reusing its files if they need no filtering."""
        manifest = source._contents(table)
        if not manifest.superseding and not any(
            part.is_trimmed for part in manifest.parts
        ):
            self.adopt(table, source.paths(table))
        elif self.create(table):
            self.append(table, source.read(table))

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows and return the number written."""
        count, new_parts = self._write(table, rows, self.version(table) + 1)
        if new_parts:
            self._change(table, [*self._contents(table).parts, *new_parts])
        return count

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Upsert rows by key and month. The input must have one row per key."""
        manifest = self._contents(table)
        count, new_parts = self._write(table, rows, manifest.version + 1)
        if new_parts:
            self._change(
                table,
                [*manifest.parts, *new_parts],
                self._superseding_with(table, new_parts),
            )
        return count

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows matching `keys`. If `dated_by` is set, the key must include its column."""
        _, delete_parts = self._write(
            _key_columns_only(table), keys, self.version(table) + 1
        )
        if delete_parts:
            self._change(
                table,
                self._contents(table).parts,
                self._superseding_with(table, delete_parts),
            )

    def exchange(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete `keys` and append `rows` in one table version, writing both concurrently."""
        version = self.version(table) + 1
        (_, delete_parts), (_, new_parts) = side_by_side(
            self.spark,
            lambda: self._write(_key_columns_only(table), keys, version),
            lambda: self._write(table, rows, version),
        )
        if delete_parts or new_parts:
            parts = [*self._contents(table).parts, *new_parts]
            self._change(table, parts, self._superseding_with(table, delete_parts))

    def overwrite(
        self,
        table: Table,
        rows: DataFrame,
        months: Months = None,
        *,
        are_new: bool = True,
        by_month: bool = False,
    ) -> int:
        """Overwrite the whole table, or only the given months. Return the number of rows written.

        Pass `are_new=False` for rows that were only moved or filtered, so that incremental reads
        (`since`) do not treat them as new. `by_month` partitions by month if `dated_by` is set.
        """
        manifest = self._contents(table)
        replaced_parts = _filter_to_months(manifest.parts, months)
        max_version = max((part.version for part in replaced_parts), default=0)
        count, new_parts = self._write(
            table, rows, manifest.version + 1 if are_new else max_version, by_month
        )
        if replaced_parts or new_parts:
            parts = [*_exclude_months(manifest.parts, months), *new_parts]
            self._change(table, parts, _exclude_months(manifest.superseding, months))
        return count

    def set_mark(self, table: Table, name: str, value: Any) -> None:
        """Set a JSON-serializable metadata value, committed atomically with the table's data."""
        manifest = self._contents(table)
        if manifest.marks.get(name) != value:
            self.changes[table.name] = replace(
                manifest, marks={**manifest.marks, name: value}
            )

    def outdated_by(self, published: dict[str, TableManifest]) -> list[str]:
        """Return the tables this draft accessed that have changed since its snapshot."""
        return sorted(
            name
            for name in self._consulted
            if published.get(name) != self._published.get(name)
        )

    def _contents(self, table: Table) -> TableManifest:
        self._consulted.add(table.name)
        return (self._published | self.changes).get(table.name) or TableManifest(
            table.type_names
        )

    def _scan(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read parts with `WRITE_VERSION_COLUMN`, using one scan per month filter and origin."""
        scan_groups: dict[tuple, list[Part]] = {}
        for part in parts:
            month_filter = (
                tuple(map(date.fromisoformat, part.months)) if part.is_trimmed else None
            )
            scan_groups.setdefault((month_filter, _is_external(part)), []).append(part)
        scans = []
        for (months, is_external), group in (
            scan_groups or {(None, False): []}
        ).items():
            rows = read_files(
                self.spark, _with_version_column(table), self._paths(group)
            )
            rows = (
                rows.withColumn(WRITE_VERSION_COLUMN, expr("1L"))
                if is_external
                else rows
            )
            scans.append(rows.filter(in_months(table, months)) if months else rows)
        return reduce(DataFrame.union, scans)

    def _paths(self, parts: Iterable[Part]) -> list[str]:
        return [
            part.path if _is_external(part) else f"{self._root}/{part.path}"
            for part in parts
        ]

    def _superseding_with(self, table: Table, new_parts: list[Part]) -> list[Part]:
        """Return the superseding parts plus `new_parts`, skipping empty months to save reads."""
        manifest = self._contents(table)
        months = self.months(table) if table.dated_by else None
        return [
            *manifest.superseding,
            *(_filter_to_months(new_parts, months) if manifest.parts else ()),
        ]

    def _change(
        self,
        table: Table,
        parts: Iterable[Part],
        superseding: Iterable[Part] | None = None,
    ) -> None:
        manifest = self._contents(table)
        superseding = (
            manifest.superseding if superseding is None else tuple(superseding)
        )
        self.changes[table.name] = replace(
            manifest,
            version=manifest.version + 1,
            parts=tuple(parts),
            superseding=superseding,
        )

    def _write(
        self, table: Table, rows: DataFrame, version: int, by_month: bool = False
    ) -> tuple[int, list[Part]]:
        """Write to a new folder and return the row count and the resulting parts."""
        folder = f"{table.name}/{uuid4().hex}"
        by_month = by_month and table.dated_by is not None
        rows = rows.withColumn(WRITE_VERSION_COLUMN, lit(self.version(table) + 1))
        count, months = validate_and_write(
            _with_version_column(table), rows, f"{self._root}/{folder}", by_month
        )
        if by_month:
            return count, [
                Part(f"{folder}/{MONTH_PARTITION_COLUMN}={m}", [m], version)
                for m in months
            ]
        return count, [Part(folder, months, version)] if count else []


def _with_version_column(table: Table) -> Table:
    return replace(table, columns={**table.columns, WRITE_VERSION_COLUMN: BIGINT})


def _key_columns_only(table: Table) -> Table:
    return replace(
        table, columns={name: table.columns[name] for name in table.key}, required=()
    )


def _is_external(part: Part) -> bool:
    """Return whether a part is external (a URI) rather than managed (relative to the root)."""
    return ":" in part.path


def _filter_to_months(parts: Iterable[Part], months: Months) -> list[Part]:
    return [
        part.only(months)
        for part in parts
        if months is None or part.only(months).months
    ]


def _exclude_months(parts: Iterable[Part], months: Months) -> list[Part]:
    remaining_parts = () if months is None else (part.without(months) for part in parts)
    return [part for part in remaining_parts if part.months]


class Warehouse:
    """A folder of tables that supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.uri(root)
        self._manifests = f"{self.root}/_manifests"
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the warehouse has at least one commit."""
        return self._latest()[0] > 0

    def draft(self) -> Draft:
        """Start a draft from the latest commit. An unmodified draft is a stable snapshot."""
        return Draft(self.spark, self.root, self._latest()[1])

    def read(self, table: Table, months: Months = None) -> DataFrame:
        """Read the table's committed rows, optionally limited to `months`."""
        return self.draft().read(table, months)

    def apply(self, step: Callable[..., Result], *args, **kwargs) -> Result:
        """Run `step(draft, ...)` and commit its changes, retrying on concurrent modification."""
        self._require_atomic_rename()
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            draft = self.draft()
            result = step(draft, *args, **kwargs)
            try:
                self.publish(draft)
                return result
            except ConcurrentModificationError as error:
                if not attempts_left:
                    raise
                log.info("repeating a step: %s", error)

    def turn(self) -> AbstractContextManager[None]:
        """Return a context manager that acquires the warehouse's advisory lock in FIFO order."""
        self._require_atomic_rename()
        return turn(self._files, f"{self.root}/_turns")

    def publish(self, draft: Draft) -> None:
        """Commit the draft's changes atomically, failing if a table it accessed has changed."""
        self._require_atomic_rename()
        while draft.changes:
            version, published = self._latest()
            if conflicts := draft.outdated_by(published):
                raise ConcurrentModificationError(
                    f"another run changed {', '.join(conflicts)}"
                )
            if self._claim(version + 1, published | draft.changes):
                return

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's replaced or uncommitted folders. Call only while no job is writing.

        They are never deleted automatically, as readers of older snapshots may still need them.
        """
        active_paths = set(self.draft().paths(table))
        table_dir = f"{self.root}/{table.name}"
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        folders = []
        for write_dir in (
            f"{table_dir}/{name}" for name in self._files.names(table_dir)
        ):
            partition_dirs = (
                f"{write_dir}/{name}"
                for name in self._files.names(write_dir)
                if "=" in name
            )
            folders += partition_dirs if write_dir in active_parents else [write_dir]
        return [folder for folder in folders if folder not in active_paths]

    def _require_atomic_rename(self) -> None:
        if self.root.partition(":")[0] not in ATOMIC_SCHEMES:
            raise FailedCheck(
                f"cannot publish at {self.root}: a warehouse needs an atomic folder rename, "
                f"as on {', '.join(ATOMIC_SCHEMES)}"
            )

    def _latest(self) -> tuple[int, dict[str, TableManifest]]:
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        version, step = self._last_seen, 1
        while step:
            exists = self._files.exists(f"{self._manifests}/{version + step:010}")
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        self._last_seen = version
        tables = self._manifest(version)["tables"] if version else {}
        for entry in tables.values():
            for field_name in ("parts", "superseding"):
                entry[field_name] = tuple(Part(*part) for part in entry[field_name])
        return version, {name: TableManifest(**entry) for name, entry in tables.items()}

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(
            self._files.read_text(f"{self._manifests}/{version:010}/manifest.json")
        )

    def _claim(self, version: int, tables: dict[str, TableManifest]) -> bool:
        """Try to commit this manifest version; only one concurrent writer can succeed."""
        writer_id = uuid4().hex
        manifest = {
            "writer": writer_id,
            "tables": {name: asdict(tables[name]) for name in tables},
        }
        staging_dir = f"{self._manifests}/pending-{writer_id}"
        self._files.write_text(f"{staging_dir}/manifest.json", json.dumps(manifest))
        # A rename never replaces a non-empty folder, but it may move the source inside it and
        # report success, so verify the writer ID afterwards.
        self._files.rename(staging_dir, f"{self._manifests}/{version:010}")
        return self._manifest(version)["writer"] == writer_id

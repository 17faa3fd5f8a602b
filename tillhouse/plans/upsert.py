"""Key-based inserts, upserts and surrogate key tracking for tables in a warehouse draft."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import FailedCheck
from tillhouse.operators.joins import absent_from
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import FACTS, Table

LAST_KEY = "last_key"


def insert_absent(draft: Draft, table: Table, rows: DataFrame) -> int:
    """Append rows whose key is not already in the table and return the inserted row count."""
    return draft.append(table, absent_from(rows, draft.read(table), table.key))


def upsert(draft: Draft, table: Table, rows: DataFrame) -> int:
    """Upsert rows by key and return the number of rows written.

    Only the input rows are written. Raises `FailedCheck` if they contain duplicate keys.
    Rows already grouped by the key can skip this check by using `Draft.replace` directly.
    """
    previous_version = draft.version(table)
    row_count = draft.replace(table, rows)
    key_counts = draft.read(table, since=previous_version).groupBy(*table.key).count()
    if row_count > 1 and (duplicate := key_counts.filter("count > 1").first()):
        raise FailedCheck(
            f"an upsert into {table.name} repeats a key: {duplicate.asDict()}"
        )
    return row_count


def get_last_key(draft: Draft, table: Table) -> int:
    """Return the highest surrogate key ever assigned. Adopted tables need a one-time scan.

    Adopted facts may reference keys that are missing from their dimension. These orphaned keys
    are included so that a new store or product cannot reuse one and inherit its sales.
    """
    if (recorded_key := draft.mark(table, LAST_KEY)) is not None:
        return recorded_key
    if draft.is_empty(table) and draft.is_empty(FACTS):
        return 0
    return _get_max_keys(draft, [table])[table]


def find_last_keys(draft: Draft, *tables: Table) -> None:
    """Record `last_key` for each table that lacks one, using a single scan of the fact table."""
    uninitialized_tables = [
        table for table in tables if draft.mark(table, LAST_KEY) is None
    ]
    if uninitialized_tables and not draft.is_empty(FACTS):
        for table, key in _get_max_keys(draft, uninitialized_tables).items():
            record_last_key(draft, table, key)


def record_last_key(draft: Draft, table: Table, key: int) -> None:
    """Record the highest assigned key so that keys are never reused, even after a rollback."""
    draft.set_mark(table, LAST_KEY, key)


def invalidate_last_key(draft: Draft, table: Table) -> None:
    """Force `last_key` to be recomputed after loading rows with externally assigned keys."""
    draft.set_mark(table, LAST_KEY, None)


def _get_max_keys(draft: Draft, tables: Sequence[Table]) -> dict[Table, int]:
    key_columns = [column for table in tables for column in table.key]
    keys = draft.read(FACTS).select(*key_columns)
    for table in tables:
        if table is not FACTS:
            keys = keys.unionByName(
                draft.read(table).select(*table.key), allowMissingColumns=True
            )
    max_keys = keys.agg(*map(F.max, key_columns)).first()
    return {table: max(key or 0, 0) for table, key in zip(tables, max_keys)}

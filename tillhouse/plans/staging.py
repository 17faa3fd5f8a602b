"""Load deliveries into the staging table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.dates import at
from tillhouse.functions.naming import batch_id
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import get_parse_errors, is_invalid, parse_records
from tillhouse.operators.sieve import prefilter_rows
from tillhouse.operators.staging import (
    build_file_report,
    deduplicate_new_sales,
    exclude_files,
)
from tillhouse.plans.upsert import insert_absent
from tillhouse.session import get_shuffle_partitions, side_by_side
from tillhouse.sources.csv_deliveries import list_files, read_records
from tillhouse.sources.parquet import create_empty_df
from tillhouse.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
    write_scratch_table,
)
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import (
    FILE_KEY_COLUMNS,
    FILE_LOADS,
    QUARANTINE,
    SALES_CODEC,
    STAGING,
)


@dataclass(frozen=True)
class Delivery:
    """A batch of records to load, parsed once and materialised in the shared scratch folder.

    If `files` is set, each file is loaded all-or-nothing. Otherwise, every valid record is loaded.
    """

    parsed: DataFrame
    processed: int
    invalid: int
    files: DataFrame | None = None

    @classmethod
    def of_records(
        cls, records_df: DataFrame, files_df: DataFrame | None = None
    ) -> "Delivery":
        """Create a delivery from records that are already split into fields."""
        # Observing a count between reading and parsing also splits whole-stage codegen. A single
        # generated method is too large for the JVM to JIT-compile and takes twice as long.
        records_df, read_metrics = observe_metrics(records_df, processed=count("*"))
        parsed_df, parse_metrics = observe_metrics(
            parse_records(records_df), invalid=count_if(is_invalid())
        )
        stored_df = write_scratch_table(parsed_df, "delivery", codec=SALES_CODEC)
        return cls(stored_df, files=files_df, **read_metrics.get, **parse_metrics.get)

    @classmethod
    def of_csv_files(cls, files_df: DataFrame) -> "Delivery":
        """Create a delivery from a listing of CSV files."""
        # The listing is partitioned for reading the files; their keys need far fewer partitions.
        file_keys_df = files_df.select(*FILE_KEY_COLUMNS).coalesce(
            get_shuffle_partitions(files_df.sparkSession)
        )
        return cls.of_records(read_records(files_df), file_keys_df)

    def sales(self) -> DataFrame:
        """Return the valid records, excluding those from rejected files."""
        valid_df = self.parsed.filter(~is_invalid())
        if self.files is None or not self.invalid:
            return valid_df
        rejected_files_df = (
            self.parsed.filter(is_invalid()).select(*FILE_KEY_COLUMNS).distinct()
        )
        return exclude_files(
            valid_df, write_scratch_table(rejected_files_df, "rejected")
        )


@dataclass(frozen=True)
class StagingLoadResult:
    """The inserted row count, written rows and source records of a staging load."""

    inserted: int
    rows: DataFrame
    sources: DataFrame


def find_new_files(draft: Draft, inbox: str) -> DataFrame:
    """Return the inbox files that are not yet recorded in `FILE_LOADS`.

    Processed files can therefore stay in the inbox. A re-uploaded file is treated as new.
    """
    files_df = list_files(draft.spark, inbox)
    if draft.is_empty(FILE_LOADS):
        return files_df
    processed_df = draft.read(FILE_LOADS).select(*FILE_LOADS.key)
    unprocessed_df, metrics = checkpoint_with_metrics(
        files_df.select(*FILE_KEY_COLUMNS).subtract(processed_df),
        earliest=F.min("received_at"),
    )
    # This filter prunes older files so that they are never opened.
    recent_df = files_df.filter(
        col("received_at") >= at(metrics["earliest"] or datetime.max)
    )
    return join_lookup(
        recent_df, unprocessed_df, FILE_KEY_COLUMNS, spread_by=["path"], how="left_semi"
    )


def stage(draft: Draft, delivery: Delivery, now: datetime) -> StagingLoadResult:
    """Append new sales to staging, quarantine invalid records and record each file's status."""
    load_result, errors_df = side_by_side(
        draft.spark,
        lambda: _insert_new_sales(draft, delivery, now),
        lambda: quarantine(draft, delivery, now),
    )
    if delivery.files is not None:
        report_df = build_file_report(
            delivery.files, delivery.parsed, load_result.sources, errors_df
        )
        insert_absent(
            draft, FILE_LOADS, report_df.withColumn("batch_id", batch_id(at(now)))
        )
    return load_result


def quarantine(draft: Draft, delivery: Delivery, now: datetime) -> DataFrame:
    """Quarantine invalid records once each, with raw fields and first error, and return them."""
    if not delivery.invalid:
        return create_empty_df(draft.spark, QUARANTINE.schema)
    errors_df = checkpoint(
        get_parse_errors(delivery.parsed).withColumn("batch_id", batch_id(at(now)))
    )
    insert_absent(draft, QUARANTINE, errors_df)
    return errors_df


def _insert_new_sales(
    draft: Draft, delivery: Delivery, now: datetime
) -> StagingLoadResult:
    prefiltered = prefilter_rows(delivery.sales(), draft.read(STAGING), "row_hash")
    new_sales_df = checkpoint(
        deduplicate_new_sales(prefiltered.unsure, prefiltered.stored)
    )
    if prefiltered.new is not None:
        new_sales_df = new_sales_df.union(
            prefiltered.new.withColumn("copies", lit(1)).select(new_sales_df.columns)
        )
    previous_version = draft.version(STAGING)
    inserted_count = draft.append(
        STAGING,
        new_sales_df.withColumns({"batch_id": batch_id(at(now)), "loaded_at": at(now)}),
    )
    return StagingLoadResult(
        inserted_count, draft.read(STAGING, since=previous_version), new_sales_df
    )

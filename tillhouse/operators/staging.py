"""Select the incoming sales to stage and report load results per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import absent_from, join_lookup
from tillhouse.operators.records import is_invalid
from tillhouse.tables import FILE_KEY_COLUMNS, SALE_COLUMNS, UNDECODABLE

ARRIVAL_ORDER = ("received_at", "source_file_name", "record_no")


def deduplicate_new_sales(sales_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the earliest record of each sale not yet staged, with its occurrence count in `copies`.

    Partial aggregation merges duplicates before the shuffle, so heavily duplicated sales are cheap.
    """
    earliest_record = F.min(struct(*ARRIVAL_ORDER, *SALE_COLUMNS))
    return (
        sales_df.groupBy("row_hash")
        .agg(earliest_record.alias("first"), count("*").alias("copies"))
        .select("row_hash", "first.*", "copies")
        .transform(absent_from, staged_df, ["row_hash"])
    )


def exclude_files(sales_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Drop all sales that came from the given files."""
    return join_lookup(
        sales_df, files_df, FILE_KEY_COLUMNS, spread_by=["record_no"], how="left_anti"
    )


def build_file_report(
    files_df: DataFrame,
    parsed_df: DataFrame,
    inserted_df: DataFrame,
    errors_df: DataFrame,
) -> DataFrame:
    """Report each file's status and record counts, plus its first error if it failed to load.

    The `processed` count is null for files that contain invalid UTF-8.
    """
    is_decodable = col("reason") != UNDECODABLE
    error_detail = when(is_decodable, concat_ws(" ", "field_name", "reason")).otherwise(
        "not UTF-8"
    )
    error_message = format_string("record %d: %s", "record_no", error_detail).alias(
        "text"
    )
    invalid_flag = is_invalid().cast("int").alias("invalid")
    for entries_df in (
        parsed_df.select(
            *FILE_KEY_COLUMNS, lit(1).alias("processed"), invalid_flag, UNDECODABLE
        ),
        inserted_df.select(*FILE_KEY_COLUMNS, lit(1).alias("inserted")),
    ):
        files_df = files_df.unionByName(entries_df, allowMissingColumns=True)
    counts_df = files_df.groupBy(*FILE_KEY_COLUMNS).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("processed", "invalid", "inserted")
        ),
        (count_if(UNDECODABLE) > 0).alias(UNDECODABLE),
    )
    first_errors_df = errors_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min(struct(is_decodable, "record_no", error_message))["text"].alias("reason")
    )
    is_loaded = col("invalid") == 0
    is_undecodable = col(UNDECODABLE)
    return counts_df.join(first_errors_df, list(FILE_KEY_COLUMNS), "left").withColumns(
        {
            "file_name": col("source_file_name"),
            "status": when(is_loaded, "loaded")
            .when(is_undecodable, UNDECODABLE)
            .otherwise("rejected"),
            "processed": when(~is_undecodable, col("processed")),
            "skipped": when(is_loaded, col("processed") - col("inserted")).otherwise(0),
        }
    )

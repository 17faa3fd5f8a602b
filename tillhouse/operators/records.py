"""Parse, validate and hash raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    md5,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.conditions import all_not_null
from tillhouse.functions.parsing import is_number, parse, strip
from tillhouse.tables import SALE_COLUMNS, SALE_FIELDS, TIME, UNDECODABLE, SaleField

LINEAGE_COLUMNS = ("source_file_name", "record_no", "received_at")
# Field delimiter for the hash input. Changing it invalidates stored hashes.
HASH_SEPARATOR = "||"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Strip and cast the fields of every record, valid or not.

    Returns the lineage columns, the ten staging columns, `row_hash` and `raw`. Valid records have a
    `row_hash`; invalid ones have their original fields in `raw` instead. Records read from files
    keep their `undecodable` flag, which defaults to false for other sources.

    The hash is the MD5 of the stripped fields with the timestamp normalized. Numbers are not
    normalized, so `10.5` and `10.50` count as different sales.
    """
    stripped_df = raw_df.select(
        *LINEAGE_COLUMNS,
        UNDECODABLE if UNDECODABLE in raw_df.columns else lit(False).alias(UNDECODABLE),
        struct(*(field.name for field in SALE_FIELDS)).alias("raw"),
        *(
            strip(col(field.name)).alias(_get_text_column_name(field))
            for field in SALE_FIELDS
        ),
    )
    typed_df = stripped_df.withColumns(
        {
            field.column: parse(col(_get_text_column_name(field)), field.kind)
            for field in SALE_FIELDS
        }
    )
    hash_inputs = (
        (
            col(field.column).cast("string")
            if field.kind == TIME
            else _get_text_column_name(field)
        )
        for field in SALE_FIELDS
    )
    is_valid = all_not_null(SALE_COLUMNS)
    return typed_df.select(
        *LINEAGE_COLUMNS,
        *SALE_COLUMNS,
        when(is_valid, md5(concat_ws(HASH_SEPARATOR, *hash_inputs))).alias("row_hash"),
        when(~is_valid, col("raw")).alias("raw"),
        UNDECODABLE,
    )


def is_invalid() -> Column:
    """Return a condition that is true for invalid parsed records."""
    return col("row_hash").isNull()


def filter_valid_sales(parsed_df: DataFrame) -> DataFrame:
    """Return only the valid parsed records."""
    # Avoid a filter: predicate pushdown would make Spark parse every field twice.
    sale = struct(*LINEAGE_COLUMNS, *SALE_COLUMNS, "row_hash")
    return parsed_df.select(inline(when(~is_invalid(), array(sale))))


def get_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return distinct invalid records with their raw values, first invalid field and error reason."""
    null_checks = [isnull(field.column) for field in SALE_FIELDS]
    first_error = coalesce(*map(when, null_checks, map(_get_error_reason, SALE_FIELDS)))
    error_count = sum(is_null.cast("int") for is_null in null_checks)
    return (
        parsed_df.filter(is_invalid())
        .select(
            *LINEAGE_COLUMNS,
            "raw",
            first_error.alias("first"),
            error_count.alias("faulty_fields"),
        )
        .select(*LINEAGE_COLUMNS, "raw.*", "first.*", "faulty_fields")
        .distinct()
    )


def _get_error_reason(field: SaleField) -> Column:
    """Return a struct with the name, raw value and error reason of a field that parsed to null."""
    raw_value = col(f"raw.{field.name}")
    reason = when(col(UNDECODABLE), UNDECODABLE).when(raw_value.isNull(), "missing")
    if isinstance(field.kind, NumericType):
        reason = reason.when(is_number(strip(raw_value), field.kind), "overflow")
    return struct(
        lit(field.name).alias("field_name"),
        raw_value.alias("raw_value"),
        reason.otherwise("malformed").alias("reason"),
    )


def _get_text_column_name(field: SaleField) -> str:
    return f"{field.name}_text"

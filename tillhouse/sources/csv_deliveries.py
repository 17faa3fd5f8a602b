"""Read a directory of CSV deliveries, resolving columns by header name.

Spark's CSV source is unsuitable for these files. It applies one file's column order to all files,
cannot distinguish empty fields from missing ones, rewrites line breaks inside values, and reads
each file in a single task in multiline mode. Instead, files are read as text (small files whole,
large files in byte ranges) and parsed with built-in functions.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    decode,
    encode,
    expr,
    get,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.csv_blocks import split_into_record_ranges, with_content
from tillhouse.sources.landing import with_lineage
from tillhouse.tables import SALE_FIELDS, UNDECODABLE

BLOCK_BYTES = 8 << 20

# A field is an optional quoted section, where "" is an escaped quote, followed by anything up to a
# comma or line ending (LF, CR or CRLF). An unterminated quote consumes the rest of the file. The
# quantifiers are possessive, so matching takes linear time and constant stack space.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
FIELD_PATTERN = rf",((?:{QUOTED_PATTERN})?+[^,]*+)"
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n]){QUOTED_PATTERN}|")++'
# Captures the text between two quotes in a quoted section, plus the second quote if it is escaped.
QUOTED_CONTENT_PATTERN = r'\G"([^"]*+)(?:(")(?=")|"|\z)'


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively list the files currently in `landing_dir`. `content` is only read when used."""
    files = spark.read.format("binaryFile").load(landing_dir, recursiveFileLookup=True)
    return with_lineage(
        files, landing_dir, col("_metadata.file_size").alias("length"), "content"
    )


def read_records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Parse the listed files into `RAW_RECORDS` rows, without trimming or validating values.

    Empty fields become empty strings. Fields missing from the header or from a short record are
    null. Unknown columns, extra fields and empty lines are ignored. A record with invalid UTF-8 has
    null fields and is flagged as `undecodable`; an undecodable header is returned as record 0.
    """
    is_large = col("length") > block_bytes
    small_files = files.filter(~is_large).withColumn(
        "content", _strip_bom(col("content"))
    )
    chunks = _with_header_positions(small_files).withColumn(
        "first_record_no", expr("0L")
    )
    large_files = files.filter(is_large).drop("content")
    if total_bytes := large_files.agg(F.sum("length")).first()[0]:
        ranges = split_into_record_ranges(large_files, block_bytes, total_bytes)
        headers = _with_header_positions(
            with_content(ranges.filter(col("first_record_no") == 0))
        )
        ranges = join_lookup(
            ranges, headers.select("path", "positions"), ["path"], spread_by=["start"]
        )
        chunks = chunks.unionByName(with_content(ranges).select(*chunks.columns))
    return _split(chunks)


def _with_header_positions(first_chunks: DataFrame) -> DataFrame:
    """Add `positions`: the zero-based header index of each sale field, or -1 if it is missing."""
    header = regexp_extract(_content_as_string(), RECORD_PATTERN, 0)
    positions = (
        array_position("names", field.header).cast("int") - 1 for field in SALE_FIELDS
    )
    return (
        first_chunks.withColumn("names", transform(_split_fields(header), _unquote))
        .withColumn("positions", array(*positions))
        .drop("names")
    )


def _split(chunks: DataFrame) -> DataFrame:
    """Parse text chunks into records using each chunk's `positions` and `first_record_no`."""
    # Latin-1 maps each byte to one character, so invalid UTF-8 can be split losslessly.
    validated_records = transform(
        _split_records(decode("content", "ISO-8859-1")),
        lambda record: try_validate_utf8(encode(record, "ISO-8859-1").cast("string")),
    )
    record_array = when(
        is_valid_utf8(_content_as_string()), _split_records(_content_as_string())
    ).otherwise(validated_records)
    records = chunks.select(
        "*", posexplode(record_array).alias("offset", "record")
    ).select(
        "source_file_name",
        (col("first_record_no") + col("offset")).alias("record_no"),
        "received_at",
        "positions",
        _split_fields(col("record")).alias("fields"),
        isnull("record").alias(UNDECODABLE),
    )
    values = (
        _unquote(get("fields", col("positions")[index])).alias(field.name)
        for index, field in enumerate(SALE_FIELDS)
    )
    return records.filter((col("record_no") > 0) | col(UNDECODABLE)).select(
        "source_file_name", "record_no", "received_at", *values, UNDECODABLE
    )


def _content_as_string() -> Column:
    return col("content").cast("string")


def _strip_bom(data: Column) -> Column:
    has_bom = substring(data, 1, len(BOM_UTF8)) == lit(BOM_UTF8)
    return when(has_bom, substr(data, lit(len(BOM_UTF8) + 1))).otherwise(data)


def _split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, QUOTED_CONTENT_PATTERN, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)

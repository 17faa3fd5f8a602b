"""Write archived deliveries to the inbox and recover their file names and receipt timestamps.

Landed files are named `<time received>~<escaped name>.landed`. This preserves the exact timestamp
on any file system and makes every name safe, including those Spark would ignore or decompress.
Names too long for a file system are replaced by their hash and saved in an inbox lookup table.
"""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.files import HadoopFileSystem, to_arrow_uri
from tillhouse.tables import TIME

LANDED_NAME_PATTERN = r"\A([0-9-]{10})T([0-9]{2})([0-9]{2})([0-9.]+)~(.*)\.landed\z"
MAX_ESCAPED_NAME_LENGTH = 200
LONG_NAMES_FOLDER = "_long_names"


def land_files(files_df: DataFrame, inbox: str) -> int:
    """Write each row (`file_name`, `received_at`, `csv_text`) as a file and return the file count.

    Text is encoded as UTF-8; binary values are written unchanged.
    Executors write to a hidden temporary file and then rename it, so task retries are idempotent.
    """
    fs = HadoopFileSystem(files_df.sparkSession, inbox)
    fs.make_folder(inbox)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_fs, folder = FileSystem.from_uri(batch["inbox"][0].as_py())
            for landed_name, content in zip(batch["name"], batch["text"]):
                temp_path = f"{folder}/.{uuid4().hex}"
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                target_fs.move(temp_path, f"{folder}/{landed_name.as_py()}")
            yield pa.record_batch({"files": [batch.num_rows]})

    escaped_name = url_encode("file_name")
    is_too_long = length(escaped_name) > MAX_ESCAPED_NAME_LENGTH
    # URL encoding escapes @, so the prefixed hash cannot collide with an encoded name.
    name_hash = expr("'@' || sha2(file_name, 256)")
    long_names_df = files_df.filter(is_too_long).select(
        name_hash.alias("stem"), "file_name"
    )
    if not long_names_df.isEmpty():
        long_names_df.write.parquet(f"{inbox}/{LONG_NAMES_FOLDER}/{uuid4().hex}")

    timestamp = translate(col("received_at").cast("string"), " :", "T")
    landed_name = concat(
        timestamp,
        lit("~"),
        when(is_too_long, name_hash).otherwise(escaped_name),
        lit(".landed"),
    )
    # Spark skips zero-byte files, so write a blank line, which also contains no records.
    content = coalesce(nullif(col("csv_text").cast("binary"), lit(b"")), lit(b"\n"))
    output_df = files_df.select(to_arrow_uri(lit(fs.uri(inbox))), landed_name, content)
    counts_df = output_df.toDF("inbox", "name", "text").mapInArrow(
        write_batches, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def with_lineage(files_df: DataFrame, inbox: str, *columns: Column | str) -> DataFrame:
    """Select `source_file_name`, `received_at`, `path` and `columns` from an inbox file scan.

    Files copied directly into the inbox fall back to their relative path and modification time.
    """
    fs = HadoopFileSystem(files_df.sparkSession, inbox)
    depth = len([part for part in fs.uri(inbox).split("/") if part])
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{1,{depth}}}", ""
    )
    stored_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    is_landed = stored_name.rlike(LANDED_NAME_PATTERN)
    stem = when(is_landed, regexp_extract(stored_name, LANDED_NAME_PATTERN, 5))
    received_at = regexp_replace(
        stored_name, LANDED_NAME_PATTERN, "$1 $2:$3:$4"
    ).try_cast(TIME)
    modified_at = col("_metadata.file_modification_time").cast(TIME)
    lineage_df = files_df.select(
        coalesce(try_url_decode(stem), stored_name).alias("source_file_name"),
        coalesce(when(is_landed, received_at), modified_at).alias("received_at"),
        "path",
        *columns,
        stem.alias("stem"),
    )
    if fs.exists(lookup_path := f"{inbox}/{LONG_NAMES_FOLDER}"):
        reader = files_df.sparkSession.read.schema("stem string, file_name string")
        lineage_df = join_lookup(
            lineage_df,
            reader.parquet(f"{lookup_path}/*").distinct(),
            ["stem"],
            spread_by=["path"],
        )
        lineage_df = lineage_df.withColumn(
            "source_file_name", coalesce("file_name", "source_file_name")
        )
    return lineage_df.drop("stem", "file_name")

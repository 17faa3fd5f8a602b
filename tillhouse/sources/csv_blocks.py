"""Split large CSV files into record-aligned byte ranges that tasks can read in parallel.

A line break only ends a record outside a quoted value. A task reading one block cannot know the
parser state at the start of that block, so it computes a summary for every possible state. A
sequential pass over the block summaries then resolves the actual states. Files are read twice,
but their content is never shuffled.

Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019) call this the
two-pass approach.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import to_arrow_uri
from tillhouse.sources.scratch import checkpoint

BLOCKS_PER_TASK = 16
QUOTE, COMMA, CR, LF = b'",\r\n'
# Parser states, each with a prefix that puts the parser in that state. The character after a
# closing quote has the same effect as at the start of a field.
LINE_START, FIELD_START, IN_PLAIN, IN_QUOTES = range(4)
PARSER_STATE_PREFIXES = (b"\n", b",", b"x", b',"x')
BLOCK_SUMMARY_SCHEMA = (
    "array<struct<last_state: int, records: bigint, first_start: bigint>>"
)


def split_into_record_ranges(
    files: DataFrame, block_bytes: int, total_bytes: int
) -> DataFrame:
    """Split each file (`path`, `length`) into byte ranges (`start`, `stop`) across partitions.

    `first_record_no` is the number of records before a range, including the header.
    """
    num_partitions = max(
        get_shuffle_partitions(files.sparkSession),
        total_bytes // block_bytes // BLOCKS_PER_TASK,
    )
    blocks = (
        files.withColumn(
            "block", explode(expr(f"sequence(0, length div {block_bytes})"))
        )
        .withColumn("start", col("block") * block_bytes)
        .withColumn("stop", col("start") + block_bytes)
        .repartition(num_partitions)
    )
    summaries = _with_column_from_bytes(
        blocks, "summary", BLOCK_SUMMARY_SCHEMA, _make_block_summarizer()
    ).drop("start", "stop")

    def split_file(blocks: pa.Table) -> pa.Table:
        state = LINE_START
        total_records = 0
        starts = []
        first_record_numbers = []
        for summary in blocks.sort_by("block")["summary"]:
            state, record_count, first_start = summary[state].as_py().values()
            if record_count:
                starts.append(first_start)
                first_record_numbers.append(total_records)
                total_records += record_count
        bounds = np.array([*starts, blocks["length"][0].as_py()])
        return (
            blocks.drop_columns(["block", "summary"])[: len(starts)]
            .append_column(
                "first_record_no", pa.array(first_record_numbers, pa.int64())
            )
            .append_column("start", pa.array(bounds[:-1]))
            .append_column("stop", pa.array(bounds[1:]))
        )

    output_template = files.withColumns(
        dict.fromkeys(("first_record_no", "start", "stop"), expr("0L"))
    )
    ranges = summaries.groupBy("path").applyInArrow(split_file, output_template.schema)
    return checkpoint(ranges.repartition(num_partitions))


def with_content(ranges: DataFrame) -> DataFrame:
    """Add each range's bytes as `content`."""
    return _with_column_from_bytes(
        ranges, "content", "binary", lambda data, start: data
    )


def _make_block_summarizer() -> Callable[[bytes, int], list[dict[str, Any]]]:
    def scan(chars: np.ndarray, offset: int) -> dict[str, Any]:
        """Return the final state, record count and first record offset of a prefixed block."""
        is_newline = (chars == CR) | (chars == LF)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(chars == QUOTE, append=False)).reshape(-1, 2).T + 1
        )
        begins_field = is_newline[run_starts - 1] | (chars[run_starts - 1] == COMMA)
        # An even-length run of quotes leaves the quoting state unchanged. An odd-length run closes
        # an open value, and otherwise opens one only at the start of a field. So an odd-length run
        # toggles the state at the start of a field and resets it to unquoted anywhere else.
        is_odd = (run_ends - run_starts) % 2 == 1
        toggles = np.cumsum(is_odd & begins_field)
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~begins_field, toggles, 0)
        )
        in_quotes = np.append(False, (toggles - toggles_at_reset) % 2 == 1)

        line_starts = np.flatnonzero(is_newline[:-1] & ~is_newline[1:]) + 1
        record_starts = (
            offset + line_starts[~in_quotes[np.searchsorted(run_starts, line_starts)]]
        )
        if in_quotes[-1]:
            state = IN_QUOTES
        elif is_newline[-1]:
            state = LINE_START
        elif chars[-1] == QUOTE:
            state = FIELD_START if in_quotes[-2] or begins_field[-1] else IN_PLAIN
        else:
            state = FIELD_START if chars[-1] == COMMA else IN_PLAIN
        first_start = int(record_starts[0]) if len(record_starts) else None
        return {
            "last_state": state,
            "records": len(record_starts),
            "first_start": first_start,
        }

    def summarize(data: bytes, start: int) -> list[dict[str, Any]]:
        if start == 0 and data.startswith(BOM_UTF8):
            data, start = data.removeprefix(BOM_UTF8), len(BOM_UTF8)
        return [
            scan(np.frombuffer(prefix + data, np.uint8), start - len(prefix))
            for prefix in PARSER_STATE_PREFIXES
        ]

    return summarize


def _with_column_from_bytes(
    ranges: DataFrame, name: str, data_type: str, compute: Callable[[bytes, int], Any]
) -> DataFrame:
    """Add a column computed from each range's bytes. Each task loads one range at a time."""
    output_field = StructField(name, DataType.fromDDL(data_type))
    arrow_type = to_arrow_type(output_field.dataType)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(
                batch.select(["uri", "start", "stop"]).to_pylist()
            ):
                parent_uri, _, file_name = row["uri"].rpartition("/")
                fs, directory = FileSystem.from_uri(parent_uri)
                with fs.open_input_file(f"{directory}/{file_name}") as file:
                    data = file.read_at(row["stop"] - row["start"], row["start"])
                value = pa.array([compute(data, row["start"])], arrow_type)
                yield batch.slice(index, 1).drop_columns("uri").append_column(
                    name, value
                )

    ranges_with_uri = ranges.withColumn("uri", to_arrow_uri(col("path")))
    return ranges_with_uri.mapInArrow(
        read_ranges, StructType([*ranges.schema, output_field])
    )

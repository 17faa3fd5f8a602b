"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "words",
        "measured",
        "kept",
        "masked",
        "member",
        "fingerprint",
        "spans",
        "rank",
    ),
    *(
        "ids",
        "length",
        "start",
        "offset",
        "piece",
        "text_hash",
        "host",
        "path",
        "best",
        "point",
    ),
    *("end", "body", "lanes", "is_query", "_range", "_position"),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "a\n\n",
    "B\n\nC\n \n  D  ",
    "It's I'LL we'd've 12,345.6 ½ ٣ …!? (x) ''s",
    "É\u0301 e\u0301 \u0301x ΟΔΟΣ İstanbul ß ﬁ \u212a",
    "a\u00a0 b \u2003c\u3000\n\u0085d \x1c e\x00f\u200b",
    "漢字かな交じり文。한국어 🏬👩‍👩‍👧 ᚠᚢᚦ \U0010ffff",
    "x\n\n<|endoftext|>  <|endoftext|>y <|startoftext|><|ENDOFTEXT|> </s> <unk>",
]
FRAGMENTS = [
    *"ab éÉ1 .,!'\n\n\t<|ñ漢\u00a0\u0301",
    "'s",
    " the",
    "ing",
    "  ",
    "<|endoftext|>",
]
SYLLABLES = "ka lo mi ne su ra té vo zu shi an or el ü ba".split()

Rows = list[tuple[int | None, str | None]]


def generate_clean_text(rng: Random, n_words: int) -> str:
    """Generate lines of synthetic words that pass the quality rules."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).capitalize()


def generate_random_texts(
    seed: int, fragments: Sequence[str] = FRAGMENTS, count: int = 200
) -> list[str]:
    """Generate strings by concatenating randomly chosen fragments."""
    rng = Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(count)]


def make_edge_case_rows(*texts: str) -> Rows:
    """Build rows from `texts`, adding edge cases, a very long text, a duplicate and null ids."""
    rng = Random(0)
    duplicate_row = (-5, generate_clean_text(rng, 40))
    indexed_rows = enumerate(
        [*texts, *EDGE_CASE_TEXTS, generate_clean_text(rng, 30_000)]
    )
    return [
        *indexed_rows,
        duplicate_row,
        duplicate_row,
        (None, generate_clean_text(rng, 25)),
        (None, None),
    ]


def load_sample_rows(data_root: Path) -> Rows:
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    return [(10_000 + row["doc_id"], row["text"]) for row in table.to_pylist()]


def write_table(
    data_dir: Path, name: str, schema: dict, rows: Iterable[Sequence]
) -> str:
    """Write rows plus `CONFLICTING_COLUMNS` to three Parquet files and return `data_dir`."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for col_name in CONFLICTING_COLUMNS:
        table = table.append_column(
            col_name, pa.array(["extra"] * len(table), pa.string())
        )
    (path := data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(table[part::3], path / f"{part}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: Rows) -> str:
    str_type, int_type = pa.string(), pa.int64()
    schema = {
        "doc_id": int_type,
        "text": str_type,
        "lang": str_type,
        "source": str_type,
        "n_chars": int_type,
    }
    full_rows = (
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in rows
    )
    return write_table(data_dir, "documents", schema, full_rows)


def create_documents_df(spark: SparkSession, data_dir: Path, rows: Rows) -> DataFrame:
    return spark.read.parquet(f"{write_documents(data_dir, rows)}/documents.parquet")


def assert_same_multiset(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match exactly, including duplicate counts but ignoring order."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])

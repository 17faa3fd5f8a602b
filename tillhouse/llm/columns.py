"""Column expression helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if lambdas in `body` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def is_sampled(key: Column, fraction: Column | float) -> Column:
    """Return true for about `fraction` of keys. Hashing keeps the sample stable across retries."""
    return shiftrightunsigned(xxhash64(key), 11) / 2.0**53 < fraction

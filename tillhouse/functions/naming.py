"""Column expressions for business keys and generated names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    translate,
)

# Matches the state and ZIP code at the end of an address, as in "... Springfield, IL 62701".
STATE_PATTERN = r" ([A-Z]{2}) [0-9]{5}\z"


def product_code() -> Column:
    """Build a product's business key, such as `A-Books`, or null if either part is null."""
    return concat("source_product_id", lit("-"), "product_category")


def product_name() -> Column:
    """Build a product's display name, such as `Books A`."""
    return concat("product_category", lit(" "), "source_product_id")


def store_name(rank: Column) -> Column:
    """Build a name such as `Store 007`. Ranks are truncated to three digits, so names can collide."""
    return concat(lit("Store "), lpad(rank.cast("string"), 3, "0"))


def extract_state(location: Column | str) -> Column:
    """Extract the two-letter state code from the end of an address, or null if there is no match."""
    return nullif(regexp_extract(location, STATE_PATTERN, 1), lit(""))


def batch_id(load_time: Column) -> Column:
    """Build the batch ID for `load_time`, such as `batch_20250101_000000`."""
    # Avoid date_format: it converts through the session time zone and shifts times at DST changes.
    timestamp_str = substring(load_time.cast("string"), 1, 19)
    return concat(lit("batch_"), translate(timestamp_str, " -:", "_"))

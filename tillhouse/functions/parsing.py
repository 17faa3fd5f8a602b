"""Parse raw strings into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    contains,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

# Unicode whitespace code point ranges, plus the four ASCII separators U+001C to U+001F.
WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for first, last in WHITESPACE_RANGES
    for code_point in range(first, last + 1)
)
VISIBLE_ASCII = bytes(range(ord("!"), ord("~") + 1))

# Source file formats for numbers and timestamps (month/day/year hour:minute).
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
TIMESTAMP_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    # Trimming by a character list is slow, so skip it in the common case of visible ASCII at both ends.
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_trimmed = contains(lit(VISIBLE_ASCII), first_byte) & contains(
        lit(VISIBLE_ASCII), last_byte
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE_CHARS)))


def is_number(text: Column, kind: DataType) -> Column:
    """Return whether trimmed text matches the numeric format for `kind`, without a range check."""
    return text.rlike(
        DECIMAL_PATTERN if isinstance(kind, DecimalType) else INTEGER_PATTERN
    )


def parse(text: Column, kind: DataType) -> Column:
    """Parse trimmed text as type `kind`, returning null if it is malformed or out of range."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampNTZType):
        normalized = regexp_replace(text, TIMESTAMP_PATTERN, "$3-$1-$2 $4:$5")
        return when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast(kind))
    if isinstance(kind, DecimalType):
        return when(is_number(text, kind), _to_decimal(text, kind))
    return when(is_number(text, kind), text.try_cast(kind))


def _to_decimal(text: Column, kind: DecimalType) -> Column:
    # Casting 1e-999999999 would expand to a billion digits, so check for underflow and overflow first.
    magnitude = F.abs(text.try_cast("double"))
    return when(magnitude < 10.0 ** -(kind.scale + 1), lit(0).cast(kind)).when(
        magnitude < 10.0**kind.precision, text.try_cast(kind)
    )


def has_more_decimals(text: Column, places: int) -> Column:
    """Return whether a valid numeric string has a nonzero digit beyond `places` decimal places."""
    integer_part, fraction, exponent = (
        regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = length(rtrim(concat(integer_part, fraction), lit("0")))
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    may_exceed_scale = text.rlike(rf"[eE]|\.[0-9]{{{places + 1}}}")
    return (
        may_exceed_scale & (digit_count > 0) & (digit_count - decimal_position > places)
    )

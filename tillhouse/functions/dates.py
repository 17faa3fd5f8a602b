"""Date and time expressions. Timestamps are timezone-naive and ignore the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    hour,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)

from tillhouse.tables import TIME


def at(time: datetime) -> Column:
    """Return `time` as a timezone-naive timestamp literal."""
    return lit(time.isoformat(sep=" ")).cast(TIME)


def loaded_after(time: datetime) -> Column:
    """Return whether `loaded_at` is strictly after `time`, or false if it is null."""
    return col("loaded_at").isNotNull() & (col("loaded_at") > at(time))


def sales_month() -> Column:
    """Truncate `sales_date` to the first day of the month."""
    return trunc("sales_date", "month").alias("sales_month")


def sales_year() -> Column:
    """Extract the year from `sales_date`."""
    return year("sales_date").alias("year")


def day_bit() -> Column:
    """Encode the `sales_date` day of month as one bit, so bitwise OR builds a bitmask of days."""
    return expr("shiftleft(1L, day(sales_date))")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return make_date((month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = (year(time), month(time), day(time), hour(time))
    return make_timestamp_ntz(*parts, lit(0), lit(0))

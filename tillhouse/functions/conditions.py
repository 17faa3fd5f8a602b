"""Helpers for combining conditions across multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return a predicate that is true when at least one condition is true."""
    return reduce(operator.or_, conditions)

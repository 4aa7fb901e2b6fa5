"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(add, terms)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs that yields the first match, or null if there is none."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def map_value(value: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up the value in a small literal map; return null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), value
    )


def to_one_based(position: ColumnOrName) -> Column:
    """Convert a zero-based `posexplode` position to a one-based index."""
    return as_column(position).cast("bigint") + 1

"""Build pushdown predicates from small key sets, such as the ranking lists that a job processes."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = tuple[str | int, ...]

# The dollar sign is escaped because Spark substitutes ${...} even inside quotes.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def collect_distinct_keys(df: DataFrame, columns: Sequence[str]) -> frozenset[Key]:
    """Collect distinct keys to the driver. Cardinality should be bounded by the calendar, as for ranking list keys."""
    return frozenset(map(tuple, df.select(*columns).distinct().collect()))


def _build_in_clause(column: str, values: list[str | int]) -> str:
    literals = (
        f"'{value.translate(_SQL_ESCAPES)}'" if isinstance(value, str) else f"{value:d}"
        for value in values
    )
    return f"{column} IN ({', '.join(literals)})"


def build_key_filter(columns: Sequence[str], keys: Collection[Key]) -> Column:
    """Build a predicate matching non-nullable columns against the keys. A shorter key matches as a prefix.

    The predicate is built as a SQL string because `Column.isin` makes several JVM calls per value.
    """
    if () in keys or not keys:
        return F.lit(bool(keys))
    values_by_prefix = defaultdict(list)
    for *prefix, last in sorted(keys):
        values_by_prefix[tuple(prefix)].append(last)
    predicates = (
        " AND ".join(
            map(_build_in_clause, columns, [*([value] for value in prefix), values])
        )
        for prefix, values in values_by_prefix.items()
    )
    return F.expr(" OR ".join(predicates))


def format_keys(keys: Collection[Key], max_keys: int = 20) -> str:
    """Format up to `max_keys` keys for logging."""
    names = ["/".join(map(str, key)) for key in sorted(keys, reverse=True)]
    return ", ".join(names[:max_keys]) + (
        f" and {len(names) - max_keys} more" if len(names) > max_keys else ""
    )

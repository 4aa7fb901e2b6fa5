"""Parse numbers from table cells and format numbers for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName, as_column, case_when
from tourledger.functions.text import SPACE, blank_to_null, first_match

_SIZE_UNITS = {"GB": 1024**3, "MB": 1024**2, "KB": 1024}


def _remove_character(text: ColumnOrName, character: str) -> Column:
    return F.replace(text, F.lit(character))


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint; return null for other input or on overflow."""
    return first_match(text, r"^([0-9]+)\z").try_cast("bigint")


def parse_rank(text: ColumnOrName) -> Column:
    """Parse a rank cell, where a capital T marks a tie: '7', 'T7' and '7T' all return 7."""
    return parse_digits(_remove_character(text, "T"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a numeric cell such as '1,234' or '+12', ignoring padding; return null for '-' or malformed input."""
    number = F.regexp_extract(
        text, rf"^{SPACE}*+([,T]*+[+-]?[,T]*+[0-9][0-9,T]*+){SPACE}*\z", 1
    )
    return blank_to_null(
        _remove_character(_remove_character(number, ","), "T")
    ).try_cast("bigint")


def _to_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that division preserves the exact rounding ties that floating point loses."""
    return as_column(count).cast("decimal(19, 0)")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage rounded half-even to one decimal place; return 0 if the denominator is 0."""
    return F.zeroifnull(
        F.bround(F.try_divide(_to_decimal(numerator) * 100, denominator), 1).cast(
            "double"
        )
    )


def size_text(size: ColumnOrName) -> Column:
    """Format a byte count as '512 B', '1.2 KB', '3.0 MB' or '4.5 GB'."""
    size = _to_decimal(size)
    formatted_size = case_when(
        (size >= unit, F.concat(F.bround(size / unit, 1), F.lit(f" {name}")))
        for name, unit in _SIZE_UNITS.items()
    )
    return formatted_size.otherwise(F.concat(size, F.lit(" B")))

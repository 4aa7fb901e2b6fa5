"""Parse raw text from player pages into typed bio fields."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.domain import CORE_BIO_FIELDS
from tourledger.functions.columns import ColumnOrName, any_of, as_column, case_when
from tourledger.functions.text import SPACE, blank_to_null, first_match, trimmed

# Unit conversion factors and regex patterns for the source page formats.
KG_PER_POUND = Decimal("0.453592")
CM_PER_INCH = Decimal("2.54")
_KILOGRAMS = r"\(([0-9]+)kg\)"
_POUNDS = rf"(?<![0-9])([0-9]+){SPACE}*lbs"
_CENTIMETRES = r"\(([0-9]+)cm\)"
_FEET_AND_INCHES = r"""(?<![0-9])([0-9]+)'([0-9]+)["]"""
_BIRTHDATE = "([0-9]{4}/[0-9]{2}/[0-9]{2})"

# Playing style phrases mapped to normalized values; earlier entries take precedence.
_HANDS = {"Right-Handed": "Right-Handed", "Left-Handed": "Left-Handed"}
_BACKHANDS = {"Two-Handed Backhand": "Two-Handed", "One-Handed Backhand": "One-Handed"}


def _to_decimal(digits: Column) -> Column:
    return digits.try_cast("decimal(22, 0)")


def _metric_or_converted(metric_digits: Column, converted: Column) -> Column:
    return F.nvl2(
        metric_digits, _to_decimal(metric_digits), F.bround(converted)
    ).try_cast("bigint")


def _match_first_phrase(text: ColumnOrName, phrases: dict[str, str]) -> Column:
    text = as_column(text)
    return case_when(
        (text.contains(phrase), value) for phrase, value in phrases.items()
    )


def birthdate_text(text: ColumnOrName) -> Column:
    """Extract the first YYYY/MM/DD substring without validating it."""
    return first_match(text, _BIRTHDATE)


def weight_kg(text: ColumnOrName) -> Column:
    """Kilograms from '194 lbs (88kg)'; converted from pounds if only those are given."""
    pounds = _to_decimal(first_match(text, _POUNDS))
    return _metric_or_converted(first_match(text, _KILOGRAMS), pounds * KG_PER_POUND)


def height_cm(text: ColumnOrName) -> Column:
    """Parse centimetres from text like 6'4" (192cm), converting from feet and inches if there is no metric value."""
    feet, inches = (
        _to_decimal(first_match(text, _FEET_AND_INCHES, group)) for group in (1, 2)
    )
    return _metric_or_converted(
        first_match(text, _CENTIMETRES), (feet * 12 + inches) * CM_PER_INCH
    )


def first_line(text: ColumnOrName) -> Column:
    """Return the trimmed first line, or null if it is empty."""
    return blank_to_null(trimmed(F.substring_index(text, "\n", 1)))


def handedness(text: ColumnOrName) -> Column:
    """Extract handedness from a playing style description."""
    return _match_first_phrase(text, _HANDS)


def backhand(text: ColumnOrName) -> Column:
    """Extract the backhand type from a playing style description."""
    return _match_first_phrase(text, _BACKHANDS)


def has_bio() -> Column:
    """Check whether any core bio field of a player row is non-null."""
    return any_of(map(F.isnotnull, CORE_BIO_FIELDS))


def lacks_bio_field() -> Column:
    """Check whether any core bio field of a player row is null."""
    return any_of(map(F.isnull, CORE_BIO_FIELDS))

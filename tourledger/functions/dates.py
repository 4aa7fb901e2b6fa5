"""Date parsing and UTC timestamp helpers. The tables store dates as unvalidated strings."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName, as_column
from tourledger.functions.text import SPACE, first_match, trimmed

DAYS_PER_YEAR = 365.25

# Month names as they appear in the results archive.
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

_YEARS_BACK = {"1Y": 1, "3Y": 3, "5Y": 5}

# Captures day, month and year of an event's start and end dates. The start may omit a shared month or year.
_EVENT_DATES = (
    rf"^{SPACE}*([0-9]+)(?:{SPACE}+([A-Za-z]+)(?:,?{SPACE}+([0-9]{{4}}))?)?"
    rf"{SPACE}*-{SPACE}*([0-9]+){SPACE}+([A-Za-z]+),?{SPACE}+([0-9]{{4}})"
)


def valid_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD string; return null if it is malformed or not a valid calendar date."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def is_valid_date(text: ColumnOrName) -> Column:
    """Check whether `valid_date` can parse the text. A regex fast path avoids the cast for days 1 to 28."""
    matches_fast_path = as_column(text).rlike(
        r"^[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])\z"
    )
    return matches_fast_path | valid_date(text).isNotNull()


def birth_date(text: ColumnOrName) -> Column:
    """Parse like `valid_date`, but trim whitespace and also accept slashes as separators."""
    return valid_date(F.replace(trimmed(text), F.lit("/"), F.lit("-")))


def age_in_years(birthdate: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in fractional years on `as_of_date`, or null if that precedes the birthdate."""
    days = F.datediff(as_of_date, birthdate)
    return F.when(days >= 0, days / DAYS_PER_YEAR)


def season_of(date_col: ColumnOrName) -> Column:
    """Return the season (calendar year) of a date."""
    return F.year(date_col).cast("bigint")


def event_dates(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a date range such as '28 April - 4 May, 2021' into start and end YYYY-MM-DD strings.

    Days aren't validated and an unknown month defaults to January. Unparseable text returns nulls.
    """
    months, dash = F.lit(MONTHS), F.lit("-")

    def format_iso_date(day: Column, month: Column, year: Column) -> Column:
        month_number = F.greatest(F.array_position(months, month), F.lit(1)).cast(
            "string"
        )
        return F.concat(
            year,
            dash,
            F.lpad(month_number, 2, "0"),
            dash,
            F.regexp_replace(day, "^.$", "0$0"),
        )

    day, month, year, end_day, end_month, end_year = (
        first_match(text, _EVENT_DATES, n) for n in range(1, 7)
    )
    start_date = format_iso_date(
        day, F.coalesce(month, end_month), F.coalesce(year, end_year)
    )
    return start_date, format_iso_date(end_day, end_month, end_year)


def utc_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC with microseconds. `date_format` would use the session time zone."""
    epoch_micros = F.unix_micros(instant)
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    iso_seconds = F.translate(
        F.substring_index(utc_ntz.cast("string"), ".", 1), " ", "T"
    )
    return F.concat(
        iso_seconds,
        F.lit("."),
        F.lpad(F.pmod(epoch_micros, F.lit(1_000_000)).cast("string"), 6, "0"),
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(instant: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(instant: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC period, such as the hour."""
    return F.timestamp_micros(period_number(instant, period) * to_microseconds(period))


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def range_start(date_range: str, now: datetime) -> date:
    """Return the start date of a chart range.

    Dates are treated as midnight, so '1Y' excludes the date exactly one year ago once `now` is past
    midnight. Subtracting years from 29 February rolls over to 1 March.
    """
    now = to_utc(now)
    if date_range == "All":
        return date(1970, 1, 1)
    if date_range == "YTD":
        return date(now.year, 1, 1)
    cutoff_date = date(now.year - _YEARS_BACK[date_range], now.month, 1) + timedelta(
        days=now.day - 1
    )
    return cutoff_date if now.time() == time.min else cutoff_date + timedelta(days=1)

"""Domain constants for the tennis tour, and related argument validation."""

from collections.abc import Collection

RANKING_TYPES = ("singles", "doubles")

# Tournament types, from the most to the least prestigious.
TOURNAMENT_TYPES = ("gs", "atp", "ch", "fu")

# Valid season range for a refresh.
FIRST_SEASON, LAST_SEASON = 1990, 2030

# Chart date ranges, in the fallback order used when a chart has no data.
DATE_RANGES = ("YTD", "1Y", "3Y", "5Y", "All")
DEFAULT_DATE_RANGE = "1Y"

# Chart metrics mapped to their rankings columns, and the supported x-axes.
METRIC_COLUMNS = {"rank": "player_rank", "points": "points"}
AXES = ("date", "age")

# Player attributes sourced from ranking lists.
NAME_FIELDS = ("player_name", "player_slug")

# All bio fields, and the core subset that determines whether a bio is present or complete.
BIO_FIELDS = (
    "birthdate",
    "weight_kg",
    "height_cm",
    "turned_pro",
    "country",
    "birthplace",
    "handedness",
    "backhand",
    "coach",
)
CORE_BIO_FIELDS = ("birthdate", "weight_kg", "height_cm", "country", "handedness")

# A list is one week's ranking of one type; a career is one player's rows of one type.
LIST_KEY = ("ranking_type", "week_date")
CAREER_KEY = ("ranking_type", "player_id")
# A unit is one season's tournaments of one type, which the results archive lists together.
UNIT_KEY = ("season", "tournament_type")


def validate_choices(
    label: str, values: Collection[str], allowed: Collection[str]
) -> None:
    """Raise ValueError unless every value is allowed."""
    for value in values:
        if value not in allowed:
            raise ValueError(
                f"unknown {label} {value!r}; choose from {', '.join(allowed)}"
            )


def validate_limit(limit: int | None, max_limit: int) -> None:
    """Raise ValueError unless the limit is None or between 0 and `max_limit`."""
    if limit is not None and not 0 <= limit <= max_limit:
        raise ValueError(f"the limit must be between 0 and {max_limit}, not {limit}")

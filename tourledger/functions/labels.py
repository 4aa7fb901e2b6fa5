"""Display labels and sort order for players and tournament types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.domain import TOURNAMENT_TYPES
from tourledger.functions.columns import ColumnOrName, map_value
from tourledger.functions.text import blank_to_null

# Display names of the tournament types; any other type is shown in upper case.
_TYPE_LABELS = {"gs": "Grand Slam", "ch": "Challenger", "fu": "ITF"}
_SHORT_TYPE_LABELS = {"ch": "Ch", "fu": "ITF"}


def series_label() -> Column:
    """Return the player's name, falling back to their id if the name is null or empty."""
    return F.coalesce(blank_to_null("player_name"), "player_id")


def type_label(tournament_type: ColumnOrName) -> Column:
    """Return the full display name of a tournament type."""
    return F.coalesce(
        map_value(tournament_type, _TYPE_LABELS), F.upper(tournament_type)
    )


def short_type_label(tournament_type: ColumnOrName) -> Column:
    """Return the abbreviated display name of a tournament type."""
    return F.coalesce(
        map_value(tournament_type, _SHORT_TYPE_LABELS), F.upper(tournament_type)
    )


def type_tier(tournament_type: ColumnOrName) -> Column:
    """Map a tournament type to its tier, starting at 0 for the most prestigious; null if unknown."""
    return map_value(
        tournament_type, {name: tier for tier, name in enumerate(TOURNAMENT_TYPES)}
    )


def tier_to_type(tier: ColumnOrName) -> Column:
    """Map a tier to its tournament type; the inverse of `type_tier`."""
    return F.get(F.lit(list(TOURNAMENT_TYPES)), tier)

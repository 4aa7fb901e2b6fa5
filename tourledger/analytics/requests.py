"""Parsing and validation of the service's request log.

The log may deliver a request more than once. Duplicates are always exact copies, so `distinct` removes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import filter_ranking_types
from tourledger.analytics.lookups import MAX_LISTED_PLAYERS
from tourledger.analytics.standings import MAX_LISTING_ROWS
from tourledger.domain import (
    AXES,
    DATE_RANGES,
    DEFAULT_DATE_RANGE,
    METRIC_COLUMNS,
    RANKING_TYPES,
    TOURNAMENT_TYPES,
)
from tourledger.functions.columns import case_when
from tourledger.functions.text import blank_to_null, comma_pieces, trimmed
from tourledger.functions.urls import first_parameter, last_parameter, query_string
from tourledger.operators.partitioning import repartition_across_cores

# Service endpoint paths.
CHART_PATH = "/"
SEARCH_PATH = "/players/search"
PLAYERS_PATH = "/players"
HISTORY_PATH = "/rankings/stored"
TOURNAMENTS_PATH = "/tournaments"
ADMIN_PREFIX = "/admin/"
DASHBOARD_PATH = "/admin/dashboard"

# Chart setting -> (query parameter, allowed values, default).
_CHOICE_PARAMETERS = {
    "ranking_type": ("type", RANKING_TYPES, "singles"),
    "axis": ("axis", AXES, "date"),
    "metric": ("metric", tuple(METRIC_COLUMNS), "rank"),
    "date_range": ("range", DATE_RANGES, DEFAULT_DATE_RANGE),
}

# Boolean strings accepted by the service (case-insensitive).
_BOOLEAN_STRINGS = (
    "1",
    "true",
    "t",
    "yes",
    "y",
    "on",
    "0",
    "false",
    "f",
    "no",
    "n",
    "off",
)


def filter_requests_by_path(
    requests: DataFrame, *paths: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated requests for the given paths, with their ID, query string and any columns in `keep`."""
    filtered = requests.filter(F.col("url_path").isin(*paths)).select(
        "request_id", "query_string", *keep
    )
    return repartition_across_cores(filtered, "request_id").distinct()


def _get_link_parameter(name: str) -> Column:
    """Return a query parameter from a chart link, or null if it is missing or empty."""
    return blank_to_null(first_parameter("query_string", name))


def linked_player_ids() -> Column:
    """Return the player IDs in a chart link, preserving order and duplicates."""
    return comma_pieces(
        F.coalesce(_get_link_parameter("players"), _get_link_parameter("p"), F.lit(""))
    )


def parse_share_links(requests: DataFrame) -> DataFrame:
    """Parse each logged link into chart settings, using defaults for missing or unrecognized values."""
    raw_settings = {
        setting: _get_link_parameter(parameter)
        for setting, (parameter, _, _) in _CHOICE_PARAMETERS.items()
    }
    links = filter_requests_by_path(requests, CHART_PATH).withColumns(
        {**raw_settings, "titles": _get_link_parameter("titles")}
    )
    settings = (
        F.when(F.col(setting).isin(*allowed_values), F.col(setting))
        .otherwise(default)
        .alias(setting)
        for setting, (_, allowed_values, default) in _CHOICE_PARAMETERS.items()
    )
    all_types = F.lit(list(TOURNAMENT_TYPES))
    requested_types = F.array_intersect(all_types, comma_pieces(F.lower("titles")))
    return links.select(
        "request_id",
        linked_player_ids().alias("player_ids"),
        *settings,
        F.isnotnull("date_range").alias("range_pinned"),
        F.when(F.col("titles") != "all", requested_types)
        .otherwise(all_types)
        .alias("title_types"),
    )


def build_share_query() -> Column:
    """Build the canonical query string for a parsed link, with settings in a fixed order and defaults omitted.

    A pinned range is kept even if it is the default, because only an unpinned range widens when it has no data.
    """
    title_types = F.coalesce(
        blank_to_null(F.array_join("title_types", ",")), F.lit("none")
    )
    return query_string(
        {
            "players": blank_to_null(F.array_join("player_ids", ",")),
            **{
                parameter: F.nullif(setting, F.lit(default))
                for setting, (parameter, _, default) in _CHOICE_PARAMETERS.items()
            },
            "range": F.when(F.col("range_pinned"), F.col("date_range")),
            "titles": F.when(
                F.size("title_types") < len(TOURNAMENT_TYPES), title_types
            ),
        }
    )


def canonical_share_links(links: DataFrame) -> DataFrame:
    """Group parsed links into one row per distinct chart, with its canonical query string and request count."""
    return links.groupBy(build_share_query().alias("share_query")).agg(
        F.max(F.size(F.array_distinct("player_ids")))
        .cast("bigint")
        .alias("player_count"),
        F.count("*").alias("request_count"),
        F.min("request_id").alias("first_request_id"),
    )


def chart_mentions(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each chart request into one row per distinct `player_id`."""
    player_id = F.explode(F.array_distinct(linked_player_ids())).alias("player_id")
    return filter_requests_by_path(requests, CHART_PATH, keep=keep).select(
        "request_id", player_id, *keep
    )


def name_searches(requests: DataFrame) -> DataFrame:
    """Extract the lowercased `term` from each logged name search; null or empty if none was provided."""
    term = F.lower(last_parameter("query_string", "q")).alias("term")
    return filter_requests_by_path(requests, SEARCH_PATH).select("request_id", term)


def player_lookups(requests: DataFrame) -> DataFrame:
    """Extract `player_ids` from each logged lookup, preserving order and duplicates."""
    player_ids = comma_pieces(last_parameter("query_string", "ids")).alias("player_ids")
    return filter_requests_by_path(requests, PLAYERS_PATH).select(
        "request_id", player_ids
    )


def history_requests(requests: DataFrame) -> DataFrame:
    """Extract `ranking_type` and `player_ids` from logged history requests with a known ranking type."""
    parsed_requests = requests.filter(F.col("url_path") == HISTORY_PATH).select(
        F.coalesce(
            last_parameter("query_string", "ranking_type"), F.lit("singles")
        ).alias("ranking_type"),
        comma_pieces(last_parameter("query_string", "player_ids")).alias("player_ids"),
    )
    return filter_ranking_types(parsed_requests, RANKING_TYPES)


def _build_read_request_rules() -> list[tuple[str, str, Column]]:
    """Return (path, verdict, failure condition) rules in evaluation order. Missing parameters are null."""

    def is_invalid_integer(name: str) -> Column:
        return ~trimmed(name).rlike(r"^[+-]?[0-9]+\z")

    def is_invalid_limit(max_limit: int) -> Column:
        return is_invalid_integer("limit") | ~trimmed("limit").try_cast(
            "double"
        ).between(0, max_limit)

    def is_invalid_regex(name: str) -> Column:
        compiled = F.try_reflect(
            F.lit("java.util.regex.Pattern"), F.lit("compile"), F.lower(name)
        )
        return F.isnotnull(name) & compiled.isNull()

    def is_invalid_boolean(name: str) -> Column:
        return ~F.lower(name).isin(*_BOOLEAN_STRINGS)

    return [
        (SEARCH_PATH, "no_search_text", F.isnull(blank_to_null("q"))),
        (SEARCH_PATH, "bad_pattern", is_invalid_regex("q")),
        (HISTORY_PATH, "bad_ranking_type", ~F.col("ranking_type").isin(*RANKING_TYPES)),
        (HISTORY_PATH, "bad_limit", is_invalid_limit(MAX_LISTING_ROWS)),
        (HISTORY_PATH, "bad_flag", is_invalid_boolean("latest_only")),
        (PLAYERS_PATH, "bad_limit", is_invalid_limit(MAX_LISTED_PLAYERS)),
        (PLAYERS_PATH, "bad_flag", is_invalid_boolean("has_bio")),
        (PLAYERS_PATH, "bad_pattern", is_invalid_regex("country")),
        (TOURNAMENTS_PATH, "bad_year", is_invalid_integer("year")),
    ]


def validate_read_requests(requests: DataFrame) -> DataFrame:
    """Assign each logged search, listing and history request a `verdict`: 'ok' or the rejection reason.

    A request is rejected if a parameter has the wrong type, or if the query that serves it would
    raise ValueError: for an unknown ranking type, a limit outside 0 to its maximum, an empty search,
    or an invalid regular expression.
    """
    rules = _build_read_request_rules()
    path = F.col("url_path")
    parameters = (
        "q",
        "ranking_type",
        "limit",
        "latest_only",
        "has_bio",
        "country",
        "year",
    )
    verdict = case_when(
        ((path == rule_path) & condition, reason)
        for rule_path, reason, condition in rules
    ).otherwise("ok")
    return (
        filter_requests_by_path(
            requests,
            *sorted({rule_path for rule_path, _, _ in rules}),
            keep=["url_path"],
        )
        .withColumns(
            {name: last_parameter("query_string", name) for name in parameters}
        )
        .select("request_id", path, verdict.alias("verdict"))
    )

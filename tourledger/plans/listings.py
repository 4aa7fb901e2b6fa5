"""The service's read queries: searches, listings, lookups and ranking histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tourledger.analytics import careers, lookups, requests, standings
from tourledger.operators.joins import union_with_label
from tourledger.plans.inputs import load
from tourledger.scratch import new_scratch_path
from tourledger.sources.documents import read_history_export, write_history_export
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS, WEB_REQUESTS


def search_players(
    spark: SparkSession, data_dir: str, pattern: str = "^(Tor|Él)|VUND$"
) -> DataFrame:
    """Return the players whose name matches a case-insensitive regular expression."""
    return lookups.search_players(*load(spark, data_dir, PLAYERS), pattern)


def filter_players(
    spark: SparkSession, data_dir: str, country: str = "MARK$|ünia"
) -> DataFrame:
    """Return three player listings: matching a country pattern, with a bio, and without one."""
    (players,) = load(spark, data_dir, PLAYERS)
    listings = {
        "country": lookups.filter_players(players, country=country),
        "with_bio": lookups.filter_players(players, has_bio=True),
        "without_bio": lookups.filter_players(players, has_bio=False),
    }
    return union_with_label("listing", listings)


def filter_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three tournament listings: filtered by season, by type, and by both."""
    (tournaments,) = load(spark, data_dir, TOURNAMENTS)
    listings = {
        "by_season": lookups.filter_tournaments(tournaments, season=2024),
        "by_type": lookups.filter_tournaments(tournaments, tournament_type="gs"),
        "by_both": lookups.filter_tournaments(
            tournaments, season=2023, tournament_type="ch"
        ),
    }
    return union_with_label("listing", listings)


def search_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for each logged name search, including terms with no matches."""
    request_log, players = load(spark, data_dir, WEB_REQUESTS, PLAYERS)
    return lookups.search_term_matches(requests.name_searches(request_log), players)


def lookup_players_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each logged player lookup by id, preserving the requested order."""
    request_log, players = load(spark, data_dir, WEB_REQUESTS, PLAYERS)
    player_details = players.select("player_id", "player_name", "birthdate", "country")
    return lookups.lookup_players(requests.player_lookups(request_log), player_details)


def requested_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranking history, in date order, of every player whose history was requested."""
    request_log, rankings = load(spark, data_dir, WEB_REQUESTS, RANKINGS)
    return lookups.requested_histories(requests.history_requests(request_log), rankings)


def validate_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the parameters of each logged search, listing and history request, returning 'ok' or the error."""
    return requests.validate_read_requests(*load(spark, data_dir, WEB_REQUESTS))


def latest_standings(
    spark: SparkSession,
    data_dir: str,
    ranking_types: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return each player's latest ranking row, numbered in rank order."""
    return standings.latest_standings(
        *load(spark, data_dir, RANKINGS), ranking_types, limit
    )


def earliest_rankings(
    spark: SparkSession,
    data_dir: str,
    ranking_types: Sequence[str] | None = None,
    limit: int = standings.DEFAULT_LISTING_ROWS,
) -> DataFrame:
    """Return the default history listing: the earliest rows of each ranking type."""
    return standings.earliest_rankings(
        *load(spark, data_dir, RANKINGS), ranking_types, limit
    )


def week_cross_section(
    spark: SparkSession, data_dir: str, week_date: str = "2021-12-27"
) -> DataFrame:
    """Return one week's full standings, with positions by rank and by points, and display labels."""
    return standings.week_cross_section(
        *load(spark, data_dir, RANKINGS, PLAYERS), week_date
    )


def export_histories_json(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export each player's history as one JSON line, overwriting any earlier export, and return the documents."""
    path = path or new_scratch_path(spark, "history-export")
    write_history_export(
        careers.history_documents(*load(spark, data_dir, RANKINGS)), path
    )
    return read_history_export(spark, path)

"""The service's listing and search queries, for a single request or a batch of logged requests."""

import re
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.history import career_window, filter_ranking_types
from tourledger.domain import validate_limit
from tourledger.functions import bios
from tourledger.operators.joins import union_all
from tourledger.operators.ordering import row_number_in
from tourledger.operators.partitioning import repartition_by_row_count
from tourledger.operators.text_joins import substring_join
from tourledger.scratch import materialize

DEFAULT_LISTED_PLAYERS = 100
MAX_LISTED_PLAYERS = 500

# Matches a regex escape sequence, a character class, or a dollar sign outside both.
_DOLLAR_OR_LITERAL = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL)


def _rewrite_end_anchors(pattern: str) -> str:
    """Rewrite `$` anchors to match only at the end of input; on the JVM `$` also matches before a trailing newline."""
    return _DOLLAR_OR_LITERAL.sub(
        lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )


def _filter_by_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where the lowercased column contains a match for the lowercased regular expression."""
    if not pattern:
        raise ValueError("the search pattern is empty")
    pattern = _rewrite_end_anchors(pattern.lower())
    try:
        df.sparkSession.sql(
            "SELECT text RLIKE ? FROM VALUES ('') AS sample(text)", args=[pattern]
        ).first()
    except SparkRuntimeException as error:
        raise ValueError(f"invalid search pattern {pattern!r}") from error
    return df.filter(F.lower(column).rlike(pattern))


def search_players(players: DataFrame, pattern: str) -> DataFrame:
    """Return the players whose name matches a regular expression, ignoring case."""
    return _filter_by_regex(players, "player_name", pattern)


def filter_players(
    players: DataFrame,
    country: str | None = None,
    has_bio: bool | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter players by country pattern, presence of a bio, or both. `limit` keeps the first rows by `player_id`."""
    validate_limit(limit, MAX_LISTED_PLAYERS)
    if country:
        players = _filter_by_regex(players, "country", country)
    if has_bio is not None:
        players = players.filter(bios.has_bio() if has_bio else ~bios.has_bio())
    return players if limit is None else players.orderBy("player_id").limit(limit)


def filter_tournaments(
    tournaments: DataFrame,
    season: int | None = None,
    tournament_type: str | None = None,
) -> DataFrame:
    """Filter tournaments by season, type, or both. Zero, an empty string or None disables that filter."""
    for column, value in (("season", season), ("tournament_type", tournament_type)):
        if value:
            tournaments = tournaments.filter(F.col(column) == value)
    return tournaments


def lookup_players(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Look up the known players for each (request_id, player_ids) row, numbering them in request order."""
    requested = requests.select(
        "request_id", F.posexplode_outer("player_ids").alias("position", "player_id")
    )
    request_window = Window.partitionBy("request_id").orderBy("position")
    return requested.join(players, "player_id").select(
        "request_id", row_number_in(request_window), *players.columns
    )


def get_players_by_ids(players: DataFrame, player_ids: Sequence[str]) -> DataFrame:
    """Return players in the order of `player_ids`, dropping unknown ids and preserving duplicates."""
    ids = list(player_ids)
    request = players.sparkSession.range(1).select(
        "id", F.lit(ids).cast("array<string>")
    )
    matched = lookup_players(
        request.toDF("request_id", "player_ids"),
        players.filter(F.col("player_id").isin(ids)),
    )
    return matched.orderBy("place").drop("request_id", "place")


def player_histories(
    rankings: DataFrame, ranking_type: str, player_ids: Sequence[str]
) -> DataFrame:
    """Return the full ranking history of the given players, with `place` numbering each player's rows by date."""
    histories = filter_ranking_types(rankings, [ranking_type]).filter(
        F.col("player_id").isin(list(player_ids))
    )
    return histories.select("*", row_number_in(career_window("week_date")))


def requested_histories(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return histories like `player_histories` for each distinct career in the (ranking_type, player_ids) rows."""
    careers = requests.select(
        F.explode_outer("player_ids").alias("player_id"), "ranking_type"
    ).distinct()
    join_key = careers.columns
    row_count = rankings.count()
    stored, requested = (
        repartition_by_row_count(df, row_count, *join_key) for df in (rankings, careers)
    )
    # Careers are distinct. A semi join would be pushed below the repartition and sort partitions of unbounded size.
    return stored.join(requested, join_key).select(
        *rankings.columns, row_number_in(career_window("week_date"))
    )


def search_term_matches(searches: DataFrame, players: DataFrame) -> DataFrame:
    """For each lowercase search `term`, count its requests and the player names containing it as a substring."""
    term_counts = searches.groupBy("term").agg(F.count("*").alias("requests"))
    terms = materialize(term_counts, "search-terms").filter("term != ''")
    names = players.select("player_id", F.lower("player_name").alias("name"))
    return (
        union_all([terms, substring_join(names, "name", terms).drop("name")])
        .groupBy("term")
        .agg(
            F.max("requests").alias("request_count"),
            F.count("player_id").alias("match_count"),
            F.min("player_id").alias("first_player_id"),
        )
    )

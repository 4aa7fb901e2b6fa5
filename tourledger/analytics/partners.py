"""The graph of doubles champions, in which an edge connects two players who won a title together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.titles import winner_ids
from tourledger.domain import TOURNAMENT_TYPES
from tourledger.functions.labels import tier_to_type, type_tier
from tourledger.operators.graphs import (
    to_bidirectional_edges,
    connected_components,
    find_nearest_sources,
    explode_pairs,
)
from tourledger.operators.joins import lookup, union_all
from tourledger.scratch import checkpoint


def _get_winning_teams(tournaments: DataFrame) -> DataFrame:
    with_team = tournaments.filter("doubles_winner_ids IS NOT NULL")
    return with_team.select(
        "season", "tournament_type", F.sort_array(winner_ids("doubles")).alias("team")
    )


def _explode_members(teams: DataFrame) -> DataFrame:
    return teams.select(F.explode("team").alias("node"))


def _build_edges(teams: DataFrame) -> DataFrame:
    return explode_pairs(teams.select("team"), "team").distinct()


def doubles_partnerships(tournaments: DataFrame) -> DataFrame:
    """Aggregate title statistics for each pair of players that won a doubles title together."""
    return (
        explode_pairs(_get_winning_teams(tournaments), "team")
        .groupBy(F.col("a").alias("player_a"), F.col("b").alias("player_b"))
        .agg(
            F.count("*").alias("title_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count_distinct("season").alias("season_count"),
            tier_to_type(F.min(type_tier("tournament_type"))).alias("best_type"),
        )
    )


def partner_circles(tournaments: DataFrame) -> DataFrame:
    """Return each champion's connected component (circle), identified by its minimum player id."""
    teams = _get_winning_teams(tournaments)
    edges = checkpoint(_build_edges(teams))
    champions = (
        union_all([_explode_members(teams), to_bidirectional_edges(edges)])
        .groupBy("node")
        .agg(F.count("neighbour").alias("partner_count"))
    )
    with_component = champions.join(connected_components(edges), "node", "left")
    members = checkpoint(
        with_component.withColumn("component", F.coalesce("component", "node"))
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return lookup(members, components, ["component"]).select(
        F.col("node").alias("player_id"), "circle_id", "circle_size", "partner_count"
    )


def partner_distance(
    tournaments: DataFrame, source_type: str = TOURNAMENT_TYPES[0]
) -> DataFrame:
    """Compute each champion's shortest-path distance, in hops, to the nearest winner of a `source_type` tournament."""
    teams = _get_winning_teams(tournaments)
    distances = find_nearest_sources(
        _explode_members(teams.filter(F.col("tournament_type") == source_type)),
        _build_edges(teams),
    )
    return (
        _explode_members(teams)
        .distinct()
        .join(distances, "node", "left")
        .toDF("player_id", "hops", "nearest_source_id")
    )

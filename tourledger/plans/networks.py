"""Graph queries over players, linked by doubles partnerships or by visitors' chart comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tourledger.analytics import comparisons, estimates, partners
from tourledger.analytics.requests import chart_mentions, parse_share_links
from tourledger.plans.inputs import load
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS, WEB_REQUESTS


def doubles_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair that won a doubles title together, with their title statistics."""
    return partners.doubles_partnerships(*load(spark, data_dir, TOURNAMENTS))


def partner_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group doubles champions into connected components, using titles won together as edges."""
    return partners.partner_circles(*load(spark, data_dir, TOURNAMENTS))


def partner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doubles champion's distance, in partnerships, to a winner of the highest tournament type."""
    return partners.partner_distance(*load(spark, data_dir, TOURNAMENTS))


def compared_players_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of players charted together, count the weeks in which each ranked higher."""
    request_log, rankings = load(spark, data_dir, WEB_REQUESTS, RANKINGS)
    return comparisons.head_to_head(parse_share_links(request_log), rankings)


def compared_players_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank in the graph of visitors' comparisons, for ordering search suggestions."""
    request_log, players = load(spark, data_dir, WEB_REQUESTS, PLAYERS)
    return comparisons.comparison_pagerank(chart_mentions(request_log), players)


def approx_popular_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent players in chart links, with approximate counts, to decide which histories to cache."""
    return estimates.approx_popular_players(
        chart_mentions(*load(spark, data_dir, WEB_REQUESTS))
    )

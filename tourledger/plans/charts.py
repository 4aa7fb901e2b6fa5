"""Queries for career charts and the titles marked on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tourledger.analytics import charts, link_charts, requests, titles
from tourledger.analytics.charts import ChartView
from tourledger.plans.inputs import AS_OF, load
from tourledger.sources.tables import (
    PLAYERS,
    RANKINGS,
    STORED_TABLES,
    TOURNAMENTS,
    WEB_REQUESTS,
)


def career_chart(
    spark: SparkSession,
    data_dir: str,
    view: ChartView = ChartView(),
    now: datetime = AS_OF,
) -> DataFrame:
    """Return each player's chart (singles rank over time by default), with titles marked on the next ranking week."""
    chart = charts.career_chart(*load(spark, data_dir, *STORED_TABLES), view, now)
    return chart if view.axis == "age" else chart.drop("age_years")


def career_chart_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doubles points by age over each player's full career, with doubles titles marked."""
    chart = career_chart(spark, data_dir, ChartView("doubles", "points", "age"))
    return chart.select(
        "player_id",
        "week_date",
        "age_years",
        "points",
        "player_rank",
        "title_count",
        "primary_type",
    )


def career_series(
    spark: SparkSession, data_dir: str, date_range: str = "5Y", now: datetime = AS_OF
) -> DataFrame:
    """Return one ordered array of data points per player, covering the last five years by default."""
    return charts.career_series(
        *load(spark, data_dir, RANKINGS, PLAYERS), date_range, now
    )


def auto_widen_range(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count each player's data points in every date range, and select their chart's initial range."""
    return charts.points_per_range(*load(spark, data_dir, PLAYERS, RANKINGS), now)


def parse_share_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged share link into its chart settings."""
    return requests.parse_share_links(*load(spark, data_dir, WEB_REQUESTS))


def canonical_share_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct chart that visitors opened with its canonical link, for use as a cache key."""
    return requests.canonical_share_links(parse_share_links(spark, data_dir))


def shared_link_charts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Resolve each logged link to the chart it displays: players, axis, range, data points and title markers."""
    links = parse_share_links(spark, data_dir)
    return link_charts.resolve_link_charts(
        links, *load(spark, data_dir, *STORED_TABLES), now
    )


def title_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per singles and doubles winner of each tournament, with display labels."""
    return titles.title_winners(*load(spark, data_dir, TOURNAMENTS, PLAYERS))


def titles_to_ranking_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each title to its winner's next ranking week, or report why it is unmatched."""
    return titles.titles_to_ranking_week(*load(spark, data_dir, TOURNAMENTS, RANKINGS))


def title_rank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rank improvement after singles titles, by season and tournament type."""
    return titles.title_rank_impact(*load(spark, data_dir, TOURNAMENTS, RANKINGS))


def titles_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tournaments and champions by season, type and host country, with all subtotals."""
    return titles.titles_cube(*load(spark, data_dir, TOURNAMENTS))

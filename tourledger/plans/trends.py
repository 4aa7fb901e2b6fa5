"""Trend analysis for player careers and ranking lists."""

from pyspark.sql import DataFrame, SparkSession

from tourledger.analytics import careers, estimates, standings
from tourledger.plans.inputs import load
from tourledger.sources.tables import PLAYERS, RANKINGS, STORED_TABLES


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per career with its span, peak, weeks at the top, age at peak and titles won."""
    return careers.career_summary(*load(spark, data_dir, *STORED_TABLES))


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's streaks of consecutive top-ten rankings."""
    return careers.top_streaks(*load(spark, data_dir, RANKINGS))


def rolling_year_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's form over a trailing 52-week window for each ranking row."""
    return careers.rolling_year_form(*load(spark, data_dir, RANKINGS))


def ranking_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long absences from the rankings and the time taken to regain the previous rank."""
    return careers.ranking_absences(*load(spark, data_dir, RANKINGS))


def rank_by_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank quartiles and mean points by age in years."""
    return careers.rank_by_age_curve(*load(spark, data_dir, RANKINGS, PLAYERS))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each debut-year cohort, count the players still ranked later and those who reach the top 100."""
    return careers.debut_cohort_retention(*load(spark, data_dir, RANKINGS))


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains and drops in each ranking list."""
    return standings.weekly_rank_movers(*load(spark, data_dir, RANKINGS))


def season_end_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end rankings with each player's year-over-year change."""
    return standings.season_end_standings(*load(spark, data_dir, RANKINGS))


def rerank_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each list's ranks from points and return them alongside the published ranks."""
    return standings.rerank_by_points(*load(spark, data_dir, RANKINGS))


def country_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's player depth, points and top player per ranking list."""
    return standings.country_strength(*load(spark, data_dir, RANKINGS, PLAYERS))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 52-week and cumulative distinct ranked player counts for each ranking list."""
    return estimates.approx_distinct_players(*load(spark, data_dir, RANKINGS))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of points for each year."""
    return estimates.approx_points_quantiles(*load(spark, data_dir, RANKINGS))

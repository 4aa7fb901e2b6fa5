"""Backfills that replay a saved feed or log through a streaming query and return the sink table.

Input files are read from `landing_dir`, which defaults to `data_dir`, alongside the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tourledger.operators.throttle import RateLimit
from tourledger.plans.inputs import create_working_store
from tourledger.sources.tables import (
    BIO_FEED,
    EVENT_FEED,
    JOB_LINES,
    JOB_RUNS,
    PLAYERS,
    RANKING_FEED,
    RANKINGS,
    TOURNAMENTS,
    WEB_REQUESTS,
)
from tourledger.streaming import feeds, job_logs, markers, traffic
from tourledger.streaming.runtime import replay_table


def stream_ranking_ingest(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Stream the ranking feed into the ranking history and return the updated table."""
    store = create_working_store(spark, data_dir, [RANKINGS])
    stream = replay_table(spark, RANKING_FEED, landing_dir or data_dir)
    feeds.ingest_rankings(stream, store).awaitTermination()
    return store.read(RANKINGS)


def stream_tournament_ingest(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Stream the event feed into the tournaments table and return the updated table."""
    store = create_working_store(spark, data_dir, [TOURNAMENTS])
    stream = replay_table(spark, EVENT_FEED, landing_dir or data_dir)
    feeds.ingest_tournaments(stream, store).awaitTermination()
    return store.read(TOURNAMENTS)


def stream_player_registry(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Insert new players and fill missing slugs from the ranking feed, and return the players table."""
    store = create_working_store(spark, data_dir, [PLAYERS])
    stream = replay_table(spark, RANKING_FEED, landing_dir or data_dir)
    feeds.register_ranked_players(stream, store).awaitTermination()
    return store.read(PLAYERS)


def stream_bio_updates(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Fill missing player fields from the bio feed and return the players table."""
    store = create_working_store(spark, data_dir, [PLAYERS])
    stream = replay_table(spark, BIO_FEED, landing_dir or data_dir)
    feeds.update_bios(stream, store).awaitTermination()
    return store.read(PLAYERS)


def stream_title_markers(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Match each singles title in the event feed to the winner's next week in the ranking feed."""
    store = create_working_store(spark, data_dir)
    events, rankings = (
        replay_table(spark, table, landing_dir or data_dir)
        for table in (EVENT_FEED, RANKING_FEED)
    )
    markers.mark_titles(events, rankings, store).awaitTermination()
    return store.read(markers.TITLE_MARKERS)


def stream_admin_throttle(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    rule: RateLimit = traffic.ADMIN_RATE_LIMIT,
) -> DataFrame:
    """Apply the rate limit to admin requests and return whether each is allowed."""
    store = create_working_store(spark, data_dir)
    stream = replay_table(spark, WEB_REQUESTS, landing_dir or data_dir)
    traffic.throttle_admin_requests(stream, store, rule).awaitTermination()
    return store.read(traffic.THROTTLE_DECISIONS).drop("hour_no")


def stream_chart_views(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Count hourly chart views and distinct viewers for each known player."""
    store = create_working_store(spark, data_dir, [PLAYERS])
    stream = replay_table(spark, WEB_REQUESTS, landing_dir or data_dir)
    traffic.count_chart_views(stream, store).awaitTermination()
    return store.read(traffic.CHART_VIEWS).drop("hour_no")


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Sessionize public requests and return each session's chart and search activity."""
    store = create_working_store(spark, data_dir)
    stream = replay_table(spark, WEB_REQUESTS, landing_dir or data_dir)
    traffic.group_visitor_sessions(stream, store).awaitTermination()
    return store.read(traffic.VISITOR_SESSIONS).drop("hour_no")


def stream_job_outcomes(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Derive each job's outcome from its streamed log lines."""
    store = create_working_store(spark, data_dir)
    runs, log_lines = (
        replay_table(spark, table, landing_dir or data_dir)
        for table in (JOB_RUNS, JOB_LINES)
    )
    job_logs.follow_jobs(runs, log_lines, store).awaitTermination()
    return store.read(job_logs.JOB_OUTCOMES).select(
        "job_id", "job_status", "item_count", "error_text"
    )

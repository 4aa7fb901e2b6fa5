"""The individual steps of a refresh: parsing pages, normalizing rows and finding missing data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tourledger.domain import FIRST_SEASON, LAST_SEASON
from tourledger.ingest import normalize, outcomes, worklists
from tourledger.ingest.players import build_name_history
from tourledger.ingest.worklists import SeasonRange
from tourledger.jobs.refresh import write_fetch_worklist
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.plans.inputs import (
    AS_OF,
    REFRESH_PLAYER_LIMIT,
    REFRESH_SEASONS,
    load,
    snapshot,
)
from tourledger.scratch import new_scratch_path
from tourledger.sources import pages
from tourledger.sources.documents import read_week_cache, write_week_cache
from tourledger.sources.tables import (
    ARCHIVE_PAGES,
    BIO_FEED,
    BIO_PAGES,
    EVENT_FEED,
    PLAYERS,
    RANKING_FEED,
    RANKING_PAGES,
    RANKINGS,
    TOURNAMENTS,
)

logger = logging.getLogger(__name__)

BASE_URL = "https://tour.example/en/"
ALL_SEASONS = SeasonRange(FIRST_SEASON, LAST_SEASON)


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop duplicate feed rows caused by redelivery."""
    return repartition_across_cores(feed, "row_id").distinct()


def extract_ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw cells of every ranking table row on the fetched pages."""
    return pages.extract_ranking_rows(*load(spark, data_dir, RANKING_PAGES)).drop(
        "fetched_at"
    )


def extract_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every event on the results archive pages, with its singles and doubles winners."""
    return pages.extract_archive_events(*load(spark, data_dir, ARCHIVE_PAGES)).drop(
        "fetched_at"
    )


def extract_bio_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bio labels and values from every player page."""
    return pages.extract_bio_items(*load(spark, data_dir, BIO_PAGES))


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page fetch as ok, empty or failed, and flag URLs that still need a successful fetch."""
    return outcomes.classify_page_fetches(
        *load(spark, data_dir, RANKING_PAGES, ARCHIVE_PAGES, BIO_PAGES)
    )


def normalize_ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scraped ranking cells to typed rows, extracting the player's id and slug from the link."""
    return normalize.normalize_ranking_rows(
        _deduplicate_feed(*load(spark, data_dir, RANKING_FEED)), ["row_id"]
    )


def normalize_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scraped events to tournament rows, parsing dates and extracting winner ids from the links."""
    return normalize.normalize_event_rows(
        _deduplicate_feed(*load(spark, data_dir, EVENT_FEED)), ["row_id"]
    )


def parse_bio_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bio scrape attempt into one typed row, with converted units and an outcome."""
    return normalize.parse_bio_fields(
        _deduplicate_feed(*load(spark, data_dir, BIO_FEED)), ["row_id"]
    )


def resolve_player_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each player's URL slug from a link, falling back to the stored slug and then to the name."""
    return worklists.resolve_slugs(*load(spark, data_dir, PLAYERS, RANKING_FEED))


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of names and slugs under which each player was listed."""
    return build_name_history(*load(spark, data_dir, RANKING_FEED))


def week_list_cache(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, path: str | None = None
) -> DataFrame:
    """Cache each ranking type's published weeks as a JSON document, and return them unless it has expired."""
    path = path or new_scratch_path(spark, "week-cache")
    write_week_cache(
        worklists.get_published_weeks(*load(spark, data_dir, RANKING_PAGES)), path
    )
    return read_week_cache(spark, path, now)


def missing_weeks(
    spark: SparkSession, data_dir: str, max_weeks: int | None = None
) -> DataFrame:
    """Return the published ranking weeks that are missing from the store, newest first."""
    ranking_pages, rankings = load(spark, data_dir, RANKING_PAGES, RANKINGS)
    return worklists.find_missing_weeks(
        worklists.get_published_weeks(ranking_pages), rankings, max_weeks
    )


def pending_tournament_units(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonRange = ALL_SEASONS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Mark each (season, tournament type) unit as complete or pending a fetch."""
    units = worklists.build_tournament_units(
        *load(spark, data_dir, TOURNAMENTS), seasons, now.year
    )
    logger.info(
        "%d units are complete and will be skipped", units.filter("NOT pending").count()
    )
    return units


def best_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's best singles and doubles rank, and the week each was first reached."""
    players, rankings = load(spark, data_dir, PLAYERS, RANKINGS)
    return worklists.with_best_ranks(players.select("player_id"), rankings)


def bio_refresh_worklist(
    spark: SparkSession,
    data_dir: str,
    count: int = REFRESH_PLAYER_LIMIT,
    now: datetime = AS_OF,
) -> DataFrame:
    """Select the players whose bios to fetch next: incomplete and past the cooldown, best-ranked first."""
    players, rankings = load(spark, data_dir, PLAYERS, RANKINGS)
    due_players = worklists.get_top_ranked_players(
        worklists.filter_players_due_for_bio(players, now), rankings, count
    )
    return worklists.with_slug(due_players).select(
        "player_id", "place", "slug", "best_rank", "best_rank_date"
    )


def fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    site: str = BASE_URL,
    now: datetime = AS_OF,
    path: str | None = None,
) -> DataFrame:
    """Write the URLs of all pages needed for a full refresh, flagging those already fetched."""
    seasons = SeasonRange(REFRESH_SEASONS.start_year, now.year)
    path = path or new_scratch_path(spark, "fetch-worklist")
    return write_fetch_worklist(
        snapshot(spark, data_dir), data_dir, seasons, site, now, path
    )

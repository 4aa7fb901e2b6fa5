"""Build worklists of missing ranking weeks, pending seasons and incomplete bios, with their page URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.domain import (
    LIST_KEY,
    RANKING_TYPES,
    TOURNAMENT_TYPES,
    UNIT_KEY,
    validate_choices,
)
from tourledger.functions.bios import lacks_bio_field
from tourledger.functions.dates import to_utc
from tourledger.functions.text import blank_to_null, slugify
from tourledger.functions.urls import link_id, link_slug
from tourledger.operators.joins import broadcast_if_small, union_with_label
from tourledger.operators.merge import keep_last
from tourledger.operators.ordering import row_number_in, top_per_group, top_rows
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.scratch import checkpoint_and_count
from tourledger.sources.pages import with_offered_weeks
from tourledger.sources.tables import FEED_ORDER

BIO_COOLDOWN = timedelta(days=7)

_RECENT_INDEX_PAGES = 4


class _UrlSpec(NamedTuple):
    """A work unit's key columns, its URL path template, and the columns substituted into the template."""

    unit: Sequence[str]
    path: str
    arguments: Sequence[str]


# URL templates for the tour's website, by page kind.
_URL_SPECS = {
    "ranking": _UrlSpec(LIST_KEY, "rankings/%s?rankRange=0-5000&dateWeek=%s", LIST_KEY),
    "archive": _UrlSpec(
        UNIT_KEY, "scores/results-archive?year=%s&tournamentType=%s", UNIT_KEY
    ),
    "bio": _UrlSpec(["player_id"], "players/%s/%s/overview", ["slug", "player_id"]),
}


@dataclass(frozen=True)
class SeasonRange:
    """The units (season, tournament type) that a tournament refresh covers."""

    start_year: int
    end_year: int
    types: Sequence[str] = TOURNAMENT_TYPES

    def __post_init__(self):
        validate_choices("tournament type", self.types, TOURNAMENT_TYPES)
        if not self.types:
            raise ValueError("name at least one tournament type")
        if self.start_year > self.end_year:
            raise ValueError(
                f"the start year {self.start_year} is after the end year {self.end_year}"
            )


def get_published_weeks(ranking_pages: DataFrame) -> DataFrame:
    """Return `weeks` and `fetched_at` from each ranking type's latest index page that lists any weeks.

    Older pages are parsed only if none of the type's most recent pages lists a week.
    """
    order_by = ["fetched_at", "page_id"]

    def get_latest_valid_index(pages: DataFrame) -> DataFrame:
        valid_pages = with_offered_weeks(pages).filter("size(weeks) > 0")
        return keep_last(valid_pages, ["ranking_type"], order_by).select(
            "ranking_type", "fetched_at", "weeks"
        )

    index_pages = ranking_pages.filter("week_date IS NULL AND html IS NOT NULL")
    recent_pages = top_per_group(
        index_pages, ["ranking_type"], list(map(F.desc, order_by)), _RECENT_INDEX_PAGES
    )
    resolved_weeks, type_count = checkpoint_and_count(
        get_latest_valid_index(recent_pages)
    )
    fallback_pages = index_pages.join(
        broadcast_if_small(resolved_weeks, type_count), "ranking_type", "left_anti"
    )
    return resolved_weeks.union(get_latest_valid_index(fallback_pages))


def find_missing_weeks(
    published_weeks: DataFrame, rankings: DataFrame, max_weeks: int | None = None
) -> DataFrame:
    """Return published weeks with no stored rows, numbered newest first per ranking type in `place`.

    `max_weeks` limits the number of weeks per type; zero or None means no limit.
    """
    if max_weeks is not None and max_weeks < 0:
        raise ValueError("max_weeks must not be negative")
    available_weeks = published_weeks.select(
        "ranking_type", F.explode(F.array_distinct("weeks"))
    )
    missing = available_weeks.toDF(*LIST_KEY).join(
        rankings.select(*LIST_KEY).distinct(), list(LIST_KEY), "left_anti"
    )
    # Each window partition is bounded by the number of weeks on one index page.
    numbered = missing.select(
        "*",
        row_number_in(Window.partitionBy("ranking_type").orderBy(F.desc("week_date"))),
    )
    return numbered.filter(F.col("place") <= max_weeks) if max_weeks else numbered


def build_tournament_units(
    tournaments: DataFrame, seasons: SeasonRange, current_year: int
) -> DataFrame:
    """Return stored counts for each (season, tournament type) unit in the range.

    A unit is `pending` unless it belongs to a past season and has at least one singles winner.
    """
    season = F.col("season")
    winner_count = F.zeroifnull("winners")
    years = tournaments.sparkSession.range(
        seasons.start_year, seasons.end_year + 1, numPartitions=1
    )
    all_units = years.select("id", F.explode(F.lit(sorted(set(seasons.types))))).toDF(
        *UNIT_KEY
    )
    stored_counts = (
        tournaments.filter(season.between(seasons.start_year, seasons.end_year))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("events"), F.count("singles_winner_id").alias("winners")
        )
    )
    return all_units.join(stored_counts, list(UNIT_KEY), "left").select(
        *UNIT_KEY,
        F.zeroifnull("events").alias("stored_events"),
        winner_count.alias("with_winner"),
        ((season >= current_year) | (winner_count == 0)).alias("pending"),
    )


def with_best_ranks(players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add each player's best singles and doubles rank, and the week each was first reached.

    `best_rank` and `best_rank_date` use the singles values if present, falling back to doubles.
    """
    valid_rankings = rankings.filter(
        "player_id IS NOT NULL AND player_rank IS NOT NULL"
    )
    rank_and_week = F.struct("player_rank", "week_date")
    ranking_type = F.col("ranking_type")
    best_ranks = (
        repartition_across_cores(valid_rankings, "player_id")
        .groupBy("player_id")
        .agg(
            *(
                F.min(F.when(ranking_type == name, rank_and_week)).alias(name)
                for name in RANKING_TYPES
            )
        )
    )
    preferred = F.coalesce("singles", "doubles")
    return players.join(best_ranks, "player_id", "left").select(
        *players.columns,
        F.col("singles.player_rank").alias("best_singles_rank"),
        F.col("singles.week_date").alias("best_singles_date"),
        F.col("doubles.player_rank").alias("best_doubles_rank"),
        F.col("doubles.week_date").alias("best_doubles_date"),
        preferred["player_rank"].alias("best_rank"),
        preferred["week_date"].alias("best_rank_date"),
    )


def format_attempt_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for `scrape_attempted_at`: ISO 8601 in UTC, without an offset."""
    return to_utc(timestamp).replace(tzinfo=None).isoformat()


def filter_players_due_for_bio(
    players: DataFrame, now: datetime, cooldown: timedelta = BIO_COOLDOWN
) -> DataFrame:
    """Return players with a missing core bio field and no scrape attempt within `cooldown` (zero disables it)."""
    incomplete = players.filter(lacks_bio_field())
    if cooldown <= timedelta(0):
        return incomplete
    attempted_at = F.col("scrape_attempted_at")
    return incomplete.filter(
        attempted_at.isNull()
        | (attempted_at < format_attempt_timestamp(now - cooldown))
    )


def get_top_ranked_players(
    players: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` players by best rank, numbered in `place`; ties go to the later `best_rank_date`."""
    if count < 1:
        raise ValueError("choose at least one player")
    order_by = [
        F.asc_nulls_last("best_rank"),
        F.desc_nulls_last("best_rank_date"),
        "player_id",
    ]
    return top_rows(with_best_ranks(players, rankings), order_by, count)


def with_slug(players: DataFrame) -> DataFrame:
    """Add `generated_slug` (the slugified name) and `slug` (the stored slug, falling back to the generated one)."""
    generated = players.withColumn("generated_slug", slugify("player_name"))
    return generated.withColumn(
        "slug", F.coalesce(blank_to_null("player_slug"), "generated_slug")
    )


def resolve_slugs(players: DataFrame, ranking_feed: DataFrame) -> DataFrame:
    """Return each player's slug and its source, preferring the latest link, then the stored value, then the name."""
    latest_links = keep_last(
        ranking_feed.withColumn("player_id", link_id("player_href")),
        ["player_id"],
        FEED_ORDER,
    )
    link_slugs = latest_links.select(
        "player_id", link_slug("player_href").alias("link_slug")
    )
    source = (
        F.when(F.isnotnull("link_slug"), "link")
        .when(F.col("player_slug") != "", "stored")
        .otherwise("generated")
    )
    return (
        with_slug(players)
        .join(link_slugs, "player_id", "left")
        .withColumns({"slug": F.coalesce("link_slug", "slug"), "slug_source": source})
        .select("player_id", "generated_slug", "slug", "slug_source")
    )


def _build_url_worklist(
    units: DataFrame, pages: DataFrame, url_spec: _UrlSpec, base_url: str
) -> DataFrame:
    fetch_stats = (
        pages.filter("html IS NOT NULL")
        .groupBy(*url_spec.unit)
        .agg(F.count("*").alias("held"), F.max("fetched_at").alias("last_fetched_at"))
    )
    return units.join(fetch_stats, list(url_spec.unit), "left").select(
        F.concat_ws("/", *url_spec.unit).alias("unit_key"),
        F.concat(
            F.lit(base_url), F.format_string(url_spec.path, *url_spec.arguments)
        ).alias("url"),
        F.zeroifnull("held").alias("pages_held"),
        "last_fetched_at",
    )


def build_fetch_worklist(
    units: dict[str, DataFrame], pages: dict[str, DataFrame], base_url: str
) -> DataFrame:
    """Return each work unit's URL, number of saved pages and latest fetch time.

    `units` and `pages` are keyed by page kind: 'ranking' (missing weeks), 'archive' (pending tournament
    units) and 'bio' (players with a `slug`).
    """
    return union_with_label(
        "page_kind",
        {
            kind: _build_url_worklist(
                units[kind], pages[kind], _URL_SPECS[kind], base_url
            )
            for kind in units
        },
    )

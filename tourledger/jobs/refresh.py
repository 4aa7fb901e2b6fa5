"""Write a fetch worklist for a store's missing data, and incrementally load that data from saved pages."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import filter_ranking_types
from tourledger.domain import LIST_KEY, RANKING_TYPES, UNIT_KEY, validate_choices
from tourledger.functions.dates import to_utc
from tourledger.functions.keys import (
    Key,
    format_keys,
    collect_distinct_keys,
    build_key_filter,
)
from tourledger.ingest.normalize import (
    normalize_event_rows,
    normalize_ranking_rows,
    parse_bio_fields,
    extract_player_observations,
)
from tourledger.ingest.players import (
    fill_bios,
    register_players,
    union_unchanged_players,
)
from tourledger.ingest.worklists import (
    BIO_COOLDOWN,
    SeasonRange,
    format_attempt_timestamp,
    get_top_ranked_players,
    build_fetch_worklist,
    find_missing_weeks,
    filter_players_due_for_bio,
    get_published_weeks,
    build_tournament_units,
    with_slug,
)
from tourledger.jobs.feeds import upsert_fetched_rows
from tourledger.operators.joins import broadcast_if_small, union_with_label
from tourledger.operators.merge import keep_last
from tourledger.scratch import checkpoint, checkpoint_and_count, materialize
from tourledger.sources.documents import WeekCache, publish_parquet, write_week_cache
from tourledger.sources.pages import (
    extract_archive_events,
    extract_ranking_rows,
    with_bio_items,
)
from tourledger.sources.store import Snapshot, Store
from tourledger.sources.tables import (
    ARCHIVE_PAGES,
    BIO_PAGES,
    PLAYERS,
    RANKING_PAGES,
    RANKINGS,
    TOURNAMENTS,
    PLAYERS_WITH_LINEAGE,
    RANKINGS_WITH_LINEAGE,
    TOURNAMENTS_WITH_LINEAGE,
)

logger = logging.getLogger(__name__)

CHUNK_WEEKS = 5

# Deduplication order: keep the last row per key by fetch time, page ID and position on the page.
ROW_ORDER = ("fetched_at", "page_id", "row_no")
_EVENT_ORDER = ("fetched_at", "page_id", "event_no")


class WeekAvailability(NamedTuple):
    """The number of distinct published weeks for a ranking type, and its source ('cache' or 'index')."""

    source: str = "none"
    weeks: int = 0


@dataclass(frozen=True)
class RankingsRefreshResult:
    """Week availability per type, the loaded and failed list keys, and the saved players with `merge_action`.

    A ranking list counts as failed if its pages yielded no rows.
    """

    offers: dict[str, WeekAvailability]
    loaded: frozenset[Key]
    failed: frozenset[Key]
    players: DataFrame


@dataclass(frozen=True)
class TournamentsRefreshResult:
    """Metrics for a tournament refresh, and the saved tournaments with `merge_action`."""

    events_loaded: int
    total_rows: int
    units_skipped: int
    failed: frozenset[Key]
    tournaments: DataFrame


@dataclass(frozen=True)
class BioRefreshResult:
    """The number of pages that contained a bio, and the saved players with each attempt's `outcome`."""

    players_updated: int
    players: DataFrame


def write_fetch_worklist(
    snapshot: Snapshot,
    pages_dir: str,
    seasons: SeasonRange,
    base_url: str,
    now: datetime,
    path: str,
) -> DataFrame:
    """Write the URL of every missing week, pending tournament unit and due bio, and return the written rows."""
    tables = {"ranking": RANKING_PAGES, "archive": ARCHIVE_PAGES, "bio": BIO_PAGES}
    pages = {
        kind: table.load(snapshot.spark, pages_dir) for kind, table in tables.items()
    }
    units = {
        "ranking": find_missing_weeks(
            get_published_weeks(pages["ranking"]), snapshot.read(RANKINGS)
        ),
        "archive": build_tournament_units(
            snapshot.read(TOURNAMENTS), seasons, to_utc(now).year
        ).filter("pending"),
        "bio": with_slug(filter_players_due_for_bio(snapshot.read(PLAYERS), now)),
    }
    return publish_parquet(build_fetch_worklist(units, pages, base_url), path)


def _chunk_newest_first(
    list_keys: Collection[Key], chunk_weeks: int
) -> list[list[Key]]:
    """Split list keys into chunks of up to `chunk_weeks` weeks per ranking type, newest first."""
    week_counts = defaultdict(int)
    chunks = defaultdict(list)
    for ranking_type, week in sorted(list_keys, reverse=True):
        chunks[week_counts[ranking_type] // chunk_weeks].append((ranking_type, week))
        week_counts[ranking_type] += 1
    return list(chunks.values())


def _load_published_weeks(
    pages: DataFrame, ranking_types: Sequence[str] | None, cache: WeekCache | None
) -> DataFrame:
    """Return (ranking_type, weeks, source), using fresh cache entries and parsing and caching the other types."""
    if cache is None:
        return checkpoint(
            union_with_label("source", {"index": get_published_weeks(pages)})
        )
    cached, type_count = checkpoint_and_count(
        filter_ranking_types(cache.fresh(pages.sparkSession), ranking_types)
    )
    cache_miss_pages = pages.join(
        broadcast_if_small(cached, type_count), "ranking_type", "left_anti"
    )
    refreshed, refreshed_count = checkpoint_and_count(
        get_published_weeks(cache_miss_pages)
    )
    if refreshed_count:
        write_week_cache(
            refreshed.withColumn("fetched_at", F.lit(to_utc(cache.now))), cache.path
        )
    return union_with_label("source", {"cache": cached, "index": refreshed})


def read_missing_weeks(
    store: Store,
    ranking_pages: DataFrame,
    ranking_types: Sequence[str] | None = None,
    max_weeks: int | None = None,
    cache: WeekCache | None = None,
) -> tuple[dict[str, WeekAvailability], frozenset[Key], DataFrame]:
    """Return week availability per type, the keys of missing lists, and the raw rows from all their pages.

    The data collected to the driver is bounded by one index page per ranking type.
    """
    pages, stored_rankings = (
        filter_ranking_types(df, ranking_types)
        for df in (ranking_pages, store.read(RANKINGS))
    )
    published_weeks = _load_published_weeks(pages, ranking_types, cache)
    availability = {
        row.ranking_type: WeekAvailability(row.source, len(set(row.weeks)))
        for row in published_weeks.collect()
    }
    missing_keys = collect_distinct_keys(
        find_missing_weeks(published_weeks, stored_rankings, max_weeks), LIST_KEY
    )
    return (
        availability,
        missing_keys,
        extract_ranking_rows(pages.filter(build_key_filter(LIST_KEY, missing_keys))),
    )


def save_ranked_players(store: Store, page_rows: DataFrame) -> DataFrame:
    """Register each player's latest observation in the rows from `read_missing_weeks`; return the saved table."""
    latest_observations = keep_last(
        extract_player_observations(page_rows, ROW_ORDER), ["player_id"], ROW_ORDER
    )
    with store.transaction() as transaction:
        players = transaction.read(PLAYERS_WITH_LINEAGE)
        changed = transaction.put(
            PLAYERS_WITH_LINEAGE, register_players(players, latest_observations)
        ).rows
    return union_unchanged_players(changed, players, "merge_action", "kept")


def refresh_rankings(
    store: Store,
    ranking_pages: DataFrame,
    ranking_types: Sequence[str] | None = None,
    max_weeks: int | None = None,
    chunk_weeks: int = CHUNK_WEEKS,
    cache: WeekCache | None = None,
) -> RankingsRefreshResult:
    """Load the published weeks missing from the store, newest first, and register their players.

    Pages are parsed once. Players are committed first, then the ranking lists in chunks, so after an
    interruption every saved list has its players and the next run loads only the remaining weeks.
    Published weeks come from `cache` while it is fresh, otherwise from the latest valid index page.
    """
    if chunk_weeks < 1:
        raise ValueError("a chunk must hold at least one week")
    validate_choices("ranking type", ranking_types or (), RANKING_TYPES)
    with store.locked():
        availability, missing_keys, page_rows = read_missing_weeks(
            store, ranking_pages, ranking_types, max_weeks, cache
        )
        page_rows = materialize(
            page_rows.sortWithinPartitions("week_date"), "page-rows"
        )
        loaded_keys = collect_distinct_keys(page_rows, LIST_KEY)
        if failed_keys := missing_keys - loaded_keys:
            logger.warning(
                "%d weeks gave no rows and stay missing: %s",
                len(failed_keys),
                format_keys(failed_keys),
            )

        players = save_ranked_players(store, page_rows)
        deduplicated = RANKINGS_WITH_LINEAGE.conform(
            keep_last(
                normalize_ranking_rows(page_rows, ROW_ORDER), RANKINGS.key, ROW_ORDER
            )
        )
        for chunk in _chunk_newest_first(loaded_keys, chunk_weeks):
            with store.transaction() as transaction:
                transaction.append(
                    RANKINGS_WITH_LINEAGE,
                    deduplicated.filter(build_key_filter(LIST_KEY, chunk)),
                )
            logger.info("saved %s", format_keys(chunk))
    logger.info("loaded %d weeks", len(loaded_keys))
    return RankingsRefreshResult(availability, loaded_keys, failed_keys, players)


def refresh_tournaments(
    store: Store, archive_pages: DataFrame, seasons: SeasonRange, current_year: int
) -> TournamentsRefreshResult:
    """Upsert the events of every pending (season, tournament type) unit in the range."""
    with store.transaction() as transaction:
        # Safe to collect: there is only one row per unit in the season range.
        units = build_tournament_units(
            transaction.read(TOURNAMENTS), seasons, current_year
        ).collect()
        pending_keys = frozenset(
            (unit.season, unit.tournament_type) for unit in units if unit.pending
        )
        raw_events = extract_archive_events(
            archive_pages.filter(build_key_filter(UNIT_KEY, pending_keys))
        )
        events = checkpoint(normalize_event_rows(raw_events, _EVENT_ORDER))
        event_counts = {
            tuple(unit): count
            for *unit, count in events.groupBy(*UNIT_KEY).count().collect()
        }
        saved = upsert_fetched_rows(
            transaction, TOURNAMENTS_WITH_LINEAGE, events, _EVENT_ORDER
        )
    events_loaded = sum(event_counts.values())
    total_rows = saved.count()
    units_skipped = len(units) - len(pending_keys)
    if failed_keys := pending_keys.difference(event_counts):
        logger.warning(
            "%d units gave no events: %s", len(failed_keys), format_keys(failed_keys)
        )
    logger.info(
        "loaded %d events and skipped %d units; %d rows are stored",
        events_loaded,
        units_skipped,
        total_rows,
    )
    return TournamentsRefreshResult(
        events_loaded, total_rows, units_skipped, failed_keys, saved
    )


def refresh_player_bios(
    store: Store,
    bio_pages: DataFrame,
    count: int,
    now: datetime,
    cooldown: timedelta = BIO_COOLDOWN,
) -> BioRefreshResult:
    """Fill in bios for the top `count` players due for a refresh, using each player's latest page.

    Every attempt is recorded, including failures, so that the next run moves on to other players.
    """
    with store.transaction() as transaction:
        players = transaction.read(PLAYERS_WITH_LINEAGE)
        due_ids = filter_players_due_for_bio(players, now, cooldown).select("player_id")
        selected_ids = checkpoint(
            get_top_ranked_players(due_ids, transaction.read(RANKINGS), count).select(
                "player_id"
            )
        )
        selected_pages = bio_pages.join(
            broadcast_if_small(selected_ids, count), "player_id", "left_semi"
        )
        latest_pages = keep_last(
            selected_pages, ["player_id"], ["fetched_at", "page_id"]
        )
        attempts = parse_bio_fields(
            with_bio_items(selected_ids.join(latest_pages, "player_id", "left"))
        )
        timestamped_attempts = attempts.withColumn(
            "attempted_at", F.lit(format_attempt_timestamp(now))
        )
        changed = transaction.put(
            PLAYERS_WITH_LINEAGE,
            fill_bios(players, broadcast_if_small(timestamped_attempts, count)),
        ).rows
    updated_count = changed.filter("outcome = 'ok'").count()
    logger.info("found %d bios", updated_count)
    return BioRefreshResult(
        updated_count, union_unchanged_players(changed, players, "outcome")
    )

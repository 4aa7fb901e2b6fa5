"""Join the event and ranking streams to match each title to its winner's next ranking."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tourledger.analytics.history import filter_dated_rows
from tourledger.functions.dates import valid_date
from tourledger.ingest.normalize import normalize_event_rows, normalize_ranking_rows
from tourledger.operators.joins import asof_join, union_with_label, lookup
from tourledger.scratch import checkpoint
from tourledger.session import run_concurrently
from tourledger.sources.store import Store, Transaction
from tourledger.sources.tables import (
    FEED_COLUMNS,
    FEED_ORDER,
    TOURNAMENTS,
    PartitionLayout,
    Table,
)
from tourledger.streaming.feeds import keep_newest_fetch
from tourledger.streaming.runtime import start_merge_stream

# Maximum number of days between a title and the ranking it is matched to.
MARKER_WINDOW_DAYS = 28

_TITLE_COLUMNS = {
    name: TOURNAMENTS.columns[name] for name in (*TOURNAMENTS.key, "end_date")
} | {"player_id": "string"}
_WEEK_COLUMNS = {"week_date": "string", "player_rank": "bigint"}

TITLE_MARKERS = Table(
    "title_markers", _TITLE_COLUMNS | _WEEK_COLUMNS, TOURNAMENTS.key, TOURNAMENTS.layout
)

# Join state for later micro-batches: the latest fetch of each event and each singles ranking.
_EVENTS = Table(
    "marker_events",
    {**_TITLE_COLUMNS, "day": "date", **FEED_COLUMNS},
    key=TOURNAMENTS.key,
    layout=replace(TOURNAMENTS.layout, sort_by=("day",)),
)
_RANKS = Table(
    "marker_ranks",
    {**_WEEK_COLUMNS, "player_id": "string", "day": "date", **FEED_COLUMNS},
    key=("week_date", "player_id"),
    layout=PartitionLayout(bucket_by="player_id", split_by={"year": "year(day)"}),
)

TABLES = (TITLE_MARKERS, _EVENTS, _RANKS)


def _find_affected_events(events: DataFrame, new_rankings: DataFrame) -> DataFrame:
    """Return events that could match a new ranking for their winner. The date filter prunes row groups."""
    date_bounds = (F.min("week_date").alias("first"), F.max("week_date").alias("last"))

    def in_marker_window(first_week: Column, last_week: Column) -> Column:
        return F.col("day").between(
            F.date_sub(first_week.cast("date"), MARKER_WINDOW_DAYS),
            last_week.cast("date"),
        )

    candidate_events = events.filter(
        in_marker_window(*map(F.lit, new_rankings.agg(*date_bounds).first()))
    )
    events_with_bounds = lookup(
        candidate_events,
        new_rankings.groupBy("player_id").agg(*date_bounds),
        ["player_id"],
    )
    return events_with_bounds.filter(
        in_marker_window(F.col("first"), F.col("last"))
    ).select(*events.columns)


def _marked(transaction: Transaction, events: DataFrame) -> DataFrame:
    """Build `TITLE_MARKERS` rows for `events`, reading winners' rankings only for years in the marker windows."""
    titles = events.filter("player_id IS NOT NULL AND day IS NOT NULL")
    window_bounds = titles.select(
        "player_id",
        F.explode(F.array("day", F.date_add("day", MARKER_WINDOW_DAYS))).alias("day"),
    )
    rankings = transaction.matching(
        _RANKS, transaction.batch(_RANKS, window_bounds), ["player_id"]
    )
    next_ranking = F.when(
        F.datediff("after.day", "day") <= MARKER_WINDOW_DAYS, F.col("after")
    )
    joined = asof_join(
        titles,
        rankings.filter("player_rank IS NOT NULL").drop(*FEED_ORDER),
        ["player_id"],
        "day",
    )
    return joined.select(
        *_TITLE_COLUMNS, *(next_ranking[name].alias(name) for name in _WEEK_COLUMNS)
    )


def _merge_batch(transaction: Transaction, batch: DataFrame) -> None:
    batch = checkpoint(batch)
    table_updates = (
        (_EVENTS, batch.filter("side = 'event'")),
        (_RANKS, batch.filter("side = 'ranking'")),
    )
    upsert_tasks = [
        partial(keep_newest_fetch, transaction, table, rows)
        for table, rows in table_updates
    ]
    new_events, new_rankings = run_concurrently(transaction.spark, upsert_tasks)
    fetched_events = transaction.matching(_EVENTS, new_events, _EVENTS.key)
    events_with_new_rankings = _find_affected_events(
        transaction.read(_EVENTS), new_rankings.rows
    )
    affected_events = transaction.batch(
        TITLE_MARKERS, fetched_events.union(events_with_new_rankings).distinct()
    )
    transaction.put(
        TITLE_MARKERS,
        _marked(transaction, affected_events.rows),
        removing=affected_events,
    )


def mark_titles(
    event_feed: DataFrame,
    ranking_feed: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `TITLE_MARKERS`, matching each singles title to its winner's next ranked week once available.

    Either side may arrive first, and a correction may update or delete a marker, which an append-only
    stream-stream join can't do. Instead, both sides are stored and each micro-batch recomputes affected titles.
    """
    events = normalize_event_rows(event_feed, FEED_ORDER).withColumns(
        {"player_id": F.col("singles_winner_id"), "day": valid_date("end_date")}
    )
    singles_rankings = normalize_ranking_rows(
        ranking_feed.filter("ranking_type = 'singles'"), FEED_ORDER
    )
    streams_by_side = {
        "event": _EVENTS.conform(events),
        "ranking": _RANKS.conform(filter_dated_rows(singles_rankings, ["player_id"])),
    }
    return start_merge_stream(
        union_with_label("side", streams_by_side),
        store,
        "title_markers",
        _merge_batch,
        every,
    )

"""Streaming ingestion of scraped rows into the rankings, tournaments and players tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tourledger.ingest.normalize import (
    normalize_event_rows,
    normalize_ranking_rows,
    parse_bio_fields,
    extract_player_observations,
)
from tourledger.ingest.players import (
    fill_bios_in_fetch_order,
    register_first_seen_players,
)
from tourledger.operators.merge import keep_last
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.sources.store import Batch, Store, Transaction
from tourledger.sources.tables import (
    FEED_ORDER,
    PLAYERS_WITH_LINEAGE,
    RANKINGS_WITH_LINEAGE,
    TOURNAMENTS_WITH_LINEAGE,
    Table,
)
from tourledger.streaming.runtime import start_merge_stream


def keep_newest_fetch(transaction: Transaction, table: Table, rows: DataFrame) -> Batch:
    """Upsert feed rows, keeping the latest fetch per key. Return the latest input row for each key."""
    return transaction.put(
        table,
        keep_last(rows.select(*table.columns), table.key, FEED_ORDER),
        order=FEED_ORDER,
    )


def ingest_rankings(
    ranking_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ranking rows into the stored history. A late-arriving fetch never overwrites a newer one."""

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        rows = normalize_ranking_rows(
            repartition_across_cores(batch, "row_id"), FEED_ORDER
        )
        keep_newest_fetch(transaction, RANKINGS_WITH_LINEAGE, rows)

    return start_merge_stream(ranking_feed, store, "rankings", merge_batch, every)


def ingest_tournaments(
    event_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert completed events into the tournaments table. A late-arriving fetch never overwrites a newer one."""

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        rows = normalize_event_rows(
            repartition_across_cores(batch, "row_id"), FEED_ORDER
        )
        keep_newest_fetch(transaction, TOURNAMENTS_WITH_LINEAGE, rows)

    return start_merge_stream(event_feed, store, "tournaments", merge_batch, every)


def register_ranked_players(
    ranking_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert new players and fill null slugs from each player's earliest observation."""

    def merge_batch(transaction: Transaction, observations: DataFrame) -> None:
        transaction.put(
            PLAYERS_WITH_LINEAGE,
            register_first_seen_players(
                transaction.read(PLAYERS_WITH_LINEAGE), observations
            ),
        )

    return start_merge_stream(
        extract_player_observations(ranking_feed, FEED_ORDER),
        store,
        "player_registry",
        merge_batch,
        every,
    )


def update_bios(
    bio_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Fill each null bio field with the earliest fetched value, and record the latest fetch attempt."""

    def merge_batch(transaction: Transaction, fetch_attempts: DataFrame) -> None:
        transaction.put(
            PLAYERS_WITH_LINEAGE,
            fill_bios_in_fetch_order(
                transaction.read(PLAYERS_WITH_LINEAGE), fetch_attempts
            ),
        )

    return start_merge_stream(
        parse_bio_fields(bio_feed, FEED_ORDER).drop("outcome"),
        store,
        "bios",
        merge_batch,
        every,
    )

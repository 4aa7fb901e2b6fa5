"""Apply feed batches to a store. Writes are idempotent, so replaying a batch changes nothing."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.domain import LIST_KEY
from tourledger.functions.dates import utc_text
from tourledger.functions.keys import collect_distinct_keys, build_key_filter
from tourledger.ingest.normalize import (
    normalize_event_rows,
    normalize_ranking_rows,
    parse_bio_fields,
)
from tourledger.ingest.players import fill_bios, union_unchanged_players
from tourledger.operators.joins import union_all
from tourledger.operators.merge import keep_last, upsert
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.sources.store import Store, Transaction
from tourledger.sources.tables import (
    FEED_ORDER,
    PLAYERS_WITH_LINEAGE,
    RANKINGS_WITH_LINEAGE,
    TOURNAMENTS_WITH_LINEAGE,
    Table,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingsUpsertResult:
    """The number of distinct weeks in a batch, and one row of merge statistics per ranking list in it."""

    weeks: int
    lists: DataFrame


def upsert_fetched_rows(
    transaction: Transaction, table: Table, updates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert typed rows into a table with lineage columns, and return the full table with `merge_action`.

    Only the affected partitions are rewritten. Stored rows retain their fetch lineage, so a stream
    writing to the same store can still distinguish late-arriving rows from newer ones.
    """
    batch = transaction.batch(
        table, union_all([table.empty(transaction.spark), updates])
    )
    merged = upsert(
        transaction.matching(table, batch, table.key),
        batch.rows,
        table.key,
        order_by,
        ignoring=FEED_ORDER,
    )
    unmatched_rows = transaction.matching(table, batch, table.key, "left_anti")
    other_partition_rows = transaction.scan(table).filter(
        ~build_key_filter(table.layout.names, batch.partitions)
    )
    unmatched_rows, other_partition_rows = (
        df.select(*table.columns, F.lit("kept"))
        for df in (unmatched_rows, other_partition_rows)
    )
    return (
        transaction.overwrite(table, merged.union(unmatched_rows), batch.partitions)
        .union(other_partition_rows)
        .drop(*FEED_ORDER)
    )


def upsert_rankings(store: Store, ranking_feed: DataFrame) -> RankingsUpsertResult:
    """Upsert scraped rows and corrections into the rankings table."""
    incoming = normalize_ranking_rows(
        repartition_across_cores(ranking_feed, "row_id"), FEED_ORDER
    ).select(*RANKINGS_WITH_LINEAGE.columns)
    with store.transaction() as transaction:
        saved = upsert_fetched_rows(
            transaction, RANKINGS_WITH_LINEAGE, incoming, FEED_ORDER
        )
    list_keys = collect_distinct_keys(ranking_feed, LIST_KEY)
    week_count = len({week for _, week in list_keys})
    logger.info("upserted %d weeks", week_count)

    feed_counts = ranking_feed.groupBy(*LIST_KEY).agg(
        F.count_distinct("row_id").alias("feed_rows")
    )
    merge_stats = (
        saved.filter(build_key_filter(LIST_KEY, list_keys))
        .groupBy(*LIST_KEY)
        .agg(
            *(
                F.count_if(F.col("merge_action") == action).alias(action)
                for action in ("inserted", "updated", "unchanged")
            ),
            F.count("*").alias("rows_after"),
            F.max("points").alias("max_points_after"),
        )
    )
    return RankingsUpsertResult(
        week_count, feed_counts.join(merge_stats, list(LIST_KEY))
    )


def upsert_tournaments(store: Store, event_feed: DataFrame) -> DataFrame:
    """Upsert scraped events into the tournaments table, and return it with each row's `merge_action`."""
    events = normalize_event_rows(
        repartition_across_cores(event_feed, "row_id"), FEED_ORDER
    )
    with store.transaction() as transaction:
        return upsert_fetched_rows(
            transaction, TOURNAMENTS_WITH_LINEAGE, events, FEED_ORDER
        )


def apply_bio_updates(store: Store, bio_feed: DataFrame) -> DataFrame:
    """Apply each player's latest bio scrape attempt, and return the saved players with `fields_filled`."""
    latest_bios = parse_bio_fields(
        keep_last(bio_feed, ["player_id"], FEED_ORDER), ["fetched_at"]
    )
    attempts = latest_bios.withColumn("attempted_at", utc_text("fetched_at"))
    with store.transaction() as transaction:
        players = transaction.read(PLAYERS_WITH_LINEAGE)
        changed = transaction.put(
            PLAYERS_WITH_LINEAGE, fill_bios(players, attempts)
        ).rows
    return union_unchanged_players(changed, players, "fields_filled", 0)

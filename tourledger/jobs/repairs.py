"""Repair data quality issues that a normal refresh doesn't fix: truncated ranking lists and duplicate players."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.quality import plan_player_merges, truncated_lists
from tourledger.analytics.titles import winner_ids
from tourledger.domain import BIO_FIELDS, LIST_KEY
from tourledger.functions.keys import (
    Key,
    format_keys,
    collect_distinct_keys,
    build_key_filter,
)
from tourledger.functions.text import blank_to_null, trimmed
from tourledger.ingest.normalize import normalize_ranking_rows
from tourledger.jobs.feeds import upsert_fetched_rows
from tourledger.jobs.refresh import ROW_ORDER, save_ranked_players
from tourledger.scratch import materialize
from tourledger.sources.pages import extract_ranking_rows
from tourledger.sources.store import Store
from tourledger.sources.tables import (
    RANKINGS,
    PLAYERS_WITH_LINEAGE,
    RANKINGS_WITH_LINEAGE,
    TOURNAMENTS_WITH_LINEAGE,
    PartitionLayout,
    Table,
)

logger = logging.getLogger(__name__)

# Maps every merged player ID to its current surviving ID, so that old links can be redirected.
MERGED_IDS = Table(
    "merged_ids",
    {"player_id": "string", "surviving_id": "string"},
    key=("player_id",),
    layout=PartitionLayout("player_id"),
)


@dataclass(frozen=True)
class RefetchResult:
    """Keys of the suspect lists that were reloaded or yielded no rows, and the saved rankings with `merge_action`."""

    reloaded: frozenset[Key]
    failed: frozenset[Key]
    rankings: DataFrame


def refetch_truncated_lists(store: Store, pages: DataFrame) -> RefetchResult:
    """Upsert refetched rows for stored ranking lists that appear truncated, and register their players.

    Stored rows missing from the new pages are retained, since those pages may also be truncated.
    """
    with store.locked():
        suspect_keys = collect_distinct_keys(
            truncated_lists(store.read(RANKINGS)).filter("suspect"), LIST_KEY
        )
        page_rows = materialize(
            extract_ranking_rows(
                pages.filter(build_key_filter(LIST_KEY, suspect_keys))
            ),
            "page-rows",
        )
        reloaded_keys = collect_distinct_keys(page_rows, LIST_KEY)
        save_ranked_players(store, page_rows)
        with store.transaction() as transaction:
            saved = upsert_fetched_rows(
                transaction,
                RANKINGS_WITH_LINEAGE,
                normalize_ranking_rows(page_rows, ROW_ORDER),
                ROW_ORDER,
            )
    if failed_keys := suspect_keys - reloaded_keys:
        logger.warning(
            "%d suspect lists gave no rows and stay as they are: %s",
            len(failed_keys),
            format_keys(failed_keys),
        )
    logger.info("reloaded %d lists", len(reloaded_keys))
    return RefetchResult(reloaded_keys, failed_keys, saved)


def _backfill_survivor_bios(players: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the surviving players, filling each null bio field from the lowest-ID duplicate that has a value."""
    fallback_exprs = (
        F.min_by(field, F.when(F.isnotnull(field), F.col("player_id"))).alias(field)
        for field in BIO_FIELDS
    )
    fallback_bios = duplicates.groupBy(F.col("surviving_id").alias("player_id")).agg(
        F.struct(*fallback_exprs).alias("offers")
    )
    filled_columns = {
        field: F.coalesce(field, f"offers.{field}") for field in BIO_FIELDS
    }
    return (
        players.join(fallback_bios, "player_id")
        .withColumns(filled_columns)
        .drop("offers")
    )


def _remap_winner_ids(tournaments: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return the tournaments won by a merged player, with winner IDs remapped to the surviving IDs."""
    all_winner_ids = F.array_distinct(
        F.array_append(
            F.coalesce(winner_ids("doubles"), F.array()), F.col("singles_winner_id")
        )
    )
    survivor_map = F.map_from_entries(
        F.collect_list(F.struct("player_id", "surviving_id"))
    ).alias("survivors")
    affected_tournaments = tournaments.withColumn(
        "player_id", F.explode(all_winner_ids)
    ).join(id_mapping, "player_id")

    def remap_id(raw_id: Column) -> Column:
        return F.coalesce(F.col("survivors")[blank_to_null(trimmed(raw_id))], raw_id)

    winner_columns = {
        "singles_winner_id": F.coalesce(
            F.col("survivors")[F.col("singles_winner_id")], "singles_winner_id"
        ),
        "doubles_winner_ids": F.array_join(
            F.transform(F.split("doubles_winner_ids", ","), remap_id), ","
        ),
    }
    return (
        affected_tournaments.groupBy(*tournaments.columns)
        .agg(survivor_map)
        .withColumns(winner_columns)
        .drop("survivors")
    )


def merge_duplicate_players(store: Store) -> DataFrame:
    """Merge players registered under multiple IDs in one transaction, and return the `plan_player_merges` plan.

    Duplicate IDs are deleted from the players table and recorded in `MERGED_IDS`. Their rankings and
    titles are reassigned to the surviving ID, and their bios fill in the survivor's null fields.
    """
    with store.transaction() as transaction:
        players = transaction.read(PLAYERS_WITH_LINEAGE)
        rankings = transaction.read(RANKINGS_WITH_LINEAGE)
        plan = materialize(plan_player_merges(players, rankings), "player-merges")
        id_mapping = plan.filter("merge_action = 'merged'").select(*MERGED_IDS.columns)

        duplicate_players = transaction.batch(
            PLAYERS_WITH_LINEAGE, players.join(id_mapping, "player_id")
        )
        affected_rankings = transaction.batch(
            RANKINGS_WITH_LINEAGE, rankings.join(id_mapping, "player_id")
        )
        transaction.put(
            PLAYERS_WITH_LINEAGE,
            _backfill_survivor_bios(players, duplicate_players.rows),
            removing=duplicate_players,
        )
        transaction.put(
            RANKINGS_WITH_LINEAGE,
            affected_rankings.rows.withColumn("player_id", F.col("surviving_id")),
            removing=affected_rankings,
        )
        transaction.put(
            TOURNAMENTS_WITH_LINEAGE,
            _remap_winner_ids(transaction.read(TOURNAMENTS_WITH_LINEAGE), id_mapping),
        )

        transitive_merges = (
            transaction.read(MERGED_IDS)
            .toDF("earlier_id", "player_id")
            .join(id_mapping, "player_id")
        )
        transaction.put(
            MERGED_IDS,
            id_mapping.union(transitive_merges.select("earlier_id", "surviving_id")),
        )
    return plan

"""Merge scraped data into the players table. Later data only fills nulls and never overwrites stored values.

Each merge returns only the changed players, so only those rows need to be written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.domain import BIO_FIELDS, NAME_FIELDS
from tourledger.functions.columns import sum_of
from tourledger.functions.dates import utc_text
from tourledger.ingest.normalize import extract_player_observations
from tourledger.operators.joins import broadcast_if_small, union_all
from tourledger.operators.ordering import collapse_value_runs
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.scratch import checkpoint_and_count
from tourledger.sources.tables import FEED_ORDER, PLAYERS


def _join_stored_players(updates: DataFrame, players: DataFrame) -> DataFrame:
    """Join updates to players, flagging matches as `known`. For a small batch, players are scanned but not shuffled."""
    updates, update_count = checkpoint_and_count(updates)
    matched = players.join(
        broadcast_if_small(updates.select("player_id"), update_count),
        "player_id",
        "left_semi",
    )
    return matched.withColumn("known", F.lit(True)).join(updates, "player_id", "right")


def union_unchanged_players(
    changed: DataFrame,
    players: DataFrame,
    audit_col: str,
    default: str | int | None = None,
) -> DataFrame:
    """Return the full merged table with an `audit_col` column, which is set to `default` for unchanged players."""
    unchanged = players.join(changed, "player_id", "left_anti").withColumn(
        audit_col, F.lit(default)
    )
    return union_all(
        df.select(*PLAYERS.columns, audit_col) for df in (changed, unchanged)
    )


def register_players(players: DataFrame, observations: DataFrame) -> DataFrame:
    """Insert new players and fill null slugs. Expects at most one observation per id.

    `merge_action` is 'added' or 'slug_filled'.
    """
    updates = observations.select("player_id", F.struct(*NAME_FIELDS).alias("seen"))
    is_known = F.col("known")
    changes = {
        "player_name": F.when(is_known, F.col("player_name")).otherwise(
            F.col("seen.player_name")
        ),
        "player_slug": F.col("seen.player_slug"),
        "merge_action": F.when(is_known, "slug_filled").otherwise("added"),
    }
    return (
        _join_stored_players(updates, players)
        .filter("player_slug IS NULL")
        .withColumns(changes)
        .drop("known", "seen")
    )


def fill_bios(players: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fill null bio fields from at most one parsed attempt per id, and record its `attempted_at`.

    Adds the attempt's `outcome` and `fields_filled`. Attempts for unknown ids are ignored.
    """
    updates = attempts.select(
        "player_id", "outcome", F.struct("attempted_at", *BIO_FIELDS).alias("found")
    )
    filled_flags = (
        F.isnull(field) & F.isnotnull(f"found.{field}") for field in BIO_FIELDS
    )
    changes = {
        **{field: F.coalesce(field, f"found.{field}") for field in BIO_FIELDS},
        "scrape_attempted_at": F.col("found.attempted_at"),
        "fields_filled": sum_of(flag.cast("bigint") for flag in filled_flags),
    }
    return players.join(updates, "player_id").withColumns(changes).drop("found")


def _earliest_field_candidates(fields: Sequence[str]) -> Column:
    """Aggregate each field to its earliest non-null `value`, with that row's feed order key as `source`."""
    source = F.struct(*FEED_ORDER).alias("source")

    def get_earliest_non_null(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(source, value.alias("value"))))

    return F.struct(
        *(get_earliest_non_null(F.col(field)).alias(field) for field in fields)
    ).alias("offers")


def _apply_earlier_candidates(fields: Sequence[str]) -> dict[str, Column]:
    """Build column updates that apply a candidate only if the stored value is null or came from a later feed row."""
    changes = {}
    for field in fields:
        stored_value = F.col(field)
        stored_source = F.col(f"{field}_from")
        candidate_value = F.col(f"offers.{field}.value")
        candidate_source = F.col(f"offers.{field}.source")
        should_update = stored_value.isNull() | (candidate_source < stored_source)
        changes[field] = F.when(should_update, candidate_value).otherwise(stored_value)
        changes[f"{field}_from"] = F.when(should_update, candidate_source).otherwise(
            stored_source
        )
    return changes


def register_first_seen_players(
    players_with_lineage: DataFrame, observations: DataFrame
) -> DataFrame:
    """Like `register_players`, but use the earliest observation per id, regardless of which batch it arrives in."""
    candidates = observations.groupBy("player_id").agg(
        _earliest_field_candidates(NAME_FIELDS)
    )
    # The name is only updated together with the slug.
    needs_update = F.expr(
        "player_slug IS NULL OR offers.player_slug.source < player_slug_from"
    )
    joined = _join_stored_players(candidates, players_with_lineage).filter(needs_update)
    return joined.withColumns(_apply_earlier_candidates(NAME_FIELDS)).drop(
        "known", "offers"
    )


def fill_bios_in_fetch_order(
    players_with_lineage: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Merge parsed attempts in fetch order, even if they arrive out of order across batches."""
    candidates = attempts.groupBy("player_id").agg(
        _earliest_field_candidates(BIO_FIELDS),
        F.max(F.struct(*FEED_ORDER)).alias("last"),
    )
    latest_source = F.greatest("last", "scrape_attempted_at_from")
    attempted_at = F.when(F.col("last") == latest_source, utc_text("last.fetched_at"))
    changes = {
        **_apply_earlier_candidates(BIO_FIELDS),
        "scrape_attempted_at": F.coalesce(attempted_at, "scrape_attempted_at"),
        "scrape_attempted_at_from": latest_source,
    }
    return (
        players_with_lineage.join(candidates, "player_id")
        .withColumns(changes)
        .drop("offers", "last")
    )


def build_name_history(ranking_feed: DataFrame) -> DataFrame:
    """Build each player's name and slug history, with one row per consecutive run of identical values."""
    observations = extract_player_observations(
        repartition_across_cores(ranking_feed, "row_id"), FEED_ORDER
    ).distinct()
    runs = collapse_value_runs(observations, "player_id", *FEED_ORDER, NAME_FIELDS)
    return runs.withColumnsRenamed({"run_no": "version_no", "row_count": "sightings"})

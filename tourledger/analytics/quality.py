"""Data quality checks for issues in the stored tables that would otherwise go undetected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    filter_dated_lists,
    list_window,
    count_rows_per_list,
)
from tourledger.analytics.titles import explode_titles
from tourledger.domain import LIST_KEY
from tourledger.functions.dates import birth_date, valid_date
from tourledger.functions.strict_json import to_json_with_nulls
from tourledger.functions.text import fold_to_ascii
from tourledger.operators.graphs import connected_components
from tourledger.operators.joins import union_with_label, lookup, union_all
from tourledger.operators.text_joins import find_similar_text_pairs
from tourledger.scratch import checkpoint, materialize
from tourledger.sources.tables import (
    PLAYERS,
    RANKINGS,
    STORED_TABLES,
    TOURNAMENTS,
    Table,
)


def _build_integrity_rules(table: Table) -> dict[str, Column]:
    """Return a table's integrity rules as a mapping from rule name to violation condition.

    The `listed` column marks a lookup match: it is true for a ranking of a known player, a player
    with a ranking, or a tournament with an unknown winner.
    """
    has_match = F.isnotnull("listed")
    if table == RANKINGS:
        return {
            "ranking_no_id": F.isnull("player_id"),
            "ranking_unknown_player": F.isnotnull("player_id") & ~has_match,
            "ranking_bad_date": valid_date("week_date").isNull(),
            "ranking_missing_metric": F.isnull("player_rank") | F.isnull("points"),
        }
    if table == PLAYERS:
        return {
            "player_never_ranked": ~has_match,
            "player_bad_birthdate": F.isnotnull("birthdate")
            & birth_date("birthdate").isNull(),
        }
    start_date = valid_date("start_date")
    end_date = valid_date("end_date")
    return {
        "tournament_bad_date": start_date.isNull() | end_date.isNull(),
        "tournament_reversed": end_date < start_date,
        "tournament_unknown_winner": has_match,
    }


def _find_violations(table: Table, df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    violated_rules = F.array(
        *(
            F.when(condition, name)
            for name, condition in _build_integrity_rules(table).items()
        )
    )
    return (
        lookup(
            df,
            lookup_keys.withColumn("listed", F.lit(True)),
            lookup_keys.columns,
            "left",
        )
        .withColumn("rule_name", F.explode(violated_rules))
        .filter("rule_name IS NOT NULL")
        .select("rule_name", to_json_with_nulls(F.struct(*table.key)).alias("row_key"))
    )


def find_integrity_violations(
    rankings: DataFrame, players: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return one row per stored record and violated rule, with the record's key as a JSON object."""
    unknown_winners = explode_titles(tournaments).join(
        players, "player_id", "left_anti"
    )
    violations = {
        RANKINGS.name: _find_violations(
            RANKINGS, rankings, players.select("player_id")
        ),
        PLAYERS.name: _find_violations(
            PLAYERS, players, rankings.select("player_id").distinct()
        ),
        TOURNAMENTS.name: _find_violations(
            TOURNAMENTS,
            tournaments,
            unknown_winners.select(*TOURNAMENTS.key).distinct(),
        ),
    }
    return union_with_label("table_name", violations)


def count_violations(
    violations: DataFrame,
    rankings: DataFrame,
    players: DataFrame,
    tournaments: DataFrame,
) -> DataFrame:
    """Count the rows checked and the rows that failed for each rule."""
    checked_counts = union_all(
        df.groupBy()
        .count()
        .select(F.explode(F.lit(list(_build_integrity_rules(table)))), "count")
        .toDF("rule_name", "checked_rows")
        for table, df in zip(STORED_TABLES, (rankings, players, tournaments))
    )
    violation_counts = violations.groupBy("rule_name").agg(
        F.count("*").alias("bad_rows")
    )
    return checked_counts.join(violation_counts, "rule_name", "left").fillna(
        {"bad_rows": 0}
    )


def truncated_lists(rankings: DataFrame, window_radius: int = 4) -> DataFrame:
    """Flag a ranking list as `suspect` if its row count is below half the median of the neighbouring lists.

    A refresh never refetches a truncated list, because a single stored row marks the week as covered.
    """
    preceding_counts, following_counts = (
        F.collect_list("row_count").over(list_window().rowsBetween(*frame_bounds))
        for frame_bounds in ((-window_radius, -1), (1, window_radius))
    )
    median_index = (F.size("around") - 1) / 2
    median_low, median_high = (
        F.get("around", round_fn(median_index).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return (
        filter_dated_lists(count_rows_per_list(rankings))
        .withColumn(
            "around", F.sort_array(F.concat(preceding_counts, following_counts))
        )
        .withColumn("typical_count", (median_low + median_high) / 2)
        .withColumn(
            "suspect",
            F.coalesce(F.col("row_count") < F.col("typical_count") / 2, F.lit(False)),
        )
        .drop("day", "around")
    )


def _normalize_players_for_matching(players: DataFrame) -> DataFrame:
    """Return (player_id, born_on, name) with names normalized to a-z; requires a valid birthdate and non-empty name."""
    with_birthdate = players.withColumn(
        "born_on", birth_date("birthdate").cast("string")
    ).filter("born_on IS NOT NULL")
    normalized_name = F.regexp_replace(fold_to_ascii("player_name"), "[^a-z]", "")
    return materialize(
        with_birthdate.select("player_id", "born_on", normalized_name.alias("name")),
        "folded-names",
    ).filter("name != ''")


def duplicate_player_candidates(players: DataFrame) -> DataFrame:
    """Return all player pairs with the same birthdate whose names, normalized to a-z, are within edit distance 2."""
    normalized = _normalize_players_for_matching(players)
    exact_matches = (
        normalized.groupBy("born_on", "name")
        .count()
        .filter("count > 1")
        .select("born_on", "name", "name", F.lit(0))
        .toDF("born_on", "text_a", "text_b", "edit_distance")
    )
    # Compare distinct names once, then expand only the matching name pairs to player IDs.
    pairs = union_all(
        [exact_matches, find_similar_text_pairs(normalized, "born_on", "name")]
    )
    for side in "ab":
        pairs = lookup(
            normalized.toDF(side, "born_on", f"text_{side}"),
            pairs,
            ["born_on", f"text_{side}"],
        )
    return pairs.filter("edit_distance > 0 OR a < b").select(
        F.least("a", "b").alias("player_a"),
        F.greatest("a", "b").alias("player_b"),
        "born_on",
        "edit_distance",
    )


def _find_duplicate_groups(players: DataFrame) -> DataFrame:
    """Group duplicate candidates into connected components, returning (player_id, person).

    One representative ID per birthdate and name avoids generating all pairs of exact matches.
    """
    normalized = _normalize_players_for_matching(players)
    representatives = checkpoint(
        normalized.groupBy("born_on", "name").agg(F.min("player_id").alias("bearer"))
    )
    fuzzy_edges = find_similar_text_pairs(normalized, "born_on", "name")
    for side in "ab":
        fuzzy_edges = lookup(
            fuzzy_edges,
            representatives.toDF("born_on", f"text_{side}", side),
            ["born_on", f"text_{side}"],
        )
    exact_edges = lookup(normalized, representatives, ["born_on", "name"]).select(
        "player_id", "bearer"
    )
    return checkpoint(
        connected_components(fuzzy_edges.select("a", "b").union(exact_edges)).toDF(
            "player_id", "person"
        )
    )


def plan_player_merges(players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Build a deduplication plan with a `surviving_id` and `merge_action` for every player.

    Players linked directly or transitively by `duplicate_player_candidates` form a duplicate group.
    If two members appear on the same ranking list, all are marked 'conflict' and none are merged.
    Otherwise the ID with the most rankings (lowest ID on ties) is the 'survivor' and the others are
    'merged'. Players outside any group are 'kept'.
    """
    groups = _find_duplicate_groups(players)
    group_rankings = checkpoint(
        rankings.select("player_id", *LIST_KEY).join(groups, "player_id")
    )
    conflicts = (
        group_rankings.groupBy("person", *LIST_KEY)
        .count()
        .groupBy("person")
        .agg((F.max("count") > 1).alias("clash"))
    )
    ranking_counts = groups.join(
        group_rankings.groupBy("player_id").count(), "player_id", "left"
    )
    survivor = F.min(F.struct(-F.zeroifnull("count"), "player_id"))["player_id"].alias(
        "survivor"
    )
    resolutions = (
        ranking_counts.groupBy("person").agg(survivor).join(conflicts, "person", "left")
    )
    action = (
        F.when(F.isnull("person"), "kept")
        .when(F.col("clash"), "conflict")
        .when(F.col("player_id") == F.col("survivor"), "survivor")
        .otherwise("merged")
    )
    surviving_id = F.when(action == "merged", F.col("survivor")).otherwise(
        F.col("player_id")
    )
    resolved_players = players.join(
        lookup(groups, resolutions, ["person"]), "player_id", "left"
    )
    return resolved_players.select(
        "player_id", surviving_id.alias("surviving_id"), action.alias("merge_action")
    )

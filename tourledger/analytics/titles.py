"""Title analytics: tournament winners and how each title aligns with the winner's ranking history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import filter_dated_rows, with_series_label
from tourledger.domain import CAREER_KEY, RANKING_TYPES, UNIT_KEY
from tourledger.functions.dates import valid_date
from tourledger.functions.labels import short_type_label, type_label
from tourledger.functions.text import comma_pieces
from tourledger.operators.joins import asof_join
from tourledger.sources.tables import TOURNAMENTS


def winner_ids(ranking_type: str) -> Column:
    """Return an array of a tournament's distinct singles or doubles winner IDs."""
    if ranking_type == "doubles":
        return F.array_distinct(comma_pieces("doubles_winner_ids"))
    return F.when(F.col("singles_winner_id") != "", F.array("singles_winner_id"))


def explode_titles(
    tournaments: DataFrame, ranking_types: Sequence[str] = RANKING_TYPES
) -> DataFrame:
    """Return one row per tournament winner, with `ranking_type`, `player_id` and the validated end date as `day`."""
    winners_by_type = F.map_from_arrays(
        F.lit(list(ranking_types)), F.array(*map(winner_ids, ranking_types))
    )
    return tournaments.select(
        "*", F.explode(winners_by_type).alias("ranking_type", "winners")
    ).select(
        *TOURNAMENTS.key,
        "ranking_type",
        F.explode("winners").alias("player_id"),
        "end_date",
        "venue",
        valid_date("end_date").alias("day"),
    )


def title_winners(tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Return all titles with display labels for the winner and tournament type."""
    labels = {
        "type_label": type_label("tournament_type"),
        "type_short": short_type_label("tournament_type"),
    }
    return with_series_label(
        explode_titles(tournaments).drop("day"), players
    ).withColumns(labels)


def _select_ranked_weeks(rankings: DataFrame) -> DataFrame:
    return filter_dated_rows(rankings, ["player_id", "player_rank"]).select(
        *CAREER_KEY, "day", "player_rank"
    )


def titles_to_ranking_week(tournaments: DataFrame, rankings: DataFrame) -> DataFrame:
    """As-of join each title to its winner's first ranked week on or after the final.

    Only titles within the date range of the winner's ranking history match. For unmatched titles,
    `match_status` gives the reason: 'bad_date', 'no_series', 'before_first' or 'after_last'.
    """
    before, after = F.col("before"), F.col("after")
    match_status = (
        F.when(F.isnull("day"), "bad_date")
        .when(before.isNull() & after.isNull(), "no_series")
        .when(before.isNull(), "before_first")
        .when(after.isNull(), "after_last")
        .otherwise("matched")
    )
    matched_week = F.when(before.isNotNull(), after)
    return asof_join(
        explode_titles(tournaments), _select_ranked_weeks(rankings), CAREER_KEY, "day"
    ).select(
        *TOURNAMENTS.key,
        *CAREER_KEY,
        "end_date",
        match_status.alias("match_status"),
        matched_week["day"].cast("string").alias("week_date"),
        matched_week["player_rank"].alias("player_rank"),
        F.datediff(matched_week["day"], "day").cast("bigint").alias("lag_days"),
    )


def title_rank_impact(
    tournaments: DataFrame, rankings: DataFrame, tolerance_days: int = 28
) -> DataFrame:
    """Aggregate singles champions' rank gains from just before to just after a title, by season and tournament type."""
    day, gain = F.col("day"), F.col("gain")
    date_columns = {
        "starts_on": valid_date("start_date"),
        "ends_on": valid_date("end_date"),
    }
    # Each title needs two as-of lookups: the day before the event starts and the day of the final.
    lookup_dates = (
        tournaments.withColumns(
            {"player_id": F.col("singles_winner_id"), **date_columns}
        )
        .filter("player_id IS NOT NULL AND starts_on <= ends_on")
        .withColumn("day", F.explode(F.array(F.date_sub("starts_on", 1), "ends_on")))
    )
    singles_rankings = (
        _select_ranked_weeks(rankings)
        .filter("ranking_type = 'singles'")
        .drop("ranking_type")
    )
    is_final_day = day == F.col("ends_on")
    rank_before = F.when(
        ~is_final_day & (F.datediff("starts_on", "before.day") <= tolerance_days),
        F.col("before.player_rank"),
    )
    rank_after = F.when(
        is_final_day & (F.datediff("after.day", day) <= tolerance_days),
        F.col("after.player_rank"),
    )

    def count_titles_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("titles")).otherwise(0))

    measured_count = count_titles_if(gain.isNotNull())
    return (
        asof_join(lookup_dates, singles_rankings, ["player_id"], "day")
        .groupBy(*UNIT_KEY, "player_id", *date_columns)
        .agg(
            F.count_if(is_final_day).alias("titles"),
            (F.max(rank_before) - F.max(rank_after)).alias("gain"),
        )
        .groupBy(*UNIT_KEY)
        .agg(
            F.sum("titles").alias("title_count"),
            measured_count.alias("measured_count"),
            count_titles_if(gain > 0).alias("improved_count"),
            F.try_divide(
                F.sum(gain.cast("double") * F.col("titles")), measured_count
            ).alias("mean_gain"),
            F.max(gain).alias("max_gain"),
        )
    )


def titles_cube(tournaments: DataFrame) -> DataFrame:
    """Count events, titles and champions by season, tournament type and host country, with all subtotals.

    `total_level` is the grouping ID bitmask: 4, 2 and 1 mark totals over seasons, types and countries respectively.
    """
    cube = tournaments.cube("season", "tournament_type", "country_code").agg(
        F.count("*").alias("event_count"),
        F.count("singles_winner_id").alias("singles_titles"),
        F.count("doubles_winner_ids").alias("doubles_titles"),
        F.count_distinct("singles_winner_id").alias("distinct_champions"),
        F.grouping_id().alias("total_level"),
    )
    return cube.select("total_level", *cube.columns[:-1])

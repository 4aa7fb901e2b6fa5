"""Career analytics: summaries, streaks, rolling form, absences, age curves and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    TRAILING_DAYS,
    select_birthdates,
    career_window,
    build_career_arrays,
    filter_dated_rows,
    with_list_numbers,
)
from tourledger.analytics.titles import explode_titles
from tourledger.domain import CAREER_KEY
from tourledger.functions.dates import age_in_years, season_of
from tourledger.functions.strict_json import to_json_with_nulls
from tourledger.operators.ordering import add_cumulative_frequencies, exact_quantile
from tourledger.operators.partitioning import (
    repartition_by_row_count,
    repartition_across_cores,
)
from tourledger.scratch import checkpoint
from tourledger.sources.tables import RANKINGS


def history_documents(rankings_df: DataFrame) -> DataFrame:
    """Serialize each career to the service's JSON format: an array of its rows sorted by date, with explicit nulls."""
    # The first column is constant within a career, so its rows sort by the second column, the date.
    careers_df = build_career_arrays(
        rankings_df.filter("player_id IS NOT NULL"), *RANKINGS.columns
    )
    return careers_df.select(
        *CAREER_KEY, to_json_with_nulls("weeks").alias("history_json")
    )


def career_summary(
    rankings_df: DataFrame, players_df: DataFrame, tournaments_df: DataFrame
) -> DataFrame:
    """Return one row per career with its date range, peak, weeks at the top, age at best rank and title count."""
    rank = F.col("player_rank")
    careers_df = (
        repartition_across_cores(
            filter_dated_rows(rankings_df, ["player_id", "player_rank"]), "player_id"
        )
        .groupBy("player_id", "ranking_type")
        .agg(
            F.min("day").cast("string").alias("first_week"),
            F.max("day").cast("string").alias("last_week"),
            F.count("*").alias("weeks_ranked"),
            F.count_if(rank == 1).alias("weeks_at_one"),
            F.count_if(rank <= 10).alias("weeks_top_ten"),
            F.min(rank).alias("best_rank"),
            F.min(F.struct(rank, "day"))["day"].cast("string").alias("best_week"),
            F.max("points").alias("peak_points"),
        )
    )
    title_counts_df = (
        explode_titles(tournaments_df)
        .groupBy(*CAREER_KEY)
        .agg(F.count("*").alias("titles"))
    )
    return (
        careers_df.join(select_birthdates(players_df), "player_id", "left")
        .join(title_counts_df, ["player_id", "ranking_type"], "left")
        .select(
            *CAREER_KEY,
            *(name for name in careers_df.columns if name not in CAREER_KEY),
            age_in_years("born_on", F.to_date("best_week")).alias("age_at_best"),
            F.zeroifnull("titles").alias("title_count"),
        )
    )


def top_streaks(rankings_df: DataFrame, max_rank: int = 10) -> DataFrame:
    """Find every streak of consecutive ranking lists in which a player was ranked `max_rank` or better."""
    top_ranked_df = rankings_df.filter(
        F.isnotnull("player_id") & (F.col("player_rank") <= max_rank)
    )
    return (
        with_list_numbers(top_ranked_df, rankings_df)
        .withColumn(
            "lists_missed",
            F.col("list_no") - F.row_number().over(career_window("list_no")),
        )
        .groupBy(*CAREER_KEY, "lists_missed")
        .agg(
            F.min("week_date").alias("start_week"),
            F.max("week_date").alias("end_week"),
            F.count("*").alias("list_count"),
            F.min("player_rank").alias("best_rank"),
            F.bool_or("is_last_list").alias("ongoing"),
        )
        .drop("lists_missed")
    )


def rolling_year_form(rankings_df: DataFrame) -> DataFrame:
    """Compute the player's rolling 52-week statistics for each ranking row and flag new career-high ranks."""
    window = career_window("day_no")
    rank = F.col("player_rank")
    trailing_window = window.rangeBetween(-TRAILING_DAYS, Window.currentRow)
    previous_best_rank = F.min(rank).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_dated_rows(rankings_df, ["player_id"])
        .withColumn("day_no", F.unix_date("day"))
        .select(
            *CAREER_KEY,
            "week_date",
            rank,
            F.count("*").over(trailing_window).alias("weeks_listed"),
            F.min(rank).over(trailing_window).alias("best_rank_52w"),
            F.avg("points").over(trailing_window).alias("mean_points_52w"),
            F.coalesce(rank < previous_best_rank, rank.isNotNull()).alias(
                "career_high"
            ),
        )
    )


def ranking_absences(rankings_df: DataFrame, min_lists_missed: int = 8) -> DataFrame:
    """Find career gaps of at least `min_lists_missed` ranking lists, and the week the pre-gap rank was regained."""
    numbered_df = with_list_numbers(
        rankings_df.filter("player_id IS NOT NULL"), rankings_df
    )
    before_gap = F.col("gone")
    after_gap = F.col("back")
    lists_missed = after_gap["list_no"] - before_gap["list_no"] - 1

    def is_recovery(week: Column) -> Column:
        return (week["list_no"] >= after_gap["list_no"]) & (
            week["player_rank"] <= before_gap["player_rank"]
        )

    return (
        build_career_arrays(numbered_df, "list_no", "week_date", "player_rank")
        .select("*", F.posexplode("weeks").alias("position", "back"))
        .withColumn("gone", F.get("weeks", F.col("position") - 1))
        .filter(lists_missed >= min_lists_missed)
        .select(
            *CAREER_KEY,
            before_gap["week_date"].alias("left_week"),
            after_gap["week_date"].alias("return_week"),
            lists_missed.cast("bigint").alias("lists_missed"),
            before_gap["player_rank"].alias("rank_before"),
            after_gap["player_rank"].alias("rank_after"),
            F.get(F.filter("weeks", is_recovery), 0)["week_date"].alias(
                "recovered_week"
            ),
        )
    )


def rank_by_age_curve(rankings_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Compute exact rank quartiles and mean points by ranking type and age in completed years.

    All metrics are derived from one rank histogram, which avoids sorting all rows for an age in a single partition.
    """
    group_cols = ["ranking_type", "age_years"]
    row_count = rankings_df.count()
    ranked_df = repartition_by_row_count(
        filter_dated_rows(rankings_df, ["player_id", "player_rank"]),
        row_count,
        "player_id",
    )
    histogram_df = (
        ranked_df.join(
            repartition_by_row_count(
                select_birthdates(players_df), row_count, "player_id"
            ),
            "player_id",
        )
        .filter("day >= born_on")
        .withColumn("age_years", F.floor(age_in_years("born_on", "day")))
        .withColumn(
            "first_at_age",
            ~F.equal_null(
                "age_years", F.lag("age_years").over(career_window("age_years"))
            ),
        )
        .groupBy(*group_cols, "player_rank")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("first_at_age").alias("players"),
            F.count("points").alias("with_points"),
            F.sum(F.col("points").cast("double")).alias("points"),
        )
    )
    quartiles = {"rank_q1": 0.25, "rank_median": 0.5, "rank_q3": 0.75}
    return (
        add_cumulative_frequencies(checkpoint(histogram_df), group_cols, "player_rank")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum("players").alias("player_count"),
            *(
                exact_quantile("player_rank", quantile).alias(name)
                for name, quantile in quartiles.items()
            ),
            F.try_divide(F.sum("points"), F.sum("with_points")).alias("mean_points"),
        )
    )


def debut_cohort_retention(rankings_df: DataFrame) -> DataFrame:
    """Compute each debut cohort's retention by season and its cumulative count of players who reached the top 100."""
    cohort_cols = ["ranking_type", "debut_season"]
    season = F.col("season")
    debut_season = F.col("debut_season")
    full_career_window = Window.partitionBy("player_id", "ranking_type")
    milestones = {
        "debut_season": F.min(season).over(full_career_window),
        "breakthrough": F.min(F.when(F.col("best_rank") <= 100, season)).over(
            full_career_window
        ),
    }
    yearly_counts = F.struct(
        F.count("*").alias("active"),
        F.count_if(season == F.col("breakthrough")).alias("arrived"),
    )
    cohorts_df = (
        filter_dated_rows(rankings_df, ["player_id", "player_rank"])
        .groupBy(*CAREER_KEY, season_of("day").alias("season"))
        .agg(F.min("player_rank").alias("best_rank"))
        .withColumns(milestones)
        .groupBy(*cohort_cols, season)
        .agg(yearly_counts.alias("counts"))
        .groupBy(*cohort_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(season, "counts"))).alias(
                "years"
            ),
            F.max(season).alias("last"),
        )
    )
    counts_by_season = F.col("years")
    cohort_size = counts_by_season[debut_season]["active"]
    active_count = F.zeroifnull(counts_by_season[season]["active"])
    return (
        cohorts_df.withColumn(
            "last", F.max("last").over(Window.partitionBy("ranking_type"))
        )
        .withColumn("season", F.explode(F.sequence(debut_season, "last")))
        .select(
            *cohort_cols,
            (season - debut_season).alias("years_since"),
            cohort_size.alias("cohort_size"),
            active_count.alias("active_count"),
            (active_count / cohort_size).alias("active_share"),
            F.sum(counts_by_season[season]["arrived"])
            .over(Window.partitionBy(*cohort_cols).orderBy(season))
            .alias("reached_top_100"),
        )
    )

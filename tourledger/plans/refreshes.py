"""End-to-end refreshes and upserts, each run on a working copy of the stored tables."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourledger.analytics.titles import explode_titles
from tourledger.domain import BIO_FIELDS, LIST_KEY, RANKING_TYPES
from tourledger.functions.columns import sum_of
from tourledger.functions.dates import to_utc
from tourledger.functions.keys import build_key_filter
from tourledger.ingest.worklists import BIO_COOLDOWN, SeasonRange
from tourledger.jobs import feeds, refresh, repairs
from tourledger.jobs.runner import run_and_report, run_job
from tourledger.operators.joins import lookup, union_all
from tourledger.plans.inputs import (
    AS_OF,
    REFRESH_PLAYER_LIMIT,
    REFRESH_SEASONS,
    load,
    create_working_store,
)
from tourledger.scratch import new_scratch_path
from tourledger.sources.documents import WEEK_CACHE_TTL_HOURS, WeekCache
from tourledger.sources.tables import (
    ARCHIVE_PAGES,
    BIO_FEED,
    BIO_PAGES,
    EVENT_FEED,
    PLAYERS,
    RANKING_FEED,
    RANKING_PAGES,
    RANKINGS,
    REFETCH_PAGES,
    STORED_TABLES,
    TOURNAMENTS,
)

# The jobs in a standard refresh, in order. The last has an unknown type to show how a rejection is reported.
STANDARD_JOBS = (
    ("rankings", {"ranking_type": "singles", "max_weeks": 10}),
    ("rankings", {"ranking_type": "doubles", "max_weeks": 10}),
    ("tournaments", asdict(REFRESH_SEASONS)),
    ("players", {"num_players": REFRESH_PLAYER_LIMIT}),
    ("matches", {}),
)

_COUNTER_COLUMNS = (
    "weeks_scraped",
    "tournaments_scraped",
    "total_tournaments",
    "skipped",
    "players_updated",
)
_JOB_REPORT_SCHEMA = pa.schema(
    {
        "step_no": pa.int64(),
        "job_type": pa.string(),
        "ok": pa.bool_(),
        **dict.fromkeys(_COUNTER_COLUMNS, pa.int64()),
        "error_text": pa.string(),
    }
)

# One day of scheduled refreshes at 12-hour intervals.
SCHEDULED_RUN_TIMES = tuple(AS_OF - timedelta(hours=hours) for hours in (24, 12, 0))
_RUN_REPORT_SCHEMA = (
    "run_no bigint, ranking_type string, week_source string,"
    " offered_count bigint, missing_count bigint, weeks_loaded bigint, rows_after bigint"
)


def refresh_rankings(
    spark: SparkSession,
    data_dir: str,
    ranking_types: Sequence[str] | None = None,
    max_weeks: int | None = None,
) -> DataFrame:
    """Load published weeks missing from the store, and return the saved history with an `is_new` flag."""
    store = create_working_store(spark, data_dir, [RANKINGS, PLAYERS])
    result = refresh.refresh_rankings(
        store, *load(spark, data_dir, RANKING_PAGES), ranking_types, max_weeks
    )
    return store.read(RANKINGS).withColumn(
        "is_new", build_key_filter(LIST_KEY, result.loaded)
    )


def refresh_with_week_cache(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = SCHEDULED_RUN_TIMES,
    max_age_hours: float = WEEK_CACHE_TTL_HOURS,
) -> DataFrame:
    """Refresh rankings as of each run time with a shared week cache, and return metrics per run and ranking type."""
    store = create_working_store(spark, data_dir, [RANKINGS])
    cache_path = new_scratch_path(spark, "week-cache")
    (pages,), rows = load(spark, data_dir, RANKING_PAGES), []
    for run_no, now in enumerate(run_times, start=1):
        fetched_pages = pages.filter(F.col("fetched_at") <= to_utc(now))
        cache = WeekCache(cache_path, now, max_age_hours)
        result = refresh.refresh_rankings(
            store, fetched_pages, RANKING_TYPES, cache=cache
        )
        row_counts = dict(
            store.read(RANKINGS).groupBy("ranking_type").count().collect()
        )
        for name in RANKING_TYPES:
            loaded, failed = (
                sum(list_type == name for list_type, _ in keys)
                for keys in (result.loaded, result.failed)
            )
            available = result.offers.get(name, refresh.WeekAvailability())
            rows.append(
                (
                    run_no,
                    name,
                    available.source,
                    available.weeks,
                    loaded + failed,
                    loaded,
                    row_counts.get(name, 0),
                )
            )
    return spark.createDataFrame(rows, _RUN_REPORT_SCHEMA)


def refetch_truncated_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload ranking lists that appear truncated, and return the repaired history with each row's `merge_action`."""
    store = create_working_store(spark, data_dir, [RANKINGS, PLAYERS])
    return repairs.refetch_truncated_lists(
        store, *load(spark, data_dir, REFETCH_PAGES)
    ).rankings


def merge_duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate players, and return each player's surviving ID with its ranking, title and bio field counts."""
    store = create_working_store(spark, data_dir, STORED_TABLES)
    merge_plan = repairs.merge_duplicate_players(store)
    metrics = {
        "ranking_rows": (store.read(RANKINGS), F.lit(1)),
        "title_count": (explode_titles(store.read(TOURNAMENTS)), F.lit(1)),
        "bio_fields": (
            store.read(PLAYERS),
            sum_of(F.isnotnull(field).cast("int") for field in BIO_FIELDS),
        ),
    }
    metric_values = union_all(
        df.select("player_id", expr.alias(name)) for name, (df, expr) in metrics.items()
    )
    totals = metric_values.groupBy("player_id").agg(
        *(F.zeroifnull(F.sum(name)) for name in metrics)
    )
    return lookup(merge_plan, totals.toDF("surviving_id", *metrics), ["surviving_id"])


def refresh_ranked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new players from the missing weeks' pages, fill null slugs, and return the saved players."""
    store = create_working_store(spark, data_dir, [RANKINGS, PLAYERS])
    with store.locked():
        *_, new_rankings = refresh.read_missing_weeks(
            store, *load(spark, data_dir, RANKING_PAGES)
        )
        return refresh.save_ranked_players(store, new_rankings)


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty store from ranking pages only, and return summary statistics for each ranking list."""
    store = create_working_store(spark, data_dir)
    result = refresh.refresh_rankings(store, *load(spark, data_dir, RANKING_PAGES))
    return (
        store.read(RANKINGS)
        .join(
            result.players.select("player_id", F.lit(True).alias("registered")),
            "player_id",
            "left",
        )
        .groupBy(*LIST_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count("player_rank").alias("ranked_count"),
            F.max("points").alias("max_points"),
            F.count("registered").alias("registered_count"),
        )
    )


def refresh_tournaments(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonRange = REFRESH_SEASONS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load incomplete seasons and tournament types, and return the saved tournaments with a `from_page` flag."""
    store = create_working_store(spark, data_dir, [TOURNAMENTS])
    result = refresh.refresh_tournaments(
        store, *load(spark, data_dir, ARCHIVE_PAGES), seasons, now.year
    )
    return result.tournaments.withColumn(
        "from_page", F.col("merge_action") != "kept"
    ).drop("merge_action")


def refresh_player_bios(
    spark: SparkSession,
    data_dir: str,
    count: int = REFRESH_PLAYER_LIMIT,
    now: datetime = AS_OF,
    cooldown: timedelta = BIO_COOLDOWN,
) -> DataFrame:
    """Backfill missing bios for the top-ranked players, and return the saved players with each attempt's outcome."""
    store = create_working_store(spark, data_dir, [RANKINGS, PLAYERS])
    return refresh.refresh_player_bios(
        store, *load(spark, data_dir, BIO_PAGES), count, now, cooldown
    ).players


def run_refresh_jobs(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[tuple[str, dict]] = STANDARD_JOBS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run refresh jobs sequentially against the same store, and return one report row per job."""
    store = create_working_store(spark, data_dir, STORED_TABLES)
    rows = []
    for step_no, (job_type, params) in enumerate(jobs, start=1):
        report = run_and_report(
            partial(run_job, store, data_dir, job_type, json.dumps(params), now)
        )
        step = {
            "step_no": step_no,
            "job_type": job_type,
            "ok": report["ok"],
            "error_text": report.get("error"),
        }
        rows.append(step | report.get("result", {}))
    return spark.createDataFrame(pa.Table.from_pylist(rows, _JOB_REPORT_SCHEMA))


def upsert_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ranking feed into the history, and return a change summary for each ranking list."""
    return feeds.upsert_rankings(
        create_working_store(spark, data_dir, [RANKINGS]),
        *load(spark, data_dir, RANKING_FEED)
    ).lists


def upsert_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event feed into the tournaments table, and return the saved table with each row's change type."""
    return feeds.upsert_tournaments(
        create_working_store(spark, data_dir, [TOURNAMENTS]),
        *load(spark, data_dir, EVENT_FEED)
    )


def apply_bio_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bio feed into the players table, filling only nulls, and return the saved table."""
    return feeds.apply_bio_updates(
        create_working_store(spark, data_dir, [PLAYERS]),
        *load(spark, data_dir, BIO_FEED)
    )

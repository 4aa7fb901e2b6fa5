"""Store operations: publishing, data profiling, data quality checks and job monitoring.

Reports are written to `path`, which defaults to a location in the shared scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tourledger.analytics import job_logs, profile, quality
from tourledger.domain import RANKING_TYPES
from tourledger.jobs import publish, reports
from tourledger.operators.joins import union_all
from tourledger.plans.inputs import AS_OF, load, snapshot, create_working_store
from tourledger.scratch import new_scratch_path
from tourledger.sources.tables import (
    JOB_LINES,
    JOB_RUNS,
    PLAYERS,
    RANKINGS,
    STORED_TABLES,
    TOURNAMENTS,
)


def publish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables, drop singles rankings with a null `player_id`, and return both ranking types."""
    store = create_working_store(spark, data_dir)
    publish.publish(store, *load(spark, data_dir, *STORED_TABLES))
    publish.replace_rankings(
        store,
        "singles",
        publish.read_rankings(store, "singles").filter("player_id IS NOT NULL"),
    )
    return union_all(
        publish.read_rankings(store, ranking_type) for ranking_type in RANKING_TYPES
    )


def store_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables and return the disk usage of each dataset."""
    store = create_working_store(spark, data_dir)
    publish.publish(store, *load(spark, data_dir, *STORED_TABLES))
    return publish.build_file_inventory(store.snapshot())


def data_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, path: str | None = None
) -> DataFrame:
    """Return the size, coverage and freshness of each dataset, and write them as a single JSON document."""
    return reports.write_summary(
        snapshot(spark, data_dir),
        path or f"{new_scratch_path(spark, 'summary')}.json",
        now,
    )


def profile_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, path: str | None = None
) -> DataFrame:
    """Write the full data profiling report and return its numeric section."""
    return reports.write_profile_report(
        snapshot(spark, data_dir),
        path or f"{new_scratch_path(spark, 'profile')}.txt",
        now,
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each optional column."""
    rankings, players, tournaments = load(spark, data_dir, *STORED_TABLES)
    return profile.column_completeness(
        profile.ranking_facets(rankings, ["week_date"]), players, tournaments
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for playing hand, backhand, tournament type and recent seasons."""
    return profile.category_counts(*load(spark, data_dir, PLAYERS, TOURNAMENTS))


def top_players_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by career-high points for each ranking type."""
    return profile.top_players_by_points(*load(spark, data_dir, RANKINGS))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by player count and the top ten by tournaments hosted."""
    return profile.top_countries(*load(spark, data_dir, PLAYERS, TOURNAMENTS))


def top_title_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by singles title count."""
    return profile.top_title_winners(*load(spark, data_dir, TOURNAMENTS))


def store_integrity_audit(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count the stored rows that are silently dropped from charts, and write their keys for repair."""
    return reports.audit_integrity(
        snapshot(spark, data_dir), path or new_scratch_path(spark, "offences")
    )


def truncated_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored ranking list and flag those that appear truncated."""
    return quality.truncated_lists(*load(spark, data_dir, RANKINGS))


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate players by exact birthdate and fuzzy name match."""
    return quality.duplicate_player_candidates(*load(spark, data_dir, PLAYERS))


def validate_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted job's parameters, returning 'ok' or the rejection reason."""
    return job_logs.validate_job_requests(*load(spark, data_dir, JOB_RUNS)).select(
        "job_id", "job_type", "verdict"
    )


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all running jobs and the 20 most recently finished, with their outcomes."""
    return job_logs.recent_jobs(*load(spark, data_dir, JOB_RUNS, JOB_LINES))


def refresh_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed and failed run counts, load volumes and durations by job type and month."""
    return job_logs.job_health(*load(spark, data_dir, JOB_RUNS, JOB_LINES))


def overlapping_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs still running when each job was submitted, and flag whether the store was busy."""
    return job_logs.overlapping_jobs(*load(spark, data_dir, JOB_RUNS))

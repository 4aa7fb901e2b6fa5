"""Entry point for the refresh jobs: takes a job type and JSON parameters, and returns a JSON result."""

import json
import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tourledger.analytics.job_logs import validate_job_requests
from tourledger.functions.dates import to_utc
from tourledger.ingest.worklists import SeasonRange
from tourledger.jobs.refresh import (
    refresh_player_bios,
    refresh_rankings,
    refresh_tournaments,
)
from tourledger.sources.documents import WeekCache
from tourledger.sources.store import Store
from tourledger.sources.tables import ARCHIVE_PAGES, BIO_PAGES, RANKING_PAGES

logger = logging.getLogger(__name__)


class RejectedJobError(ValueError):
    """Raised when a job request fails parameter validation."""


def _run_rankings_job(
    store: Store, pages_dir: str, params: dict, now: datetime, week_cache: str | None
) -> dict:
    pages = RANKING_PAGES.load(store.spark, pages_dir)
    cache = WeekCache(week_cache, now) if week_cache else None
    result = refresh_rankings(
        store, pages, [params["ranking_type"]], params.get("max_weeks"), cache=cache
    )
    return {
        "ranking_type": params["ranking_type"],
        "weeks_scraped": len(result.loaded),
        "failed_weeks": sorted(week for _, week in result.failed),
    }


def _run_tournaments_job(
    store: Store, pages_dir: str, params: dict, now: datetime
) -> dict:
    seasons = SeasonRange(params["start_year"], params["end_year"], params["types"])
    result = refresh_tournaments(
        store, ARCHIVE_PAGES.load(store.spark, pages_dir), seasons, to_utc(now).year
    )
    return {
        "tournament_types": params["types"],
        "tournaments_scraped": result.events_loaded,
        "total_tournaments": result.total_rows,
        "skipped": result.units_skipped,
        "failed_units": sorted(result.failed),
    }


def _run_players_job(store: Store, pages_dir: str, params: dict, now: datetime) -> dict:
    result = refresh_player_bios(
        store, BIO_PAGES.load(store.spark, pages_dir), params["num_players"], now
    )
    return {
        "num_players": params["num_players"],
        "players_updated": result.players_updated,
    }


def validate_parameters(spark: SparkSession, job_type: str, params_json: str) -> dict:
    """Validate a request against the rules used to audit the request log, and return its parsed parameters."""
    request = spark.sql(
        "VALUES (?, string(?)) AS request(job_type, params_json)",
        args=[job_type, params_json],
    )
    validation_status = validate_job_requests(request).first().verdict
    if validation_status != "ok":
        raise RejectedJobError(
            f"{validation_status}: can't run {job_type!r} with {params_json}"
        )
    return json.loads(params_json)


def run_job(
    store: Store,
    pages_dir: str,
    job_type: str,
    params_json: str,
    now: datetime,
    week_cache: str | None = None,
) -> dict:
    """Validate a request, run its job on the pages in `pages_dir`, and return the job's metrics.

    If a `week_cache` directory is given, a rankings job checks it first for the published weeks.
    """
    params = validate_parameters(store.spark, job_type, params_json)
    jobs = {
        "rankings": partial(_run_rankings_job, week_cache=week_cache),
        "tournaments": _run_tournaments_job,
        "players": _run_players_job,
    }
    return jobs[job_type](store, pages_dir, params, now)


def run_and_report(job: Callable[[], dict]) -> dict:
    """Run a job and return a dict with `ok` and either `result` or `error`. Exceptions are logged, not raised."""
    try:
        return {"ok": True, "result": job()}
    except Exception as error:
        logger.error(
            "the job failed: %s",
            error,
            exc_info=not isinstance(error, RejectedJobError),
        )
        return {"ok": False, "error": str(error) or type(error).__name__}

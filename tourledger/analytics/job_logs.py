"""Refresh job analytics: request validation, run outcomes and concurrent runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.domain import FIRST_SEASON, LAST_SEASON, RANKING_TYPES, TOURNAMENT_TYPES
from tourledger.functions.columns import case_when
from tourledger.functions.dates import to_microseconds, utc_text
from tourledger.functions.strict_json import (
    as_integer,
    as_string,
    as_strings,
    is_json_object,
    is_missing,
    is_truthy,
    parse_json_fields,
    get_object_json,
)
from tourledger.functions.text import SPACE, blank_to_null, trimmed
from tourledger.operators.joins import lookup, union_all
from tourledger.operators.ordering import add_running_total, top_rows
from tourledger.scratch import checkpoint

# The counter reported by each refresh job type, and the maximum weeks or players per request.
JOB_COUNTERS = {
    "rankings": "weeks_scraped",
    "tournaments": "tournaments_scraped",
    "players": "players_updated",
}
MAX_JOB_ITEMS = 500

# Fallback messages in the job list for a failure with no error text and for a job with no result line.
UNKNOWN_ERROR = "Unknown scrape error"
NO_RESULT_PREFIX = "Scrape subprocess failed: "

# Schema of a parsed result line.
PAYLOAD_TYPE = "struct<ok:boolean,item_count:bigint,error:string>"

# A run with no recorded completion time is assumed to have terminated after this timeout.
STALE_RUN_TIMEOUT = timedelta(days=1)

_PARAMETERS = (
    "ranking_type",
    "max_weeks",
    "start_year",
    "end_year",
    "types",
    "num_players",
)


def _build_request_rules(params: Column) -> list[tuple[str, str, Column]]:
    """Return validation rules as (job type, verdict on failure, required condition), in evaluation order."""
    max_weeks = as_integer(params["max_weeks"])
    num_players = as_integer(params["num_players"])
    start = as_integer(params["start_year"])
    end = as_integer(params["end_year"])
    unknown_types = F.array_except(
        as_strings(params["types"]), F.lit(list(TOURNAMENT_TYPES))
    )
    return [
        (
            "rankings",
            "bad_ranking_type",
            as_string(params["ranking_type"]).isin(*RANKING_TYPES),
        ),
        (
            "rankings",
            "bad_limit",
            is_missing(params["max_weeks"]) | max_weeks.between(1, MAX_JOB_ITEMS),
        ),
        (
            "tournaments",
            "bad_year",
            start.between(FIRST_SEASON, LAST_SEASON)
            & end.between(FIRST_SEASON, LAST_SEASON),
        ),
        ("tournaments", "bad_types", F.array_size(unknown_types) == 0),
        ("tournaments", "year_order", start <= end),
        ("players", "bad_limit", num_players.between(1, MAX_JOB_ITEMS)),
    ]


def validate_job_requests(requests: DataFrame) -> DataFrame:
    """Validate `job_type` and `params_json`, adding a `verdict` of 'ok' or the first rejection reason."""
    job_type = F.col("job_type")
    params = parse_json_fields("params_json", _PARAMETERS)
    rejections = [
        (~job_type.isin(*JOB_COUNTERS), "unknown_type"),
        (~is_json_object("params_json"), "bad_json"),
    ]
    for rule_job_type, verdict, is_valid in _build_request_rules(F.col("params")):
        rejections.append(
            ((job_type == rule_job_type) & ~is_valid.eqNullSafe(True), verdict)
        )
    parsed = requests.withColumn("params", params)
    return parsed.withColumn("verdict", case_when(rejections).otherwise("ok")).drop(
        "params"
    )


def with_payload(lines: DataFrame) -> DataFrame:
    """Add `payload`, parsed from stdout lines that are JSON objects with an `ok` key and null for other lines."""
    text, fields = F.col("text"), F.col("members")
    counters = list(JOB_COUNTERS.values())
    has_ok = is_json_object(text) & F.array_contains(F.json_object_keys(text), "ok")
    payload = F.struct(
        is_truthy(fields["ok"]).alias("ok"),
        F.coalesce(*(as_integer(fields["result"][name]) for name in counters)).alias(
            "item_count"
        ),
        blank_to_null(as_string(fields["error"])).alias("error"),
    )
    parsed_counters = parse_json_fields(get_object_json(text, "result"), counters)
    result = parse_json_fields(text, ["ok", "error"]).withField(
        "result", parsed_counters
    )
    return (
        lines.withColumn(
            "text", F.when(F.col("log_channel") == "stdout", trimmed("line_text"))
        )
        .withColumn("members", F.when(has_ok, result))
        .select(*lines.columns, F.when(fields.isNotNull(), payload).alias("payload"))
    )


def _summarize_logs(lines: DataFrame) -> DataFrame:
    """Return each job's last result `payload` and a non-blank `log_channel` for crash reports, preferring stderr."""
    has_text = F.col("line_text").rlike(f"[^{SPACE}]")
    channels = (
        (F.bool_or(has_text & (F.col("log_channel") == name)), name)
        for name in ("stderr", "stdout")
    )
    return lines.groupBy("job_id").agg(
        F.max_by("payload", F.when(F.isnotnull("payload"), F.col("line_no"))).alias(
            "payload"
        ),
        case_when(channels).alias("log_channel"),
    )


def job_outcomes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `job_status`, `item_count` and `error_text` to each run, using log lines parsed by `with_payload`.

    A finished job with no result line is treated as crashed, and its error text is the full log of one
    channel. Only those logs are concatenated; all others are reduced by map-side aggregation.
    """
    jobs = checkpoint(runs.join(_summarize_logs(lines), "job_id", "left"))
    crashed = jobs.filter("completed_at IS NOT NULL AND payload IS NULL").select(
        "job_id", "log_channel"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    crash_logs = (
        lookup(lines, crashed, ["log_channel", "job_id"], "left_semi")
        .select("job_id", "line_no", "line_text")
        .distinct()
        .groupBy("job_id")
        .agg(trimmed(F.array_join(sorted_lines, "\n")).alias("log"))
    )
    exit_text = F.concat(
        F.lit("exit "), F.coalesce(F.col("exit_code").cast("string"), F.lit("unknown"))
    )
    reported_error = F.coalesce("payload.error", F.lit(UNKNOWN_ERROR))
    error = F.nvl2(
        "payload",
        reported_error,
        F.concat(F.lit(NO_RESULT_PREFIX), F.coalesce("log", exit_text)),
    )
    status = (
        F.when(F.isnull("completed_at"), "running")
        .when(F.col("payload.ok"), "completed")
        .otherwise("failed")
    )
    return jobs.join(crash_logs, "job_id", "left").select(
        *runs.columns,
        status.alias("job_status"),
        F.when(status == "completed", F.col("payload.item_count")).alias("item_count"),
        F.when(status == "failed", error).alias("error_text"),
    )


def recent_jobs(runs: DataFrame, lines: DataFrame, count: int = 20) -> DataFrame:
    """Return outcomes for all running jobs and the latest `count` finished jobs, which are ranked newest first."""
    finished = top_rows(
        runs.filter("completed_at IS NOT NULL"),
        [F.desc("completed_at"), F.desc("job_id")],
        count,
    )
    finished_job_lines = with_payload(lines.join(finished, "job_id", "left_semi"))
    return job_outcomes(
        union_all([finished, runs.filter("completed_at IS NULL")]), finished_job_lines
    ).select(
        "job_id",
        "place",
        "job_type",
        "started_at",
        "completed_at",
        "job_status",
        "item_count",
        "error_text",
    )


def job_health(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate status counts, items loaded and mean duration by job type and UTC month of submission."""
    duration_seconds = (
        F.unix_micros("completed_at") - F.unix_micros("started_at")
    ) / 1e6
    statuses = ("completed", "failed", "running")
    return (
        job_outcomes(runs, with_payload(lines))
        .groupBy(
            "job_type", F.substring(utc_text("started_at"), 1, 7).alias("start_month")
        )
        .agg(
            F.count("*").alias("run_count"),
            *(
                F.count_if(F.col("job_status") == status).alias(f"{status}_count")
                for status in statuses
            ),
            F.try_sum("item_count").alias("item_total"),
            F.avg(duration_seconds).alias("mean_seconds"),
        )
    )


def overlapping_jobs(
    runs: DataFrame, stale_timeout: timedelta = STALE_RUN_TIMEOUT
) -> DataFrame:
    """Count the earlier runs still active when each run started; only one should write at a time.

    Uses a running total over start and end events to avoid a self-join.
    A run that ends at the instant another starts doesn't overlap it.
    """
    start = F.unix_micros("started_at")
    end = F.coalesce(
        F.unix_micros("completed_at"), start + to_microseconds(stale_timeout)
    )
    delta = (end > start).cast("bigint")
    stacked_events = F.stack(
        F.lit(2), start, F.lit(True), delta, end, F.lit(False), -delta
    )
    events = runs.select(
        "job_id",
        "job_type",
        "started_at",
        stacked_events.alias("moment", "is_start", "change"),
    )
    return (
        add_running_total(
            events, ["moment", "is_start", "job_id"], "change", "jobs_running"
        )
        .filter("is_start")
        .select(
            "job_id",
            "job_type",
            "started_at",
            "jobs_running",
            (F.col("jobs_running") > 0).alias("store_busy"),
        )
    )

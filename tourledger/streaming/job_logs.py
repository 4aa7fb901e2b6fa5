"""Derive refresh job outcomes from streams of job runs and log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tourledger.analytics.job_logs import PAYLOAD_TYPE, job_outcomes, with_payload
from tourledger.operators.joins import union_with_label, lookup
from tourledger.operators.merge import keep_last
from tourledger.scratch import checkpoint
from tourledger.sources.store import Store, Transaction
from tourledger.sources.tables import JOB_LINES, PartitionLayout, Table
from tourledger.streaming.runtime import start_merge_stream, insert_unseen_rows

# Bucket by ranges of 2 ** 12 consecutive IDs, so the few active jobs fall into one or two buckets.
_JOB_LAYOUT = PartitionLayout(bucket_by="shiftright(job_id, 12)", sort_by=("job_id",))

_RUN_COLUMNS = {"job_id": "bigint", "completed_at": "timestamp", "exit_code": "bigint"}

JOB_OUTCOMES = Table(
    "job_outcomes",
    {
        **_RUN_COLUMNS,
        "job_status": "string",
        "item_count": "bigint",
        "error_text": "string",
    },
    key=("job_id",),
    layout=_JOB_LAYOUT,
)
# Store the payload so each log line is parsed only once, at ingestion.
_SEEN_LINES = Table(
    "seen_lines",
    JOB_LINES.columns | {"payload": PAYLOAD_TYPE},
    JOB_LINES.key,
    _JOB_LAYOUT,
)

TABLES = (JOB_OUTCOMES, _SEEN_LINES)


def _merge_batch(transaction: Transaction, batch: DataFrame) -> None:
    incoming = transaction.batch(JOB_OUTCOMES, batch)
    batch = incoming.rows
    lines = batch.filter("side = 'line'").select(*JOB_LINES.columns).distinct()
    new_lines = insert_unseen_rows(transaction, _SEEN_LINES, with_payload(lines)).rows
    existing_runs = checkpoint(
        transaction.matching(JOB_OUTCOMES, incoming, ["job_id"]).select(*_RUN_COLUMNS)
    )
    latest_runs = keep_last(
        existing_runs.union(batch.filter("side = 'run'").select(*_RUN_COLUMNS)),
        ["job_id"],
        ["completed_at", "exit_code"],
    )
    runs_without_new_lines = existing_runs.join(new_lines, "job_id", "left_anti")
    changed_runs = transaction.batch(
        _SEEN_LINES,
        lookup(latest_runs, runs_without_new_lines, list(_RUN_COLUMNS), "left_anti"),
    )
    transaction.put(
        JOB_OUTCOMES,
        job_outcomes(
            changed_runs.rows,
            transaction.matching(_SEEN_LINES, changed_runs, ["job_id"]),
        ),
    )


def follow_jobs(
    runs: DataFrame, lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `JOB_OUTCOMES` with each run's outcome, based on the log lines received so far.

    A run emits one record on start and another on completion, usually after its last log line. The record
    with the latest `completed_at` is used. Each micro-batch recomputes only jobs with new or changed data.
    """
    combined_stream = union_with_label(
        "side", {"run": runs.select(*_RUN_COLUMNS), "line": lines}
    )
    return start_merge_stream(
        combined_stream, store, "job_outcomes", _merge_batch, every
    )

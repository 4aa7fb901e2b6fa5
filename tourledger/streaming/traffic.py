"""Stream the request log into throttle decisions, chart views and sessions. All tables are partitioned by day."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tourledger.analytics.requests import (
    ADMIN_PREFIX,
    CHART_PATH,
    DASHBOARD_PATH,
    SEARCH_PATH,
    chart_mentions,
)
from tourledger.functions.dates import to_microseconds, period_number, period_start
from tourledger.functions.urls import client_key
from tourledger.operators.joins import broadcast_if_small, lookup, union_all
from tourledger.operators.throttle import RateLimit, admit_requests
from tourledger.scratch import checkpoint
from tourledger.sources.store import Batch, Store, Transaction
from tourledger.sources.tables import PLAYERS, PartitionLayout, Table
from tourledger.streaming.runtime import start_merge_stream, insert_unseen_rows

ADMIN_RATE_LIMIT = RateLimit()
SESSION_GAP = timedelta(minutes=30)

_HOUR = timedelta(hours=1)

_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "client_key": "string",
    "requested_at": "timestamp",
}
_SESSION_COUNT_COLUMNS = {
    "request_count": "bigint",
    "chart_count": "bigint",
    "search_count": "bigint",
}


def _build_daily_layout(timestamp_col: str, bucket_col: str) -> PartitionLayout:
    return PartitionLayout(
        bucket_by=bucket_col,
        split_by={"day_no": f"floor(unix_seconds({timestamp_col}) / 86400)"},
        sort_by=(timestamp_col,),
    )


THROTTLE_DECISIONS = Table(
    "throttle_decisions",
    _REQUEST_COLUMNS | {"hits_before": "bigint", "admitted": "boolean"},
    key=("request_id",),
    layout=_build_daily_layout("requested_at", "client_key"),
)
CHART_VIEWS = Table(
    "chart_views",
    {
        "hour_start": "timestamp",
        "player_id": "string",
        "player_name": "string",
        "view_count": "bigint",
        "viewer_count": "bigint",
    },
    key=("hour_start", "player_id"),
    layout=_build_daily_layout("hour_start", "player_id"),
)
VISITOR_SESSIONS = Table(
    "visitor_sessions",
    {
        "client_key": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        **_SESSION_COUNT_COLUMNS,
    },
    key=("client_key", "session_end"),
    layout=_build_daily_layout("session_end", "client_key"),
)
_SEEN_MENTIONS = Table(
    "seen_mentions",
    {
        "request_id": "bigint",
        "player_id": "string",
        "client_key": "string",
        "hour_start": "timestamp",
    },
    key=("request_id", "player_id"),
    layout=CHART_VIEWS.layout,
)
_SEEN_VISITS = Table(
    "seen_visits",
    _REQUEST_COLUMNS | {"url_path": "string"},
    key=("request_id",),
    layout=_build_daily_layout("requested_at", "request_id"),
)

TABLES = (
    THROTTLE_DECISIONS,
    CHART_VIEWS,
    VISITOR_SESSIONS,
    _SEEN_MENTIONS,
    _SEEN_VISITS,
)


def _get_client_start_times(
    transaction: Transaction, table: Table, requests: DataFrame, lookback: timedelta
) -> Batch:
    """Return each client's earliest request time as `start`, with the table's timestamp set to `start - lookback`."""
    (timestamp_col,), start = table.layout.sort_by, F.min("requested_at")
    start_times = requests.groupBy("client_key").agg(
        start.alias("start"), (start - lookback).alias(timestamp_col)
    )
    return transaction.batch(table, start_times)


def _read_client_rows_since(
    transaction: Transaction, table: Table, start_times: Batch
) -> DataFrame:
    """Read each client's rows at or after its cutoff from `_get_client_start_times`, pruning earlier day partitions."""
    (timestamp_col,) = table.layout.sort_by
    first_day_by_bucket = {
        bucket: day for day, bucket in sorted(start_times.partitions, reverse=True)
    }
    partitions_to_read = {
        (day, bucket)
        for day, bucket in transaction.partitions(table)
        if day >= first_day_by_bucket.get(bucket, math.inf)
    }
    client_cutoffs = broadcast_if_small(
        start_times.rows.withColumnRenamed(timestamp_col, "since"), start_times.size
    )
    return lookup(
        transaction.read(table, partitions_to_read), client_cutoffs, ["client_key"]
    ).filter(F.col(timestamp_col) >= F.col("since"))


def throttle_admin_requests(
    requests: DataFrame,
    store: Store,
    rule: RateLimit = ADMIN_RATE_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `THROTTLE_DECISIONS`, recording whether the rate limit admits each admin request.

    A late-arriving request can affect only later decisions for the same client. Each client's decisions are
    recomputed from its earliest request in the micro-batch, counting those admitted in the preceding window.
    """

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        start_times = _get_client_start_times(
            transaction, THROTTLE_DECISIONS, batch, rule.window
        )
        needs_recompute = F.col("requested_at") >= F.col("start")
        existing_decisions = _read_client_rows_since(
            transaction, THROTTLE_DECISIONS, start_times
        ).filter(needs_recompute | F.col("admitted"))
        combined_requests = union_all(
            [
                lookup(batch, start_times.rows.drop("requested_at"), ["client_key"]),
                existing_decisions,
            ]
        )
        decisions = admit_requests(
            combined_requests.select(*_REQUEST_COLUMNS, "start").distinct(), rule
        )
        transaction.put(THROTTLE_DECISIONS, decisions.filter(needs_recompute))

    path = F.col("url_path")
    admin_requests = requests.filter(
        path.startswith(ADMIN_PREFIX) & (path != DASHBOARD_PATH)
    )
    keyed_requests = admin_requests.withColumn("client_key", client_key()).select(
        *_REQUEST_COLUMNS
    )
    return start_merge_stream(
        keyed_requests, store, "admin_throttle", merge_batch, every
    )


def count_chart_views(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `CHART_VIEWS` with view and distinct viewer counts per UTC hour for each player in the store."""

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_mentions = insert_unseen_rows(
            transaction,
            _SEEN_MENTIONS,
            chart_mentions(batch, ["client_key", "hour_start"]),
        )
        counts = (
            transaction.matching(_SEEN_MENTIONS, new_mentions, CHART_VIEWS.key)
            .groupBy(*CHART_VIEWS.key)
            .agg(
                F.count("*").alias("view_count"),
                F.count_distinct("client_key").alias("viewer_count"),
            )
        )
        transaction.put(
            CHART_VIEWS,
            counts.join(transaction.read(PLAYERS), "player_id").select(
                *CHART_VIEWS.columns
            ),
        )

    derived_columns = {
        "client_key": client_key(),
        "hour_start": period_start("requested_at", _HOUR),
    }
    chart_requests = requests.filter(F.col("url_path") == CHART_PATH).withColumns(
        derived_columns
    )
    return start_merge_stream(chart_requests, store, "chart_views", merge_batch, every)


def _aggregate_partial_sessions(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate requests by client and tumbling window of length `gap`. Each group falls within one session."""
    path = F.col("url_path")
    return requests.groupBy(
        "client_key", period_number("requested_at", gap).alias("period")
    ).agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count("*").alias("request_count"),
        F.count_if(path == CHART_PATH).alias("chart_count"),
        F.count_if(path == SEARCH_PATH).alias("search_count"),
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each client's partial sessions that overlap or are at most `gap` apart."""
    client_window = Window.partitionBy("client_key").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max(F.unix_micros("session_end")).over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_gap",
            F.unix_micros("session_start") - max_previous_end > to_microseconds(gap),
        )
        .withColumn("session_no", F.count_if("after_gap").over(client_window))
        .groupBy("client_key", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS),
        )
        .drop("session_no")
    )


def group_visitor_sessions(
    requests: DataFrame,
    store: Store,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each client's public requests into `VISITOR_SESSIONS`, splitting when inactivity exceeds `gap`.

    New requests are pre-aggregated into one partial session per client and period, regardless of volume. These
    are merged with stored sessions they could overlap or extend, so a late-arriving request can bridge two sessions.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_requests = insert_unseen_rows(
            transaction, _SEEN_VISITS, batch.distinct()
        ).rows
        start_times = _get_client_start_times(
            transaction, VISITOR_SESSIONS, new_requests, gap
        )
        existing_sessions = transaction.batch(
            VISITOR_SESSIONS,
            _read_client_rows_since(transaction, VISITOR_SESSIONS, start_times),
        )
        merged_sessions = _merge_partial_sessions(
            union_all(
                [existing_sessions.rows, _aggregate_partial_sessions(new_requests, gap)]
            ),
            gap,
        )
        transaction.put(VISITOR_SESSIONS, merged_sessions, removing=existing_sessions)

    public_requests = requests.filter(
        ~F.col("url_path").startswith(ADMIN_PREFIX)
    ).withColumn("client_key", client_key())
    return start_merge_stream(
        public_requests.select(*_SEEN_VISITS.columns),
        store,
        "visitor_sessions",
        merge_batch,
        every,
    )

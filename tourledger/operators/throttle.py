"""Exact replay of a sliding-window rate limit over a request log."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tourledger.functions.dates import to_microseconds, period_number
from tourledger.operators.joins import broadcast_if_small, lookup, union_all
from tourledger.scratch import checkpoint


@dataclass(frozen=True)
class RateLimit:
    """At most `limit` admitted requests per client in any `window`."""

    limit: int = 60
    window: timedelta = timedelta(seconds=60)

    def __post_init__(self):
        if self.limit < 1:
            raise ValueError("the limit must be at least 1")
        if self.window <= timedelta(0):
            raise ValueError("the window must be positive")


def _with_request_counts(requests: DataFrame, window: timedelta) -> DataFrame:
    """Add `slot` (a time bucket one window long) and `hits_before`, assuming all earlier requests were admitted.

    Each request is also copied into the next slot, at the time it expires. This lets each of a
    client's slots be counted independently, however long the client stays active.
    """
    carried = F.col("carried")
    slot_window = Window.partitionBy(F.col("slot") + carried, "client_key")
    ordered_window = slot_window.orderBy(
        F.col("moment") + carried * to_microseconds(window), carried, "request_id"
    )
    expired_count = F.sum(carried).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried_count = F.sum(carried).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_in_slot = F.row_number().over(ordered_window) - 1 - expired_count
    return (
        requests.withColumns(
            {
                "slot": period_number("requested_at", window),
                "moment": F.unix_micros("requested_at"),
            }
        )
        .withColumn("carried", F.explode(F.lit([0, 1]).cast("array<bigint>")))
        .withColumn("hits_before", preceding_in_slot + carried_count - expired_count)
        .filter(carried == 0)
        .drop("carried")
    )


def _find_overloaded_slots(request_counts: DataFrame, limit: int) -> DataFrame:
    """Return the slots to replay, with their burst id (`stretch`) and whether the replay's result is used (`decides`).

    If no count in a slot reaches the limit, all its requests are admitted regardless of history. So a burst
    of consecutive overloaded slots needs only the previous slot as warm-up, and affects only the next one.
    """
    client_window = Window.partitionBy("client_key").orderBy("slot")
    slot = F.col("slot")
    starts_burst, ends_burst = (
        ~F.lag(slot, step).over(client_window).eqNullSafe(slot - step)
        for step in (1, -1)
    )
    slot_offsets = F.sequence(-F.col("opens").cast("int"), F.col("closes").cast("int"))
    return (
        request_counts.filter(F.col("hits_before") >= limit)
        .select("client_key", slot)
        .distinct()
        .withColumns({"opens": starts_burst, "closes": ends_burst})
        .withColumn("stretch", F.max(F.when(F.col("opens"), slot)).over(client_window))
        .withColumn("shift", F.explode(slot_offsets))
        .select(
            "client_key",
            (slot + F.col("shift")).alias("slot"),
            "stretch",
            (F.col("shift") >= 0).alias("decides"),
        )
    )


def _replay(
    batches: Iterator[pa.RecordBatch], limit: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Add `hits_before` to requests that are already sorted by client, burst (`stretch`) and time."""
    current_key, admitted_times = None, deque()
    for batch in batches:
        hit_counts = []
        burst_keys = zip(
            batch["client_key"].to_pylist(), batch["stretch"].to_numpy().tolist()
        )
        for burst_key, timestamp in zip(
            burst_keys, batch["moment"].to_numpy().tolist()
        ):
            if burst_key != current_key:
                current_key, admitted_times = burst_key, deque()
            while admitted_times and timestamp - admitted_times[0] > window:
                admitted_times.popleft()
            hit_counts.append(len(admitted_times))
            if len(admitted_times) < limit:
                admitted_times.append(timestamp)
        yield batch.append_column("hits_before", pa.array(hit_counts, pa.int64()))


def admit_requests(requests: DataFrame, rule: RateLimit) -> DataFrame:
    """Add `hits_before` and `admitted` to distinct rows with (client_key, requested_at, request_id).

    `hits_before` counts the client's earlier admitted requests that are at most one window old.
    Rejected requests don't count, so each decision depends on earlier ones and can't be expressed
    as a window function. This only matters during bursts in which a client reaches the limit. Each
    burst is replayed independently and in order, streaming its rows in batches and keeping at most
    `limit` timestamps as state. All other requests only need to be counted.
    """
    request_counts = checkpoint(_with_request_counts(requests, rule.window))
    join_keys = ["client_key", "slot"]
    replay_slots = broadcast_if_small(
        _find_overloaded_slots(request_counts, rule.limit)
    )
    unaffected = lookup(
        request_counts,
        replay_slots.filter("decides").select(*join_keys),
        join_keys,
        "left_anti",
    )
    replay_input = (
        lookup(request_counts.drop("hits_before"), replay_slots, join_keys)
        .repartition("client_key", "stretch")
        .sortWithinPartitions("client_key", "stretch", "moment", "request_id")
    )
    replay = partial(_replay, limit=rule.limit, window=to_microseconds(rule.window))
    replayed = replay_input.mapInArrow(
        replay,
        StructType([*replay_input.schema, StructField("hits_before", LongType())]),
    )
    combined = union_all([unaffected, replayed.filter("decides")])
    return combined.select(
        *requests.columns,
        "hits_before",
        (F.col("hits_before") < rule.limit).alias("admitted")
    )

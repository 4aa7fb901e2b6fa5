"""Test streams across restarts with late data, duplicates and corrections. All requests and feed rows are synthetic."""

import uuid
from collections.abc import Callable
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.helpers import to_arrow_table, at, collect_rows, create_table_df
from tourledger.jobs.feeds import upsert_rankings, upsert_tournaments
from tourledger.jobs.publish import compact
from tourledger.operators.throttle import RateLimit
from tourledger.sources.files import AtomicPointer
from tourledger.sources.store import Store
from tourledger.sources.tables import (
    BIO_FEED,
    EVENT_FEED,
    JOB_LINES,
    JOB_RUNS,
    PLAYERS,
    RANKING_FEED,
    RANKINGS,
    TOURNAMENTS,
    WEB_REQUESTS,
)
from tourledger.streaming import feeds, job_logs, markers, traffic
from tourledger.streaming.runtime import read_file_stream, replay_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new landing file and returns a stream over all the table's files."""

    def write_landing_file(table, *rows: dict):
        folder = tmp_path / table.file_name
        folder.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(table, list(rows)), folder / f"{uuid.uuid4().hex}.parquet"
        )
        return read_file_stream(spark, table, str(folder))

    return write_landing_file


def read_stored_rows(store, table, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in collect_rows(store.read(table).select(*columns))
    )


def seed_table(store, table, *rows: dict) -> None:
    with store.transaction() as transaction:
        transaction.overwrite(table, create_table_df(store.spark, table, list(rows)))


def count_rows_written(store, table, start_query: Callable[[], StreamingQuery]) -> int:
    """Run a streaming query to completion and return the number of rows it wrote to `table`."""
    folders_before = set(store.snapshot().folders(table))
    start_query().awaitTermination()
    new_folders = set(store.snapshot().folders(table)) - folders_before
    return sum(
        pq.read_table(folder.removeprefix("file:")).num_rows for folder in new_folders
    )


def make_ranking_row(
    second: int,
    player_id: str,
    rank: str = "1",
    week: str = "2024-05-13",
    slug: str = "s",
) -> dict:
    fields = {
        "rank_text": rank,
        "player_href": f"/players/{slug}/{player_id}/",
        "player_name": slug.upper(),
    }
    return {
        "row_id": second,
        "fetched_at": at(second),
        "ranking_type": "singles",
        "week_date": week,
    } | fields


def make_request(
    request_id: int, second: float, path: str = "/", **overrides: str
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(second),
        "peer_ip": "192.0.2.1",
        "url_path": path,
    } | overrides


def test_late_arriving_fetch_does_not_overwrite_newer_fetch(store, deliver):
    feeds.ingest_rankings(
        deliver(
            RANKING_FEED, make_ranking_row(5, "a", "5"), make_ranking_row(6, "b", "6")
        ),
        store,
    ).awaitTermination()
    feeds.ingest_rankings(
        deliver(
            RANKING_FEED, make_ranking_row(1, "a", "1"), make_ranking_row(9, "b", "-")
        ),
        store,
    ).awaitTermination()
    assert read_stored_rows(store, RANKINGS, "player_id", "player_rank") == [
        ("a", 5),
        ("b", None),
    ]


def test_rankings_batch_upsert_preserves_fetch_order_for_stream(spark, store, deliver):
    feeds.ingest_rankings(
        deliver(RANKING_FEED, make_ranking_row(100, "a", "5")), store
    ).awaitTermination()
    batch = [
        make_ranking_row(50 + n, player_id, "6") for n, player_id in enumerate("bcde")
    ]
    upsert_rankings(store, create_table_df(spark, RANKING_FEED, batch))
    feeds.ingest_rankings(
        deliver(
            RANKING_FEED, make_ranking_row(1, "a", "99"), make_ranking_row(2, "b", "99")
        ),
        store,
    ).awaitTermination()
    assert read_stored_rows(store, RANKINGS, "player_id", "player_rank") == [
        ("a", 5),
        *((player_id, 6) for player_id in "bcde"),
    ]


def test_tournaments_batch_upsert_preserves_fetch_order_for_stream(
    spark, store, deliver
):
    def make_event(second: int, name: str, winner_id: str) -> dict:
        tournament = {"season": 2024, "tournament_type": "ch", "tournament_name": name}
        return tournament | {
            "row_id": second,
            "fetched_at": at(second),
            "singles_href": f"/players/s/{winner_id}/",
        }

    feeds.ingest_tournaments(
        deliver(EVENT_FEED, make_event(100, "a", "new")), store
    ).awaitTermination()
    upsert_tournaments(
        store,
        create_table_df(
            spark,
            EVENT_FEED,
            [make_event(50 + n, name, "new") for n, name in enumerate("bcde")],
        ),
    )
    feeds.ingest_tournaments(
        deliver(EVENT_FEED, make_event(1, "a", "old"), make_event(2, "b", "old")), store
    ).awaitTermination()
    assert read_stored_rows(
        store, TOURNAMENTS, "tournament_name", "singles_winner_id"
    ) == [(name, "new") for name in "abcde"]


def test_correction_to_skewed_week_rewrites_one_bucket(spark, tmp_path, deliver):
    store = Store(spark, str(tmp_path / "store"), buckets=8)
    skewed_rows = (
        {"ranking_type": "singles", "week_date": "2021-12-27", "player_id": f"p{n}"}
        for n in range(4000)
    )
    seed_table(
        store,
        RANKINGS,
        *skewed_rows,
        {"ranking_type": "singles", "week_date": "2022-01-03", "player_id": "p7"},
    )
    stream_df = deliver(RANKING_FEED, make_ranking_row(1, "p7", "3", "2021-12-27"))
    assert (
        0
        < count_rows_written(
            store, RANKINGS, lambda: feeds.ingest_rankings(stream_df, store)
        )
        < 600
    )
    assert (
        store.read(RANKINGS).count() == 4001
        and store.read(RANKINGS).filter("player_rank = 3").count() == 1
    )


def test_compaction_preserves_fetch_order(store, deliver):
    for second, slug in ((20, "late"), (10, "early")):
        stream_df = deliver(
            RANKING_FEED, make_ranking_row(second, "a", str(second), slug=slug)
        )
        feeds.ingest_rankings(stream_df, store).awaitTermination()
        feeds.register_ranked_players(stream_df, store).awaitTermination()
        compact(store)
    assert read_stored_rows(store, RANKINGS, "player_rank") == [(20,)]
    assert read_stored_rows(store, PLAYERS, "player_slug") == [("early",)]


@pytest.mark.parametrize(("files", "batches"), [(1, 1), (6, 3)])
def test_replay_table_streams_all_rows_in_place(
    spark, store, deliver, tmp_path, files, batches
):
    for file_index in range(files):
        deliver(
            RANKING_FEED,
            *(make_ranking_row(n, f"p{n}") for n in range(file_index, 6, files)),
        )
    query = feeds.ingest_rankings(
        replay_table(spark, RANKING_FEED, str(tmp_path)), store
    )
    query.awaitTermination()
    assert (len(query.recentProgress), store.read(RANKINGS).count()) == (batches, 6)


def test_player_registration_uses_earliest_fetch_regardless_of_arrival_order(
    store, deliver
):
    base_row = {"player_name": "Stored"}
    seed_table(
        store,
        PLAYERS,
        base_row | {"player_id": "blank", "player_slug": ""},
        base_row | {"player_id": "known"},
    )
    for second, slug in ((20, "late"), (10, "early")):
        rows = [
            make_ranking_row(second + n, player_id, slug=slug)
            for n, player_id in enumerate(["blank", "known", "new"])
        ]
        feeds.register_ranked_players(
            deliver(RANKING_FEED, *rows), store
        ).awaitTermination()
    assert read_stored_rows(
        store, PLAYERS, "player_id", "player_name", "player_slug"
    ) == [
        ("blank", "Stored", ""),
        ("known", "Stored", "early"),
        ("new", "EARLY", "early"),
    ]


def test_missing_bio_fields_are_filled_with_earliest_non_null_value(store, deliver):
    seed_table(
        store,
        PLAYERS,
        {"player_id": "a", "country": "stored", "scrape_attempted_at": "2030"},
    )
    for second, labels in (
        (20, ["Country", "Coach", "Birthplace"]),
        (10, ["Country", "Coach"]),
    ):
        items = [{"item_label": label, "item_text": str(second)} for label in labels]
        attempt = {
            "row_id": second,
            "fetched_at": at(second),
            "player_id": "a",
            "bio_items": items,
        }
        feeds.update_bios(deliver(BIO_FEED, attempt), store).awaitTermination()
    assert read_stored_rows(
        store, PLAYERS, "country", "coach", "birthplace", "scrape_attempted_at"
    ) == [("stored", "10", "20", "2025-06-01T00:00:20.000000")]


def test_corrections_update_and_delete_title_marker(store, deliver):
    def run_batch(events: list[dict], rankings: list[dict]) -> list[tuple]:
        markers.mark_titles(
            deliver(EVENT_FEED, *events), deliver(RANKING_FEED, *rankings), store
        ).awaitTermination()
        return read_stored_rows(
            store, markers.TITLE_MARKERS, "player_id", "week_date", "player_rank"
        )

    event = {
        "row_id": 1,
        "fetched_at": at(),
        "season": 2024,
        "tournament_type": "ch",
        "date_text": "6 - 13 May, 2024",
    }
    assert run_batch(
        [event | {"singles_href": "/players/s/a/"}],
        [make_ranking_row(1, "a", "9", "2024-06-11")],
    ) == [("a", None, None)]
    assert run_batch(
        [], [make_ranking_row(2, "a", "7"), make_ranking_row(3, "a", "8", "2024-06-10")]
    ) == [("a", "2024-05-13", 7)]
    assert run_batch([], [make_ranking_row(4, "a", "-")]) == [("a", "2024-06-10", 8)]
    assert (
        run_batch([event | {"row_id": 2, "doubles_hrefs": ["/players/s/b/"]}], []) == []
    )


def test_late_request_recomputes_subsequent_throttle_decisions_across_midnight(
    store, deliver
):
    def run_batch(*seconds: int) -> list[tuple]:
        rows = [
            make_request(second, 86_400 + second, "/admin/jobs") for second in seconds
        ]
        traffic.throttle_admin_requests(
            deliver(WEB_REQUESTS, *rows), store, RateLimit(1, timedelta(seconds=10))
        ).awaitTermination()
        return read_stored_rows(
            store, traffic.THROTTLE_DECISIONS, "request_id", "admitted"
        )

    assert run_batch(-5) == [(-5, True)]
    assert run_batch(5, 6) == [(-5, True), (5, False), (6, True)]
    assert run_batch(-12, 6) == [(-12, True), (-5, False), (5, True), (6, False)]


@pytest.mark.parametrize(
    ("start", "table", "path"),
    [
        (traffic.throttle_admin_requests, traffic.THROTTLE_DECISIONS, "/admin/jobs"),
        (traffic.group_visitor_sessions, traffic.VISITOR_SESSIONS, "/"),
        (traffic.count_chart_views, traffic.CHART_VIEWS, "/"),
    ],
)
def test_late_row_after_backfill_rewrites_only_affected_partition(
    store, deliver, start, table, path
):
    seed_table(store, PLAYERS, {"player_id": "a"})
    backfill = [
        make_request(hour, hour * 3600, path, query_string="p=a")
        for hour in range(0, 12_000, 1000)
    ]
    start(deliver(WEB_REQUESTS, *backfill), store).awaitTermination()
    stream_df = deliver(
        WEB_REQUESTS,
        make_request(-1, 7200, path, query_string="p=a", forwarded_for="198.51.100.7"),
    )
    assert count_rows_written(store, table, lambda: start(stream_df, store)) <= 2
    assert store.read(table).count() == 13


def test_chart_views_are_deduplicated_and_counted_by_event_hour(store, deliver):
    seed_table(store, PLAYERS, {"player_id": "a", "player_name": "A"})
    link = {"query_string": "players=a,a,ghost"}
    for rows in (
        [make_request(1, 10, **link), make_request(2, 90_000, **link)],
        [make_request(1, 10, **link), make_request(3, 3599, **link)],
    ):
        traffic.count_chart_views(
            deliver(WEB_REQUESTS, *rows), store
        ).awaitTermination()
    assert read_stored_rows(
        store, traffic.CHART_VIEWS, "hour_start", "view_count", "viewer_count"
    ) == [(at(), 2, 1), (at(hours=25), 1, 1)]


def test_late_request_merges_sessions_even_if_batch_is_replayed(
    store, deliver, monkeypatch
):
    midnight = 86_400
    first_batch = [
        make_request(1, midnight - 1800),
        make_request(2, midnight + 1800),
        make_request(3, midnight + 3600.000001),
    ]
    traffic.group_visitor_sessions(
        deliver(WEB_REQUESTS, *first_batch), store
    ).awaitTermination()

    original_advance = AtomicPointer.advance

    def commit_then_fail(*args):
        original_advance(*args)
        raise InterruptedError

    stream_df = deliver(WEB_REQUESTS, make_request(4, midnight), first_batch[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AtomicPointer, "advance", commit_then_fail)
        traffic.group_visitor_sessions(stream_df, store).awaitTermination()
    traffic.group_visitor_sessions(stream_df, store).awaitTermination()
    assert read_stored_rows(
        store, traffic.VISITOR_SESSIONS, "session_start", "request_count"
    ) == [
        (at(midnight - 1800), 3),
        (at(midnight + 3600.000001), 1),
    ]


def test_job_outcomes_update_on_late_log_lines_and_completion_without_new_lines(
    store, deliver, monkeypatch
):
    recomputed_job_ids = []
    original_job_outcomes = job_logs.job_outcomes

    def job_outcomes_spy(runs_df, lines_df):
        recomputed_job_ids.append(sorted(row.job_id for row in runs_df.collect()))
        return original_job_outcomes(runs_df, lines_df)

    def run_batch(runs: list[dict], *lines: tuple) -> list[tuple]:
        log_rows = (
            dict(zip(("job_id", "line_no", "line_text"), line), log_channel="stdout")
            for line in lines
        )
        job_logs.follow_jobs(
            deliver(JOB_RUNS, *runs), deliver(JOB_LINES, *log_rows), store
        ).awaitTermination()
        return read_stored_rows(
            store, job_logs.JOB_OUTCOMES, "job_id", "job_status", "error_text"
        )

    monkeypatch.setattr(job_logs, "job_outcomes", job_outcomes_spy)
    exit_fields = {"completed_at": at(), "exit_code": 7}
    success_line = '{"ok": true}'
    error_text = "Scrape subprocess failed: bye"
    assert run_batch(
        [{"job_id": 1} | exit_fields, {"job_id": 2}],
        (1, 2, "bye"),
        (2, 1, success_line),
    ) == [
        (1, "failed", error_text),
        (2, "running", None),
    ]
    assert run_batch([{"job_id": 2} | exit_fields, {"job_id": 1}]) == [
        (1, "failed", error_text),
        (2, "completed", None),
    ]
    assert run_batch([], (1, 1, success_line), (2, 1, success_line)) == [
        (1, "completed", None),
        (2, "completed", None),
    ]
    assert recomputed_job_ids == [[1, 2], [2], [1]]

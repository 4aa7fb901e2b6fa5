"""Tests for refresh, upsert and report jobs: interruption, resumption, idempotency and output."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    collect_rows,
    create_table_df,
    get_physical_plan,
    read_table,
    create_inferred_df,
    write_table,
)
from tourledger.cli import main
from tourledger.domain import LIST_KEY
from tourledger.functions.keys import collect_distinct_keys
from tourledger.ingest.worklists import SeasonRange
from tourledger.jobs import feeds, refresh, repairs, reports
from tourledger.plans import listings
from tourledger.plans.inputs import AS_OF
from tourledger.sources import documents, tables
from tourledger.sources.files import Folder
from tourledger.sources.store import Snapshot, Transaction
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS


def drop_column(column: str, rows: list[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def get_current_version_path(spark, path: Path) -> Path:
    return Path(documents.current_edition(spark, str(path)).removeprefix("file:"))


def test_interrupted_rankings_refresh_keeps_committed_chunk_and_resumes(
    spark, store, folders, monkeypatch
):
    folder = folders["odd"]
    pages_df = tables.RANKING_PAGES.load(spark, folder)
    chunks, original_append = [], Transaction.append

    def fail_on_second_chunk(transaction, table, df):
        original_append(transaction, table, df)
        if chunks:
            raise InterruptedError
        chunks.append(collect_distinct_keys(df, LIST_KEY))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "append", fail_on_second_chunk)
        refresh.refresh_rankings(store.adopt(folder), pages_df, chunk_weeks=2)
    resumed = refresh.refresh_rankings(store, pages_df)

    assert len(chunks[0]) == 4 and resumed.loaded
    assert all(
        saved_key > key
        for saved_key in chunks[0]
        for key in resumed.loaded
        if saved_key[0] == key[0]
    )
    assert_same_rows(
        store.read(RANKINGS),
        drop_column("is_new", brute_force.refresh_rankings(folder)),
    )
    assert_same_rows(
        store.read(PLAYERS),
        drop_column("merge_action", brute_force.refresh_ranked_players(folder)),
    )


def test_week_without_rows_is_reported_as_failed_and_not_loaded(spark, store):
    index_html = '<select id="dateWeek-filter"><option value="w1"><option value="w2"><option value="w3"></select>'
    table_html = '<table class="desktop-table"><tr class="lower-row"><td class="rank">1'
    fetched_pages = [
        (None, index_html),
        ("w3", None),
        ("w2", table_html),
        ("w1", table_html),
    ]
    rows = [
        {
            "page_id": n,
            "ranking_type": "singles",
            "week_date": week,
            "fetched_at": at(),
            "html": html,
        }
        for n, (week, html) in enumerate(fetched_pages)
    ]
    result = refresh.refresh_rankings(
        store,
        create_table_df(spark, tables.RANKING_PAGES, rows),
        ["singles"],
        max_weeks=2,
    )
    assert (result.loaded, result.failed) == ({("singles", "w2")}, {("singles", "w3")})


def test_fresh_week_cache_skips_index_page_and_stale_cache_is_refreshed(
    spark, store, tmp_path
):
    def run_refresh(hours: float, *index_pages: tuple[str, str]) -> tuple:
        rows = [
            {
                "page_id": n,
                "ranking_type": kind,
                "fetched_at": at(),
                "html": f"<select id=dateWeek-filter>{options}",
            }
            for n, (kind, options) in enumerate(index_pages)
        ]
        cache = documents.WeekCache(str(tmp_path / "cache"), at(hours=hours))
        result = refresh.refresh_rankings(
            store, create_table_df(spark, tables.RANKING_PAGES, rows), cache=cache
        )
        return {kind: weeks.source for kind, weeks in result.offers.items()}, sorted(
            week for _, week in result.failed
        )

    assert run_refresh(0, ("singles", "<option>w1"), *[("singles", "")] * 6) == (
        {"singles": "index"},
        ["w1"],
    )
    assert run_refresh(12, ("doubles", "<option>w2")) == (
        {"singles": "cache", "doubles": "index"},
        ["w1", "w2"],
    )
    newer_pages = [("singles", "<option>w3"), ("doubles", "<option>w4")]
    assert run_refresh(13, *newer_pages) == (
        {"singles": "index", "doubles": "cache"},
        ["w2", "w3"],
    )


def test_duplicate_players_are_merged_unless_in_same_ranking_list(
    spark, store, tmp_path
):
    player_rows = [
        ("a", "Tor Bavund", "x"),
        ("b", "Tor Bavunde", None),
        ("c", "Tor Bavundeen", "y"),
        ("d", "Al", None),
    ]
    player_rows += [("e", "Al", None), ("f", "Someone Else", None)]
    players = [
        dict(zip(("player_id", "player_name", "coach"), row), birthdate="2000/01/01")
        for row in player_rows
    ]
    rankings = [("a", "w1"), ("b", "w2"), ("b", "w3"), ("d", "w1"), ("e", "w1")]
    tournament = {
        "season": 2024,
        "tournament_type": "ch",
        "singles_winner_id": "a",
        "doubles_winner_ids": " c ,d,",
    }
    write_table(tmp_path, PLAYERS, players)
    write_table(
        tmp_path,
        RANKINGS,
        [
            dict(zip(RANKINGS.key, ("singles", week, player)))
            for player, week in rankings
        ],
    )
    write_table(tmp_path, TOURNAMENTS, [tournament])

    merge_plan_df = repairs.merge_duplicate_players(store.adopt(str(tmp_path)))

    actions = [row.merge_action for row in sorted(merge_plan_df.collect())]
    assert actions == ["merged", "survivor", "merged", "conflict", "conflict", "kept"]
    assert dict(store.read(repairs.MERGED_IDS).collect()) == {"a": "b", "c": "b"}
    assert dict(store.read(PLAYERS).select("player_id", "coach").collect()) == {
        "b": "x"
    } | dict.fromkeys("def")
    assert sorted(row.player_id for row in store.read(RANKINGS).collect()) == list(
        "bbbde"
    )
    assert store.read(TOURNAMENTS).select(
        "singles_winner_id", "doubles_winner_ids"
    ).collect() == [("b", "b,d,")]


def test_second_tournament_refresh_skips_completed_units(spark, store, folders):
    pages_df = tables.ARCHIVE_PAGES.load(spark, folders["odd"])
    first, second = (
        refresh.refresh_tournaments(store, pages_df, SeasonRange(2015, 2025), 2025)
        for _ in range(2)
    )
    assert first.units_skipped == 0 < second.units_skipped
    assert (2015, "gs") in first.failed
    assert_same_rows(store.read(TOURNAMENTS), first.tournaments.drop("merge_action"))


def test_bio_refresh_skips_player_in_cooldown(spark, store):
    with store.transaction() as transaction:
        transaction.overwrite(
            PLAYERS,
            create_table_df(
                spark,
                PLAYERS,
                [{"player_id": "a"}, {"player_id": "b", "country": "Here"}],
            ),
        )
    html = "<div class=pd_content><li><span>Country</span><span>There</span><li><span>Height</span><span>(180cm)"
    pages_df = create_table_df(
        spark,
        tables.BIO_PAGES,
        [{"page_id": 1, "player_id": "b", "fetched_at": at(), "html": html}],
    )
    assert [
        refresh.refresh_player_bios(store, pages_df, 1, at(days=day)).players_updated
        for day in (0, 1)
    ] == [0, 1]
    assert sorted(
        map(
            tuple,
            store.read(PLAYERS)
            .select("scrape_attempted_at", "country", "height_cm")
            .collect(),
        )
    ) == [
        ("2025-06-01T00:00:00", None, None),
        ("2025-06-02T00:00:00", "Here", 180),
    ]


def test_applying_feeds_is_idempotent(spark, store, folders):
    store.adopt(folders["odd"])
    for _ in range(2):
        rankings_result = feeds.upsert_rankings(
            store, tables.RANKING_FEED.load(spark, folders["odd"])
        )
        tournaments_df = feeds.upsert_tournaments(
            store, tables.EVENT_FEED.load(spark, folders["odd"])
        )
        players_df = feeds.apply_bio_updates(
            store, tables.BIO_FEED.load(spark, folders["odd"])
        )
    assert (
        rankings_result.weeks == 8
        and rankings_result.lists.filter("inserted + updated > 0").isEmpty()
    )
    assert tournaments_df.filter("merge_action IN ('inserted', 'updated')").isEmpty()
    assert players_df.filter("fields_filled > 0").isEmpty()
    assert_same_rows(
        store.read(RANKINGS),
        brute_force.run_equivalent_sql(folders["odd"], "stream_ranking_ingest"),
    )


def test_week_cache_expires_and_ignores_malformed_json(spark, tmp_path):
    def read_cached_weeks(age: timedelta) -> list[str]:
        return [
            row.week_date
            for row in documents.read_week_cache(
                spark, str(tmp_path), at() + age
            ).collect()
        ]

    assert read_cached_weeks(timedelta(0)) == []
    documents.write_week_cache(
        create_inferred_df(
            spark, "ranking_type fetched_at weeks", [("singles", at(), ["b", "a"])]
        ),
        str(tmp_path),
    )
    (cache_file,) = get_current_version_path(spark, tmp_path).rglob("*.json")
    assert json.loads(cache_file.read_text()) == {
        "ranking_type": "singles",
        "fetched_at": at().timestamp(),
        "dates": ["b", "a"],
    }
    # Add a deliberately truncated JSON file.
    cache_file.with_name("broken.json").write_text(cache_file.read_text()[:-3])
    assert read_cached_weeks(timedelta(hours=12)) == ["b", "a"]
    assert read_cached_weeks(timedelta(hours=12, microseconds=1)) == []


def test_export_round_trips_and_replaces_previous_version(spark, folders, tmp_path):
    for name in ("sample", "odd"):
        listings.export_histories_json(spark, folders[name], str(tmp_path))
    lines = [
        line
        for path in get_current_version_path(spark, tmp_path).glob(
            "ranking_type=*/*.txt"
        )
        for line in path.read_bytes().splitlines()
    ]
    rows_with_id = [
        row
        for row in read_table(folders["odd"], RANKINGS)
        if row["player_id"] is not None
    ]
    assert_same_rows([row for line in lines for row in json.loads(line)], rows_with_id)


def test_interrupted_publish_keeps_previous_version(spark, tmp_path, monkeypatch):
    documents.publish_parquet(spark.range(1), str(tmp_path))
    previous_path = get_current_version_path(spark, tmp_path)
    original_write_text = Folder.write_text

    def fail_after_partial_write(folder, name, text):
        original_write_text(folder, name, text[:5])
        raise InterruptedError

    monkeypatch.setattr(Folder, "write_text", fail_after_partial_write)
    with pytest.raises(InterruptedError):
        documents.publish_parquet(spark.range(2), str(tmp_path))
    assert get_current_version_path(spark, tmp_path) == previous_path


def test_report_lists_every_file_and_scans_rankings_once(spark, tmp_path, monkeypatch):
    write_table(tmp_path, PLAYERS, [])
    content = Path(PLAYERS.path_in(tmp_path)).read_bytes()
    data_dir = tmp_path / "stored"
    (data_dir / PLAYERS.file_name).mkdir(parents=True)
    for file_index in range(1001):
        (data_dir / PLAYERS.file_name / f"piece-{file_index}.parquet").write_bytes(
            content
        )
    write_table(data_dir, RANKINGS, [{"ranking_type": "singles", "week_date": "w1"}])
    scans, df_class = [], type(spark.range(0))
    for name, action in (
        ("checkpoint", df_class.checkpoint),
        ("toArrow", df_class.toArrow),
    ):

        def record_scans(df, action=action):
            scans.extend(
                re.findall(
                    r"FileScan parquet \[[^\]]*ranking_type", get_physical_plan(df)
                )
            )
            return action(df)

        monkeypatch.setattr(df_class, name, record_scans)

    reports.write_profile_report(
        Snapshot.of_folder(spark, str(data_dir)), str(tmp_path / "report.txt"), AS_OF
    )

    report = " ".join((tmp_path / "report.txt").read_text().split())
    assert (
        report.count("/piece-") == 1001
        and "players 1,001" in report
        and "rankings.parquet" in report
    )
    assert len(scans) == 1


def test_reports_flag_missing_and_empty_tables_without_failing(spark, tmp_path):
    write_table(
        tmp_path,
        PLAYERS,
        [
            {"player_id": str(n), "country": "Kethmark", "height_cm": 180}
            for n in range(1200)
        ],
    )
    write_table(tmp_path, TOURNAMENTS, [])
    snapshot = Snapshot.of_folder(spark, str(tmp_path))

    reports.write_summary(snapshot, str(tmp_path / "summary.json"), AS_OF)
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (
        summary["absent"] == ["rankings_singles", "rankings_doubles"]
        and summary["rankings_singles"] is None
    )
    assert (
        summary["players"]["missing_bio"],
        summary["players"]["missing_birthdate"],
    ) == (0, 1200)
    assert (summary["players"]["bio_pct"], summary["tournaments"]["row_count"]) == (
        100,
        0,
    )

    reports.write_profile_report(snapshot, str(tmp_path / "report.txt"), AS_OF)
    report = " ".join((tmp_path / "report.txt").read_text().split())
    for expected in (
        "rankings_singles is absent",
        "tournaments is empty",
        "Kethmark 1,200",
        "players.parquet",
    ):
        assert expected in report


@pytest.fixture
def command(spark, store, capsys):
    """Provide a CLI runner for the test store that returns the exit code and last output line parsed as JSON."""

    def run_command(*args: str) -> tuple[int, dict]:
        exit_code = main(
            [*args] if args[0] == "query" else [*args, "--store", store.root], spark
        )
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_cli_builds_and_queries_store(spark, command, store, folders, tmp_path):
    data_args = ("--data", folders["odd"])
    assert command("publish", *data_args, "--buckets", "1") == (
        0,
        {"ok": True, "result": {}},
    )
    exit_code, output = command(
        "refresh", "rankings", '{"ranking_type": "singles", "max_weeks": 2}', *data_args
    )
    assert (exit_code, output["result"]["weeks_scraped"]) == (0, 2)
    assert command("stream", "bios", *data_args)[0] == 0
    assert (
        command("audit", "--out", str(tmp_path / "audit"))[1]["result"][
            "ranking_bad_date"
        ]
        > 0
    )
    _, output = command(
        "query",
        "truncated_lists",
        "--data",
        store.root,
        "--out",
        str(tmp_path / "lists"),
    )
    assert (
        spark.read.parquet(output["result"]["written"]).count()
        == len(brute_force.run_equivalent_sql(folders["odd"], "truncated_lists")) + 2
    )


def test_cli_maintenance_and_reporting_commands(
    spark, command, store, folders, tmp_path
):
    data_args = ("--data", folders["odd"])
    now_args = ("--now", AS_OF.isoformat())
    store.adopt(folders["odd"])
    site_args = ("--site", "https://tour.example/en/", "--since", "2015")
    _, output = command(
        "worklist", *data_args, *now_args, *site_args, "--out", str(tmp_path / "work")
    )
    assert_same_rows(
        spark.read.parquet(output["result"]["written"]),
        brute_force.fetch_worklist(folders["odd"]),
    )

    assert command("upsert", "bios", *data_args)[0] == 0
    updated_players = collect_rows(store.read(PLAYERS))
    previous_folders = store.snapshot().folders(PLAYERS)
    assert command("compact", "--buckets", "1")[1]["result"][
        "unused_folders"
    ] == sorted(previous_folders)
    assert_same_rows(store.read(PLAYERS), updated_players)
    assert command("refetch", *data_args)[1]["result"]["lists_reloaded"] > 0
    assert command("merge-players")[1]["result"]["kept"] > 0
    for name in ("summary", "report", "export"):
        assert (
            command(name, "--out", str(tmp_path / name))[0] == 0
            and (tmp_path / name).exists()
        )


def test_query_accepts_cli_parameters(spark, command, folders, tmp_path):
    params = ("--params", '{"ranking_types": ["doubles"], "limit": 3}')
    _, output = command(
        "query",
        "latest_standings",
        "--data",
        folders["odd"],
        *params,
        "--out",
        str(tmp_path / "top"),
    )
    top_df = spark.read.parquet(output["result"]["written"]).select(
        "ranking_type", "place"
    )
    assert sorted(top_df.collect()) == [("doubles", 1), ("doubles", 2), ("doubles", 3)]


@pytest.mark.parametrize(
    ("job_type", "params", "reason"),
    [
        ("matches", "{}", "unknown_type"),
        ("players", "[1]", "bad_json"),
        ("players", '{"num_players": 0}', "bad_limit"),
    ],
)
def test_invalid_request_fails_fast(command, tmp_path, job_type, params, reason):
    exit_code, output = command("refresh", job_type, params, "--data", str(tmp_path))
    assert exit_code == 1 and not output["ok"] and output["error"].startswith(reason)
    assert not list(tmp_path.iterdir())


def test_job_with_zero_wait_fails_on_locked_store(command, store, folders):
    with store.locked():
        exit_code, output = command(
            "refresh",
            "players",
            '{"num_players": 1}',
            "--data",
            folders["odd"],
            "--wait",
            "0",
        )
    assert exit_code == 1 and "another job" in output["error"]


def test_each_refresh_chunk_pushes_down_its_week_filter(
    spark, store, folders, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    original_append = Transaction.append
    pushed_filters = []

    def record_pushed_filters(transaction, table, df):
        pushed_filters.append(
            get_physical_plan(df)
            .partition("PushedFilters")[2]
            .partition("ReadSchema")[0]
        )
        original_append(transaction, table, df)

    monkeypatch.setattr(Transaction, "append", record_pushed_filters)
    pages_df = tables.RANKING_PAGES.load(spark, folders["sample"])
    result = refresh.refresh_rankings(
        store, pages_df, ["singles"], max_weeks=3, chunk_weeks=1
    )
    weeks = sorted((week for _, week in result.loaded), reverse=True)
    assert len(weeks) > 1 and all(
        week in filters for week, filters in zip(weeks, pushed_filters, strict=True)
    )

"""Command-line interface. Every command ends by printing one JSON line with `ok` and a result or an error."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tourledger.analytics.careers import history_documents
from tourledger.domain import FIRST_SEASON
from tourledger.functions.dates import to_utc
from tourledger.ingest.worklists import SeasonRange
from tourledger.jobs import feeds, publish, refresh, repairs, reports
from tourledger.jobs.runner import run_and_report, run_job
from tourledger.plans.catalog import discover_queries
from tourledger.session import build_session
from tourledger.sources import tables
from tourledger.sources.documents import (
    current_edition,
    publish_parquet,
    write_history_export,
)
from tourledger.sources.store import LOCK_TIMEOUT_SECONDS, Store
from tourledger.streaming import feeds as feed_streams
from tourledger.streaming import job_logs, markers, traffic
from tourledger.streaming.runtime import read_file_stream

Arguments = argparse.Namespace

# Map each batch feed and stream to its job and the tables that define its input schemas.
_UPSERTS = {
    "rankings": (feeds.upsert_rankings, tables.RANKING_FEED),
    "tournaments": (feeds.upsert_tournaments, tables.EVENT_FEED),
    "bios": (feeds.apply_bio_updates, tables.BIO_FEED),
}
_STREAMS = {
    "rankings": (feed_streams.ingest_rankings, [tables.RANKING_FEED]),
    "tournaments": (feed_streams.ingest_tournaments, [tables.EVENT_FEED]),
    "players": (feed_streams.register_ranked_players, [tables.RANKING_FEED]),
    "bios": (feed_streams.update_bios, [tables.BIO_FEED]),
    "title-markers": (markers.mark_titles, [tables.EVENT_FEED, tables.RANKING_FEED]),
    "admin-throttle": (traffic.throttle_admin_requests, [tables.WEB_REQUESTS]),
    "chart-views": (traffic.count_chart_views, [tables.WEB_REQUESTS]),
    "visitor-sessions": (traffic.group_visitor_sessions, [tables.WEB_REQUESTS]),
    "job-outcomes": (job_logs.follow_jobs, [tables.JOB_RUNS, tables.JOB_LINES]),
}


def _run_refresh(store: Store, args: Arguments) -> dict:
    """Load missing data into the store from fetched pages."""
    return run_job(
        store, args.data, args.job_type, args.params_json, args.now, args.week_cache
    )


def _run_refetch(store: Store, args: Arguments) -> dict:
    """Reload ranking lists that appear truncated from refetched pages."""
    result = repairs.refetch_truncated_lists(
        store, tables.REFETCH_PAGES.load(store.spark, args.data)
    )
    return {
        "lists_reloaded": len(result.reloaded),
        "failed_lists": sorted(result.failed),
    }


def _run_merge_players(store: Store, _args: Arguments) -> dict:
    """Merge duplicate players registered under multiple ids, and count players by merge action."""
    return dict(
        repairs.merge_duplicate_players(store).groupBy("merge_action").count().collect()
    )


def _run_publish(store: Store, args: Arguments) -> None:
    """Overwrite the store's rankings, players and tournaments with the tables in a directory."""
    publish.publish(
        store, *(table.load(store.spark, args.data) for table in tables.STORED_TABLES)
    )


def _run_upsert(store: Store, args: Arguments) -> None:
    """Upsert one batch of a feed."""
    job, table = _UPSERTS[args.feed]
    job(store, table.load(store.spark, args.data))


def _run_stream(store: Store, args: Arguments) -> None:
    """Incrementally update a table from the files that land in the DATA/TABLE.parquet directories."""
    start, inputs = _STREAMS[args.name]
    streams = (
        read_file_stream(
            store.spark, table, table.path_in(args.data), args.files_per_batch
        )
        for table in inputs
    )
    start(*streams, store, every=args.every).awaitTermination()


def _run_worklist(store: Store, args: Arguments) -> dict:
    """Write the URLs of all pages required for a full refresh."""
    seasons = SeasonRange(args.since, to_utc(args.now).year)
    refresh.write_fetch_worklist(
        store.snapshot(), args.data, seasons, args.site, args.now, args.out
    )
    return {"written": current_edition(store.spark, args.out)}


def _run_compact(store: Store, _args: Arguments) -> dict:
    """Compact the store's tables to one directory per partition, and list the directories left unused."""
    extra_tables = (
        *markers.TABLES,
        *traffic.TABLES,
        *job_logs.TABLES,
        repairs.MERGED_IDS,
    )
    publish.compact(store, extra_tables)
    unused_paths = [
        path
        for table in (*tables.STORED_TABLES, *extra_tables)
        for path in store.unused_folders(table)
    ]
    return {"unused_folders": unused_paths}


def _run_summary(store: Store, args: Arguments) -> None:
    """Write each dataset's size, coverage and freshness as one JSON document."""
    reports.write_summary(store.snapshot(), args.out, args.now)


def _run_report(store: Store, args: Arguments) -> None:
    """Write the full data profiling report as one text file."""
    reports.write_profile_report(store.snapshot(), args.out, args.now)


def _run_audit(store: Store, args: Arguments) -> dict:
    """Write the keys of rows that fail integrity checks, and count violations by rule."""
    return {
        row.rule_name: row.bad_rows
        for row in reports.audit_integrity(store.snapshot(), args.out).collect()
    }


def _run_export(store: Store, args: Arguments) -> dict:
    """Export every player's history as JSON Lines."""
    write_history_export(history_documents(store.read(tables.RANKINGS)), args.out)
    return {"written": current_edition(store.spark, args.out)}


def _run_query(spark: SparkSession, args: Arguments) -> dict | None:
    """Run a predefined query on a directory of tables or a store; write the result, or show its first rows."""
    query = discover_queries()[args.name]
    now_kwargs = (
        {"now": args.now} if "now" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, args.data, **now_kwargs, **args.params)
    if not args.out:
        result_df.show(truncate=False)
        return None
    publish_parquet(result_df, args.out)
    return {"written": current_edition(spark, args.out)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tourledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = {
        "store": {"required": True, "help": "the store's folder"},
        "data": {
            "required": True,
            "help": "the folder of input tables, each named TABLE.parquet",
        },
        "out": {"required": True, "help": "where to write"},
        "wait": {
            "type": float,
            "default": LOCK_TIMEOUT_SECONDS,
            "help": "seconds to wait for another writer",
        },
        "buckets": {
            "type": int,
            "help": "hash buckets per table; by default as many as the store has",
        },
        "now": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "the run time, in UTC",
        },
    }

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, wait=0, buckets=None)
        for option in option_names:
            subparser.add_argument(f"--{option}", **options[option])
        return subparser

    refresh_parser = add_command(
        "refresh", _run_refresh, "store", "data", "wait", "now"
    )
    refresh_parser.add_argument("job_type", help="rankings, tournaments or players")
    refresh_parser.add_argument(
        "params_json", help="the job's parameters as a JSON object"
    )
    refresh_parser.add_argument(
        "--week-cache",
        help="a folder in which to keep the published weeks between runs",
    )
    add_command("refetch", _run_refetch, "store", "data", "wait")
    add_command("merge-players", _run_merge_players, "store", "wait")
    worklist_parser = add_command(
        "worklist", _run_worklist, "store", "data", "out", "now"
    )
    worklist_parser.add_argument(
        "--site", required=True, help="what every address begins with"
    )
    worklist_parser.add_argument(
        "--since",
        type=int,
        default=FIRST_SEASON,
        help="the first season of tournaments",
    )
    add_command("publish", _run_publish, "store", "data", "wait", "buckets")
    add_command("upsert", _run_upsert, "store", "data", "wait").add_argument(
        "feed", choices=_UPSERTS
    )
    stream_parser = add_command("stream", _run_stream, "store", "data", "wait")
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running and look for files this often, e.g. '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )
    add_command("compact", _run_compact, "store", "wait", "buckets")
    add_command("summary", _run_summary, "store", "out", "now")
    add_command("report", _run_report, "store", "out", "now")
    add_command("audit", _run_audit, "store", "out")
    add_command("export", _run_export, "store", "out")
    query_parser = add_command("query", _run_query, "data", "now")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--params",
        type=json.loads,
        default={},
        help="further arguments as a JSON object",
    )
    query_parser.add_argument("--out", help="where to write the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s:%(name)s:%(message)s")
    logging.getLogger("tourledger").setLevel(logging.INFO)

    def run_command() -> dict:
        session = spark or build_session()
        return (
            args.run(
                (
                    Store(session, args.store, args.wait, args.buckets)
                    if "store" in args
                    else session
                ),
                args,
            )
            or {}
        )

    report = run_and_report(run_command)
    print(json.dumps(report), flush=True)
    return 0 if report["ok"] else 1

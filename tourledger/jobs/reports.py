"""Operational reports. Only small, final aggregates are collected to the driver."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.analytics import profile
from tourledger.analytics.quality import count_violations, find_integrity_violations
from tourledger.functions.dates import to_utc
from tourledger.functions.numbers import size_text
from tourledger.jobs.publish import find_missing_datasets, data_files
from tourledger.scratch import checkpoint
from tourledger.session import run_concurrently
from tourledger.sources.documents import publish_parquet
from tourledger.sources.files import write_text
from tourledger.sources.store import Snapshot
from tourledger.sources.tables import STORED_TABLES


def write_summary(snapshot: Snapshot, path: str, now: datetime) -> DataFrame:
    """Write the store's summary as one JSON document, with null for missing datasets, and return its rows."""
    rankings, players, tournaments = map(snapshot.read, STORED_TABLES)
    facets = profile.ranking_facets(rankings, profile.SUMMARY_FACETS)
    summary = profile.data_summary(
        facets, players, tournaments, to_utc(now).date()
    ).toArrow()
    missing_datasets = find_missing_datasets(snapshot)
    document = {
        "store": snapshot.root,
        "timestamp": to_utc(now).isoformat(),
        "absent": missing_datasets,
    }
    for row in summary.to_pylist():
        name = row.pop("dataset")
        document[name] = (
            None
            if name in missing_datasets
            else {key: value for key, value in row.items() if value is not None}
        )
    if players := document["players"]:
        players |= {
            f"missing_{field}": players["row_count"] - players[f"with_{field}"]
            for field in ("bio", "birthdate")
        }
    write_text(snapshot.spark, path, json.dumps(document, indent=2) + "\n")
    return snapshot.spark.createDataFrame(summary)


def _format_cell(column: str, value) -> str:
    match value:
        case None:
            return "-"
        case int():
            return f"{value}" if column.endswith("_value") else f"{value:,}"
        case float():
            return f"{value:.1f}"
        case datetime():
            return f"{to_utc(value):%Y-%m-%d %H:%M:%S}"
    return str(value)


def _render_section(title: str, table: pa.Table, sideways: bool) -> str:
    """Render a section as an aligned text table. Set `sideways` to transpose a wide table to one line per column."""
    columns = [
        [name, *(_format_cell(name, value) for value in values)]
        for name, values in table.to_pydict().items()
    ]
    aligners = [
        str.ljust if pa.types.is_string(dtype) else str.rjust
        for dtype in table.schema.types
    ]
    if sideways:
        columns, aligners = list(zip(*columns)), repeat(str.ljust)
    padded = (
        [align(cell, max(map(len, cells))) for cell in cells]
        for cells, align in zip(columns, aligners)
    )
    lines = (
        ["  ".join(cells).rstrip() for cells in zip(*padded)]
        if table.num_rows
        else ["(no rows)"]
    )
    return "\n".join([title, "-" * len(title), *lines])


def _section_builders(
    snapshot: Snapshot, now: datetime
) -> dict[str, Callable[[], pa.Table]]:
    """Map each section title to a callable that builds its sorted table. All sections share one rankings scan."""
    rankings, players, tournaments = map(snapshot.read, STORED_TABLES)
    facets = checkpoint(profile.ranking_facets(rankings, profile.ALL_FACETS))
    peak_points = facets.select(
        "ranking_type", "player_id", F.col("peak").alias("points")
    )
    tables = (facets, players, tournaments)
    files = data_files(snapshot)
    disk_usage_aggs = (
        F.count("*").alias("files"),
        size_text(F.sum("size_bytes")).alias("size"),
    )
    file_columns = (
        "dataset",
        size_text("size_bytes").alias("size"),
        "modified_at",
        "path",
    )

    def make_builder(
        build_df: Callable[[], DataFrame], *order_by: str
    ) -> Callable[[], pa.Table]:
        return (
            lambda: build_df()
            .toArrow()
            .sort_by([(name, "ascending") for name in order_by])
        )

    return {
        "Datasets": make_builder(
            partial(profile.data_summary, *tables, to_utc(now).date()), "dataset"
        ),
        "Numeric columns": make_builder(
            partial(profile.numeric_profile, *tables), "dataset", "column_name"
        ),
        "Completeness": make_builder(
            partial(profile.column_completeness, *tables), "dataset", "column_name"
        ),
        "Categories": make_builder(
            partial(profile.category_counts, players, tournaments),
            "breakdown",
            "category",
        ),
        "Highest points": make_builder(
            partial(profile.top_players_by_points, peak_points), "ranking_type", "place"
        ),
        "Top countries": make_builder(
            partial(profile.top_countries, players, tournaments), "dataset", "place"
        ),
        "Most singles titles": make_builder(
            partial(profile.top_title_winners, tournaments), "place"
        ),
        "Disk use": make_builder(
            partial(files.groupBy("dataset").agg, *disk_usage_aggs), "dataset"
        ),
        "Data files": make_builder(
            partial(files.select, *file_columns), "dataset", "path"
        ),
    }


def write_profile_report(snapshot: Snapshot, path: str, now: datetime) -> DataFrame:
    """Write the full data profile as one text file, and return its numeric section.

    Sections are never truncated. The last lists every data file, which is no more than Spark already
    holds in memory to plan a scan.
    """
    builders = _section_builders(snapshot, now)
    tables = dict(
        zip(builders, run_concurrently(snapshot.spark, list(builders.values())))
    )

    missing_datasets = find_missing_datasets(snapshot)
    parts = [f"Profile of {snapshot.root} at {to_utc(now):%Y-%m-%d %H:%M} UTC"]
    for row in tables["Datasets"].to_pylist():
        if not row["row_count"]:
            parts.append(
                f"Note: {row['dataset']} is {'absent' if row['dataset'] in missing_datasets else 'empty'}."
            )
    parts += [
        _render_section(title, table, sideways=title == "Datasets")
        for title, table in tables.items()
    ]
    write_text(snapshot.spark, path, "\n\n".join(parts) + "\n")
    return snapshot.spark.createDataFrame(tables["Numeric columns"])


def audit_integrity(snapshot: Snapshot, violations_path: str) -> DataFrame:
    """Write the row key and rule of every integrity violation, and return the counts per rule."""
    tables = [snapshot.read(table) for table in STORED_TABLES]
    return count_violations(
        publish_parquet(find_integrity_violations(*tables), violations_path), *tables
    )

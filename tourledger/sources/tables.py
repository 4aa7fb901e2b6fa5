"""Table definitions, and helpers for reading Parquet with their schemas."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourledger.domain import BIO_FIELDS, NAME_FIELDS, RANKING_TYPES


@dataclass(frozen=True)
class PartitionLayout:
    """How a store partitions a table: by low-cardinality SQL expressions, then by a hash `bucket`.

    Updates rewrite whole partitions, and bucketing keeps those small even in a hot week. The expressions
    must be non-null and stable for a given row key. Files are sorted by `sort_by`, so that filters on
    those columns can skip data using Parquet statistics. `period` is a key column whose cardinality is
    bounded by the calendar; incoming rows are compared only with stored rows from the same periods.
    """

    bucket_by: str
    split_by: dict[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    period: str | None = None

    @property
    def names(self) -> list[str]:
        """The names of the partition columns."""
        return [*self.split_by, "bucket"]

    @property
    def pattern(self) -> str:
        """A glob pattern that matches the partition folders."""
        return "/".join(f"{name}=*" for name in self.names)

    def partition_columns(self, buckets: int) -> dict[str, Column]:
        """Return the expressions that derive the partition columns from the data columns."""
        expressions = self.split_by | {
            "bucket": f"pmod(xxhash64({self.bucket_by}), {buckets})"
        }
        return {name: F.expr(expression) for name, expression in expressions.items()}


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    `key` uniquely identifies a row, using null-safe equality. Tables persisted in a store have a `layout`.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    layout: PartitionLayout | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, columns: dict[str, str]) -> Table:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns=self.columns | columns)

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or folder in an unversioned folder of tables."""
        return f"{self.name}.parquet"

    def path_in(self, folder: str) -> str:
        """Return the table's path in an unversioned folder of tables."""
        return f"{str(folder).rstrip('/')}/{self.file_name}"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema. `limit(0)` tells the optimizer that it is empty."""
        return spark.createDataFrame([], self.schema).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the declared schema by column name, adding missing columns as typed nulls and dropping extras."""
        dtypes = dict(df.dtypes)
        casts = {
            name: (F.col(name) if name in dtypes else F.lit(None)).cast(dtype)
            for name, dtype in self.columns.items()
            if dtypes.get(name) != dtype
        }
        return df.withColumns(casts).select(*self.columns)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files as one table, applying the declared schema at scan time regardless of each file's layout."""
        return spark.read.schema(self.schema).parquet(*paths)

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Load the table from an unversioned folder of tables."""
        return self.read(spark, self.path_in(folder))


# One row per player per weekly ranking list. Dates are strings as published and may be invalid.
RANKINGS = Table(
    "rankings",
    {
        "player_id": "string",
        "week_date": "string",
        "ranking_type": "string",
        "player_rank": "bigint",
        "points": "bigint",
        "points_move": "bigint",
        "tournaments_played": "bigint",
        "dropping": "bigint",
        "next_best": "bigint",
    },
    key=("ranking_type", "week_date", "player_id"),
    layout=PartitionLayout(
        bucket_by="player_id",
        split_by={
            "kind": f"if(ranking_type IN {RANKING_TYPES}, ranking_type, 'other')",
            "year": "coalesce(try_cast(left(week_date, 4) AS int), 0)",
        },
        sort_by=("week_date",),
        period="week_date",
    ),
)

# One row per player, with their bio. The slug is the name as it appears in page URLs.
PLAYERS = Table(
    "players",
    {
        "player_id": "string",
        "player_name": "string",
        "player_slug": "string",
        "birthdate": "string",
        "weight_kg": "bigint",
        "height_cm": "bigint",
        "turned_pro": "bigint",
        "country": "string",
        "birthplace": "string",
        "handedness": "string",
        "backhand": "string",
        "coach": "string",
        "scrape_attempted_at": "string",
    },
    key=("player_id",),
    layout=PartitionLayout(bucket_by="player_id", sort_by=("player_id",)),
)

# One row per completed event. Doubles winners are comma-separated.
TOURNAMENTS = Table(
    "tournaments",
    {
        "season": "bigint",
        "tournament_type": "string",
        "tournament_name": "string",
        "venue": "string",
        "country_code": "string",
        "start_date": "string",
        "end_date": "string",
        "singles_winner_id": "string",
        "singles_winner_name": "string",
        "doubles_winner_ids": "string",
        "doubles_winner_names": "string",
    },
    key=("season", "tournament_type", "tournament_name", "start_date"),
    layout=PartitionLayout(
        bucket_by="tournament_name, start_date",
        split_by={"year": "least(greatest(season, 0), 9999)"},
        sort_by=("tournament_type",),
    ),
)

STORED_TABLES = (RANKINGS, PLAYERS, TOURNAMENTS)


def _define_page_table(name: str, **extra_columns: str) -> Table:
    """Define a table with one row per fetch; `html` is null if the fetch failed."""
    fetch_columns = {"url": "string", "fetched_at": "timestamp", "html": "string"}
    return Table(
        name, {"page_id": "bigint"} | extra_columns | fetch_columns, key=("page_id",)
    )


# A ranking page with a null `week_date` is an index page, which lists the published weeks.
RANKING_PAGES = _define_page_table(
    "ranking_pages", ranking_type="string", week_date="string"
)
# Refetches of previously loaded ranking lists.
REFETCH_PAGES = replace(RANKING_PAGES, name="refetch_pages")
ARCHIVE_PAGES = _define_page_table(
    "archive_pages", season="bigint", tournament_type="string"
)
BIO_PAGES = _define_page_table("bio_pages", player_id="string")

# Feeds hold text already extracted from pages. Rows may arrive late or be redelivered as exact duplicates.
FEED_COLUMNS = {"fetched_at": "timestamp", "row_id": "bigint"}
# Ordering columns for feed rows about the same entity: the row that sorts last is the latest.
FEED_ORDER = tuple(FEED_COLUMNS)

RANKING_FEED = Table(
    "ranking_feed",
    {
        **FEED_COLUMNS,
        "ranking_type": "string",
        "week_date": "string",
        "rank_text": "string",
        "player_href": "string",
        "player_name": "string",
        "points_text": "string",
        "move_text": "string",
        "played_text": "string",
        "dropping_text": "string",
        "next_best_text": "string",
    },
    key=("row_id",),
)

EVENT_FEED = Table(
    "event_feed",
    {
        **FEED_COLUMNS,
        "season": "bigint",
        "tournament_type": "string",
        "tournament_name": "string",
        "venue": "string",
        "date_text": "string",
        "country_code": "string",
        "singles_name": "string",
        "singles_href": "string",
        "doubles_names": "array<string>",
        "doubles_hrefs": "array<string>",
    },
    key=("row_id",),
)

BIO_FEED = Table(
    "bio_feed",
    {
        **FEED_COLUMNS,
        "player_id": "string",
        "bio_items": "array<struct<item_label:string,item_text:string>>",
    },
    key=("row_id",),
)

# Writer-side schemas of the stored tables. Lineage columns record the fetch that each row or value came
# from, to distinguish late-arriving rows from newer ones. Data from other sources has null lineage.
RANKINGS_WITH_LINEAGE = RANKINGS.with_columns(FEED_COLUMNS)
TOURNAMENTS_WITH_LINEAGE = TOURNAMENTS.with_columns(FEED_COLUMNS)
PLAYERS_WITH_LINEAGE = PLAYERS.with_columns(
    {
        f"{field}_from": "struct<fetched_at:timestamp,row_id:bigint>"
        for field in (*NAME_FIELDS, *BIO_FIELDS, "scrape_attempted_at")
    }
)

WEB_REQUESTS = Table(
    "web_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "peer_ip": "string",
        "forwarded_for": "string",
        "url_path": "string",
        "query_string": "string",
    },
    key=("request_id",),
)

JOB_RUNS = Table(
    "job_runs",
    {
        "job_id": "bigint",
        "job_type": "string",
        "params_json": "string",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "exit_code": "bigint",
    },
    key=("job_id",),
)

JOB_LINES = Table(
    "job_lines",
    {
        "job_id": "bigint",
        "line_no": "bigint",
        "logged_at": "timestamp",
        "log_channel": "string",
        "line_text": "string",
    },
    key=("job_id", "line_no"),
)

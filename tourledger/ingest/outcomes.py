"""Classify fetch outcomes so that the fetcher knows which URLs to retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.ingest.normalize import classify_fetch_outcome, filter_known_bio_items
from tourledger.operators.joins import union_with_label, lookup
from tourledger.scratch import checkpoint
from tourledger.sources.pages import (
    ARCHIVE_PAGE,
    RANKING_PAGE,
    with_bio_items,
    with_parsed_items,
    with_offered_weeks,
)


def classify_page_fetches(
    ranking_pages: DataFrame, archive_pages: DataFrame, bio_pages: DataFrame
) -> DataFrame:
    """Classify each page as 'ok', 'empty' or 'failed', and set `needs_refetch` if its URL has no 'ok' fetch."""
    pages_by_kind = {
        "index": (with_offered_weeks(ranking_pages), "weeks"),
        "ranking": (
            with_parsed_items(
                ranking_pages.filter("week_date IS NOT NULL"), RANKING_PAGE
            ),
            "items",
        ),
        "archive": (with_parsed_items(archive_pages, ARCHIVE_PAGE), "items"),
        "bio": (with_bio_items(bio_pages), filter_known_bio_items()),
    }
    counts_by_kind = {
        kind: pages.select(
            "page_id", "url", F.array_size(items_col).cast("bigint").alias("found")
        )
        for kind, (pages, items_col) in pages_by_kind.items()
    }
    # The counts are used twice, and checkpointing them is much cheaper than reparsing the pages.
    item_counts = checkpoint(union_with_label("page_kind", counts_by_kind))
    item_count = F.col("found")
    url_status = item_counts.groupBy("page_kind", "url").agg(
        (F.count_if(item_count > 0) == 0).alias("needs_refetch")
    )
    return lookup(item_counts, url_status, ["page_kind", "url"]).select(
        "page_kind",
        "page_id",
        "url",
        F.zeroifnull(item_count).alias("item_count"),
        classify_fetch_outcome(item_count).alias("outcome"),
        "needs_refetch",
    )

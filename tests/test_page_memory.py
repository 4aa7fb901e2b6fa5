"""Tests that worker memory does not grow with the number of pages per task, using synthetic pages."""

import tracemalloc
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import functions as F

from tourledger.sources import pages
from tourledger.sources.markup import parse_html

PAGE_COUNT, PAGE_BYTES = 1500, 20_000


def measure_peak_memory_ratio(
    spark,
    page_spec: pages.PageSpec,
    markup: str,
    page_count: int = PAGE_COUNT,
    page_bytes: int = PAGE_BYTES,
) -> float:
    """Return a worker's peak allocation while parsing items, as a fraction of its task's total page bytes."""
    field = page_spec.item_type.names[0]

    def measure_allocation(item) -> dict:
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        allocated_bytes = (
            tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes()
        )
        if item.text == str(page_count - 1):
            tracemalloc.stop()
        return {field: str(allocated_bytes)}

    html = F.concat(
        F.lit(f"<!--{'x' * page_bytes}-->{markup}"), F.col("id").cast("string")
    )
    pages_df = spark.range(page_count, numPartitions=1).select(
        F.lit(0).alias("page_id"), html.alias("html")
    )
    parsed_df = pages.with_parsed_items(
        pages_df, replace(page_spec, read_item=measure_allocation)
    )
    allocated_bytes = [int(page.items[0][field]) for page in parsed_df.collect()]
    assert len(allocated_bytes) == page_count
    return max(allocated_bytes) / (page_count * page_bytes)


def test_archive_pages_are_parsed_in_small_batches(spark):
    assert (
        measure_peak_memory_ratio(spark, pages.ARCHIVE_PAGE, "<ul class=events><li>")
        < 0.5
    )


def test_index_and_bio_pages_are_parsed_in_small_batches(spark):
    assert (
        measure_peak_memory_ratio(
            spark, pages.INDEX_PAGE, "<select id=dateWeek-filter><option>"
        )
        < 0.5
    )
    assert (
        measure_peak_memory_ratio(spark, pages.BIO_PAGE, "<div class=pd_content><li>")
        < 0.5
    )


def test_ranking_pages_are_parsed_in_small_batches(spark):
    assert (
        measure_peak_memory_ratio(
            spark,
            pages.RANKING_PAGE,
            "<table class=desktop-table><tr class=lower-row><td>",
        )
        < 0.5
    )


def test_partition_with_few_large_pages_is_not_fully_loaded_into_memory(spark):
    markup = "<table class=desktop-table><tr class=lower-row><td>"
    assert (
        measure_peak_memory_ratio(
            spark, pages.RANKING_PAGE, markup, page_count=200, page_bytes=500_000
        )
        < 0.3
    )


def test_long_truncated_tag_uses_bounded_memory():
    html = "<i>kept</i>" + "<a " * 100_000
    tracemalloc.start()
    try:
        assert parse_html(html).text == "kept"
        assert tracemalloc.get_traced_memory()[1] < 10 * len(html)
    finally:
        tracemalloc.stop()

"""Parse fetched HTML pages into rows.

Each page is parsed once, in the task that scans it, into an array of raw items. Trimming, filtering
and casting are done with column expressions on those items. A missing, blocked or malformed page
yields no items.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tourledger.functions.columns import to_one_based
from tourledger.functions.text import SPACE, blank_to_null, first_match, trimmed
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.sources.markup import Element, Selector, parse_html, compile_selector

# CSS selectors for the tour's pages.
_WEEK_OPTION = compile_selector("select#dateWeek-filter option")
_RANKING_ROW = compile_selector("table.desktop-table tbody tr.lower-row")
_PLAYER_LINK = compile_selector(".player a")
_RANKING_CELLS = {
    "rank_text": compile_selector(".rank"),
    "player_name": compile_selector(".player a span"),
    "points_text": compile_selector(".points"),
    "move_text": compile_selector(".pointsMove"),
    "played_text": compile_selector(".tourns"),
    "dropping_text": compile_selector(".drop"),
    "next_best_text": compile_selector(".best"),
}
_EVENT = compile_selector("ul.events li")
_EVENT_INFO = compile_selector(".tournament-info")
_EVENT_FIELDS = {
    "tournament_name": compile_selector(".name"),
    "venue": compile_selector(".venue"),
    "date_text": compile_selector(".Date"),
}
_EVENT_FLAG = compile_selector("svg.tour-flag use")
_WINNER_BLOCK = compile_selector(".cta-holder dl.winner")
_WINNER_LABEL = compile_selector("dt")
_LINK = compile_selector("a")
_BIO_PANEL = compile_selector("div.pd_content")
_BIO_ITEM = compile_selector("div.pd_content li")
_SPAN = compile_selector("span")


@dataclass(frozen=True)
class PageSpec:
    """Parsing rules for one page type. A page with no match for `landmark` is treated as a failed fetch."""

    landmark: Selector
    item: Selector
    read_item: Callable[[Element], dict | None]
    item_type: StructType


def _parse_week_option(option: Element) -> dict:
    value = option.attribute("value")
    text = option.text
    return {"value": text.strip() if value is None else value, "text": text}


def _parse_ranking_row(row: Element) -> dict:
    cells = {name: row.text_of(selector) for name, selector in _RANKING_CELLS.items()}
    return cells | {"player_href": row.href_of(_PLAYER_LINK)}


def _parse_event(event: Element) -> dict | None:
    info = event.first(_EVENT_INFO)
    if not info:
        return None
    winners = [
        {
            "label": block.text_of(_WINNER_LABEL),
            "links": [
                {"text": link.text, "href": link.attribute("href")}
                for link in block.select(_LINK)
            ],
        }
        for block in event.select(_WINNER_BLOCK)
    ]
    fields = {name: info.text_of(selector) for name, selector in _EVENT_FIELDS.items()}
    return fields | {"flag_href": info.href_of(_EVENT_FLAG), "winners": winners}


def _parse_bio_item(item: Element) -> dict | None:
    spans = item.children(_SPAN)
    return {"label": spans[0].text, "text": spans[1].text} if len(spans) >= 2 else None


def _build_struct_type(*string_fields: str, **nested_fields: DataType) -> StructType:
    fields = dict.fromkeys(string_fields, StringType()) | nested_fields
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_WINNERS_TYPE = ArrayType(
    _build_struct_type("label", links=ArrayType(_build_struct_type("text", "href")))
)

INDEX_PAGE = PageSpec(
    _WEEK_OPTION, _WEEK_OPTION, _parse_week_option, _build_struct_type("value", "text")
)
RANKING_PAGE = PageSpec(
    _RANKING_ROW,
    _RANKING_ROW,
    _parse_ranking_row,
    _build_struct_type(*_RANKING_CELLS, "player_href"),
)
ARCHIVE_PAGE = PageSpec(
    _EVENT,
    _EVENT,
    _parse_event,
    _build_struct_type(*_EVENT_FIELDS, "flag_href", winners=_WINNERS_TYPE),
)
BIO_PAGE = PageSpec(
    _BIO_PANEL, _BIO_ITEM, _parse_bio_item, _build_struct_type("label", "text")
)


def with_parsed_items(pages: DataFrame, spec: PageSpec) -> DataFrame:
    """Replace `html` with `items`: the raw items in document order, or null if the fetch failed."""

    # Without Arrow, a worker receives batches of 10 pages under the recommended settings, or 100 otherwise.
    # With Arrow, it would hold 10,000 pages and all their items in memory.
    @F.udf(returnType=ArrayType(spec.item_type), useArrow=False)
    def read_page(html: str | None) -> list[dict] | None:
        page = parse_html(html or "")
        if not page.first(spec.landmark):
            return None
        return [item for item in map(spec.read_item, page.select(spec.item)) if item]

    # Marked non-deterministic only so that a downstream filter on the items never parses a page twice.
    return (
        repartition_across_cores(pages, "page_id")
        .withColumn("items", read_page.asNondeterministic()("html"))
        .drop("html")
    )


def with_offered_weeks(ranking_pages: DataFrame) -> DataFrame:
    """Return the index pages with `weeks`: the available ranking weeks, or null if the fetch failed."""

    def extract_week(option: Column) -> Column:
        week_from_text = F.translate(trimmed(option["text"]), ".", "-")
        return F.when(option["value"] == "Current Week", week_from_text).otherwise(
            option["value"]
        )

    index_pages = with_parsed_items(
        ranking_pages.filter("week_date IS NULL"), INDEX_PAGE
    )
    return index_pages.withColumn(
        "weeks", F.array_remove(F.transform("items", extract_week), "")
    ).drop("items")


def with_bio_items(bio_pages: DataFrame) -> DataFrame:
    """Return the player pages with `bio_items`: trimmed label/text pairs, or null if the fetch failed."""

    def trim_item(item: Column) -> Column:
        return F.struct(
            trimmed(item["label"]).alias("item_label"),
            trimmed(item["text"]).alias("item_text"),
        )

    return (
        with_parsed_items(bio_pages, BIO_PAGE)
        .withColumn("bio_items", F.transform("items", trim_item))
        .drop("items")
    )


def extract_bio_items(bio_pages: DataFrame) -> DataFrame:
    """Return one row per label/text pair on a player page, numbered in document order."""
    items = with_bio_items(bio_pages).select(
        "*", F.posexplode("bio_items").alias("position", "item")
    )
    return items.select(
        "page_id", to_one_based("position").alias("item_no"), "player_id", "item.*"
    )


def extract_ranking_rows(ranking_pages: DataFrame) -> DataFrame:
    """Return one row of trimmed string cells per ranking table row, numbered in document order."""
    rows = with_parsed_items(ranking_pages, RANKING_PAGE).select(
        "*", F.posexplode("items").alias("position", "cells")
    )
    rank, *other_cells = (
        trimmed(f"cells.{name}").alias(name) for name in _RANKING_CELLS
    )
    return rows.select(
        "page_id",
        to_one_based("position").alias("row_no"),
        "fetched_at",
        "ranking_type",
        "week_date",
        rank,
        blank_to_null("cells.player_href").alias("player_href"),
        *other_cells,
    )


def _is_singles(block: Column) -> Column:
    return block["label"].contains("Singles") & (F.size(block["links"]) > 0)


def _is_doubles(block: Column) -> Column:
    return block["label"].contains("Doubles") & ~_is_singles(block)


def _winner_links(draw_predicate: Callable[[Column], Column]) -> Column:
    """Return the links of an event's last winner block that matches the predicate, or null if none does."""
    return F.try_element_at(F.filter("event.winners", draw_predicate), F.lit(-1))[
        "links"
    ]


def extract_archive_events(archive_pages: DataFrame) -> DataFrame:
    """Return one row of text fields per event on a results page, numbered in document order."""
    events = (
        with_parsed_items(archive_pages, ARCHIVE_PAGE)
        .select("*", F.posexplode("items").alias("position", "event"))
        .withColumns(
            {
                "singles": F.get(_winner_links(_is_singles), 0),
                "doubles": _winner_links(_is_doubles),
            }
        )
    )
    return events.select(
        "page_id",
        to_one_based("position").alias("event_no"),
        "fetched_at",
        "season",
        "tournament_type",
        trimmed("event.tournament_name").alias("tournament_name"),
        F.regexp_replace(
            trimmed("event.venue"), rf"(?<!{SPACE}){SPACE}*\|\z", ""
        ).alias("venue"),
        trimmed("event.date_text").alias("date_text"),
        F.upper(first_match("event.flag_href", "#flag-([a-z]+)")).alias("country_code"),
        trimmed("singles.text").alias("singles_name"),
        F.col("singles.href").alias("singles_href"),
        F.transform("doubles.text", trimmed).alias("doubles_names"),
        F.col("doubles.href").alias("doubles_hrefs"),
    )

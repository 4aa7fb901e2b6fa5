"""Tests for extracting players from the ranking pages of missing weeks, using synthetic pages."""

from tests.helpers import at, create_table_df, get_physical_plan
from tourledger.jobs import refresh
from tourledger.sources.tables import RANKING_PAGES


def test_registers_players_without_large_page_batches(spark, store):
    link = "<td class=player><a href='/players/ann/a1/'><span>Ann</span></a>"
    fetched_pages = [
        {"page_id": 1, "html": "<select id=dateWeek-filter><option value=2024-05-13>"},
        {
            "page_id": 2,
            "week_date": "2024-05-13",
            "html": f"<table class=desktop-table><tr class=lower-row>{link}",
        },
    ]
    pages_df = create_table_df(
        spark,
        RANKING_PAGES,
        [
            page | {"ranking_type": "singles", "fetched_at": at()}
            for page in fetched_pages
        ],
    )
    *_, parsed_df = refresh.read_missing_weeks(store, pages_df)
    assert "ArrowEvalPython" not in get_physical_plan(parsed_df)
    saved_df = refresh.save_ranked_players(store, parsed_df)
    assert saved_df.select("player_id", "player_slug", "merge_action").collect() == [
        ("a1", "ann", "added")
    ]

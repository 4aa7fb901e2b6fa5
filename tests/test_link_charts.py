"""Tests for shuffles and edge-case rows in chart link resolution, using synthetic requests."""

import re

import pytest

from tests.helpers import create_table_df, get_physical_plan
from tourledger.analytics.link_charts import resolve_link_charts
from tourledger.analytics.requests import parse_share_links
from tourledger.operators import joins
from tourledger.plans.inputs import AS_OF
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS, WEB_REQUESTS

EXPECTED_CHARTS = {
    None: (0, 0, "date", "All", 0, 0),
    "p=unknown": (0, 0, "date", "All", 0, 0),
    "p=unranked&axis=age": (1, 1, "date", "All", 0, 0),
    "p=a,a,unknown,unranked": (2, 2, "date", "1Y", 3, 1),
    "p=a&metric=points": (1, 1, "date", "1Y", 1, 0),
    "p=a&type=doubles": (1, 1, "date", "All", 0, 0),
    "p=twice": (2, 2, "date", "1Y", 12, 0),
    "p=twice&axis=age": (2, 1, "age", "All", 6, 0),
}


@pytest.fixture(params=[0, joins.MAX_BROADCAST_ROWS], ids=["shuffled", "broadcast"])
def charts(request, spark, monkeypatch, as_on_a_cluster):
    """Return the resolved links and the physical plans of all jobs that produce them."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)
    players = [
        ("a", "2000-01-01"),
        ("unranked", None),
        ("twice", "2000-01-01"),
        ("twice", None),
        (None, "2000-01-01"),
    ]
    weeks = [
        ("2025-01-06", 1, 5),
        *2 * [("2025-01-13", 1, None)],
        ("2025-01-20", None, None),
        ("", 1, 1),
        (None, 1, 1),
    ]
    rankings = [
        {
            "ranking_type": "singles",
            "player_id": player,
            "week_date": week,
            "player_rank": rank,
            "points": points,
        }
        for player in ("a", "twice", "unknown", None)
        for week, rank, points in weeks
    ]
    requests = [
        {"request_id": n, "url_path": "/", "query_string": query}
        for n, query in enumerate(EXPECTED_CHARTS)
    ]
    resolved_df = resolve_link_charts(
        parse_share_links(create_table_df(spark, WEB_REQUESTS, 2 * requests)),
        create_table_df(spark, RANKINGS, rankings),
        create_table_df(
            spark,
            PLAYERS,
            [
                {"player_id": player, "birthdate": birthdate}
                for player, birthdate in players
            ],
        ),
        create_table_df(
            spark,
            TOURNAMENTS,
            [
                {
                    "tournament_type": "gs",
                    "end_date": "2025-01-12",
                    "singles_winner_id": "a",
                },
                {},
            ],
        ),
        AS_OF,
    )
    return resolved_df, "".join([*plans, get_physical_plan(resolved_df)])


def test_resolves_links_with_null_unknown_and_duplicate_rows(charts):
    resolved_df, _ = charts
    assert [row[1:] for row in sorted(resolved_df.collect())] == list(
        EXPECTED_CHARTS.values()
    )


def test_weeks_are_shuffled_once_without_value_columns(charts):
    resolved_df, plans = charts
    formatted_plan = resolved_df._sc._jvm.PythonSQLUtils.explainString(
        resolved_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", formatted_plan)
    ]
    assert not any(
        columns & {"player_rank", "points", "week_date"} for columns in shuffle_inputs
    )
    assert sum("has_rank" in columns for columns in shuffle_inputs) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(player_id#\d+, \d+\)", plans)) == 2
    )

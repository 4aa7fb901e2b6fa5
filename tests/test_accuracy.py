"""Check approximate aggregates against exact results and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import run_equivalent_sql, get_client_key
from tests.helpers import assert_same_rows, collect_rows, read_table
from tourledger.analytics.requests import linked_player_ids
from tourledger.models import next_season, suggestions
from tourledger.plans import networks, predictions, trends
from tourledger.plans.inputs import load
from tourledger.sources.documents import current_edition
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS, WEB_REQUESTS


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def dated(folder) -> list[dict]:
    rows = [row for row in read_table(folder, RANKINGS) if "." not in row["week_date"]]
    return [row | {"day": date.fromisoformat(row["week_date"])} for row in rows]


@pytest.fixture(scope="module")
def careers(dated) -> dict[str, dict[date, int]]:
    points_by_player = defaultdict(dict)
    for row in dated:
        if row["ranking_type"] == "singles" and None not in (
            row["player_id"],
            row["points"],
        ):
            points_by_player[row["player_id"]][row["day"]] = row["points"]
    return points_by_player


@pytest.fixture(scope="module")
def vectors(careers) -> dict[str, list[float]]:
    def build_vector(career: dict[date, int]) -> list[float]:
        debut = min(career)
        periods = [
            [points for day, points in career.items() if (day - debut).days // 91 == n]
            for n in range(8)
        ]
        return [math.log1p(max(points, default=0)) for points in periods]

    return {
        player: build_vector(career)
        for player, career in careers.items()
        if len(career) >= 26
    }


def test_approx_distinct_players_within_tolerance(spark, folder, dated):
    weekly_players = defaultdict(set)
    for row in dated:
        weekly_players[row["ranking_type"], row["day"]] |= {row["player_id"]} - {None}
    estimates = collect_rows(trends.approx_distinct_players(spark, folder))
    assert len(estimates) == len(weekly_players)
    for row in estimates:
        ranking_type, day = row["ranking_type"], date.fromisoformat(row["week_date"])
        for column, start in (
            ("players_52w", day - timedelta(days=363)),
            ("players_ever", date.min),
        ):
            exact_count = len(
                set().union(
                    *(
                        ids
                        for key, ids in weekly_players.items()
                        if (ranking_type, start) <= key <= (ranking_type, day)
                    )
                )
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_points_quantiles_within_tolerance(spark, folder, dated):
    groups = defaultdict(list)
    for row in dated:
        if row["points"] is not None:
            groups[row["ranking_type"], row["day"].year].append(row["points"])
    estimates = collect_rows(trends.approx_points_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["ranking_type"], row["season"]])
        assert row["value_count"] == len(values)
        for percentile in (50, 90, 99):
            value = row[f"points_p{percentile}"]
            target_rank = percentile / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert value in values
            assert (
                bisect_left(values, value) - tolerance
                <= target_rank
                <= bisect_right(values, value) + tolerance
            )


def test_approx_popular_players_within_tolerance(spark, folder):
    exact_counts = Counter(
        player
        for link in run_equivalent_sql(folder, "parse_share_links")
        for player in set(link["player_ids"])
    )
    total = exact_counts.total()
    estimates = {
        row["player_id"]: row
        for row in collect_rows(networks.approx_popular_players(spark, folder))
    }
    assert {
        player for player, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for player, row in estimates.items():
        assert row["total_mentions"] == total and exact_counts[player] >= 0.004 * total
        assert row["estimated_mentions"] == pytest.approx(
            exact_counts[player], abs=0.001 * total
        )


def test_similar_careers_match_exact_nearest_neighbours(spark, folder, vectors):
    expected = [
        {
            "player_id": player,
            "place": rank + 1,
            "neighbour_id": neighbour,
            "vector_distance": distance,
        }
        for player, vector in vectors.items()
        for rank, (distance, neighbour) in enumerate(
            sorted((math.dist(vector, vectors[p]), p) for p in vectors if p != player)[
                :5
            ]
        )
    ]
    assert_same_rows(predictions.similar_careers(spark, folder), expected)


def test_clusters_have_low_inertia_and_centroids_are_saved(
    spark, folder, vectors, tmp_path
):
    rows = collect_rows(predictions.career_shape_clusters(spark, folder, str(tmp_path)))
    features = np.array([vectors[row["player_id"]] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    assert len(rows) == len(vectors) and np.allclose(
        features, [row["career_vector"] for row in rows]
    )
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose(assigned_distances, [row["centre_distance"] for row in rows])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.35 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )
    saved_centroids = (
        spark.read.parquet(current_edition(spark, str(tmp_path)))
        .orderBy("cluster_no")
        .collect()
    )
    assert np.allclose([row.centre for row in saved_centroids], centroids)
    assert [row.player_count for row in saved_centroids] == list(np.bincount(labels))


def test_peak_forecast_beats_naive_baseline_without_data_leakage(
    spark, folder, careers, tmp_path
):
    rankings_df, players_df = load(spark, folder, RANKINGS, PLAYERS)
    forecast = next_season.forecast_peak_points(
        rankings_df, players_df, 2023, str(tmp_path / "model")
    )
    errors = [
        np.log1p([row["predicted_peak"], row["peak_2023"]])
        - math.log1p(max(holdout_points))
        for row in collect_rows(forecast.predictions)
        if (
            holdout_points := [
                points
                for day, points in careers[row["player_id"]].items()
                if day.year == 2024
            ]
        )
    ]
    model_rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert forecast.scores == pytest.approx(
        {"model_rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )
    assert model_rmse <= 0.9 * baseline_rmse

    train_only_forecast = next_season.forecast_peak_points(
        rankings_df.filter("week_date < '2024'"),
        players_df,
        2023,
        str(tmp_path / "model"),
    )
    assert_same_rows(train_only_forecast.predictions, forecast.predictions)
    saved_model = next_season.load_model(spark, str(tmp_path / "model"))
    assert (
        next_season.score_season(
            saved_model, next_season.build_peak_examples(rankings_df, players_df), 2024
        )
        .first()
        .prediction
        is not None
    )


def test_title_probabilities_meet_auc_and_calibration_thresholds_without_data_leakage(
    spark, folder, tmp_path
):
    rankings_df, tournaments_df, players_df = load(
        spark, folder, RANKINGS, TOURNAMENTS, PLAYERS
    )
    forecast = next_season.predict_title_winners(
        rankings_df, tournaments_df, players_df, 2023, str(tmp_path / "model")
    )
    winners = {
        row["singles_winner_id"]
        for row in read_table(folder, TOURNAMENTS)
        if row["season"] == 2024
    }
    rows = collect_rows(forecast.predictions)
    probabilities = np.array([row["title_probability"] for row in rows])
    is_winner = np.array([row["player_id"] in winners for row in rows])
    auc = np.mean(
        np.sign(probabilities[is_winner][:, None] - probabilities[~is_winner]) / 2 + 0.5
    )
    assert forecast.scores["area_under_roc"] == pytest.approx(auc) and auc >= 0.8
    assert 0.5 <= probabilities.mean() / is_winner.mean() <= 2

    train_dfs = (
        rankings_df.filter("week_date < '2024'"),
        tournaments_df.filter("season < 2024"),
        players_df,
    )
    assert_same_rows(
        next_season.predict_title_winners(
            *train_dfs, 2023, str(tmp_path / "blind")
        ).predictions,
        rows,
    )


def test_recommendations_exclude_viewed_players_and_match_or_beat_popularity_baseline(
    spark, folder
):
    cutoff = predictions.SUGGESTION_CUTOFF
    known_ids = {player["player_id"] for player in read_table(folder, PLAYERS)}
    requests_by_id = {
        row["request_id"]: row for row in read_table(folder, WEB_REQUESTS)
    }
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for link in run_equivalent_sql(folder, "parse_share_links"):
        request = requests_by_id[link["request_id"]]
        if get_client_key(request) != "unknown" and (
            ids := known_ids.intersection(link["player_ids"])
        ):
            (train_views if request["requested_at"] < cutoff else holdout_views)[
                get_client_key(request)
            ] |= ids
    viewer_counts = Counter(
        player for viewed_ids in train_views.values() for player in viewed_ids
    )
    popular_ids = sorted(
        viewer_counts, key=lambda player: (-viewer_counts[player], player)
    )

    requests_df, players_df = load(spark, folder, WEB_REQUESTS, PLAYERS)
    result = suggestions.recommend_comparisons(requests_df, players_df, cutoff)
    recommendations = defaultdict(set)
    for row in collect_rows(result.rows):
        recommendations[row["client_key"]].add(row["player_id"])
    assert set(recommendations) == set(train_views)
    assert all(
        len(recommendations[client] & set(viewer_counts) - train_views[client]) == 5
        for client in train_views
    )
    baseline = {
        client: [player for player in popular_ids if player not in viewed_ids][:5]
        for client, viewed_ids in train_views.items()
    }
    assert result.baseline_hits == sum(
        bool(holdout_views[client].intersection(baseline[client]))
        for client in train_views
    )
    assert (
        result.model_hits
        == sum(
            bool(holdout_views[client] & recommendations[client])
            for client in train_views
        )
        >= result.baseline_hits
    )

    ids_with_unknowns = F.array_join(F.reverse(linked_player_ids()), ",ghost,nobody,")
    train_df = requests_df.filter(requests_df.requested_at < cutoff)
    perturbed_df = train_df.withColumn(
        "query_string", F.concat(F.lit("p="), F.url_encode(ids_with_unknowns))
    )
    assert_same_rows(
        suggestions.recommend_comparisons(perturbed_df, players_df, cutoff).rows,
        result.rows,
    )

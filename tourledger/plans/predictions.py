"""Model predictions. Models and cluster centroids are saved under `path`, or in the shared scratch directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tourledger.models import career_shapes, next_season, suggestions, weights
from tourledger.plans.inputs import AS_OF, load
from tourledger.scratch import new_scratch_path
from tourledger.sources.tables import PLAYERS, RANKINGS, TOURNAMENTS, WEB_REQUESTS

# The latest season whose forecasts can be evaluated against a complete following season.
BASE_SEASON = AS_OF.year - 2
# Hold out the last week of the request log to evaluate recommendations.
SUGGESTION_CUTOFF = AS_OF.replace(hour=0) - timedelta(days=7)


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each established player's five nearest neighbours, based on the first two career years."""
    return career_shapes.similar_careers(
        career_shapes.build_career_vectors(*load(spark, data_dir, RANKINGS))
    )


def career_shape_clusters(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Group established players into six clusters, based on the first two career years."""
    vectors = career_shapes.build_career_vectors(*load(spark, data_dir, RANKINGS))
    return career_shapes.cluster_careers(
        vectors, path or new_scratch_path(spark, "career-clusters")
    )


def forecast_peak_points(
    spark: SparkSession,
    data_dir: str,
    season: int = BASE_SEASON,
    path: str | None = None,
) -> DataFrame:
    """Forecast each listed player's peak singles points next season, using a model trained on past seasons."""
    tables = load(spark, data_dir, RANKINGS, PLAYERS)
    return next_season.forecast_peak_points(
        *tables, season, path or new_scratch_path(spark, "peak-model")
    ).predictions


def predict_title_winners(
    spark: SparkSession,
    data_dir: str,
    season: int = BASE_SEASON,
    path: str | None = None,
) -> DataFrame:
    """Predict each ranked player's probability of winning a singles title next season."""
    tables = load(spark, data_dir, RANKINGS, TOURNAMENTS, PLAYERS)
    return next_season.predict_title_winners(
        *tables, season, path or new_scratch_path(spark, "title-model")
    ).predictions


def impute_player_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible weights from height, using a linear regression fitted on complete bios."""
    (players,) = load(spark, data_dir, PLAYERS)
    return weights.impute_weights(players, weights.fit_weight_regression(players))


def recommend_comparisons(
    spark: SparkSession, data_dir: str, cutoff: datetime = SUGGESTION_CUTOFF
) -> DataFrame:
    """Recommend five players to each visitor for their next comparison."""
    return suggestions.recommend_comparisons(
        *load(spark, data_dir, WEB_REQUESTS, PLAYERS), cutoff
    ).rows

"""Forecast a player's peak points and title probability for the next singles season.

Both models train on rows of (player_id, season, features, label, weight). Features use no data after
that season, the label comes from the following season, and the sample weight reflects its reliability.
A model for season S is trained on seasons before S, so no data dated after S leaks into it.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tourledger.analytics.history import select_birthdates, filter_dated_rows
from tourledger.functions.dates import age_in_years
from tourledger.models.career_shapes import filter_singles_points
from tourledger.operators.ordering import add_cumulative_frequencies
from tourledger.scratch import checkpoint
from tourledger.sources.documents import current_edition, new_edition

logger = logging.getLogger(__name__)

Model = GeneralizedLinearRegressionModel

# Minimal L2 regularization to keep coefficients finite on tiny or perfectly separable training sets.
_RIDGE = 1e-4
# Round predictions to hide differences caused by floating-point summation order.
_DECIMALS = 6
# Cap on the predicted ln(1 + points). It exceeds the value for any signed 64-bit count.
_MAX_LOG_POINTS = 44.0

_PLAUSIBLE_AGES = (14, 50)
_PRIME_AGE = 25


@dataclass(frozen=True)
class Forecast:
    """A season's predictions, with evaluation metrics against the following season where available."""

    predictions: DataFrame
    scores: dict[str, float | None]


def _season_window() -> WindowSpec:
    return Window.partitionBy("player_id").orderBy("season")


def _value_at_season_offset(column: str, offset: int) -> Column:
    """Return the player's value exactly `offset` seasons away, or null if they were unranked that season."""
    return F.max(column).over(_season_window().rangeBetween(offset, offset))


def _aggregate_player_seasons(
    rankings: DataFrame, players: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate rankings to one row per player and season. Implausible ages are set to null."""
    age = age_in_years("born_on", F.make_date("season", F.lit(12), F.lit(31)))
    return (
        rankings.groupBy("player_id", F.year("day").alias("season"))
        .agg(
            F.count("*").alias("weeks"),
            F.dayofyear(F.max("day")).alias("last_day"),
            *aggregates,
        )
        .join(select_birthdates(players), "player_id", "left")
        .withColumn("age", F.when(age.between(*_PLAUSIBLE_AGES), age))
        .withColumn("seasons_listed", F.row_number().over(_season_window()))
    )


def _build_features(*extra_features: Column | str) -> Column:
    """Build an array of the common features (experience, ranking recency, age) followed by `extra_features`."""
    scaled_age = F.zeroifnull(F.col("age") - _PRIME_AGE) / 5
    common_features = (
        F.least("seasons_listed", F.lit(4)),
        (F.col("seasons_listed") == 1).cast("int"),
        F.col("weeks") / 52,
        F.col("last_day") / 365,
        F.isnull("age").cast("int"),
        scaled_age,
        scaled_age**2,
    )
    return F.array(*common_features, *extra_features).alias("features")


def build_peak_examples(rankings: DataFrame, players: DataFrame) -> DataFrame:
    """Build one example per player and season, including its `peak` points.

    The label is the change in ln(1 + peak) to the next season, or null if the player is unranked then.
    """
    log_points = F.log1p("points")
    seasons = _aggregate_player_seasons(
        filter_singles_points(rankings),
        players,
        F.max("points").alias("peak"),
        F.max(log_points).alias("level"),
        F.min_by(log_points, "day").alias("opening"),
        F.max_by(log_points, "day").alias("closing"),
        F.avg(log_points).alias("typical"),
        F.avg(F.when(F.quarter("day") == 4, log_points)).alias("autumn"),
    )
    log_peak = F.col("level")
    opening = F.col("opening")
    closing = F.col("closing")
    features = _build_features(
        log_peak,
        opening - log_peak,
        closing - log_peak,
        F.col("typical") - log_peak,
        F.coalesce("autumn", closing) - log_peak,
        F.zeroifnull(_value_at_season_offset("level", -1) - log_peak),
        F.greatest(closing - opening, F.lit(0)),
    )
    # Down-weight peaks based on few ranking weeks (e.g. a one-off full-depth list), as they are unreliable.
    weight = F.least("weeks", _value_at_season_offset("weeks", 1)) / 52
    label = _value_at_season_offset("level", 1) - log_peak
    return seasons.select(
        "player_id",
        "season",
        "peak",
        features,
        label.alias("label"),
        weight.alias("weight"),
    )


def build_title_examples(
    rankings: DataFrame, tournaments: DataFrame, players: DataFrame
) -> DataFrame:
    """Build one example per player and season, including its `best_rank`.

    The label is 1 if the player wins a singles title in the next season, otherwise 0.
    """
    log_rank = F.ln(F.greatest("player_rank", F.lit(1)))
    seasons = _aggregate_player_seasons(
        filter_dated_rows(
            rankings.filter("ranking_type = 'singles'"), ["player_id", "player_rank"]
        ),
        players,
        F.min("player_rank").alias("best_rank"),
        F.min(log_rank).alias("best"),
        F.min_by(log_rank, "day").alias("opening"),
        F.max_by(log_rank, "day").alias("closing"),
        F.log1p(F.greatest(F.max("points"), F.lit(0))).alias("level"),
    )
    # A title is a label for the previous season, and a feature for its own season and the next.
    season_offsets = {"won_next": -1, "won": 0, "won_before": 1}
    titles = (
        tournaments.withColumn(
            "offset", F.explode(F.lit(list(season_offsets.values())))
        )
        .groupBy(
            F.col("singles_winner_id").alias("player_id"),
            F.try_add("season", "offset").alias("season"),
        )
        .agg(
            *(
                F.count_if(F.col("offset") == offset).alias(name)
                for name, offset in season_offsets.items()
            )
        )
    )
    title_features = (F.log1p(F.zeroifnull(name)) for name in ("won", "won_before"))
    return seasons.join(titles, ["player_id", "season"], "left").select(
        "player_id",
        "season",
        "best_rank",
        _build_features("best", "opening", "closing", "level", *title_features),
        F.signum(F.zeroifnull("won_next")).alias("label"),
        F.lit(1.0).alias("weight"),
    )


def fit_before_season(
    examples: DataFrame, season: int, family: str, model_path: str
) -> Model | None:
    """Fit a GLM on labelled examples before `season` and save it as a new version.

    Return None if there is no training data.
    """
    train_df = examples.filter((F.col("season") < season) & F.isnotnull("label"))
    if train_df.isEmpty():
        logger.warning("no season before %d to learn from", season)
        return None
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE, featuresCol="vector", weightCol="weight"
    )
    model = regression.fit(train_df.withColumn("vector", array_to_vector("features")))
    with new_edition(examples.sparkSession, model_path) as version_path:
        model.save(version_path)
    return model


def load_model(spark: SparkSession, model_path: str) -> Model | None:
    """Load the latest model saved under `model_path`, or return None if there is none."""
    version_path = current_edition(spark, model_path)
    return Model.load(version_path) if version_path else None


def score_season(model: Model | None, examples: DataFrame, season: int) -> DataFrame:
    """Add a `prediction` to one season's examples. A model from `load_model` can also score later seasons."""
    season_examples = examples.filter(F.col("season") == season)
    if model is None:
        return season_examples.withColumn("prediction", F.lit(0.0))
    return model.transform(
        season_examples.withColumn("vector", array_to_vector("features"))
    ).drop("vector")


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC of (prediction, label), counting ties as half. Return None for a single class."""
    score = F.round(F.col("prediction") * 10**_DECIMALS).cast("bigint")
    histogram = scored.groupBy(score.alias("score")).agg(
        F.count_if(F.col("label") == 0).alias("frequency"),
        F.sum("label").alias("winners"),
    )
    negatives_below = F.col("below") + F.col("frequency") / 2
    auc = F.try_divide(
        F.sum(F.col("winners") * negatives_below), F.sum("winners") * F.max("total")
    )
    return (
        add_cumulative_frequencies(checkpoint(histogram), [], "score")
        .agg(auc)
        .first()[0]
    )


def forecast_peak_points(
    rankings: DataFrame, players: DataFrame, season: int, model_path: str
) -> Forecast:
    """Forecast next season's peak points for every player ranked in `season`. The baseline predicts no change."""
    examples = checkpoint(build_peak_examples(rankings, players))
    log_peak = F.least(
        F.greatest(F.log1p("peak") + F.col("prediction"), F.lit(0.0)),
        F.lit(_MAX_LOG_POINTS),
    )
    scored = score_season(
        fit_before_season(examples, season, "gaussian", model_path), examples, season
    )
    scored = scored.withColumn("predicted_peak", F.round(F.expm1(log_peak), _DECIMALS))

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(
            F.avg((F.log1p(prediction_col) - F.log1p("peak") - F.col("label")) ** 2)
        )

    errors = scored.agg(
        rmsle("predicted_peak").alias("model_rmse"),
        rmsle("peak").alias("baseline_rmse"),
    )
    metrics = errors.first().asDict()
    logger.info(
        "error of the forecast for %d, in ln(1 + points): %s", season + 1, metrics
    )
    return Forecast(
        scored.select(
            "player_id", F.col("peak").alias(f"peak_{season}"), "predicted_peak"
        ),
        metrics,
    )


def predict_title_winners(
    rankings: DataFrame,
    tournaments: DataFrame,
    players: DataFrame,
    season: int,
    model_path: str,
) -> Forecast:
    """Predict next season's singles title probability for every player ranked in `season`, by logistic regression."""
    examples = checkpoint(build_title_examples(rankings, tournaments, players))
    scored = score_season(
        fit_before_season(examples, season, "binomial", model_path), examples, season
    )
    metrics = {"area_under_roc": area_under_roc(scored)}
    logger.info("title predictions for %d: %s", season + 1, metrics)
    predictions = scored.select(
        "player_id", "best_rank", F.round("prediction", _DECIMALS)
    )
    return Forecast(
        predictions.toDF("player_id", f"best_rank_{season}", "title_probability"),
        metrics,
    )

"""Impute missing or implausible player weights from height."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Inclusive (min, max) bounds for each measurement.
_PLAUSIBLE_RANGES = {"height_cm": (140, 230), "weight_kg": (40, 150)}


@dataclass(frozen=True)
class WeightRegression:
    """Linear model of weight in kg: `intercept + slope * height`. The intercept is None without training data."""

    slope: float
    intercept: float | None
    players: int


def _is_plausible(column: str) -> Column:
    return F.isnotnull(column) & F.col(column).between(*_PLAUSIBLE_RANGES[column])


def fit_weight_regression(players: DataFrame) -> WeightRegression:
    """Fit a least-squares line on players with plausible measurements. The slope is 0 if all heights are equal."""
    slope = F.zeroifnull(F.regr_slope("weight_kg", "height_cm"))
    train_df = players.filter(_is_plausible("height_cm") & _is_plausible("weight_kg"))
    model = WeightRegression(
        *train_df.agg(
            slope, F.avg("weight_kg") - slope * F.avg("height_cm"), F.count("*")
        ).first()
    )
    logger.info("fitted %s", model)
    return model


def impute_weights(players: DataFrame, model: WeightRegression) -> DataFrame:
    """Predict weights for players with a plausible height.

    `final_kg` is the recorded weight, or the prediction if that weight is missing or implausible.
    """
    predicted = F.lit(model.intercept) + model.slope * F.col("height_cm")
    is_imputed = ~_is_plausible("weight_kg")
    return players.filter(_is_plausible("height_cm")).select(
        "player_id",
        "height_cm",
        "weight_kg",
        predicted.alias("predicted_kg"),
        is_imputed.alias("imputed"),
        F.when(is_imputed, predicted).otherwise(F.col("weight_kg")).alias("final_kg"),
    )

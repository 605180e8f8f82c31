"""Predict ride duration from pickup location, drop-off location and start time."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    lit,
    pmod,
    sin,
    sqrt,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from eventlens.folders import Folder, materialize
from eventlens.operators.distinct import first_by
from eventlens.plans.rides.geography import END, START, in_city
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.run import Run

log = logging.getLogger(__name__)

# Length of a degree of longitude relative to a degree of latitude, at the city's latitude.
LONGITUDE_SCALE = 0.757
MAX_DURATION_SECONDS = 7200
HOLDOUT_MODULUS = 5
NUM_FOLDS = 10
MODEL_SCHEMA = "weights map<string, double>, held_out_rmse double"

# Each candidate model adds one feature group to the previous: distance, street layout, time of day.
FEATURE_GROUPS = (
    ("intercept", "distance"),
    ("north_south", "east_west"),
    ("day_sin", "day_cos", "half_day_sin", "half_day_cos"),
)


@dataclass(frozen=True)
class DurationModel:
    """Linear regression model for ride duration in seconds, with its holdout RMSE."""

    weights: dict[str, float]
    held_out_rmse: float | None = None

    def predict(self) -> Column:
        """Return the predicted duration in seconds for a batch or streaming DataFrame of rides."""
        features = _build_features()
        return sum(
            (features[name] * weight for name, weight in self.weights.items()), lit(0.0)
        )

    def save(self, root: Folder) -> None:
        """Save the model as the latest version under ``root``."""
        model_df = create_dataframe(
            root.spark, [(self.weights, self.held_out_rmse)], MODEL_SCHEMA
        )
        model_df.write.json(Run.fresh(root.spark, root.path).output().path)

    @classmethod
    def load(cls, root: Folder) -> DurationModel:
        """Load the latest model under ``root``."""
        path = Run.latest(root.spark, root.path).output().path
        return cls(*root.spark.read.schema(MODEL_SCHEMA).json(path).first())


def train_duration_model(taxi_rides: DataFrame, output: Folder) -> DataFrame:
    """Train and save a duration model, and return its predictions for the 20% holdout set.

    Rides whose ID is divisible by 5 are held out. Their RMSE is logged and saved with the model.
    """
    rides = materialize(completed_rides(taxi_rides))
    is_holdout = col("ride_id") % HOLDOUT_MODULUS == 0
    weights = fit_weights(rides.filter(~is_holdout))
    predictions = rides.filter(is_holdout & lit(bool(weights))).select(
        "ride_id",
        "actual_seconds",
        DurationModel(weights).predict().alias("predicted_seconds"),
    )
    if weights:
        error = col("predicted_seconds") - col("actual_seconds")
        rmse = predictions.agg(sqrt(avg(error * error))).first()[0]
        log.info("held-out root mean squared error: %s seconds", rmse)
        DurationModel(weights, rmse).save(output)
    return predictions


def predict_durations(taxi_rides: DataFrame, model: Folder) -> DataFrame:
    """Predict durations for in-city START events using a saved model (batch or streaming)."""
    prediction = DurationModel.load(model).predict().alias("predicted_seconds")
    return taxi_rides.filter(col("is_start") & in_city()).select(
        "seq", "ride_id", prediction
    )


def completed_rides(taxi_rides: DataFrame) -> DataFrame:
    """Return each ride's first END event if it is within the city and has a valid duration."""
    required_columns = ["ride_id", "seq", "start_time", "end_time", *START, *END]
    end_events = taxi_rides.filter(~col("is_start")).select(*required_columns)
    duration_seconds = (unix_micros("end_time") - unix_micros("start_time")) / 1e6
    with_duration = end_events.withColumn("actual_seconds", duration_seconds).drop(
        "end_time"
    )
    is_valid = (col("actual_seconds") > 0) & (
        col("actual_seconds") < MAX_DURATION_SECONDS
    )
    return first_by(with_duration, ["ride_id"], "seq").filter(is_valid & in_city())


def fit_weights(rides: DataFrame) -> dict[str, float]:
    """Return least-squares weights by feature name, or an empty dict if there are no rides.

    A single Spark aggregation computes one Gram matrix per fold. All candidate models are fitted
    and cross-validated from these small matrices. Durations are heavy-tailed, so a larger model is
    selected only if it has a lower validation error in every fold.
    """
    feature_names = [name for group in FEATURE_GROUPS for name in group]
    fold_grams = _compute_gram_matrices(
        rides.withColumns(_build_features()), [*feature_names, "actual_seconds"]
    )
    if not fold_grams:
        return {}
    total_gram = sum(fold_grams)

    def validation_errors(size: int) -> np.ndarray:
        return np.array(
            [
                _squared_error(gram, _solve_least_squares(total_gram - gram, size))
                for gram in fold_grams
            ]
        )

    best_size, *larger_sizes = accumulate(map(len, FEATURE_GROUPS))
    for size in larger_sizes:
        if (
            len(fold_grams) == NUM_FOLDS
            and (validation_errors(size) < validation_errors(best_size)).all()
        ):
            best_size = size
    return dict(
        zip(
            feature_names,
            _solve_least_squares(total_gram, best_size).tolist(),
            strict=False,
        )
    )


def _compute_gram_matrices(rides: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """Return the Gram matrix (summed pairwise products) of ``columns`` for each non-empty fold."""
    upper_indices = np.triu_indices(len(columns))
    sum_exprs = (
        F.sum(col(columns[i]) * col(columns[j]))
        for i, j in zip(*upper_indices, strict=True)
    )
    fold_id = pmod(xxhash64("ride_id"), lit(NUM_FOLDS))
    matrices = []
    for _, *product_sums in sorted(rides.groupBy(fold_id).agg(*sum_exprs).collect()):
        matrix = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix[upper_indices[::-1]] = product_sums
        matrices.append(matrix)
    return matrices


def _solve_least_squares(gram: np.ndarray, size: int) -> np.ndarray:
    """Regress the last column on the first ``size`` columns and return the weights."""
    return np.linalg.lstsq(gram[:size, :size], gram[:size, -1])[0]


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    residual_coeffs = np.zeros(len(gram))
    residual_coeffs[: len(weights)], residual_coeffs[-1] = weights, -1
    return residual_coeffs @ gram @ residual_coeffs


def _build_features() -> dict[str, Column]:
    north_offset = col("end_lat").cast("double") - col("start_lat")
    east_offset = (col("end_lon").cast("double") - col("start_lon")) * LONGITUDE_SCALE
    distance = sqrt(north_offset * north_offset + east_offset * east_offset)
    time_of_day = pmod(unix_seconds("start_time"), lit(86_400)) * (math.tau / 86_400)
    return {
        "intercept": lit(1.0),
        "distance": distance,
        "north_south": F.abs(north_offset),
        "east_west": F.abs(east_offset),
        "day_sin": distance * sin(time_of_day),
        "day_cos": distance * cos(time_of_day),
        "half_day_sin": distance * sin(2 * time_of_day),
        "half_day_cos": distance * cos(2 * time_of_day),
    }

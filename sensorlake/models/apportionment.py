"""Source apportionment by non-negative matrix factorisation.

Each hour's five pollutants are modelled as a non-negative combination of a few source signatures. Pollutants are
normalised by their network means so that their units do not affect the fit.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    pandas_udf,
    struct,
    try_divide,
)

from sensorlake.operators.reshaping import unpivot_groups
from sensorlake.plans.history import concentration, deduplicate_hours
from sensorlake.rules import POLLUTANTS
from sensorlake.sources.workspace import materialize

# Initial signature of each source, in the order pm2_5, pm10, co, no2, o3. Fitting refines these values,
# but the source names keep their meaning.
INITIAL_SIGNATURES = {
    "traffic": (0.2, 0.2, 0.6, 1.0, 0.0),
    "smoke": (1.0, 0.5, 0.6, 0.1, 0.0),
    "dust": (0.2, 1.0, 0.0, 0.0, 0.1),
    "photochemical": (0.1, 0.1, 0.1, 0.0, 1.0),
}

# Pollutant shares are binned in steps of 1/16, so there are fewer than 17**4 bins.
_MIX_STEPS = 16
_FIT_SWEEPS = 500
# Convergence tolerance: stop when an iteration reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.02
_EPSILON = 1e-12
_MEAN_COLUMNS = [pollutant.mean for pollutant in POLLUTANTS]


@dataclass(frozen=True)
class SourceModel:
    """One signature per source, expressed as pollutant shares after normalising by ``scales``."""

    names: tuple[str, ...]
    signatures: np.ndarray
    scales: np.ndarray


def filter_complete_hours(history: DataFrame) -> DataFrame:
    """Return deduplicated hours where all five pollutants are usable and non-negative, and at least one is positive."""
    hours = history.select(
        "station_id",
        "window_start",
        *(concentration(p).alias(p.mean) for p in POLLUTANTS),
    )
    return deduplicate_hours(hours.dropna().where(greatest(*_MEAN_COLUMNS) > 0))


def fit_sources(hours: DataFrame) -> SourceModel:
    """Fit source signatures to the output of ``filter_complete_hours`` by alternating least squares.

    In each iteration, Spark solves for every hour's source strengths and aggregates the small system of normal
    equations for the signatures.
    """
    model, error = _fit_initial_model(hours), math.inf
    scaled = _scaled_means(model.scales)
    source_indices = range(len(model.names))
    strengths = [col("strengths")[index] for index in source_indices]
    # Normalise each hour by its total so that outliers do not dominate the fit.
    weight = try_divide(lit(1), sum(scaled) ** 2)
    cross_products = [
        F.sum(weight * strength * other)
        for strength in strengths
        for other in (*strengths, *scaled)
    ]
    sum_of_squares = F.sum(weight * sum(value * value for value in scaled))
    while True:
        total_squares, *product_sums = (
            _with_strengths(hours, model).agg(sum_of_squares, *cross_products).first()
        )
        if (
            total_squares is None
            or not np.isfinite([total_squares, *product_sums]).all()
        ):
            return model
        gram_matrix, projections = np.hsplit(
            np.reshape(product_sums, (len(source_indices), -1)), [len(source_indices)]
        )
        signatures = model.signatures
        previous_error = error
        error = total_squares + np.sum(
            signatures * (gram_matrix @ signatures - 2 * projections)
        )
        if error >= previous_error * (1 - _MIN_IMPROVEMENT) - _EPSILON * total_squares:
            return model
        for _ in range(_FIT_SWEEPS):
            signatures = _coordinate_descent_sweep(
                signatures.T, gram_matrix, projections.T
            ).T
        model = _build_source_model(signatures, model.scales)


def apportion_hours(hours: DataFrame, model: SourceModel) -> DataFrame:
    """Return one row per hour and source, with the source's ``share`` and its contribution to each pollutant."""
    strengths = [col("strengths")[index] for index in range(len(model.names))]
    values_by_source = {
        name: [
            coalesce(try_divide(strength, sum(strengths)), lit(0.0)),
            *(strength * loading for loading in loadings),
        ]
        for name, strength, loadings in zip(
            model.names, strengths, (model.signatures * model.scales).tolist()
        )
    }
    value_columns = [
        "share",
        *(column.removesuffix("_mean") + "_part" for column in _MEAN_COLUMNS),
    ]
    return unpivot_groups(
        _with_strengths(hours, model),
        ["station_id", "window_start"],
        values_by_source,
        "source",
        value_columns,
    )


def apportion_sources(history: DataFrame) -> DataFrame:
    """Fit a source model to the history and apportion each complete hour among the sources."""
    hours = materialize(filter_complete_hours(history))
    return apportion_hours(hours, fit_sources(hours))


def _fit_initial_model(hours: DataFrame) -> SourceModel:
    """Fit a warm-start model on a bounded summary of hours binned by composition, avoiding most full-data passes."""
    scales = np.array(
        [average or 1.0 for average in hours.agg(*map(avg, _MEAN_COLUMNS)).first()]
    )
    scaled = _scaled_means(scales)
    shares = [try_divide(value, sum(scaled)) for value in scaled]
    bins = (
        hours.groupBy(*(floor(share * _MIX_STEPS) for share in shares[:-1]))
        .agg(count("*").alias("hours"), array(*map(avg, shares)).alias("mix"))
        .collect()
    )
    signatures = np.array(list(INITIAL_SIGNATURES.values()))
    if bins:
        weighted_shares = np.array(
            [np.sqrt(row.hours) * np.array(row.mix) for row in bins]
        )
        strengths = np.zeros((len(weighted_shares), len(signatures)))
        for _ in range(_FIT_SWEEPS):
            strengths = _update_factors(strengths, signatures, weighted_shares)
            signatures = _update_factors(signatures.T, strengths.T, weighted_shares.T).T
    return _build_source_model(signatures, scales)


def _build_source_model(signatures: np.ndarray, scales: np.ndarray) -> SourceModel:
    normalised_signatures = signatures / np.maximum(
        signatures.sum(axis=1, keepdims=True), _EPSILON
    )
    return SourceModel(tuple(INITIAL_SIGNATURES), normalised_signatures, scales)


def _scaled_means(scales: np.ndarray) -> list[Column]:
    return [
        col(column) / scale for column, scale in zip(_MEAN_COLUMNS, scales.tolist())
    ]


def _with_strengths(hours: DataFrame, model: SourceModel) -> DataFrame:
    """Add a ``strengths`` column with each hour's non-negative least squares solution.

    There are few enough sources to solve this exactly by enumerating every active set.
    """
    signatures = model.signatures
    scales = model.scales
    active_sets = itertools.product((0, 1), repeat=len(signatures))
    pseudoinverses = [
        np.linalg.pinv(signatures * np.array(active)[:, None]) * np.array(active)
        for active in active_sets
    ]

    @pandas_udf("array<double>")
    def solve_strengths(means: pd.DataFrame) -> pd.Series:
        scaled = means.to_numpy() / scales
        candidates = np.stack(
            [np.maximum(scaled @ pseudoinverse, 0) for pseudoinverse in pseudoinverses]
        )
        errors = ((candidates @ signatures - scaled) ** 2).sum(axis=2)
        return pd.Series(
            list(candidates[errors.argmin(axis=0), np.arange(len(scaled))])
        )

    return hours.withColumn("strengths", solve_strengths(struct(*_MEAN_COLUMNS)))


def _update_factors(
    factors: np.ndarray, basis: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run one non-negative coordinate descent sweep on the squared error between ``factors @ basis`` and ``targets``."""
    return _coordinate_descent_sweep(factors, basis @ basis.T, targets @ basis.T)


def _coordinate_descent_sweep(
    factors: np.ndarray, gram_matrix: np.ndarray, projections: np.ndarray
) -> np.ndarray:
    """Run the ``_update_factors`` sweep from precomputed normal equations."""
    factors = factors.copy()
    for column in range(len(gram_matrix)):
        step = (projections[:, column] - factors @ gram_matrix[:, column]) / max(
            gram_matrix[column, column], _EPSILON
        )
        factors[:, column] = np.maximum(factors[:, column] + step, 0)
    return factors

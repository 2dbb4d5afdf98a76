"""Detect likely data errors: ratios that are inconsistent with a company's other ratios, given its industry.

A multivariate normal profile is fitted to each industry's standardised ratios. Each company-year is scored by its
Mahalanobis distance over the non-missing ratios, and each ratio by its deviation from its conditional mean.

Executor-side functions are closures that use only NumPy and pandas, so executors do not need this package installed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tickerloom.operators.frames import salted_join

# Values beyond this many standard deviations are excluded when fitting, so that errors do not bias the profiles.
_INLIER_MAX_DEVIATION = 4.0
# Weight, in rows, of the market-wide prior. Shrinking towards it stabilises the estimates for small industries.
_MARKET_PRIOR_WEIGHT = 200.0
_MIN_VARIANCE = 0.05
_ERROR_DEVIATION_THRESHOLD = 6.0
_NORMAL_QUARTILE = 0.6745
_NORMAL_95_PERCENT = 1.96
_TAIL_WEIGHT_GRID = np.linspace(0.01, 2, 200)
_ROWS_PER_SOLVE = 1024


@dataclass(frozen=True)
class RatioScaler:
    """Standardises one ratio in two steps, so that valid values of a heavy-tailed ratio are not flagged as errors.

    The first step is ``z = (asinh(value / unit) - centre) / spread``. The second, ``asinh(tail * z) / tail``,
    compresses the remaining tails. It is close to the identity for a normally distributed ratio, where ``tail`` is small.
    """

    unit: float
    centre: float
    spread: float
    tail: float

    def standard(self, value_sql: str) -> str:
        return f"asinh({self.tail}D * (asinh({value_sql} / {self.unit}D) - {self.centre}D) / {self.spread}D) / {self.tail}D"

    def original(self, scaled_sql: str) -> str:
        return f"sinh(sinh({scaled_sql} * {self.tail}D) / {self.tail}D * {self.spread}D + {self.centre}D) * {self.unit}D"


def fit_market_scalers(
    ratios_df: DataFrame, ratio_names: Sequence[str]
) -> dict[str, RatioScaler]:
    """Fit a scaler for each ratio from its market-wide interquartile range and central 95% range."""
    probabilities_sql = "array(0.025, 0.25, 0.5, 0.75, 0.975)"
    quantiles_row = ratios_df.agg(
        *[
            expr(f"percentile_approx({name}, {probabilities_sql})")
            for name in ratio_names
        ]
    ).first()
    range_ratios = np.sinh(_TAIL_WEIGHT_GRID * _NORMAL_95_PERCENT) / np.sinh(
        _TAIL_WEIGHT_GRID * _NORMAL_QUARTILE
    )
    scalers = {}
    for name, quantiles in zip(ratio_names, quantiles_row):
        quantiles = quantiles or [0.0] * 5
        unit = max(map(abs, quantiles[1:4])) or 1.0
        lower, q1, median, q3, upper = (math.asinh(value / unit) for value in quantiles)
        tail = float(
            np.interp(
                (upper - lower) / (q3 - q1 or math.inf), range_ratios, _TAIL_WEIGHT_GRID
            )
        )
        scalers[name] = RatioScaler(
            unit,
            median,
            (q3 - q1) / 2 * tail / math.sinh(tail * _NORMAL_QUARTILE) or 1.0,
            tail,
        )
    return scalers


def standardise(ratios_df: DataFrame, scalers: dict[str, RatioScaler]) -> DataFrame:
    """Return ``ticker, year, industry_name`` with arrays of the raw (``values``) and scaled (``standard``) ratios.

    Companies with a null industry share the empty-string ``peer_group``.
    """
    scaled_exprs = [scaler.standard(name) for name, scaler in scalers.items()]
    return ratios_df.selectExpr(
        *("ticker", "year", "industry_name"),
        "coalesce(industry_name, '') AS peer_group",
        f"array({', '.join(scalers)}) AS values",
        f"array({', '.join(scaled_exprs)}) AS standard",
    )


def fit_peer_profiles(standardised_df: DataFrame) -> DataFrame:
    """Compute ``moments``, the flattened second-moment matrix of (1, ratio, ratio, ...), for each ``peer_group``."""
    max_deviation = _INLIER_MAX_DEVIATION

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for peer_group, group_pdf in batch.groupby("peer_group"):
                values = np.insert(
                    np.stack(group_pdf["standard"]).astype(float), 0, 1.0, axis=1
                )
                is_inlier = np.abs(values) <= max_deviation
                values = np.where(is_inlier, values, 0.0)
                weights = is_inlier.astype(float)
                sums = {
                    "total": (values.T @ values).ravel(),
                    "pairs": (weights.T @ weights).ravel(),
                }
                yield pd.DataFrame(
                    {
                        "peer_group": peer_group,
                        "cell": np.arange(values.shape[1] ** 2),
                        **sums,
                    }
                )

    cell_sums_df = (
        standardised_df.select("peer_group", "standard")
        .mapInPandas(
            compute_partial_sums,
            "peer_group string, cell bigint, total double, pairs double",
        )
        .groupBy("peer_group", "cell")
        .agg(F.sum("total").alias("total"), F.sum("pairs").alias("pairs"))
    )
    cell_window = Window.partitionBy("cell")
    market_moment = F.sum("total").over(cell_window) / greatest(
        F.sum("pairs").over(cell_window), lit(1.0)
    )
    return (
        cell_sums_df.withColumn(
            "moment",
            (col("total") + market_moment * _MARKET_PRIOR_WEIGHT)
            / (col("pairs") + _MARKET_PRIOR_WEIGHT),
        )
        .groupBy("peer_group")
        .agg(expr("sort_array(collect_list(struct(cell, moment))).moment AS moments"))
    )


def score(
    standardised_df: DataFrame, profiles_df: DataFrame, scalers: dict[str, RatioScaler]
) -> DataFrame:
    """Score each company-year against its peer group's profile.

    ``score`` is about 1 for a typical combination of ratios. ``suspect_ratio`` is the ratio least consistent with the
    others, at ``deviation`` standard deviations from its ``expected_value``. ``likely_error`` flags extreme outliers.
    """
    num_ratios = len(scalers)
    min_variance = _MIN_VARIANCE
    rows_per_solve = _ROWS_PER_SOLVE

    def score_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        moments = np.reshape(
            group_pdf["moments"].iloc[0], (num_ratios + 1, num_ratios + 1)
        )
        mean = moments[0, 1:]
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments[1:, 1:] - np.outer(mean, mean)
        )
        covariance = (
            eigenvectors * np.maximum(eigenvalues, min_variance)
        ) @ eigenvectors.T

        # Treat a missing ratio as an independent variable at its mean, which keeps the marginal of the others exact.
        values = np.stack(group_pdf["standard"]).astype(float)
        is_observed = np.isfinite(values)
        precision = np.linalg.inv(
            np.where(
                is_observed[:, :, None] & is_observed[:, None, :],
                covariance,
                np.eye(num_ratios),
            )
        )
        residuals = np.where(is_observed, values - mean, 0.0)
        weighted_residuals = np.einsum("nij,nj->ni", precision, residuals)
        precision_diag = np.einsum("nii->ni", precision)
        deviations = np.where(
            is_observed, np.abs(weighted_residuals) / np.sqrt(precision_diag), -1.0
        )
        suspect_index = (np.arange(len(group_pdf)), deviations.argmax(axis=1))
        return group_pdf[["ticker", "year", "industry_name", "values"]].assign(
            ratios_known=is_observed.sum(axis=1),
            score=np.sqrt(
                (residuals * weighted_residuals).sum(axis=1)
                / np.maximum(is_observed.sum(axis=1), 1)
            ),
            worst=suspect_index[1],
            deviation=np.maximum(deviations[suspect_index], 0.0),
            expected=(values - weighted_residuals / precision_diag)[suspect_index],
        )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group_pdf in batch.groupby(
                ["peer_group", np.arange(len(batch)) // rows_per_solve]
            ):
                yield score_group(group_pdf)

    joined_df = salted_join(
        standardised_df,
        profiles_df,
        "peer_group",
        "inner",
        ["ticker"],
        rows_per_salt=rows_per_solve,
    )
    scored_df = joined_df.mapInPandas(
        score_batches,
        "ticker string, year int, industry_name string, values array<double>,"
        " ratios_known int, score double, worst int, deviation double, expected double",
    )
    expected_value_exprs = [scaler.original("expected") for scaler in scalers.values()]
    return scored_df.selectExpr(
        *("ticker", "year", "industry_name", "ratios_known", "score"),
        f"IF(ratios_known > 0, array({', '.join(map(repr, scalers))})[worst], NULL) AS suspect_ratio",
        "values[worst] AS suspect_value",
        f"array({', '.join(expected_value_exprs)})[worst] AS expected_value",
        "deviation",
        f"deviation > {_ERROR_DEVIATION_THRESHOLD} AS likely_error",
    )

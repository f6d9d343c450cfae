"""Seasonality and growth estimation for the demand forecasts. Uses all periods and scales linearly with trip volume."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# Exponential decay factor: each year's weight relative to the following year.
YEARLY_DECAY = 0.6
# Periods above this multiple of their expected value are progressively downweighted as outliers.
OUTLIER_RATIO = 3.0


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(weights[order].cumsum(), weights.sum() / 2)]


def forecast_next_year(
    monthly_values: Mapping[int, float], year: int
) -> tuple[list[float], dict[int, float]]:
    """Return twelve monthly forecasts for ``year`` and the outlier weight of each historical month index.

    Seasonality is each month's median share of its year, so recurring peaks keep full weight and one-off spikes are
    downweighted. Growth is the median year-over-year factor and is not capped. Recent years have the most weight.
    """
    first_year = min(monthly_values, default=12 * (year - 1)) // 12
    values = np.zeros((year - first_year, 12))
    values.put(
        [index - 12 * first_year for index in monthly_values],
        list(monthly_values.values()),
    )
    if not values[-1].any():
        return [0.0] * 12, dict.fromkeys(monthly_values, 1.0)

    # A sparse year has a monthly median of zero, so it gets no weight in the seasonality estimate.
    recency_weights = YEARLY_DECAY ** np.arange(len(values))[::-1]
    medians = np.median(values, axis=1)
    shares = values / np.where(values.any(axis=1), values.sum(axis=1), 1)[:, None]
    year_weights = recency_weights * (medians if medians.any() else values.sum(axis=1))
    seasonality = np.array(
        [_weighted_median(month_shares, year_weights) for month_shares in shares.T]
    )
    expected = np.outer(
        medians, np.maximum(1, seasonality / (np.median(seasonality) or 1))
    )
    excess_ratio = np.divide(
        values, OUTLIER_RATIO * expected, out=np.ones_like(values), where=expected > 0
    )
    outlier_weights = np.maximum(1, excess_ratio) ** -2
    adjusted = outlier_weights * values + (1 - outlier_weights) * expected

    # Compare consecutive years only on months where both have trips, so a partial first year doesn't inflate growth.
    overlap = (
        (values[1:] > 0) & (values[:-1] > 0) & (medians[1:] * medians[:-1] > 0)[:, None]
    )
    has_overlap = overlap.any(axis=1)
    yoy_factors = (adjusted[1:] * overlap).sum(axis=1)[has_overlap] / (
        adjusted[:-1] * overlap
    ).sum(axis=1)[has_overlap]
    growth = (
        _weighted_median(yoy_factors, recency_weights[1:][has_overlap])
        if has_overlap.any()
        else 1.0
    )

    seasonal_profile = recency_weights @ adjusted
    month_weights = {
        index: outlier_weights.flat[index - 12 * first_year] for index in monthly_values
    }
    return (
        growth * adjusted[-1].sum() * seasonal_profile / seasonal_profile.sum()
    ).tolist(), month_weights

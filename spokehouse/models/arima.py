"""Fitting one series as a regression with ARIMA errors, inside a task.

The squared innovations are minimised in the frequency domain (Whittle, 1953). For a given moving-average part the best
autoregressive part follows from the Levinson-Durbin recursion, so one matrix product scores every order on a whole grid
of moving-average parts, and every candidate is stationary and invertible by construction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

MAX_AR_ORDER = 3

# The 5% critical value of the KPSS test of level stationarity.
_KPSS_CRITICAL_VALUE = 0.463
# The level at either end of a series is the mean of this many days.
_EDGE_DAYS = 30
# Moving-average parts are searched as artanh of their two reflection coefficients, which is dense near the unit circle.
# The grid is fine for one term; for two terms it is coarse, and its best points are refined afterwards.
_MA1_GRID = [(step / 20, 0) for step in range(-54, 55)]
_MA2_GRID_STEP = 0.3
_MA2_GRID = [
    (a * _MA2_GRID_STEP, b * _MA2_GRID_STEP)
    for a, b in product(range(-7, 8), (-3, -2, -1, 1, 2, 3))
]
# The search pools the spectrum into this many bands, narrow at both ends, where a unit root makes it steep.
_BANDS = 256


@dataclass(frozen=True)
class ArimaFit:
    """A fitted model. ``beta`` starts with the intercept, 0 for a differenced series, and is NaN where not fitted."""

    differences: int
    ar: np.ndarray
    ma: np.ndarray
    beta: np.ndarray
    sigma2: float
    bic: float
    forecast: np.ndarray
    standard_error: np.ndarray


class _Arma(NamedTuple):
    variance: float
    ar: np.ndarray
    ma: np.ndarray


def _corrected_bic(variance: float, count: int, parameters: int) -> float:
    """With the correction for small samples, which rules out a model that nearly has a parameter for every day."""
    return count * np.log(max(variance, 1e-12)) + parameters * np.log(
        count
    ) * count / max(count - parameters - 1, 1e-3)


def _select_identifiable_columns(design: np.ndarray) -> list[int]:
    """The intercept, and each further column that the earlier ones don't explain while there are two days for each."""
    moments, columns = design.T @ design, [0]
    for column in range(1, design.shape[1]):
        tried = [*columns, column]
        if (
            2 * len(tried) < len(design)
            and np.linalg.cond(moments[np.ix_(tried, tried)]) < 1e11
        ):
            columns = tried
    return columns


def _needs_differencing(residuals: np.ndarray) -> bool:
    count = len(residuals)
    width = min(int(12 * (count / 100) ** 0.25), count // 3) + 1
    long_run_variance = np.square(np.convolve(residuals, np.ones(width))).sum() / (
        width * count
    )
    return (
        np.square(np.cumsum(residuals)).sum()
        > _KPSS_CRITICAL_VALUE * count**2 * long_run_variance + 1e-9
    )


def _ma_coefficients(points: np.ndarray) -> np.ndarray:
    first, second = np.tanh(points).T
    return np.column_stack([first * (1 + second), second])


def _forecast_arma(
    values: list[float], shocks: list[float], ar: np.ndarray, ma: np.ndarray, steps: int
) -> np.ndarray:
    """Continue an ARMA process without further shocks."""
    for _ in range(steps):
        values.append(
            np.dot(ar, values[::-1][: len(ar)]) + np.dot(ma, shocks[::-1][: len(ma)])
        )
        shocks.append(0.0)
    return np.array(values[len(values) - steps :])


class ArimaFitter:
    """Fits series of up to ``longest`` days, sharing the work that doesn't depend on the series."""

    def __init__(self, longest: int) -> None:
        self._size = 1 << (longest + 1024).bit_length()
        edges = np.unique(
            np.round(
                (self._size // 2 + 1)
                * np.sin(np.linspace(0, np.pi / 2, _BANDS + 1)) ** 2
            )
        )
        self._band_starts = edges[:-1].astype(int)
        angles = np.pi * (edges[:-1] + edges[1:] - 1) / self._size
        self._cosines = np.cos(np.outer(np.arange(MAX_AR_ORDER + 1), angles))
        self._grid = np.array(_MA1_GRID + _MA2_GRID)
        self._grid_gains = self._inverse_gains(self._grid)

    def _inverse_gains(self, points: np.ndarray) -> np.ndarray:
        first, second = _ma_coefficients(points).T
        terms = np.column_stack(
            [1 + first**2 + second**2, 2 * first * (1 + second), 2 * second]
        )
        return 1 / (terms @ self._cosines[:3])

    def _autoregressions(
        self, power: np.ndarray, gains: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """For each AR order and each moving-average part, the best AR coefficients and the innovation variance."""
        covariances = gains @ (self._cosines * power).T
        coefficients = [np.empty((len(gains), 0))]
        variances = [covariances[:, 0]]
        for order in range(1, MAX_AR_ORDER + 1):
            known = coefficients[-1]
            last = (
                covariances[:, order]
                - (known * covariances[:, order - 1 : 0 : -1]).sum(axis=1)
            ) / variances[-1]
            coefficients.append(
                np.column_stack([known - last[:, None] * known[:, ::-1], last])
            )
            variances.append(variances[-1] * (1 - last**2))
        return coefficients, np.array(variances)

    def _refine(self, power: np.ndarray, starts: np.ndarray) -> list[_Arma]:
        """For each AR order, improve a two-term moving-average part by looking around it in ever smaller steps."""
        moves = np.array(list(product((0, -1, 1), repeat=2)))
        for halvings in range(1, 5):
            points = (starts[:, None] + moves * _MA2_GRID_STEP / 2**halvings).reshape(
                -1, 2
            )
            coefficients, variances = self._autoregressions(
                power, self._inverse_gains(points)
            )
            best = variances.argmin(axis=1)
            starts = points[best]
        return [
            _Arma(variances[p, best[p]], coefficients[p][best[p]], ma)
            for p, ma in enumerate(_ma_coefficients(starts))
        ]

    def _choose_arma(self, errors: np.ndarray, regressors: int) -> _Arma:
        """The ARMA model of least BIC."""
        power = np.abs(np.fft.rfft(errors, self._size)) ** 2 + 1e-12
        power[[0, -1]] /= 2
        power = np.add.reduceat(power, self._band_starts)
        coefficients, variances = self._autoregressions(power, self._grid_gains)
        ma_parts = _ma_coefficients(self._grid)
        candidates = []
        for p, q in product(range(MAX_AR_ORDER + 1), (0, 1)):
            best = np.argmin(
                np.where(self._grid[:, q:].any(axis=1), np.inf, variances[p])
            )
            candidates.append(
                _Arma(variances[p, best], coefficients[p][best], ma_parts[best, :q])
            )
        candidates += self._refine(power, self._grid[variances.argmin(axis=1)])
        sizes = [regressors + len(arma.ar) + len(arma.ma) for arma in candidates]
        possible = [
            n
            for n, size in enumerate(sizes)
            if size == regressors or 2 * size < len(errors)
        ]
        return candidates[
            min(
                possible,
                key=lambda n: _corrected_bic(
                    candidates[n].variance, len(errors), sizes[n]
                ),
            )
        ]

    def fit(self, series: np.ndarray, covariates: np.ndarray) -> ArimaFit:
        """Fit a series and forecast it over the rows by which ``covariates`` is longer."""
        count = len(series)
        horizon = len(covariates) - len(series)
        design = np.column_stack([np.ones(len(covariates)), covariates])
        fitted = _select_identifiable_columns(design[:count])
        coefficients = np.full(design.shape[1], np.nan)
        design = design[:, fitted]

        def regress(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            moments = table.T @ table
            beta = np.linalg.lstsq(moments[1:, 1:], moments[1:, 0], rcond=1e-12)[0]
            return beta, table[:, 0] - table[:, 1:] @ beta

        table = np.column_stack([series, design[:count]])
        differences = int(_needs_differencing(regress(table)[1]))
        if differences:
            # The level outside the series is taken from its first and last weeks, not from two single noisy days.
            before, after = (
                part.mean(axis=0, keepdims=True)
                for part in (table[:_EDGE_DAYS], table[-_EDGE_DAYS:])
            )
            table = np.diff(table, axis=0, prepend=before, append=after)
        _, ar, ma = self._choose_arma(regress(table)[1], len(fitted))

        whitening = np.fft.rfft([1, *-ar], self._size) / np.fft.rfft(
            [1, *ma], self._size
        )
        beta, shocks = regress(
            np.fft.irfft(np.fft.rfft(table.T, self._size) * whitening).T[:count]
        )
        coefficients[fitted] = beta
        # One imagined day with the variance of a Poisson count keeps the interval of a very short series open.
        sigma2 = (shocks @ shocks + abs(series.mean())) / (
            count + 1 - len(fitted) - len(ar) - len(ma)
        )

        quiet = [0.0] * MAX_AR_ORDER
        errors = series - design[:count] @ beta
        ahead = _forecast_arma(
            [*np.diff(errors, differences)[-MAX_AR_ORDER:]],
            [*shocks[-2:]],
            ar,
            ma,
            horizon,
        )
        response = np.array(
            [1.0, *_forecast_arma([*quiet, 1.0], [*quiet, 1.0], ar, ma, horizon - 1)]
        )
        if differences:
            ahead = errors[-1] + np.cumsum(ahead)
            response = np.cumsum(response)
        bic = _corrected_bic(sigma2, count, len(ar) + len(ma) + np.count_nonzero(beta))
        standard_error = np.sqrt(sigma2 * np.cumsum(response**2))
        return ArimaFit(
            differences,
            ar,
            ma,
            coefficients,
            sigma2,
            bic,
            design[count:] @ beta + ahead,
            standard_error,
        )

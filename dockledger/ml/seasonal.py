"""Seasonal forecasting for short monthly series, vectorised across the series in a task.

Each series is modelled as a piecewise linear trend plus yearly seasonality plus noise, following
Taylor and Letham, "Forecasting at Scale" (2018). A Bayesian linear regression is fitted for each
combination of trend and seasonality prior variances, and the forecasts are combined by Bayesian
model averaging.
"""

from itertools import product

import numpy as np

_MONTHS_BETWEEN_CHANGEPOINTS = 4
_YEARLY_HARMONICS = (1, 2)

# Prior variances of the terms, as multiples of the noise variance.
_LEVEL_VARIANCE = 1e3
_TREND_VARIANCES = (1e-4, 1e-2, 1.0)
_SEASON_VARIANCES = (1e-2, 1.0, 100.0)
# Rates of small suppliers are mostly noise, so more flexible models need much stronger evidence.
_PRIOR_WEIGHTS = (1.0, 0.03, 0.001)
# Prior noise standard deviation for prediction intervals. It matters most for short series.
_ASSUMED_NOISE = 0.1

_VARIANCES = np.array(list(product(_TREND_VARIANCES, _SEASON_VARIANCES)))[
    :, :, None, None
]
_PRIOR = np.outer(_PRIOR_WEIGHTS, _PRIOR_WEIGHTS).ravel()


def predict(
    months: np.ndarray, values: np.ndarray, future_months: np.ndarray
) -> np.ndarray:
    """Forecast the trend, seasonal component and variance of each series for `future_months`.

    `months` and `values` have one row per series, and months are given as month numbers. The
    covariance matrices depend only on which months were observed, so they are inverted once per
    distinct pattern of months. The einsum axes are s for series, v for prior variances, f for
    future months, and m and n for observed months.
    """
    n_obs = months.shape[1]
    patterns, pattern_idx = np.unique(months, axis=0, return_inverse=True)
    times = np.hstack([patterns, np.tile(future_months, (len(patterns), 1))])[
        :, None, :, None
    ]
    changepoints = np.arange(
        0, future_months[-1] - patterns.min(), _MONTHS_BETWEEN_CHANGEPOINTS
    )
    trend_basis = np.maximum(times - times[:, :, :1] - changepoints, 0.0)
    angles = 2 * np.pi / 12 * times * _YEARLY_HARMONICS
    fourier_basis = np.concatenate([np.sin(angles), np.cos(angles)], axis=-1)

    trend_cov = _LEVEL_VARIANCE + _VARIANCES[:, 0] * (trend_basis @ trend_basis.mT)
    seasonal_cov = _VARIANCES[:, 1] * (fourier_basis @ fourier_basis.mT)
    covariance = trend_cov + seasonal_cov + np.eye(n_obs + len(future_months))
    observed_cov = covariance[..., :n_obs, :n_obs]
    cross_cov = covariance[..., n_obs:, :n_obs]
    precision = np.linalg.inv(observed_cov)
    log_determinant = np.linalg.slogdet(observed_cov)[1]
    explained_var = (cross_cov @ precision * cross_cov).sum(axis=-1)
    conditional_var = (
        covariance.diagonal(axis1=-2, axis2=-1)[..., n_obs:] - explained_var
    )

    level = values.mean(axis=1, keepdims=True)
    dual_coefs = np.einsum("svmn,sn->svm", precision[pattern_idx], values - level)
    mahalanobis_sq = np.maximum(
        np.einsum("svm,sm->sv", dual_coefs, values - level), 1e-12
    )
    log_evidence = (
        -(log_determinant[pattern_idx] + (n_obs - 1) * np.log(mahalanobis_sq)) / 2
    )
    posterior = _PRIOR * np.exp(log_evidence - log_evidence.max(axis=1, keepdims=True))
    posterior /= posterior.sum(axis=1, keepdims=True)

    def average_models(estimates: np.ndarray) -> np.ndarray:
        return np.einsum("sv,svf->sf", posterior, estimates)

    trends = np.einsum(
        "svfm,svm->svf", trend_cov[pattern_idx, :, n_obs:, :n_obs], dual_coefs
    )
    seasonals = np.einsum(
        "svfm,svm->svf", seasonal_cov[pattern_idx, :, n_obs:, :n_obs], dual_coefs
    )
    within_var = ((mahalanobis_sq + _ASSUMED_NOISE**2) / n_obs)[
        ..., None
    ] * conditional_var[pattern_idx]
    between_var = (
        trends + seasonals - average_models(trends + seasonals)[:, None]
    ) ** 2
    return np.stack(
        [
            level + average_models(trends),
            average_models(seasonals),
            average_models(within_var + between_var),
        ],
        -1,
    )

"""The default per-area model: a level, daily seasonality and a residual that decays over the forecast horizon."""

import numpy as np

from carbonmix.models.contexts import HORIZON_HOURS
from carbonmix.models.forecaster import ArrayForecaster

_SPIKE_THRESHOLD = 4.5  # median absolute deviations, about three standard deviations
_HARMONICS = 4
_DECAY_RATES = np.array([0.95, 0.97, 0.99])


def create_daily_pattern_forecaster() -> ArrayForecaster:
    """Create the daily-pattern forecaster, which requires at least 48 hourly readings in an area's last week."""
    return ArrayForecaster("daily_pattern", fit_and_forecast, min_present=48)


def fit_and_forecast(histories: np.ndarray) -> np.ndarray:
    """Fit each row independently and forecast its next 24 hours. Rows must span a whole number of days."""
    median = np.nanmedian(histories, axis=1, keepdims=True)
    max_deviation = _SPIKE_THRESHOLD * np.nanmedian(
        np.abs(histories - median), axis=1, keepdims=True
    )
    max_deviation[max_deviation == 0] = np.inf
    clipped = np.clip(histories, median - max_deviation, median + max_deviation)

    level = _nanmean_or_zero(clipped, axis=1)[:, None]
    centred_days = (clipped - level).reshape(len(clipped), -1, 24)
    seasonality = np.fft.irfft(
        np.fft.rfft(_nanmean_or_zero(centred_days, axis=1))[:, : _HARMONICS + 1], 24
    )
    residuals = (centred_days - seasonality[:, None, :]).reshape(clipped.shape)

    decay = _select_decay_rate(residuals)[:, None] ** np.arange(1, HORIZON_HOURS + 1)
    return level + seasonality + _compute_recent_median(residuals) * decay


def _nanmean_or_zero(values: np.ndarray, axis: int) -> np.ndarray:
    """Return the mean ignoring NaNs, or zero if all values are NaN."""
    return np.nansum(values, axis) / np.maximum(np.isfinite(values).sum(axis), 1)


def _compute_recent_median(residuals: np.ndarray) -> np.ndarray:
    """Return the median of each row's last three non-missing values, so one outlier cannot shift the whole forecast."""
    last_three_indices = np.argsort(np.isfinite(residuals), axis=1, kind="stable")[
        :, -3:
    ]
    return np.nanmedian(
        np.take_along_axis(residuals, last_three_indices, axis=1), axis=1, keepdims=True
    )


def _select_decay_rate(
    residuals: np.ndarray, lead: int = HORIZON_HOURS // 2
) -> np.ndarray:
    """Select, per row, the hourly decay rate with the lowest MAE when forecasting its residuals `lead` hours ahead."""
    earlier = residuals[:, :-lead]
    later = residuals[:, lead:]
    errors = [
        _nanmean_or_zero(np.abs(later - earlier * rate**lead), axis=1)
        for rate in _DECAY_RATES
    ]
    return _DECAY_RATES[np.argmin(errors, axis=0)]

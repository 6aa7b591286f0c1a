"""Design matrix and ridge regressions for the seasonal model. This code runs on Spark executors."""

import numpy as np
import pyarrow as pa

from railtide.functions.calendar import WEEKEND_DAYS
from railtide.functions.clock import HOURS_PER_DAY
from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

HOURS_PER_YEAR = 8766
YEARLY_HARMONICS = 10

# Knots of the piecewise linear trend (its start and possible slope changes), as fractions of the training span.
TREND_KNOTS = (0.0, 0.2, 0.4, 0.6, 0.8)

# Term groups in column order: (number of columns, prior scale as a fraction of mean ridership).
TERMS = {
    "level": (1, 100.0),
    "trend per year": (len(TREND_KNOTS), 0.03),
    "weekend": (1, 0.3),
    "weekday": (7, 0.02),
    "yearly": (2 * YEARLY_HARMONICS, 0.1),
    "any holiday": (1, 0.3),
}

# Prior scale of the per-holiday terms, which follow TERMS with one column per holiday in the calendar.
HOLIDAY_PRIOR_SCALE = 0.05

# Yearly seasonality extrapolates poorly from less than a full year, so its prior scale is multiplied by this factor.
PARTIAL_YEAR_DAMPING = 0.1

# Each hour is expected to grow in proportion to an external trend. This sets the prior scale of its deviation.
EXTERNAL_TREND_TERMS = {"trend per year": (1, 0.3)}

# Noise prior: the standard deviation as a fraction of the mean, and its weight in days of pseudo-observations.
ASSUMED_NOISE, ASSUMED_NOISE_DAYS = 0.1, 2


def _build_design_matrix(
    n_holidays: int, fit_trend: bool, *inputs: np.ndarray
) -> np.ndarray:
    """Build one row of ``TERMS`` per hour index. ``first_hour`` and ``span`` define the training period."""
    hour, holiday, growth, first_hour, span = (
        np.reshape(values, (-1, 1)) for values in inputs
    )
    weekday = hour // HOURS_PER_DAY % 7
    angle = (
        2
        * np.pi
        * (hour % HOURS_PER_YEAR)
        / HOURS_PER_YEAR
        * np.arange(1, YEARLY_HARMONICS + 1)
    )
    return np.hstack(
        [
            np.ones(hour.shape),
            (
                np.maximum(hour - first_hour - span * np.array(TREND_KNOTS), 0)
                / HOURS_PER_YEAR
                if fit_trend
                else growth
            ),
            (weekday == np.array(WEEKEND_DAYS)).any(axis=1, keepdims=True),
            weekday == np.arange(7),
            np.sin(angle),
            np.cos(angle),
            holiday > 0,
            holiday == np.arange(1, n_holidays + 1),
        ]
    )


def _fit_series(n_holidays: int, fit_trend: bool, *history: np.ndarray) -> np.ndarray:
    """Return [first hour, span, coefficients...]. An initial fit estimates the noise, which sets the final penalty."""
    hour, holiday, growth, count, mean = history
    first_hour, span = hour[0], hour[-1] - hour[0]
    level = np.abs(mean).mean() or 1.0
    design_matrix = _build_design_matrix(
        n_holidays, fit_trend, hour, holiday, growth, first_hour, span
    )
    target = mean / level - growth
    sample_weight = count / count.mean()
    damping = {"yearly": PARTIAL_YEAR_DAMPING} if span < HOURS_PER_YEAR else {}
    term_groups = (
        TERMS
        | ({} if fit_trend else EXTERNAL_TREND_TERMS)
        | {"holiday": (n_holidays, HOLIDAY_PRIOR_SCALE)}
    )
    prior_scales = np.concatenate(
        [
            np.full(width, scale * damping.get(name, 1))
            for name, (width, scale) in term_groups.items()
        ]
    )
    gram = (design_matrix.T * sample_weight) @ design_matrix
    moment = (design_matrix.T * sample_weight) @ target

    def solve_ridge(noise_variance: float) -> np.ndarray:
        return np.linalg.solve(gram + np.diag(noise_variance / prior_scales**2), moment)

    residual_ss = (
        sample_weight @ (target - design_matrix @ solve_ridge(ASSUMED_NOISE**2)) ** 2
    )
    noise_variance = (residual_ss + ASSUMED_NOISE_DAYS * ASSUMED_NOISE**2) / (
        len(hour) + ASSUMED_NOISE_DAYS
    )
    coefficients = solve_ridge(noise_variance)
    coefficients[1] += not fit_trend
    return np.concatenate([[first_hour, span], level * coefficients])


def fit_batch(n_holidays: int, fit_trend: bool, daily_records: pa.Array) -> pa.Array:
    """Fit one regression per list of daily records (hour index, holiday, external growth, row count, mean)."""
    histories = (
        [field.to_numpy() for field in history.values.flatten()]
        for history in daily_records
    )
    return pa.array(
        [_fit_series(n_holidays, fit_trend, *history) for history in histories],
        pa.list_(pa.float64()),
    )


def predict_batch(
    n_holidays: int, fit_trend: bool, models: pa.Array, *inputs: pa.Array
) -> pa.Array:
    """Predict each row from its hour index, holiday and growth using its own model, or return null if it has none."""
    has_model = models.is_valid().to_numpy(zero_copy_only=False)
    predictions = np.zeros(len(has_model))
    if has_model.any():
        params = models.flatten().to_numpy().reshape(has_model.sum(), -1)
        design_matrix = _build_design_matrix(
            n_holidays,
            fit_trend,
            *(column.to_numpy()[has_model] for column in inputs),
            *params[:, :2].T
        )
        predictions[has_model] = np.einsum("ij,ij->i", design_matrix, params[:, 2:])
    return pa.array(predictions, mask=~has_model)

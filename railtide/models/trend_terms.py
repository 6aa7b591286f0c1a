"""Build the changepoint model's design matrix and fit the model from Gram matrices. This code runs on executors.

All magnitudes are scaled so that each series' time span and maximum absolute ridership are 1.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from railtide.functions.calendar import WEEKEND_DAYS
from railtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, MICROS_PER_HOUR
from railtide.models.seasonal_terms import HOURS_PER_YEAR, YEARLY_HARMONICS
from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Term groups with a normal prior, in column order, as (column count, prior standard deviation). They are followed by
# one term per calendar holiday and one per candidate changepoint.
TERMS = {
    "line": (2, 5.0),
    "hour": (HOURS_PER_DAY, 1.0),
    "weekday": (7, 0.3),
    "weekend hour": (HOURS_PER_DAY, 0.3),
    "yearly": (2 * YEARLY_HARMONICS, 0.1),
    "holiday hour": (HOURS_PER_DAY, 0.3),
}
HOLIDAY_PRIOR_SCALE = 0.05

# With less history than this, a seasonal component can be confounded with a trend change, so it gets a very tight prior.
MIN_HISTORY_HOURS = {
    "hour": 2 * HOURS_PER_DAY,
    "weekday": HOURS_PER_WEEK,
    "weekend hour": HOURS_PER_WEEK,
    "yearly": HOURS_PER_YEAR,
}
UNOBSERVED_CYCLE_PRIOR_SCALE = 0.002

# Lower and upper bounds on the noise variance.
NOISE_RANGE = (1e-8, 1.0)

_MAX_STEPS = 500
_WEEKEND_CONTRAST = np.isin(np.arange(7), WEEKEND_DAYS) - len(WEEKEND_DAYS) / 7


def _build_design_matrix(
    n_holidays: int, micros: np.ndarray, holiday: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Build one row of terms per timestamp. ``times`` holds the series' start, candidate changepoints and end."""
    hour = micros[:, None] // MICROS_PER_HOUR
    span = max(times[-1] - times[0], 1)
    is_hour = hour % HOURS_PER_DAY == np.arange(HOURS_PER_DAY)
    weekday = hour // HOURS_PER_DAY % 7
    angle = (
        2
        * np.pi
        * (hour % HOURS_PER_YEAR)
        / HOURS_PER_YEAR
        * np.arange(1, YEARLY_HARMONICS + 1)
    )
    # Seasonal terms have zero mean so that the trend captures the level.
    return np.hstack(
        [
            np.ones(hour.shape),
            (micros[:, None] - times[0]) / span,
            is_hour - 1 / HOURS_PER_DAY,
            (weekday == np.arange(7)) - 1 / 7,
            is_hour * _WEEKEND_CONTRAST[weekday],
            np.sin(angle),
            np.cos(angle),
            is_hour * (holiday[:, None] > 0),
            holiday[:, None] == np.arange(1, n_holidays + 1),
            np.maximum(micros[:, None] - times[1:-1], 0) / span,
        ]
    )


def compute_block_gram_matrices(
    n_holidays: int, blocks: pa.Array
) -> Iterator[pa.Array]:
    """Yield the flattened Gram matrix of the model terms and scaled target for each block of rows.

    Matrices are yielded one at a time because each can be far larger than a short input block.
    """
    for block in blocks:
        micros, holiday, target = (
            field.to_numpy() for field in block["rows"].values.flatten()
        )
        design_matrix = _build_design_matrix(
            n_holidays, micros, holiday, block["_times"].values.to_numpy()
        )
        augmented = np.column_stack([design_matrix, target / block["_scale"].as_py()])
        yield pa.array([(augmented.T @ augmented).ravel()], pa.list_(pa.float64()))


def solve_lasso(gram: np.ndarray, moment: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize x'Gx / 2 - m'x + penalty * sum(|x|) exactly with an active-set method (Osborne et al., 2000).

    Adjacent changepoint terms are so collinear that coordinate descent would take thousands of sweeps to converge.
    """
    weights = np.zeros(len(moment))
    signs = np.zeros(len(moment))
    for _ in range(_MAX_STEPS):
        active = np.flatnonzero(signs)
        proposed = np.zeros(len(moment))
        proposed[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (moment - penalty * signs)[active]
        )
        zero_crossings = np.flatnonzero(proposed * signs < 0)
        if len(zero_crossings):
            step_sizes = weights[zero_crossings] / (weights - proposed)[zero_crossings]
            weights += step_sizes.min() * (proposed - weights)
            weights[zero_crossings[step_sizes.argmin()]] = signs[
                zero_crossings[step_sizes.argmin()]
            ] = 0
            continue
        weights = proposed
        neg_gradient = (moment - gram @ proposed) * (signs == 0)
        if np.abs(neg_gradient).max(initial=0) <= penalty:
            break
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return weights


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return max(augmented_weights @ gram @ augmented_weights, 0)


def _find_posterior_mode(
    gram: np.ndarray, prior_stds: np.ndarray, prior_scale: float, noise_var: float
) -> tuple[float, np.ndarray]:
    """Alternately update the weights and noise variance; return the negative log posterior and the weights."""
    n_rows, n_ridge = gram[0, 0], len(prior_stds)
    jittered = gram + 1e-13 * n_rows * np.eye(len(gram))
    for _ in range(_MAX_STEPS):
        # With the slope changes fixed, the other weights solve a ridge regression, so they can be eliminated.
        ridge_solution = np.linalg.solve(
            jittered[:n_ridge, :n_ridge] + np.diag(noise_var / prior_stds**2),
            jittered[:n_ridge, n_ridge:],
        )
        schur_complement = (
            jittered[n_ridge:, n_ridge:] - jittered[n_ridge:, :n_ridge] @ ridge_solution
        )
        slope_changes = solve_lasso(
            schur_complement[:-1, :-1],
            schur_complement[:-1, -1],
            noise_var / prior_scale,
        )
        weights = np.concatenate(
            [
                ridge_solution[:, -1] - ridge_solution[:, :-1] @ slope_changes,
                slope_changes,
            ]
        )
        rss = _squared_error(gram, weights)
        prev_noise_var = noise_var
        noise_var = np.clip(rss / n_rows, *NOISE_RANGE)
        if abs(noise_var - prev_noise_var) <= 1e-6 * noise_var:
            break
    neg_log_prior = ((weights[:n_ridge] / prior_stds) ** 2).sum() / 2 + np.abs(
        slope_changes
    ).sum() / prior_scale
    return (n_rows * np.log(noise_var) + rss / noise_var) / 2 + neg_log_prior, weights


def _estimate_map_weights(
    n_holidays: int, prior_scale: float, flat_gram: np.ndarray, times: np.ndarray
) -> list[np.ndarray]:
    """Return the MAP weights of each ``TERMS`` group, followed by the holiday weights and the slope changes."""
    span_hours = (times[-1] - times[0]) / MICROS_PER_HOUR
    groups = TERMS | {"holiday": (n_holidays, HOLIDAY_PRIOR_SCALE)}
    prior_stds = np.concatenate(
        [
            np.full(
                width,
                (
                    std
                    if span_hours >= MIN_HISTORY_HOURS.get(name, 0)
                    else UNOBSERVED_CYCLE_PRIOR_SCALE
                ),
            )
            for name, (width, std) in groups.items()
        ]
    )
    gram = flat_gram.reshape(len(prior_stds) + len(times) - 1, -1)
    # The posterior can have both a low-noise and a high-noise mode, so start the search from both variance bounds.
    _, weights = min(
        (
            _find_posterior_mode(gram, prior_stds, prior_scale, noise_var)
            for noise_var in NOISE_RANGE
        ),
        key=lambda mode: mode[0],
    )
    return np.split(weights, list(accumulate(width for width, _ in groups.values())))


def _fit_series(
    n_holidays: int, prior_scale: float, flat_gram: np.ndarray, times: np.ndarray
) -> dict:
    weights = _estimate_map_weights(n_holidays, prior_scale, flat_gram, times)
    (
        (level, slope),
        hour,
        weekday,
        weekend_hour,
        yearly,
        holiday_hour,
        holiday,
        slope_changes,
    ) = weights
    return {
        "level": level,
        "slope": slope,
        "bends": slope_changes,
        "daily": hour - hour.mean(),
        "weekly": (
            (weekday - weekday.mean())[:, None]
            + np.outer(_WEEKEND_CONTRAST, weekend_hour)
        ).ravel(),
        "yearly": yearly,
        "holidays": np.append(np.zeros(HOURS_PER_DAY), holiday[:, None] + holiday_hour),
    }


def _iter_series(*columns: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    return zip(*((entry.values.to_numpy() for entry in column) for column in columns))


def fit_batch(
    n_holidays: int, prior_scales: pa.Array, grams: pa.Array, times: pa.Array
) -> pa.Array:
    """Fit the MAP weights of each series, with seasonal and holiday effects arranged as hourly lookup tables."""
    series = zip(prior_scales.to_pylist(), _iter_series(grams, times))
    array_fields = dict.fromkeys(
        ("bends", "daily", "weekly", "yearly", "holidays"), pa.list_(pa.float64())
    )
    result_type = pa.struct(
        {"level": pa.float64(), "slope": pa.float64(), **array_fields}
    )
    return pa.array(
        [
            _fit_series(n_holidays, prior_scale, *inputs)
            for prior_scale, inputs in series
        ],
        result_type,
    )


def evaluate_priors_batch(
    n_holidays: int,
    prior_scales: Sequence[float],
    train_grams: pa.Array,
    validation_grams: pa.Array,
    times: pa.Array,
) -> pa.Array:
    """Fit each series on ``train_grams`` at each prior scale; return the slope changes and train and validation RMSE."""

    def evaluate_prior(
        prior_scale: float,
        train_gram: np.ndarray,
        validation_gram: np.ndarray,
        times: np.ndarray,
    ) -> tuple:
        groups = _estimate_map_weights(n_holidays, prior_scale, train_gram, times)
        weights = np.concatenate(groups)
        grams = (
            flat_gram.reshape(len(weights) + 1, -1)
            for flat_gram in (train_gram, validation_gram)
        )
        return (
            prior_scale,
            groups[-1],
            *(np.sqrt(_squared_error(gram, weights) / gram[0, 0]) for gram in grams),
        )

    error_fields = dict.fromkeys(("train_error", "validation_error"), pa.float64())
    result_type = pa.struct(
        {"prior_scale": pa.float64(), "bends": pa.list_(pa.float64()), **error_fields}
    )
    series = _iter_series(train_grams, validation_grams, times)
    return pa.array(
        [
            [evaluate_prior(prior_scale, *inputs) for prior_scale in prior_scales]
            for inputs in series
        ],
        pa.list_(result_type),
    )

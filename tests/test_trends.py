"""Tests for the changepoint model on synthetic series with known trend, seasonality and holiday effects."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtide import cli
from railtide.models import TrendForecaster
from railtide.models.trend import COMPONENTS
from railtide.models.trend_terms import solve_lasso
from railtide.plans import inputs
from railtide.sources.tables import get_table_path
from tests.helpers import at, make_df, rmse

SCHEMA = "line string, ts timestamp_ntz, ridership double"
ROWS, LONG_ROWS = 2000, 20_000
HOLIDAY_MONTH_DAY = (2, 22)


def get_candidate_changepoint_indices(num_rows: int) -> list[int]:
    last_index = math.floor(0.8 * num_rows) - 1
    return [
        round(candidate * last_index / min(25, last_index))
        for candidate in range(1, min(25, last_index) + 1)
    ]


def make_synthetic_series(
    line, num_rows, candidate=None, slope_change=0.0, noise=0.0, yearly=0.0, beyond=0
):
    """Build hourly rows trending up 12 per day from 5,000, with seasonality, a holiday and an optional changepoint."""
    hours = np.arange(num_rows + beyond)
    changepoint_term = (
        slope_change
        * np.maximum(
            hours - get_candidate_changepoint_indices(num_rows)[candidate - 1], 0
        )
        if candidate
        else 0
    )
    seasonality = 800 * np.sin(hours * math.tau / 24) - 350 * (
        np.isin(hours // 24 % 7, (3, 4)) - 2 / 7
    )
    values = (
        5000
        + (12 * hours + changepoint_term) / 24
        + seasonality
        + yearly * np.cos(hours * math.tau / 8766)
    )
    values += np.random.default_rng(1).normal(0, noise, len(hours))
    timestamps = map(at, hours.tolist())
    return [
        (line, ts, value - 900 * ((ts.month, ts.day) == HOLIDAY_MONTH_DAY))
        for ts, value in zip(timestamps, values.tolist())
    ]


@pytest.fixture(scope="module")
def counts(spark):
    rows = make_synthetic_series("straight", ROWS) + make_synthetic_series(
        "straight with years", LONG_ROWS, yearly=600
    )
    rows += (
        make_synthetic_series("up", ROWS, 1, 30)
        + make_synthetic_series("down", ROWS, 25, -40)
        + make_synthetic_series("short", 100, 12, 900)
    )
    rows += make_synthetic_series("noisy", LONG_ROWS, 17, -20, noise=150, yearly=600)
    return make_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def model(counts):
    return TrendForecaster.fit(counts, ["line"])


@pytest.fixture(scope="module")
def found(model):
    return model.changepoints().toPandas().set_index(["line", "candidate"]).sort_index()


@pytest.mark.parametrize("line", ["straight", "straight with years"])
def test_linear_trend_has_no_changepoints(found, line):
    assert not found.is_changepoint[line].any()
    assert np.allclose(found.slope_before[line], 12, atol=0.05)


@pytest.mark.parametrize(
    "line, candidate, change", [("up", 1, 30), ("down", 25, -40), ("short", 12, 900)]
)
def test_sharp_slope_change_is_the_only_changepoint(found, line, candidate, change):
    assert found.loc[line].query("is_changepoint").index.tolist() == [candidate]
    assert found.slope_change[line, candidate] == pytest.approx(change, rel=0.02)


def test_detects_changepoint_under_noise_with_sparse_slope_changes(found):
    slope_changes = found.slope_change["noisy"]
    assert slope_changes.idxmin() == 17 and slope_changes.sum() == pytest.approx(
        -20, abs=0.5
    )
    assert (slope_changes == 0).sum() >= 10


def test_decomposition_recovers_known_components(model, counts):
    components_pdf = (
        model.components(counts.where("line = 'straight with years'"))
        .toPandas()
        .sort_values("ts")
    )
    hours = np.arange(LONG_ROWS)
    assert np.allclose(
        components_pdf[list(COMPONENTS)].sum(axis=1), components_pdf.fitted
    )
    assert np.allclose(components_pdf.fitted, components_pdf.ridership, atol=0.5)
    assert np.allclose(components_pdf.trend, 5000 + hours / 2, atol=0.5)
    assert np.allclose(
        components_pdf.daily, 800 * np.sin(hours * math.tau / 24), atol=0.5
    )
    assert np.allclose(
        components_pdf.yearly, 600 * np.cos(hours * math.tau / 8766), atol=0.5
    )
    assert set(components_pdf.holiday.round()) == {0, -900}


def test_fit_is_invariant_to_block_size_and_tight_prior_suppresses_changepoints(
    counts, found
):
    noisy_df = counts.where("line = 'noisy'")
    small_block_pdf = (
        TrendForecaster.fit(noisy_df, ["line"], block_rows=300)
        .changepoints()
        .toPandas()
        .sort_values("candidate")
    )
    assert np.allclose(
        small_block_pdf.slope_change, found.slope_change["noisy"], atol=1e-3
    )
    assert (
        TrendForecaster.fit(noisy_df, ["line"], prior_scale=1e-6)
        .changepoints()
        .where("is_changepoint")
        .isEmpty()
    )


def test_trends_job_covers_every_line_of_edge_case_data(spark, awkward_dir, tmp_path):
    cli.main(["trends", get_table_path(awkward_dir, "line_hours"), str(tmp_path)])
    counts_pdf = inputs.line_counts(spark, awkward_dir).toPandas().sort_values("ts")
    changepoints_pdf = (
        spark.read.parquet(f"{tmp_path}/changepoints")
        .toPandas()
        .sort_values("candidate")
    )
    components_pdf = spark.read.parquet(f"{tmp_path}/components").toPandas()
    assert len(components_pdf) == len(counts_pdf) and np.isfinite(
        components_pdf[[*COMPONENTS, "fitted"]]
    ).all(axis=None)
    for line, line_counts in counts_pdf.groupby("line"):
        line_changepoints = changepoints_pdf[changepoints_pdf.line == line]
        assert (
            line_changepoints.ts.tolist()
            == line_counts.ts.iloc[
                get_candidate_changepoint_indices(len(line_counts))
            ].tolist()
        )
        slopes = (line_changepoints.slope_before + line_changepoints.slope_change)[:-1]
        segment_days = line_changepoints.ts.diff()[1:] / pd.Timedelta(days=1)
        assert np.allclose(slopes, line_changepoints.slope_before[1:]) and np.allclose(
            slopes * segment_days.to_numpy(), line_changepoints.trend.diff()[1:]
        )
    joined_pdf = changepoints_pdf.merge(components_pdf, on=["line", "ts"])
    assert len(joined_pdf) == len(changepoints_pdf) and np.allclose(
        joined_pdf.trend_x, joined_pdf.trend_y
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1e-4, 0.01, 0.3, 10]))
def test_lasso_matches_brute_force_search_over_sign_patterns(seed, penalty):
    rng = np.random.default_rng(seed)
    hinge_features = np.maximum(
        np.linspace(0, 1, 40)[:, None] - [0, 0.2, 0.3, 0.35, 0.7], 0
    )
    gram = hinge_features.T @ hinge_features
    moment = hinge_features.T @ rng.normal(size=40).cumsum()

    def compute_objective(weights):
        return (
            weights @ gram @ weights / 2
            - moment @ weights
            + penalty * np.abs(weights).sum()
        )

    def solve_stationary_point(signs):
        active_mask = np.outer(signs, signs) != 0
        return np.linalg.lstsq(
            gram * active_mask,
            (moment - penalty * np.array(signs)) * active_mask.diagonal(),
        )[0]

    min_objective = min(
        compute_objective(solve_stationary_point(signs))
        for signs in product((-1, 0, 1), repeat=5)
    )
    assert compute_objective(solve_lasso(gram, moment, penalty)) == pytest.approx(
        min_objective, abs=1e-7
    )

"""Tests for per-series prior selection and trend forecast prediction intervals."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from railtide import cli
from railtide.functions.clock import timestamp_ntz_literal
from railtide.models import Forecaster, TrendForecaster
from railtide.plans import inputs
from railtide.sources.tables import get_table_path
from tests.helpers import at, make_df, rmse, collect_sorted
from tests.test_trends import (
    ROWS,
    SCHEMA,
    get_candidate_changepoint_indices,
    make_synthetic_series,
)

FORECAST_HORIZON = 720
STIFF, LOOSE = 1e-6, 0.5


def make_heteroscedastic_series():
    """Build a linear-trend series whose noise standard deviation is ten times higher from 06:00 to midnight."""
    low_noise_rows, high_noise_rows = (
        make_synthetic_series("straight", ROWS, noise=noise, beyond=FORECAST_HORIZON)
        for noise in (20, 200)
    )
    return [
        night_row if night_row[1].hour < 6 else day_row
        for night_row, day_row in zip(low_noise_rows, high_noise_rows)
    ]


@pytest.fixture(scope="module")
def split(spark):
    rows = (
        make_synthetic_series("bent", ROWS, 20, -60, noise=50, beyond=FORECAST_HORIZON)
        + make_heteroscedastic_series()
        + make_synthetic_series("closed", 300, 9, 90)
    )
    df = make_df(
        spark,
        [*rows, ("bent", at(ROWS + 0.5), float("nan")), ("opened", at(ROWS), 7.0)],
        SCHEMA,
    )
    return [
        df.where((col("ts") < timestamp_ntz_literal(at(ROWS))) == is_train)
        for is_train in (True, False)
    ]


@pytest.fixture(scope="module")
def model(spark, split):
    prior_rows = [
        ("bent", LOOSE),
        ("straight", STIFF),
        ("straight", LOOSE),
        ("closed", None),
    ]
    return TrendForecaster.fit(
        split[0],
        ["line"],
        own_priors=make_df(spark, prior_rows, "line string, prior_scale double"),
    )


@pytest.fixture(scope="module")
def bands(model, split):
    return (
        model.predict_bands(*split)
        .toPandas()
        .dropna()
        .sort_values("ts")
        .set_index("line")
    )


def test_prediction_intervals_have_nominal_coverage_day_and_night(bands):
    linear_pdf = bands.loc["straight"]
    is_covered = linear_pdf.ridership.between(linear_pdf.lower, linear_pdf.upper)
    assert is_covered.groupby(
        linear_pdf.ts.dt.hour < 6
    ).mean().tolist() == pytest.approx([0.8, 0.8], abs=0.15)
    day_width, night_width = (
        (linear_pdf.upper - linear_pdf.lower).groupby(linear_pdf.ts.dt.hour < 6).mean()
    )
    assert day_width > 4 * night_width


def test_forecast_variance_growth_matches_simulated_changepoints(model, bands):
    slope_changes = (
        model.changepoints().where("line = 'bent'").toPandas().slope_change.to_numpy()
        / 24
    )
    rng = np.random.default_rng(3)
    num_simulations = 20_000
    simulated_changes = rng.choice(
        slope_changes, (num_simulations, FORECAST_HORIZON)
    ) * (
        rng.random((num_simulations, FORECAST_HORIZON))
        < 25 / get_candidate_changepoint_indices(ROWS)[-1]
    )
    simulated_variance = (simulated_changes @ np.arange(FORECAST_HORIZON, 0, -1)).var()
    piecewise_pdf = bands.loc["bent"]
    variances = (
        (piecewise_pdf.upper - piecewise_pdf.predicted) / NormalDist().inv_cdf(0.9)
    ).to_numpy() ** 2
    assert variances[-1] - variances[23] == pytest.approx(simulated_variance, rel=0.1)


def test_trend_outlook_writes_ordered_bounds_for_every_line_of_edge_case_data(
    spark, awkward_dir, tmp_path
):
    cli.main(
        [
            "trend-outlook",
            get_table_path(awkward_dir, "line_hours"),
            str(tmp_path),
            "--days",
            "2",
        ]
    )
    outlook_pdf = spark.read.parquet(f"{tmp_path}/outlook").toPandas()
    lines = collect_sorted(
        inputs.line_counts(spark, awkward_dir).select("line").distinct()
    )
    assert outlook_pdf.groupby("line").size().to_dict() == {
        line: 48 for (line,) in lines
    }
    assert (
        outlook_pdf.eval("0 <= lower <= predicted <= upper").all()
        and np.isfinite(outlook_pdf.upper).all()
    )
    assert isinstance(Forecaster.load(spark, f"{tmp_path}/model"), TrendForecaster)

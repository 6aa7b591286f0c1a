"""Test forecasters: holdout accuracy, data leakage, short and constant series, and model persistence."""

import json
import logging
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from railtide import Forecaster, split_by_date
from railtide.functions.calendar import HOLIDAYS
from railtide.functions.clock import timestamp_ntz_literal
from railtide.models import NextHourForecaster
from railtide.models.next_hour import LAGS, ROLLING_WINDOWS
from railtide.operators.holdout import train_cutoff, get_max_timestamp
from railtide.plans import features_sql, forecasts, inputs, inputs_sql
from railtide.sources.tables import read_table, get_table_path
from tests.helpers import (
    assert_tables_equal,
    at,
    make_df,
    rmse,
    run_sql,
    collect_sorted,
)

COUNTS_SCHEMA = "line string, ts timestamp_ntz, ridership double"

# Enough trees to show that a model learns; training with the full number takes minutes.
FEW_TREES = 12


def check_and_join_forecasts(result, expected, join_keys=("line", "ts")):
    """Assert that the forecasts cover exactly the expected rows, and return them joined to those rows."""
    result = result.toArrow().to_pandas()
    joined = result.merge(
        expected, on=list(join_keys), suffixes=("", "_expected"), validate="one_to_one"
    )
    assert len(result) == len(expected) == len(joined) > 0
    assert np.allclose(joined.ridership, joined.ridership_expected)
    assert np.isfinite(joined.predicted).all() and (joined.predicted >= 0).all()
    return joined


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def test_rows(data_dir):
    """Return the holdout rows of the line counts, with naive baseline forecasts."""
    sql = f"""SELECT *, count(*) FILTER (split = 'train') OVER by_line AS n_train,
                     avg(ridership) FILTER (split = 'train') OVER by_line AS train_mean,
                     lag(ridership) OVER (by_line ORDER BY ts) AS previous,
                     row_number() OVER (PARTITION BY line, split ORDER BY ts) AS step
              FROM ({inputs_sql.LINE_COUNTS}) WINDOW by_line AS (PARTITION BY line) QUALIFY split = 'test'"""
    return run_sql(sql, data_dir).to_pandas()


def test_seasonal_forecasts_beat_training_mean(spark, data_dir, test_rows):
    rows = check_and_join_forecasts(
        forecasts.forecast_seasonal(spark, data_dir), test_rows[test_rows.n_train >= 2]
    )
    assert rmse(rows.ridership, rows.predicted) < 0.6 * rmse(
        rows.ridership, rows.train_mean
    )


def test_sequence_forecasts_beat_previous_value(spark, data_dir, test_rows):
    rows = check_and_join_forecasts(
        forecasts.forecast_sequence(spark, data_dir), test_rows[test_rows.step > 168]
    )
    assert rmse(rows.ridership, rows.predicted) < 0.7 * rmse(
        rows.ridership, rows.previous
    )


def test_day_ahead_forecasts_beat_training_mean(spark, data_dir, test_rows):
    expected = test_rows[(test_rows.n_train > 168) & (test_rows.step <= 24)]
    rows = check_and_join_forecasts(
        forecasts.forecast_day_ahead_recursive(spark, data_dir),
        expected,
        ("line", "ts", "step"),
    )
    assert rmse(rows.ridership, rows.predicted) < 0.6 * rmse(
        rows.ridership, rows.train_mean
    )


def test_backtest_folds(spark, data_dir):
    sql = f"""
        WITH folded AS (SELECT *, unnest([1, 2, 3]) AS fold, max(ts) OVER () AS latest FROM ({inputs_sql.LINE_COUNTS})),
        cut AS (SELECT *, ts <= latest - to_days(30 * fold) AS is_train FROM folded
                WHERE ts <= latest - to_days(30 * (fold - 1))),
        based AS (SELECT *, avg(ridership) FILTER (is_train) OVER (PARTITION BY fold, line) AS mean FROM cut)
        SELECT fold, line, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
               sqrt(avg(pow(ridership - mean, 2)) FILTER (NOT is_train)) AS baseline_rmse
        FROM based GROUP BY ALL HAVING n_train >= 672 AND n_test > 0"""
    folds = forecasts.backtest_seasonal(spark, data_dir).toArrow()
    assert_tables_equal(folds.drop(["rmse", "mae", "mape"]), run_sql(sql, data_dir))
    folds = folds.to_pandas()
    assert (folds.rmse >= folds.mae).all()
    assert (folds.n_test * folds.rmse**2).sum() < (
        folds.n_test * folds.baseline_rmse**2
    ).sum()


def query_holdout(sql: str, data_dir: str):
    return run_sql(
        f"SELECT *, {inputs_sql.SPLIT} FROM ({sql}) QUALIFY split = 'test'", data_dir
    ).to_pandas()


def test_boosted_line_forecasts_beat_lag_24_baseline(spark, sample_dir):
    result = forecasts.forecast_boosted(spark, sample_dir, trees=FEW_TREES)
    rows = check_and_join_forecasts(
        result, query_holdout(features_sql.LINE_FEATURES, sample_dir)
    )
    assert rmse(rows.ridership, rows.predicted) < rmse(
        rows.ridership, rows.ridership_lag_24
    )


def write_perturbed_ridership(spark, data_dir, output_dir, condition) -> str:
    """Copy the line feed with ridership inflated about tenfold in matching rows, and return the output directory."""
    perturbed = when(condition, col("ridership") * 10 + 1).otherwise(col("ridership"))
    feed = read_table(spark, data_dir, "line_hours").withColumn("ridership", perturbed)
    feed.write.parquet(get_table_path(str(output_dir), "line_hours"))
    return str(output_dir)


def test_past_only_forecasts_beat_lag_24_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    result = forecasts.forecast_boosted_past_only(spark, sample_dir, trees=FEW_TREES)
    rows = check_and_join_forecasts(
        result, query_holdout(features_sql.LINE_FEATURES, sample_dir)
    )
    assert rmse(rows.ridership, rows.predicted) < rmse(
        rows.ridership, rows.ridership_lag_24
    )

    cutoff = timestamp_ntz_literal(rows.ts.sort_values().iloc[len(rows) // 2])
    perturbed_dir = write_perturbed_ridership(
        spark, sample_dir, tmp_path, col("ts") >= cutoff
    )
    perturbed_result = forecasts.forecast_boosted_past_only(
        spark, perturbed_dir, trees=FEW_TREES
    )
    assert_tables_equal(
        *(
            df.where(col("ts") <= cutoff).drop("ridership")
            for df in (perturbed_result, result)
        )
    )


@pytest.mark.parametrize(
    "query", [forecasts.forecast_seasonal, forecasts.forecast_day_ahead_recursive]
)
def test_holdout_ridership_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, query
):
    is_held_out = col("ts") > train_cutoff(
        get_max_timestamp(inputs.line_counts(spark, sample_dir)), 30
    )
    perturbed_dir = write_perturbed_ridership(spark, sample_dir, tmp_path, is_held_out)
    assert_tables_equal(
        query(spark, perturbed_dir).drop("ridership"),
        query(spark, sample_dir).drop("ridership"),
    )


def test_boosted_station_forecasts_beat_lag_24_baseline(spark, sample_dir):
    result = forecasts.forecast_stations_boosted(spark, sample_dir, trees=FEW_TREES)
    rows = check_and_join_forecasts(
        result,
        query_holdout(features_sql.STATION_FEATURES, sample_dir),
        ("line", "station_id", "ts"),
    )
    assert rmse(rows.ridership, rows.predicted) < rmse(
        rows.ridership, rows.ridership_lag_24
    )


def test_seasonal_station_forecasts_beat_training_mean(spark, data_dir):
    sql = f"""SELECT *, avg(ridership) FILTER (split = 'train') OVER series AS train_mean
              FROM (SELECT *, {inputs_sql.SPLIT} FROM ({inputs_sql.STATION_COUNTS}) WHERE ridership IS NOT NULL)
              WINDOW series AS (PARTITION BY line, station_id)
              QUALIFY split = 'test' AND count(*) FILTER (split = 'train') OVER series >= 2"""
    result = forecasts.forecast_stations_seasonal(spark, data_dir)
    rows = check_and_join_forecasts(
        result, run_sql(sql, data_dir).to_pandas(), ("line", "station_id", "ts")
    )
    assert rmse(rows.ridership, rows.predicted) < rmse(rows.ridership, rows.train_mean)


def test_next_month_forecast_preserves_level_and_weekly_seasonality(spark, sample_dir):
    future = (
        forecasts.forecast_next_month(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .groupby("line")
    )
    past = run_sql(inputs_sql.LINE_COUNTS, sample_dir).to_pandas().groupby("line")
    assert (future.size() == 720).all() and (future.ts.min() > past.ts.max()).all()
    assert np.allclose(future.predicted.mean(), past.ridership.mean(), rtol=0.2)
    for (_, forecast), (_, history) in zip(future, past):
        by_hour_of_week = [
            rows.groupby([rows.ts.dt.weekday, rows.ts.dt.hour])
            for rows in (forecast, history)
        ]
        assert (
            by_hour_of_week[0]
            .predicted.mean()
            .corr(by_hour_of_week[1].ridership.mean())
            > 0.9
        )


def test_feature_importances_are_ranked_and_sum_to_one(spark, sample_dir):
    ranked = (
        forecasts.feature_importance(spark, sample_dir, trees=3)
        .orderBy("rank")
        .toArrow()
        .to_pandas()
    )
    assert list(ranked["rank"]) == list(range(1, 23)) and ranked.is_top_five.sum() == 5
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert ranked.feature[0].startswith("ridership_lag")


def test_reloaded_model_matches_original_predictions(spark, sample_dir):
    rows = check_and_join_forecasts(
        forecasts.score_with_saved_model(spark, sample_dir),
        run_sql(features_sql.LINE_FEATURES, sample_dir).to_pandas(),
    )
    assert (rows.predicted == rows.predicted_before).all()
    test = rows[rows.split == "test"]
    train_mean = rows[rows.split == "train"].ridership.mean()
    assert rmse(test.ridership, test.predicted) < rmse(test.ridership, train_mean)


@pytest.fixture(scope="module")
def comparison(spark, sample_dir, tmp_path_factory):
    """Run a model comparison and return its output directory and ranking."""
    output_dir = tmp_path_factory.mktemp("comparison")
    input_path = get_table_path(sample_dir, "line_hours")
    return (
        output_dir,
        forecasts.run_model_comparison(
            spark, input_path, str(output_dir), trees=FEW_TREES
        ).collect(),
    )


def test_each_compared_model_scores_all_eligible_rows(comparison, sample_dir):
    ranking = {row.model: row for row in comparison[1]}
    features = run_sql(
        f"SELECT *, {inputs_sql.SPLIT} FROM ({features_sql.LINE_FEATURES})", sample_dir
    ).to_pandas()
    test = features[features.split == "test"]
    n_train = features[features.split == "train"].groupby("line").size()
    assert ranking["boosted"].n == len(test)
    assert ranking["seasonal"].n == (test.line.map(n_train) >= 2).sum()
    assert (
        ranking["sequence"].n == (test.groupby("line").size() - 168).clip(lower=0).sum()
    )
    assert ranking["boosted"].rmse < rmse(test.ridership, test.ridership_lag_24)


def test_comparison_job_writes_models_predictions_and_metrics(spark, comparison):
    output_dir, ranking = comparison
    assert sorted(report.name for report in (output_dir / "accuracy").iterdir()) == [
        "overall",
        "per_line",
        "per_period",
    ]
    assert [row["rank"] for row in ranking] == [1, 2, 3]
    assert [row.mape for row in ranking] == sorted(row.mape for row in ranking)

    metrics = [
        json.loads(line)
        for file in output_dir.glob("metrics/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {entry["model"]: entry["rmse"] for entry in metrics} == {
        row.model: round(row.rmse, 1) for row in ranking
    }
    _, test = split_by_date(spark.read.parquet(f"{output_dir}/features"))
    for row in ranking:
        predictions = spark.read.parquet(
            f"{output_dir}/predictions/model={row.model}"
        ).toArrow()
        assert (
            predictions.num_rows,
            rmse(predictions["ridership"], predictions["predicted"]),
        ) == pytest.approx((row.n, row.rmse))
        reloaded = Forecaster.load(spark, f"{output_dir}/models/{row.model}")
        assert_tables_equal(
            reloaded.predict(test).select(*predictions.column_names), predictions
        )


def test_holiday_effects_reflect_per_line_history(spark, data_dir):
    forecast = forecasts.forecast_holiday_demand(spark, data_dir).toArrow().to_pandas()
    flags = ", ".join(
        f"({rule}) AS {name}" for name, rule in inputs_sql.HOLIDAYS.items()
    )
    history = (
        run_sql(f"SELECT *, {flags} FROM ({inputs_sql.LINE_COUNTS})", data_dir)
        .to_pandas()
        .groupby("line")
    )
    assert forecast.groupby("line").ts.nunique().to_dict() == {
        line: 194 for line, rows in history if len(rows) > 1
    }
    assert np.allclose(
        forecast.predicted, (forecast.ordinary + forecast.holiday_effect).clip(lower=0)
    )
    assert (
        set(forecast.holiday) == set(HOLIDAYS) and (forecast.holiday_effect != 0).any()
    )
    for (line, holiday), effects in forecast.groupby(
        ["line", "holiday"]
    ).holiday_effect:
        rows = history.get_group(line)
        holiday_ridership = rows.ridership[rows[f"is_{holiday}"]]
        if holiday_ridership.empty:
            assert (effects == 0).all()
        elif (
            len(rows) >= 672
            and len(holiday_ridership) >= 24
            and holiday_ridership.mean() < 0.75 * rows.ridership.mean()
        ):
            assert effects.mean() < 0


def test_recursive_forecasts_match_reference_loop(spark):
    rng = np.random.default_rng(1)
    model = NextHourForecaster(
        ["line"],
        -20.0,
        rng.uniform(-0.3, 0.5, (len(LAGS) + len(ROLLING_WINDOWS), 48)).tolist(),
    )
    history = rng.uniform(0, 100, 200).tolist()
    past = [("a", at(hour), value) for hour, value in enumerate(history)] + [
        ("b", at(h), 1.0) for h in range(168)
    ]
    future = [(line, at(230 + 2 * step), 1e9) for line in "ab" for step in range(30)]
    for _, ts, _ in future[:24]:
        features = [history[-lag] for lag in LAGS] + [
            np.mean(history[-size:]) for size in ROLLING_WINDOWS
        ]
        weights = np.array(model.weights)[:, ts.hour + 24 * (ts.weekday() in (3, 4))]
        history.append(max(0.0, model.intercept + weights @ features))
    predictions = collect_sorted(
        model.predict_ahead(
            make_df(spark, past, COUNTS_SCHEMA), make_df(spark, future, COUNTS_SCHEMA)
        ),
        "step",
        "predicted",
    )
    assert [value for _, value in predictions] == pytest.approx(history[200:])
    assert 0.0 in history[200:]

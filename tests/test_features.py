"""Test calendar boundaries and the behaviour of the feature functions on partial input."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

import railtide
from railtide.functions.climate import temperature_bin
from railtide.operators.demand import add_planning_flags
from railtide.operators.holdout import MinMaxScaler, build_input_windows, split_by_date
from tests.helpers import at, make_df, collect_sorted

COUNTS_SCHEMA = "line string, ts timestamp_ntz, ridership double"


def counts(spark, **hours_by_line: int):
    rows = [
        (line, at(hour), float(hour))
        for line, n_hours in hours_by_line.items()
        for hour in range(n_hours)
    ]
    return make_df(spark, rows, COUNTS_SCHEMA)


def compute_flags(spark, add_flags, flag_col: str, timestamps: list[str]) -> list[int]:
    df = make_df(
        spark,
        enumerate(map(datetime.fromisoformat, timestamps)),
        "n int, ts timestamp_ntz",
    )
    return [value for _, value in collect_sorted(add_flags(df), "n", flag_col)]


def test_eid_ends_at_start_of_its_last_date(spark):
    timestamps = [
        "2023-04-20 23:59:59",
        "2023-04-21",
        "2023-04-23",
        "2023-04-23 00:00:00.000001",
        "2022-04-22",
    ]
    assert compute_flags(
        spark, railtide.add_holiday_flags, "is_eid_fitr", timestamps
    ) == [0, 1, 1, 0, 0]


def test_fixed_holidays_last_all_day_in_any_year(spark):
    timestamps = ["1999-02-22", "2040-09-23 23:59:59", "2040-09-24"]
    assert compute_flags(
        spark, railtide.add_holiday_flags, "is_holiday", timestamps
    ) == [1, 1, 0]


def test_only_planning_calendar_uses_default_dates_for_other_years(spark):
    timestamps = ["2023-04-11", "2023-04-22", "2025-04-11", "2031-06-17"]
    assert compute_flags(
        spark, railtide.add_holiday_flags, "is_holiday", timestamps
    ) == [0, 1, 0, 0]
    assert compute_flags(spark, add_planning_flags, "is_holiday", timestamps) == [
        1,
        0,
        0,
        1,
    ]


def test_school_vacation_boundaries(spark):
    timestamps = ["2024-06-20 23:00", "2024-06-21", "2024-08-31 23:00", "2024-09-01"]
    assert compute_flags(spark, add_planning_flags, "is_school", timestamps) == [
        1,
        0,
        0,
        1,
    ]


def test_temperature_bins_include_upper_bound_at_six_decimals(spark):
    expected = {
        0.0: None,
        20.0: "<20C",
        20.0000004: "<20C",
        20.000001: "20-30C",
        40.0: "35-40C",
        50.0: "40C+",
    }
    df = make_df(spark, [(value,) for value in [*expected, 51.0]], "t double")
    assert dict(df.select("t", temperature_bin(col("t"))).collect()) == {
        **expected,
        51.0: None,
    }


def test_temperature_features_prefer_measured_temperature(spark):
    measured_df = make_df(
        spark,
        [(1, 39.9999999), (7, None), (8, 39.999)],
        "month int, temperature double",
    )
    assert collect_sorted(
        railtide.add_temperature_features(measured_df), "month", "is_extreme_heat"
    ) == [(1, 1), (7, 0), (8, 0)]
    normals_df = railtide.add_temperature_features(measured_df.drop("temperature"))
    assert collect_sorted(normals_df) == [
        (1, 15.0, 225.0, 0),
        (7, 42.0, 1764.0, 1),
        (8, 42.0, 1764.0, 1),
    ]


def test_skips_features_with_missing_input_columns(spark):
    df = make_df(spark, [(6,)], "hour int")
    for add_features in (
        railtide.add_cyclical_features,
        railtide.add_weekend_flag,
        railtide.add_temperature_features,
    ):
        df = df.transform(add_features)
    assert df.first().asDict() == {"hour": 6, "hour_sin": 1.0, "hour_cos": 0.0}


def test_weekend_days_are_configurable(spark):
    days = make_df(spark, [(day,) for day in range(7)], "day_of_week int")
    assert [flag for _, flag in collect_sorted(railtide.add_weekend_flag(days))] == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
    ]
    assert [
        flag for _, flag in collect_sorted(railtide.add_weekend_flag(days, (5, 6)))
    ] == [0, 0, 0, 0, 0, 1, 1]


def test_feature_names_match_columns_and_empty_lists_use_defaults(spark):
    assert len(railtide.get_feature_names()) == 28
    assert railtide.get_feature_names([], []) == railtide.get_feature_names()
    for lags, windows in [([], []), ([2], [3])]:
        features_df = railtide.build_features(counts(spark, a=5), lags, windows)
        non_feature_cols = {
            "line",
            "ts",
            "ridership",
            "hour",
            "day_of_week",
            "month",
            "temperature",
        }
        assert set(features_df.columns) - non_feature_cols == set(
            railtide.get_feature_names(lags, windows)
        )


def test_lags_are_partitioned_by_series_by_default(spark):
    df = counts(spark, a=4, b=3)
    assert collect_sorted(
        railtide.build_features(df, [2], [2]), "line", "ridership"
    ) == [("a", 2), ("a", 3), ("b", 2)]
    across_series_df = railtide.add_lag_features(
        df, lags=[2], across_series=True
    ).filter("line = 'b'")
    assert collect_sorted(across_series_df, "ridership", "ridership_lag_2") == [
        (0, 2),
        (1, 3),
        (2, 0),
    ]


def test_input_without_keys_is_single_series_and_nan_is_missing(spark):
    values = [1.0, 2.0, math.nan, 4.0, 5.0]
    df = make_df(
        spark,
        [(at(hour), value) for hour, value in enumerate(values)],
        "ts timestamp_ntz, ridership double",
    )
    assert collect_sorted(
        railtide.build_features(df, [1], [2]), "ridership", "ridership_lag_1"
    ) == [(2, 1), (5, 4)]


def test_train_split_includes_cutoff_timestamp(spark):
    train, test = split_by_date(counts(spark, a=30, early=3), test_days=1)
    assert collect_sorted(train.groupBy("line").agg(F.max("ts"), count("*"))) == [
        ("a", at(5), 6),
        ("early", at(2), 3),
    ]
    assert collect_sorted(test.agg(F.min("ts"), count("*"))) == [(at(6), 24)]


def test_scaler_does_not_clip_and_handles_constant_or_empty_training_data(spark):
    df = counts(spark, a=3)
    scaled = [
        collect_sorted(
            df.select(MinMaxScaler.fit(df.filter(train_filter)).scale(col("ridership")))
        )
        for train_filter in ("ridership > 0", "ridership = 2", "false")
    ]
    assert scaled == [[(-1,), (0,), (1,)], [(-2,), (-1,), (0,)], [(None,)] * 3]


def test_window_length_is_configurable_and_validated(spark):
    df = counts(spark, a=26, b=24)
    scaler = MinMaxScaler(0.0, 1.0)
    assert collect_sorted(
        build_input_windows(df, ["line"], scaler, 24), "line", "target"
    ) == [("a", 24), ("a", 25)]
    with pytest.raises(ValueError, match="from 24 to 336"):
        build_input_windows(df, ["line"], scaler, 337)

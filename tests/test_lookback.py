"""Tests for lags, rolling statistics and history arrays against a brute-force reference."""

import random
import statistics

import pytest
from pyspark.sql.functions import asc, col, desc

from railtide.operators.lookback import (
    apply_lookback_by_series,
    apply_lookback_globally,
    lagged,
    preceding_values,
    rolling,
)
from railtide.operators.ordering import top_n_per_group, with_table_offset
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    at,
    make_df,
    collect_sorted,
)

SCHEMA = "line string, ts timestamp_ntz, v double"
LAGS, SIZES = (1, 40), (1, 2, 24, 25, 61)

parametrize_chunking = pytest.mark.parametrize(
    "plan", [{}, {"max_series_rows": 50, "chunk_rows": 17}], ids=["whole", "chunks"]
)


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    """Build irregular series with sub-minute bursts, months-long gaps, a null and a very short series."""
    rng = random.Random(3)
    result = {}
    for line, length in [("a", 3), ("b", 220), ("c", 45)]:
        hour, result[line] = 0.0, []
        for index in range(length):
            hour += rng.choice([0.001, 1, 1, 1, 2000])
            result[line].append(
                (line, at(hour), None if index == 100 else rng.uniform(-50, 5000))
            )
    return result


def brute_force_lookback(rows: list[tuple], skip: int) -> list[tuple]:
    values = [row[-1] for row in rows]
    result = []
    for index, row in enumerate(rows):
        features = [values[index - lag] if index >= lag else None for lag in LAGS]
        for size in SIZES:
            window = [
                value
                for value in values[: index + 1 - skip][-size:]
                if value is not None
            ]
            features.append(statistics.fmean(window) if len(window) == size else None)
            features.append(
                statistics.stdev(window) if len(window) == size > 1 else None
            )
        result.append((*row, *features))
    return result


@parametrize_chunking
@pytest.mark.parametrize("include_current", [True, False])
def test_lags_and_rolling_statistics_per_series(spark, series, include_current, plan):
    rows = [row for rows in series.values() for row in rows] + [
        (None, at(0), 1.0),
        ("a", None, 1.0),
    ]
    lookback = lagged("v", LAGS) + rolling("v", SIZES, include_current)
    result_df = apply_lookback_by_series(
        make_df(spark, rows, SCHEMA), ["line"], lookback, **plan
    )
    expected = [
        row
        for rows in series.values()
        for row in brute_force_lookback(rows, skip=0 if include_current else 1)
    ]
    assert_tables_equal(result_df, make_arrow_table(expected, result_df.schema.toDDL()))


@parametrize_chunking
def test_lookback_deduplicates_to_latest_version(spark, series, plan):
    latest_rows = [row for rows in series.values() for row in rows]
    versions = [(*row, 2) for row in latest_rows] * 2 + [
        (line, ts, -1.0, 1) for line, ts, _ in latest_rows[::2]
    ]
    lookback = lagged("v", LAGS) + rolling("v", SIZES)
    result_df = apply_lookback_by_series(
        make_df(spark, versions, f"{SCHEMA}, id int"),
        ["line"],
        lookback,
        version="id",
        **plan,
    )
    assert_tables_equal(
        result_df,
        apply_lookback_by_series(
            make_df(spark, latest_rows, SCHEMA), ["line"], lookback
        ),
    )


def test_global_lookback_treats_table_as_one_sequence(spark, series):
    rows = [row for rows in series.values() for row in rows]
    result_df = apply_lookback_globally(
        make_df(spark, rows[::-1], SCHEMA),
        ["line"],
        lagged("v", LAGS) + rolling("v", SIZES),
        17,
    )
    assert collect_sorted(result_df, "position", "line", "ts") == [
        (n, *row[:2]) for n, row in enumerate(rows, start=1)
    ]
    result_df = result_df.drop("position")
    assert_tables_equal(
        result_df,
        make_arrow_table(brute_force_lookback(rows, skip=0), result_df.schema.toDDL()),
    )


@parametrize_chunking
def test_histories_and_row_numbers(spark, plan):
    df = make_df(
        spark, [("a", at(hour * 50), float(hour)) for hour in range(60)], SCHEMA
    )
    result_df = apply_lookback_by_series(
        df, ["line"], preceding_values("v", 20, "history"), numbered=True, **plan
    )
    expected = [
        (n + 1, 60, [float(value) for value in range(max(0, n - 20), n)])
        for n in range(60)
    ]
    assert collect_sorted(result_df, "position", "series_rows", "history") == expected


def test_rolling_stddev_is_numerically_stable_after_large_values(spark):
    values = (
        [1e12, -1e12]
        + [1e9 + 0.1] * 168
        + [1e9 + 0.1 + step % 2 for step in range(168)]
    )
    df = make_df(
        spark, [("a", at(hour), value) for hour, value in enumerate(values)], SCHEMA
    )
    stddev_by_ts = dict(
        collect_sorted(
            apply_lookback_by_series(df, ["line"], rolling("v", [168])),
            "ts",
            "v_roll_std_168",
        )
    )
    assert stddev_by_ts[at(169)] == 0.0
    assert stddev_by_ts[at(337)] == pytest.approx(
        statistics.stdev(values[-168:]), rel=1e-9
    )


def test_rolling_mean_of_integers_is_exact_when_large_values_cancel(spark):
    values = [1.0, -(2.0**31)] + [0.0] * 165 + [2.0**31]
    df = make_df(
        spark, [("a", at(hour), value) for hour, value in enumerate(values)], SCHEMA
    )
    assert collect_sorted(
        apply_lookback_by_series(df, ["line"], rolling("v", [168])).na.drop(),
        "v_roll_mean_168",
    ) == [(1 / 168,)]


def test_rolling_supports_one_year_window(spark):
    df = make_df(spark, [("a", at(hour), float(hour)) for hour in range(8761)], SCHEMA)
    full_window_rows = collect_sorted(
        apply_lookback_by_series(df, ["line"], rolling("v", [8760])).na.drop()
    )
    stddev = statistics.stdev(range(8760))
    assert [row[3:] for row in full_window_rows] == [
        pytest.approx((mean, stddev)) for mean in (4379.5, 4380.5)
    ]


@pytest.mark.parametrize("make", [lagged, rolling])
def test_rejects_non_positive_lags_and_window_sizes(make):
    with pytest.raises(ValueError, match="positive"):
        make("v", [24, 0])


def test_offsets_accumulate_across_range_partitions(spark, without_coalescing):
    df = make_df(
        spark,
        [(f"{number:03d}", number) for number in range(200)],
        "name string, weight int",
    )
    offsets_df = with_table_offset(df, ["name"], col("weight"))
    assert collect_sorted(offsets_df, "weight", "preceding") == [
        (number, sum(range(number))) for number in range(200)
    ]


def test_top_n_per_group_breaks_ties_by_secondary_sort_keys(spark):
    df = make_df(
        spark,
        [("a", "y", 5), ("a", "x", 5), ("a", "z", 9), ("b", "w", 1)],
        "line string, id string, v int",
    )
    order = [desc("v"), asc("id")]
    assert collect_sorted(top_n_per_group(df, ["line"], order, 2), "id", "rank") == [
        ("w", 1),
        ("x", 2),
        ("z", 1),
    ]
    assert collect_sorted(top_n_per_group(df, [], order, 2), "id", "rank") == [
        ("x", 2),
        ("z", 1),
    ]

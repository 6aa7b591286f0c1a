"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from railtide import SeriesSizes, add_lag_features, add_rolling_features, fill_gaps
from railtide.plans import demand, features, loading, reports
from railtide.schemas import STATION_KEYS
from railtide.sources.tables import read_table
from railtide.streaming.outages import build_contiguous_intervals


def get_formatted_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [features.rolling_features, features.past_only_rolling_features]
)
def test_deduplication_gap_filling_and_rolling_statistics_share_one_shuffle(
    spark, sample_dir, capsys, query
):
    plan = get_formatted_plan(query(spark, sample_dir), capsys)
    assert count_shuffles(plan) == 1
    assert "temperature" not in plan and "received_at" not in plan


def test_outages_pre_aggregate_readings_before_shuffle(spark, sample_dir, capsys):
    feed_df = read_table(spark, sample_dir, "station_hours")
    plan = get_formatted_plan(build_contiguous_intervals(feed_df), capsys)
    assert (
        count_shuffles(plan) == 2 and "partial_bit_or" in plan and "Window" not in plan
    )
    assert build_contiguous_intervals(feed_df).count() < feed_df.count() / 10


def test_chained_transforms_reuse_precomputed_series_sizes(
    spark, sample_dir, monkeypatch
):
    feed_df = read_table(spark, sample_dir, "station_hours")
    sizes = SeriesSizes.measure(feed_df, STATION_KEYS)
    monkeypatch.delattr(SeriesSizes, "measure")
    filled_df = fill_gaps(
        feed_df, STATION_KEYS, ["ridership"], version="reading_id", sizes=sizes
    )
    assert (
        add_rolling_features(
            add_lag_features(filled_df, sizes=sizes), sizes=sizes
        ).count()
        == filled_df.count()
    )
    with pytest.raises(ValueError, match="sizes are those of series by"):
        add_lag_features(filled_df, series=["line"], sizes=sizes)


def test_top_stations_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 20, Partial" in get_formatted_plan(
        reports.top_stations_per_line(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.gap_report,
        reports.calendar_effects,
        features.past_only_rolling_features,
        features.forecast_horizon,
        demand.expected_demand,
        demand.actual_vs_expected_demand,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(
    spark, settings, sample_dir, capsys, query
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        get_formatted_plan(query(spark, sample_dir), capsys),
    )

"""Tests that check queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest
from pytest import approx

from railtide.plans import demand, reports
from tests.awkward_data import write_tables
from tests.helpers import assert_tables_equal, at, collect_sorted


def make_reading_row(
    reading_id,
    ts,
    ridership,
    line="A",
    station="S",
    temperature=None,
    flags=(None, None, None),
):
    return reading_id, ts, line, station, None, ridership, temperature, *flags, ts


def make_forecast_row(forecast_id, model, ts, station, predicted):
    return forecast_id, model, ts, "A", station, predicted, ts


@pytest.fixture
def data_of(spark, tmp_path):
    return lambda *readings, **extra_tables: write_tables(
        str(tmp_path), {"station_hours": list(readings), **extra_tables}
    )


def test_heatmaps_cover_each_line_and_all_lines(spark, data_of):
    data_dir = data_of(
        make_reading_row(1, at(0), 10),
        make_reading_row(2, at(2), 30),
        make_reading_row(3, at(0), 100, line="B"),
        make_reading_row(4, at(1), 35, station="T"),
    )
    heatmaps_df = reports.line_station_heatmaps(spark, data_dir)
    assert collect_sorted(
        heatmaps_df,
        "all_lines",
        "line",
        "rank",
        "station_id",
        "mean_ridership",
        "h00",
        "h01",
    ) == [
        (False, "A", 1, "T", 35, None, 35),
        (False, "A", 2, "S", 20, 10, 20),
        (False, "B", 1, "S", 100, 100, None),
        (True, "All Lines", 1, "S", 40, 55, 20),
        (True, "All Lines", 2, "T", 35, None, 35),
    ]
    assert_tables_equal(
        heatmaps_df.filter("all_lines").drop("all_lines", "line"),
        reports.top_station_heatmap(spark, data_dir),
    )


def test_station_dashboard_uses_deduplicated_gap_filled_rows(spark, data_of):
    data_dir = data_of(
        make_reading_row(1, at(11), 999, temperature=45.0, flags=(0, 0, 1)),
        *[make_reading_row(2, at(11), 10, temperature=18.0, flags=(0, 0, 0))] * 2,
        make_reading_row(3, at(13), 30, temperature=22.0, flags=(0, 0, 1)),
        make_reading_row(4, at(12), 100, line="B"),
    )
    metrics = {
        row[1:4]: row[4:]
        for row in collect_sorted(reports.station_seasonal_dashboard(spark, data_dir))
    }
    assert metrics["A", "prayer", "Prayer Hour"] == (1, 20) and metrics[
        "A", "prayer", "Non-Prayer"
    ] == (2, 20)
    assert metrics["All Lines", "prayer", "Prayer Hour"] == (2, 60)
    assert [key[2] for key in metrics if key[:2] == ("A", "ramadan")] == [
        "Normal 11",
        "Ramadan 13",
    ]
    assert metrics["A", "temperature", "<20C"] == (2, 15) and metrics[
        "A", "temperature", "20-30C"
    ] == (1, 30)
    assert (
        metrics["A", "temperature", "40C+"]
        == metrics["B", "temperature", "<20C"]
        == (0, None)
    )


def test_calendar_effects_and_flag_audit(spark, data_of):
    monday = at(8)
    ramadan_thursday = datetime(2024, 3, 14, 8)
    eid_of_2023 = datetime(2023, 7, 1, 8)
    data_dir = data_of(
        make_reading_row(1, monday, 100, flags=(1, 0, None)),
        make_reading_row(2, ramadan_thursday, 30, flags=(1, 0, 0)),
        make_reading_row(3, eid_of_2023, 20, flags=(0, 1, 0)),
    )
    assert collect_sorted(reports.calendar_effects(spark, data_dir).drop("line")) == [
        ("is_hajj", 0, 3, None, 50, None),
        ("is_holiday", 0, 3, None, 50, None),
        ("is_ramadan", 1, 2, 30, 60, 0.5),
        ("is_school", 2, 1, 65, 20, 3.25),
        ("is_weekend", 1, 2, 30, 60, 0.5),
    ]
    assert collect_sorted(
        reports.calendar_flag_audit(spark, data_dir).drop("line")
    ) == [
        ("demand_holiday", 3, 0, 1),
        ("feature_holiday", 3, 0, 0),
        ("ramadan", 3, 1, 1),
        ("weekend", 3, 0, 1),
    ]


def test_actual_vs_expected_demand_compares_only_matching_hours(spark, data_of):
    day = date(2024, 11, 4)
    morning = datetime(2024, 11, 4, 8)
    plan = (
        1,
        "A",
        None,
        day,
        2,
        0,
        2,
        100,
        [{"station_type": "business", "indices": [1]}],
    )
    readings = [
        make_reading_row(n, morning, ridership, station=f"A_{n:02d}")
        for n, ridership in enumerate([100, 45, 9999])
    ]
    data_dir = data_of(*readings, line_plans=[plan])
    # At 08:00 on a school Monday only the station type multiplier applies: 1.3 for residential and 1.6 for business.
    assert collect_sorted(demand.actual_vs_expected_demand(spark, data_dir)) == [
        ("A", day, 48, 2, 145, approx(290), approx(0.5)),
        ("A", date(2024, 11, 5), 48, 0, 0, 0, None),
    ]

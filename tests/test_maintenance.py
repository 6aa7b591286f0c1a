"""Tests for incremental loads with reruns, crashes and late-arriving data."""

import os

import pyarrow.parquet as pq
import pytest
from railtide.incremental.station_load import IncrementalLoad
from railtide.plans.maintenance import run_incremental_load, run_recount_merge
from railtide.plans.maintenance_sql import MERGED_READINGS
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    at,
    make_df,
    stop_before_commit,
    collect_sorted,
)

FEED_SCHEMA = "reading_id bigint, ts timestamp_ntz, line string, station_id string, ridership int, received_at timestamp_ntz"


def test_late_readings_update_table_and_can_shift_hourly_grid(spark, tmp_path):
    def make_feed_df(*readings):
        rows = [
            (n, at(hour), "L", station, count, at(received_hour))
            for n, (received_hour, station, hour, count) in enumerate(readings)
        ]
        return make_df(spark, rows, FEED_SCHEMA)

    first_batch = [
        (100, station, hour, 10 * hour)
        for station in ("late", "moved", "blanked")
        for hour in (0, 1, 5)
    ]
    first_batch.append((99, "quiet", -200, 7))
    second_batch = [
        (200, "late", 3, 0),
        (200, "moved", -0.5, 4),
        (200, "blanked", 5, None),
        (200, "new", 9, 1),
    ]
    load = IncrementalLoad(spark, str(tmp_path))
    load.run(make_feed_df(*first_batch))
    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        load.run(make_feed_df(*first_batch, *second_batch))
    assert load.loaded_until() == at(100)

    for _ in range(2):
        load.run(make_feed_df(*first_batch, *second_batch))
        series = {}
        for station, ts, ridership in collect_sorted(
            load.table.read(), "station_id", "ts", "ridership"
        ):
            series.setdefault(station, []).append((ts, ridership))
        assert series == {
            "late": [
                (at(hour), value) for hour, value in enumerate([0, 10, 5, 0, 25, 50])
            ],
            "moved": [(at(hour - 0.5), 4) for hour in range(6)],
            "blanked": [
                (at(hour), value) for hour, value in enumerate([0, 10, 10, 10, 10, 10])
            ],
            "new": [(at(9), 1)],
            "quiet": [(at(-200), 7)],
        }
    assert load.loaded_until() == at(200)
    rewritten_df = spark.read.parquet(f"{tmp_path}/hourly").filter("commit > 1")
    assert collect_sorted(rewritten_df.groupBy("commit").count()) == [(2, 19)]


def test_late_arriving_row_with_old_received_at_is_loaded(spark, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()

    def write_and_load(name, mtime, *readings):
        rows = [
            (reading_id, at(hour), "L", "S", count, at(hour + 1))
            for reading_id, hour, count in readings
        ]
        pq.write_table(make_arrow_table(rows, FEED_SCHEMA), inbox / name)
        os.utime(inbox / name, (mtime, mtime))
        loaded_df = run_incremental_load(spark, str(inbox), f"{tmp_path}/store")
        return [
            row[1:]
            for row in collect_sorted(loaded_df, "ts", "ridership", "is_measured")
        ]

    assert write_and_load("first", 2000, (1, 0, 0), (3, 2, 20)) == [
        (0, True),
        (10, False),
        (20, True),
    ]
    assert write_and_load("late", 1000, (2, 1, 99)) == [
        (0, True),
        (99, True),
        (20, True),
    ]
    assert write_and_load("first", 3000, (1, 0, 0), (3, 2, 20), (4, 2, 21)) == [
        (0, True),
        (99, True),
        (21, True),
    ]
    assert collect_sorted(
        IncrementalLoad(spark, f"{tmp_path}/store").readings.read(), "reading_id"
    ) == [(1,), (2,), (4,)]

    commit_count = len(list(tmp_path.glob("store/*/commit=*")))
    run_incremental_load(spark, str(inbox), f"{tmp_path}/store")
    assert len(list(tmp_path.glob("store/*/commit=*"))) == commit_count

"""Tests for CSV I/O, loaders and operator file ingestion. The malformed files are synthetic."""

import math
import os
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from railtide import load_line_data, load_ridership_data
from railtide.plans import loading
from railtide.sources.csv_files import write_csv
from railtide.sources.tables import write_table
from tests.awkward_data import EDGE_CASE_NAMES
from tests.helpers import assert_tables_equal, at, make_df, collect_sorted


def test_csv_round_trip_is_lossless(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, None, '"', '""', "null", "\t", "ends with cr\r"]
    numbers = [0.1 + 0.2, 1e-300, -math.inf, math.nan, None]
    rows = [
        (name, datetime(2024, 3, 10, 2, 30, 0, n), numbers[n % 5], n)
        for n, name in enumerate(names)
    ]
    df = make_df(
        spark,
        [*rows, (None,) * 4],
        "line string, ts timestamp_ntz, ridership double, is_weekend int",
    )
    assert_tables_equal(write_csv(df, str(tmp_path / "new" / "folder")), df)
    assert write_csv(df.limit(1), str(tmp_path / "new" / "folder")).count() == 1


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="other than earlier output"):
            write(make_df(spark, [(1,)], "n int"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_plain_csv_loads_in_any_column_order_and_keeps_extra_columns(spark, tmp_path):
    path = tmp_path / "ridership.csv"
    path.write_text(
        "ridership,note,timestamp,line\n10,x,2023-01-01 00:00:00,A\n30,,2023-01-01 02:00:00,A\n"
    )
    loaded_df = load_ridership_data(spark, str(path))
    columns = ("hour", "ridership", "note", "day_of_week", "week_of_year")
    assert collect_sorted(loaded_df, *columns) == [
        (hour, 10.0 + 10 * hour, "x", 6, 52) for hour in range(3)
    ]
    assert collect_sorted(load_line_data(spark, str(path)), "hour", "ridership") == [
        (0, 10.0),
        (2, 30.0),
    ]


def test_timestamps_load_in_session_time_zone(spark, tmp_path):
    path = f"{tmp_path}/lines.parquet"
    spark.sql(
        "SELECT TIMESTAMP '2024-01-01 07:00:00' AS timestamp, 'A' AS line, 1 AS ridership"
    ).write.parquet(path)
    assert collect_sorted(load_line_data(spark, path), "ts", "hour") == [(at(7), 7)]


@pytest.mark.parametrize("load", [load_ridership_data, load_line_data])
@pytest.mark.parametrize("name", ["nowhere", "nowhere.parquet"])
def test_error_includes_missing_path(spark, tmp_path, load, name):
    with pytest.raises(FileNotFoundError, match=name):
        load(spark, str(tmp_path / name))


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("timestamp,station_id\n2024-01-01 00:00:00,S\n")
    with pytest.raises(ValueError, match="line, ridership"):
        load_ridership_data(spark, str(tmp_path))


def test_malformed_plain_csv_raises_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "timestamp,line,ridership\n2024-01-01 00:00:00,A,many\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_line_data(spark, str(tmp_path)).collect()


def test_invalid_records_are_counted_by_rejection_reason(spark, awkward_dir):
    assert collect_sorted(loading.file_fault_summary(spark, awkward_dir)) == [
        ("bad number in ridership", 8, 1),
        ("bad timestamp", 7, 2),
        ("broken quoting", 3, 1),
        ("empty line name", 1, 1),
        ("file rejected", 2, 2),
        ("wrong number of fields", 3, 1),
    ]


def test_unnumbered_files_rank_by_mtime_and_rejects_are_quarantined_with_file_name(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = {
        "z.csv": f"timestamp,line,ridership\n{at(0)},A,1\nbroken",
        "m.csv": "line,riders\n",
    }
    files["a.csv"] = f"line,timestamp,ridership\nA,{at(0)},2"
    for mtime_offset, (name, body) in enumerate(files.items()):
        (inbox / name).write_text(body)
        os.utime(inbox / name, (1000 + mtime_offset, 1000 + mtime_offset))
    assert collect_sorted(
        loading.run_file_load(spark, str(inbox), str(tmp_path)), "ridership"
    ) == [(2.0,)]
    (rejected,) = spark.read.parquet(f"{tmp_path}/quarantine/files").collect()
    assert (
        rejected.file_name.endswith("m.csv")
        and rejected.reason == "missing columns: timestamp,ridership"
    )
    (record,) = spark.read.parquet(f"{tmp_path}/quarantine/records").collect()
    assert record.file_name.endswith("z.csv") and record.record == "broken"


def test_empty_and_hidden_files_are_quarantined(spark, tmp_path):
    inbox = tmp_path / "_in box"
    body = f"timestamp,line,ridership\n{at(0)},A,1\n"
    (inbox / "_old").mkdir(parents=True)
    files = {
        "good.csv": body,
        "empty.csv": "",
        "_hidden.csv": body,
        "_old/a.csv": body,
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (inbox / name).write_text(text)
    assert loading.run_file_load(spark, str(inbox), str(tmp_path)).count() == 1
    rejected = collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine/files"), "file_name", "reason"
    )
    assert [(os.path.basename(path), reason) for path, reason in rejected] == [
        ("_hidden.csv", "not read: a name in its path starts with _ or ."),
        ("a.csv", "not read: a name in its path starts with _ or ."),
        ("empty.csv", "missing columns: timestamp,line,ridership"),
    ]

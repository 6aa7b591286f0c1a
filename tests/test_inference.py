"""Tests for CSV date format and column type inference. All files, including malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from railtide import cli, load_line_data, load_ridership_data
from tests.helpers import at, collect_sorted

MARCH_1 = datetime(2024, 3, 1, 7)
JANUARY_3 = datetime(2024, 1, 3, 7)

FILES = {
    "humid.csv": "timestamp,line,ridership,humidity,humidity,note\n"
    "03/01/2024 07:00,A,1,wet,x,1\n03/01/2024 07:00:00,A,1,10,x,NA\n03/01/2024 08:00,A,n/a,,x,1e3\n"
    "03/01/2024 09:00,A,3,30,x,NaN\n",
    "long.csv": "ridership,line,timestamp,code\n"
    + "5,B,01/03/2024 07:00,007\n" * 300
    + "5,C,13/03/2024 07:00,x7\n5,C,2024-03-13 08:00,1\n5,C,13/03/2024 24:00,1\n5,,13/03/2024 09:00,1\n5,C\n",
    "wrong.csv": "time,line\n2024-03-01 07:00,A\n",
}


def test_schema_is_inferred_per_file_from_all_records(
    spark, settings, tmp_path, caplog
):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "inbox").mkdir()
    for name, body in FILES.items():
        (tmp_path / "inbox" / name).write_text(body)
    cli.main(["load-undeclared", f"{tmp_path}/inbox", str(tmp_path)])

    def read_output(table, *columns):
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/{table}"),
            substring_index("file_name", "/", -1),
            *columns,
        )

    assert read_output(
        "layouts", "date_format", "is_ambiguous", "column_name", "type"
    ) == [
        ("humid.csv", "MM/dd/yyyy", True, "humidity", "number"),
        ("humid.csv", "MM/dd/yyyy", True, "note", "text"),
        ("humid.csv", "MM/dd/yyyy", True, "ridership", "number"),
        ("long.csv", "dd/MM/yyyy", False, "code", "text"),
        ("long.csv", "dd/MM/yyyy", False, "ridership", "number"),
    ]
    assert "The dates of 1 files fit several formats" in caplog.text
    cells = [
        row[1:]
        for row in read_output(
            "loaded", "column_name", "ts", "number_value", "text_value"
        )
    ]
    assert cells[:3] == [
        ("humidity", at(hour, MARCH_1), 10 + 10 * hour, None) for hour in range(3)
    ]
    assert [cell[2:] for cell in cells[3:6]] == [
        (None, None),
        (None, "1e3"),
        (None, "1e3"),
    ]
    assert ("code", MARCH_1, None, "007") in cells and len(cells) == 13
    assert read_output("quarantine/files", "reason") == [
        ("wrong.csv", "missing columns: timestamp,ridership")
    ]
    reasons = [
        "bad timestamp",
        "bad timestamp",
        "empty line name",
        "wrong number of fields",
        "file rejected",
    ]
    assert [
        reason for _, reason in read_output("quarantine/records", "reason")
    ] == reasons


def test_extra_numeric_column_is_interpolated(spark, tmp_path):
    records = [f"{at(0)},7,007,n/a,10,1", f"{at(2)},7,007,5,3e1,one"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["timestamp,line,station_id,ridership,humidity,code", *records])
    )
    loaded_df = load_ridership_data(spark, str(tmp_path)).filter("hour = 1")
    assert collect_sorted(
        loaded_df, "line", "station_id", "ridership", "humidity", "code"
    ) == [("7", "007", None, 20, "1")]


@pytest.mark.parametrize(
    "times, first",
    [
        (["2024/03/01 07:00:00"], MARCH_1),
        (["2024-03-01T07:00", "2024-03-02", "2024-03-02 00:00:00.25"], MARCH_1),
        (["3/1/2024 7:00", "3/13/2024 7:00"], MARCH_1),
        (["03/01/2024 07:00"] * 500 + ["13/01/2024 07:00"], JANUARY_3),
    ],
)
def test_loaders_infer_date_format_from_all_rows(spark, tmp_path, caplog, times, first):
    (tmp_path / "a.csv").write_text(
        "timestamp,line,ridership\n" + "".join(f"{time},A,1\n" for time in times)
    )
    assert collect_sorted(load_line_data(spark, str(tmp_path)), "ts")[0] == (first,)
    assert "ambiguous" not in caplog.text


def test_logs_ambiguous_date_formats_and_rejects_mixed_formats(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("timestamp,line,ridership\n03/01/2024 07:00,A,1\n")
    assert collect_sorted(
        load_line_data(spark, str(tmp_path), date_format="dd/MM/yyyy"), "ts"
    ) == [(JANUARY_3,)]
    assert collect_sorted(load_line_data(spark, str(tmp_path)), "ts") == [(MARCH_1,)]
    assert "ambiguous: read as MM/dd/yyyy, not as dd/MM/yyyy" in caplog.text
    (tmp_path / "b.csv").write_text("timestamp,line,ridership\n2024-03-01 08:00,A,1\n")
    with pytest.raises(ValueError, match="no single date format reads every timestamp"):
        load_line_data(spark, str(tmp_path))

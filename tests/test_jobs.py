"""Tests for job outputs, restart behaviour and CLI entry points."""

import json
import logging
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from railtide import ModelEvaluator, cli, load_line_data, load_ridership_data
from railtide.plans import (
    clusters,
    demand,
    features,
    features_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
    streams_sql,
)
from railtide.scratch import caching, get_checkpoint_dir
from railtide.sources.tables import read_table, get_table_path
from tests.helpers import assert_tables_equal, at, make_df, run_sql, collect_sorted


def list_subdirs(path) -> list[str]:
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_load_overwrites_previous_output_and_logs_metrics(
    spark, sample_dir, tmp_path, caplog
):
    source = tmp_path / "in.csv"
    output = str(tmp_path / "out")
    source.write_text(
        f"timestamp,line,station_id,ridership\n{at(22)},A,S,1\n{at(25)},A,S,4\n"
    )
    loading.run_station_load(spark, get_table_path(sample_dir, "station_hours"), output)
    with caplog.at_level(logging.INFO, "railtide"):
        loading.run_station_load(spark, str(source), output)
    assert spark.read.parquet(output).count() == 4
    assert (
        "'loaded_rows': 4" in caplog.text
        and "'n_days': 2, 'hours_filled': 2" in caplog.text
    )


def test_load_reports_metrics_without_rereading_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    def write_to_noop_sink(df, path):
        df.write.format("noop").mode("overwrite").save()
        return df.filter(raise_error("the output was read again").cast("boolean"))

    monkeypatch.setattr(loading, "write_table", write_to_noop_sink)
    loading.run_station_load(
        spark, get_table_path(sample_dir, "station_hours"), str(tmp_path)
    )
    (expected,) = run_sql(loading_sql.OBSERVED_LOAD_METRICS, sample_dir).to_pylist()
    assert (tmp_path / "_report.json").read_text() == json.dumps(expected, default=str)


def test_train_and_test_sets_are_written_to_separate_partitions(
    spark, sample_dir, tmp_path
):
    loading.train_test_split(spark, sample_dir, test_days=2, output=str(tmp_path))
    assert list_subdirs(tmp_path) == ["split=test", "split=train"]
    min_ts, max_ts = (
        spark.read.parquet(f"{tmp_path}/split=test")
        .selectExpr("min(ts)", "max(ts)")
        .first()
    )
    assert at(-48, max_ts) < min_ts <= at(-47, max_ts)


@pytest.mark.parametrize(
    "run, table",
    [
        (features.run_training_sets, "station_hours"),
        (demand.run_demand_build, "line_plans"),
    ],
)
def test_restart_resumes_from_completed_first_stage(
    spark, sample_dir, tmp_path, run, table
):
    first_result = run(
        spark, get_table_path(sample_dir, table), str(tmp_path)
    ).toArrow()
    assert_tables_equal(
        run(spark, f"{tmp_path}/source_is_gone.parquet", str(tmp_path)), first_result
    )


def test_incomplete_station_table_is_rebuilt(spark, sample_dir, tmp_path):
    (tmp_path / "stations").mkdir()
    # Simulate partial output from a killed job.
    (tmp_path / "stations" / "part-0.csv").write_text("timestamp,line\n2024-01")
    lines_df = demand.run_demand_build(
        spark, get_table_path(sample_dir, "line_plans"), str(tmp_path)
    )
    expected_count = demand.expected_demand(spark, sample_dir).count()
    assert lines_df.groupBy().sum("n_stations").first()[0] == expected_count
    assert (
        spark.read.parquet(f"{tmp_path}/statistics").groupBy().sum("n").first()[0]
        == expected_count
    )


def test_json_plan_produces_loadable_files(spark, tmp_path):
    plan = {
        "plan_id": 1,
        "line": "Harbour",
        "start_date": "2024-11-04",
        "periods_days": 1,
        "first_idx": 0,
    }
    plan |= {
        "num_stations": 2,
        "base_ridership": 100,
        "station_types": [{"station_type": "business", "indices": [1]}],
    }
    (tmp_path / "plans.json").write_text(json.dumps([plan], indent=2))
    demand.run_demand_build(spark, f"{tmp_path}/plans.json", str(tmp_path))
    stations = collect_sorted(
        load_ridership_data(spark, f"{tmp_path}/stations").filter("hour = 8"),
        "station_id",
        "ridership",
    )
    assert stations == [
        ("Harbou_00", pytest.approx(130)),
        ("Harbou_01", pytest.approx(160)),
    ]
    assert collect_sorted(
        load_line_data(spark, f"{tmp_path}/lines").filter("hour = 8"), "ridership"
    ) == [(pytest.approx(290),)]


def test_seasonal_dashboard_skips_report_when_column_is_missing(
    spark, sample_dir, tmp_path
):
    source = tmp_path / "lines.csv"
    output = tmp_path / "out"
    source.write_text(f"timestamp,line,ridership\n{at(0)},A,1\n")
    reports.run_seasonal_dashboard(
        spark, get_table_path(sample_dir, "line_hours"), str(output)
    )
    assert "report=ramadan" in list_subdirs(output)
    reports.run_seasonal_dashboard(spark, str(source), str(output))
    assert list_subdirs(output) == [
        f"report={name}" for name in ("hourly", "monthly", "prayer", "weekday")
    ]


def test_dashboard_raises_descriptive_errors_for_invalid_input(spark, tmp_path):
    source = tmp_path / "broken.parquet"
    # Intentionally corrupt Parquet file.
    source.write_text("not parquet")
    with pytest.raises(RuntimeError, match="could not load the dashboard data"):
        reports.run_line_dashboard(spark, str(source), f"{tmp_path}/out")
    with pytest.raises(ValueError, match="from 7 to 90"):
        reports.run_line_dashboard(spark, str(source), f"{tmp_path}/out", test_days=91)


def test_evaluator_excludes_zeros_from_mape_and_hour_six_from_peak_and_offpeak(
    spark, tmp_path
):
    rows = [("a", at(5), 0.0, 3.0), ("b", at(6), 10.0, 14.0), ("b", at(7), 20.0, 20.0)]
    scored_df = make_df(
        spark, rows, "line string, ts timestamp_ntz, ridership double, predicted double"
    )
    assert collect_sorted(ModelEvaluator.compute_metrics(scored_df)) == [
        (3, 2.9, 2.3, 20.0)
    ]
    assert collect_sorted(
        ModelEvaluator.per_line_metrics(scored_df), "line", "mape"
    ) == [("a", None), ("b", 20.0)]
    assert collect_sorted(ModelEvaluator.peak_vs_offpeak(scored_df), "period", "n") == [
        ("Off-Peak", 1),
        ("Peak (7-9, 16-18)", 1),
    ]
    assert collect_sorted(
        ModelEvaluator.forecast_vs_actual(scored_df, "a"), "error"
    ) == [(-3.0,)]
    assert collect_sorted(
        ModelEvaluator.error_distribution(scored_df).filter("n > 0"), "bin"
    ) == [(0,), (12,), (49,)]
    ModelEvaluator.save_metrics(
        {"day": date(2024, 1, 1)}, f"{tmp_path}/new/metrics.json"
    )
    assert json.loads((tmp_path / "new" / "metrics.json").read_text()) == {
        "day": "2024-01-01"
    }


def test_cli_runs_queries_and_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "daily_by_line: Daily total ridership per line" in capsys.readouterr().out
    cli.main(["query", "hourly_pattern", sample_dir, "--output", f"{tmp_path}/hourly"])
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/hourly"),
        run_sql(reports_sql.HOURLY_PATTERN, sample_dir),
    )
    cli.main(
        [
            "line-features",
            get_table_path(sample_dir, "line_hours"),
            f"{tmp_path}/features",
            "--lags",
            "2",
            "3",
        ]
    )
    assert "ridership_lag_3" in spark.read.parquet(f"{tmp_path}/features").columns
    assert "ridership_lag_3" in json.loads(
        (tmp_path / "features" / "_features.json").read_text()
    )
    with pytest.raises(SystemExit, match="not found"):
        cli.main(["cluster", f"{tmp_path}/nowhere", f"{tmp_path}/out"])


def test_jobs_read_load_output_regardless_of_path_extension(
    spark, sample_dir, tmp_path
):
    loaded_path = f"{tmp_path}/loaded.csv"
    cli.main(
        [
            "load-stations",
            get_table_path(sample_dir, "station_hours"),
            loaded_path,
            "--format",
            "parquet",
        ]
    )
    for command in ("station-features", "cluster", "dashboard"):
        cli.main([command, loaded_path, f"{tmp_path}/{command}"])
    reference_sql = {
        "station-features": features_sql.STATION_FEATURES,
        "dashboard": reports_sql.NETWORK_DASHBOARD,
    }
    for command, sql in reference_sql.items():
        expected = run_sql(sql, sample_dir)
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/{command}").select(*expected.column_names),
            expected,
        )
    assignments_df = spark.read.parquet(f"{tmp_path}/cluster/assignments")
    assert_tables_equal(assignments_df, clusters.cluster_stations(spark, sample_dir))


def test_holiday_outlook_accepts_calendar_file(spark, sample_dir, tmp_path):
    calendar = tmp_path / "calendar.json"
    calendar.write_text(
        json.dumps({"leap_day": "02-29", "fair": [["2027-12-30", "2028-01-02"]]})
    )
    source = get_table_path(sample_dir, "line_hours")
    cli.main(
        [
            "holiday-outlook",
            source,
            f"{tmp_path}/out",
            "2028",
            "--calendar",
            str(calendar),
        ]
    )
    hours_df = spark.read.parquet(f"{tmp_path}/out").select("holiday", "ts").distinct()
    assert collect_sorted(hours_df.groupBy("holiday").count()) == [
        ("fair", 25),
        ("leap_day", 24),
    ]


def test_cached_partition_count_adapts_to_data_size(spark, settings):
    settings("spark.sql.shuffle.partitions", "64")
    with caching() as cache:
        assert cache(spark.range(1000, numPartitions=100)).rdd.getNumPartitions() == 100
        assert (
            cache(
                spark.range(10).selectExpr("id % 5").distinct()
            ).rdd.getNumPartitions()
            == 1
        )


def test_cli_runs_streaming_job_in_micro_batches(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "station_hours").repartition(2).write.parquet(
        f"{tmp_path}/inbox/station_hours"
    )
    cli.main(
        [
            "live",
            "outages",
            f"{tmp_path}/inbox",
            f"{tmp_path}/store",
            "--files-per-batch",
            "1",
        ]
    )
    assert len(list(tmp_path.glob("store/gaps/commit=*"))) == 2
    gaps_df = cli.LIVE_JOBS["outages"](spark, f"{tmp_path}/store").result()
    assert_tables_equal(gaps_df, run_sql(streams_sql.OUTAGES, sample_dir))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

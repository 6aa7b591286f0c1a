"""Scalability tests for shuffle volume, task size, task count and state size."""

import pytest
from pyspark.sql.functions import input_file_name

from railtide.incremental.recounts import AuditedCounts
from railtide.incremental.station_load import IncrementalLoad
from railtide.operators import sizing
from railtide.plans import demand, features, forecasts, loading
from railtide.schemas import STATION_HOURS_SCHEMA
from railtide.sources.tables import get_table_path
from railtide.streaming import accuracy
from railtide.streaming.totals import HourlyLineTotals
from tests.awkward_data import write_tables
from tests.helpers import at, make_df, collect_sorted


def write_many_small_files(spark, directory) -> int:
    """Write 64 small CSV files per core to a directory and return the number of cores."""
    cores = spark.sparkContext.defaultParallelism
    directory.mkdir(parents=True)
    for index in range(64 * cores):
        (directory / f"{index}.csv").write_text(
            f"timestamp,line,ridership\n{at(index)},A,1\n"
        )
    return cores


def make_reading(reading_id, station, hour, ridership, line="L"):
    return (
        reading_id,
        at(hour),
        line,
        station,
        "airport",
        ridership,
        20.0,
        0,
        0,
        0,
        at(hour + 1),
    )


@pytest.fixture
def shuffled_rows(spark, monkeypatch) -> list[int]:
    """Record the number of rows each upsert shuffles, with ROWS_PER_TASK set to 5,000."""
    row_counts, df_class = [], type(spark.range(0))
    original_repartition = df_class.repartitionByRange

    def repartition_spy(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(df_class, "repartitionByRange", repartition_spy)
    return row_counts


def test_small_recount_merge_does_not_shuffle_unchanged_readings(
    spark, tmp_path, request
):
    counts = AuditedCounts(spark, str(tmp_path))
    counts.store_readings(
        make_df(
            spark,
            [make_reading(n, str(n // 100), n % 100, 1) for n in range(12_000)],
            STATION_HOURS_SCHEMA,
        )
    )
    shuffle_row_counts = request.getfixturevalue("shuffled_rows")
    recounts_df = make_df(
        spark,
        [make_reading(1, "7", 3, 50), make_reading(2, "new", 3, 60)],
        STATION_HOURS_SCHEMA,
    )
    counts.merge(recounts_df.withColumnRenamed("reading_id", "recount_id"))
    outcomes_df = counts.readings.read().groupBy("outcome").sum("ridership")
    assert collect_sorted(outcomes_df) == [
        ("inserted", 60),
        ("kept", 11_999),
        ("updated", 50),
    ]
    assert len(shuffle_row_counts) == 1 and shuffle_row_counts[0] < 10


def test_hot_key_is_deduplicated_before_range_partitioning(
    spark, tmp_path, shuffled_rows
):
    counts = AuditedCounts(spark, str(tmp_path))
    counts.store_readings(
        make_df(
            spark,
            [make_reading(n, "S", 0, n) for n in range(6000)],
            STATION_HOURS_SCHEMA,
        )
    )
    assert collect_sorted(counts.readings.read(), "ridership") == [
        (5999,)
    ] and shuffled_rows == [1]


@pytest.fixture
def upserted_plans(settings, monkeypatch, capsys):
    """Disable automatic broadcast joins and return a function that captures the input plans of a table's upserts."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plans(table) -> list[str]:
        plans, original_upsert = [], table.upsert

        def upsert_spy(df):
            df.explain()
            plans.append(capsys.readouterr().out)
            original_upsert(df)

        monkeypatch.setattr(table, "upsert", upsert_spy)
        return plans

    return capture_plans


def aggregates_before_join(plan: str) -> bool:
    return plan.index("LeftSemi") < plan.index("Aggregate")


def test_refresh_line_totals_aggregates_before_join(spark, tmp_path, upserted_plans):
    counts = AuditedCounts(spark, str(tmp_path))
    feed_df = make_df(
        spark,
        [
            make_reading(1, "a", 0, 1),
            make_reading(2, "b", 0, 2),
            make_reading(3, "a", 1, 4),
        ],
        STATION_HOURS_SCHEMA,
    )
    counts.store_readings(feed_df)
    plans = upserted_plans(counts.lines)
    counts.refresh_line_totals(
        feed_df.filter("reading_id = 1").withColumnRenamed("reading_id", "recount_id")
    )
    assert collect_sorted(counts.lines.read(), "ts", "ridership") == [
        (at(0), 3)
    ] and aggregates_before_join(*plans)


def test_initial_load_uses_at_most_three_shuffles_and_no_intermediate_writes(
    spark, tmp_path, written_plans
):
    load = IncrementalLoad(spark, str(tmp_path))
    load.run(
        make_df(
            spark,
            [
                make_reading(1, "S", 0, 9),
                make_reading(2, "S", 0, 1),
                make_reading(3, "S", 2, 5),
            ],
            STATION_HOURS_SCHEMA,
        )
    )
    assert collect_sorted(load.table.read(), "ridership") == [(1,), (3,), (5,)]
    plans = [plan for path, plan in written_plans.items() if "/progress/" not in path]
    assert len(plans) == 2 and sum(plan.count("Exchange") for plan in plans) <= 3


def test_accuracy_monitor_joins_only_station_days_with_forecasts(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_pair_forecasts = accuracy.pair_forecasts

    def pair_forecasts_spy(forecasts_df, readings_df):
        row_counts.append(readings_df.count())
        return original_pair_forecasts(forecasts_df, readings_df)

    monkeypatch.setattr(accuracy, "pair_forecasts", pair_forecasts_spy)
    readings_df = make_df(
        spark,
        [
            make_reading(1, "a", 0, 10),
            make_reading(2, "b", 0, 1),
            make_reading(3, "a", 24, 1),
        ],
        STATION_HOURS_SCHEMA,
    )
    forecasts_df = make_df(
        spark,
        [(1, "m", at(0), "L", "a", 12.0, at(-6))],
        "forecast_id bigint, model string, ts timestamp_ntz, line string, station_id string, predicted double, "
        "issued_at timestamp_ntz",
    )
    job = accuracy.AccuracyMonitor(spark, str(tmp_path))
    job.apply(forecasts_df.unionByName(readings_df, allowMissingColumns=True))
    assert collect_sorted(job.result(), "n", "mae") == [(1, 2)] and row_counts == [1]


def test_streaming_hourly_totals_aggregate_before_join(spark, tmp_path, upserted_plans):
    job = HourlyLineTotals(spark, str(tmp_path))
    plans = upserted_plans(job.totals)
    job.apply(
        make_df(
            spark,
            [
                make_reading(1, "a", 0, 9),
                make_reading(2, "a", 0, 1),
                make_reading(3, "b", 0, 2),
            ],
            STATION_HOURS_SCHEMA,
        )
    )
    assert collect_sorted(job.result(), "n_stations", "ridership") == [
        (2, 3)
    ] and aggregates_before_join(*plans)


def get_seasonal_plan(written_plans) -> str:
    (plan,) = (plan for path, plan in written_plans.items() if "seasonal-model" in path)
    return plan


def test_station_seasonal_fit_sizes_partitions_by_row_count(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    rows = [make_reading(hour, "S", hour, 7) for hour in range(720 + 110)]
    scored_df = forecasts.forecast_stations_seasonal(
        spark, write_tables(str(tmp_path), {"station_hours": rows})
    )
    assert (
        scored_df.count() == 720
        and ", 11), REPARTITION_BY_NUM" in get_seasonal_plan(written_plans)
    )


@pytest.mark.parametrize("rows_per_task, shuffles", [(1000, 1), (10, 2)])
def test_line_totals_use_one_shuffle_unless_an_hour_is_skewed(
    spark, tmp_path, monkeypatch, written_plans, rows_per_task, shuffles
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    rows = [make_reading(n, "ab"[n % 2], 0, n) for n in range(50)]
    totals_df = loading.build_line_table(
        spark, write_tables(str(tmp_path), {"station_hours": rows})
    )
    assert collect_sorted(totals_df, "ridership") == [(48 + 49,)]
    assert [plan.count("Exchange") for plan in written_plans.values()] == [shuffles]


def test_training_sets_shuffle_station_readings_once(spark, tmp_path, written_plans):
    rows = [make_reading(hour, "S", hour, hour % 24) for hour in range(170)]
    assert (
        features.stations_to_training_sets(
            spark, write_tables(str(tmp_path), {"station_hours": rows})
        ).count()
        == 2
    )
    assert [
        plan.count("Exchange")
        for path, plan in written_plans.items()
        if path.endswith("line_table")
    ] == [1]


@pytest.mark.parametrize(
    "options, suffix", [({}, ".gz"), ({"compression": "none"}, ".csv")]
)
def test_demand_build_applies_compression_and_keeps_line_day_in_one_file(
    spark, tmp_path, options, suffix
):
    (tmp_path / "plans.json").write_text(
        '[{"plan_id": 1, "line": "L", "start_date": "2024-01-01", "periods_days": 1, "first_idx": 0, '
        '"num_stations": 20, "base_ridership": 100}]'
    )
    lines_df = demand.run_demand_build(
        spark, f"{tmp_path}/plans.json", str(tmp_path), **options
    )
    assert collect_sorted(lines_df, "n_stations") == [(20,)] * 24
    assert {path.suffix for path in tmp_path.glob("stations/part-*")} == {suffix}
    assert (
        spark.read.csv(f"{tmp_path}/stations", header=True)
        .select(input_file_name())
        .distinct()
        .count()
        == 1
    )


@pytest.fixture
def flat_line(spark, tmp_path, monkeypatch) -> str:
    """Return a data directory with 130 constant-ridership line reports, with ROWS_PER_TASK set to 10."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    rows = [(hour, at(hour), "A", 7) for hour in range(130)]
    reports_df = make_df(
        spark, rows, "report_id bigint, ts timestamp_ntz, line string, ridership int"
    )
    reports_df.write.parquet(get_table_path(str(tmp_path), "line_hours"))
    return str(tmp_path)


def test_next_month_fit_sizes_partitions_by_row_count(spark, flat_line, written_plans):
    predicted = [
        row.predicted
        for row in forecasts.forecast_next_month(spark, flat_line, days=1).collect()
    ]
    assert predicted == pytest.approx([7] * 24, rel=1e-3)
    assert ", 13), REPARTITION_BY_NUM" in get_seasonal_plan(written_plans)


def test_holiday_outlook_fit_sizes_partitions_by_row_count(
    spark, flat_line, written_plans
):
    assert forecasts.forecast_holiday_demand(spark, flat_line).count() == 194
    assert ", 13), REPARTITION_BY_NUM" in get_seasonal_plan(written_plans)

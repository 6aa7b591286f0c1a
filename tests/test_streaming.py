"""Tests that streaming jobs match batch results despite out-of-order data and mid-batch crashes."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import rand

from railtide.models import NextHourForecaster
from railtide.plans import features_sql, inputs, streams_sql
from railtide.schemas import (
    FORECAST_LOG_SCHEMA,
    LINE_HOURS_SCHEMA,
    STATION_HOURS_SCHEMA,
)
from railtide.sources.tables import read_table
from railtide.streaming.accuracy import AccuracyMonitor
from railtide.streaming.history import LiveFeatures, LiveScoring
from railtide.streaming.outages import OutageTracker
from railtide.streaming.totals import DailyLineTotals, HourlyLineTotals
from tests.helpers import (
    assert_tables_equal,
    at,
    make_df,
    run_sql,
    stop_before_commit,
    collect_sorted,
)


def ingest_shuffled_with_crash(make_job, data_dir: str, upserts_per_batch: int):
    """Ingest the feeds in two random halves, crashing before the second half's last commit and then restarting."""
    job = make_job()
    inbox = f"{job.folder}/inbox"
    for half in (0, 1):
        for feed in job.feeds:
            source_df = read_table(job.spark, data_dir, feed.name)
            feed.deliver(
                source_df.filter((rand(11) < 0.5) == bool(half)), f"{inbox}/{feed.name}"
            )
        if half:
            with stop_before_commit(upserts_per_batch), pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                job.run(job.watch(inbox))
            job = make_job()
        job.run(job.watch(inbox))
    return job


@pytest.mark.parametrize(
    "kind, upserts_per_batch, sql",
    [
        pytest.param(
            HourlyLineTotals, 2, streams_sql.HOURLY_TOTALS, id="hourly totals"
        ),
        pytest.param(OutageTracker, 1, streams_sql.OUTAGES, id="outages"),
        pytest.param(LiveFeatures, 3, features_sql.LINE_LAG_ROLLING, id="features"),
        pytest.param(AccuracyMonitor, 3, streams_sql.DAILY_METRICS, id="accuracy"),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, awkward_dir, tmp_path, kind, upserts_per_batch, sql
):
    job = ingest_shuffled_with_crash(
        lambda: kind(spark, str(tmp_path)), awkward_dir, upserts_per_batch
    )
    assert_tables_equal(job.result(), run_sql(sql, awkward_dir))


def test_daily_totals_record_each_late_row_exactly_once(spark, awkward_dir, tmp_path):
    job = ingest_shuffled_with_crash(
        lambda: DailyLineTotals(spark, str(tmp_path)), awkward_dir, 3
    )
    expected = run_sql(streams_sql.CLOSED_DAILY_TOTALS, awkward_dir)
    assert_tables_equal(job.result(), expected)
    assert job.late.read().count() == sum(expected["n_late"].to_pylist()) > 0


def test_streaming_scores_match_batch_predictions(spark, awkward_dir, tmp_path):
    counts_df = inputs.line_counts(spark, awkward_dir)
    model = NextHourForecaster.fit(counts_df, ["line"])
    model.save(spark, f"{tmp_path}/model")
    job = ingest_shuffled_with_crash(
        lambda: LiveScoring(spark, str(tmp_path), f"{tmp_path}/model"), awkward_dir, 3
    )
    assert_tables_equal(job.result(), model.predict(counts_df))


def readings(spark, *rows):
    """Build a single-station DataFrame from (reading_id, hour, ridership) tuples."""
    full_rows = [
        (n, at(hour), "L", "S", None, count, None, None, None, None, at(hour))
        for n, hour, count in rows
    ]
    return make_df(spark, full_rows, STATION_HOURS_SCHEMA)


def test_late_readings_split_shorten_and_close_a_gap(spark, tmp_path):
    job = OutageTracker(spark, str(tmp_path))
    for hours, gaps in [
        ([0, 5], [(0, 5, 4)]),
        ([2.5], [(0, 2.5, 2), (2.5, 5, 2)]),
        ([1, 2, 4], [(2.5, 4, 1)]),
    ]:
        job.apply(readings(spark, *[(1, hour, None) for hour in hours]))
        assert collect_sorted(job.result()) == [
            ("L", "S", at(start), at(end), missing) for start, end, missing in gaps
        ]


def test_daily_metrics_are_deleted_when_no_forecast_actual_pairs_remain(
    spark, tmp_path
):
    job = AccuracyMonitor(spark, str(tmp_path))
    forecast_df = make_df(
        spark, [(1, "m", at(0), "L", "S", 8.0, at(-5))], FORECAST_LOG_SCHEMA
    )
    job.apply(
        forecast_df.unionByName(readings(spark, (1, 0, 10)), allowMissingColumns=True)
    )
    assert collect_sorted(job.result(), "n", "mape") == [(1, 20.0)]
    job.apply(
        forecast_df.limit(0).unionByName(
            readings(spark, (2, 0, None)), allowMissingColumns=True
        )
    )
    assert job.result().isEmpty()


def test_correction_updates_only_dependent_rows(spark, tmp_path):
    def make_reports_df(*rows):
        return make_df(
            spark,
            [
                (n, at(hour), "T", count, *[None] * 4, at(hour))
                for n, hour, count in rows
            ],
            LINE_HOURS_SCHEMA,
        )

    job = LiveFeatures(spark, str(tmp_path))
    job.apply(make_reports_df(*[(row, row * 10, row) for row in range(600)]))
    before_df = job.result()
    job.apply(make_reports_df((1000, 3000, 9999)))
    assert collect_sorted(
        job.result().filter("ridership_lag_168 = 9999"), "ridership"
    ) == [(468,)]
    updated_df = job.result().exceptAll(before_df)
    rewritten_df = spark.read.parquet(f"{tmp_path}/output/commit=2")
    assert collect_sorted(rewritten_df, "ts") == [
        (at(row * 10),) for row in range(600) if 17 <= row * 10 // 168 <= 27
    ]
    assert collect_sorted(updated_df, "ts") == [
        (at(row * 10),) for row in range(300, 469)
    ]
    assert updated_df.na.drop().count() == 169

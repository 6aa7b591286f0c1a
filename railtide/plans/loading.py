"""Load, validate, gap-fill, aggregate and split hourly ridership counts."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from railtide.operators import quality
from railtide.operators.gaps import fill_gaps, series_spans
from railtide.operators.holdout import TEST_DAYS
from railtide.operators.patterns import get_line_names
from railtide.operators.rollup import current_line_totals, line_totals
from railtide.operators.skew import SeriesSizes
from railtide.operators.versions import keys_not_null, nullify_non_finite
from railtide.plans import inputs
from railtide.schemas import (
    LINE_KEYS,
    LINE_MEASURES,
    STATION_HOUR_KEYS,
    STATION_KEYS,
    get_existing_columns,
    require_columns,
)
from railtide.scratch import materialize, new_scratch_dir
from railtide.session import (
    SMALL_FILE_SETTINGS,
    SMALL_SPLIT_SETTINGS,
    create_literal_df,
    preferring,
)
from railtide.sources.archive import unpack_archive
from railtide.sources.csv_files import write_csv
from railtide.sources.deliveries import Deliveries, read_lines, unread_files
from railtide.sources.filesystem import read_text, write_text
from railtide.sources.loaders import (
    build_line_series,
    read_source,
    build_station_series,
)
from railtide.sources.series_table import SeriesTable
from railtide.sources.tables import read_table, get_table_path, write_table
from railtide.sources.undeclared import UndeclaredFiles

log = logging.getLogger(__name__)

_LOAD_REPORT_SCHEMA = (
    "loaded_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_lines bigint, n_days bigint, "
    "hours_filled bigint"
)


def _write_series_with_report(readings: DataFrame, output: str) -> DataFrame:
    """Write the gap-free table, which marks its filled hours in ``is_added``, with a report in ``_report.json``.

    The table is not read again for that. Most figures are observed on the write, and the distinct counts follow from
    the spans of the series, which the load has to measure anyway.
    """
    keys = get_existing_columns(readings, STATION_KEYS)
    spans_df = materialize(series_spans(readings, keys), "spans")
    series_df = build_station_series(
        readings, mark_added=True, sizes=SeriesSizes.of_spans(spans_df, keys)
    )
    observed_df, observation = quality.observe_load(series_df)
    loaded_df = write_table(observed_df, output)
    # Spark may optimize away the observed step when the input is empty.
    metrics = (
        {"loaded_rows": 0, "hours_filled": 0} if spans_df.isEmpty() else observation.get
    )
    metrics |= quality.grid_coverage(spans_df).first().asDict()
    report = {
        name: metrics.get(name)
        for name in StructType.fromDDL(_LOAD_REPORT_SCHEMA).names
    }
    write_text(readings.sparkSession, f"{output}/_report.json", json.dumps(report))
    log.info("Loaded into %s: %s", output, report)
    return loaded_df.drop("is_added")


def _write_quarantine(
    rejected_files_df: DataFrame, bad_records_df: DataFrame, folder: str
) -> None:
    file_count = write_table(rejected_files_df, f"{folder}/files").count()
    record_count = write_table(bad_records_df, f"{folder}/records").count()
    if file_count or record_count:
        log.warning(
            "Set aside %d files and %d records in %s, each with its reason",
            file_count,
            record_count,
            folder,
        )


def write_splits(labelled_df: DataFrame, output: str) -> DataFrame:
    """Write the ``split=train`` and ``split=test`` partitions and log their row counts."""
    written_df = write_table(labelled_df, output, partition_by=["split"])
    row_counts = dict(written_df.groupBy("split").count().collect())
    log.info(
        "Wrote %d training and %d test rows to %s",
        row_counts.get("train", 0),
        row_counts.get("test", 0),
        output,
    )
    return written_df


def run_station_load(
    spark: SparkSession, source: str, output: str, file_format: str | None = None
) -> DataFrame:
    """Load raw station readings into a gap-filled hourly table, overwriting existing output."""
    return _write_series_with_report(
        read_source(spark, source, "station data", file_format), output
    )


def run_file_load(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of operator CSV files into ``loaded``, writing invalid files and records to ``quarantine``."""
    with preferring(spark, SMALL_FILE_SETTINGS):
        deliveries = Deliveries.from_lines(read_lines(spark, folder))
        rejected_df = deliveries.rejected_files().unionByName(
            unread_files(spark, folder)
        )
        _write_quarantine(rejected_df, deliveries.bad_records(), f"{output}/quarantine")
        return _write_series_with_report(deliveries.as_feed(), f"{output}/loaded")


def run_undeclared_load(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of CSV files with unknown schemas into ``loaded``, with a row for each file, hour and column.

    Each file's inferred schema is written to ``layouts``, and invalid files and records to ``quarantine``.
    """
    with preferring(spark, SMALL_FILE_SETTINGS):
        files = UndeclaredFiles.from_lines(read_lines(spark, folder))
        rejected_df = files.deliveries.rejected_files().unionByName(
            unread_files(spark, folder)
        )
        _write_quarantine(
            rejected_df, files.deliveries.bad_records(), f"{output}/quarantine"
        )
    layouts_df = write_table(files.layouts(), f"{output}/layouts")
    if (
        ambiguous_count := layouts_df.filter("is_ambiguous")
        .select("file_name")
        .distinct()
        .count()
    ):
        log.warning(
            "The dates of %d files fit several formats equally well; see %s/layouts",
            ambiguous_count,
            output,
        )
    return write_table(files.loaded(), f"{output}/loaded")


def run_series_store(
    spark: SparkSession,
    source: str,
    store: str,
    buckets: int | None = None,
    file_format: str | None = None,
) -> SeriesTable:
    """Load station readings into a bucketed, sorted table so that features can be built without a shuffle."""
    series_df = build_station_series(
        read_source(spark, source, "station data", file_format)
    )
    return SeriesTable.write(
        series_df, store, get_existing_columns(series_df, STATION_KEYS), buckets
    )


def run_line_rollup(
    spark: SparkSession, source: str, output: str, file_format: str | None = None
) -> DataFrame:
    """Aggregate station readings into hourly line totals and write them as CSV, overwriting existing output."""
    readings_df = read_source(spark, source, "station data", file_format)
    require_columns(readings_df, ["station_id"], "the station data")
    aggregate_fn = (
        current_line_totals if "reading_id" in readings_df.columns else line_totals
    )
    with preferring(spark, SMALL_SPLIT_SETTINGS):
        return write_csv(
            aggregate_fn(readings_df.filter(keys_not_null(STATION_HOUR_KEYS))).drop(
                "n_stations"
            ),
            output,
        )


def load_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gap-filled hourly station table used for reports, features and clustering."""
    return run_station_load(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "station-series"),
    )


def load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived operator files to a folder and load them into a gap-filled hourly table."""
    scratch_dir = new_scratch_dir(spark, "station-files")
    unpack_archive(read_table(spark, data_dir, "station_files"), f"{scratch_dir}/inbox")
    return run_file_load(spark, f"{scratch_dir}/inbox", scratch_dir)


def validate_station_files(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Report missing columns and valid/invalid record counts per archived operator file; quarantine invalid data."""
    deliveries = Deliveries.from_archive(read_table(spark, data_dir, "station_files"))
    _write_quarantine(
        deliveries.rejected_files(),
        deliveries.bad_records(),
        quarantine or new_scratch_dir(spark, "quarantine"),
    )
    return deliveries.file_report()


def file_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records and affected files in the operator archive by rejection reason."""
    bad_records_df = Deliveries.from_archive(
        read_table(spark, data_dir, "station_files")
    ).bad_records()
    return bad_records_df.groupBy("reason").agg(
        count("*").alias("n_records"), count_distinct("file_id").alias("n_files")
    )


def load_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecasting input by exporting the line feed to CSV and reloading it with date parts."""
    scratch_dir = new_scratch_dir(spark, "line-series")
    exported_df = write_csv(
        read_table(spark, data_dir, "line_hours"), f"{scratch_dir}/csv"
    )
    loaded_df = write_table(build_line_series(exported_df), f"{scratch_dir}/loaded")
    log.info("Loaded %d line hours", loaded_df.count())
    return loaded_df


def build_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station readings into hourly line totals, as published in the line-level file."""
    return run_line_rollup(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "line-table"),
    )


def fill_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hours in the line feed and flag the added rows."""
    reports_df = nullify_non_finite(read_table(spark, data_dir, "line_hours"))
    return fill_gaps(reports_df, LINE_KEYS, LINE_MEASURES, version="report_id").drop(
        "is_measured"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the station load in one row: rows read, kept and filled, time range, and line and day counts."""
    return quality.summarize_load(read_table(spark, data_dir, "station_hours"))


def observed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a station load and return its metrics: time range and counts of rows, lines, days and filled hours."""
    output = new_scratch_dir(spark, "station-series")
    run_station_load(spark, get_table_path(data_dir, "station_hours"), output)
    return create_literal_df(
        spark,
        [json.loads(read_text(spark, f"{output}/_report.json"))],
        _LOAD_REPORT_SCHEMA,
    )


def approx_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly coverage of the raw station feed, using approximate distinct counts to reduce cost."""
    return quality.monthly_coverage(read_table(spark, data_dir, "station_hours"))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measured and missing hours for each station series."""
    return quality.measure_gaps(
        read_table(spark, data_dir, "station_hours"), STATION_KEYS
    )


def line_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted line names in the station data, used as the line filter options."""
    return get_line_names(
        read_table(spark, data_dir, "station_hours").filter(
            keys_not_null(STATION_HOUR_KEYS)
        )
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write gap-filled station ridership as train and test partitions, holding out the last ``test_days`` days."""
    return write_splits(
        inputs.split_station_grid(spark, data_dir, test_days),
        output or new_scratch_dir(spark, "split"),
    )

"""Incrementally update stored tables with recounts and late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.incremental.recounts import AuditedCounts
from railtide.incremental.station_load import IncrementalLoad
from railtide.operators.holdout import train_cutoff, get_max_timestamp
from railtide.scratch import new_scratch_dir
from railtide.sources.tables import read_parquet, read_table, get_table_path


def run_recount_merge(
    spark: SparkSession, readings: str, recounts: str, store: str
) -> DataFrame:
    """Upsert recounts into the stored readings and refresh the line totals.

    ``readings`` is only used to initialize a new store; an existing store is updated only by recounts.
    """
    audited_counts = AuditedCounts(spark, store)
    audited_counts.store_readings(read_parquet(spark, readings, "station data"))
    audited_counts.store_line_totals()
    recounts_df = read_parquet(spark, recounts, "recounts")
    audited_counts.merge(recounts_df)
    return audited_counts.refresh_line_totals(recounts_df)


def run_incremental_load(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Update the stored gap-filled station table with files that have arrived since the last run."""
    loader = IncrementalLoad(spark, store)
    loader.run_files(source)
    return loader.table.read()


def merge_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recounts and return the stored station readings, each marked as kept, updated or inserted."""
    audited_counts = AuditedCounts(spark, new_scratch_dir(spark, "audited"))
    audited_counts.store_readings(read_table(spark, data_dir, "station_hours"))
    audited_counts.merge(read_table(spark, data_dir, "station_recounts"))
    return audited_counts.readings.read().drop("recount_id")


def refresh_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the line hours affected by recounts and return their old and new totals."""
    paths = [
        get_table_path(data_dir, name) for name in ("station_hours", "station_recounts")
    ]
    return run_recount_merge(spark, *paths, new_scratch_dir(spark, "audited"))


def incremental_station_load(
    spark: SparkSession, data_dir: str, recent_days: int = 30
) -> DataFrame:
    """Load the gap-filled station table in two batches: older arrivals, then the last ``recent_days`` days."""
    readings_df = read_table(spark, data_dir, "station_hours")
    loader = IncrementalLoad(spark, new_scratch_dir(spark, "incremental"))
    is_recent = col("received_at") > train_cutoff(
        get_max_timestamp(readings_df, "received_at"), recent_days
    )
    loader.run(readings_df.filter(~is_recent))
    loader.run(readings_df.filter(is_recent))
    return loader.table.read()

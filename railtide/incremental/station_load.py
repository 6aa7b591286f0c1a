"""Incrementally load a gap-filled station table, recomputing imputed hours when late readings arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from railtide.operators.gaps import fill_gaps
from railtide.operators.holdout import get_max_timestamp
from railtide.operators.versions import latest_versions
from railtide.schemas import STATION_HOUR_KEYS, STATION_HOUR_KEYS_DDL, STATION_KEYS
from railtide.scratch import materialize
from railtide.session import SMALL_SPLIT_SETTINGS, preferring
from railtide.sources.filesystem import require_path
from railtide.sources.keyed_table import KeyedTable, distinct_days
from railtide.sources.tables import to_local_timestamps

# Lookback from a series' earliest new reading when searching for its anchor, the measured hour where gap filling resumes.
ANCHOR_SEARCH_DAYS = 31

# Metadata columns that identify a version of an input file.
_FILE_KEY_COLUMNS = ("file_path", "file_size", "file_modification_time")
_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"
_VALUE_COLUMNS = ("ridership", "reading_id")


class IncrementalLoad:
    """A gap-filled station table under ``base_dir`` that each run updates with new and late-arriving rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        base_ddl = f"{STATION_HOUR_KEYS_DDL}, ridership double"
        self.readings = KeyedTable(
            spark,
            f"{base_dir}/readings",
            f"{base_ddl}, reading_id bigint",
            STATION_HOUR_KEYS,
            version=["reading_id"],
            time="ts",
        )
        self.table = KeyedTable(
            spark,
            f"{base_dir}/hourly",
            f"{base_ddl}, is_measured boolean",
            STATION_HOUR_KEYS,
            time="ts",
        )
        self.progress = KeyedTable(
            spark,
            f"{base_dir}/progress",
            "loaded_until timestamp_ntz",
            ["loaded_until"],
        )
        self.files = KeyedTable(
            spark, f"{base_dir}/files", _FILE_SCHEMA, _FILE_KEY_COLUMNS
        )

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark: the maximum ``received_at`` processed by a completed run."""
        return (
            get_max_timestamp(self.progress.read(), "loaded_until")
            if self.progress.exists()
            else None
        )

    def run_files(self, source_dir: str) -> None:
        """Call ``run`` on the new or modified Parquet files under ``source_dir``. Older files are not opened."""
        spark = self.files.spark
        listing_df = spark.read.load(
            require_path(spark, source_dir, "station data"),
            "binaryFile",
            recursiveFileLookup=True,
        )
        metadata_cols = [col(f"_metadata.{name}") for name in _FILE_KEY_COLUMNS]
        new_files_df = materialize(
            listing_df.select(*metadata_cols).join(
                self.files.read(), list(_FILE_KEY_COLUMNS), "anti"
            ),
            "files",
        )
        min_mtime_micros = new_files_df.agg(
            unix_micros(F.min("file_modification_time"))
        ).first()[0]
        if min_mtime_micros is not None:
            is_recent = col("file_modification_time") >= timestamp_micros(
                lit(min_mtime_micros)
            )
            recent_df = (
                spark.read.parquet(source_dir)
                .select("*", *metadata_cols)
                .filter(is_recent)
            )
            self.run(
                to_local_timestamps(
                    recent_df.join(new_files_df, list(_FILE_KEY_COLUMNS), "semi")
                )
            )
            self.files.upsert(new_files_df)

    def run(self, feed_df: DataFrame) -> None:
        """Load the rows of ``feed_df`` that are newer than the stored version of their hour, regardless of arrival time.

        ``feed_df`` may be the full feed or, at much lower cost, any subset containing all rows not yet processed by a
        completed run. Readings are written after the hourly table, so retrying an interrupted run detects the same
        rows as new.
        """
        if self.table.exists():
            with preferring(feed_df.sparkSession, SMALL_SPLIT_SETTINGS):
                latest_df = materialize(
                    latest_versions(
                        feed_df, STATION_HOUR_KEYS, "reading_id", _VALUE_COLUMNS
                    ),
                    "arrivals",
                )
                updates_df = self._newer_than_stored(latest_df)
                self._mend(updates_df)
        else:
            updates_df = feed_df
            self.table.upsert(
                fill_gaps(feed_df, STATION_KEYS, ["ridership"], version="reading_id")
            )
        self.readings.upsert(updates_df)
        self.progress.upsert(
            feed_df.agg(F.max("received_at").alias("loaded_until")).na.drop()
        )

    def _newer_than_stored(self, incoming_df: DataFrame) -> DataFrame:
        stored_df = self.readings.read(
            distinct_days(incoming_df), incoming_df.select(*STATION_HOUR_KEYS), few=True
        )
        versions_df = stored_df.select(
            *STATION_HOUR_KEYS, col("reading_id").alias("stored_id")
        )
        is_newer = col("stored_id").isNull() | (col("reading_id") > col("stored_id"))
        return materialize(
            incoming_df.join(versions_df, list(STATION_HOUR_KEYS), "left")
            .filter(is_newer)
            .drop("stored_id"),
            "new",
        )

    def _anchors(self, updates_df: DataFrame) -> DataFrame:
        """Return each updated series' last measured hour before its new rows. Rows up to this anchor cannot change."""
        series_df = materialize(
            updates_df.groupBy(*STATION_KEYS).agg(F.min("ts").alias("earliest")),
            "touched",
        )
        end_day = col("earliest").cast("date")
        lookback_df = series_df.withColumn(
            "day", explode(sequence(date_sub(end_day, ANCHOR_SEARCH_DAYS), end_day))
        )
        history_df = self.table.read(
            distinct_days(lookback_df, "day"), lookback_df, col("ts") < col("earliest")
        )
        anchors_df = (
            history_df.filter("is_measured")
            .groupBy(*STATION_KEYS)
            .agg(F.max("ts").alias("anchor"))
        )
        return materialize(
            series_df.join(anchors_df, list(STATION_KEYS), "left"), "anchors"
        )

    def _mend(self, updates_df: DataFrame) -> None:
        """Refill gaps in each updated series from its anchor. Unanchored series are fully rebuilt, as their grid may shift."""
        anchors_df = self._anchors(updates_df)
        anchor = col("anchor")
        min_anchor_date, num_unanchored = anchors_df.agg(
            F.min(anchor).cast("date"), count_if(anchor.isNull())
        ).first()

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            df = table.read(
                among=anchors_df.filter(anchor.isNotNull()),
                where=col("ts") >= anchor,
                since=min_anchor_date,
            )
            return (
                df.unionByName(
                    table.read(among=anchors_df.filter(anchor.isNull()), few=True)
                )
                if num_unanchored
                else df
            )

        readings_df = materialize(
            read_affected_rows(self.readings).unionByName(updates_df), "affected"
        )
        self.table.replace(
            read_affected_rows(self.table),
            fill_gaps(readings_df, STATION_KEYS, ["ridership"], version="reading_id"),
        )

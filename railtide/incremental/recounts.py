"""Merge audited recounts into stored readings and line totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from railtide.operators.bloom import split_by_bloom_filter
from railtide.operators.rollup import line_totals
from railtide.operators.versions import latest_versions, nullify_non_finite
from railtide.schemas import (
    LINE_HOUR_KEYS,
    REPORTED_FLAGS_DDL,
    STATION_HOUR_KEYS,
    STATION_HOUR_KEYS_DDL,
    STATION_VALUE_COLUMNS,
)
from railtide.scratch import materialize
from railtide.sources.keyed_table import KeyedTable, distinct_days


class AuditedCounts:
    """Current station readings and line totals, stored under ``base_dir`` and updated with audited recounts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.readings = KeyedTable(
            spark,
            f"{base_dir}/readings",
            f"{STATION_HOUR_KEYS_DDL}, station_type string, ridership int, temperature double, {REPORTED_FLAGS_DDL}, "
            "outcome string, recount_id bigint",
            STATION_HOUR_KEYS,
            time="ts",
        )
        self.lines = KeyedTable(
            spark,
            f"{base_dir}/lines",
            f"line string, ts timestamp_ntz, ridership double, avg_temperature double, {REPORTED_FLAGS_DDL}",
            LINE_HOUR_KEYS,
            time="ts",
        )

    def store_readings(self, feed_df: DataFrame) -> None:
        """Initialize the readings table from a raw feed if it does not exist."""
        if not self.readings.exists():
            audit_defaults = {"outcome": lit("kept"), "recount_id": lit(None)}
            self.readings.upsert(
                nullify_non_finite(feed_df).withColumns(audit_defaults),
                ranked_by=["reading_id"],
            )

    def store_line_totals(self) -> None:
        """Initialize the line totals table from the stored readings if it does not exist."""
        if not self.lines.exists():
            self.lines.upsert(line_totals(self.readings.read()))

    def merge(self, recounts_df: DataFrame) -> None:
        """Upsert the latest recount for each station hour, replacing any existing reading in full.

        ``outcome`` records whether the row was updated or inserted. Recounts no newer than the stored one are ignored.
        """
        latest_df = latest_versions(
            recounts_df,
            STATION_HOUR_KEYS,
            "recount_id",
            ["recount_id", *STATION_VALUE_COLUMNS],
        )
        updates_df = materialize(nullify_non_finite(latest_df), "recounts")
        stored_df = self.readings.read(
            distinct_days(updates_df), updates_df.select(*STATION_HOUR_KEYS), few=True
        )
        audit_state_df = stored_df.select(
            *STATION_HOUR_KEYS,
            col("outcome").alias("was"),
            col("recount_id").alias("applied"),
        )
        self.readings.upsert(
            updates_df.join(audit_state_df, list(STATION_HOUR_KEYS), "left")
            .filter(col("applied").isNull() | (col("recount_id") > col("applied")))
            .withColumn(
                "outcome",
                when(col("was").isin("kept", "updated"), "updated").otherwise(
                    "inserted"
                ),
            )
        )

    def refresh_line_totals(self, recounts_df: DataFrame) -> DataFrame:
        """Recompute the line hours affected by the already merged ``recounts_df`` and return their old and new totals."""
        recount_keys_df = latest_versions(
            recounts_df, STATION_HOUR_KEYS, "recount_id", []
        )
        affected_df = materialize(
            recount_keys_df.groupBy(*LINE_HOUR_KEYS).agg(
                count("*").alias("n_recounts")
            ),
            "touched",
        )
        days = distinct_days(affected_df)
        before_df = self.lines.read(days, affected_df).select(
            *LINE_HOUR_KEYS, col("ridership").alias("old_ridership")
        )
        candidates_df, _ = split_by_bloom_filter(
            self.readings.read(days), affected_df, LINE_HOUR_KEYS
        )
        self.lines.upsert(
            line_totals(candidates_df).join(affected_df, list(LINE_HOUR_KEYS), "semi")
        )
        after_df = self.lines.read(days, affected_df).select(
            *LINE_HOUR_KEYS, "ridership", "avg_temperature"
        )
        return affected_df.join(before_df, list(LINE_HOUR_KEYS), "left").join(
            after_df, list(LINE_HOUR_KEYS)
        )

"""Compute expected demand from the network plan and compare it with measured ridership."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.operators import demand
from railtide.operators.rollup import line_totals
from railtide.operators.statistics import describe, round_float_columns
from railtide.plans import inputs
from railtide.schemas import REPORTED_FLAGS, STATION_HOUR_KEYS
from railtide.scratch import new_scratch_dir
from railtide.session import SMALL_SPLIT_SETTINGS, preferring
from railtide.sources.csv_files import read_published_csv, write_csv
from railtide.sources.filesystem import is_write_complete
from railtide.sources.loaders import load_line_plans
from railtide.sources.tables import read_table, get_table_path, write_table

log = logging.getLogger(__name__)


def run_demand_build(
    spark: SparkSession, plans: str, output: str, compression: str = "gzip"
) -> DataFrame:
    """Write expected demand as CSV per station (``stations``) and per line (``lines``), and its ``statistics``.

    ``compression`` applies to the station files, which are by far the largest; pass "none" to disable it. A rerun
    with the same ``output`` reuses the station table if its write completed.
    """
    stations_path = f"{output}/stations"
    if is_write_complete(spark, stations_path):
        log.info("Reusing the station table in %s", stations_path)
    else:
        expected = demand.as_readings(
            demand.compute_expected_demand(load_line_plans(spark, plans))
        )
        write_csv(expected, stations_path, compression=compression)
    stations = read_published_csv(spark, stations_path)
    flags = {name: col(name).cast("int") for name in REPORTED_FLAGS}
    with preferring(spark, SMALL_SPLIT_SETTINGS):
        write_table(
            round_float_columns(describe(stations, ["line"])), f"{output}/statistics"
        )
        log.info(
            "Wrote the statistics of station demand per line to %s/statistics", output
        )
        return write_csv(line_totals(stations.withColumns(flags)), f"{output}/lines")


def build_demand_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly expected demand per line by aggregating the published station table."""
    return run_demand_build(
        spark, get_table_path(data_dir, "line_plans"), new_scratch_dir(spark, "demand")
    )


def network_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each line plan into one row per station, with its ID and type."""
    return demand.expand_plan_stations(
        read_table(spark, data_dir, "line_plans")
    ).select(
        "plan_id",
        "station_idx",
        "line",
        "corridor",
        "station_id",
        "station_type",
        "base_ridership",
    )


def demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly calendar of the planning period with weekend, Ramadan, Hajj, holiday and school flags."""
    return demand.build_planning_calendar(read_table(spark, data_dir, "line_plans"))


def typical_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned hourly demand per station for a typical weekday and weekend day, before calendar effects."""
    return demand.compute_typical_demand(
        demand.expand_plan_stations(read_table(spark, data_dir, "line_plans"))
    ).select(
        "plan_id",
        "station_idx",
        "hour",
        "is_weekend",
        "line",
        "station_id",
        "station_type",
        "typical",
    )


def expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected ridership for every planned station and hour."""
    expected = demand.compute_expected_demand(read_table(spark, data_dir, "line_plans"))
    return expected.select(*STATION_HOUR_KEYS, "plan_id", "station_type", "expected")


def actual_vs_expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured ridership with expected demand per line and day."""
    return demand.compare_with_plan(
        inputs.readings(spark, data_dir), read_table(spark, data_dir, "line_plans")
    )

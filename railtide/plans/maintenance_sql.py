"""DuckDB reference SQL that fully recomputes the incrementally maintained tables."""

from railtide.plans.inputs_sql import (
    READINGS,
    RECOUNTS,
    STATION_KEY_COLUMNS,
    STATION_COUNTS,
)

_MERGED_VALUE_COLUMNS = ", ".join(
    f"if(recount_id IS NULL, reading.{name}, recount.{name}) AS {name}"
    for name in (
        "station_type",
        "ridership",
        "temperature",
        "is_weekend",
        "is_holiday",
        "is_ramadan",
    )
)

MERGED_READINGS = f"""
    SELECT {STATION_KEY_COLUMNS}, ts, {_MERGED_VALUE_COLUMNS},
           CASE WHEN recount_id IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted' ELSE 'updated' END outcome
    FROM ({READINGS}) AS reading FULL JOIN ({RECOUNTS}) AS recount USING ({STATION_KEY_COLUMNS}, ts)"""

REFRESHED_LINE_HOURS = f"""
    SELECT line, ts, count(*) FILTER (outcome <> 'kept') AS n_recounts, old_ridership,
           coalesce(sum(ridership), 0)::DOUBLE AS ridership, avg(temperature) AS avg_temperature
    FROM ({MERGED_READINGS})
    LEFT JOIN (SELECT line, ts, coalesce(sum(ridership), 0)::DOUBLE AS old_ridership FROM ({READINGS}) GROUP BY ALL)
         USING (line, ts)
    GROUP BY line, ts, old_ridership HAVING n_recounts > 0"""

MEASURED_GRID = f"""
    SELECT {STATION_KEY_COLUMNS}, ts, grid.ridership, reading.ridership IS NOT NULL AS is_measured
    FROM ({STATION_COUNTS}) AS grid LEFT JOIN ({READINGS}) AS reading USING ({STATION_KEY_COLUMNS}, ts)"""

"""DuckDB SQL for the expected results of the station profile queries."""

from railtide.plans.inputs_sql import IS_WEEKEND, STATION_GRID

_FEATURES = (
    *(
        "mean_ridership",
        "std_ridership",
        "morning_avg",
        "midday_avg",
        "evening_avg",
        "night_avg",
    ),
    *("peak_ratio", "weekend_ratio", "cv"),
)


def station_profiles_sql(source_sql: str) -> str:
    """Build a query that aggregates the hourly rows of ``source_sql`` into one profile per station."""
    return f"""
        SELECT station_id, avg(ridership) AS mean_ridership, stddev_samp(ridership) AS std_ridership,
               max(ridership) AS max_ridership, coalesce(sum(ridership), 0) AS total_ridership,
               coalesce(avg(ridership) FILTER (hour(ts) BETWEEN 6 AND 9), 0) AS morning_avg,
               coalesce(avg(ridership) FILTER (hour(ts) BETWEEN 10 AND 15), 0) AS midday_avg,
               coalesce(avg(ridership) FILTER (hour(ts) BETWEEN 16 AND 19), 0) AS evening_avg,
               coalesce(avg(ridership) FILTER (hour(ts) NOT BETWEEN 6 AND 19), 0) AS night_avg,
               (morning_avg + evening_avg) / nullif(midday_avg + 1, 0) AS peak_ratio,
               coalesce(avg(ridership) FILTER ({IS_WEEKEND} = 1), 0)
                   / nullif(coalesce(avg(ridership) FILTER ({IS_WEEKEND} = 0), 1), 0) AS weekend_ratio,
               std_ridership / nullif(mean_ridership + 1, 0) AS cv, min(line) AS line,
               first(station_type ORDER BY line, ts) FILTER (station_type IS NOT NULL) AS station_type
        FROM ({source_sql}) GROUP BY station_id"""


STATION_PROFILES = station_profiles_sql(STATION_GRID)

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _FEATURES)
_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in _FEATURES
)

STANDARDIZED_PROFILES = (
    f"SELECT station_id, {_Z_SCORES} FROM ({STATION_PROFILES}) WHERE {_IS_COMPLETE}"
)

INCOMPLETE_PROFILES = f"""
    SELECT station_id, line,
           concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in _FEATURES)}) AS missing_features
    FROM ({STATION_PROFILES}) WHERE NOT ({_IS_COMPLETE})"""

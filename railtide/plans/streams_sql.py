"""DuckDB batch queries for the expected results of the streaming jobs once all input has arrived."""

from railtide.plans.inputs_sql import (
    FORECAST_PAIRS,
    METRICS,
    READINGS,
    STATION_KEY_COLUMNS,
    select_latest_version,
)

CURRENT_READINGS = f"SELECT {STATION_KEY_COLUMNS}, ts, * EXCLUDE ({STATION_KEY_COLUMNS}, ts) FROM ({READINGS})"

HOURLY_TOTALS = f"""
    SELECT line, ts, count(*) AS n_stations, coalesce(sum(ridership), 0)::DOUBLE AS ridership,
           avg(temperature) AS avg_temperature
    FROM ({READINGS}) GROUP BY line, ts"""

CLOSED_DAILY_TOTALS = f"""
    WITH dated AS (SELECT *, ts::DATE AS day, received_at > ts::DATE + INTERVAL 48 HOUR AS is_late FROM station_hours
                   WHERE line IS NOT NULL AND station_id IS NOT NULL AND ts IS NOT NULL),
    in_time AS (SELECT * FROM dated WHERE NOT is_late),
    totals AS (SELECT line, day, count(*) AS n, sum(ridership) AS passengers
               FROM ({select_latest_version("in_time", f"{STATION_KEY_COLUMNS}, ts", "reading_id")}) GROUP BY ALL),
    days AS (SELECT line, day, count(DISTINCT reading_id) FILTER (is_late) AS n_late FROM dated GROUP BY ALL)
    SELECT line, day, coalesce(n, 0) AS n_readings, coalesce(passengers, 0)::DOUBLE AS ridership, n_late
    FROM days LEFT JOIN totals USING (line, day)"""

OUTAGES = f"""
    SELECT *, len(range(last_seen + INTERVAL 1 HOUR, next_seen, INTERVAL 1 HOUR)) AS missing_hours
    FROM (SELECT {STATION_KEY_COLUMNS}, ts AS last_seen, lead(ts) OVER (PARTITION BY {STATION_KEY_COLUMNS} ORDER BY ts) AS next_seen
          FROM ({READINGS}))
    WHERE next_seen > last_seen + INTERVAL 1 HOUR"""

DAILY_METRICS = f"SELECT model, line, ts::DATE AS day, {METRICS} FROM ({FORECAST_PAIRS}) GROUP BY ALL"

FINAL_DAILY_TOTALS = f"""
    WITH in_time AS (FROM station_hours WHERE received_at BETWEEN ts::DATE AND ts::DATE + INTERVAL 48 HOUR)
    SELECT line, ts::DATE AS day, count(*) AS n_readings, coalesce(sum(ridership), 0)::DOUBLE AS ridership
    FROM ({select_latest_version("in_time", f"{STATION_KEY_COLUMNS}, ts", "reading_id")}) GROUP BY ALL"""

DEMAND_ALERTS = f"""
    WITH in_time AS (FROM station_hours WHERE received_at <= ts + INTERVAL 48 HOUR),
    normed AS (SELECT {STATION_KEY_COLUMNS}, ts, ridership::DOUBLE AS ridership, (count(*) OVER before)::INT AS n_history,
                      avg(ridership) OVER before AS usual, stddev(ridership) OVER before AS spread
               FROM ({select_latest_version("in_time", f"{STATION_KEY_COLUMNS}, ts", "reading_id")}) WHERE ridership IS NOT NULL
               WINDOW before AS (PARTITION BY {STATION_KEY_COLUMNS}, ts::TIME ORDER BY ts
                                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT *, if(ridership > usual, 'surge', 'drop') AS kind
    FROM normed WHERE n_history >= 14 AND abs(ridership - usual) > 3 * spread + 1e-9"""

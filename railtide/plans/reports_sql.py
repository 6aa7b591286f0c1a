"""DuckDB reference SQL for the report queries."""

from railtide.plans.inputs_sql import (
    ANY_PRAYER,
    DAY_NAME,
    IS_OBSERVED_HOLIDAY,
    IS_WEEKEND,
    PLANNING_FLAGS,
    READINGS,
    LINE_REPORTS,
    STATION_COUNTS,
    STATION_GRID,
)

_MEAN_COLUMNS = "count(ridership) AS n, avg(ridership) AS mean_ridership"

_HOURLY_PIVOT_COLUMNS = ", ".join(
    f"avg(ridership) FILTER (hour(ts) = {hour}) AS h{hour:02d}" for hour in range(24)
)

_STATISTICS_COLUMNS = """count(ridership) AS n, avg(ridership) AS mean, stddev_samp(ridership) AS std,
    min(ridership)::DOUBLE AS min, quantile_cont(ridership, 0.25) AS p25, quantile_cont(ridership, 0.5) AS p50,
    quantile_cont(ridership, 0.75) AS p75, max(ridership)::DOUBLE AS max"""

_TEMPERATURE_BINS = """(VALUES ('<20C', 0, 20), ('20-30C', 20, 30), ('30-35C', 30, 35), ('35-40C', 35, 40), ('40C+', 40, 50))
    AS bins(temp_bin, low, high)"""

_SEASONAL_ITEMS = f"""unnest(['hourly', 'weekday', 'monthly', 'ramadan', 'prayer']) AS report,
    unnest([hour(ts)::TEXT, {DAY_NAME}, month(ts)::TEXT,
            CASE is_ramadan WHEN 1 THEN 'Ramadan ' WHEN 0 THEN 'Normal ' END || hour(ts),
            if({ANY_PRAYER} = 1, 'Prayer Hour', 'Non-Prayer')]) AS item"""


def _build_dashboard_query(source_query: str) -> str:
    return f"""
        WITH chosen AS ({source_query}),
        sets AS (SELECT ts > max(ts) OVER () - INTERVAL 30 DAY AS is_test FROM chosen)
        SELECT 'daily' AS report, ts::DATE::TEXT AS item, coalesce(sum(ridership), 0) AS value FROM chosen GROUP BY 2
        UNION ALL SELECT 'hourly', hour(ts)::TEXT, avg(ridership) FROM chosen GROUP BY 2
        UNION ALL SELECT 'weekday', (isodow(ts) - 1)::TEXT, avg(ridership) FROM chosen GROUP BY 2
        UNION ALL SELECT 'monthly', month(ts)::TEXT, avg(ridership) FROM chosen GROUP BY 2
        UNION ALL SELECT 'stats', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
                         unnest([n, mean, std, min, p25, p50, p75, max]) FROM (SELECT {_STATISTICS_COLUMNS} FROM chosen)
        UNION ALL SELECT 'split', 'test', count(*) FROM sets WHERE is_test
        UNION ALL SELECT 'split', 'train', count(*) FROM sets WHERE NOT is_test"""


TRUNK_DASHBOARD = _build_dashboard_query(
    f"SELECT * FROM ({STATION_COUNTS}) WHERE line = 'L00000 (Trunk)'"
)

NETWORK_DASHBOARD = _build_dashboard_query(STATION_COUNTS)

LINE_FEED_DASHBOARD = _build_dashboard_query(LINE_REPORTS)

SEASONAL_METRICS = f"""
    WITH scoped AS (SELECT ts, ridership, is_ramadan, unnest([false, true]) AS all_lines,
                           unnest([line, 'All Lines']) AS line FROM ({LINE_REPORTS})),
    items AS (SELECT *, {_SEASONAL_ITEMS} FROM scoped)
    SELECT all_lines, line, report, item, avg(ridership) AS mean_ridership
    FROM items WHERE item IS NOT NULL GROUP BY ALL"""

STATION_SEASONAL_METRICS = f"""
    WITH scoped AS (SELECT ts, ridership, is_ramadan, round(temperature, 6) AS degrees,
                           unnest([false, true]) AS all_lines, unnest([line, 'All Lines']) AS line
                    FROM ({STATION_GRID})),
    items AS (SELECT *, {_SEASONAL_ITEMS} FROM scoped)
    SELECT all_lines, line, report, item, {_MEAN_COLUMNS} FROM items WHERE item IS NOT NULL GROUP BY ALL
    UNION ALL SELECT all_lines, line, 'temperature', temp_bin, {_MEAN_COLUMNS}
    FROM (SELECT * REPLACE (if(degrees > low AND degrees <= high, ridership, NULL) AS ridership) FROM scoped, {_TEMPERATURE_BINS})
    GROUP BY ALL"""

DAILY_BY_LINE = f"""
    SELECT line, ts::DATE AS day, coalesce(sum(ridership), 0) AS ridership FROM ({STATION_COUNTS}) GROUP BY ALL"""

DAILY_TOTAL = f"""
    WITH daily AS ({DAILY_BY_LINE}),
    days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily)
    SELECT day, coalesce(sum(ridership), 0) AS ridership FROM days LEFT JOIN daily USING (day) GROUP BY day"""

NETWORK_STATISTICS = f"SELECT {_STATISTICS_COLUMNS} FROM ({STATION_COUNTS})"

LINE_STATISTICS = f"SELECT line, {_STATISTICS_COLUMNS} FROM ({READINGS}) GROUP BY line"

TOP_STATIONS_PER_LINE = f"""
    SELECT line, station_id,
           (row_number() OVER (PARTITION BY line ORDER BY avg(ridership) DESC, station_id))::INT AS rank,
           avg(ridership) AS mean_ridership
    FROM ({STATION_COUNTS}) WHERE ridership IS NOT NULL GROUP BY line, station_id QUALIFY rank <= 20"""

STATION_HEATMAP = f"""
    SELECT station_id, (row_number() OVER (ORDER BY avg(ridership) DESC, station_id))::INT AS rank,
           avg(ridership) AS mean_ridership, {_HOURLY_PIVOT_COLUMNS}
    FROM ({STATION_COUNTS}) WHERE ridership IS NOT NULL GROUP BY station_id QUALIFY rank <= 20"""

LINE_STATION_HEATMAPS = f"""
    SELECT true AS all_lines, 'All Lines' AS line, * FROM ({STATION_HEATMAP})
    UNION ALL SELECT false, * FROM ({TOP_STATIONS_PER_LINE})
    JOIN (SELECT line, station_id, {_HOURLY_PIVOT_COLUMNS} FROM ({STATION_COUNTS}) GROUP BY ALL) USING (line, station_id)"""

HOURLY_PATTERN = f"SELECT hour(ts)::INT AS hour, {_MEAN_COLUMNS} FROM ({STATION_COUNTS}) GROUP BY ALL"

WEEKDAY_PATTERN = f"""
    SELECT (isodow(ts) - 1)::INT AS day_of_week, {DAY_NAME} AS day_name, {_MEAN_COLUMNS} FROM ({STATION_COUNTS}) GROUP BY ALL"""

MONTHLY_PATTERN = f"SELECT month(ts)::INT AS month, {_MEAN_COLUMNS} FROM ({STATION_COUNTS}) GROUP BY ALL"

PRAYER_EFFECT = f"""
    SELECT {ANY_PRAYER} AS any_prayer, if({ANY_PRAYER} = 1, 'Prayer Hour', 'Non-Prayer') AS label, {_MEAN_COLUMNS}
    FROM ({STATION_COUNTS}) GROUP BY ALL"""

RAMADAN_EFFECT = f"""
    SELECT if(is_ramadan = 1, 'Ramadan', 'Normal') AS period, hour(ts)::INT AS hour, {_MEAN_COLUMNS}
    FROM ({STATION_GRID}) WHERE is_ramadan IN (0, 1) GROUP BY ALL"""

TEMPERATURE_EFFECT = f"""
    SELECT temp_bin, {_MEAN_COLUMNS}
    FROM {_TEMPERATURE_BINS}
    LEFT JOIN ({STATION_GRID}) ON round(temperature, 6) > low AND round(temperature, 6) <= high GROUP BY temp_bin"""

STATION_TYPE_PATTERNS = f"""
    SELECT station_type, {IS_WEEKEND} AS is_weekend, hour(ts)::INT AS hour, {_MEAN_COLUMNS}
    FROM ({STATION_GRID}) WHERE station_type IS NOT NULL GROUP BY 1, 2, 3"""

CALENDAR_EFFECTS = " UNION ALL ".join(
    f"""SELECT line, '{name}' AS flag, count(*) FILTER (is_on) AS n_on, count(*) FILTER (NOT is_on) AS n_off,
               avg(ridership) FILTER (is_on) AS mean_on, avg(ridership) FILTER (NOT is_on) AS mean_off,
               mean_on / nullif(mean_off, 0) AS ratio
        FROM (SELECT *, {flag_expr} = 1 AS is_on FROM ({READINGS})) WHERE ridership IS NOT NULL GROUP BY line"""
    for name, flag_expr in PLANNING_FLAGS.items()
    if name != "is_eid"
)

FLAG_AUDIT = " UNION ALL ".join(
    f"""SELECT line, '{name}' AS rule, count(*) AS n_rows, count(*) - count({reported_col}) AS n_null,
               count(*) FILTER ({reported_col} <> {expected_expr}) AS n_wrong FROM ({READINGS}) GROUP BY line"""
    for name, reported_col, expected_expr in [
        ("weekend", "is_weekend", IS_WEEKEND),
        ("ramadan", "is_ramadan", PLANNING_FLAGS["is_ramadan"]),
        ("demand_holiday", "is_holiday", PLANNING_FLAGS["is_holiday"]),
        ("feature_holiday", "is_holiday", IS_OBSERVED_HOLIDAY),
    ]
)

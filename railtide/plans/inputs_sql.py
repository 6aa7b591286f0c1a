"""DuckDB SQL fragments for the cleaned inputs and calendars, shared by the other ``*_sql`` modules.

This reference implementation is deliberately simple: it uses whole-series windows, defines its own constants,
and shares nothing with the Spark code it is compared against.
"""

from __future__ import annotations

from collections.abc import Sequence

STATION_KEY_COLUMNS = "line, station_id"
FLAG_COLUMNS = ("is_weekend", "is_holiday", "is_ramadan")

SHORT_DATE_PARTS = "hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month"
DATE_PARTS = f"{SHORT_DATE_PARTS}, dayofyear(ts)::INT AS day_of_year, weekofyear(ts)::INT AS week_of_year"
DAY_NAME = "strftime(ts, '%a')"
NORMAL_TEMPERATURE = (
    "([15, 18, 22, 28, 34, 39, 42, 42, 38, 32, 24, 17][month(ts)])::DOUBLE"
)

IS_WEEKEND = "(dayname(ts) IN ('Thursday', 'Friday'))::INT"

PRAYERS = {
    "fajr": "hour(ts) = [5, 5, 5, 4, 4, 3, 4, 4, 4, 5, 5, 5][month(ts)]",
    "dhuhr": "hour(ts) = 12",
    "asr": "hour(ts) = if(month(ts) IN (6, 7), 16, 15)",
    "maghrib": "hour(ts) = [17, 18, 18, 18, 19, 19, 19, 18, 18, 17, 17, 17][month(ts)]",
    "isha": "hour(ts) = [19, 19, 19, 20, 20, 21, 21, 20, 20, 19, 19, 19][month(ts)]",
}
ANY_PRAYER = f"({' OR '.join(PRAYERS.values())})::INT"

HOLIDAYS = {
    "is_founding_day": "strftime(ts, '%m-%d') = '02-22'",
    "is_national_day": "strftime(ts, '%m-%d') = '09-23'",
    "is_eid_fitr": """ts BETWEEN '2023-04-21' AND '2023-04-23' OR ts BETWEEN '2024-04-10' AND '2024-04-12'
                      OR ts BETWEEN '2025-03-30' AND '2025-04-01'""",
    "is_eid_adha": """ts BETWEEN '2023-06-28' AND '2023-07-02' OR ts BETWEEN '2024-06-16' AND '2024-06-20'
                      OR ts BETWEEN '2025-06-06' AND '2025-06-10'""",
}
IS_OBSERVED_HOLIDAY = f"({' OR '.join(HOLIDAYS.values())})::INT"


def _between_dates(start: str, end: str) -> str:
    return f"(ts BETWEEN (year(ts) || '-{start}')::TIMESTAMP AND (year(ts) || '-{end}')::TIMESTAMP)"


_IS_EID = f"""if(year(ts) = 2025, {_between_dates("03-30", "04-01")} OR {_between_dates("06-06", "06-10")},
                                  {_between_dates("04-10", "04-12")} OR {_between_dates("06-16", "06-20")})"""
PLANNING_FLAGS = {
    "is_weekend": IS_WEEKEND,
    "is_ramadan": f"""(CASE year(ts) WHEN 2024 THEN {_between_dates("03-11", "04-09")}
                       WHEN 2025 THEN {_between_dates("02-28", "03-30")} ELSE {_between_dates("03-01", "03-30")} END)::INT""",
    "is_hajj": f"""(CASE year(ts) WHEN 2024 THEN {_between_dates("06-07", "06-19")}
                    WHEN 2025 THEN {_between_dates("05-27", "06-08")} ELSE {_between_dates("06-01", "06-15")} END)::INT""",
    "is_eid": f"{_IS_EID}::INT",
    "is_holiday": f"({_IS_EID} OR strftime(ts, '%m-%d') IN ('02-22', '09-23'))::INT",
    "is_school": "(NOT (month(ts) IN (7, 8) OR (month(ts) = 6 AND day(ts) >= 21)))::INT",
}

METRICS = """count(ridership - predicted) AS n, sqrt(avg(pow(ridership - predicted, 2))) AS rmse,
             avg(abs(ridership - predicted)) AS mae,
             100 * avg(abs((ridership - predicted) / nullif(ridership, 0))) AS mape"""


def select_latest_version(table: str, keys: str, version_col: str) -> str:
    """Build SQL that selects the row with the highest ``version_col`` per key, excluding null keys."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""SELECT * FROM {table} WHERE {keys_not_null}
               QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {version_col} DESC) = 1"""


def nullify_non_finite(query: str, column: str) -> str:
    """Build SQL that replaces non-finite values in ``column`` with null."""
    return f"SELECT * REPLACE (if(isfinite({column}), {column}, NULL) AS {column}) FROM ({query})"


def resample_hourly(
    query: str, keys: str, numeric_cols: Sequence[str], text_cols: Sequence[str] = ()
) -> str:
    """Build hourly resampling SQL: interpolate numbers, forward-fill text and flag new rows with ``is_added``."""

    def build_interpolation_expr(name: str) -> str:
        value = f"{name}::DOUBLE"
        step = f"if({name} IS NULL, NULL, step)"
        prev_value, next_value = (
            f"last_value({value} IGNORE NULLS) OVER {window}"
            for window in ("up", "down")
        )
        prev_step, next_step = (
            f"last_value({step} IGNORE NULLS) OVER {window}"
            for window in ("up", "down")
        )
        interpolated = f"{prev_value} + ({next_value} - {prev_value}) * (step - {prev_step}) / nullif({next_step} - {prev_step}, 0)"
        return f"coalesce({value}, {interpolated}, {prev_value}) AS {name}"

    columns = [
        *(f"last_value({name} IGNORE NULLS) OVER up AS {name}" for name in text_cols),
        *map(build_interpolation_expr, numeric_cols),
    ]
    return f"""
        WITH kept AS (SELECT *, true AS is_kept FROM ({query})),
        grid AS (SELECT {keys}, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
                 FROM kept GROUP BY {keys}),
        placed AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS step
                   FROM grid LEFT JOIN kept USING ({keys}, ts))
        SELECT {keys}, ts, {", ".join(columns)}, is_kept IS NULL AS is_added FROM placed
        WINDOW up AS (PARTITION BY {keys} ORDER BY ts), down AS (PARTITION BY {keys} ORDER BY ts DESC)"""


READINGS = nullify_non_finite(
    select_latest_version("station_hours", f"{STATION_KEY_COLUMNS}, ts", "reading_id"),
    "temperature",
)
RECOUNTS = nullify_non_finite(
    select_latest_version(
        "station_recounts", f"{STATION_KEY_COLUMNS}, ts", "recount_id"
    ),
    "temperature",
)
LINE_REPORTS = f"""SELECT * REPLACE (ridership::DOUBLE AS ridership)
              FROM ({nullify_non_finite(select_latest_version("line_hours", "line, ts", "report_id"), "avg_temperature")})"""

STATION_GRID = resample_hourly(
    READINGS,
    STATION_KEY_COLUMNS,
    ["ridership", "temperature", *FLAG_COLUMNS],
    ["station_type"],
)
STATION_COUNTS = f"SELECT * EXCLUDE (is_added) FROM ({resample_hourly(READINGS, STATION_KEY_COLUMNS, ['ridership'])})"

SPLIT = "if(ts > max(ts) OVER () - INTERVAL 30 DAY, 'test', 'train') AS split"
LINE_COUNTS = f"SELECT line, ts, {SPLIT}, ridership FROM ({LINE_REPORTS}) WHERE ridership IS NOT NULL"

FORECAST_PAIRS = f"""
    SELECT model, {STATION_KEY_COLUMNS}, ts, ridership::DOUBLE AS ridership, greatest(predicted, 0) AS predicted
    FROM ({select_latest_version("forecast_log", f"model, {STATION_KEY_COLUMNS}, ts", "forecast_id")}) JOIN ({READINGS}) USING ({STATION_KEY_COLUMNS}, ts)
    WHERE ridership IS NOT NULL AND isfinite(predicted)"""

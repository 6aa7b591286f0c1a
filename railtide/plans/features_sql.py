"""DuckDB SQL for the expected results of the feature queries."""

from railtide.plans.inputs_sql import (
    ANY_PRAYER,
    DATE_PARTS,
    HOLIDAYS,
    IS_OBSERVED_HOLIDAY,
    IS_WEEKEND,
    LINE_COUNTS,
    NORMAL_TEMPERATURE,
    PRAYERS,
    READINGS,
    LINE_REPORTS,
    SHORT_DATE_PARTS,
    SPLIT,
    STATION_KEY_COLUMNS,
    STATION_COUNTS,
    STATION_GRID,
    resample_hourly,
)
from railtide.plans.loading_sql import LINE_TOTALS

_PRAYER_FLAG_COLUMNS = ", ".join(
    f"({condition})::INT AS prayer_{name}" for name, condition in PRAYERS.items()
)
_HOLIDAY_FLAG_COLUMNS = ", ".join(
    f"({condition})::INT AS {name}" for name, condition in HOLIDAYS.items()
)
_PRAYER_FEATURE_COLUMNS = f"{_PRAYER_FLAG_COLUMNS}, {ANY_PRAYER} AS any_prayer"
_HOLIDAY_FEATURE_COLUMNS = (
    f"{_HOLIDAY_FLAG_COLUMNS}, {IS_OBSERVED_HOLIDAY} AS is_holiday"
)
_CYCLICAL_COLUMNS = """sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos"""
_LAG_COLUMNS = ", ".join(
    f"lag(ridership, {lag}) OVER series AS ridership_lag_{lag}" for lag in (1, 24, 168)
)


def _rolling_columns(skip: int = 0) -> str:
    columns = []
    for window_size in (24, 168):
        frame = f"OVER (series ROWS BETWEEN {window_size - 1 + skip} PRECEDING AND {skip} PRECEDING)"
        is_full = f"count(ridership) {frame} = {window_size}"
        is_constant = f"min(ridership) {frame} = max(ridership) {frame}"
        columns.append(
            f"if({is_full}, avg(ridership) {frame}, NULL) AS ridership_roll_mean_{window_size}"
        )
        columns.append(
            f"if({is_full}, if({is_constant}, 0, stddev(ridership) {frame}), NULL) AS ridership_roll_std_{window_size}"
        )
    return ", ".join(columns)


def _temperature_columns(temperature: str) -> str:
    return f"""{temperature} AS temperature, pow({temperature}, 2) AS temp_squared,
        coalesce(round({temperature}, 6) >= 40, false)::INT AS is_extreme_heat,
        {temperature} * ridership AS temp_ridership_interaction"""


def _select_over_series_window(
    columns: str, source_sql: str, keys: str, across_series: bool = False
) -> str:
    window_spec = (
        f"ORDER BY {keys}, ts" if across_series else f"PARTITION BY {keys} ORDER BY ts"
    )
    return f"SELECT {keys}, ts, {columns} FROM ({source_sql}) WINDOW series AS ({window_spec})"


def _build_feature_query(
    source_sql: str,
    keys: str,
    base_columns: str,
    temperature: str,
    across_series: bool = False,
) -> str:
    columns = f"{base_columns}, {_PRAYER_FEATURE_COLUMNS}, {_HOLIDAY_FEATURE_COLUMNS}, {_CYCLICAL_COLUMNS}, {_LAG_COLUMNS}, {_rolling_columns()}, {IS_WEEKEND} AS is_weekend"
    query = _select_over_series_window(
        f"{columns}, {_temperature_columns(temperature)}",
        source_sql,
        keys,
        across_series,
    )
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


def _build_line_feature_query(source_sql: str, across_series: bool = False) -> str:
    base_columns = f"ridership, avg_temperature, is_ramadan, {SHORT_DATE_PARTS}"
    return _build_feature_query(
        source_sql, "line", base_columns, NORMAL_TEMPERATURE, across_series
    )


LINE_FEATURES = _build_line_feature_query(LINE_REPORTS)

WHOLE_TABLE_LINE_FEATURES = _build_line_feature_query(LINE_REPORTS, across_series=True)

STATION_FEATURES = _build_feature_query(
    STATION_GRID,
    STATION_KEY_COLUMNS,
    f"station_type, ridership, is_ramadan, {DATE_PARTS}",
    "temperature",
)

TRAINING_SETS = f"""
    SELECT *, {SPLIT}
    FROM ({_build_line_feature_query(resample_hourly(LINE_TOTALS, "line", ["ridership", "avg_temperature", "is_ramadan"]))})"""

PRAYER_FLAGS = (
    f"SELECT {STATION_KEY_COLUMNS}, ts, {_PRAYER_FEATURE_COLUMNS} FROM ({READINGS})"
)

HOLIDAY_FLAGS = f"SELECT line, ts, {_HOLIDAY_FEATURE_COLUMNS} FROM ({LINE_REPORTS})"

CYCLICAL_FEATURES = f"""
    SELECT {STATION_KEY_COLUMNS}, ts, {SHORT_DATE_PARTS}, {_CYCLICAL_COLUMNS}, {IS_WEEKEND} AS is_weekend FROM ({READINGS})"""

MEASURED_TEMPERATURE_FEATURES = f"SELECT {STATION_KEY_COLUMNS}, ts, ridership, {_temperature_columns('temperature')} FROM ({STATION_GRID})"

NORMAL_TEMPERATURE_FEATURES = f"SELECT line, ts, ridership, {_temperature_columns(NORMAL_TEMPERATURE)} FROM ({LINE_REPORTS})"

STATION_LAGS = _select_over_series_window(
    f"ridership, {_LAG_COLUMNS}", STATION_COUNTS, STATION_KEY_COLUMNS
)

STATION_ROLLING = _select_over_series_window(
    f"ridership, {_rolling_columns()}", STATION_COUNTS, STATION_KEY_COLUMNS
)

LINE_LAG_ROLLING = _select_over_series_window(
    f"ridership, {_LAG_COLUMNS}, {_rolling_columns()}", LINE_REPORTS, "line"
)

WHOLE_TABLE_LAG_ROLLING = f"""
    SELECT {STATION_KEY_COLUMNS}, ts, row_number() OVER series AS position, ridership, {_LAG_COLUMNS}, {_rolling_columns()}
    FROM ({STATION_COUNTS}) WINDOW series AS (ORDER BY {STATION_KEY_COLUMNS}, ts)"""

PAST_ONLY_ROLLING = _select_over_series_window(
    f"ridership, {_rolling_columns(skip=1)}", LINE_REPORTS, "line"
)

SCALED_COUNTS = f"""
    WITH ranged AS (SELECT *, min(if(split = 'train', ridership, NULL)) OVER () AS low,
                           max(if(split = 'train', ridership, NULL)) OVER () AS high FROM ({LINE_COUNTS}))
    SELECT line, ts, split, ridership, (ridership - low) / if(high = low, 1, high - low) AS scaled,
           if(low IS NULL, NULL, ridership) AS restored FROM ranged"""

SEQUENCE_WINDOWS = f"""
    SELECT line, ts, split,
           list(scaled) OVER (PARTITION BY line, split ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) history,
           scaled AS target
    FROM ({SCALED_COUNTS}) WHERE scaled IS NOT NULL QUALIFY len(history) = 168"""

FORECAST_HORIZON = f"""
    WITH steps AS (SELECT line, max(ts) AS last_ts, unnest(range(1, 721))::INT AS step FROM ({LINE_REPORTS}) GROUP BY line)
    SELECT line, ts, step, {SHORT_DATE_PARTS}, {IS_WEEKEND} AS is_weekend, {IS_OBSERVED_HOLIDAY} AS is_holiday,
           {ANY_PRAYER} AS any_prayer, {NORMAL_TEMPERATURE} AS temperature
    FROM (SELECT *, last_ts + to_hours(step) AS ts FROM steps)"""

"""DuckDB SQL for the expected results of the evaluation queries."""

from railtide.plans.features_sql import STATION_LAGS
from railtide.plans.inputs_sql import FORECAST_PAIRS, METRICS, STATION_KEY_COLUMNS

MODEL_RANKING = f"""
    SELECT *, (row_number() OVER (ORDER BY mape NULLS LAST, model))::INT AS rank
    FROM (SELECT model, {METRICS} FROM ({FORECAST_PAIRS}) GROUP BY model)"""

FORECAST_ERRORS = f"SELECT *, ridership - predicted AS error FROM ({FORECAST_PAIRS})"

LINE_METRICS = f"SELECT model, line, {METRICS} FROM ({FORECAST_PAIRS}) GROUP BY ALL"

PERIOD_METRICS = f"""
    SELECT model, if(hour(ts) IN (7, 8, 9, 16, 17, 18), 'Peak (7-9, 16-18)', 'Off-Peak') AS period, {METRICS}
    FROM ({FORECAST_PAIRS}) WHERE hour(ts) <> 6 GROUP BY ALL"""

ERROR_HISTOGRAM = f"""
    WITH errors AS (SELECT model, error, min(error) OVER same AS lo, max(error) OVER same AS hi
                    FROM ({FORECAST_ERRORS}) WINDOW same AS (PARTITION BY model)),
    binned AS (SELECT model, error, if(hi = lo, 0, least(floor(50 * (error - lo) / (hi - lo)), 49)) AS bin FROM errors),
    bins AS (SELECT model, lo, hi, unnest(range(if(hi = lo, 1, 50)))::INT AS bin FROM errors GROUP BY model, lo, hi)
    SELECT model, bins.bin, lo + bins.bin * (hi - lo) / 50 AS bin_start,
           lo + (bins.bin + 1) * (hi - lo) / 50 AS bin_end, count(error) AS n
    FROM bins LEFT JOIN binned USING (model, bin) GROUP BY ALL"""

MODEL_OVERLAY = f"""
    WITH pairs AS ({FORECAST_PAIRS})
    SELECT {STATION_KEY_COLUMNS}, ts, false AS is_actual, model AS series, predicted AS value FROM pairs
    UNION SELECT {STATION_KEY_COLUMNS}, ts, true, 'Actual', ridership FROM pairs"""

LINE_TOTAL_METRICS = f"""
    SELECT model, line, {METRICS}
    FROM (SELECT model, line, ts, sum(ridership) AS ridership, sum(predicted) AS predicted
          FROM ({FORECAST_PAIRS}) GROUP BY ALL)
    GROUP BY ALL"""

WORST_STATIONS = f"""
    SELECT model, station_id, (row_number() OVER (PARTITION BY model ORDER BY mape DESC, station_id))::INT AS rank,
           n, rmse, mae, mape
    FROM (SELECT model, station_id, {METRICS} FROM ({FORECAST_PAIRS}) GROUP BY ALL)
    WHERE mape IS NOT NULL QUALIFY rank <= 20"""

NAIVE_METRICS = (
    f"WITH lagged AS (SELECT *, max(ts) OVER () AS latest FROM ({STATION_LAGS}))"
    + " UNION ALL ".join(
        f"""SELECT {days} AS test_days, {lag} AS lag_hours, {METRICS}
        FROM (SELECT ridership, ridership_lag_{lag} AS predicted FROM lagged WHERE ts > latest - INTERVAL {days} DAY)"""
        for days in (7, 30, 90)
        for lag in (1, 24, 168)
    )
)

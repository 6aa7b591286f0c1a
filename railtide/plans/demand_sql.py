"""DuckDB SQL for the expected results of the planning queries."""

from railtide.plans.inputs_sql import (
    NORMAL_TEMPERATURE,
    PLANNING_FLAGS,
    PRAYERS,
    READINGS,
    STATION_KEY_COLUMNS,
    select_latest_version,
)

_FLAGS = ", ".join(
    f"{condition} AS {name}" for name, condition in PLANNING_FLAGS.items()
)

_TYPICAL_DEMAND = """
    base_ridership::DOUBLE
    * [0.10, 0.05, 0.03, 0.02, 0.03, 0.15, 0.40, 0.80, 1.00, 0.85, 0.65, 0.60,
       0.55, 0.60, 0.65, 0.70, 0.90, 1.00, 0.85, 0.65, 0.50, 0.40, 0.30, 0.18][hour + 1]
    * CASE station_type
        WHEN 'interchange' THEN 1.8
        WHEN 'business' THEN CASE WHEN hour BETWEEN 10 AND 15 THEN 1.2 WHEN hour BETWEEN 7 AND 18 THEN 1.6 ELSE 0.5 END
        WHEN 'airport' THEN
            CASE WHEN hour IN (5, 6, 7, 14, 15, 22, 23) THEN 1.5 WHEN hour BETWEEN 8 AND 13 THEN 1.0 ELSE 0.7 END
        ELSE CASE WHEN hour BETWEEN 6 AND 8 THEN 1.3 WHEN hour BETWEEN 16 AND 18 THEN 1.4
                  WHEN hour BETWEEN 5 AND 21 THEN 0.7 ELSE 0.2 END
      END
    * if(is_weekend = 0, 1, CASE station_type WHEN 'business' THEN 0.35 WHEN 'residential' THEN 1.1 ELSE 0.7 END)"""

PLANNED_STATIONS = """
    SELECT plan_id, station_idx, line, corridor, line[:6] || '_' || printf('%02d', station_idx) AS station_id,
           coalesce([t.station_type FOR t IN station_types
                     IF t.station_type IS NOT NULL AND list_contains(t.indices, station_idx)][1],
                    'residential') AS station_type,
           base_ridership
    FROM (SELECT *, unnest(range(first_idx, first_idx + num_stations))::INT AS station_idx FROM line_plans)"""

PLANNING_HOURS = f"""
    SELECT ts, {_FLAGS}
    FROM (SELECT unnest(range(min(start_date), max(start_date + periods_days), INTERVAL 1 HOUR)) AS ts
          FROM line_plans WHERE periods_days > 0)"""

TYPICAL_DAYS = f"""
    SELECT plan_id, station_idx, hour, is_weekend, line, station_id, station_type, {_TYPICAL_DEMAND} AS typical
    FROM (SELECT *, unnest([0, 1]) AS is_weekend
          FROM (SELECT *, unnest(range(24))::INT AS hour FROM ({PLANNED_STATIONS})))"""

EXPECTED_HOURS = f"""
    WITH covered AS (SELECT *, unnest(range(start_date, start_date + periods_days, INTERVAL 1 HOUR)) AS ts
                     FROM ({PLANNED_STATIONS}) JOIN (SELECT plan_id, start_date, periods_days FROM line_plans)
                     USING (plan_id)),
    flagged AS (SELECT *, hour(ts) AS hour, {_FLAGS} FROM ({select_latest_version("covered", f"{STATION_KEY_COLUMNS}, ts", "plan_id")}))
    SELECT {STATION_KEY_COLUMNS}, ts, plan_id, station_type, greatest(1, {_TYPICAL_DEMAND}
        * CASE WHEN {PRAYERS["fajr"]} THEN 0.85 WHEN {PRAYERS["dhuhr"]} OR {PRAYERS["asr"]} THEN 0.75
               WHEN {PRAYERS["maghrib"]} OR {PRAYERS["isha"]} THEN 0.8 ELSE 1 END
        * [0.9, 0.9, 1, 1, 1.05, 1.15, 1.25, 1.25, 1.15, 1.05, 1, 0.9][month(ts)]
        * CASE WHEN is_ramadan = 0 THEN 1 WHEN hour BETWEEN 5 AND 10 THEN 0.4
               WHEN hour BETWEEN 2 AND 20 THEN 0.8 ELSE 1.6 END
        * if(is_hajj = 1, 0.85, 1) * if(is_holiday = 1, 0.5, 1) * if(is_school = 0, 0.8, 1)) AS expected
    FROM flagged"""

EXPECTED_LINE_HOURS = f"""
    SELECT line, ts, count(*) AS n_stations, sum(expected) AS ridership, {NORMAL_TEMPERATURE} AS avg_temperature,
           {", ".join(f"{PLANNING_FLAGS[name]} AS {name}" for name in ("is_weekend", "is_holiday", "is_ramadan"))}
    FROM ({EXPECTED_HOURS}) GROUP BY line, ts"""

PLAN_COMPARISON = f"""
    SELECT line, day, count(*) AS n_planned, count(ridership) AS n_matched,
           coalesce(sum(ridership), 0)::DOUBLE AS actual, coalesce(sum(matched), 0) AS expected,
           sum(ridership) / sum(matched) AS ratio
    FROM (SELECT line, ts::DATE AS day, ridership, if(ridership IS NULL, NULL, expected) AS matched
          FROM ({EXPECTED_HOURS}) LEFT JOIN ({READINGS}) USING ({STATION_KEY_COLUMNS}, ts))
    GROUP BY line, day"""

"""DuckDB SQL for the expected results of the calendar queries."""

from railtide.plans.demand_sql import PLANNING_HOURS
from railtide.plans.inputs_sql import READINGS

HOLIDAY_PERIODS = """
    WITH cycles AS (SELECT unnest(range(1, 3000))::INT AS cycle),
    observed(holiday, cycle, seen) AS (VALUES
        ('eid_fitr', 1444, DATE '2023-04-21'), ('eid_fitr', 1446, DATE '2025-03-30'),
        ('eid_adha', 1444, DATE '2023-06-28'), ('eid_adha', 1446, DATE '2025-06-06')),
    reckoned(holiday, cycle, due, further_days) AS (
        SELECT 'founding_day', cycle, make_date(cycle, 2, 22), 0 FROM cycles UNION ALL
        SELECT 'national_day', cycle, make_date(cycle, 9, 23), 0 FROM cycles UNION ALL
        SELECT 'eid_fitr', cycle, DATE '2024-04-10' + round(354.367 * (cycle - 1445))::INT, 2 FROM cycles UNION ALL
        SELECT 'eid_adha', cycle, DATE '2024-06-16' + round(354.367 * (cycle - 1445))::INT, 4 FROM cycles)
    SELECT holiday, cycle, coalesce(seen, due) AS first_day, first_day + further_days AS last_day
    FROM reckoned LEFT JOIN observed USING (holiday, cycle)
    WHERE year(first_day) BETWEEN (SELECT year(min(ts)) FROM line_hours)
                              AND (SELECT year(max(ts)) + 30 FROM line_hours)"""

PERIOD_MEANS = f"""
    WITH flags AS (UNPIVOT (SELECT ts, is_ramadan, is_hajj, is_holiday FROM ({PLANNING_HOURS}))
                   ON is_ramadan, is_hajj, is_holiday INTO NAME period VALUE flag),
    runs AS (SELECT *, ts - row_number() OVER (PARTITION BY period ORDER BY ts) * INTERVAL 1 HOUR AS run
             FROM flags WHERE flag = 1),
    periods(period, start_ts, end_ts, only_line) AS (
        SELECT period, min(ts), max(ts) + INTERVAL 1 HOUR, NULL FROM runs GROUP BY period, run UNION ALL
        SELECT 'plan_' || plan_id, start_date::TIMESTAMP, (start_date + periods_days)::TIMESTAMP, line
        FROM line_plans WHERE periods_days > 0)
    SELECT period, start_ts, end_ts, line,
           count(*) FILTER (ts >= start_ts) AS n_readings, avg(ridership) FILTER (ts >= start_ts) AS mean_ridership,
           count(*) FILTER (ts < start_ts) AS n_before, avg(ridership) FILTER (ts < start_ts) AS mean_before,
           mean_ridership / nullif(mean_before, 0) AS ratio
    FROM periods JOIN ({READINGS}) ON ts >= start_ts - INTERVAL 28 DAY AND ts < end_ts
    WHERE ridership IS NOT NULL AND coalesce(only_line = line, true)
    GROUP BY period, start_ts, end_ts, line HAVING n_readings > 0"""

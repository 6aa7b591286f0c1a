"""DuckDB reference SQL for the loading queries."""

from railtide.plans.inputs_sql import (
    DATE_PARTS,
    FLAG_COLUMNS,
    READINGS,
    LINE_REPORTS,
    SHORT_DATE_PARTS,
    SPLIT,
    STATION_KEY_COLUMNS,
    STATION_COUNTS,
    STATION_GRID,
    select_latest_version,
    resample_hourly,
)

_NUMERIC_COLUMNS = ("ridership", "temperature", *FLAG_COLUMNS)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _split_csv_fields(record_expr: str) -> str:
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all({record_expr} || ',', '{_CSV_FIELD_PATTERN},', 1)]"""


def _get_field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


_NUMERIC_FIELDS_VALID = " AND ".join(
    rf"coalesce(regexp_full_match({_get_field(name)}, '-?[0-9]+(\.[0-9]+)?'), true)"
    for name in _NUMERIC_COLUMNS
)


def _build_record_ctes(files_table: str) -> str:
    return rf"""
    texts AS (SELECT file_id, file_name,
                     [r FOR r IN string_split_regex(coalesce(body, ''), '\r?\n') IF r <> ''] AS lines
              FROM {files_table}),
    headed AS (SELECT *, {_split_csv_fields("coalesce(lines[1], '')")} AS names FROM texts),
    files AS (SELECT *, coalesce(array_to_string(
                  [c FOR c IN ['timestamp', 'line', 'ridership'] IF NOT list_contains(names, c)], ','), '') AS missing
              FROM headed),
    records AS (SELECT file_id, names, missing, unnest(lines) AS record, generate_subscripts(lines, 1) AS number
                FROM files),
    sound AS (SELECT * FROM (SELECT *, {_split_csv_fields("record")} AS fields FROM records WHERE number > 1)
              WHERE missing = '' AND regexp_full_match(record, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AND len(fields) = len(names)
                AND {_get_field("line")} IS NOT NULL)"""


def _parse_timestamp(date: str) -> str:
    raw_ts = _get_field("timestamp")
    formats = [f"'{date} {time_format}'" for time_format in ("%H:%M", "%H:%M:%S")]
    candidates = [(f"try_strptime({raw_ts}, {fmt})", fmt) for fmt in formats]
    return f"CASE {' '.join(f'WHEN strftime({parsed_ts}, {fmt}) = {raw_ts} THEN {parsed_ts}' for parsed_ts, fmt in candidates)} END"


def build_inferred_cells_query(files_table: str) -> str:
    """Build the reference query for loading a table of files with inferred date formats and column types."""
    series_keys = f"file_id, {STATION_KEY_COLUMNS}, column_name"
    return rf"""
    WITH {_build_record_ctes(files_table)},
    tried AS (SELECT *, unnest([1, 2, 3, 4]) AS place,
                     unnest(['yyyy-MM-dd', 'yyyy/MM/dd', 'MM/dd/yyyy', 'dd/MM/yyyy']) AS date_format,
                     unnest([{", ".join(map(_parse_timestamp, ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y"]))}]) AS ts
              FROM sound),
    formats AS (SELECT file_id, date_format, count(*) OVER (PARTITION BY file_id, count(ts)) > 1 AS is_ambiguous
                FROM tried GROUP BY file_id, place, date_format
                QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(ts) DESC, place) = 1),
    timed AS (SELECT *, {_get_field("line")} AS line, coalesce({_get_field("station_id")}, '') AS station_id
              FROM tried JOIN formats USING (file_id, date_format)),
    named AS (SELECT *, unnest(list_distinct(names)) AS column_name
              FROM ({select_latest_version("timed", f"file_id, {STATION_KEY_COLUMNS}, ts", "number")})),
    cells AS (SELECT {series_keys}, ts, fields[list_position(names, column_name)] AS field,
                     if(field IN ('', 'n/a', 'NA', 'NaN'), NULL, field) AS value
              FROM named WHERE column_name NOT IN ('timestamp', 'line', 'station_id')),
    typed AS (SELECT *, bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'))
                            OVER (PARTITION BY file_id, column_name) AS is_number,
                     if(is_number, try_cast(value AS DOUBLE), NULL) AS number_value,
                     if(is_number, NULL, value) AS text_value
              FROM cells)
    SELECT file_id, {STATION_KEY_COLUMNS}, ts, column_name, number_value, text_value, date_format, is_ambiguous
    FROM ({resample_hourly("FROM typed", series_keys, ["number_value"], ["text_value"])}) JOIN formats USING (file_id)"""


_VALIDATED_FILES_CTES = f"""
    {_build_record_ctes("station_files")},
    good AS (SELECT * FROM sound WHERE {_NUMERIC_FIELDS_VALID}
               AND strftime(try_cast({_get_field("timestamp")} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {_get_field("timestamp")})
"""

FILE_REPORT = f"""
    WITH {_VALIDATED_FILES_CTES}
    SELECT file_id, file_name, missing = '' AS accepted, missing AS missing_columns,
           greatest(len(lines) - 1, 0) AS n_records, coalesce(n, 0) AS n_good, n_records - n_good AS n_bad
    FROM files LEFT JOIN (SELECT file_id, count(*) AS n FROM good GROUP BY file_id) USING (file_id)"""

FILE_READINGS = f"""
    WITH {_VALIDATED_FILES_CTES},
    typed AS (SELECT {_get_field("line")} AS line, coalesce({_get_field("station_id")}, '') AS station_id,
                     try_cast({_get_field("timestamp")} AS TIMESTAMP) AS ts, file_id, number,
                     {_get_field("station_type")} AS station_type,
                     {", ".join(f"try_cast({_get_field(name)} AS DOUBLE) AS {name}" for name in _NUMERIC_COLUMNS)}
              FROM good)
    SELECT * EXCLUDE (number) FROM ({select_latest_version("typed", f"{STATION_KEY_COLUMNS}, ts", "(file_id, number)")})"""

FILE_SERIES = f"""
    SELECT * EXCLUDE (is_added), {DATE_PARTS} FROM ({resample_hourly(FILE_READINGS, STATION_KEY_COLUMNS, _NUMERIC_COLUMNS, ["station_type"])})"""

STATION_SERIES = f"SELECT * EXCLUDE (is_added), {DATE_PARTS} FROM ({STATION_GRID})"

LINE_SERIES = f"SELECT line, ts, ridership, avg_temperature, {', '.join(FLAG_COLUMNS)}, {SHORT_DATE_PARTS} FROM ({LINE_REPORTS})"

LINE_TOTALS = f"""
    SELECT line, ts, coalesce(sum(ridership), 0)::DOUBLE AS ridership, avg(temperature) AS avg_temperature,
           {", ".join(f"first({name} ORDER BY station_id) FILTER ({name} IS NOT NULL) AS {name}" for name in FLAG_COLUMNS)}
    FROM ({READINGS}) GROUP BY line, ts"""

FILLED_LINES = resample_hourly(
    LINE_REPORTS, "line", ["ridership", "avg_temperature", *FLAG_COLUMNS]
)

LOAD_SUMMARY = f"""
    SELECT (SELECT count(*) FROM station_hours) AS raw_rows, (SELECT count(*) FROM ({READINGS})) AS kept_rows,
           count(*) AS loaded_rows, count(*) - (SELECT count(*) FROM ({READINGS})) AS net_filled,
           min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT line) AS n_lines, count(DISTINCT ts::DATE) AS n_days
    FROM ({STATION_COUNTS})"""

OBSERVED_LOAD_METRICS = f"""
    SELECT count(*) AS loaded_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT line) AS n_lines,
           count(DISTINCT ts::DATE) AS n_days, count(*) FILTER (is_added) AS hours_filled
    FROM ({resample_hourly(READINGS, STATION_KEY_COLUMNS, ["ridership"])})"""

SERIES_GAPS = f"""
    WITH runs AS (SELECT *, count_if(NOT is_added) OVER (PARTITION BY {STATION_KEY_COLUMNS} ORDER BY ts) AS run
                  FROM ({resample_hourly(READINGS, STATION_KEY_COLUMNS, ["ridership"])})),
    sized AS (SELECT *, count_if(is_added) OVER (PARTITION BY {STATION_KEY_COLUMNS}, run) AS gap FROM runs)
    SELECT {STATION_KEY_COLUMNS}, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_grid, n_readings,
           (n_readings - count_if(NOT is_added))::BIGINT AS n_off_step, count_if(is_added)::BIGINT AS n_added,
           max(gap)::BIGINT AS longest_gap
    FROM sized JOIN (SELECT {STATION_KEY_COLUMNS}, count(*) AS n_readings FROM ({READINGS}) GROUP BY ALL) USING ({STATION_KEY_COLUMNS})
    GROUP BY {STATION_KEY_COLUMNS}, n_readings"""

LINE_NAMES = f"SELECT line, (row_number() OVER (ORDER BY line))::INT AS position FROM ({READINGS}) GROUP BY line"

STATION_SPLIT = f"SELECT *, {SPLIT} FROM ({STATION_COUNTS})"

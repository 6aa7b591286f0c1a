"""Read and write station-level and line-level CSV files that share a header. ``ts`` is stored as ``timestamp``."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from railtide.functions.parsing import (
    DATE_FORMATS,
    parse_timestamp_lenient,
    null_if_missing,
)
from railtide.schemas import LINE_MEASURES, STATION_KEYS, STATION_MEASURES
from railtide.sources.filesystem import require_path, require_safe_to_overwrite

log = logging.getLogger(__name__)

# Declared types by column name.
COLUMN_TYPES = {
    **dict.fromkeys((*STATION_KEYS, "station_type"), StringType()),
    **dict.fromkeys(("timestamp", "ts", "received_at"), TimestampNTZType()),
    **dict.fromkeys(("reading_id", "report_id", "plan_id", "n_stations"), LongType()),
    **dict.fromkeys((*STATION_MEASURES, *LINE_MEASURES), DoubleType()),
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Empty fields are always null. Setting a null marker that never occurs preserves a quoted "" as an empty string.
_UNUSED_NULL_MARKER = "\x00null\x00"

_NUMBER_PATTERN = (
    r"\A\s*[-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|inf|Infinity)\s*\z"
)


def _read_with_declared_types(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    string_columns: Collection[str] = (),
    **options,
) -> DataFrame:
    """Read CSV with the declared types, defaulting to string. Fail on malformed records or mismatched headers."""
    dtypes = [
        StringType() if name in string_columns else COLUMN_TYPES.get(name, StringType())
        for name in columns
    ]
    schema = StructType(list(map(StructField, columns, dtypes)))
    reader = spark.read.options(**_CSV_OPTIONS, **options)
    return reader.csv(
        path,
        schema,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_UNUSED_NULL_MARKER,
    )


def _read_header(spark: SparkSession, path: str, **options) -> list[str]:
    return (
        spark.read.options(**_CSV_OPTIONS, **options)
        .csv(require_path(spark, path, "CSV data"))
        .columns
    )


def _build_parse_candidates(
    name: str, date_formats: Sequence[str]
) -> tuple[Column, dict[str, Column]]:
    """Return the raw string column and its candidate parse expressions by format; each yields null on failure."""
    raw = null_if_missing(col(f"`{name}`"))
    dtype = COLUMN_TYPES.get(name, DoubleType())
    if dtype == TimestampNTZType():
        return raw, {
            date_format: parse_timestamp_lenient(raw, date_format)
            for date_format in date_formats
        }
    return raw, (
        {}
        if dtype == StringType()
        else {"number": when(raw.rlike(_NUMBER_PATTERN), raw.try_cast(dtype))}
    )


def read_csv(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read a CSV file or directory, inferring undeclared types and date formats in one full scan.

    An undeclared column is numeric if all of its values are. A timestamp column may use any one of ``DATE_FORMATS``.
    If several match, the first is used with a warning, unless ``date_format`` is given. Malformed records, non-numeric
    values in a declared numeric column, unparseable timestamps and headers that differ from the first file's are errors.
    """
    columns = _read_header(spark, path)
    parsers = {
        name: _build_parse_candidates(
            name, [date_format] if date_format else DATE_FORMATS
        )
        for name in columns
    }
    candidates = [
        (name, fmt, raw, parsed)
        for name, (raw, exprs) in parsers.items()
        for fmt, parsed in exprs.items()
    ]
    parse_checks = array(
        *(
            bool_and(when(raw.isNotNull(), parsed.isNotNull()))
            for *_, raw, parsed in candidates
        )
    )
    inferred = {}
    for (name, fmt, _, parsed), all_parsed in zip(
        candidates,
        _read_with_declared_types(spark, path, columns, columns)
        .agg(parse_checks)
        .first()[0],
    ):
        if all_parsed and name in inferred:
            log.warning(
                "The dates of %s in %s are ambiguous: read as %s, not as %s",
                name,
                path,
                inferred[name][0],
                fmt,
            )
        elif all_parsed is not False:
            inferred.setdefault(name, (fmt, parsed))
    if unparseable := [
        name
        for name in columns
        if name not in inferred and COLUMN_TYPES.get(name) == TimestampNTZType()
    ]:
        raise ValueError(
            f"no single date format reads every {unparseable[0]} in {path}; known: {', '.join(DATE_FORMATS)}"
        )
    df = _read_with_declared_types(spark, path, columns, inferred).withColumns(
        {name: expr for name, (_, expr) in inferred.items()}
    )
    return df.withColumnRenamed("timestamp", "ts")


def read_published_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``write_csv`` output. The files are bounded in size and never split, so values may contain line breaks."""
    multiline_options = {"multiLine": True, "lineSep": "\n"}
    df = _read_with_declared_types(
        spark,
        path,
        columns or _read_header(spark, path, **multiline_options),
        **multiline_options,
    )
    return df.withColumnRenamed("timestamp", "ts")


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 2_000_000, compression: str = "none"
) -> DataFrame:
    """Write ``df`` as CSV files with a header, overwriting previous output, and read the result back."""
    require_safe_to_overwrite(df.sparkSession, path)
    timestamp_strings = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    output_df = df.withColumns(timestamp_strings).withColumnRenamed("ts", "timestamp")
    options = _CSV_OPTIONS | {
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
    }
    output_df.write.options(
        **options, lineSep="\n", maxRecordsPerFile=rows_per_file
    ).csv(path, "overwrite")
    written_df = read_published_csv(df.sparkSession, path, output_df.columns)
    return written_df.select(
        *[col(field.name).cast(field.dataType) for field in df.schema]
    )

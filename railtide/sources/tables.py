"""Read input feeds and write job results as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.sources.filesystem import require_path, require_safe_to_overwrite


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a feed table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, description: str = "table"
) -> DataFrame:
    """Read a Parquet file or directory and apply ``to_local_timestamps``. ``description`` labels the not-found error."""
    return to_local_timestamps(
        spark.read.parquet(require_path(spark, path, description))
    )


def to_local_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp`` columns to ``timestamp_ntz`` in the session time zone."""
    ts_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return (
        df.withColumns({name: df[name].cast("timestamp_ntz") for name in ts_columns})
        if ts_columns
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name), f"table {name}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and read the result back."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

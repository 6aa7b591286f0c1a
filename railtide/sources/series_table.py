"""Hourly series bucketed by series key and sorted by time, so downstream jobs can read them without a shuffle.

The files are registered as an external table in the session catalog. A sidecar metadata file lets any later session
register the table again, so no persistent metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StructType

from railtide.operators.lookback import Lookback
from railtide.operators.versions import keys_not_null
from railtide.schemas import require_columns
from railtide.session import get_parallelism
from railtide.sources.filesystem import (
    qualify_path,
    read_text,
    require_path,
    write_text,
)

_METADATA_FILE = "series_table.json"


@dataclass(frozen=True)
class SeriesTable:
    """A table of ``rows`` bucketed by ``keys``. Windows, aggregations and joins on those keys do not shuffle it."""

    rows: DataFrame
    keys: Sequence[str]

    @classmethod
    def write(
        cls,
        series: DataFrame,
        table_dir: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> SeriesTable:
        """Write gap-filled series as a new version under ``table_dir``; readers of earlier versions are unaffected.

        A series has one row per hour, so its size is bounded by the date range and it cannot skew a bucket. Each bucket
        is written as one file and read by one task. ``buckets`` defaults to the session's parallelism.
        """
        spark = series.sparkSession
        sort_columns = [*keys, "ts"]
        valid_df = require_columns(series, sort_columns, "the series").filter(
            keys_not_null(sort_columns)
        )
        name = f"series_{uuid.uuid4().hex}"
        buckets = buckets or get_parallelism(spark)
        writer = (
            valid_df.repartition(buckets, *keys)
            .write.bucketBy(buckets, *keys)
            .sortBy(*sort_columns)
        )
        writer.saveAsTable(
            name, "parquet", path=qualify_path(spark, f"{table_dir}/{name}")
        )
        metadata = {
            "name": name,
            "keys": list(keys),
            "buckets": buckets,
            "schema": valid_df.schema.jsonValue(),
        }
        write_text(spark, f"{table_dir}/{_METADATA_FILE}", json.dumps(metadata))
        return cls.open(spark, table_dir)

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> SeriesTable:
        """Open the latest version under ``table_dir``, registering it in the session catalog if needed."""
        metadata = json.loads(
            read_text(
                spark,
                require_path(spark, f"{table_dir}/{_METADATA_FILE}", "series table"),
            )
        )
        name = metadata["name"]
        keys = ", ".join(f"`{key}`" for key in metadata["keys"])
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({StructType.fromJson(metadata["schema"]).toNullable().toDDL()})
                USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}, ts) INTO {metadata["buckets"]} BUCKETS
                LOCATION :location""",
            {"location": qualify_path(spark, f"{table_dir}/{name}")},
        )
        return cls(spark.table(name), metadata["keys"])

    def look_back(self, lookback: Lookback) -> DataFrame:
        """Return the rows with the lags, rolling statistics or histories of ``lookback``, without a shuffle."""
        return lookback.derive(self.rows, Window.partitionBy(*self.keys).orderBy("ts"))

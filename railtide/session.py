"""Spark session setup, and helpers for distributing work and constants to executors."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders the plan for its listeners after every stage; the verbose format slows down short batches.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages, especially streaming jobs, compile more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so above this limit Spark is faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Without this, adaptive query execution does not resize the partitions of a cached plan by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # No window in this library buffers more rows per series, so none needs the slower spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "40000",
}

# A stored reading takes about six bytes, so default 128 MB splits would give a task 20 million rows to sort or aggregate.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}

# By default Spark reads at most 32 files per task, however small, and runs a listing task for each file in a batch.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("railtide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the default parallelism and the number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out. Otherwise Spark would size the tasks by the much smaller input."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows; unlike ``createDataFrame``, this starts no Python workers."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

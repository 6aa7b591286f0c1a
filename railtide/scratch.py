"""Materialize intermediate results to shared storage, or cache them for the duration of one step."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CacheFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    It is initialized from ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="railtide-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for a single job run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage of data that is read several times. Unlike a cache, it survives executor loss
    and needs no unpersist, and downstream steps still get column pruning and accurate size statistics.
    """
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def caching() -> Iterator[CacheFn]:
    """Yield a function that eagerly caches a DataFrame until the context exits.

    Intended for data that is reused only within one step, such as a micro-batch. Leaves no files behind.
    """
    cached_dfs: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist())
        cached_dfs[-1].count()
        return cached_dfs[-1]

    try:
        yield cache
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()

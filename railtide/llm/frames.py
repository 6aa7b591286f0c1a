"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    translate,
    when,
)

from railtide.schemas import require_columns
from railtide.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33

# Spark's default 64 MB Arrow batches are too large: every task holds several copies, off-heap and in Python.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def configure_text_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to text data, unless the session already configures one."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Force garbage collection so that Spark removes unreferenced broadcasts and shuffle files.

    The ContextCleaner only detects them after a GC, which it otherwise triggers just once every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def select_document_columns(
    docs: DataFrame, *columns: Column, carry: bool = False
) -> DataFrame:
    """Select ``doc_id`` and ``columns``. If ``carry`` is set, also include the full input row as the struct ``doc``."""
    require_columns(docs, ("doc_id", "text"), "the corpus")
    passthrough_columns = [struct("*").alias("doc")] if carry else []
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), *columns, *passthrough_columns
    )


def materialize_with_row_key(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a surrogate ``row_key`` that is unique even for identical rows and stable across reads.

    Keys are consecutive within each partition and follow its row order.
    """
    return materialize(df.withColumn("row_key", monotonically_increasing_id()), label)


def source_partition_id() -> Column:
    """Extract the id of the partition that wrote a row from its ``row_key``.

    Used as a salt, it splits any group into parts that are already known to fit in one task.
    """
    return shiftright("row_key", _ROW_BITS)


def salted_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join rows that have a ``row_key`` to a table with one row per ``join_key``, salting to avoid skew on hot keys."""
    salted_df = df.withColumn("origin", source_partition_id())
    salted_lookup_df = (
        salted_df.select(join_key, "origin").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "origin"]).drop("origin")


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = 100_000
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``max_rows`` rows.

    Larger tables use a shuffle join. Because the table is materialized, adaptive query execution can split the skewed
    partitions of that shuffle.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )

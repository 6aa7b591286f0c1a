"""Label loading, cleaning and sampling for the corpus classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from railtide.schemas import require_columns
from railtide.sources.tables import read_table


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set, which the named queries exclude from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table from ``data_dir``, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Null ids and labels other than 0 or 1 are dropped; conflicts resolve to 1."""
    require_columns(labels, ("doc_id", label_column), "the table of labels")
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).try_cast("int").alias("label")
    )
    valid_labels = typed_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def bounded_sample(df: DataFrame, total_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of ``total_rows`` rows by hashing ``doc_id``, which must be unique."""
    sample_key = pmod(xxhash64("doc_id", lit("sample")), max(total_rows, 1))
    return df.filter(sample_key < limit).orderBy(sample_key, "doc_id").limit(limit)

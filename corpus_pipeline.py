"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to a shared directory and read back as the
next stage's input, so losing an executor recomputes at most part of one stage. With ``--stage-dir``, the same holds if
the whole application fails: on restart, it resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from railtide.llm.frames import trigger_spark_cleanup, configure_text_batch_size
from railtide.llm.labels import read_training_labels
from railtide.llm.line_dedup import build_line_index, drop_duplicate_lines
from railtide.llm.packing import PACKING_TOKENIZER, split_into_pieces, pack_pieces
from railtide.llm.secret_scan import scan_secrets
from railtide.llm.simhash import drop_near_duplicates
from railtide.llm.tokenizer import resolve_tokenizer_path
from railtide.llm.toxicity import drop_toxic
from railtide.scratch import new_scratch_dir
from railtide.session import build_session
from railtide.sources.filesystem import glob_paths, is_write_complete
from railtide.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language.

    Texts are scored without truncation. Null text is treated as empty, and a null language uses the default threshold.
    Duplicate rows are all kept or all dropped. All columns pass through unchanged, regardless of name. Empty input
    returns an empty DataFrame.
    """
    _configure_stage(spark)
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each text. Every document is kept, even if all of its text is removed.

    Texts are not truncated, and null or empty texts are unchanged. Duplicate rows each count as an occurrence, and all
    rows with the largest ID retain the line. Only ``text`` and ``n_chars`` can change. Empty input returns an empty
    DataFrame.
    """
    _configure_stage(spark)
    cleaned_df = drop_duplicate_lines(docs, build_line_index(docs), carry=True)
    return _apply_text_changes(cleaned_df, "dropped_lines")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact or near duplicates.

    Texts are not truncated; null, empty and blank texts form one group. Null IDs sort last, and duplicate rows collapse
    to one. All columns pass through unchanged, regardless of name. Empty input returns an empty DataFrame.
    """
    _configure_stage(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in each text with a placeholder. Every document is kept.

    Texts are not truncated, and null or empty texts are unchanged. Duplicate rows and null IDs get no special handling.
    Only ``text`` and ``n_chars`` can change. Empty input returns an empty DataFrame.
    """
    _configure_stage(spark)
    return _apply_text_changes(scan_secrets(docs, carry=True), "spans")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token IDs and position in a sequence.

    Long texts are split into several pieces; a null or empty text yields one piece with only the end token. Duplicate
    rows and null IDs get no special handling. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    _configure_stage(spark)
    return pack_pieces(
        split_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed pieces.

    Every stage but the last preserves its input columns, regardless of name, and passes unaffected rows through as is,
    including nulls. Null text is otherwise treated as empty, and texts are never truncated. Duplicate rows are retained
    until the third stage, which deduplicates them. Empty input returns an empty DataFrame.

    Stage outputs are kept in ``stage_dir``, which defaults to a new directory under the checkpoint directory. A run
    resumes from the last completed output it finds there, so use a separate directory for each version of the input.
    Each stage attempt writes to a new subdirectory, and nothing is overwritten.
    """
    base_dir = stage_dir or new_scratch_dir(spark, "corpus-stages")
    docs = read_table(spark, sf_dir, "documents")
    remaining_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, start=1):
        if completed_paths := [
            path
            for path in glob_paths(spark, f"{base_dir}/{name}/*")
            if is_write_complete(spark, path)
        ]:
            docs = spark.read.parquet(completed_paths[0])
            remaining_stages = STAGES[stage_number:]
            log.info("Stage %s was already finished in %s", name, completed_paths[0])
    for name, stage in remaining_stages:
        attempt_path = f"{base_dir}/{name}/{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(attempt_path)
        docs = spark.read.parquet(attempt_path)
        log.info("Stage %s left %d rows in %s", name, docs.count(), attempt_path)
    return docs


def _configure_stage(spark: SparkSession) -> None:
    trigger_spark_cleanup(spark)
    configure_text_batch_size(spark)


def _apply_text_changes(df: DataFrame, changes_col: str) -> DataFrame:
    """Flatten the ``doc`` struct, updating ``text`` and ``n_chars`` where the ``changes_col`` array is non-empty."""
    has_changes = size(changes_col) > 0
    updates = {"text": col("text"), "n_chars": length("text")}
    columns = []
    for field in df.schema["doc"].dataType:
        old = col("doc")[field.name]
        new = (
            when(has_changes, updates[field.name].cast(field.dataType)).otherwise(old)
            if field.name in updates
            else old
        )
        columns.append(new.alias(field.name))
    return df.select(*columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a text corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the packed pieces")
    parser.add_argument(
        "--stage-dir",
        help="a shared folder for the stages' results, from which a stopped run goes on",
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    write_table(
        run(build_session(), arguments.data_dir, arguments.stage_dir), arguments.output
    )

"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from railtide.llm.arrays import chunk_texts
from railtide.llm.best_fit import pack_best_fit
from railtide.llm.frames import (
    select_document_columns,
    materialize_with_row_key,
    text_or_empty,
)
from railtide.llm.tokenizer import (
    MAX_BATCH_BYTES,
    ID_BYTES,
    Codec,
    codec_udf,
    broadcast_tokenizer,
)
from railtide.schemas import get_existing_columns, require_columns

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` (little-endian
    uint32). ``end_id`` is appended to each document, so null or empty text yields a single one-token piece. Only a
    document's first piece may be short. Null ids and duplicate rows get no special handling. Other columns are ignored.
    """
    spark = docs.sparkSession

    @codec_udf(spark, broadcast_tokenizer(spark, tokenizer_path), "binary")
    def tokenize(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_texts(texts, MAX_BATCH_BYTES):
            yield codec.encode_all(chunk).cast(pa.binary())

    token_ids = concat(
        tokenize(text_or_empty()), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    num_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    last_piece = floor((num_tokens - 1) / capacity)
    end = num_tokens - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    piece_token_ids = substring(
        "ids",
        (start * ID_BYTES + 1).cast("int"),
        ((end - start) * ID_BYTES).cast("int"),
    )
    return (
        select_document_columns(docs, token_ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece.cast("int"))))
        .withColumns({"start": start, "length": end - start, "ids": piece_token_ids})
        .withColumn("ids_crc32", crc32("ids"))
        .select(*_PIECE_COLUMNS)
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces`` using best-fit bin packing.

    Only ``doc_id``, ``piece`` and ``length`` are required. Packing operates on lengths alone; token ids are shuffled
    once at the end. Ties are broken by a hash of ``doc_id`` and ``piece``. Every row, including duplicates, is assigned
    exactly once. A length that is null or outside 1 to ``capacity`` raises an error. Empty input gives an empty result.
    """
    require_columns(pieces, ("doc_id", "piece", "length"), "the table of pieces")
    keyed_pieces = materialize_with_row_key(
        pieces.select(*get_existing_columns(pieces, _PIECE_COLUMNS)), "pieces"
    )
    valid_size = when(col("length").between(1, capacity), col("length").cast("long"))
    sizes = keyed_pieces.select(
        col("row_key").alias("id"),
        valid_size.otherwise(
            raise_error(f"a piece must have 1 to {capacity} tokens")
        ).alias("size"),
        xxhash64("doc_id", "piece").alias("tie"),
    )
    assignments = pack_best_fit(sizes, capacity).withColumnRenamed("id", "row_key")
    return keyed_pieces.join(assignments.hint("shuffle_hash"), "row_key").drop(
        "row_key"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )

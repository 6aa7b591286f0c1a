"""Remove boilerplate lines by probing a sharded minimal perfect hash of the corpus's line hashes.

Lines are counted by their 128-bit hashes. The distinct hashes are partitioned into shards, and each shard is stored as
a perfect hash with three compact arrays: the fingerprint, the document count and the id of the document that keeps the
line. Lines that occur in only one document need no slot, since a fingerprint mismatch identifies them as unique.

The index is never collected or broadcast, regardless of its size. Line hashes are shuffled to their shards, where the
lookup returns the line numbers to drop. Line text is never joined, the corpus is not materialized, and documents with
no lines to drop pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from railtide.llm.arrays import lengths_to_offsets
from railtide.llm.frames import (
    broadcast_if_small,
    select_document_columns,
    materialize_with_row_key,
    text_or_empty,
)
from railtide.llm.perfect_hash import PerfectHash
from railtide.llm.sieve import identity, join_findings
from railtide.scratch import materialize

LINES_PER_SHARD = 250_000
PROBES_PER_TASK = 250_000

_NULL_ID = np.iinfo(np.int64).min
_ARRAY_TYPES = {"fingerprints": "<i8", "counts": "<u4", "owners": "<i8"}
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary, owners binary"


@dataclass(frozen=True)
class LineIndex:
    """Index of the ``n_lines`` keys of length ``min_chars`` or more found in multiple documents, one row per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 40, shard_lines: int = LINES_PER_SHARD
) -> LineIndex:
    """Compute the corpus-wide document frequency of each line key and index the keys found in multiple documents.

    A key is a line with leading and trailing ASCII whitespace stripped and A-Z lower-cased. Every row, including
    duplicates, counts as a separate document and is counted at most once per key.
    """

    def extract_distinct_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_lines(batch["doc_id"], batch["text"], min_chars)
            yield from lines.group_by(["row", "doc_id", "high", "low"]).aggregate(
                []
            ).drop_columns("row").to_batches()

    duplicate_keys = materialize(
        select_document_columns(docs, text_or_empty().alias("text"))
        .mapInArrow(extract_distinct_keys, "doc_id long, high long, low long")
        .groupBy("high", "low")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("owner"))
        .filter(col("documents") > 1),
        "shared-lines",
    )
    n_lines = duplicate_keys.count()
    n_shards = n_lines // shard_lines + 1
    shards = (
        duplicate_keys.withColumn("shard", pmod("high", n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(materialize(shards, "line-index"), n_shards, n_lines, min_chars)


def drop_duplicate_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    carry: bool = False,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Deduplicate lines whose key occurs in at least ``min_documents`` documents.

    Returns one row per input row with ``doc_id``, ``n_lines``, ``dropped_lines`` (zero-based line numbers) and the
    remaining ``text``. A duplicate line is kept only in the document with the largest ``doc_id`` that contains it. All
    rows with that id keep it, and null ids sort lowest. A null or empty text counts as one empty line, and texts are
    never truncated. Other columns are ignored, and empty input produces empty output.

    ``docs`` is scanned several times, so it should be cheap to read. Each shard is replicated once per
    ``probes_per_task`` lookups, so very frequent lines do not cause task skew.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    texts = select_document_columns(docs, text_or_empty().alias("text"), carry=carry)
    join_key = identity(col("text"))
    dropped_lines = _probe_index(
        texts.withColumn("identity", join_key), index, min_documents, probes_per_task
    )
    joined = join_findings(texts, join_key, dropped_lines).select(
        "row.*",
        split("row.text", "\n").alias("lines"),
        coalesce("dropped_lines", array().cast("array<int>")).alias("dropped_lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "dropped_lines"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    passthrough_cols = ["doc"] if carry else []
    n_lines = size("lines").cast("long")
    return joined.select(
        "doc_id",
        n_lines.alias("n_lines"),
        "dropped_lines",
        deduped_text.alias("text"),
        *passthrough_cols,
    )


class _IndexShard:
    """One index shard, deserialized for lookups."""

    def __init__(self, row: Mapping) -> None:
        self.hash = PerfectHash(np.frombuffer(row["bits"], "<u8"), row["level_sizes"])
        self.fingerprints, self.counts, self.owners = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()
        )

    def drops(self, lines: pa.Table, min_documents: int) -> np.ndarray:
        """Return a boolean mask of the hashed lines to drop."""
        keys = _hash_keys(lines)
        slots = self.hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != lines["doc_id"].to_numpy())
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _hash_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "fingerprints": keys[:, 1],
        "counts": np.minimum(lines["documents"].to_numpy(), np.iinfo(np.uint32).max),
        "owners": lines["owner"].to_numpy(),
    }
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.tobytes(),
    }
    row |= {
        name: arrays[name][slot_order].astype(dtype).tobytes()
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.Table.from_pylist([row])


def _probe_index(
    texts: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Look up each line in a replica of its shard and materialize ``dropped_lines`` for each affected ``identity``."""
    min_chars = index.min_chars

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_lines(batch["doc_id"], batch["text"], min_chars)
            yield from lines.set_column(
                0, "identity", batch["identity"].take(lines["row"].to_numpy())
            ).to_batches()

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = (
            _IndexShard(shard.to_pylist()[0]).drops(lines, min_documents)
            if len(shard)
            else np.zeros(len(lines), bool)
        )
        return lines.select(["identity", "number"]).filter(drop_mask)

    identity_ddl = f"identity {texts.schema['identity'].dataType.simpleString()}"
    probes = texts.select("identity", "doc_id", "text").mapInArrow(
        hash_batches, f"{identity_ddl}, doc_id long, number int, high long, low long"
    )
    probes = materialize_with_row_key(
        probes.withColumn("shard", pmod("high", index.n_shards)), "line-probes"
    )
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / probes_per_task).alias("copies")
    )
    replica_counts = broadcast_if_small(materialize(replica_counts, "shard-load"))
    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64("row_key"), "copies")
    )
    shard_replicas = index.shards.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    dropped_lines = (
        salted_probes.drop("copies", "row_key")
        .groupBy("shard", "copy")
        .cogroup(shard_replicas.drop("copies").groupBy("shard", "copy"))
        .applyInArrow(probe_shard, f"{identity_ddl}, number int")
        .groupBy("identity")
        .agg(sort_array(collect_set("number")).alias("dropped_lines"))
    )
    return materialize(dropped_lines, "dropped-lines")


def _hash_lines(doc_ids: pa.Array, texts: pa.Array, min_chars: int) -> pa.Table:
    """Return the batch ``row``, ``doc_id``, line ``number`` and hash of each key of length ``min_chars`` or more."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(texts.cast(pa.large_binary())):
        for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_chars:
                row_indices.append(row_index)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    row_indices = np.array(row_indices, np.int64)
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    line_doc_ids = doc_ids.fill_null(_NULL_ID).take(row_indices)
    return pa.table(
        {
            "row": row_indices,
            "doc_id": line_doc_ids,
            "number": np.array(line_numbers, np.int32),
            "high": high,
            "low": low,
        }
    )


def _hash_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])

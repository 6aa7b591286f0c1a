"""Near-duplicate detection with SimHash: documents are grouped by the Hamming distance between their fingerprints.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single node in the similarity graph.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from railtide.llm.components import connected_components
from railtide.llm.frames import (
    salted_join,
    select_document_columns,
    materialize_with_row_key,
    text_or_empty,
)
from railtide.llm.pigeonring import FINGERPRINT_BITS, build_similarity_edges
from railtide.llm.sieve import identity, drop_duplicate_candidates
from railtide.scratch import materialize

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42

_SHINGLES_PER_CHUNK = 50_000


def simhash(text: Column, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute a non-null text's fingerprint as a long, with the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a repeated shingle counts. A text with
    fewer than ``shingle_size`` words is a single shingle, and a text without words has fingerprint zero.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_size) for text in encoded],
            pa.int64(),
        )

    return fingerprint_udf(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group) for each input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``. Texts are
    never truncated; null, empty and blank texts have fingerprint zero and are linked like any other. Duplicate rows get
    the same result. Rows with a null id are included, but ``component_id`` is null only if every id in the group is.
    Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_size)
    memberships, groups = _group_fingerprints(fingerprints, max_distance)
    component_ids = groups.select("root", col("first.doc_id").alias("component_id"))
    component_lookup = memberships.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group: the one with the smallest id, with all its columns.

    Texts are re-read rather than materialized, so ``docs`` should be cheap to read. Only rows that may be dropped are
    shuffled.
    """
    join_key = identity(col("text"))
    fingerprints = _materialize_fingerprints(
        docs, shingle_size, join_key.alias("identity")
    )
    _, groups = _group_fingerprints(fingerprints, max_distance)
    return drop_duplicate_candidates(
        docs, join_key, fingerprints, groups.select("first.row_key")
    )


def _materialize_fingerprints(
    docs: DataFrame, shingle_size: int, *extra_cols: Column
) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_size).alias("fingerprint")
    return materialize_with_row_key(
        select_document_columns(docs, fingerprint, *extra_cols), "fingerprints"
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the component ``root`` of each distinct fingerprint, and the ``first`` row of each component."""
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "fingerprint", "row_key"
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        build_similarity_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    memberships = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    # Joining against a materialized table lets adaptive execution split partitions skewed by a very large group.
    return memberships, materialize(
        memberships.groupBy("root").agg(F.min("first").alias("first")), "near-groups"
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for chunk in batched(hashes, _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(np.array(chunk, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )

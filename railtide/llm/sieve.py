"""Join sparse findings back to their documents without materializing the corpus or shuffling unaffected texts.

A Bloom filter of the ids that have a finding is broadcast. Rows that miss the filter bypass the join, and only the rest
are joined. The query plan is the same at every scale. The filter uses 16 bits per finding, capped at 64 MB. Above 30
million findings the false positive rate grows (a sixth at 130 million), so more rows are joined, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from railtide.operators.bloom import (
    KEYS_PER_BLOCK,
    MAX_BLOCKS,
    build_bloom_filter,
    probe_bloom_filter,
)
from railtide.scratch import materialize


def identity(*content: Column) -> Column:
    """Build a join key that is stable across reads: ``doc_id`` and a hash of the columns the findings depend on."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(*content).alias("content")
    )


def join_findings(rows: DataFrame, join_key: Column, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, returning each row as the struct ``row`` with its ``identity`` and finding columns.

    ``findings`` must be materialized and have at most one row per ``identity``. ``rows`` is read twice, so it should be
    cheap to read.
    """
    maybe_matched, unmatched = _prefilter_rows(_pack_rows(rows, join_key), findings)
    # Joining against a materialized table lets adaptive execution split partitions skewed by heavily duplicated rows.
    return maybe_matched.join(findings.hint("merge"), "identity", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def drop_duplicate_candidates(
    docs: DataFrame, join_key: Column, candidates: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Drop from ``docs`` the ``candidates`` whose ``row_key`` is not in ``survivors``."""
    flagged = candidates.join(
        survivors.select("row_key", lit(True).alias("stays")), "row_key", "left"
    )
    key_stats = flagged.groupBy("identity").agg(
        (count("stays") > 0).alias("stays"), count("*").alias("rows")
    )
    affected_keys = materialize(
        key_stats.filter(~col("stays") | (col("rows") > 1)).drop("rows"), "surplus-rows"
    )
    keys_to_drop = affected_keys.filter("NOT stays")
    keys_to_dedupe = affected_keys.filter("stays")
    maybe_matched, unmatched = _prefilter_rows(_pack_rows(docs, join_key), keys_to_drop)
    deduped_df = maybe_matched.join(
        keys_to_drop.hint("merge"), "identity", "left_anti"
    ).unionByName(unmatched)
    if not keys_to_dedupe.isEmpty():
        maybe_matched, unmatched = _prefilter_rows(deduped_df, keys_to_dedupe)
        deduped_df = maybe_matched.dropDuplicates(["identity"]).unionByName(unmatched)
    return deduped_df.select("row.*")


def _pack_rows(rows: DataFrame, join_key: Column) -> DataFrame:
    return rows.select(struct("*").alias("row"), join_key.alias("identity"))


def _prefilter_rows(
    packed_df: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split packed rows into those that may match a finding and those that definitely do not."""
    n_blocks = min(findings.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    bloom_filter = materialize(
        build_bloom_filter(findings, [col("identity.doc_id")], n_blocks), "sieve"
    )
    return probe_bloom_filter(
        packed_df, [col("row.doc_id").cast("long")], bloom_filter, n_blocks
    )

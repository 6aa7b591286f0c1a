"""Test that findings join to the right rows even with a saturated filter, and filtered-out rows skip the shuffle."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from railtide.llm import sieve
from railtide.scratch import materialize
from tests.llm.corpus import shuffled_rows


@pytest.mark.parametrize(
    "max_blocks, most_shuffled", [(sieve.MAX_BLOCKS, 1100), (1, 10_000)]
)
def test_findings_join_only_to_matching_rows(
    spark, monkeypatch, max_blocks, most_shuffled
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    docs = spark.range(10_000).select(
        nullif("id", lit(0)).alias("doc_id"), col("id").alias("text")
    )
    join_key = sieve.identity(col("text"))
    findings = docs.filter("text % 10 = 0").select(
        join_key.alias("identity"), col("text").alias("found")
    )
    result = sieve.join_findings(docs, join_key, materialize(findings, "test")).select(
        "row.text", "found"
    )
    assert sorted(result.collect()) == [
        (i, None if i % 10 else i) for i in range(10_000)
    ]
    assert 1000 <= max(shuffled_rows(result)) <= most_shuffled

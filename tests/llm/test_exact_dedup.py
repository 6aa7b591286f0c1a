"""Test exact deduplication against a brute-force reference that groups all texts by hash."""

import hashlib
from collections import defaultdict

import pytest

from railtide.llm import exact_dedup
from railtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from railtide.scratch import materialize
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    sort_rows,
    get_executed_plan,
    shuffled_rows,
)

ROWS = [
    *((doc_id, f"Unique text {doc_id}") for doc_id in range(600)),
    *(
        (doc_id, "A third of ALL rows" if doc_id % 2 else "a third of all ROWS")
        for doc_id in range(600, 900)
    ),
    *(
        (900, "Été"),
        (901, "éTé"),
        (902, "ÉTé"),
        (903, "Été "),
        (904, "a row without an id."),
    ),
    *make_edge_case_documents(),
]


def brute_force_exact_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("max_words", [exact_dedup.MAX_FILTER_WORDS, 1])
def test_matches_brute_force_regardless_of_filter_shard_size(spark, max_words):
    result = find_exact_duplicates(make_documents_df(spark, ROWS), max_words)
    assert collect_sorted(result) == sort_rows(brute_force_exact_dedup(ROWS))
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


@pytest.mark.parametrize("max_words", [exact_dedup.MAX_FILTER_WORDS, 2])
def test_filter_excludes_most_unique_rows_from_candidates(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(exact_dedup, "_SEGMENT_WORDS", 100)
    _, candidates_df = exact_dedup._split_unique_and_candidates(
        make_documents_df(spark, ROWS), max_words
    )
    duplicate_count = sum(
        group_size > 1 for _, _, group_size, _, _ in brute_force_exact_dedup(ROWS)
    )
    assert duplicate_count <= candidates_df.count() <= duplicate_count + 5


def test_mostly_unique_corpus_shuffles_few_rows(spark, monkeypatch):
    shuffle_row_counts = []

    def materialize_and_record_shuffles(df, purpose):
        df.collect()
        shuffle_row_counts.extend(shuffled_rows(df))
        return materialize(df, purpose)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_and_record_shuffles)
    docs = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(id % 19900) AS text"
    )
    assert (
        materialize_and_record_shuffles(find_exact_duplicates(docs), "test")
        .filter("NOT kept")
        .count()
        == 100
    )
    assert 100 < sum(shuffle_row_counts) < 4000


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in brute_force_exact_dedup(ROWS)
    }
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(
        (keep_id,) for keep_id in keep_id_by_digest.values()
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )

"""Test the minimal perfect hash, and compare line deduplication with a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from railtide.llm.line_dedup import build_line_index, drop_duplicate_lines
from railtide.llm.perfect_hash import PerfectHash
from railtide.scratch import materialize
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    sort_rows,
    prose,
    shuffled_rows,
)


def make_corpus():
    rng = random.Random(1)
    line_pool = [prose(rng, 12) for _ in range(120)] + [
        "é" * 39,
        "é" * 40,
        "x" * 39,
        " " + "x" * 39,
        "Éa" * 20,
        "",
    ]
    line_transforms = (str, str.upper, " \t{}\r".format, "{}\x0b\x0c".format)
    footer = "This line ends a third of all the documents in the corpus."
    texts = [
        "\n".join(rng.choice(line_transforms)(rng.choice(line_pool)) for _ in range(5))
        for _ in range(150)
    ]
    rows = [
        (doc_id, text + f"\n{footer}" * 2 * (doc_id % 3 == 0))
        for doc_id, text in enumerate(texts)
    ]
    repeated_line_text = "\n".join(
        ["A line that one document repeats is not boilerplate at all."] * 9
    )
    return [
        *rows,
        (None, footer),
        (200, repeated_line_text),
        *make_edge_case_documents(),
    ]


def brute_force_line_dedup(rows):
    def normalize_line(line):
        return lower_ascii(line).strip(" \t\n\r\x0b\x0c")

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: max(filter(None, ids))
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if keep_id_by_line.get(normalize_line(line), doc_id) != doc_id
        ]
        yield doc_id, len(lines), dropped_indices, "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )


@pytest.fixture(scope="module")
def indexed(spark):
    docs = materialize(make_documents_df(spark, make_corpus()), "test")
    return docs, build_line_index(docs, shard_lines=40)


@pytest.mark.parametrize("size", [1, 2, 63, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, (size, 2))
    keys[::2, 0] = 5
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 < 4 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.int64))


def test_matches_brute_force_and_shuffles_only_affected_documents(spark, indexed):
    rng = random.Random(2)
    rows = [*make_corpus(), *((doc_id, prose(rng, 20)) for doc_id in range(1000, 3000))]
    docs = materialize(make_documents_df(spark, rows), "test")
    result = drop_duplicate_lines(docs, indexed[1])
    expected = sort_rows(brute_force_line_dedup(rows))
    assert indexed[1].n_shards > 3 and sum(len(row[2]) for row in expected) > 200
    assert collect_sorted(result) == expected
    affected_doc_count = sum(bool(row[2]) for row in expected)
    assert (
        affected_doc_count - 5 <= max(shuffled_rows(result)) <= affected_doc_count + 30
    )


def test_hot_shard_replication_preserves_results(indexed):
    result = drop_duplicate_lines(*indexed, carry=True, probes_per_task=50)
    assert collect_sorted(result.drop("doc")) == sort_rows(
        brute_force_line_dedup(make_corpus())
    )


def test_empty_index_drops_no_lines(spark):
    empty_df = make_documents_df(spark, [])
    rows = make_edge_case_documents()
    index = build_line_index(empty_df)
    assert drop_duplicate_lines(empty_df, index).count() == 0
    assert collect_sorted(
        drop_duplicate_lines(make_documents_df(spark, rows), index)
    ) == sort_rows(brute_force_line_dedup(rows))

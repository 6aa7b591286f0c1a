"""Test SimHash fingerprints, pigeonring similarity edges and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from railtide.llm import pigeonring
from railtide.llm.components import connected_components
from railtide.llm.pigeonring import Ring, build_similarity_edges
from railtide.llm.simhash import drop_near_duplicates, find_near_duplicates
from railtide.scratch import materialize
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    sort_rows,
    prose,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def components(edges):
    component_by_node = {}
    for a, b in edges:
        left = component_by_node.setdefault(a, {a})
        right = component_by_node.setdefault(b, {b})
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
    return {frozenset(members) for members in component_by_node.values()}


def make_corpus():
    """Build unrelated texts, plus chains of edits whose endpoints are too far apart to match directly."""
    rng = random.Random(3)
    texts = ["one", "One  two\tthree", "ONE TWO THREE", "one two three"]
    for _ in range(6):
        words = prose(rng, 500).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts += [prose(rng, 30) for _ in range(50)] + [texts[10]] * 100
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def brute_force_simhash_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    for group in components(
        [*find_near_duplicate_pairs(distinct), *zip(distinct, distinct)]
    ):
        members = [row for row in fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [(*row, min_doc_id) for row in members]


@given(st.sets(st.integers(0, 63), max_size=5), st.integers(0, 1))
def test_pairs_within_distance_have_viable_chain_and_shared_key(bits, slack):
    ring = Ring(len(bits) + slack)
    diff_mask = sum(1 << bit for bit in bits)
    lengths = range(1, ring.segments + 1)
    start = next(
        start
        for start in range(ring.segments)
        if all(
            (diff_mask & sum(ring.halves(start, n))).bit_count() <= ring.budget(n)
            for n in lengths
        )
    )
    assert all(
        any(not mask & diff_mask for mask in ring.key_masks(start, n)) for n in lengths
    )


def test_key_length_grows_with_corpus_size():
    assert [
        Ring(4).key_length(row_count) for row_count in (0, 10**6, 10**8, 10**10, 10**12)
    ] == [2, 2, 3, 4, 5]


@pytest.mark.parametrize(("key_length", "block_rows"), [(2, 512), (1, 16), (3, 40)])
def test_similarity_edges_give_same_components_as_brute_force(
    spark, without_coalescing, key_length, block_rows
):
    rng = random.Random(key_length)

    def flip_bits(centre, bits, flips):
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, flips))
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_bits(centre, range(64), flips)
        for centre in centres
        for flips in (0, 4, 4, 5, 5)
    }
    fingerprints |= {
        flip_bits(centres[0], range(40, 64), rng.randrange(12)) for _ in range(400)
    }
    df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert components(
        collect_sorted(build_similarity_edges(df, 4, key_length, block_rows))
    ) == components(find_near_duplicate_pairs(fingerprints))


@pytest.mark.parametrize("distance", range(1, 7))
def test_longer_key_masks_contain_their_parent_masks(distance):
    ring = Ring(distance)
    for length in range(2, ring.segments + 1):
        parent_tables = ring.tables(length - 1)
        for (start, mask), parent in zip(
            ring.tables(length), ring.parents(length), strict=True
        ):
            assert (
                parent_tables[parent][0] == start
                and not parent_tables[parent][1] & ~mask
            )


def test_skewed_bucket_shuffle_size_scales_linearly(spark):
    def count_tiled_rows(size):
        df = spark.range(size).selectExpr("shiftleft(xxhash64(id), 19) AS fingerprint")
        return sum(
            tiled_df.count()
            for _, tiled_df in pigeonring._tiles_by_chain_length(df, Ring(4), 2, 512)
        )

    assert count_tiled_rows(40_000) < 12 * count_tiled_rows(4_000)


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 500)]
        + [(2**63 - 1, -(2**63))] * 2
    )
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(330)
    ] + [(5000, 5000)]
    roots = collect_sorted(
        connected_components(
            make_df(spark, edges, "a long, b long"), edges_per_task=100
        )
    )
    assert len(roots) == len({node for edge in edges for node in edge})
    assert len({root for _, root in roots}) == len(components(edges))
    assert components(roots) == components(edges)


def test_near_duplicate_groups_match_brute_force(spark):
    groups = list(brute_force_simhash_dedup(make_corpus()))
    assert any(
        len(find_near_duplicate_pairs(fingerprints := {row[1] for row in group}))
        < len(find_near_duplicate_pairs(fingerprints, 64))
        for group in groups
    )
    assert collect_sorted(
        find_near_duplicates(make_documents_df(spark, make_corpus()))
    ) == sort_rows(row for group in groups for row in group)


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_documents_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (group[0][2],) for group in brute_force_simhash_dedup(make_corpus())
    )


def test_duplicate_row_does_not_cause_shuffle_of_unique_rows(spark, capsys):
    rng = random.Random(1)
    rows = [(doc_id, prose(rng, 30)) for doc_id in range(20)]
    deduped_df = drop_near_duplicates(
        materialize(make_documents_df(spark, [*rows, rows[7]]), "test")
    )
    assert [row[:2] for row in collect_sorted(deduped_df)] == rows
    deduped_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", capsys.readouterr().out
    )
    assert 1 <= sum(map(int, shuffle_row_counts)) <= 2


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0

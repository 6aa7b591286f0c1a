"""Test the Merkle manifest against a brute-force computation of the full tree. All rows are synthetic."""

import hashlib
import random
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import array_join, col, concat, lit, sha2, transform

from railtide.llm.manifest import Manifest, build_manifest, root_from_proof
from railtide.llm.midstates import ParentNode
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    sort_rows,
    get_executed_plan,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
RESULT_COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "siblings",
    "folded_root",
    "verified",
)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(row):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_merkle_root_and_proofs(nodes, fan_out):
    """Return the Merkle root and each node's proof as a list of (left, right) sibling hashes, one pair per level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fan_out))
        for leaf_index, (group_index, slot) in enumerate(
            divmod(position, fan_out) for position in list(positions)
        ):
            proofs[leaf_index].append(
                (
                    "".join(sibling_groups[group_index][:slot]),
                    "".join(sibling_groups[group_index][slot + 1 :]),
                )
            )
            positions[leaf_index] = group_index
        nodes = [sha256_hex("".join(group)) for group in sibling_groups]
    return nodes[0], proofs


def brute_force_verify(rows, rows_to_verify, fan_out=8):
    """Return the expected ``RESULT_COLUMNS`` rows, hashing every node from scratch."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row)))
    rows.sort(key=lambda row: (row[2] is not None, (row[2] or "").encode()))
    groups = [list(group) for _, group in groupby(rows, lambda row: row[2])]
    subtrees = [
        compute_merkle_root_and_proofs([hash_leaf(row) for row in group], fan_out)
        for group in groups
    ]
    root, subroot_proofs = compute_merkle_root_and_proofs(
        [subroot for subroot, _ in subtrees], fan_out
    )
    entries = {}
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            for lookup_key in (hash_leaf(row), row[0]):
                entries.setdefault(
                    lookup_key, (hash_leaf(row), subroot, proof + subroot_proof)
                )
    results = []
    for row in rows_to_verify:
        computed_hash = hash_leaf(row)
        leaf, subroot, proof = entries.get(computed_hash) or entries[row[0]]
        for left, right in proof:
            computed_hash = sha256_hex(left + computed_hash + right)
        results.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                sha256_hex("".join(map("".join, proof))),
                computed_hash,
                computed_hash == root,
            )
        )
    return sort_rows(results)


def table(spark, rows):
    conflicting_columns = (
        *CONFLICTING_COLUMN_NAMES,
        "position",
        "width",
        "range",
        "digest",
        "subroot",
        "entry",
        "identity",
    )
    return (
        make_df(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(conflicting_columns, lit("extra")))
    )


def collect_verification(manifest, docs):
    siblings_hash = sha2(
        array_join(transform("proof", lambda step: concat(step.left, step.right)), ""),
        256,
    )
    return collect_sorted(
        manifest.verify(docs).withColumn("siblings", siblings_hash), *RESULT_COLUMNS
    )


def make_grouped_rows(group_sizes):
    rng = random.Random(1)
    ids = iter(rng.sample(range(-5000, 5000), sum(group_sizes.values())))
    return [
        (next(ids), "web", lang, n, f"Text {rng.random()}")
        for lang, size in group_sizes.items()
        for n in range(size)
    ]


def tamper_rows(rows):
    return [
        (*row[:4], row[4] and row[4].lower()) if i % 3 == 0 else row
        for i, row in enumerate(rows)
    ]


def test_group_sizes_at_fan_out_and_tile_boundaries(spark):
    group_sizes = {
        None: 1,
        "": 2,
        "de": 8,
        "en": 9,
        "é": 64,
        "z": 65,
        "～": 512,
        "🙂": 513,
        "hot": 4100,
    }
    rows = make_grouped_rows(group_sizes) + [
        (doc_id, None, "odd", None, text) for doc_id, text in make_edge_case_documents()
    ]
    result = collect_verification(
        build_manifest(table(spark, rows)), table(spark, tamper_rows(rows))
    )
    assert result == brute_force_verify(rows, tamper_rows(rows))
    assert 0.6 < sum(row[-1] for row in result) / len(rows) < 0.7


def test_matches_brute_force_with_many_tiers_and_groups(spark, without_coalescing):
    rows = make_grouped_rows(
        {f"lang {i}": 1 + i % 5 for i in range(10)} | {"large": 28}
    )
    manifest = build_manifest(table(spark, rows), fan_out=3, tile_levels=1)
    assert collect_verification(
        manifest, table(spark, tamper_rows(rows))
    ) == brute_force_verify(rows, tamper_rows(rows), fan_out=3)


def test_recomputes_root_from_row_and_proof_without_manifest(spark):
    rows = make_grouped_rows({None: 1, "en": 70})
    manifest = build_manifest(table(spark, rows))
    proofs_df = manifest.verify(table(spark, rows)).select("doc_id", "proof")
    docs_with_proofs = make_df(
        spark, [*tamper_rows(rows), (9999, None, None, None, None)], SCHEMA
    ).join(proofs_df, "doc_id", "left")
    expected = [
        (doc_id, computed_root)
        for doc_id, *_, computed_root, _ in brute_force_verify(rows, tamper_rows(rows))
    ]
    assert collect_sorted(
        docs_with_proofs.select("doc_id", root_from_proof(col("proof")))
    ) == [*expected, (9999, None)]


def test_verifies_skewed_doc_ids_spanning_multiple_tiles(spark):
    rows = [(None, "web", "en", 1, f"Text {i}") for i in range(200)] + [
        (1, "web", "en", 1, "Same")
    ] * 150
    manifest = build_manifest(table(spark, rows), tile_levels=2)
    assert collect_verification(
        manifest, table(spark, tamper_rows(rows))
    ) == brute_force_verify(rows, tamper_rows(rows))


def test_single_row_root_equals_leaf_hash(spark):
    rows = [(5, None, None, None, None)]
    leaf = sha256_hex("1:5----")
    assert collect_verification(
        build_manifest(table(spark, rows)), table(spark, rows)
    ) == [(5, leaf, leaf, leaf, sha256_hex(""), leaf, True)]


def test_empty_input(spark):
    manifest = build_manifest(table(spark, []))
    assert (
        manifest.root is None and collect_verification(manifest, table(spark, [])) == []
    )


def test_saved_manifest_detects_missing_modified_and_unknown_rows(spark, tmp_path):
    missing_row, modified_row, unchanged_row = rows = [
        (doc_id, "web", "en", 1, "a") for doc_id in range(3)
    ]
    build_manifest(table(spark, rows)).save(f"{tmp_path}/manifest")
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    tampered_df = table(
        spark,
        [
            (*modified_row[:2], "fr", *modified_row[3:]),
            unchanged_row,
            (9, *missing_row[1:]),
        ],
    )
    result = manifest.verify(tampered_df)
    assert collect_sorted(result, "doc_id", "verified") == [
        (1, False),
        (2, True),
        (9, False),
    ]
    assert collect_sorted(result.filter("leaf IS NULL"), "doc_id") == [(9,)]
    assert collect_sorted(manifest.missing(tampered_df), "doc_id") == [(0,), (1,)]
    assert "Broadcast" not in get_executed_plan(result)


def test_fold_does_not_read_left_siblings():
    children = [sha256_hex(str(i)) for i in range(8)]
    parent = ParentNode("".join(children).encode())
    parent.run, parent.siblings = None, [(None, right) for _, right in parent.siblings]
    assert parent.fold(5, b"x" * 64).decode() == sha256_hex(
        "".join([*children[:5], "x" * 64, *children[6:]])
    )
    assert parent.fold(5, children[5].encode()) == parent.digest


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="n_chars"):
        build_manifest(table(spark, []).drop("n_chars"))

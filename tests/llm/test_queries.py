"""Test the named corpus queries on sample data, using reference SQL where possible and per-query checks otherwise."""

import hashlib
import html
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from railtide.llm import queries, queries_sql
from railtide.llm.__main__ import main
from railtide.llm.manifest import LEAF_FIELDS
from railtide.llm.tokenizer import resolve_tokenizer_path
from railtide.sources.tables import read_table
from tests.helpers import assert_tables_equal, run_sql, collect_sorted
from tests.llm.test_centroids import brute_force_kmeans as plain_k_means
from tests.llm.test_manifest import brute_force_verify as plain_audit
from tests.llm.test_simhash import brute_force_simhash_dedup as near_copy_groups

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
}


@pytest.fixture(scope="module")
def data_dir():
    """Return the path of the medium-sized sample, which has enough labels for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_sorted(read_table(spark, data_dir, "documents"), "doc_id", "text")


def held_out(spark, data_dir, result):
    rows = (
        result.drop("toxic")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    return rows[rows.held_out]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_tables_equal(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


def test_fingerprints_are_formatted_as_unsigned_hex(spark, data_dir, texts):
    rows = sorted(row for group in near_copy_groups(texts) for row in group)
    assert collect_sorted(queries.near_copies(spark, data_dir)) == [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in rows
    ]


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in digest_inputs),
            )
        )
    assert collect_sorted(queries.token_round_trip(spark, data_dir)) == expected


def test_detected_licenses_match_license_notices(spark, data_dir, texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    detected = dict(
        collect_sorted(queries.license_findings(spark, data_dir), "doc_id", "licenses")
    )
    expected = [
        (doc_id, spdx_id)
        for doc_id, text in texts
        for notice, spdx_id in notices.items()
        if notice in text
    ]
    assert expected and all(spdx_id in detected[doc_id] for doc_id, spdx_id in expected)
    assert not any(
        detected[doc_id]
        for doc_id, text in texts
        if not re.search("(?i)licen|rights", text)
    )


def test_toxicity_f1_on_held_out_documents(spark, data_dir):
    rows = held_out(spark, data_dir, queries.toxicity_scores(spark, data_dir))
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (
        2 * (rows.predicted * rows.toxic).sum() / (rows.predicted + rows.toxic).sum()
        > 0.7
    )


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    rows = held_out(spark, data_dir, queries.quality_scores(spark, data_dir))
    assert (rows.keep == rows.quality).mean() > 0.95


def test_page_texts_extracts_article_text(spark, data_dir):
    expected = []
    for page_id, url, page in collect_sorted(read_table(spark, data_dir, "pages")):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted(
            queries.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_cluster_inertias_and_digests(spark, data_dir):
    rows, centroids = plain_k_means(
        collect_sorted(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        ),
        64,
    )
    inertias = [
        sum(distance for _, assigned, distance in rows if assigned == cluster)
        for cluster in range(16)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in rows
    ]
    assert collect_sorted(queries.vector_clusters(spark, data_dir)) == expected


def test_corpus_verifies_against_its_own_manifest(spark, data_dir):
    rows = collect_sorted(read_table(spark, data_dir, "documents"), *LEAF_FIELDS)
    result = collect_sorted(queries.manifest_audit(spark, data_dir))
    assert result == plain_audit(rows, rows) and all(
        verified for *_, verified in result
    )


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.page_texts, "pages"),
        (queries.vector_clusters, "embeddings"),
        (queries.manifest_audit, "documents"),
    ],
)
def test_empty_table_returns_no_rows(spark, data_dir, tmp_path, query, name):
    read_table(spark, data_dir, name).limit(0).write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    result = query(spark, str(tmp_path))
    assert result.collect() == [] and "void" not in dict(result.dtypes).values()


def test_cli_writes_query_results(spark, data_dir, texts, tmp_path):
    main(["secret_findings", data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(texts)

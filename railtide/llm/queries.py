"""Named queries that each apply one corpus operator, with production settings, to a full table in a data directory.

When an operator returns texts, spans or token ids, its query reports their digests, so runs can be compared without
storing a second copy of the corpus.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from railtide.functions.numbers import lookup_label
from railtide.llm import bpe
from railtide.llm.centroids import cluster_vectors, quantize_embeddings
from railtide.llm.exact_dedup import find_exact_duplicates
from railtide.llm.frames import configure_text_batch_size
from railtide.llm.labels import is_held_out, read_training_labels
from railtide.llm.license_scan import scan_licenses
from railtide.llm.line_dedup import build_line_index, drop_duplicate_lines
from railtide.llm.main_text import extract_main_text
from railtide.llm.manifest import build_manifest
from railtide.llm.packing import PACKING_TOKENIZER, split_into_pieces, pack_pieces
from railtide.llm.quality import extract_document_urls, score_quality
from railtide.llm.search import quantize, top_k_search
from railtide.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from railtide.llm.simhash import find_near_duplicates
from railtide.llm.tokenizer import resolve_tokenizer_path
from railtide.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from railtide.sources.filesystem import glob_paths
from railtide.sources.tables import read_table, get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
EMBEDDING_DIMENSIONS = 64
CLUSTERING_SCALE = 64


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group (ignoring ASCII case) and which document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(_read_documents_for_udf(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    docs = _read_documents_for_udf(spark, data_dir)
    return drop_duplicate_lines(docs, build_line_index(docs)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores, flagged by the default (``predicted``) and per-language (``toxic``) thresholds."""
    flagged = flag_toxic(
        _read_documents_for_udf(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return flagged.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "toxic",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Its site comes from its page URL, falling back to source and lang."""
    docs = _read_documents_for_udf(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    urls = (
        extract_document_urls(read_table(spark, data_dir, "pages"))
        if glob_paths(spark, get_table_path(data_dir, "pages"))
        else None
    )
    scored = score_quality(
        docs, labels, host=col("source"), path=col("lang"), urls=urls
    )
    return scored.withColumn("held_out", is_held_out())


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their restrictiveness and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest for the base rules.

    Base rule spans cover the whole match, so an assignment span starts at the name rather than the value.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    all_kinds = lit([rule.kind for rule in BASE_RULES + FORMAT_RULES])

    def to_output_span(span: Column) -> Column:
        is_base = span.kind.isin(base_kinds)
        start, end = (
            when(is_base, span[f"match_{bound}"]).otherwise(span[bound])
            for bound in ("start", "end")
        )
        rule_order = array_position(all_kinds, span.kind)
        return struct(
            start.alias("start"),
            rule_order.alias("order"),
            end.alias("end"),
            span.kind.alias("kind"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned = scan_secrets(_read_documents_for_udf(spark, data_dir))
    return scanned.withColumn(
        "spans", sort_array(transform("spans", to_output_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token training sequences."""
    pieces = split_into_pieces(
        _read_documents_for_udf(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.drop("ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(_read_documents_for_udf(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode(spark, col("ids"), tokenizer_path), 256).alias(
            "decoded_sha256"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main content as plain text, with the neighbouring page it was compared against."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "partner_id", "n_shared")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, squared distance, inertias (null on 64-bit overflow) and centroid digest."""
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"),
        EMBEDDING_DIMENSIONS,
        CLUSTERING_SCALE,
    )
    clustering = cluster_vectors(vectors)
    cluster = col("cluster")
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": lookup_label(
                list(map(str, clustering.inertias)), cluster
            ).try_cast("long"),
            "inertia": lit(str(sum(clustering.inertias))).try_cast("long"),
            "centroid_sha256": lookup_label(digests, cluster).cast("string"),
        }
    )


def manifest_audit(
    spark: SparkSession, data_dir: str, copy: DataFrame | None = None
) -> DataFrame:
    """Verify each document in the corpus, or in a ``copy`` of it, against the Merkle root of the corpus manifest."""
    docs = read_table(spark, data_dir, "documents")
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step.left, step.right)), ""
    )
    audit = build_manifest(docs).verify(docs if copy is None else copy)
    proof_digest = sha2(sibling_hashes, 256).alias("proof_sha256")
    return audit.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _read_documents_for_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_text_batch_size(spark)
    return read_table(spark, data_dir, "documents")

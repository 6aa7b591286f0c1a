"""Test the quality classifier on held-out data and its site priors on simulated sites. Low-quality text is synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nullif

from railtide.llm.frames import materialize_with_row_key
from railtide.llm.quality import extract_document_urls, score_quality, parse_url_site
from railtide.llm.site_priors import with_site_priors
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
]


def test_held_out_accuracy_and_edge_cases(spark):
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(20, 300)) for _ in range(600)]
    rows = [
        (n, text if n % 4 else rng.choice(TEXT_CORRUPTIONS)(text.split()))
        for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (None, 0),
        (3, None),
    ]
    host = nullif(col("doc_id") % 7, lit(0))
    path = lit(None)
    result = collect_sorted(
        score_quality(
            make_documents_df(spark, rows),
            make_df(spark, labels, LABELS_SCHEMA),
            host,
            path,
        ),
        "doc_id",
        "score",
    )
    assert len(result) == len(rows) and all(0 <= score <= 1 for _, score in result)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in result
        if doc_id in range(400, 600)
    )
    assert (
        dict(result)[-7] > 0.5
        and len({score for doc_id, score in result if doc_id == 9004}) == 1
    )


def test_site_priors_determine_scores_for_identical_text(spark):
    label_by_site = {
        "good.example/a": 1,
        "good.example/b": 1,
        "good.example/spam": 0,
        "fine.example/a": 1,
        "fine.example/b": 1,
    }
    label_by_site |= {
        "bad.example/a": 0,
        "bad.example/b": 0,
        "worse.example/a": 0,
        "worse.example/b": 0,
    }
    training_examples = [
        (site, label) for site, label in label_by_site.items() for _ in range(30)
    ]
    eval_sites = [
        "good.example/a",
        "good.example/spam",
        "FINE.example/new",
        "bad.example/new",
        "new.example/a",
        "%%",
    ]
    urls = [
        f"https://{site}/page?id=1"
        for site in [*eval_sites, *(site for site, _ in training_examples)]
    ]
    docs = make_df(spark, enumerate(urls), "doc_id long, url string").withColumn(
        "text", lit("The same text.")
    )
    labels_df = make_df(
        spark,
        [(n, label) for n, (_, label) in enumerate(training_examples, len(eval_sites))],
        LABELS_SCHEMA,
    )
    scores = [
        score
        for _, score in collect_sorted(
            score_quality(docs, labels_df, *parse_url_site(col("url"))),
            "doc_id",
            "score",
        )
    ]
    good_path, bad_path, new_path_good_host, new_path_bad_host, new_host, no_host = (
        scores[: len(eval_sites)]
    )
    assert bad_path < new_path_bad_host < new_host < new_path_good_host < good_path
    assert bad_path < 0.1 and good_path > 0.9 and no_host == pytest.approx(new_host)


def test_leave_one_out_priors_recover_true_site_means(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.15, 400)):
        for path, path_mean in enumerate(rng.normal(host_mean, 0.05, 6), host * 6):
            group_size = 2000 if path == 0 else rng.choice([1, 3, 30])
            rows += [
                (host, path, path_mean, observed)
                for observed in rng.normal(path_mean, 0.2, group_size)
            ]
    observations_df = materialize_with_row_key(
        make_df(spark, rows, "host long, path long, truth double, seen double"), "test"
    )
    result = with_site_priors(observations_df).toPandas()
    leave_one_out_count = result.groupby("path").seen.transform("count") - 1
    leave_one_out_mean = (
        result.groupby("path").seen.transform("sum") - result.seen
    ) / leave_one_out_count

    def compute_rmse(estimate, group_size):
        return (
            (estimate - result.truth)[leave_one_out_count == group_size - 1] ** 2
        ).mean() ** 0.5

    assert compute_rmse(result.site_prior, 3) < 0.6 * compute_rmse(
        leave_one_out_mean, 3
    )
    assert compute_rmse(result.site_prior, 1) < 0.6 * compute_rmse(0.5, 1)
    assert compute_rmse(result.site_prior, 2000) < 0.02
    # The path mean has weight n / (n + prior_strength); the true prior strength is (0.2 / 0.05) ** 2.
    weight = (
        (result.site_prior - result.host_prior)
        / (leave_one_out_mean - result.host_prior)
    )[leave_one_out_count > 0]
    prior_strength = leave_one_out_count[leave_one_out_count > 0] * (1 / weight - 1)
    assert prior_strength.std() < 1e-3 and 11 < prior_strength.mean() < 23


def test_posteriors_match_pandas_reference(spark):
    rng = np.random.default_rng(1)
    observations = pd.DataFrame({"path": rng.integers(0, 40, 500)}).assign(
        host=lambda pdf: pdf.path // 5
    )
    observations["seen"] = rng.normal(
        rng.normal(0.5, 0.2, 8)[observations.host]
        + rng.normal(0, 0.1, 40)[observations.path],
        0.2,
    )
    noise_variance = (
        (observations.seen - observations.groupby("path").seen.transform("mean")) ** 2
    ).sum() / (500 - observations.path.nunique())

    def estimate_prior_strength(groups):
        excess_sum_of_squares = sum(
            (n * (m - np.average(m, weights=n)) ** 2).sum()
            - (len(n) - 1) * noise_variance
            for n, m in groups
        )
        return (
            noise_variance
            * sum(n.sum() - (n**2).sum() / n.sum() for n, _ in groups)
            / excess_sum_of_squares
        )

    path_stats = (
        observations.groupby(["host", "path"])
        .seen.agg(n="count", m="mean")
        .reset_index()
    )
    path_strength = estimate_prior_strength(
        [(group.n, group.m) for _, group in path_stats.groupby("host")]
    )
    path_stats["weight"] = path_stats.n * path_strength / (path_stats.n + path_strength)
    host_weights = path_stats.groupby("host").weight.sum()
    host_means = (path_stats.weight * path_stats.m).groupby(
        path_stats.host
    ).sum() / host_weights
    host_strength = estimate_prior_strength([(host_weights, host_means)])
    global_mean = np.average(
        host_means, weights=host_weights / (host_weights + host_strength)
    )

    observations_df = materialize_with_row_key(
        make_df(
            spark,
            observations.itertuples(index=False),
            "path long, host long, seen double",
        ),
        "test",
    )
    for row in with_site_priors(observations_df).collect():
        sibling_paths = path_stats[
            (path_stats.host == row.host) & (path_stats.path != row.path)
        ]
        path_scores = observations.seen[observations.path == row.path]
        host_prior = np.average(
            [*sibling_paths.m, global_mean],
            weights=[*sibling_paths.weight, host_strength],
        )
        site_prior = (path_scores.sum() - row.seen + path_strength * host_prior) / (
            len(path_scores) - 1 + path_strength
        )
        assert (row.host_prior, row.site_prior) == pytest.approx(
            (host_prior, site_prior)
        )


def test_derives_sites_from_page_urls_and_scores_wordless_text_zero(spark):
    hosts = ["good.example", "fine.example", "bad.example", "worse.example"]
    urls = [
        f"https://{hosts[n % 4]}/{'ab'[n // 4 % 2]}/{n}{['', '/', '?page=2#top'][n % 3]}"
        for n in range(240)
    ]
    pages_df = make_df(
        spark,
        [
            (url,)
            for url in [*urls, urls[0], None, "%%/7", "https://good.example/about"]
        ],
        "url string",
    )
    texts = dict.fromkeys(range(241), "The same text.") | {
        4: None,
        8: "",
        12: " \n",
        16: ". . .",
    }
    labels_df = make_df(
        spark, [(n, int(n % 4 < 2)) for n in range(20, 240)], LABELS_SCHEMA
    )
    scored_df = score_quality(
        make_documents_df(spark, texts.items()),
        labels_df,
        lit("feed"),
        lit(""),
        urls=extract_document_urls(pages_df),
    )
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert len(scores) == 241 and scores[2] < 0.1 < scores[240] < 0.9 < scores[0]
    assert scores[4:20:4] == [0, 0, 0, 0]


def test_empty_labels_and_empty_input(spark):
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    site = lit("one")
    keep_flags = collect_sorted(
        score_quality(
            make_documents_df(spark, make_edge_case_documents()),
            empty_labels_df,
            site,
            site,
        ),
        "doc_id",
        "keep",
    )
    assert keep_flags == sort_rows(
        (doc_id, bool(text and text.strip()))
        for doc_id, text in make_edge_case_documents()
    )
    assert (
        score_quality(make_documents_df(spark, []), empty_labels_df, site, site).count()
        == 0
    )

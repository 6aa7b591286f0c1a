"""Hierarchical empirical Bayes priors for document quality, estimated from a site's other documents.

Path means vary around their host mean, and host means around the corpus mean. The variances are estimated by the method
of moments (as in Jewell's credibility model, 1975) and expressed as a prior *strength*: the number of documents at
which a site's own mean has the same weight as its parent's. All statistics are grouped sums, so large sites scale well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from railtide.llm.frames import salted_join
from railtide.scratch import materialize

_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``site_prior`` to rows with ``row_key``, ``host``, ``path`` and observed value ``seen``.

    Each path key must belong to one host, and neither may be null. ``host_prior`` is the host's posterior mean from its
    other paths, and ``site_prior`` is the path's from its other documents. This leave-one-out estimate keeps a
    document's own value from leaking into its prior.
    """
    n = col("n")
    total = col("total")
    observed = col("seen")
    path_stats = df.groupBy("host", "path").agg(
        count("*").cast("double").alias("n"),
        F.sum(observed).alias("total"),
        F.sum(observed * observed).alias("squares"),
    )
    path_stats = materialize(path_stats, "path-quality")
    within_path_variance = try_divide(
        F.sum(col("squares") - total * total / n), F.sum(n - 1)
    )
    overall_variance = F.sum("squares") / F.sum(n) - (F.sum(total) / F.sum(n)) ** 2
    noise_variance = path_stats.agg(
        coalesce(within_path_variance, overall_variance, lit(0.0))
    ).first()[0]
    path_strength = _estimate_prior_strength(path_stats, ["host"], noise_variance)

    # Documents in a path are correlated, so its effective sample size for the host is capped at path_strength.
    discount = path_strength / (n + path_strength)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n * discount).alias("n"), F.sum(total * discount).alias("total")
    )
    host_stats = materialize(host_stats, "host-quality")
    host_strength = _estimate_prior_strength(host_stats, [], noise_variance)
    corpus_prior = (
        host_stats.agg(
            F.sum(total / (n + host_strength)) / F.sum(n / (n + host_strength))
        ).first()[0]
        or 0.0
    )

    other_paths_n = col("host_n") - n * discount
    other_paths_total = col("host_total") - total * discount
    host_prior = (other_paths_total + host_strength * corpus_prior) / (
        other_paths_n + host_strength
    )
    site_stats = path_stats.join(
        host_stats.withColumnsRenamed({"n": "host_n", "total": "host_total"}), "host"
    )
    site_stats = site_stats.select("path", "n", "total", host_prior.alias("host_prior"))
    site_prior = (total - observed + path_strength * col("host_prior")) / (
        n - 1 + path_strength
    )
    return (
        salted_join(df, site_stats, "path")
        .withColumn("site_prior", site_prior)
        .drop("n", "total")
    )


def _estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str], noise_variance: float
) -> float:
    """Return the ratio of document variance to the variance between sibling groups, corrected for sampling noise."""
    n, total = col("n"), col("total")
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        (
            F.sum(total * total / n)
            - F.sum(total) ** 2 / F.sum(n)
            - (count("*") - 1) * noise_variance
        ).alias("excess"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
        count("*").alias("siblings"),
    )
    between_variance = (
        parent_stats.filter(col("siblings") > 1)
        .agg(F.sum("excess") / F.sum("weight"))
        .first()[0]
    )
    if between_variance is None or between_variance <= 0:
        return _MAX_STRENGTH
    return min(max(noise_variance / between_variance, _MIN_STRENGTH), _MAX_STRENGTH)

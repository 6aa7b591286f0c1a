"""Gap-fill only the most recent part of a long feed, producing the same values as filling its full history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from railtide.functions.clock import (
    hours_interval,
    timestamp_ntz_literal,
    offset_within_hour,
    week_start,
    whole_hours,
)
from railtide.operators.gaps import fill_gaps
from railtide.operators.lookback import Lookback
from railtide.operators.skew import SeriesSizes, series_size_bound
from railtide.operators.versions import keys_not_null, nullify_non_finite
from railtide.scratch import materialize


@dataclass(frozen=True)
class FeedIndex:
    """A feed with a materialized index by series and week. ``latest`` is the maximum timestamp on any series' grid.

    The highest-version row of a week cannot have been superseded. If it is non-null and aligned to the grid, earlier
    rows cannot affect later hours. A single aggregation therefore finds a safe starting point for gap filling, without
    deduplicating the feed.
    """

    feed: DataFrame
    keys: Sequence[str]
    column: str
    version: str
    weeks: DataFrame
    latest: datetime | None

    @classmethod
    def of(
        cls, feed: DataFrame, keys: Sequence[str], column: str, version: str
    ) -> FeedIndex:
        """Index one numeric column of a versioned feed in a single pass."""
        feed = nullify_non_finite(feed.select(*keys, "ts", column, version)).filter(
            keys_not_null([*keys, "ts"])
        )
        weeks = feed.groupBy(*keys, week_start(col("ts")).alias("week")).agg(
            count("*").alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by(when(col(column).isNotNull(), col("ts")), version).alias("known_ts"),
        )
        weeks = materialize(
            weeks.withColumn(
                "origin", F.min("first_ts").over(Window.partitionBy(*keys))
            ),
            "weeks",
        )
        grid_end = col("origin") + hours_interval(
            whole_hours(col("last_ts") - col("origin"))
        )
        return cls(
            feed, keys, column, version, weeks, weeks.agg(F.max(grid_end)).first()[0]
        )

    def fill_latest(self, period: timedelta, lookback: Lookback) -> DataFrame:
        """Return the ``fill_gaps`` output for the ``period`` ending at ``latest``, including lookback columns."""
        cutoff = timestamp_ntz_literal(self.latest) - lit(period)
        known_ts = col("known_ts")
        origin = col("origin")
        start = col("start")
        is_anchor = (known_ts <= cutoff - hours_interval(lookback.rows)) & (
            offset_within_hour(known_ts) == offset_within_hour(origin)
        )
        anchor_ts = F.max(when(is_anchor, known_ts)).over(
            Window.partitionBy(*self.keys)
        )
        required_weeks = self.weeks.withColumn(
            "start", coalesce(anchor_ts, origin)
        ).filter(col("last_ts") >= start)
        spans = required_weeks.groupBy(*self.keys, "start").agg(
            F.sum("rows").alias("rows"), F.max("last_ts").alias("end")
        )
        spans = materialize(spans.filter(col("end") > cutoff), "recent-series")

        sizes = SeriesSizes.measure(
            spans, self.keys, F.max(series_size_bound(col("rows"), start, col("end")))
        )
        recent_df = self.feed.filter(
            col("ts") >= timestamp_ntz_literal(spans.agg(F.min(start)).first()[0])
        )
        join_conditions = [
            *(recent_df[key] == spans[key] for key in self.keys),
            col("ts") >= start,
        ]
        pruned_df = recent_df.join(spans, join_conditions, "semi")
        filled_df = fill_gaps(
            pruned_df,
            self.keys,
            [self.column],
            version=self.version,
            lookback=lookback,
            sizes=sizes,
        )
        return filled_df.filter(col("ts") > cutoff)

"""Streaming jobs that depend on a line's history: lag and rolling features, and model scoring.

Their windows are row-based, so a late or corrected row affects subsequent rows regardless of the time between them.
A table of row counts per line and week identifies the affected weeks and the weeks needed for their lookback; only
those weeks are loaded and recomputed.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from railtide.functions.clock import timestamp_ntz_literal, week_start
from railtide.models import Forecaster, NextHourForecaster
from railtide.models.next_hour import INPUT_LOOKBACK
from railtide.operators.features import history_feature_names, history_features
from railtide.operators.lookback import Lookback, apply_lookback_by_position
from railtide.operators.ordering import with_position_from_offsets
from railtide.operators.versions import keys_not_null
from railtide.schemas import LINE_HOUR_KEYS, LINE_KEYS
from railtide.scratch import CacheFn
from railtide.sources.keyed_table import distinct_days
from railtide.streaming.base import LINE_FEED, LiveJob

_LINE_WEEK_KEYS = ["line", "week"]
_LINE_COUNTS_SCHEMA = "line string, ts timestamp_ntz, ridership double"


def _explode_weeks_to_days(weeks: DataFrame) -> DataFrame:
    return weeks.select(
        "line", explode(sequence("week", date_add("week", 6))).alias("day")
    )


def _select_affected_weeks(
    weeks: DataFrame, reach: int, in_output_range: Column
) -> DataFrame:
    """Select output weeks within ``reach`` rows of an updated week (flagged ``revised``), plus their lookback weeks."""
    asc_window = Window.partitionBy("line").orderBy("week")
    desc_window = Window.partitionBy("line").orderBy(desc("week"))
    start = col("preceding")
    end = col("preceding") + col("n_rows")
    return (
        weeks.withColumn("preceding", F.sum("n_rows").over(asc_window) - col("n_rows"))
        .withColumn(
            "revised",
            in_output_range
            & (start < F.max(when(col("touched"), end)).over(asc_window) + reach),
        )
        .withColumn(
            "read", end > F.min(when(col("revised"), start)).over(desc_window) - reach
        )
        .filter("read")
        .select(*_LINE_WEEK_KEYS, "preceding", "revised")
    )


class _LookbackJob(LiveJob):
    """Maintains ``output`` for ``ts > after`` by applying the lookback and ``_finish`` to the latest line reports."""

    feeds = (LINE_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback: Lookback,
        derived_schema: str,
        after: datetime | None,
    ):
        super().__init__(spark, folder)
        self.lookback = lookback
        self.after = after or datetime.min
        self.reports = self._table(
            "reports",
            f"{_LINE_COUNTS_SCHEMA}, report_id bigint",
            LINE_HOUR_KEYS,
            version=["report_id"],
            time="ts",
        )
        self.weeks = self._table(
            "weeks",
            "line string, week date, n_rows bigint",
            _LINE_WEEK_KEYS,
            time="week",
            part_days=364,
        )
        self.output = self._table(
            "output",
            f"{_LINE_COUNTS_SCHEMA}, {derived_schema}",
            LINE_HOUR_KEYS,
            time="ts",
        )

    @abstractmethod
    def _counts(self) -> Column:
        """Return the predicate that selects which current reports are included in the series."""

    @abstractmethod
    def _finish(self, df: DataFrame) -> DataFrame:
        """Build the output rows from series rows and their lookback columns."""

    def _update(self, batch: DataFrame, cache: CacheFn) -> None:
        self.reports.upsert(batch)
        batch_weeks = (
            batch.filter(keys_not_null(LINE_HOUR_KEYS))
            .select("line", week_start(col("ts")).alias("week"))
            .distinct()
        )
        updated_weeks = cache(batch_weeks.withColumn("touched", lit(True)))
        reports_by_week = self._reports_of(
            updated_weeks, distinct_days(_explode_weeks_to_days(updated_weeks), "day")
        ).groupBy(*_LINE_WEEK_KEYS)
        self.weeks.upsert(reports_by_week.agg(count_if(self._counts()).alias("n_rows")))

        weeks = self.weeks.read(among=updated_weeks.select("line").distinct()).join(
            updated_weeks, _LINE_WEEK_KEYS, "left"
        )
        cutoff = timestamp_ntz_literal(self.after)
        required_weeks = cache(
            _select_affected_weeks(
                weeks, self.lookback.rows, col("week") >= week_start(cutoff)
            )
        )
        days = distinct_days(_explode_weeks_to_days(required_weeks), "day")
        series_df = with_position_from_offsets(
            self._reports_of(required_weeks, days).filter(self._counts()),
            required_weeks,
            _LINE_WEEK_KEYS,
        )
        recomputed_df = apply_lookback_by_position(
            series_df, LINE_KEYS, self.lookback
        ).filter(col("revised") & (col("ts") > cutoff))
        self.output.replace(
            self.output.read(
                days, _explode_weeks_to_days(required_weeks.filter("revised"))
            ),
            self._finish(recomputed_df),
        )

    def _reports_of(self, weeks: DataFrame, days: list[date]) -> DataFrame:
        return self.reports.read(days, _explode_weeks_to_days(weeks)).withColumn(
            "week", week_start(col("ts"))
        )

    def result(self) -> DataFrame:
        return self.output.read()


class LiveFeatures(_LookbackJob):
    """Computes lag and rolling features for every line hour, or only those later than ``after``."""

    def __init__(self, spark: SparkSession, folder: str, after: datetime | None = None):
        feature_schema = ", ".join(f"{name} double" for name in history_feature_names())
        super().__init__(spark, folder, history_features(), feature_schema, after)

    def _counts(self) -> Column:
        return lit(True)

    def _finish(self, df: DataFrame) -> DataFrame:
        return df


class LiveScoring(_LookbackJob):
    """Scores line hours with non-null ridership using a saved ``NextHourForecaster``, optionally for ``ts > after``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: str,
        after: datetime | None = None,
    ):
        super().__init__(spark, folder, INPUT_LOOKBACK, "predicted double", after)
        self.model = Forecaster.load(spark, model)
        if not isinstance(self.model, NextHourForecaster):
            raise ValueError(
                f"live scoring needs a next_hour model, but {model} holds a {self.model.name} model"
            )

    def _counts(self) -> Column:
        return col("ridership").isNotNull()

    def _finish(self, df: DataFrame) -> DataFrame:
        return self.model.score(df)

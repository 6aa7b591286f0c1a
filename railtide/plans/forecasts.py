"""Train forecasters and generate predictions, holding out the last 30 days as the test set."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hypot,
    lit,
    posexplode,
    stddev_pop,
)

from railtide.functions.calendar import HOLIDAYS, Holidays
from railtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, hours_interval
from railtide.functions.errors import error_metrics
from railtide.models import (
    BoostedForecaster,
    Forecaster,
    NextHourForecaster,
    NotEnoughData,
    SeasonalForecaster,
)
from railtide.models.boosted import FORECAST_FEATURES, TREES, rank_features
from railtide.models.trainer import ModelTrainer
from railtide.operators.features import build_features, build_future_hours
from railtide.operators.holdout import (
    TEST_DAYS,
    train_cutoff,
    label_split,
    get_max_timestamp,
    split_by_date,
)
from railtide.operators.holidays import holiday_periods_covering
from railtide.plans import inputs
from railtide.plans.evaluation import publish_accuracy, run_model_evaluation
from railtide.plans.features import (
    build_line_features,
    build_station_features,
    run_line_features,
)
from railtide.schemas import LINE_HOUR_KEYS, LINE_KEYS
from railtide.scratch import materialize, new_scratch_dir
from railtide.session import create_literal_df
from railtide.sources.loaders import build_line_series, load_holidays, load_line_data
from railtide.sources.metrics_files import save_metrics
from railtide.sources.tables import (
    read_parquet,
    read_table,
    get_table_path,
    write_table,
)

log = logging.getLogger(__name__)

# A line needs at least four weeks of training rows to be included in a backtest fold.
MIN_BACKTEST_ROWS = 4 * HOURS_PER_WEEK

# The observed holiday calendar, extended with the projected Eid dates for the outlook year.
OUTLOOK_YEAR = 2026
OUTLOOK_HOLIDAYS: Holidays = {
    **HOLIDAYS,
    "eid_fitr": [*HOLIDAYS["eid_fitr"], ("2026-03-20", "2026-03-22")],
    "eid_adha": [*HOLIDAYS["eid_adha"], ("2026-05-27", "2026-05-31")],
}


def run_model_comparison(
    spark: SparkSession,
    source: str,
    output: str,
    test_days: int = TEST_DAYS,
    seq_length: int = HOURS_PER_WEEK,
    trees: int = TREES,
    partitions: int | None = None,
    calendar: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Train and rank all forecasters on line data; write ``features``, ``models``, ``predictions`` and ``metrics``.

    Per-line and per-period metrics are written to ``accuracy``. ``partitions`` sets the number of training partitions
    for the boosted model. The seasonal model uses the holidays in the JSON file ``calendar``, if provided.
    """
    holidays = load_holidays(spark, calendar)
    features_df = run_line_features(
        spark, source, f"{output}/features", file_format=file_format
    )
    trainer = ModelTrainer(spark, f"{output}/models")
    ranking = trainer.compare_models(
        *split_by_date(features_df, test_days),
        None,
        seq_length,
        trees,
        partitions,
        holidays,
    )
    for name in trainer.models:
        trainer.save_model(name)
    predictions = write_table(
        trainer.all_predictions(), f"{output}/predictions", partition_by=["model"]
    )
    save_metrics(ranking, f"{output}/metrics")
    publish_accuracy(predictions, f"{output}/accuracy")
    return ranking


def run_holiday_outlook(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    calendar: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Forecast each line's demand on the holidays of ``year``, including the effect of each holiday.

    The JSON file ``calendar`` maps each holiday's name to a month-day, or to a list of [first date, last date].
    If it is omitted, public holidays are computed for all required years.
    """
    counts = load_line_data(spark, source, file_format)
    holidays = (
        load_holidays(spark, calendar)
        if calendar
        else holiday_periods_covering(counts, including=year)
    )
    return write_table(
        SeasonalForecaster.fit(counts, LINE_KEYS, holidays=holidays).holiday_outlook(
            year
        ),
        output,
    )


def run_live_model_training(
    spark: SparkSession, source: str, model: str, file_format: str | None = None
) -> None:
    """Train the model for live scoring on all of the line data, and save it."""
    NextHourForecaster.fit(load_line_data(spark, source, file_format), LINE_KEYS).save(
        spark, model
    )


def run_scoring(
    spark: SparkSession, model: str, features: str, output: str
) -> DataFrame:
    """Score a Parquet feature table with a saved model, without retraining, and write it with the predictions."""
    return write_table(
        Forecaster.load(spark, model).predict(
            read_parquet(spark, features, "feature table")
        ),
        output,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seasonal, boosted and sequence forecasters by holdout error on the line feed."""
    return run_model_comparison(
        spark,
        get_table_path(data_dir, "line_hours"),
        new_scratch_dir(spark, "comparison"),
    )


def evaluate_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three line forecasters against a previous-day baseline: overall, per line and per period."""
    comparison_dir = new_scratch_dir(spark, "comparison")
    run_model_comparison(spark, get_table_path(data_dir, "line_hours"), comparison_dir)
    return run_model_evaluation(
        spark, comparison_dir, new_scratch_dir(spark, "evaluation")
    )


def forecast_seasonal(
    spark: SparkSession, data_dir: str, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Forecast each line's holdout period from its trend, seasonality and holidays."""
    trainer = ModelTrainer(spark)
    trainer.train_seasonal(
        *split_by_date(inputs.line_counts(spark, data_dir)), holidays
    )
    return trainer.predictions["seasonal"]


def forecast_next_month(
    spark: SparkSession, data_dir: str, days: int = 30, holidays: Holidays | None = None
) -> DataFrame:
    """Forecast ``days`` days past the end of each line's data with a seasonal model fitted on its full history.

    If ``holidays`` is omitted, public holidays are computed for all required years.
    """
    counts = inputs.line_counts(spark, data_dir)
    holidays = (
        holiday_periods_covering(counts, days // 365 + 1)
        if holidays is None
        else holidays
    )
    future_hours = build_future_hours(counts, LINE_KEYS, days).select(
        *LINE_HOUR_KEYS, "step"
    )
    return SeasonalForecaster.fit(counts, LINE_KEYS, holidays=holidays).predict(
        future_hours
    )


def forecast_holiday_demand(
    spark: SparkSession,
    data_dir: str,
    year: int = OUTLOOK_YEAR,
    holidays: Holidays = OUTLOOK_HOLIDAYS,
) -> DataFrame:
    """Forecast each line's demand and the holiday effect for every holiday hour of a future year."""
    model = SeasonalForecaster.fit(
        inputs.line_counts(spark, data_dir), LINE_KEYS, holidays=holidays
    )
    return model.holiday_outlook(year)


def forecast_sequence(
    spark: SparkSession, data_dir: str, seq_length: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forecast each holdout hour of a line from the preceding ``seq_length`` values."""
    trainer = ModelTrainer(spark)
    trainer.train_sequence(
        *split_by_date(inputs.line_counts(spark, data_dir)), seq_length
    )
    return trainer.predictions["sequence"]


def _train_boosted(
    table: DataFrame,
    features: Sequence[str] | None,
    trees: int,
    partitions: int | None = None,
) -> ModelTrainer:
    trainer = ModelTrainer(
        table.sparkSession, new_scratch_dir(table.sparkSession, "models")
    )
    trainer.train_boosted(*split_by_date(table), features, trees, partitions)
    return trainer


def forecast_boosted(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] | None = None,
    trees: int = TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Forecast each line's holdout period with boosted trees trained on the engineered features."""
    return _train_boosted(
        build_line_features(spark, data_dir), features, trees, partitions
    ).predictions["boosted"]


def forecast_boosted_past_only(
    spark: SparkSession,
    data_dir: str,
    trees: int = TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Forecast each line's holdout one step ahead with boosted trees, using features that exclude the current hour."""
    reports = build_line_series(
        read_table(spark, data_dir, "line_hours"), keep_versions=True
    )
    features_df = materialize(
        build_features(reports, include_current=False, version="report_id"), "features"
    )
    return _train_boosted(features_df, None, trees, partitions).predictions["boosted"]


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Rank the boosted forecaster's features by their share of the total split gain."""
    train, _ = split_by_date(build_line_features(spark, data_dir))
    try:
        importances = BoostedForecaster.fit(
            train, trees=trees, partitions=partitions
        ).importances(spark)
    except NotEnoughData as exc:
        log.warning("No input has any importance: %s", exc)
        importances = dict.fromkeys(FORECAST_FEATURES, 0.0)
    return rank_features(spark, importances)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, trees: int = 10
) -> DataFrame:
    """Score the full line feature table with a small boosted model before and after a save/load round trip."""
    scratch_dir = new_scratch_dir(spark, "scoring")
    features_df = run_line_features(
        spark, get_table_path(data_dir, "line_hours"), f"{scratch_dir}/features"
    )
    max_ts = get_max_timestamp(features_df)
    split_df = label_split(features_df, latest=max_ts)
    output_columns = [*LINE_HOUR_KEYS, "split", "ridership"]
    trainer = _train_boosted(split_df, None, trees)
    model_path = trainer.save_model("boosted")
    if model_path is None:
        null_predictions = dict.fromkeys(
            ["predicted_before", "predicted"], lit(None).cast("double")
        )
        return split_df.select(*output_columns).withColumns(null_predictions).limit(0)
    scored_df = run_scoring(
        spark, model_path, f"{scratch_dir}/features", f"{scratch_dir}/scores"
    )
    # The scored rows keep their feature columns, so the in-memory model can add its predictions without a join.
    comparison_df = trainer.models["boosted"].predict(
        label_split(scored_df, latest=max_ts).withColumnRenamed("predicted", "after")
    )
    return comparison_df.select(
        *output_columns,
        col("predicted").alias("predicted_before"),
        col("after").alias("predicted"),
    )


def forecast_stations_boosted(
    spark: SparkSession,
    data_dir: str,
    trees: int = TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Forecast each station's holdout period with a single network-wide boosted model."""
    trainer = _train_boosted(
        build_station_features(spark, data_dir), None, trees, partitions
    )
    publish_accuracy(trainer.all_predictions(), new_scratch_dir(spark, "accuracy"))
    return trainer.predictions["boosted"]


def forecast_stations_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout period with a separate seasonal model per station."""
    counts = materialize(
        inputs.station_grid(spark, data_dir).filter(col("ridership").isNotNull()),
        "station-counts",
    )
    trainer = ModelTrainer(spark)
    trainer.train_seasonal(*split_by_date(counts))
    return trainer.predictions["seasonal"]


def forecast_day_ahead_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each line's first holdout day, using each prediction as input to the next step."""
    train, test = split_by_date(inputs.line_counts(spark, data_dir))
    try:
        return NextHourForecaster.fit(train, LINE_KEYS).predict_ahead(train, test)
    except NotEnoughData as exc:
        log.warning("Nothing to forecast: %s", exc)
        return create_literal_df(
            spark,
            [],
            "line string, ts timestamp_ntz, step int, ridership double, predicted double",
        )


def backtest_seasonal(
    spark: SparkSession, data_dir: str, folds: int = 3, test_days: int = TEST_DAYS
) -> DataFrame:
    """Backtest the seasonal forecaster per line at successively earlier cutoffs against a training-mean baseline.

    The fold is an additional series key, so all folds are fitted in a single pass.
    """
    counts = inputs.line_counts(spark, data_dir)
    max_ts = get_max_timestamp(counts)
    cutoffs = array(
        *[train_cutoff(max_ts, test_days * fold) for fold in range(1, folds + 1)]
    )
    with_folds = counts.select(
        "*", posexplode(cutoffs).alias("index", "cutoff")
    ).withColumn("fold", col("index") + 1)
    ts = col("ts")
    cutoff = col("cutoff")
    keys = ["fold", "line"]
    train = with_folds.filter(ts <= cutoff)
    test = with_folds.filter(
        (ts > cutoff) & (ts <= cutoff + hours_interval(test_days * HOURS_PER_DAY))
    )

    train_stats = train.groupBy(*keys).agg(
        count("*").alias("n_train"), avg("ridership").alias("train_mean")
    )
    grouped_predictions = (
        SeasonalForecaster.fit(train, keys).predict(test).groupBy(*keys)
    )
    metrics = grouped_predictions.agg(
        avg("ridership").alias("test_mean"),
        stddev_pop("ridership").alias("test_deviation"),
        *error_metrics(col("ridership"), col("predicted")),
    )
    baseline_rmse = hypot("test_deviation", col("test_mean") - col("train_mean")).alias(
        "baseline_rmse"
    )
    return metrics.join(
        train_stats.filter(col("n_train") >= MIN_BACKTEST_ROWS), keys
    ).select(
        *keys, "n_train", col("n").alias("n_test"), baseline_rmse, "rmse", "mae", "mape"
    )

"""Queries that fit a model to all tickers and apply it."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from barlytics.models import charts, direction, factor, ranges, regimes, shapes
from barlytics.operators.cleaning import valid_bars
from barlytics.paths import Location
from barlytics.plans.inputs import (
    load_clean_bars,
    load_clean_series,
    load_daily_closes,
    load_raw_bars,
    resolve_output_path,
)
from barlytics.scratch import stage
from barlytics.sources.tables import write_table

log = logging.getLogger(__name__)

# Start of the holdout period. Its forecasts come from models trained only on earlier data.
HOLDOUT_START = datetime(2021, 10, 1)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant common market factor and each ticker's loading on it."""
    return factor.market_factor(load_daily_closes(spark, data_dir))


def atr_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing weight that best predicts each ticker's next daily true range."""
    return ranges.fit_atr_smoothing(load_clean_bars(spark, data_dir))


def similar_chart_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each ticker's latest 20-day chart in other tickers."""
    return charts.find_similar_charts(load_daily_closes(spark, data_dir))


def next_bar_direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a classifier for whether the next bar closes higher; score the holdout set."""
    labelled_df = stage(
        direction.build_labelled_bars(load_clean_series(spark, data_dir))
    )
    train_df, holdout_df = direction.split_by_time(labelled_df, cutoff)
    model_path = resolve_output_path(spark, output_dir, "direction_model")
    Location(spark, model_path).write_once(
        lambda tmp_path: direction.fit(train_df).save(tmp_path)
    )
    scored_df = direction.score(holdout_df, LogisticRegressionModel.load(model_path))
    losses_df = direction.evaluate(scored_df, train_df)
    report_df = write_table(
        losses_df, resolve_output_path(spark, output_dir, "direction_losses")
    )
    log.info("next-bar direction on held-out bars: %s", report_df.first().asDict())
    return scored_df.select("ticker", "ts", "went_up", "up_probability")


def range_forecast_walk_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Forecast each daily range with a model refitted monthly, and write each month's error."""
    forecasts_df = ranges.walk_forward_forecasts(
        load_clean_bars(spark, data_dir), cutoff.date()
    )
    write_table(
        ranges.monthly_errors(forecasts_df),
        resolve_output_path(spark, output_dir, "range_errors"),
    )
    return forecasts_df


def candle_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each bar to one of eight candle shape clusters; write their centroids and sizes."""
    shapes_df = stage(shapes.candle_shapes(valid_bars(load_raw_bars(spark, data_dir))))
    centroids = shapes.fit_centroids(shapes_df)
    assignments_df = shapes.assign_clusters(shapes_df, centroids)
    clusters_df = shapes.describe_clusters(assignments_df, centroids)
    write_table(clusters_df, resolve_output_path(spark, output_dir, "shape_centres"))
    return assignments_df


def hidden_market_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write a calm/trending/turbulent regime model; return probabilities per ticker-day."""
    sequences_df = stage(
        regimes.build_observation_sequences(load_clean_bars(spark, data_dir))
    )
    model = regimes.fit(sequences_df)
    model_params_df = spark.createDataFrame(model.to_arrow())
    write_table(model_params_df, resolve_output_path(spark, output_dir, "regime_model"))
    return regimes.regime_probabilities(sequences_df, model)

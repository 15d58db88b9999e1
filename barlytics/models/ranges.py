"""Forecasts of a ticker's daily trading range."""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.recurrences import AverageTrueRange, Scan
from barlytics.operators import daily
from barlytics.operators.resample import daily_bars
from barlytics.scratch import stage
from barlytics.settings import ATR_PERIOD

WEEK, MONTH = 5, 20
# Added to a range before taking its logarithm, to avoid log(0) on flat days.
RANGE_FLOOR = 0.001
# Ridge penalty. With few examples, it shrinks the forecast toward the trailing monthly mean.
L2_PENALTY = 5.0


def walk_forward_forecasts(bars: DataFrame, start: date) -> DataFrame:
    """Forecast each ticker's daily range, as a fraction of close, for every date from ``start``.

    Uses Corsi's (2009) heterogeneous autoregressive (HAR) model on daily, weekly and monthly log
    ranges, refitted each month on an expanding window of all earlier examples. The normal
    equations are additive across months, so all fits share a single pass over the examples.
    """
    examples = stage(_build_training_examples(bars))
    month_level = F.col("month_level")
    features = [
        F.lit(1.0),
        month_level,
        F.col("week_level") - month_level,
        F.col("day_level") - month_level,
    ]
    weights = _fit_monthly_weights(
        examples, features, _log_range("day_range") - month_level
    )

    log_forecast = month_level + sum(
        F.col("weights")[index] * value for index, value in enumerate(features)
    )
    forecast = F.when(log_forecast.isNull(), F.col("previous_range")).otherwise(
        F.greatest(F.exp(F.least(log_forecast, F.lit(700.0))) - RANGE_FLOOR, F.lit(0.0))
    )
    return (
        examples.where(F.col("trade_date") >= start)
        .join(weights, "model_month", "left")
        .withColumn("forecast", forecast)
        .select(
            "ticker",
            "trade_date",
            "model_month",
            "day_range",
            "previous_range",
            "forecast",
        )
    )


def monthly_errors(forecasts: DataFrame) -> DataFrame:
    """Compute monthly mean absolute error for the forecast and a naive previous-range baseline."""
    actual = F.col("day_range")
    return forecasts.groupBy("model_month").agg(
        F.count("*").alias("example_count"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("previous_range") - actual)).alias("baseline_error"),
    )


def fit_atr_smoothing(bars: DataFrame, min_days: int = 30) -> DataFrame:
    """Find each ticker's smoothing weight in [0.01, 1] that best predicts its next true range.

    The loss is the mean squared error on daily bars; ``default_loss`` uses the standard 1/14.
    The loss can have several local minima, so this runs a fine grid search and then refines it.
    """

    def grid_search(ticker_days: pa.Table) -> pa.Table:
        ranges, _ = Scan([AverageTrueRange()]).advance(
            None, ticker_days.sort_by("trade_date")
        )
        low, high = 0.01, 1.0
        for _ in range(2):
            weights = np.geomspace(low, high, 256)
            *losses, default_loss = _smoothing_losses(
                ranges["true_range"], np.append(weights, 1 / ATR_PERIOD)
            )
            best_idx = int(np.argmin(losses))
            low = weights[max(best_idx - 1, 0)]
            high = weights[min(best_idx + 1, len(weights) - 1)]
        result = {
            "weight": [weights[best_idx]],
            "best_loss": [losses[best_idx]],
            "default_loss": [default_loss],
        }
        return pa.table(
            {
                "ticker": ticker_days["ticker"][:1],
                "day_count": [ticker_days.num_rows],
                **result,
            }
        )

    schema = "ticker string, day_count bigint, weight double, best_loss double, default_loss double"
    daily_df = daily.positive_close_daily_bars(bars).select(
        "ticker", "trade_date", "high", "low", "close"
    )
    return (
        daily_df.groupBy("ticker")
        .applyInArrow(grid_search, schema)
        .where(F.col("day_count") >= min_days)
    )


def _smoothing_losses(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead mean squared error of exponential smoothing for each weight."""
    forecast = np.full(len(weights), values[0])
    total = np.zeros(len(weights))
    for value in values[1:]:
        error = value - forecast
        total += error**2
        forecast += weights * error
    return total / max(len(values) - 1, 1)


def _log_range(name: str) -> Column:
    return F.log(F.col(name) + RANGE_FLOOR)


def _build_training_examples(bars: DataFrame) -> DataFrame:
    """Build one example per ticker and date with a month of history, using only lagged features."""
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    daily_df = daily_bars(bars.where((low > 0) & (close > 0) & (high >= low)))

    def trailing_mean(length: int) -> Column:
        return F.avg(_log_range("day_range")).over(
            daily.ticker_date_window().rowsBetween(-length, -1)
        )

    return (
        daily_df.select(
            "ticker", "trade_date", ((high - low) / close).alias("day_range")
        )
        .withColumns(
            {
                "day_no": F.row_number().over(daily.ticker_date_window()),
                "model_month": F.trunc("trade_date", "month"),
                "previous_range": F.lag("day_range").over(daily.ticker_date_window()),
                "day_level": trailing_mean(1),
                "week_level": trailing_mean(WEEK),
                "month_level": trailing_mean(MONTH),
            }
        )
        .where(F.col("day_no") > MONTH)
    )


def _fit_monthly_weights(
    examples: DataFrame, features: list[Column], target: Column
) -> DataFrame:
    """Fit ridge regression ``weights`` for each month after the first, on all earlier months."""
    sums = F.array(
        *(F.sum(x * y) for x, y in product(features, [*features, target]))
    ).alias("sums")
    monthly_sums = (
        examples.groupBy("model_month").agg(sums).toArrow().sort_by("model_month")
    )
    n_features = len(features)
    cumulative = np.reshape(
        monthly_sums["sums"].to_pylist(), (-1, n_features, n_features + 1)
    ).cumsum(axis=0)[:-1]
    solution = np.linalg.solve(
        cumulative[..., :n_features] + L2_PENALTY * np.eye(n_features),
        cumulative[..., n_features:],
    )
    weights = pa.array(solution[..., 0].tolist(), pa.list_(pa.float64()))
    table = pa.table(
        {"model_month": monthly_sums["model_month"][1:], "weights": weights}
    )
    return examples.sparkSession.createDataFrame(table)

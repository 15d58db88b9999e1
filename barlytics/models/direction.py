"""Predict whether a ticker's next bar closes higher, using logistic regression.

Features are discretized into a few fixed bins, so the training data aggregates losslessly to
integer counts per bin combination. Training takes one pass over the data and is deterministic.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.clock import in_regular_hours, timestamp_ntz_literal
from barlytics.functions.recurrences import AverageTrueRange, Ema
from barlytics.functions.values import count_true
from barlytics.operators.series import Bars, Series
from barlytics.scratch import stage
from barlytics.settings import PRICES

log = logging.getLogger(__name__)

# Bin edges for each feature. Null values go into an additional bin.
BIN_EDGES = {
    "body_in_atrs": (-1.0, -0.4, -1e-9, 1e-9, 0.4, 1.0),
    "close_in_range": (0.2, 0.4, 0.6, 0.8),
    "stretch_in_atrs": (-1.0, -0.3, 0.3, 1.0),
    "atr_to_close": (0.0005, 0.001, 0.002, 0.004),
    "atr_size": (0.02, 0.05, 0.1, 0.3),
    "regular_hours": (0.5,),
}
# L2 penalty on the summed loss. Shrinks the weights of sparsely populated bins toward zero.
L2_PENALTY = 30.0
MAX_LOG_ODDS = 15.0


def build_labelled_bars(bars: Bars) -> DataFrame:
    """Return binned features, ``next_ts`` and the ``went_up`` label for bars with a next bar."""
    close = F.col("close")
    low = F.col("low")
    atr = F.col("atr")
    features = {
        "body_in_atrs": F.try_divide(close - F.col("open"), atr),
        "close_in_range": F.try_divide(close - low, F.col("high") - low),
        "stretch_in_atrs": F.try_divide(close - F.col("ema_8"), atr),
        "atr_to_close": F.try_divide(atr, close),
        "atr_size": atr,
        "regular_hours": in_regular_hours(F.col("ts")).cast("int"),
    }

    def label_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_ts": F.lead("ts").over(window),
            "went_up": F.lead(close).over(window) > close,
        }

    def bin_index(name: str) -> Column:
        value = features[name]
        return count_true(
            [value.isNotNull(), *(value >= edge for edge in BIN_EDGES[name])]
        )

    return (
        Series.of(bars)
        .select(*PRICES)
        .with_windows(label_columns, after=1)
        .with_recurrences(Ema(8), AverageTrueRange())
        .where(F.col("next_ts").isNotNull())
        .select(
            "next_ts", "went_up", *(bin_index(name).alias(name) for name in BIN_EDGES)
        )
        .rows
    )


def split_by_time(labelled: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into training bars (label known before ``cutoff``) and test bars (at or after it)."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    return labelled.where(F.col("next_ts") < cutoff_ts), labelled.where(
        F.col("ts") >= cutoff_ts
    )


def fit(training: DataFrame, max_steps: int = 100) -> LogisticRegressionModel:
    """Fit one weight per bin. With no training data, the model predicts 0.5."""
    # Add one all-zero example per label to keep the fit finite on single-class or empty data.
    prior = training.sparkSession.range(2).select(
        F.col("id").cast("boolean").alias("went_up")
    )
    counts = stage(
        training.unionByName(prior, allowMissingColumns=True)
        .groupBy("went_up", *BIN_EDGES)
        .count()
    )
    one_hot = F.array(
        *(
            F.col(name).eqNullSafe(index).cast("double")
            for name, index in _list_feature_bins()
        )
    )
    features = array_to_vector(one_hot).alias("features")
    # At most a few hundred thousand rows; one sorted partition makes summation order deterministic.
    examples = (
        counts.coalesce(1)
        .sortWithinPartitions(*counts.columns)
        .select(F.col("went_up").cast("double"), "count", features)
    )
    model = LogisticRegression(
        labelCol="went_up",
        weightCol="count",
        regParam=L2_PENALTY / counts.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=max_steps,
        tol=1e-5,
    ).fit(examples)
    if model.summary.totalIterations >= max_steps:
        log.warning("the direction model has not converged in %d steps", max_steps)
    return model


def score(labelled: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``up_probability``, strictly between 0 and 1, by looking up each bin's weight."""
    weights = {name: [] for name in BIN_EDGES}
    for (name, _), weight in zip(
        _list_feature_bins(), model.coefficients.toArray().tolist(), strict=True
    ):
        weights[name].append(weight)
    log_odds = (
        sum(F.get(F.lit(weights[name]), F.col(name)) for name in weights)
        + model.intercept
    )
    clipped = F.least(F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS))
    return labelled.withColumn("up_probability", 1 / (1 + F.exp(-clipped)))


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute mean log loss for the model and a baseline that predicts the training base rate."""
    base_rate = training.agg(F.avg(F.col("went_up").cast("double"))).first()[0]

    def log_loss(probability: Column) -> Column:
        return -F.avg(
            F.log(F.when(F.col("went_up"), probability).otherwise(1 - probability))
        )

    return scored.agg(
        F.count("*").alias("bar_count"),
        log_loss(F.col("up_probability")).alias("log_loss"),
        log_loss(F.lit(0.5 if base_rate is None else base_rate)).alias(
            "baseline_log_loss"
        ),
    )


def _list_feature_bins() -> list[tuple[str, int]]:
    return [
        (name, index)
        for name, edges in BIN_EDGES.items()
        for index in range(len(edges) + 2)
    ]

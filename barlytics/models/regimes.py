"""Classify days as calm, trending or turbulent with one hidden Markov model for all tickers.

The model has Gaussian emissions and is fitted by the Baum-Welch algorithm (Rabiner, 1989).
Each iteration is one Spark job, whose tasks reduce their tickers to a few dozen sufficient
statistics.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.recurrences import AverageTrueRange, ema_recurrences
from barlytics.operators import daily

log = logging.getLogger(__name__)

REGIMES = ("calm", "trending", "turbulent")
OBSERVATIONS = ("range", "move", "trend")
TICKERS_PER_BATCH = 256
MIN_VARIANCE = 0.02
# Added to ranges and absolute returns before taking logarithms, to avoid log(0) on flat days.
MOVE_FLOOR = 0.001


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters.

    Rows are ordered by :data:`REGIMES`, and mean and variance columns by :data:`OBSERVATIONS`.
    """

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def to_arrow(self) -> pa.Table:
        """Return one row per regime with its start, emission and transition parameters."""
        columns = {"regime": REGIMES, "start_probability": self.start}
        columns |= {
            f"mean_{name}": self.means[:, i] for i, name in enumerate(OBSERVATIONS)
        }
        columns |= {
            f"variance_{name}": self.variances[:, i]
            for i, name in enumerate(OBSERVATIONS)
        }
        columns |= {
            f"to_{name}": self.transitions[:, i] for i, name in enumerate(REGIMES)
        }
        return pa.table(columns)


INITIAL_MODEL = RegimeModel(
    start=np.full(3, 1 / 3),
    transitions=0.85 * np.eye(3) + 0.05,
    means=np.array([[-0.5, -0.3, -0.5], [-0.1, 0.0, 1.0], [0.9, 0.5, -0.3]]),
    variances=np.full((3, 3), 0.7),
)


def build_observation_sequences(bars: DataFrame) -> DataFrame:
    """Return each ticker's ``dates`` and flattened ``observations`` (null during warm-up).

    The daily features are true range, absolute return and the spread between the 8-day and 21-day
    EMAs in ATRs. Each is standardized per ticker, so regimes are relative to that ticker's history.
    """
    daily_df = daily.with_daily_return(daily.positive_close_daily_bars(bars)).drop(
        "open", "volume"
    )
    indicators = (
        daily.daily_series(daily_df)
        .with_recurrences(*ema_recurrences([8, 21]), AverageTrueRange())
        .rows
    )
    observations = (
        F.log(F.abs(F.col("true_range") / F.col("close")) + MOVE_FLOOR),
        F.log(F.abs("daily_return") + MOVE_FLOOR),
        F.log1p(F.abs(F.try_divide(F.col("ema_8") - F.col("ema_21"), F.col("atr")))),
    )

    def standardize(value: Column) -> Column:
        window = Window.partitionBy("ticker")
        return F.try_divide(
            value - F.avg(value).over(window), F.stddev_pop(value).over(window)
        )

    day = F.struct("trade_date", F.array(*map(standardize, observations)).alias("seen"))
    return (
        indicators.select("ticker", day.alias("day"))
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .select("ticker", F.col("days.trade_date"), F.flatten("days.seen"))
        .toDF("ticker", "dates", "observations")
    )


def fit(
    sequences: DataFrame, max_steps: int = 30, tolerance: float = 1e-3
) -> RegimeModel:
    """Run Baum-Welch until the log likelihood per day improves by less than ``tolerance``."""
    model = INITIAL_MODEL
    best_log_likelihood = -np.inf
    for _ in range(max_steps):
        stats = _expectation_step(sequences, model)
        if not stats:
            break
        model = _maximization_step(stats)
        log_likelihood = stats["log_likelihood"][0] / stats["days"][0]
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    else:
        log.warning("the regime model has not converged in %d steps", max_steps)
    return _sort_states_by_regime(model)


def regime_probabilities(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Return posterior regime probabilities and the most likely ``regime`` per ticker and day.

    The probabilities use the ticker's full history, including later days. They have look-ahead
    bias and must not be used as a trading signal.
    """
    prob_cols = [f"{regime}_probability" for regime in REGIMES]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, observations, mask in _pad_batches(batches):
            posteriors, _, _ = _forward_backward(model, observations, mask)
            keys = [chunk["ticker"].take(np.nonzero(mask)[0]), chunk["dates"].flatten()]
            yield pa.record_batch(
                [*keys, *posteriors[mask].T], ["ticker", "trade_date", *prob_cols]
            )

    schema = ", ".join(
        ["ticker string, trade_date date", *(f"{name} double" for name in prob_cols)]
    )
    argmax_position = F.array_position(
        F.array(*prob_cols), F.greatest(*prob_cols)
    ).cast("int")
    regime = F.element_at(F.lit(list(REGIMES)), argmax_position).alias("regime")
    return sequences.mapInArrow(decode, schema).select(
        "ticker", "trade_date", regime, *prob_cols
    )


def _expectation_step(
    sequences: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    """Compute the sufficient statistics over all tickers, each as a flat array."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, observations, mask in _pad_batches(batches):
            posteriors, transition_counts, log_likelihood = _forward_backward(
                model, observations, mask
            )
            weights = posteriors[mask].T
            values = observations[mask]
            batch_stats = {
                "days": mask.sum(),
                "log_likelihood": log_likelihood,
                "start": posteriors[:, 0].sum(axis=0),
                "moves": transition_counts,
                "weight": weights @ ~np.isnan(values),
                "total": weights @ np.nan_to_num(values),
                "square": weights @ np.nan_to_num(values) ** 2,
            }
            cells = [np.ravel(value).astype(float) for value in batch_stats.values()]
            yield pa.record_batch({"name": list(batch_stats), "cells": cells})

    totals = (
        sequences.mapInArrow(accumulate, "name string, cells array<double>")
        .select("name", F.posexplode("cells"))
        .groupBy("name", "pos")
        .sum("col")
        .collect()
    )
    stats: dict[str, list[float]] = {}
    for name, _, total in sorted(totals):
        stats.setdefault(name, []).append(total)
    return {name: np.array(cells) for name, cells in stats.items()}


def _maximization_step(stats: dict[str, np.ndarray]) -> RegimeModel:
    """Re-estimate the parameters. Add-one smoothing keeps probabilities and variances positive."""
    transition_counts, weight, weighted_sum, weighted_sq_sum = (
        stats[name].reshape(len(REGIMES), -1)
        for name in ("moves", "weight", "total", "square")
    )
    means = weighted_sum / (weight + 1)
    return RegimeModel(
        start=(stats["start"] + 1) / (stats["start"] + 1).sum(),
        transitions=(transition_counts + 1)
        / (transition_counts + 1).sum(axis=1, keepdims=True),
        means=means,
        variances=np.maximum(
            (weighted_sq_sum + 1) / (weight + 1) - means**2, MIN_VARIANCE
        ),
    )


def _sort_states_by_regime(model: RegimeModel) -> RegimeModel:
    """Reorder the states to match :data:`REGIMES`.

    The state with the highest mean range is turbulent. Of the other two, the one with the higher
    mean trend is trending.
    """
    *other_states, turbulent = np.argsort(model.means[:, OBSERVATIONS.index("range")])
    order = [
        *sorted(other_states, key=model.means[:, OBSERVATIONS.index("trend")].item),
        turbulent,
    ]
    transitions = model.transitions[np.ix_(order, order)]
    return RegimeModel(
        model.start[order], transitions, model.means[order], model.variances[order]
    )


def _pad_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk with a NaN-padded (tickers, days, features) array and a valid-day mask."""
    for batch in batches:
        for start in range(0, batch.num_rows, TICKERS_PER_BATCH):
            chunk = batch.slice(start, TICKERS_PER_BATCH)
            lengths = chunk["dates"].value_lengths().to_numpy()
            mask = np.arange(lengths.max()) < lengths[:, None]
            observations = np.full((*mask.shape, len(OBSERVATIONS)), np.nan)
            observations[mask] = np.reshape(
                chunk["observations"].flatten(), (-1, len(OBSERVATIONS))
            )
            yield chunk, observations, mask


def _forward_backward(
    model: RegimeModel, observations: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return posteriors per ticker and day, expected transition counts and the log likelihood.

    Missing observations and padding do not contribute to the emission likelihood.
    """
    squared_z = (observations[:, :, None] - model.means) ** 2 / model.variances
    log_emission = -0.5 * np.nansum(
        squared_z + np.log(2 * np.pi * model.variances), axis=3
    )
    log_max = log_emission.max(axis=2, keepdims=True)
    emission = np.exp(log_emission - log_max)

    forward = np.empty_like(emission)
    backward = np.ones_like(emission)
    scale = np.empty_like(log_max)
    prior = model.start
    for day in range(emission.shape[1]):
        scale[:, day] = (prior * emission[:, day]).sum(axis=1, keepdims=True)
        forward[:, day] = prior * emission[:, day] / scale[:, day]
        prior = forward[:, day] @ model.transitions
    emission /= scale
    for day in range(emission.shape[1] - 1, 0, -1):
        backward[:, day - 1] = (
            emission[:, day] * backward[:, day]
        ) @ model.transitions.T

    has_next = mask[:, 1:]
    transition_counts = model.transitions * (
        forward[:, :-1][has_next].T @ (emission * backward)[:, 1:][has_next]
    )
    posteriors = forward * backward
    return (
        posteriors / posteriors.sum(axis=2, keepdims=True),
        transition_counts,
        (np.log(scale) + log_max).sum(),
    )

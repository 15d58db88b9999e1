"""Measure how well indicators rank tickers by forward return (the information coefficient).

A cross-section has one sample per ticker, regardless of that ticker's bar frequency. Samples are
shuffled once, in compressed blocks that hold all indicator and outcome columns. They are then
ranked locally in Arrow batches of complete cross-sections, so no sample is duplicated per indicator
or outcome.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlytics.functions import signals
from barlytics.functions.clock import to_micros
from barlytics.functions.recurrences import AverageTrueRange, ema_recurrences
from barlytics.functions.rolling import BalanceOfPower, CommodityChannelIndex
from barlytics.operators.resample import stack_timeframes
from barlytics.operators.series import Bars, Series
from barlytics.parcels import apply_in_buckets
from barlytics.settings import (
    BALANCE_OF_POWER_PERIOD,
    BASE_MINUTES,
    CCI_PERIOD,
    MACD_PERIODS,
    PRICES,
)

MIN_TICKERS = 10
CROSS_SECTION_KEY = ["timeframe", "ts"]
HORIZONS = (1, 5, 20)

_DEVIATION_PERIODS = (8, 21, 200)
# Values are rounded to millionths before ranking so that floating-point noise does not break ties.
_FIXED_POINT_SCALE = 10**6
# The longer timeframes together have about as many rows as the bars. Only used to size tasks.
_SAMPLES_PER_BAR = 2
_SAMPLES_PER_BATCH = 2**15

# Cross-section IDs and, for each result column, either a scalar or one value per ID.
_CrossSectionResults = tuple[np.ndarray, list]


def indicator_predictive_power(bars: Bars, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Compute the mean and stddev of :func:`cross_section_correlations` per timeframe and indicator."""
    samples, size = _build_samples(bars, {"outcome": 1})
    scores = cross_section_correlations(
        samples, list(_indicator_columns()), min_tickers, size=size
    )
    return _summarize_scores(scores, "timeframe", "indicator")


def indicator_decay(
    bars: Bars, horizons: Sequence[int] = HORIZONS, min_tickers: int = MIN_TICKERS
) -> DataFrame:
    """Compute :func:`indicator_predictive_power` for each forward-return ``horizon``, in bars.

    A signal that decays after one bar requires more turnover than one that persists for twenty.
    """
    if min(horizons) < 1:
        raise ValueError("a horizon is at least one bar")
    outcomes = {f"return_{horizon}": horizon for horizon in horizons}
    samples, size = _build_samples(bars, outcomes)
    scores = cross_section_correlations(
        samples, list(_indicator_columns()), min_tickers, horizons=outcomes, size=size
    )
    return _summarize_scores(scores, "timeframe", "indicator", "horizon")


def indicator_quantile_returns(
    bars: Bars, quantiles: int = 5, min_tickers: int = MIN_TICKERS
) -> DataFrame:
    """Average :func:`cross_section_quantile_returns` per timeframe, indicator and quantile.

    Rank correlation shows whether an indicator orders returns; this shows the size of the effect.
    """
    samples, size = _build_samples(bars, {"outcome": 1})
    return (
        cross_section_quantile_returns(
            samples, list(_indicator_columns()), quantiles, min_tickers, size
        )
        .groupBy("timeframe", "indicator", "quantile")
        .agg(
            *_count_aggregates(),
            *(F.avg(name).alias(name) for name in ("mean_return", "excess_return")),
        )
    )


def cross_section_correlations(
    samples: DataFrame,
    indicators: Sequence[str],
    min_tickers: int = MIN_TICKERS,
    keys: Sequence[str] = CROSS_SECTION_KEY,
    horizons: Mapping[str, int] | None = None,
    size: int = 0,
) -> DataFrame:
    """Compute each indicator's Spearman correlation with ``outcome``, grouped by ``keys``.

    Ties get their average rank, and nulls are ignored. A cross-section is omitted if it has fewer
    than ``min_tickers`` samples, or if its indicator values or outcomes are constant. To score
    several outcome columns instead, pass ``horizons``, which maps each one to its ``horizon`` in
    the output. Passing ``size``, the estimated number of samples, avoids a count job.
    """
    outcomes = horizons or {"outcome": 1}

    def compute_correlations(
        batch: pa.Table, section_ids: np.ndarray
    ) -> Iterator[_CrossSectionResults]:
        dense_ranks = {
            name: _dense_ranks(batch[name], section_ids)
            for name in (*indicators, *outcomes)
        }
        is_valid = {name: batch[name].is_valid().to_numpy() for name in dense_ranks}
        for indicator, outcome in product(indicators, outcomes):
            both_valid = is_valid[indicator] & is_valid[outcome]
            valid_ids = section_ids[both_valid]
            x, y = (
                _centred_ranks(dense_ranks[name][both_valid], valid_ids)
                for name in (indicator, outcome)
            )
            counts = np.bincount(valid_ids)
            denominator = np.sqrt(
                np.bincount(valid_ids, x * x) * np.bincount(valid_ids, y * y)
            )
            eligible_ids = np.flatnonzero((counts >= min_tickers) & (denominator > 0))
            correlation = (
                np.bincount(valid_ids, x * y)[eligible_ids] / denominator[eligible_ids]
            )
            yield eligible_ids, [
                indicator,
                outcomes[outcome],
                counts[eligible_ids],
                correlation,
            ]

    schema = "indicator string, horizon int, case_count bigint, score double"
    scores = _map_cross_sections(
        samples,
        keys,
        [*indicators, *outcomes],
        min_tickers,
        compute_correlations,
        schema,
        size,
    )
    return scores if horizons else scores.drop("horizon")


def cross_section_quantile_returns(
    samples: DataFrame,
    indicators: Sequence[str],
    quantiles: int,
    min_tickers: int = MIN_TICKERS,
    size: int = 0,
) -> DataFrame:
    """Compute the mean ``outcome`` per ``timeframe, ts, indicator`` and indicator ``quantile``.

    ``mean_return`` is that mean, and ``excess_return`` subtracts the cross-section's mean from it.
    Quantile 1 has the lowest values. Tied values all go to the quantile of their average rank, so a
    quantile may be missing. Nulls are ignored, as are cross-sections that are too small or have
    constant indicator values. See :func:`cross_section_correlations` for ``size``.
    """
    if quantiles < 2:
        raise ValueError("a cross-section is cut into at least two quantiles")

    def compute_quantile_means(
        batch: pa.Table, section_ids: np.ndarray
    ) -> Iterator[_CrossSectionResults]:
        for indicator in indicators:
            is_valid = batch[indicator].is_valid().to_numpy()
            valid_ids, outcome = (
                section_ids[is_valid],
                batch["outcome"].to_numpy()[is_valid],
            )
            rank = _centred_ranks(
                _dense_ranks(batch[indicator], section_ids)[is_valid], valid_ids
            )
            section_size = np.bincount(valid_ids)[valid_ids]
            excess = outcome - np.bincount(valid_ids, outcome)[valid_ids] / section_size
            is_eligible = (section_size >= min_tickers) & (
                np.bincount(valid_ids, rank != 0)[valid_ids] > 0
            )
            bin_ids = valid_ids * quantiles + (
                (rank + section_size / 2) * quantiles / section_size
            ).astype(int)
            bins, counts = np.unique(bin_ids[is_eligible], return_counts=True)
            returns = (
                np.bincount(bin_ids, values)[bins] / counts
                for values in (outcome, excess)
            )
            yield bins // quantiles, [indicator, bins % quantiles + 1, counts, *returns]

    schema = (
        "indicator string, quantile int, case_count bigint, "
        "mean_return double, excess_return double"
    )
    samples = samples.where(F.col("outcome").isNotNull())
    columns = [*indicators, "outcome"]
    return _map_cross_sections(
        samples,
        CROSS_SECTION_KEY,
        columns,
        min_tickers,
        compute_quantile_means,
        schema,
        size,
    )


def _indicator_columns() -> dict[str, Column]:
    """Build the indicators, normalizing MACD and ATR by close to compare across price levels."""
    return signals.ema_deviations(_DEVIATION_PERIODS) | {
        "cci": F.col("cci"),
        "bop": F.col("bop"),
        "macd": signals.macd_lines()["macd"] / F.col("close"),
        "atr": F.col("atr") / F.col("close"),
    }


def _build_samples(bars: Bars, outcomes: Mapping[str, int]) -> tuple[DataFrame, int]:
    """Return each bar's indicators and forward returns, along with an estimated row count.

    ``outcomes`` maps each return column to its horizon in bars. Both closes must be positive.
    """
    close = F.col("close")

    def forward_close_columns(window: WindowSpec) -> dict[str, Column]:
        positive_close = F.when(close > 0, close)
        return {
            name: F.lead(positive_close, horizon).over(window)
            for name, horizon in outcomes.items()
        }

    bars = Series.of(bars, ["ticker"])
    series = stack_timeframes(bars).select(*PRICES)
    scaled_indicators = (
        F.rint(value * _FIXED_POINT_SCALE).alias(name)
        for name, value in _indicator_columns().items()
    )
    moving_averages = (
        *ema_recurrences([*_DEVIATION_PERIODS, *MACD_PERIODS]),
        AverageTrueRange(),
    )
    rolling_indicators = CommodityChannelIndex(CCI_PERIOD), BalanceOfPower(
        BALANCE_OF_POWER_PERIOD
    )
    samples = (
        series.with_windows(forward_close_columns, after=max(outcomes.values()))
        .with_recurrences(*moving_averages, *rolling_indicators)
        .rows.where(close > 0)
        .select(
            *CROSS_SECTION_KEY,
            *((F.col(name) / close - 1).alias(name) for name in outcomes),
            *scaled_indicators,
        )
    )
    return samples, bars.row_count * _SAMPLES_PER_BAR


def _map_cross_sections(
    samples: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    min_tickers: int,
    func: Callable[[pa.Table, np.ndarray], Iterator[_CrossSectionResults]],
    schema: str,
    size: int,
) -> DataFrame:
    """Apply ``func`` to batches of the cross-sections that have at least ``min_tickers`` rows.

    ``func`` receives a batch and each row's cross-section ID. The cross-section's ``keys`` columns
    are prepended to its results.
    """
    output_schema = StructType(
        [*samples.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        results = [arrow_schema.empty_table()]
        for batch, is_first in _batch_cross_sections(bucket, keys, min_tickers):
            section_keys = batch.select(keys).filter(is_first)
            for section_ids, values in func(batch, is_first.cumsum() - 1):
                arrays = (
                    pa.array(v) if np.ndim(v) else pa.repeat(v, len(section_ids))
                    for v in values
                )
                results.append(
                    pa.table(
                        [*section_keys.take(section_ids).columns, *arrays],
                        schema=arrow_schema,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    samples, size = samples.select(*keys, *columns), size or samples.count()
    return apply_in_buckets(
        samples, size, _colocation_key(samples, keys), process_bucket, output_schema
    )


def _colocation_key(samples: DataFrame, keys: Sequence[str]) -> Sequence[str | Column]:
    """Return a shuffle key that co-locates cross-sections, keeping blocks full at any scale.

    Cross-sections share a key if they have the same date and the same offset within a base time
    slot. That is a few hundred per key at most, regardless of bar frequency.
    """
    if list(keys) != CROSS_SECTION_KEY or dict(samples.dtypes)["ts"] != "timestamp_ntz":
        return keys
    return [F.to_date("ts"), to_micros(F.col("ts")) % (BASE_MINUTES * 60 * 10**6)]


def _batch_cross_sections(
    table: pa.Table, keys: Sequence[str], min_size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of cross-sections with at least ``min_size`` rows, and a first-row mask."""
    section_ids = np.zeros(len(table), int)
    for name in keys:
        key_ranks = (
            pc.rank(table[name].combine_chunks(), tiebreaker="dense")
            .to_numpy()
            .astype(int)
        )
        section_ids = np.unique(
            section_ids * len(table) + key_ranks, return_inverse=True
        )[1]
    order = np.argsort(section_ids, kind="stable")
    order = order[np.bincount(section_ids)[section_ids[order]] >= min_size]
    section_ids = section_ids[order]
    starts = np.unique(np.searchsorted(section_ids, section_ids[::_SAMPLES_PER_BATCH]))
    for start, stop in pairwise([*starts, len(order)]):
        yield table.take(order[start:stop]), np.diff(
            section_ids[start:stop], prepend=-1
        ) != 0


def _dense_ranks(values: pa.ChunkedArray, section_ids: np.ndarray) -> np.ndarray:
    """Return each row's dense rank, ordered by cross-section and then by value."""
    _, value_ranks = np.unique(values.to_numpy(), return_inverse=True)
    return np.unique(section_ids * len(section_ids) + value_ranks, return_inverse=True)[
        1
    ]


def _centred_ranks(dense_ranks: np.ndarray, section_ids: np.ndarray) -> np.ndarray:
    """Return each row's rank, averaged over ties, minus the mean rank of its cross-section."""

    def midranks(group_ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(group_ids)
        return (counts.cumsum() - counts / 2)[group_ids]

    return midranks(dense_ranks) - midranks(section_ids)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("section_count"),
        F.sum("case_count").alias("case_count"),
    ]


def _summarize_scores(scores: DataFrame, *keys: str) -> DataFrame:
    score_stats = F.avg("score").alias("mean_score"), F.stddev_pop("score").alias(
        "stdev_score"
    )
    return scores.groupBy(*keys).agg(*_count_aggregates(), *score_stats)

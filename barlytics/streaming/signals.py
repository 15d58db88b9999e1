"""Append-only streaming indicators and alerts, computed as bars arrive.

See :mod:`barlytics.streaming.follow` for which messages are accepted as bars.
"""

from abc import abstractmethod
from math import nan

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlytics.functions.candles import PRICE_ACTION, Candle
from barlytics.functions.recurrences import (
    AverageTrueRange,
    ParabolicSar,
    LaggedOutput,
    Recurrence,
    Scan,
    ema_recurrences,
)
from barlytics.functions.signals import Squeeze, macd_lines, market_pulse, previous
from barlytics.operators.resample import ohlcv_aggregates
from barlytics.operators.series import Bars, Series
from barlytics.scratch import temporary_scratch
from barlytics.settings import BASKET, EMA_PERIODS, MACD_PERIODS, PRICES, PULSE_PERIODS
from barlytics.sources.store import AppendTable, KeyedTable
from barlytics.sources.tables import SCHEMAS
from barlytics.streaming.base import LiveJob, compact_periodically
from barlytics.streaming.follow import SEED_SCHEMA, STATE_SCHEMA, process_bar_updates


class StatefulBarJob(LiveJob):
    """A job that updates recurrences with each new bar and appends rows derived from them."""

    columns: str
    """DDL schema of the output columns that follow ``ticker`` and ``ts``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seeds = AppendTable(spark, self._path("seeds"), SEED_SCHEMA)
        self.states = KeyedTable(spark, self._path("states"), STATE_SCHEMA, ["ticker"])
        schema = f"ticker string, ts timestamp_ntz, {self.columns}"
        self.rows = AppendTable(spark, self._path("rows"), schema)

    def start_from(self, history: Bars) -> None:
        """Seed each ticker's state from historical bars. Must be called before the first run."""
        if self.seeds.last_batch() >= 0:
            return
        if (self.folder / "checkpoint").exists():
            raise RuntimeError(
                f"the job in {self.folder.path} has already run without a history"
            )
        self.seeds.append(
            self._starting_series(history).final_states(*self._recurrences())
        )

    def result(self) -> DataFrame:
        return self.rows.read()

    @abstractmethod
    def _recurrences(self) -> list[Recurrence]:
        """Return the recurrences whose state is maintained across bars."""

    @abstractmethod
    def _derive(self, bars: DataFrame) -> DataFrame:
        """Build the output rows from accepted bars and their recurrence outputs."""

    def _starting_series(self, history: Bars) -> Series:
        return Series.of(history, ["ticker"])

    def _writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.foreachBatch(self._follow)

    def _follow(self, messages_df: DataFrame, batch: int) -> None:
        """Process a micro-batch. State is committed last, so a retry starts from the same state."""
        if self.states.last_batch() < batch:
            saved_states_df = self.states.read().join(
                messages_df, "ticker", "left_semi"
            )
            with temporary_scratch(self.spark):
                prev_states_df = saved_states_df if batch else self.seeds.read()
                processed_df, new_states_df = process_bar_updates(
                    messages_df, self._recurrences(), prev_states_df
                )
                self._append(processed_df, batch)
                self.states.merge(new_states_df, batch)
        compact_periodically(batch, self.states)

    def _append(self, processed_df: DataFrame, batch: int) -> None:
        self.rows.append(
            self._derive(processed_df.where(F.col("refusal").isNull())), batch
        )
        compact_periodically(batch, self.rows)


class LiveIndicators(StatefulBarJob):
    """Compute EMAs, market pulse, MACD, ATR and SAR per bar. Rejected messages go to ``refused``."""

    columns = ", ".join(
        [
            "update_id bigint, close double",
            *(f"ema_{period} double" for period in EMA_PERIODS),
            "market_pulse boolean, macd double, atr double, sar double",
        ]
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['bar_updates']}, refusal string"
        self.refused = AppendTable(spark, self._path("refused"), schema)

    def _recurrences(self) -> list[Recurrence]:
        return [
            *ema_recurrences([*EMA_PERIODS, *MACD_PERIODS]),
            AverageTrueRange(),
            ParabolicSar(),
        ]

    def _derive(self, bars: DataFrame) -> DataFrame:
        return bars.withColumns({"market_pulse": market_pulse(), **macd_lines()})

    def _append(self, processed_df: DataFrame, batch: int) -> None:
        super()._append(processed_df, batch)
        self.refused.append(processed_df.where(F.col("refusal").isNotNull()), batch)
        compact_periodically(batch, self.refused)


class SqueezeAlerts(StatefulBarJob):
    """Emit an ``entered`` alert when a ticker's squeeze starts, and ``fired`` when it ends."""

    columns = "variant string, alert string, close double, sma_20 double, atr double"

    def _recurrences(self) -> list[Recurrence]:
        return Squeeze().recurrences()

    def _derive(self, bars: DataFrame) -> DataFrame:
        return (
            bars.select("*", Squeeze().states())
            .where(F.col("is_on") != F.col("was_on"))
            .withColumn("alert", F.when(F.col("is_on"), "entered").otherwise("fired"))
        )


class PatternAlerts(StatefulBarJob):
    """Emit an alert for each hammer or engulfing candlestick pattern."""

    columns = "pattern string, update_id bigint, close double"

    def _recurrences(self) -> list[Recurrence]:
        return [LaggedOutput(name) for name in PRICES]

    def _derive(self, bars: DataFrame) -> DataFrame:
        prev_candle = Candle(*map(previous, PRICES))
        candle = Candle(*map(F.col, PRICES))
        matches = F.array(
            *(
                F.when(pattern(prev_candle, candle), pattern.name)
                for pattern in PRICE_ACTION
            )
        )
        return bars.withColumn("pattern", F.explode(matches)).where(
            F.col("pattern").isNotNull()
        )


class BasketStatus(StatefulBarJob):
    """Compare each basket bar's open to the daily open, and add the prior day's closing pulse."""

    columns = "daily_open double, open_ge_daily_open boolean, prior_day_pulse boolean"

    def _recurrences(self) -> list[Recurrence]:
        return [_DailyContext()]

    def _starting_series(self, history: Bars) -> Series:
        """Aggregate history to daily bars, which produce the same state as the intraday bars."""
        bars = history.rows if isinstance(history, Series) else history
        daily_df = (
            _get_basket_bars_with_day(bars)
            .groupBy("ticker", "day")
            .agg(*ohlcv_aggregates(), F.max("ts").alias("ts"))
        )
        return Series.bounded(daily_df, ["ticker"])

    def _writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return super()._writer(_get_basket_bars_with_day(messages_df))

    def _derive(self, bars: DataFrame) -> DataFrame:
        flags: dict[str, Column] = {
            "open_ge_daily_open": F.col("open") >= F.col("daily_open"),
            "prior_day_pulse": market_pulse(),
        }
        return bars.withColumns(flags)


def _get_basket_bars_with_day(rows: DataFrame) -> DataFrame:
    basket_df = rows.where(F.col("ticker").isin(*BASKET))
    return basket_df.withColumn("day", F.unix_date(F.to_date("ts")))


class _DailyContext(Recurrence):
    """Compute each bar's daily open and the EMAs of previous days' closes."""

    inputs = ("day", "open", "close")

    def __init__(self):
        self.averages = Scan(ema_recurrences(PULSE_PERIODS))
        self.outputs = ("daily_open", *self.averages.outputs)
        # State layout: the latest bar's day and close, its outputs, then the EMA state.
        self.initial = (nan, nan, *(nan for _ in self.outputs), *self.averages.initial)

    def advance(self, state, days, opens, closes):
        last_bar, last_outputs, ema_state = np.split(state, [2, 2 + len(self.outputs)])
        is_new_day = days != np.append(last_bar[0], days[:-1])
        prior_day_closes = {"close": np.append(last_bar[1], closes[:-1])[is_new_day]}
        emas, ema_state[:] = self.averages.advance(ema_state, prior_day_closes)
        daily_outputs = np.column_stack([opens[is_new_day], *emas.values()])
        bar_outputs = np.vstack([last_outputs, daily_outputs])[is_new_day.cumsum()]
        last_bar[:], last_outputs[:] = (days[-1], closes[-1]), bar_outputs[-1]
        return list(bar_outputs.T)

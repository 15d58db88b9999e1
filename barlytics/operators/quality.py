"""Data quality checks and repairs for bars: invalid rows, gaps, empty slots and price outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import (
    SECONDS_PER_DAY,
    bucket_start,
    floor_seconds,
    from_seconds,
    day_start,
    to_seconds,
)
from barlytics.functions.values import any_of
from barlytics.operators.cleaning import is_valid_bar
from barlytics.operators.resample import resample
from barlytics.operators.series import Bars, Series
from barlytics.scratch import stage
from barlytics.settings import (
    BAR_VALUES,
    BASE_MINUTES,
    MARKET_CLOSE,
    MARKET_OPEN,
    PRICES,
)

SLOT_DURATION = timedelta(minutes=BASE_MINUTES)
SLOTS_PER_SESSION = (MARKET_CLOSE - MARKET_OPEN) // SLOT_DURATION


def quality_report(raw_bars: DataFrame) -> DataFrame:
    """Report, per ticker of the raw history, the rows cleaning drops and anomalies in the rest.

    A valid row is ``late`` if an earlier-loaded valid row of its ticker has a later timestamp. A
    timestamp is ``conflicting`` if its valid rows differ in any price or in volume.
    """
    load_ordered = Series.of(
        raw_bars.withColumn("sound", is_valid_bar()), ["ticker"], "bar_id"
    )
    valid_ts = F.when(F.col("sound"), F.col("ts"))
    # All invalid rows of a ticker are grouped together under a null timestamp.
    timestamp_stats = load_ordered.with_running_maxima(
        {"newest_ts": valid_ts}
    ).per_series(
        lambda df: df.groupBy("ticker", valid_ts.alias("kept_ts")).agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("sound") & (F.col("ts") < F.col("newest_ts"))).alias(
                "late"
            ),
            any_of(F.min(name) != F.max(name) for name in BAR_VALUES).alias(
                "conflicting"
            ),
            *(F.max_by(name, "bar_id").alias(name) for name in BAR_VALUES),
        )
    )

    ts = F.col("kept_ts")
    low = F.col("low")
    high = F.col("high")
    is_valid = ts.isNotNull()
    is_in_range = F.col("open").between(low, high) & F.col("close").between(low, high)
    is_implausible = (low <= 0) | (F.col("volume") < 0) | ~is_in_range
    return timestamp_stats.groupBy("ticker").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("rows"))).alias("broken_rows"),
        F.sum(F.when(is_valid, F.col("rows") - 1).otherwise(0)).alias(
            "superseded_rows"
        ),
        F.count_if(is_valid & F.col("conflicting")).alias("conflicting_times"),
        F.sum("late").alias("late_rows"),
        F.count(ts).alias("kept_bars"),
        F.count_if(ts != bucket_start(ts, BASE_MINUTES)).alias("off_grid_bars"),
        F.count_if(is_valid & is_implausible).alias("implausible_bars"),
        F.count_if(is_valid & (high == low)).alias("flat_bars"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of regular-session slots, between two bars of a ticker, where only others traded.

    Nights, holidays and slots in which no ticker traded neither start nor end a gap. Duplicates do
    not affect the result, so ``bars`` must be valid but need not be deduplicated.
    """
    ticker_slots = stage(
        bars.select("ticker", to_seconds(F.col("ts")).alias("second"))
        .select("ticker", floor_seconds(F.col("second"), BASE_MINUTES).alias("slot"))
        .where(_session_slot(F.col("second")).between(0, SLOTS_PER_SESSION - 1))
        .distinct()
    )
    market_slots = stage(_number_slots(ticker_slots.select("slot").distinct()))
    # The window partition is bounded: at most 78 rows per ticker per day, whatever the bar density.
    prev_slot_no = F.lag("slot_no").over(
        Window.partitionBy("ticker").orderBy("slot_no")
    )
    gaps = (
        ticker_slots.join(market_slots, "slot")
        .select(
            "ticker",
            (prev_slot_no + 1).alias("from_no"),
            (F.col("slot_no") - 1).alias("to_no"),
        )
        .where(F.col("from_no") <= F.col("to_no"))
    )
    return (
        gaps.join(market_slots.toDF("gap_start", "from_no", "from_date_no"), "from_no")
        .join(market_slots.toDF("gap_end", "to_no", "to_date_no"), "to_no")
        .select(
            "ticker",
            from_seconds(F.col("gap_start")).alias("gap_start"),
            from_seconds(F.col("gap_end")).alias("gap_end"),
            (F.col("to_no") - F.col("from_no") + 1).alias("missed_slots"),
            (F.col("to_date_no") - F.col("from_date_no") + 1).alias("dates_touched"),
        )
    )


def fill_session_grid(bars: DataFrame) -> DataFrame:
    """Return a row for every regular-session slot of each date on which a ticker has a bar.

    An empty slot is forward-filled with the ticker's last close, from any hour or date, gets volume
    0 and is marked ``is_filled``. Slots before a ticker's first bar are omitted.
    """
    # The window partition is bounded: at most 288 rows per ticker per day, whatever the bar density.
    window = Window.partitionBy("ticker").orderBy("ts")
    day, slot = F.col("day"), F.col("slot")
    # Each non-empty slot generates the empty slots before it on the same day. The last one of a day
    # also generates those up to the end of the session.
    first_slot = F.when(F.lag(day).over(window) == day, F.lag(slot).over(window) + 1)
    last_slot = F.when(F.lead(day).over(window) == day, slot)
    slot_ranges = (
        resample(bars, BASE_MINUTES)
        .withColumns(
            {
                "day": day_start(F.col("ts")),
                "slot": _session_slot(to_seconds(F.col("ts"))),
            }
        )
        .withColumns(
            {
                "first": F.greatest(first_slot, F.lit(0)),
                "last": F.least(last_slot, F.lit(SLOTS_PER_SESSION - 1)),
                "previous_close": F.lag("close").over(window),
            }
        )
        .where(F.col("first") <= F.col("last"))
    )

    grid_slot = F.col("grid_slot")
    is_filled = grid_slot != slot
    fill_price = F.when(grid_slot < slot, F.col("previous_close")).otherwise(
        F.col("close")
    )
    return (
        slot_ranges.withColumn("grid_slot", F.explode(F.sequence("first", "last")))
        .where(fill_price.isNotNull())
        .select(
            "ticker",
            (day + F.lit(MARKET_OPEN) + F.lit(SLOT_DURATION) * grid_slot).alias("ts"),
            *(
                F.when(is_filled, fill_price).otherwise(F.col(name)).alias(name)
                for name in PRICES
            ),
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )


def bad_prints(
    bars: Bars, half_window: int = 10, mad_threshold: float = 10, min_move: float = 0.03
) -> DataFrame:
    """Find outlier closes with a Hampel filter over each bar and ``half_window`` bars on each side.

    A close is an outlier if it differs from the window median by more than ``mad_threshold`` median
    absolute deviations, and by more than the fraction ``min_move`` of the median.
    """
    offsets = {
        f"_near_{index}": index - half_window for index in range(2 * half_window + 1)
    }
    closes = [F.col(name) for name in offsets]
    series = Series.of(bars).select("close")
    windowed = series.with_windows(
        lambda window: {
            name: F.lead("close", n).over(window) for name, n in offsets.items()
        },
        before=half_window,
        after=half_window,
    )
    # The median lies within the window's range, so a narrow range excludes a bar without sorting.
    min_close = F.least(*closes)
    max_close = F.greatest(*closes)
    is_candidate = max_close - min_close > min_move * F.greatest(min_close, -max_close)
    median = F.col("sorted")[half_window]
    mad = F.sort_array(F.transform("sorted", lambda close: F.abs(close - median)))[
        half_window
    ]
    deviation = F.abs(F.col("close") - median)
    return (
        windowed.rows.where(
            closes[0].isNotNull() & closes[-1].isNotNull() & is_candidate
        )
        # The explode blocks predicate pushdown, so each window is sorted only once.
        .withColumn("sorted", F.explode(F.array(F.sort_array(F.array(*closes)))))
        .where(
            (deviation > min_move * F.abs(median)) & (deviation > mad_threshold * mad)
        )
        .select(
            *series.rows.columns, median.alias("local_median"), mad.alias("local_mad")
        )
    )


def _session_slot(seconds: Column) -> Column:
    """Return the slot index from that day's open: negative pre-market, 78 or more after hours."""
    return F.floor(
        (seconds % SECONDS_PER_DAY - MARKET_OPEN.seconds) / SLOT_DURATION.seconds
    )


def _number_slots(slots: DataFrame) -> DataFrame:
    """Number distinct slots and their dates in time order, returning ``slot, slot_no, date_no``."""
    date_window = Window.partitionBy(F.floor(F.col("slot") / SECONDS_PER_DAY))
    flagged = slots.withColumn(
        "opens_date", F.col("slot") == F.min("slot").over(date_window)
    )
    increments = {"slot_no": F.lit(1), "date_no": F.col("opens_date").cast("int")}
    return (
        Series.bounded(flagged, [], "slot")
        .with_running_sums(increments)
        .select(*increments)
        .rows
    )

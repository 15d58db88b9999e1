"""As-of join against values that have a validity interval.

In a standard as-of join, a value applies until the next one. Here values also expire, which can
expose older ones again. A range join would pair each row with every active interval. Instead, the
rows and both endpoints of each interval are unioned into one timeline per ticker, and long
timelines are split into segments. Each segment needs the intervals that start or end in it, plus
only the highest-valued interval that spans it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import to_micros
from barlytics.operators.series import Series
from barlytics.scratch import stage

_OPEN_INTERVAL_END = 2**63 - 1
_INTERVAL_COLUMNS = ["value", "since", "until"]


def with_max_active_value(
    df: DataFrame, intervals: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` of the ticker's intervals active at each ``ts``.

    An interval is active from ``since`` (inclusive) to ``until`` (exclusive), or indefinitely if
    ``until`` is null. Every row is returned once, with null if no interval is active or its
    timestamp is null.
    """
    time = to_micros(F.col("ts")).alias("time")
    points = stage(df.select("ticker", time, F.struct("*").alias("row")))
    min_time, max_time = points.agg(F.min("time"), F.max("time")).first()
    intervals = _clip_intervals(intervals, F.lit(min_time), F.lit(max_time))

    is_finite = F.col("time") < _OPEN_INTERVAL_END
    endpoints = intervals.withColumn(
        "time", F.explode(F.array("since", "until"))
    ).where(is_finite)
    # At equal times, endpoints sort before rows. The hash lets a skewed timestamp be split.
    tiebreaker = F.hash("row", "since", "until").alias("tie")
    sort_key = F.struct("time", F.col("row").isNotNull().alias("is_row"), tiebreaker)
    timeline = stage(
        points.unionByName(endpoints, allowMissingColumns=True).withColumn(
            "place", sort_key
        )
    )
    series = Series.of(timeline, ["ticker"], "place")
    segmented = series.rows_by_segment("segment").drop("place")
    if series.long is not None:
        segmented = segmented.unionByName(
            _max_spanning_intervals(segmented), allowMissingColumns=True
        )

    schema = segmented.select("row", "value").schema
    result = segmented.groupBy("ticker", "segment").applyInArrow(
        _lookup_segment_values, schema
    )
    return result.select("row.*", F.col("value").alias(output_col))


def find_last_covering_range(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the last half-open range covering each of ``size`` positions, or -1.

    Works as a reverse sparse table: each range is split into two overlapping blocks of
    power-of-two length, and the maxima are pushed down one level at a time.
    """
    last_index = np.full(size, -1)
    lengths = stops - starts
    for width in (2**level for level in reversed(range(size.bit_length()))):
        last_index[width:] = np.maximum(last_index[width:], last_index[:-width])
        range_indices = np.flatnonzero((lengths >= width) & (lengths < 2 * width))
        np.maximum.at(last_index, starts[range_indices], range_indices)
        np.maximum.at(last_index, stops[range_indices] - width, range_indices)
    return last_index


def _clip_intervals(
    intervals: DataFrame, min_time: Column, max_time: Column
) -> DataFrame:
    """Clip intervals to the rows' time range, keeping the maximum value for identical bounds.

    A ticker's intervals that span the whole range collapse into one before any shuffle.
    """
    until = to_micros(F.col("until"))
    since = F.greatest(to_micros(F.col("since")), min_time)
    until = F.when(until <= max_time, until).otherwise(_OPEN_INTERVAL_END)
    return (
        intervals.select("ticker", since.alias("since"), until.alias("until"), "value")
        .where((F.col("since") < F.col("until")) & (F.col("since") <= max_time))
        .dropna(subset="value")
        .groupBy("ticker", "since", "until")
        .agg(F.max("value").alias("value"))
    )


def _max_spanning_intervals(segmented: DataFrame) -> DataFrame:
    """Return, per segment, the highest-valued interval that starts before it and ends after it."""
    split_rows = segmented.where(F.col("segment").isNotNull())
    segment = F.col("segment")
    segment_bounds = split_rows.groupBy("ticker").agg(
        (F.max(segment) + 1).alias("beyond")
    )
    end_segment = F.when(F.col("time") == F.col("until"), segment)
    first_spanned = F.col("begins") + 1
    last_spanned = F.coalesce("ends", "beyond") - 1
    return (
        split_rows.where(F.col("row").isNull())
        .groupBy("ticker", F.struct(*_INTERVAL_COLUMNS).alias("spell"))
        .agg(F.min(segment).alias("begins"), F.max(end_segment).alias("ends"))
        .groupBy("ticker", "begins", "ends")
        .agg(F.max("spell").alias("spell"))
        .join(segment_bounds, "ticker")
        .where(first_spanned <= last_spanned)
        .withColumn("segment", F.explode(F.sequence(first_spanned, last_spanned)))
        .groupBy("ticker", "segment")
        .agg(F.max("spell").alias("spell"))
        .select("ticker", "segment", "spell.*")
    )


def _lookup_segment_values(segment: pa.Table) -> pa.Table:
    points = segment.filter(segment["row"].is_valid())
    intervals = segment.filter(segment["row"].is_null()).sort_by("value")
    times, time_indices = np.unique(
        points["time"].fill_null(-1).to_numpy(), return_inverse=True
    )
    starts, stops = (
        times.searchsorted(intervals[bound].to_numpy()) for bound in ("since", "until")
    )
    interval_indices = find_last_covering_range(starts, stops, len(times))[time_indices]
    values = intervals["value"].take(
        pa.array(interval_indices, mask=interval_indices < 0)
    )
    return pa.table({"row": points["row"], "value": values})

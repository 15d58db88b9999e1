"""Table partitioning by time range and ticker hash bucket."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import SECONDS_PER_DAY, to_seconds

ROWS_PER_PARTITION = 5_000_000

_MIN_PERIODS = _MIN_BUCKETS = 4
_MAX_BUCKETS = 1024


class Partitioning(NamedTuple):
    """A partition spec: ``length`` months or days of the ``time`` column per ticker bucket.

    If ``unit`` is None, each bucket is a single partition.
    """

    time: str = "ts"
    unit: Literal["month", "day"] | None = "month"
    length: int = 1
    ticker_buckets: int = 1

    @classmethod
    def sized_for(
        cls, bars_df: DataFrame, partition_rows: int = ROWS_PER_PARTITION
    ) -> Partitioning:
        """Choose a partition spec for the table's size, using one scan of its timestamps.

        Small tables get multi-month ranges, and large tables get more buckets.
        """
        monthly_counts_df = bars_df.groupBy(_month_index("ts")).count()
        num_months, row_count = monthly_counts_df.agg(
            F.count("*"), F.sum("count")
        ).first()
        num_partitions = math.ceil((row_count or 0) / partition_rows)
        num_months = max(num_months, 1)
        num_buckets = min(
            max(math.ceil(num_partitions / num_months), _MIN_BUCKETS), _MAX_BUCKETS
        )
        num_periods = max(math.ceil(num_partitions / num_buckets), _MIN_PERIODS)
        return cls(length=max(num_months // num_periods, 1), ticker_buckets=num_buckets)

    def number(self) -> Column:
        """Return the partition ID expression, which is null if a required timestamp is null."""
        if self.unit == "day":
            period = F.floor(
                to_seconds(F.col(self.time)) / (SECONDS_PER_DAY * self.length)
            )
        else:
            period = (
                F.floor(_month_index(self.time) / self.length)
                if self.unit
                else F.lit(0)
            )
        num_buckets = F.lit(self.ticker_buckets)
        return period * num_buckets + F.pmod(F.xxhash64("ticker"), num_buckets)

    def onward_from(self, partition_ids: Iterable[int]) -> Callable[[int], bool]:
        """Return a predicate matching these partitions and later ones in the same buckets."""
        min_id_by_bucket = {
            part_id % self.ticker_buckets: part_id
            for part_id in sorted(partition_ids)[::-1]
        }
        return lambda part_id: part_id >= min_id_by_bucket.get(
            part_id % self.ticker_buckets, math.inf
        )


def monthly_partitioning(ticker_buckets: int = 1, time_col: str = "ts") -> Partitioning:
    return Partitioning(time_col, "month", ticker_buckets=ticker_buckets)


def _month_index(time_col: str) -> Column:
    date = F.to_date(time_col)
    return F.year(date).cast("bigint") * 12 + F.month(date)

"""Skew-aware window functions, cumulative aggregates and recurrences over time series.

``Window.partitionBy("ticker")`` sends a ticker's whole history to one task, and a single ticker
can account for a third of all rows. :class:`Series` first counts rows per key. Short series, which
fit in one task, use a regular window; long (skewed) series are split into segments by
:mod:`barlytics.operators.segments`. This is transparent to callers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.recurrences import Recurrence, Scan
from barlytics.functions.values import null_to_false
from barlytics.operators import segments
from barlytics.operators.segments import SEGMENT
from barlytics.scratch import broadcast_if_small, stage
from barlytics.shuffles import repartition_by_keys, cluster_if_large

MAX_TASK_ROWS_SETTING = "spark.barlytics.maxSeriesRowsPerTask"
DEFAULT_MAX_TASK_ROWS = 500_000

_MAX_LISTED_KEYS = 1000
_DUMMY_SERIES_KEY = "_series"


def max_task_rows(spark: SparkSession) -> int:
    """Return the row limit for an unsplit series (default: ten years of extended-hours bars)."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key, aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )


@dataclass(frozen=True)
class Series:
    """One time series per key, each ordered by a column that is unique within the series."""

    keys: tuple[str, ...]
    order: str
    short: DataFrame
    """Rows of the series that fit in a single task."""
    long: DataFrame | None = None
    """Rows of the series that exceed the per-task limit, if any."""
    long_is_staged: bool = False
    """Whether ``long`` has segment IDs and is cheap to read more than once."""
    short_count: int = 0
    long_count: int = 0
    """Row counts of ``short`` and ``long`` when they were split, used to size their shuffles."""

    @classmethod
    def of(
        cls,
        data: DataFrame | Series,
        keys: Sequence[str] | None = None,
        order: str = "ts",
    ) -> Series:
        """Split ``data`` into short and long series, using a job that reads only the key columns.

        ``keys`` defaults to whichever of ``ticker`` and ``timeframe`` are present. ``data`` is
        read more than once, so stage it first if it is expensive to compute.
        """
        if isinstance(data, Series):
            return data
        return _split_by_length(cls.bounded(data, keys, order))

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str] | None = None, order: str = "ts"
    ) -> Series:
        """Wrap series known to be short, such as one row per day, without counting rows."""
        if keys is None:
            keys = [name for name in ("ticker", "timeframe") if name in df.columns]
        if not keys:
            df, keys = df.withColumn(_DUMMY_SERIES_KEY, F.lit(True)), [
                _DUMMY_SERIES_KEY
            ]
        return cls(tuple(keys), order, df)

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame."""
        if self.long is None:
            return self.short.drop(_DUMMY_SERIES_KEY)
        return self.short.unionByName(self.long.drop(SEGMENT)).drop(_DUMMY_SERIES_KEY)

    def rows_by_segment(self, segment_col: str) -> DataFrame:
        """Return all rows with a segment ID: increasing along long series, null for short ones."""
        short_df = self.short.withColumn(segment_col, F.lit(None).cast("int"))
        if self.long is None:
            return short_df
        long_df = self.long if SEGMENT in self.long.columns else self._segments()
        return short_df.unionByName(long_df.withColumnRenamed(SEGMENT, segment_col))

    @property
    def row_count(self) -> int:
        """The total row count at the time of the split, or 0 if the rows were never counted."""
        return self.short_count + self.long_count

    @property
    def columns(self) -> list[str]:
        return self.short.columns

    def select(self, *columns: str | Column) -> Series:
        """Select the keys, the order column and ``columns``.

        Spark cannot push column pruning through a recurrence.
        """

        def project(df: DataFrame) -> DataFrame:
            segment_cols = [SEGMENT] if SEGMENT in df.columns else []
            return df.select(*self.keys, *segment_cols, self.order, *columns)

        return self._map(project)

    def drop(self, *names: str) -> Series:
        return self._map(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Series:
        return self._map(lambda df: df.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return self._map(lambda df: df.withColumns(dict(columns)))

    def keep_latest(self, version_col: str) -> Series:
        """Deduplicate on the keys and order column, keeping the highest ``version_col``.

        Short series reuse the shuffle and sort that their next step needs anyway. Long series are
        deduplicated per segment, which leaves them sorted and so makes them compress much better.
        """

        def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
                self.order, version_col
            )
            is_latest = ~F.lead(self.order).over(window).eqNullSafe(F.col(self.order))
            return (
                df.withColumn("_is_latest", is_latest)
                .where("_is_latest")
                .drop("_is_latest")
            )

        short_df = deduplicate(
            cluster_if_large(self.short, self.short_count, *self.keys)
        )
        long_df = self.long
        if long_df is not None:
            long_df = long_df if SEGMENT in long_df.columns else self._numbered(long_df)
            long_df = deduplicate(self._by_segment(long_df), SEGMENT)
        return replace(self, short=short_df, long=long_df, long_is_staged=False)

    def with_long_staged(self) -> Series:
        """Materialize the long series so that downstream steps do not recompute them."""
        if self.long is None:
            return self
        return replace(self, long=self._segments(), long_is_staged=True)

    def per_series(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a ``transform`` that processes each series independently.

        Equivalent to ``transform(self.rows)``, but short series are transformed separately so
        that their partitioning can be reused.
        """
        if self.long is None:
            return transform(self.short)
        return transform(self.short).unionByName(transform(self.long.drop(SEGMENT)))

    def by(self, key: str) -> Series:
        """Subdivide each series by an additional key column."""
        return replace(self, keys=(*self.keys, key))

    def clustered_by(self, *keys: str) -> Series:
        """Repartition short series by a subset of their keys; ordered operations preserve this."""
        return replace(
            self, short=repartition_by_keys(self.short, self.short_count, *keys)
        )

    def plus_bounded(self, df: DataFrame) -> Series:
        """Union with additional series that are known to be short."""
        return replace(self, short=self.short.unionByName(df))

    def with_windows(
        self,
        build_cols: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add window columns that read at most ``before`` rows back and ``after`` rows ahead."""
        short_df = self.short.withColumns(build_cols(self._window()))
        if self.long is None:
            return replace(self, short=short_df)
        segmented_df = self._segments()
        padded_df = segmented_df.withColumn("_is_own", F.lit(True))
        for offset in filter(None, (before, -after)):
            overlap_df = stage(
                segments.get_overlap_rows(segmented_df, self.keys, self.order, offset)
            )
            padded_df = padded_df.unionByName(
                overlap_df.withColumn("_is_own", F.lit(False))
            )
        padded_df = self._by_segment(padded_df)
        long_df = (
            padded_df.withColumns(build_cols(self._window(SEGMENT)))
            .where("_is_own")
            .drop("_is_own")
        )
        return replace(self, short=short_df, long=long_df, long_is_staged=True)

    def with_running_sums(self, values: Mapping[str, Column]) -> Series:
        """Add the cumulative sum of each value, up to and including the current row."""
        return self._with_running(values, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    def with_running_maxima(self, values: Mapping[str, Column]) -> Series:
        """Add the cumulative maximum of each value, up to and including the current row."""
        return self._with_running(values, F.max, F.greatest)

    def with_row_numbers(self, name: str) -> Series:
        """Add a 1-based row number within each series."""
        return self.with_running_sums({name: F.lit(1)})

    def with_recurrences(
        self,
        *recurrences: Recurrence,
        initial_states: DataFrame | None = None,
        save_state_col: str | None = None,
    ) -> Series:
        """Add the outputs of all ``recurrences`` in a single round trip to the Python workers.

        Rows flagged in ``save_state_col`` also get the ``state`` after that row. To resume from
        there later, pass that state in the ``entry`` column of ``initial_states``.
        """
        scan = Scan(recurrences)
        source = self.drop(*scan.outputs)
        short_df = segments.run_scan(
            source.short, self.keys, self.order, scan, initial_states, save_state_col
        )
        if self.long is None:
            return replace(self, short=short_df)
        segmented_df = source._segments()
        states_df = segments.resolve_segment_states(
            segmented_df, self.keys, self.order, scan, initial_states
        )
        segmented_df = self._by_segment(segmented_df)
        long_df = segments.run_scan(
            segmented_df,
            [*self.keys, SEGMENT],
            self.order,
            scan,
            states_df,
            save_state_col,
        )
        return replace(self, short=short_df, long=long_df, long_is_staged=False)

    def final_states(self, *recurrences: Recurrence) -> DataFrame:
        """Return each series' last order value and the ``state`` that a live feed resumes from."""
        scan = Scan(recurrences)
        output_cols = [*self.keys, self.order, F.col("exit").alias("state")]
        short_states = segments.summarize_scan(
            self.short, self.keys, self.order, scan
        ).select(*output_cols)
        if self.long is None:
            return short_states
        segment_states = segments.resolve_segment_states(
            self._segments(), self.keys, self.order, scan
        )
        return short_states.unionByName(
            latest_versions(segment_states.select(*output_cols), self.keys, self.order)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        long_df = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long_df)

    def _by_segment(self, df: DataFrame) -> DataFrame:
        return cluster_if_large(df, self.long_count, *self.keys, SEGMENT)

    def _segments(self) -> DataFrame:
        """Return the long series with segment IDs, staged so that repeated reads are cheap."""
        if self.long_is_staged:
            return self.long
        if SEGMENT in self.long.columns:
            return stage(self.long)
        # This cheap single-column sort produces sorted runs, which speed up all later sorts.
        return self._numbered(stage(self.long.sortWithinPartitions(self.order)))

    def _numbered(self, df: DataFrame) -> DataFrame:
        segment_size = max(max_task_rows(df.sparkSession) // 2, 1)
        return segments.assign_segment_ids(df, self.keys, self.order, segment_size)

    def _with_running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Series:
        def build_running_cols(*extra_keys: str) -> dict[str, Column]:
            window = self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            return {
                name: aggregate(value).over(window) for name, value in values.items()
            }

        short_df = self.short.withColumns(build_running_cols())
        if self.long is None:
            return replace(self, short=short_df)
        segmented_df = self._segments()
        prefix_cols = {f"_earlier_{name}": value for name, value in values.items()}
        totals_df = stage(
            segments.preceding_segment_totals(
                segmented_df, self.keys, aggregate, prefix_cols
            )
        )
        long_df = (
            self._by_segment(segmented_df)
            .withColumns(build_running_cols(SEGMENT))
            .join(broadcast_if_small(totals_df), [*self.keys, SEGMENT])
            .withColumns(
                {
                    name: combine(F.col(f"_earlier_{name}"), F.col(name))
                    for name in values
                }
            )
            .drop(*prefix_cols)
        )
        return replace(self, short=short_df, long=long_df, long_is_staged=True)


Bars = DataFrame | Series
"""Input type of ordered operators: a DataFrame of bars, or a Series already split by length."""


def _split_by_length(series: Series) -> Series:
    df, length = series.short, F.col("_rows")
    lengths_df = df.groupBy(*series.keys).agg(F.count("*").alias("_rows"))
    is_long = length > max_task_rows(df.sparkSession)
    counts = lengths_df.agg(
        F.sum(F.when(~is_long, length)), F.sum(F.when(is_long, length))
    ).first()
    series = replace(series, short_count=counts[0] or 0, long_count=counts[1] or 0)
    if not series.long_count:
        return series
    short_df, long_df = _split_by_keys(df, lengths_df.where(is_long).drop("_rows"))
    return replace(series, short=short_df, long=long_df)


def _split_by_keys(
    df: DataFrame, long_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    keys = long_keys_df.columns
    key_rows = long_keys_df.take(_MAX_LISTED_KEYS + 1)
    if len(keys) == 1 and len(key_rows) <= _MAX_LISTED_KEYS:
        # Unlike a join, an IN predicate is pushed down to the scan, which skips the other series.
        is_long = F.col(keys[0]).isin([key for (key,) in key_rows])
        return df.where(~null_to_false(is_long)), df.where(is_long)
    long_keys_df = broadcast_if_small(stage(long_keys_df))
    join_cond = [df[key] == long_keys_df[key] for key in keys]
    short_df, long_df = (
        df.join(long_keys_df, join_cond, how) for how in ("left_anti", "left_semi")
    )
    return short_df, long_df

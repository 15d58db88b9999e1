"""Order-dependent calculations on series that are too long for one task.

Such a series is range-partitioned into numbered segments of similar size, which are processed in
parallel. A segment needs little data from its neighbours: a few boundary rows for a sliding window,
one total for a running aggregate, one state for a recurrence.
:class:`~barlytics.operators.series.Series` applies these steps where they are needed.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barlytics.functions.recurrences import Scan
from barlytics.scratch import broadcast_if_small, stage

SEGMENT = "_segment"
STATE_TYPE = ArrayType(DoubleType())

# Sampled rows per segment. The relative variation in segment size is about 1 / sqrt(samples).
_SAMPLES_PER_SEGMENT = 32


def assign_segment_ids(
    rows: DataFrame, keys: Sequence[str], order: str, size: int
) -> DataFrame:
    """Add a segment id that increments roughly every ``size`` rows within each series.

    Boundaries come from a deterministic hash sample of the rows rather than from fixed time
    intervals, so a burst of bars within one minute is still split evenly and a retried task
    computes the same boundaries.
    """
    sample_interval = max(size // _SAMPLES_PER_SEGMENT, 1)
    boundaries = stage(
        rows.select(*keys, order)
        .where(F.xxhash64(*keys, order) % sample_interval == 0)
        .distinct()
        .withColumn(
            "_sample", F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        )
        .where(F.col("_sample") % (size // sample_interval) == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(order)).alias("_cuts"))
    )
    # Estimate the broadcast size in rows: 16 boundaries are about the size of one narrow row.
    estimated_rows, max_boundaries = boundaries.agg(
        F.sum(F.ceil(F.size("_cuts") / 16)), F.max(F.size("_cuts"))
    ).first()

    segmented = rows.join(
        broadcast_if_small(boundaries, estimated_rows or 0), list(keys), "left"
    )
    segmented = segmented.withColumn(SEGMENT, F.lit(0))
    # Binary search for the number of boundaries at or before the row, one projection per bit.
    for bit in reversed(range((max_boundaries or 0).bit_length())):
        is_past_boundary = F.get("_cuts", F.col(SEGMENT) + (2**bit - 1)) <= F.col(order)
        segmented = segmented.withColumn(
            SEGMENT, F.col(SEGMENT) + F.when(is_past_boundary, 2**bit).otherwise(0)
        )
    return segmented.drop("_cuts")


def get_overlap_rows(
    rows: DataFrame, keys: Sequence[str], order: str, reach: int
) -> DataFrame:
    """Return copies of the ``reach`` rows before each segment (after it, if ``reach`` is negative).

    Each copy is assigned the id of the segment that needs it, even when the overlap spans several
    short segments.
    """
    sort_order, reverse_order = (
        (F.asc(order), F.desc(order)) if reach > 0 else (F.desc(order), F.asc(order))
    )
    rank_from_edge = F.row_number().over(
        Window.partitionBy(*keys, SEGMENT).orderBy(reverse_order)
    )
    overlap_window = (
        Window.partitionBy(*keys).orderBy(sort_order).rowsBetween(1, abs(reach))
    )
    return (
        rows.withColumn("_from_edge", rank_from_edge)
        .where(F.col("_from_edge") <= abs(reach))
        .withColumn("_readers", F.collect_set(SEGMENT).over(overlap_window))
        .withColumn(SEGMENT, F.explode(F.array_remove("_readers", F.col(SEGMENT))))
        .drop("_from_edge", "_readers")
    )


def preceding_segment_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Return, per segment, the sum or maximum of each value over its series' preceding segments."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.groupBy(*keys, SEGMENT)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns({name: aggregate(F.col(name)).over(preceding) for name in values})
    )


def run_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    scan: Scan,
    states: DataFrame | None = None,
    checkpoint_col: str | None = None,
) -> DataFrame:
    """Append a scan's outputs to each group, starting from its ``entry`` in ``states``, if any.

    If ``checkpoint_col`` names a boolean column, each row where it is true also gets the scan's
    ``state`` after that row.
    """

    def append_outputs(bars: pa.Table, state: Sequence[float] | None) -> pa.Table:
        is_checkpoint = np.asarray(
            bars[checkpoint_col] if checkpoint_col else [], dtype=bool
        )
        output_chunks, exit_states = [], []
        for start, stop in pairwise(
            [0, *np.flatnonzero(is_checkpoint) + 1, bars.num_rows]
        ):
            outputs, state = scan.advance(state, bars.slice(start, stop - start))
            output_chunks.append(outputs)
            exit_states.append(state)
        for name in scan.outputs:
            values = np.concatenate([outputs[name] for outputs in output_chunks])
            bars = bars.append_column(name, pa.array(values, from_pandas=True))
        if checkpoint_col:
            state_indices = pa.array(is_checkpoint.cumsum() - 1, mask=~is_checkpoint)
            bars = bars.append_column(
                "state", pa.array(exit_states).take(state_indices)
            )
        return bars

    output_fields = [StructField(name, DoubleType()) for name in scan.outputs]
    output_fields += [StructField("state", STATE_TYPE)] if checkpoint_col else []
    return _apply_to_sorted_groups(
        rows,
        group,
        order,
        states,
        append_outputs,
        StructType([*rows.schema, *output_fields]),
    )


def summarize_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    scan: Scan,
    states: DataFrame | None = None,
    head_rows: int = 0,
) -> DataFrame:
    """Run a scan over each group, keeping only its last ``order`` value and its ``exit`` state.

    ``head`` holds the inputs of the first ``head_rows`` rows, and ``after_head`` the state after
    those rows.
    """

    def summarize_group(bars: pa.Table, entry_state: list[float] | None) -> pa.Table:
        head = bars.slice(0, head_rows)
        _, state_after_head = scan.advance(entry_state, head)
        _, exit_state = scan.advance(state_after_head, bars.slice(head.num_rows))
        return (
            bars.select([*group, order])
            .slice(bars.num_rows - 1)
            .append_column("head", pa.array([_concat_columns(head, scan.inputs)]))
            .append_column("after_head", pa.array([state_after_head]))
            .append_column("exit", pa.array([exit_state]))
        )

    array_fields = [
        StructField(name, STATE_TYPE) for name in ("head", "after_head", "exit")
    ]
    schema = StructType([*rows.select(*group, order).schema, *array_fields])
    scan_inputs = rows.select(*group, order, *scan.inputs)
    return _apply_to_sorted_groups(
        scan_inputs, group, order, states, summarize_group, schema
    )


def resolve_segment_states(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    scan: Scan,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Compute each segment's ``entry`` and ``exit`` state, exactly matching a sequential scan.

    All segments first run speculatively in parallel, as if each started its series. The effect of
    the starting state on an indicator decays, so the exit states are nearly always correct already.
    This is cheap to verify: replay a segment's head from its predecessor's exit state. If that
    reaches an identical state, the rest of the segment is identical too. Segments that fail the
    check are rerun from the updated entry state until all pass. Every iteration resolves at least
    one more segment of each series.

    A series that has an ``entry`` in ``initial_states`` starts from that state.
    """
    group = [*keys, SEGMENT]

    def find_unconverged(summary: pa.Table, state: pa.Table) -> pa.Table:
        head = np.split(summary["head"][0].values.to_numpy(), len(scan.inputs))
        _, replayed_state = scan.advance(
            state["entry"][0].as_py(), dict(zip(scan.inputs, head))
        )
        is_converged = np.array_equal(
            replayed_state, summary["after_head"][0].as_py(), equal_nan=True
        )
        return state.slice(0, 0) if is_converged else state

    summaries = stage(summarize_scan(rows, group, order, scan, head_rows=scan.memory))
    while True:
        entry_state = F.lag("exit").over(Window.partitionBy(*keys).orderBy(SEGMENT))
        state_source = summaries
        if initial_states is not None:
            state_source = summaries.join(initial_states, list(keys), "left")
            entry_state = F.coalesce(entry_state, "entry")
        states = stage(
            state_source.select(*group, order, entry_state.alias("entry"), "exit")
        )
        cogrouped = summaries.groupBy(*group).cogroup(states.groupBy(*group))
        unconverged = stage(cogrouped.applyInArrow(find_unconverged, states.schema))
        unconverged_count = unconverged.count()
        if not unconverged_count:
            return states
        rerun_rows = rows.join(
            broadcast_if_small(unconverged.select(*group), unconverged_count), group
        )
        rerun_summaries = summarize_scan(
            rerun_rows, group, order, scan, unconverged, scan.memory
        )
        summaries = stage(
            summaries.join(unconverged, group, "left_anti").unionByName(rerun_summaries)
        )


def _concat_columns(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.concatenate([np.asarray(table[name], dtype=float) for name in names])


def _apply_to_sorted_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    states: DataFrame | None,
    func: Callable[[pa.Table, list[float] | None], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` with each group's sorted rows and its entry state."""

    def apply_without_state(bars: pa.Table) -> pa.Table:
        return func(bars.sort_by(order), None)

    def apply_with_state(bars: pa.Table, state: pa.Table) -> pa.Table:
        return func(
            bars.sort_by(order), state["entry"][0].as_py() if len(state) else None
        )

    if states is None:
        return rows.groupBy(*group).applyInArrow(apply_without_state, schema)
    return (
        rows.groupBy(*group)
        .cogroup(states.groupBy(*group))
        .applyInArrow(apply_with_state, schema)
    )

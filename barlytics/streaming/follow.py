"""Incrementally update each ticker's recurrences from its saved state.

Messages are processed in ``update_id`` order. A message is accepted as a bar if it is valid, not
withdrawn, and newer than all previous bars for its ticker. Duplicates, corrections and late bars
therefore have no effect, and emitted rows are never updated.

Per-ticker state has a fixed size. Spark sorts the messages, spilling to disk if needed, and each
task processes one Arrow batch at a time, regardless of backlog size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.recurrences import Recurrence, Scan
from barlytics.operators.cleaning import is_valid_bar
from barlytics.scratch import stage

SEED_SCHEMA = "ticker string, ts timestamp_ntz, state array<double>"
STATE_SCHEMA = f"{SEED_SCHEMA}, update_id bigint"

_MIN_TIMESTAMP = np.iinfo(np.int64).min


def process_bar_updates(
    messages_df: DataFrame, recurrences: Sequence[Recurrence], states_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return every message with its recurrence outputs or ``refusal``, and the updated states.

    A state holds its ticker's latest ``ts`` and, once a message has been processed, the highest
    ``update_id``. Tickers without a state warm up from scratch. Messages are rejected as
    ``withdrawn``, ``broken`` or ``not_newer``, or as ``out_of_order`` if they are not newer and a
    higher ID arrived in an earlier micro-batch.
    """
    scan = Scan(recurrences)
    rejection_reason = F.when(F.col("withdrawn"), "withdrawn").when(
        ~is_valid_bar(), "broken"
    )
    flagged_df = messages_df.withColumn("refusal", rejection_reason)
    sorted_df = (
        flagged_df.where(F.col("refusal").isNull())
        .unionByName(states_df, allowMissingColumns=True)
        .repartition("ticker")
        .sortWithinPartitions("ticker", F.col("state").isNull(), "update_id")
    )
    output_fields = [*sorted_df.dtypes, *((name, "double") for name in scan.outputs)]
    processed_df = sorted_df.mapInArrow(
        partial(_follow, scan), ", ".join(map(" ".join, output_fields))
    )
    rejected_df = flagged_df.where(F.col("refusal").isNotNull())
    result_df = stage(processed_df.unionByName(rejected_df, allowMissingColumns=True))
    is_state = F.col("state").isNotNull()
    return result_df.where(~is_state).drop("state"), result_df.where(is_state)


def _follow(scan: Scan, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    processor = None
    for batch in filter(len, batches):
        results = []
        runs = pc.run_end_encode(batch["ticker"])
        for ticker, (start, stop) in zip(
            runs.values, pairwise([0, *runs.run_ends.to_pylist()])
        ):
            if processor is None or processor.name != ticker:
                results += [processor.state_row()] if processor else []
                processor = _TickerProcessor(ticker, scan)
            results.append(processor.advance(batch[start:stop]))
        yield pa.concat_batches(results)
    if processor:
        yield processor.state_row()


class _TickerProcessor:
    """Stateful processor for one ticker's sorted rows. The first row may be its saved state."""

    def __init__(self, name: pa.Scalar, scan: Scan):
        self.name, self._scan = name, scan
        self._state = self._schema = self._last_id = self._delivered_id = None
        self._newest = _MIN_TIMESTAMP

    def advance(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch["state"][0].is_valid:
            self._state, self._newest = (
                batch["state"][0].values.to_numpy(False),
                batch["ts"][0].value,
            )
            self._last_id = self._delivered_id = batch["update_id"][0].as_py()
            batch = batch[1:]
        ids, timestamps = (
            batch[name].cast(pa.int64()).to_numpy() for name in ("update_id", "ts")
        )
        running_max_ts = np.maximum.accumulate(np.append(self._newest, timestamps))
        is_accepted = timestamps > running_max_ts[:-1]
        outputs, self._state = self._scan.advance(
            self._state, batch.filter(is_accepted)
        )
        self._newest, self._last_id = int(running_max_ts[-1]), (
            int(ids[-1]) if len(ids) else self._last_id
        )

        is_out_of_order = ids < (
            _MIN_TIMESTAMP if self._delivered_id is None else self._delivered_id
        )
        reasons = np.where(is_out_of_order, "out_of_order", "not_newer")
        columns = dict(zip(batch.column_names, batch.columns))
        columns["refusal"] = pa.array(reasons, pa.string(), mask=is_accepted)
        output_indices = pa.array(is_accepted.cumsum() - 1, mask=~is_accepted)
        for name, values in outputs.items():
            columns[name] = pa.array(values, from_pandas=True).take(output_indices)
        output_batch = pa.record_batch(columns)
        self._schema = output_batch.schema
        return output_batch

    def state_row(self) -> pa.RecordBatch:
        row = {
            "ticker": self.name.as_py(),
            "ts": self._newest,
            "update_id": self._last_id,
        }
        return pa.RecordBatch.from_pylist([row | {"state": self._state}], self._schema)

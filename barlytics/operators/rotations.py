"""Exact rotation (circular shift) tests of the association between a flag and an outcome.

Flags and outcomes are autocorrelated, so permuting individual cases would overstate significance.
Rotating the outcomes against the flag preserves the autocorrelation of both. The hit counts of all
rotations form a circular cross-correlation, computed by FFT in O(n log n) and rounded to exact
integers.

A series too long for one task is correlated in blocks with a two-dimensional FFT: within each
block, then across blocks for each frequency band, then an inverse FFT within each block of shifts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.functions.values import all_of, null_to_false
from barlytics.operators.series import Series, max_task_rows
from barlytics.scratch import broadcast_if_small, stage

# Each case is packed into a bigint: bit 0 holds the outcome and the other bits hold the flags.
_MAX_FLAGS = 62
_COUNT_COLUMNS = ["case_count", "up_count", "signal_count", "hit_count"]
_TEST_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["bit", *_COUNT_COLUMNS, "extremes"]
)


def rotation_tests(cases: Series, flags: Sequence[str], outcome: str) -> DataFrame:
    """Return the counts and two-sided ``p_value`` for each series and ``signal`` in ``flags``.

    The p-value is the fraction of all rotations, including the observed one, whose hit count is at
    least as far from the mean as the observed ``hit_count``. Nulls are treated as false. A constant
    flag or outcome produces no row.
    """
    if len(flags) > _MAX_FLAGS:
        raise ValueError(f"test at most {_MAX_FLAGS} flags at a time")
    columns = (null_to_false(F.col(name)).cast("bigint") for name in (outcome, *flags))
    cases = cases.select(
        sum(column * 2**bit for bit, column in enumerate(columns)).alias("bits")
    )
    keys = list(cases.keys)
    order = cases.order
    flag_bits = range(1, len(flags) + 1)

    def run_series_tests(series: pa.Table) -> pa.Table:
        sorted_cases = series.sort_by(order)["bits"].to_numpy()
        return _prepend_key_columns(
            series, keys, _test_full_series(sorted_cases, flag_bits)
        )

    schema = _keyed_schema(cases.short, keys, _TEST_SCHEMA)
    results = cases.short.groupBy(*keys).applyInArrow(run_series_tests, schema)
    if cases.long is not None:
        indexed = cases.with_row_numbers("row_no").long.withColumn(
            "at", F.col("row_no") - 1
        )
        results = results.unionByName(
            _test_in_blocks(indexed.select(*keys, "at", "bits"), keys, flag_bits)
        )
    return results.select(
        *keys,
        F.lit(list(flags))[F.col("bit").cast("int") - 1].alias("signal"),
        *_COUNT_COLUMNS,
        (F.col("extremes") / F.col("case_count")).alias("p_value"),
    )


def _count_extremes(
    hits: np.ndarray, n_cases: int, n_ups: int, n_signals: int, observed_hits: int
) -> int:
    """Count the rotations whose hit count is at least as extreme as the observed one.

    The bounds are computed as Python integers because the products could overflow 64 bits.
    """
    distance = abs(n_cases * observed_hits - n_signals * n_ups)
    hits = np.rint(hits)
    low = (n_signals * n_ups - distance) // n_cases
    high = -((-n_signals * n_ups - distance) // n_cases)
    return int(np.count_nonzero((hits <= low) | (hits >= high)))


def _test_full_series(cases: np.ndarray, flag_bits: range) -> dict[str, np.ndarray]:
    outcomes, results = cases & 1, []
    outcome_spectrum = np.fft.rfft(outcomes)
    for bit in flag_bits:
        signals = cases >> bit & 1
        counts = (
            len(cases),
            int(outcomes.sum()),
            int(signals.sum()),
            int(signals @ outcomes),
        )
        if np.ptp(outcomes) and np.ptp(signals):
            hits = np.fft.irfft(
                np.fft.rfft(signals).conj() * outcome_spectrum, len(cases)
            )
            results.append((bit, *counts, _count_extremes(hits, *counts)))
    names = ["bit", *_COUNT_COLUMNS, "extremes"]
    return dict(zip(names, np.array(results, np.int64).reshape(-1, len(names)).T))


def _test_in_blocks(cases: DataFrame, keys: list[str], flag_bits: range) -> DataFrame:
    """Run the rotation tests on long series with a blockwise FFT.

    Shift block d correlates flag block i with outcome blocks i + d and i + d + 1.
    """
    cases, block_size = stage(cases), max(max_task_rows(cases.sparkSession) // 2, 1)
    totals = stage(_aggregate_counts(cases, keys, flag_bits))
    series_lengths = broadcast_if_small(totals.select(*keys, "case_count").distinct())
    position = F.col("at")
    case_count = F.col("case_count")

    def compute_block_spectra(block: pa.Table) -> pa.Table:
        packed = np.zeros(2 * block_size, np.int64)
        np.bitwise_or.at(packed, block["at"].to_numpy(), block["bits"].to_numpy())
        block_id = block["block"][0].as_py()
        n_bands = min(_count_blocks(block, block_size), block_size)
        active_bits = [bit for bit in (0, *flag_bits) if (packed >> bit & 1).any()]
        spectra = (
            np.array_split(np.fft.rfft(packed >> bit & 1), n_bands)
            for bit in active_bits
        )
        columns = {
            "bit": np.repeat(active_bits, n_bands),
            "block": np.full(len(active_bits) * n_bands, block_id),
            "band": np.tile(np.arange(n_bands), len(active_bits)),
            "spectrum": [band.tobytes() for spectrum in spectra for band in spectrum],
        }
        return _prepend_key_columns(block, [*keys, "case_count"], columns)

    def correlate_across_blocks(band: pa.Table) -> pa.Table:
        n_blocks = _count_blocks(band, block_size)
        bit_ids = band["bit"].to_numpy()
        block_ids = band["block"].to_numpy()
        spectra = _decode_spectrum(band).reshape(len(band), -1)

        def compute_fft(bit: int) -> np.ndarray:
            grid = np.zeros((2 * n_blocks, spectra.shape[1]), complex)
            grid[block_ids[bit_ids == bit]] = spectra[bit_ids == bit]
            return np.fft.fft(grid, axis=0)

        outcome_fft = compute_fft(0)
        active_bits = np.unique(bit_ids[bit_ids > 0])
        correlations = (
            np.fft.ifft(compute_fft(bit).conj() * outcome_fft, axis=0)
            for bit in active_bits
        )
        shift_spectra = [
            row.tobytes() for rows in correlations for row in rows[:n_blocks]
        ]
        columns = {
            "bit": np.repeat(active_bits, n_blocks),
            "block": np.tile(np.arange(n_blocks), len(active_bits)),
            "band": np.full(len(active_bits) * n_blocks, band["band"][0].as_py()),
            "spectrum": pa.array(shift_spectra, pa.binary()),
        }
        return _prepend_key_columns(band, [*keys, "case_count"], columns)

    def count_block_extremes(block: pa.Table) -> pa.Table:
        (result,) = block.select(["bit", "block", *_COUNT_COLUMNS])[:1].to_pylist()
        n_shifts = min(
            block_size, result["case_count"] - result.pop("block") * block_size
        )
        hits = np.fft.irfft(_decode_spectrum(block.sort_by("band")))[:n_shifts]
        result["extremes"] = _count_extremes(
            hits, *(result[name] for name in _COUNT_COLUMNS)
        )
        return _prepend_key_columns(
            block, keys, {name: [value] for name, value in result.items()}
        )

    # Concatenate the outcomes with themselves so that circular shifts become linear shifts.
    with_lengths = cases.join(series_lengths, keys)
    mask_bits = F.col("bits").bitwiseAND
    flag_rows = with_lengths.withColumns(
        {"bits": mask_bits(-2), "block": F.floor(position / block_size)}
    )
    outcome_rows = (
        with_lengths.withColumn("bits", mask_bits(1))
        .withColumn("at", F.explode(F.array(position, position + case_count)))
        .withColumn(
            "block",
            F.explode(
                F.array(
                    F.floor(position / block_size), F.floor(position / block_size) - 1
                )
            ),
        )
    )
    spectrum_ddl = (
        "case_count bigint, bit bigint, block bigint, band bigint, spectrum binary"
    )
    spectrum_schema = _keyed_schema(cases, keys, spectrum_ddl)
    return (
        flag_rows.unionByName(outcome_rows)
        .where((F.col("bits") != 0) & (F.col("block") >= 0))
        .withColumn("at", position - F.col("block") * block_size)
        .groupBy(*keys, "block")
        .applyInArrow(compute_block_spectra, spectrum_schema)
        .groupBy(*keys, "band")
        .applyInArrow(correlate_across_blocks, spectrum_schema)
        .join(broadcast_if_small(totals.drop("case_count")), [*keys, "bit"])
        .groupBy(*keys, "bit", "block")
        .applyInArrow(count_block_extremes, _keyed_schema(cases, keys, _TEST_SCHEMA))
        .groupBy(*keys, "bit", *_COUNT_COLUMNS)
        .agg(F.sum("extremes").alias("extremes"))
    )


def _aggregate_counts(cases: DataFrame, keys: list[str], flag_bits: range) -> DataFrame:
    """Return the counts per series and flag, excluding those with a constant flag or outcome."""

    def count_matching(mask: Column) -> Column:
        return F.sum(
            F.when(F.col("bits").bitwiseAND(mask) == mask, F.col("count")).otherwise(0)
        )

    flag_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    masks = F.lit(0), F.lit(1), flag_mask, flag_mask + 1
    non_constant = (
        F.col(name).between(1, F.col("case_count") - 1) for name in _COUNT_COLUMNS[1:3]
    )
    return (
        cases.groupBy(*keys, "bits")
        .count()
        .withColumn("bit", F.explode(F.lit(list(flag_bits))))
        .groupBy(*keys, "bit")
        .agg(
            *(
                count_matching(mask).alias(name)
                for name, mask in zip(_COUNT_COLUMNS, masks)
            )
        )
        .where(all_of(non_constant))
    )


def _count_blocks(table: pa.Table, block_size: int) -> int:
    return -(-table["case_count"][0].as_py() // block_size)


def _decode_spectrum(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["spectrum"].to_pylist()), complex)


def _keyed_schema(df: DataFrame, keys: list[str], ddl: str) -> StructType:
    return StructType([*df.select(*keys).schema, *StructType.fromDDL(ddl)])


def _prepend_key_columns(group: pa.Table, keys: list[str], columns: dict) -> pa.Table:
    repeated_keys = group.select(keys).take(np.zeros(len(columns["bit"]), int))
    return pa.table(dict(zip(keys, repeated_keys.columns)) | columns)

"""Unit tests for recurrences: hand-computed values and resuming from saved state at any bar."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.functions.recurrences import (
    AverageTrueRange,
    Ema,
    ParabolicSar,
    LaggedOutput,
    Scan,
    SpreadEma,
    TrailingMoments,
)

NAN = np.nan
BARS = {
    "high": [12, 14, 16, 13, 10, 6, 17],
    "low": [9, 11, 13, 8, 7, 6, 7],
    "close": [12, 14, 13, 9, 7, 6, 15],
}
SCAN = Scan(
    [
        Ema(2),
        Ema(3),
        SpreadEma(2, "ema_2", "ema_3", "signal"),
        AverageTrueRange(3),
        ParabolicSar(),
        TrailingMoments(3),
        LaggedOutput("ema_3"),
    ]
)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("ema_3", [NAN, NAN, 13, 11, 9, 7.5, 11.25]),
        ("previous_ema_3", [NAN, NAN, NAN, 13, 11, 9, 7.5]),
        ("true_range", [3, 3, 3, 5, 3, 1, 11]),
        ("sar", [NAN, NAN, NAN, NAN, 16, 15.64, 6]),
        ("sar_turn", [NAN, NAN, NAN, -1, NAN, NAN, 1]),
        ("sma_3", [NAN, NAN, 13, 12, 9.666667, 7.333333, 9.333333]),
        ("stdev_3", [NAN, NAN, 0.816497, 2.160247, 2.494438, 1.247219, 4.027682]),
    ],
)
def test_outputs_match_hand_computed_values(name, expected):
    outputs, _ = SCAN.advance(None, BARS)
    np.testing.assert_allclose(outputs[name], expected, atol=1e-6)


@settings(deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(*[st.integers(-5, 40)] * 3), min_size=1, max_size=40),
    pauses=st.lists(st.integers(0, 40), max_size=6),
)
def test_chunked_scan_exactly_matches_single_pass(rows, pauses):
    prices = np.array(rows) / 7
    expected_outputs, expected_state = SCAN.advance(None, dict(zip(BARS, prices.T)))

    state, chunk_outputs = None, []
    for chunk in np.split(prices, sorted(pauses)):
        outputs, state = SCAN.advance(state, dict(zip(BARS, chunk.T)))
        chunk_outputs.append(outputs)
    np.testing.assert_array_equal(state, expected_state)
    for name in SCAN.outputs:
        actual = np.concatenate([chunk_output[name] for chunk_output in chunk_outputs])
        np.testing.assert_array_equal(actual, expected_outputs[name])


def test_stdev_is_exactly_zero_after_spike_leaves_window():
    outputs, _ = Scan([TrailingMoments(120)]).advance(
        None, {"close": [1e12] + [10.1] * 1000}
    )
    assert outputs["stdev_120"][119] > 0
    assert (outputs["stdev_120"][120:] == 0).all()


def test_period_must_be_positive():
    with pytest.raises(ValueError, match="at least one bar"):
        Ema(0)

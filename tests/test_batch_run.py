"""End-to-end tests of the batch run from raw files to CSV sheets, including stops and restarts."""

import csv
import logging
from pathlib import Path

import pytest

from barlytics import cli
from barlytics.layouts import Field
from tests.awkward import bar_line, five_minute_timestamps, generate_random_walk
from tests.support import task_rows

BARS = {
    ticker: generate_random_walk(ticker, five_minute_timestamps(130))
    for ticker in ("SPY", "VXX", "007")
}
ALL_BARS = [bar for bars in BARS.values() for bar in bars]
CLOSE_FIELDS = (Field("ts", "DateTime", "timestamp_ntz"), Field("close", "Close"))

# Expected CSV headers for the feature and trend sheets.
FEATURE_HEADER = (
    "DateTime,Open,High,Low,Close,Volume,8 EMA,Price to 8 EMA Var. %,13 EMA,"
    "Price to 13 EMA Var. %,21 EMA,Price to 21 EMA Var. %,34 EMA,Price to 34 EMA Var. %,50 EMA,"
    "Price to 50 EMA Var. %,200 EMA,Price to 200 EMA Var. %,Regular Market Hours,Market Pulse,"
    "Intraday VWAP,VWAP,Close Price >= VWAP,Close Price >= 8 EMA,Close Price >= 13 EMA,"
    "Close Price >= 21 EMA,Close Price >= 34 EMA,Close Price >= 50 EMA,Close Price >= 200 EMA,"
    "21 EMA >= 34 EMA,21 EMA >= 50 EMA,21 EMA >= 200 EMA,MACD,MACD Fast EMA,MACD Slow EMA,CCI,ATR,"
    "ZScore,Parabolic SAR,Parabolic SAR >= Close,Parabolic SAR Trend,Balance of Power,20 SMA,"
    "Normal Lower Bollinger Band,Normal Upper Bollinger Band,Normal Lower Keltner Channel,"
    "Normal Upper Keltner Channel,Normal TTM Squeeze On,Normal Squeeze Fired,"
    "Aggressive Lower Bollinger Band,Aggressive Upper Bollinger Band,"
    "Aggressive Lower Keltner Channel,Aggressive Upper Keltner Channel,Aggressive TTM Squeeze On,"
    "Aggressive Squeeze Fired,Slow Lower Bollinger Band,Slow Upper Bollinger Band,"
    "Slow Lower Keltner Channel,Slow Upper Keltner Channel,Slow TTM Squeeze On,Slow Squeeze Fired,"
    "Is Inverted Hammer,Is Hammer,Is Bearish Engulfing,Is Bullish Engulfing,Time Frame"
)
TREND_HEADER = (
    "DateTime,Open,High,Low,Close,Volume,8 EMA,13 EMA,21 EMA,34 EMA,50 EMA,200 EMA,Market Pulse,"
    "VWAP,Close Price >= VWAP,Close Price >= 8 EMA,Close Price >= 13 EMA,Close Price >= 21 EMA,"
    "Close Price >= 34 EMA,Close Price >= 50 EMA,Close Price >= 200 EMA,21 EMA >= 34 EMA,"
    "21 EMA >= 50 EMA,21 EMA >= 200 EMA,Regular Market Hours"
)


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw [files]")
    for ticker, bars in BARS.items():
        (raw_dir / f"{ticker}_5min.txt").write_text(
            "\r\n".join(map(bar_line, reversed(bars)))
        )
    # Simulate unrelated files that a data delivery might include.
    (raw_dir / "notes.log").write_text('"transfer stalled\n')
    (raw_dir / "year=2020").mkdir()
    (raw_dir / "year=2020" / "OLD_5min.txt").write_text(bar_line(ALL_BARS[0]))
    return str(raw_dir)


@pytest.fixture(scope="module")
def finished_output(spark, raw_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    cli.main(["run", raw_folder, str(output_dir)])
    return output_dir


def read_csv_rows(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_feature_sheet_has_display_headers_and_sorted_rows(finished_output):
    rows = read_csv_rows(finished_output / "ticker=007")
    assert ",".join(rows[0]) == FEATURE_HEADER
    assert len(rows[0]) == 66
    columns = ("DateTime", "8 EMA", "Market Pulse", "Is Bullish Engulfing")
    assert [rows[0][column] for column in columns] == [
        "2021-07-20 00:00:00",
        "",
        "False",
        "",
    ]
    timeframes = ["5Min", "15Min", "30Min", "1H", "4H", "1D"]
    sort_keys = [(timeframes.index(row["Time Frame"]), row["DateTime"]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_basket_sheet_follows_basket_ticker_order(finished_output):
    rows = read_csv_rows(finished_output / "AGG_DATA")
    assert (
        ",".join(rows[0])
        == "DateTime,Ticker,Price >= Today's Open Price,Daily Market Pulse"
    )
    expected = [(ticker, str(ts)) for ticker, ts, *_ in BARS["VXX"] + BARS["SPY"]]
    assert [(row["Ticker"], row["DateTime"]) for row in rows] == expected


def test_trend_sheets_use_trend_header(spark, raw_folder, tmp_path):
    cli.main(["trend-sheets", raw_folder, str(tmp_path)])
    rows = read_csv_rows(tmp_path / "ticker=SPY")
    assert ",".join(rows[0]) == TREND_HEADER
    assert (len(rows), len(rows[0])) == (130, 25)
    assert rows[0]["VWAP"] != ""

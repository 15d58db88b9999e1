"""A small edge-case dataset. All tickers, prices and corrupted text are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barlytics.settings import BASKET
from barlytics.sources.tables import SCHEMAS
from tests.support import create_arrow_table

FIRST_DAY = datetime(2021, 7, 20)
FEED_DAY = FIRST_DAY + timedelta(days=100)
EDGE_CASE_TICKERS = (
    "spy",
    "SPY ",
    "007",
    "A.B",
    "a/b=c%20:d",
    "_X",
    "",
    "Ünï",
    "𝒳",
    'Q,"R"',
    "[*]",
)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_random_walk(
    ticker: str, timestamps: list[datetime], seed: int = 0
) -> list[tuple]:
    """Generate realistic OHLCV bars, with low-volatility periods in which squeezes form."""
    rng = random.Random(f"{ticker}{seed}")
    close = 50.0
    bars = []
    for index, ts in enumerate(timestamps):
        volatility = 0.02 if index // 150 % 2 else 0.5
        open_price = round(close + rng.gauss(0, volatility / 3), 4)
        close = round(open_price + rng.gauss(0, volatility), 4)
        high = round(max(open_price, close) + rng.expovariate(12), 4)
        low = round(min(open_price, close) - rng.expovariate(12), 4)
        bars.append(
            (ticker, ts, open_price, high, low, close, int(rng.paretovariate(1) * 100))
        )
    return bars


def five_minute_timestamps(count: int, start: datetime = FIRST_DAY) -> list[datetime]:
    return [start + timedelta(minutes=5 * index) for index in range(count)]


def write_edge_case_tables(output_dir: Path) -> str:
    bars = _bars()
    return write_tables(
        output_dir,
        bars=random.Random(1).sample(
            [(n - 50, *bar) for n, bar in enumerate(bars)], len(bars)
        ),
        bar_lines=_make_bar_lines(),
        bar_updates=make_bar_updates(),
        trades=trades(),
        candle_exports=_make_candle_exports(),
        vwap_anchors=_make_anchors(),
        output_files=[
            (name, 0, FEED_DAY)
            for name in ("SPY.csv", "GLD.CSV", "TLT.csv.bak", ".csv")
        ],
        comparison_rules=[
            (10, "same", "close", "close"),
            (9, None, "ema_8", "open"),
            (-1, "again", "ema_8", "open"),
            (2, "padded", "close ", "open"),
            (3, "unfinished", None, None),
        ],
    )


def _make_timestamps(days: range, *minutes: float) -> list[datetime]:
    return [
        FIRST_DAY + timedelta(days=day, minutes=minute)
        for day in days
        for minute in minutes
    ]


def _bars() -> list[tuple]:
    bars = generate_random_walk(
        "SPY",
        _make_timestamps(range(100), 0, 240, 565, 570, 572.5, 575, 955, 960, 960.01),
    )
    for ticker in BASKET[2:] + BASKET[:1]:
        bars += generate_random_walk(
            ticker,
            _make_timestamps(range(0, 100, 2 if ticker == "TLT" else 1), 570, 955),
        )
    for index, ticker in enumerate(EDGE_CASE_TICKERS):
        bars += generate_random_walk(
            ticker, _make_timestamps(range(index * 5, 95), 600)
        )
    # A nonexistent and an ambiguous New York time (DST transitions), plus a pre-epoch timestamp.
    dst_timestamps = [datetime(2021, 3, 14, 2, 35), datetime(2021, 11, 7, 1, 35)]
    bars += generate_random_walk(
        "CLOCK", [datetime(1969, 12, 31, 23, 59, 59, 500000), *dst_timestamps]
    )
    bars += [
        ("FLAT", ts, 8.0, 8.0, 8.0, 8.0, 0)
        for ts in _make_timestamps(range(80), 570, 700, 960)
    ]
    bars += [
        ("ONCE", FIRST_DAY, 1.0, 2.0, 0.5, 1.5, 7),
        ("BROKEN", None, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    bars += [
        ("ZERO", ts, 0.0, 0.0, 0.0, 0.0, -1) for ts in _make_timestamps(range(3), 600)
    ]

    restated_values = [
        (50.0, 51.0, 49.0, math.nan, 10),
        (None, 51.0, 49.0, 50.0, 10),
        (50.0, math.inf, -math.inf, 50.0, 10),
        (50.0, 51.0, 49.0, 50.0, None),
        (50.0, 51.0, 49.0, 0.0, 10),
        (50.0, 51.0, -4.0, -3.0, -1),
        (50.0, 49.0, 51.0, 50.0, 0),
        (50.0, 510.0, 49.0, 500.0, 2**40),
    ]
    for day, values in enumerate(restated_values):
        timestamps = _make_timestamps(range(day, 100, 45), 955)
        bars += [
            (ticker, ts, *values) for ticker in ("GLD", "USO") for ts in timestamps
        ]
    duplicate_ts = _make_timestamps(range(50, 51), 570)[0]
    return bars + [
        ("EEM", duplicate_ts, 50.0, 51.0, 49.0, 50.0, volume) for volume in range(1200)
    ]


def make_bar_updates() -> list[tuple]:
    """Build a change feed of inserts, updates, deletes, reinserts, historical corrections and duplicates."""
    new_bars = [
        bar
        for ticker in ("SPY", "GLD", "NEW", "")
        for bar in generate_random_walk(
            ticker, five_minute_timestamps(1200, FEED_DAY)[:: 4 if ticker else 60]
        )
    ]
    events = [(bar[1] + timedelta(minutes=5), *bar, False) for bar in new_bars]
    for index, (ticker, ts, *values) in enumerate(new_bars[::23]):
        deleted_at = ts + timedelta(minutes=(10, 11, 35, 600)[index % 4])
        events.append((deleted_at, ticker, ts, None, None, None, None, None, True))
        if index % 3:
            revised_values = (*values[:3], math.nan if index % 3 == 2 else values[0], 5)
            events.append(
                (deleted_at + timedelta(minutes=30), ticker, ts, *revised_values, False)
            )
    events += [
        (FEED_DAY, "ONCE", FIRST_DAY, None, None, None, None, None, True),
        (FEED_DAY, "NEVER", FIRST_DAY, 1.0, 1.0, 1.0, 1.0, 1, True),
        (FEED_DAY, "SPY", None, 1.0, 1.0, 1.0, 1.0, 1, False),
        (
            FEED_DAY,
            "USO",
            _make_timestamps(range(70, 71), 570)[0],
            50.0,
            50.5,
            49.5,
            50.25,
            3,
            False,
        ),
    ]
    events.sort(key=lambda event: event[0])
    messages = [(2**60 + 3 * index, *event) for index, event in enumerate(events)]
    return messages + messages[::50]


def trades() -> list[tuple]:
    rng, offsets = random.Random(2), [0, 299.5]
    rows = [
        (
            trade_id,
            rng.choice(["SPY", "SPY", "GLD", "ELSE"]),
            FEED_DAY
            + timedelta(seconds=60 * rng.randrange(0, 3000, 20) + rng.choice(offsets)),
            round(rng.gauss(50, 1), 1),
            rng.randrange(1, 500),
        )
        for trade_id in range(600)
    ]
    edge_cases = [
        (None, 1.0, 1),
        (FEED_DAY, math.nan, 1),
        (FEED_DAY, 0.0, 1),
        (FEED_DAY, 1.0, 0),
    ]
    edge_cases += [(FEED_DAY, 1e30, 5), (FEED_DAY, math.inf, 5), (FEED_DAY, 1.0, None)]
    return (
        rows
        + rows[::40]
        + [(-1 - index, "SPY", *row) for index, row in enumerate(edge_cases)]
    )


def bar_line(bar: tuple) -> str:
    return ",".join(map(str, bar[1:]))


def _make_bar_lines() -> list[tuple]:
    ts = "2021-07-20 09:30:00"
    edge_case_lines = [
        "time,open,high,low,close,volume",
        "",
        "   ",
        f" {ts} , +5e1 , 51. , .49e2 , 50 , +999999 ",
        f"{ts},1,2,0.5,1.5",
        f"{ts},1,2,0.5,1.5,7,",
        f'{ts},"1,2,0.5,1.5,7',
        f"{ts},1d,2,0.5,1.5,7",
        f"{ts},1e999,2,0.5,1.5,7",
        f"{ts},١,2,0.5,1.5,7",
        f"{ts},1,2,0.5,\t1.5,7",
        f"{ts},1,2,0.5,1.5,7.0",
        f"{ts},1,2,0.5,1.5,{2**63}",
        *(
            f"{invalid_ts},1,2,0.5,1.5,7"
            for invalid_ts in ("2021-02-29 10:00:00", "2021-7-20 09:30:00", "2021")
        ),
        "2021-03-14 02:30:00,1,2,0.5,1.5,7",
    ]
    file_names = (
        "SPY_5min.txt",
        "SPY_2.txt",
        "spy_5min.txt",
        "007_x",
        "a b+c%41[1]",
        "old/GLD_1",
    )
    timestamps = _make_timestamps(range(60), 570, 955)
    files = {
        name: [bar_line(bar) for bar in generate_random_walk(name, timestamps)]
        for name in file_names
    }
    files |= {
        "SPY_odd.txt": edge_case_lines,
        "year=2021/TLT_5min.txt": edge_case_lines,
        "notes.log": ["none"],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_candle_exports() -> list[tuple]:
    candles = [
        tuple(map(str, bar[2:6]))
        for bar in generate_random_walk("X", five_minute_timestamps(700))
    ]
    rows = [(1, 3 * index - 10, "X", *prices) for index, prices in enumerate(candles)]
    rows += [
        (2, 0, None, " 9 ", "+1.3e1", "8", "12"),
        (2, 1, None, "11", "", None, "10"),
    ]
    rows += [(2, 2, None, None, "12", "9", "10"), (3, 0, "ONE", "18", "20", "10", "19")]
    for export_id, invalid_price in enumerate(["1,5", "$3", "NaN", "1e999"], start=4):
        rows += [
            (export_id, 0, "Y", "1", "2", "1", "2"),
            (export_id, 5, "Y", "1", invalid_price, invalid_price, "2"),
        ]
    return rows


def _make_anchors() -> list[tuple]:
    timestamps = [None, datetime(1990, 1, 1), datetime(2050, 1, 1)]
    timestamps += _make_timestamps(range(40, 42), 0, 570, 571)
    pairs = [
        (ticker, ts)
        for ticker in ("SPY", "SPY", " SPY", "FLAT", "", None)
        for ts in timestamps
    ]
    return [(anchor_id, *pair, None) for anchor_id, pair in enumerate(pairs)]

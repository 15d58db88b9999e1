"""DuckDB building blocks for the reference SQL that the queries are tested against.

They follow the definitions as literally as SQL allows, using whole-series windows and recursive
CTEs that advance one bar at a time. Most helpers return one or more common table expressions.
"""

from collections.abc import Iterable, Mapping

from barlytics.settings import BASKET, COMPARISONS, EMA_PERIODS, KELTNER_WIDTHS

IS_VALID_BAR = """ts IS NOT NULL AND volume IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)"""
IN_BASKET = f"ticker IN {BASKET}"
OHLCV = """arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) AS close, sum(volume)::BIGINT AS volume"""
PULSE = "coalesce(ema_8 > ema_21 AND ema_21 > ema_34, false)"
REGULAR_HOURS = "ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'"
SERIES_WINDOW = "WINDOW w AS (PARTITION BY series ORDER BY n)"
COMPARISON_NAMES = ", ".join(f"{left}_ge_{right}" for left, right in COMPARISONS)

CLEAN_BARS_CTE = f"""clean AS (
    SELECT ticker, ts, open, high, low, close, volume FROM bars WHERE {IS_VALID_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY bar_id DESC) = 1)"""

POSITIVE_CLOSE_BARS_CTE = (
    f"{CLEAN_BARS_CTE}, priced AS (SELECT * FROM clean WHERE close > 0)"
)

LATEST_UPDATES_CTE = f"""deciding AS (
    SELECT * FROM bar_updates WHERE ts IS NOT NULL AND (withdrawn OR ({IS_VALID_BAR}))
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY update_id DESC) = 1)"""

MERGED_BARS_CTE = f"""{CLEAN_BARS_CTE}, {LATEST_UPDATES_CTE}, merged AS (
    SELECT * FROM clean ANTI JOIN deciding USING (ticker, ts)
    UNION ALL
    SELECT ticker, ts, open, high, low, close, volume FROM deciding WHERE NOT withdrawn)"""

VALID_TRADES_CTE = """real_trades AS (
    SELECT DISTINCT * FROM trades
    WHERE ts IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0)"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def parse_decimal(text_expr: str) -> str:
    """Build an expression that parses ``text_expr`` as a finite number, or null if invalid."""
    is_decimal = rf"regexp_full_match(trim({text_expr}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    number = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


PARSED_LINES_CTE = rf"""fields AS (
    SELECT *, split_part(file_name, '_', 1) AS ticker, string_split(line_text, ',') AS f
    FROM bar_lines WHERE NOT contains(file_name, '/')),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(f[1], ' '), '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(trim(f[1], ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
        {parse_decimal("f[2]")} AS open, {parse_decimal("f[3]")} AS high,
        {parse_decimal("f[4]")} AS low, {parse_decimal("f[5]")} AS close,
        CASE WHEN regexp_full_match(trim(f[6], ' '), '[+-]?\d+')
            THEN TRY_CAST(f[6] AS BIGINT) END AS volume
    FROM fields)"""


def file_bars_cte(name: str) -> str:
    """Parse the raw lines into valid bars, deduplicated by ticker and timestamp."""
    return f"""{PARSED_LINES_CTE}, {name} AS MATERIALIZED (
        SELECT ticker, ts, open, high, low, close, volume FROM parsed WHERE len(f) = 6 AND {IS_VALID_BAR}
        QUALIFY row_number() OVER (
            PARTITION BY ticker, ts ORDER BY (volume, open, high, low, close) DESC) = 1)"""


def slot(minutes: int | str = 5, ts: str = "ts") -> str:
    return f"time_bucket(to_minutes({minutes}), {ts})"


def resampled_bars_cte(name: str, source: str) -> str:
    """Resample ``source`` to the five longer timeframes."""
    return f"""{name} AS (
        SELECT * RENAME (bucket AS ts) FROM (
            SELECT ticker, timeframe, {slot("width")} AS bucket, {OHLCV}, count(*) AS bar_count
            FROM (SELECT *, unnest(['15Min', '30Min', '1H', '4H', '1D']) AS timeframe,
                unnest([15, 30, 60, 240, 1440]) AS width FROM {source})
            GROUP BY ALL))"""


def all_timeframes_cte(name: str, source: str) -> str:
    """Union the five-minute bars in ``source`` with the five resampled timeframes."""
    return f"""{resampled_bars_cte(f"{name}_longer", source)}, {name} AS (
        SELECT * EXCLUDE (bar_count) FROM {name}_longer
        UNION ALL BY NAME SELECT *, '5Min' AS timeframe FROM {source})"""


def numbered_series_cte(
    name: str, source: str, keys: str = "ticker", order: str = "ts"
) -> str:
    """Add a ``series`` ID and the row number ``n`` within each series."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series,
            row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS n
        FROM {source})"""


def daily_bars_cte(name: str, source: str) -> str:
    """Aggregate ``source`` into numbered daily bars with the previous close and daily return."""
    return f"""{name}_bars AS (
        SELECT ticker, ts::DATE AS trade_date, {OHLCV} FROM {source} GROUP BY ALL),
    {name}_returns AS (
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_close,
            close / previous_close - 1 AS daily_return
        FROM {name}_bars),
    {numbered_series_cte(name, f"{name}_returns", order="trade_date")}"""


ORDERED_SERIES_CTE = f"{CLEAN_BARS_CTE}, {numbered_series_cte('ordered', 'clean')}"


def with_smoothed_averages(
    name: str, source: str, averages: Mapping[str, tuple[str, int, str]]
) -> str:
    """Add smoothed averages, each specified as (input column, seed period, recurrence)."""
    initial_values = ", ".join(f"0::DOUBLE AS {average}" for average in averages)
    step_exprs = ", ".join(
        f"""CASE WHEN b.n < {period} THEN {average} + {input_col}
            WHEN b.n = {period} THEN ({average} + {input_col}) / {period} ELSE {recurrence} END"""
        for average, (input_col, period, recurrence) in averages.items()
    )
    output_exprs = ", ".join(
        f"CASE WHEN n >= {period} THEN {average} END AS {average}"
        for average, (_, period, _) in averages.items()
    )
    return f"""{name}_walk AS (
        SELECT DISTINCT series, 0::BIGINT AS n, {initial_values} FROM {source}
        UNION ALL
        SELECT b.series, b.n, {step_exprs}
        FROM {name}_walk w JOIN {source} b ON b.series = w.series AND b.n = w.n + 1),
    {name} AS (SELECT b.*, {output_exprs} FROM {source} b JOIN {name}_walk USING (series, n))"""


def with_emas(name: str, source: str, periods: Iterable[int] = (8, 21, 34)) -> str:
    recurrences = {n: f"ema_{n} + 2 / ({n} + 1) * (close - ema_{n})" for n in periods}
    return with_smoothed_averages(
        name,
        source,
        {f"ema_{n}": ("close", n, expr) for n, expr in recurrences.items()},
    )


def with_atr(name: str, source: str) -> str:
    wilder_smoothing = {"atr": ("true_range", 14, "(13 * atr + true_range) / 14")}
    return f"""{name}_ranges AS MATERIALIZED (
        SELECT *, greatest(high - low, abs(high - lag(close) OVER w),
            abs(low - lag(close) OVER w)) AS true_range
        FROM {source} {SERIES_WINDOW}),
    {with_smoothed_averages(name, f"{name}_ranges", wilder_smoothing)}"""


def with_sar(name: str, source: str) -> str:
    return f"""{name}_bounds AS MATERIALIZED (
        SELECT series, n, high, low,
            CASE WHEN n > 2 THEN least(lag(low) OVER w, lag(low, 2) OVER w) END AS cap,
            CASE WHEN n > 2 THEN greatest(lag(high) OVER w, lag(high, 2) OVER w) END AS base
        FROM {source} {SERIES_WINDOW}),
    {name}_walk AS (
        SELECT series, n, true AS rising, low AS level, high AS extreme, 0.02::DOUBLE AS factor,
            false AS turns, false AS turned_before
        FROM {name}_bounds WHERE n = 1
        UNION ALL
        SELECT series, n, rising <> flips, if(flips, extreme, moved),
            if(flips, if(rising, low, high), if(extends, if(rising, high, low), extreme)),
            if(flips, 0.02, if(extends, least(factor + 0.02, 0.2), factor)), flips, has_turned
        FROM (
            SELECT b.*, rising, extreme, factor, turns OR turned_before AS has_turned,
                level + factor * (extreme - level) AS free,
                if(rising, least(free, cap), greatest(free, base)) AS moved,
                if(rising, low < moved, high > moved) AS flips,
                if(rising, high > extreme, low < extreme) AS extends
            FROM {name}_walk w JOIN {name}_bounds b ON b.series = w.series AND b.n = w.n + 1)),
    {name} AS (
        SELECT b.*, rising, turns, CASE WHEN turned_before THEN level END AS sar,
            coalesce(sar >= close, false) AS sar_ge_close,
            coalesce(sar <= close, false) AS sar_trend
        FROM {source} b JOIN {name}_walk USING (series, n))"""


def with_squeeze(name: str, source: str) -> str:
    band_exprs = ", ".join(
        f"""sma_20 - 2 * stdev_120 AS {variant}_bb_lower, sma_20 + 2 * stdev_120 AS {variant}_bb_upper,
        sma_20 - {width} * atr AS {variant}_kc_lower, sma_20 + {width} * atr AS {variant}_kc_upper,
        coalesce({variant}_bb_lower > {variant}_kc_lower AND {variant}_bb_upper < {variant}_kc_upper, false)
            AS {variant}_squeeze_on"""
        for variant, width in KELTNER_WIDTHS.items()
    )
    fired_exprs = ", ".join(
        f"lag({variant}_squeeze_on, 1, false) OVER w AND NOT {variant}_squeeze_on AS {variant}_squeeze_fired"
        for variant in KELTNER_WIDTHS
    )
    return f"""{with_atr(f"{name}_atr", source)},
    {name}_frames AS (
        SELECT *, CASE WHEN n >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
            CASE WHEN n >= 120 THEN stddev_pop(close) OVER (w ROWS 119 PRECEDING) END AS stdev_120
        FROM {name}_atr {SERIES_WINDOW}),
    {name} AS (SELECT *, {fired_exprs} FROM (SELECT *, {band_exprs} FROM {name}_frames) {SERIES_WINDOW})"""


def with_trend(name: str, source: str, anchor_date: str = "2021-09-01") -> str:
    """Add the EMAs, MACD, per-bar and anchored VWAP, and trend flags."""
    flag_exprs = ", ".join(
        f"coalesce({a} >= {b}, false) AS {a}_ge_{b}" for a, b in COMPARISONS
    )
    deviation_exprs = ", ".join(
        f"(close - ema_{n}) / nullif(close, 0) AS ema_{n}_dev" for n in EMA_PERIODS
    )
    anchored_volume = f"CASE WHEN ts >= TIMESTAMP '{anchor_date}' THEN volume END"
    return f"""{with_emas(f"{name}_emas", source, (*EMA_PERIODS, 12, 26))},
    {name}_vwap AS (
        SELECT *, sum((high + low + close) / 3 * {anchored_volume}) OVER w
            / nullif(sum({anchored_volume}) OVER w, 0) AS vwap
        FROM {name}_emas {SERIES_WINDOW}),
    {name} AS (
        SELECT *, {flag_exprs}, {deviation_exprs}, {PULSE} AS market_pulse, {REGULAR_HOURS} AS regular_hours,
            CASE WHEN volume <> 0 THEN (high + low + close) / 3 END AS bar_vwap,
            ema_12 - ema_26 AS macd, ema_12 AS macd_fast_ema, ema_26 AS macd_slow_ema
        FROM {name}_vwap)"""


def with_oscillators(name: str, source: str) -> str:
    """Add the Commodity Channel Index (CCI) and Balance of Power."""
    return f"""{name}_frames AS (
        SELECT *, (high + low + close) / 3 AS typical_price,
            list((high + low + close) / 3) OVER (w ROWS 19 PRECEDING) AS prices,
            list((close - open) / nullif(high - low, 0)) OVER (w ROWS 13 PRECEDING) AS ratios
        FROM {source} {SERIES_WINDOW}),
    {name} AS (
        SELECT * EXCLUDE (prices, ratios, centre),
            CASE WHEN n >= 20 AND list_max(prices) > list_min(prices) THEN (typical_price - centre)
                / (0.015 * list_avg([abs(p - centre) FOR p IN prices])) END AS cci,
            CASE WHEN list_count(ratios) = 14 THEN list_avg(ratios) END AS bop
        FROM (SELECT *, list_avg(prices) AS centre FROM {name}_frames))"""


def with_price_action(name: str, source: str) -> str:
    return f"""{name} AS (
        SELECT * EXCLUDE (o1, c1, padded),
            coalesce(high - low > 3 * (open - close) AND (high - close) / padded > 0.6
                AND (high - open) / padded > 0.6, false) AS is_inverted_hammer,
            coalesce(high - low > 3 * (open - close) AND (close - low) / padded > 0.6
                AND (open - low) / padded > 0.6, false) AS is_hammer,
            CASE WHEN n > 1 THEN coalesce(open >= c1 AND c1 > o1 AND open > close AND o1 >= close
                AND open - close > c1 - o1, false) END AS is_bearish_engulfing,
            CASE WHEN n > 1 THEN coalesce(close >= o1 AND o1 > c1 AND close > open AND c1 >= open
                AND close - open > o1 - c1, false) END AS is_bullish_engulfing
        FROM (
            SELECT *, lag(open) OVER w AS o1, lag(close) OVER w AS c1,
                nullif(0.001 + high - low, 0) AS padded
            FROM {source} {SERIES_WINDOW}))"""


def features(source: str) -> str:
    """Build the full feature table from the clean bars in ``source``, as the ``features`` CTE."""
    return ",\n".join(
        [
            all_timeframes_cte("six", source),
            numbered_series_cte("six_ordered", "six", "ticker, timeframe"),
            with_trend("trend", "six_ordered"),
            with_sar("levels", "trend"),
            with_squeeze("squeezes", "levels"),
            with_oscillators("oscillators", "squeezes"),
            with_price_action("features", "oscillators"),
        ]
    )

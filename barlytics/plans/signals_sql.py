"""DuckDB SQL equivalents of the queries in :mod:`barlytics.plans.signals`."""

from barlytics.plans import inputs_sql as sql
from barlytics.settings import EMA_PERIODS

PULSE_RUNS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_emas("averaged", "ordered"),
    f"""marked AS (
        SELECT *, {sql.PULSE} AS pulse, count(*) FILTER (NOT {sql.PULSE}) OVER w AS run,
            lead(n) OVER w IS NULL AS is_last
        FROM averaged {sql.SERIES_WINDOW})""",
    """SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count,
        arg_min(close, ts) AS start_close, arg_max(close, ts) AS end_close,
        max(high) AS run_high, min(low) AS run_low, bool_or(is_last) AS is_open
    FROM marked WHERE pulse GROUP BY ticker, run""",
)

SQUEEZE_EPISODES = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_squeeze("squeezes", "ordered"),
    """squeezed AS (
        SELECT *, n - row_number() OVER (PARTITION BY ticker, variant ORDER BY n) AS run
        FROM (
            SELECT ticker, ts, n, unnest(['normal', 'aggressive', 'slow']) AS variant,
                unnest([normal_squeeze_on, aggressive_squeeze_on, slow_squeeze_on]) AS is_on
            FROM squeezes)
        WHERE is_on)""",
    """runs AS (
        SELECT ticker, variant, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count,
            max(n) AS last_n
        FROM squeezed GROUP BY ticker, variant, run)""",
    """SELECT r.* EXCLUDE (last_n), f.ts AS fired_ts,
        CASE WHEN f.close >= f.sma_20 THEN 'up' WHEN f.ts IS NOT NULL THEN 'down' END AS direction,
        CASE WHEN f.close > 0 THEN l.close / f.close - 1 END AS return_12
    FROM runs r LEFT JOIN squeezes f ON f.ticker = r.ticker AND f.n = last_n + 1
    LEFT JOIN ordered l ON l.ticker = r.ticker AND l.n = last_n + 13""",
)

EMA_CROSSOVERS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_emas("averaged", "ordered", (21, 34, 50, 200)),
    """crossings AS (
        SELECT *, ema_21 >= ema_slow AS above
        FROM (
            SELECT *, unnest([34, 50, 200]) AS slow_period,
                unnest([ema_34, ema_50, ema_200]) AS ema_slow
            FROM averaged)
        QUALIFY above <> lag(above) OVER (PARTITION BY ticker, slow_period ORDER BY n))""",
    """SELECT ticker, slow_period, ts, if(above, 'up', 'down') AS direction, close,
        ema_21 AS ema_fast, ema_slow,
        n - lag(n) OVER (PARTITION BY ticker, slow_period ORDER BY n) AS bars_since_cross
    FROM crossings""",
)

MACD_SIGNAL_CROSSES = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_emas("averaged", "ordered", (12, 26)),
    """lines AS MATERIALIZED (
        SELECT * REPLACE (n - 25 AS n), ema_12 - ema_26 AS macd FROM averaged WHERE n >= 26)""",
    sql.with_smoothed_averages(
        "signals",
        "lines",
        {"signal_line": ("macd", 9, "signal_line + 0.2 * (macd - signal_line)")},
    ),
    f"""SELECT ticker, ts, if(macd >= signal_line, 'up', 'down') AS direction,
        close, macd, signal_line
    FROM signals {sql.SERIES_WINDOW}
    QUALIFY (macd >= signal_line) <> lag(macd >= signal_line) OVER w""",
)

SAR_TREND_LEGS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_sar("levels", "ordered"),
    f"""legs AS (
        SELECT *, lead(n) OVER w AS next_n
        FROM (SELECT *, max(n) OVER (PARTITION BY series) AS last_n FROM levels)
        WHERE turns {sql.SERIES_WINDOW})""",
    """SELECT s.ticker, s.ts AS start_ts, e.ts AS end_ts, if(rising, 'long', 'short') AS direction,
        s.close AS entry_close, e.close AS exit_close, e.n - s.n AS bars_held,
        CASE WHEN s.close > 0 THEN if(rising, 1, -1) * (e.close / s.close - 1) END AS leg_return,
        next_n IS NULL AS is_open
    FROM legs s JOIN ordered e ON e.ticker = s.ticker AND e.n = coalesce(next_n, last_n)""",
)

PATTERN_FORWARD_RETURNS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.all_timeframes_cte("six", "clean"),
    sql.numbered_series_cte("ordered", "six", "ticker, timeframe"),
    sql.with_price_action("flagged", "ordered"),
    """signals AS (
        SELECT *, unnest([1, 5, 20]) AS horizon
        FROM (
            SELECT *,
                unnest(['any', 'hammer', 'inverted_hammer', 'bearish_engulfing',
                    'bullish_engulfing']) AS pattern,
                unnest([true, is_hammer, is_inverted_hammer, is_bearish_engulfing,
                    is_bullish_engulfing]) AS found
            FROM flagged)
        WHERE found)""",
    """SELECT s.timeframe, pattern, horizon, count(*) AS signal_count,
        avg(l.close / s.close - 1) AS mean_return,
        stddev_pop(l.close / s.close - 1) AS stdev_return,
        avg((l.close > s.close)::INT) AS up_share
    FROM signals s JOIN ordered l ON l.series = s.series AND l.n = s.n + horizon
    WHERE s.close > 0 AND l.close > 0 GROUP BY ALL""",
)

ENGULFING_BARRIER_OUTCOMES = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_atr("ranges", "ordered"),
    sql.with_price_action("flagged", "ranges"),
    """signals AS (
        SELECT ticker, ts, n, if(is_bullish_engulfing, 'long', 'short') AS side,
            if(side = 'long', close + 2 * atr, close - 2 * atr) AS target_price,
            if(side = 'long', close - atr, close + atr) AS stop_price
        FROM flagged WHERE (is_bullish_engulfing OR is_bearish_engulfing) AND atr > 0)""",
    """exits AS (
        SELECT s.ticker, s.ts, l.ts AS exit_ts, (l.n - s.n)::INT AS bars_held,
            CASE WHEN if(side = 'long', low <= stop_price, high >= stop_price) THEN 'stop'
                WHEN if(side = 'long', high >= target_price, low <= target_price) THEN 'target'
                WHEN bars_held = 78 THEN 'timeout' END AS outcome
        FROM signals s JOIN ordered l ON l.ticker = s.ticker AND l.n BETWEEN s.n + 1 AND s.n + 78
        WHERE outcome IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY s.ticker, s.ts ORDER BY l.n) = 1)""",
    """SELECT ticker, ts, side, target_price, stop_price, coalesce(outcome, 'open') AS outcome,
        exit_ts, bars_held
    FROM signals LEFT JOIN exits USING (ticker, ts)""",
)

PULSE_STRATEGY_PERFORMANCE = sql.build_query(
    sql.POSITIVE_CLOSE_BARS_CTE,
    sql.numbered_series_cte("ordered", "priced"),
    sql.with_emas("averaged", "ordered"),
    f"""positions AS (
        SELECT *, lag({sql.PULSE}, 1, false) OVER w AS held,
            lag({sql.PULSE}, 2, false) OVER w AS was_held, close / lag(close) OVER w AS growth
        FROM averaged {sql.SERIES_WINDOW})""",
    f"""curve AS (
        SELECT *, product(if(held, growth, 1)) OVER w AS equity FROM positions {sql.SERIES_WINDOW})""",
    f"""SELECT ticker, count(*) FILTER (held) AS bars_held,
        count(*) FILTER (held AND NOT was_held) AS entries,
        arg_max(equity, n) - 1 AS strategy_return,
        arg_max(close, n) / arg_min(close, n) - 1 AS hold_return,
        max(1 - equity / peak) AS max_drawdown
    FROM (SELECT *, max(equity) OVER w AS peak FROM curve {sql.SERIES_WINDOW}) GROUP BY ticker""",
)

EMA_PAIR_SWEEP = sql.build_query(
    sql.POSITIVE_CLOSE_BARS_CTE,
    sql.numbered_series_cte("ordered", "priced"),
    sql.with_emas("averaged", "ordered", EMA_PERIODS),
    f"""averages AS (
        SELECT ticker, n, close, unnest({list(EMA_PERIODS)}) AS period,
            unnest([{", ".join(f"ema_{period}" for period in EMA_PERIODS)}]) AS ema
        FROM averaged)""",
    """positions AS (
        SELECT f.ticker, f.period AS fast_period, s.period AS slow_period,
            coalesce(lag(f.ema >= s.ema) OVER w, false) AS held,
            coalesce(lag(f.ema >= s.ema, 2) OVER w, false) AS was_held,
            ln(f.close / lag(f.close) OVER w) AS gain
        FROM averages f JOIN averages s ON f.ticker = s.ticker AND f.n = s.n AND f.period < s.period
        WINDOW w AS (PARTITION BY f.ticker, f.period, s.period ORDER BY f.n))""",
    """SELECT ticker, fast_period, slow_period, count(*) FILTER (held) AS bars_held,
        count(*) FILTER (held AND NOT was_held) AS entries, sum(if(held, gain, 0)) AS log_return
    FROM positions GROUP BY ALL""",
)

FREQUENT_SIGNAL_SETS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_trend("trend", "ordered"),
    sql.with_sar("levels", "trend"),
    sql.with_squeeze("squeezes", "levels"),
    f"""cases AS (
        SELECT ticker, ts, went_up, coalesce(list(name ORDER BY name) FILTER (holds), []) AS names
        FROM (
            UNPIVOT (SELECT *, lead(close) OVER w > close AS went_up FROM squeezes {sql.SERIES_WINDOW})
            ON market_pulse, sar_trend, normal_squeeze_on, {sql.COMPARISON_NAMES}
            INTO NAME name VALUE holds)
        WHERE went_up IS NOT NULL GROUP BY ALL)""",
    """subsets AS (
        SELECT []::TEXT[] AS chosen, names AS rest, count(*) AS total, count_if(went_up) AS ups
        FROM cases GROUP BY names
        UNION ALL
        SELECT unnest([chosen, list_append(chosen, rest[1])]), rest[2:], total, ups
        FROM subsets WHERE len(rest) > 0)""",
    """SELECT array_to_string(chosen, ',') AS signals, len(chosen)::INT AS set_size,
        sum(total)::BIGINT AS case_count, sum(ups)::BIGINT AS up_count
    FROM subsets WHERE len(rest) = 0 AND len(chosen) > 0
    GROUP BY chosen HAVING 5 * case_count >= (SELECT count(*) FROM cases)""",
)

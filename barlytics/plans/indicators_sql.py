"""DuckDB reference SQL for the queries in :mod:`barlytics.plans.indicators`."""

from barlytics.layouts import FEATURE_SHEET
from barlytics.plans import inputs_sql as sql
from barlytics.settings import EMA_PERIODS, LONGER_TIMEFRAMES

FEATURE_TABLE = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.features("clean"),
    f"SELECT ticker, {', '.join(field.name for field in FEATURE_SHEET)} FROM features",
)

EMA_RIBBON = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_trend("trend", "ordered"),
    f"""SELECT ticker, ts, close, {", ".join(f"ema_{n}, ema_{n}_dev" for n in EMA_PERIODS)}
    FROM trend""",
)

TREND_FEATURES = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_trend("trend", "ordered"),
    f"""SELECT ticker, ts, regular_hours, market_pulse, bar_vwap, vwap, {sql.COMPARISON_NAMES}
    FROM trend""",
)

MACD = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_emas("averaged", "ordered", (12, 26)),
    """SELECT ticker, ts, ema_12 - ema_26 AS macd, ema_12 AS macd_fast_ema, ema_26 AS macd_slow_ema
    FROM averaged""",
)

CCI = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_oscillators("oscillators", "ordered"),
    "SELECT ticker, ts, typical_price, cci FROM oscillators",
)

ATR = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_atr("ranges", "ordered"),
    "SELECT ticker, ts, true_range, atr FROM ranges",
)

PARABOLIC_SAR = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_sar("levels", "ordered"),
    "SELECT ticker, ts, sar, sar_ge_close, sar_trend FROM levels",
)

BALANCE_OF_POWER = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_oscillators("oscillators", "ordered"),
    "SELECT ticker, ts, bop FROM oscillators",
)

TTM_SQUEEZE = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_squeeze("squeezes", "ordered"),
    """SELECT ticker, ts, sma_20, stdev_120, atr,
        COLUMNS('^normal_'), COLUMNS('^aggressive_'), COLUMNS('^slow_')
    FROM squeezes""",
)

ROLLING_ZSCORE = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    """SELECT ticker, ts, CASE WHEN n >= 120 THEN avg(close) OVER w END AS mean_120,
        CASE WHEN n >= 120 THEN stddev_pop(close) OVER w END AS stdev_120,
        (close - mean_120) / nullif(stdev_120, 0) AS zscore
    FROM ordered WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS 119 PRECEDING)""",
)

SESSION_VWAP = sql.build_query(
    sql.CLEAN_BARS_CTE,
    """SELECT ticker, ts, session_date, (sum(volume) OVER w)::BIGINT AS session_volume,
        sum((high + low + close) / 3 * volume) OVER w / nullif(session_volume, 0) AS vwap,
        coalesce(close >= vwap, false) AS close_ge_vwap
    FROM (SELECT *, (ts - INTERVAL 570 MINUTE)::DATE AS session_date FROM clean)
    WINDOW w AS (PARTITION BY ticker, session_date ORDER BY ts)""",
)

USER_ANCHORED_VWAP = sql.build_query(
    sql.CLEAN_BARS_CTE,
    """SELECT *, coalesce(last_close >= vwap, false) AS close_ge_vwap FROM (
        SELECT anchor_id, a.ticker, anchor_ts, count(ts) AS bar_count,
            coalesce(sum(c.volume), 0)::BIGINT AS volume,
            sum((high + low + close) / 3 * c.volume) / nullif(sum(c.volume), 0) AS vwap,
            arg_max(close, ts) AS last_close
        FROM vwap_anchors a LEFT JOIN clean c ON c.ticker = a.ticker AND ts >= anchor_ts
        GROUP BY ALL)""",
)

CONFIGURED_COMPARISONS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    sql.with_emas("averaged", "ordered", EMA_PERIODS),
    """operands AS (
        UNPIVOT averaged ON open, high, low, close, COLUMNS('^ema_')
        INTO NAME name VALUE amount)""",
    """holding AS (
        SELECT l.ticker, l.ts, rule_id
        FROM comparison_rules JOIN operands l ON l.name = left_column
        JOIN operands r ON r.name = right_column AND r.ticker = l.ticker AND r.ts = l.ts
        WHERE l.amount >= r.amount)""",
    """SELECT ticker, ts, coalesce(string_agg(rule_id, ',' ORDER BY rule_id), '') AS rules_met,
        count(rule_id)::INT AS met_count
    FROM clean LEFT JOIN holding USING (ticker, ts) GROUP BY ALL""",
)

_COMPLETED_BUCKET_JOINS = " ".join(
    f"""ASOF LEFT JOIN (
        SELECT ticker, ts + INTERVAL {minutes} MINUTE AS ts, pulse AS pulse_{timeframe.lower()}
        FROM pulses WHERE timeframe = '{timeframe}') USING (ticker, ts)"""
    for timeframe, minutes in LONGER_TIMEFRAMES.items()
)

MULTI_TIMEFRAME_PULSE = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.all_timeframes_cte("six", "clean"),
    sql.numbered_series_cte("ordered", "six", "ticker, timeframe"),
    sql.with_emas("averaged", "ordered"),
    f"pulses AS MATERIALIZED (SELECT ticker, timeframe, ts, {sql.PULSE} AS pulse FROM averaged)",
    f"""aligned AS (
        SELECT ticker, ts, coalesce(COLUMNS('^pulse_'), false)
        FROM (SELECT ticker, ts, pulse AS pulse_5min FROM pulses WHERE timeframe = '5Min')
        {_COMPLETED_BUCKET_JOINS})""",
    "SELECT *, list_sum([*COLUMNS('^pulse_')]::INT[])::INT AS timeframes_up FROM aligned",
)

LATEST_SIGNAL_SCREEN = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.features("clean"),
    f"""latest AS (
        SELECT ticker, timeframe, ts, close, market_pulse, sar_trend, normal_squeeze_on,
            list_sum([{sql.COMPARISON_NAMES}]::INT[])::INT AS flags_met,
            n - max(if(normal_squeeze_fired, n, NULL)) OVER (PARTITION BY series)
                AS bars_since_fired,
            ts::DATE = max(ts::DATE) OVER () AS is_current
        FROM features QUALIFY n = max(n) OVER (PARTITION BY series))""",
    """SELECT *, CASE WHEN is_current THEN
        rank() OVER (PARTITION BY timeframe, is_current ORDER BY flags_met DESC)
        END::INT AS screen_rank
    FROM latest""",
)

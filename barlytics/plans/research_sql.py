"""DuckDB SQL equivalents of the queries in :mod:`barlytics.plans.research`."""

from barlytics.operators.significance import SIGNALS
from barlytics.plans import inputs_sql as sql
from barlytics.settings import LONGER_TIMEFRAMES


def _rotation_cte(max_holdings: int = 10, period: str = "week", cost: float = 0) -> str:
    """Build CTEs for rebalance ``picks``, positions ``held`` into each date and equity ``curve``."""
    return f"""{sql.CLEAN_BARS_CTE}, {sql.daily_bars_cte("days", "clean")}, {sql.with_emas("averaged", "days")},
    priced AS MATERIALIZED (SELECT * FROM averaged WHERE close > 0),
    dates AS (
        SELECT *, lag(period_start) OVER (ORDER BY trade_date) AS bought_on
        FROM (
            SELECT DISTINCT trade_date, min(trade_date)
                OVER (PARTITION BY date_trunc('{period}', trade_date)) AS period_start
            FROM priced)),
    picks AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY bought_on) AS weight
        FROM (
            SELECT trade_date AS bought_on, ticker, close AS paid
            FROM priced JOIN dates USING (trade_date)
            WHERE trade_date = period_start AND {sql.PULSE}
            QUALIFY row_number() OVER (PARTITION BY trade_date
                ORDER BY (close - ema_34) / close DESC, ticker) <= {max_holdings})),
    held AS (
        SELECT h.trade_date, h.ticker, weight * close / paid AS worth,
            sum(worth) OVER (PARTITION BY h.trade_date) AS growth
        FROM (SELECT * FROM dates JOIN picks USING (bought_on)) h
        ASOF JOIN priced p ON p.ticker = h.ticker AND p.trade_date <= h.trade_date),
    moves AS (
        SELECT trade_date, max(growth) AS growth,
            sum(abs(coalesce(weight, 0) - coalesce(worth / growth, 0))) AS traded
        FROM held FULL JOIN (SELECT * RENAME (bought_on AS trade_date) FROM picks)
            USING (trade_date, ticker)
        GROUP BY ALL),
    factors AS (
        SELECT *, if(trade_date = period_start, coalesce(traded, 0), 0) AS turnover,
            coalesce(growth, 1) * (1 - {cost} * turnover) AS factor
        FROM dates LEFT JOIN moves USING (trade_date)),
    curve AS (
        SELECT *, 1 - equity / greatest(max(equity) OVER (ORDER BY trade_date), 1) AS drawdown
        FROM (
            SELECT *, factor * coalesce(product(factor) FILTER (trade_date = period_start) OVER (
                ORDER BY trade_date ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 1) AS equity
            FROM factors))"""


def _build_performance_query(max_holdings: int, period: str) -> str:
    return sql.build_query(
        _rotation_cte(max_holdings, period, cost=0.001),
        f"""SELECT '{period}' AS period, {max_holdings} AS max_holdings,
            arg_max(equity, trade_date) - 1 AS total_return, max(drawdown) AS max_drawdown,
            sum(turnover) AS turnover, stddev_pop(gain) * sqrt(252) AS volatility,
            avg(gain) / nullif(stddev_pop(gain), 0) * sqrt(252) AS sharpe_ratio
        FROM (
            SELECT *, equity / lag(equity, 1, 1) OVER (ORDER BY trade_date) - 1 AS gain
            FROM curve)
        HAVING count(*) > 0""",
    )


PORTFOLIO_ROTATION_BACKTEST = sql.build_query(
    _rotation_cte(),
    """SELECT trade_date, equity,
        (SELECT count(*) FROM picks p WHERE p.bought_on = period_start)::INT AS holding_count,
        turnover, drawdown
    FROM curve""",
)

PORTFOLIO_POSITIONS = sql.build_query(
    _rotation_cte(),
    """periods AS (
        SELECT trade_date AS bought_on, equity, row_number() OVER w AS period_no,
            lead(trade_date) OVER w AS sold_on
        FROM curve WHERE trade_date = period_start WINDOW w AS (ORDER BY trade_date))""",
    """legs AS (
        SELECT h.*, p.close,
            period_no - row_number() OVER (PARTITION BY h.ticker ORDER BY period_no) AS stint
        FROM (SELECT * FROM picks JOIN periods USING (bought_on)) h
        ASOF JOIN priced p
            ON p.ticker = h.ticker AND p.trade_date <= coalesce(sold_on, DATE '9999-12-31'))""",
    """SELECT ticker, min(bought_on) AS entry_date, arg_min(paid, bought_on) AS entry_price,
        arg_max_null(sold_on, bought_on) AS exit_date, arg_max(close, bought_on) AS last_price,
        count(*) AS period_count, sum(equity * weight / paid * (close - paid)) AS profit
    FROM legs GROUP BY ticker, stint""",
)

PORTFOLIO_ROTATION_SWEEP = "\nUNION ALL\n".join(
    f"({_build_performance_query(max_holdings, period)})"
    for period in ("week", "month")
    for max_holdings in (3, 10, 30)
)

_FORWARD_PRICES_CTE = f"""{sql.CLEAN_BARS_CTE}, {sql.features("clean")},
followed AS (
    SELECT *, lead(close) OVER w AS next_close,
        [next_close, lead(close, 5) OVER w, lead(close, 20) OVER w] AS later_closes
    FROM features {sql.SERIES_WINDOW})"""

# Pair each indicator value `x` with the forward return `y` at each horizon.
_INDICATOR_SAMPLES_CTE = f"""{_FORWARD_PRICES_CTE}, cases AS (
    SELECT timeframe, ts, indicator, horizon, round(raw, 6) AS x, later / close - 1 AS y
    FROM (
        UNPIVOT (
            SELECT timeframe, ts, close, ema_8_dev, ema_21_dev, ema_200_dev, cci, bop,
                macd / close AS macd, atr / close AS atr,
                unnest([1, 5, 20]) AS horizon, unnest(later_closes) AS later
            FROM followed WHERE close > 0)
        ON ema_8_dev, ema_21_dev, ema_200_dev, cci, bop, macd, atr
        INTO NAME indicator VALUE raw)
    WHERE later > 0)"""

INDICATOR_DECAY = sql.build_query(
    _INDICATOR_SAMPLES_CTE,
    """ranked AS (
        SELECT *, (rank() OVER (s ORDER BY x) - rank() OVER (s ORDER BY x DESC)) / 2 AS x_rank,
            (rank() OVER (s ORDER BY y) - rank() OVER (s ORDER BY y DESC)) / 2 AS y_rank
        FROM cases WINDOW s AS (PARTITION BY timeframe, ts, indicator, horizon))""",
    """sections AS (
        SELECT timeframe, indicator, horizon, count(*) AS size, corr(x_rank, y_rank) AS score
        FROM ranked GROUP BY timeframe, ts, indicator, horizon
        HAVING size >= 10 AND min(x) < max(x) AND min(y) < max(y))""",
    """SELECT timeframe, indicator, horizon, count(*) AS section_count,
        sum(size)::BIGINT AS case_count, avg(score) AS mean_score, stddev_pop(score) AS stdev_score
    FROM sections GROUP BY ALL""",
)

INDICATOR_PREDICTIVE_POWER = f"""
    SELECT * EXCLUDE (horizon) FROM ({INDICATOR_DECAY}) WHERE horizon = 1"""

INDICATOR_QUANTILE_RETURNS = sql.build_query(
    _INDICATOR_SAMPLES_CTE,
    """placed AS (
        SELECT *, y - avg(y) OVER s AS excess,
            1 + 5 * (rank() OVER (s ORDER BY x) + count(*) OVER (s ORDER BY x) - 1)
                // (2 * count(*) OVER s) AS fifth
        FROM cases WHERE horizon = 1 WINDOW s AS (PARTITION BY timeframe, ts, indicator)
        QUALIFY count(*) OVER s >= 10 AND min(x) OVER s < max(x) OVER s)""",
    """sections AS (
        SELECT timeframe, ts, indicator, fifth, count(*) AS size, avg(y) AS y, avg(excess) AS excess
        FROM placed GROUP BY ALL)""",
    """SELECT timeframe, indicator, fifth::INT AS quantile, count(*) AS section_count,
        sum(size)::BIGINT AS case_count, avg(y) AS mean_return, avg(excess) AS excess_return
    FROM sections GROUP BY ALL""",
)

SIGNAL_SIGNIFICANCE = sql.build_query(
    _FORWARD_PRICES_CTE,
    f"""cases AS MATERIALIZED (
        SELECT ticker, timeframe, series, n, next_close > close AS up,
            unnest({list(SIGNALS)}) AS signal, unnest([{", ".join(SIGNALS)}]) AS holds
        FROM followed WHERE next_close IS NOT NULL)""",
    """tests AS (
        SELECT ticker, timeframe, series, signal, count(*) AS case_count,
            count(*) FILTER (up) AS up_count, count(*) FILTER (holds) AS signal_count,
            count(*) FILTER (holds AND up) AS hit_count
        FROM cases GROUP BY ALL
        HAVING least(up_count, signal_count) > 0
            AND greatest(up_count, signal_count) < case_count)""",
    """shifts AS (
        SELECT series, signal, (u.n - s.n + case_count) % case_count AS shift, count(*) AS hits
        FROM tests JOIN (SELECT series, signal, n FROM cases WHERE holds) s USING (series, signal)
        JOIN (SELECT series, signal, n FROM cases WHERE up) u USING (series, signal)
        GROUP BY ALL)""",
    # Circular shifts with zero hits have no row in `shifts`, so they are counted separately.
    """p_values AS (
        SELECT ticker, timeframe, signal, case_count, up_count, signal_count, hit_count,
            (count(*) FILTER (abs(case_count * hits - centre) >= distance)
                + if(centre >= distance, case_count - count(*), 0)) / case_count AS p_value
        FROM (
            SELECT *, signal_count * up_count AS centre,
                abs(case_count * hit_count - centre) AS distance
            FROM tests)
        JOIN shifts USING (series, signal) GROUP BY 1, 2, 3, 4, 5, 6, 7, centre, distance)""",
    """SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value
    FROM (
        SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS scaled
        FROM p_values)""",
)


def _forming_bar_ema(period: int) -> str:
    return f"""if(n = {period}, list_avg(closes),
        old_{period} + 2 / ({period} + 1) * (close - old_{period})) AS ema_{period}"""


_REPLAY_EMA_PERIODS = (8, 21, 34, 12, 26)

FORMING_BAR_REPLAY = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.features("clean"),
    f"""buckets AS (
        SELECT ticker, timeframe, ts AS bucket_ts, series, n, market_pulse AS final_pulse,
            {", ".join(f"lag(ema_{period}) OVER w AS old_{period}" for period in _REPLAY_EMA_PERIODS)},
            lag(atr) OVER w AS old_atr,
            list(close) OVER (w ROWS BETWEEN 119 PRECEDING AND 1 PRECEDING) AS old_closes,
            sum(true_range) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS old_ranges
        FROM features {sql.SERIES_WINDOW})""",
    """stops AS (
        SELECT b.series, b.n, rising, extreme, level + factor * (extreme - level) AS free,
            if(rising, least(free, cap), greatest(free, base)) AS moved
        FROM levels_walk w JOIN levels_bounds b ON b.series = w.series AND b.n = w.n + 1
        WHERE turns OR turned_before)""",
    f"""so_far AS (
        SELECT ticker, timeframe, ts, bucket_ts, first(open) OVER w AS open,
            max(high) OVER w AS high, min(low) OVER w AS low, close,
            (sum(volume) OVER w)::BIGINT AS volume
        FROM (
            SELECT *, {sql.slot("width")} AS bucket_ts
            FROM (SELECT *, unnest({list(LONGER_TIMEFRAMES)}) AS timeframe,
                unnest({list(LONGER_TIMEFRAMES.values())}) AS width FROM clean))
        WINDOW w AS (PARTITION BY ticker, timeframe, bucket_ts ORDER BY ts))""",
    f"""stepped AS (
        SELECT *, {", ".join(map(_forming_bar_ema, _REPLAY_EMA_PERIODS))},
            if(n = 14, old_ranges + true_range, 13 * old_atr + true_range) / 14 AS atr
        FROM (
            SELECT *, list_append(old_closes, close) AS closes,
                greatest(high - low, abs(high - old_closes[-1]), abs(low - old_closes[-1]))
                    AS true_range
            FROM so_far JOIN buckets USING (ticker, timeframe, bucket_ts)))""",
    f"""SELECT ticker, timeframe, ts, bucket_ts, open, high, low, close, volume,
        ema_8, ema_21, ema_34, {sql.PULSE} AS market_pulse, ema_12 - ema_26 AS macd, atr,
        if(if(rising, low < moved, high > moved), extreme, moved) AS sar,
        n >= 120 AND 2 * list_stddev_pop(closes) < 1.5 * atr AS normal_squeeze_on, final_pulse
    FROM stepped LEFT JOIN stops USING (series, n)""",
)

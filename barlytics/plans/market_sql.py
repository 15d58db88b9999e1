"""DuckDB SQL equivalents of the queries in :mod:`barlytics.plans.market`."""

from barlytics.plans import inputs_sql as sql
from barlytics.settings import BASKET

DAILY_RETURNS_CTE = f"""{sql.POSITIVE_CLOSE_BARS_CTE}, {sql.daily_bars_cte("days", "priced")},
moves AS (SELECT * FROM days WHERE daily_return IS NOT NULL)"""

_CORRELATIONS_CTE = f"""{DAILY_RETURNS_CTE},
shared AS (
    SELECT a.ticker, b.ticker AS peer, trade_date, a.daily_return AS y, b.daily_return AS x
    FROM moves a JOIN moves b USING (trade_date) WHERE a.ticker <> b.ticker),
pairs AS (
    SELECT ticker, peer, count(*) AS shared_days,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
    FROM shared GROUP BY ticker, peer HAVING shared_days >= 60)"""

MARKET_BREADTH = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.daily_bars_cte("days", "clean"),
    sql.with_emas("averaged", "days", (8, 21, 34, 50, 200)),
    f"""dates AS (
        SELECT trade_date, count(*) AS ticker_count,
            count(*) FILTER (close > previous_close) AS advancing,
            count(*) FILTER (close < previous_close) AS declining,
            count(*) FILTER ({sql.PULSE}) AS in_pulse,
            count(*) FILTER (close >= ema_50) AS above_ema_50,
            count(*) FILTER (close >= ema_200) AS above_ema_200
        FROM averaged GROUP BY trade_date)""",
    """SELECT *,
        (sum(advancing - declining) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
    FROM dates""",
)

INTRADAY_BREADTH = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"""marked AS (
        SELECT ticker, ts, ts::DATE AS trade_date, {sql.slot()} AS slot,
            open >= first(open) OVER (PARTITION BY ticker, ts::DATE ORDER BY ts) AS up
        FROM clean)""",
    """grid AS (
        SELECT ticker, trade_date, slot, slot + INTERVAL 5 MINUTE AS slot_end
        FROM (SELECT DISTINCT trade_date, slot FROM marked)
        JOIN (SELECT DISTINCT trade_date, ticker FROM marked) USING (trade_date))""",
    """SELECT g.slot AS ts, count(*) FILTER (m.slot = g.slot) AS active_tickers,
        count(*) AS seen_tickers, count(*) FILTER (up) AS tickers_up,
        tickers_up / seen_tickers AS up_share
    FROM grid g ASOF JOIN marked m
        ON g.ticker = m.ticker AND g.trade_date = m.trade_date AND g.slot_end > m.ts
    GROUP BY g.slot""",
)

TOP_MOVERS = sql.build_query(
    DAILY_RETURNS_CTE,
    """SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
        (row_number() OVER (
            PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker
        ))::INT AS mover_rank,
        ticker, daily_return, close, volume
    FROM moves WHERE daily_return <> 0 QUALIFY mover_rank <= 10""",
)

RELATIVE_STRENGTH_RANK = sql.build_query(
    DAILY_RETURNS_CTE,
    f"""strengths AS (
        SELECT ticker, trade_date, close / lag(close, 20) OVER w - 1 AS return_20
        FROM days {sql.SERIES_WINDOW} QUALIFY n > 20)""",
    """SELECT s.*, s.return_20 - m.return_20 AS excess_return,
        rank() OVER (PARTITION BY s.trade_date ORDER BY s.return_20 DESC) AS strength_rank,
        count(*) OVER (PARTITION BY s.trade_date) AS ranked_tickers
    FROM strengths s LEFT JOIN strengths m ON m.ticker = 'SPY' AND m.trade_date = s.trade_date""",
)

RETURNS_BY_MARKET_REGIME = sql.build_query(
    DAILY_RETURNS_CTE,
    sql.with_emas("averaged", "days"),
    f"""standing AS (
        SELECT d.trade_date, arg_max({sql.PULSE}, a.trade_date) AS pulse
        FROM (SELECT DISTINCT trade_date FROM days) d JOIN averaged a ON a.trade_date < d.trade_date
        WHERE {sql.IN_BASKET} GROUP BY d.trade_date, ticker)""",
    """SELECT ticker, coalesce(in_pulse, 0)::INT AS regime, count(*) AS day_count,
        count(*) FILTER (daily_return > 0) AS up_days, avg(daily_return) AS mean_return,
        stddev_pop(daily_return) AS stdev_return
    FROM moves LEFT JOIN (SELECT trade_date, count_if(pulse) AS in_pulse FROM standing GROUP BY ALL)
        USING (trade_date)
    GROUP BY ALL""",
)

BASKET_CORRELATIONS = sql.build_query(
    _CORRELATIONS_CTE,
    f"""SELECT ticker, peer AS basket_ticker, shared_days, correlation
    FROM pairs WHERE peer IN {BASKET}""",
)

ROLLING_BETA = sql.build_query(
    _CORRELATIONS_CTE,
    """SELECT ticker, trade_date,
        CASE WHEN var_pop(x) OVER w > 0 THEN regr_slope(y, x) OVER w END AS beta,
        CASE WHEN var_pop(x) OVER w > 0 THEN regr_intercept(y, x) OVER w END AS alpha,
        CASE WHEN var_pop(x) OVER w > 0 AND var_pop(y) OVER w > 0
            THEN corr(y, x) OVER w END AS correlation
    FROM shared WHERE peer = 'SPY'
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER w = 60""",
)

CORRELATED_PEERS = sql.build_query(
    _CORRELATIONS_CTE,
    """SELECT ticker,
        (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INT AS peer_rank,
        peer, correlation, shared_days
    FROM pairs WHERE correlation IS NOT NULL QUALIFY peer_rank <= 5""",
)

CORRELATION_CLUSTERS = sql.build_query(
    _CORRELATIONS_CTE,
    "links AS MATERIALIZED (SELECT ticker, peer FROM pairs WHERE correlation >= 0.6)",
    """reach AS (
        SELECT DISTINCT ticker, ticker AS member FROM days
        UNION
        SELECT r.ticker, peer FROM reach r JOIN links l ON l.ticker = member)""",
    """SELECT ticker, min(member) AS cluster_name, count(*) AS cluster_size,
        (SELECT count(*) FROM links l WHERE l.ticker = r.ticker) AS link_count
    FROM reach r GROUP BY ticker""",
)

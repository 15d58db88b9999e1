"""DuckDB reference SQL for the queries in :mod:`barlytics.plans.basket`."""

from barlytics.plans import inputs_sql as sql
from barlytics.settings import BASKET

DAILY_CONTEXT = f"""{sql.daily_bars_cte("days", "clean")},
{sql.with_emas("averaged_days", "days")},
daily_rows AS (
    SELECT ticker, trade_date, open AS daily_open, close AS daily_close,
        {sql.PULSE} AS daily_market_pulse
    FROM averaged_days),
in_context AS (
    SELECT c.ticker, ts, ts = min(ts) OVER (PARTITION BY c.ticker, trade_date) AS is_first_bar,
        daily_open, open >= daily_open AS open_ge_daily_open, daily_market_pulse
    FROM clean c JOIN daily_rows d ON d.ticker = c.ticker AND trade_date = ts::DATE),
basket AS (
    SELECT ts, ticker, open_ge_daily_open, daily_market_pulse
    FROM in_context WHERE {sql.IN_BASKET})"""

MARKET_BASKET = sql.build_query(
    sql.CLEAN_BARS_CTE, DAILY_CONTEXT, "SELECT * FROM basket"
)

DAILY_OPEN_CONTEXT = sql.build_query(
    sql.CLEAN_BARS_CTE, DAILY_CONTEXT, "SELECT * FROM in_context"
)

BASKET_WIDE = sql.build_query(
    sql.CLEAN_BARS_CTE,
    DAILY_CONTEXT,
    "SELECT * FROM "
    + " NATURAL JOIN ".join(
        f"""(SELECT ts, open_ge_daily_open AS {ticker.lower()}_open_ge_daily_open,
            daily_market_pulse AS {ticker.lower()}_daily_market_pulse
        FROM basket WHERE ticker = '{ticker}')""" for ticker in BASKET
    ),
)

ASOF_DAILY_CONTEXT = sql.build_query(
    sql.CLEAN_BARS_CTE,
    DAILY_CONTEXT,
    "stamps AS (SELECT *, trade_date::TIMESTAMP AS ts FROM daily_rows)",
    """SELECT t.ticker, t.ts, coalesce(c.ts = t.ts, false) AS is_bar, close,
        daily_open, daily_close, daily_market_pulse
    FROM (SELECT ticker, ts FROM clean UNION SELECT ticker, ts FROM stamps) t
    ASOF LEFT JOIN clean c ON t.ticker = c.ticker AND t.ts >= c.ts
    ASOF LEFT JOIN stamps s ON t.ticker = s.ticker AND t.ts >= s.ts""",
)

FEATURES_WITH_BASKET = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    DAILY_CONTEXT,
    sql.with_emas("averaged", "ordered"),
    f"""SELECT a.ticker, a.ts, close, {sql.PULSE} AS market_pulse,
        count(b.ticker)::INT AS basket_count,
        (count(*) FILTER (open_ge_daily_open))::INT AS basket_above_open,
        (count(*) FILTER (daily_market_pulse))::INT AS basket_in_pulse,
        bool_or(open_ge_daily_open) FILTER (b.ticker = 'SPY') AS spy_above_open,
        bool_or(daily_market_pulse) FILTER (b.ticker = 'SPY') AS spy_in_pulse
    FROM averaged a LEFT JOIN basket b ON a.ts = b.ts GROUP BY ALL""",
)

MARKET_CHECKLIST = sql.build_query(
    sql.CLEAN_BARS_CTE,
    DAILY_CONTEXT,
    f"""checks AS (
        SELECT s.trade_date, {sql.PULSE} AS market_pulse,
            coalesce(s.close >= ema_8 AND s.close >= ema_21 AND s.close >= ema_34, false)
                AS above_averages,
            t.close > t.previous_close AS bonds_up, g.close > g.previous_close AS gold_up
        FROM averaged_days s
        LEFT JOIN days t ON t.ticker = 'TLT' AND t.trade_date = s.trade_date
        LEFT JOIN days g ON g.ticker = 'GLD' AND g.trade_date = s.trade_date
        WHERE s.ticker = 'SPY')""",
    """SELECT *,
        list_sum([market_pulse, above_averages, bonds_up, gold_up]::INT[])::INT AS checks_met
    FROM checks""",
)

"""DuckDB reference SQL for the queries in :mod:`barlytics.plans.history`."""

from barlytics.operators.significance import SIGNALS
from barlytics.plans import inputs_sql as sql
from barlytics.settings import PRICES

# Historical bars and valid updates, numbered per bar in the order they are applied.
EVENTS = f"""{sql.CLEAN_BARS_CTE}, events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY update_id NULLS FIRST) AS n
    FROM (
        SELECT DISTINCT * FROM bar_updates WHERE ts IS NOT NULL AND (withdrawn OR ({sql.IS_VALID_BAR}))
        UNION ALL BY NAME SELECT *, false AS withdrawn FROM clean))"""

BAR_VERSION_HISTORY = sql.build_query(
    EVENTS,
    """changes AS (
        SELECT *, CASE WHEN NOT withdrawn THEN (open, high, low, close, volume) END AS state
        FROM events
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker, ts ORDER BY n))""",
    """SELECT ticker, ts, (count(state) OVER w)::INT AS version, open, high, low, close, volume,
        update_id, sent_at AS known_from, lead(sent_at) OVER w AS known_until,
        lead(if(withdrawn, 'withdrawn', 'replaced')) OVER w AS end_reason
    FROM changes WINDOW w AS (PARTITION BY ticker, ts ORDER BY n) QUALIFY NOT withdrawn""",
)

# For each trade and each bar completed by trade time, the latest event sent by that time.
_EVENTS_AS_OF_TRADE = f"""{EVENTS}, {sql.VALID_TRADES_CTE}, decided AS (
    SELECT trade_id, e.ticker, e.ts, max(n) AS n
    FROM real_trades t JOIN events e ON e.ticker = t.ticker
        AND e.ts + INTERVAL 5 MINUTE <= t.ts AND coalesce(sent_at <= t.ts, true)
    GROUP BY ALL)"""

TRADES_WITH_KNOWN_BAR = sql.build_query(
    _EVENTS_AS_OF_TRADE,
    """known AS (
        SELECT trade_id, max(ts) AS bar_ts, arg_max(close, ts) AS bar_close,
            arg_max_null(update_id, ts) AS update_id
        FROM decided JOIN events USING (ticker, ts, n) WHERE NOT withdrawn GROUP BY ALL)""",
    """endings AS (
        SELECT ticker, ts AS bar_ts, arg_max_null(if(withdrawn, NULL, close), n) AS final_close
        FROM events GROUP BY ALL)""",
    """SELECT trade_id, ticker, ts AS trade_ts, price, bar_ts, bar_close, update_id, final_close
    FROM real_trades LEFT JOIN known USING (trade_id) LEFT JOIN endings USING (ticker, bar_ts)""",
)

LOOK_AHEAD_EXPOSURE = sql.build_query(
    _EVENTS_AS_OF_TRADE,
    """known AS (
        SELECT trade_id, max(ts) AS ts, arg_max(close, ts) AS close,
            arg_max((open, high, low, close, volume), ts) AS state
        FROM decided JOIN events USING (ticker, ts, n) WHERE NOT withdrawn GROUP BY trade_id)""",
    """endings AS (
        SELECT ticker, ts, close, (open, high, low, close, volume) AS state FROM events
        QUALIFY n = max(n) OVER (PARTITION BY ticker, ts) AND NOT withdrawn)""",
    """compared AS (
        SELECT t.ticker, t.ts::DATE AS trade_date, abs(f.close - k.close) AS gap,
            CASE WHEN k.ts IS NOT NULL AND e.ts IS NULL THEN 'withdrawn'
                WHEN k.ts IS DISTINCT FROM f.ts THEN 'late'
                WHEN k.state <> f.state THEN 'corrected' END AS cause
        FROM real_trades t
        ASOF LEFT JOIN endings f ON f.ticker = t.ticker AND f.ts <= t.ts - INTERVAL 5 MINUTE
        LEFT JOIN known k ON k.trade_id = t.trade_id
        LEFT JOIN endings e ON e.ticker = t.ticker AND e.ts = k.ts)""",
    """SELECT ticker, trade_date, count(*) AS trade_count,
        count(*) FILTER (cause = 'late') AS late_count,
        count(*) FILTER (cause = 'corrected') AS corrected_count,
        count(*) FILTER (cause = 'withdrawn') AS withdrawn_count, max(gap) AS max_close_gap
    FROM compared GROUP BY ALL""",
)

BAR_SETTLING_TIMES = sql.build_query(
    f"""lives AS (
        SELECT ticker, ts, min(known_from) AS arrived,
            max(greatest(known_from, known_until)) AS last_changed
        FROM ({BAR_VERSION_HISTORY}) GROUP BY ALL HAVING count(known_from) = count(*))""",
    """looks AS (
        SELECT *, ts + to_minutes(5 + wait_minutes) AS moment
        FROM (SELECT *, unnest([1, 5, 60, 1440]) AS wait_minutes FROM lives))""",
    """SELECT ticker, wait_minutes, count(*) FILTER (arrived > moment) AS missing,
        count(*) FILTER (arrived <= moment AND last_changed > moment) AS provisional,
        count(*) FILTER (last_changed <= moment) AS settled
    FROM looks GROUP BY ALL""",
)


def _active_signals_sql(source: str) -> str:
    """Build a query with one row per active signal, through each ticker's last historical date."""
    return sql.build_query(
        sql.MERGED_BARS_CTE,
        "reaches AS (SELECT ticker, max(ts::DATE) AS last_date FROM clean GROUP BY ALL)",
        sql.features(source),
        f"""flags AS MATERIALIZED (
            SELECT ticker, timeframe, ts, unnest({list(SIGNALS)}) AS signal,
                unnest([{", ".join(SIGNALS)}]) AS holds
            FROM features)""",
        """SELECT ticker, timeframe, ts, signal FROM flags JOIN reaches USING (ticker)
        WHERE holds AND ts::DATE <= last_date""",
    )


RESTATED_SIGNALS = f"""
    SELECT ticker, timeframe, ts, signal, any_value(side) AS change FROM (
        SELECT *, 'vanished' AS side FROM ({_active_signals_sql("clean")})
        UNION ALL SELECT *, 'appeared' FROM ({_active_signals_sql("merged")}))
    GROUP BY ALL HAVING count(*) = 1"""

BAR_STORE_RETENTION = sql.build_query(
    EVENTS,
    """deliveries AS (
        SELECT day, 1 + 4 * (row_number() OVER (ORDER BY day) - 1) // count(*) OVER () AS delivery
        FROM (SELECT DISTINCT sent_at::DATE AS day FROM bar_updates))""",
    """stored AS (
        SELECT * FROM (
            SELECT *, unnest([2, 3, 4]) AS version
            FROM events LEFT JOIN deliveries ON day = sent_at::DATE)
        WHERE coalesce(delivery, 0) <= version
        QUALIFY n = max(n) OVER (PARTITION BY version, ticker, ts))""",
    """SELECT version, ticker, ts::DATE AS trade_date, count(*) AS bar_count,
        sum(volume)::BIGINT AS volume, arg_max(close, ts) AS last_close,
        max(update_id) AS newest_update_id
    FROM stored WHERE NOT withdrawn GROUP BY ALL""",
)

_IS_PRICE_MISMATCH = " OR ".join(
    f"abs(d.{column} - s.{column}) > 0.005 * abs(s.{column})" for column in PRICES
)

DELIVERY_RECONCILIATION = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.file_bars_cte("delivered"),
    f"""SELECT ticker, ts::DATE AS trade_date, count(*) - count(d.close) AS stored_only,
        count(*) - count(s.close) AS delivered_only, count(d.close - s.close) AS matched_bars,
        count(*) FILTER ({_IS_PRICE_MISMATCH}) AS price_breaks, max(abs(d.close - s.close)) AS max_close_gap,
        coalesce(sum(s.volume), 0)::BIGINT AS stored_volume,
        coalesce(sum(d.volume), 0)::BIGINT AS delivered_volume
    FROM clean s FULL JOIN delivered d USING (ticker, ts) GROUP BY ALL""",
)

_PRICE_RATIOS = ", ".join(
    f"coalesce(d.{column} / nullif(s.{column}, 0), 0)" for column in PRICES
)

DELIVERY_BREAK_RUNS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.file_bars_cte("delivered"),
    f"""compared AS (
        SELECT ticker, ts, least({_PRICE_RATIOS}) AS lowest, greatest({_PRICE_RATIOS}) AS highest,
            CASE WHEN d.close IS NULL THEN 'stored_only' WHEN s.close IS NULL THEN 'delivered_only'
                WHEN {_IS_PRICE_MISMATCH} THEN 'price_break' END AS finding
        FROM clean s FULL JOIN delivered d USING (ticker, ts))""",
    """islands AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts)
            - row_number() OVER (PARTITION BY ticker, finding ORDER BY ts) AS run
        FROM compared)""",
    """SELECT ticker, finding, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bar_count,
        CASE WHEN count(*) >= 3 AND min(lowest) > 0 AND max(highest) <= min(lowest) * 1.005
            THEN (min(lowest) + max(highest)) / 2 END AS price_factor
    FROM islands WHERE finding IS NOT NULL GROUP BY ticker, finding, run""",
)

DELIVERY_BACKFILL = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.LATEST_UPDATES_CTE,
    sql.file_bars_cte("delivered"),
    """offers AS (
        SELECT *, 1 AS precedence FROM deciding
        UNION ALL BY NAME SELECT *, 2 AS precedence FROM clean
        UNION ALL BY NAME SELECT *, 3 AS precedence FROM delivered)""",
    """SELECT ticker, ts, open, high, low, close, volume,
        CASE WHEN precedence = 2 THEN 'kept' WHEN bool_or(precedence = 2) OVER w THEN 'updated'
            ELSE 'inserted' END AS origin, update_id
    FROM offers WINDOW w AS (PARTITION BY ticker, ts)
    QUALIFY precedence = min(precedence) OVER w AND withdrawn IS NOT TRUE""",
)

"""DuckDB SQL reference implementations of the queries in :mod:`barlytics.plans.bars`."""

from barlytics.plans import inputs_sql as sql

VALID_BARS = f"""
SELECT ticker, ts, bar_id, open, high, low, close, volume,
    count(*) OVER (PARTITION BY ticker, ts) AS versions
FROM bars WHERE {sql.IS_VALID_BAR}
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, ts)"""

BAR_FILE_REJECTS = sql.build_query(
    sql.PARSED_LINES_CTE,
    """SELECT file_name, line_no, ticker,
        CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(f) <> 6 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume' END AS reason,
        line_text
    FROM parsed WHERE reason IS NOT NULL""",
)

DERIVE_TIMEFRAMES = sql.build_query(
    sql.CLEAN_BARS_CTE, sql.all_timeframes_cte("six", "clean"), "SELECT * FROM six"
)

DAILY_BARS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"SELECT ticker, ts::DATE AS trade_date, {sql.OHLCV} FROM clean GROUP BY ALL",
)

WEEKLY_MONTHLY_BARS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"""SELECT * RENAME (period AS ts) FROM (
        SELECT ticker, timeframe, period, {sql.OHLCV}, count(DISTINCT ts::DATE)::INT AS trading_days
        FROM (
            SELECT *, unnest(['1W', '1M']) AS timeframe,
                unnest([date_trunc('week', ts), date_trunc('month', ts)])::TIMESTAMP AS period
            FROM clean)
        GROUP BY ALL)""",
)

RESAMPLE_RAW_BARS = sql.build_query(
    """latest AS (
        SELECT * FROM bars WHERE ts IS NOT NULL
        QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, ts))""",
    f"""SELECT * RENAME (bucket AS ts) FROM (
        SELECT ticker, {sql.slot(15)} AS bucket,
            arg_min(open, ts) FILTER (isfinite(open)) AS open,
            max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
            arg_max(close, ts) FILTER (isfinite(close)) AS close,
            coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bar_count
        FROM latest GROUP BY ALL)
    WHERE open + high + low + close IS NOT NULL""",
)

TRADES_TO_BARS = sql.build_query(
    sql.VALID_TRADES_CTE,
    f"""SELECT * RENAME (bucket AS ts) FROM (
        SELECT ticker, {sql.slot()} AS bucket, first(price ORDER BY ts, trade_id) AS open,
            max(price) AS high, min(price) AS low, last(price ORDER BY ts, trade_id) AS close,
            sum(shares)::BIGINT AS volume, count(*) AS trade_count,
            sum(price * shares) / sum(shares) AS trade_vwap
        FROM real_trades GROUP BY ALL)""",
)

BAR_QUALITY_REPORT = sql.build_query(
    f"marked AS (SELECT *, coalesce({sql.IS_VALID_BAR}, false) AS sound FROM bars)",
    """judged AS (
        SELECT *, sound AND bar_id = max(bar_id) OVER same_time AS kept,
            count(DISTINCT (open, high, low, close, volume)) OVER same_time > 1 AS conflicts,
            sound AND ts < max(ts) OVER (PARTITION BY ticker, sound ORDER BY bar_id) AS late
        FROM marked WINDOW same_time AS (PARTITION BY ticker, sound, ts))""",
    f"""SELECT ticker, count(*) AS row_count, count(*) FILTER (NOT sound) AS broken_rows,
        count(*) FILTER (sound AND NOT kept) AS superseded_rows,
        count(*) FILTER (kept AND conflicts) AS conflicting_times,
        count(*) FILTER (late) AS late_rows, count(*) FILTER (kept) AS kept_bars,
        count(*) FILTER (kept AND ts <> {sql.slot()}) AS off_grid_bars,
        count(*) FILTER (kept AND (low <= 0 OR volume < 0 OR least(open, close) < low
            OR greatest(open, close) > high)) AS implausible_bars,
        count(*) FILTER (kept AND high = low) AS flat_bars,
        min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
    FROM judged GROUP BY ticker""",
)

BAR_GAPS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"""slots AS (
        SELECT DISTINCT ticker, {sql.slot()} AS slot FROM clean
        WHERE slot::TIME BETWEEN TIME '09:30:00' AND TIME '15:55:00')""",
    """steps AS (
        SELECT ticker, slot AS left_at,
            lead(slot) OVER (PARTITION BY ticker ORDER BY slot) AS back_at
        FROM slots)""",
    """SELECT ticker, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS missed_slots,
        count(DISTINCT slot::DATE) AS dates_touched
    FROM steps JOIN (SELECT DISTINCT slot FROM slots) ON slot > left_at AND slot < back_at
    GROUP BY ticker, left_at""",
)

BAR_GRID_FILL = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"occupied AS (SELECT ticker, {sql.slot()} AS slot, {sql.OHLCV} FROM clean GROUP BY ALL)",
    """grid AS (
        SELECT ticker, trade_date + to_minutes(unnest(range(570, 960, 5))) AS slot
        FROM (SELECT DISTINCT ticker, ts::DATE AS trade_date FROM clean))""",
    """SELECT g.ticker, g.slot AS ts, coalesce(o.open, c.close) AS open,
        coalesce(o.high, c.close) AS high, coalesce(o.low, c.close) AS low,
        coalesce(o.close, c.close) AS close, coalesce(o.volume, 0) AS volume,
        o.slot IS NULL AS is_filled
    FROM grid g ASOF LEFT JOIN clean c ON g.ticker = c.ticker AND g.slot > c.ts
    LEFT JOIN occupied o ON g.ticker = o.ticker AND g.slot = o.slot
    WHERE coalesce(o.close, c.close) IS NOT NULL""",
)

BAD_PRINTS = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    f"""frames AS (
        SELECT *, list_sort(list(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS near
        FROM ordered {sql.SERIES_WINDOW})""",
    """SELECT * FROM (
        SELECT ticker, ts, close, near[11] AS local_median,
            list_sort([abs(x - near[11]) FOR x IN near])[11] AS local_mad
        FROM frames WHERE len(near) = 21)
    WHERE abs(close - local_median) > greatest(10 * local_mad, 0.03 * abs(local_median))""",
)

SESSION_SUMMARY = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"""days AS (
        SELECT ticker, ts::DATE AS trade_date,
            sum(if(ts::TIME < TIME '09:30:00', volume, 0))::BIGINT AS pre_volume,
            sum(if(regular, volume, 0))::BIGINT AS regular_volume,
            sum(if(ts::TIME > TIME '16:00:00', volume, 0))::BIGINT AS post_volume,
            arg_min(open, ts) FILTER (regular) AS regular_open,
            max(high) FILTER (regular) AS regular_high, min(low) FILTER (regular) AS regular_low,
            arg_max(close, ts) FILTER (regular) AS regular_close
        FROM (SELECT *, {sql.REGULAR_HOURS} AS regular FROM clean) GROUP BY ALL)""",
    """SELECT d.*, p.regular_close AS prior_close,
        CASE WHEN prior_close > 0 THEN d.regular_open / prior_close - 1 END AS gap,
        CASE WHEN gap IS NULL THEN NULL
            WHEN d.regular_open >= prior_close THEN d.regular_low <= prior_close
            ELSE d.regular_high >= prior_close END AS gap_filled
    FROM days d ASOF LEFT JOIN (FROM days WHERE regular_close IS NOT NULL) p
        ON d.ticker = p.ticker AND d.trade_date > p.trade_date""",
)

RELATIVE_VOLUME_SPIKES = sql.build_query(
    sql.CLEAN_BARS_CTE,
    f"""slots AS (
        SELECT ticker, {sql.slot()} AS slot, sum(volume)::BIGINT AS volume
        FROM clean GROUP BY ALL)""",
    """SELECT ticker, slot AS ts, volume, sum(volume) OVER w / 20 AS usual_volume,
        volume / usual_volume AS relative_volume
    FROM slots
    WINDOW w AS (
        PARTITION BY ticker, slot::TIME ORDER BY slot ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND 4 * volume >= sum(volume) OVER w""",
)

BUSIEST_PRICE_LEVELS = sql.build_query(
    sql.VALID_TRADES_CTE,
    """levels AS (
        SELECT ticker, TRY_CAST(floor(price * 100 + 0.5) AS BIGINT) AS price_cents,
            sum(shares)::BIGINT AS level_shares
        FROM real_trades WHERE price_cents IS NOT NULL GROUP BY ALL)""",
    """SELECT *, (sum(level_shares) OVER (PARTITION BY ticker))::BIGINT AS total_shares
    FROM levels QUALIFY 100 * level_shares >= total_shares""",
)

"""DuckDB reference SQL for :mod:`barlytics.plans.maintenance`, written as full rebuilds."""

from barlytics.plans import inputs_sql as sql
from barlytics.settings import TIMEFRAMES

FEATURE_CSV_EXPORT = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.features("clean"),
    f"""SELECT ticker,
        row_number() OVER (
            PARTITION BY ticker ORDER BY list_position({list(TIMEFRAMES)}, timeframe), ts
        ) AS line_no,
        timeframe, ts, close, volume, ema_8_dev, stdev_120, market_pulse, is_bullish_engulfing
    FROM features""",
)

FEATURE_RUN_RESUME = sql.build_query(
    sql.CLEAN_BARS_CTE,
    sql.all_timeframes_cte("six", "clean"),
    """SELECT ticker, if(file_name IS NULL, 'written', 'skipped') AS status,
        count(*) FILTER (timeframe = '5Min') AS bar_count,
        count(*) FILTER (file_name IS NULL) AS rows_written
    FROM six LEFT JOIN output_files ON file_name = ticker || '.csv' GROUP BY ALL""",
)

BAR_STORE_UPSERT = sql.build_query(
    sql.MERGED_BARS_CTE,
    """SELECT m.*,
        CASE WHEN update_id IS NULL THEN 'kept' WHEN c.close IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin,
        update_id
    FROM merged m LEFT JOIN deciding USING (ticker, ts) LEFT JOIN clean c USING (ticker, ts)""",
)

TIMEFRAMES_REFRESH = sql.build_query(
    sql.MERGED_BARS_CTE,
    sql.resampled_bars_cte("earlier", "clean"),
    sql.resampled_bars_cte("later", "merged"),
    """SELECT ticker, timeframe, ts,
        CASE WHEN e.close IS NULL THEN 'added' WHEN l.close IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        l.open, l.high, l.low, l.close, l.volume
    FROM later l FULL JOIN earlier e USING (ticker, timeframe, ts)
    WHERE (l.open, l.high, l.low, l.close, l.volume)
        IS DISTINCT FROM (e.open, e.high, e.low, e.close, e.volume)""",
)

FEATURES_REFRESH = sql.build_query(
    sql.MERGED_BARS_CTE,
    sql.features("merged"),
    """SELECT ticker, timeframe, ts, close, ema_8, ema_200, vwap, macd, atr, stdev_120, sar,
        market_pulse, normal_squeeze_fired
    FROM features
    JOIN (SELECT ticker, min(ts)::DATE AS refresh_date FROM deciding GROUP BY ALL) USING (ticker)
    WHERE ts >= refresh_date""",
)

FEATURE_OUTPUTS_RENEWAL = sql.build_query(
    sql.MERGED_BARS_CTE,
    sql.all_timeframes_cte("old", "clean"),
    sql.features("merged"),
    """stale AS (
        SELECT ticker
        FROM ((FROM clean EXCEPT FROM merged) UNION (FROM merged EXCEPT FROM clean)))""",
    "earlier AS (SELECT ticker, timeframe, count(*) AS rows_before FROM old GROUP BY ALL)",
    """later AS (
        SELECT ticker, timeframe, count(*) AS rows_after, count(*) FILTER (market_pulse) AS pulses,
            max(ts) AS last_ts, arg_max(close, ts) AS last_close,
            arg_max_null(ema_200, ts) AS last_ema_200, arg_max_null(vwap, ts) AS last_vwap
        FROM features GROUP BY ALL)""",
    """SELECT ticker, timeframe,
        CASE WHEN ticker NOT IN (FROM stale) THEN 'kept' WHEN rows_before IS NULL THEN 'added'
            WHEN rows_after IS NULL THEN 'removed' ELSE 'renewed' END AS status,
        coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
        coalesce(pulses, 0) AS pulse_rows, last_ts, last_close, last_ema_200, last_vwap
    FROM earlier FULL JOIN later USING (ticker, timeframe)""",
)

"""DuckDB SQL equivalents of the queries in :mod:`barlytics.plans.patterns`."""

from barlytics.plans import inputs_sql as sql

# Expose the current bar as struct `c`, the previous bar as `b` and the one before that as `a`.
_CANDLES_CTE = f"""{sql.ORDERED_SERIES_CTE},
{sql.with_price_action("flagged", "ordered")},
measured AS (
    SELECT *, high - low AS span, abs(close - open) AS body,
        greatest(open, close) AS top, least(open, close) AS bottom,
        span > 0 AND body <= 0.1 * span AS is_doji,
        span > 0 AND body > 0.1 * span AND body <= 0.3 * span AS is_small,
        span > 0 AND body >= 0.7 * span AS is_long
    FROM flagged),
candles AS (
    SELECT ticker, ts, n, measured AS c, lag(measured) OVER w AS b, lag(measured, 2) OVER w AS a
    FROM measured {sql.SERIES_WINDOW})"""

_PRICE_ACTION_COLUMNS = (
    "is_inverted_hammer, is_hammer, is_bearish_engulfing, is_bullish_engulfing"
)
_HANGING_MAN_CONDITION = """b.close > a.close AND c.bottom >= b.close AND c.span > 0
    AND c.bottom - c.low >= 2 * c.body AND c.high - c.top <= 0.1 * c.span"""
_GAP_UP_CONDITION = "b.close > b.open AND c.span > 0 AND c.bottom > b.close"
_GAP_DOWN_CONDITION = "b.is_long AND b.close < b.open AND c.top < b.close"
_MORNING_STAR_CONDITION = """a.is_long AND a.close < a.open AND b.top < a.close
    AND c.close > c.open AND c.close > (a.open + a.close) / 2"""

# Pattern name -> (required bar count, SQL predicate).
_PATTERN_RULES = {
    "inverted_hammer": (1, "c.is_inverted_hammer"),
    "hammer": (1, "c.is_hammer"),
    "bearish_engulfing": (2, "c.is_bearish_engulfing"),
    "bullish_engulfing": (2, "c.is_bullish_engulfing"),
    "doji": (1, "c.is_doji"),
    "gravestone_doji": (1, "c.is_doji AND c.bottom - c.low <= 0.1 * c.span"),
    "dragonfly_doji": (1, "c.is_doji AND c.high - c.top <= 0.1 * c.span"),
    "hanging_man": (3, _HANGING_MAN_CONDITION),
    "bullish_hanging_man": (3, f"{_HANGING_MAN_CONDITION} AND c.close > c.open"),
    "bearish_harami": (
        2,
        "b.is_long AND b.open < c.close AND c.close < c.open AND c.open < b.close",
    ),
    "bullish_harami": (
        2,
        "b.is_long AND b.close < c.open AND c.open < c.close AND c.close < b.open",
    ),
    "dark_cloud_cover": (
        2,
        """b.is_long AND b.close > b.open AND c.open > b.close
        AND b.open < c.close AND c.close < (b.open + b.close) / 2""",
    ),
    "piercing_pattern": (
        2,
        """b.is_long AND b.close < b.open AND c.open < b.close
        AND (b.open + b.close) / 2 < c.close AND c.close < b.open""",
    ),
    "star": (2, f"{_GAP_UP_CONDITION} AND b.is_long AND c.is_small"),
    "doji_star": (2, f"{_GAP_UP_CONDITION} AND b.is_long AND c.is_doji"),
    "shooting_star": (
        2,
        f"{_GAP_UP_CONDITION} AND c.high - c.top >= 2 * c.body AND c.bottom - c.low <= 0.1 * c.span",
    ),
    "rain_drop": (2, f"{_GAP_DOWN_CONDITION} AND c.is_small"),
    "rain_drop_doji": (2, f"{_GAP_DOWN_CONDITION} AND c.is_doji"),
    "morning_star": (3, f"{_MORNING_STAR_CONDITION} AND b.is_small"),
    "morning_star_doji": (3, f"{_MORNING_STAR_CONDITION} AND b.is_doji"),
}


def _build_pattern_query(*pattern_names: str) -> str:
    flag_exprs = (
        f"CASE WHEN n >= {_PATTERN_RULES[name][0]} THEN {_PATTERN_RULES[name][1]} END AS {name}"
        for name in pattern_names
    )
    return sql.build_query(
        _CANDLES_CTE, f"SELECT ticker, ts, {', '.join(flag_exprs)} FROM candles"
    )


PRICE_ACTION = sql.build_query(
    _CANDLES_CTE, f"SELECT ticker, ts, {_PRICE_ACTION_COLUMNS} FROM flagged"
)
ALL_CANDLE_PATTERNS = _build_pattern_query(*_PATTERN_RULES)
DOJI_PATTERNS = _build_pattern_query("doji", "gravestone_doji", "dragonfly_doji")
HANGING_MAN_PATTERNS = _build_pattern_query("hanging_man", "bullish_hanging_man")
HARAMI_PATTERNS = _build_pattern_query("bearish_harami", "bullish_harami")
DARK_CLOUD_AND_PIERCING = _build_pattern_query("dark_cloud_cover", "piercing_pattern")
STAR_PATTERNS = _build_pattern_query("star", "doji_star", "shooting_star")
RAIN_DROP_PATTERNS = _build_pattern_query("rain_drop", "rain_drop_doji")
MORNING_STAR_PATTERNS = _build_pattern_query("morning_star", "morning_star_doji")

CUSTOM_PATTERN = sql.build_query(
    sql.ORDERED_SERIES_CTE,
    f"""SELECT ticker, ts,
        CASE WHEN n >= 2 THEN high < lag(high) OVER w AND low > lag(low) OVER w END AS inside_bar,
        CASE WHEN n >= 3 THEN bool_and(close > open) OVER (w ROWS 2 PRECEDING)
            AND close > lag(close) OVER w AND lag(close) OVER w > lag(close, 2) OVER w
            END AS three_white_soldiers,
        CASE WHEN n >= 7
            THEN high - low < min(high - low) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
            END AS narrow_range_7
    FROM ordered {sql.SERIES_WINDOW}""",
)

_EXPORT_VALIDATION_CTE = f"""cells AS (
    SELECT export_id, row_no, coalesce(trim(cell, ' '), '') = '' AS missing,
        NOT missing AND {sql.parse_decimal("cell")} IS NULL AS bad
    FROM (SELECT *, unnest([first_px, max_px, min_px, last_px]) AS cell FROM candle_exports)),
verdicts AS (
    SELECT export_id, count(*) // 4 AS row_count, count(*) FILTER (missing) AS missing_values,
        count(*) FILTER (bad) AS bad_values, min(row_no) FILTER (bad) AS first_bad_row,
        CASE WHEN bad_values > 0 THEN 'bad_text' WHEN row_count < 2 THEN 'too_short'
            ELSE 'ok' END AS status
    FROM cells GROUP BY export_id)"""

CANDLE_EXPORT_VALIDATION = sql.build_query(
    _EXPORT_VALIDATION_CTE, "SELECT * FROM verdicts"
)

PATTERNS_NEWEST_FIRST = sql.build_query(
    _EXPORT_VALIDATION_CTE,
    f"""readable AS (
        SELECT export_id, row_no,
            {sql.parse_decimal("first_px")} AS open, {sql.parse_decimal("max_px")} AS high,
            {sql.parse_decimal("min_px")} AS low, {sql.parse_decimal("last_px")} AS close
        FROM candle_exports JOIN verdicts USING (export_id) WHERE bad_values = 0)""",
    sql.numbered_series_cte("ordered", "readable", "export_id", "row_no DESC"),
    sql.with_price_action("flagged", "ordered"),
    f"SELECT export_id, row_no, open, high, low, close, {_PRICE_ACTION_COLUMNS} FROM flagged",
)

"""DuckDB reference SQL for the queries in `history`."""

from barwright.plans.bars_sql import BOOK_BARS_UPSERT, TRADE_BARS_UPSERT
from barwright.plans.inputs_sql import VALID_BARS, all_finite

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def _finite_or_null(column: str) -> str:
    return f"if(isfinite({column}), {column}, NULL)"


def _weighted_vwap(weight_column: str) -> str:
    return f"""sum(bar.vwap * bar.{weight_column}) FILTER (isfinite(bar.vwap))
           / nullif(sum(bar.{weight_column}) FILTER (isfinite(bar.vwap)), 0)"""


MARKET_BARS_JOINED = f"""
SELECT *, trade_vwap / nullif(book_vwap, 0) AS vwap_ratio,
       total_qty / nullif(total_liquidity, 0) AS volume_to_liquidity
FROM (SELECT window_start, symbol,
             CASE WHEN book.symbol IS NULL THEN 'trade_only'
                  WHEN trade.symbol IS NULL THEN 'book_only' ELSE 'both' END AS presence,
             {_finite_or_null("close_price")} AS close_price, {_finite_or_null("total_qty")} AS total_qty,
             {_finite_or_null("trade.vwap")} AS trade_vwap,
             {_finite_or_null("total_liquidity")} AS total_liquidity,
             {_finite_or_null("imbalance")} AS imbalance, {_finite_or_null("book.vwap")} AS book_vwap
      FROM trade_bar_history trade FULL JOIN book_bar_history book USING (window_start, symbol))
"""

COMPACT_BAR_UPDATES = """
SELECT * EXCLUDE (seq), seq AS last_seq,
       count(DISTINCT seq) OVER (PARTITION BY window_start, symbol) AS versions
FROM (SELECT * FROM trade_bar_history UNION ALL BY NAME SELECT * FROM trade_bar_updates)
QUALIFY row_number() OVER (PARTITION BY window_start, symbol ORDER BY seq DESC NULLS LAST) = 1
"""

TRADE_BARS_ROLLUP = f"""
SELECT minutes, time_bucket(to_minutes(minutes), bar.window_start) AS window_start, symbol,
       count(*) AS bars, arg_min(open_price, bar.window_start) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, bar.window_start) AS close_price, sum(total_qty) AS total_qty,
       {_weighted_vwap("total_qty")} AS vwap, sum(buy_qty) AS buy_qty, sum(sell_qty) AS sell_qty
FROM (SELECT *, unnest([5, 60, 1440]) AS minutes FROM trade_bar_history
      WHERE {all_finite(*_PRICE_COLUMNS, "total_qty", "buy_qty", "sell_qty")}) bar
GROUP BY 1, 2, 3
"""

BOOK_BARS_ROLLUP = f"""
SELECT date_trunc('hour', bar.window_start) AS window_start, symbol, count(*) AS bars,
       sum(bid_liquidity) AS bid_liquidity, sum(ask_liquidity) AS ask_liquidity,
       sum(total_liquidity) AS total_liquidity,
       (sum(bid_liquidity) - sum(ask_liquidity)) / nullif(sum(total_liquidity), 0) AS imbalance,
       {_weighted_vwap("total_liquidity")} AS vwap,
       first(bar.window_start ORDER BY bar.total_liquidity, bar.window_start) AS thinnest_minute
FROM book_bar_history bar WHERE {all_finite("bid_liquidity", "ask_liquidity", "total_liquidity")}
GROUP BY 1, 2
"""

OHLCV_SERIES = f"""
SELECT symbol, window_start AS timestamp, open_price AS open, high_price AS high, low_price AS low,
       close_price AS close, total_qty AS volume
FROM {VALID_BARS}
"""

OHLCV_GAP_FILLED = f"""
WITH series AS ({OHLCV_SERIES}),
grid AS (
    SELECT symbol, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 MINUTE)) AS due
    FROM series GROUP BY symbol)
SELECT grid.symbol, due AS timestamp, if(due = bar.timestamp, open, close) AS open,
       if(due = bar.timestamp, high, close) AS high, if(due = bar.timestamp, low, close) AS low,
       close, if(due = bar.timestamp, volume, 0) AS volume,
       date_diff('minute', bar.timestamp, due) AS minutes_stale
FROM grid ASOF JOIN series bar ON grid.symbol = bar.symbol AND due >= bar.timestamp
"""

BAR_COVERAGE_GAPS = """
WITH present AS (
    SELECT 'trade' AS source, symbol, window_start FROM trade_bar_history
    UNION ALL SELECT 'book', symbol, window_start FROM book_bar_history),
gaps AS (
    SELECT source, symbol, window_start + INTERVAL 1 MINUTE AS gap_start,
           lead(window_start) OVER (PARTITION BY source, symbol ORDER BY window_start) AS gap_end
    FROM present QUALIFY gap_start < gap_end)
SELECT source, symbol, gap_start, gap_end, count(*) AS missing_minutes,
       count(*) FILTER (covered IS NULL) AS outage_minutes
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 MINUTE)) AS window_start FROM gaps)
LEFT JOIN (SELECT DISTINCT source, window_start, true AS covered FROM present)
    USING (source, window_start)
GROUP BY 1, 2, 3, 4
"""

BAR_TABLE_AUDIT = f"""
SELECT * FROM (
    SELECT 'trade' AS source, window_start, symbol, unnest(
        CASE WHEN {all_finite(*_PRICE_COLUMNS, "total_qty", "buy_qty", "sell_qty")}
                  AND (isfinite(vwap) OR total_qty = 0) THEN [
            if(total_qty < 0 OR buy_qty < 0 OR sell_qty < 0, 'negative', NULL),
            if(abs(buy_qty + sell_qty - total_qty) > abs(total_qty) / 1e6, 'sides_mismatch', NULL),
            if(least({", ".join(_PRICE_COLUMNS)}) <= 0, 'price_not_positive', NULL),
            if(open_price NOT BETWEEN low_price AND high_price
               OR close_price NOT BETWEEN low_price AND high_price, 'price_order', NULL),
            if(close_price = open_price AND high_price > low_price, 'close_repeats_open', NULL)]
        ELSE ['not_finite'] END) AS rule
    FROM trade_bar_history
    UNION ALL
    SELECT 'book', window_start, symbol, unnest(
        CASE WHEN {all_finite("bid_liquidity", "ask_liquidity", "total_liquidity")}
                  AND (isfinite(vwap) AND isfinite(imbalance) OR total_liquidity = 0) THEN [
            if(total_liquidity < 0 OR bid_liquidity < 0 OR ask_liquidity < 0, 'negative', NULL),
            if(abs(bid_liquidity + ask_liquidity - total_liquidity) > abs(total_liquidity) / 1e6,
               'sides_mismatch', NULL),
            if(bid_liquidity = 0 AND ask_liquidity = 0 AND total_liquidity > 0, 'sides_zero', NULL)]
        ELSE ['not_finite'] END)
    FROM book_bar_history)
WHERE rule IS NOT NULL
"""


def _daily_summary_sql(source: str, upsert_query: str, total_column: str) -> str:
    return f"""
    SELECT '{source}' AS source, window_start::DATE AS day, symbol, count(*) AS bars,
           count(*) FILTER (action <> 'kept') AS backfilled, min(window_start) AS first_minute,
           max(window_start) AS last_minute,
           coalesce(sum({total_column}) FILTER (isfinite({total_column})), 0) AS volume,
           CASE WHEN bool_and(bool_and(action = 'kept')) OVER whole_day THEN 'untouched'
                WHEN bool_and(bool_and(action = 'inserted')) OVER whole_day THEN 'created'
                ELSE 'rewritten' END AS day_action
    FROM ({upsert_query}) GROUP BY 2, 3 WINDOW whole_day AS (PARTITION BY window_start::DATE)"""


BAR_STORE_BY_DAY = f"""
({_daily_summary_sql("trade", TRADE_BARS_UPSERT, "total_qty")})
UNION ALL ({_daily_summary_sql("book", BOOK_BARS_UPSERT, "total_liquidity")})
"""

"""DuckDB reference SQL for the queries in `signals`."""

from barwright.plans.inputs_sql import (
    CLOSES,
    MINUTE_RETURNS,
    VALID_BARS,
    all_finite,
    all_positive,
)

BOLLINGER_BANDS = f"""
SELECT *, if(count(*) OVER w = 20, avg(close_price) OVER w, NULL) AS sma,
       sma + 2 * stddev_pop(close_price) OVER w AS upper_band,
       sma - 2 * stddev_pop(close_price) OVER w AS lower_band
FROM {CLOSES} WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
"""

ROLLING_DAY_TICKER = f"""
SELECT symbol, window_start, close_price, count(*) OVER w AS bars,
       first_value(open_price) OVER w AS open_24h, max(high_price) OVER w AS high_24h,
       min(low_price) OVER w AS low_24h, sum(total_qty) OVER w AS qty_24h,
       close_price / open_24h AS price_ratio
FROM {VALID_BARS}
WINDOW w AS (PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 1439 MINUTE PRECEDING)
"""

VOLUME_SPIKES = f"""
SELECT symbol, window_start, total_qty, len(usual) AS reference_bars,
       list_sort(usual)[(len(usual) + 1) // 2] AS median_qty, total_qty / median_qty AS multiple
FROM (SELECT *, list(total_qty) OVER (
          PARTITION BY symbol ORDER BY window_start
          RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS usual
      FROM trade_bar_history WHERE {all_positive("total_qty")})
WHERE reference_bars >= 30 AND total_qty > 5 * median_qty
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, date_trunc('hour', window_start) AS hour_start, count(*) AS returns,
       sqrt(sum(change * change)) AS realized_vol,
       sqrt(sum(if(change < 0, change * change, 0))) AS downside_vol,
       max(abs(change)) AS max_abs_return
FROM {MINUTE_RETURNS} GROUP BY 1, 2
"""

MAX_DRAWDOWN = f"""
WITH troughs AS (
    SELECT * FROM (
        SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS peak
        FROM {CLOSES})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close_price / peak, window_start) = 1),
falls AS (
    SELECT symbol, 1 - trough.close_price / peak AS drawdown, peak AS peak_price,
           trough.close_price AS trough_price,
           min(bar.window_start) FILTER (bar.close_price = peak) AS peak_time,
           trough.window_start AS trough_time,
           min(bar.window_start) FILTER (
               bar.window_start > trough.window_start AND bar.close_price >= peak) AS recovery_time
    FROM troughs trough JOIN {CLOSES} bar USING (symbol)
    WHERE trough.close_price < peak GROUP BY symbol, peak, trough.close_price, trough.window_start)
SELECT symbol, coalesce(drawdown, 0) AS drawdown, peak_price, trough_price, peak_time, trough_time,
       recovery_time
FROM troughs LEFT JOIN falls USING (symbol)
"""

HOURLY_TOP_MOVERS = f"""
SELECT hour_start, direction,
       row_number() OVER (
           PARTITION BY hour_start, direction
           ORDER BY if(direction = 'up', -price_ratio, price_ratio), symbol)::INTEGER AS rank,
       symbol, bars, opened AS open_price, closed AS close_price, price_ratio
FROM (SELECT date_trunc('hour', window_start) AS hour_start, symbol, count(*) AS bars,
             arg_min(open_price, window_start) AS opened,
             arg_max(close_price, window_start) AS closed,
             closed / opened AS price_ratio, if(price_ratio > 1, 'up', 'down') AS direction
      FROM trade_bar_history WHERE {all_positive("open_price", "close_price")} GROUP BY 1, 2)
WHERE price_ratio <> 1 QUALIFY rank <= 5
"""

INTRADAY_VOLUME_CURVE = f"""
SELECT *, mean_qty / sum(mean_qty) OVER whole_day AS share,
       sum(mean_qty) OVER (whole_day ORDER BY hour_of_day) / sum(mean_qty) OVER whole_day
           AS cum_share
FROM (SELECT symbol, hour(window_start)::INTEGER AS hour_of_day,
             count(DISTINCT window_start::DATE) AS days, count(*) AS bars,
             sum(total_qty) / days AS mean_qty
      FROM trade_bar_history WHERE {all_positive("total_qty")} GROUP BY 1, 2)
WINDOW whole_day AS (PARTITION BY symbol)
"""

IMBALANCE_RETURN_BUCKETS = f"""
SELECT least(floor(imbalance * 10), 9)::INTEGER AS bucket, count(*) AS bars,
       count(DISTINCT book.symbol) AS symbols,
       count(*) FILTER (later.close_price > now.close_price) AS ups,
       count(*) FILTER (later.close_price < now.close_price) AS downs,
       10000 * avg(ln(later.close_price / now.close_price)) AS mean_return_bps
FROM book_bar_history book
JOIN {CLOSES} now ON now.symbol = book.symbol AND now.window_start = book.window_start
JOIN {CLOSES} later
  ON later.symbol = book.symbol AND later.window_start = book.window_start + INTERVAL 1 MINUTE
WHERE isfinite(imbalance) AND abs(imbalance) <= 1 AND {all_positive("bid_liquidity", "ask_liquidity")}
GROUP BY 1
"""

PRICE_IMPACT_REGRESSION = f"""
WITH points AS (
    SELECT symbol, (buy_qty - sell_qty) / total_qty AS x, 10000 * ln(close_price / open_price) AS y
    FROM trade_bar_history
    WHERE {all_positive("open_price", "close_price", "total_qty")} AND {all_finite("buy_qty", "sell_qty")}),
lines AS (
    SELECT symbol, count(*) AS bars, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared, regr_sxx(y, x) AS spread
    FROM points GROUP BY symbol HAVING count(*) >= 30 AND min(x) < max(x))
SELECT symbol, bars, slope, intercept, r_squared,
       sqrt(sum((y - intercept - slope * x) ^ 2) / (bars - 2) / spread) AS slope_error
FROM points JOIN lines USING (symbol) GROUP BY symbol, bars, slope, intercept, r_squared, spread
"""

_CORRELATIONS = f"""(
    SELECT own.symbol, other.symbol AS peer, count(*) AS common_minutes,
           corr(own.change, other.change) AS correlation
    FROM {MINUTE_RETURNS} own JOIN {MINUTE_RETURNS} other USING (window_start)
    WHERE own.symbol <> other.symbol GROUP BY 1, 2
    HAVING count(*) >= 60
       AND min(own.change) < max(own.change) AND min(other.change) < max(other.change))"""

CORRELATED_PEERS = f"""
SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer)::INTEGER AS rank,
       peer, common_minutes, correlation
FROM {_CORRELATIONS} QUALIFY rank <= 3
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE linked AS (SELECT symbol, peer FROM {_CORRELATIONS} WHERE correlation >= 0.5),
reach (symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM {MINUTE_RETURNS}
    UNION SELECT reach.symbol, peer FROM reach JOIN linked ON linked.symbol = reached)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reach.symbol) AS links
FROM reach GROUP BY symbol
"""


def _breakout_orders_sql(lookback: int) -> str:
    return f"""
    SELECT symbol, {lookback} AS lookback, lead(window_start) OVER w AS at_time,
           lead(open_price) OVER w AS price, false AS forced,
           CASE WHEN count(*) OVER earlier < {lookback} THEN NULL
                WHEN close_price > max(close_price) OVER earlier THEN true
                WHEN close_price < min(close_price) OVER earlier THEN false END AS buys
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY window_start),
           earlier AS (w ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)
    UNION ALL
    SELECT symbol, {lookback}, max(window_start), arg_max(close_price, window_start), true, false
    FROM bars GROUP BY symbol"""


BREAKOUT_STRATEGY_BACKTEST = f"""
WITH bars AS (FROM trade_bar_history WHERE {all_positive("open_price", "close_price")}),
orders AS ({" UNION ALL ".join(map(_breakout_orders_sql, (15, 60, 240)))}),
fills AS (
    FROM orders WHERE buys IS NOT NULL AND at_time IS NOT NULL
    QUALIFY buys <> lag(buys, 1, false) OVER (
        PARTITION BY symbol, lookback ORDER BY at_time, forced)),
trips AS (
    SELECT *, lag(at_time) OVER w AS entry_time, lag(price) OVER w AS entry_price
    FROM fills WINDOW w AS (PARTITION BY symbol, lookback ORDER BY at_time, forced)
    QUALIFY NOT buys)
SELECT symbol, lookback, (row_number() OVER w)::INTEGER AS trip, entry_time, entry_price,
       at_time AS exit_time, price AS exit_price, forced,
       0.999 * 0.999 * price / entry_price AS growth,
       product(0.999 * 0.999 * price / entry_price) OVER w AS equity
FROM trips WINDOW w AS (PARTITION BY symbol, lookback ORDER BY at_time)
"""

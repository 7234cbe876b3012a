"""DuckDB reference SQL for the queries in `book`."""

from barwright.plans.inputs_sql import (
    LADDER_LEVELS,
    MINUTE_OF_TS,
    QUOTES,
    SNAPSHOT_BEST_PRICES,
)

TOP_OF_BOOK = f"""
SELECT *, CASE WHEN best_bid IS NULL OR best_ask IS NULL THEN 'one_sided'
               WHEN best_bid > best_ask THEN 'crossed'
               WHEN best_bid = best_ask THEN 'locked' ELSE 'normal' END AS state,
       if(best_bid < best_ask, (best_bid + best_ask) / 2, NULL) AS mid,
       10000 * (best_ask - best_bid) / mid AS spread_bps,
       if(best_bid < best_ask, best_bid * ask_qty + best_ask * bid_qty, NULL)
           / (bid_qty + ask_qty) AS microprice
FROM {SNAPSHOT_BEST_PRICES}
"""

SPREAD_BARS = f"""
SELECT window_start, symbol, count(*) AS quotes, first(mid ORDER BY ts, seq) AS open_mid,
       last(mid ORDER BY ts, seq) AS close_mid, min(spread) AS min_spread_bps,
       max(spread) AS max_spread_bps, sum(spread * lasts) / sum(lasts) AS mean_spread_bps
FROM (SELECT *, {MINUTE_OF_TS} AS window_start, 10000 * (best_ask - best_bid) / mid AS spread,
             least(lead(ts) OVER (PARTITION BY symbol ORDER BY ts, seq),
                   epoch_ms(window_start) + 60000) - ts AS lasts
      FROM {QUOTES})
GROUP BY 1, 2
"""

_LADDER_WINDOW = (
    "WINDOW ladder AS (PARTITION BY symbol, seq, order_type ORDER BY level)"
)

BOOK_DEPTH_PROFILE = f"""
SELECT symbol, order_type, level::INTEGER AS level, count(*) AS snapshots, avg(qty) AS mean_qty,
       avg(cum_qty) AS mean_cum_qty, avg(10000 * abs(price - best) / best) AS mean_distance_bps
FROM (SELECT *, sum(qty) OVER ladder AS cum_qty, first(price) OVER ladder AS best
      FROM {LADDER_LEVELS} {_LADDER_WINDOW})
GROUP BY 1, 2, 3
"""

BOOK_SWEEP_COST = f"""
SELECT symbol, seq, order_type, budget, min(ts) AS ts, first(price ORDER BY level) AS best_price,
       sum(taken) AS filled_value, sum(taken / price) AS filled_qty,
       filled_value / filled_qty AS avg_price
FROM (SELECT *, greatest(least(price * qty, budget - better), 0) AS taken
      FROM (SELECT *, unnest([1000, 20000]) AS budget
            FROM (SELECT *, coalesce(sum(price * qty) OVER (
                      ladder ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS better
                  FROM {LADDER_LEVELS} {_LADDER_WINDOW})))
GROUP BY 1, 2, 3, 4
"""

BOOK_LEVEL_CHANGES = f"""
WITH rungs AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY ts, seq) AS place
    FROM {LADDER_LEVELS}),
compared AS (
    SELECT symbol, place, order_type, price,
           coalesce(earlier.qty, 0) AS old_qty, coalesce(later.qty, 0) AS new_qty
    FROM rungs later FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM rungs) earlier
        USING (symbol, place, order_type, price))
SELECT symbol, seq, order_type, price, ts, old_qty, new_qty,
       CASE WHEN old_qty = 0 THEN 'added' WHEN new_qty = 0 THEN 'removed'
            ELSE 'changed' END AS change
FROM compared JOIN (SELECT DISTINCT symbol, place, seq, ts FROM rungs) USING (symbol, place)
WHERE old_qty <> new_qty
"""

ORDER_FLOW_IMBALANCE = f"""
SELECT {MINUTE_OF_TS} AS window_start, symbol, count(*) AS comparisons,
       sum(if(best_bid < old_bid, 0, bid_qty) + if(best_ask < old_ask, 0, old_ask_qty))
           AS buy_flow,
       sum(if(best_ask > old_ask, 0, ask_qty) + if(best_bid > old_bid, 0, old_bid_qty))
           AS sell_flow,
       buy_flow / (buy_flow + sell_flow) AS buy_share
FROM (SELECT *, lag(best_bid) OVER w AS old_bid, lag(bid_qty) OVER w AS old_bid_qty,
             lag(best_ask) OVER w AS old_ask, lag(ask_qty) OVER w AS old_ask_qty
      FROM {QUOTES} WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq))
WHERE old_bid IS NOT NULL GROUP BY 1, 2
"""

"""DuckDB reference SQL for the queries in `trades`."""

from barwright.plans.inputs_sql import CENTS, DATE_OF_TS, POSITIVE_TRADES, QUOTES

_BAR_AGGREGATES = """count(*) AS trades, min(ts) AS first_ts, max(ts) AS last_ts,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       sum(qty) AS total_qty, sum(price * qty) / sum(qty) AS vwap"""

TICK_BARS = f"""
SELECT symbol, bar_no, {_BAR_AGGREGATES}
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) + 99) // 100 AS bar_no
      FROM {POSITIVE_TRADES})
GROUP BY symbol, bar_no
"""

TURNOVER_BARS = f"""
SELECT symbol, (1 + earlier // 2000000)::BIGINT AS bar_no, {_BAR_AGGREGATES}, sum({CENTS})::BIGINT AS cents
FROM (SELECT *, sum({CENTS}) OVER (PARTITION BY symbol ORDER BY ts, seq) - {CENTS} AS earlier
      FROM {POSITIVE_TRADES})
GROUP BY 1, 2
"""

SESSION_VWAP = f"""
SELECT seq, symbol, session_date, ts, sum(qty) OVER w AS cum_qty,
       sum(if(side = 'buy', qty, 0)) OVER w AS cum_buy_qty,
       sum(if(side = 'sell', qty, 0)) OVER w AS cum_sell_qty,
       sum(price * qty) OVER w / sum(qty) OVER w AS session_vwap,
       max(price) OVER w AS session_high, min(price) OVER w AS session_low
FROM (SELECT *, {DATE_OF_TS} AS session_date FROM {POSITIVE_TRADES})
WINDOW w AS (PARTITION BY symbol, session_date ORDER BY ts, seq)
"""

VOLUME_PROFILE = f"""
SELECT *, total_qty / sum(total_qty) OVER whole_day AS share,
       sum(total_qty) OVER (whole_day ORDER BY price) / sum(total_qty) OVER whole_day AS cum_share
FROM (SELECT symbol, {DATE_OF_TS} AS session_date, price, count(*) AS trades, sum(qty) AS total_qty,
             sum(if(side = 'buy', qty, 0)) AS buy_qty, sum(if(side = 'sell', qty, 0)) AS sell_qty
      FROM {POSITIVE_TRADES} GROUP BY 1, 2, 3)
WINDOW whole_day AS (PARTITION BY symbol, session_date)
"""

LARGEST_TAKER_ORDERS = f"""
SELECT symbol, session_date,
       row_number() OVER (
           PARTITION BY symbol, session_date ORDER BY cents DESC, ts, side)::INTEGER AS rank,
       ts, side, cents, fills, price_levels, total_qty, vwap
FROM (SELECT symbol, ts, side, {DATE_OF_TS} AS session_date, sum({CENTS})::BIGINT AS cents,
             count(*) AS fills, count(DISTINCT price) AS price_levels, sum(qty) AS total_qty,
             sum(price * qty) / sum(qty) AS vwap
      FROM {POSITIVE_TRADES} WHERE side IN ('buy', 'sell') GROUP BY 1, 2, 3)
QUALIFY rank <= 10
"""

HEAVY_TRADE_SIZES = f"""
SELECT symbol, qty, sum(count(*)) OVER (PARTITION BY symbol)::BIGINT AS symbol_trades,
       count(*) AS est_trades
FROM {POSITIVE_TRADES} GROUP BY symbol, qty
QUALIFY symbol_trades >= 100 AND est_trades * 100 >= 2 * symbol_trades
"""


def _join_quotes_sql(trades_sql: str, as_of_ts: str) -> str:
    return f"""(
    SELECT t.*, q.seq AS quote_seq, {as_of_ts} - q.ts AS quote_age_ms, best_bid, best_ask, mid
    FROM {trades_sql} t JOIN {QUOTES} q ON q.symbol = t.symbol AND q.ts BETWEEN {as_of_ts} - 60000 AND {as_of_ts}
    QUALIFY row_number() OVER (PARTITION BY t.seq, {as_of_ts} ORDER BY q.ts DESC, q.seq DESC) = 1)"""


TRADES_WITH_QUOTES = f"""
SELECT seq, t.symbol, t.ts, t.price, quote_seq, quote_age_ms, best_bid, best_ask,
       CASE WHEN t.price >= best_ask THEN 'ask' WHEN t.price <= best_bid THEN 'bid'
            WHEN quote_seq IS NOT NULL THEN 'inside' END AS placement
FROM {POSITIVE_TRADES} t LEFT JOIN {_join_quotes_sql(POSITIVE_TRADES, "t.ts")} USING (seq)
"""

_TRADES_WITH_HORIZONS = f"""(
    SELECT *, unnest([0, 5, 60]) AS horizon_s FROM {POSITIVE_TRADES} WHERE side IN ('buy', 'sell'))"""

TRADE_MARKOUTS = f"""
SELECT symbol, side, horizon_s, count(*) AS trades,
       sum(if(side = 'buy', 1, -1) * 10000 * (mid / price - 1) * price * qty)
           / sum(price * qty) AS markout_bps
FROM {_join_quotes_sql(_TRADES_WITH_HORIZONS, "(t.ts + 1000 * horizon_s)")} GROUP BY 1, 2, 3
"""

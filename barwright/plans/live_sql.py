"""DuckDB reference SQL for the queries in `live`."""

from barwright.plans.bars_sql import trade_bars
from barwright.plans.feeds_sql import NORMALIZED_TRADES
from barwright.plans.inputs_sql import (
    BOOK_RECORDS,
    IS_FINITE_EVENT,
    FINITE_TRADES,
    MINUTE_OF_TS,
    POSITIVE_TRADES,
    RESTING_LEVELS,
    SNAPSHOT_BEST_PRICES,
    TRADE_RECORDS,
)

_PRECEDING_ROWS_WINDOW = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

STREAM_TRADE_BARS_WATERMARKED = trade_bars(
    f"""(SELECT * FROM {FINITE_TRADES}
         QUALIFY (max(ts) OVER ({_PRECEDING_ROWS_WINDOW}) >= epoch_ms({MINUTE_OF_TS}) + 65000) IS NOT TRUE)""",
    ", count(*) AS trades",
)


def _loss_report_sql(topic: str, records_sql: str) -> str:
    return f"""
    WITH records AS (SELECT seq, qty, if({IS_FINITE_EVENT}, ts, NULL) AS sound_ts FROM {records_sql}),
    fronts AS (
        SELECT seq, max(max(sound_ts)) OVER ({_PRECEDING_ROWS_WINDOW}) AS front
        FROM {topic}_messages LEFT JOIN records USING (seq) GROUP BY seq),
    judged AS (
        SELECT *, records.seq IS NOT NULL AS is_record,
               (front >= epoch_ms(date_trunc('minute', epoch_ms(sound_ts))) + 65000) IS TRUE
                   AS is_late
        FROM fronts LEFT JOIN records USING (seq))
    SELECT '{topic}' AS topic, date_trunc('minute', epoch_ms(front)) AS front_minute,
           count(DISTINCT seq) AS messages, max(seq) AS last_seq,
           count(*) FILTER (is_record AND sound_ts IS NULL) AS rejected,
           count(*) FILTER (is_late) AS late, count(sound_ts) FILTER (NOT is_late) AS counted,
           coalesce(sum(qty) FILTER (is_late), 0) AS late_qty,
           greatest(max(front - sound_ts), 0) AS max_lag_ms
    FROM judged GROUP BY 1, 2"""


STREAM_LOSS_LEDGER = f"""
({_loss_report_sql("trade", TRADE_RECORDS)}) UNION ALL ({_loss_report_sql("book", BOOK_RECORDS)})
"""

STREAM_SLIDING_VWAP = f"""
SELECT {MINUTE_OF_TS} - to_minutes(back) AS window_start, symbol,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS trades, sum(qty) AS total_qty,
       sum(price * qty) / sum(qty) AS vwap, max(price) AS high_price, min(price) AS low_price,
       sum(if(side = 'buy', qty, 0)) / sum(qty) AS buy_share
FROM (SELECT *, unnest(range(5)) AS back FROM {POSITIVE_TRADES}) GROUP BY 1, 2
"""

STREAM_DEDUP_TRADES = f"""
SELECT * FROM ({NORMALIZED_TRADES})
QUALIFY trade_id IS NULL OR seq = min(seq) OVER (PARTITION BY symbol, trade_id)
"""

STREAM_PRICE_JUMP_ALERTS = f"""
SELECT seq, symbol, ts, price, lag(seq) OVER w AS previous_seq, lag(price) OVER w AS previous_price,
       price / previous_price AS price_ratio, if(price_ratio > 1, 'up', 'down') AS direction
FROM (SELECT * FROM {POSITIVE_TRADES}
      QUALIFY (max(ts) OVER (PARTITION BY symbol {_PRECEDING_ROWS_WINDOW}) > ts) IS NOT TRUE)
WINDOW w AS (PARTITION BY symbol ORDER BY seq)
QUALIFY price_ratio > 1.003::DOUBLE OR price_ratio < 0.997::DOUBLE
"""

STREAM_TRADE_BURSTS = f"""
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS trades, sum(qty) AS total_qty,
       sum(price * qty) AS turnover, first(price ORDER BY ts, seq) AS open_price,
       last(price ORDER BY ts, seq) AS close_price
FROM (SELECT *, sum(if(pause > 2000, 1, 0)) OVER (PARTITION BY symbol ORDER BY ts, seq) AS burst
      FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS pause
            FROM {POSITIVE_TRADES}))
GROUP BY symbol, burst
"""

STREAM_BOOK_SILENCE = """
SELECT symbol, ts AS silent_from, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS resumed_at,
       coalesce(resumed_at, max(ts) OVER ()) - ts AS silent_ms
FROM (SELECT DISTINCT symbol, ts FROM ob_events WHERE symbol IS NOT NULL AND ts IS NOT NULL)
QUALIFY silent_ms > 120000
"""

_LATEST_PER_SYMBOL = (
    "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1"
)

STREAM_LATEST_TICKER = f"""
SELECT symbol, trade.ts AS trade_ts, price AS last_price, qty AS last_qty, book.ts AS book_ts,
       best_bid, best_ask
FROM (SELECT * FROM {POSITIVE_TRADES} {_LATEST_PER_SYMBOL}) trade
FULL JOIN (SELECT * FROM {SNAPSHOT_BEST_PRICES} {_LATEST_PER_SYMBOL}) book USING (symbol)
"""

STREAM_LARGE_TRADE_BOOK_RESPONSE = f"""
SELECT t.seq, t.symbol, t.ts, t.price * t.qty AS turnover, count(l.ts) AS levels,
       sum(if(order_type = 'bid', l.qty, 0)) AS bid_qty,
       sum(if(order_type = 'ask', l.qty, 0)) AS ask_qty
FROM (SELECT * FROM {POSITIVE_TRADES} WHERE price * qty >= 2000) t
LEFT JOIN {RESTING_LEVELS} l ON l.symbol = t.symbol AND l.ts BETWEEN t.ts + 1 AND t.ts + 5000
GROUP BY 1, 2, 3, 4
"""

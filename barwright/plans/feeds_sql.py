"""DuckDB reference SQL for the queries in `feeds`."""

from barwright.plans.inputs_sql import (
    VALIDATED_DEPTH_FRAMES,
    VALIDATED_TRADE_FRAMES,
    FINITE_LEVELS,
    FINITE_TRADES,
    DATE_OF_TS,
    DECODED_LEVELS,
    DECODED_TRADES,
    DEPTH_ELEMENTS,
    MINUTE_OF_TS,
    UPPER_SYMBOL,
)

NORMALIZED_TRADES = f"""
SELECT seq, {UPPER_SYMBOL} AS symbol, trade_id, ts, price, qty, side
FROM {VALIDATED_TRADE_FRAMES} WHERE reason IS NULL
"""

FLATTENED_DEPTH = f"""
SELECT seq, position, {UPPER_SYMBOL} AS symbol, recv_ts AS ts, price, qty, order_type
FROM {VALIDATED_DEPTH_FRAMES} JOIN {DEPTH_ELEMENTS} USING (seq) WHERE reason IS NULL
"""

TRADE_FEED_INGEST = f"SELECT * EXCLUDE (trade_id) FROM ({NORMALIZED_TRADES})"

DEPTH_FEED_INGEST = FLATTENED_DEPTH

BOTH_FEEDS_INGEST = f"""
SELECT feed, {UPPER_SYMBOL} AS symbol, count(*) AS frames,
       count(*) FILTER (reason IS NULL) AS messages, count(reason) AS rejected,
       coalesce(sum(elements) FILTER (reason IS NULL), 0)::BIGINT AS records
FROM (SELECT 'trade' AS feed, symbol, reason, 1 AS elements FROM {VALIDATED_TRADE_FRAMES}
      UNION ALL SELECT 'depth', symbol, reason, elements FROM {VALIDATED_DEPTH_FRAMES})
GROUP BY 1, 2
"""

TRADE_FRAME_REJECTS = f"""
SELECT seq, symbol, recv_ts, value, reason FROM {VALIDATED_TRADE_FRAMES} WHERE reason IS NOT NULL
"""

DEPTH_FRAME_REJECTS = f"""
SELECT seq, symbol, recv_ts, value, reason FROM {VALIDATED_DEPTH_FRAMES} WHERE reason IS NOT NULL
"""

_FIELD_ERROR_CASES = """
    WHEN symbol IS NULL THEN 'symbol' WHEN ts IS NULL THEN 'ts'
    WHEN isfinite(price) IS NOT TRUE THEN 'price' WHEN isfinite(qty) IS NOT TRUE THEN 'qty'"""

VALIDATE_TRADE_EVENTS = f"""
SELECT seq, symbol, price, qty, side, ts,
       CASE {_FIELD_ERROR_CASES} WHEN (side IN ('buy', 'sell')) IS NOT TRUE THEN 'side' END AS error
FROM trade_events
"""

VALIDATE_BOOK_LEVELS = f"""
SELECT symbol,
       CASE {_FIELD_ERROR_CASES} WHEN order_type IN ('bid', 'ask') THEN 'valid'
            ELSE 'order_type' END AS outcome,
       count(*) AS levels, count(DISTINCT seq) AS snapshots
FROM ob_events GROUP BY 1, 2
"""

_EVENT_TIME_COLUMNS = (
    f"date_trunc('second', epoch_ms(ts)) AS event_timestamp, {DATE_OF_TS} AS event_date"
)

ARCHIVE_TRADE_TOPIC = f"SELECT *, {_EVENT_TIME_COLUMNS} FROM {DECODED_TRADES}"

ARCHIVE_BOOK_TOPIC = f"SELECT *, {_EVENT_TIME_COLUMNS} FROM {DECODED_LEVELS}"

REPUBLISH_TRADES = f"""
SELECT seq, symbol, ts, price, qty, side FROM {FINITE_TRADES} WHERE side IN ('buy', 'sell')
"""

REPUBLISH_BOOK_SNAPSHOTS = f"""
SELECT symbol, seq,
       row_number() OVER (
           PARTITION BY symbol, seq
           ORDER BY order_type DESC, if(order_type = 'bid', -price, price), qty, ts
       )::INTEGER AS position,
       count(*) OVER (PARTITION BY symbol, seq)::INTEGER AS message_levels,
       order_type, price, qty, ts
FROM {FINITE_LEVELS} WHERE order_type IN ('bid', 'ask')
"""

TRADE_ID_GAPS = f"""
WITH ids AS (
    SELECT {UPPER_SYMBOL} AS symbol, trade_id, min(ts) AS ts FROM {VALIDATED_TRADE_FRAMES}
    WHERE trade_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT symbol, lag(trade_id) OVER w + 1 AS first_missing, trade_id - 1 AS last_missing,
       trade_id - lag(trade_id) OVER w - 1 AS missing, lag(ts) OVER w AS ts_before, ts AS ts_after
FROM ids WINDOW w AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing > 0
"""

LATE_TRADE_REPORT = f"""
WITH timed AS (
    SELECT symbol, date_trunc('second', epoch_ms(ts)) AS event_time, {MINUTE_OF_TS} AS minute,
           max(date_trunc('second', epoch_ms(ts))) OVER (
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {FINITE_TRADES})
SELECT symbol, count(*) AS trades,
       count(*) FILTER (date_diff('second', event_time, front) > 5) AS behind,
       count(*) FILTER (minute + INTERVAL 1 MINUTE <= front - INTERVAL 5 SECOND) AS too_late,
       greatest(max(date_diff('second', event_time, front)), 0) AS max_lag_s
FROM timed GROUP BY symbol
"""

"""DuckDB reference SQL for the queries in `bars`."""

from barwright.plans.feeds_sql import FLATTENED_DEPTH, NORMALIZED_TRADES
from barwright.plans.inputs_sql import (
    FINITE_LEVELS,
    FINITE_TRADES,
    DECODED_LEVELS,
    DECODED_TRADES,
    MINUTE_OF_TS,
)


def trade_bars(trades: str, extra: str = "") -> str:
    """Build SQL that aggregates the `trades` relation into one-minute bars."""
    return f"""
SELECT {MINUTE_OF_TS} AS window_start, symbol, first(price ORDER BY ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, seq) AS close_price, sum(qty) AS total_qty,
       sum(price * qty) / nullif(sum(qty), 0) AS vwap,
       sum(if(side = 'buy', qty, 0)) AS buy_qty, sum(if(side = 'sell', qty, 0)) AS sell_qty{extra}
FROM {trades} GROUP BY 1, 2
"""


def book_bars(
    levels: str, bid_label: str = "bid", ask_label: str = "ask", extra: str = ""
) -> str:
    """Build SQL that aggregates the `levels` relation into one-minute bars."""
    return f"""
SELECT {MINUTE_OF_TS} AS window_start, symbol,
       sum(if(order_type = '{bid_label}', qty, 0)) AS bid_liquidity,
       sum(if(order_type = '{ask_label}', qty, 0)) AS ask_liquidity, sum(qty) AS total_liquidity,
       (bid_liquidity - ask_liquidity) / nullif(total_liquidity, 0) AS imbalance,
       sum(price * qty) / nullif(total_liquidity, 0) AS vwap{extra}
FROM {levels} GROUP BY 1, 2
"""


def _upsert_sql(target_table: str, source_query: str) -> str:
    return f"""
WITH fresh AS ({source_query})
SELECT fresh.*, if(stored.symbol IS NULL, 'inserted', 'updated') AS action
FROM fresh LEFT JOIN {target_table} stored USING (window_start, symbol)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM {target_table} ANTI JOIN fresh USING (window_start, symbol)
"""


TRADE_BARS_1MIN = trade_bars(FINITE_TRADES)
BOOK_BARS_1MIN = book_bars(FINITE_LEVELS)

TRADE_BARS_AS_WRITTEN = f"""
SELECT * REPLACE (open_price AS close_price), bars.close_price AS true_close,
       bars.close_price <> open_price AS close_differs
FROM ({TRADE_BARS_1MIN}) bars
"""

BOOK_BARS_AS_WRITTEN = book_bars(
    FINITE_LEVELS,
    "buy",
    "sell",
    ", sum(if(order_type IN ('bid', 'ask'), qty, 0)) AS missed_liquidity",
)

TRADE_RANKS_IN_BAR = f"""
SELECT seq, symbol, price, date_trunc('second', epoch_ms(ts)) AS event_timestamp,
       {MINUTE_OF_TS} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       row_number() OVER (PARTITION BY symbol, window_start ORDER BY ts, seq) AS rn_asc,
       row_number() OVER (PARTITION BY symbol, window_start ORDER BY ts DESC, seq DESC) AS rn_desc
FROM {FINITE_TRADES}
"""

TRADE_BARS_STREAM = trade_bars(DECODED_TRADES)
BOOK_BARS_STREAM = book_bars(DECODED_LEVELS)

MARKET_BARS_END_TO_END = f"""
SELECT window_start, symbol, open_price, high_price, low_price, close_price, total_qty, buy_qty,
       sell_qty, trade.vwap AS trade_vwap, bid_liquidity, ask_liquidity, total_liquidity,
       imbalance, book.vwap AS book_vwap
FROM ({trade_bars(f"({NORMALIZED_TRADES})")}) trade
FULL JOIN ({book_bars(f"({FLATTENED_DEPTH})")}) book USING (window_start, symbol)
"""

TRADE_BARS_RESTART = TRADE_BARS_1MIN
BOOK_BARS_RESTART = BOOK_BARS_1MIN

TRADE_BARS_UPSERT = _upsert_sql("trade_bar_history", TRADE_BARS_1MIN)
BOOK_BARS_UPSERT = _upsert_sql("book_bar_history", BOOK_BARS_1MIN)


def catch_up_report_sql(
    topic: str, decoded_records: str, batch_expr: str = "place // ((total + 3) // 4)"
) -> str:
    """Build SQL for a topic's per-batch catch-up metrics.

    `batch_expr` assigns each message to a batch. It can reference `place` (the message's
    zero-based index) and `total` (the topic's message count).
    """
    return f"""
    WITH placed AS (
        SELECT seq, dense_rank() OVER (ORDER BY {batch_expr}) - 1 AS part
        FROM (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS place, count(*) OVER () AS total
              FROM {topic}_messages)),
    batches AS (
        SELECT part, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
        FROM placed GROUP BY part),
    counted AS (FROM {decoded_records})
    SELECT '{topic}' AS topic, (part + 1)::INTEGER AS batch, messages, first_seq, last_seq,
           (SELECT count(*) FROM counted WHERE seq BETWEEN first_seq AND last_seq) AS records,
           (SELECT count(*) FROM placed WHERE seq > last_seq) AS backlog,
           (SELECT count(DISTINCT (symbol, {MINUTE_OF_TS})) FROM counted WHERE seq <= last_seq)
               AS bars,
           (SELECT coalesce(sum(qty), 0) FROM counted WHERE seq <= last_seq) AS total_qty
    FROM batches"""


TOPIC_BACKLOG_CATCHUP = f"""
({catch_up_report_sql("trade", DECODED_TRADES)}) UNION ALL ({catch_up_report_sql("book", DECODED_LEVELS)})
"""

"""Shared DuckDB SQL fragments that define the input rows for the reference queries."""

from barwright.functions.clock import MAX_TIMESTAMP_MS

MINUTE_OF_TS = "date_trunc('minute', epoch_ms(ts))"
DATE_OF_TS = "epoch_ms(ts)::DATE"
# DuckDB's upper() maps characters one to one, whereas Unicode uppercases ß to SS.
UPPER_SYMBOL = "upper(replace(symbol, 'ß', 'ss'))"
CENTS = "floor((price * qty) * 100)::BIGINT"

IS_VALID_TIMESTAMP = f"ts BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS}"
IS_FINITE_EVENT = (
    f"symbol IS NOT NULL AND {IS_VALID_TIMESTAMP} AND isfinite(price) AND isfinite(qty)"
)
IS_POSITIVE_EVENT = f"{IS_FINITE_EVENT} AND price > 0 AND qty > 0"

FINITE_TRADES = f"(SELECT * FROM trade_events WHERE {IS_FINITE_EVENT})"
FINITE_LEVELS = f"(SELECT * FROM ob_events WHERE {IS_FINITE_EVENT})"
POSITIVE_TRADES = f"(SELECT * FROM trade_events WHERE {IS_POSITIVE_EVENT})"
RESTING_LEVELS = f"(SELECT * FROM ob_events WHERE {IS_POSITIVE_EVENT} AND order_type IN ('bid', 'ask'))"

# One row per snapshot, side and distinct price, ranked so that level 1 is the best price.
LADDER_LEVELS = f"""(
    SELECT symbol, seq, order_type, price, max(qty) AS qty,
           min(min(ts)) OVER (PARTITION BY symbol, seq) AS ts,
           row_number() OVER (
               PARTITION BY symbol, seq, order_type
               ORDER BY if(order_type = 'bid', -price, price)) AS level
    FROM {RESTING_LEVELS} GROUP BY symbol, seq, order_type, price)"""

SNAPSHOT_BEST_PRICES = f"""(
    SELECT symbol, seq, min(ts) AS ts,
           max(price) FILTER (order_type = 'bid') AS best_bid,
           max(qty) FILTER (order_type = 'bid') AS bid_qty,
           max(price) FILTER (order_type = 'ask') AS best_ask,
           max(qty) FILTER (order_type = 'ask') AS ask_qty
    FROM {LADDER_LEVELS} WHERE level = 1 GROUP BY symbol, seq)"""

QUOTES = f"""(
    SELECT *, (best_bid + best_ask) / 2 AS mid FROM {SNAPSHOT_BEST_PRICES} WHERE best_bid < best_ask)"""


def all_positive(*columns: str) -> str:
    return " AND ".join(f"isfinite({name}) AND {name} > 0" for name in columns)


def all_finite(*columns: str) -> str:
    return " AND ".join(f"isfinite({name})" for name in columns)


VALID_BARS = f"""(
    SELECT * FROM trade_bar_history
    WHERE {all_positive("open_price", "high_price", "low_price", "close_price")}
      AND isfinite(total_qty))"""

CLOSES = f"""(
    SELECT symbol, window_start, close_price FROM trade_bar_history
    WHERE {all_positive("close_price")})"""

MINUTE_RETURNS = f"""(
    SELECT now.symbol, now.window_start, ln(now.close_price / before.close_price) AS change
    FROM {CLOSES} now JOIN {CLOSES} before
      ON now.symbol = before.symbol
     AND now.window_start = before.window_start + INTERVAL 1 MINUTE)"""

_JSON_DOC = "CASE WHEN json_valid(value) THEN value::JSON END"


def _json_integer(doc: str, key: str) -> str:
    return f"""CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({doc} ->> '$.{key}' AS BIGINT) END"""


def _json_number(doc: str, key: str) -> str:
    return f"""CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({doc} ->> '$.{key}' AS DOUBLE) END"""


def _parse_decimal(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def validated_trade_frames_sql(frames: str) -> str:
    """Build SQL that parses the trade frames in a relation and adds a rejection `reason` column."""
    return f"""(
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
        WHEN ts IS NULL THEN 'ts'
        WHEN isfinite(price) IS NOT TRUE THEN 'price'
        WHEN isfinite(qty) IS NOT TRUE THEN 'qty'
        WHEN side IS NULL THEN 'side' END AS reason
    FROM (
        SELECT *, {_json_integer("doc", "T")} AS ts, {_json_integer("doc", "t")} AS trade_id,
               {_parse_decimal("doc ->> '$.p'")} AS price, {_parse_decimal("doc ->> '$.q'")} AS qty,
               CASE WHEN json_type(doc, '$.m') = 'BOOLEAN'
                    THEN if((doc ->> '$.m') = 'true', 'sell', 'buy') END AS side
        FROM (SELECT *, {_JSON_DOC} AS doc FROM {frames})))"""


VALIDATED_TRADE_FRAMES = validated_trade_frames_sql("trade_frames")

# One row per element of a depth frame's `bids` and `asks` arrays.
DEPTH_ELEMENTS = f"""(
    SELECT seq, position::INTEGER AS position,
           if(position <= bid_count, 'bid', 'ask') AS order_type,
           json_type(pair) = 'ARRAY' AND json_array_length(pair) = 2 AS is_pair,
           {_parse_decimal("pair ->> '$[0]'")} AS price, {_parse_decimal("pair ->> '$[1]'")} AS qty
    FROM (
        SELECT seq, len(bids) AS bid_count, unnest(bids || asks) AS pair,
               generate_subscripts(bids || asks, 1) AS position
        FROM (SELECT seq, json_extract(doc, '$.bids[*]') AS bids,
                     json_extract(doc, '$.asks[*]') AS asks
              FROM (SELECT seq, {_JSON_DOC} AS doc FROM depth_frames))))"""

VALIDATED_DEPTH_FRAMES = f"""(
    SELECT seq, symbol, recv_ts, value, coalesce(elements, 0) AS elements, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
        WHEN json_type(doc, '$.bids') IS DISTINCT FROM 'ARRAY'
          OR json_type(doc, '$.asks') IS DISTINCT FROM 'ARRAY' THEN 'missing_side'
        WHEN bad_pair THEN 'not_a_pair'
        WHEN bad_number THEN 'not_a_number' END AS reason
    FROM (SELECT *, {_JSON_DOC} AS doc FROM depth_frames)
    LEFT JOIN (
        SELECT seq, count(*) AS elements, bool_or(is_pair IS NOT TRUE) AS bad_pair,
               bool_or((isfinite(price) AND isfinite(qty)) IS NOT TRUE) AS bad_number
        FROM {DEPTH_ELEMENTS} GROUP BY seq) USING (seq))"""


def _parse_records_sql(items_query: str, side_field: str) -> str:
    return f"""(
    SELECT * EXCLUDE (item),
           CASE WHEN json_type(item, '$.symbol') = 'VARCHAR' THEN item ->> '$.symbol' END AS symbol,
           {_json_number("item", "price")} AS price, {_json_number("item", "qty")} AS qty,
           item ->> '$.{side_field}' AS {side_field}, {_json_integer("item", "ts")} AS ts
    FROM ({items_query}))"""


# Book messages that are JSON arrays yield one row per element; all other messages yield one row.
TRADE_RECORDS = _parse_records_sql(
    f"SELECT seq, {_JSON_DOC} AS item FROM trade_messages", "side"
)
BOOK_RECORDS = _parse_records_sql(
    f"""
    SELECT seq, generate_subscripts(items, 1)::INTEGER AS position, unnest(items) AS item
    FROM (SELECT seq, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS items
          FROM (SELECT seq, {_JSON_DOC} AS doc FROM book_messages))""",
    "order_type",
)
DECODED_TRADES = f"(FROM {TRADE_RECORDS} WHERE {IS_FINITE_EVENT})"
DECODED_LEVELS = f"(FROM {BOOK_RECORDS} WHERE {IS_FINITE_EVENT})"

"""Encode and decode the two topics' JSON messages: one object per trade, one array per book snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barwright.functions.clock import is_valid_epoch_millis
from barwright.functions.json_text import (
    with_pushdown_barrier,
    decode,
    get_field_as_string,
    is_object,
    maybe_unquoted,
    get_typed_field,
)
from barwright.functions.numbers import all_finite, first_failed_check
from barwright.operators.validation import filter_finite_events
from barwright.schemas import ASK, BID, DOUBLE, LONG, TEXT, build_schema

_TRADE_WIRE_SCHEMA = build_schema(
    symbol=TEXT, ts=LONG, price=DOUBLE, qty=DOUBLE, side=TEXT
)
_LEVEL_WIRE_SCHEMA = build_schema(
    symbol=TEXT, ts=LONG, price=DOUBLE, qty=DOUBLE, order_type=TEXT
)
# The `reason` of the placeholder row emitted for a book message with no levels.
EMPTY_MESSAGE_REASON = "empty"


def build_trade_message(symbol: Column) -> Column:
    """Serialize a trade to JSON. Requires the `ts`, `price`, `qty` and `side` columns."""
    return F.to_json(F.struct(symbol.alias("symbol"), *_TRADE_WIRE_SCHEMA.names[1:]))


def build_snapshot_message(symbol: Column, ts: Column, levels: Column) -> Column:
    """Serialize an array of levels that share a symbol and timestamp to JSON."""
    return F.to_json(
        F.transform(levels, lambda level: _to_wire_level(symbol, ts, level))
    )


def _to_wire_level(symbol: Column, ts: Column, level: Column) -> Column:
    level_fields = [level[name].alias(name) for name in _LEVEL_WIRE_SCHEMA.names[2:]]
    return F.struct(symbol.alias("symbol"), ts.alias("ts"), *level_fields)


def encode_trades(trades: DataFrame) -> DataFrame:
    """Encode each trade as a message keyed by symbol."""
    symbol = F.col("symbol")
    return trades.select(
        "seq", symbol.alias("key"), build_trade_message(symbol).alias("value")
    )


def encode_snapshots(levels: DataFrame) -> DataFrame:
    """Encode level rows as one message per symbol and `seq`: bids, then asks, each best price first."""
    is_ask = F.col("order_type") == ASK
    sortable_level = F.struct(
        is_ask.alias("is_ask"),
        F.when(is_ask, F.col("price")).otherwise(-F.col("price")).alias("depth"),
        "qty",
        "ts",
        "price",
        "order_type",
    )
    snapshots = (
        filter_finite_events(levels)
        .filter(F.col("order_type").isin(BID, ASK))
        .groupBy("seq", "symbol")
        .agg(F.sort_array(F.collect_list(sortable_level)).alias("levels"))
    )
    wire_levels = F.transform(
        "levels", lambda level: _to_wire_level(F.col("symbol"), level["ts"], level)
    )
    return snapshots.select(
        "seq", F.col("symbol").alias("key"), F.to_json(wire_levels).alias("value")
    )


def _parse_record_fallback(wire_schema: StructType, record: Column) -> Column:
    side_field = wire_schema.names[-1]
    fields = F.struct(
        get_typed_field(record, "symbol", "string").alias("symbol"),
        get_typed_field(record, "ts", "long").alias("ts"),
        get_typed_field(record, "price", "double").alias("price"),
        get_typed_field(record, "qty", "double").alias("qty"),
        get_field_as_string(record, side_field).alias(side_field),
    )
    return F.when(is_object(record), fields)


def _parse_levels_fallback(message: Column) -> Column:
    records = F.when(is_object(message), F.array(message)).otherwise(
        F.try_variant_get(message, "$", "array<variant>")
    )
    return F.transform(
        records, lambda record: _parse_record_fallback(_LEVEL_WIRE_SCHEMA, record)
    )


def _parse_level_messages(messages: DataFrame, *kept: str) -> DataFrame:
    return decode(
        messages.select("seq", *kept, "value"),
        ArrayType(_LEVEL_WIRE_SCHEMA),
        _parse_levels_fallback,
        doubtful=lambda levels: F.exists(
            F.array_distinct(levels["symbol"]), maybe_unquoted
        ),
    )


def _rejection_reason(record: Column) -> Column:
    return first_failed_check(
        json=record.isNotNull(),
        symbol=record["symbol"].isNotNull(),
        ts=is_valid_epoch_millis(record["ts"]),
        price=all_finite(record["price"]),
        qty=all_finite(record["qty"]),
    )


def check_trade_messages(messages: DataFrame, *kept: str) -> DataFrame:
    """Parse and validate trades, returning each message's fields, `reason` and the `kept` columns.

    `reason` is null for a valid trade; otherwise it is `json` or the first missing or mistyped
    field. `side` is not validated. Only rejected rows retain the raw `value`.
    """
    parsed = decode(
        messages.select("seq", *kept, "value"),
        _TRADE_WIRE_SCHEMA,
        lambda record: _parse_record_fallback(_TRADE_WIRE_SCHEMA, record),
        doubtful=lambda trade: maybe_unquoted(trade["symbol"]),
    ).withColumn("reason", _rejection_reason(F.col("doc")))
    return parsed.select(
        "seq",
        F.lit(None).cast("int").alias("position"),
        "doc.*",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *kept,
    )


def check_book_messages(
    messages: DataFrame, *kept: str, mark_empty: bool = False
) -> DataFrame:
    """Parse and validate book messages, returning one row per level and one per unparseable message.

    Each level has a 1-based `position` and is validated independently, with the same checks as a
    trade. A single object is treated as a one-element array. `[]` produces no rows unless
    `mark_empty` is set, in which case it produces one with reason `EMPTY_MESSAGE_REASON`. Only the
    first rejected row of a message retains the raw `value`. The `kept` columns are passed through.
    """
    levels = F.col("doc")
    placeholder = F.array(F.lit(None).cast(_LEVEL_WIRE_SCHEMA))
    use_parsed_levels = F.size(levels) > 0 if mark_empty else levels.isNotNull()
    parsed = _parse_level_messages(messages, *kept).select(
        "seq",
        *kept,
        "value",
        levels.isNotNull().alias("readable"),
        use_parsed_levels.alias("listed"),
        F.when(use_parsed_levels, levels).otherwise(placeholder).alias("levels"),
    )
    rejected_flags = F.transform(
        "levels", lambda level: _rejection_reason(level).isNotNull()
    )
    records = with_pushdown_barrier(
        parsed, first_bad=F.array_position(rejected_flags, True)
    ).select(
        "seq",
        *kept,
        "readable",
        "listed",
        "first_bad",
        F.when(F.col("first_bad") > 0, F.col("value")).alias("value"),
        F.posexplode("levels").alias("index", "level"),
    )
    position = F.col("index") + 1
    is_empty = F.col("readable") & ~F.col("listed")
    return records.select(
        "seq",
        F.when(F.col("listed"), position).alias("position"),
        "level.*",
        F.when(is_empty, EMPTY_MESSAGE_REASON)
        .otherwise(_rejection_reason(F.col("level")))
        .alias("reason"),
        F.when(position == F.col("first_bad"), F.col("value")).alias("value"),
        *kept,
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode trade messages and keep only the valid trades."""
    valid_trades = check_trade_messages(messages).filter(F.col("reason").isNull())
    return valid_trades.select("seq", *_TRADE_WIRE_SCHEMA.names)


def explode_levels(messages: DataFrame) -> DataFrame:
    """Explode book messages into unvalidated levels, each with its position and its message's level count."""
    levels = _parse_level_messages(messages).select(
        "seq",
        F.size("doc").alias("message_levels"),
        F.posexplode("doc").alias("index", "level"),
    )
    return levels.select(
        "seq", (F.col("index") + 1).alias("position"), "message_levels", "level.*"
    )


def decode_levels(messages: DataFrame) -> DataFrame:
    """Decode book messages and keep only the valid levels."""
    valid_levels = explode_levels(messages).filter(
        _rejection_reason(F.struct(*_LEVEL_WIRE_SCHEMA.names)).isNull()
    )
    return valid_levels.select("seq", "position", *_LEVEL_WIRE_SCHEMA.names)

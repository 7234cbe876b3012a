"""Parse raw exchange frames into validated trades and order-book snapshots.

A frame is a row with `seq`, `symbol`, `recv_ts` and the JSON payload `value`. The symbol always
comes from the subscription, never from the payload. All functions also support streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from barwright.functions.json_text import (
    with_pushdown_barrier,
    parse_decimal,
    parse_decimal_array,
    decode,
    get_field_as_string,
    is_object,
    get_typed_field,
)
from barwright.functions.numbers import all_finite, first_failed_check
from barwright.schemas import ASK, BID, BUY, LONG, SELL, TEXT, build_schema

# Trade frame keys: trade time, sequential trade id, price, quantity, buyer-is-maker flag.
_TRADE_WIRE_SCHEMA = build_schema(T=LONG, t=LONG, p=TEXT, q=TEXT, m=BooleanType())
_PARSED_TRADE_SCHEMA = build_schema(
    ts=LONG, trade_id=LONG, price=TEXT, qty=TEXT, sold=BooleanType()
)

# Depth frame keys, each holding a list of [price, quantity] pairs.
_PRICE_QTY_PAIRS_TYPE = ArrayType(ArrayType(TEXT))
_DEPTH_WIRE_SCHEMA = build_schema(
    bids=_PRICE_QTY_PAIRS_TYPE, asks=_PRICE_QTY_PAIRS_TYPE
)


def _parse_trade_fallback(frame: Column) -> Column:
    fields = F.struct(
        get_typed_field(frame, "T", "long").alias("ts"),
        get_typed_field(frame, "t", "long").alias("trade_id"),
        get_field_as_string(frame, "p").alias("price"),
        get_field_as_string(frame, "q").alias("qty"),
        get_typed_field(frame, "m", "boolean").alias("sold"),
    )
    return F.when(is_object(frame), fields)


def _parse_depth_fallback(frame: Column) -> Column:
    sides = [
        F.try_variant_get(
            frame, f"$.{side}", _PRICE_QTY_PAIRS_TYPE.simpleString()
        ).alias(side)
        for side in _DEPTH_WIRE_SCHEMA.names
    ]
    return F.when(is_object(frame), F.struct(*sides))


def validate_trade_frames(frames: DataFrame) -> DataFrame:
    """Add `ts`, `trade_id`, `price`, `qty` and `side` (each null if unparseable), plus `reason`.

    `reason` is `json` or the name of the first invalid field, and null for a valid frame. The
    trade id is optional.
    """
    doc = F.col("doc")
    parsed = decode(
        frames, _TRADE_WIRE_SCHEMA, _parse_trade_fallback, named_as=_PARSED_TRADE_SCHEMA
    ).withColumns(
        {
            "ts": doc["ts"],
            "trade_id": doc["trade_id"],
            "price": parse_decimal(doc["price"]),
            "qty": parse_decimal(doc["qty"]),
            "side": F.when(doc["sold"], SELL).when(~doc["sold"], BUY),
        }
    )
    reason = first_failed_check(
        json=doc.isNotNull(),
        ts=F.col("ts").isNotNull(),
        price=all_finite("price"),
        qty=all_finite("qty"),
        side=F.col("side").isNotNull(),
    )
    return parsed.withColumn("reason", reason).drop("doc")


def validate_depth_frames(frames: DataFrame) -> DataFrame:
    """Add `levels` (`price`, `qty`, `order_type`; bids, then asks, in feed order) and `reason`.

    One invalid level rejects the whole frame, since a partial book would be misleading. `reason`
    is `json`, `missing_side`, `not_a_pair` or `not_a_number`, and null for a valid frame.
    """
    bids, asks = F.col("doc.bids"), F.col("doc.asks")
    pairs = F.concat(bids, asks)
    numbers = F.col("numbers")
    reason = first_failed_check(
        json=F.col("doc").isNotNull(),
        missing_side=bids.isNotNull() & asks.isNotNull(),
        not_a_pair=F.forall(pairs, lambda pair: F.size(pair) == 2),
        not_a_number=F.forall(numbers, lambda number: all_finite(number)),
    )

    def build_level(_: Column, index: Column) -> Column:
        return F.struct(
            F.get(numbers, 2 * index).alias("price"),
            F.get(numbers, 2 * index + 1).alias("qty"),
            F.when(index < F.size(bids), BID).otherwise(ASK).alias("order_type"),
        )

    parsed = decode(frames, _DEPTH_WIRE_SCHEMA, _parse_depth_fallback)
    converted = with_pushdown_barrier(
        parsed, numbers=parse_decimal_array(F.flatten(pairs))
    )
    validated = with_pushdown_barrier(converted, reason=reason)
    return validated.withColumn("levels", F.transform(pairs, build_level)).drop(
        "doc", "numbers"
    )


def canonical_symbol() -> Column:
    """Normalize `symbol` to upper case for downstream use, as subscriptions may use any case."""
    return F.upper("symbol").alias("symbol")


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Return one trade per valid trade frame."""
    valid_frames = validate_trade_frames(frames).filter(F.col("reason").isNull())
    return valid_frames.select(
        "seq", canonical_symbol(), "trade_id", "ts", "price", "qty", "side"
    )


def flatten_depth(frames: DataFrame) -> DataFrame:
    """Explode each valid depth frame into one row per level, using the receipt time as `ts`."""
    valid_frames = validate_depth_frames(frames).filter(F.col("reason").isNull())
    # Use the outer variant: for `posexplode`, Spark infers a filter that builds every array twice.
    exploded = F.posexplode_outer("levels").alias("index", "level")
    levels = valid_frames.select("seq", canonical_symbol(), "recv_ts", exploded)
    return levels.filter(F.col("index").isNotNull()).select(
        "seq",
        (F.col("index") + 1).alias("position"),
        "symbol",
        F.col("recv_ts").alias("ts"),
        "level.*",
    )

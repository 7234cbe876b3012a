"""Central definitions of table schemas, labels and default names."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Wire-format labels for a trade's taker side and an order book level's side.
BUY, SELL = "buy", "sell"
BID, ASK = "bid", "ask"

# Default names of the two topics and the two bar tables.
TRADE_TOPIC = "raw_trade"
BOOK_TOPIC = "raw_order_book"
TRADE_BAR_TABLE = "trade_agg_1min"
BOOK_BAR_TABLE = "ob_agg_1min"


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `fields`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# `seq` is the arrival order; `ts` and `recv_ts` are epoch milliseconds.
FRAME_SCHEMA = build_schema(seq=LONG, symbol=TEXT, recv_ts=LONG, value=TEXT)
MESSAGE_SCHEMA = build_schema(seq=LONG, key=TEXT, value=TEXT)
TRADE_SCHEMA = build_schema(
    seq=LONG, symbol=TEXT, price=DOUBLE, qty=DOUBLE, side=TEXT, ts=LONG
)
LEVEL_SCHEMA = build_schema(
    seq=LONG, symbol=TEXT, price=DOUBLE, qty=DOUBLE, order_type=TEXT, ts=LONG
)

# A trade's sort key and price. Field order makes the struct sort by event time, then arrival.
TRADE_MARK_SCHEMA = build_schema(ts=LONG, seq=LONG, price=DOUBLE)

REJECTED_FRAME_SCHEMA = build_schema(FRAME_SCHEMA, reason=TEXT)
REJECTED_MESSAGE_SCHEMA = build_schema(seq=LONG, position=INT, value=TEXT, reason=TEXT)

ARCHIVED_TRADE_SCHEMA = build_schema(
    TRADE_SCHEMA, event_timestamp=TIMESTAMP_NTZ, event_date=DATE
)
ARCHIVED_LEVEL_SCHEMA = build_schema(
    seq=LONG,
    position=INT,
    symbol=TEXT,
    price=DOUBLE,
    qty=DOUBLE,
    order_type=TEXT,
    ts=LONG,
    event_timestamp=TIMESTAMP_NTZ,
    event_date=DATE,
)

BAR_KEY = ("window_start", "symbol")
TRADE_BAR_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    symbol=TEXT,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    total_qty=DOUBLE,
    vwap=DOUBLE,
    buy_qty=DOUBLE,
    sell_qty=DOUBLE,
)
BOOK_BAR_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    symbol=TEXT,
    bid_liquidity=DOUBLE,
    ask_liquidity=DOUBLE,
    total_liquidity=DOUBLE,
    imbalance=DOUBLE,
    vwap=DOUBLE,
)
TRADE_BAR_WRITE_SCHEMA = build_schema(build_schema(seq=LONG), TRADE_BAR_SCHEMA)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

# Saved forecasting model: the token-to-bar codebook and the token transition weights.
BAR_TOKEN_SCHEMA = build_schema(
    build_schema(token=LONG, model_id=LONG), **dict.fromkeys(OHLCV_COLUMNS, DOUBLE)
)
TOKEN_WEIGHT_SCHEMA = build_schema(earlier_token=LONG, lag=INT, token=LONG, weight=LONG)

"""Streaming jobs that process the trade feed in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.clock import floor_div
from barwright.operators.feed_health import price_jumps
from barwright.operators.frames import normalize_trades
from barwright.operators.validation import filter_positive_events
from barwright.schemas import DOUBLE, LONG, TEXT, TRADE_MARK_SCHEMA, build_schema
from barwright.session import cached
from barwright.sources.append_table import AppendTable
from barwright.streaming.job import StreamingJob, Progress, enforce_seq_order
from barwright.streaming.nearby import build_proximity_filter

IDENTIFIED_TRADE_SCHEMA = build_schema(
    seq=LONG, symbol=TEXT, trade_id=LONG, ts=LONG, price=DOUBLE, qty=DOUBLE, side=TEXT
)
PRICE_JUMP_SCHEMA = build_schema(
    seq=LONG,
    symbol=TEXT,
    ts=LONG,
    price=DOUBLE,
    previous_seq=LONG,
    previous_price=DOUBLE,
    price_ratio=DOUBLE,
    direction=TEXT,
)
# Per-symbol bitmap: bit i of `bits` is set once trade id 64 * `block` + i has been seen.
SEEN_IDS_SCHEMA = build_schema(symbol=TEXT, block=LONG, bits=LONG)
_BLOCK_KEY = ["symbol", "block"]


def deduplicated_trades(
    frames: DataFrame, table: AppendTable, progress: Progress
) -> StreamingJob:
    """Build a job that appends the first valid frame for each symbol and trade id.

    Seen ids never expire and take one bit each in a `SEEN_IDS_SCHEMA` state table. Frames with a
    null id are always appended and add no state. A batch out of `seq` order fails the job.
    """
    seen_ids = progress.state_table(frames.sparkSession, SEEN_IDS_SCHEMA, _BLOCK_KEY)

    def write_batch(trades: DataFrame, batch_id: str) -> None:
        if seen_ids.has_applied(batch_id):
            return
        with cached(deduplicate_by_trade_id(trades, seen_ids.read())) as new_trades:
            null_id_trades = trades.filter(F.col("trade_id").isNull())
            table.append(
                null_id_trades.unionByName(new_trades.select(*trades.columns)), batch_id
            )
            seen_ids.upsert(
                new_trades.groupBy(*_BLOCK_KEY).agg(F.bit_or("bits").alias("bits")),
                batch=batch_id,
            )

    return enforce_seq_order(
        StreamingJob(normalize_trades(frames), write_batch, progress)
    )


def deduplicate_by_trade_id(trades: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return the first trade for each id not in `seen_ids`, with its `block` and updated `bits`.

    Map-side partial aggregation means a heavily duplicated id is shuffled only once per task.
    """
    keyed_trades = trades.filter(F.col("trade_id").isNotNull())
    keyed_trades = keyed_trades.withColumn("block", floor_div("trade_id", 64))
    first_trade = F.min_by(F.struct("seq", "ts", "price", "qty", "side"), "seq").alias(
        "first"
    )
    deduplicated = keyed_trades.groupBy(*_BLOCK_KEY, "trade_id").agg(first_trade)
    seen_blocks = seen_ids.filter(
        build_proximity_filter(keyed_trades, ("block", "block"), ("block", "block"), 0)
    )
    bit_index = F.pmod("trade_id", F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    seen_bits = F.zeroifnull("bits")
    new_trades = deduplicated.join(seen_blocks, _BLOCK_KEY, "left").filter(
        seen_bits.bitwiseAND(mask) == 0
    )
    return new_trades.select(
        *_BLOCK_KEY, "trade_id", "first.*", seen_bits.bitwiseOR(mask).alias("bits")
    )


def price_jump_alerts(
    trades: DataFrame, alerts: AppendTable, progress: Progress, **thresholds: float
) -> StreamingJob:
    """Build a job that appends an alert for each jump detected by `price_jumps`.

    Each symbol's last trade is stored in a state table and unioned with the next batch. A
    per-symbol state function would send all of a hot symbol's rows through a single task.
    A batch out of `seq` order fails the job.
    """
    state_schema = build_schema(build_schema(symbol=TEXT), TRADE_MARK_SCHEMA)
    last_trades = progress.state_table(trades.sparkSession, state_schema, ["symbol"])

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if last_trades.has_applied(batch_id):
            return
        with cached(batch_df.unionByName(last_trades.read())) as combined:
            alerts.append(price_jumps(combined, **thresholds), batch_id)
            latest = combined.groupBy("symbol").agg(
                F.max(F.struct(*TRADE_MARK_SCHEMA.names)).alias("mark")
            )
            last_trades.replace(latest.select("symbol", "mark.*"), batch=batch_id)

    return enforce_seq_order(
        StreamingJob(
            filter_positive_events(trades).select(*state_schema.names),
            write_batch,
            progress,
        )
    )

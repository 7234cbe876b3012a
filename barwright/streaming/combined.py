"""Jobs that consume both the trade feed and the book feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.book import get_best_prices
from barwright.operators.execution import (
    RESPONSE_WINDOW_MS,
    book_response,
    filter_large_trades,
    compute_quoted_depth,
)
from barwright.operators.validation import filter_positive_events, filter_resting_levels
from barwright.schemas import DOUBLE, LONG, TEXT, build_schema
from barwright.session import cached
from barwright.sources.keyed_table import KeyedTable, UpsertTarget
from barwright.streaming.job import StreamingJob, Progress
from barwright.streaming.nearby import build_proximity_filter

# The trade and book columns of a ticker row, ordered so that newer structs sort after older ones.
_LAST_TRADE_SCHEMA = build_schema(
    trade_ts=LONG, trade_seq=LONG, last_price=DOUBLE, last_qty=DOUBLE
)
_LAST_BOOK_SCHEMA = build_schema(
    book_ts=LONG, book_seq=LONG, best_bid=DOUBLE, best_ask=DOUBLE
)
TICKER_SCHEMA = build_schema(
    build_schema(symbol=TEXT), _LAST_TRADE_SCHEMA, _LAST_BOOK_SCHEMA
)

# Keys start with the timestamp so that lookups of recent rows can skip older files.
RESPONSE_KEY = ("ts", "symbol", "seq")
_LARGE_TRADE_SCHEMA = build_schema(seq=LONG, symbol=TEXT, ts=LONG, turnover=DOUBLE)
RESPONSE_SCHEMA = build_schema(
    _LARGE_TRADE_SCHEMA, levels=LONG, bid_qty=DOUBLE, ask_qty=DOUBLE
)
_DEPTH_SCHEMA = build_schema(
    ts=LONG, symbol=TEXT, batch=TEXT, levels=LONG, bid_qty=DOUBLE, ask_qty=DOUBLE
)


def latest_ticker(
    trades: DataFrame, levels: DataFrame, table: UpsertTarget, progress: Progress
) -> StreamingJob:
    """Maintain one row per symbol with its latest trade and the best prices of its latest snapshot.

    A late row never overwrites a newer one. A snapshot must not be split across batches.
    """

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        batch_trades = batch_df.filter(F.col("order_type").isNull())
        last_trade = (
            F.max(F.struct("ts", "seq", "price", "qty"))
            .cast(_LAST_TRADE_SCHEMA)
            .alias("last")
        )
        last_trades = (
            batch_trades.groupBy("symbol").agg(last_trade).select("symbol", "last.*")
        )
        best_prices = get_best_prices(batch_df).withColumnsRenamed(
            {"ts": "book_ts", "seq": "book_seq"}
        )
        updates = last_trades.unionByName(best_prices, allowMissingColumns=True)
        # Nulls sort first, so a row from one feed never overwrites the other feed's columns.
        latest = (
            updates.withColumn("changed", F.lit(True))
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy("symbol")
            .agg(
                F.max(F.struct(*_LAST_TRADE_SCHEMA.names)).alias("trade"),
                F.max(F.struct(*_LAST_BOOK_SCHEMA.names)).alias("book"),
                F.max("changed").alias("changed"),
            )
        )
        table.upsert(latest.filter("changed").select("symbol", "trade.*", "book.*"))

    table.create()
    events = (
        filter_positive_events(trades)
        .drop("side")
        .unionByName(filter_resting_levels(levels), allowMissingColumns=True)
    )
    return StreamingJob(events, write_batch, progress)


def large_trade_response(
    trades: DataFrame,
    levels: DataFrame,
    table: KeyedTable,
    progress: Progress,
    *,
    min_turnover: float = 2_000,
    span_ms: int = RESPONSE_WINDOW_MS,
) -> StreamingJob:
    """Maintain, for each large trade, the total depth quoted in the `span_ms` after it.

    A stream-stream join would pair every large trade with every level, and requires a watermark.
    Instead, this job stores the depth per millisecond and recomputes only the trades that are new
    or that shortly precede new levels. Either feed may be arbitrarily late.
    """
    depth_state = progress.state_table(
        trades.sparkSession, _DEPTH_SCHEMA, ["ts", "symbol", "batch"]
    )
    ts = F.col("ts")

    def filter_nearby_buckets(
        stored: DataFrame, reference: DataFrame, offset: int
    ) -> DataFrame:
        """Return stored rows in the time buckets of `reference` and the previous (-1) or next (1) ones."""
        bucket = clock.floor_div(ts, span_ms)
        buckets = reference.select(
            "symbol", F.explode(F.array(bucket, bucket + offset)).alias("block")
        )
        nearby = stored.filter(
            build_proximity_filter(reference, ("ts", "ts"), ("ts", "ts"), span_ms)
        )
        bucketed = nearby.withColumn("block", bucket)
        return bucketed.join(buckets.distinct(), ["symbol", "block"], "semi").drop(
            "block"
        )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df), cached(
            compute_quoted_depth(batch_df.filter(F.col("turnover").isNull()))
        ) as new_depth:
            depth_state.upsert(new_depth.withColumn("batch", F.lit(batch)))
            new_trades = batch_df.filter(F.col("turnover").isNotNull()).select(
                *_LARGE_TRADE_SCHEMA.names
            )
            affected_trades = filter_nearby_buckets(table.read(), new_depth, -1).select(
                *_LARGE_TRADE_SCHEMA.names
            )
            with cached(new_trades.union(affected_trades).distinct()) as to_update:
                table.upsert(
                    book_response(
                        to_update,
                        filter_nearby_buckets(depth_state.read(), to_update, 1),
                        span_ms,
                    )
                )

    table.create()
    events = filter_large_trades(trades, min_turnover).unionByName(
        filter_resting_levels(levels).drop("seq"), allowMissingColumns=True
    )
    return StreamingJob(events, write_batch, progress)

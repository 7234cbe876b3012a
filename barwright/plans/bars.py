"""Batch, streaming and backfill queries for one-minute trade and order book bars."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import bars
from barwright.operators.history import join_trade_and_book_bars
from barwright.schemas import BAR_KEY, PRICE_COLUMNS
from barwright.session import new_scratch_path
from barwright.sources.dataset import Dataset
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming.backlog import catch_up
from barwright.streaming.bars import build_upsert_job
from barwright.streaming.job import StreamingJob, run
from barwright.streaming.market import BOOK_FEED, TRADE_FEED, FeedSpec, Flow, Market
from barwright.streaming.playback import replay_table


def trade_bars_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived trades into OHLCV and VWAP per symbol and minute."""
    return bars.trade_bars(Dataset(spark, data_dir).read("trade_events"))


def book_bars_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived book levels into liquidity, imbalance and VWAP per symbol and minute."""
    return bars.book_bars(Dataset(spark, data_dir).read("ob_events"))


def trade_bars_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy trade bars (close equals open) to validate a migration."""
    return bars.build_legacy_trade_bars(Dataset(spark, data_dir).read("trade_events"))


def book_bars_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy book bars (bid and ask liquidity missing) to validate a migration."""
    return bars.build_legacy_book_bars(Dataset(spark, data_dir).read("ob_events"))


def trade_ranks_in_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's event time, window, and ascending and descending rank in its bar."""
    return bars.rank_trades(Dataset(spark, data_dir).read("trade_events"))


def _run_bar_stream(dataset: Dataset, feed: FeedSpec, messages_table: str) -> DataFrame:
    flow = Flow.in_folder(dataset.spark, feed, new_scratch_path(dataset.spark, "bars"))
    run(replace(flow, topic=dataset.topic(messages_table)).bar_job())
    return flow.bars.read()


def trade_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade topic into the trade bar table until all messages are consumed."""
    return _run_bar_stream(Dataset(spark, data_dir), TRADE_FEED, "trade_messages")


def book_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the book topic into the book bar table until all messages are consumed."""
    return _run_bar_stream(Dataset(spark, data_dir), BOOK_FEED, "book_messages")


def topic_backlog_catchup(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Process the backlog of both topics in bounded batches and return per-batch metrics.

    `batch_messages` defaults to a quarter of each topic's message count.
    """
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "backlog")
    reports = []
    for name, feed in (("trade", TRADE_FEED), ("book", BOOK_FEED)):
        flow = replace(
            Flow.in_folder(spark, feed, root), topic=dataset.topic(f"{name}_messages")
        )
        batch_size = batch_messages or math.ceil(flow.topic.read().count() / 4) or 1
        reports.append(
            catch_up(flow, batch_size).select(F.lit(name).alias("topic"), "*")
        )
    return DataFrame.union(*reports)


def market_bars_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw feeds through their topics into the bar tables and join the results."""
    dataset = Dataset(spark, data_dir)
    market = Market.in_folder(spark, new_scratch_path(spark, "market"))
    market.run(dataset.stream("trade_frames"), dataset.stream("depth_frames"))
    return join_trade_and_book_bars(
        market.trades.bars.read(), market.book.bars.read()
    ).select(
        *BAR_KEY,
        *PRICE_COLUMNS,
        "total_qty",
        "buy_qty",
        "sell_qty",
        "trade_vwap",
        "bid_liquidity",
        "ask_liquidity",
        "total_liquidity",
        "imbalance",
        "book_vwap",
    )


def _run_with_restart(dataset: Dataset, feed: FeedSpec, events_table: str) -> DataFrame:
    flow = Flow.in_folder(
        dataset.spark, feed, new_scratch_path(dataset.spark, "restart")
    )

    def build_job(events: DataFrame) -> StreamingJob:
        return build_upsert_job(feed.to_bars(events), flow.bars, flow.progress)

    replay_table(dataset, events_table, build_job, f"{flow.root}/inbox", stops=1)
    return flow.bars.read()


def trade_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the trade bar job halfway through its input and return the resulting bars."""
    return _run_with_restart(Dataset(spark, data_dir), TRADE_FEED, "trade_events")


def book_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the book bar job halfway through its input and return the resulting bars."""
    return _run_with_restart(Dataset(spark, data_dir), BOOK_FEED, "ob_events")


def _backfill_bars(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    spark = existing_df.sparkSession
    table = KeyedTable(
        spark, new_scratch_path(spark, "backfill"), existing_df.schema, BAR_KEY
    )
    table.replace(existing_df)
    base_version = table.version
    table.upsert(updates_df)
    return table.read_with_actions(since=base_version)


def trade_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from archived trades into the stored bars and report each row's action."""
    existing_df = Dataset(spark, data_dir).read("trade_bar_history")
    return _backfill_bars(existing_df, trade_bars_1min(spark, data_dir))


def book_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from archived book levels into the stored bars and report each row's action."""
    existing_df = Dataset(spark, data_dir).read("book_bar_history")
    return _backfill_bars(existing_df, book_bars_1min(spark, data_dir))

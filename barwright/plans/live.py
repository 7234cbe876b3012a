"""Streaming analytics queries, each run over a recorded feed until it is fully consumed."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.models.forecasting import OUTLOOK_SCHEMA
from barwright.operators.bars import WATERMARK_DELAY, sliding_vwap
from barwright.operators.spans import find_inactivity_gaps
from barwright.schemas import BAR_KEY, TRADE_SCHEMA
from barwright.session import new_scratch_path
from barwright.sources.append_table import AppendTable
from barwright.sources.dataset import Dataset
from barwright.sources.files import Folder
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming import activity, bars, combined, forecasts, trades
from barwright.streaming.job import Progress, run
from barwright.streaming.market import Market
from barwright.streaming.playback import replay_table

log = logging.getLogger(__name__)


def _set_up_stream(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Dataset, str, Progress]:
    root = new_scratch_path(spark, name)
    return Dataset(spark, data_dir), root, Progress(f"{root}/progress")


def stream_trade_bars_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trade bars with a five-second watermark, routing late trades to a separate table."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "watermarked-bars")
    table = KeyedTable(spark, f"{root}/bars", bars.COUNTED_TRADE_BAR_SCHEMA, BAR_KEY)
    late_table = AppendTable(spark, f"{root}/too_late", TRADE_SCHEMA)
    job = partial(
        bars.watermarked_trade_bars, table=table, too_late=late_table, progress=progress
    )
    replay_table(dataset, "trade_events", job, f"{root}/inbox")
    return table.read()


def stream_book_bars_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each finalized book bar once the five-second watermark passes the end of its window."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "closed-bars")
    table = AppendTable(spark, f"{root}/bars", bars.COUNTED_BOOK_BAR_SCHEMA)
    late_table = AppendTable(spark, f"{root}/too_late", bars.LATE_LEVELS_SCHEMA)
    job = partial(
        bars.closed_book_bars, table=table, too_late=late_table, progress=progress
    )
    replay_table(dataset, "ob_events", job, f"{root}/inbox")
    dropped_count = late_table.read().agg(F.sum("levels")).first()[0] or 0
    Folder(spark, root).write_json("report.json", {"dropped_as_late": dropped_count})
    log.info(
        "%d levels arrived after their minute had closed and were dropped",
        dropped_count,
    )
    return table.read()


def stream_loss_ledger(
    spark: SparkSession, data_dir: str, batch_messages: int = 10_000_000
) -> DataFrame:
    """Run both bar jobs with a five-second watermark and reconcile message counts per minute."""
    dataset = Dataset(spark, data_dir)
    market = Market.in_folder(spark, new_scratch_path(spark, "ledger"))
    flows = {
        name: replace(
            flow, topic=dataset.topic(f"{name}_messages").for_backlog(batch_messages)
        )
        for name, flow in zip(("trade", "book"), market.flows)
    }
    settings = {
        "watermark": WATERMARK_DELAY,
        "per_message": True,
        "batch_messages": batch_messages,
    }
    Market(*flows.values()).keep_bars(**settings)
    trade_report_df, book_report_df = (
        flow.ledger.by_front().select(F.lit(name).alias("topic"), "*")
        for name, flow in flows.items()
    )
    return trade_report_df.union(book_report_df).drop("first_seq", "newest_ts")


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP, range and volume per symbol over five-minute windows sliding every minute."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "sliding-vwap")
    table = KeyedTable(spark, f"{root}/windows", bars.SLIDING_BAR_SCHEMA, BAR_KEY)
    run(
        bars.build_upsert_job(
            sliding_vwap(dataset.stream("trade_events")), table, progress
        )
    )
    return table.read()


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade feed, dropping trades redelivered after a reconnect."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "dedup")
    table = AppendTable(spark, f"{root}/trades", trades.IDENTIFIED_TRADE_SCHEMA)
    job = partial(trades.deduplicated_trades, table=table, progress=progress)
    replay_table(dataset, "trade_frames", job, f"{root}/inbox")
    return table.read()


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each trade priced more than 0.3% away from its symbol's previous trade."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "price-jumps")
    alerts_table = AppendTable(spark, f"{root}/alerts", trades.PRICE_JUMP_SCHEMA)
    job = partial(trades.price_jump_alerts, alerts=alerts_table, progress=progress)
    replay_table(dataset, "trade_events", job, f"{root}/inbox")
    return alerts_table.read()


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by gaps of more than two seconds."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "bursts")
    table = KeyedTable(
        spark, f"{root}/bursts", activity.BURST_SCHEMA, activity.SPAN_KEY
    )
    run(activity.trade_bursts(dataset.stream("trade_events"), table, progress))
    return activity.read_bursts(table)


def stream_book_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes in each symbol's book feed, including ongoing gaps."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "silence")
    table = KeyedTable(
        spark, f"{root}/activity", activity.SPAN_SCHEMA, activity.SPAN_KEY
    )
    run(activity.book_activity(dataset.stream("ob_events"), table, progress))
    return find_inactivity_gaps(table.read(), activity.SILENCE_GAP_MS)


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per symbol with its latest trade and current best bid and ask."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "ticker")
    table = KeyedTable(spark, f"{root}/ticker", combined.TICKER_SCHEMA, ["symbol"])
    trade_stream = dataset.stream("trade_events")
    job = partial(combined.latest_ticker, trade_stream, table=table, progress=progress)
    # Replay the book levels in order so that no snapshot is split across micro-batches.
    replay_table(dataset, "ob_events", job, f"{root}/inbox")
    return table.read().drop("trade_seq", "book_seq")


def stream_large_trade_book_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade worth 2,000 or more to the liquidity quoted in the next five seconds."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "book-response")
    table = KeyedTable(
        spark, f"{root}/responses", combined.RESPONSE_SCHEMA, combined.RESPONSE_KEY
    )
    streams = dataset.stream("trade_events"), dataset.stream("ob_events")
    run(combined.large_trade_response(*streams, table, progress))
    return table.read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each symbol's 60-minute forecast as live trades extend its stored history."""
    dataset, root, progress = _set_up_stream(spark, data_dir, "live-forecasts")
    table = KeyedTable(
        spark, f"{root}/forecasts", OUTLOOK_SCHEMA, forecasts.FORECAST_KEY
    )
    sources = dataset.stream("trade_events"), dataset.read("trade_bar_history")
    run(forecasts.forecast_refresh(*sources, table, progress))
    return table.read().drop("close_low", "close_high")

"""Command-line interface for the streaming pipeline, its jobs, forecasts and built-in queries."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.models import forecasting, token_forecast, tokens
from barwright.operators.history import to_ohlcv
from barwright.plans.catalog import discover_plans
from barwright.session import build_session
from barwright.sources.capture import (
    backfill_from_capture,
    read_capture,
    read_long_symbols,
)
from barwright.sources.jdbc import Database, JdbcTable
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.parquet import stream_parquet
from barwright.sources.raw_frames import stream_text_frames, stream_topic_frames
from barwright.sources.topics import FolderTopic, KafkaTopic
from barwright.streaming.backlog import catch_up
from barwright.streaming.job import Progress, run
from barwright.streaming.market import BOOK_FEED, TRADE_FEED, FeedSpec, Flow, Market
from barwright.streaming.monitor import run_monitored
from barwright.streaming.partitions import PartitionedWatermark


def _build_parser() -> argparse.ArgumentParser:
    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument(
        "--root", required=True, help="shared folder for tables and progress"
    )
    storage_args.add_argument(
        "--kafka", metavar="SERVERS", help="keep the topics on these brokers"
    )
    storage_args.add_argument(
        "--postgres",
        action="store_true",
        help="keep the bars in the database named by POSTGRES_*",
    )

    job_args = argparse.ArgumentParser(add_help=False, parents=[storage_args])
    job_args.add_argument(
        "--live", action="store_true", help="keep running when the input is read"
    )

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--trade-frames", required=True, help="folder or topic of the trade feed"
    )
    feed_args.add_argument(
        "--depth-frames", required=True, help="folder or topic of the book feed"
    )
    feed_args.add_argument(
        "--frames-as",
        choices=("parquet", "text", "topic"),
        default="parquet",
        help="a Parquet capture, or raw text in files or on a topic, which is stamped on arrival",
    )
    feed_args.add_argument(
        "--feed-symbol", help="the symbol of raw text that does not carry one"
    )
    feed_args.add_argument("--symbols", nargs="+", help="subscribe to these only")
    feed_args.add_argument("--strict", action="store_true", help="fail on a bad frame")

    bar_job_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    bar_job_args.add_argument(
        "--source", help="the topic's folder, or with --kafka its name"
    )
    bar_job_args.add_argument(
        "--target", help="the bar table's folder, or with --postgres its name"
    )
    bar_job_args.add_argument(
        "--progress", help="the folder for the job's position and state"
    )
    bar_job_args.add_argument(
        "--catch-up",
        type=int,
        metavar="MESSAGES",
        help="work off the backlog so many at a time",
    )
    bar_job_args.add_argument(
        "--partitions",
        type=int,
        help="hold the watermark for the slowest of so many partitions",
    )
    bar_job_args.add_argument(
        "--idle-seconds",
        type=int,
        default=60,
        help="wait so long for a silent partition",
    )

    backfill_args = argparse.ArgumentParser(add_help=False, parents=[storage_args])
    backfill_args.add_argument(
        "--history",
        action="store_true",
        help="write to the bars that are laid out by day instead",
    )

    date_range_args = argparse.ArgumentParser(add_help=False)
    date_range_args.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="only these",
    )

    bar_size_args = argparse.ArgumentParser(add_help=False)
    bar_size_args.add_argument(
        "--bar-seconds", type=int, default=60, help="the length of a bar"
    )

    window_args = argparse.ArgumentParser(add_help=False, parents=[bar_size_args])
    window_args.add_argument(
        "--watermark-seconds",
        type=int,
        help="set aside rows for bars that ended longer ago",
    )
    window_args.add_argument(
        "--per-message",
        action="store_true",
        help="move the watermark with every message",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    parser.set_defaults(
        live=False, history=False, source=None, target=None, progress=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("market", _run_market, job_args, feed_args, window_args)
    add_command("ingest", _run_ingest, job_args, feed_args)
    add_command("trade-bars", _run_trade_bars, bar_job_args, window_args)
    add_command("book-bars", _run_book_bars, bar_job_args, window_args)
    add_command("archive", _run_archive, job_args)
    add_command("compact", _run_compact, storage_args)
    add_command("list", _list_queries)
    add_command(
        "backfill", _run_backfill, backfill_args, bar_size_args, date_range_args
    )
    add_command("store-days", _run_store_days, storage_args, date_range_args)

    add_command("ledger", _run_ledger, storage_args, output_args).add_argument(
        "--by",
        choices=("batch", "front"),
        default="batch",
        help="a row per batch, or per minute",
    )

    capture_parser = add_command(
        "backfill-capture", _run_backfill_capture, backfill_args, bar_size_args
    )
    capture_parser.add_argument(
        "--capture", required=True, help="holds a folder symbol=<name> per feed"
    )
    capture_parser.add_argument(
        "--file-order", choices=("name", "time"), default="name"
    )

    add_command("train", _run_train, storage_args, date_range_args).add_argument(
        "--model", required=True, help="the new folder to save the model in"
    )

    forecast_parser = add_command(
        "forecast", _run_forecast, storage_args, date_range_args, output_args
    )
    forecast_parser.add_argument(
        "--predictor",
        default="barwright.models.predictors:Autoregression",
        metavar="MODULE:FACTORY",
        help="a callable that returns the model; executors must be able to import it",
    )
    forecast_parser.add_argument(
        "--model", help="use the model saved in this folder instead"
    )
    forecast_parser.add_argument("--lookback", type=int, default=forecasting.LOOKBACK)
    forecast_parser.add_argument("--horizon", type=int, default=forecasting.HORIZON)
    forecast_parser.add_argument(
        "--hold-out",
        action="store_true",
        help="forecast stored bars rather than the coming ones",
    )

    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name", choices=discover_plans(), metavar="NAME", help="see `barwright list`"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the <table>.parquet inputs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default, the process's arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    options.action(options)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_flow(options: argparse.Namespace, feed: FeedSpec) -> Flow:
    spark = _get_or_create_session()
    flow = Flow.in_folder(spark, feed, options.root, live=options.live)
    schema_and_key = feed.bar_schema, schemas.BAR_KEY
    if options.kafka:
        name = options.source or feed.topic_name
        flow = replace(flow, topic=KafkaTopic(spark, options.kafka, name))
    elif options.source:
        flow = replace(flow, topic=FolderTopic(spark, options.source))
    else:
        flow.topic.create()
    if options.history:
        flow = replace(flow, bars=flow.history)
    elif options.postgres:
        name = options.target or feed.table_name
        flow = replace(
            flow, bars=JdbcTable(spark, Database.postgres(), name, *schema_and_key)
        )
    elif options.target:
        flow = replace(flow, bars=KeyedTable(spark, options.target, *schema_and_key))
    if options.progress:
        flow = replace(flow, progress=Progress(options.progress, options.live))
    return flow


def _open_market(options: argparse.Namespace) -> Market:
    return Market(_open_flow(options, TRADE_FEED), _open_flow(options, BOOK_FEED))


def _frames(options: argparse.Namespace) -> list[DataFrame]:
    spark = _get_or_create_session()

    def read_stream(source: str) -> DataFrame:
        if options.frames_as == "parquet":
            return stream_parquet(spark, source, schemas.FRAME_SCHEMA)
        if options.frames_as == "text":
            return stream_text_frames(spark, source, options.feed_symbol)
        if options.kafka:
            return stream_topic_frames(
                KafkaTopic(spark, options.kafka, source), options.feed_symbol
            )
        return stream_topic_frames(FolderTopic(spark, source), options.feed_symbol)

    return [read_stream(options.trade_frames), read_stream(options.depth_frames)]


def _bar_options(options: argparse.Namespace) -> dict:
    delay = options.watermark_seconds
    return {
        "size": timedelta(seconds=options.bar_seconds),
        "watermark": None if delay is None else timedelta(seconds=delay),
        "per_message": options.per_message,
    }


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _run_market(options: argparse.Namespace) -> None:
    """Ingest both feeds into their topics and aggregate them into the bar tables."""
    _open_market(options).run(
        *_frames(options),
        options.symbols,
        strict=options.strict,
        **_bar_options(options),
    )


def _run_ingest(options: argparse.Namespace) -> None:
    """Validate both feeds and publish them to their topics."""
    market = _open_market(options)
    run(*market.ingest_jobs(*_frames(options), options.symbols, strict=options.strict))


def _run_bar_job(options: argparse.Namespace, feed: FeedSpec) -> None:
    flow = _open_flow(options, feed)
    if options.catch_up:
        if options.watermark_seconds is not None:
            raise ValueError(
                "--catch-up counts every message, so it takes no watermark"
            )
        catch_up(flow, options.catch_up, timedelta(seconds=options.bar_seconds)).show(
            1_000
        )
    elif options.partitions:
        if options.watermark_seconds is None or options.bar_seconds != 60:
            raise ValueError(
                "--partitions needs --watermark-seconds, and bars of one minute"
            )
        durations = (
            timedelta(seconds=n)
            for n in (options.watermark_seconds, options.idle_seconds)
        )
        run_monitored(
            flow.partitioned_bar_job(
                PartitionedWatermark(options.partitions, *durations)
            )
        )
    else:
        run_monitored(flow.bar_job(**_bar_options(options)))


def _run_trade_bars(options: argparse.Namespace) -> None:
    """Incrementally update the trade-bar table from the trade topic."""
    _run_bar_job(options, TRADE_FEED)


def _run_book_bars(options: argparse.Namespace) -> None:
    """Incrementally update the book-bar table from the book topic."""
    _run_bar_job(options, BOOK_FEED)


def _run_archive(options: argparse.Namespace) -> None:
    """Decode both topics into typed tables partitioned by day."""
    run(*[flow.archive_job() for flow in _open_market(options).flows])


def _run_backfill(options: argparse.Namespace) -> None:
    """Rebuild both bar tables from the archives. Stop their jobs first."""
    for flow in _open_market(options).flows:
        flow.backfill(
            flow.archive.read(), options.days, timedelta(seconds=options.bar_seconds)
        )


def _run_backfill_capture(options: argparse.Namespace) -> None:
    """Rebuild trade bars from text captures of the raw feed. Stop the trade-bar job first."""
    flow = _open_flow(options, TRADE_FEED)
    lines_df = read_capture(flow.spark, options.capture)
    bar_size = timedelta(seconds=options.bar_seconds)
    long_symbols = read_long_symbols(flow.spark, options.capture)
    backfill_from_capture(
        lines_df, flow.bars, flow.bad_lines, bar_size, options.file_order, long_symbols
    )


def _run_store_days(options: argparse.Namespace) -> None:
    """Copy bars from both live tables into the history tables partitioned by day."""
    for flow in _open_market(options).flows:
        flow.store_days(options.days)


def _run_ledger(options: argparse.Namespace) -> None:
    """Report processed, rejected and late message and record counts for both bar jobs."""
    trade_df, book_df = (
        (
            flow.ledger.by_batch() if options.by == "batch" else flow.ledger.by_front()
        ).select(F.lit(flow.feed.topic_name).alias("topic"), "*")
        for flow in _open_market(options).flows
    )
    _write_or_show(
        trade_df.union(book_df).orderBy(F.desc(trade_df.columns[1]), "topic"), options
    )


def _run_compact(options: argparse.Namespace) -> None:
    """Compact both bar tables and list unused folders. Stop their jobs first."""
    for flow in _open_market(options).flows:
        if isinstance(flow.bars, KeyedTable):
            flow.bars.compact()
            print(*flow.bars.unused_folders(), sep="\n")
        for folder in flow.history.unused_folders():
            print(folder)


def _run_train(options: argparse.Namespace) -> None:
    """Fit a bar tokenizer and sequence model to the whole trade-bar table, and save them."""
    ohlcv_df = to_ohlcv(_open_flow(options, TRADE_FEED).read_bars(options.days))
    tokens.train(tokens.standardize_sequences(ohlcv_df)).save(
        _get_or_create_session(), options.model
    )


def _run_forecast(options: argparse.Namespace) -> None:
    """Forecast every symbol from the trade-bar table."""
    ohlcv_df = to_ohlcv(_open_flow(options, TRADE_FEED).read_bars(options.days))
    window_sizes = options.lookback, options.horizon
    if options.model:
        forecast_df = token_forecast.forecast(
            ohlcv_df, options.model, *window_sizes, hold_out=options.hold_out
        )
    else:
        forecaster = forecasting.Forecaster(
            pkgutil.resolve_name(options.predictor), *window_sizes
        )
        forecast_fn = (
            forecasting.forecast_hold_out
            if options.hold_out
            else forecasting.forecast_ahead
        )
        forecast_df = forecast_fn(ohlcv_df, forecaster)
    _write_or_show(forecast_df, options)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of tables."""
    _write_or_show(
        discover_plans()[options.name].run(_get_or_create_session(), options.data),
        options,
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, plan in discover_plans().items():
        print(f"{plan.area:8} {name:33} {plan.purpose}")

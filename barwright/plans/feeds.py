"""Ingestion queries for raw frames, the trade and book topics, validation and typed archives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import feed_health, frames, messages, validation
from barwright.schemas import TEXT, build_schema
from barwright.session import new_scratch_path
from barwright.sources.append_table import AppendTable
from barwright.sources.dataset import Dataset
from barwright.sources.topics import FolderTopic
from barwright.streaming import ingest
from barwright.streaming.job import run
from barwright.streaming.market import BOOK_FEED, TRADE_FEED, FeedSpec, Flow, Market


def normalized_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid trade frames into typed trades, bypassing the topic."""
    return frames.normalize_trades(Dataset(spark, data_dir).read("trade_frames"))


def flattened_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid depth frames into one typed row per level, bypassing the topic."""
    return frames.flatten_depth(Dataset(spark, data_dir).read("depth_frames"))


def trade_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade frames to the trade topic and read back the published messages."""
    flow = Flow.in_folder(spark, TRADE_FEED, new_scratch_path(spark, "trade-ingest"))
    run(flow.ingest_job(Dataset(spark, data_dir).stream("trade_frames")))
    published_df = messages.check_trade_messages(flow.topic.read())
    return published_df.select("seq", "symbol", "ts", "price", "qty", "side")


def depth_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the depth frames to the book topic and read back the published levels."""
    flow = Flow.in_folder(spark, BOOK_FEED, new_scratch_path(spark, "depth-ingest"))
    run(flow.ingest_job(Dataset(spark, data_dir).stream("depth_frames")))
    return messages.explode_levels(flow.topic.read()).drop("message_levels")


def both_feeds_ingest(
    spark: SparkSession, data_dir: str, symbols: list[str] | None = None
) -> DataFrame:
    """Ingest both feeds into their topics concurrently and reconcile frame counts per symbol."""
    dataset = Dataset(spark, data_dir)
    market = Market.in_folder(spark, new_scratch_path(spark, "ingest"))
    run(
        *market.ingest_jobs(
            dataset.stream("trade_frames"), dataset.stream("depth_frames"), symbols
        )
    )
    trade_counts_df, depth_counts_df = (
        ingest.reconcile_feed_counts(
            ingest.filter_subscribed(dataset.read(f"{feed}_frames"), symbols),
            flow.topic,
            flow.quarantine,
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, flow in (("trade", market.trades), ("depth", market.book))
    )
    return trade_counts_df.union(depth_counts_df)


def _quarantine_frames(validated_df: DataFrame, strict: bool) -> DataFrame:
    spark = validated_df.sparkSession
    quarantine = AppendTable(
        spark, new_scratch_path(spark, "quarantine"), schemas.REJECTED_FRAME_SCHEMA
    )
    quarantine.append(validation.split(validated_df, "reason", strict=strict)[1])
    return quarantine.read()


def trade_frame_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine invalid trade frames with the failing field, or raise if `strict` is set."""
    validated_df = frames.validate_trade_frames(
        Dataset(spark, data_dir).read("trade_frames")
    )
    return _quarantine_frames(validated_df, strict)


def depth_frame_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine invalid depth frames with the error type, or raise if `strict` is set."""
    validated_df = frames.validate_depth_frames(
        Dataset(spark, data_dir).read("depth_frames")
    )
    return _quarantine_frames(validated_df, strict)


def _write_valid_and_rejected(validated_df: DataFrame, strict: bool) -> DataFrame:
    """Write valid and rejected rows to separate tables and return the union of both."""
    spark = validated_df.sparkSession
    root = new_scratch_path(spark, "validation")
    valid_df, rejected_df = validation.split(validated_df, "error", strict=strict)
    valid_table = AppendTable(spark, f"{root}/valid", valid_df.schema)
    quarantine = AppendTable(
        spark, f"{root}/quarantine", build_schema(valid_df.schema, error=TEXT)
    )
    valid_table.append(valid_df)
    quarantine.append(rejected_df)
    return quarantine.read().unionByName(valid_table.read(), allowMissingColumns=True)


def validate_trade_events(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Split decoded trades into valid and quarantine tables and return all rows with any error."""
    validated_df = validation.check_trades(
        Dataset(spark, data_dir).read("trade_events")
    )
    return _write_valid_and_rejected(validated_df, strict)


def validate_book_levels(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Split decoded levels into valid and quarantine tables and count outcomes per symbol."""
    validated_df = validation.check_levels(Dataset(spark, data_dir).read("ob_events"))
    return validation.count_validation_outcomes(
        _write_valid_and_rejected(validated_df, strict)
    )


def _archive_topic(dataset: Dataset, feed: FeedSpec, messages_table: str) -> DataFrame:
    flow = Flow.in_folder(
        dataset.spark, feed, new_scratch_path(dataset.spark, "archive")
    )
    run(replace(flow, topic=dataset.topic(messages_table)).archive_job())
    return flow.archive.read()


def archive_trade_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade topic into a typed archive partitioned by date."""
    return _archive_topic(Dataset(spark, data_dir), TRADE_FEED, "trade_messages")


def archive_book_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the book topic into a typed archive of levels partitioned by date."""
    return _archive_topic(Dataset(spark, data_dir), BOOK_FEED, "book_messages")


def republish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the valid archived trades and decode the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, schemas.TRADE_TOPIC))
    validated_df = validation.check_trades(
        Dataset(spark, data_dir).read("trade_events")
    )
    topic.publish(messages.encode_trades(validation.split(validated_df, "error")[0]))
    published_df = messages.check_trade_messages(topic.read())
    return published_df.select("seq", "symbol", "ts", "price", "qty", "side")


def republish_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived levels as one message per snapshot and decode the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, schemas.BOOK_TOPIC))
    topic.publish(messages.encode_snapshots(Dataset(spark, data_dir).read("ob_events")))
    return messages.explode_levels(topic.read()).select(
        "symbol",
        "seq",
        "position",
        "message_levels",
        "order_type",
        "price",
        "qty",
        "ts",
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed trades from gaps in each symbol's trade ID sequence."""
    return feed_health.find_trade_id_gaps(Dataset(spark, data_dir).read("trade_frames"))


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute quantiles of trade frame arrival latency."""
    return feed_health.compute_latency_quantiles(
        Dataset(spark, data_dir).read("trade_frames")
    )


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades per symbol that would be late under a five-second watermark."""
    return feed_health.build_lateness_report(
        Dataset(spark, data_dir).read("trade_events")
    )

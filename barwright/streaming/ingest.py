"""Jobs that ingest raw frames into the trade and book topics, and archive those to typed tables.

Each job parses its input once. Every row is written to either the target or the quarantine table.
Frames without a `seq` are assigned one when they are published.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.bars import with_event_time
from barwright.operators.frames import (
    canonical_symbol,
    validate_depth_frames,
    validate_trade_frames,
)
from barwright.operators.messages import (
    check_book_messages,
    check_trade_messages,
    build_snapshot_message,
    build_trade_message,
)
from barwright.operators.validation import split
from barwright.schemas import REJECTED_FRAME_SCHEMA
from barwright.session import cached
from barwright.sources.append_table import AppendTable
from barwright.sources.raw_frames import ORIGIN_COLUMNS, numbered
from barwright.sources.topics import Topic
from barwright.streaming.job import StreamingJob, Progress


def filter_subscribed(frames: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter frames to `symbols`, ignoring case. Return all frames if `symbols` is None."""
    if symbols is None:
        return frames
    return frames.filter(F.upper("symbol").isin([symbol.upper() for symbol in symbols]))


def trade_ingest(
    frames: DataFrame,
    topic: Topic,
    quarantine: AppendTable,
    progress: Progress,
    *,
    strict: bool = False,
) -> StreamingJob:
    """Publish one message per valid trade frame. With `strict`, an invalid frame fails the job."""
    message = build_trade_message(canonical_symbol())
    return _build_ingest_job(
        validate_trade_frames(frames), message, topic, quarantine, progress, strict
    )


def depth_ingest(
    frames: DataFrame,
    topic: Topic,
    quarantine: AppendTable,
    progress: Progress,
    *,
    strict: bool = False,
) -> StreamingJob:
    """Publish one message per valid depth frame, timestamping its levels with the receive time."""
    validated = validate_depth_frames(frames).withColumn("key", canonical_symbol())
    message = build_snapshot_message(F.col("key"), F.col("recv_ts"), F.col("levels"))
    return _build_ingest_job(validated, message, topic, quarantine, progress, strict)


def _build_ingest_job(
    validated: DataFrame,
    message: Column,
    topic: Topic,
    quarantine: AppendTable,
    progress: Progress,
    strict: bool,
) -> StreamingJob:
    def write_batch(batch_df: DataFrame, batch: str) -> None:
        with (cached if "seq" in batch_df.columns else numbered)(batch_df) as frames:
            valid, rejected = split(frames, "reason", strict=strict)
            topic.publish(
                valid.select("seq", canonical_symbol().alias("key"), "value"), batch
            )
            quarantine.append(rejected, batch)

    topic.create()
    reason = F.coalesce("reason", F.when(F.col("symbol").isNull(), "symbol"))
    value = F.when(reason.isNull(), message).otherwise(F.col("value"))
    output_columns = [
        name
        for name in (*REJECTED_FRAME_SCHEMA.names, *ORIGIN_COLUMNS)
        if name in validated.columns
    ]
    return StreamingJob(
        validated.withColumns({"value": value, "reason": reason})[output_columns],
        write_batch,
        progress,
    )


def reconcile_feed_counts(
    frames: DataFrame, topic: Topic, quarantine: AppendTable
) -> DataFrame:
    """Count frames read, messages published, frames rejected and records published per symbol.

    Each count comes from its own table, so a lost or duplicated frame shows up as a mismatch.
    """
    one = F.lit(1)
    record_count = F.when(
        F.col("value").startswith("["), F.json_array_length("value")
    ).otherwise(1)
    combined = (
        frames.select(canonical_symbol(), one.alias("frames"))
        .unionByName(
            topic.read().select(
                F.col("key").alias("symbol"),
                one.alias("messages"),
                record_count.alias("records"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            quarantine.read().select(canonical_symbol(), one.alias("rejected")),
            allowMissingColumns=True,
        )
    )
    count_columns = ("frames", "messages", "rejected", "records")
    return combined.groupBy("symbol").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_columns]
    )


def trade_archive(
    topic: Topic, archive: AppendTable, quarantine: AppendTable, progress: Progress
) -> StreamingJob:
    """Append the topic's trades, with their event time and date, to a typed table."""
    return _build_archive_job(
        check_trade_messages, topic, archive, quarantine, progress
    )


def book_archive(
    topic: Topic, archive: AppendTable, quarantine: AppendTable, progress: Progress
) -> StreamingJob:
    """Append the topic's levels, with their event time and date, to a typed table."""
    return _build_archive_job(check_book_messages, topic, archive, quarantine, progress)


def _build_archive_job(
    validate: Callable[[DataFrame], DataFrame],
    topic: Topic,
    archive: AppendTable,
    quarantine: AppendTable,
    progress: Progress,
) -> StreamingJob:
    def write_batch(messages: DataFrame, batch: str) -> None:
        with cached(validate(messages)) as validated:
            valid, rejected = split(validated, "reason")
            archive.append(with_event_time(valid), batch)
            quarantine.append(rejected, batch)

    return topic.exactly_once(StreamingJob(topic.stream(), write_batch, progress))

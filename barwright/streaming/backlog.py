"""Process a topic's backlog in bounded batches and log statistics for each batch."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.bars import ONE_MINUTE
from barwright.schemas import DOUBLE, LONG, build_schema
from barwright.sources.append_table import AppendTable
from barwright.streaming.job import parse_batch_number, run
from barwright.streaming.market import Flow
from barwright.streaming.stock import TotalsTrackingTable

_LOG_SCHEMA = build_schema(number=LONG, bars=LONG, total_qty=DOUBLE)


def catch_up(
    flow: Flow, batch_messages: int, size: timedelta = ONE_MINUTE
) -> DataFrame:
    """Update the flow's bars in batches of at most `batch_messages` and return per-batch statistics.

    Bars and the checkpoint are saved after every batch, so a failure loses at most one batch. The
    checkpoint is shared with the flow's bar job: that job, or a later call with any batch size,
    resumes from it and reads only the unprocessed messages.

    The result has one row per batch across all calls so far: the 1-based `batch` number, its
    `messages` count, `first_seq` and `last_seq`, the `records` counted from those messages, the
    `backlog` consumed by later batches, and the table's `bars` and `total_qty` after the batch.
    """
    if flow.progress.live:
        raise ValueError("catching up needs a flow that is not live")
    log = AppendTable(flow.spark, f"{flow.progress.folder}/catch-up/log", _LOG_SCHEMA)
    bars = TotalsTrackingTable(flow.bars, flow.feed.total_column)

    def log_totals(batch: str) -> None:
        entry = map(F.lit, (parse_batch_number(batch), *bars.stock()))
        log.append(
            flow.spark.range(1, numPartitions=1)
            .select(*entry)
            .toDF(*_LOG_SCHEMA.names),
            batch,
        )

    backlog_flow = replace(
        flow, topic=flow.topic.for_backlog(batch_messages), bars=bars
    )
    run(
        backlog_flow.bar_job(
            size=size, batch_messages=batch_messages, after_batch=log_totals
        )
    )

    # Unpartitioned windows are safe here, since there is only one row per batch.
    batch_window = Window.orderBy("number")
    remaining_messages = F.sum("messages").over(
        batch_window.rowsBetween(1, Window.unboundedFollowing)
    )
    batches = flow.ledger.by_batch().join(log.read(), "number")
    return batches.select(
        F.row_number().over(batch_window).alias("batch"),
        "messages",
        "first_seq",
        "last_seq",
        F.col("counted").alias("records"),
        F.coalesce(remaining_messages, F.lit(0)).alias("backlog"),
        "bars",
        "total_qty",
    )

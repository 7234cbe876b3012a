"""Jobs that incrementally update bar tables.

They differ in how they handle late data. Without a watermark, a late row always updates its bar.
With one, closed minutes are evicted to bound the state, and their late rows go to a side table.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions import clock, folds
from barwright.functions.folds import MergeableAggregate
from barwright.operators import bars
from barwright.operators.bars import ONE_MINUTE, WATERMARK_DELAY
from barwright.operators.feed_health import (
    is_minute_closed,
    with_max_event_time,
    with_max_event_time_by_message,
)
from barwright.operators.messages import (
    EMPTY_MESSAGE_REASON,
    check_book_messages,
    check_trade_messages,
)
from barwright.operators.validation import filter_finite_events
from barwright.schemas import (
    BOOK_BAR_SCHEMA,
    DOUBLE,
    LEVEL_SCHEMA,
    LONG,
    REJECTED_MESSAGE_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    TRADE_SCHEMA,
    TRADE_BAR_SCHEMA,
    build_schema,
)
from barwright.session import cached, meanwhile
from barwright.sources.append_table import AppendTable
from barwright.sources.keyed_table import KeyedTable, UpsertTarget
from barwright.sources.topics import Topic
from barwright.streaming.job import StreamingJob, Progress, enforce_seq_order
from barwright.streaming.ledger import LATE_REASON, AuditLog, audit_aggregates
from barwright.streaming.nearby import build_proximity_filter
from barwright.streaming.ranges import with_seq_range_batches

COUNTED_TRADE_BAR_SCHEMA = build_schema(TRADE_BAR_SCHEMA, trades=LONG)
COUNTED_BOOK_BAR_SCHEMA = build_schema(BOOK_BAR_SCHEMA, levels=LONG)
LATE_LEVELS_SCHEMA = build_schema(seq=LONG, symbol=TEXT, ts=LONG, levels=LONG)
SLIDING_BAR_SCHEMA = build_schema(
    build_schema(
        window_start=TIMESTAMP_NTZ, symbol=TEXT, window_end=TIMESTAMP_NTZ, trades=LONG
    ),
    **dict.fromkeys(
        ("total_qty", "vwap", "high_price", "low_price", "buy_share"), DOUBLE
    ),
)

_GROUP_KEY = ["start", "symbol"]


@dataclass(frozen=True)
class BarSpec:
    """Defines how to parse messages into events, aggregate them into bars and finalize the bars."""

    unit: str
    check: Callable[..., DataFrame]
    event: StructType
    own_measures: Callable[[], Mapping[str, MergeableAggregate]]
    finish: Callable[..., DataFrame]

    def measures(self) -> dict[str, MergeableAggregate]:
        """Return the bar-specific measures, plus the `events` count and the maximum `ts`."""
        return {
            **self.own_measures(),
            "events": folds.count(),
            "ts": folds.greatest("ts"),
        }

    def memory(self, spark: SparkSession, progress: Progress) -> KeyedTable:
        """Return the state table that holds the measures of bars that can still change."""
        empty_events = spark.createDataFrame([], self.event)
        measured = bars.aggregate_by_window(
            empty_events, folds.build_row_aggregates(self.measures())
        )
        return progress.state_table(spark, measured.schema.toNullable(), _GROUP_KEY)

    def merged(self, updates: DataFrame, state: DataFrame) -> DataFrame:
        """Merge `updates` and `state` into one row per bar, flagging updated bars as `changed`."""
        measures = self.measures()
        partial_aggs = updates.select(
            *_GROUP_KEY, *measures, F.lit(True).alias("changed")
        )
        grouped = partial_aggs.unionByName(state, allowMissingColumns=True).groupBy(
            *_GROUP_KEY
        )
        return grouped.agg(
            *folds.build_merge_aggregates(measures), F.max("changed").alias("changed")
        )


def _finalize_trade_bars(measured: DataFrame, *extra: Column | str) -> DataFrame:
    return bars.finalize_trade_bars(bars.with_open_close_prices(measured), *extra)


TRADE_BAR_SPEC = BarSpec(
    "trades",
    check_trade_messages,
    TRADE_SCHEMA,
    bars.trade_measures,
    _finalize_trade_bars,
)
BOOK_BAR_SPEC = BarSpec(
    "levels",
    partial(check_book_messages, mark_empty=True),
    LEVEL_SCHEMA,
    bars.book_measures,
    bars.finish_book_bars,
)


def build_upsert_job(
    aggregate: DataFrame, table: UpsertTarget, progress: Progress
) -> StreamingJob:
    """Upsert the rows of a streaming aggregate as they change. The table is created if missing.

    Partial aggregates live in Spark's state store. Updates are whole rows, so retries are idempotent.
    """
    table.create()
    return StreamingJob(
        aggregate, lambda batch_df, batch: table.upsert(batch_df), progress, "update"
    )


def bar_job(
    kind: BarSpec,
    source: Topic,
    target: UpsertTarget,
    quarantine: AppendTable,
    progress: Progress,
    size: timedelta = ONE_MINUTE,
    watermark: timedelta | None = None,
    *,
    per_message: bool = False,
    batch_messages: int | None = None,
    after_batch: Callable[[str], None] = lambda batch: None,
) -> StreamingJob:
    """Upsert bars from a topic into `target`, and append rejected records to `quarantine`.

    A streaming aggregate has no side output, so capturing rejects would require a second parse.
    Instead, a single pass computes partial aggregates for the bars and the job's `AuditLog`, with
    each reject as its own group. These are then merged into the state of only the affected bars.

    With a `watermark`, a bar closes once an earlier batch's event time is that far past its end.
    It is then evicted from state, and further events for it are quarantined as `late`, with their
    fields as JSON. With `per_message` the watermark advances after every message, so results do not
    depend on batch boundaries; batches must then arrive in `seq` order, or the job fails.

    A batch holds at most `batch_messages`. `after_batch` is called with the batch ID once the batch
    is written, and may be called again after a failure.
    """
    if per_message and watermark is None:
        raise ValueError("per_message needs a watermark")
    messages = source.stream()
    window_ms = clock.duration_to_millis(size)
    spark = messages.sparkSession
    state_table = kind.memory(spark, progress)
    audit_log = AuditLog(spark, progress)

    def is_closed(start: Column, max_event_time: Column) -> Column:
        return start + window_ms + clock.duration_to_millis(watermark) <= max_event_time

    def flag_late_records(validated: DataFrame, state: DataFrame) -> DataFrame:
        if watermark is None:
            return validated.withColumn("front", F.lit(None).cast("long"))
        max_event_time = _max_event_time(state)
        if per_message:
            validated = with_max_event_time_by_message(validated)
            max_event_time = F.greatest("front", max_event_time)
        late_reason = F.when(
            is_closed(clock.floor_to_multiple("ts", window_ms), max_event_time),
            LATE_REASON,
        )
        return validated.withColumns(
            {"front": max_event_time, "reason": F.coalesce("reason", late_reason)}
        )

    def merge_and_write(partial_aggs: DataFrame, state: DataFrame, batch: str) -> None:
        updates = partial_aggs.filter(F.col("start").isNotNull())
        rejects = partial_aggs.filter(F.col("reject").isNotNull()).select("reject.*")
        side_writes = partial(quarantine.append, rejects, batch), partial(
            audit_log.enter, partial_aggs, batch
        )
        if watermark is None and state_table.version:
            state = state.filter(
                build_proximity_filter(
                    updates, ("start", "start"), ("start", "start"), 0
                )
            )
        with cached(kind.merged(updates, state)) as merged:
            with meanwhile(spark, *side_writes):
                target.upsert(kind.finish(merged.filter("changed")))
            # Write the state last, since that marks the batch as applied.
            if watermark is None:
                state_table.upsert(merged.filter("changed"), batch=batch)
            else:
                state_table.replace(
                    merged.filter(~is_closed(F.col("start"), _max_event_time(merged))),
                    batch=batch,
                )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if not state_table.has_applied(batch):
            validated = kind.check(batch_df)
            state = state_table.read()
            with (
                cached(validated) if per_message else nullcontext(),
                cached(
                    _parts(kind, flag_late_records(validated, state), window_ms)
                ) as partial_aggs,
            ):
                merge_and_write(partial_aggs, state, batch)
        after_batch(batch)

    target.create()
    job = StreamingJob(messages, write_batch, progress)
    return source.exactly_once(
        with_seq_range_batches(
            enforce_seq_order(job) if per_message else job, batch_messages
        )
    )


def _parts(kind: BarSpec, records: DataFrame, window_ms: int) -> DataFrame:
    """Compute partial bar and audit aggregates per minute of max event time and per bar or `reject`."""
    reason = F.col("reason")
    event_json = F.to_json(F.struct(*kind.event.names[1:]))
    records = records.withColumn(
        "value", F.when(reason == LATE_REASON, event_json).otherwise(F.col("value"))
    )
    grouped = records.groupBy(
        clock.floor_to_multiple("front", clock.MINUTE).alias("front_start"),
        F.when(reason.isNull(), clock.floor_to_multiple("ts", window_ms)).alias(
            "start"
        ),
        F.when(reason.isNull(), F.col("symbol")).alias("symbol"),
        F.when(
            reason != EMPTY_MESSAGE_REASON, F.struct(*REJECTED_MESSAGE_SCHEMA.names)
        ).alias("reject"),
    )
    return grouped.agg(
        *folds.build_row_aggregates(kind.measures() | audit_aggregates())
    )


def watermarked_trade_bars(
    trades: DataFrame,
    table: UpsertTarget,
    too_late: AppendTable,
    progress: Progress,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingJob:
    """Upsert trade bars under a watermark, and append trades for closed minutes to `too_late`.

    Spark's watermark advances between batches and drops late rows silently. This one advances with
    every trade in `seq` order, so results do not depend on batch boundaries and no trade is lost.
    A batch out of `seq` order fails the job. Only open minutes are kept in state.
    """

    def aggregate_trades(on_time: DataFrame) -> DataFrame:
        return bars.aggregate_by_window(
            on_time, folds.build_row_aggregates(TRADE_BAR_SPEC.measures())
        )

    def publish(merged: DataFrame, is_closed: Column, batch: str) -> None:
        table.upsert(TRADE_BAR_SPEC.finish(merged.filter("changed"), "trades"))

    table.create()
    watermark = _PerRowWatermark(TRADE_BAR_SPEC, too_late, progress, delay)
    return watermark.job(
        filter_finite_events(trades), lambda df: df, aggregate_trades, publish
    )


def closed_book_bars(
    levels: DataFrame,
    table: AppendTable,
    too_late: AppendTable,
    progress: Progress,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingJob:
    """Append each book bar once, when the watermark passes its minute, then evict it from state.

    The watermark advances with every snapshot, as it does with every trade in
    `watermarked_trade_bars`. `too_late` records each snapshot's count of `levels` for a closed minute.
    """

    def aggregate_by_snapshot(df: DataFrame) -> DataFrame:
        start = clock.floor_to_multiple("ts", clock.MINUTE).alias("start")
        partial_aggs = df.groupBy("seq", start, "symbol").agg(
            *folds.build_row_aggregates(BOOK_BAR_SPEC.measures())
        )
        return partial_aggs.withColumn("levels", F.col("events"))

    def publish(merged: DataFrame, is_closed: Column, batch: str) -> None:
        table.append(
            BOOK_BAR_SPEC.finish(
                merged.filter(is_closed), F.col("events").alias("levels")
            ),
            batch,
        )

    watermark = _PerRowWatermark(BOOK_BAR_SPEC, too_late, progress, delay)
    return watermark.job(
        filter_finite_events(levels), aggregate_by_snapshot, lambda df: df, publish
    )


@dataclass(frozen=True)
class _PerRowWatermark:
    """Checks each row against the maximum event time before it, and keeps open minutes in state."""

    kind: BarSpec
    too_late: AppendTable
    progress: Progress
    delay: timedelta

    def job(
        self,
        events: DataFrame,
        prepare_rows: Callable[[DataFrame], DataFrame],
        aggregate_rows: Callable[[DataFrame], DataFrame],
        publish: Callable[[DataFrame, Column, str], None],
    ) -> StreamingJob:
        """Build a job that checks `prepare_rows` output for lateness and runs `aggregate_rows` on the rest."""
        state_table = self.kind.memory(events.sparkSession, self.progress)

        def write_batch(batch_df: DataFrame, batch: str) -> None:
            if state_table.has_applied(batch):
                return
            state = state_table.read()
            is_late = is_minute_closed(
                F.col("ts"), F.greatest("front", _max_event_time(state)), self.delay
            )
            with cached(
                with_max_event_time(prepare_rows(batch_df)).withColumn("late", is_late)
            ) as flagged:
                self.too_late.append(flagged.filter("late"), batch)
                updates = aggregate_rows(flagged.filter(~F.col("late")))
                with cached(self.kind.merged(updates, state)) as merged:
                    is_closed = is_minute_closed(
                        F.col("start"), _max_event_time(merged), self.delay
                    )
                    publish(merged, is_closed, batch)
                    state_table.replace(merged.filter(~is_closed), batch=batch)

        return enforce_seq_order(StreamingJob(events, write_batch, self.progress))


def _max_event_time(measured: DataFrame) -> Column:
    # The latest event is never late and its bar is still open, so it is always in the state.
    return F.lit(measured.agg(F.max("ts")).first()[0]).cast("long")

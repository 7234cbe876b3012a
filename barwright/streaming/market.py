"""End-to-end pipeline from the raw trade and book feeds, through topics, to the bar tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.functions import clock
from barwright.operators.bars import ONE_MINUTE, book_bars, trade_bars
from barwright.operators.messages import (
    EMPTY_MESSAGE_REASON,
    check_trade_messages,
    explode_levels,
)
from barwright.operators.validation import split
from barwright.session import cached
from barwright.sources.append_table import AppendTable
from barwright.sources.capture import LINE_KEY, REJECTED_LINE_SCHEMA
from barwright.sources.day_table import DateRange, DayPartitionedTable
from barwright.sources.keyed_table import KeyedTable, UpsertTarget
from barwright.sources.topics import FolderTopic, Topic
from barwright.streaming import ingest
from barwright.streaming.bars import BOOK_BAR_SPEC, TRADE_BAR_SPEC, BarSpec, bar_job
from barwright.streaming.job import StreamingJob, Progress, run
from barwright.streaming.ledger import AuditLog
from barwright.streaming.monitor import run_monitored
from barwright.streaming.partitions import PartitionedBars, PartitionedWatermark


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for the trade or book feed: default names, schemas and job factories."""

    topic_name: str
    table_name: str
    bar_schema: StructType
    total_column: str
    archive_schema: StructType
    ingest_job: Callable[..., StreamingJob]
    archive_job: Callable[..., StreamingJob]
    bar_kind: BarSpec
    to_bars: Callable[..., DataFrame]

    def bars_on(
        self,
        events: DataFrame,
        date_range: DateRange | None,
        bar_size: timedelta = ONE_MINUTE,
    ) -> DataFrame:
        """Build bars for `date_range` (all dates if None), pruning partitions of an archive."""
        if date_range:
            if clock.DAY % clock.duration_to_millis(bar_size):
                raise ValueError("only bars that divide a day can be rebuilt by day")
            first_day_ms, last_day_ms = (
                clock.duration_to_millis(day - date(1970, 1, 1)) for day in date_range
            )
            events = events.filter(
                F.col("ts").between(first_day_ms, last_day_ms + clock.DAY - 1)
            )
            if "event_date" in events.columns:
                events = events.filter(F.col("event_date").between(*date_range))
        return self.to_bars(events, bar_size)


TRADE_FEED = FeedSpec(
    schemas.TRADE_TOPIC,
    schemas.TRADE_BAR_TABLE,
    schemas.TRADE_BAR_SCHEMA,
    "total_qty",
    schemas.ARCHIVED_TRADE_SCHEMA,
    ingest.trade_ingest,
    ingest.trade_archive,
    TRADE_BAR_SPEC,
    trade_bars,
)
BOOK_FEED = FeedSpec(
    schemas.BOOK_TOPIC,
    schemas.BOOK_BAR_TABLE,
    schemas.BOOK_BAR_SCHEMA,
    "total_liquidity",
    schemas.ARCHIVED_LEVEL_SCHEMA,
    ingest.depth_ingest,
    ingest.book_archive,
    BOOK_BAR_SPEC,
    book_bars,
)


@dataclass(frozen=True)
class Flow:
    """The pipeline for one feed: its topic, its tables and the jobs that connect them.

    The archive and quarantine tables are always stored under `root`. The topic, bar table
    and checkpoint location can be overridden with `dataclasses.replace`.
    """

    spark: SparkSession
    feed: FeedSpec
    root: str
    topic: Topic
    bars: UpsertTarget
    progress: Progress

    @classmethod
    def in_folder(
        cls, spark: SparkSession, feed: FeedSpec, root: str, *, live: bool = False
    ) -> "Flow":
        """Create a file-backed flow that stores everything under `root`."""
        topic = FolderTopic(spark, f"{root}/{feed.topic_name}")
        bar_table = KeyedTable(
            spark, f"{root}/{feed.table_name}", feed.bar_schema, schemas.BAR_KEY
        )
        progress = Progress(f"{root}/progress/{feed.topic_name}", live)
        return cls(spark, feed, root, topic, bar_table, progress)

    @property
    def quarantine(self) -> AppendTable:
        """Frames rejected at ingestion, with their raw text and rejection reason."""
        return self._table("quarantine/frames", schemas.REJECTED_FRAME_SCHEMA)

    def undecodable(self, job_name: str) -> AppendTable:
        """Return the table of topic messages quarantined by the `bars` or `archive` job."""
        return self._table(f"quarantine/{job_name}", schemas.REJECTED_MESSAGE_SCHEMA)

    @property
    def archive(self) -> AppendTable:
        """The topic's messages as typed rows, partitioned by day."""
        return self._table("archive", self.feed.archive_schema, "event_date")

    @property
    def history(self) -> DayPartitionedTable:
        """Long-term bar storage, partitioned by day."""
        path = f"{self.root}/history/{self.feed.table_name}"
        return DayPartitionedTable(self.spark, path, self.feed.bar_schema)

    @property
    def bad_lines(self) -> KeyedTable:
        """Lines of a recorded feed that were rejected during a backfill."""
        path = f"{self.root}/quarantine/lines/{self.feed.topic_name}"
        return KeyedTable(self.spark, path, REJECTED_LINE_SCHEMA, LINE_KEY)

    @property
    def too_late(self) -> AppendTable:
        """Late events that `partitioned_bar_job` received after their window had closed."""
        return self._table("quarantine/late", self.feed.bar_kind.event)

    @property
    def ledger(self) -> AuditLog:
        """The audit log of the messages that `bar_job` has read."""
        return AuditLog(self.spark, self.progress / "bars")

    def ingest_job(self, frames: DataFrame, *, strict: bool = False) -> StreamingJob:
        """Build the job that publishes a stream of `frames` and quarantines invalid ones."""
        progress = self.progress / "ingest"
        return self.feed.ingest_job(
            frames, self.topic, self.quarantine, progress, strict=strict
        )

    def archive_job(self) -> StreamingJob:
        """Build the job that appends the topic's messages to the `archive`."""
        tables = self.archive, self.undecodable("archive")
        return self.feed.archive_job(self.topic, *tables, self.progress / "archive")

    def bar_job(self, **bar_options) -> StreamingJob:
        """Build the job that maintains the bar table and quarantines `undecodable` messages."""
        tables = (self.bars, self.undecodable("bars"))
        progress = self.progress / "bars"
        return bar_job(self.feed.bar_kind, self.topic, *tables, progress, **bar_options)

    def partitioned_bar_job(self, watermark: PartitionedWatermark) -> StreamingJob:
        """Build a `bar_job` alternative for minute bars watermarked across broker partitions."""
        messages = self.topic.stream()
        bar_spec = self.feed.bar_kind
        if "partition" not in messages.columns:
            raise ValueError("only a topic on a broker has partitions")
        progress = self.progress / "partitioned-bars"
        quarantine = self.undecodable("bars")
        bar_writer = PartitionedBars(
            self.spark, bar_spec, self.bars, self.too_late, progress, watermark
        )

        def write(batch_df: DataFrame, batch_name: str) -> None:
            with cached(bar_spec.check(batch_df, "partition", "arrival")) as checked_df:
                valid_df, rejected_df = split(checked_df, "reason")
                quarantine.append(
                    rejected_df.filter(F.col("reason") != EMPTY_MESSAGE_REASON),
                    batch_name,
                )
                bar_writer.write(valid_df, batch_name)

        return self.topic.exactly_once(StreamingJob(messages, write, progress))

    def backfill(
        self,
        events: DataFrame,
        date_range: DateRange | None = None,
        bar_size: timedelta = ONE_MINUTE,
    ) -> None:
        """Rebuild and upsert the bars that `events` cover in `date_range` (all dates if None).

        `events` must contain every input row for those bars.
        """
        self.bars.create()
        self.bars.upsert(self.feed.bars_on(events, date_range, bar_size))

    def store_days(self, date_range: DateRange | None = None) -> None:
        """Upsert the live bars in `date_range` (all dates if None) into `history`."""
        self.history.upsert(self._live_bars(date_range))

    def read_bars(self, date_range: DateRange | None = None) -> DataFrame:
        """Read live and historical bars in `date_range` (all if None), preferring live ones."""
        live_df = self._live_bars(date_range)
        history_only_df = self.history.read(date_range).join(
            live_df, list(schemas.BAR_KEY), "left_anti"
        )
        return live_df.unionByName(history_only_df)

    def _live_bars(self, date_range: DateRange | None) -> DataFrame:
        bars_df = self.bars.read()
        window_start = F.col("window_start")
        if date_range is None:
            return bars_df
        start, end = (
            F.lit(day).cast(schemas.TIMESTAMP_NTZ)
            for day in (date_range[0], date_range[1] + timedelta(1))
        )
        return bars_df.filter((window_start >= start) & (window_start < end))

    def _table(
        self, subdir: str, schema: StructType, partition_column: str | None = None
    ) -> AppendTable:
        path = f"{self.root}/{subdir}/{self.feed.topic_name}"
        return AppendTable(self.spark, path, schema, partition_column)


@dataclass(frozen=True)
class Market:
    """Orchestrates the trade and book flows."""

    trades: Flow
    book: Flow

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, *, live: bool = False
    ) -> "Market":
        """Create a file-backed market that stores everything under `root`."""
        feeds = (TRADE_FEED, BOOK_FEED)
        return cls(*(Flow.in_folder(spark, feed, root, live=live) for feed in feeds))

    @property
    def flows(self) -> tuple[Flow, Flow]:
        return self.trades, self.book

    def ingest_jobs(
        self,
        trade_frames: DataFrame,
        depth_frames: DataFrame,
        symbols: Sequence[str] | None = None,
        *,
        strict: bool = False,
    ) -> list[StreamingJob]:
        """Build the two jobs that publish frames for `symbols` (all symbols if None)."""
        return [
            flow.ingest_job(ingest.filter_subscribed(frames, symbols), strict=strict)
            for flow, frames in zip(self.flows, (trade_frames, depth_frames))
        ]

    def published(self) -> DataFrame:
        """Return all published trades (with exchange time) and book levels (with arrival time)."""
        trades = check_trade_messages(self.trades.topic.read()).select(
            F.lit("trade").alias("feed"),
            "symbol",
            "position",
            "side",
            "price",
            "qty",
            "ts",
        )
        levels = explode_levels(self.book.topic.read()).select(
            F.lit("depth"), "symbol", "position", "order_type", "price", "qty", "ts"
        )
        is_trade = F.col("feed") == "trade"
        ts = F.col("ts")
        ts_columns = {
            "trade_ts": F.when(is_trade, ts),
            "arrival_ts": F.when(~is_trade, ts),
        }
        return trades.union(levels).withColumns(ts_columns).drop("ts")

    def keep_bars(self, **bar_options) -> None:
        """Run both bar jobs and record batch metrics. Any failure stops both and is raised."""
        run_monitored(*(flow.bar_job(**bar_options) for flow in self.flows))

    def run(
        self,
        trade_frames: DataFrame,
        depth_frames: DataFrame,
        symbols: Sequence[str] | None = None,
        *,
        strict: bool = False,
        **bar_options,
    ) -> None:
        """Run both flows. A failure in either stops both and is raised.

        In live mode, all four jobs run concurrently. Otherwise the bar jobs run after the ingest
        jobs, because an `availableNow` job must not start before its input is complete.
        Every frame is either aggregated into a bar or quarantined.
        """
        ingest_jobs = self.ingest_jobs(
            trade_frames, depth_frames, symbols, strict=strict
        )
        bar_jobs = [flow.bar_job(**bar_options) for flow in self.flows]
        if any(flow.progress.live for flow in self.flows):
            run_monitored(*ingest_jobs, *bar_jobs)
        else:
            run(*ingest_jobs)
            run(*bar_jobs)

"""Build bars from a topic with lagging or idle partitions.

Each partition has a frontier: the maximum event time it has delivered. The watermark trails the
minimum frontier of the active partitions, so a slow partition loses no rows and an idle one does
not keep every window open. A minute window closes permanently once the watermark reaches its end.

Rows carry their `partition` and `arrival` time in epoch milliseconds, and are logically ordered by
`arrival` and then `seq`, but never physically sorted. Only the first row for each partition,
arrival millisecond and minute can advance the watermark, so it is computed from those rows alone.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.operators import bars
from barwright.operators.intervals import find_min_covering_value
from barwright.operators.series import Series, get_max_slice_rows
from barwright.operators.validation import filter_finite_events
from barwright.schemas import BAR_KEY, LONG, build_schema
from barwright.session import cached
from barwright.sources.append_table import AppendTable
from barwright.sources.keyed_table import UpsertTarget
from barwright.streaming.bars import BarSpec
from barwright.streaming.job import (
    BatchState,
    StreamingJob,
    Progress,
    parse_batch_number,
)

# The first row, by batch `number`, `arrival` and `seq`, to advance the watermark to `reach`.
_CLOSING = build_schema(reach=LONG, number=LONG, arrival=LONG, seq=LONG)
_BEFORE_ALL = -(2**62)
_AFTER_ALL = 2**62
_FOR_EVER = 2**61
# Up to this many partitions, one window with per-partition columns is faster than `_by_holds`.
_FEW_PARTITIONS = 8


@dataclass(frozen=True)
class WatermarkState:
    """The latest arrival and maximum event time per partition, and the closed-window cutoff.

    A partition with no rows yet has the stream's first arrival time and an event time of None.
    """

    heard: list[int]
    newest: list[int | None]
    closed_before: int = _BEFORE_ALL


@dataclass(frozen=True)
class PartitionedWatermark:
    """A watermark that trails the slowest of `partitions` (numbered from 0) by `delay`.

    A partition is idle from `idle_timeout` after its latest arrival until its next one. If
    `idle_timeout` is None, the watermark waits for every partition indefinitely.
    """

    partitions: int
    delay: timedelta = bars.WATERMARK_DELAY
    idle_timeout: timedelta | None = timedelta(minutes=1)

    def __post_init__(self):
        if self.partitions < 1 or self._idle_ms < 1:
            raise ValueError("partitions and idle_timeout must be positive")

    def marks(self, events: DataFrame) -> DataFrame:
        """Return a marker (min `seq`, max `ts`) per partition, arrival and watermark minute."""
        grouped = events.groupBy("partition", "arrival", self._reach(F.col("ts")))
        markers = grouped.agg(F.min("seq").alias("seq"), F.max("ts").alias("ts"))
        return markers.select("partition", "arrival", "seq", "ts")

    def around(
        self, markers: DataFrame, saved_state: WatermarkState | None
    ) -> tuple[WatermarkState, WatermarkState]:
        """Return the state before and after `markers`, without advancing `closed_before`."""
        stats_df = markers.groupBy("partition").agg(
            F.min("arrival"), F.max("arrival"), F.max("ts")
        )
        partition_stats = stats_df.take(self.partitions + 1)
        for partition, min_arrival, _, _ in partition_stats:
            if partition not in range(self.partitions) or min_arrival is None:
                raise ValueError(
                    f"rows need an arrival and a partition below {self.partitions}"
                )
        first_arrival = min(min_arrival for _, min_arrival, _, _ in partition_stats)
        before = saved_state or WatermarkState(
            [first_arrival] * self.partitions, [None] * self.partitions
        )
        last_arrivals = list(before.heard)
        max_ts = list(before.newest)
        now = max(before.heard)
        for partition, _, max_arrival, ts in partition_stats:
            last_arrivals[partition] = max(max_arrival, now)
            max_ts[partition] = (
                ts if max_ts[partition] is None else max(ts, max_ts[partition])
            )
        return before, WatermarkState(last_arrivals, max_ts, before.closed_before)

    @contextmanager
    def closings(
        self, markers: DataFrame, before: WatermarkState
    ) -> Iterator[DataFrame]:
        """Yield the first row to advance the watermark to each new minute (`reach`)."""
        # One partition's rows may be read long after another's, so keep the clock monotonic.
        markers = markers.withColumn(
            "now", F.greatest("arrival", F.lit(max(before.heard)))
        )
        if self.partitions <= _FEW_PARTITIONS:
            watermarks_ctx = nullcontext(self._by_columns(markers, before))
        else:
            watermarks_ctx = self._by_holds(markers, before)
        with watermarks_ctx as watermarks:
            first_rows = watermarks.groupBy("reach").agg(
                F.min(F.struct("arrival", "seq")).alias("first")
            )
            yield first_rows.filter(F.col("reach") > before.closed_before).select(
                "reach", "first.*"
            )

    def _by_columns(self, markers: DataFrame, before: WatermarkState) -> DataFrame:
        """Compute the watermark (`reach`) after each marker from the slowest active partition."""
        now, running_aggs = F.col("now"), {}
        for partition in range(self.partitions):
            in_partition = F.col("partition") == partition
            running_aggs[f"heard_{partition}"] = folds.greatest(
                F.when(in_partition, now)
            )
            running_aggs[f"newest_{partition}"] = folds.greatest(
                F.when(in_partition, F.col("ts"))
            )

        def build_frontier(
            partition: int, prev_arrival: int, prev_max_ts: int | None
        ) -> Column:
            max_ts = F.greatest(
                f"newest_{partition}", F.lit(prev_max_ts), F.lit(_BEFORE_ALL)
            )
            if self.idle_timeout is None:
                return max_ts
            inactive_ms = now - F.greatest(f"heard_{partition}", F.lit(prev_arrival))
            return F.when(inactive_ms < self._idle_ms, max_ts)

        frontiers = map(
            build_frontier, range(self.partitions), before.heard, before.newest
        )
        watermark = self._reach(F.array_min(F.array(*frontiers))).alias("reach")
        minute = clock.floor_div("arrival", clock.MINUTE)
        running_df = (
            Series.cut(markers, [], ["arrival", "seq", "ts"], minute)
            .running(running_aggs)
            .rows
        )
        return running_df.select("arrival", "seq", watermark)

    @contextmanager
    def _by_holds(
        self, markers: DataFrame, before: WatermarkState
    ) -> Iterator[DataFrame]:
        """Like `_by_columns` for any partition count, but only at markers where `reach` can change.

        A partition caps the watermark at one minute until it advances to another or goes idle.
        These changes are numbered across partitions, so each cap covers an interval of positions.
        """
        timeline = _order_by_arrival(self._changes(markers, before), [])
        numbered = timeline.running(
            {"position": folds.total(F.col("change").isNotNull().cast("int"))}
        )
        marker = F.when(F.col("arrival").isNotNull(), F.struct("arrival", "seq"))
        aggregates = F.max("change").alias("change"), F.min(marker).alias("mark")
        with cached(numbered.rows.groupBy("position").agg(*aggregates)) as changes:
            slice_id = clock.floor_div(
                "position", get_max_slice_rows(markers.sparkSession)
            )
            partition_changes = changes.select("position", "change.*")
            with_end = Series.cut(
                partition_changes, ["partition"], ["position"], slice_id
            ).following(end="position")
            intervals = with_end.rows.dropna().withColumnsRenamed(
                {"position": "start", "held": "value"}
            )
            first_markers = changes.filter(F.col("mark").isNotNull()).select(
                "position", "mark.*"
            )
            yield find_min_covering_value(
                first_markers, intervals, changes.count()
            ).withColumnRenamed("value", "reach")

    def _changes(self, markers: DataFrame, before: WatermarkState) -> DataFrame:
        """Return the markers plus a null-`arrival` row wherever a partition starts or goes idle.

        `change` contains the `partition` and its new watermark cap, `held` (null while idle).
        """
        num_partitions = self.partitions
        # A far-future sentinel row lets each partition's final idle period be handled like any gap.
        sentinel_data = (
            [*range(num_partitions)] * 2,
            before.heard + [_AFTER_ALL] * num_partitions,
            before.newest * 2,
        )
        schema = build_schema(partition=LONG, now=LONG, ts=LONG)
        arrow_table = pa.table(
            [pa.array(column, pa.int64()) for column in sentinel_data], schema.names
        )
        sentinels = markers.sparkSession.createDataFrame(arrow_table, schema)
        timeline = markers.unionByName(sentinels, allowMissingColumns=True)
        timeline = timeline.withColumn(
            "reach", self._reach(F.coalesce("ts", F.lit(_BEFORE_ALL)))
        )
        preceding_aggs = {
            "heard": folds.greatest("now"),
            "reached": folds.greatest("reach"),
        }
        timeline = (
            _order_by_arrival(timeline, ["partition"])
            .running(before=preceding_aggs)
            .rows
        )

        prev_arrival = F.col("heard")
        is_idle = F.col("idle")
        was_idle = F.col("now") - prev_arrival >= self._idle_ms
        idle_flags = F.when(was_idle, F.lit([True, False])).otherwise(F.lit([False]))
        has_changed = (
            prev_arrival.isNull() | was_idle | (F.col("reach") > F.col("reached"))
        )
        watermark_cap = F.when(~is_idle, F.greatest("reach", "reached")).alias("held")
        return timeline.withColumn("idle", F.explode(idle_flags)).select(
            F.when(is_idle, prev_arrival + self._idle_ms)
            .otherwise(F.col("now"))
            .alias("now"),
            F.when(~is_idle, F.col("arrival")).alias("arrival"),
            "seq",
            "ts",
            F.when(has_changed, F.struct("partition", watermark_cap)).alias("change"),
        )

    @property
    def _idle_ms(self) -> int:
        return (
            _FOR_EVER
            if self.idle_timeout is None
            else clock.duration_to_millis(self.idle_timeout)
        )

    def _reach(self, frontier: Column) -> Column:
        return clock.floor_to_multiple(
            frontier - clock.duration_to_millis(self.delay), clock.MINUTE
        )


class PartitionedBars:
    """Maintains minute bars under a `PartitionedWatermark` and exposes the results.

    Rows for closed windows go to `too_late`, and only open windows are kept in state. If batches
    follow arrival order, results do not depend on batch boundaries. That order is not required,
    and broker batches do not follow it: rows only need to be ordered within each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: BarSpec,
        table: UpsertTarget,
        too_late: AppendTable,
        progress: Progress,
        watermark: PartitionedWatermark,
    ):
        self.kind = kind
        self.table = table
        self.too_late = too_late
        self.progress = progress
        self.watermark = watermark
        self._open_bars = kind.memory(spark, progress)
        self._closings = AppendTable(spark, f"{progress.folder}/closings", _CLOSING)
        self._frontiers = BatchState(spark, progress, "frontiers")
        table.create()

    def job(self, events: DataFrame) -> StreamingJob:
        """Build the job for a stream of `kind` events with `partition` and `arrival` columns."""
        return StreamingJob(events, self.write, self.progress)

    def minutes(self) -> DataFrame:
        """Return all bars, plus windows with only late rows, adding `late` and `closed_by`.

        `late` is the late row count. `closed_by` is the `seq` that closed the window, if any.
        """
        window_start = clock.millis_to_timestamp(
            clock.floor_to_multiple("ts", clock.MINUTE)
        ).alias("window_start")
        late_counts = (
            self.too_late.read()
            .groupBy(window_start, "symbol")
            .agg(F.count("*").alias("late"))
        )
        bars_df = (
            self.table.read()
            .join(late_counts, list(BAR_KEY), "full")
            .fillna({"late": 0})
        )
        bars_df = bars_df.withColumn(
            "start", clock.timestamp_to_epoch_minute("window_start") * clock.MINUTE
        )
        joined_df = bars_df.join(
            _find_closed_minutes(bars_df, self._closings.read()), "start", "left"
        )
        return joined_df.withColumn("closed_by", F.col("closed.seq")).drop(
            "start", "closed"
        )

    def write(self, rows: DataFrame, batch: str) -> None:
        """Process one batch of events, skipping it if it is a replay of the last applied batch."""
        if self._open_bars.has_applied(batch):
            return
        saved_state = self._frontiers.before(batch)
        events = filter_finite_events(rows).withColumn(
            "start", clock.floor_to_multiple("ts", clock.MINUTE)
        )
        with cached(events), cached(self.watermark.marks(events)) as markers:
            if markers.isEmpty():
                self._frontiers.save(batch, saved_state)
                return
            before, after = self.watermark.around(
                markers, saved_state and WatermarkState(**saved_state)
            )
            with (
                self.watermark.closings(markers, before) as watermark_advances,
                cached(
                    watermark_advances.withColumn(
                        "number", F.lit(parse_batch_number(batch))
                    )
                ) as closings,
            ):
                self._closings.append(closings, batch)
                max_watermark = F.coalesce(F.max("reach"), F.lit(before.closed_before))
                after = WatermarkState(
                    after.heard, after.newest, closings.agg(max_watermark).first()[0]
                )
                self._frontiers.save(batch, asdict(after))
                with cached(_find_closed_minutes(events, closings)) as closed_minutes:
                    # Materialize the cache so Spark knows its size and can choose a broadcast join.
                    closed_minutes.count()
                    self._apply(
                        events.join(closed_minutes, "start", "left"),
                        before,
                        after,
                        batch,
                    )

    def _apply(
        self,
        events: DataFrame,
        before: WatermarkState,
        after: WatermarkState,
        batch: str,
    ) -> None:
        arrived_after_close = F.struct("arrival", "seq") > F.struct(
            "closed.arrival", "closed.seq"
        )
        is_late = (F.col("start") < before.closed_before) | F.col(
            "closed"
        ).isNotNull() & arrived_after_close
        self.too_late.append(events.filter(is_late), batch)
        batch_bars = bars.aggregate_by_window(
            events.filter(~is_late), folds.build_row_aggregates(self.kind.measures())
        )
        with cached(
            self.kind.merged(batch_bars, self._open_bars.read())
        ) as merged_bars:
            event_count = F.col("events").alias(self.kind.unit)
            self.table.upsert(
                self.kind.finish(merged_bars.filter("changed"), event_count)
            )
            open_bars = merged_bars.filter(F.col("start") >= after.closed_before)
            self._open_bars.replace(open_bars, batch=batch)


def _order_by_arrival(timeline: DataFrame, keys: list[str]) -> Series:
    """Order rows by arrival time, with null-`arrival` rows first within each millisecond."""
    minute = clock.floor_div("now", clock.MINUTE)
    return Series.cut(timeline, keys, ["now", "arrival", "seq", "ts"], minute)


def _find_closed_minutes(rows: DataFrame, closings: DataFrame) -> DataFrame:
    """Return each closed `start` in `rows`, with the first closing to reach its end as `closed`."""
    window_ends = rows.select(
        "start", (F.col("start") + clock.MINUTE).alias("reach")
    ).distinct()
    closings_df = closings.select(
        "reach", F.struct("number", "arrival", "seq").alias("closing")
    )
    combined_df = closings_df.unionByName(
        window_ends, allowMissingColumns=True
    ).withColumn("back", -F.col("reach"))
    latest_first = Series.cut(
        combined_df, [], ["back", "start"], clock.floor_div("back", clock.DAY)
    )
    matched_df = latest_first.running({"closed": folds.least("closing")}).rows
    return matched_df.select("start", "closed").dropna()

"""Test the multi-partition watermark against a row-by-row reference implementation."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barwright.operators.bars import book_bars, trade_bars
from barwright.schemas import (
    BAR_KEY,
    INT,
    LEVEL_SCHEMA,
    LONG,
    TRADE_SCHEMA,
    build_schema,
)
from barwright.sources.append_table import AppendTable
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.parquet import stream_parquet
from barwright.streaming import partitions as watermarks
from barwright.streaming.bars import (
    BOOK_BAR_SPEC,
    COUNTED_BOOK_BAR_SCHEMA,
    COUNTED_TRADE_BAR_SCHEMA,
    TRADE_BAR_SPEC,
)
from barwright.streaming.job import StreamingJob, Progress, run
from barwright.streaming.partitions import (
    WatermarkState,
    PartitionedBars,
    PartitionedWatermark,
)
from tests.support import T0, assert_same_rows, crashing_at, make_df, minute, to_tuples


class StreamHarness:
    """An input table and a streaming job that reads it. The job is rebuilt for every run."""

    def __init__(
        self,
        spark,
        folder,
        watermark,
        kind=TRADE_BAR_SPEC,
        schema=COUNTED_TRADE_BAR_SCHEMA,
    ):
        self.spark = spark
        self.kind = kind
        self.progress = Progress(f"{folder}/progress")
        input_schema = build_schema(kind.event, partition=INT, arrival=LONG)
        self.inbox = AppendTable(spark, f"{folder}/inbox", input_schema)
        self.table = KeyedTable(spark, f"{folder}/bars", schema, BAR_KEY)
        self.too_late = AppendTable(spark, f"{folder}/late", kind.event)
        self.watermark = watermark

    def bars(self) -> PartitionedBars:
        tables = self.table, self.too_late
        return PartitionedBars(
            self.spark, self.kind, *tables, self.progress, self.watermark
        )

    def job(self) -> StreamingJob:
        return self.bars().job(
            stream_parquet(self.spark, self.inbox.path, self.inbox.schema)
        )

    def deliver(self, rows) -> None:
        self.inbox.append(make_df(self.spark, self.inbox.schema, rows))
        run(self.job())

    def outcome(self):
        minutes = self.bars().minutes().fillna({"trades": 0})
        return minutes.select("window_start", "symbol", "trades", "late", "closed_by")


def trade(
    seq: int, seconds: int, partition: int, arrival: int, symbol: str = "A"
) -> tuple:
    return (
        seq,
        symbol,
        float(seq),
        1.0,
        "buy",
        T0 + 1_000 * seconds,
        partition,
        1_000 * arrival,
    )


def reference_partitioned_bars(rows: list[tuple], num_partitions: int) -> list[tuple]:
    last_arrival = dict.fromkeys(range(num_partitions), rows[0][-1])
    max_ts = {}
    closed_by = dict.fromkeys((row[5] - T0) // 60_000 for row in rows)
    counts = Counter()
    for seq, symbol, *_, ts, partition, arrival in rows:
        window = (ts - T0) // 60_000
        counts[window, symbol, closed_by[window] is not None] += 1
        last_arrival[partition], max_ts[partition] = arrival, max(
            ts, max_ts.get(partition, ts)
        )
        active_max_ts = [
            max_ts.get(p) for p, last in last_arrival.items() if arrival - last < 60_000
        ]
        if None not in active_max_ts:
            for window, closing_seq in closed_by.items():
                if (
                    closing_seq is None
                    and T0 + 60_000 * (window + 1) <= min(active_max_ts) - 5_000
                ):
                    closed_by[window] = seq
    return [
        (
            minute(window),
            symbol,
            counts[window, symbol, False],
            counts[window, symbol, True],
            closed_by[window],
        )
        for window, symbol in {key[:2] for key in counts}
    ]


@pytest.mark.parametrize("cuts", [[], [1, 150, 151]])
def test_output_is_unaffected_by_batch_boundaries_and_crash(spark, tmp_path, cuts):
    rng, rows, now = random.Random(3), [], 0
    for seq in range(400):
        now += rng.choice([0, 0, 5, 5, 10] * 6 + [60, 200])
        seconds = now - rng.choice([0] * 8 + [5, 70, 300]) + 5_000_000 * (seq == 390)
        partition = rng.choice([0, 0, 0, 1, 1, 2] if seq // 100 % 2 else [0, 1])
        rows.append(
            trade(seq, seconds, partition, now + 20 * partition, rng.choice("AAB"))
        )
    rows.sort(key=lambda row: (row[-1], row[0]))
    harness = StreamHarness(spark, tmp_path, PartitionedWatermark(3))
    for start, end in zip([0, *cuts], cuts):
        harness.deliver(rows[start:end])
    with crashing_at(KeyedTable, "replace", 1):
        harness.deliver(rows[max(cuts, default=0) :])
    run(harness.job())

    expected = reference_partitioned_bars(rows, 3)
    assert_same_rows(harness.outcome(), expected)
    assert any(trades == 0 for _, _, trades, _, _ in expected)
    open_bar_count = sum(closed_by is None for *_, closed_by in expected)
    assert (
        TRADE_BAR_SPEC.memory(spark, harness.progress).read().count()
        == open_bar_count
        > 0
    )


def test_watermark_matches_reference_with_1000_partitions(
    spark, tmp_path, small_slices
):
    rng, rows, now = random.Random(4), [], 0
    for seq in range(3_000):
        now += rng.choice([0] * 150 + [1] * 100 + [60, 200])
        partition = rng.randrange(rng.choice([4, 1_000]))
        seconds = now - rng.choice([0] * 200 + [5, 70, 300])
        rows.append(
            trade(seq, seconds, partition, now + partition % 40, rng.choice("AAB"))
        )
    rows.sort(key=lambda row: (row[-1], row[0]))
    harness = StreamHarness(spark, tmp_path, PartitionedWatermark(1_000))
    harness.deliver(rows[:1_234])
    with crashing_at(KeyedTable, "replace", 1):
        harness.deliver(rows[1_234:])
    run(harness.job())

    expected = reference_partitioned_bars(rows, 1_000)
    assert_same_rows(harness.outcome(), expected)
    assert (
        any(late for *_, late, _ in expected)
        and len({row[-1] for row in expected}) > 20
    )


@pytest.mark.parametrize("idle_seconds", [None, 1, 20, 60])
def test_hold_and_column_strategies_close_same_windows(
    spark, monkeypatch, idle_seconds
):
    rng = random.Random(idle_seconds or 0)
    watermark = PartitionedWatermark(
        5, idle_timeout=idle_seconds and timedelta(0, idle_seconds)
    )
    # One partition has long been idle, one has no events yet, and the first arrival times predate this state.
    initial_state = WatermarkState(
        [0, 70_000, 99_000, 100_000, 80_000], [T0, T0 + 10**6, T0, T0, None]
    )
    rows = []
    for seq in rng.sample(range(10_000), 300):
        arrival = 10 * rng.randrange(200)
        rows.append(
            trade(seq, arrival - rng.choice([0, 0, 5, 200]), rng.randrange(5), arrival)
        )
    marks = watermark.marks(
        make_df(spark, build_schema(TRADE_SCHEMA, partition=INT, arrival=LONG), rows)
    )

    with watermark.closings(marks, initial_state) as column_closings:
        expected = to_tuples(column_closings)
    monkeypatch.setattr(watermarks, "_FEW_PARTITIONS", 0)
    with watermark.closings(marks, initial_state) as hold_closings:
        assert_same_rows(hold_closings, expected)
    assert len(expected) > 15


def test_empty_partition_blocks_watermark_until_idle_timeout(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PartitionedWatermark(2))
    harness.deliver([(0, None, 1.0, 1.0, "buy", T0, 0, 0)])
    harness.deliver(
        [trade(1, 1, 0, 0), trade(2, 70, 0, 59), trade(3, 2, 0, 60), trade(4, 3, 1, 61)]
    )
    assert_same_rows(
        harness.outcome(), [(minute(0), "A", 2, 1, 3), (minute(1), "A", 1, 0, None)]
    )


def test_alternating_partition_reads_match_single_ordered_stream(spark, tmp_path):
    rows = [trade(seq, 7 * seq, seq % 2, 7 * seq) for seq in range(100)]
    harness = StreamHarness(spark, tmp_path, PartitionedWatermark(2, idle_timeout=None))
    for batch in (rows[:80:2], rows[1::2], rows[80::2]):
        harness.deliver(batch)
    expected = trade_bars(make_df(spark, TRADE_SCHEMA, [row[:6] for row in rows]))
    assert_same_rows(harness.table.read().drop("trades"), expected)
    assert harness.too_late.read().isEmpty()
    assert TRADE_BAR_SPEC.memory(spark, harness.progress).read().count() == 1


def test_levels_in_same_snapshot_do_not_make_each_other_late(spark, tmp_path):
    levels = [
        (seq, "A", 2.0, 1.0, "bid", T0 + offset_ms)
        for seq, offset_ms in ((1, 99_000), (1, 5), (2, 6))
    ]
    harness = StreamHarness(
        spark, tmp_path, PartitionedWatermark(1), BOOK_BAR_SPEC, COUNTED_BOOK_BAR_SCHEMA
    )
    harness.deliver([(*level, 0, 0) for level in levels])
    assert_same_rows(
        harness.table.read().drop("levels"),
        book_bars(make_df(spark, LEVEL_SCHEMA, levels[:2])),
    )
    assert_same_rows(harness.too_late.read(), levels[2:])


def test_invalid_config_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="must be positive"):
        PartitionedWatermark(2, idle_timeout=timedelta(0))
    with pytest.raises(StreamingQueryException, match="a partition below 2"):
        StreamHarness(spark, tmp_path, PartitionedWatermark(2)).deliver(
            [trade(1, 1, 2, 1)]
        )

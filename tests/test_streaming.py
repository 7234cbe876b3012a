"""Multi-batch streaming job tests covering restarts, crash recovery and batch retries."""

import re
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions import clock
from barwright.models.forecasting import OUTLOOK_SCHEMA, Forecaster, forecast_ahead
from barwright.operators.bars import sliding_vwap, trade_bars
from barwright.operators.messages import explode_levels
from barwright.operators.spans import find_inactivity_gaps
from barwright.operators.validation import check_trades
from barwright.plans import bars_sql, feeds_sql, inputs_sql, live_sql
from barwright.plans.live import stream_book_bars_closed, stream_price_jump_alerts
from barwright.schemas import (
    BAR_KEY,
    LEVEL_SCHEMA,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TRADE_SCHEMA,
    TRADE_BAR_SCHEMA,
)
from barwright.sources.append_table import AppendTable
from barwright.sources.dataset import Dataset
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.parquet import stream_parquet
from barwright.sources.raw_frames import stream_text_frames
from barwright.sources.replay import Replay
from barwright.sources.topics import FolderTopic
from barwright.streaming import activity, bars, combined, forecasts, ingest, trades
from barwright.streaming.backlog import catch_up
from barwright.streaming.job import StreamingJob, Progress, run
from barwright.streaming.market import BOOK_FEED, TRADE_FEED, Flow, Market
from barwright.streaming.nearby import build_proximity_filter
from tests.support import (
    T0,
    assert_same_rows,
    crash_after_writing,
    run_reference_sql,
    make_df,
    lookup,
    minute,
    physical_plan,
    to_pandas,
    to_tuples,
)


class StreamingHarness:
    """Create tables and replay sources in a test's directory, using the edge-case dataset."""

    def __init__(self, spark, folder, data_dir):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.data = Dataset(spark, data_dir)
        self.progress = Progress(f"{folder}/progress")

    def keyed(self, schema, key=BAR_KEY) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", schema, key)

    def appended(self, name, schema, partition_by=None) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def replay(self, table: str, parts: int = 3) -> Replay:
        return Replay(self.data.read(table), f"{self.folder}/{table}", parts)

    def check(self, rows: DataFrame, sql: str) -> None:
        assert_same_rows(rows, run_reference_sql(self.data_dir, sql))


@pytest.fixture
def bench(spark, tmp_path, odd_dir) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path, odd_dir)


def replay_with_crash(jobs: list[StreamingJob], *replays: Replay) -> None:
    for batch_index, *_ in zip(*(replay.deliveries() for replay in replays)):
        if batch_index == 1:
            crash_after_writing(jobs[0])
        run(*jobs)


def test_ingest_processes_each_frame_exactly_once(bench):
    market = Market.in_folder(bench.spark, str(bench.folder))
    replays = bench.replay("trade_frames"), bench.replay("depth_frames")
    replay_with_crash(
        market.ingest_jobs(*(replay.stream() for replay in replays)), *replays
    )
    for feed, flow in (("trade", market.trades), ("depth", market.book)):
        frames_df = bench.data.read(f"{feed}_frames")
        ingest_sql = feeds_sql.BOTH_FEEDS_INGEST
        counts_df = ingest.reconcile_feed_counts(frames_df, flow.topic, flow.quarantine)
        bench.check(
            counts_df,
            f"SELECT * EXCLUDE (feed) FROM ({ingest_sql}) WHERE feed = '{feed}'",
        )
    bench.check(market.trades.quarantine.read(), feeds_sql.TRADE_FRAME_REJECTS)


def test_strict_mode_failure_stops_both_feeds_and_propagates(bench):
    market = Market.in_folder(bench.spark, str(bench.folder), live=True)
    empty_stream = bench.data.stream("trade_frames").where(F.lit(False))
    with pytest.raises(StreamingQueryException, match="is rejected"):
        market.run(empty_stream, bench.data.stream("depth_frames"), strict=True)
    assert bench.spark.streams.active == []
    assert market.book.topic.read().count() == 0


def test_every_message_is_archived_or_quarantined(bench):
    replay = bench.replay("trade_messages")
    topic = FolderTopic(bench.spark, f"{bench.folder}/trade_messages")
    archive = bench.appended("archive", schemas.ARCHIVED_TRADE_SCHEMA, "event_date")
    quarantine = bench.appended("quarantine", schemas.REJECTED_MESSAGE_SCHEMA)
    replay_with_crash(
        [ingest.trade_archive(topic, archive, quarantine, bench.progress)], replay
    )
    bench.check(archive.read(), feeds_sql.ARCHIVE_TRADE_TOPIC)
    rejected_sql = (
        f"FROM trade_messages ANTI JOIN {inputs_sql.DECODED_TRADES} USING (seq)"
    )
    bench.check(quarantine.read().select("seq", "value"), rejected_sql)


@pytest.mark.parametrize(
    ("source", "kind", "schema", "sql"),
    [
        (
            "trade_messages",
            bars.TRADE_BAR_SPEC,
            TRADE_BAR_SCHEMA,
            bars_sql.TRADE_BARS_STREAM,
        ),
        (
            "book_messages",
            bars.BOOK_BAR_SPEC,
            schemas.BOOK_BAR_SCHEMA,
            bars_sql.BOOK_BARS_STREAM,
        ),
    ],
    ids=["trades", "book"],
)
def test_bar_job_resumes_without_data_loss_or_duplicates(
    bench, source, kind, schema, sql
):
    replay = bench.replay(source)
    table = bench.keyed(schema)
    quarantine = bench.appended("quarantine", schemas.REJECTED_MESSAGE_SCHEMA)
    topic = FolderTopic(bench.spark, f"{bench.folder}/{source}")
    replay_with_crash(
        [bars.bar_job(kind, topic, table, quarantine, bench.progress)], replay
    )
    bench.check(table.read(), sql)
    rejects = to_tuples(quarantine.read().select("seq", "position"))
    assert 0 < len(rejects) == len(set(rejects))


def test_bar_job_reads_and_parses_each_message_once(bench):
    flow = Flow.in_folder(bench.spark, TRADE_FEED, str(bench.folder))
    (query,) = run(replace(flow, topic=bench.data.topic("trade_messages")).bar_job())
    assert query.lastProgress.numInputRows == bench.data.read("trade_messages").count()
    assert flow.undecodable("bars").read().count() > 0


def test_watermarked_bar_job_quarantines_late_messages(bench):
    flow = Flow.in_folder(bench.spark, TRADE_FEED, str(bench.folder))
    for batch in ([1, 64], [2, 65], [3, 66]):
        messages = [
            (sec, "A", f'{{"symbol":"A","ts":{T0 + 1_000 * sec},"price":1,"qty":1}}')
            for sec in batch
        ]
        flow.topic.publish(make_df(bench.spark, MESSAGE_SCHEMA, messages))
        run(flow.bar_job(watermark=timedelta(seconds=5)))
    assert sorted(to_tuples(flow.bars.read().select("total_qty"))) == [(2.0,), (3.0,)]
    assert to_tuples(flow.undecodable("bars").read().select("seq", "reason")) == [
        (3, "late")
    ]


def test_timestamps_in_other_units_match_batch_bars_or_are_quarantined(bench):
    spark = bench.spark
    timestamps = [T0, T0 * 10**3, T0 * 10**6, -T0 * 10**6]
    payloads = [f'{{"T":{ts},"p":"2","q":"1","m":true}}' for ts in timestamps]
    sources = bench.appended("trades", schemas.FRAME_SCHEMA), bench.appended(
        "depth", schemas.FRAME_SCHEMA
    )
    sources[0].append(
        make_df(
            spark,
            schemas.FRAME_SCHEMA,
            [(i, "a", T0, payload) for i, payload in enumerate(payloads)],
        )
    )
    depth_frames = [
        (i, "a", ts, '{"bids":[[1,1]],"asks":[]}') for i, ts in enumerate(timestamps)
    ]
    sources[1].append(make_df(spark, schemas.FRAME_SCHEMA, depth_frames))
    market = Market.in_folder(spark, str(bench.folder))
    market.run(
        *(
            stream_parquet(spark, source.path, schemas.FRAME_SCHEMA)
            for source in sources
        )
    )
    run(market.trades.archive_job())

    def with_epoch_minutes(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "window_start", clock.timestamp_to_epoch_minute("window_start")
        )

    events_df = make_df(
        spark,
        TRADE_SCHEMA,
        [(i, "A", 2.0, 1.0, "sell", ts) for i, ts in enumerate(timestamps)],
    )
    for actual_df in (
        market.trades.bars.read(),
        trade_bars(market.trades.archive.read()),
    ):
        assert_same_rows(
            with_epoch_minutes(actual_df), with_epoch_minutes(trade_bars(events_df))
        )
    assert [error for *_, error in check_trades(events_df).collect()] == [None] * 4
    for flow in market.flows:
        rejected_df = flow.undecodable("bars").read().select("seq", "reason")
        assert (flow.bars.read().count(), sorted(to_tuples(rejected_df))) == (
            2,
            [(2, "ts"), (3, "ts")],
        )


def test_backlog_catch_up_resumes_after_crash(bench, monkeypatch):
    flow = Flow.in_folder(bench.spark, TRADE_FEED, str(bench.folder))
    flow = replace(flow, topic=bench.data.topic("trade_messages"))
    batch_size = -(-flow.topic.read().count() // 4)
    original_append = AppendTable.append

    def fail_on_second_log_batch(table, rows, batch=None):
        if table.path.endswith("log") and batch.endswith("01"):
            raise RuntimeError("power cut")
        original_append(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "append", fail_on_second_log_batch)
        catch_up(flow, batch_size)
    catch_up_sql = bars_sql.TOPIC_BACKLOG_CATCHUP
    report_sql = f"SELECT * EXCLUDE (topic) FROM ({catch_up_sql}) WHERE topic = 'trade'"
    bench.check(catch_up(flow, batch_size), report_sql)
    bench.check(flow.bars.read(), bars_sql.TRADE_BARS_STREAM)


def test_text_frames_keep_receive_timestamp_after_crash(bench):
    # Synthetic frames: two snapshots, an empty payload, and a line with no symbol.
    snapshot = '{"bids":[["1","2"]],"asks":[["3","4"]]}'
    (bench.folder / "raw").mkdir()
    (bench.folder / "raw" / "1.txt").write_text(
        f"a%09b\t{snapshot}\n" * 2 + f"a\t\n{snapshot}\n"
    )
    flow = Flow.in_folder(bench.spark, BOOK_FEED, str(bench.folder))
    recv_timestamps = []
    job = flow.ingest_job(stream_text_frames(bench.spark, str(bench.folder / "raw")))

    def capture_and_write(rows: DataFrame, batch: str) -> None:
        recv_timestamps.append(rows.first().recv_ts)
        job.write(rows, batch)

    start_ms = time.time() * 1_000
    crash_after_writing(replace(job, write=capture_and_write))
    run(replace(job, write=capture_and_write))
    levels_df = explode_levels(flow.topic.read())
    assert (
        recv_timestamps[0] == recv_timestamps[1]
        and start_ms - 1 <= recv_timestamps[0] <= time.time() * 1_000
    )
    assert to_tuples(levels_df.groupBy("symbol", "ts").count()) == [
        ("A\tB", recv_timestamps[0], 4)
    ]
    assert levels_df.select("seq").distinct().count() == 2
    rejects = to_tuples(flow.quarantine.read().select("value", "reason"))
    assert sorted(rejects) == [("", "json"), (snapshot, "symbol")]


def test_resumed_job_reads_only_new_rows(bench):
    replay = bench.replay("trade_events", 2)
    table = bench.keyed(TRADE_BAR_SCHEMA)
    job = bars.build_upsert_job(trade_bars(replay.stream()), table, bench.progress)
    input_counts = [run(job)[0].lastProgress.numInputRows for _ in replay.deliveries()]
    assert (
        min(input_counts) > 0
        and sum(input_counts) <= bench.data.read("trade_events").count()
    )


def test_live_job_consumes_messages_published_while_running(bench, monkeypatch):
    assert Progress("anywhere", live=True).trigger == {"processingTime": "10 seconds"}
    monkeypatch.setattr("barwright.streaming.job.LIVE_INTERVAL", "100 milliseconds")
    topic = FolderTopic(bench.spark, f"{bench.folder}/topic")
    table = bench.keyed(TRADE_BAR_SCHEMA)
    topic.create()
    quarantine = bench.appended("bad", REJECTED_MESSAGE_SCHEMA)
    live_progress = replace(bench.progress, live=True)
    query = bars.bar_job(
        bars.TRADE_BAR_SPEC, topic, table, quarantine, live_progress
    ).start()
    try:
        for seq in (1, 2):
            payload = f'{{"symbol":"A","ts":{T0},"price":{seq},"qty":1}}'
            topic.publish(make_df(bench.spark, MESSAGE_SCHEMA, [(seq, "A", payload)]))
            deadline = time.monotonic() + 120
            while (
                table.version < seq and query.isActive and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert to_tuples(table.read().select("close_price", "total_qty")) == [
                (seq, seq)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("watermark", "first_bar"),
    [
        (timedelta(seconds=5), (100.0, 85.0, 85.0, 4.0)),
        (None, (100.0, 80.0, 85.0, 5.0)),
    ],
)
def test_late_trades_are_dropped_only_with_watermark(bench, watermark, first_bar):
    # (seconds after T0, price) pairs. The first window closes at 65 seconds, in the third batch.
    batches = [
        [(1, 100), (30, 104), (64, 103)],
        [(20, 90)],
        [(41, 85), (70, 105)],
        [(40, 80)],
    ]
    source = bench.appended("inbox", TRADE_SCHEMA)
    table = bench.keyed(TRADE_BAR_SCHEMA)
    stream = stream_parquet(bench.spark, source.path, TRADE_SCHEMA)
    job = bars.build_upsert_job(
        trade_bars(stream, watermark=watermark), table, bench.progress
    )
    for batch in batches:
        rows = [
            (sec, "A", float(price), 1.0, "buy", T0 + 1_000 * sec)
            for sec, price in batch
        ]
        source.append(make_df(bench.spark, TRADE_SCHEMA, rows))
        (query,) = run(job)
    bar = table.read().orderBy("window_start").first()
    assert (bar.open_price, bar.low_price, bar.close_price, bar.total_qty) == first_bar
    state_metrics = query.lastProgress.stateOperators[0]
    assert state_metrics.numRowsTotal == (1 if watermark else 2)
    assert state_metrics.numRowsDroppedByWatermark == (1 if watermark else 0)


def test_closed_bars_are_final_and_late_levels_are_counted(bench):
    batches = [[0, 59_999, 64_999], [30_000, 65_000], [1, 1, 2, 125_000]]
    source = bench.appended("inbox", LEVEL_SCHEMA)
    table = bench.appended("bars", bars.COUNTED_BOOK_BAR_SCHEMA)
    level_stream = stream_parquet(bench.spark, source.path, LEVEL_SCHEMA)
    late_table = bench.appended("too_late", bars.LATE_LEVELS_SCHEMA)
    job = bars.closed_book_bars(level_stream, table, late_table, bench.progress)
    emitted = []
    for seq, batch in enumerate(batches):
        rows = [(seq, "A", 2.0, 1.0, "bid", T0 + offset_ms) for offset_ms in batch]
        source.append(make_df(bench.spark, LEVEL_SCHEMA, rows))
        run(job)
        emitted.append(sorted(to_tuples(table.read().select("window_start", "levels"))))
    assert emitted == [[], [(minute(0), 3)], [(minute(0), 3), (minute(1), 2)]]
    assert bars.BOOK_BAR_SPEC.memory(bench.spark, bench.progress).read().count() == 1
    assert to_tuples(late_table.read().select("seq", "levels")) == [(2, 3)]


@pytest.mark.parametrize("batches", [2, 20])
def test_closed_bars_are_independent_of_batch_count(bench, monkeypatch, batches):
    expected = to_tuples(stream_book_bars_closed(bench.spark, bench.data_dir))
    monkeypatch.setattr(Dataset, "batches", lambda self, table: batches)
    assert_same_rows(stream_book_bars_closed(bench.spark, bench.data_dir), expected)


def test_batch_with_out_of_order_seq_raises(bench):
    source = bench.appended("inbox", TRADE_SCHEMA)
    alerts = bench.appended("alerts", trades.PRICE_JUMP_SCHEMA)
    stream = stream_parquet(bench.spark, source.path, TRADE_SCHEMA)
    job = trades.price_jump_alerts(stream, alerts, bench.progress)
    source.append(make_df(bench.spark, TRADE_SCHEMA, [(5, "A", 1.0, 1.0, "buy", T0)]))
    run(job)
    source.append(
        make_df(bench.spark, TRADE_SCHEMA, [(4, "A", 9.0, 1.0, "buy", T0 + 1)])
    )
    with pytest.raises(StreamingQueryException, match="goes back to seq 4 after seq 5"):
        run(job)
    assert alerts.read().isEmpty()


def test_closed_bars_include_all_on_time_levels(spark, data_dir):
    levels_sql = f"""(
        SELECT *, ts // 60000 * 60000 + 65000 AS closes_at, max(ts) OVER () AS final_front,
               max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS front
        FROM {inputs_sql.FINITE_LEVELS} QUALIFY closes_at <= final_front)"""
    counts_sql = ", count(*) AS levels, count(*) FILTER (front >= closes_at) AS late"
    key_cols = list(BAR_KEY)
    expected = lookup(
        data_dir, bars_sql.book_bars(levels_sql, extra=counts_sql)
    ).set_index(key_cols)
    actual = to_pandas(stream_book_bars_closed(spark, data_dir)).set_index(key_cols)
    assert actual.index.is_unique and actual.index.isin(expected.index).all()
    level_counts = actual.levels.reindex(expected.index, fill_value=0)
    assert (level_counts == expected.levels - expected.late).all()
    complete_bars = expected[expected.late == 0].drop(columns="late")
    np.testing.assert_allclose(
        actual.loc[complete_bars.index], complete_bars, rtol=1e-9, atol=1e-12
    )


def test_watermarked_bars_divert_late_trades_and_evict_closed_windows(bench):
    replay = bench.replay("trade_events")
    table = bench.keyed(bars.COUNTED_TRADE_BAR_SCHEMA)
    late_table = bench.appended("too_late", TRADE_SCHEMA)
    replay_with_crash(
        [
            bars.watermarked_trade_bars(
                replay.stream(), table, late_table, bench.progress
            )
        ],
        replay,
    )
    bench.check(table.read(), live_sql.STREAM_TRADE_BARS_WATERMARKED)
    expected_late_count = lookup(
        bench.data_dir, feeds_sql.LATE_TRADE_REPORT
    ).too_late.sum()
    assert late_table.read().count() == expected_late_count > 0
    state_table = bench.progress.state_table(
        bench.spark, schemas.build_schema(start=schemas.LONG), []
    )
    assert state_table.read().distinct().count() <= 2


def test_multi_batch_table_is_replayed_in_order(bench, monkeypatch):
    monkeypatch.setattr(Dataset, "batches", lambda self, table: 3)
    alerts_df = stream_price_jump_alerts(bench.spark, bench.data_dir)
    assert len({Path(file).parent for file in alerts_df.inputFiles()}) == 3
    bench.check(alerts_df, live_sql.STREAM_PRICE_JUMP_ALERTS)


def test_sliding_vwap(bench):
    replay = bench.replay("trade_events")
    table = bench.keyed(bars.SLIDING_BAR_SCHEMA)
    replay_with_crash(
        [bars.build_upsert_job(sliding_vwap(replay.stream()), table, bench.progress)],
        replay,
    )
    bench.check(table.read(), live_sql.STREAM_SLIDING_VWAP)


def test_deduplication_state_persists_across_restarts(bench):
    source = bench.appended("inbox", schemas.FRAME_SCHEMA)
    table = bench.appended("trades", trades.IDENTIFIED_TRADE_SCHEMA)
    stream = stream_parquet(bench.spark, source.path, schemas.FRAME_SCHEMA)
    job = trades.deduplicated_trades(stream, table, bench.progress)
    frames_df = bench.data.read("trade_frames")
    source.append(frames_df)
    crash_after_writing(job)
    run(job)
    duplicates_df = frames_df.where(F.col("value").rlike('"t": [0-9]'))
    source.append(duplicates_df.withColumn("seq", F.col("seq") + 10**6))
    run(job)
    bench.check(table.read(), live_sql.STREAM_DEDUP_TRADES)
    id_blocks_df = (
        table.read().dropna().select("symbol", clock.floor_div("trade_id", 64))
    )
    seen_ids_df = bench.progress.state_table(
        bench.spark, trades.SEEN_IDS_SCHEMA, ["symbol", "block"]
    ).read()
    assert seen_ids_df.count() == id_blocks_df.distinct().count()
    plan = physical_plan(trades.deduplicate_by_trade_id(table.read(), seen_ids_df))
    assert "partial_min_by" in plan and not re.search("Python|Pandas|Arrow", plan)

    source.append(duplicates_df)
    with pytest.raises(StreamingQueryException, match="goes back to seq"):
        run(job)


def test_deduplication_preserves_large_integer_precision(bench):
    source = bench.appended("inbox", schemas.FRAME_SCHEMA)
    table = bench.appended("trades", trades.IDENTIFIED_TRADE_SCHEMA)
    stream = stream_parquet(bench.spark, source.path, schemas.FRAME_SCHEMA)
    job = trades.deduplicated_trades(stream, table, bench.progress)
    large_int = 2**62 + 1

    def make_frame(seq: int, trade_id: int) -> tuple:
        return (
            seq,
            "a",
            T0,
            f'{{"T":{large_int},"t":{trade_id},"p":"1","q":"1","m":true}}',
        )

    originals, duplicates = (
        [make_frame(seq + n, 10_001 * n) for n in range(60)] for seq in (0, 100)
    )
    for batch in (
        originals,
        [
            *duplicates,
            make_frame(large_int + 2, -large_int),
            make_frame(large_int, -large_int),
        ],
    ):
        source.append(make_df(bench.spark, schemas.FRAME_SCHEMA, batch))
        run(job)
    assert table.read().count() == 61
    assert to_tuples(
        table.read().where("seq > 60").select("seq", "trade_id", "ts")
    ) == [(large_int, -large_int, large_int)]


def test_detects_price_jumps_across_batches(bench):
    replay = bench.replay("trade_events")
    alerts = bench.appended("alerts", trades.PRICE_JUMP_SCHEMA)
    replay_with_crash(
        [trades.price_jump_alerts(replay.stream(), alerts, bench.progress)], replay
    )
    bench.check(alerts.read(), live_sql.STREAM_PRICE_JUMP_ALERTS)


def replay_out_of_order(bench: StreamingHarness, table: str, make_job) -> None:
    """Replay a table in three batches that each span its time range, crashing on the second."""
    df = bench.data.read(table)
    source = bench.appended("inbox", df.schema)
    job = make_job(
        stream_parquet(bench.spark, source.path, df.schema), progress=bench.progress
    )
    for batch_index in range(3):
        source.append(df.where(F.pmod(F.hash("seq"), F.lit(3)) == batch_index))
        if batch_index == 1:
            crash_after_writing(job)
        run(job)


def test_late_trades_are_merged_into_bursts(bench):
    table = bench.keyed(activity.BURST_SCHEMA, activity.SPAN_KEY)
    replay_out_of_order(
        bench, "trade_events", partial(activity.trade_bursts, table=table)
    )
    bench.check(activity.read_bursts(table), live_sql.STREAM_TRADE_BURSTS)


def test_proximity_filter_reads_only_nearby_spans_for_very_late_row(bench):
    days = range(T0, T0 + 30 * clock.DAY, clock.DAY)
    stored = [(symbol, day, day + 9) for symbol in "ABC" for day in days]
    table = bench.keyed(activity.SPAN_SCHEMA, activity.SPAN_KEY)
    for batch in (stored[::2], stored[1::2]):
        table.upsert(make_df(bench.spark, activity.SPAN_SCHEMA, batch))
    incoming = [("B", T0 + 99, T0 + 99), stored[29], stored[89]]
    bound_cols = ("first_ts", "last_ts")
    nearby_df = table.read().where(
        build_proximity_filter(
            make_df(bench.spark, activity.SPAN_SCHEMA, incoming),
            bound_cols,
            bound_cols,
            2_000,
        )
    )
    assert sorted(to_tuples(nearby_df)) == [
        stored[29],
        stored[30],
        stored[59],
        stored[89],
    ]
    assert "PushedFilters: [Or(And(" in physical_plan(nearby_df).replace(
        "IsNotNull(_deleted), ", ""
    )


def test_late_levels_shorten_split_and_remove_inactivity_gaps(bench):
    table = bench.keyed(activity.SPAN_SCHEMA, activity.SPAN_KEY)
    replay_out_of_order(
        bench, "ob_events", partial(activity.book_activity, table=table)
    )
    bench.check(
        find_inactivity_gaps(table.read(), activity.SILENCE_GAP_MS),
        live_sql.STREAM_BOOK_SILENCE,
    )


def test_late_row_does_not_overwrite_newer_ticker_row(bench):
    replay = bench.replay("trade_events", 1)
    table = bench.keyed(combined.TICKER_SCHEMA, ["symbol"])
    next(replay.deliveries())
    replay_out_of_order(
        bench,
        "ob_events",
        partial(combined.latest_ticker, replay.stream(), table=table),
    )
    bench.check(
        table.read().drop("trade_seq", "book_seq"), live_sql.STREAM_LATEST_TICKER
    )


def test_large_trades_join_book_levels_regardless_of_arrival_order(bench):
    replays = bench.replay("trade_events"), bench.replay("ob_events")
    table = bench.keyed(combined.RESPONSE_SCHEMA, combined.RESPONSE_KEY)
    streams = [replay.stream() for replay in replays]
    replay_with_crash(
        [combined.large_trade_response(*streams, table, bench.progress)], *replays
    )
    bench.check(table.read(), live_sql.STREAM_LARGE_TRADE_BOOK_RESPONSE)


def test_streaming_forecasts_match_batch_forecasts_from_final_closes(bench):
    table = bench.keyed(OUTLOOK_SCHEMA, forecasts.FORECAST_KEY)
    history_df = bench.data.read("trade_bar_history")
    forecaster = Forecaster(lookback=8, horizon=3)
    # Truncate the history where the trades begin so that they advance the forecast origin.
    history_df = history_df.where(
        clock.timestamp_to_epoch_minute("window_start") * clock.MINUTE <= T0
    )

    def make_refresh_job(rows: DataFrame, progress: Progress) -> StreamingJob:
        return forecasts.forecast_refresh(rows, history_df, table, progress, forecaster)

    replay_out_of_order(bench, "trade_events", make_refresh_job)
    closes_sql = f"""
        WITH live AS ({bars_sql.trade_bars(inputs_sql.POSITIVE_TRADES)})
        SELECT symbol, window_start AS timestamp,
               coalesce(live.close_price, old.close_price) AS close
        FROM live FULL JOIN (FROM {inputs_sql.CLOSES} WHERE epoch_ms(window_start) <= {T0}) old
            USING (symbol, window_start)"""
    series_df = make_df(
        bench.spark,
        "symbol string, timestamp timestamp_ntz, close double",
        to_tuples(run_reference_sql(bench.data_dir, closes_sql)),
    ).withColumns(dict.fromkeys(("open", "high", "low", "volume"), F.col("close")))
    assert_same_rows(table.read(), forecast_ahead(series_df, forecaster))

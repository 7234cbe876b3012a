"""Test that catch-up processes each message exactly once, despite topic growth and restarts."""

import pytest
from pyspark.sql import functions as F

from barwright.schemas import MESSAGE_SCHEMA
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming import ranges, stock
from barwright.streaming.backlog import catch_up
from barwright.streaming.job import run
from barwright.streaming.market import TRADE_FEED, Flow
from tests.support import crashing_at, make_df, trade_message, to_tuples


@pytest.fixture
def flow(spark, tmp_path) -> Flow:
    return Flow.in_folder(spark, TRADE_FEED, str(tmp_path))


def publish(flow: Flow, seqs) -> None:
    flow.topic.publish(make_df(flow.spark, MESSAGE_SCHEMA, map(trade_message, seqs)))


def batches(report_df) -> list[tuple]:
    return to_tuples(
        report_df.orderBy("batch").select(
            "first_seq", "last_seq", "records", "total_qty"
        )
    )


def traded(flow: Flow) -> float:
    return flow.bars.read().first().total_qty


def test_resumes_with_any_batch_size_and_copies_only_unread_messages(flow, monkeypatch):
    copied_counts, original = [], ranges._sorted_out
    monkeypatch.setattr(
        ranges,
        "_sorted_out",
        lambda *args: copied_counts.append(args[0].count()) or original(*args),
    )
    publish(flow, range(15))
    assert batches(catch_up(flow, 10)) == [(0, 9, 10, 10), (10, 14, 5, 15)]
    publish(flow, range(15, 25))
    assert batches(catch_up(flow, 6))[2:] == [(15, 20, 6, 21), (21, 24, 4, 25)]
    assert catch_up(flow, 1).count() == 4
    assert (traded(flow), copied_counts) == (25, [15, 10])


@pytest.mark.parametrize("few_bars", [stock._FEW_BARS, 0])
def test_crash_recovery_replays_logged_range_and_resplits_remainder(
    flow, monkeypatch, few_bars
):
    monkeypatch.setattr(stock, "_FEW_BARS", few_bars)
    publish(flow, range(12))
    # Crash after the second range is written to the bar table but before the job's state is updated.
    with crashing_at(KeyedTable, "upsert", 4):
        catch_up(flow, 3)
    publish(flow, [40])
    expected = [
        (0, 2, 3, 3),
        (3, 5, 3, 6),
        (6, 10, 5, 11),
        (11, 11, 1, 12),
        (40, 40, 1, 13),
    ]
    assert batches(catch_up(flow, 5)) == expected


def test_streaming_job_and_catch_up_resume_from_each_other(flow):
    publish(flow, range(6))
    with crashing_at(KeyedTable, "upsert", 3):
        catch_up(flow, 2)
    run(flow.bar_job())
    assert traded(flow) == 6
    publish(flow, range(6, 9))
    with crashing_at(KeyedTable, "upsert", 2):
        run(flow.bar_job())
    catch_up(flow, 2)
    assert traded(flow) == 9
    batch_stats = flow.ledger.by_batch().orderBy("number").collect()
    assert [batch.messages for batch in batch_stats] == [2, 2, 2, 3]


def test_counts_messages_with_out_of_order_duplicate_or_null_seq(flow):
    publish(flow, [100])
    catch_up(flow, 2)
    publish(flow, [None, 7, 7, 7, 8, 2**63 - 1])
    assert batches(catch_up(flow, 2))[1:] == [(7, 7, 4, 5), (8, 2**63 - 1, 2, 7)]


def test_large_range_is_spread_across_partitions(spark, tmp_path):
    # Synthetic, barely compressible messages: 3 MB per core in each range, too large to be shuffled.
    parallelism = spark.sparkContext.defaultParallelism
    range_size = 6_000 * parallelism
    payload = F.concat(
        *(F.sha2(F.concat_ws(" ", "id", F.lit(salt)), 512) for salt in range(4))
    )
    messages = spark.range(2 * range_size).select(
        F.col("id").alias("seq"), payload.alias("value")
    )
    for _, range_df in ranges._split_into_ranges(
        messages, range_size, str(tmp_path / "ranges")
    ):
        partition_sizes = [
            n for _, n in range_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == range_size
            and max(partition_sizes) <= 2 * range_size / parallelism
        )

"""Tests that the bar jobs account for every message. Messages built here are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barwright.operators.bars import WATERMARK_DELAY
from barwright.plans.live_sql import STREAM_LOSS_LEDGER
from barwright.schemas import MESSAGE_SCHEMA
from barwright.sources.dataset import Dataset
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming.job import run
from barwright.streaming.market import BOOK_FEED, Flow, Market
from barwright.streaming.monitor import read_batch_metrics
from tests.support import (
    T0,
    assert_same_rows,
    crashing_at,
    run_reference_sql,
    make_df,
    minute,
    to_tuples,
)

PER_MESSAGE_OPTIONS = {"watermark": WATERMARK_DELAY, "per_message": True}


@pytest.fixture
def market(spark, odd_dir, tmp_path) -> Market:
    dataset = Dataset(spark, odd_dir)
    flows = Market.in_folder(spark, str(tmp_path)).flows
    topics = map(dataset.topic, ("trade_messages", "book_messages"))
    return Market(*(replace(flow, topic=topic) for flow, topic in zip(flows, topics)))


def test_ledger_matches_reference_across_batches_and_crash_recovery(market, odd_dir):
    with crashing_at(KeyedTable, "replace", 2):
        market.keep_bars(**PER_MESSAGE_OPTIONS, batch_messages=100)
    assert market.trades.spark.streams.active == []
    market.keep_bars(**PER_MESSAGE_OPTIONS, batch_messages=250)
    for topic, flow in zip(("trade", "book"), market.flows):
        reference_sql = f"SELECT * EXCLUDE (topic) FROM ({STREAM_LOSS_LEDGER}) WHERE topic = '{topic}'"
        ledger_df = flow.ledger.by_front().drop("first_seq", "newest_ts")
        assert_same_rows(ledger_df, run_reference_sql(odd_dir, reference_sql))

        totals = (
            flow.ledger.by_batch().groupBy().sum("messages", "rejected", "late").first()
        )
        is_late = F.col("reason") == "late"
        dead_letter_counts = (
            flow.undecodable("bars")
            .read()
            .agg(F.count_if(~is_late), F.count_if(is_late))
            .first()
        )
        assert (
            tuple(totals) == (flow.topic.read().count(), *dead_letter_counts)
            and min(totals) > 0
        )


def test_ledger_metrics_require_no_extra_scan(market):
    market.keep_bars()
    for flow in market.flows:
        expected = to_tuples(
            flow.topic.read().agg(F.count("*"), F.min("seq"), F.max("seq"))
        )
        metrics_df = read_batch_metrics(flow.spark, flow.progress / "bars")
        assert (
            to_tuples(metrics_df.select("rows_read", "first_seq", "last_seq"))
            == expected
        )
        assert (
            to_tuples(
                flow.ledger.by_batch().select("messages", "first_seq", "last_seq")
            )
            == expected
        )
        assert flow.ledger.by_batch().first().behind_ms > 0


def test_per_message_watermark_uses_only_earlier_valid_records(spark, tmp_path):
    def make_level(seconds: int, qty=1) -> dict:
        return {"symbol": "A", "ts": T0 + 1_000 * seconds, "price": 2.0, "qty": qty}

    snapshots = [
        [make_level(64), make_level(999, "bad")],
        [make_level(65), make_level(1)],
        [],
    ]
    snapshots.append([make_level(2, 8), make_level(61)])
    flow = Flow.in_folder(spark, BOOK_FEED, str(tmp_path))
    payloads = [*map(json.dumps, snapshots), None]
    flow.topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [(seq, "A", payload) for seq, payload in enumerate(payloads)],
        )
    )
    run(flow.bar_job(**PER_MESSAGE_OPTIONS))
    assert_same_rows(
        flow.ledger.by_front().drop("first_seq", "newest_ts"),
        [(None, 1, 0, 1, 0, 1, 0.0, 0), (minute(1), 4, 4, 1, 1, 3, 8.0, 63_000)],
    )
    assert sorted(to_tuples(flow.bars.read().select("total_liquidity"))) == [
        (1.0,),
        (3.0,),
    ]
    late_row = flow.undecodable("bars").read().filter("reason = 'late'").first()
    assert (late_row.seq, late_row.position, json.loads(late_row.value)) == (
        3,
        1,
        make_level(2, 8),
    )

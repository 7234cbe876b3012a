import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barwright.operators import bars
from barwright.operators.bars import ONE_MINUTE
from barwright.operators.frames import flatten_depth
from barwright.plans.bars import book_bars_1min, trade_bars_1min
from barwright.schemas import FRAME_SCHEMA, TRADE_SCHEMA
from barwright.sources.dataset import Dataset
from tests.support import (
    T0,
    assert_same_rows,
    make_df,
    minute,
    physical_plan,
    to_pandas,
    to_tuples,
)

TRADES = [
    (1, "AAA", 104.0, 2.0, "sell", T0 + 900),
    (2, "AAA", 100.0, 1.0, "buy", T0 + 100),
    (3, "AAA", 96.0, 1.0, "buy", T0 + 30_000),
    (4, "AAA", 102.0, 2.0, "buy", T0 + 59_999),
    (5, "AAA", 101.0, 2.0, "sell", T0 + 59_999),
    (6, "AAA", 103.0, 0.5, "buy", T0 + 60_000),
    (7, "BBB", 10.0, 0.0, "sell", T0 + 10_000),
    (8, "AAA", 110.0, 1.0, "sell", T0 + 180_000),
]
EXPECTED_TRADE_BARS = [
    (minute(0), "AAA", 100.0, 104.0, 96.0, 101.0, 8.0, 101.25, 4.0, 4.0),
    (minute(0), "BBB", 10.0, 10.0, 10.0, 10.0, 0.0, None, 0.0, 0.0),
    (minute(1), "AAA", 103.0, 103.0, 103.0, 103.0, 0.5, 103.0, 0.5, 0.0),
    (minute(3), "AAA", 110.0, 110.0, 110.0, 110.0, 1.0, 110.0, 0.0, 1.0),
]
DEPTH_FRAME_ROWS = [
    (1, "aaa", T0, '{"bids":[["99","2"],["98","4"]],"asks":[["101","1"],["102","1"]]}'),
    (2, "aaa", T0 + 100, '{"bids":[["99","4"]],"asks":[["101","4"]]}'),
    (3, "aaa", T0 + 60_000, '{"bids":[],"asks":[["103","2"]]}'),
    (4, "aaa", T0 + 120_000, '{"bids":[],"asks":[]}'),
]


def test_trade_bars_handle_window_boundaries_ties_gaps_and_zero_volume(spark):
    assert_same_rows(
        bars.trade_bars(make_df(spark, TRADE_SCHEMA, TRADES)), EXPECTED_TRADE_BARS
    )


def test_legacy_close_equals_open(spark):
    legacy_bars = [(*bar[:5], bar[2], *bar[6:]) for bar in EXPECTED_TRADE_BARS]
    assert_same_rows(
        bars.trade_bars(make_df(spark, TRADE_SCHEMA, TRADES), close="first"),
        legacy_bars,
    )
    with pytest.raises(ValueError):
        bars.trade_bars(make_df(spark, TRADE_SCHEMA, TRADES), close="middle")


def test_price_breaks_ties_without_seq_column(spark):
    first_bar = bars.trade_bars(
        make_df(spark, TRADE_SCHEMA, TRADES[:5]).drop("seq")
    ).first()
    assert (first_bar["open_price"], first_bar["close_price"]) == (100.0, 102.0)


@pytest.mark.parametrize(
    "seqs", [(-(2**63), -1, 0, 2**63 - 1), (5, 2**47, 2**47 + 1, 2**60)]
)
def test_seq_breaks_ties_across_full_int64_range(spark, seqs):
    rows = [
        (seq, "AAA", price, 1.0, "buy", T0)
        for seq, price in zip(seqs, (2.0, 4.0, 1.0, 3.0))
    ]
    bar = bars.trade_bars(make_df(spark, TRADE_SCHEMA, reversed(rows))).first()
    assert (bar["open_price"], bar["close_price"]) == (2.0, 3.0)


@pytest.mark.parametrize(
    "size", [timedelta(milliseconds=1), ONE_MINUTE, timedelta(days=400)]
)
def test_open_and_close_match_sort_order_for_any_seq_values(spark, size):
    rng = random.Random(0)
    boundary_seqs = [
        sign * 2**bits + step
        for bits in (28, 47)
        for sign in (-1, 1)
        for step in (-1, 0)
    ]
    seqs = [-(2**63), 0, 1, 2**63 - 1, None, *boundary_seqs]
    timestamps = [-1, 0, 1, 59_998, 59_999]
    rows = [
        (seq, f"S{symbol}", rng.random(), 1.0, "buy", rng.choice(timestamps))
        for symbol in range(300)
        for seq in rng.sample(seqs, rng.randint(1, 6))
    ]
    trades = make_df(spark, TRADE_SCHEMA, rows)
    sort_key = F.struct("ts", "seq")
    grouped = bars.with_tumbling_window(trades, size).groupBy("window_start", "symbol")
    assert_same_rows(
        bars.trade_bars(trades, size).select(
            "window_start", "symbol", "open_price", "close_price"
        ),
        grouped.agg(F.min_by("price", sort_key), F.max_by("price", sort_key)),
    )


def test_trade_bars_with_custom_window_size(spark):
    bars_5min = bars.trade_bars(
        make_df(spark, TRADE_SCHEMA, TRADES), timedelta(minutes=5)
    )
    assert to_tuples(
        bars_5min.where("symbol = 'AAA'").select("window_start", "close_price")
    ) == [(minute(0), 110.0)]


def test_book_bars_with_feed_and_legacy_side_labels(spark):
    levels = flatten_depth(make_df(spark, FRAME_SCHEMA, DEPTH_FRAME_ROWS))
    assert_same_rows(
        bars.book_bars(levels),
        [
            (minute(0), "AAA", 10.0, 6.0, 16.0, 0.25, 99.5625),
            (minute(1), "AAA", 0.0, 2.0, 2.0, -1.0, 103.0),
        ],
    )
    assert_same_rows(
        bars.book_bars(levels, bid_label="buy", ask_label="sell"),
        [
            (minute(0), "AAA", 0.0, 0.0, 16.0, 0.0, 99.5625),
            (minute(1), "AAA", 0.0, 0.0, 2.0, 0.0, 103.0),
        ],
    )


def test_event_time_rounds_down_before_epoch_and_across_dst_transition(spark):
    # DST starts in the session time zone at 15:30 UTC on 5 October 2024.
    events = make_df(spark, "ts long", [(-1,), (1_728_142_200_999,)])
    dst_start = datetime(2024, 10, 5, 15, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    assert to_tuples(
        bars.with_tumbling_window(bars.with_event_time(events)).drop("ts")
    ) == [
        (
            before_epoch.replace(second=59),
            date(1969, 12, 31),
            before_epoch,
            datetime(1970, 1, 1),
        ),
        (dst_start, dst_start.date(), dst_start, dst_start + timedelta(minutes=1)),
    ]


def test_trade_ranks_identify_open_and_close(spark, odd_dir):
    trades = Dataset(spark, odd_dir).read("trade_events")
    grouped = bars.rank_trades(trades).groupBy("window_start", "symbol")
    from_ranks = grouped.agg(F.min_by("price", "rn_asc"), F.min_by("price", "rn_desc"))
    from_bars = bars.trade_bars(trades).select(
        "window_start", "symbol", "open_price", "close_price"
    )
    assert_same_rows(from_ranks, from_bars)


def test_bar_invariants_hold_regardless_of_partitioning(spark, sample_dir):
    trades = Dataset(spark, sample_dir).read("trade_events").where("qty > 0")
    result = bars.trade_bars(trades.where("side IN ('buy', 'sell')"))
    pdf = to_pandas(result)
    for price in (pdf.open_price, pdf.close_price):
        assert price.between(pdf.low_price, pdf.high_price).all()
    assert pdf.vwap.between(
        pdf.low_price * (1 - 1e-12), pdf.high_price * (1 + 1e-12)
    ).all()
    assert (
        ((pdf.buy_qty + pdf.sell_qty) / pdf.total_qty)
        .between(1 - 1e-12, 1 + 1e-12)
        .all()
    )
    assert_same_rows(bars.trade_bars(trades.repartition(7)), bars.trade_bars(trades))


@pytest.mark.parametrize("query", [trade_bars_1min, book_bars_1min])
def test_bars_use_partial_aggregation_and_a_single_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "Python" not in plan and "Sort" not in plan
    assert "PushedFilters: [IsNotNull(" in plan

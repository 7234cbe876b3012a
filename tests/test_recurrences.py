"""Test queries that carry state across the full history against sequential reference implementations."""

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest

from barwright.operators import indicators
from barwright.operators import range_bars as range_bars_module
from barwright.operators.range_bars import build_range_bars
from barwright.plans import inputs_sql, signals, trades
from barwright.schemas import TRADE_SCHEMA, TRADE_BAR_SCHEMA
from tests.support import (
    T0,
    assert_same_rows,
    make_df,
    lookup,
    minute,
    physical_plan,
    to_pandas,
)


def load_bars_by_symbol(data_dir: str, bars_sql: str):
    return lookup(data_dir, f"FROM {bars_sql} ORDER BY window_start").groupby("symbol")


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame, slack=0.0) -> None:
    key_cols = ["symbol", "window_start"]
    actual, expected = (
        pdf.set_index(key_cols).sort_index() for pdf in (actual, expected)
    )
    assert actual.index.equals(expected.index)
    for column in actual:
        is_close = np.isclose(
            actual[column], expected[column], 1e-9, slack * expected.close_price, True
        )
        assert is_close.all(), column


def with_macd(
    bars: pd.DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> pd.DataFrame:
    def ema(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, adjust=False).mean()

    emas = {f"ema_{span}": ema(bars.close_price, span) for span in (fast, slow)}
    macd = emas[f"ema_{fast}"] - emas[f"ema_{slow}"]
    return bars.assign(**emas, macd=macd, signal=ema(macd, signal))


def with_rsi_atr(bars: pd.DataFrame) -> pd.DataFrame:
    prev_close = bars.close_price.shift()
    high = bars.high_price
    low = bars.low_price
    change = bars.close_price - prev_close
    true_range = np.maximum.reduce(
        [high - low, abs(high - prev_close), abs(low - prev_close)]
    )
    values = np.column_stack(
        [change.clip(lower=0), (-change).clip(lower=0), true_range]
    )
    smoothed = np.full(values.shape, np.nan)
    smoothed[14:15] = values[1:15].sum(axis=0) / 14
    for i in range(15, len(values)):
        smoothed[i] = (13 * smoothed[i - 1] + values[i]) / 14
    rsi = [
        50.0 if gain == loss == 0 else 100 * gain / (gain + loss)
        for gain, loss, _ in smoothed
    ]
    return bars.assign(rsi=rsi, atr=smoothed[:, 2])


def test_ema_and_macd(spark, data_dir):
    expected = pd.concat(
        with_macd(bars) for _, bars in load_bars_by_symbol(data_dir, inputs_sql.CLOSES)
    )
    actual = to_pandas(signals.ema_macd(spark, data_dir))
    assert_close(actual, expected, slack=1e-12)
    first_rows = actual.sort_values("window_start").groupby("symbol").head(1)
    assert (first_rows[["macd", "signal"]] == 0).all(axis=None)


def test_rsi_and_atr(spark, data_dir):
    expected = pd.concat(
        with_rsi_atr(bars)
        for _, bars in load_bars_by_symbol(data_dir, inputs_sql.VALID_BARS)
    )
    assert_close(to_pandas(signals.smoothed_rsi_atr(spark, data_dir)), expected)


def test_state_propagates_across_many_slices(spark):
    """Use 30 volatile bars, then two days of constant prices, then one bar per day."""
    rng = random.Random(0)
    closes = [100 + rng.random() for _ in range(30)] + [100.0] * 2_900
    times = [*range(len(closes)), *range(3_000, 60_000, 1_440)]
    closes += [100 + rng.random() for _ in times[len(closes) :]]
    rows = [
        (minute(t), "A", c, c, c, c, 1.0, c, 1.0, 0.0) for t, c in zip(times, closes)
    ]
    bars_df = make_df(spark, TRADE_BAR_SCHEMA, rows)
    bars_pdf = pd.DataFrame(rows, columns=TRADE_BAR_SCHEMA.names)
    bars_pdf["window_start"] = bars_pdf.window_start.astype("datetime64[us]")
    assert_close(to_pandas(indicators.compute_rsi_atr(bars_df)), with_rsi_atr(bars_pdf))
    actual = to_pandas(indicators.compute_ema_macd(bars_df, fast=2, slow=400, signal=5))
    assert_close(actual, with_macd(bars_pdf, 2, 400, 5), slack=1e-12)


@pytest.mark.parametrize("query", [signals.ema_macd, signals.smoothed_rsi_atr])
def test_smoothing_plan_aggregates_slices_once(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1


def reference_range_bars(trades_pdf: pd.DataFrame, factor: float) -> Iterator[tuple]:
    for symbol, group in trades_pdf.sort_values(["ts", "seq"]).groupby("symbol"):
        bars = [[]]
        for trade in group.itertuples():
            bars[-1].append(trade)
            if max(t.price for t in bars[-1]) > min(t.price for t in bars[-1]) * factor:
                bars.append([])
        for bar_number, bar in enumerate(filter(None, bars), 1):
            prices = [trade.price for trade in bar]
            times_and_ohlc = (
                bar[0].ts,
                bar[-1].ts,
                prices[0],
                max(prices),
                min(prices),
                prices[-1],
            )
            yield symbol, bar_number, bar_number < len(bars), len(
                bar
            ), *times_and_ohlc, sum(t.qty for t in bar)


def test_range_bars(spark, data_dir):
    expected = reference_range_bars(
        lookup(data_dir, f"FROM {inputs_sql.POSITIVE_TRADES}"), 1.002
    )
    assert_same_rows(trades.range_bars(spark, data_dir), expected)


@pytest.mark.parametrize("factor", [1.0, 1.01, 1.2])
def test_path_dependent_range_bars_across_slices(
    spark, small_slices, monkeypatch, factor
):
    monkeypatch.setattr(range_bars_module, "_SLICES_PER_STRETCH", 4)
    rng = random.Random(0)
    price_paths = {
        "WALK": 100
        * np.exp(np.cumsum([rng.choice([-0.004, 0, 0.004]) for _ in range(500)])),
        "TREND": 100 * 1.0013 ** np.arange(400),
    }
    rows = [
        (seq, symbol, float(price), 1.0, None, T0 + seq // 200)
        for symbol, prices in price_paths.items()
        for seq, price in enumerate(prices)
    ]
    expected = reference_range_bars(
        pd.DataFrame(rows, columns=TRADE_SCHEMA.names), factor
    )
    assert_same_rows(
        build_range_bars(make_df(spark, TRADE_SCHEMA, rows), factor), expected
    )

"""Backtests of trading strategies over the stored bars, including fees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.numbers import all_positive
from barwright.operators.history import to_calendar_series, with_minute
from barwright.operators.series import Series
from barwright.operators.sliding import with_lookback_columns
from barwright.session import materialize

DEFAULT_LOOKBACKS = (15, 60, 240)
DEFAULT_FEE_RATE = 0.001

_MINUTES_PER_SLICE = 32 * clock.MINUTES_PER_DAY


def backtest_breakout(
    trade_bars: DataFrame,
    lookbacks: Sequence[int] = DEFAULT_LOOKBACKS,
    fee_rate: float = DEFAULT_FEE_RATE,
) -> DataFrame:
    """Return the round trips of a long-only breakout strategy, per symbol and lookback.

    The strategy starts in cash. A close above all of the previous `lookback` closes buys with all
    capital at the next bar's open, and a close below all of them sells. Any open position is
    liquidated at the last close and flagged as `forced`. Each side pays `fee_rate`, and `equity`
    is the cumulative product of `growth`.

    The position depends only on the latest signal, so no sequential simulation is needed.
    """
    if not lookbacks or min(lookbacks) < 1 or not 0 <= fee_rate < 1:
        raise ValueError("lookbacks must be positive, and the fee a share below 1")
    orders = materialize(_generate_orders(trade_bars, sorted(set(lookbacks))))
    latest_order = folds.greatest(F.struct("minute", "forced", "buys"))
    orders = _to_ordered_series(orders).running(before={"latest": latest_order}).rows
    is_long = F.coalesce("latest.buys", F.lit(False))
    fills = materialize(orders.filter(F.col("buys") != is_long).drop("latest"))

    is_buy = F.col("buys")
    price = F.col("price")
    fee_factor = 1 - fee_rate
    running_aggregates = {
        "fills": folds.count(),
        "equity": folds.product(
            F.when(is_buy, fee_factor / price).otherwise(fee_factor * price)
        ),
    }
    entry_fill = folds.greatest(F.struct("minute", "price"))
    exits = (
        _to_ordered_series(fills)
        .running(running_aggregates, before={"entry": entry_fill})
        .rows.filter(~is_buy)
    )
    return exits.select(
        "symbol",
        "lookback",
        (F.col("fills") / 2).cast("int").alias("trip"),
        clock.epoch_minute_to_timestamp("entry.minute").alias("entry_time"),
        F.col("entry.price").alias("entry_price"),
        clock.epoch_minute_to_timestamp("minute").alias("exit_time"),
        price.alias("exit_price"),
        "forced",
        (fee_factor * fee_factor * price / F.col("entry.price")).alias("growth"),
        "equity",
    )


def _generate_orders(trade_bars: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Generate an order at the open after each signal, plus a sell at each symbol's last close."""
    bars = with_minute(trade_bars.filter(all_positive("open_price", "close_price")))
    series = to_calendar_series(
        bars.select("symbol", "minute", "open_price", "close_price")
    )
    bars = series.running(
        {"position": folds.count()}, overall={"bars": folds.count()}
    ).rows

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        previous_close = F.lag("close_price").over(window)

        def build_signal(lookback: int) -> Column:
            lookback_window = window.rowsBetween(-lookback - 1, -2)
            is_above_high = previous_close > F.max("close_price").over(lookback_window)
            is_below_low = previous_close < F.min("close_price").over(lookback_window)
            return F.when(
                (F.col("position") > lookback + 1) & (is_above_high | is_below_low),
                is_above_high,
            )

        return {f"buys_{lookback}": build_signal(lookback) for lookback in lookbacks}

    def build_order(lookback: int, forced: bool) -> Column:
        liquidation_signal = F.when(F.col("position") == F.col("bars"), False)
        return F.struct(
            F.lit(lookback).alias("lookback"),
            F.lit(forced).alias("forced"),
            (liquidation_signal if forced else F.col(f"buys_{lookback}")).alias("buys"),
            F.col("close_price" if forced else "open_price").alias("price"),
        )

    candidate_orders = F.array(
        *[build_order(n, forced) for n in lookbacks for forced in (False, True)]
    )
    signals_df = with_lookback_columns(
        bars, ["symbol"], "position", max(lookbacks) + 1, build_signal_columns
    )
    return signals_df.select("symbol", "minute", F.inline(candidate_orders)).dropna(
        subset="buys"
    )


def _to_ordered_series(orders: DataFrame) -> Series:
    slice_id = clock.floor_div("minute", _MINUTES_PER_SLICE)
    return Series.cut(orders, ["symbol", "lookback"], ["minute", "forced"], slice_id)

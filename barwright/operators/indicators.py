"""Technical indicators over each symbol's stored minute bars, computed without look-ahead."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.numbers import all_positive
from barwright.operators.history import (
    to_calendar_series,
    filter_valid_bars,
    with_minute,
)
from barwright.operators.returns import closes
from barwright.operators.series import Series, max_slice_rows_for_decay
from barwright.operators.sliding import with_lookback_columns, with_rolling_aggregates
from barwright.schemas import PRICE_COLUMNS


def bollinger_bands(
    trade_bars: DataFrame, length: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute the SMA of the last `length` closes, with bands `num_stddev` standard deviations away."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        has_full_window = F.col("position") >= length
        return {
            "sma": F.when(has_full_window, F.avg("close_price").over(frame)),
            "deviation": F.stddev_pop("close_price").over(frame),
        }

    numbered_bars = to_calendar_series(closes(trade_bars)).numbered("position").rows
    sma = F.col("sma")
    band_offset = num_stddev * F.col("deviation")
    return with_lookback_columns(
        numbered_bars, ["symbol"], "position", length - 1, build_rolling_stats
    ).select(
        "symbol",
        "window_start",
        "close_price",
        sma,
        (sma + band_offset).alias("upper_band"),
        (sma - band_offset).alias("lower_band"),
    )


def rolling_day_ticker(trade_bars: DataFrame) -> DataFrame:
    """Compute the open, high, low and volume of the trailing 24 hours, including the current bar."""
    aggregates = {
        "bars": folds.count(),
        "oldest": folds.least(F.struct("minute", "open_price")),
        "high_24h": folds.greatest("high_price"),
        "low_24h": folds.least("low_price"),
        "qty_24h": folds.total("total_qty"),
    }
    bars = with_minute(filter_valid_bars(trade_bars))
    open_24h = F.col("oldest.open_price")
    return with_rolling_aggregates(
        bars, ["symbol"], "minute", clock.MINUTES_PER_DAY, aggregates
    ).select(
        "symbol",
        "window_start",
        "close_price",
        "bars",
        open_24h.alias("open_24h"),
        "high_24h",
        "low_24h",
        "qty_24h",
        (F.col("close_price") / open_24h).alias("price_ratio"),
    )


def volume_spikes(
    trade_bars: DataFrame,
    lookback_minutes: int = 60,
    min_bars: int = 30,
    multiplier: float = 5.0,
) -> DataFrame:
    """Find bars whose volume exceeds `multiplier` times the lower median of the prior `lookback_minutes`."""
    bars = with_minute(trade_bars.filter(all_positive("total_qty")))
    bars_with_lookback = with_lookback_columns(
        bars,
        ["symbol"],
        "minute",
        lookback_minutes,
        lambda window: {
            "usual": F.collect_list("total_qty").over(
                window.rangeBetween(-lookback_minutes, -1)
            )
        },
    )
    qty = F.col("total_qty")
    bar_count = F.size("usual")
    # Prefilter against the minimum volume, which rules out most bars without sorting for the median.
    candidates = bars_with_lookback.filter(
        (bar_count >= min_bars) & (qty > multiplier * F.array_min("usual"))
    )
    median = F.get(F.sort_array("usual"), clock.floor_div(bar_count - 1, 2).cast("int"))
    spikes = candidates.select(
        "symbol",
        "window_start",
        qty,
        bar_count.cast("long").alias("reference_bars"),
        median.alias("median_qty"),
    ).filter(qty > multiplier * F.col("median_qty"))
    return spikes.withColumn("multiple", qty / F.col("median_qty"))


def _to_smoothing_series(bars: DataFrame, fastest_decay: float) -> Series:
    if not 0 < fastest_decay < 1:
        raise ValueError("a smoothing length must be at least 2")
    return to_calendar_series(
        bars, min(clock.MINUTES_PER_DAY, max_slice_rows_for_decay(fastest_decay))
    )


def compute_ema_macd(
    trade_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    The EMAs are seeded with the symbol's first close and ignore time gaps.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three lengths must differ")
    alphas = {length: 2 / (length + 1) for length in (fast, slow, signal)}
    close = F.col("close_price")
    terms = {
        f"ema_{length}": (
            F.when(F.col("position") == 1, close).otherwise(alpha * close),
            1 - alpha,
        )
        for length, alpha in alphas.items()
    }
    series = _to_smoothing_series(closes(trade_bars), 1 - max(alphas.values()))
    smoothed_bars = series.decayed(terms, inputs=["close_price"], settled=1).rows

    def ema(length: int) -> Column:
        return F.when(F.col("position") == 1, close).otherwise(F.col(f"ema_{length}"))

    def ema_of_ema(length: int) -> Column:
        # By partial fractions, an EMA of an EMA is a linear combination of the two single EMAs.
        # This avoids a second pass over the history.
        weight = (
            alphas[length] * (1 - alphas[signal]) / (alphas[signal] - alphas[length])
        )
        return ema(length) + weight * (ema(length) - ema(signal))

    return smoothed_bars.select(
        "symbol",
        "window_start",
        ema(fast).alias(f"ema_{fast}"),
        ema(slow).alias(f"ema_{slow}"),
        (ema(fast) - ema(slow)).alias("macd"),
        (ema_of_ema(fast) - ema_of_ema(slow)).alias("signal"),
    )


def compute_rsi_atr(trade_bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and ATR. Both are null until `length` price changes are available."""
    decay = 1 - 1 / length
    _, high, low, close = map(F.col, PRICE_COLUMNS)
    prev_close = F.col("close_before")
    num_changes = F.col("position") - 1

    def build_wilder_term(value: Column) -> tuple[Column, float]:
        # Scale up the warm-up values to cancel the decay they accrue before the seed (their simple
        # mean) is needed, so one recurrence covers both the seed and all later values.
        warmup_scale = F.pow(decay, F.least(num_changes - length, F.lit(0)))
        return (
            F.when(num_changes > 0, value * warmup_scale / length).otherwise(0.0),
            decay,
        )

    bars = with_minute(filter_valid_bars(trade_bars)).select(
        "symbol", "minute", *PRICE_COLUMNS[1:]
    )
    terms = {
        "gain": build_wilder_term(F.greatest(close - prev_close, F.lit(0.0))),
        "loss": build_wilder_term(F.greatest(prev_close - close, F.lit(0.0))),
        "atr": build_wilder_term(
            F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
        ),
    }
    series = _to_smoothing_series(bars, decay)
    lag_cols = {"close_before": "close_price"}
    smoothed_bars = series.decayed(
        terms, previous=lag_cols, inputs=PRICE_COLUMNS[1:], settled=length
    ).rows
    rsi = F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss"))
    is_warmed_up = num_changes >= length
    return smoothed_bars.select(
        "symbol",
        clock.epoch_minute_to_timestamp("minute").alias("window_start"),
        F.when(is_warmed_up, F.coalesce(rsi, F.lit(50.0))).alias("rsi"),
        F.when(is_warmed_up, F.col("atr")).alias("atr"),
    )

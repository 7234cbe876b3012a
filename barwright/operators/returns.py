"""Return, risk and trading pattern analytics computed from the stored minute bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.numbers import all_finite, all_positive
from barwright.operators.book import BASIS_POINTS
from barwright.operators.history import to_calendar_series, epoch_day, with_minute
from barwright.operators.ranking import top_n_per_group
from barwright.operators.sliding import with_lookback_columns
from barwright.operators.summaries import SymbolSummary


def _hour() -> Column:
    return clock.floor_to_multiple("minute", 60).alias("hour")


def closes(trade_bars: DataFrame) -> DataFrame:
    """Return `symbol`, `window_start`, `close_price` and `minute` of bars with a positive close."""
    valid_bars = trade_bars.filter(all_positive("close_price"))
    return with_minute(valid_bars.select("symbol", "window_start", "close_price"))


def compute_minute_returns(trade_bars: DataFrame) -> DataFrame:
    """Return the `closes` with a close one minute earlier, adding `close_before` and `log_return`."""

    def build_previous_close(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = F.lag("minute").over(window) == F.col("minute") - 1
        return {
            "close_before": F.when(is_consecutive, F.lag("close_price").over(window))
        }

    lagged_df = with_lookback_columns(
        closes(trade_bars), ["symbol"], "minute", 1, build_previous_close
    )
    return lagged_df.filter(F.col("close_before").isNotNull()).withColumn(
        "log_return", F.log(F.col("close_price") / F.col("close_before"))
    )


def compute_next_minute_moves(trade_bars: DataFrame) -> DataFrame:
    """Compute the next close's `next_return` and `direction` (-1, 0 or 1) per symbol and minute."""
    return compute_minute_returns(trade_bars).select(
        "symbol",
        (F.col("minute") - 1).alias("minute"),
        F.col("log_return").alias("next_return"),
        F.signum(F.col("close_price") - F.col("close_before")).alias("direction"),
    )


def realized_volatility(trade_bars: DataFrame) -> DataFrame:
    """Compute realized and downside volatility (root sum of squared returns) per symbol and hour."""
    log_return = F.col("log_return")
    hourly_df = (
        compute_minute_returns(trade_bars)
        .groupBy("symbol", _hour())
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.sqrt(
                F.sum(F.when(log_return < 0, log_return * log_return).otherwise(0.0))
            ).alias("downside_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )
    return hourly_df.select(
        "symbol",
        clock.epoch_minute_to_timestamp("hour").alias("hour_start"),
        *hourly_df.columns[2:],
    )


def max_drawdown(trade_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    bars = closes(trade_bars).drop("window_start")
    # Negate the minute so that ties on the close resolve to the earliest bar.
    peak = folds.greatest(
        F.struct("close_price", (-F.col("minute")).alias("countdown"))
    )
    drawdown = F.struct(
        (F.col("close_price") / F.col("peak.close_price")).alias("ratio"),
        F.col("minute").alias("trough_minute"),
        F.col("close_price").alias("trough_price"),
        F.col("peak.close_price").alias("peak_price"),
        (-F.col("peak.countdown")).alias("peak_minute"),
    )
    peaks = to_calendar_series(bars).running({"peak": peak}).rows
    troughs = (
        peaks.groupBy("symbol")
        .agg(F.min(drawdown).alias("fall"))
        .select("symbol", "fall.*")
    )

    is_after_trough = F.col("minute") > F.col("trough_minute")
    recovery_minute = F.when(
        is_after_trough & (F.col("close_price") >= F.col("peak_price")), F.col("minute")
    )
    bars_with_trough = SymbolSummary(troughs).add_to(bars, epoch_day())
    drawdowns = bars_with_trough.groupBy(*troughs.columns).agg(
        F.min(recovery_minute).alias("back")
    )
    detail_cols = {
        "peak_price": F.col("peak_price"),
        "trough_price": F.col("trough_price"),
        "peak_time": clock.epoch_minute_to_timestamp("peak_minute"),
        "trough_time": clock.epoch_minute_to_timestamp("trough_minute"),
        "recovery_time": clock.epoch_minute_to_timestamp("back"),
    }
    ratio = F.col("ratio")
    return drawdowns.select(
        "symbol",
        (1 - ratio).alias("drawdown"),
        *[F.when(ratio < 1, value).alias(name) for name, value in detail_cols.items()],
    )


def find_top_movers(trade_bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's `top_n` gainers and losers, measured from first open to last close."""
    ratio = F.col("price_ratio")
    hourly_moves = (
        with_minute(trade_bars.filter(all_positive("open_price", "close_price")))
        .groupBy(_hour(), "symbol")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", "minute").alias("open_price"),
            F.max_by("close_price", "minute").alias("close_price"),
        )
        .withColumn("price_ratio", F.col("close_price") / F.col("open_price"))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy("hour", "direction").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return top_n_per_group(hourly_moves, rank_window, top_n).select(
        clock.epoch_minute_to_timestamp("hour").alias("hour_start"),
        "direction",
        "rank",
        "symbol",
        "bars",
        "open_price",
        "close_price",
        ratio,
    )


def compute_intraday_volume_curve(trade_bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean volume per UTC hour of day and its share of daily volume."""
    hour_of_day = (
        F.pmod(clock.floor_div("hour", 60), F.lit(24)).cast("int").alias("hour_of_day")
    )
    curve_df = (
        with_minute(trade_bars.filter(all_positive("total_qty")))
        .groupBy("symbol", _hour())
        .agg(F.count("*").alias("bars"), F.sum("total_qty").alias("qty"))
        .groupBy("symbol", hour_of_day)
        .agg(
            F.count("*").alias("days"),
            F.sum("bars").alias("bars"),
            F.avg("qty").alias("mean_qty"),
        )
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("hour_of_day")
    full_day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_qty = F.sum("mean_qty").over(full_day_window)
    return curve_df.withColumns(
        {
            "share": F.col("mean_qty") / day_qty,
            "cum_share": F.sum("mean_qty").over(cumulative_window) / day_qty,
        }
    )


def compute_imbalance_buckets(book_bars: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """Aggregate next-minute price moves by 0.1-wide book imbalance bucket, across all symbols."""
    two_sided_bars = book_bars.filter(
        F.col("imbalance").between(-1, 1)
        & all_positive("bid_liquidity", "ask_liquidity")
    )
    bucket = (
        F.least(F.floor(F.col("imbalance") * 10), F.lit(9)).cast("int").alias("bucket")
    )
    return (
        with_minute(two_sided_bars)
        .join(compute_next_minute_moves(trade_bars), ["symbol", "minute"])
        .groupBy(bucket)
        .agg(
            F.count("*").alias("bars"),
            F.count_distinct("symbol").alias("symbols"),
            F.count_if(F.col("direction") > 0).alias("ups"),
            F.count_if(F.col("direction") < 0).alias("downs"),
            (BASIS_POINTS * F.avg("next_return")).alias("mean_return_bps"),
        )
    )


def estimate_price_impact(trade_bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Fit a per-symbol OLS regression of bar return, in basis points, on order flow imbalance."""
    is_valid = all_positive("open_price", "close_price", "total_qty") & all_finite(
        "buy_qty", "sell_qty"
    )
    observations = trade_bars.filter(is_valid).select(
        "symbol",
        ((F.col("buy_qty") - F.col("sell_qty")) / F.col("total_qty")).alias("x"),
        (BASIS_POINTS * F.log(F.col("close_price") / F.col("open_price"))).alias("y"),
    )
    moments = observations.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        *[F.avg(axis).alias(f"mean_{axis}") for axis in "xy"],
        *[F.var_pop(axis).alias(f"var_{axis}") for axis in "xy"],
        *[(F.min(axis) < F.max(axis)).alias(f"{axis}_varies") for axis in "xy"],
        F.covar_pop("x", "y").alias("covariance"),
    )
    slope = F.try_divide("covariance", "var_x")
    explained_variance = slope * F.col("covariance")
    residual_variance = F.greatest(F.col("var_y") - explained_variance, F.lit(0.0))
    slope_variance = F.try_divide(
        residual_variance, (F.col("bars") - 2) * F.col("var_x")
    )
    return moments.filter((F.col("bars") >= min_bars) & F.col("x_varies")).select(
        "symbol",
        "bars",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(F.col("y_varies"), F.try_divide(explained_variance, "var_y")).alias(
            "r_squared"
        ),
        F.sqrt(slope_variance).alias("slope_error"),
    )

"""Trade-level analytics: activity bars, cumulative session totals and order sizes.

All functions use only trades with a positive price and quantity, ordered by `ts` and then `seq`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.numbers import cents, qty_for_labels, turnover
from barwright.operators.ranking import top_n_per_group
from barwright.operators.series import Series
from barwright.operators.validation import filter_positive_events
from barwright.schemas import BUY, SELL
from barwright.session import materialize

# Quantile estimates are within 1 / QUANTILE_ACCURACY of the requested rank.
QUANTILE_ACCURACY = 5_000


def _session_date() -> Column:
    return clock.millis_to_date("ts").alias("session_date")


def _to_ordered_series(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> Series:
    return Series.balanced(
        trades, keys, ["ts", "seq"], by=clock.floor_div("ts", clock.MINUTE)
    )


def _aggregate_by_bar_number(
    trades: DataFrame, bar_no: Column, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate one bar per symbol and `bar_no`. Trades need a time-ordered `position` column."""
    return trades.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.count("*").alias("trades"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("price", "position").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "position").alias("close_price"),
        F.sum("qty").alias("total_qty"),
        F.try_divide(F.sum(turnover()), F.sum("qty")).alias("vwap"),
        *extra_aggregates,
    )


def tick_bars(trades: DataFrame, bar_size: int = 100) -> DataFrame:
    """Build bars of `bar_size` consecutive trades; a symbol's last bar may have fewer."""
    numbered_df = (
        _to_ordered_series(filter_positive_events(trades)).numbered("position").rows
    )
    return _aggregate_by_bar_number(
        numbered_df, clock.floor_div(F.col("position") - 1, bar_size) + 1
    )


def turnover_bars(trades: DataFrame, bar_cents: int = 2_000_000) -> DataFrame:
    """Build bars that start each time cumulative turnover reaches a multiple of `bar_cents`.

    Trades are never split across bars, so a large trade can leave gaps in the bar numbers.
    """
    running_aggregates = {"position": folds.count(), "traded": folds.total(cents())}
    cumulative_df = (
        _to_ordered_series(filter_positive_events(trades))
        .running(running_aggregates)
        .rows
    )
    bar_no = clock.floor_div(F.col("traded") - cents(), bar_cents) + 1
    return _aggregate_by_bar_number(
        cumulative_df, bar_no, F.sum(cents()).alias("cents")
    )


def session_vwap(trades: DataFrame) -> DataFrame:
    """Return each trade with its symbol's cumulative volume, VWAP and range since UTC midnight."""
    session_trades = filter_positive_events(trades).select("*", _session_date())
    running_aggregates = {
        "cum_qty": folds.total("qty"),
        "cum_buy_qty": folds.total(qty_for_labels("side", BUY)),
        "cum_sell_qty": folds.total(qty_for_labels("side", SELL)),
        "cum_turnover": folds.total(turnover()),
        "session_high": folds.greatest("price"),
        "session_low": folds.least("price"),
    }
    return (
        _to_ordered_series(session_trades, ["symbol", "session_date"])
        .running(running_aggregates)
        .rows.select(
            "seq",
            "symbol",
            "session_date",
            "ts",
            "cum_qty",
            "cum_buy_qty",
            "cum_sell_qty",
            (F.col("cum_turnover") / F.col("cum_qty")).alias("session_vwap"),
            "session_high",
            "session_low",
        )
    )


def volume_profile(trades: DataFrame) -> DataFrame:
    """Compute volume per symbol, day and exact price, with its share and cumulative share."""
    volume_by_price = (
        filter_positive_events(trades)
        .groupBy("symbol", _session_date(), "price")
        .agg(
            F.count("*").alias("trades"),
            F.sum("qty").alias("total_qty"),
            F.sum(qty_for_labels("side", BUY)).alias("buy_qty"),
            F.sum(qty_for_labels("side", SELL)).alias("sell_qty"),
        )
    )
    log_price_bucket = F.floor(F.log("price") * 1_000)
    volume = folds.total("total_qty")
    profile = Series.balanced(
        materialize(volume_by_price),
        ["symbol", "session_date"],
        ["price"],
        by=log_price_bucket,
    ).running({"at_or_below": volume}, overall={"day_qty": volume})
    return profile.rows.select(
        *volume_by_price.columns,
        (F.col("total_qty") / F.col("day_qty")).alias("share"),
        (F.col("at_or_below") / F.col("day_qty")).alias("cum_share"),
    )


def largest_taker_orders(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` taker orders by value per symbol and day.

    A symbol's fills with the same millisecond timestamp and side are treated as one order.
    """
    order_aggregates = {
        "cents": folds.total(cents()),
        "fills": folds.count(),
        "total_qty": folds.total("qty"),
        "turnover": folds.total(turnover()),
    }
    orders = (
        filter_positive_events(trades)
        .filter(F.col("side").isin(BUY, SELL))
        .groupBy("symbol", "ts", "side", "price")
        .agg(*folds.build_row_aggregates(order_aggregates))
        .groupBy("symbol", "ts", "side")
        .agg(
            *folds.build_merge_aggregates(order_aggregates),
            F.count("*").alias("price_levels"),
        )
        .select("*", _session_date())
    )
    rank_window = Window.partitionBy("symbol", "session_date").orderBy(
        F.desc("cents"), "ts", "side"
    )
    return top_n_per_group(orders, rank_window, top_n).select(
        "symbol",
        "session_date",
        "rank",
        "ts",
        "side",
        "cents",
        "fills",
        "price_levels",
        "total_qty",
        (F.col("turnover") / F.col("total_qty")).alias("vwap"),
    )


def compute_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of trade value per symbol and day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    size_stats = (
        filter_positive_events(trades)
        .groupBy("symbol", _session_date())
        .agg(
            F.count("*").alias("trades"),
            F.max(turnover()).alias("max_size"),
            F.percentile_approx(
                turnover(), list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    return size_stats.withColumns(
        {name: F.col("at")[i] for i, name in enumerate(quantiles)}
    ).drop("at")


def find_frequent_trade_sizes(
    trades: DataFrame, one_in: int = 50, min_trades: int = 100
) -> DataFrame:
    """Return quantities that make up at least `1 / one_in` of a symbol's trades, by exact count."""
    qty_counts = (
        filter_positive_events(trades)
        .groupBy("symbol", "qty")
        .agg(F.count("*").alias("est_trades"))
    )
    symbol_totals = qty_counts.groupBy("symbol").agg(
        F.sum("est_trades").alias("symbol_trades")
    )
    # At most `one_in` quantities can reach that share, so prune the rest before the join.
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("est_trades"))
    return (
        top_n_per_group(qty_counts, rank_window, one_in)
        .join(symbol_totals.filter(F.col("symbol_trades") >= min_trades), "symbol")
        .filter(F.col("est_trades") * one_in >= F.col("symbol_trades"))
        .select("symbol", "qty", "symbol_trades", "est_trades")
    )

"""Aggregate trades and order book levels into time bars, in batch or streaming mode."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.folds import MergeableAggregate
from barwright.functions.numbers import qty_for_labels, turnover
from barwright.functions.ordering import PackedSortKey
from barwright.operators.series import Series
from barwright.operators.validation import filter_finite_events, filter_positive_events
from barwright.schemas import (
    ASK,
    BID,
    BOOK_BAR_SCHEMA,
    BUY,
    SELL,
    TRADE_BAR_SCHEMA,
    TRADE_MARK_SCHEMA,
)

ONE_MINUTE = timedelta(minutes=1)
WATERMARK_DELAY = timedelta(seconds=5)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_timestamp` (`ts` floored to the second) and `event_date`."""
    return events.withColumns(
        {
            "event_timestamp": clock.millis_to_timestamp(
                clock.floor_to_multiple("ts", clock.SECOND)
            ),
            "event_date": clock.millis_to_date("ts"),
        }
    )


def with_tumbling_window(events: DataFrame, size: timedelta = ONE_MINUTE) -> DataFrame:
    """Add each row's epoch-aligned `window_start` (inclusive) and `window_end` (exclusive)."""
    size_ms = clock.duration_to_millis(size)
    start = clock.floor_to_multiple("ts", size_ms)
    return events.withColumns(
        {
            "window_start": clock.millis_to_timestamp(start),
            "window_end": clock.millis_to_timestamp(start + size_ms),
        }
    )


def aggregate_by_window(
    events: DataFrame,
    aggregates: Sequence[Column],
    size: timedelta = ONE_MINUTE,
    *,
    slide: timedelta | None = None,
    watermark: timedelta | None = None,
) -> DataFrame:
    """Aggregate events by symbol and window, with the window `start` in epoch milliseconds.

    For streams, `watermark` is the allowed lateness relative to the latest event time. Windows
    that end before the watermark are evicted from state, and late rows for them are dropped.
    """
    if slide is None and watermark is None:
        start = clock.floor_to_multiple("ts", clock.duration_to_millis(size)).alias(
            "start"
        )
        return events.groupBy(start, "symbol").agg(*aggregates)

    def format_interval(duration: timedelta) -> str:
        return f"{clock.duration_to_millis(duration)} milliseconds"

    timestamped = events.withColumn("event_time", F.timestamp_millis("ts"))
    if watermark is not None:
        timestamped = timestamped.withWatermark(
            "event_time", format_interval(watermark)
        )
    window = F.window(
        "event_time", format_interval(size), format_interval(slide or size)
    )
    grouped = timestamped.groupBy(window, "symbol").agg(*aggregates)
    return grouped.select(
        F.unix_millis("window.start").alias("start"), *grouped.columns[1:]
    )


def trade_measures(*names: str) -> dict[str, MergeableAggregate]:
    """Return the trade-bar aggregates, which can be merged across partial bars.

    `first` and `last` are the earliest and latest trades, ordered by `ts` and then `seq`. If no
    `names` are given, all measures are returned.
    """
    trade = F.struct(*TRADE_MARK_SCHEMA.names)
    measures = {
        "first": folds.least(trade),
        "last": folds.greatest(trade),
        "high_price": folds.greatest("price"),
        "low_price": folds.least("price"),
        "total_qty": folds.total("qty"),
        "turnover": folds.total(turnover()),
        "buy_qty": folds.total(qty_for_labels("side", BUY)),
        "sell_qty": folds.total(qty_for_labels("side", SELL)),
        "trades": folds.count(),
    }
    return {name: measures[name] for name in names or measures}


def with_open_close_prices(measured: DataFrame) -> DataFrame:
    """Replace `first` and `last` in aggregated `trade_measures` with the open and close prices."""
    prices = {"open_price": F.col("first.price"), "close_price": F.col("last.price")}
    return measured.withColumns(prices).drop("first", "last")


def _window_start() -> Column:
    return clock.millis_to_timestamp("start")


def finalize_trade_bars(measured: DataFrame, *extra: Column | str) -> DataFrame:
    """Project trade aggregates from `aggregate_by_window` onto the trade-bar schema."""
    derived = {
        "window_start": _window_start(),
        "vwap": F.try_divide("turnover", "total_qty"),
    }
    return measured.withColumns(derived).select(*TRADE_BAR_SCHEMA.names, *extra)


def _aggregate_trades(
    trades: DataFrame,
    size: timedelta,
    watermark: timedelta | None,
    open_close_cols: Sequence[str],
) -> DataFrame:
    size_ms = clock.duration_to_millis(size)
    sort_key = PackedSortKey(F.pmod("ts", F.lit(size_ms)), F.col("seq"), size_ms)
    open_close_aggs = []
    for name in open_close_cols:
        if "seq" in trades.columns:
            open_value = sort_key.first(name)
            close_value = sort_key.last(name)
        else:
            open_value, close_value = (
                agg_fn(F.struct("ts", "price"))[name] for agg_fn in (F.min, F.max)
            )
        open_close_aggs += [
            open_value.alias(f"open_{name}"),
            close_value.alias(f"close_{name}"),
        ]
    measures = trade_measures(
        "high_price", "low_price", "total_qty", "turnover", "buy_qty", "sell_qty"
    )
    return aggregate_by_window(
        filter_finite_events(trades),
        [*open_close_aggs, *folds.build_row_aggregates(measures)],
        size,
        watermark=watermark,
    )


def trade_bars(
    trades: DataFrame,
    size: timedelta = ONE_MINUTE,
    *,
    close: Literal["last", "first"] = "last",
    watermark: timedelta | None = None,
    end_seqs: bool = False,
) -> DataFrame:
    """Compute open, high, low, close, volume by side and VWAP per symbol and window.

    Trades are ordered by `ts` and then by `seq`, or by price if there is no `seq` column.
    Windows without trades produce no row, and the VWAP is null when volume sums to zero.
    `close="first"` uses the open as the close, matching the legacy job. `end_seqs` adds
    `open_seq` and `close_seq`, the sequence numbers of the first and last trades.
    """
    if close not in ("last", "first"):
        raise ValueError(f"close must be 'last' or 'first', not {close!r}")
    open_close_cols, extra_cols = (
        (["price", "seq"], ["open_seq", "close_seq"]) if end_seqs else (["price"], [])
    )
    bars = finalize_trade_bars(
        _aggregate_trades(trades, size, watermark, open_close_cols), *extra_cols
    )
    return (
        bars if close == "last" else bars.withColumn("close_price", F.col("open_price"))
    )


def build_legacy_trade_bars(trades: DataFrame) -> DataFrame:
    """Reproduce the legacy job's minute bars, adding the correct close for comparison."""
    open_price = F.col("open_price")
    close_price = F.col("close_price")
    return trade_bars(trades).withColumns(
        {
            "close_price": open_price,
            "true_close": close_price,
            "close_differs": open_price != close_price,
        }
    )


def book_bars(
    levels: DataFrame,
    size: timedelta = ONE_MINUTE,
    *,
    bid_label: str = BID,
    ask_label: str = ASK,
    watermark: timedelta | None = None,
    extra: dict[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Compute bid, ask and total liquidity, imbalance and VWAP per symbol and window.

    Liquidity is summed over snapshots, so a quote is counted once per snapshot it appears in.
    The total includes levels with any label. `extra` measures are appended as additional columns.
    """
    measures = book_measures(bid_label, ask_label) | (extra or {})
    aggregated = aggregate_by_window(
        filter_finite_events(levels),
        folds.build_row_aggregates(measures),
        size,
        watermark=watermark,
    )
    return finish_book_bars(aggregated, *(extra or {}))


def book_measures(
    bid_label: str = BID, ask_label: str = ASK
) -> dict[str, MergeableAggregate]:
    """Return the book-bar aggregates, which can be merged across partial bars."""
    return {
        "bid_liquidity": folds.total(qty_for_labels("order_type", bid_label)),
        "ask_liquidity": folds.total(qty_for_labels("order_type", ask_label)),
        "total_liquidity": folds.total("qty"),
        "turnover": folds.total(turnover()),
    }


def finish_book_bars(measured: DataFrame, *extra: Column | str) -> DataFrame:
    """Project `book_measures` aggregates from `aggregate_by_window` onto the book-bar schema."""
    derived = {
        "window_start": _window_start(),
        "imbalance": imbalance(),
        "vwap": F.try_divide("turnover", "total_liquidity"),
    }
    return measured.withColumns(derived).select(*BOOK_BAR_SCHEMA.names, *extra)


def imbalance() -> Column:
    """Return bid minus ask liquidity as a fraction of the total, positive when bids dominate."""
    return F.try_divide(
        F.col("bid_liquidity") - F.col("ask_liquidity"), "total_liquidity"
    )


def build_legacy_book_bars(levels: DataFrame) -> DataFrame:
    """Reproduce the legacy job's minute bars, adding the liquidity it missed for comparison.

    The legacy job matched on the labels `buy` and `sell`, which the book feed does not use.
    """
    missed_liquidity = folds.total(qty_for_labels("order_type", BID, ASK))
    return book_bars(
        levels,
        bid_label=BUY,
        ask_label=SELL,
        extra={"missed_liquidity": missed_liquidity},
    )


def sliding_vwap(
    trades: DataFrame,
    size: timedelta = timedelta(minutes=5),
    slide: timedelta = ONE_MINUTE,
    *,
    watermark: timedelta | None = None,
) -> DataFrame:
    """Compute VWAP, price range, volume and buy share per symbol over sliding windows."""
    aggregates = folds.build_row_aggregates(
        trade_measures(
            "trades", "total_qty", "turnover", "high_price", "low_price", "buy_qty"
        )
    )
    return aggregate_by_window(
        filter_positive_events(trades),
        aggregates,
        size,
        slide=slide,
        watermark=watermark,
    ).select(
        _window_start().alias("window_start"),
        "symbol",
        clock.millis_to_timestamp(
            F.col("start") + clock.duration_to_millis(size)
        ).alias("window_end"),
        "trades",
        "total_qty",
        F.try_divide("turnover", "total_qty").alias("vwap"),
        "high_price",
        "low_price",
        F.try_divide("buy_qty", "total_qty").alias("buy_share"),
    )


def rank_trades(trades: DataFrame, size: timedelta = ONE_MINUTE) -> DataFrame:
    """Return each trade's event time, window, and ascending and descending rank within its bar.

    Streaming DataFrames are not supported.
    """
    rows = filter_finite_events(trades).select(
        "seq",
        "symbol",
        "price",
        "ts",
        clock.floor_to_multiple("ts", clock.duration_to_millis(size)).alias("start"),
    )
    series = Series.balanced(rows, ["symbol", "start"], ["ts", "seq"], by=F.lit(0))
    ranked = series.running(
        {"rn_asc": folds.count()}, overall={"trades": folds.count()}
    ).rows
    return with_tumbling_window(with_event_time(ranked), size).select(
        "seq",
        "symbol",
        "price",
        "event_timestamp",
        "window_start",
        "window_end",
        "rn_asc",
        (F.col("trades") + 1 - F.col("rn_asc")).alias("rn_desc"),
    )

"""Data quality checks for the trade feed: gaps, latency, late data and price jumps."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.operators.bars import WATERMARK_DELAY
from barwright.operators.frames import canonical_symbol, validate_trade_frames
from barwright.operators.series import Series
from barwright.operators.trades import QUANTILE_ACCURACY
from barwright.operators.validation import filter_finite_events
from barwright.session import materialize

_IDS_PER_SLICE = 65_536


def _parse_timestamped_frames(frames: DataFrame) -> DataFrame:
    return validate_trade_frames(frames).filter(F.col("ts").isNotNull())


def find_trade_id_gaps(frames: DataFrame) -> DataFrame:
    """Find gaps in each symbol's trade id sequence, with the trade times before and after."""
    trade_ids = (
        _parse_timestamped_frames(frames)
        .filter(F.col("trade_id").isNotNull())
        .groupBy(canonical_symbol(), "trade_id")
        .agg(F.min("ts").alias("ts_after"))
    )
    series = Series.balanced(
        materialize(trade_ids),
        ["symbol"],
        ["trade_id"],
        by=clock.floor_div("trade_id", _IDS_PER_SLICE),
    )
    current_id = F.col("trade_id")
    previous_id = F.col("id_before")
    return (
        series.previous(id_before="trade_id", ts_before="ts_after")
        .rows.filter(previous_id + 1 < current_id)
        .select(
            "symbol",
            (previous_id + 1).alias("first_missing"),
            (current_id - 1).alias("last_missing"),
            (current_id - previous_id - 1).alias("missing"),
            "ts_before",
            "ts_after",
        )
    )


def compute_latency_quantiles(frames: DataFrame) -> DataFrame:
    """Compute trade-to-receipt latency quantiles per minute of receipt, across all symbols."""
    latency = F.col("recv_ts") - F.col("ts")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    window_start = clock.millis_to_timestamp(
        clock.floor_to_multiple("recv_ts", clock.MINUTE)
    ).alias("window_start")
    per_minute = (
        _parse_timestamped_frames(frames)
        .groupBy(window_start)
        .agg(
            F.count("*").alias("frames"),
            F.count_if(latency > 5 * clock.SECOND).alias("over_5s"),
            F.max(latency).alias("max_ms"),
            F.percentile_approx(
                latency, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    return per_minute.withColumns(
        {name: F.col("at")[i] for i, name in enumerate(quantiles)}
    ).drop("at")


def with_max_event_time(events: DataFrame) -> DataFrame:
    """Add `front`, the maximum `ts` of all preceding rows across all symbols.

    Rows with the same `seq` are ordered by `ts`, so they cannot make each other late.
    """
    series = replace(Series.by_number(events, [], "seq"), order=("seq", "ts"))
    return series.running(before={"front": folds.greatest("ts")}).rows


def with_max_event_time_by_message(records: DataFrame) -> DataFrame:
    """Add `front`, the maximum `ts` of valid records (null `reason`) in earlier messages."""
    max_valid_ts = folds.greatest(F.when(F.col("reason").isNull(), F.col("ts")))
    series = Series.by_number(records, [], "seq")
    return series.running(before={"front": max_valid_ts}, ties_together=True).rows


def is_minute_closed(ts: Column, max_event_time: Column, delay: timedelta) -> Column:
    """Check whether the watermark (`max_event_time - delay`) has closed the minute of `ts`."""
    window_end = clock.floor_to_multiple(ts, clock.MINUTE) + clock.MINUTE
    return (window_end + clock.duration_to_millis(delay) <= max_event_time).eqNullSafe(
        True
    )


def build_lateness_report(
    trades: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count trades per symbol that lag by more than `delay` or arrive after their minute closes."""
    truncated_ts = clock.floor_to_multiple("ts", clock.SECOND)
    events = with_max_event_time(
        filter_finite_events(trades).select("seq", "symbol", truncated_ts.alias("ts"))
    )
    lag = F.greatest(F.col("front") - F.col("ts"), F.lit(0))
    return events.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        F.count_if(lag > clock.duration_to_millis(delay)).alias("behind"),
        F.count_if(is_minute_closed(F.col("ts"), F.col("front"), delay)).alias(
            "too_late"
        ),
        clock.floor_div(F.max(lag), clock.SECOND).alias("max_lag_s"),
    )


def price_jumps(trades: DataFrame, down: float = 0.997, up: float = 1.003) -> DataFrame:
    """Find trades whose price ratio to the symbol's previous trade is below `down` or above `up`.

    Trades are processed in arrival order, and out-of-order trades are skipped. The previous trade
    is therefore the latest by `ts` and `seq` among all earlier arrivals.
    """
    latest_trade = folds.greatest(F.struct("ts", "seq", "price"))
    with_previous = (
        Series.by_number(trades, ["symbol"], "seq")
        .running(before={"previous": latest_trade})
        .rows
    )
    ratio = F.col("price") / F.col("previous.price")
    is_in_order = F.col("ts") >= F.col("previous.ts")
    return with_previous.filter(is_in_order & ~ratio.between(down, up)).select(
        "seq",
        "symbol",
        "ts",
        "price",
        F.col("previous.seq").alias("previous_seq"),
        F.col("previous.price").alias("previous_price"),
        ratio.alias("price_ratio"),
        F.when(ratio > up, "up").otherwise("down").alias("direction"),
    )

"""Read, validate and transform the stored minute bar tables.

A bar table has at most one row per symbol and minute, so each symbol has at most 1,440 rows per day.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.functions.numbers import (
    all_finite,
    finite_or_null,
    all_positive,
    weighted_mean,
)
from barwright.operators.bars import imbalance
from barwright.operators.series import Series
from barwright.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS, TRADE_BAR_SCHEMA

_QUANTITY_COLUMNS = ("buy_qty", "sell_qty", "total_qty")
_LIQUIDITY_COLUMNS = ("bid_liquidity", "ask_liquidity", "total_liquidity")


def with_minute(bars: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add a `minute` column with the bar's start time in minutes since the epoch."""
    return bars.withColumn("minute", clock.timestamp_to_epoch_minute(time_col))


def epoch_day() -> Column:
    """Convert the `minute` column to days since the epoch."""
    return clock.floor_div("minute", clock.MINUTES_PER_DAY)


def to_calendar_series(
    bars: DataFrame, slice_minutes: int = clock.MINUTES_PER_DAY
) -> Series:
    """Build a per-symbol series split into fixed time slices. Requires a `minute` column."""
    return Series.cut(
        bars, ["symbol"], ["minute"], by=clock.floor_div("minute", slice_minutes)
    )


def filter_valid_bars(trade_bars: DataFrame) -> DataFrame:
    """Keep trade bars with positive OHLC prices and a finite volume."""
    return trade_bars.filter(all_positive(*PRICE_COLUMNS) & all_finite("total_qty"))


def to_ohlcv(trade_bars: DataFrame) -> DataFrame:
    """Return valid bars with the OHLCV column names that forecasting models expect."""
    renamed_cols = [
        F.col(old).alias(new)
        for old, new in zip((*PRICE_COLUMNS, "total_qty"), OHLCV_COLUMNS)
    ]
    timestamp = F.col("window_start").cast("timestamp_ntz").alias("timestamp")
    return filter_valid_bars(trade_bars).select("symbol", timestamp, *renamed_cols)


def fill_gaps(ohlcv: DataFrame) -> DataFrame:
    """Forward-fill missing minutes in an OHLCV series with the last close and zero volume."""
    bars = (
        to_calendar_series(with_minute(ohlcv, "timestamp"))
        .following(next_minute="minute")
        .rows
    )
    gap_minutes = F.coalesce(F.col("next_minute") - F.col("minute") - 1, F.lit(0))
    # Explode one day at a time so that a multi-year gap never produces one huge array.
    day_minutes = clock.MINUTES_PER_DAY
    minutes_stale = F.col("minutes_stale")
    day_offset = F.col("from_day")
    filled = bars.withColumn(
        "from_day",
        F.explode(F.sequence(F.lit(0).cast("long"), gap_minutes, F.lit(day_minutes))),
    ).withColumn(
        "minutes_stale",
        F.explode(
            F.sequence(day_offset, F.least(day_offset + day_minutes - 1, gap_minutes))
        ),
    )
    is_observed = minutes_stale == 0
    return filled.select(
        "symbol",
        clock.epoch_minute_to_timestamp(F.col("minute") + minutes_stale).alias(
            "timestamp"
        ),
        *[
            F.when(is_observed, F.col(name)).otherwise(F.col("close")).alias(name)
            for name in OHLCV_COLUMNS[:4]
        ],
        F.when(is_observed, F.col("volume")).otherwise(0.0).alias("volume"),
        minutes_stale,
    )


def join_trade_and_book_bars(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Full outer join both tables on symbol and minute; `presence` shows which ones have the bar."""
    trade_df = trade_bars.withColumnRenamed("vwap", "trade_vwap").withColumn(
        "traded", F.lit(True)
    )
    book_df = book_bars.withColumnRenamed("vwap", "book_vwap").withColumn(
        "quoted", F.lit(True)
    )
    has_trade = F.col("traded")
    has_book = F.col("quoted")
    presence = (
        F.when(has_trade & has_book, "both")
        .when(has_trade, "trade_only")
        .otherwise("book_only")
    )
    joined = trade_df.join(book_df, list(BAR_KEY), "full")
    return joined.withColumn("presence", presence).drop("traded", "quoted")


def build_market_view(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Return price, volume and liquidity per symbol and minute, with non-finite values set to null."""
    metric_cols = (
        "close_price",
        "total_qty",
        "trade_vwap",
        "total_liquidity",
        "imbalance",
        "book_vwap",
    )
    view = join_trade_and_book_bars(trade_bars, book_bars).select(
        *BAR_KEY,
        "presence",
        *[finite_or_null(name).alias(name) for name in metric_cols],
    )
    return view.withColumns(
        {
            "vwap_ratio": F.try_divide("trade_vwap", "book_vwap"),
            "volume_to_liquidity": F.try_divide("total_qty", "total_liquidity"),
        }
    )


def apply_bar_upserts(trade_bars: DataFrame, upserts: DataFrame) -> DataFrame:
    """Apply a log of full-row upserts to the table, keeping the highest `seq` for each bar."""
    value_cols = [name for name in TRADE_BAR_SCHEMA.names if name not in BAR_KEY]
    stored_bars = trade_bars.select(*BAR_KEY, F.struct(*value_cols).alias("stored"))
    latest_upserts = upserts.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*value_cols), "seq").alias("written"),
        F.max("seq").alias("last_seq"),
        F.count_distinct("seq").alias("versions"),
    )
    merged_bar = F.coalesce("written", "stored")
    return stored_bars.join(latest_upserts, list(BAR_KEY), "full").select(
        *BAR_KEY,
        *[merged_bar[name].alias(name) for name in value_cols],
        "last_seq",
        F.coalesce("versions", F.lit(0)).alias("versions"),
    )


def roll_up_trade_bars(
    trade_bars: DataFrame, lengths: Sequence[int] = (5, 60, 1_440)
) -> DataFrame:
    """Aggregate trade bars to each of `lengths` (in minutes) with a single scan and shuffle."""
    finite_bars = with_minute(
        trade_bars.filter(all_finite(*PRICE_COLUMNS, *_QUANTITY_COLUMNS))
    ).drop("window_start")
    return (
        finite_bars.select("*", clock.explode_periods("minute", lengths))
        .groupBy("minutes", *BAR_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "minute").alias("close_price"),
            F.sum("total_qty").alias("total_qty"),
            weighted_mean("vwap", "total_qty").alias("vwap"),
            F.sum("buy_qty").alias("buy_qty"),
            F.sum("sell_qty").alias("sell_qty"),
        )
    )


def roll_up_book_bars(book_bars: DataFrame, length: int = 60) -> DataFrame:
    """Aggregate book bars to `length` minutes. Ratios are recomputed from the sums, never averaged."""
    aggregated = (
        with_minute(book_bars.filter(all_finite(*_LIQUIDITY_COLUMNS)))
        .groupBy(clock.floor_to_multiple("minute", length).alias("period"), "symbol")
        .agg(
            F.count("*").alias("bars"),
            *[F.sum(name).alias(name) for name in _LIQUIDITY_COLUMNS],
            weighted_mean("vwap", "total_liquidity").alias("vwap"),
            F.min(F.struct("total_liquidity", "minute")).alias("thinnest"),
        )
    )
    return aggregated.select(
        clock.epoch_minute_to_timestamp("period").alias("window_start"),
        "symbol",
        "bars",
        *_LIQUIDITY_COLUMNS,
        imbalance().alias("imbalance"),
        "vwap",
        clock.epoch_minute_to_timestamp("thinnest.minute").alias("thinnest_minute"),
    )


def find_coverage_gaps(**tables: DataFrame) -> DataFrame:
    """Find runs of missing minutes within each symbol's history, for each named table.

    `outage_minutes` counts the minutes of a gap in which the table has no bar for any symbol.
    """
    bar_keys = reduce(
        DataFrame.union,
        [
            with_minute(bars).select(F.lit(source).alias("source"), "symbol", "minute")
            for source, bars in tables.items()
        ],
    )
    day = epoch_day()
    prev_minute = F.col("before")
    minute = F.col("minute")
    lagged = Series.cut(bar_keys, ["source", "symbol"], ["minute"], by=day).previous(
        before="minute"
    )
    # A gap is bounded by two covered minutes, so their ranks give the number of covered minutes inside it.
    covered_minutes = bar_keys.select("source", "minute").distinct()
    ranks = (
        Series.cut(covered_minutes, ["source"], ["minute"], by=day)
        .numbered("rank")
        .rows
    )
    prev_ranks = ranks.withColumnsRenamed({"minute": "before", "rank": "rank_before"})
    return (
        lagged.rows.filter(minute - prev_minute > 1)
        .join(ranks, ["source", "minute"])
        .join(prev_ranks, ["source", "before"])
        .select(
            "source",
            "symbol",
            clock.epoch_minute_to_timestamp(prev_minute + 1).alias("gap_start"),
            clock.epoch_minute_to_timestamp(minute).alias("gap_end"),
            (minute - prev_minute - 1).alias("missing_minutes"),
            (minute - prev_minute - (F.col("rank") - F.col("rank_before"))).alias(
                "outage_minutes"
            ),
        )
    )


def _find_rule_violations(
    source: str,
    bars: DataFrame,
    amount_cols: Sequence[str],
    ratio_cols: Sequence[str],
    rules: dict[str, Column],
) -> DataFrame:
    buy_side, sell_side, total = map(F.col, amount_cols)
    required_cols = [
        name for name in bars.columns if name not in (*BAR_KEY, *ratio_cols)
    ]
    is_finite = all_finite(*required_cols) & (all_finite(*ratio_cols) | (total == 0))
    rules = {
        "negative": F.least(*amount_cols) < 0,
        "sides_mismatch": F.abs(buy_side + sell_side - total) > F.abs(total) * 1e-6,
        **rules,
    }
    violated_rules = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    checked_bars = bars.select(
        *BAR_KEY,
        F.when(is_finite, violated_rules)
        .otherwise(F.lit(["not_finite"]))
        .alias("rules"),
    )
    # Use explode_outer: with explode, Spark infers a filter that evaluates the rules twice per bar.
    exploded_rule = F.explode_outer("rules").alias("rule")
    violations = checked_bars.select(
        F.lit(source).alias("source"), *BAR_KEY, exploded_rule
    )
    return violations.filter(F.col("rule").isNotNull())


def audit_bars(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and violated rule. The rules cover the legacy job's two bugs."""
    open_price, high, low, close = map(F.col, PRICE_COLUMNS)
    trade_rules = {
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "price_order": (F.least(open_price, close) < low)
        | (F.greatest(open_price, close) > high),
        "close_repeats_open": (close == open_price) & (high > low),
    }
    bid, ask, total = map(F.col, _LIQUIDITY_COLUMNS)
    book_rules = {"sides_zero": (bid == 0) & (ask == 0) & (total > 0)}
    return _find_rule_violations(
        "trade", trade_bars, _QUANTITY_COLUMNS, ["vwap"], trade_rules
    ).union(
        _find_rule_violations(
            "book", book_bars, _LIQUIDITY_COLUMNS, ["imbalance", "vwap"], book_rules
        )
    )

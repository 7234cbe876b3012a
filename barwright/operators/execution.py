"""Execution analytics: the prevailing quote at each trade and the order book's response."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.numbers import qty_for_labels, turnover
from barwright.operators.book import BASIS_POINTS, mid_price, quotes
from barwright.operators.sliding import with_lookback_columns, with_rolling_aggregates
from barwright.operators.validation import filter_positive_events, filter_resting_levels
from barwright.schemas import ASK, BID, BUY, SELL

MAX_QUOTE_AGE_MS = 60_000
RESPONSE_WINDOW_MS = 5_000

_DEPTH_COLUMNS = ("levels", "bid_qty", "ask_qty")


def join_quotes(
    df: DataFrame,
    as_of_ts: Column,
    levels: DataFrame,
    how: str,
    max_age_ms: int = MAX_QUOTE_AGE_MS,
) -> DataFrame:
    """As-of join each row to its symbol's latest quote that is 0 to `max_age_ms` old at `as_of_ts`.

    Each quote gets a validity interval and is exploded into one row per second of that interval.
    The lookup then becomes an equi-join on symbol and second, which spreads a skewed symbol across
    the cluster. Each row is compared with at most 1,000 quotes and matches at most one.
    """
    latest_quotes = (
        quotes(levels)
        .groupBy("symbol", F.col("ts").alias("quote_ts"))
        .agg(
            F.max("seq").alias("quote_seq"),
            F.max_by("best_bid", "seq").alias("best_bid"),
            F.max_by("best_ask", "seq").alias("best_ask"),
        )
    )
    valid_from = F.col("quote_ts")
    quote_intervals = with_lookback_columns(
        latest_quotes.withColumn("countdown", -valid_from),
        ["symbol"],
        "countdown",
        max_age_ms,
        lambda reverse_window: {
            "until": F.least(
                F.lag(valid_from).over(reverse_window) - 1, valid_from + max_age_ms
            )
        },
    )
    seconds = F.sequence(
        *[clock.floor_div(bound, clock.SECOND) for bound in (valid_from, "until")]
    )
    exploded_quotes = quote_intervals.withColumnRenamed("symbol", "quoted").withColumn(
        "second", F.explode(seconds)
    )
    join_condition = (
        (F.col("symbol") == F.col("quoted"))
        & (clock.floor_div(as_of_ts, clock.SECOND) == F.col("second"))
        & as_of_ts.between(valid_from, F.col("until"))
    )
    # Hint a sort-merge join: Spark's size estimate ignores the rows added by the explode, so it
    # might otherwise broadcast the quotes.
    joined = df.join(exploded_quotes.hint("merge"), join_condition, how)
    return joined.drop("quoted", "second", "countdown", "until")


def trades_with_quotes(trades: DataFrame, levels: DataFrame) -> DataFrame:
    """Join each trade to its prevailing quote and classify it as bid, ask or inside the spread."""
    valid_trades = filter_positive_events(trades).select("seq", "symbol", "ts", "price")
    price = F.col("price")
    placement = (
        F.when(price >= F.col("best_ask"), ASK)
        .when(price <= F.col("best_bid"), BID)
        .when(F.col("quote_seq").isNotNull(), "inside")
    )
    return join_quotes(valid_trades, F.col("ts"), levels, "left").select(
        *valid_trades.columns,
        "quote_seq",
        (F.col("ts") - F.col("quote_ts")).alias("quote_age_ms"),
        "best_bid",
        "best_ask",
        placement.alias("placement"),
    )


def compute_markouts(
    trades: DataFrame, levels: DataFrame, horizons_s: Sequence[int] = (0, 5, 60)
) -> DataFrame:
    """Compute turnover-weighted markouts in basis points per symbol, side and horizon.

    A markout compares the mid price at the horizon with the trade price, and is positive when it
    favours the taker.
    """
    trade_horizons = (
        filter_positive_events(trades)
        .filter(F.col("side").isin(BUY, SELL))
        .select("symbol", "side", "ts", "price", "qty")
        .withColumn("horizon_s", F.explode(F.lit(list(horizons_s))))
    )
    horizon_ts = F.col("ts") + F.col("horizon_s") * clock.SECOND
    sign = F.when(F.col("side") == BUY, 1).otherwise(-1)
    markout = sign * BASIS_POINTS * (mid_price() / F.col("price") - 1)
    return (
        join_quotes(trade_horizons, horizon_ts, levels, "inner")
        .groupBy("symbol", "side", "horizon_s")
        .agg(
            F.count("*").alias("trades"),
            F.try_divide(F.sum(markout * turnover()), F.sum(turnover())).alias(
                "markout_bps"
            ),
        )
    )


def filter_large_trades(trades: DataFrame, min_turnover: float = 2_000) -> DataFrame:
    """Return `seq`, `symbol`, `ts` and `turnover` for trades worth at least `min_turnover`."""
    with_turnover = filter_positive_events(trades).select(
        "seq", "symbol", "ts", turnover().alias("turnover")
    )
    return with_turnover.filter(F.col("turnover") >= min_turnover)


def compute_quoted_depth(levels: DataFrame) -> DataFrame:
    """Count the levels and sum the quantity on each side, per symbol and millisecond."""
    return (
        filter_resting_levels(levels)
        .groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("levels"),
            F.sum(qty_for_labels("order_type", BID)).alias("bid_qty"),
            F.sum(qty_for_labels("order_type", ASK)).alias("ask_qty"),
        )
    )


def book_response(
    trades: DataFrame, depth: DataFrame, window_ms: int = RESPONSE_WINDOW_MS
) -> DataFrame:
    """Add the total quoted depth in the `window_ms` after each trade.

    `depth` is the output of `compute_quoted_depth`. To avoid a range join between trades and
    levels, timestamps are negated so that the forward window becomes a trailing window over the
    depth, evaluated at the millisecond after each trade.
    """
    negated_start_ts = (-F.col("ts") - 1).alias("countdown")
    trade_markers = trades.select("symbol", negated_start_ts, F.lit(True).alias("mark"))
    timeline = (
        depth.select("symbol", (-F.col("ts")).alias("countdown"), *_DEPTH_COLUMNS)
        .unionByName(trade_markers, allowMissingColumns=True)
        .groupBy("symbol", "countdown")
        .agg(
            F.max("mark").alias("mark"),
            *[F.sum(name).alias(name) for name in _DEPTH_COLUMNS],
        )
    )
    totals = {name: folds.total(name) for name in _DEPTH_COLUMNS}
    responses = with_rolling_aggregates(
        timeline, ["symbol"], "countdown", window_ms, totals
    ).filter("mark")
    post_trade_depth = responses.select(
        "symbol",
        (-F.col("countdown") - 1).alias("ts"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _DEPTH_COLUMNS],
    )
    return trades.join(post_trade_depth, ["symbol", "ts"]).select(
        *trades.columns, *_DEPTH_COLUMNS
    )

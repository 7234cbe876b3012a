"""Analytics on order-book snapshots.

Resting levels with the same symbol and `seq` form one snapshot, timestamped with their minimum
`ts`. Duplicate prices on a side are deduplicated, keeping the largest quantity. A snapshot whose
best bid is below its best ask is a valid quote.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.series import Series
from barwright.operators.sliding import with_lookback_columns
from barwright.operators.validation import filter_resting_levels
from barwright.schemas import ASK, BID
from barwright.session import materialize

BASIS_POINTS = 10_000


def _when_side(side: str, value: Column) -> Column:
    return F.when(F.col("order_type") == side, value)


def _aggregate_by_snapshot(levels: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        filter_resting_levels(levels)
        .groupBy("seq", "symbol")
        .agg(F.min("ts").alias("ts"), *aggregates)
    )


def _to_ordered_series(snapshots: DataFrame) -> Series:
    # Materialize the snapshots: they are far fewer than the levels, and ordering scans them
    # several times.
    minute = clock.floor_div("ts", clock.MINUTE)
    return Series.balanced(materialize(snapshots), ["symbol"], ["ts", "seq"], by=minute)


def _is_valid_quote() -> Column:
    return F.col("best_bid") < F.col("best_ask")


def mid_price() -> Column:
    """Return the midpoint of `best_bid` and `best_ask`."""
    return (F.col("best_bid") + F.col("best_ask")) / 2


def _spread_bps() -> Column:
    return BASIS_POINTS * (F.col("best_ask") - F.col("best_bid")) / mid_price()


def get_best_prices(levels: DataFrame) -> DataFrame:
    """Return each snapshot's `ts`, `best_bid` and `best_ask`, with null for a missing side."""
    price = F.col("price")
    return _aggregate_by_snapshot(
        levels,
        F.max(_when_side(BID, price)).alias("best_bid"),
        F.min(_when_side(ASK, price)).alias("best_ask"),
    )


def quotes(levels: DataFrame) -> DataFrame:
    """Return the best prices of snapshots that are not one-sided, locked or crossed."""
    return get_best_prices(levels).filter(_is_valid_quote())


def top_of_book(levels: DataFrame) -> DataFrame:
    """Return each snapshot's best prices, their quantities and the book state.

    Mid price, spread and microprice are null unless the snapshot is a valid quote.
    """
    best_levels = _aggregate_by_snapshot(
        levels,
        F.max(_when_side(BID, F.struct("price", "qty"))).alias("bid"),
        F.max(_when_side(ASK, F.struct((-F.col("price")).alias("price"), "qty"))).alias(
            "ask"
        ),
    ).select(
        "symbol",
        "seq",
        "ts",
        F.col("bid.price").alias("best_bid"),
        F.col("bid.qty").alias("bid_qty"),
        (-F.col("ask.price")).alias("best_ask"),
        F.col("ask.qty").alias("ask_qty"),
    )
    bid, ask, bid_qty, ask_qty = map(
        F.col, ("best_bid", "best_ask", "bid_qty", "ask_qty")
    )
    state = (
        F.when(bid < ask, "normal")
        .when(bid == ask, "locked")
        .when(bid > ask, "crossed")
    )
    microprice = (bid * ask_qty + ask * bid_qty) / (bid_qty + ask_qty)
    return best_levels.withColumns(
        {
            "state": state.otherwise("one_sided"),
            "mid": F.when(_is_valid_quote(), mid_price()),
            "spread_bps": F.when(_is_valid_quote(), _spread_bps()),
            "microprice": F.when(_is_valid_quote(), microprice),
        }
    )


def spread_bars(levels: DataFrame) -> DataFrame:
    """Build one-minute bars of mid price and spread, including the time-weighted mean spread.

    A quote is in effect until the next quote or the end of its minute, whichever comes first.
    """
    # Only the last quote in a millisecond has a nonzero duration. Pre-aggregating by millisecond
    # caps each window partition at 60,000 rows.
    per_millisecond = (
        quotes(levels)
        .groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("quotes"),
            F.min_by(mid_price(), "seq").alias("open_mid"),
            F.max_by(mid_price(), "seq").alias("close_mid"),
            F.min(_spread_bps()).alias("min_spread_bps"),
            F.max(_spread_bps()).alias("max_spread_bps"),
            F.max_by(_spread_bps(), "seq").alias("standing_bps"),
        )
        .withColumn("start", clock.floor_to_multiple("ts", clock.MINUTE))
    )
    next_quote_ts = F.lead("ts").over(
        Window.partitionBy("symbol", "start").orderBy("ts")
    )
    duration_ms = F.coalesce(next_quote_ts, F.col("start") + clock.MINUTE) - F.col("ts")
    bars = (
        per_millisecond.withColumn("stood", duration_ms)
        .groupBy("start", "symbol")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.min_by("open_mid", "ts").alias("open_mid"),
            F.max_by("close_mid", "ts").alias("close_mid"),
            F.min("min_spread_bps").alias("min_spread_bps"),
            F.max("max_spread_bps").alias("max_spread_bps"),
            (F.sum(F.col("standing_bps") * F.col("stood")) / F.sum("stood")).alias(
                "mean_spread_bps"
            ),
        )
    )
    return bars.select(
        clock.millis_to_timestamp("start").alias("window_start"), *bars.columns[1:]
    )


def build_book_snapshots(levels: DataFrame) -> DataFrame:
    """Return one row per snapshot, with `bid` and `ask` arrays of (`price`, `qty`), best first.

    A snapshot is a single feed message, which bounds the array sizes. Duplicate rows are dropped
    before the shuffle.
    """
    level = F.struct("price", "qty")
    snapshots = _aggregate_by_snapshot(
        levels,
        F.sort_array(F.collect_set(_when_side(BID, level)), asc=False).alias(BID),
        F.sort_array(F.collect_set(_when_side(ASK, level))).alias(ASK),
    )

    def deduplicate_prices(side: str, larger_qty_offset: int) -> Column:
        def has_max_qty(item: Column, index: Column) -> Column:
            return ~F.get(side, index + larger_qty_offset)["price"].eqNullSafe(
                item["price"]
            )

        return F.filter(side, has_max_qty)

    return snapshots.withColumns(
        {BID: deduplicate_prices(BID, -1), ASK: deduplicate_prices(ASK, 1)}
    )


def _explode_sides(name: str, value_fn: Callable[[str], Column]) -> Column:
    """Generate one row per side, with `order_type` and `value_fn(side)` aliased as `name`."""
    sides = [
        F.struct(F.lit(s).alias("order_type"), value_fn(s).alias(name))
        for s in (BID, ASK)
    ]
    return F.inline(F.array(*sides))


def build_price_ladders(levels: DataFrame) -> DataFrame:
    """Return one row per non-empty side of each snapshot, with its levels in `ladder`."""
    sides = build_book_snapshots(levels).select(
        "symbol", "seq", "ts", _explode_sides("ladder", F.col)
    )
    return sides.filter(F.size("ladder") > 0)


def compute_depth_profile(levels: DataFrame) -> DataFrame:
    """Average the quantity, cumulative depth and distance from best per symbol, side and level."""
    ladder_levels = build_price_ladders(levels).select(
        "symbol",
        "order_type",
        F.size("ladder").alias("length"),
        F.col("ladder")[0]["price"].alias("best"),
        F.posexplode("ladder").alias("index", "rung"),
    )
    distance_bps = (
        BASIS_POINTS * F.abs(F.col("rung.price") - F.col("best")) / F.col("best")
    )
    # Ladders of equal length have the same level indexes, so they can be aggregated before the
    # cumulative sum. The window then processes one row per level rather than per snapshot.
    per_length = ladder_levels.groupBy("symbol", "order_type", "length", "index").agg(
        F.count("*").alias("snapshots"),
        F.sum("rung.qty").alias("qty"),
        F.sum(distance_bps).alias("distance"),
    )
    cumulative_window = Window.partitionBy("symbol", "order_type", "length").orderBy(
        "index"
    )
    snapshot_count = F.sum("snapshots")
    return (
        per_length.withColumn("cum_qty", F.sum("qty").over(cumulative_window))
        .groupBy("symbol", "order_type", (F.col("index") + 1).alias("level"))
        .agg(
            snapshot_count.alias("snapshots"),
            (F.sum("qty") / snapshot_count).alias("mean_qty"),
            (F.sum("cum_qty") / snapshot_count).alias("mean_cum_qty"),
            (F.sum("distance") / snapshot_count).alias("mean_distance_bps"),
        )
    )


def compute_sweep_cost(
    levels: DataFrame, budgets: Sequence[int] = (1_000, 20_000)
) -> DataFrame:
    """Simulate the fill of a market order for each budget against each side of each snapshot."""

    def simulate_fill(budget: int) -> Column:
        def consume_level(acc: Column, level: Column) -> Column:
            affordable_qty = (budget - acc["value"]) / level["price"]
            value = F.least(
                acc["value"] + level["price"] * level["qty"], F.lit(float(budget))
            )
            qty = acc["qty"] + F.least(level["qty"], affordable_qty)
            updated_fill = F.struct(value.alias("value"), qty.alias("qty"))
            return F.when(acc["value"] < budget, updated_fill).otherwise(acc)

        empty_fill = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("qty"))
        total_fill = F.aggregate("ladder", empty_fill, consume_level)
        return F.struct(F.lit(budget).alias("budget"), total_fill.alias("filled"))

    fills = build_price_ladders(levels).select(
        "symbol",
        "seq",
        "order_type",
        "ts",
        F.col("ladder")[0]["price"].alias("best_price"),
        F.inline(F.array(*map(simulate_fill, budgets))),
    )
    return fills.select(
        "symbol",
        "seq",
        "order_type",
        "budget",
        "ts",
        "best_price",
        F.col("filled.value").alias("filled_value"),
        F.col("filled.qty").alias("filled_qty"),
        F.try_divide("filled.value", "filled.qty").alias("avg_price"),
    )


def compute_level_changes(levels: DataFrame) -> DataFrame:
    """Return the levels whose quantity changed since the symbol's previous snapshot.

    Replaying a symbol's changes in `ts`, `seq` order reconstructs every snapshot.
    """
    snapshot_positions = (
        _to_ordered_series(_aggregate_by_snapshot(levels))
        .numbered("position")
        .rows.drop("ts")
    )
    snapshot_pairs = with_lookback_columns(
        build_book_snapshots(levels).join(snapshot_positions, ["seq", "symbol"]),
        ["symbol"],
        "position",
        1,
        lambda window: {f"old_{side}": F.lag(side).over(window) for side in (BID, ASK)},
    )

    def zip_quantities_by_price(side: str) -> Column:
        old_qty_by_price = F.map_from_entries(
            F.coalesce(f"old_{side}", F.slice(side, 1, 0))
        )
        return F.map_zip_with(
            old_qty_by_price, F.map_from_entries(side), lambda _, a, b: F.array(a, b)
        )

    qty_pairs = snapshot_pairs.select(
        "symbol", "seq", "ts", _explode_sides("by_price", zip_quantities_by_price)
    ).select("*", F.explode("by_price").alias("price", "both"))
    old_qty, new_qty = (
        F.coalesce(F.col("both")[index], F.lit(0.0)) for index in (0, 1)
    )
    return qty_pairs.filter(old_qty != new_qty).select(
        "symbol",
        "seq",
        "order_type",
        "price",
        "ts",
        old_qty.alias("old_qty"),
        new_qty.alias("new_qty"),
        F.when(old_qty == 0, "added")
        .when(new_qty == 0, "removed")
        .otherwise("changed")
        .alias("change"),
    )


def order_flow_imbalance(levels: DataFrame) -> DataFrame:
    """Compute buying and selling pressure per minute from changes between consecutive quotes.

    Follows Cont, Kukanov and Stoikov (2014), but reports the buy and sell components separately.
    """
    quote_columns = ("best_bid", "bid_qty", "best_ask", "ask_qty")
    valid_quotes = (
        top_of_book(levels)
        .filter(_is_valid_quote())
        .select("symbol", "seq", "ts", *quote_columns)
    )
    quote_pairs = (
        _to_ordered_series(valid_quotes)
        .previous(**{f"old_{name}": name for name in quote_columns})
        .rows
    )

    def qty_when(condition: Column, qty_column: str) -> Column:
        return F.when(condition, F.col(qty_column)).otherwise(0.0)

    bid_change = F.col("best_bid") - F.col("old_best_bid")
    ask_change = F.col("best_ask") - F.col("old_best_ask")
    buy_flow = qty_when(bid_change >= 0, "bid_qty") + qty_when(
        ask_change >= 0, "old_ask_qty"
    )
    sell_flow = qty_when(ask_change <= 0, "ask_qty") + qty_when(
        bid_change <= 0, "old_bid_qty"
    )
    window_start = clock.millis_to_timestamp(
        clock.floor_to_multiple("ts", clock.MINUTE)
    ).alias("window_start")
    return (
        quote_pairs.filter(F.col("old_best_bid").isNotNull())
        .groupBy(window_start, "symbol")
        .agg(
            F.count("*").alias("comparisons"),
            F.sum(buy_flow).alias("buy_flow"),
            F.sum(sell_flow).alias("sell_flow"),
        )
        .withColumn(
            "buy_share",
            F.try_divide("buy_flow", F.col("buy_flow") + F.col("sell_flow")),
        )
    )


def estimate_distinct_prices(
    levels: DataFrame, period_minutes: Sequence[int] = (1, 60, 1_440)
) -> DataFrame:
    """Count levels and estimate distinct prices per symbol and period, for each period length.

    The levels are scanned once to build a Theta sketch per minute, and longer periods union those
    sketches. Estimates are exact up to 4,096 prices and have a standard error of 1.6% above that.
    """
    per_minute = (
        filter_resting_levels(levels)
        .groupBy(clock.floor_div("ts", clock.MINUTE).alias("minute"), "symbol")
        .agg(F.count("*").alias("levels"), F.theta_sketch_agg("price").alias("sketch"))
    )
    periods = per_minute.select("*", clock.explode_periods("minute", period_minutes))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch"))
    return periods.groupBy("minutes", "window_start", "symbol").agg(
        F.sum("levels").alias("levels"), estimate.alias("distinct_prices")
    )

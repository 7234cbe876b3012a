"""Build range bars, which close once the price has moved through a given range.

Each bar starts where the previous one ended, so it depends on every trade back to the symbol's
first. The work can still be parallelized as a prefix scan over slices of trades, because a bar
that is open at the start of a slice can close only at a trade that sets a new slice high or low.

1. For each slice, list those candidate trades and the outcome for the rest of the slice in each case.
2. Compose the outcomes of consecutive slices into one list per stretch (a block of slices).
3. Scan each symbol's stretches, then each stretch's slices, to find the state of the open bar at
   the start of every slice.
4. Split each slice's trades into bars starting from that state, then merge bars that span slices.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.series import SLICE_COLUMN, Series
from barwright.operators.validation import filter_positive_events
from barwright.session import materialize

_SLICE_MS = 30 * clock.MINUTE
_SLICES_PER_STRETCH = 512
_EMPTY_BAR = (-np.inf, np.inf)

_OUTCOMES = (
    f"symbol string, {SLICE_COLUMN} long, high array<double>, low array<double>, "
    "later_bars array<long>, left_high array<double>, left_low array<double>"
)
_OPENINGS = f"symbol string, {SLICE_COLUMN} long, bar_no long, high double, low double"
_PIECES = (
    f"symbol string, {SLICE_COLUMN} long, bar_no long, trades long, first_ts long, last_ts long, "
    "open double, high double, low double, close double, qty double"
)


class _Outcomes(NamedTuple):
    """The candidate points at which a run of trades can close an open bar, in trade order.

    `high` and `low` are the running high and low at each candidate. If the bar closes there,
    `later_bars` more bars close in the run, and the bar left open spans `left_low` to `left_high`.
    """

    high: np.ndarray
    low: np.ndarray
    later_bars: np.ndarray
    left_high: np.ndarray
    left_low: np.ndarray

    def meet(
        self, high: np.ndarray, low: np.ndarray, factor: float
    ) -> tuple[np.ndarray, ...]:
        """Apply this run to each open bar, returning the closed bar count and the new open bar's high and low."""
        # The running range only widens, so binary search finds the first outcome that closes each bar.
        idx = np.zeros(np.shape(high), int)
        size = len(self.high)
        for power in reversed(range(size.bit_length())):
            next_idx = np.minimum(idx + (1 << power), size)
            merged_range = np.maximum(high, self.high[next_idx - 1]), np.minimum(
                low, self.low[next_idx - 1]
            )
            idx = np.where(merged_range[0] > merged_range[1] * factor, idx, next_idx)
        is_closed = idx < size
        idx = np.minimum(idx, size - 1)
        return (
            np.where(is_closed, 1 + self.later_bars[idx], 0),
            np.where(is_closed, self.left_high[idx], np.maximum(high, self.high[-1])),
            np.where(is_closed, self.left_low[idx], np.minimum(low, self.low[-1])),
        )

    def then(self, next_run: "_Outcomes", factor: float) -> "_Outcomes":
        """Compose the outcomes of this run with those of `next_run`, which follows it."""
        num_closed, *open_range = next_run.meet(self.left_high, self.left_low, factor)
        updated = (self.high, self.low, self.later_bars + num_closed, *open_range)
        running_range = (
            np.maximum(next_run.high, self.high[-1]),
            np.minimum(next_run.low, self.low[-1]),
        )
        merged = _Outcomes(
            *map(np.concatenate, zip(updated, (*running_range, *next_run[2:])))
        )
        return _Outcomes(
            *(
                column[_find_candidate_bar_ends(merged.high, merged.low, factor)]
                for column in merged
            )
        )


def build_range_bars(trades: DataFrame, factor: float = 1.002) -> DataFrame:
    """Aggregate trades into bars that close once their high exceeds their low times `factor`.

    The trade that crosses the threshold is the bar's last. `closed` can be false only for a symbol's final bar.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    valid_trades = filter_positive_events(trades).select(
        "symbol", "ts", "seq", "price", "qty"
    )
    series = Series.balanced(
        valid_trades, ["symbol"], ["ts", "seq"], by=clock.floor_div("ts", _SLICE_MS)
    )
    sliced_trades = series.sliced.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN).cast("long")
    )

    slices = sliced_trades.groupBy("symbol", SLICE_COLUMN)
    outcomes = slices.applyInArrow(
        lambda table: _compute_slice_outcomes(table, factor), _OUTCOMES
    )
    stretch_id = clock.floor_div(SLICE_COLUMN, _SLICES_PER_STRETCH).alias("stretch")
    stretches = materialize(outcomes.select("*", stretch_id)).groupBy(
        "symbol", "stretch"
    )
    stretch_states = (
        stretches.applyInArrow(
            lambda parts: _compose_outcomes(parts, factor), _OUTCOMES
        )
        .groupBy("symbol")
        .applyInArrow(
            lambda parts: _resolve_opening_states(parts, (1, *_EMPTY_BAR), factor),
            _OPENINGS,
        )
    )
    slice_states = stretches.cogroup(
        stretch_states.groupBy("symbol", SLICE_COLUMN)
    ).applyInArrow(
        lambda parts, state_row: _resolve_opening_states(
            parts, _get_open_bar_state(state_row), factor
        ),
        _OPENINGS,
    )
    partial_bars = (
        sliced_trades.groupBy("symbol", SLICE_COLUMN)
        .cogroup(slice_states.groupBy("symbol", SLICE_COLUMN))
        .applyInArrow(
            lambda table, state_row: _build_partial_bars(table, state_row, factor),
            _PIECES,
        )
    )
    return partial_bars.groupBy("symbol", "bar_no").agg(
        (F.max("high") > F.min("low") * factor).alias("closed"),
        F.sum("trades").alias("trades"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("open", SLICE_COLUMN).alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max_by("close", SLICE_COLUMN).alias("close_price"),
        F.sum("qty").alias("total_qty"),
    )


def _sort_by_time(table: pa.Table) -> pa.Table:
    return table.sort_by([("ts", "ascending"), ("seq", "ascending")])


def _get_open_bar_state(state_row: pa.Table) -> tuple[int, float, float]:
    return tuple(state_row[name][0].as_py() for name in ("bar_no", "high", "low"))


def _find_candidate_bar_ends(
    high: np.ndarray, low: np.ndarray, factor: float
) -> np.ndarray:
    """Return the indices where the running range widens, up to the first where it alone closes a bar."""
    is_new_extreme = np.r_[True, (high[1:] > high[:-1]) | (low[1:] < low[:-1])]
    return np.flatnonzero(is_new_extreme & np.r_[True, high[:-1] <= low[:-1] * factor])


def _find_next_above_limit(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each index, return the next index whose value exceeds its limit, or `len(values)` if none does.

    Runs a vectorized search of a max segment tree: ascend until a subtree has such a value, then descend.
    """
    size = len(values)
    limits = np.minimum(limits, np.finfo(float).max)
    levels = [
        np.pad(values, (0, 2 ** size.bit_length() - size), constant_values=np.inf)
    ]
    while len(levels[-1]) > 1:
        levels.append(np.maximum(levels[-1][::2], levels[-1][1::2]))
    node = np.arange(1, size + 1)
    active_by_level = [np.arange(size)]
    for level in levels[:-1]:
        ascending = active_by_level[-1][
            level[node[active_by_level[-1]]] <= limits[active_by_level[-1]]
        ]
        node[ascending] = (node[ascending] + 1) // 2
        active_by_level.append(ascending)
    for level, descending in zip(levels[-2::-1], active_by_level[:0:-1]):
        node[descending] = 2 * node[descending] + (
            level[2 * node[descending]] <= limits[descending]
        )
    return node


def _find_bar_ends(prices: np.ndarray, factor: float) -> np.ndarray:
    """For a bar starting at each trade, return the index of its closing trade, or `len(prices)` if none."""
    up_idx = _find_next_above_limit(prices, prices * factor)
    down_idx = _find_next_above_limit(-prices * factor, -prices)
    return np.minimum.accumulate(np.minimum(up_idx, down_idx)[::-1])[::-1]


def _compute_slice_outcomes(slice_trades: pa.Table, factor: float) -> pa.Table:
    prices = _sort_by_time(slice_trades)["price"].to_numpy()
    high = np.maximum.accumulate(prices)
    low = np.minimum.accumulate(prices)
    candidates = _find_candidate_bar_ends(high, low, factor)
    ends = np.r_[_find_bar_ends(prices, factor), len(prices)]

    # Use pointer jumping to find, for each start index, how many bars close and where the open bar starts.
    num_closed = (ends < len(prices)).astype(np.int64)
    open_start = np.where(num_closed, ends + 1, np.arange(len(ends)))
    while num_closed[open_start[candidates + 1]].any():
        num_closed = num_closed + num_closed[open_start]
        open_start = open_start[open_start]

    suffix_start = open_start[candidates + 1]
    reversed_prices = prices[::-1]
    suffix_high = np.r_[np.maximum.accumulate(reversed_prices)[::-1], _EMPTY_BAR[0]][
        suffix_start
    ]
    suffix_low = np.r_[np.minimum.accumulate(reversed_prices)[::-1], _EMPTY_BAR[1]][
        suffix_start
    ]
    outcomes = _Outcomes(
        high[candidates],
        low[candidates],
        num_closed[candidates + 1],
        suffix_high,
        suffix_low,
    )
    return _outcomes_to_row(
        slice_trades["symbol"], slice_trades[SLICE_COLUMN], outcomes
    )


def _outcomes_to_row(
    symbol: pa.ChunkedArray, number: pa.ChunkedArray, outcomes: _Outcomes
) -> pa.Table:
    list_columns = {name: [column] for name, column in outcomes._asdict().items()}
    return pa.table({"symbol": symbol[:1], SLICE_COLUMN: number[:1], **list_columns})


def _iter_outcomes(parts: pa.Table) -> Iterator[_Outcomes]:
    for row in zip(*(parts[name] for name in _Outcomes._fields)):
        yield _Outcomes(*(list_scalar.values.to_numpy() for list_scalar in row))


def _compose_outcomes(parts: pa.Table, factor: float) -> pa.Table:
    composed = reduce(
        lambda acc, x: acc.then(x, factor), _iter_outcomes(parts.sort_by(SLICE_COLUMN))
    )
    return _outcomes_to_row(parts["symbol"], parts["stretch"], composed)


def _resolve_opening_states(
    parts: pa.Table, open_bar: tuple[int, float, float], factor: float
) -> pa.Table:
    parts, states = parts.sort_by(SLICE_COLUMN), []
    for outcomes in _iter_outcomes(parts):
        states.append(open_bar)
        num_closed, high, low = outcomes.meet(*open_bar[1:], factor)
        open_bar = (open_bar[0] + int(num_closed), float(high), float(low))
    columns = dict(zip(("bar_no", "high", "low"), map(list, zip(*states))))
    return pa.table(
        {"symbol": parts["symbol"], SLICE_COLUMN: parts[SLICE_COLUMN], **columns}
    )


def _build_partial_bars(
    slice_trades: pa.Table, state_row: pa.Table, factor: float
) -> pa.Table:
    """Compute a partial aggregate for each bar that overlaps the slice."""
    slice_trades = _sort_by_time(slice_trades)
    timestamps, prices, quantities = (
        slice_trades[name].to_numpy() for name in ("ts", "price", "qty")
    )
    bar_no, high, low = _get_open_bar_state(state_row)
    running_high = np.maximum.accumulate(prices)
    running_low = np.minimum.accumulate(prices)
    exceeds_range = (
        np.maximum(running_high, high) > np.minimum(running_low, low) * factor
    )
    starts = [0]
    start = np.r_[exceeds_range, True].argmax() + 1
    bar_ends = _find_bar_ends(prices, factor)
    while start < len(prices):
        starts.append(start)
        start = bar_ends[start] + 1
    ends = np.array([*starts[1:], len(prices)])
    return pa.table(
        {
            **{
                name: slice_trades[name][: len(starts)]
                for name in ("symbol", SLICE_COLUMN)
            },
            "bar_no": bar_no + np.arange(len(starts)),
            "trades": ends - starts,
            "first_ts": timestamps[starts],
            "last_ts": timestamps[ends - 1],
            "open": prices[starts],
            "high": np.maximum.reduceat(prices, starts),
            "low": np.minimum.reduceat(prices, starts),
            "close": prices[ends - 1],
            "qty": np.add.reduceat(quantities, starts),
        }
    )

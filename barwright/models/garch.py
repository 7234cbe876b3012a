"""GARCH(1,1) with variance targeting, fitted to every symbol by maximum likelihood.

All symbols use the same search and log-likelihood: a sum over segments of the history, each
initialised with the exact variance carried over from the preceding segments. Only the execution
differs. A single-segment history is fitted within one task, while longer histories take one
distributed pass over all segments per search step. Segment length therefore does not affect the fit.
"""

from collections.abc import Iterable, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.clock import floor_div
from barwright.operators.history import to_calendar_series, epoch_day
from barwright.operators.summaries import SymbolSummary
from barwright.session import materialize

MAX_PERSISTENCE = 0.999
SEGMENT_RETURNS = 200_000

# Search coordinates: memory = log(1 - beta) and share = logit(alpha / (MAX_PERSISTENCE - beta)).
_MEMORY_GRID, _MEMORY_STEP = np.linspace(
    np.log(1 - MAX_PERSISTENCE), 0, 24, retstep=True
)
_SHARE_GRID, _SHARE_STEP = np.linspace(-9, 9, 19, retstep=True)
# The likelihood can be multimodal, so hill climbing starts from up to this many local maxima.
_MAX_PEAKS = 3
_NEIGHBOUR_OFFSETS = np.array([0, -1, 1, -2, 2])
_MIN_IMPROVEMENT = 1e-3
_FLAT_TOLERANCE = 0.02

_FIT_SCHEMA = (
    "symbol string, alpha double, beta double, kernel double, next_variance double"
)
_SEARCH_SCHEMA = "symbol string, climbers array<array<double>>, done boolean"
_CARRY_SCHEMA = (
    "symbol string, segment long, climbers array<array<double>>, carries array<double>"
)


class _HillClimber(NamedTuple):
    """The state of one local search. `stride` is the step size in grid units, or 0 once converged."""

    kernel: float
    memory: float
    share: float
    stride: float


def fit_garch(
    returns: DataFrame, min_returns: int = 400, segment_returns: int = SEGMENT_RETURNS
) -> DataFrame:
    """Fit each symbol's time-ordered `compute_minute_returns` output and forecast the next volatility."""
    squared_return = F.col("log_return") ** 2
    num_returns = F.col("returns")
    mean_square = F.col("mean_square")
    symbol_stats = SymbolSummary(
        returns.groupBy("symbol")
        .agg(F.count("*").alias("returns"), F.avg(squared_return).alias("mean_square"))
        .where((num_returns >= min_returns) & (mean_square > 0))
    )
    returns_with_stats = symbol_stats.add_to(returns, epoch_day())

    def select_squares(condition: Column) -> DataFrame:
        normalised_square = (squared_return / mean_square).alias("square")
        return returns_with_stats.where(condition).select(
            "symbol", "minute", normalised_square
        )

    is_multi_segment = num_returns > segment_returns
    fits = (
        select_squares(~is_multi_segment)
        .groupBy("symbol")
        .applyInArrow(_fit_in_memory, _FIT_SCHEMA)
    )
    if not symbol_stats.rows.where(is_multi_segment).isEmpty():
        fits = fits.union(
            _fit_in_passes(_segments(select_squares(is_multi_segment), segment_returns))
        )
    return symbol_stats.rows.join(fits, "symbol").select(
        *symbol_stats.rows.columns,
        "alpha",
        "beta",
        (F.col("kernel") - num_returns * F.log(2 * np.pi * mean_square) / 2).alias(
            "log_likelihood"
        ),
        F.sqrt(F.col("next_variance") * mean_square).alias("next_vol"),
    )


def _fit_in_memory(key: tuple, rows: pa.Table) -> pa.Table:
    squares = rows.sort_by("minute")["square"].to_numpy()
    climbers = []
    while not _has_converged(climbers):
        climbers = _advance_search(
            climbers, _evaluate_log_likelihood(climbers, squares, repeat(0.0))
        )
    return _build_fit_result(key, climbers, squares)


def _segments(squares: DataFrame, segment_length: int) -> DataFrame:
    """Split each symbol's squared returns into time-ordered segments of `segment_length`."""
    sorted_squares = F.sort_array(F.collect_list(F.struct("position", "square")))[
        "square"
    ]
    segment = floor_div(F.col("position") - 1, segment_length).alias("segment")
    numbered = to_calendar_series(squares).numbered("position").rows
    return numbered.groupBy("symbol", segment).agg(sorted_squares.alias("squares"))


def _carried(segments: DataFrame, search_states: DataFrame) -> DataFrame:
    """Add `climbers` and `carries`, the initial h for each candidate beta, to every segment.

    See `_excess_variance` for the definition of h.
    """

    @F.pandas_udf("array<double>")
    def final_excess_udf(climbers: pd.Series, squares: pd.Series) -> pd.Series:
        def compute_final_excess(
            stored: Sequence, segment_squares: np.ndarray
        ) -> list[float]:
            return [
                _excess_variance(segment_squares, beta)[-1]
                for _, beta in _candidate_parameters(_deserialize_climbers(stored))
            ]

        return pd.Series(map(compute_final_excess, climbers, squares))

    def propagate_carries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        betas = np.array(
            [
                beta
                for _, beta in _candidate_parameters(
                    _deserialize_climbers(summaries["climbers"][0].as_py())
                )
            ]
        )
        carries = [np.zeros(len(betas))]
        for size, final_excess in zip(
            summaries["size"].to_pylist(), summaries["closings"].to_pylist()
        ):
            carries.append(carries[-1] * betas**size + final_excess)
        return summaries.drop_columns(["size", "closings"]).append_column(
            "carries", [carries[:-1]]
        )

    summary_cols = F.size("squares").alias("size"), final_excess_udf(
        "climbers", "squares"
    ).alias("closings")
    summaries = segments.join(search_states, "symbol").select(
        "symbol", "segment", "climbers", *summary_cols
    )
    return segments.join(
        summaries.groupBy("symbol").applyInArrow(propagate_carries, _CARRY_SCHEMA),
        ["symbol", "segment"],
    )


def _fit_in_passes(segments: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def log_likelihood_udf(
        climbers: pd.Series, squares: pd.Series, carries: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(
                _evaluate_log_likelihood,
                map(_deserialize_climbers, climbers),
                squares,
                carries,
            )
        )

    def update_state(key: tuple, segment_kernels: pa.Table) -> pa.Table:
        kernels = np.sum(
            segment_kernels.sort_by("segment")["kernels"].to_pylist(), axis=0
        )
        climbers = _advance_search(
            _deserialize_climbers(segment_kernels["climbers"][0].as_py()), kernels
        )
        return pa.table(
            {"symbol": key, "climbers": [climbers], "done": [_has_converged(climbers)]}
        )

    def finalize_fit(key: tuple, last_segment: pa.Table) -> pa.Table:
        climbers, (carry,) = (
            _deserialize_climbers(last_segment["climbers"][0].as_py()),
            last_segment["carries"][0].as_py(),
        )
        return _build_fit_result(
            key, climbers, last_segment["squares"][0].values.to_numpy(), carry
        )

    segments = materialize(segments)
    is_done = F.col("done")
    last_segment_keys = segments.groupBy("symbol").agg(
        F.max("segment").alias("segment")
    )
    initial_state = {
        "climbers": F.array().cast("array<array<double>>"),
        "done": F.lit(False),
    }
    search_states = last_segment_keys.select("symbol").withColumns(initial_state)
    while not search_states.where(~is_done).isEmpty():
        kernels = log_likelihood_udf("climbers", "squares", "carries").alias("kernels")
        active_segments = _carried(segments, search_states.where(~is_done))
        grouped = active_segments.select(
            "symbol", "segment", "climbers", kernels
        ).groupBy("symbol")
        search_states = materialize(
            grouped.applyInArrow(update_state, _SEARCH_SCHEMA).union(
                search_states.where(is_done)
            )
        )
    last_segments = _carried(segments, search_states).join(
        last_segment_keys, ["symbol", "segment"]
    )
    return last_segments.groupBy("symbol").applyInArrow(finalize_fit, _FIT_SCHEMA)


def _deserialize_climbers(stored: Sequence[Sequence[float]]) -> list[_HillClimber]:
    return [_HillClimber(*values) for values in stored]


def _has_converged(climbers: list[_HillClimber]) -> bool:
    return bool(climbers) and not any(climber.stride for climber in climbers)


def _build_fit_result(
    key: tuple,
    climbers: list[_HillClimber],
    latest_squares: np.ndarray,
    carry: float = 0.0,
) -> pa.Table:
    best = max(climbers)
    alpha, beta = _to_garch_parameters(best.memory, best.share)
    next_variance = 1 + alpha * _excess_variance(latest_squares, beta, carry)[-1]
    fit = {
        "alpha": alpha,
        "beta": beta,
        "kernel": best.kernel,
        "next_variance": next_variance,
    }
    return pa.table({"symbol": key, **{name: [value] for name, value in fit.items()}})


def _to_garch_parameters(
    memory: float, shares: np.ndarray | float
) -> tuple[np.ndarray, float]:
    beta = float(np.clip(1 - np.exp(memory), 0, MAX_PERSISTENCE))
    # The (1 - 1e-12) factor keeps alpha + beta within MAX_PERSISTENCE despite rounding error.
    return (MAX_PERSISTENCE - beta) * (1 - 1e-12) / (1 + np.exp(-shares)), beta


def _excess_variance(
    squares: np.ndarray, beta: float, carry: float = 0.0
) -> np.ndarray:
    """Return h such that the variances, including the one-step-ahead forecast, are 1 + alpha * h."""
    excess = np.concatenate([[carry], squares - 1])
    lag, weight = 1, beta
    while lag < len(excess) and weight > 0:
        excess[lag:] += weight * excess[:-lag]
        lag, weight = 2 * lag, weight * weight
    return excess


def _local_grid(climber: _HillClimber) -> tuple[np.ndarray, np.ndarray]:
    offsets = climber.stride * _NEIGHBOUR_OFFSETS
    memories = np.clip(climber.memory + _MEMORY_STEP * offsets, _MEMORY_GRID[0], 0)
    return memories, np.clip(climber.share + _SHARE_STEP * offsets, -30, 30)


def _candidate_parameters(
    climbers: list[_HillClimber],
) -> list[tuple[np.ndarray, float]]:
    """Return the (alphas, beta) pairs to evaluate next.

    These are the full grid on the first step, then the local grid around each active climber,
    and only the best point once the search has converged.
    """
    if _has_converged(climbers):
        return [_to_garch_parameters(max(climbers).memory, max(climbers).share)]
    grids = [_local_grid(climber) for climber in climbers if climber.stride]
    return [
        _to_garch_parameters(memory, shares)
        for memories, shares in grids or [(_MEMORY_GRID, _SHARE_GRID)]
        for memory in memories
    ]


def _evaluate_log_likelihood(
    climbers: list[_HillClimber], squares: np.ndarray, carries: Iterable[float]
) -> np.ndarray:
    """Compute a segment's log-likelihood at the `_candidate_parameters`, omitting constant terms."""
    kernels = []
    for (alphas, beta), carry in zip(_candidate_parameters(climbers), carries):
        variances = 1 + np.outer(alphas, _excess_variance(squares, beta, carry)[:-1])
        kernels.append(-(np.log(variances) + squares / variances).sum(axis=1) / 2)
    return np.concatenate(kernels)


def _advance_search(
    climbers: list[_HillClimber], kernels: np.ndarray
) -> list[_HillClimber]:
    """Advance the search one step, given `_evaluate_log_likelihood` summed over all segments."""
    if not climbers:
        return _highest_peaks(kernels.reshape(len(_MEMORY_GRID), len(_SHARE_GRID)))
    local_kernels = iter(
        kernels.reshape(-1, len(_NEIGHBOUR_OFFSETS), len(_NEIGHBOUR_OFFSETS))
    )
    return [
        _hill_climb_step(climber, next(local_kernels)) if climber.stride else climber
        for climber in climbers
    ]


def _highest_peaks(kernels: np.ndarray) -> list[_HillClimber]:
    padded = np.pad(kernels, 1, constant_values=-np.inf)
    neighbourhood_max = np.lib.stride_tricks.sliding_window_view(padded, (3, 3)).max(
        axis=(2, 3)
    )
    peaks = [
        _HillClimber(kernels[row, column], _MEMORY_GRID[row], _SHARE_GRID[column], 0.5)
        for row, column in np.argwhere(kernels >= neighbourhood_max)
    ]
    return sorted(peaks, reverse=True)[:_MAX_PEAKS]


def _hill_climb_step(climber: _HillClimber, kernels: np.ndarray) -> _HillClimber:
    """Move to the best point on the local grid.

    Keep the stride if that point is on the boundary and improves the likelihood enough.
    Otherwise halve the stride, or stop if the likelihood is flat across the grid.
    """
    row, column = np.unravel_index(kernels.argmax(), kernels.shape)
    best, (memories, shares) = kernels[row, column], _local_grid(climber)
    on_boundary = (
        max(abs(_NEIGHBOUR_OFFSETS[row]), abs(_NEIGHBOUR_OFFSETS[column]))
        == _NEIGHBOUR_OFFSETS.max()
    )
    if on_boundary and best - kernels[0, 0] >= _MIN_IMPROVEMENT:
        stride = climber.stride
    else:
        stride = climber.stride / 2 if best - kernels.min() > _FLAT_TOLERANCE else 0.0
    return _HillClimber(best, memories[row], shares[column], stride)

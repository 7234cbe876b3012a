"""Sliding windows with a fixed lookback, computed in blocks sized according to that lookback.

Positions are integers, such as minutes or row numbers, and a key has a bounded number of rows
per position. Block size is therefore bounded regardless of history length or key skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.clock import floor_div
from barwright.functions.folds import MergeableAggregate

_BLOCK_WIDTH = 1_440


def _assign_overlapping_blocks(
    df: DataFrame, position_col: str, lookback: int, block_width: int
) -> DataFrame:
    """Assign each row to a block, and copy it to the next block if within that one's lookback."""
    is_in_overlap = F.pmod(position_col, F.lit(block_width)) >= block_width - lookback
    copy_flags = F.when(is_in_overlap, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    block_id = floor_div(position_col, block_width) + F.col("_lent").cast("int")
    return df.withColumn("_lent", F.explode(copy_flags)).withColumn("_block", block_id)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most `lookback` positions before the current row.

    `build_columns` receives the window, ordered by `position_col`, and defines its own frames.
    """
    blocks_df = _assign_overlapping_blocks(
        df, position_col, lookback, max(_BLOCK_WIDTH, 8 * lookback)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    return (
        blocks_df.withColumns(dict(build_columns(window)))
        .filter(~F.col("_lent"))
        .drop("_lent", "_block")
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add per-key aggregates over the current position and the `window_size - 1` preceding ones.

    Spark recomputes a sliding frame for every row. With blocks of exactly `window_size`, the
    frame is a suffix of the previous block plus a prefix of the current one. These are two
    running aggregates, whose cost is independent of the window size and which need no subtraction.
    """
    blocks_df = _assign_overlapping_blocks(
        df, position_col, window_size, window_size
    ).withColumn("_offset", F.pmod(position_col, F.lit(window_size)))
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_copy = F.col("_lent")
    rolling_cols = {
        name: agg.join(
            agg.aggregate(F.when(is_copy, agg.value)).over(suffix_window),
            agg.aggregate(F.when(~is_copy, agg.value)).over(prefix_window),
        )
        for name, agg in aggregates.items()
    }
    return (
        blocks_df.withColumns(rolling_cols)
        .filter(~is_copy)
        .drop("_lent", "_block", "_offset")
    )

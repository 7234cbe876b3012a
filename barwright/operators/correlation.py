"""Find correlated symbols using exact pairwise correlations of their returns.

The correlation matrix is computed by block matrix multiplication: symbols are hashed into
blocks, and each task multiplies the returns of two blocks, one day at a time, to produce a tile.
Task memory depends only on the block size. Symbol pairs exist only as cells of a tile, and each
task emits just a few rows per symbol.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.components import connected_components
from barwright.operators.ranking import top_n_per_group
from barwright.session import materialize

BLOCK_SYMBOLS = 1_024
MIN_COMMON_MINUTES = 60

_MAX_TASKS = 20_000
_MINUTES_PER_DAY = clock.MINUTES_PER_DAY
# A variance this small relative to the mean square is rounding error on a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Correlations equal to this many decimals are tied, so rounding error does not affect ranking.
_TIE_DECIMALS = 12


class _Tile(NamedTuple):
    """One tile of the correlation matrix, with symbols sorted in code-point order.

    `correlation` is NaN for self-pairs and for pairs with zero variance or too few common minutes.
    """

    rows: np.ndarray
    columns: np.ndarray
    common: np.ndarray
    correlation: np.ndarray
    diagonal: bool

    def from_both_sides(self) -> Iterator["_Tile"]:
        yield self
        if not self.diagonal:
            yield _Tile(
                self.columns, self.rows, self.common.T, self.correlation.T, False
            )


def find_correlated_peers(
    returns: DataFrame,
    top_n: int = 3,
    *,
    min_minutes: int = MIN_COMMON_MINUTES,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's `top_n` peers by correlation of returns over their common minutes.

    `returns` is the output of `compute_minute_returns`.
    """

    def select_top_peers(tile: _Tile) -> Iterator[pd.DataFrame]:
        for view in tile.from_both_sides():
            ranked_indices = np.argsort(
                -view.correlation.round(_TIE_DECIMALS), axis=1, kind="stable"
            )
            column_indices = ranked_indices[:, :top_n].ravel()
            row_indices = np.repeat(
                np.arange(len(view.rows)), min(top_n, len(view.columns))
            )
            yield pd.DataFrame(
                {
                    "symbol": view.rows[row_indices],
                    "peer": view.columns[column_indices],
                    "common_minutes": view.common[row_indices, column_indices].astype(
                        np.int64
                    ),
                    "correlation": view.correlation[row_indices, column_indices],
                }
            ).dropna()

    schema = "symbol string, peer string, common_minutes long, correlation double"
    candidates = _map_correlation_tiles(
        _group_returns_by_day(returns),
        select_top_peers,
        schema,
        min_minutes,
        block_symbols,
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("correlation", _TIE_DECIMALS).desc(), "peer"
    )
    ranked = top_n_per_group(candidates, rank_window, top_n)
    return ranked.select("symbol", "rank", "peer", "common_minutes", "correlation")


def find_correlation_clusters(
    returns: DataFrame,
    threshold: float = 0.5,
    *,
    min_minutes: int = MIN_COMMON_MINUTES,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with correlation >= `threshold`.

    Each cluster is labelled with its first symbol in sort order. `links` is the symbol's degree:
    the number of its correlations that meet the threshold.
    """

    def build_spanning_forest(tile: _Tile) -> Iterator[pd.DataFrame]:
        adjacency = tile.correlation >= threshold
        symbols = tile.rows
        if not tile.diagonal:
            symbols = np.concatenate([tile.rows, tile.columns])
            zero_blocks = [np.zeros((size, size), bool) for size in adjacency.shape]
            adjacency = np.block(
                [[zero_blocks[0], adjacency], [adjacency.T, zero_blocks[1]]]
            )
        forest = pd.DataFrame(
            {
                "left": symbols,
                "right": symbols[_find_component_roots(adjacency)],
                "links": adjacency.sum(axis=1),
            }
        )
        yield forest[forest["links"] > 0]

    returns_by_day = _group_returns_by_day(returns)
    schema = "left string, right string, links long"
    forests = materialize(
        _map_correlation_tiles(
            returns_by_day, build_spanning_forest, schema, min_minutes, block_symbols
        )
    )
    roots = connected_components(forests).withColumnRenamed("node", "symbol")
    members = (
        returns_by_day.select("symbol", F.lit(0).alias("links"))
        .union(forests.select("left", "links"))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(roots, "symbol", "left")
        .withColumn("cluster", F.coalesce("root", "symbol"))
    )
    cluster_sizes = roots.groupBy(F.col("root").alias("cluster")).agg(
        (F.count("*") + 1).alias("size")
    )
    return members.join(cluster_sizes, "cluster", "left").select(
        "symbol", "cluster", F.coalesce("size", F.lit(1)).alias("cluster_size"), "links"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _group_returns_by_day(returns: DataFrame) -> DataFrame:
    minute_of_day = F.pmod("minute", F.lit(_MINUTES_PER_DAY)).cast("short")
    returns_by_day = returns.groupBy(
        "symbol", clock.floor_div("minute", _MINUTES_PER_DAY).alias("day")
    ).agg(
        F.collect_list(F.struct(minute_of_day.alias("offset"), "log_return")).alias(
            "cells"
        )
    )
    array_columns = {
        "offsets": F.col("cells.offset"),
        "returns": F.col("cells.log_return"),
    }
    return materialize(returns_by_day.withColumns(array_columns).drop("cells"))


def _map_correlation_tiles(
    returns_by_day: DataFrame,
    tile_fn: Callable[[_Tile], Iterable[pd.DataFrame]],
    schema: str,
    min_minutes: int,
    block_symbols: int,
) -> DataFrame:
    num_symbols = returns_by_day.agg(F.approx_count_distinct("symbol")).first()[0]
    parallelism = returns_by_day.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_symbols / block_symbols),
        min(math.isqrt(2 * parallelism), num_symbols),
        1,
    )

    symbol_block = F.pmod(F.xxhash64("symbol"), F.lit(num_blocks))
    other_block = F.col("other")
    row_block = F.least(symbol_block, other_block)
    column_block = F.greatest(symbol_block, other_block)
    replicated = returns_by_day.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    ).select(
        (F.shiftright(column_block * (column_block + 1), 1) + row_block)
        .cast("int")
        .alias("tile"),
        (symbol_block == row_block).alias("is_row"),
        (symbol_block == column_block).alias("is_column"),
        *returns_by_day.columns,
    )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, tile_rows in groupby(rows, attrgetter("tile")):
            tile = _correlate_tile(tile_rows, min_minutes)
            if tile.correlation.size:
                yield from tile_fn(tile)

    num_partitions = min(num_blocks * (num_blocks + 1) // 2, _MAX_TASKS)
    partitioned = replicated.repartitionById(
        num_partitions, "tile"
    ).sortWithinPartitions("tile", "day")
    return partitioned.mapInPandas(process_partition, schema)


def _to_dense_matrices(
    rows: list, symbol_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build symbol-by-minute matrices of one day's returns and their presence mask.

    Unseen symbols are added to `symbol_index` in place.
    """
    for row in rows:
        symbol_index.setdefault(row.symbol, len(symbol_index))
    values, mask = np.zeros((2, len(symbol_index), _MINUTES_PER_DAY))
    for row in rows:
        values[symbol_index[row.symbol], row.offsets] = row.returns
        mask[symbol_index[row.symbol], row.offsets] = 1
    return values, mask


def _correlate_tile(tile_rows: Iterable, min_minutes: int) -> _Tile:
    row_index, column_index = {}, {}
    sums, is_diagonal = np.zeros((6, 0, 0)), False
    for _, day_rows in groupby(tile_rows, attrgetter("day")):
        day_rows = list(day_rows)
        is_diagonal = day_rows[0].is_row and day_rows[0].is_column
        x, has_x = _to_dense_matrices(
            [row for row in day_rows if row.is_row], row_index
        )
        y, has_y = _to_dense_matrices(
            [row for row in day_rows if row.is_column], column_index
        )
        updated_sums = np.stack(
            [
                has_x @ has_y.T,
                x @ has_y.T,
                has_x @ y.T,
                x**2 @ has_y.T,
                has_x @ (y**2).T,
                x @ y.T,
            ]
        )
        updated_sums[:, : sums.shape[1], : sums.shape[2]] += sums
        sums = updated_sums

    row_symbols, column_symbols = (
        np.array(sorted(index), dtype=object) for index in (row_index, column_index)
    )
    sort_indices = np.ix_(
        range(6),
        [row_index[s] for s in row_symbols],
        [column_index[s] for s in column_symbols],
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums[sort_indices]
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    has_variance = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * sum_xx) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * sum_yy
    )
    denominator = np.sqrt(
        np.where(has_variance & (n >= min_minutes), scaled_var_x * scaled_var_y, np.nan)
    )
    correlation = np.clip((n * sum_xy - sum_x * sum_y) / denominator, -1, 1)
    if is_diagonal:
        correlation = (correlation + correlation.T) / 2
        np.fill_diagonal(correlation, np.nan)
    return _Tile(row_symbols, column_symbols, n, correlation, is_diagonal)

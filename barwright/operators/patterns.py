"""Approximate nearest neighbor search for each symbol's latest price shape across all symbols' history.

Shapes are stored in an inverted file (IVF) index: each is assigned to the cell of its nearest k-means
centroid, and the number of cells grows with the square root of the shape count. A query computes exact
distances only within its nearest cells, so the fraction of the history it scans falls as the history grows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.operators.ranking import top_n_per_group
from barwright.operators.returns import closes
from barwright.session import materialize

DEFAULT_PROBES = 12

# Centroids are sent to every task, so their count is capped. They are fitted on a sample sized per cell.
_MAX_CELLS = 8_192
_SAMPLES_PER_CELL = 24
_KMEANS_ITERATIONS = 6
_START_QUANTILES = 200
# Limit on both the shapes and the queries compared in one task; larger cells are sharded by hash.
_DEFAULT_GROUP_ROWS = 16_384
_QUERIES_AT_ONCE = 256

_MATCH_SCHEMA = (
    "symbol string, start long, match_symbol string, match_start long, distance double"
)


def extract_price_shapes(trade_bars: DataFrame, length: int = 30) -> DataFrame:
    """Return the `start` minute and z-normalized closes of each symbol's complete, non-constant periods."""
    periods = (
        closes(trade_bars)
        .groupBy("symbol", clock.floor_to_multiple("minute", length).alias("start"))
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "close_price"))).alias(
                "bars"
            ),
            F.avg("close_price").alias("mean"),
            F.stddev_pop("close_price").alias("deviation"),
        )
        .where((F.size("bars") == length) & (F.col("deviation") > 0))
    )
    mean, stddev = F.col("mean"), F.col("deviation")
    shape = F.transform("bars.close_price", lambda close: (close - mean) / stddev)
    return periods.select("symbol", "start", shape.alias("shape"))


class ShapeIndex:
    """IVF index over the output of `extract_price_shapes`, with each symbol's latest shape as a query."""

    def __init__(self, shapes: DataFrame):
        shapes = materialize(shapes)
        percentiles = [
            step / _START_QUANTILES for step in range(1, _START_QUANTILES + 1)
        ]
        num_shapes, self.symbols, start_quantiles = shapes.agg(
            F.count("*"),
            F.approx_count_distinct("symbol"),
            F.percentile_approx("start", percentiles),
        ).first()
        self._starts = np.array(start_quantiles or [])
        num_cells = min(math.isqrt(num_shapes) + 1, _MAX_CELLS)
        sample_df = shapes.orderBy(F.xxhash64("symbol", "start")).limit(
            num_cells * _SAMPLES_PER_CELL
        )
        sample = sample_df.select("shape").toArrow()["shape"].to_numpy()
        self.centres = centroids = _fit_centroids(sample, num_cells)

        @F.pandas_udf("int")
        def assign_cell(shape: pd.Series) -> pd.Series:
            return pd.Series(_find_nearest_centroid(np.stack(shape), centroids))

        self.filed = materialize(shapes.withColumn("cell", assign_cell("shape")))
        latest = F.max_by(F.struct("start", "shape"), "start").alias("latest")
        self.queries = shapes.groupBy("symbol").agg(latest).select("symbol", "latest.*")

    def probing(self, queries: DataFrame, probes: float) -> DataFrame:
        """Explode each query into one row per `cell` to probe.

        Only earlier shapes are candidates, so the probe count is scaled to give every query about
        as many: a query preceded by a tenth of the history probes ten times `probes` cells.
        """
        centroids = self.centres
        start_quantiles = self._starts

        @F.pandas_udf("array<int>")
        def find_nearest_cells(shape: pd.Series, start: pd.Series) -> pd.Series:
            earlier_fraction = np.maximum(
                np.searchsorted(start_quantiles, start) / _START_QUANTILES, 1e-9
            )
            probe_counts = np.minimum(
                np.ceil(probes / earlier_fraction), len(centroids)
            ).astype(int)
            distances = (
                _squared_distances(vector[None], centroids)[0] for vector in shape
            )
            return pd.Series(
                [
                    np.argsort(dist)[:count]
                    for dist, count in zip(distances, probe_counts)
                ]
            )

        return queries.withColumn(
            "cell", F.explode_outer(find_nearest_cells("shape", "start"))
        )


def find_similar_patterns(
    shapes: DataFrame,
    top_k: int = 5,
    probes: float = DEFAULT_PROBES,
    group_rows: int = _DEFAULT_GROUP_ROWS,
) -> DataFrame:
    """Find the approximate `top_k` earlier shapes nearest to each symbol's latest, with exact distances.

    `shapes` is the output of `extract_price_shapes`. More `probes` improve recall, and `math.inf` makes
    the search exact. A query with fewer than `top_k` matches in its cells falls back to searching all cells.
    """
    index = ShapeIndex(shapes)
    num_query_parts = max(1, math.ceil(index.symbols / group_rows))

    def search(queries: DataFrame, num_probes: float) -> DataFrame:
        query_cells = index.probing(queries, num_probes)
        return _select_top_matches(
            _search_cells(query_cells, index.filed, top_k, group_rows, num_query_parts),
            top_k,
        )

    matches = materialize(search(index.queries, probes))
    complete_symbols = matches.where(F.col("rank") == top_k).select("symbol")
    fallback_matches = search(
        index.queries.join(complete_symbols, "symbol", "left_anti"), math.inf
    )
    return (
        matches.join(complete_symbols, "symbol", "left_semi")
        .unionByName(fallback_matches)
        .select(
            "symbol",
            "rank",
            clock.epoch_minute_to_timestamp("start").alias("query_start"),
            "match_symbol",
            clock.epoch_minute_to_timestamp("match_start").alias("match_start"),
            "distance",
        )
    )


def _select_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    distance_window = Window.partitionBy("symbol").orderBy(
        "distance", "match_symbol", "match_start"
    )
    return top_n_per_group(matches, distance_window, top_k)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def _find_nearest_centroid(shapes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(shapes, len(shapes) // _QUERIES_AT_ONCE + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit k-means with Lloyd's algorithm, initialized from the first shapes of a shuffled sample."""
    if not len(sample):
        return np.empty((0, 0))
    shapes = np.stack(sample)
    centroids = np.unique(shapes[:num_cells], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = (
            pd.DataFrame(shapes)
            .groupby(_find_nearest_centroid(shapes, centroids))
            .mean()
            .to_numpy()
        )
    return centroids


def _search_cells(
    probes: DataFrame,
    indexed_shapes: DataFrame,
    top_k: int,
    group_rows: int,
    num_query_parts: int,
) -> DataFrame:
    """Find each probe's nearest earlier shapes in every shard of its cell."""
    # Small enough to broadcast: one row per centroid.
    shard_counts = F.broadcast(
        indexed_shapes.groupBy("cell").agg(
            F.ceil(F.count("*") / group_rows).cast("int").alias("shards")
        )
    )
    key_hash = F.hash("symbol", "start")
    queries = probes.join(shard_counts, "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.pmod(key_hash, F.lit(num_query_parts)).alias("part"),
        "symbol",
        "start",
        "shape",
    )
    candidates = indexed_shapes.join(shard_counts, "cell").select(
        F.col("cell").alias("cell"),
        F.pmod(key_hash, "shards").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_query_parts - 1))).alias("part"),
        F.col("symbol").alias("match_symbol"),
        F.col("start").alias("match_start"),
        F.col("shape").alias("match_shape"),
    )
    group_keys = ("cell", "shard", "part")
    cogrouped = queries.groupBy(*group_keys).cogroup(candidates.groupBy(*group_keys))
    return cogrouped.applyInPandas(
        lambda left, right: _find_nearest_neighbors(left, right, top_k), _MATCH_SCHEMA
    )


def _find_nearest_neighbors(
    queries: pd.DataFrame, candidates: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_shapes = np.stack(queries["shape"])
    candidate_shapes = np.stack(candidates["match_shape"])
    query_starts = queries["start"].to_numpy()
    candidate_starts = candidates["match_start"].to_numpy()
    k = min(top_k, len(candidates))
    query_idx_chunks, candidate_idx_chunks = [], []
    for offset in range(0, len(queries), _QUERIES_AT_ONCE):
        chunk = slice(offset, offset + _QUERIES_AT_ONCE)
        sq_distances = _squared_distances(query_shapes[chunk], candidate_shapes)
        sq_distances[candidate_starts >= query_starts[chunk, None]] = np.inf
        candidate_idx = np.argpartition(sq_distances, k - 1, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(sq_distances)), k)
        is_earlier = np.isfinite(sq_distances[query_idx, candidate_idx])
        query_idx_chunks.append(offset + query_idx[is_earlier])
        candidate_idx_chunks.append(candidate_idx[is_earlier])
    query_idx = np.concatenate(query_idx_chunks)
    candidate_idx = np.concatenate(candidate_idx_chunks)
    return pd.DataFrame(
        {
            "symbol": queries["symbol"].to_numpy()[query_idx],
            "start": query_starts[query_idx],
            "match_symbol": candidates["match_symbol"].to_numpy()[candidate_idx],
            "match_start": candidate_starts[candidate_idx],
            "distance": np.linalg.norm(
                query_shapes[query_idx] - candidate_shapes[candidate_idx], axis=1
            ),
        }
    )

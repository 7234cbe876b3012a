"""Market regime detection using k-means on the hourly features of all symbols.

k-means needs many restarts to find a good solution, and each restart takes many iterations. The
restarts therefore run on a weighted grid of bounded size that Spark aggregates from all rows, and
only the best solution is refined on the full dataset.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.functions.numbers import all_finite, all_positive
from barwright.operators.history import with_minute
from barwright.sources.files import Folder

FEATURES = ("mean_range", "log_turnover", "buy_share")

_MAX_CELLS = 4_096
# Candidate grid step sizes, as base-2 exponents. Steps are measured in standard deviations.
_STEP_POWERS = [*range(-44, -8, 3), *range(-8, 8), *range(8, 24, 3)]
_NUM_RESTARTS = 40
_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 0.002
_MODEL_FILE = "regimes.json"


def hourly_features(trade_bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute price range, turnover and buy share per symbol and hour with at least `min_bars` valid bars."""
    is_valid = all_positive(
        "high_price", "low_price", "close_price", "total_qty"
    ) & all_finite("buy_qty")
    close = F.col("close_price")
    hourly_df = (
        with_minute(trade_bars.filter(is_valid))
        .groupBy("symbol", clock.floor_to_multiple("minute", 60).alias("hour"))
        .agg(
            F.count("*").alias("bars"),
            F.avg((F.col("high_price") - F.col("low_price")) / close).alias(
                "mean_range"
            ),
            F.log(F.avg(close * F.col("total_qty"))).alias("log_turnover"),
            (F.sum("buy_qty") / F.sum("total_qty")).alias("buy_share"),
        )
    )
    return hourly_df.filter(F.col("bars") >= min_bars).select(
        "symbol", clock.epoch_minute_to_timestamp("hour").alias("hour_start"), *FEATURES
    )


@dataclass(frozen=True)
class RegimeModel:
    """Feature scaling parameters and standardised centroids, ordered by ascending `mean_range`."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegimeModel":
        return cls(**Folder(spark, path).read_json(_MODEL_FILE))

    def scaled(self) -> list[Column]:
        """Return the features as z-scores, using 0 for constant features."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def regime(self) -> Column:
        """Return the 1-based index of the nearest centroid for each row of `hourly_features`."""
        scaled_features = self.scaled()
        sq_distances = [
            sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid))
            for centroid in self.centres
        ]
        return F.array_position(
            F.array(*sq_distances), F.array_min(F.array(*sq_distances))
        ).cast("int")


def fit_regimes(hourly_df: DataFrame, num_regimes: int = 4) -> RegimeModel:
    """Cluster `hourly_features` output. The input is scanned repeatedly and should be materialised."""
    num_rows, *moments = hourly_df.agg(
        F.count("*"), *map(F.avg, FEATURES), *map(F.stddev_pop, FEATURES)
    ).first()
    num_features = len(FEATURES)
    if num_rows == 0:
        return RegimeModel(
            [0.0] * num_features, [0.0] * num_features, [[0.0] * num_features]
        )
    model = RegimeModel(moments[:num_features], moments[num_features:], [])
    points, weights = _aggregate_to_grid(hourly_df, model.scaled())
    rng = np.random.default_rng(0)
    trials = [
        _run_lloyd(
            points,
            weights,
            _init_centroids(
                points, weights, num_regimes, rng, spread=bool(restart % 2)
            ),
        )
        for restart in range(_NUM_RESTARTS)
    ]
    centroids = min(trials, key=lambda trial: trial[0])[1]
    return _refine_centroids(
        hourly_df, replace(model, centres=centroids.tolist()), num_rows
    )


def _aggregate_to_grid(
    hourly_df: DataFrame, scaled_features: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occupied cell's mean and row count, on the finest grid within about `_MAX_CELLS`."""

    def to_grid_cell(power: Column) -> Column:
        return F.array(
            *[F.rint(feature / F.pow(2.0, power)) + 0.0 for feature in scaled_features]
        )

    grids = hourly_df.withColumn("power", F.explode(F.lit(_STEP_POWERS))).groupBy(
        "power"
    )
    cell_counts = grids.agg(
        F.approx_count_distinct(to_grid_cell(F.col("power"))).alias("cells")
    )
    finest_power = (
        cell_counts.filter(F.col("cells") <= _MAX_CELLS).agg(F.min("power")).first()[0]
    )
    summary = F.array(*map(F.avg, scaled_features), F.count("*")).alias("summary")
    rows = (
        hourly_df.groupBy(to_grid_cell(F.lit(finest_power)))
        .agg(summary)
        .select("summary")
        .collect()
    )
    cells = np.array(sorted(row["summary"] for row in rows))
    return cells[:, :-1], cells[:, -1]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum((x[:, None] - c) ** 2 for x, c in zip(points.T, centroids.T))


def _init_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    spread: bool,
) -> np.ndarray:
    """Pick distinct initial centroids by k-means++ if `spread`, else by weighted random sampling."""
    indices, sampling_weights = [], weights
    while len(indices) < num_clusters and sampling_weights.any():
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = _squared_distances(points, points[indices]).min(axis=1)
        sampling_weights = weights * (
            min_sq_distances if spread else min_sq_distances > 0
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return the cost and centroids. An empty cluster gives infinite cost."""
    for _ in range(_MAX_PASSES):
        sq_distances = _squared_distances(points, centroids)
        membership = np.eye(len(centroids))[sq_distances.argmin(axis=1)].T * weights
        if not membership.any(axis=1).all():
            return np.inf, centroids
        previous_centroids = centroids
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        if np.array_equal(previous_centroids, centroids):
            break
    return float(weights @ sq_distances.min(axis=1)), centroids


def _refine_centroids(
    hourly_df: DataFrame, model: RegimeModel, num_rows: int
) -> RegimeModel:
    """Run Lloyd's algorithm on the full dataset until an update reassigns almost no rows."""
    previous_model, feature_means = None, F.array(*map(F.avg, model.scaled()))
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            model.regime() != previous_model.regime() if previous_model else F.lit(True)
        )
        clusters = (
            hourly_df.groupBy(model.regime().alias("regime"))
            .agg(feature_means.alias("mean"), F.count_if(is_reassigned).alias("moved"))
            .collect()
        )
        if (
            sum(cluster["moved"] for cluster in clusters)
            <= _CONVERGENCE_TOLERANCE * num_rows
        ):
            break
        cluster_means = {cluster["regime"]: cluster["mean"] for cluster in clusters}
        centroids = [
            cluster_means.get(regime_id, centroid)
            for regime_id, centroid in enumerate(model.centres, 1)
        ]
        previous_model, model = model, replace(model, centres=centroids)
    else:
        previous_model = model
    # `model` holds the means of the clusters assigned by `previous_model`.
    order_by_range = np.argsort(
        [centroid[0] for centroid in model.centres], kind="stable"
    )
    return replace(
        previous_model,
        centres=[previous_model.centres[index] for index in order_by_range],
    )

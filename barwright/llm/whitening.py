"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is never materialized. Executors hold the vectors in blocks, and each product
the eigensolver requests takes one pass: blocks are centred, multiplied and summed by tree reduce.
Only a few vectors per component are transferred to or from the Spark driver.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numbers import all_finite
from barwright.llm.jacobi_davidson import leading_eigenpairs
from barwright.llm.plumbing import stored

# Below this many values per task, startup overhead outweighs the multiplication.
_VALUES_PER_TASK = 2**20
# A smaller share of the total variance is numerically indistinguishable from zero.
_MIN_VARIANCE_RATIO = 1e-18


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to `rows` vectors, with unit `components` as columns by descending `variances`.

    The mean is `origin + drift`, stored as two terms to preserve precision for vectors far from
    zero. `residuals` holds the eigenpair residuals, and `identity_error` is the largest measured
    absolute difference between the covariance of the whitened vectors and the identity matrix.
    """

    rows: int
    origin: np.ndarray
    drift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, vector: Column) -> Column:
        """Whiten `vector` into one value per component, or return null if it is invalid."""
        origin = self.origin
        drift = self.drift
        whitening_matrix = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = vectors.flatten().to_numpy().reshape(not_null.sum(), len(origin))
            offsets = np.append(
                0, np.cumsum(not_null) * whitening_matrix.shape[1]
            ).astype(np.int32)
            projected = ((matrix - origin - drift) @ whitening_matrix).ravel()
            return pa.ListArray.from_arrays(
                offsets, projected, mask=pa.array(~not_null)
            )

        is_valid = _is_finite_vector(vector) & (F.size(vector) == len(origin))
        # Mark the UDF nondeterministic so filter pushdown does not evaluate it a second time.
        return project.asNondeterministic()(
            F.when(is_valid, vector.cast("array<double>"))
        )


def filter_valid_vectors(
    df: DataFrame, column: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows whose vectors are valid for fitting, and the dimension of those vectors.

    Drops vectors that are null or empty, contain a null or non-finite element, or differ from the
    most common length. Ties for the most common length go to the largest.
    """
    finite_df = df.filter(_is_finite_vector(F.col(column)))
    length_counts = (
        finite_df.select(F.size(column).alias("length")).groupBy("length").count()
    )
    dimensions = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )
    return finite_df.filter(F.size(column) == dimensions), dimensions


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int = 16
) -> WhiteningModel:
    """Fit up to `components` components on `filter_valid_vectors` rows, using population covariance.

    Duplicate rows are each counted. Zero-variance directions cannot be scaled and are dropped, so
    too few or identical vectors yield fewer components, and empty input yields none. Components
    with equal variance form an arbitrary orthogonal basis of their eigenspace. Signs are normalized
    so that each component's largest-magnitude element is positive.
    """
    vectors, dimensions = filter_valid_vectors(
        df.select(F.col(column).alias("vector")), "vector"
    )
    if not dimensions:
        return WhiteningModel(
            0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0)
        )
    blocks, count = _to_matrix_blocks(vectors, dimensions)
    origin = _tree_sum(blocks.map(lambda block: block.sum(axis=0))) / count
    drift = _tree_sum(blocks.map(lambda block: (block - origin).sum(axis=0))) / count
    centred = blocks.map(lambda block: block - origin - drift).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        return _tree_sum(centred.map(lambda block: block.T @ (block @ matrix))) / count

    try:
        total_variance = (
            float(_tree_sum(centred.map(lambda block: np.square(block).sum()))) / count
        )
        variances, eigenvectors, residuals = leading_eigenpairs(
            multiply_by_covariance, dimensions, components
        )
        has_variance = variances > _MIN_VARIANCE_RATIO * total_variance
        variances, eigenvectors = variances[has_variance], _normalize_signs(
            eigenvectors[:, has_variance]
        )
        error = _identity_error(centred, count, eigenvectors / np.sqrt(variances))
    finally:
        centred.unpersist()
    return WhiteningModel(
        count,
        origin,
        drift,
        eigenvectors,
        variances,
        residuals[has_variance],
        total_variance,
        error,
    )


def squared_deviation(vector: Column, reference_df: DataFrame) -> Column:
    """Return the exact sum of (n x - S)² over a vector of longs, or null on long overflow.

    n is the number of vectors in the single column of `reference_df`, and S is their element-wise sum.
    """
    by_position = reference_df.select(F.posexplode(reference_df.columns[0])).groupBy(
        "pos"
    )
    sums = sorted(
        by_position.agg(
            F.count("*"), F.sum(F.col("col").cast("decimal(28,0)"))
        ).collect()
    )
    count = sums[0][1] if sums else 0
    # With S = n m + r, the term is n (x - m) - r, which stays small where n x could overflow.
    quotients, remainders = (
        F.lit([op(int(total), count) for _, _, total in sums]).cast("array<long>")
        for op in (operator.floordiv, operator.mod)
    )

    def scaled_deviation(element: Column, index: Column) -> Column:
        scaled = F.try_multiply(F.try_subtract(element, quotients[index]), F.lit(count))
        return F.try_subtract(scaled, remainders[index])

    def add_square(acc: Column, value: Column) -> Column:
        return F.try_add(acc, F.try_multiply(value, value))

    return F.aggregate(
        F.transform(vector, scaled_deviation), F.lit(0).cast("long"), add_square
    )


def _is_finite_vector(vector: Column) -> Column:
    values = vector.cast("array<double>")
    # array_contains returns null if the array has a null element, which also rejects the vector.
    return all_finite(F.array_min(values), F.array_max(values)) & ~F.array_contains(
        values, math.inf
    )


def _to_matrix_blocks(vectors: DataFrame, dimensions: int) -> tuple[RDD, int]:
    """Return an RDD of matrix blocks and the vector count. Lost blocks reload from shared storage."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["vector"].flatten().to_numpy().tobytes()
            yield pa.record_batch({"rows": [batch.num_rows], "numbers": [data]})

    doubles_df = vectors.select(F.col("vector").cast("array<double>").alias("vector"))
    blocks_df = stored(
        doubles_df.mapInArrow(serialize_batches, "rows long, numbers binary"),
        "vector-blocks",
    )
    count = blocks_df.agg(F.sum("rows")).first()[0]
    serialized_rdd = blocks_df.coalesce(
        math.ceil(count * dimensions / _VALUES_PER_TASK)
    ).rdd
    return (
        serialized_rdd.map(
            lambda row: np.frombuffer(row["numbers"]).reshape(-1, dimensions)
        ),
        count,
    )


def _tree_sum(rdd: RDD) -> np.ndarray:
    return rdd.treeReduce(operator.add, depth=2 if rdd.getNumPartitions() > 32 else 1)


def _normalize_signs(eigenvectors: np.ndarray) -> np.ndarray:
    max_abs_indices = np.abs(eigenvectors).argmax(axis=0, keepdims=True)
    return eigenvectors * np.sign(
        np.take_along_axis(eigenvectors, max_abs_indices, axis=0)
    )


def _identity_error(centred: RDD, count: int, whitening_matrix: np.ndarray) -> float:
    whitened = centred.map(lambda block: block @ whitening_matrix)
    covariance = _tree_sum(whitened.map(lambda block: block.T @ block)) / count
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

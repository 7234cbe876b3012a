"""Principal factors of returns across all symbols.

Let X be the minutes-by-symbols matrix of normalised returns. The factors are the leading
eigenvectors of X'X, computed by block Krylov iteration. X is stored as a DataFrame of tiles, and
the basis as a DataFrame with one row block per symbol bucket. Only the small Gram matrix of the
basis is collected, so driver memory limits neither the number of symbols nor the history length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.clock import MINUTES_PER_DAY
from barwright.operators.history import epoch_day
from barwright.operators.summaries import SymbolSummary
from barwright.session import cached, materialize

BUCKET_SYMBOLS = 256
BLOCK_WIDTH = 128

# Each pass truncates the basis to this many blocks of leading Ritz vectors, then adds one block.
_RETAINED_BLOCKS = 3
_STRIPES = 32
_TOLERANCE = 1e-6
_MAX_PASSES = 200
_TILE_KEYS = ["bucket", "day"]


def compute_factor_loadings(
    returns: DataFrame,
    num_factors: int = 3,
    min_returns: int = 60,
    bucket_symbols: int = BUCKET_SYMBOLS,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Compute each symbol's loadings on the leading factors of `compute_minute_returns` output.

    Each symbol's returns are scaled to unit norm, without centring. A factor's loadings form
    a unit vector whose largest-magnitude entry is positive. `bucket_symbols` controls the work
    per task, and `block_width` the work per pass.
    """
    returns = materialize(returns.select("symbol", "minute", "log_return"))
    norms = materialize(
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("size"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("norm"),
        )
        .filter((F.col("size") >= min_returns) & (F.col("norm") > 0))
    )
    num_symbols = norms.count()
    bucket = F.pmod(
        F.xxhash64("symbol"), F.lit(math.ceil(num_symbols / bucket_symbols) or 1)
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("symbol")) - 1
    )
    symbol_index = SymbolSummary(
        norms.withColumn("bucket", bucket).withColumn("place", index_in_bucket)
    )
    cell = F.struct(
        F.pmod("minute", F.lit(MINUTES_PER_DAY)).cast("int").alias("minute"),
        "place",
        (F.col("log_return") / F.col("norm")).alias("value"),
    )
    tile_groups = symbol_index.add_to(returns, epoch_day()).groupBy(
        "bucket", epoch_day().alias("day")
    )
    bucket_sizes = symbol_index.rows.groupBy("bucket").agg(F.count("*").alias("height"))
    with cached(tile_groups.agg(F.collect_list(cell).alias("cells"))) as tiles:
        eigenvalues, eigenvectors = _compute_eigenpairs(
            tiles, bucket_sizes, min(num_factors, num_symbols), block_width
        )

    weights = symbol_index.rows.join(eigenvectors, "bucket").select(
        "symbol", F.posexplode(F.col("rows")[F.col("place")]).alias("index", "weight")
    )
    weight, index = F.col("weight"), F.col("index")
    signed_norm = F.sqrt(F.sum(weight * weight)) * F.signum(
        F.max_by(weight, F.abs(weight))
    )
    factor_norms = F.broadcast(weights.groupBy("index").agg(signed_norm.alias("unit")))
    eigenvalue = F.lit([*map(float, eigenvalues), 0.0])[index]
    return weights.join(factor_norms, "index").select(
        "symbol",
        (index + 1).alias("factor"),
        F.try_divide(weight, F.col("unit")).alias("loading"),
        eigenvalue.alias("eigenvalue"),
        (eigenvalue / max(num_symbols, 1)).alias("explained_share"),
    )


def _compute_eigenpairs(
    tiles: DataFrame, bucket_sizes: DataFrame, num_pairs: int, block_width: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the leading eigenvalues of X'X and each bucket's `rows` of the eigenvectors.

    A bucket's `matrix` column holds its rows of [B, X'XB], where B is the basis. Every vector
    derived from the basis is a linear combination of those columns, represented by a small
    coefficient matrix.
    """
    if not num_pairs:
        return np.empty(0), bucket_sizes.select("bucket", F.lit([[0.0]]).alias("rows"))
    width = max(block_width, 2 * num_pairs + 2)
    num_retained = 0

    def init_random_block(row: dict) -> dict:
        rng = np.random.default_rng(row["bucket"])
        return row | {"matrix": rng.standard_normal((row["height"], width)).tobytes()}

    basis = _map_rows(bucket_sizes.withColumn("matrix", F.lit(b"")), init_random_block)
    coefficients = np.eye(width)
    for _ in range(_MAX_PASSES):
        basis = materialize(_extended(tiles, basis, coefficients, num_retained))
        gram = _compute_gram_matrix(basis)
        basis_size = len(gram) // 2
        whitening = _whitening_transform(gram[:basis_size, :basis_size])
        eigenvalues, rotation = np.linalg.eigh(
            whitening.T @ gram[:basis_size, basis_size:] @ whitening
        )
        top_indices = np.argsort(-eigenvalues)[: _RETAINED_BLOCKS * width]
        eigenvalues = eigenvalues[top_indices]
        ritz = whitening @ rotation[:, top_indices]
        num_retained = len(top_indices)
        vectors = np.vstack([ritz, 0 * ritz])
        images = np.vstack([0 * ritz, ritz])
        residuals = (images - vectors * eigenvalues)[:, :width]
        residual_gram = residuals.T @ gram @ residuals
        # Rounding error in the Gram matrix masks residuals far below the largest eigenvalue.
        tolerances = np.maximum(
            _TOLERANCE * eigenvalues[:num_pairs], 2e-7 * eigenvalues[0]
        )
        if np.all(residual_gram.diagonal()[:num_pairs] <= tolerances**2):
            return np.maximum(eigenvalues[:num_pairs], 0), _basis_to_rows(
                basis, vectors[:, :num_pairs]
            )
        directions = residuals @ _whitening_transform(
            residual_gram, (4e-8 * eigenvalues[0]) ** 2
        )
        coefficients = np.hstack([vectors, images, directions])
    raise ArithmeticError(f"the factors did not converge in {_MAX_PASSES} passes")


def _whitening_transform(gram: np.ndarray, min_eigenvalue: float = 0.0) -> np.ndarray:
    """Return the transform that orthonormalises columns with this Gram matrix, dropping dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > max(1e-10 * eigenvalues[-1], min_eigenvalue)
    return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])


def _extended(
    tiles: DataFrame, basis: DataFrame, coefficients: np.ndarray, num_retained: int
) -> DataFrame:
    """Extend the basis and return the next [B, X'XB].

    The columns of `coefficients` yield `num_retained` vectors, then their images under X'X,
    then the new search directions.
    """
    width = coefficients.shape[1] - 2 * num_retained

    def compute_directions(row: dict) -> dict:
        return row | {
            "matrix": (
                _decode_matrix(row) @ coefficients[:, 2 * num_retained :]
            ).tobytes()
        }

    def assemble_block(row: dict) -> dict:
        vectors, images, directions = np.split(
            _decode_matrix(row) @ coefficients, [num_retained, 2 * num_retained], axis=1
        )
        new_images = np.frombuffer(row["image"]).reshape(-1, width)
        return row | {
            "matrix": np.hstack([vectors, directions, images, new_images]).tobytes(),
            "image": b"",
        }

    tile_keys = tiles.select(*_TILE_KEYS)
    day_keys = tile_keys.withColumn("height", F.lit(MINUTES_PER_DAY))
    day_blocks = _multiply_tiles(
        tiles, day_keys, _map_rows(basis, compute_directions), "day", width
    )
    bucket_keys = tile_keys.join(_prevent_broadcast(basis.drop("matrix")), "bucket")
    image_blocks = _multiply_tiles(tiles, bucket_keys, day_blocks, "bucket", width)
    joined = basis.join(
        _prevent_broadcast(image_blocks.withColumnRenamed("matrix", "image")), "bucket"
    )
    return _map_rows(joined, assemble_block).drop("image")


def _multiply_tiles(
    tiles: DataFrame,
    tile_keys: DataFrame,
    blocks: DataFrame,
    output_key: str,
    width: int,
) -> DataFrame:
    """Multiply X by per-bucket `blocks` if `output_key` is "day", else X' by per-day `blocks`.

    Each block is replicated to its matching `tile_keys`, which also supply the `height` of the
    product. The cached tiles themselves are never shuffled.
    """
    input_key, *axes = (
        ("bucket", "minute", "place")
        if output_key == "day"
        else ("day", "place", "minute")
    )
    replicated_blocks = tile_keys.join(
        _prevent_broadcast(blocks.select(input_key, "matrix")), input_key
    )
    joined = tiles.join(_prevent_broadcast(replicated_blocks), _TILE_KEYS)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, height, cells, matrix in zip(*batch.columns):
                block = np.frombuffer(matrix.as_buffer()).reshape(-1, width)
                rows, columns, values = (
                    cells.values.field(name).to_numpy() for name in (*axes, "value")
                )
                tile = np.zeros((height.as_py(), len(block)))
                tile[rows, columns] = values
                yield pa.record_batch(
                    {output_key: [key], "matrix": [(tile @ block).tobytes()]}
                )

    operands = joined.select(output_key, "height", "cells", "matrix")
    return _sum_matrices_by_key(
        operands.mapInArrow(multiply, f"{output_key} long, matrix binary"), output_key
    )


def _prevent_broadcast(blocks: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since a broadcast would send data through the driver on every pass."""
    return blocks.hint("merge")


def _sum_matrices_by_key(matrices: DataFrame, key: str) -> DataFrame:
    """Sum the matrices for each key, holding only one batch in memory at a time per task."""

    def sum_group(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(matrix.as_buffer())
            for batch in batches
            for matrix in batch["matrix"]
        )
        yield pa.record_batch({key: list(group_key), "matrix": [total.tobytes()]})

    return matrices.groupBy(key).applyInArrow(sum_group, f"{key} long, matrix binary")


def _compute_gram_matrix(basis: DataFrame) -> np.ndarray:
    """Sum the per-bucket Gram matrices on the executors, collecting only the upper triangle."""

    def compute_partial_gram(row: dict) -> dict:
        matrix = _decode_matrix(row)
        triangle = (matrix.T @ matrix)[np.triu_indices(matrix.shape[1])]
        return row | {"bucket": row["bucket"] % _STRIPES, "matrix": triangle.tobytes()}

    partial_sums = _sum_matrices_by_key(
        _map_rows(basis, compute_partial_gram), "bucket"
    ).withColumn("bucket", F.lit(0).cast("long"))
    ((total,),) = (
        _sum_matrices_by_key(partial_sums, "bucket").select("matrix").collect()
    )
    triangle = np.frombuffer(total)
    gram = np.zeros((math.isqrt(2 * len(triangle)),) * 2)
    gram[np.triu_indices(len(gram))] = triangle
    return gram + np.triu(gram, 1).T


def _basis_to_rows(basis: DataFrame, coefficients: np.ndarray) -> DataFrame:
    def project_block(row: dict) -> dict:
        return {
            "bucket": row["bucket"],
            "rows": (_decode_matrix(row) @ coefficients).tolist(),
        }

    return materialize(
        _map_rows(basis, project_block, "bucket long, rows array<array<double>>")
    )


def _decode_matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["matrix"]).reshape(row["height"], -1)


def _map_rows(blocks: DataFrame, func, schema: str | None = None) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(
                    [func(*batch.slice(row_index, 1).to_pylist())]
                )

    return blocks.mapInArrow(map_batches, schema or blocks.schema)

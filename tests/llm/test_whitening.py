"""Test the matrix-free whitening fit against dense linear algebra. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.jacobi_davidson import leading_eigenpairs, minres
from barwright.llm.whitening import fit_whitening
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_DDL = "vec_id long, embedding array<double>"
SPECTRA = {
    "flat": np.linspace(1.1, 1, 200),
    "steep": 0.5 ** np.arange(100.0),
    "tied": np.repeat([5.0, 3, 2, 1], [3, 20, 20, 21]),
    "outlier": np.append(1e10, np.linspace(2, 1, 63)),
    "deficient": np.repeat([4.0, 1, 0], [2, 3, 59]),
    "narrow": np.arange(17.0, 0, -1),
    "single": np.array([2.0]),
    "zero": np.zeros(30),
}


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(1)
    matrix, rhs = rng.standard_normal((12, 12)), rng.standard_normal((12, 3)) * [
        1,
        0,
        1,
    ]
    matrix += matrix.T
    solution = minres(lambda vectors: matrix @ vectors, rhs, 60, 1e-13)
    assert np.allclose(solution, np.linalg.solve(matrix, rhs), atol=1e-9)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_in_a_small_subspace(name):
    eigenvalues, block_sizes = SPECTRA[name], []
    rotation = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(eigenvalues),) * 2)
    ).Q
    factor = np.sqrt(eigenvalues)[:, None] * rotation

    def matmul(vectors):
        block_sizes.append(vectors.shape[1])
        return factor.T @ (factor @ vectors)

    result = leading_eigenpairs(matmul, len(eigenvalues), 16)
    assert max(block_sizes) <= 48
    assert np.allclose(
        result.values, eigenvalues[:16], rtol=0, atol=1e-14 * eigenvalues[0]
    )
    assert np.allclose(
        result.vectors.T @ result.vectors, np.eye(len(result.values)), atol=1e-14
    )
    residuals = matmul(result.vectors) - result.vectors * result.values
    assert np.linalg.norm(residuals, axis=0).max() <= 5e-14 * eigenvalues[0]


def test_small_eigenvalues_stay_accurate_with_an_outlier():
    points = np.random.default_rng(4).standard_normal((500, 64))
    points[0] *= 1e7
    result = leading_eigenpairs(lambda vectors: points.T @ (points @ vectors), 64, 16)
    assert np.allclose(
        result.values, np.linalg.svdvals(points)[:16] ** 2, rtol=1e-8, atol=0
    )


def assert_whitening_query(spark, data_dir: str, rows) -> None:
    points = [
        [math.floor(64 * entry) + 10**6 for entry in vector] for _, vector in rows
    ]
    unique_points = np.unique(points, axis=0)
    count = len(unique_points)
    sums = unique_points.sum(axis=0)
    centred = (count * unique_points - sums) / count
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / count)
    )
    n_components = min(16, len(values))
    scaled = count * np.array(points) - sums
    whitened = (
        scaled / count @ vectors[:, :n_components] / np.sqrt(values[:n_components])
    )

    result = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("component", "vec_id")
        .toPandas()
    )
    actual = {
        name: result[name].to_numpy().reshape(n_components, len(rows)).T
        for name in result
    }
    assert actual["vec_id"][:, 0].tolist() == [vec_id for vec_id, _ in rows]
    assert (actual["component"] == np.arange(1, n_components + 1)).all() and (
        actual["n"] == count
    ).all()
    assert (actual["deviation"].T == np.square(scaled).sum(axis=1)).all()
    assert np.allclose(
        actual["explained"], values[:n_components] / values.sum(), rtol=1e-12, atol=0
    )
    signs = np.sign((actual["whitened"] * whitened).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, whitened, rtol=0, atol=1e-9)
    assert actual["identity_error"].max() < 1e-12


def test_query_whitens_sample_embeddings(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings")
    assert_whitening_query(
        spark, sample_dir, sorted(embeddings.select("vec_id", "embedding").collect())
    )


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    vectors = (
        np.random.default_rng(3).standard_normal((40, 5)) * [9, 5, 3, 2, 1]
    ).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 30)) + [(70, vectors[1])] * 2
    invalid = [
        None,
        [],
        [1.0],
        *([bad, *[0.0] * 4] for bad in (None, math.nan, math.inf, 1e30)),
    ]
    df = spark.createDataFrame(
        rows + [(None, vector) for vector in invalid], EMBEDDING_DDL
    )
    with_conflicting_columns(df).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_whitening_query(spark, str(tmp_path), rows)


@pytest.mark.parametrize(("points", "components"), [(0, 0), (1, 0), (3, 2)])
def test_drops_zero_variance_components(spark, points, components):
    rows = list(enumerate(np.eye(6)[:points].tolist())) + [(9, None)]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_DDL))
    model = fit_whitening(df)
    assert (model.rows, len(model.variances)) == (points, components)
    sizes = df.orderBy("vec_id").select(
        F.array_size(model.whitened(F.col("embedding")))
    )
    assert [size for (size,) in sizes.collect()] == [components] * points + [None]


def test_empty_table_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], EMBEDDING_DDL).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()

"""Test block-partitioned cross-symbol operators against dense reference computations."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.models import factors
from barwright.operators import correlation, patterns
from barwright.operators.components import connected_components
from barwright.plans import inputs_sql, models, signals
from tests.support import assert_same_rows, make_df, lookup, to_pandas

RETURNS_DDL = "symbol string, minute long, log_return double"


@pytest.fixture(scope="module")
def wide() -> pd.DataFrame:
    """Three days of returns for 40 symbols in five sectors, with NaNs and duplicate and constant series."""
    rng = np.random.default_rng(0)
    minutes = np.sort(rng.choice(np.arange(-1_000, 3_000), 150, replace=False))
    sector_returns = rng.normal(size=(150, 5))
    values = sector_returns[:, np.arange(40) % 5] + rng.normal(size=(150, 40))
    values[rng.random(values.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(values / 1_000, minutes, [f"S{i:02d}" for i in range(40)])
    pdf["S01"] = pdf["S02"] = pdf["S03"]
    pdf["S04"], pdf["S05"] = 0.0, 0.001
    pdf.iloc[:100, 6] = np.nan
    return pdf


@pytest.fixture(scope="module")
def returns(spark, wide):
    entries = wide.stack().items()
    return make_df(
        spark,
        RETURNS_DDL,
        [(symbol, int(t), float(value)) for (t, symbol), value in entries],
    )


def dense_correlations(wide: pd.DataFrame) -> pd.DataFrame:
    non_constant = wide.where(
        wide.apply(lambda column: column.nunique() > 1).to_numpy() & wide.notna()
    )
    return non_constant.corr(min_periods=60).mask(np.eye(wide.shape[1], dtype=bool))


def test_correlated_peers_across_tiles(returns, wide):
    overlap_counts = wide.notna().astype(int).T @ wide.notna().astype(int)

    def top_peers(row: pd.Series) -> pd.Index:
        return (-row.round(12)).dropna().sort_values(kind="stable").index[:3]

    expected = [
        (symbol, rank, peer, int(overlap_counts.loc[symbol, peer]), float(row[peer]))
        for symbol, row in dense_correlations(wide).iterrows()
        for rank, peer in enumerate(top_peers(row), 1)
    ]
    assert_same_rows(
        correlation.find_correlated_peers(returns, block_symbols=7), expected
    )


def test_correlation_clusters_across_tiles(returns, wide):
    adjacency = (dense_correlations(wide) >= 0.5).to_numpy()
    reachability = np.linalg.matrix_power(adjacency + np.eye(40), 40) > 0
    expected = [
        (
            symbol,
            wide.columns[reachable].min(),
            int(reachable.sum()),
            int(neighbors.sum()),
        )
        for symbol, reachable, neighbors in zip(wide.columns, reachability, adjacency)
    ]
    assert any(size > degree + 1 for _, _, size, degree in expected)
    assert_same_rows(
        correlation.find_correlation_clusters(returns, block_symbols=7), expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(150, 180)],
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 150) for n in (*range(151, 180), 200)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "left int, right int", edges)), expected
    )


def assert_factors(actual: pd.DataFrame, wide: pd.DataFrame) -> None:
    valid_returns = wide.loc[:, (wide.count() >= 60) & (wide.abs().sum() > 0)].fillna(0)
    normalized = valid_returns / np.sqrt((valid_returns**2).sum())
    gram = (normalized.T @ normalized).to_numpy()
    loadings = actual.pivot(index="symbol", columns="factor", values="loading")
    assert list(loadings.index) == sorted(valid_returns.columns)
    loadings = loadings.loc[valid_returns.columns].to_numpy()
    eigenvalues = actual.groupby("factor").eigenvalue.first().to_numpy()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(gram)[::-1][:3], 1e-8, 1e-12
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-6
    )
    np.testing.assert_allclose(gram @ loadings, loadings * eigenvalues, atol=1e-5)
    assert (loadings.max(axis=0) >= -loadings.min(axis=0)).all()
    np.testing.assert_allclose(actual.explained_share, actual.eigenvalue / len(gram))


def test_return_factors(spark, data_dir):
    returns_pdf = lookup(data_dir, f"FROM {inputs_sql.MINUTE_RETURNS}")
    wide = returns_pdf.pivot(index="window_start", columns="symbol", values="change")
    assert_factors(to_pandas(models.return_factors(spark, data_dir)), wide)


def test_factors_converge_with_small_block_width(returns, wide):
    actual = factors.compute_factor_loadings(returns, bucket_symbols=9, block_width=1)
    assert_factors(to_pandas(actual), wide)


def test_factor_pass_collects_one_small_matrix_regardless_of_bucket_count(
    returns, wide, monkeypatch
):
    collected_sizes = []
    original_collect = type(returns).collect

    def spy_collect(df):
        rows = original_collect(df)
        if df.columns == ["matrix"]:
            collected_sizes.append(sum(len(matrix) for (matrix,) in rows))
        return rows

    monkeypatch.setattr(type(returns), "collect", spy_collect)
    actual = factors.compute_factor_loadings(returns, bucket_symbols=4, block_width=40)
    assert_factors(to_pandas(actual), wide)
    assert collected_sizes[0] == 8 * 80 * 81 // 2


def test_factors_of_two_identical_symbols(returns, wide):
    identical_returns = returns.where("symbol IN ('S01', 'S02')")
    assert_factors(
        to_pandas(factors.compute_factor_loadings(identical_returns)),
        wide[["S01", "S02"]],
    )


def test_factors_with_more_symbols_than_minutes(spark):
    wide = pd.DataFrame(np.random.default_rng(1).normal(size=(60, 90))).add_prefix("S")
    rows = [(symbol, t, float(value)) for (t, symbol), value in wide.stack().items()]
    returns = make_df(spark, RETURNS_DDL, rows)
    assert_factors(
        to_pandas(
            factors.compute_factor_loadings(returns, bucket_symbols=20, block_width=40)
        ),
        wide,
    )


def assert_nearest_neighbors(
    actual: pd.DataFrame, shapes: pd.Series, tolerance: float
) -> None:
    """Check matches against a brute-force search of `shapes`, the standardised closes by symbol and start."""
    match_count = 0
    for symbol, start in shapes.sort_index().groupby(level=0).tail(1).index:
        candidates = shapes[shapes.index.get_level_values(1) < start]
        distances = candidates.map(
            lambda shape: np.linalg.norm(shape - shapes[symbol, start])
        )
        matches = actual[actual.symbol == symbol].sort_values("rank")
        match_keys = list(zip(matches.match_symbol, matches.match_start))
        assert list(matches["rank"]) == list(range(1, min(5, len(candidates)) + 1))
        assert (
            len(set(match_keys)) == len(match_keys)
            and (matches.query_start == start).all()
        )
        assert matches.distance.is_monotonic_increasing
        np.testing.assert_allclose(
            matches.distance, [distances[key] for key in match_keys], atol=1e-8
        )
        assert (
            matches.distance <= (1 + tolerance) * np.sort(distances)[:5] + 1e-8
        ).all()
        match_count += len(matches)
    assert match_count == len(actual) > 0


def test_similar_price_patterns(spark, data_dir):
    closes = lookup(data_dir, f"FROM {inputs_sql.CLOSES} ORDER BY window_start")
    periods = closes.groupby(
        ["symbol", closes.window_start.dt.floor("30min")]
    ).close_price
    shapes = {
        key: ((values - values.mean()) / values.std(ddof=0)).to_numpy()
        for key, values in periods
        if len(values) == 30 and values.nunique() > 1
    }
    actual = to_pandas(signals.similar_price_patterns(spark, data_dir))
    assert_nearest_neighbors(actual, pd.Series(shapes), 0.05)


def make_random_shapes(spark, num_symbols: int, num_periods: int):
    """Generate standardised random walks. Some symbols' histories end early, at different times."""
    keys = [
        (f"S{n}", 30 * i)
        for n in range(num_symbols)
        for i in range(num_periods if n % 4 else n // 4 + 1)
    ]
    walks = np.random.default_rng(0).normal(size=(len(keys), 30)).cumsum(axis=1)
    walks = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, keepdims=True
    )
    pdf = pd.DataFrame(keys, columns=["symbol", "start"]).assign(shape=list(walks))
    return pdf, spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_approximate_search_scans_smaller_fraction_of_longer_history_and_stays_accurate(
    spark,
):
    scan_fractions = []
    for num_periods in (20, 1_000):
        pdf, shapes = make_random_shapes(spark, 80, num_periods)
        index = patterns.ShapeIndex(shapes)
        latest_queries = index.queries.where(F.col("start") == 30 * (num_periods - 1))
        candidates = index.probing(latest_queries, patterns.DEFAULT_PROBES).join(
            index.filed.select("cell"), "cell"
        )
        scan_fractions.append(candidates.count() / latest_queries.count() / len(pdf))
    assert scan_fractions[1] < 0.1 and scan_fractions[1] < scan_fractions[0] / 4

    actual = to_pandas(patterns.find_similar_patterns(shapes))
    walks = np.stack(pdf["shape"])
    ratios = []
    for query in pdf.groupby("symbol").tail(1).itertuples():
        exact_distances = np.sort(
            np.linalg.norm(walks[pdf.start < query.start] - query.shape, axis=1)
        )[:5]
        ratios.extend(
            np.sort(actual.distance[actual.symbol == query.symbol]) / exact_distances
        )
    assert len(ratios) == len(actual) and np.mean(np.array(ratios) <= 1.1) >= 0.97


def test_exact_search_with_skewed_cells(spark):
    rng = np.random.default_rng(0)
    keys = [(f"S{n}", 30 * i) for n in range(60) for i in range(n % 20 + 1)]
    walks = rng.normal(size=(len(keys), 4)).cumsum(axis=1)
    walks[::3] = walks[0]
    rows = [(*key, walk.tolist()) for key, walk in zip(keys, walks)]
    shapes = make_df(spark, "symbol string, start long, shape array<double>", rows)
    actual = to_pandas(
        patterns.find_similar_patterns(shapes, probes=np.inf, group_rows=40)
    )
    timestamp_keys = [(symbol, pd.Timestamp(start, unit="m")) for symbol, start in keys]
    assert_nearest_neighbors(actual, pd.Series(dict(zip(timestamp_keys, walks))), 0)

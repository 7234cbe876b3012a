"""Test fitted models against simple reference implementations on the same data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from barwright.models import anomalies, direction, garch, regimes
from barwright.plans import inputs_sql, models
from barwright.schemas import BOOK_BAR_SCHEMA, TRADE_BAR_SCHEMA
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    lookup,
    minute,
    to_pandas,
)


def garch_likelihood(returns: np.ndarray, alpha, beta) -> tuple[np.ndarray, np.ndarray]:
    mean_square = np.mean(returns**2)
    variance, total = mean_square + 0 * alpha, 0
    for log_return in returns:
        total = total - (np.log(2 * np.pi * variance) + log_return**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * mean_square + alpha * log_return**2 + beta * variance
        )
    return total, variance


def assert_garch(actual: pd.DataFrame, series: dict[str, np.ndarray]) -> None:
    assert set(actual.symbol) == set(series)
    sigmoid_grid = 1 / (1 + np.exp(-np.linspace(-10, 10, 90)))
    persistence, share = np.meshgrid(0.999 * sigmoid_grid, [0, *sigmoid_grid, 1])
    for row in actual.itertuples():
        returns = series[row.symbol]
        assert row.alpha >= 0 and row.beta >= 0 and row.alpha + row.beta <= 0.999
        assert (row.returns, row.mean_square) == (
            len(returns),
            pytest.approx(np.mean(returns**2)),
        )
        likelihood, variance = garch_likelihood(returns, row.alpha, row.beta)
        assert row.log_likelihood == pytest.approx(likelihood, 1e-9)
        assert row.next_vol == pytest.approx(variance**0.5, 1e-9)
        grid_likelihoods, _ = garch_likelihood(
            returns, persistence * share, persistence * (1 - share)
        )
        assert row.log_likelihood >= grid_likelihoods.max() - 0.05


def test_garch_on_stored_bars(spark, data_dir):
    returns = lookup(
        data_dir, f"FROM {inputs_sql.MINUTE_RETURNS} ORDER BY window_start"
    )
    series = {
        s: r.to_numpy() for s, r in returns.groupby("symbol").change if len(r) >= 400
    }
    assert_garch(to_pandas(models.garch_volatility(spark, data_dir)), series)


def make_returns_df(spark, series: dict[str, np.ndarray]):
    rows = [
        (s, i, float(r)) for s, values in series.items() for i, r in enumerate(values)
    ]
    return make_df(spark, "symbol string, minute long, log_return double", rows)


@pytest.mark.parametrize("segment_returns", [garch.SEGMENT_RETURNS, 250])
def test_garch_on_edge_case_series(spark, segment_returns):
    noise = np.random.default_rng(0).normal(size=600) / 1_000
    series = {
        "CALM": noise,
        "SPIKE": np.where(np.arange(600) == 300, 0.5, noise),
        "SHIFT": noise * np.where(np.arange(600) < 300, 1, 30),
        "STILL": np.where(np.arange(600) < 590, 0, noise),
        "STEADY": np.full(600, 0.001),
    }
    returns = make_returns_df(
        spark, {**series, "ZERO": np.zeros(600), "SHORT": noise[:399]}
    )
    assert_garch(
        to_pandas(garch.fit_garch(returns, segment_returns=segment_returns)), series
    )


def test_garch_fit_is_independent_of_segment_length(spark):
    scale = np.exp(np.sin(np.arange(900) / 150))
    returns = make_returns_df(
        spark, {"A": scale * np.random.default_rng(1).normal(size=900)}
    )
    unsegmented, segmented = (
        garch.fit_garch(returns, segment_returns=length) for length in (900, 70)
    )
    assert_same_rows(segmented, unsegmented)


def test_garch_recovers_parameters_from_segmented_history(spark):
    alpha = 0.01
    beta = 0.985
    variance = 1.0
    history = []
    for noise in np.random.default_rng(0).normal(size=100_000):
        history.append(noise * variance**0.5)
        variance = 1 - alpha - beta + alpha * history[-1] ** 2 + beta * variance
    series = {"LONG": np.array(history), "BRIEF": np.array(history[:500])}
    fits = to_pandas(
        garch.fit_garch(make_returns_df(spark, series), segment_returns=30_000)
    )
    assert set(fits.symbol) == set(series)
    fit = fits.set_index("symbol").loc["LONG"]
    assert (fit.alpha, fit.beta) == pytest.approx((alpha, beta), abs=0.002)
    likelihood, variance = garch_likelihood(series["LONG"], fit.alpha, fit.beta)
    assert (fit.log_likelihood, fit.next_vol) == pytest.approx(
        (likelihood, variance**0.5), 1e-9
    )
    offsets = np.array(np.meshgrid(*[np.linspace(-0.001, 0.001, 11)] * 2))
    grid_likelihoods, _ = garch_likelihood(
        series["LONG"], fit.alpha + offsets[0], fit.beta + offsets[1]
    )
    assert fit.log_likelihood >= grid_likelihoods.max() - 0.05


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_classifier_is_no_worse_than_logistic_regression_on_imbalance(spark, data_dir):
    examples = lookup(
        data_dir,
        f"""SELECT symbol, window_start, imbalance, (change > 0)::INTEGER AS label
            FROM book_bar_history JOIN (
                SELECT * REPLACE (window_start - INTERVAL 1 MINUTE AS window_start)
                FROM {inputs_sql.MINUTE_RETURNS}) USING (symbol, window_start)
            WHERE isfinite(imbalance) AND abs(imbalance) <= 1""",
    )
    minutes = np.unique(examples.window_start)
    is_training = examples.window_start < minutes[4 * len(minutes) // 5]
    training = examples[is_training]
    held_out = examples[~is_training]
    features = np.column_stack([np.ones(len(training)), training.imbalance])
    weights = np.zeros(2)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(
            hessian, features.T @ (training.label - probabilities)
        )
    baseline = 1 / (1 + np.exp(-weights[0] - weights[1] * held_out.imbalance))

    actual = to_pandas(models.price_direction_classifier(spark, data_dir))
    assert len(actual.merge(held_out)) == len(actual) == len(held_out)
    assert actual.probability.between(0, 1, "neither").all()
    assert log_loss(actual.label, actual.probability) <= 1.01 * log_loss(
        held_out.label, baseline
    )


def test_classifier_learns_predictive_feature_and_can_be_reloaded(spark, tmp_path):
    rng = np.random.default_rng(0)
    order_flow = rng.uniform(-1, 1, 600)
    closes = (
        100 + np.cumsum(np.sign(np.roll(order_flow, 1) + rng.normal(0, 0.3, 600))) / 10
    )
    trade_rows = [
        (minute(i), "A", c, c, c, c, 2.0, c, 1 + flow, 1 - flow)
        for i, (c, flow) in enumerate(zip(closes.tolist(), order_flow.tolist()))
    ]
    book_rows = [
        (minute(i), "A", 1.0, 1.0, 2.0, rng.uniform(-1, 1), 100.0) for i in range(600)
    ]
    bar_dfs = make_df(spark, TRADE_BAR_SCHEMA, trade_rows), make_df(
        spark, BOOK_BAR_SCHEMA, book_rows
    )
    training, held_out = direction.chronological_split(
        direction.labelled_examples(*bar_dfs)
    )
    direction.train(training).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    scores = direction.evaluate(direction.with_probability(model, held_out))
    assert scores.examples == 120 and scores.accuracy > 0.8 and scores.log_loss < 0.45
    assert direction.train(training.where("label = 1")) is None


def assert_regimes(actual: pd.DataFrame) -> None:
    values = actual[list(regimes.FEATURES)]
    points = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(60):
            labels = squared_distances(labels).argmin(axis=1)
        costs.append(squared_distances(labels).min(axis=1).sum())

    predicted = actual.regime.to_numpy() - 1
    assert set(predicted) == {0, 1, 2, 3}
    assert actual.groupby("regime").mean_range.mean().is_monotonic_increasing
    assert (squared_distances(predicted).argmin(axis=1) == predicted).mean() >= 0.99
    assert (
        squared_distances(predicted)[np.arange(len(predicted)), predicted].sum()
        <= 1.02 * min(costs) + 1e-12
    )


def test_regimes_on_stored_bars(spark, data_dir):
    actual = models.market_regimes(spark, data_dir)
    valid_filter = inputs_sql.all_positive(
        "high_price", "low_price", "close_price", "total_qty"
    )
    hourly_sql = f"""
        SELECT symbol, date_trunc('hour', window_start) AS hour_start,
               avg((high_price - low_price) / close_price) AS mean_range,
               ln(avg(close_price * total_qty)) AS log_turnover,
               sum(buy_qty) / sum(total_qty) AS buy_share
        FROM trade_bar_history WHERE {valid_filter} AND isfinite(buy_qty)
        GROUP BY 1, 2 HAVING count(*) >= 30"""
    assert_same_rows(actual.drop("regime"), run_reference_sql(data_dir, hourly_sql))
    assert_regimes(to_pandas(actual))


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(0).lognormal(size=(9_000, 3)),
        np.array([[0, 0, 5]] * 50 + [[1e-3, 0, 5], [1, 1, 5], [2, 0, 5]], dtype=float),
    ],
    ids=["more points than the summary holds", "four distinct points"],
)
def test_regimes_from_saved_model(spark, tmp_path, points):
    hourly_df = make_df(
        spark, ", ".join(f"{name} double" for name in regimes.FEATURES), points.tolist()
    )
    regimes.fit_regimes(hourly_df).save(spark, str(tmp_path))
    model = regimes.RegimeModel.load(spark, str(tmp_path))
    assert_regimes(to_pandas(hourly_df.withColumn("regime", model.regime())))


def test_anomaly_scores_cover_every_minute_and_flag_few(spark, sample_dir):
    actual = to_pandas(models.market_anomaly_scores(spark, sample_dir))
    keys_sql = "SELECT symbol, window_start FROM {}_bar_history"
    minutes = lookup(
        sample_dir, f"{keys_sql.format('trade')} UNION {keys_sql.format('book')}"
    )
    assert len(actual.merge(minutes)) == len(actual) == len(minutes)
    assert (actual.score.isna() == (actual.features == 0)).all()
    assert 0.5 < actual.score.median() < 1.5 and 0 < actual.unusual.mean() < 0.03


def test_flags_multivariate_outlier_with_normal_individual_values(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(800, 5))
    values[:, 2] = values[:, 1] + rng.normal(0, 0.05, 800)
    values[:3] = [[0, 2.5, -2.5, 0, 0], [0, 2.5, 2.5, 0, 0], [0, 0, 0, 40, 0]]
    rows = [("A", minute(i), *point) for i, point in enumerate(values.tolist())]
    rows += [
        ("A", minute(800), 0.5, None, None, None, None),
        ("NEW", minute(0), *[1.0] * 5),
    ]
    schema = ", ".join(f"{name} double" for name in anomalies.FEATURES)
    features = make_df(
        spark, f"symbol string, window_start timestamp_ntz, {schema}", rows
    )
    scored = anomalies.score_minutes(features, anomalies.fit_profiles(features))
    actual = to_pandas(scored).sort_values(
        ["symbol", "window_start"], ignore_index=True
    )
    assert list(actual.index[actual.unusual]) == [0, 2]
    assert actual.main_feature[2] == "liquidity"
    assert (actual.features[800], actual.score[800]) == (
        1,
        pytest.approx(0.5, abs=0.15),
    )
    assert actual.features[801] == 0 and np.isnan(actual.score[801])

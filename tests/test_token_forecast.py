"""Test saved token models against a loop-based reference and at scale. All models are synthetic."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from barwright.models import token_arrays, token_forecast
from barwright.models.token_arrays import SparseWeights, nearest
from barwright.models.tokens import TokenModel
from barwright.plans import history_sql, models
from barwright.schemas import OHLCV_COLUMNS
from tests.support import assert_same_rows, lookup


def reference_token_forecast(
    data_dir: str, model_dir: str, lookback=400, horizon=60, hold_out=True
) -> list[tuple]:
    tokens = pd.read_parquet(f"{model_dir}/bar_tokens.parquet")
    tokens = (
        tokens[tokens.model_id == tokens.model_id.max()].set_index("token").sort_index()
    )
    weights = defaultdict(dict)
    centroids = tokens[list(OHLCV_COLUMNS)].to_numpy()
    for row in pd.read_parquet(f"{model_dir}/token_weights.parquet").itertuples():
        weights[row.earlier_token, row.lag][row.token] = row.weight

    rows = []
    series = lookup(data_dir, f"{history_sql.OHLCV_SERIES} ORDER BY window_start")
    for symbol, bars in series.groupby("symbol"):
        if len(bars) < lookback + horizon * hold_out:
            continue
        future_timestamps = bars.timestamp.iloc[-1] + pd.to_timedelta(
            range(1, horizon + 1), "min"
        )
        timestamps = (
            bars.timestamp[lookback:][:horizon] if hold_out else future_timestamps
        )
        context = (bars[:lookback] if hold_out else bars[-lookback:])[-512:][
            list(OHLCV_COLUMNS)
        ]
        mean = context.mean()
        std = context.std(ddof=0).where(context.nunique() > 1)
        points = ((context - mean) / std).fillna(0).to_numpy()
        sequence = [
            tokens.index[np.square(centroids - point).sum(axis=1).argmin()]
            for point in points
        ]
        for step, timestamp in enumerate(timestamps, 1):
            scores = Counter()
            for lag, prev_token in enumerate(reversed(sequence), 1):
                scores.update(weights[prev_token, lag])
            sequence.append(max(tokens.index, key=scores.__getitem__))
            *prices, volume = (
                mean + std.fillna(0) * tokens.loc[sequence[-1], list(OHLCV_COLUMNS)]
            )
            bar = prices[0], max(prices), min(prices), prices[3], max(volume, 0.0)
            rows.append((symbol, step, timestamp.to_pydatetime(), *bar))
    return rows


@pytest.fixture(scope="module")
def awkward_model(spark, tmp_path_factory) -> str:
    """Save a model with duplicate centroids, mostly tied or negative weights, and lags over 512."""
    rng = np.random.default_rng(4)
    model_dir = str(tmp_path_factory.mktemp("model"))
    lags = rng.choice([1, 1, 1, 2, 513, 514], 160)
    prev_tokens, next_tokens = rng.integers(0, 12, (2, 160))
    prev_tokens, lags, next_tokens = np.unique([prev_tokens, lags, next_tokens], axis=1)
    values = np.where(lags > 512, 5, rng.integers(-3, 2, len(lags)))
    weights = SparseWeights.of(12, prev_tokens, lags, next_tokens, values)
    centroids = np.tile(rng.standard_normal((6, 5)), (2, 1))
    TokenModel(7, 10 * np.arange(12) - 30, centroids, weights).save(spark, model_dir)
    return model_dir


def test_query_uses_model_bundled_with_dataset(spark, data_dir):
    forecasts_df = models.forecast_pretrained_model(spark, data_dir)
    assert (
        forecasts_df.columns == ["symbol", "step", "timestamp", *OHLCV_COLUMNS]
        and not forecasts_df.isEmpty()
    )
    assert_same_rows(forecasts_df, reference_token_forecast(data_dir, data_dir))


@pytest.mark.parametrize("max_model_bytes", [0, token_forecast.MAX_MODEL_BYTES])
@pytest.mark.parametrize(("lookback", "hold_out"), [(530, True), (30, False)])
def test_table_based_and_in_memory_inference_match_reference(
    spark, odd_dir, awkward_model, monkeypatch, lookback, hold_out, max_model_bytes
):
    monkeypatch.setattr(token_forecast, "_SHARD_TOKENS", 5)
    monkeypatch.setattr(
        token_forecast, "_SYMBOLS_AT_ONCE", 1 if max_model_bytes == 0 else 4
    )
    settings = {"hold_out": hold_out, "max_model_bytes": max_model_bytes}
    series_df = models.ohlcv_series(spark, odd_dir)
    actual_df = token_forecast.forecast(
        series_df, awkward_model, lookback, 4, **settings
    )
    expected = reference_token_forecast(odd_dir, awkward_model, lookback, 4, hold_out)
    assert expected
    assert_same_rows(actual_df, expected)


def test_empty_model_dir_returns_no_rows(spark, odd_dir, empty_dir):
    assert models.forecast_pretrained_model(spark, odd_dir, empty_dir).isEmpty()


def test_sparse_predictions_match_dense_argmax(monkeypatch):
    monkeypatch.setattr(token_arrays, "_VOTES_AT_ONCE", 20)
    rng = np.random.default_rng(5)
    for density in (0, 0.2, 1):
        mask = rng.random((4, 3, 4)) < density
        dense = rng.integers(-2, 2, mask.shape) * mask
        prev_tokens, lag, next_tokens = np.nonzero(mask)
        weights = SparseWeights.of(4, prev_tokens, lag + 1, next_tokens, dense[mask])
        histories = rng.integers(0, 4, (200, 5))
        scores = sum(dense[histories[:, -1 - lag], lag] for lag in range(3))
        assert list(weights.following(histories)) == list(scores.argmax(axis=1))


def test_million_token_search_and_generation_use_bounded_memory():
    rng = np.random.default_rng(6)
    vocab_size = 1_000_000
    centroids = rng.standard_normal((vocab_size, 5))
    indices = np.arange(vocab_size)
    weights = SparseWeights.of(
        vocab_size,
        indices,
        np.ones(vocab_size),
        np.roll(indices, -1),
        np.ones(vocab_size),
    )
    expected = rng.integers(0, vocab_size - 60, (2, 200))
    tracemalloc.start()
    actual = nearest(centroids[expected.ravel()] + 1e-9, centroids)[0].reshape(
        expected.shape
    )
    generated = weights.continued(actual, 60)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (actual == expected).all() and (
        generated == expected[:, -1:] + np.arange(1, 61)
    ).all()
    assert peak_bytes < 4 * centroids.nbytes

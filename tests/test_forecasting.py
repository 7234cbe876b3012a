import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.models import forecasting, tokens
from barwright.models.forecasting import Forecaster
from barwright.models.predictors import Autoregression, SeasonalNaive
from barwright.models.token_arrays import SparseWeights
from barwright.plans import history_sql, inputs_sql, live, models
from barwright.plans.bars_sql import trade_bars
from barwright.schemas import OHLCV_COLUMNS
from tests.support import (
    assert_same_rows,
    make_df,
    lookup,
    minute,
    physical_plan,
    to_pandas,
    to_tuples,
)

SERIES_DDL = "symbol string, timestamp timestamp_ntz, " + ", ".join(
    f"{name} double" for name in OHLCV_COLUMNS
)


def make_flat_bars(symbol: str, closes) -> list[tuple]:
    return [
        (symbol, minute(i), *[float(close)] * 4, 1.0) for i, close in enumerate(closes)
    ]


def stored(data_dir: str, min_bars: int) -> dict[str, pd.DataFrame]:
    series = lookup(data_dir, f"{history_sql.OHLCV_SERIES} ORDER BY window_start")
    return {
        symbol: bars
        for symbol, bars in series.groupby("symbol")
        if len(bars) >= min_bars
    }


def collect_by_symbol(df) -> dict[str, pd.DataFrame]:
    return dict(list(to_pandas(df).sort_values("timestamp").groupby("symbol")))


def assert_well_formed(bars: pd.DataFrame, last_close: float) -> None:
    assert (
        np.isfinite(bars[list(OHLCV_COLUMNS)]).all(axis=None)
        and (bars.volume >= 0).all()
    )
    assert bars.open.between(bars.low, bars.high).all()
    assert bars.close.between(bars.low, bars.high).all()
    assert bars.close.between(last_close / 2, last_close * 2).all()


def compute_holdout_errors(data_dir: str, forecasts_df) -> np.ndarray:
    """Assert that forecasts are well formed and return the model and naive (last close) errors."""
    histories = stored(data_dir, 460)
    forecasts = collect_by_symbol(forecasts_df)
    assert forecasts.keys() == histories.keys()
    errors = np.zeros(2)
    for symbol, bars in forecasts.items():
        last_close, holdout = (
            histories[symbol].close.iloc[399],
            histories[symbol][400:460],
        )
        assert list(bars.step) == list(range(1, 61))
        assert list(bars.timestamp) == list(holdout.timestamp)
        assert_well_formed(bars, last_close)
        actual = holdout.close.to_numpy()
        errors += [
            np.abs(prediction / actual - 1).sum()
            for prediction in (bars.close, last_close)
        ]
    return errors


def test_holdout_forecasts_are_well_formed_and_competitive_with_naive_baseline(
    spark, data_dir
):
    model_error, naive_error = compute_holdout_errors(
        data_dir, models.forecast_stored_bars(spark, data_dir)
    )
    assert model_error <= 1.1 * naive_error


def test_trained_model_generalizes_to_another_dataset(
    spark, sample_dir, odd_dir, tmp_path
):
    bars = to_pandas(models.train_bar_model(spark, sample_dir, str(tmp_path)))
    bars = bars.sort_values(["symbol", "window_start"], ignore_index=True)
    reference = pd.concat(
        history for _, history in sorted(stored(sample_dir, 0).items())
    )
    reference = reference.reset_index(drop=True).assign(
        run=lambda pdf: pdf.groupby("symbol").cumcount() // 400 + 1
    )
    assert list(bars.window_start) == list(reference.timestamp) and list(
        bars.run
    ) == list(reference.run)

    sequences = reference.groupby(["symbol", "run"])[list(OHLCV_COLUMNS)]
    points = sequences.transform(
        lambda v: (v - v.mean()) / v.std(ddof=0) if v.nunique() > 1 else 0 * v
    )
    points, centroids = (
        points.to_numpy(),
        bars[list(OHLCV_COLUMNS)].drop_duplicates().to_numpy(),
    )

    def squared_distances(candidates: np.ndarray) -> np.ndarray:
        return (
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ candidates.T
            + (candidates**2).sum(axis=1)
        )

    quantization_errors = ((points - bars[list(OHLCV_COLUMNS)].to_numpy()) ** 2).sum(
        axis=1
    )
    np.testing.assert_allclose(
        quantization_errors, squared_distances(centroids).min(axis=1), atol=1e-9
    )
    centroids = np.random.default_rng(0).choice(points, 64, replace=False)
    for _ in range(60):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    assert (
        bars.token.nunique() <= 64
        and quantization_errors.sum()
        <= 1.05 * squared_distances(centroids).min(axis=1).sum()
    )

    prev_token = bars.groupby(["symbol", "run"]).token.shift()
    assert (bars.predicted_token.isna() == prev_token.isna()).all()
    bigram_baseline_hits = pd.crosstab(prev_token, bars.token).max(axis=1).sum()
    assert (bars.predicted_token == bars.token).sum() >= bigram_baseline_hits

    model = tokens.TokenModel.load(spark, str(tmp_path))
    for data_dir in (sample_dir, odd_dir):
        forecasts_df = models.forecast_stored_bars(
            spark, data_dir, Forecaster(lambda: model)
        )
        model_error, naive_error = compute_holdout_errors(data_dir, forecasts_df)
        assert model_error <= 1.1 * naive_error
        pretrained_df = models.forecast_pretrained_model(spark, data_dir, str(tmp_path))
        assert pretrained_df.count() == forecasts_df.count()


def test_latest_model_is_loaded_and_sums_weights_across_lags(spark, odd_dir):
    model = tokens.TokenModel.load(spark, odd_dir)
    # Token 10 predicts 11 and 11 predicts 12, while 12 has a negative weight for 10 at lag 2.
    assert list(model.tokens[model.likeliest(np.array([0]), 5)]) == [
        10,
        11,
        12,
        10,
        11,
        12,
    ]
    assert list(model.tokens[model.likeliest(np.array([2, 2]), 1)]) == [10, 10, 11]


def test_forecast_depends_only_on_its_context_window(spark, odd_dir):
    series_df = models.ohlcv_series(spark, odd_dir)
    origin = stored(odd_dir, 460)["HOT"].timestamp.iloc[399]
    is_future = F.col("timestamp") > F.lit(str(origin)).cast("timestamp_ntz")
    modified_df = series_df.where("symbol = 'HOT'").repartition(5)
    modified_df = modified_df.withColumn(
        "close", F.when(is_future, 1.0).otherwise(F.col("close"))
    )
    original_forecast, modified_forecast = (
        forecasting.forecast_hold_out(df)
        .where("symbol = 'HOT'")
        .select("step", *OHLCV_COLUMNS)
        for df in (series_df, modified_df)
    )
    assert sorted(to_tuples(original_forecast)) == sorted(to_tuples(modified_forecast))


def test_custom_predictor_receives_at_most_512_bars(spark):
    class SpyPredictor:
        def predict(self, df, x_timestamp, y_timestamp, pred_len):
            assert list(df.columns) == ["open", "high", "low", "close", "volume"]
            assert (
                x_timestamp.is_monotonic_increasing
                and x_timestamp.max() < y_timestamp.min()
            )
            observed = {
                "open": len(df),
                "high": df.close.iloc[0],
                "low": 0,
                "close": pred_len,
            }
            return pd.DataFrame(
                {**observed, "volume": 0}, index=y_timestamp, dtype=float
            )

    series_df = make_df(
        spark,
        SERIES_DDL,
        make_flat_bars("A", range(1, 701)) + make_flat_bars("SHORT", [1] * 601),
    )
    result_df = forecasting.forecast_hold_out(
        series_df, Forecaster(SpyPredictor, lookback=600, horizon=2)
    )
    assert to_tuples(
        result_df.select("symbol", "open", "high", "close", "actual_close")
    ) == [
        ("A", 512, 89, 2, 601),
        ("A", 512, 89, 2, 602),
    ]


def test_max_context_above_512_is_rejected():
    with pytest.raises(ValueError, match="512"):
        Forecaster(lookback=700, max_context=700)


def test_context_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(models.forecast_stored_bars(spark, sample_dir))
    assert "460, Partial" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "closes", [[5.0], [5.0] * 50, 2.0 ** np.arange(50), [1e-9, 1e9] * 25]
)
def test_builtin_predictors_handle_degenerate_contexts(closes):
    context = pd.DataFrame(dict.fromkeys(OHLCV_COLUMNS, closes)).assign(
        high=1e-3, volume=-1.0
    )
    empty_weights = SparseWeights.of(2)
    untrained_model = tokens.TokenModel(
        1, np.arange(2), np.array([[-9.0] * 5, [1.0] * 5]), empty_weights
    )
    for predictor in (Autoregression(), untrained_model):
        assert_well_formed(
            predictor.predict(context, None, None, 60), context.close.iloc[-1]
        )
    assert len(SeasonalNaive().predict(context, None, None, 60)) == 60


def make_zigzag_closes(num_bars: int, seed: int) -> np.ndarray:
    """Generate close prices that repeat an up, up, down, down pattern with a little noise."""
    noise = np.random.default_rng(seed).normal(0, 0.0003, num_bars)
    return 100 * np.exp(
        np.cumsum(np.resize([0.01, 0.01, -0.01, -0.01], num_bars) + noise)
    )


def test_token_and_autoregressive_models_learn_periodic_pattern(spark, tmp_path):
    training_bars = [
        bar
        for seed in range(12)
        for bar in make_flat_bars(f"S{seed}", make_zigzag_closes(1_400, seed))
    ]
    sequences = tokens.standardize_sequences(make_df(spark, SERIES_DDL, training_bars))
    tokens.train(sequences, vocabulary=3).save(spark, str(tmp_path))
    closes = make_zigzag_closes(402, seed=99) * 40
    context = pd.DataFrame(dict.fromkeys(OHLCV_COLUMNS, closes[:400])).assign(
        volume=1.0
    )
    for predictor in (tokens.TokenModel.load(spark, str(tmp_path)), Autoregression()):
        predicted = predictor.predict(context, None, None, 2).close.to_numpy()
        model_error, naive_error = (
            np.abs(prediction - closes[400:]).sum()
            for prediction in (predicted, closes[399])
        )
        assert model_error < 0.6 * naive_error


def test_next_hour_forecast_is_idempotent_with_widening_prediction_interval(
    spark, data_dir, tmp_path
):
    first_run, second_run = (
        models.forecast_next_hour(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert sorted(to_tuples(first_run)) == sorted(to_tuples(second_run))
    histories = stored(data_dir, 400)
    forecasts = collect_by_symbol(second_run)
    assert forecasts.keys() == histories.keys()
    for symbol, forecast in forecasts.items():
        last_bar = histories[symbol].iloc[-1]
        assert (forecast.origin == last_bar.timestamp).all() and (
            forecast.origin_close == last_bar.close
        ).all()
        assert list(
            (forecast.timestamp - last_bar.timestamp) // pd.Timedelta("1min")
        ) == list(range(1, 61))
        assert (
            (forecast.close_low > 0)
            & forecast.close.between(forecast.close_low, forecast.close_high)
        ).all()
        width = forecast.close_high - forecast.close_low
        assert width.is_monotonic_increasing and (width > 0).all()


def test_prediction_interval_has_about_80_percent_coverage_on_random_walks(spark):
    walks = np.exp(np.random.default_rng(0).normal(0, 0.001, (200, 110)).cumsum(axis=1))
    rows = [
        bar
        for i, walk in enumerate(walks)
        for bar in make_flat_bars(str(i), walk[:100])
    ]
    forecasts_df = forecasting.forecast_ahead(
        make_df(spark, SERIES_DDL, rows), Forecaster(lookback=100)
    )
    forecasts = to_pandas(forecasts_df.where("step <= 10"))
    actual = walks[forecasts.symbol.astype(int), 99 + forecasts.step]
    assert (
        0.73
        < ((forecasts.close_low <= actual) & (actual <= forecasts.close_high)).mean()
        < 0.87
    )


def reference_backtest(
    histories: dict[str, pd.DataFrame], lookback: int, horizon: int
) -> list[tuple]:
    rows = []
    for symbol, bars in histories.items():
        for fold, end in enumerate(range(lookback, len(bars) - horizon + 1, horizon)):
            context = bars[end - lookback : end]
            holdout = bars[end : end + horizon]
            predicted = Autoregression().predict(context, None, None, horizon).close
            naive_close = float(context.close.iloc[-1])
            for step, (bar, predicted_close) in enumerate(
                zip(holdout.itertuples(), predicted), 1
            ):
                timestamp = bar.timestamp.to_pydatetime()
                rows.append(
                    (
                        symbol,
                        fold,
                        step,
                        timestamp,
                        bar.close,
                        naive_close,
                        predicted_close,
                    )
                )
    return rows


def test_backtest_refits_for_every_fold(spark, data_dir):
    results_df = models.forecast_backtest(spark, data_dir)
    assert_same_rows(results_df, reference_backtest(stored(data_dir, 0), 400, 60))
    errors = to_pandas(forecasting.backtest_errors(results_df))
    assert errors.model_error.mean() <= 1.1 * errors.naive_error.mean()


def test_folds_are_complete_across_tasks(spark, odd_dir):
    series_df = models.ohlcv_series(spark, odd_dir)
    actual_df = forecasting.backtest(series_df, Forecaster(lookback=70, horizon=2))
    assert_same_rows(actual_df, reference_backtest(stored(odd_dir, 0), 70, 2))


def test_live_forecasts_start_from_latest_close(spark, data_dir):
    origins = lookup(
        data_dir,
        f"""WITH live AS ({trade_bars(inputs_sql.POSITIVE_TRADES)})
            SELECT symbol, max(window_start) AS origin,
                   arg_max(coalesce(live.close_price, old.close_price), window_start) AS close
            FROM live FULL JOIN {inputs_sql.CLOSES} old USING (symbol, window_start)
            GROUP BY symbol HAVING count(*) >= 400""",
    )
    forecasts = collect_by_symbol(live.stream_forecast_refresh(spark, data_dir))
    assert forecasts.keys() == set(origins.symbol)
    for symbol, origin, close in origins.itertuples(index=False):
        forecast = forecasts[symbol]
        assert list(forecast.step) == list(range(1, 61))
        assert (forecast.origin == origin).all() and (
            forecast.origin_close == close
        ).all()
        assert forecast.close.between(close / 2, close * 2).all()

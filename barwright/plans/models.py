"""Forecasting and model training queries over the stored bars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.models import (
    anomalies,
    direction,
    factors,
    forecasting,
    garch,
    regimes,
    token_forecast,
    tokens,
)
from barwright.models.forecasting import Forecaster
from barwright.models.predictors import SeasonalNaive
from barwright.operators.returns import compute_minute_returns
from barwright.plans.history import ohlcv_series
from barwright.schemas import OHLCV_COLUMNS
from barwright.session import materialize, new_scratch_path
from barwright.sources.dataset import Dataset
from barwright.sources.files import Folder
from barwright.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def _read_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("trade_bar_history")


def _read_book_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("book_bar_history")


def forecast_input_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's model input: its first 400 bars and the timestamps of the next 60."""
    return forecasting.split_series(ohlcv_series(spark, data_dir))


def forecast_stored_bars(
    spark: SparkSession, data_dir: str, forecaster: Forecaster = Forecaster()
) -> DataFrame:
    """Forecast 60 bars from the first 400 for each symbol with enough history."""
    forecasts_df = forecasting.forecast_hold_out(
        ohlcv_series(spark, data_dir), forecaster
    )
    return forecasts_df.select("symbol", "step", "timestamp", *OHLCV_COLUMNS)


def forecast_seasonal_naive(
    spark: SparkSession,
    data_dir: str,
    forecaster: Forecaster = Forecaster(SeasonalNaive),
) -> DataFrame:
    """Repeat the last 60 context bars as a baseline forecast and compute its holdout error."""
    return forecasting.forecast_hold_out(ohlcv_series(spark, data_dir), forecaster)


def forecast_pretrained_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    lookback: int = forecasting.LOOKBACK,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast 60 bars from the first 400 using a saved bar tokenizer and sequence model.

    Loads the latest model in `model_path`, which defaults to `data_dir`. No training happens
    here; use `train_bar_model` to create a model directory.
    """
    series_df = ohlcv_series(spark, data_dir)
    return token_forecast.forecast(series_df, model_path or data_dir, lookback, horizon)


def train_bar_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a bar tokenizer and sequence model on all stored bars, then tokenize them."""
    model_path = model_path or new_scratch_path(spark, "token-model")
    sequences_df = tokens.standardize_sequences(ohlcv_series(spark, data_dir))
    tokens.train(sequences_df).save(spark, model_path)
    log.info("the model is in %s", model_path)
    return tokens.tokenize(sequences_df, tokens.TokenModel.load(spark, model_path))


def forecast_next_hour(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert a forecast of each symbol's next 60 closes, with an 80% prediction interval.

    Rerunning with the same `table_path` overwrites forecasts that have the same origin.
    """
    path = table_path or new_scratch_path(spark, "forecasts")
    table = KeyedTable(
        spark, path, forecasting.OUTLOOK_SCHEMA, ["symbol", "origin", "step"]
    )
    table.upsert(forecasting.forecast_ahead(ohlcv_series(spark, data_dir)))
    return table.read()


def forecast_backtest(
    spark: SparkSession, data_dir: str, forecaster: Forecaster = Forecaster()
) -> DataFrame:
    """Run a walk-forward backtest per symbol, saving the model and no-change baseline errors."""
    results_df = materialize(
        forecasting.backtest(ohlcv_series(spark, data_dir), forecaster)
    )
    path = new_scratch_path(spark, "backtest-errors")
    errors_table = KeyedTable(
        spark, path, forecasting.BACKTEST_ERRORS_SCHEMA, ["symbol", "fold"]
    )
    errors_table.replace(forecasting.backtest_errors(results_df))
    log.info("errors per symbol and fold are in %s", path)
    return results_df


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next minute's volatility."""
    return garch.fit_garch(compute_minute_returns(_read_trade_bars(spark, data_dir)))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the top three common factors of one-minute returns."""
    return factors.compute_factor_loadings(
        compute_minute_returns(_read_trade_bars(spark, data_dir))
    )


def price_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-minute price direction classifier, then score the latest 20%."""
    root = new_scratch_path(spark, "direction")
    bar_dfs = _read_trade_bars(spark, data_dir), _read_book_bars(spark, data_dir)
    train_df, holdout_df = direction.chronological_split(
        materialize(direction.labelled_examples(*bar_dfs))
    )
    model = direction.train(train_df)
    if model is None:
        scored_df = holdout_df.limit(0).withColumn(
            "probability", F.lit(None).cast("double")
        )
    else:
        model.save(f"{root}/model")
        scored_df = direction.with_probability(model, holdout_df)
        metrics = direction.evaluate(scored_df)
        Folder(spark, root).write_json("report.json", metrics._asdict())
        log.info("hold-out %s; the model is in %s", metrics, root)
    return scored_df.select("symbol", "window_start", "label", "probability")


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four regimes, calmest first, and save the scaler and centroids."""
    features_df = materialize(
        regimes.hourly_features(_read_trade_bars(spark, data_dir))
    )
    model = regimes.fit_regimes(features_df)
    path = new_scratch_path(spark, "regimes")
    model.save(spark, path)
    log.info("the regime model is in %s", path)
    return features_df.withColumn("regime", model.regime())


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol anomaly scores for each minute from price, volume and liquidity."""
    bar_dfs = _read_trade_bars(spark, data_dir), _read_book_bars(spark, data_dir)
    features_df = materialize(anomalies.minute_features(*bar_dfs))
    return anomalies.score_minutes(features_df, anomalies.fit_profiles(features_df))

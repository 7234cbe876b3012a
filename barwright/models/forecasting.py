"""Apply a bar forecasting model to every symbol in parallel.

The input is one OHLCV series per symbol, as produced by `to_ohlcv`. Windows are measured in bars
rather than time, and gaps are not filled. Each series is trimmed to the bars a forecast needs
before grouping, so the load per task does not depend on the length of the history.
"""

from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.models.predictors import (
    Autoregression,
    Predictor,
    PredictorFactory,
    clipped_returns,
)
from barwright.operators.history import to_calendar_series, with_minute
from barwright.operators.ranking import top_n_per_group
from barwright.schemas import (
    DOUBLE,
    INT,
    OHLCV_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)

LOOKBACK = 400
HORIZON = 60
MAX_CONTEXT = 512

OUTLOOK_SCHEMA = build_schema(
    symbol=TEXT,
    step=INT,
    origin=TIMESTAMP_NTZ,
    origin_close=DOUBLE,
    timestamp=TIMESTAMP_NTZ,
    close=DOUBLE,
    close_low=DOUBLE,
    close_high=DOUBLE,
)
BACKTEST_ERRORS_SCHEMA = build_schema(
    symbol=TEXT, fold=INT, model_error=DOUBLE, naive_error=DOUBLE
)

_HOLD_OUT_SCHEMA = build_schema(
    build_schema(symbol=TEXT, step=INT, timestamp=TIMESTAMP_NTZ),
    **dict.fromkeys((*OHLCV_COLUMNS, "actual_close"), DOUBLE),
)
_BACKTEST_SCHEMA = build_schema(
    symbol=TEXT,
    fold=INT,
    step=INT,
    timestamp=TIMESTAMP_NTZ,
    actual_close=DOUBLE,
    naive_close=DOUBLE,
    predicted_close=DOUBLE,
)
# Adjacent folds share most of their context, so they are batched into the same task.
_FOLDS_PER_TASK = 32


@dataclass(frozen=True)
class Forecaster:
    """A forecasting model with its lookback window and horizon, both measured in bars.

    The predictor receives only the last `max_context` bars (at most 512) of a longer `lookback`.
    """

    make_predictor: PredictorFactory = Autoregression
    lookback: int = LOOKBACK
    horizon: int = HORIZON
    max_context: int = MAX_CONTEXT

    def __post_init__(self):
        if min(self.lookback, self.horizon, self.max_context) < 1:
            raise ValueError("lookback, horizon and max_context must be positive")
        if self.max_context > MAX_CONTEXT:
            raise ValueError(f"a predictor is never given more than {MAX_CONTEXT} bars")

    @cached_property
    def _predictor(self) -> Predictor:
        return self.make_predictor()

    def predict(self, context: pd.DataFrame, timestamps: pd.Series) -> pd.DataFrame:
        """Forecast one series at `timestamps`. The predictor sees no data outside `context`."""
        recent_bars = context.iloc[-self.max_context :].reset_index(drop=True)
        predicted = self._predictor.predict(
            df=recent_bars[list(OHLCV_COLUMNS)],
            x_timestamp=recent_bars["timestamp"],
            y_timestamp=timestamps.reset_index(drop=True),
            pred_len=self.horizon,
        )
        if len(predicted) != self.horizon:
            raise ValueError(
                f"the predictor returned {len(predicted)} bars for {self.horizon} times"
            )
        return predicted.reset_index(drop=True)

    @property
    def steps(self) -> np.ndarray:
        """The 1-based step numbers of the predicted bars."""
        return np.arange(1, self.horizon + 1, dtype=np.int32)


def first_bars(series: DataFrame, count: int) -> DataFrame:
    """Return each symbol's earliest `count` bars, with a 1-based `position` column."""
    return top_n_per_group(
        series, Window.partitionBy("symbol").orderBy("timestamp"), count, "position"
    )


def latest_bars(series: DataFrame, count: int) -> DataFrame:
    """Return each symbol's latest `count` bars."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    return top_n_per_group(series, newest_first, count).drop("rank")


def split_series(
    series: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON
) -> DataFrame:
    """Split each symbol's first bars into `context` rows and `horizon` rows with null OHLCV values."""
    in_context = F.col("position") <= lookback
    return first_bars(series, lookback + horizon).select(
        "symbol",
        "position",
        F.when(in_context, "context").otherwise("horizon").alias("role"),
        "timestamp",
        *[F.when(in_context, F.col(name)).alias(name) for name in OHLCV_COLUMNS],
    )


def forecast_hold_out(
    series: DataFrame, forecaster: Forecaster = Forecaster()
) -> DataFrame:
    """Forecast the bars after each symbol's first `lookback` bars and attach the actual close.

    Symbols with too few bars produce no rows. `abs_error` is relative to the actual close.
    """
    required_bars = forecaster.lookback + forecaster.horizon

    def forecast_symbol(bars: pd.DataFrame) -> pd.DataFrame:
        if len(bars) < required_bars:
            return pd.DataFrame()
        bars = bars.sort_values("timestamp")
        held_out = bars.iloc[forecaster.lookback :].reset_index(drop=True)
        predicted = forecaster.predict(
            bars.iloc[: forecaster.lookback], held_out["timestamp"]
        )
        return predicted[list(OHLCV_COLUMNS)].assign(
            symbol=held_out["symbol"],
            step=forecaster.steps,
            timestamp=held_out["timestamp"],
            actual_close=held_out["close"],
        )

    forecasts = (
        first_bars(series, required_bars)
        .groupBy("symbol")
        .applyInPandas(forecast_symbol, _HOLD_OUT_SCHEMA)
    )
    return forecasts.withColumn("abs_error", _relative_error("close"))


def forecast_ahead(
    series: DataFrame, forecaster: Forecaster = Forecaster(), coverage: float = 0.8
) -> DataFrame:
    """Forecast the minutes after each symbol's last bar, with a prediction interval.

    The interval has the given `coverage` for a random walk around the forecast, with volatility
    estimated from the context.
    """
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)

    def forecast_symbol(bars: pd.DataFrame) -> pd.DataFrame:
        if len(bars) < forecaster.lookback:
            return pd.DataFrame()
        bars = bars.sort_values("timestamp")
        origin = bars["timestamp"].iloc[-1]
        closes = bars["close"].to_numpy()
        timestamps = pd.Series(origin + pd.to_timedelta(forecaster.steps, unit="min"))
        close = forecaster.predict(bars, timestamps)["close"].to_numpy()
        volatility = np.std(clipped_returns(closes)) if len(closes) > 1 else 0.0
        log_margin = np.clip(z_score * volatility, 1e-9, 1) * np.sqrt(forecaster.steps)
        low = close * np.exp(-log_margin)
        # Keep the interval from narrowing when the forecast price falls.
        width = np.maximum.accumulate(close * np.exp(log_margin) - low) * (
            1 + 1e-6 * forecaster.steps
        )
        values = (
            bars["symbol"].iloc[0],
            forecaster.steps,
            origin,
            closes[-1],
            timestamps,
        )
        return pd.DataFrame(
            dict(zip(OUTLOOK_SCHEMA.names, (*values, close, low, low + width)))
        )

    contexts = latest_bars(series, forecaster.lookback)
    return contexts.groupBy("symbol").applyInPandas(forecast_symbol, OUTLOOK_SCHEMA)


def backtest(series: DataFrame, forecaster: Forecaster = Forecaster()) -> DataFrame:
    """Run a walk-forward backtest per symbol, refitting for each fold of `horizon` bars.

    `naive_close` is the no-change baseline forecast. Incomplete folds are dropped.
    """
    lookback = forecaster.lookback
    horizon = forecaster.horizon
    stride = _FOLDS_PER_TASK * horizon

    def run_folds(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        symbol, group = key
        bars = bars.sort_values("position")
        num_folds = (len(bars) - lookback) // horizon
        if num_folds < 1:
            return pd.DataFrame()
        origins = lookback + horizon * np.arange(num_folds)
        timestamps = bars["timestamp"]
        closes = bars["close"].to_numpy()
        predicted = [
            forecaster.predict(
                bars.iloc[origin - lookback : origin],
                timestamps.iloc[origin : origin + horizon],
            )
            for origin in origins
        ]
        test_slice = slice(lookback, lookback + num_folds * horizon)
        return pd.DataFrame(
            {
                "symbol": symbol,
                "fold": np.repeat(
                    group * _FOLDS_PER_TASK + np.arange(num_folds), horizon
                ),
                "step": np.tile(forecaster.steps, num_folds),
                "timestamp": timestamps.iloc[test_slice].to_numpy(),
                "actual_close": closes[test_slice],
                "naive_close": np.repeat(closes[origins - 1], horizon),
                "predicted_close": np.concatenate(
                    [fold["close"] for fold in predicted]
                ),
            }
        )

    # Group g needs the bars from g * stride up to, but not including, (g + 1) * stride + lookback.
    index = F.col("position") - 1
    first_group = F.greatest(clock.floor_div(index - lookback, stride), F.lit(0))
    groups = F.explode(F.sequence(first_group, clock.floor_div(index, stride)))
    numbered = (
        to_calendar_series(with_minute(series, "timestamp"))
        .numbered("position")
        .rows.drop("minute")
    )
    grouped = numbered.withColumn("group", groups).groupBy("symbol", "group")
    return grouped.applyInPandas(run_folds, _BACKTEST_SCHEMA)


def backtest_errors(results: DataFrame) -> DataFrame:
    """Compute the mean relative error of the model and the naive baseline per symbol and fold."""
    return results.groupBy("symbol", "fold").agg(
        F.avg(_relative_error("predicted_close")).alias("model_error"),
        F.avg(_relative_error("naive_close")).alias("naive_error"),
    )


def _relative_error(forecast_col: str) -> Column:
    return F.abs(F.col(forecast_col) - F.col("actual_close")) / F.col("actual_close")

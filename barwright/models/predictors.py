"""The interface for bar forecasting models, and two built-in models that need no pretraining."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd

from barwright.schemas import OHLCV_COLUMNS

# Built-in forecasts stay within this factor of the last close, even if the context is extreme.
_MAX_LOG_RETURN = 1.5


class Predictor(Protocol):
    """A single-series forecasting model. The signature matches pretrained candlestick models."""

    def predict(
        self,
        df: pd.DataFrame,
        x_timestamp: pd.Series,
        y_timestamp: pd.Series,
        pred_len: int,
    ) -> pd.DataFrame:
        """Predict `pred_len` OHLCV rows at `y_timestamp`, given the preceding bars in `df`."""


# Called once per task on the executors, so large models are loaded there instead of serialised.
PredictorFactory = Callable[[], Predictor]


@dataclass(frozen=True)
class SeasonalNaive:
    """A baseline model that repeats the last `pred_len` bars of the context."""

    def predict(
        self,
        df: pd.DataFrame,
        x_timestamp: pd.Series,
        y_timestamp: pd.Series,
        pred_len: int,
    ) -> pd.DataFrame:
        season = df[list(OHLCV_COLUMNS)].to_numpy()[-pred_len:]
        return pd.DataFrame(
            season[np.arange(pred_len) % len(season)], columns=OHLCV_COLUMNS
        )


@dataclass(frozen=True)
class Autoregression:
    """A ridge autoregression on log returns, fitted to the context on each call.

    Minute returns are mostly noise, so outliers are clipped and both the coefficients and the
    drift are strongly shrunk towards zero. `caution` is the regularisation strength, expressed
    as the weight of the prior in bars.
    """

    lags: int = 5
    caution: float = 400.0

    def predict(
        self,
        df: pd.DataFrame,
        x_timestamp: pd.Series,
        y_timestamp: pd.Series,
        pred_len: int,
    ) -> pd.DataFrame:
        open_, high, low, close, volume = df[list(OHLCV_COLUMNS)].to_numpy().T
        returns = clipped_returns(close)
        return_path = np.zeros(pred_len)
        if len(returns) > self.lags and returns.any():
            windows = np.lib.stride_tricks.sliding_window_view(returns, self.lags + 1)
            lagged, targets = windows[:, :-1], windows[:, -1]
            ridge_penalty = self.caution * np.mean(returns**2) * np.eye(self.lags)
            weights = np.linalg.solve(
                lagged.T @ lagged + ridge_penalty, lagged.T @ targets
            )
            drift = returns.sum() / (len(returns) + 10 * self.caution)
            return_path = np.concatenate([returns[-self.lags :], return_path])
            for step in range(pred_len):
                return_path[step + self.lags] = (
                    drift + return_path[step : step + self.lags] @ weights
                )
        upper_wick, lower_wick = wick_lengths(open_, high, low, close)
        medians = np.median([upper_wick, lower_wick, volume], axis=1)
        return bars_from_returns(close[-1], return_path[-pred_len:], *medians)


def return_scale(returns: np.ndarray) -> float:
    """Estimate an outlier-robust scale from the median absolute nonzero return, or 0 if there is none."""
    abs_returns = np.abs(returns[returns != 0])
    return float(np.median(abs_returns)) / 0.6745 if len(abs_returns) else 0.0


def clipped_returns(close: np.ndarray) -> np.ndarray:
    """Compute log returns, clipped at five times their `return_scale`."""
    returns = np.diff(np.log(close))
    limit = 5 * return_scale(returns)
    return np.clip(returns, -limit, limit)


def wick_lengths(
    open_: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each bar's upper and lower wick lengths in log-price units."""
    upper_wick = np.log(high) - np.log(np.maximum(open_, close))
    lower_wick = np.log(np.minimum(open_, close)) - np.log(low)
    return np.maximum(upper_wick, 0), np.maximum(lower_wick, 0)


def bars_from_returns(
    last_close: float,
    returns: np.ndarray,
    upper_wick: np.ndarray | float,
    lower_wick: np.ndarray | float,
    volume: np.ndarray | float,
) -> pd.DataFrame:
    """Build valid OHLCV bars by compounding log `returns` from `last_close`."""
    limit = np.log(_MAX_LOG_RETURN)
    close = last_close * np.exp(np.clip(np.cumsum(returns), -limit, limit))
    open_ = np.concatenate([[last_close], close[:-1]])
    high = np.maximum(open_, close) * np.exp(np.clip(upper_wick, 0, limit))
    low = np.minimum(open_, close) * np.exp(-np.clip(lower_wick, 0, limit))
    volume = np.broadcast_to(np.maximum(volume, 0), close.shape)
    return pd.DataFrame(
        np.column_stack([open_, high, low, close, volume]), columns=OHLCV_COLUMNS
    )

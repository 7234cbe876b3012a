"""Technical indicators, risk metrics and cross-symbol analytics over the stored trade bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import correlation, indicators, patterns, returns, strategies
from barwright.sources.dataset import Dataset


def _read_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("trade_bar_history")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close, with bands at two standard deviations."""
    return indicators.bollinger_bands(_read_trade_bars(spark, data_dir))


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour open, high, low, volume and price ratio for each bar."""
    return indicators.rolling_day_ticker(_read_trade_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume exceeds five times the symbol's median over the preceding hour."""
    return indicators.volume_spikes(_read_trade_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs and the MACD over each symbol's full history."""
    return indicators.compute_ema_macd(_read_trade_bars(spark, data_dir))


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI and average true range over each symbol's full history."""
    return indicators.compute_rsi_atr(_read_trade_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from one-minute returns."""
    return returns.realized_volatility(_read_trade_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery time."""
    return returns.max_drawdown(_read_trade_bars(spark, data_dir))


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour."""
    return returns.find_top_movers(_read_trade_bars(spark, data_dir))


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution by hour of day."""
    return returns.compute_intraday_volume_curve(_read_trade_bars(spark, data_dir))


def imbalance_return_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-minute returns by order book imbalance bucket."""
    book_bars_df = Dataset(spark, data_dir).read("book_bar_history")
    return returns.compute_imbalance_buckets(
        book_bars_df, _read_trade_bars(spark, data_dir)
    )


def price_impact_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price impact by regressing intrabar returns on net order flow."""
    return returns.estimate_price_impact(_read_trade_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three peers by return correlation."""
    return correlation.find_correlated_peers(
        returns.compute_minute_returns(_read_trade_bars(spark, data_dir))
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of the return correlation graph."""
    return correlation.find_correlation_clusters(
        returns.compute_minute_returns(_read_trade_bars(spark, data_dir))
    )


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each symbol's latest 30-minute window to the five most similar earlier ones of any symbol."""
    return patterns.find_similar_patterns(
        patterns.extract_price_shapes(_read_trade_bars(spark, data_dir))
    )


def breakout_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = strategies.DEFAULT_LOOKBACKS,
    fee_rate: float = strategies.DEFAULT_FEE_RATE,
) -> DataFrame:
    """Backtest a breakout strategy per lookback, returning round trips and equity net of fees."""
    return strategies.backtest_breakout(
        _read_trade_bars(spark, data_dir), lookbacks, fee_rate
    )

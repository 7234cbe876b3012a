"""Analytics queries over archived trades, including joins to the order book."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import execution, trades
from barwright.operators.range_bars import build_range_bars as cut_range_bars
from barwright.sources.dataset import Dataset


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("trade_events")


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of 100 trades each, sampling by activity rather than time."""
    return trades.tick_bars(_read_trades(spark, data_dir))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of approximately 20,000 in traded value each."""
    return trades.turnover_bars(_read_trades(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close once their price range reaches 0.2%."""
    return cut_range_bars(_read_trades(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symbol's cumulative volume, VWAP and price range since midnight at each trade."""
    return trades.session_vwap(_read_trades(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume distribution by price."""
    return trades.volume_profile(_read_trades(spark, data_dir))


def largest_taker_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest taker orders per symbol and day, reconstructed from their fills."""
    return trades.largest_taker_orders(_read_trades(spark, data_dir))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of trade value per symbol and day."""
    return trades.compute_trade_size_quantiles(_read_trades(spark, data_dir))


def heavy_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sizes that account for at least 2% of a symbol's trades, a sign of automated trading."""
    return trades.find_frequent_trade_sizes(_read_trades(spark, data_dir))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing best bid and ask."""
    dataset = Dataset(spark, data_dir)
    return execution.trades_with_quotes(
        dataset.read("trade_events"), dataset.read("ob_events")
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker markouts against the mid price at horizons of up to one minute."""
    dataset = Dataset(spark, data_dir)
    return execution.compute_markouts(
        dataset.read("trade_events"), dataset.read("ob_events")
    )

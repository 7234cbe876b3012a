"""DuckDB reference SQL for the queries in `models` that have an exact expected result."""

from barwright.plans.history_sql import OHLCV_SERIES

_NUMBERED_BARS = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)::INTEGER AS position,
           count(*) OVER (PARTITION BY symbol) AS bars
    FROM ({OHLCV_SERIES}))"""

FORECAST_INPUT_SLICES = f"""
SELECT symbol, position, 'context' AS role, timestamp, open, high, low, close, volume
FROM {_NUMBERED_BARS} WHERE position <= 400
UNION ALL
SELECT symbol, position, 'horizon', timestamp, NULL, NULL, NULL, NULL, NULL
FROM {_NUMBERED_BARS} WHERE position BETWEEN 401 AND 460
"""

FORECAST_SEASONAL_NAIVE = f"""
SELECT actual.symbol, actual.position - 400 AS step, actual.timestamp,
       past.open, past.high, past.low, past.close, past.volume, actual.close AS actual_close,
       abs(past.close - actual.close) / actual.close AS abs_error
FROM {_NUMBERED_BARS} actual
JOIN {_NUMBERED_BARS} past ON past.symbol = actual.symbol AND past.position = actual.position - 60
WHERE actual.bars >= 460 AND actual.position BETWEEN 401 AND 460
"""

"""Skew-resistant joins of per-symbol summaries back to their detail rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import materialize

MAX_BROADCAST_BYTES_KEY = "spark.barwright.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024**2

# Excluding the symbol, a summary row holds at most a few dozen numbers.
_ESTIMATED_ROW_BYTES = 256


class SymbolSummary:
    """A materialized, size-estimated table of one narrow row per symbol, to join to larger ones."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        estimated_bytes = (
            self.rows.agg(
                F.sum(F.octet_length("symbol") + _ESTIMATED_ROW_BYTES)
            ).first()[0]
            or 0
        )
        broadcast_threshold = rows.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
        self._small = estimated_bytes <= int(broadcast_threshold)

    def add_to(self, rows: DataFrame, salt: Column, how: str = "inner") -> DataFrame:
        """Join the summary to `rows` on `symbol`.

        `salt` must be non-null and subdivide each symbol's rows, for example by day.
        A small summary is broadcast. A larger one is replicated once per symbol and salt value,
        so that the shuffle spreads a hot symbol across multiple tasks.
        """
        if self._small:
            return rows.join(F.broadcast(self.rows), "symbol", how)
        salted_df = rows.withColumn("_part", salt)
        replicated_summary = (
            salted_df.select("symbol", "_part").distinct().join(self.rows, "symbol")
        )
        return salted_df.join(replicated_summary, ["symbol", "_part"], how).drop(
            "_part"
        )

"""A directory of market-data tables, each stored as `<name>.parquet`."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.schemas import LONG, TEXT, build_schema
from barwright.sources.files import Folder
from barwright.sources.parquet import (
    BATCH_BYTES,
    read_parquet,
    repartition_if_small,
    stream_parquet,
)
from barwright.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "trade_frames": schemas.FRAME_SCHEMA,
    "depth_frames": schemas.FRAME_SCHEMA,
    "trade_messages": build_schema(seq=LONG, value=TEXT),
    "book_messages": build_schema(seq=LONG, value=TEXT),
    "trade_events": schemas.TRADE_SCHEMA,
    "ob_events": schemas.LEVEL_SCHEMA,
    "trade_bar_history": schemas.TRADE_BAR_SCHEMA,
    "book_bar_history": schemas.BOOK_BAR_SCHEMA,
    "trade_bar_updates": schemas.TRADE_BAR_WRITE_SCHEMA,
    "bar_tokens": schemas.BAR_TOKEN_SCHEMA,
    "token_weights": schemas.TOKEN_WEIGHT_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables using the schemas declared in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self._spread(
            table, read_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        return self._spread(
            table, stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])
        )

    def topic(self, table: str) -> FolderTopic:
        """Expose a table of recorded messages as a topic."""
        return FolderTopic(self.spark, self.path(table))

    def batches(self, table: str) -> int:
        """Return the number of micro-batches needed to stream the table, based on its size."""
        return math.ceil(Folder(self.spark, self.path(table)).size() / BATCH_BYTES)

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        return (
            repartition_if_small(df, self.path(table)) if "value" in df.columns else df
        )

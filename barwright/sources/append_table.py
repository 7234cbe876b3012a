"""An append-only Parquet table with idempotent batch writes."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.sources.files import Folder
from barwright.sources.parquet import read_parquet


class AppendTable:
    """A plain Parquet directory, laid out as `[<partition>=<value>/]batch=<batch_id>/`.

    Spark's file sink writes one table per query. This table can be written from `foreachBatch`,
    so a job can parse its input once and write to several tables without creating duplicates
    when a batch is retried after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._folder.create()

    @property
    def path(self) -> str:
        return self._folder.path

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append `df`, resolving columns by name, unless `batch_id` is already committed."""
        batch_dir = f"batch={batch_id or 'once-' + uuid.uuid4().hex}"
        writer = df.to(self.schema).write
        with self._folder.draft() as staging_dir:
            if self.partition_by is None:
                writer.parquet(self._folder / staging_dir)
                self._folder.publish(staging_dir, batch_dir)
                return
            writer.partitionBy(self.partition_by).parquet(self._folder / staging_dir)
            for partition in self._folder.children(staging_dir):
                self._folder.publish(
                    f"{staging_dir}/{partition}", f"{partition}/{batch_dir}"
                )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return read_parquet(self.spark, self.path, self.schema)

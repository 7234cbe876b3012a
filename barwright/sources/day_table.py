"""A Parquet bar table partitioned by day, for long histories and backfills."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.schemas import BAR_KEY, DATE, build_schema
from barwright.sources.files import Folder

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def bar_date_column() -> Column:
    """Return the UTC date of a bar's `window_start`, aliased as `day`."""
    return F.col("window_start").cast("date").alias("day")


class DayPartitionedTable:
    """Stores bars under `day=<date>/version=<number>/`; each day's highest version is current.

    A write rewrites only the affected partitions, and a date-range read neither lists nor opens
    files outside the range. Each new version is published with a single rename. Overwriting a
    partition in place would delete it first, losing the day on a crash and breaking active readers.

    Supports one writer at a time. Writes rewrite whole days, so streaming jobs use `KeyedTable`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the table directory if it does not exist, preserving any existing rows."""
        self._folder.create()

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the bars within `date_range`, or all bars if it is None."""
        partitions = self._folder.children("")
        if date_range is None:
            return self._current(partitions).select(*self.schema.names)
        partitions = [
            name
            for name in partitions
            if f"day={date_range[0]}" <= name <= f"day={date_range[1]}"
        ]
        return (
            self._current(partitions)
            .filter(F.col("day").between(*date_range))
            .select(*self.schema.names)
        )

    def upsert(self, df: DataFrame) -> dict[str, str]:
        """Upsert whole bars and return a map of each affected date to `created` or `rewritten`.

        A failure before all partitions are staged leaves the table unchanged. After that, each
        partition is published atomically, and rerunning the upsert completes it.
        """
        has_key = F.col("window_start").isNotNull() & F.col("symbol").isNotNull()
        day = F.when(has_key, bar_date_column()).otherwise(
            F.raise_error("a bar's key is null")
        )
        dated_df = df.select(*self.schema.names).to(self.schema).withColumn("day", day)
        with self._folder.draft() as staging_dir:
            partitions = self._write(dated_df, f"{staging_dir}/fresh")
            if not partitions:
                return {}
            updates_df = self.spark.read.schema(dated_df.schema).parquet(
                self._folder / f"{staging_dir}/fresh"
            )
            unchanged_df = self._current(partitions).join(
                updates_df, list(BAR_KEY), "left_anti"
            )
            self._write(
                unchanged_df.select(*updates_df.columns).union(updates_df),
                f"{staging_dir}/whole",
            )
            return {
                name.removeprefix("day="): self._publish(staging_dir, name)
                for name in partitions
            }

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded versions, for a retention job to delete."""
        return [
            self._folder / f"{partition}/{version}"
            for partition in self._folder.children("")
            for version in self._folder.children(partition)[:-1]
        ]

    def _current(self, partitions: list[str]) -> DataFrame:
        read_schema = build_schema(self.schema, day=DATE)
        paths = [
            self._folder / f"{partition}/{version}"
            for partition in partitions
            for version in self._folder.children(partition)[-1:]
        ]
        if not paths:
            return self.spark.range(0).to(read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, output_dir: str) -> list[str]:
        """Write few files per day, clustered by symbol, and return the partition names."""
        clustered_df = df.hint("rebalance", "day").sortWithinPartitions(
            "day", *reversed(BAR_KEY)
        )
        clustered_df.write.partitionBy("day").parquet(self._folder / output_dir)
        return self._folder.children(output_dir)

    def _publish(self, staging_dir: str, partition: str) -> str:
        versions = self._folder.children(partition)
        next_version = int(versions[-1].removeprefix("version=")) + 1 if versions else 1
        if not self._folder.publish(
            f"{staging_dir}/whole/{partition}",
            f"{partition}/version={next_version:06d}",
        ):
            raise FileExistsError(
                f"another writer has changed {self._folder / partition}"
            )
        return "rewritten" if versions else "created"

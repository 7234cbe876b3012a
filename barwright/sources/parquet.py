"""Batch and streaming readers for Parquet files and directories with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.sources.files import Folder

# Process a backlog in micro-batches of this size, so that a failure loses at most one batch.
BATCH_BYTES = 64 * 1024**3
# The minimum split size that Spark uses when scanning a file.
_SPLIT_BYTES = 4 * 1024**2


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with columns in `schema` order, including any partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the existing files under `path`, oldest first, then new files as they arrive."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Folder(spark, path).is_file():
        # The streaming file source accepts a single file only as a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{file_name}}}")
    return reader.option("recursiveFileLookup", True).parquet(path)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition JSON text read from `path` across all cores if the scan would use only a few.

    This text compresses about 20x and costs far more to parse than to shuffle. Larger inputs
    get enough parallelism from the scan and are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, path).size()
    return (
        df.repartition(num_cores, "seq")
        if 0 < size_bytes < num_cores * _SPLIT_BYTES / 2
        else df
    )

"""Shared Spark utilities: input selection, worker state, intermediate tables and Bloom filters."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, split_row_ranges
from barwright.session import new_scratch_path, get_checkpoint_root
from barwright.sources.files import Folder

_BLOOM_FILTER_WORDS = 2**19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, enabling column pruning."""
    return _written(rows, new_scratch_path(rows.sparkSession, name))


def store_and_release_shuffles(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` like `stored`, deleting their shuffle files once the write completes.

    This bounds a multi-step job's shuffle disk usage by its largest step, not the sum of all steps.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return stored(rows, name)


class Scratch:
    """Context manager for a temporary directory of tables in shared storage, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_checkpoint_root(spark))
        self._own = self._shared.new_name("barwright/scratch-")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._shared.discard(self._own)

    def table(self, rows: DataFrame, name: str, **options: str) -> DataFrame:
        """Write `rows` with Parquet writer `options`, release shuffle files, and read them back."""
        path = self._shared / f"{self._own}/{name}-{uuid.uuid4().hex}"
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return _written(rows, path, **options)


def _written(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(compression="zstd", **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class WorkerLocal:
    """An object that is lazily built once per Python worker and cached across tasks.

    `build` is broadcast together with its closure, which must therefore be of bounded size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]


def make_batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, block_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `batch_fn` to texts in blocks of about `block_bytes`."""

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            row_ranges = split_row_ranges(Ragged.of_binary(texts).offsets, block_bytes)
            yield pa.concat_arrays(
                [batch_fn(texts[start:end]) for start, end in row_ranges]
            )

    # Mark as nondeterministic, or pushing down a filter on the result would evaluate the UDF twice.
    text_udf = F.arrow_udf(apply_in_blocks, return_type).asNondeterministic()
    return lambda text: text_udf(text.cast("string"))


def sieve(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Keep the `rows` whose `key` passes a Bloom filter built from the single column of `wanted`.

    This does not shuffle `rows` and admits false positives, so use it before an exact join. At most
    2 ** 19 words are broadcast regardless of the key count; beyond about 20 keys per word, only the
    false positive rate grows.
    """
    return _bloom_filter_join(rows, key, wanted, "left_semi")


def sieved_out(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Return the `rows` that `sieve` rejects, whose keys are guaranteed not to be in `wanted`."""
    return _bloom_filter_join(rows, key, wanted, "left_anti")


def _bloom_filter_join(
    rows: DataFrame, key: Column, wanted: DataFrame, how: str
) -> DataFrame:
    word_col, bits_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("word", "bits"))
    build_word, build_mask = _bloom_word_and_mask(F.col(wanted.columns[0]))
    bloom_df = wanted.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = _bloom_word_and_mask(key)
    condition = (F.col(word_col) == probe_word) & (
        F.col(bits_col).bitwiseAND(probe_mask) == probe_mask
    )
    return rows.join(F.broadcast(bloom_df), condition, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    positions = (F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (32, 40, 48))
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in positions
    ]
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )

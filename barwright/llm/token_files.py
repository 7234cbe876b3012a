"""Read and write a corpus as flat files of token IDs that a trainer can memory-map.

A folder holds any number of parts, each made up of three headerless little-endian files:

* `<part>.tokens`: the concatenated token IDs of its documents, as unsigned integers;
* `<part>.offsets`: 64-bit offsets into the tokens, one per document plus a final end offset;
* `<part>.docs`: each document's 64-bit ID, followed by a byte that is 1 if the ID is null.

The Parquet table `parts` is the manifest, listing each part with its document and token offsets.
It is written last and is the source of truth: files from failed tasks are never listed.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    Ragged,
    slice_batches_by_bytes,
    lengths_to_offsets,
    split_row_ranges,
)
from barwright.llm.plumbing import get_shuffle_partitions, select_texts
from barwright.llm.tokenizer import SharedTokenizer
from barwright.llm.word_cache import BLOCK_BYTES

_OFFSET = np.dtype("<u8")
_DOC = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_PART = "task long, roll long, name string, documents long, tokens long"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    part_bytes: int = 256 * 1024**2,
) -> None:
    """Tokenize `docs` into a new `folder` in ascending `doc_id` order, appending `end_id` to each.

    Token IDs use two bytes if the vocabulary fits, otherwise four. Null or empty text is encoded
    as just `end_id`. Rows with the same `doc_id` are all written, ordered by a hash of their text,
    and null IDs sort last. Empty input produces a folder with no parts. The writer rolls over to a
    new part once it reaches `part_bytes`, but never splits a document, regardless of its length.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    tokenizer.check_id(end_id)
    folder_uri = _resolve_folder_uri(spark, folder)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_blocks = (
            (block["doc_id"], tokenizer.encode(block["text"]).each_ending_in(end_id))
            for block in slice_batches_by_bytes(
                batches, "text", min(BLOCK_BYTES, part_bytes)
            )
        )
        for part in _write_rolling_parts(
            encoded_blocks, folder_uri, TaskContext.get().partitionId(), part_bytes
        ):
            yield pa.RecordBatch.from_pylist([part])

    sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # An unpartitioned window is safe here because there is only one row per part.
    part_window = Window.orderBy("task", "roll")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)
    manifest = sorted_docs.mapInArrow(write_parts, _PART).select(
        (F.row_number().over(part_window) - 1).alias("part"),
        "name",
        F.lit(tokenizer.dtype.itemsize).alias("token_bytes"),
        "documents",
        "tokens",
        F.coalesce(F.sum("documents").over(preceding_parts), F.lit(0)).alias(
            "document_base"
        ),
        F.coalesce(F.sum("tokens").over(preceding_parts), F.lit(0)).alias("token_base"),
    )
    manifest.write.parquet(f"{folder}/parts")


def _write_rolling_parts(
    encoded_blocks: Iterator[tuple[pa.Array, Ragged]],
    folder: str,
    task: int,
    part_bytes: int,
) -> Iterable[dict]:
    """Write a task's document blocks to parts, rolling over by size, and yield their metadata."""
    for roll_index, first_block in enumerate(encoded_blocks):
        name = f"part-{task:06}-{roll_index:04}-{uuid.uuid4().hex}"
        with _PartWriter(folder, name) as writer:
            for doc_ids, ids in chain([first_block], encoded_blocks):
                writer.add(doc_ids, ids)
                if writer.size >= part_bytes:
                    break
        counts = {"documents": writer.documents, "tokens": writer.tokens}
        yield {"task": task, "roll": roll_index, "name": name, **counts}


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document in `folder` as `doc_id`, `start` (corpus offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    folder_uri = _resolve_folder_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            part = TokenPart.open(folder_uri, entry["name"], entry["token_bytes"])
            for start, end in split_row_ranges(part.offsets, _TOKENS_PER_BATCH):
                offsets = part.offsets[start : end + 1]
                docs = part.docs[start:end]
                ids = part.tokens[offsets[0] : offsets[-1]].astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            docs["doc_id"].copy(), mask=docs["is_null"].copy()
                        ),
                        "start": offsets[:-1] + entry["token_base"],
                        "n_tokens": np.diff(offsets),
                        "ids": Ragged(ids, offsets - offsets[0]).binary(),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/parts").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


@dataclass(frozen=True)
class TokenPart:
    """The arrays of one part, memory-mapped when on a locally mounted filesystem.

    On other filesystems, offsets and document IDs are loaded eagerly and tokens are read on demand.
    """

    tokens: "np.ndarray | RemoteArray"
    offsets: np.ndarray
    docs: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, token_bytes: int) -> "TokenPart":
        return cls.open_in(*fs.FileSystem.from_uri(folder), name, token_bytes)

    @classmethod
    def open_in(
        cls, filesystem: fs.FileSystem, root: str, name: str, token_bytes: int
    ) -> "TokenPart":
        def open_array(suffix: str, dtype) -> "np.ndarray | RemoteArray":
            path = f"{root}/{name}.{suffix}"
            if isinstance(filesystem, fs.LocalFileSystem):
                return np.memmap(path, dtype, "r")
            return RemoteArray(filesystem.open_input_file(path), np.dtype(dtype))

        offsets = open_array("offsets", _OFFSET)[:].view("<i8")
        return cls(
            open_array("tokens", f"<u{token_bytes}"),
            offsets,
            open_array("docs", _DOC)[:],
        )

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens[self.offsets[position] : self.offsets[position + 1]]


@dataclass(frozen=True)
class RemoteArray:
    """A file-backed array that reads only the byte range needed for each slice."""

    file: pa.NativeFile
    dtype: np.dtype

    def __getitem__(self, key: slice) -> np.ndarray:
        itemsize = self.dtype.itemsize
        start, end, step = key.indices(self.file.size() // itemsize)
        data = self.file.read_at(max(end - start, 0) * itemsize, start * itemsize)
        return np.frombuffer(data, self.dtype)[::step]


class _PartWriter:
    """Streams documents to the files of one part, creating the files lazily on the first write."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self.documents = 0
        self.tokens = 0
        self._system, self._root = fs.FileSystem.from_uri(folder)
        self._files: dict[str, pa.NativeFile] = {}

    def __enter__(self) -> "_PartWriter":
        return self

    def __exit__(self, *exc_info) -> None:
        for file in self._files.values():
            file.close()

    @property
    def size(self) -> int:
        return sum(file.tell() for file in self._files.values())

    def add(self, doc_ids: pa.Array, ids: Ragged) -> None:
        if not self._files:
            self._system.create_dir(self._root)
            for suffix in ("tokens", "offsets", "docs"):
                path = f"{self._root}/{self.name}.{suffix}"
                self._files[suffix] = self._system.open_output_stream(path)
            self._files["offsets"].write(
                lengths_to_offsets([]).astype(_OFFSET).tobytes()
            )
        docs = np.empty(len(ids), _DOC)
        docs["doc_id"], docs["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
        self._files["tokens"].write(ids.values.tobytes())
        self._files["offsets"].write(
            (ids.offsets[1:] + self.tokens).astype(_OFFSET).tobytes()
        )
        self._files["docs"].write(docs.tobytes())
        self.documents += len(ids)
        self.tokens += len(ids.values)


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` with Spark's Hadoop configuration and return an Arrow-compatible URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    uri = filesystem.makeQualified(path).toUri().toASCIIString()
    return "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri

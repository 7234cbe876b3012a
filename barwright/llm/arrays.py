"""Ragged arrays backed by flat NumPy buffers, for vectorised processing of Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        offsets = lengths_to_offsets(list(map(len, rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_binary(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """Reinterpret the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices) -> "Ragged":
        return Ragged.of_binary(
            self.binary(pa.large_binary()).take(indices), self.values.dtype
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def merged(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows, delimited by `group_offsets`, into one row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def each_ending_in(self, value: int) -> "Ragged":
        offsets = self.offsets + np.arange(len(self.offsets))
        return Ragged(np.insert(self.values, self.offsets[1:], value), offsets)

    def sums(self, dtype=np.float64) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def binary(self, arrow_type: pa.DataType | None = None) -> pa.Array:
        """Return an Arrow array with each row's bytes as one value."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        binary_array = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *buffers]
        )
        return binary_array.cast(arrow_type or pa.binary())


def split_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most `max_values` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` in `column`, to bound memory usage."""
    for batch in batches:
        if batch.num_rows:
            for start, end in split_row_ranges(
                Ragged.of_binary(batch[column]).offsets, max_bytes
            ):
                yield batch.slice(start, end - start)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `keys` in order of first appearance, and each key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

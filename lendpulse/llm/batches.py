"""Utilities for processing Spark's Arrow batches with NumPy, in slices of bounded size."""

import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take a few dozen times the size of the text. A text above this limit gets its own slice.
_SLICE_BYTES = 2 << 20
_REDUCE_TASKS = 8


def sanitize_text(text: Column | str = "text") -> Column:
    """Apply the text cleanup shared by all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Invert `flatten_bytes` without copying. `arrow_type` must be the large string or large binary type."""
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def compute_checksums(values: pa.Array) -> np.ndarray:
    """Compute the CRC-32 of each string or binary value, matching Spark's `crc32`."""
    return np.fromiter(
        map(zlib.crc32, values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a float64 matrix, zero-padding each row to `width`."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches at row boundaries into slices that hold about `_SLICE_BYTES` of `column`."""
    for batch in batches:
        if batch.num_rows:
            byte_starts = flatten_bytes(batch[column])[1][:-1]
            boundaries = np.flatnonzero(np.diff(byte_starts // _SLICE_BYTES)) + 1
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_columns: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of sanitized `text` and any `extra_columns`, returning one value per row."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in slice_batches([batch], "0")]
        )

    return arrow_udf(apply_to_slices, result_type)(sanitize_text(text), *extra_columns)


def tree_sum(
    df: DataFrame,
    compute_vectors: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
    transfer_dtype: type = np.float64,
) -> np.ndarray:
    """Sum the vectors of length `size` that `compute_vectors` yields for each partition, using tree aggregation.

    Each task computes a partial sum, and a few reduce tasks merge those sums incrementally. The number of vectors
    collected to the driver is therefore bounded, regardless of the number of input partitions.
    """

    def sum_vectors(vectors: Iterable[np.ndarray]) -> Batches:
        total = sum(vectors, np.zeros(size))
        if total.any():
            yield pa.record_batch({"total": [total.astype(transfer_dtype).tobytes()]})

    def merge_sums(batches: Batches) -> Batches:
        return sum_vectors(
            np.frombuffer(total.as_py(), transfer_dtype)
            for batch in batches
            for total in batch["total"]
        )

    partial_sums = df.mapInArrow(
        lambda batches: sum_vectors(compute_vectors(batches)), "total binary"
    )
    merged = (
        partial_sums.repartition(_REDUCE_TASKS)
        .mapInArrow(merge_sums, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total, transfer_dtype) for row in merged), np.zeros(size)
    )


def build_byte_class_table(
    separators: str = string.whitespace, marks: str = ""
) -> bytes:
    """Build a lookup table for `split_tokens`: 0 for ASCII `separators`, 2 for ASCII `marks` and 1 for other bytes."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in marks else 1
        for byte in range(256)
    )


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a slice of texts. Text `i` spans tokens `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    strings: pa.Array
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_tokens(texts: pa.Array, class_table: bytes) -> Tokens:
    """Split texts into maximal runs of bytes of the same class, dropping separators."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    strings = unflatten_bytes(data, boundaries, pa.large_string()).take(token_indices)
    return Tokens(
        strings,
        starts,
        boundaries[token_indices + 1],
        np.searchsorted(starts, text_offsets),
    )

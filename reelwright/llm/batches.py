"""Arrow helpers for running NumPy kernels over a text column in size-bounded slices."""

import gc
from collections.abc import Callable
from typing import Iterator, Tuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.columns import named

# Intermediate arrays use a few dozen times as much memory as the text in a slice.
SLICE_BYTES = 2 * 2**20


def as_string_column(column: str) -> Column:
    return named(column).cast("string")


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array of about `max_size` bytes or elements. Values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` slice by slice, using `iter_slices` on its first argument."""

    def apply_kernel(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Python workers are reused, and reference cycles may keep the previous task's kernel caches alive.
        gc.collect()
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arguments[0], max_size):
                yield kernel(*(argument[row_slice] for argument in arguments))
                # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, return_type)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = f"record_{uuid4().hex}"
    # The explode blocks predicate pushdown, which could otherwise cause the struct to be evaluated twice.
    struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def find_runs(
    labels: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero labels, split at the offsets in `boundaries`."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[boundaries] = True
    is_nonzero = labels.astype(bool, copy=False)
    return (
        np.flatnonzero(is_nonzero & is_boundary[:-1]),
        np.flatnonzero(is_nonzero & is_boundary[1:]) + 1,
    )


def make_list_array(
    sizes: np.ndarray, items: np.ndarray | pa.Array, is_null: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items, mask=is_null
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but return Unicode code points instead of bytes."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split `data` at `offsets` and return the distinct segments as binary values, plus each segment's index in them."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()

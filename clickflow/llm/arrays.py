"""Vectorized helpers for the work inside tasks. Ragged data is a flat array with offsets or lengths."""

import io
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PYTHON_ROW_BYTES = 1 << 20
_SEARCH_STRIDE = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each row's elements along the first axis; zero for an empty row."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(filled), *values.shape[1:]), dtype or values.dtype)
    sums[filled] = np.add.reduceat(
        values, offsets[:-1][filled], axis=0, dtype=sums.dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    starts = np.ones(len(columns[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(starts)


def search(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted keys are smaller than each of ``asked``, and whether it is among them.

    A thinned copy of the keys fits the cache. From there all searches step together, and so wait for memory together.
    """
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    step = _SEARCH_STRIDE
    places = keys[step - 1 :: step].copy().searchsorted(asked) * step
    while step := step // 2:
        places += (keys.take(places + (step - 1), mode="clip") < asked) * step
    return np.minimum(places, len(keys)), keys.take(places, mode="clip") == asked


def union_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union-find over many pairs at once. An element's label is the smallest index in its set."""
    labels = labels.copy()
    while True:
        one, other = labels[one], labels[other]
        apart = one != other
        if not apart.any():
            return labels
        one, other = one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its rows."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array that holds the bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_blob(arrays: Iterable[np.ndarray]) -> bytes:
    np.savez(blob := io.BytesIO(), *arrays)
    return blob.getvalue()


def from_blob(blob: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(blob)).values())


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into even slices of about ``max_bytes`` of text at most, to bound a task's memory."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        size = before[-1] // (before[-1] // max_bytes + 1) + 1
        for start, end in itertools.pairwise(run_offsets(before[:-1] // size)):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def iter_row_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Stream the rows of a sorted partition group by group, without ever holding a whole group."""
    return itertools.groupby(
        _iter_rows(batches), lambda row: tuple(row[name] for name in key)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        step = batch.num_rows * _PYTHON_ROW_BYTES // (batch.nbytes + 1) + 1
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()

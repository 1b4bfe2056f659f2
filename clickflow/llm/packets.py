"""Serialize integer columns into a single compressed binary value.

Stored as a Spark row, each n-gram would carry its full word and document ids. Sorting and packing the n-grams bound
for the same shard lets them share those ids, reducing shuffle size to about ten bytes per n-gram.
"""

from collections.abc import Iterable

import numpy as np
import zstandard

from clickflow.llm.arrays import row_sums, run_offsets

_MAX_PENDING_KEYS = 1 << 21


def pack(*columns: np.ndarray) -> bytes:
    """Serialize columns of non-negative integers, splitting each column into byte planes for compression."""
    column_planes = []
    for column in columns:
        byte_width = (int(column.max(initial=0)).bit_length() + 7) // 8
        column_planes.append(
            column.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
        )
    header = np.array(
        [
            len(column_planes),
            *(size for planes in column_planes for size in planes.shape),
        ],
        "<i4",
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [compressor.compress(header.tobytes())]
    for byte_plane in (plane for planes in column_planes for plane in planes):
        blocks += compressor.compress(byte_plane.copy()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*blocks, compressor.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    shapes = np.frombuffer(data, "<i4", 2 * int.from_bytes(data[:4], "little"), 4)
    columns, offset = [], 4 + shapes.nbytes
    for byte_width, length in shapes.reshape(-1, 2).tolist():
        column = np.zeros((length, 8), np.uint8)
        for byte_index in range(byte_width):
            column[:, byte_index] = np.frombuffer(
                data, np.uint8, length, offset + byte_index * length
            )
        columns.append(column.view("<i8").ravel())
        offset += byte_width * length
    return columns


def pack_sums(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Serialize a table of sums sorted by ascending key. Keys are delta-encoded."""
    return pack(*split_sign(np.diff(keys, prepend=0)), *values)


def merge_sum_packets(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Merge one or more packets into sorted keys and summed values. Memory use scales with distinct keys."""
    tables, num_pending = [], 0
    for packet in packets:
        deltas, signs, *values = unpack(packet)
        tables.append([join_sign(deltas, signs).cumsum(), *values])
        num_pending += len(deltas)
        if num_pending > _MAX_PENDING_KEYS + len(tables[0][0]):
            tables = [_merge_sum_tables(tables)]
            num_pending = 0
    return _merge_sum_tables(tables)


def split_sign(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split signed 64-bit integers into two non-negative columns suitable for ``pack``."""
    return values ^ (values >> 63), values < 0


def join_sign(magnitudes: np.ndarray, signs: np.ndarray) -> np.ndarray:
    return magnitudes ^ -signs


def _merge_sum_tables(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
    keys, *values = map(np.concatenate, zip(*tables))
    sort_indices = keys.argsort(kind="stable")
    offsets = run_offsets(keys := keys[sort_indices])
    return [
        keys[offsets[:-1]],
        *(row_sums(column[sort_indices], offsets) for column in values),
    ]

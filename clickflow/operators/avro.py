"""Decode Avro messages whose writer schema varies by row.

Spark's ``from_avro`` requires an optional package, takes one schema per call and accepts trailing bytes after
the record. This decoder is vectorized: it reads one field at a time across all messages in an Arrow batch.
"""

import json
import sys
from collections.abc import Generator, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
CORRUPT = "corrupt"
UNKNOWN_SCHEMA = "unknown_schema"

_FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_PRIMITIVES = {*_FIXED_SIZES, "int", "long", "bytes", "string"}


def decode_avro(
    messages: DataFrame, registry: DataFrame, reader_schema: StructType
) -> DataFrame:
    """Decode messages, replacing ``schema_id`` and ``message_value`` with ``status`` and the ``reader_schema`` fields.

    Fields are matched by name and may be strings, longs or maps of strings. A field is null if it is missing
    from the writer schema or if the status is not 'ok'.
    """
    passthrough_schema = messages.drop("schema_id", "message_value").schema
    output_schema = StructType(
        [*passthrough_schema, *StructType().add("status", "string"), *reader_schema]
    )
    passthrough_cols = passthrough_schema.names
    target_schema = to_arrow_schema(reader_schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = batch["schema_json"].fill_null("").dictionary_encode()
            for schema_index, schema_json in enumerate(schemas.dictionary.to_pylist()):
                group = batch.drop_columns("schema_json").filter(
                    pc.equal(schemas.indices, schema_index)
                )
                decoded = _decode_schema_group(
                    group["message_value"], schema_json, target_schema
                )
                yield pa.record_batch(
                    [*group.select(passthrough_cols).columns, *decoded],
                    names=output_schema.names,
                )

    with_schemas = messages.join(
        registry.select("schema_id", "schema_json"), "schema_id", "left"
    )
    return with_schemas.mapInArrow(decode_batches, output_schema)


def _decode_schema_group(
    values: pa.Array, schema_json: str, target_schema: pa.Schema
) -> list[pa.Array]:
    """Decode messages that share a writer schema into a status column and the ``target_schema`` columns."""
    fields = {field.name: pa.nulls(len(values), field.type) for field in target_schema}
    writer_schema = _parse_record_schema(schema_json)
    if writer_schema is None:
        return [pa.repeat(UNKNOWN_SCHEMA, len(values)), *fields.values()]
    decoder = _VectorizedDecoder(values)
    rows = np.arange(len(values))
    for name, node in writer_schema["fields"]:
        column = decoder.read(
            node, rows, fields[name].type if name in fields else pa.null()
        )
        if name in fields:
            fields[name] = column
    is_corrupt = decoder.failed | (decoder.at != decoder.end)
    valid_rows = pa.array(rows, mask=is_corrupt)
    return [
        pc.if_else(is_corrupt, CORRUPT, OK),
        *(column.take(valid_rows) for column in fields.values()),
    ]


def _parse_record_schema(schema_json: str) -> dict | None:
    try:
        node = _resolve_schema(json.loads(schema_json), {})
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return node if node["type"] == "record" else None


def _resolve_schema(schema: str | list | dict, named_types: dict[str, dict]) -> dict:
    """Normalize every type to a dict and resolve named type references. Raises if the schema is invalid."""
    if isinstance(schema, str):
        return (
            {"type": schema}
            if schema in _PRIMITIVES
            else named_types[schema.rpartition(".")[2]]
        )
    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [_resolve_schema(branch, named_types) for branch in schema],
        }
    avro_type = schema["type"]
    if avro_type in ("array", "map"):
        return {
            "type": avro_type,
            "item": _resolve_schema(
                schema["items" if avro_type == "array" else "values"], named_types
            ),
        }
    if avro_type not in ("record", "enum", "fixed"):
        return _resolve_schema(avro_type, named_types)
    node = named_types[schema["name"].rpartition(".")[2]] = {"type": avro_type}
    if avro_type == "record":
        node["fields"] = [
            (field["name"], _resolve_schema(field["type"], named_types))
            for field in schema["fields"]
        ]
    else:
        node["size"] = (
            int(schema["size"]) if avro_type == "fixed" else len(schema["symbols"])
        )
    return node


class _VectorizedDecoder:
    """An Avro decoder with one read offset per message. Once a message fails, further reads from it return zeros."""

    def __init__(self, values: pa.Array):
        messages = values.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(messages.buffers()[1], np.int64)[messages.offset :][
            : len(messages) + 1
        ]
        self.bytes = np.append(
            np.frombuffer(messages.buffers()[2] or b"", np.uint8), np.uint8(0)
        )
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.failed = values.is_null().to_numpy(zero_copy_only=False)

    def read(self, node: dict, rows: np.ndarray, target_type: pa.DataType) -> pa.Array:
        """Read one value from each message in ``rows``, returning nulls if its type is not ``target_type``.

        Each generator yields a child generator for a nested value and is sent its result. The generators run on an
        explicit stack, so nesting depth is not bound by the recursion limit.
        """
        stack = [self._value(node, rows, target_type)]
        result = None
        while stack:
            try:
                stack.append(stack[-1].send(result))
                result = None
            except StopIteration as stop:
                result = stop.value
                stack.pop()
        return result

    def _value(
        self,
        node: dict,
        rows: np.ndarray,
        target_type: pa.DataType,
        ancestor_ids: tuple[int, ...] = (),
    ) -> Generator:
        """Decode one value per row.

        ``ancestor_ids`` tracks the directly enclosing records for cycle detection, since decoding a record that
        directly contains itself would never terminate.
        """
        avro_type, values = node["type"], None
        if id(node) in ancestor_ids or self.failed[rows].all():
            self.failed[rows] = True
        elif avro_type in ("int", "long"):
            values = pa.array(self._longs(rows))
        elif avro_type == "string":
            values = self._strings(rows)
        elif avro_type == "union":
            values = yield from self._union(node["branches"], rows, target_type)
        elif avro_type in ("array", "map"):
            values = yield from self._blocks(node, rows)
        elif avro_type == "record":
            for _, field in node["fields"]:
                yield self._value(field, rows, pa.null(), (*ancestor_ids, id(node)))
        elif avro_type == "enum":
            self._choices(rows, node["size"])
        else:
            self._skip(
                rows,
                (
                    self._longs(rows)
                    if avro_type == "bytes"
                    else node.get("size", _FIXED_SIZES.get(avro_type))
                ),
            )
        return (
            values
            if values is not None and values.type == target_type
            else pa.nulls(len(rows), target_type)
        )

    def _skip(self, rows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        starts = self.at[rows]
        self.failed[rows] |= (lengths < 0) | (lengths > self.end[rows] - starts)
        self.at[rows] += np.where(self.failed[rows], 0, lengths)
        return starts

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self.bytes[self._skip(rows[pending], 1)]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > (0x7F if shift < 63 else 1)]
            if not len(pending):
                break
        self.failed[rows[pending]] = True
        decoded = (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)
        return np.where(self.failed[rows], 0, decoded)

    def _choices(self, rows: np.ndarray, num_choices: int) -> np.ndarray:
        indices = self._longs(rows)
        self.failed[rows] |= (indices < 0) | (indices >= num_choices)
        return indices

    def _strings(self, rows: np.ndarray) -> pa.Array:
        starts = self._skip(rows, self._longs(rows))
        # Strings alternate with the gaps between them in the buffer, so every second slice is a string.
        offsets = np.column_stack([starts, self.at[rows]]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes)]
        raw = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)[::2]
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = pa.array(
                [value.decode(errors="replace") for value in raw.to_pylist()],
                pa.string(),
            )
            self.failed[rows] |= pc.not_equal(
                decoded.cast(pa.large_binary()), raw
            ).to_numpy(zero_copy_only=False)
            return decoded

    def _union(
        self, branches: list[dict], rows: np.ndarray, target_type: pa.DataType
    ) -> Generator:
        branch_indices = self._choices(rows, len(branches))
        arrays = [pa.nulls(1, target_type)]
        take_indices = np.zeros(len(rows), np.int64)
        for branch_index, branch in enumerate(branches):
            selected = np.flatnonzero(branch_indices == branch_index)
            take_indices[selected] = sum(map(len, arrays)) + np.arange(len(selected))
            arrays.append((yield self._value(branch, rows[selected], target_type)))
        return pa.concat_arrays(arrays).take(take_indices)

    def _blocks(self, node: dict, rows: np.ndarray) -> Generator:
        """Read maps or skip arrays, consuming one item from every pending message per iteration."""
        row_index_chunks = [np.zeros(0, np.int64)]
        keys = [pa.nulls(0, pa.string())]
        items = [pa.nulls(0, pa.string())]
        pending = np.arange(len(rows))
        remaining = np.zeros(len(rows), np.int64)
        while len(pending):
            at_block_start = pending[remaining[pending] == 0]
            counts = self._longs(rows[at_block_start])
            self._longs(rows[at_block_start[counts < 0]])
            remaining[at_block_start] = np.abs(counts)
            pending = pending[(remaining[pending] > 0) & ~self.failed[rows[pending]]]
            if not len(pending):
                break
            starts = self.at[rows[pending]]
            if node["type"] == "map":
                keys.append(self._strings(rows[pending]))
            items.append((yield self._value(node["item"], rows[pending], pa.string())))
            row_index_chunks.append(pending)
            remaining[pending] = np.where(
                self.at[rows[pending]] > starts, remaining[pending] - 1, 0
            )
        if node["type"] == "array":
            return None
        row_indices = np.concatenate(row_index_chunks)
        sort_order = np.argsort(row_indices, kind="stable")
        offsets = np.r_[
            0, np.cumsum(np.bincount(row_indices, minlength=len(rows)))
        ].astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets,
            *(pa.concat_arrays(chunks).take(sort_order) for chunks in (keys, items))
        )

"""The two steps of ``sessionize_stream`` that run in Python workers: pre-aggregation and the state update.

A session is the tuple (first_ts, last_ts, is_closed, *split values, *measures). This module is pickled by value with
the query, so executors do not need the package installed.
"""

import itertools
import operator
import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound for state timeouts: just inside Spark's timestamp range, about 290,000 years from now.
MAX_EVENT_TIME_MS = 9_000_000_000_000_000

_COMBINE = {
    "sum": operator.add,
    "collect_list": operator.add,
    "collect_set": operator.add,
    "min": min,
    "max": max,
}


class AggregationSpec(NamedTuple):
    """Settings and logic for aggregating events into sessions.

    ``measures`` maps each measure to the name of its aggregate function. Struct measures must sort in event order.
    """

    gap_ms: int
    split_by: tuple[str, ...]
    measures: dict[str, str]
    times_out: bool
    forgets_closed: bool
    last_batch_id: int | None = None

    def summarize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each Arrow batch by key and time slice, so that a hot key is shuffled as one row per batch."""
        for batch in batches:
            if not batch.num_rows:
                continue
            group_keys = [
                _dictionary_encode(batch["key"]),
                batch["last_ts"].to_numpy() // self.gap_ms,
            ]
            group_keys += (_dictionary_encode(batch[name]) for name in self.split_by)
            sort_indices = pc.sort_indices(
                batch, [("last_ts", "ascending"), ("event_id", "ascending")]
            ).to_numpy()
            sort_indices = sort_indices[
                np.lexsort([column[sort_indices] for column in reversed(group_keys)])
            ]
            events, group_keys = batch.take(sort_indices), [
                column[sort_indices] for column in group_keys
            ]
            group_starts = _find_group_starts(*group_keys)
            columns = (
                _aggregate_groups(events["first_ts"], "min", group_starts),
                _aggregate_groups(events["last_ts"], "max", group_starts),
                itertools.repeat(False),
                *(
                    events[name].take(group_starts).to_pylist()
                    for name in self.split_by
                ),
                *(
                    _aggregate_groups(events[name], aggregate, group_starts)
                    for name, aggregate in self.measures.items()
                ),
            )
            partials, key_starts = list(zip(*columns)), _find_group_starts(
                group_keys[0][group_starts]
            )
            payloads = [
                pickle.dumps(partials[start:end])
                for start, end in itertools.pairwise([*key_starts, len(partials)])
            ]
            null_timestamps = pa.nulls(len(payloads), pa.int64())
            yield pa.record_batch(
                {
                    "key": events["key"].take(group_starts[key_starts]),
                    "pieces": payloads,
                    "clock": null_timestamps,
                }
            )

    def advance(
        self, key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge partial aggregates into a key's sessions, close idle ones, and yield the sessions before and after."""
        before = [tuple(session) for session in state.get[0]] if state.exists else []
        partials = [
            partial
            for pdf in pdfs
            for payload in pdf["pieces"].values
            for partial in pickle.loads(payload)
        ]
        after = new_state = self.merge(
            before + partials, self._watermark_ms(state) if self.times_out else None
        )
        open_sessions = [session for session in after if not session[2]]
        if self.forgets_closed:
            before, after, new_state = (
                [],
                [session for session in after if session[2]],
                open_sessions,
            )
        if new_state:
            state.update((new_state,))
        elif state.exists:
            state.remove()
        if self.times_out and open_sessions:
            state.setTimeoutTimestamp(max(self._end_of(open_sessions[0][1]) - 1, 1))
        if after != before:
            yield pd.DataFrame({"change": [(key[0], before, after)]})

    def merge(self, partials: list[tuple], watermark_ms: int | None) -> list[tuple]:
        """Merge partial aggregates into sessions, ordered by start time.

        A session's last activity timestamp never decreases, regardless of arrival order.
        """
        windows = []
        measure_offset = 3 + len(self.split_by)
        for partial in sorted(partials, key=operator.itemgetter(0)):
            if not windows or partial[0] - windows[-1][1] >= self.gap_ms:
                windows.append([partial[0], partial[1], {}])
            windows[-1][1] = max(windows[-1][1], partial[1])
            measures_by_split, split_key, measures = (
                windows[-1][2],
                partial[3:measure_offset],
                partial[measure_offset:],
            )
            if split_key in measures_by_split:
                measures = tuple(
                    map(
                        _merge_aggregates,
                        self.measures.values(),
                        measures_by_split[split_key],
                        measures,
                    )
                )
            measures_by_split[split_key] = measures
        return [
            (
                first_ts,
                last_ts,
                watermark_ms is not None and self._end_of(last_ts) <= watermark_ms,
                *split_key,
                *measures,
            )
            for first_ts, last_ts, measures_by_split in windows
            for split_key, measures in zip(
                measures_by_split, map(self._without_copies, measures_by_split.values())
            )
        ]

    def _without_copies(self, measures: tuple) -> Iterator:
        """Deduplicate ``collect_set`` measures, which are accumulated as lists.

        Keeping the first occurrence of each entry leaves the session unchanged when a duplicate arrives.
        """
        for aggregate, value in zip(self.measures.values(), measures):
            yield list(dict.fromkeys(value)) if aggregate == "collect_set" else value

    def _watermark_ms(self, state: GroupState) -> int:
        """Return the current watermark, or the maximum event time in the last batch.

        Spark's watermark reflects the end of input one batch late, which would require processing every key again.
        """
        return (
            MAX_EVENT_TIME_MS
            if is_last_batch(self.last_batch_id)
            else state.getCurrentWatermarkMs()
        )

    def _end_of(self, last_ts: int) -> int:
        return min(last_ts + self.gap_ms, MAX_EVENT_TIME_MS)


def is_last_batch(last_batch_id: int | None) -> bool:
    """Return True if no input follows the current task's batch. The id comes from ``StreamRun.last_batch_id``."""
    if last_batch_id is None:
        return False
    return (
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        >= last_batch_id
    )


def _merge_aggregates(aggregate: str, one: object, other: object) -> object:
    return (
        other
        if one is None
        else one if other is None else _COMBINE[aggregate](one, other)
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode("encode").indices.to_numpy()


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.r_[
            True,
            np.logical_or.reduce([column[1:] != column[:-1] for column in columns]),
        ]
    )


def _aggregate_groups(
    values: pa.Array, aggregate: str, group_starts: np.ndarray
) -> list:
    """Aggregate each contiguous group of ``values``, which must be in event order within the group.

    Only struct arrays may be partially null. Other arrays may be entirely null, as in a batch of count-weight rows
    that lack the column.
    """
    if not pa.types.is_struct(values.type):
        if values.null_count == len(values):
            return [None] * len(group_starts)
        reduction = {"sum": np.add, "min": np.minimum, "max": np.maximum}[aggregate]
        return reduction.reduceat(
            values.to_numpy(zero_copy_only=False), group_starts
        ).tolist()
    valid_indices = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    offsets = np.searchsorted(valid_indices, np.r_[group_starts, len(values)])
    if aggregate in ("collect_list", "collect_set"):
        rows = _structs_to_tuples(values.take(valid_indices))
        groups = [rows[start:end] for start, end in itertools.pairwise(offsets)]
        return (
            [list(dict.fromkeys(group)) for group in groups]
            if aggregate == "collect_set"
            else groups
        )
    non_empty_mask = offsets[:-1] < offsets[1:]
    extrema = iter(
        _structs_to_tuples(
            values.take(
                valid_indices[
                    (offsets[:-1] if aggregate == "min" else offsets[1:] - 1)[
                        non_empty_mask
                    ]
                ]
            )
        )
    )
    return [next(extrema) if has_value else None for has_value in non_empty_mask]


def _structs_to_tuples(structs: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in structs.flatten())))

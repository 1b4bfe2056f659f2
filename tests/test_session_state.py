"""Test the session aggregation that runs in Python workers."""

import pickle

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.rules import SESSION_GAP_MS
from clickflow.streaming.session_state import AggregationSpec

MEASURES = {"count": "sum", "bought": "max", "page": "max", "pages": "collect_list"}
FOLDING_CONFIG = AggregationSpec(
    SESSION_GAP_MS, (), MEASURES, times_out=True, forgets_closed=False
)
PAGE_TYPE = pa.struct({"ts": pa.int64(), "id": pa.string(), "url": pa.string()})
ROW_TYPE = pa.struct(
    {
        "key": pa.string(),
        "event_id": pa.string(),
        "first_ts": pa.int64(),
        "last_ts": pa.int64(),
    }
    | {"count": pa.int32(), "bought": pa.bool_(), "page": PAGE_TYPE, "pages": PAGE_TYPE}
)
TIMESTAMPS = st.builds(
    lambda half_gaps, offset_ms: half_gaps * SESSION_GAP_MS // 2 + offset_ms,
    st.integers(-2, 8),
    st.integers(-1, 1),
)
EVENTS = st.tuples(
    st.sampled_from(["", "ann", "Ann"]),
    TIMESTAMPS,
    st.sampled_from([None, "", "/a"]),
    st.booleans(),
    st.integers(0, 2),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(EVENTS, max_size=30), TIMESTAMPS)
def test_sessions_match_single_pass_for_any_batch_split(events, watermark):
    batches = [[], [], []]
    state_by_user = {}
    expected = {}
    for i, (user, ts, url, purchased, batch_index) in sorted(
        enumerate(events), key=lambda entry: entry[1][1]
    ):
        page = None if url is None else (ts, f"{i:02}", url)
        batches[batch_index].insert(
            0, (user, f"{i:02}", ts, ts, 1, purchased, page, page)
        )
        sessions = expected.setdefault(user, [])
        if not sessions or ts - sessions[-1][-1][0] >= SESSION_GAP_MS:
            sessions.append([])
        sessions[-1].append((ts, purchased, page))

    for summary in FOLDING_CONFIG.summarize(
        pa.RecordBatch.from_struct_array(pa.array(rows, ROW_TYPE)) for rows in batches
    ):
        for row in summary.to_pylist():
            state_by_user[row["key"]] = FOLDING_CONFIG.merge(
                state_by_user.get(row["key"], []) + pickle.loads(row["pieces"]),
                watermark,
            )

    assert state_by_user.keys() == expected.keys()
    for user, sessions in expected.items():
        for actual, session in zip(state_by_user[user], sessions, strict=True):
            timestamps, purchased, pages = zip(*session)
            pages = [page for page in pages if page]
            assert actual[:3] == (
                timestamps[0],
                timestamps[-1],
                timestamps[-1] + SESSION_GAP_MS <= watermark,
            )
            assert (*actual[3:6], sorted(actual[6])) == (
                len(timestamps),
                any(purchased),
                pages[-1] if pages else None,
                pages,
            )

"""Per-key folds for the streaming forms of the rolling and state jobs.

Each function has the ``process(key, rows, state)`` shape of
:func:`tidemark.streaming.keyed.keyed_process_stream`: ``rows`` are one key's
rows of a micro-batch in arrival order, ``state`` is the key's dict carried in
the stream's checkpoint. They emit one output row per input row, like the batch
scans they mirror, and keep only a small constant-size state per key.
"""

from __future__ import annotations

import pandas as pd

#: Levels above this are stored by the time-to-live fold.
HIGH_LEVEL = 10
#: A stored level expires this long (in microseconds) after its last touch.
TTL_US = 5_000_000


def rolling_sum_fold(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
    """Running level sum; ``ts`` stays the key's first reading's (may be null)."""
    if "first_ts" not in state:
        first = rows["ts"].iloc[0]
        state["first_ts"] = None if pd.isna(first) else int(first)
    sums = state.get("sum", 0) + rows["vc"].astype("int64").cumsum()
    state["sum"] = int(sums.iloc[-1])
    return pd.DataFrame({
        "seq": rows["seq"].astype("int64"),
        "sensor_id": key[0],
        "ts": pd.array([state["first_ts"]] * len(rows), dtype="Int64"),
        "vc_sum": sums,
    })


def top_k_fold(k: int):
    """After each row, the ``k`` largest levels so far, descending, repeats kept."""

    def fold(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
        top = list(state.get("top", []))
        out = []
        for vc in rows["vc"].astype("int64").tolist():
            top = sorted([*top, vc], reverse=True)[:k]
            out.append(list(top))
        state["top"] = top
        return pd.DataFrame({"seq": rows["seq"].astype("int64"), "sensor_id": key[0], "top": out})

    return fold


def ttl_value_fold(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
    """The stored high level before each reading. It expires ``TTL_US`` after
    its last read or write (by arrival time), and a read renews it."""
    value, touch = state.get("value"), state.get("touch")
    arrived = rows["arrived_at"].to_numpy(dtype="datetime64[us]").astype("int64").tolist()
    stored = []
    for vc, pt in zip(rows["vc"].astype("int64").tolist(), arrived):
        if value is not None and pt - touch >= TTL_US:
            value = None
        stored.append(value)
        if value is not None:
            touch = pt
        if vc > HIGH_LEVEL:
            value, touch = vc, pt
    state["value"], state["touch"] = value, touch
    return pd.DataFrame({
        "seq": rows["seq"].astype("int64"),
        "sensor_id": key[0],
        "vc": rows["vc"].astype("int32"),
        "stored": pd.array(stored, dtype="Int32"),
    })


def ttl_write_only_fold(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
    """As :func:`ttl_value_fold`, but only writes renew the stored level: it
    expires ``TTL_US`` after it was written, however often it is read."""
    value, written = state.get("value"), state.get("written")
    arrived = rows["arrived_at"].to_numpy(dtype="datetime64[us]").astype("int64").tolist()
    stored = []
    for vc, pt in zip(rows["vc"].astype("int64").tolist(), arrived):
        if value is not None and pt - written >= TTL_US:
            value = None
        stored.append(value)
        if vc > HIGH_LEVEL:
            value, written = vc, pt
    state["value"], state["written"] = value, written
    return pd.DataFrame({
        "seq": rows["seq"].astype("int64"),
        "sensor_id": key[0],
        "vc": rows["vc"].astype("int32"),
        "stored": pd.array(stored, dtype="Int32"),
    })

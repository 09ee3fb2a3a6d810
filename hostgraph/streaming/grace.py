"""Dropping stream rows that arrive after their window closed plus a grace period.

Lateness is judged per topic partition, in offset order: the stream time
before a message is the largest event time among the earlier messages of its
partition, and a message is late when that reaches its window's end plus the
grace period.  The only state is that largest event time, one number per
partition, kept with ``applyInPandasWithState``; each micro-batch's messages
of a partition are judged in the order of their offsets with a running maximum, so
the rule is applied exactly, message by message.  Only times and offsets are ordered;
the messages themselves stay in the frames that they came in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostgraph.schemas import GRACE_MS, HOUR_MS

# The per-partition function runs in Python workers on the executors; shipping
# this module's helpers with it by value means executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT64_MAX = np.iinfo(np.int64).max


def late_mask(
    times: np.ndarray, stream_time: int | None, window_ms: int, grace_ms: int
) -> tuple[np.ndarray, int]:
    """For event ``times`` in arrival order: which are late, and the new stream time.

    ``stream_time`` is the largest event time seen before (``None`` at the
    start).  A row is late when the largest earlier time is at least its
    window start plus ``window_ms + grace_ms``.
    """
    running = np.maximum.accumulate(times)
    before = np.empty_like(times)
    before[1:] = running[:-1]
    before[0] = times[0] if stream_time is None else stream_time
    seen = np.ones(len(times), dtype=bool)
    if stream_time is None:
        seen[0] = False
    else:
        before = np.maximum(before, stream_time)
    start = times - np.mod(times, window_ms)
    reach = window_ms + grace_ms
    closes = np.where(start > _INT64_MAX - reach, _INT64_MAX, start + reach)
    late = seen & (before >= closes)
    newest = int(running[-1]) if stream_time is None else max(stream_time, int(running[-1]))
    return late, newest


def late_data_grace(
    valid_messages: DataFrame,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
) -> DataFrame:
    """Keep the messages (``partition, offset, ..., time, ...``) of a stream that
    were not late when they arrived; drop the late ones.

    Works on any streaming DataFrame with ``partition``, ``offset`` and
    ``time`` columns, e.g. :func:`hostgraph.sources.messages.read_log_messages`
    of a topic stream.  Output mode is append.
    """
    schema = valid_messages.schema

    def keep_on_time(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        times, offsets = (
            np.concatenate([f[c].to_numpy(dtype=np.int64) for f in frames]) for c in ("time", "offset")
        )
        order = np.argsort(offsets, kind="stable")
        stream_time = int(state.get[0]) if state.exists else None
        late, newest = late_mask(times[order], stream_time, window_ms, grace_ms)
        state.update((newest,))
        kept = np.empty(len(times), dtype=bool)
        kept[order] = ~late
        start = 0
        for frame in frames:
            yield frame[kept[start : start + len(frame)]]
            start += len(frame)

    return valid_messages.groupBy("partition").applyInPandasWithState(
        keep_on_time,
        outputStructType=schema,
        stateStructType="stream_time long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

"""Event-time timers that emit a key when its deadline passes, even if no new rows arrive for that key."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tallygate.session import STATE_STORE_SETTINGS
from tallygate.streaming.job import NO_DATA_BATCHES_SETTING

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMER_SETTINGS = {**STATE_STORE_SETTINGS, NO_DATA_BATCHES_SETTING: "true"}

# Each state store call is a round trip, so deadlines are grouped by day and shard to share state and timers.
_DAY_MILLIS = 24 * 3600 * 1000
_TIMER_SHARDS = 16
_DEADLINES_PER_VALUE = 50_000


class _DeadlineProcessor(StatefulProcessor):
    """Stores the `(key, deadline)` pairs of one day and shard until they expire, with a timer for the earliest."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._waiting = handle.getListState("waiting", "pairs binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        min_deadlines = []
        for pairs in itertools.batched(
            ((row["key"], row["due"]) for row in rows), _DEADLINES_PER_VALUE
        ):
            self._waiting.appendValue((np.array(pairs, np.int64).tobytes(),))
            min_deadlines.append(min(deadline for _, deadline in pairs))
        self._handle.registerTimer(min(min_deadlines))
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        pairs = np.frombuffer(
            b"".join(value[0] for value in self._waiting.get()), np.int64
        ).reshape(-1, 2)
        self._waiting.clear()
        # Timers use whole epoch milliseconds, so a deadline fires again until the watermark is past its millisecond.
        pending = pairs[np.maximum(pairs[:, 1], 0) >= watermark]
        for start in range(0, len(pending), _DEADLINES_PER_VALUE):
            self._waiting.appendValue(
                (pending[start : start + _DEADLINES_PER_VALUE].tobytes(),)
            )
        if len(pending):
            earliest = int(pending[:, 1].min())
            self._handle.registerTimer(
                earliest
                if earliest > watermark
                else expiredTimerInfo.getExpiryTimeInMs() - 1
            )
        return (
            Row(key=expired_key)
            for expired_key in np.unique(pairs[pairs[:, 1] <= watermark, 0]).tolist()
        )


def emit_expired_keys(
    events: DataFrame, time_column: str, key_column: str, deadline_expr: str
) -> DataFrame:
    """Emit an event's integer `key_column` once the maximum `time_column` of all events reaches its `deadline_expr`.

    Events with a null deadline only advance the watermark. Late events still register timers, and a timer may fire
    more than once or up to a millisecond early. The stream must be started with `TIMER_SETTINGS`.
    """
    # A generator, unlike a filter, is not pushed below the watermark. Without the time column no row counts as late.
    due_expr = f"explode(array_compact(array(unix_millis({deadline_expr})))) AS due"
    deadlines = events.withWatermark(time_column, "0 seconds").selectExpr(
        f"{key_column} AS key", due_expr
    )
    sharded = deadlines.selectExpr(
        "*",
        f"due DIV {_DAY_MILLIS} AS day",
        f"pmod(xxhash64(key), {_TIMER_SHARDS}) AS lane",
    )
    return (
        sharded.groupBy("day", "lane")
        .transformWithState(_DeadlineProcessor(), "key bigint", "Append", "EventTime")
        .toDF(key_column)
    )

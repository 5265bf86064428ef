"""Noticing in a stream that a sender has fallen silent.

Each sender's last contact is kept in the stream's state with a timer for the
moment its silence counts, so an alert goes out while the sender is still
silent, although no record of its own triggers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Where state with timers is kept.  Needed when a job with ``silences`` starts.
TIMER_STATE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class LastContact(StatefulProcessor):
    """Finds the silences of one sender; times are microseconds since the epoch."""

    def __init__(self, longest: int) -> None:
        self._longest = longest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._last = handle.getValueState("last_contact", "at long")

    def _alarm(self, last: int) -> int:
        """The first millisecond that lies more than the longest silence after ``last``."""
        return (last + self._longest) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Contacts in the same slot, which is as long as the longest silence, have none between them,
        # so the first and last of each slot suffice, however many records a busy sender has.
        # Most senders have few records in a batch, for which grouping by pandas takes far longer than this.
        spans: dict[int, tuple[int, int]] = {}
        for chunk in rows:
            at = np.sort(chunk["at"].astype("int64"))
            slots, starts = np.unique(at // self._longest, return_index=True)
            ends = np.append(starts[1:], len(at)) - 1
            for slot, first, latest in zip(slots.tolist(), at[starts].tolist(), at[ends].tolist()):
                known = spans.get(slot, (first, latest))
                spans[slot] = min(known[0], first), max(known[1], latest)
        held = self._last.get()
        before = last = held[0] if held else None
        silences = []
        for _, (first, latest) in sorted(spans.items()):
            if last is not None and first - last > self._longest:
                silences.append((key[0], last, first))
            last = latest if last is None else max(last, latest)
        if last != before:
            if before is not None:
                self._handle.deleteTimer(self._alarm(before))
            self._handle.registerTimer(self._alarm(last))
            self._last.update((last,))
        if silences:
            yield pd.DataFrame(silences, columns=["sender", "since", "until"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        alert = {"sender": [key[0]], "since": [self._last.get()[0]], "until": pd.array([None], dtype="Int64")}
        yield pd.DataFrame(alert)

    def close(self) -> None:
        pass


def silences(contacts: DataFrame, sender: str, time: str, longest_minutes: int) -> DataFrame:
    """``sender, silent_since, resumed_at`` of every silence of more than ``longest_minutes``.

    ``contacts`` is a stream with a watermark on ``time``, whose records come in
    order of that time; the watermark is the clock that raises alerts, to
    the millisecond.  A silence is first given with a null ``resumed_at``, and once
    more when the sender is back, so run it in update mode, keyed by sender and
    start.  Start the job with the settings ``TIMER_STATE``.
    """
    # The time loses its watermark here, or records as old as the newest of the batch before would be dropped.
    plain = contacts.select(F.col(sender).alias("sender"), F.unix_micros(time).alias("at"))
    found = plain.groupBy("sender").transformWithStateInPandas(
        LastContact(longest_minutes * 60_000_000), "sender string, since long, until long", "update", "eventTime")
    return found.select(F.col("sender").alias(sender), F.timestamp_micros("since").alias("silent_since"),
                        F.timestamp_micros("until").alias("resumed_at"))

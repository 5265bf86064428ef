"""Replays of stored feeds: one trigger per delivery, in order, also after a stop."""

from __future__ import annotations

import os

import pytest

from logweave.streaming.replay import replay_deliveries
from logweave.streaming.runner import run_available

FEED = "batch_no bigint, value string"


@pytest.mark.parametrize("file_rows", [2, 100])
def test_each_delivery_is_one_trigger_also_after_a_stop(spark, scratch, file_rows):
    deliveries = {number: [(number, f"{number}-{i}") for i in range(size)] for number, size in ((10, 1), (9, 7), (-2, 3))}
    rows = [*sum(deliveries.values(), []), (None, "never delivered")]
    seen: list = []

    def run(stop_before: int | None = None):
        def write(batch, batch_id):
            if batch_id == stop_before:
                raise RuntimeError("stopped for the test")
            seen.append(sorted(tuple(r) for r in batch.collect()))
        return lambda ticks: run_available(ticks, "append", os.path.join(scratch, "checkpoint"), sink=write)

    feed = spark.createDataFrame(rows, FEED)
    with pytest.raises(Exception, match="stopped for the test"):
        replay_deliveries(feed, "batch_no", scratch, run(stop_before=1), file_rows)
    assert seen == [deliveries[-2]]
    replay_deliveries(feed, "batch_no", scratch, run(), file_rows)
    assert seen == [deliveries[-2], deliveries[9], deliveries[10]]


@pytest.mark.parametrize("file_rows, partitions", [(3, "3"), (100, "1")])
def test_a_trigger_has_as_many_partitions_as_the_largest_delivery_needs(spark, scratch, file_rows, partitions):
    feed = spark.createDataFrame([(1, str(i)) for i in range(7)] + [(2, "x")], FEED)
    used: list = []
    replay_deliveries(feed, "batch_no", scratch, lambda ticks: used.append(spark.conf.get("spark.sql.shuffle.partitions")),
                      file_rows)
    assert used == [partitions]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"

"""What is asked of a message broker, checked without one: options and payloads."""

from __future__ import annotations

import os
from unittest.mock import MagicMock
from logweave.sources.jdbc import upsert_statement
from logweave.streaming import sinks, sources


class Recorder:
    """Stands in for a reader or writer and keeps what it is told."""

    def __init__(self, loaded=None):
        self.told, self.loaded = {}, loaded

    def option(self, key, value):
        self.told[key] = value
        return self

    def __getattr__(self, name):
        return lambda *args, **kw: self.told.update({name: args[0] if args else kw}) or self

    def load(self):
        return self.loaded


def test_topic_reader_options_and_columns(spark):
    message = spark.sql("SELECT 3 AS partition, 7L AS offset, timestamp'2024-03-04 10:00:00' AS timestamp, "
                        "CAST('a,b' AS BINARY) AS value, CAST(null AS BINARY) AS key")
    reader = Recorder(message)
    lines = sources.kafka_lines(MagicMock(readStream=reader), "host:9092", "searches", max_offsets=50)
    assert reader.told == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "searches",
                           "startingOffsets": "latest", "maxOffsetsPerTrigger": 50}
    assert lines.columns == ["partition", "offset", "ingest_ts", "value"]
    assert lines.first()["value"] == "a,b"


def test_upsert_statements_by_database():
    assert upsert_statement("jdbc:mysql://host/db", "t", "s", ["word", "count", "row_key"]) == (
        "INSERT INTO t (`word`, `count`, `row_key`) SELECT `word`, `count`, `row_key` FROM s "
        "ON DUPLICATE KEY UPDATE `word` = VALUES(`word`), `count` = VALUES(`count`)")
    assert upsert_statement("jdbc:derby:memory:x", "t", "s", ["count", "row_key"]) == (
        'MERGE INTO t t USING s s ON t."row_key" = s."row_key" WHEN MATCHED THEN UPDATE SET "count" = s."count" '
        'WHEN NOT MATCHED THEN INSERT ("count", "row_key") VALUES (s."count", s."row_key")')

"""Stream jobs over files fed one batch at a time: windows, watermarks,
restarts from a checkpoint, replays and continuous processing."""

from __future__ import annotations

import datetime
import os
import time

from pyspark.sql import functions as F

from logweave.plans import  people
from logweave.plans.words import count_words
from logweave.sources import jdbc
from logweave.streaming.runner import drain, start
from logweave.streaming.sinks import BATCH_TIME, batch_text_folders, jdbc_upsert_batches
from logweave.streaming.sources import parquet_stream, watch_text

BASE = "2024-03-04 00:00:"


def tick(second: int, words: str) -> str:
    return f"{BASE}{second:02d},{words}"


def feed(spark, folder: str, n: int, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


WATERMARK_FEEDS = [
    [(6, "fern"), (12, "moss")],
    [(3, "reed"), (16, "fern")],
    [(11, "moss"), (24, "reed")],
    [(13, "fern"), (1, "moss")],
]
# Latest times less 10 seconds give watermarks of 2, 6 and 14 seconds before the later feeds.
WATERMARK_EMITTED = [
    {(0, "fern"): 1, (5, "fern"): 1, (5, "moss"): 1, (10, "moss"): 1},
    {(55, "reed"): 1, (0, "reed"): 1, (10, "fern"): 1, (15, "fern"): 1},
    {(5, "moss"): 2, (10, "moss"): 2, (15, "reed"): 1, (20, "reed"): 1},
    {(5, "fern"): 2, (10, "fern"): 2},
]


def test_running_counts_resume_after_restart(spark, scratch):
    source, job = os.path.join(scratch, "lines"), os.path.join(scratch, "job")
    os.makedirs(source)
    schema = "value string"
    feed(spark, source, 0, [("spark hive",), ("spark",)], schema)
    lines = parquet_stream(spark, source, schema=spark.createDataFrame([], schema).schema)
    first = {r["word"]: r["count"] for r in drain(count_words(lines), job, "update", ["word"]).collect()}
    assert first == {"spark": 2, "hive": 1}
    feed(spark, source, 1, [("hive Spark",), ("   ",)], schema)
    lines = parquet_stream(spark, source, schema=spark.createDataFrame([], schema).schema)
    second = {r["word"]: r["count"] for r in drain(count_words(lines), job, "update", ["word"]).collect()}
    assert second == {"spark": 2, "hive": 2, "Spark": 1}


def test_batch_folders_are_rewritten_on_replay(spark, scratch):
    base = os.path.join(scratch, "archive")
    write = batch_text_folders(base)
    batch = spark.createDataFrame([("a", 1000), ("b", 1000)], f"value string, {BATCH_TIME} bigint")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("c", 2000)], f"value string, {BATCH_TIME} bigint"), 1)
    folders = sorted(d for d in os.listdir(base) if d.startswith(BATCH_TIME))
    assert folders == [f"{BATCH_TIME}=1000", f"{BATCH_TIME}=2000"]
    assert sorted(r["value"] for r in spark.read.text(base).collect()) == ["a", "b", "c"]


def test_upserts_replace_and_repeat_harmlessly(spark):
    url, table = jdbc.LOCAL_URL, f"wc_test_{int(time.time() * 1000)}"
    write = jdbc_upsert_batches(url, table, ["word"])
    write(spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint"), 0)
    changed = spark.createDataFrame([("a", 5), ("c", 3)], "word string, count bigint")
    write(changed, 1)
    write(changed, 1)
    assert sorted(tuple(r) for r in jdbc.read_keyed(spark, url, table).collect()) == [
        ("a", 5), ("b", 2), ("c", 3)]


def test_hobby_ranking_over_arriving_files(spark, scratch):
    folder = os.path.join(scratch, "people")
    os.makedirs(folder)
    # Made-up people for the test.
    rows = ["Ann;20;basketball", "Bo;21;basketball", "Cy;22;basketball", "Di;19;swimming",
            "Ed;18;swimming", "Fi;24;running", "Gu;25;running", "Ho;40;basketball", "Ix;31;swimming"]
    people_lines = watch_text(spark, folder, max_files_per_trigger=1)
    ranking = people.hobby_ranking(people.parse_people(people_lines))
    seen: list[list[tuple]] = []

    def collect(batch, batch_id):
        seen.append([tuple(r) for r in batch.collect()])

    query = start(ranking, "complete", os.path.join(scratch, "cp"), sink=collect)
    try:
        for n in range(3):
            with open(os.path.join(folder, f"part-{n}.csv"), "w") as f:
                f.write("\n".join(rows) + "\n")
            query.processAllAvailable()
    finally:
        query.stop()
    assert seen[-1] == [("basketball", 9), ("swimming", 6), ("running", 3)]
    assert seen[0] == [("basketball", 3), ("swimming", 2), ("running", 1)]


def test_timestamps_are_instants(spark):
    row = spark.createDataFrame([(1709510421672,)], "ms bigint").select(
        F.timestamp_millis("ms").alias("t")).first()
    assert row["t"].replace(tzinfo=datetime.timezone.utc).timestamp() == 1709510421.672


def test_update_mode_emits_changed_rows_and_complete_mode_everything(spark, scratch):
    source = os.path.join(scratch, "lines")
    os.makedirs(source)
    schema = "value string"
    changed: list[dict] = []
    everything: list[dict] = []

    def collect_into(target):
        def write(batch, batch_id):
            rows = {r["word"]: r["count"] for r in batch.collect()}
            if rows:
                target.append(rows)
        return write

    stream = parquet_stream(spark, source, schema=spark.createDataFrame([], schema).schema)
    q1 = start(count_words(stream), "update", os.path.join(scratch, "cp1"), sink=collect_into(changed))
    q2 = start(count_words(stream), "complete", os.path.join(scratch, "cp2"), sink=collect_into(everything))
    try:
        for n, rows in enumerate([[("spark hive",)], [("hive",)], [("spark spark",)]]):
            feed(spark, source, n, rows, schema)
            q1.processAllAvailable()
            q2.processAllAvailable()
    finally:
        q1.stop()
        q2.stop()
    assert changed == [{"spark": 1, "hive": 1}, {"hive": 2}, {"spark": 3}]
    assert everything == [{"spark": 1, "hive": 1}, {"spark": 1, "hive": 2}, {"spark": 3, "hive": 2}]

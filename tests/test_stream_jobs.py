"""Stream jobs stopped and resumed from their checkpoints between deliveries:
nothing is lost, nothing is counted twice, archives get one folder per batch."""

from __future__ import annotations

import datetime
import os
import random
from unittest import mock

import pandas as pd
import pytest

from logweave.plans import  recommend, search
from logweave.sources import jdbc
from logweave.streaming.runner import drain, run_available
from logweave.streaming.silence import LastContact
from logweave.streaming.sinks import BATCH_TIME, batch_text_folders, jdbc_append_batches, jdbc_book_batches
from logweave.streaming.sources import parquet_stream

TOPIC = "partition int, offset bigint, ingest_ts timestamp, value string"
T0 = datetime.datetime(2024, 3, 4, 10, 0, 0)


def deliver(spark, folder, n, values):
    rows = [(0, n * 100 + i, T0 + datetime.timedelta(seconds=n * 10 + i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)


def topic_stream(spark, folder):
    return parquet_stream(spark, folder, schema=spark.createDataFrame([], TOPIC).schema)


# Made-up search records and address ranges for the tests.
SEARCHES = [["s1,10.0.0.1,20240304100000123,kw", "  s2,10.0.1.1,20240304100001000,Kw  ", "bad,record",
             None],
            ["s3,300.0.0.1,20240304100002000,kw", "s1,10.0.0.1,20240304100000123,kw"]]


def ranges(spark):
    return spark.createDataFrame([("10.0.0.0", "10.0.0.255", "C|0|North|Alpha|NetA"),
                                  ("10.0.1.0", "10.0.1.255", "C|0|South|Beta|0")],
                                 "start_ip string, end_ip string, region string")


def test_geo_archive_resumes_with_one_folder_per_batch(spark, scratch):
    source, archive, cp = (os.path.join(scratch, d) for d in ("topic", "archive", "cp"))
    for n, values in enumerate(SEARCHES):
        deliver(spark, source, n, values)
        enriched = search.geo_enrich_stream(topic_stream(spark, source), ranges(spark))
        run_available(enriched, "append", cp, sink=batch_text_folders(archive))
    folders = [d for d in os.listdir(archive) if d.startswith(BATCH_TIME)]
    assert len(folders) == 2
    got = sorted(r["value"] for r in spark.read.text(archive).collect())
    assert got == sorted(["s1,10.0.0.1,20240304100000123,kw,North,Alpha",
                          "s2,10.0.1.1,20240304100001000,Kw,South,Beta",
                          "s3,300.0.0.1,20240304100002000,kw,0,0",
                          "s1,10.0.0.1,20240304100000123,kw,North,Alpha"])


def test_running_keyword_totals_resume(spark, scratch):
    source, job = os.path.join(scratch, "topic"), os.path.join(scratch, "job")
    results = []
    for n, values in enumerate(SEARCHES):
        deliver(spark, source, n, values)
        totals = drain(search.trending_stream(topic_stream(spark, source)), job, "complete")
        results.append(sorted(tuple(r) for r in totals.collect()))
    assert results == [[("Kw", 1), ("kw", 1)], [("Kw", 1), ("kw", 3)]]


def test_a_failed_or_replayed_batch_leaves_ledger_and_totals_in_step(spark, scratch):
    url, ledger, totals = jdbc.database_url(spark), "ledger_replay", "totals_replay"
    book = jdbc_book_batches(url, ledger, totals, ["who"], "entries", {"amount": "value"})
    first = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), (None, 3, 1)], "who string, n int, value bigint")
    more = spark.createDataFrame([("x", 2, 5), ("x", 4, 7)], first.schema)

    def stored():
        rows = jdbc.read_keyed(spark, url, totals).collect()
        return {tuple(r) for r in rows}, jdbc.read_jdbc(spark, url, ledger).count()

    book(first, 0)
    assert stored() == ({("x", 2, 10), (None, 1, 1)}, 3)
    # A sum too large for the database undoes the ledger's rows as well.
    with pytest.raises(Exception):
        book(more.union(spark.createDataFrame([("x", 5, 2 ** 63 - 1)], first.schema)), 1)
    assert stored() == ({("x", 2, 10), (None, 1, 1)}, 3)
    for _ in range(2):
        book(more, 1)
        assert stored() == ({("x", 3, 17), (None, 1, 1)}, 4)


def test_a_replayed_batch_appends_nothing_twice(spark):
    url, table = jdbc.database_url(spark), "appended_replay"
    append = jdbc_append_batches(url, table)
    rows = spark.createDataFrame([("x", 1), ("x", 1)], "who string, n int")
    for batch_id in (0, 0, 1, 1, 0):
        append(rows, batch_id)
    assert jdbc.read_jdbc(spark, url, table).count() == 4
    # Rows that the table can't take leave the batch open for another try.
    with pytest.raises(Exception):
        append(rows.withColumnRenamed("n", "m"), 2)
    append(rows, 2)
    assert jdbc.read_jdbc(spark, url, table).count() == 6


def test_registered_model_job_recommends_unseen_movies(spark, small_tables):
    recs = recommend.movie_rating_model(spark, small_tables)
    assert recs.columns == ["user_id", "movie_id", "predicted_rating", "rank"]
    rows = recs.collect()
    assert rows
    per_user: dict = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per_user.values())


@pytest.mark.parametrize("held", [None, 0, 5_000])
def test_silences_of_records_in_any_order(held):
    last = mock.Mock()
    last.exists.return_value, last.get.return_value = held is not None, None if held is None else (held,)
    watch = LastContact(1000)
    watch.init(mock.Mock(getValueState=lambda *_: last))
    rng = random.Random(3)
    times = [rng.choice([0, 40_000]) + rng.randrange(30_000) for _ in range(60)]
    found = pd.concat(watch.handleInputRows(("d",), iter([pd.DataFrame({"at": times[i::7]}) for i in range(7)]), None))
    # A record older than the last one known closes nothing.
    known = sorted(t for t in times if held is None or t > held)
    known = known if held is None else [held, *known]
    assert found.values.tolist() == [["d", a, b] for a, b in zip(known, known[1:]) if b - a > 1000]
    last.update.assert_called_once_with((known[-1],))
    # Most senders are not silent; nothing is built for them.
    last.exists.return_value, last.get.return_value = True, (70_000,)
    assert list(watch.handleInputRows(("d",), iter([pd.DataFrame({"at": [70_500, 70_001]})]), None)) == []

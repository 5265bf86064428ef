"""Stored searches: repeated loads, and how much of the files a lookup has to read."""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweave.operators.layout import along_curve
from logweave.plans import search
from logweave.sources import merged
from logweave.sources.files import load_table


def test_lookups_by_either_column_skip_most_files(spark, scratch):
    # Made-up searches; one keyword makes a third of them.
    n = F.col("id")
    keyword = F.when(n % 3 == 0, "popular").otherwise(F.concat(F.lit("词"), F.md5((n * 31 % 500).cast("string"))))
    rows = spark.range(40_000).select(keyword.alias("keyword"), F.when(n % 50 > 0, F.timestamp_seconds(
        F.lit(1709510400) + n * 7919 % 172_800)).alias("event_time"), "id")
    folder = os.path.join(scratch, "rows")
    merged.append(along_curve(rows, "keyword", "event_time", files=64), folder)
    stored = spark.read.parquet(folder)
    assert stored.exceptAll(rows).count() == 0 and stored.count() == 40_000
    # A lookup reads the files whose Parquet statistics don't rule it out.
    spans = []
    for path in glob.glob(f"{folder}/*.parquet"):
        parts = pq.ParquetFile(path).metadata.row_group(0)
        found = [parts.column(i).statistics for i in range(2)]
        spans.append([(s.min, s.max) if s.has_min_max else None for s in found])
    words = [r[0] for r in rows.select("keyword").distinct().collect() if r[0] != "popular"]
    seconds = [r[0] for r in rows.where("id % 400 = 1").select(F.unix_seconds("event_time")).collect()]
    times = [datetime.datetime.fromtimestamp(s, datetime.timezone.utc) for s in seconds]
    for column, asked in enumerate((words, times)):
        read = [sum(s[column] is not None and s[column][0] <= x <= s[column][1] for s in spans) for x in asked]
        assert min(read) > 0 and sum(read) / len(read) < len(spans) / 3


def test_searches_loaded_in_parts_and_again_are_stored_once(spark, small_tables, scratch):
    store = os.path.join(scratch, "store")
    ranges = load_table(spark, small_tables, "ip_ranges")
    located = search.locate(search.parse_searches(load_table(spark, small_tables, "search_stream")).valid, ranges)
    for part in (2, 0, 1, 2, 0):
        search.archive_searches(located.where(F.col("offset") % 3 == part), store, most_files=2)
        assert merged.loose_files(spark, store) <= 2
    found, wanted = search.find_searches(spark, store), located.select(*search.ARCHIVE_COLUMNS)
    assert found.count() == wanted.count() and found.exceptAll(wanted).count() == 0
    word = wanted.groupBy("keyword").count().orderBy(F.desc("count")).first()
    assert found.where(F.col("keyword") == word["keyword"]).count() == word["count"]

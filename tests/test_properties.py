"""Properties over generated inputs, and exact checks of encoded messages."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.plans import words
from logweave.plans.words import count_words, flag_stop_tokens
from logweave.streaming.runner import drain
from logweave.streaming.sources import parquet_stream
from logweave.sources.files import load_table

WORDS = st.sampled_from(["spark", "Spark", "hive", ",", ".", "!!", "straße", "下云", "a,b"])
LINES = st.lists(st.lists(WORDS, max_size=6).map(" \t ".join), min_size=1, max_size=12)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=LINES, cuts=st.lists(st.integers(min_value=0, max_value=12), max_size=3))
def test_running_counts_equal_batch_counts_for_any_split(spark, lines, cuts):
    scratch = tempfile.mkdtemp(prefix="split-")
    source = os.path.join(scratch, "lines")
    bounds = sorted({0, len(lines), *[min(c, len(lines)) for c in cuts]})
    schema = spark.createDataFrame([], "value string").schema
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            spark.createDataFrame([(v,) for v in lines[a:b]], schema).coalesce(1) \
                .write.mode("append").parquet(source)
    stream = parquet_stream(spark, source, max_files_per_trigger=1, schema=schema)
    streamed = {r["word"]: r["count"]
                for r in drain(count_words(stream), os.path.join(scratch, "job"), "update", ["word"]).collect()}
    batch = {r["word"]: r["count"] for r in count_words(spark.createDataFrame([(v,) for v in lines], schema)).collect()}
    assert streamed == batch


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=LINES)
def test_kept_plus_dropped_tokens_equal_all_tokens(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    stop = spark.createDataFrame([(t,) for t in [",", ".", "!", "#", "$", "%"]], "token string")
    tally = words.stop_tally(df, stop).first()
    every = sum(len(v.split()) for v in lines)
    assert tally["dropped"] + tally["kept"] == every
    flagged = flag_stop_tokens(df.select(F.explode(F.split("value", r"\s+")).alias("word"))
                               .where("word <> ''"), stop)
    assert flagged.where("_stop").count() == tally["dropped"]


def test_word_count_cells_hold_the_counts(spark, small_tables):
    cells = words.word_count_cells(spark, small_tables)
    counts = {r["word"]: str(r["count"]) for r in count_words(load_table(spark, small_tables, "word_lines")).collect()}
    rows = cells.collect()
    assert {r["row_key"]: r["value"] for r in rows} == counts
    assert {(r["family"], r["qualifier"]) for r in rows} == {("info", "count")}
    assert len({r["version"] for r in rows}) == 1

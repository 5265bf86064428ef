"""General building blocks: SQL over views (batch and stream), totals, gathered
values, message encoding, reuse helpers, SQL-callable segmentation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logweave.functions.messages import to_messages
from logweave.operators.aggregate import group_values, mean_by, total
from logweave.operators.sql import run_sql
from logweave.plans.words import count_words
from logweave.streaming.ops import stamp_arrival
from logweave.streaming.sources import parquet_stream

WORD_COUNT_SQL = r"""
WITH t AS (SELECT explode(regexp_extract_all(value, '[^ \\t\\n\\x0B\\f\\r]+', 0)) AS word FROM lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

DEVICE_STATS_SQL = """
SELECT device_type, count(*) AS total, round(avg(signal), 2) AS avg_signal
FROM readings WHERE signal > 30 GROUP BY device_type
"""


def test_sql_spelling_equals_dataframe_spelling(spark):
    lines = spark.createDataFrame([("spark hive",), (" spark\tSpark ",), ("",)], "value string")
    via_sql = sorted(tuple(r) for r in run_sql(spark, WORD_COUNT_SQL, lines=lines).collect())
    via_df = sorted(tuple(r) for r in count_words(lines).collect())
    assert via_sql == via_df == [("Spark", 1), ("hive", 1), ("spark", 2)]


def test_totals_and_gathered_values(spark):
    numbers = spark.range(1, 11).repartition(2)
    assert total(numbers, "id").first()["total"] == 55
    assert total(numbers.where("id > 100"), "id").first()["total"] == 0
    pairs = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    got = {r["k"]: (sorted(r["values"]), r["sum"]) for r in group_values(pairs, "k", "v").collect()}
    assert got == {"a": ([1, 1, 1], 3), "b": ([2], 2)}
    means = {r["k"]: (r["count"], r["mean"]) for r in mean_by(pairs, ["k"], "v", 1).collect()}
    assert means == {"a": (3, 1.0)}


def test_messages_keep_field_positions(spark):
    df = spark.createDataFrame([("s1", None, "20240304101010123", "kw")],
                               "session_id string, ip string, datetime string, keyword string")
    assert to_messages(df).first()["value"] == "s1,,20240304101010123,kw"
    json_value = to_messages(df, "json", ["session_id", "keyword"], ["sessionId", "keyword"]).first()
    assert json_value["value"] == '{"sessionId":"s1","keyword":"kw"}'


def test_arrival_stamp(spark):
    df = spark.createDataFrame([("a",)], "value string")
    assert stamp_arrival(df).first()["arrival_ts"] is not None
    stamped = df.withColumn("arrival_ts", F.lit(None).cast("timestamp"))
    assert stamp_arrival(stamped).first()["arrival_ts"] is None


def test_command_line_runs_a_report(spark, scratch, small_tables):
    from logweave.__main__ import main, resolve
    from logweave.plans import clicks
    assert resolve("clicks.click_hourly_traffic") is clicks.click_hourly_traffic
    out = os.path.join(scratch, "hourly")
    main(["clicks.click_hourly_traffic", small_tables, out])
    written = spark.read.parquet(out)
    assert written.columns == ["hour", "total"]
    assert written.count() == clicks.click_hourly_traffic(spark, small_tables).count() > 0

"""Column functions: trimming, tokens, field counts and strict parsing."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from logweave.functions.names import normalize_name, register_functions
from logweave.functions.parse import (compact_utc_timestamp, decimal_number, ipv4_number, millis_to_timestamp,
                                      strict_int, strict_long, text_utc_timestamp)
from logweave.functions.text import field_count, is_nonblank, split_all, tokens, trim_control

UTC = datetime.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_removes_control_characters_but_not_inner_ones(spark):
    assert one(spark, trim_control, "\t\x01 a\tb \x1f\n") == "a\tb"
    assert one(spark, trim_control, "  ") == ""


def test_nonblank(spark):
    assert one(spark, is_nonblank, " \t\x0b\x01") is False
    assert one(spark, is_nonblank, " \t.") is True


def test_tokens_keep_case_and_punctuation(spark):
    assert one(spark, tokens, "\tSpark  spark!\x0bSPARK , straße\x01") == [
        "Spark", "spark!", "SPARK", ",", "straße"]
    assert one(spark, tokens, " \t ") == []


def test_field_count_ignores_trailing_empty_fields(spark):
    def count(text, sep):
        return one(spark, lambda c: field_count(split_all(c, sep)), text)
    assert count("a::b::c::d::", "::") == 4
    assert count("a::b::c::d", "::") == 4
    assert count("::b::c::d", "::") == 4
    assert count("a::b:::", "::") == 3
    assert count("a,b,,", ",") == 2
    assert count("", ",") == 0
    assert count(",,,", ",") == 0


def test_field_count_shortcut_for_single_character_separators(spark):
    import random
    rng = random.Random(11)
    texts = ["".join(rng.choice("a,,b ") for _ in range(rng.randint(0, 9))) for _ in range(400)]
    texts += [",,,", "a,", ",a", "", "a,b,,"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parts = split_all(F.col("v"), ",")
    rows = df.select(field_count(parts).alias("slow"), field_count(parts, F.col("v"), ",").alias("fast"),
                     "v").collect()
    for r in rows:
        java_like = len([f for f in r["v"].split(",")]) if r["v"].strip(",") else 0
        if java_like:
            parts_list = r["v"].split(",")
            while parts_list and parts_list[-1] == "":
                parts_list.pop()
            java_like = len(parts_list)
        assert r["slow"] == r["fast"] == java_like, r["v"]


def test_strict_numbers(spark):
    assert one(spark, strict_int, "+42") == 42
    assert one(spark, strict_int, "-7") == -7
    assert one(spark, strict_int, "5.0") is None
    assert one(spark, strict_int, "2147483648") is None
    assert one(spark, strict_int, " 5") is None
    assert one(spark, strict_long, "99999999999999999999") is None
    assert one(spark, strict_long, "1709510421672") == 1709510421672
    assert one(spark, decimal_number, "4") == 4.0
    assert one(spark, decimal_number, "3.5") == 3.5
    assert one(spark, decimal_number, "four") is None
    assert one(spark, decimal_number, "NaN") is None


def test_ipv4_numbers(spark):
    assert one(spark, ipv4_number, "203.0.113.1") == 3405803777
    assert one(spark, ipv4_number, "255.255.255.255") == 4294967295
    assert one(spark, ipv4_number, "0.0.0.0") == 0
    assert one(spark, ipv4_number, "128.0.0.0") == 2147483648
    for bad in ["256.1.1.1", "1.2.3", "1.2.3.4.5", "", "a.b.c.d", " 1.2.3.4"]:
        assert one(spark, ipv4_number, bad) is None, bad


def test_compact_timestamp_in_utc(spark):
    assert one(spark, compact_utc_timestamp, "20240304101010123") == datetime.datetime(
        2024, 3, 4, 10, 10, 10, 123000, tzinfo=UTC).astimezone(UTC).replace(tzinfo=None)
    for bad in ["20241304101010123", "2024030410101012", "2024-03-04 10:10:10"]:
        assert one(spark, compact_utc_timestamp, bad) is None, bad


def test_text_timestamp_with_optional_fraction(spark):
    assert one(spark, text_utc_timestamp, "2024-03-04 00:02:35.644") == datetime.datetime(
        2024, 3, 4, 0, 2, 35, 644000)
    assert one(spark, text_utc_timestamp, "2024-03-04 00:02:35") == datetime.datetime(
        2024, 3, 4, 0, 2, 35)
    assert one(spark, text_utc_timestamp, "not a time") is None


def test_normalize_name_in_dataframes_and_sql(spark):
    # Made-up names for the test.
    rows = [(" Michael\t",), ("andy",), ("straße",), (None,)]
    df = spark.createDataFrame(rows, "name string")
    assert [r[0] for r in df.select(normalize_name("name")).collect()] == [
        "MICHAEL", "ANDY", "STRASSE", None]
    register_functions(spark)
    df.createOrReplaceTempView("names_for_test")
    got = [r[0] for r in spark.sql("SELECT normalize_name(name) FROM names_for_test").collect()]
    assert got == ["MICHAEL", "ANDY", "STRASSE", None]


def test_strict_forms_reject_what_follows_them(spark):
    values = spark.createDataFrame([("12\n", "1.2.3.4\n", "2024-03-04 00:00:60", "20240304000060000", 1709510400000000000)],
                                   "i string, ip string, t string, c string, ms bigint")
    assert tuple(values.select(strict_int("i"), ipv4_number("ip"), text_utc_timestamp("t"),
                               compact_utc_timestamp("c"), millis_to_timestamp("ms")).first()) == (None,) * 5

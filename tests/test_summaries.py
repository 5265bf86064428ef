"""Stored hourly summaries: their error against exact answers, and merging of later parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import search
from logweave.streaming.runner import drain
from logweave.streaming.sources import parquet_stream
from tests.sql_compare import duckdb_rows, frame_rows

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def rank_errors(found: dict, signals: list[float]) -> list[float]:
    """How far each percentile stands from its wanted position, beyond the allowed one."""
    ordered, errors = sorted(signals), []
    for name, q in PERCENTILES.items():
        places = [i + 1 for i, s in enumerate(ordered) if s == found[name]]
        assert places, f"{name} is none of the signals"
        errors.append(min(abs(p - q * len(ordered)) for p in places) - 1)
    return errors


def assert_heavy(got: dict, exact: dict, total: int) -> None:
    assert {k for k, n in exact.items() if n > 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total and abs(exact[k] - n) <= 0.001 * total for k, n in got.items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_heavy_senders_keep_their_bounds(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    _, rows = duckdb_rows(tables, search.SEARCH_SENDERS_SQL)
    _, found = frame_rows(search.search_heavy_senders(spark, tables))
    for hour in {r[0] for r in rows}:
        exact = {r[1]: r[2] for r in rows if r[0] == hour}
        assert_heavy({r[1]: r[2] for r in found if r[0] == hour}, exact, sum(exact.values()))
    assert {r[0] for r in found} <= {r[0] for r in rows}


def test_heavy_senders_among_many_addresses(spark, scratch):
    source, job = os.path.join(scratch, "searches"), os.path.join(scratch, "job")
    # Made-up addresses: some 200,000 different ones, of which three send 3 %, 1.1 % and 0.4 %.
    n = F.col("id") % 1000
    ip = F.when(n < 30, "proxy").when(n < 41, "crawler").when(n < 45, "office").otherwise(F.hash("id").cast("string"))
    searches = spark.range(210_000).select(
        ip.alias("ip"), F.timestamp_seconds(F.lit(1709510400) + F.col("id") % 7200).alias("ingest_ts"), "id")
    for part in range(2):
        searches.where(F.col("id") % 2 == part).drop("id").write.mode("append").parquet(source)
        hours = drain(search.hourly_senders(parquet_stream(spark, source)), job, "update", ["window_start"])
    assert hours.count() == 2
    for period in (F.col("window_start"), F.lit("both")):
        keyed = searches.withColumn("window_start", F.date_trunc("hour", "ingest_ts")).withColumn("period", period)
        exact = {(str(r[0]), r[1]): r[2] for r in keyed.groupBy("period", "ip").count().collect()}
        got = {(str(r[0]), r[1]): r[2] for r in search.heavy_senders(hours, period, "period").collect()}
        for p in {k[0] for k in exact}:
            counts = {k: v for k, v in exact.items() if k[0] == p}
            assert_heavy({k: v for k, v in got.items() if k[0] == p}, counts, sum(counts.values()))
